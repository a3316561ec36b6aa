"""A keyed permutation over an integer range of any size, built on a Feistel network."""

import hashlib
import math

_ROUNDS = 10


class Permutation:
    """A keyed bijection on ``range(size)``. Each ``tweak`` selects an independent permutation.

    The input is split into two digits of nearly equal radix, and each round adds a keyed hash of one
    to the other. The few out-of-range results are re-encrypted (cycle walking). For small domains,
    such as the days of a year, the mapping can be recovered from known pairs without the secret.
    """

    def __init__(self, secret: str | bytes):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = hashlib.sha256(
            secret.encode() if isinstance(secret, str) else secret
        ).digest()

    def encrypt(self, number: int, size: int, tweak: str) -> int:
        return self._walk(number, size, tweak, +1)

    def decrypt(self, number: int, size: int, tweak: str) -> int:
        return self._walk(number, size, tweak, -1)

    def move(self, number: int, size: int, tweak: str, steps: int = 1) -> int:
        """Return the next number in the keyed cyclic order, or the previous with ``steps=-1``.

        The result always differs from the input unless ``steps`` is a multiple of ``size``.
        """
        return self.decrypt(
            (self.encrypt(number, size, tweak) + steps) % size, size, tweak
        )

    def _walk(self, number: int, size: int, tweak: str, direction: int) -> int:
        if not 0 <= number < size:
            raise ValueError("the number is outside the range")
        low_radix = math.isqrt(size)
        radixes = (-(-size // low_radix), low_radix)
        digit_bytes = radixes[0].bit_length() // 8 + 1
        keyed_hash = hashlib.shake_256(
            self._key + f"{size:x}:{len(tweak)}:{tweak}".encode()
        )
        while True:
            digits = list(divmod(number, low_radix))
            for round_index in range(_ROUNDS)[::direction]:
                target = round_index % 2
                round_hash = keyed_hash.copy()
                round_hash.update(
                    bytes([round_index]) + digits[1 - target].to_bytes(digit_bytes)
                )
                shift = direction * int.from_bytes(round_hash.digest(digit_bytes + 8))
                digits[target] = (digits[target] + shift) % radixes[target]
            number = digits[0] * low_radix + digits[1]
            if number < size:
                return number
