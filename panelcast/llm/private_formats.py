"""PII formats: detection patterns, validation and format-preserving rewriters.

A rewriter takes a match and ``move(number, size, tweak)``, a keyed permutation of ``range(size)``.
It ranks the value among all valid values of its kind, permutes the rank, and formats the result
like the original. It returns None for an invalid value, which is left unchanged.
"""

import calendar
import ipaddress
import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

type Move = Callable[[int, int, str], int]

MONTHS = "January February March April May June July August September October November December".split()
_MONTH = "|".join(dict.fromkeys([*MONTHS, *(name[:3] for name in MONTHS)]))
_YEAR = r"(?P<year>(?:19|20)\d\d)"
# A value must not be part of a longer word or number, but may end a sentence.
_START = r"(?<![A-Za-z0-9])(?<!\d[-./])"
_END = r"(?![A-Za-z0-9])(?![-./]\d)"
_ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_SSN_AREAS = [area for area in range(1, 900) if area != 666]


@dataclass(frozen=True)
class PiiFormat:
    """A PII detection rule. ``rewrite`` computes the replacement for ``pattern``'s ``value`` group."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, Move], str | None]


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 if the check digit is valid."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _permute_fields(
    values: Sequence, domains: Sequence[Sequence], move: Move, tweak: str
) -> list:
    """Permute the values as one mixed-radix number, keeping each within its own domain."""
    rank = 0
    for value, domain in zip(values, domains):
        rank = rank * len(domain) + domain.index(value)
    rank = move(rank, math.prod(map(len, domains)), tweak)
    permuted = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _permute_text(
    text: str, move: Move, tweak: str, alphabets: Sequence[str] = _ALPHANUMERIC
) -> str:
    """Permute text, keeping each character in its alphabet. Other characters are unchanged."""
    domains = [
        next((a for a in alphabets if character in a), character) for character in text
    ]
    return "".join(_permute_fields(text, domains, move, tweak))


def _strip_separators(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _restore_separators(original: str, characters: str) -> str:
    """Replace the alphanumerics in ``original`` with ``characters``, preserving separators."""
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character
        for character in original
    )


def _rewrite_card(match: re.Match, move: Move) -> str | None:
    """Permute a card number, keeping the first (network) digit and recomputing the check digit."""
    digits = _strip_separators(match["value"])
    if luhn_sum(digits):
        return None
    payload = digits[0] + _permute_text(digits[1:-1], move, f"card {digits[0]}")
    return _restore_separators(
        match["value"], payload + str(-luhn_sum(payload + "0") % 10)
    )


def _rewrite_iban(match: re.Match, move: Move) -> str | None:
    iban = _strip_separators(match["value"])
    if len(iban) < 15 or iban_remainder(iban) != 1 or not "02" <= iban[2:4] <= "98":
        return None
    country = iban[:2]
    account = _permute_text(iban[4:], move, f"iban {iban[:2]}")
    check_digits = 98 - iban_remainder(f"{country}00{account}")
    return _restore_separators(match["value"], f"{country}{check_digits:02d}{account}")


def _rewrite_ssn(match: re.Match, move: Move) -> str | None:
    parts = list(map(int, match["value"].split("-")))
    domains = (_SSN_AREAS, range(1, 100), range(1, 10_000))
    if not all(part in domain for part, domain in zip(parts, domains)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*_permute_fields(parts, domains, move, "ssn"))


def _rewrite_phone(match: re.Match, move: Move) -> str | None:
    """Permute a phone number, preserving the country prefix.

    A North American number maps to the same digits with or without its leading 1.
    """
    digits = _strip_separators(match["value"])
    if not 8 <= len(digits) <= 15:
        return None
    is_international = match["value"].startswith("+")
    prefix_len = (
        (1 if digits[0] == "1" else 2) if is_international else len(digits) - 10
    )
    return _restore_separators(
        match["value"],
        digits[:prefix_len] + _permute_text(digits[prefix_len:], move, "phone"),
    )


def _rewrite_ipv4_address(match: re.Match, move: Move) -> str | None:
    try:
        address = ipaddress.IPv4Address(match["value"])
    except ValueError:
        return None
    return str(ipaddress.IPv4Address(move(int(address), 1 << 32, "ipv4")))


def _rewrite_ipv6_address(match: re.Match, move: Move) -> str | None:
    """Permute an IPv6 address, preserving group widths and zeros so abbreviations stay valid."""
    try:
        address = ipaddress.IPv6Address(match["value"])
    except ValueError:
        return None
    groups = [group.lstrip("0") for group in address.exploded.split(":")]
    nonzero_groups = list(filter(None, groups))
    if len(nonzero_groups) < 2:
        return None
    domains = [
        range(16 ** (len(group) - 1), 16 ** len(group)) for group in nonzero_groups
    ]
    tweak = f"ipv6 {list(map(len, groups))}"
    permuted = iter(
        _permute_fields(
            [int(group, 16) for group in nonzero_groups], domains, move, tweak
        )
    )
    pseudonym = re.sub(
        "[1-9a-f][0-9a-f]*", lambda _: f"{next(permuted):x}", match["value"].lower()
    )
    return pseudonym.upper() if match["value"].isupper() else pseudonym


def _rewrite_date(match: re.Match, move: Move) -> str | None:
    """Map a date to another day in the same year, so that ages are roughly preserved."""
    year = int(match["year"])
    month = match["month"]
    day = match["day"]
    month_names = MONTHS if month in MONTHS else [name[:3] for name in MONTHS]
    try:
        original = date(
            year,
            int(month) if month.isdigit() else month_names.index(month) + 1,
            int(day),
        )
    except ValueError:
        return None
    year_start = date(year, 1, 1)
    day_offset = move(
        (original - year_start).days, 365 + calendar.isleap(year), f"date {year}"
    )
    permuted = year_start + timedelta(day_offset)
    if month.isdigit():
        fields = {"month": f"{permuted.month:02d}", "day": f"{permuted.day:02d}"}
    else:
        fields = {"month": month_names[permuted.month - 1], "day": str(permuted.day)}
    text, start = match["value"], match.start("value")
    for name in sorted(fields, key=match.start, reverse=True):
        text = (
            text[: match.start(name) - start]
            + fields[name]
            + text[match.end(name) - start :]
        )
    return text


def _rewrite_email(match: re.Match, move: Move) -> str | None:
    """Permute the local part and host case-insensitively, preserving the top-level domain."""
    address, _, tld = match["value"].lower().rpartition(".")
    permuted = f"{_permute_text(address, move, 'email')}.{tld}"
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(match["value"], permuted)
    )


def _rewrite_secret(match: re.Match, move: Move) -> str | None:
    """Permute a secret so that the output is hexadecimal if and only if the input is."""
    value = match["value"]
    if not any(map(str.isdigit, value)):
        return None
    if _is_hex(value):
        return _permute_text(value, move, "secret", (string.digits, "abcdef", "ABCDEF"))
    while _is_hex(value := _permute_text(value, move, "secret")):
        pass
    return value


def _is_hex(text: str) -> bool:
    return set(text) <= set(string.hexdigits)


def _rewrite_access_key(match: re.Match, move: Move) -> str | None:
    return match["value"][:4] + _permute_text(match["value"][4:], move, "access key")


def _compile_format(
    kind: str,
    value_pattern: str,
    rewrite: Callable,
    start: str = _START,
    end: str = _END,
):
    return PiiFormat(
        kind, re.compile(f"{start}(?P<value>{value_pattern}){end}", re.ASCII), rewrite
    )


# Every value in the formats below contains one of these, so lines without any can be skipped.
PII_PREFILTER = re.compile(r"[0-9@_:]|AKIA|ASIA")

# When valid matches overlap, the earlier format takes precedence. Slash-separated dates are parsed
# month-first where possible; dot-separated dates are parsed day-first.
PII_FORMATS = (
    _compile_format(
        "email",
        r"\w[\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _rewrite_email,
        start=r"(?<!\w)",
        end=r"(?![A-Za-z])",
    ),
    _compile_format(
        "secret",
        r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36}",
        _rewrite_access_key,
    ),
    _compile_format(
        "secret",
        r"[\w+/-]{8,512}",
        _rewrite_secret,
        start=r"""(?i:token|secret|password|passwd|api[_-]?key)["']? ?[:=] ?["']?""",
        end=r"(?![\w+/-])",
    ),
    _compile_format("iban", r"[A-Z]{2}\d\d[A-Z0-9]{11,30}", _rewrite_iban),
    _compile_format(
        "iban", r"[A-Z]{2}\d\d(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?", _rewrite_iban
    ),
    _compile_format(
        "card", r"[2-6]\d{12,18}", _rewrite_card, start=_START + r"(?<!\+)"
    ),
    _compile_format(
        "card", r"[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})", _rewrite_card
    ),
    _compile_format("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    _compile_format(
        "ip_address",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        _rewrite_ipv4_address,
        end=r"(?!\w)(?!\.\d)",
    ),
    _compile_format(
        "ip_address",
        r"[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?:::)?",
        _rewrite_ipv6_address,
        start=r"(?<![\w:])",
        end=r"(?!:?\w)(?!\.\d)",
    ),
    _compile_format(
        "date",
        _YEAR + r"(?P<mark>[-/])(?P<month>\d\d?)(?P=mark)(?P<day>\d\d?)",
        _rewrite_date,
        end=rf"(?:(?=T\d)|{_END})",
    ),
    _compile_format("date", r"(?P<month>\d\d?)/(?P<day>\d\d?)/" + _YEAR, _rewrite_date),
    _compile_format(
        "date",
        r"(?P<day>\d\d?)(?P<mark>[./])(?P<month>\d\d?)(?P=mark)" + _YEAR,
        _rewrite_date,
    ),
    _compile_format(
        "date", rf"(?P<month>{_MONTH}) (?P<day>\d\d?),? {_YEAR}", _rewrite_date
    ),
    _compile_format(
        "date", rf"(?P<day>\d\d?) (?P<month>{_MONTH}) {_YEAR}", _rewrite_date
    ),
    _compile_format(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}",
        _rewrite_phone,
    ),
    _compile_format("phone", r"\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}", _rewrite_phone),
    _compile_format(
        "phone", r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d", _rewrite_phone
    ),
)
