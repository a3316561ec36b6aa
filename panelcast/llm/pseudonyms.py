"""Replace PII with keyed, format-preserving pseudonyms.

Card and account numbers, social security and phone numbers, IP addresses and dates are validated
and then permuted among the valid values of their kind; email addresses and secrets are permuted
within each character class. A pseudonym depends only on the value and the secret, so the mapping is
consistent across documents, partitions and runs without a lookup table or a shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.documents import doc_id, text_or_empty
from panelcast.llm.feistel import Permutation
from panelcast.llm.private_formats import PII_PREFILTER, PII_FORMATS, PiiFormat, Move
from panelcast.llm.tasks import make_text_udf
from panelcast.partitioning import repartition_if_small

KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in PII_FORMATS))
_RESULT_SCHEMA = "struct<text: string, spans: array<struct<start: bigint, end: bigint, kind: string>>>"


def pseudonymize(
    documents: DataFrame,
    secret: str | bytes,
    kinds: Sequence[str] = KINDS,
    reverse: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and the replaced ``spans`` for each row.

    Each span has a ``kind`` plus ``start`` and ``end`` character offsets into the original text
    (zero-based, end-exclusive). No value maps to itself. With the same secret, ``reverse`` restores
    the original values, although a date's zero padding may differ.

    Text without valid PII is returned unchanged, and null text stays null. Ids are passed through,
    so null or duplicate ids have no effect.
    """
    if unknown := set(kinds) - set(KINDS):
        raise ValueError(f"unknown kind of value: {', '.join(sorted(unknown))}")
    formats = [pii_format for pii_format in PII_FORMATS if pii_format.kind in kinds]
    move = partial(Permutation(secret).move, steps=-1 if reverse else 1)

    def rewrite_batch(texts: list[str]) -> list[tuple]:
        results = (rewrite(text, move, formats) for text in texts)
        return [(text if spans else None, spans) for text, spans in results]

    result = make_text_udf(documents.sparkSession, rewrite_batch, _RESULT_SCHEMA)(
        text_or_empty()
    )
    rewritten = repartition_if_small(documents.select("doc_id", "text")).withColumn(
        "result", result
    )
    return rewritten.select(
        doc_id(), F.coalesce("result.text", "text").alias("text"), "result.spans"
    )


def rewrite(
    text: str, move: Move, formats: Sequence[PiiFormat] = PII_FORMATS
) -> tuple[str, list[tuple[int, int, str]]]:
    """Return the text with its PII replaced, and the start, end and kind of each replaced span."""
    parts, spans, prev_end = [], [], 0
    for line_bounds in _iter_candidate_lines(text):
        for start, end, kind, pseudonym in _find_replacements(
            text, *line_bounds, move, formats
        ):
            parts += [text[prev_end:start], pseudonym]
            spans.append((start, end, kind))
            prev_end = end
    return "".join([*parts, text[prev_end:]]), spans


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := PII_PREFILTER.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.start())
        end = len(text) if end < 0 else end
        yield start, end


def _find_replacements(
    text: str, line_start: int, line_end: int, move: Move, formats: Sequence[PiiFormat]
) -> list:
    replacements = []
    replaced_mask = bytearray(line_end - line_start)
    for pii_format in formats:
        position = line_start
        while match := pii_format.pattern.search(text, position, line_end):
            start, end = match.span("value")
            span = slice(start - line_start, end - line_start)
            pseudonym = (
                None if any(replaced_mask[span]) else pii_format.rewrite(match, move)
            )
            if pseudonym is None:
                # A valid value may start inside a rejected match.
                position = match.start() + 1
            else:
                replacements.append((start, end, pii_format.kind, pseudonym))
                position, replaced_mask[span] = end, b"\1" * (end - start)
    return sorted(replacements)
