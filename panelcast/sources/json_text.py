"""Parse JSON envelopes of the form ``{"rows": [{...}, ...]}`` stored in a string column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import with_columns_evaluated_once
from panelcast.functions.text import quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_json(
    documents: DataFrame, text: Column, members: Sequence[str]
) -> DataFrame:
    """Add ``objects``: the envelope's rows with the given members, or null if it is malformed.

    Members are parsed as variants to distinguish strings from numbers, and JSON nulls from
    missing members.

    ``from_json`` stops after the first value and ignores trailing content. To require exactly
    one value, the text is wrapped in an array with a sentinel, which must parse as the second
    and last element. The sentinel is a hash of the text, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"seal":'), sentinel.cast("string"), F.lit("}]")
    )
    record_ddl = ", ".join(f"{quoted(member)}: variant" for member in members)
    schema = f"array<struct<rows: array<struct<{record_ddl}>>, seal: variant>>"
    parsed = with_columns_evaluated_once(
        documents, _values=F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )

    values = F.col("_values")
    rows = F.get(values, 0)["rows"]
    is_well_formed = (
        (F.array_size(values) == 2)
        & (F.try_variant_get(F.get(values, 1)["seal"], "$", "bigint") == sentinel)
        & F.forall(rows, lambda row: row.isNotNull())
    )
    return with_columns_evaluated_once(
        parsed, objects=F.when(is_well_formed, rows)
    ).drop("_values")


def member_text(member: Column) -> Column:
    """Return a member as text: the value of a string, or the JSON representation of other types."""
    return F.try_variant_get(member, "$", "string")


def get_string_value(member: Column) -> Column:
    """Return a member's value if it is a string, otherwise null."""
    return F.when(F.schema_of_variant(member) == "STRING", member_text(member))
