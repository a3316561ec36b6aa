"""Parse CSV documents stored in a string column, such as delivered files and upload bodies.

Spark's CSV reader needs one schema for all its input, but here every row has its own header.
The documents are therefore parsed with string functions, inside the JVM and with no shuffle.

Commas separate fields and LF or CRLF ends a record. A field that starts with a double quote may
contain commas, line breaks and doubled quotes. Empty lines and a byte-order mark are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import with_columns_evaluated_once
from panelcast.functions.numbers import parse_integer, parse_number

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# All quantifiers are possessive, so matching never backtracks and needs no stack.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_FIELD_PARTS_PATTERN = rf'(?:"({_QUOTED_CONTENT_PATTERN})")?+([^,]*+),'


def has_balanced_quotes(text: Column) -> Column:
    """Check whether every quoted field in the text is closed."""
    return text.rlike(rf"\A(?:(?!\z){_RECORD_PATTERN})*+\z")


def _split_records(text: Column) -> Column:
    """Split a document into record strings; return null if it has an unclosed quote."""
    text = F.regexp_replace(text, r"\A\x{FEFF}", "")
    lines = F.when(~text.contains('"'), F.split(text, r"\r?\n")).when(
        has_balanced_quotes(text), F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)
    )
    return F.array_remove(lines, "")


def split_fields(line: Column) -> Column:
    """Split one record into an array of unquoted fields."""
    terminated_line = F.concat(line, F.lit(","))
    unquoted = F.zip_with(
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_PARTS_PATTERN), 1),
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_PARTS_PATTERN), 2),
        lambda quoted, rest: F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def decode_csv(documents: DataFrame, text: Column) -> DataFrame:
    """Add ``header`` and ``records`` as arrays of fields; both are null for a malformed document.

    A document is malformed if it has no header, an unclosed quote, or a record with more fields
    than its header.
    """
    rows = F.col("_rows")
    parsed = with_columns_evaluated_once(
        documents, _rows=F.transform(_split_records(text), split_fields)
    )
    header = F.get(rows, 0)
    field_counts = F.transform(rows, lambda fields: F.array_size(fields))
    is_well_formed = F.array_max(field_counts) == F.array_size(header)
    return with_columns_evaluated_once(
        parsed,
        header=F.when(is_well_formed, header),
        records=F.when(is_well_formed, F.slice(rows, 2, F.array_size(rows))),
    ).drop("_rows")


def explode_records(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode to one row per record, with a 1-based ``record_no`` and its ``fields``.

    With ``keep_empty``, a document without records produces one row with both columns null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = documents.select("*", explode("records").alias("record_no", "fields"))
    return exploded.withColumn("record_no", F.col("record_no") + 1).drop("records")


def token_to_null(field: Column) -> Column:
    return F.when(~field.isin(*NULL_TOKENS), field)


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a 0-based position; null for a missing-value token or a short record."""
    return token_to_null(F.get(fields, position))


def inferred_type(value: Column) -> Column:
    """Aggregate to the narrowest type (bigint, double or string) that fits all non-null values."""
    type_rank = (
        F.when(value.isNull(), None)
        .when(parse_integer(value).isNotNull(), 0)
        .when(parse_number(value).isNotNull(), 1)
        .otherwise(2)
    )
    type_names = F.array(F.lit("bigint"), F.lit("double"), F.lit("string"))
    return F.coalesce(F.get(type_names, F.max(type_rank)), F.lit("double"))


def cast_to_inferred_type(value: Column, data_type: str) -> Column:
    """Cast a value to the type that :func:`inferred_type` returned for its column."""
    parsers = {"bigint": parse_integer, "double": parse_number}
    return parsers[data_type](value) if data_type in parsers else value


def csv_line(fields: Column | str) -> Column:
    """Serialize an array of fields as a CSV record, quoting where needed and leaving nulls empty."""

    def quote_if_needed(field: Column) -> Column:
        quote = F.lit('"')
        quoted = F.concat(quote, F.replace(field, quote, F.lit('""')), quote)
        return F.when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), ",", "")
