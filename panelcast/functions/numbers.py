"""Parse numbers from strings and normalize missing values to null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from panelcast.functions.text import PADDING, quoted, strip

# Stricter than Spark's cast, which also accepts "1d", "0x1p3", "NaN" and "Infinity".
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"[+-]?[0-9]++"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{PADDING}{pattern}{PADDING}\z")


def nan_to_null(value: Column) -> Column:
    """Cast to double and replace NaN with null, since Spark includes NaN in averages."""
    return F.nanvl(value.cast("double"), F.lit(None))


def finite(value: Column) -> Column:
    """Cast to double and replace NaN and positive or negative infinity with null."""
    number = value.cast("double")
    # Infinity times zero is NaN. Unlike a CASE, this lets Spark evaluate the value only once.
    return F.nanvl(number + number * 0, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional padding, sign and exponent; return null if invalid."""
    text = text.cast("string")
    # Most values are unsigned decimals that need no trimming and are too short to overflow.
    fast_path = F.when(
        text.rlike(r"\A[0-9]{1,99}+(?:\.[0-9]*+)?\z"), text.cast("double")
    )
    return fast_path.when(_matches_pattern(text, _NUMBER), finite(strip(text)))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with optional padding and sign; return null if invalid."""
    return F.when(_matches_pattern(text, _INTEGER), strip(text).try_cast("bigint"))


def coerce_target(text: Column) -> Column:
    """Parse the target. Invalid and missing values mean no transactions, so they become zero."""
    return F.coalesce(parse_number(text), F.lit(0.0))


def missing_to_null(df: DataFrame, keep_empty_text: bool = False) -> DataFrame:
    """Replace NaN and, unless ``keep_empty_text`` is set, empty strings with null in all columns."""
    templates = {
        DoubleType: "nanvl({0}, NULL) AS {0}",
        FloatType: "nanvl({0}, CAST(NULL AS FLOAT)) AS {0}",
        StringType: "{0}" if keep_empty_text else "nullif({0}, '') AS {0}",
    }
    return df.selectExpr(
        *(
            templates.get(type(field.dataType), "{0}").format(quoted(field.name))
            for field in df.schema
        )
    )


def finite_or_zero(name: str) -> Column:
    """Cast a column to double for model input, replacing null, NaN and infinity with zero."""
    cast_expr = f"double({quoted(name)})"
    return F.expr(
        f"CASE WHEN abs({cast_expr}) < double('inf') THEN {cast_expr} ELSE 0D END"
    )
