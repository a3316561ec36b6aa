"""Normalize the names and values of a source table's key columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField

from panelcast.functions.dates import normalize_month, normalize_year
from panelcast.functions.headers import KEY_NAMES, find_column
from panelcast.functions.numbers import missing_to_null
from panelcast.functions.text import WHITE_SPACE, column, normalize_sector


def strip_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    names = [name.strip(WHITE_SPACE) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def clean_key(key: str, field: StructField, month_format: str | None = None) -> Column:
    """Normalize a column according to the key it holds. Cities are only cast to string."""
    raw = column(field.name)
    if key == "month":
        return normalize_month(raw, field.dataType, month_format)
    if key == "year":
        return normalize_year(raw)
    return normalize_sector(raw) if key == "sector" else raw.cast("string")


def canonicalize_keys(
    df: DataFrame,
    month_format: str | None = None,
    key_names: Mapping[str, Sequence[str]] = KEY_NAMES,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Detect, normalize and rename any month, year, sector and city columns.

    Column order is preserved. NaN and empty strings become null in all columns.

    Args:
        month_format: A strftime format such as ``%Y/%m``; by default any common format is parsed.
        key_names: Candidate column names for each key.
        keep_empty_text: Preserve empty strings, for non-CSV sources where empty and null differ.
    """
    df = missing_to_null(strip_headers(df), keep_empty_text)
    key_by_column = {
        find_column(df.columns, names): key for key, names in key_names.items()
    }
    key_by_column.pop(None, None)
    cleaned_columns = {
        name: clean_key(key, df.schema[name], month_format)
        for name, key in key_by_column.items()
    }
    return df.withColumns(cleaned_columns).toDF(
        *(key_by_column.get(name, name) for name in df.columns)
    )
