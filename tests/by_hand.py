"""Pure-Python reference implementations used to verify the Spark jobs."""

import calendar
import json
import math
import re
from datetime import date, datetime

from panelcast.functions.text import WHITE_SPACE

AMOUNT_COL = "amount_new_house_transactions"
NULL_MARKERS = {"", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}
KEY_ALIASES = {
    "month": ["month", "date"],
    "year": ["year", "data_year", "city_indicator_data_year", "stat_year"],
    "sector": ["sector", "sector_id"],
    "city": ["city", "city_id", "city_name"],
}
GRAINS = [
    ("month", "sector"),
    ("month",),
    ("year", "sector"),
    ("year",),
    ("sector",),
    ("city",),
]
MONTH_NAMES = [name.lower() for name in calendar.month_abbr]


def month(raw):
    text = (raw or "").strip(WHITE_SPACE)
    patterns = [
        r"(\d{4})[-/](\d\d?)",
        r"(\d{4})(\d\d)",
        r"(\d{4})[- ]([A-Za-z]{3})",
        r"(\d{4})-(\d\d?)-(\d\d?)",
        r"(\d{4})/(\d\d?)/(\d\d?)",
        r"(\d{4})-(\d\d?)-(\d\d?) (\d\d):(\d\d):(\d\d)",
    ]
    for pattern in patterns:
        if match := re.fullmatch(pattern, text, re.ASCII):
            try:
                parts = [
                    int(p) if p.isdigit() else MONTH_NAMES.index(p.lower())
                    for p in match.groups()
                ]
                parsed = datetime(*(parts if len(parts) > 2 else [*parts, 1]))
            except ValueError:
                return None
            return (
                date(parsed.year, parsed.month, 1)
                if 1678 <= parsed.year <= 2261
                else None
            )
    return None


def year(raw):
    digits = re.match("[0-9]*", (raw or "").strip(WHITE_SPACE)).group()
    return int(digits) if len(digits) == 4 and 1678 <= int(digits) <= 2261 else None


def sector(raw):
    return (raw or "").strip(WHITE_SPACE).lower() or None


def number(raw):
    text = (raw or "").strip(WHITE_SPACE)
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value if math.isfinite(value) and set(text) <= set("0123456789+-.eE") else None
    )


def parse_csv_document(text):
    """Return the header and the records padded to its width, or None if the CSV is malformed."""
    text = (text or "").removeprefix("\N{BYTE ORDER MARK}")
    rows, row, field, pos, line_start, field_start = [], [], "", 0, 0, 0
    while pos <= len(text):
        if pos == field_start and text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos >= len(text):
                    return None
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        elif pos == len(text) or text.startswith(("\n", "\r\n"), pos):
            if pos > line_start:
                rows.append([*row, field])
            pos += 2 if text.startswith("\r", pos) else 1
            row, field, line_start, field_start = [], "", pos, pos
        elif text[pos] == ",":
            row, field, pos, field_start = [*row, field], "", pos + 1, pos + 1
        else:
            field, pos = field + text[pos], pos + 1
    if not rows or max(map(len, rows)) > len(rows[0]):
        return None
    header, *records = rows
    padded = (record + [""] * (len(header) - len(record)) for record in records)
    return header, [
        [None if field in NULL_MARKERS else field for field in record]
        for record in padded
    ]


def parse_request(body_format, body):
    """A request's status, and its records as year_month, sector and amount."""
    raw_rows = columns = None
    if body_format == "csv" and (document := parse_csv_document(body)):
        columns, records = document
        raw_rows = [dict(reversed(list(zip(columns, record)))) for record in records]
    elif body_format == "json":
        try:
            payload = json.loads(body or "", parse_constant=int)
        except ValueError:
            payload = None
        rows = payload.get("rows") if isinstance(payload, dict) else None
        if isinstance(rows, list) and all(isinstance(row, dict) for row in rows):
            raw_rows, columns = rows, {name for row in rows for name in row}
    if raw_rows is None:
        return "malformed", []

    def as_str(value):
        return value if isinstance(value, str) else None

    records = [
        (
            as_str(row.get("year_month")),
            as_str(row.get("sector")),
            number(str(row.get(AMOUNT_COL))),
        )
        for row in raw_rows
    ]
    for name in ("year_month", "sector"):
        if name not in columns:
            return f"missing_{name}", records
    is_valid = records and all(
        month(period) and sector_id is not None for period, sector_id, _ in records
    )
    return "ok" if is_valid else "bad_rows", records


def _find_column_index(header, candidates):
    for candidate in candidates:
        for idx in reversed(range(len(header))):
            if header[idx].lower() == candidate:
                return idx
    return None


def _parse_keyed_table(content):
    """Parse a CSV file, normalize its key columns and return (header, records, key indices)."""
    if not (document := parse_csv_document(content)):
        return None
    header = [name.strip(WHITE_SPACE) for name in document[0]]
    records = document[1]
    keys = {
        key: idx
        for key, aliases in KEY_ALIASES.items()
        if (idx := _find_column_index(header, aliases)) is not None
    }
    for key, idx in keys.items():
        header[idx] = key
        for record in records:
            record[idx] = {
                "month": month,
                "year": year,
                "sector": sector,
            }.get(
                key, lambda v: v
            )(record[idx])
    return header, records, keys


def build_folder_table(files, exclude=("old_prices.csv",)):
    """Join a folder's CSV files, given as {file name: content}. Return (status, header, rows)."""
    tables = {
        name: table
        for name, content in sorted(files.items())
        if name.endswith(".csv") and "/" not in name and name not in exclude
        if (table := _parse_keyed_table(content))
    }
    if "new_house_transactions.csv" not in tables:
        return "no_main", None, None
    columns, records, keys = tables.pop("new_house_transactions.csv")
    target_aliases = [
        f"amount_{of}new_house_transaction{s}" for of in ("", "of_") for s in ("s", "")
    ]
    fuzzy_matches = [
        idx
        for idx, name in enumerate(columns)
        if all(
            word in name.lower().replace(" ", "")
            for word in ("amount", "new", "house", "trans")
        )
    ]
    target_idx = _find_column_index(columns, target_aliases)
    keys["target"] = (
        target_idx if target_idx is not None else next(iter(fuzzy_matches), None)
    )
    for required in ("month", "sector", "target"):
        if keys.get(required) is None:
            return f"no_{required}", None, None

    observations = [
        (r[keys["month"]], r[keys["sector"]], number(r[keys["target"]]) or 0.0)
        for r in records
    ]
    header = ["month", "sector", "year", columns[keys["target"]]]
    rows = [
        [period, sector_id, period.year, amount]
        for period in {obs[0] for obs in observations} - {None}
        for sector_id in {obs[1] for obs in observations} - {None}
        for amount in [obs[2] for obs in observations if obs[:2] == (period, sector_id)]
        or [0.0]
    ]

    def left_join(suffix, columns, records, join_keys):
        nonlocal rows
        value_indices = [
            idx for idx in range(len(columns)) if idx not in join_keys.values()
        ]
        lookup = {}
        for record in records:
            key = tuple(record[idx] for idx in join_keys.values())
            if None not in key:
                lookup.setdefault(key, []).append(
                    [record[idx] for idx in value_indices]
                )
        left_indices = [header.index(key) for key in join_keys]
        rows = [
            row + values
            for row in rows
            for values in lookup.get(
                tuple(row[idx] for idx in left_indices), [[None] * len(value_indices)]
            )
        ]
        for idx in value_indices:
            name = columns[idx]
            while name.lower() in [existing.lower() for existing in header]:
                name += f"_{suffix}"
            header.append(name)

    bridge_tables = [
        table for table in tables.values() if {"sector", "city"} <= set(table[2])
    ]
    pairs = {
        (r[keys["sector"]], r[keys["city"]])
        for _, records, keys in bridge_tables
        for r in records
    }
    for name, (columns, records, keys) in tables.items():
        grain = next((grain for grain in GRAINS if set(grain) <= set(keys)), None)
        if grain is None or (grain == ("city",) and not bridge_tables):
            continue
        if grain == ("city",) and "city" not in header:
            left_join(
                "",
                ["sector", "city"],
                [pair for pair in pairs if None not in pair],
                {"sector": 0},
            )
        left_join(
            name.removesuffix(".csv"),
            columns,
            records,
            {key: keys[key] for key in grain},
        )
    return "ok", header, rows
