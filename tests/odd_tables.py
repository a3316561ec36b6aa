"""Generate a copy of the sample tables with synthetic data quality issues.

The copy has nulls in every nullable column, NaN and infinite values, duplicate rows, key skew
(a third of the rows on one hot key), shuffled row order, and multiple files per table.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.sources.tables import MAIN_TABLE, SIDE_TABLES

TABLES = (
    MAIN_TABLE,
    *SIDE_TABLES,
    "resale_deals",
    "scoring_rows",
    "scoring_requests",
    "csv_files",
    "orders",
)
UNIQUE_COLUMNS = {"row_id", "file_id", "o_orderkey"}
NON_NULL_COLUMNS = UNIQUE_COLUMNS | {
    "batch_id",
    "request_id",
    "received_at",
    "kind",
    "folder",
    "file_name",
}
HOT_KEYS = {
    "land_transactions": {"sector": "central 1"},
    "resale_deals": {"sector_id": "central 1"},
    "sector_poi": {"city": "Hot City"},
    "orders": {"o_custkey": 1},
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for name in TABLES:
        rng = random.Random(name)
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(HOT_KEYS.get(name, {}))
            for field in table.schema:
                if field.name not in NON_NULL_COLUMNS and rng.random() < 0.02:
                    special_values = [None, float("nan"), float("inf"), float("-inf")]
                    row[field.name] = (
                        rng.choice(special_values)
                        if field.type == pa.float64()
                        else None
                    )
        if not UNIQUE_COLUMNS & set(table.schema.names):
            rows += rng.choices(rows, k=len(rows) // 10 + 1)
        rng.shuffle(rows)

        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"{part}.parquet",
            )
