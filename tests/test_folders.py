"""Tests for building training tables from folders of CSV files. The data defects are synthetic."""

import json
import random
from contextlib import nullcontext
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from panelcast.cli import main
from panelcast.ml.local_models import LocalForecasters
from panelcast.operators import skew
from panelcast.operators.folder_output import (
    export_folder_tables,
    read_folder_table,
    write_folder_tables,
)
from panelcast.operators.folder_tables import merge_folders
from panelcast.plans import deliveries
from panelcast.sources.csv_files import (
    MAIN_FILE,
    UnreadableCsvError,
    read_csv,
    read_deliveries,
)
from panelcast.sources.csv_records import read_records
from panelcast.sources.tables import read_table, create_small_dataframe
from tests import by_hand
from tests.support import assert_same_rows, collect_rows, session_settings

BOM = "\N{BYTE ORDER MARK}"
MAIN_CSV = (
    " Date ,Sector_ID,Amount New House Trans\n2021-11,A,5\n2021-11,007,x\n2022-01,a,7\n"
)
OFFICE_FILES = {
    MAIN_FILE: MAIN_CSV,
    ".dotted.csv": "year,dotted\n2021,yes\n",
    "_scored.csv": "sector,scored\n007,12\n",
    "a_sales.csv": "month,sector,price\r\n2021/11,a,1.5\r\n202201,007,NA\r\n",
    "b_index.csv": "date,year,Price\n2022-01-15,2022.0,8\n",
    "c_plan.csv": "stat_year,sector_id,quota\n2021, A ,3\n",
    "d_macro.csv": f"{BOM}data_year,gdp,spend,blank\n2021,1,2,\n2022,3,4,\n2022,3,,\n",
    "e_places [1].csv": 'sector,city_name,remark\na,Ulm,"two\nlines, ""old"""\n',
    "f_city.csv": "city,population\nUlm,120\n,9\n",
    "g_notes.csv": "note\nunchecked\n",
    "h_empty.csv": "",
    "i_torn.csv": "month,visits\n2021-11,1,2\n",
    "old_prices.csv": "month,stale\n2021-11,1\n",
    "readme.txt": "month,ignored\n2021-11,1\n",
    "archive/land.csv": "month,ignored\n2021-11,1\n",
}
FOLDERS = {
    "office": OFFICE_FILES,
    "bridged": {
        MAIN_FILE: MAIN_CSV,
        "cities.csv": "city,size\nUlm,1\nUlm,2\nOrv,3\n",
        "places.csv": "sector,city\na,Ulm\na,Orv\n007,\n",
        "towns.csv": "size,city_id\n4,Orv\n",
    },
    "many of one grain": {
        MAIN_FILE: MAIN_CSV,
        **{
            f"{n}.csv": f"sector,v,v_3\na,{n},\n" + f"007,{n},1\n" * (n % 3)
            for n in range(7)
        },
    },
    "city by year": {
        MAIN_FILE: MAIN_CSV,
        "a.csv": "year,city\n2021,Ulm\n",
        "b.csv": "city,size\nUlm,1\n",
    },
    "keys only": {
        MAIN_FILE: MAIN_CSV,
        "a.csv": "sector\na\na\n",
        "b.csv": "Year,x,X,year\n1,2,3,2021",
    },
    "unnamed columns": {
        MAIN_FILE: MAIN_CSV,
        "a.csv": "year" + "," * 60,
        "b.csv": "sector" + "," * 60,
    },
    "no records": {
        MAIN_FILE: "month,sector,amount_new_house_transactions",
        "a.csv": "year,x",
    },
    "no target": {MAIN_FILE: "month,sector,turnover\n2021-11,a,1\n"},
    "no main": {"a.csv": "year,x\n2021,1\n"},
}


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("deliveries")
    for folder, files in FOLDERS.items():
        for name, content in files.items():
            (root / folder / name).parent.mkdir(parents=True, exist_ok=True)
            (root / folder / name).write_bytes(content.encode())
    return root


def build_expected_report(folders):
    for folder, files in folders.items():
        status, header, rows = by_hand.build_folder_table(files)
        if status != "ok":
            yield folder, status, None, None, None, None, None
            continue
        null_count = sum(row.count(None) for row in rows)
        total_amount = sum((row[3] for row in rows), 0.0)
        yield folder, status, len(rows), len(header), ",".join(
            header
        ), null_count, total_amount


def stringify_side_columns(rows):
    return [
        [*row[:4], *(None if value is None else str(value) for value in row[4:])]
        for row in rows
    ]


def read_delivered_folders(spark, data_dir: str) -> dict[str, dict[str, str]]:
    folders = {}
    for _, folder, name, content in collect_rows(
        read_table(spark, data_dir, "csv_files")
    ):
        folders.setdefault(folder, {})[name] = content
    return folders


def create_files_df(spark, folders):
    files = [
        (folder, *file) for folder, files in folders.items() for file in files.items()
    ]
    schema = "file_id bigint, folder string, file_name string, content string"
    return create_small_dataframe(
        spark, [(file_id, *file) for file_id, file in enumerate(files)], schema
    )


def typed(value, data_type: str):
    convert = {"bigint": int, "double": float}.get(data_type)
    return convert(value) if convert and value is not None else value


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_bulk_build_matches_per_folder_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = build_expected_report(read_delivered_folders(spark, data_dir))
    assert_same_rows(deliveries.build_folder_tables(spark, data_dir), expected)


def test_export_preserves_values_and_types(spark, odd_dir):
    cells = collect_rows(deliveries.export_folder_tables(spark, odd_dir))
    types = {(cell[0], cell[3]): cell[5] for cell in cells}
    expected = []
    for folder, files in read_delivered_folders(spark, odd_dir).items():
        _, header, rows = by_hand.build_folder_table(files)
        for row in rows or ():
            for position in range(4, len(header) + 1):
                column_type = types[folder, position]
                value = typed(row[position - 1], column_type)
                typed_values = [
                    value if column_type == dtype else None
                    for dtype in ("bigint", "double", "string")
                ]
                expected.append(
                    (
                        folder,
                        *row[:2],
                        position,
                        header[position - 1],
                        column_type,
                        *typed_values,
                    )
                )
    assert set(types.values()) == {"bigint", "double", "string"}
    assert_same_rows(cells, expected)


def test_hot_key_in_skewed_folder_is_salted_in_both_joins(spark, tmp_path, monkeypatch):
    skewed_files = {
        MAIN_FILE: MAIN_CSV,
        "a.csv": "sector,u\na,1\na,2\nelsewhere,3\n",
        "b.csv": "sector,v\n007,0\n" + "".join(f"a,{n % 50}\n" for n in range(200)),
    }
    salted_keys, find_hot_keys = [], skew._hot_keys

    def spy(rows, keys, shard_rows):
        hot_keys = find_hot_keys(rows, keys, shard_rows)
        salted_keys.extend([keys[1]] * (hot_keys is not None))
        return hot_keys

    monkeypatch.setattr(skew, "_hot_keys", spy)
    tables = merge_folders(
        create_files_df(spark, {"hot": skewed_files, "calm": FOLDERS["bridged"]}),
        shard_rows=20,
    )
    write_folder_tables(tables, str(tmp_path))
    assert salted_keys == ["grain", "sector"]
    written_rows = collect_rows(read_folder_table(spark, str(tmp_path), "hot"))
    assert_same_rows(
        stringify_side_columns(written_rows),
        stringify_side_columns(by_hand.build_folder_table(skewed_files)[2]),
    )


def compute_expected_forecasts(folder: str, files: dict[str, str]):
    _, _, rows = by_hand.build_folder_table({MAIN_FILE: files.get(MAIN_FILE)})
    if not rows:
        return
    amounts = pd.DataFrame(rows).groupby([0, 1])[3].max().unstack()
    lagged = pd.DataFrame([*amounts.to_numpy(), amounts.to_numpy()[0]]).shift()
    features = [
        lagged,
        lagged.shift(2),
        *(sum(map(lagged.shift, range(n))) / n for n in (3, 6)),
    ]
    x = np.nan_to_num(np.stack(features, axis=-1))
    y = amounts.to_numpy()

    def predict(train_months: int):
        x_train = x[:train_months].reshape(-1, 4)
        y_train = y[:train_months].ravel()
        weights = np.linalg.lstsq(
            x_train - x_train.mean(0), y_train - y_train.mean(), 1e-11
        )[0]
        return (x[train_months] - x_train.mean(0)) @ weights + y_train.mean()

    holdout_rmse = (
        float(np.sqrt(np.mean((predict(len(y) - 1) - y[-1]) ** 2)))
        if len(y) > 1
        else None
    )
    month = (amounts.index[-1] + pd.offsets.MonthBegin()).date()
    for sector, prediction in zip(amounts.columns, predict(len(y)).tolist()):
        yield folder, sector, month, prediction, y.size, holdout_rmse


def test_forecasts_match_per_folder_reference(spark, data_dir):
    folders = read_delivered_folders(spark, data_dir).items()
    expected = [
        row
        for folder, files in folders
        for row in compute_expected_forecasts(folder, files)
    ]
    assert_same_rows(deliveries.folder_forecasts(spark, data_dir), expected, 1e-6)


def test_failed_folders_are_reported_and_remaining_models_load(spark, tmp_path):
    header = "month,sector,amount_new_house_transactions\n"
    main_csvs = {
        "two months": MAIN_CSV,
        "one row": f"{header}2021-01,a,4\n2021-01,a,6\n",
        "empty": f"{header}soon,a,1\n",
        "huge": f"{header}2021-01,a,1e308\n2021-02,a,1e308\n",
        "torn": '"',
    }
    for folder, content in main_csvs.items():
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / MAIN_FILE).write_text(content)
    main(["forecast-all", str(tmp_path / "in"), output_dir := str(tmp_path / "out")])
    expected = [
        row
        for f in list(main_csvs)[:2]
        for row in compute_expected_forecasts(f, {MAIN_FILE: main_csvs[f]})
    ]
    assert_same_rows(spark.read.parquet(f"{output_dir}/forecasts"), expected)
    expected_failures = [
        ("empty", "no_rows"),
        ("huge", "overflow"),
        ("torn", "no_main"),
    ]
    assert_same_rows(spark.read.json(f"{output_dir}/problems"), expected_failures)
    forecast_df = LocalForecasters.load(spark, output_dir).of("two months").forecast()
    assert_same_rows(
        forecast_df.select("sector", "month", "prediction"),
        [r[1:4] for r in expected[:2]],
    )


def test_tables_and_problem_report_round_trip(spark, root, tmp_path):
    tables = merge_folders(
        read_deliveries(spark, str(root)), exclude=["old_prices.csv"]
    )
    assert_same_rows(
        write_folder_tables(tables, str(tmp_path)), build_expected_report(FOLDERS)
    )

    export_folder_tables(spark, str(tmp_path), file_bytes=150)
    for folder in ("office", "bridged", "many of one grain", "no records"):
        _, header, rows = by_hand.build_folder_table(FOLDERS[folder])
        written_df = read_folder_table(spark, str(tmp_path), folder)
        assert written_df.columns == header
        types = [data_type for _, data_type in written_df.dtypes]
        assert_same_rows(written_df, [map(typed, row, types) for row in rows])
        if folder == "office":
            checked_columns = (
                "dotted",
                "scored",
                "price",
                "year_b_index",
                "blank",
                "city",
            )
            expected = ["string", "bigint", "double", "bigint", "double", "string"]
            assert [types[header.index(name)] for name in checked_columns] == expected

        files = (tmp_path / "csv" / f"folder={folder}").glob("*/part-*")
        parts = [by_hand.parse_csv_document(path.read_text("utf-8")) for path in files]
        assert {tuple(part_header) for part_header, _ in parts} == {tuple(header)}
        string_rows = [
            [*map(str, row[:4]), *row[4:]] for row in stringify_side_columns(rows)
        ]
        assert_same_rows(
            [record for _, records in parts for record in records], string_rows
        )
    with pytest.raises(ValueError, match="no_target"):
        read_folder_table(spark, str(tmp_path), "no target")

    assert_same_rows(
        spark.read.json(str(tmp_path / "problems")).select(
            "folder", "file_name", "reason"
        ),
        [
            ("office", "g_notes.csv", "no_key"),
            ("office", "h_empty.csv", "unreadable"),
            ("office", "i_torn.csv", "unreadable"),
            ("office", "old_prices.csv", "excluded"),
            ("office", "readme.txt", "ignored"),
            ("office", "archive/land.csv", "ignored"),
            ("city by year", "b.csv", "no_bridge"),
            ("no target", None, "no_target"),
            ("no main", None, "no_main"),
        ],
    )


@pytest.mark.parametrize(
    "records",
    [
        '1,"cut off',
        '1,"a ""b"""\n2,"cut\noff\n3,4\n',
        '1,5" pipe\n2,"cut off\n',
        '1,5" pipe\n',
        '1,"\n""\n","\n"\n',
        '1,"\n""\n","\n',
    ],
)
def test_rejects_file_iff_quoted_field_is_unterminated(spark, tmp_path, records):
    content = f'{BOM}"a,",b,c\n{records}'
    (tmp_path / "file.csv").write_bytes(content.encode())
    with (
        nullcontext()
        if by_hand.parse_csv_document(content)
        else pytest.raises(UnreadableCsvError)
    ):
        assert read_csv(spark, str(tmp_path / "file.csv")).columns == ["a,", "b", "c"]


@pytest.mark.parametrize("record", ["a,1,,LOST", "a,1,", '"a\n",1,,'])
def test_rejects_record_with_more_fields_than_header(spark, tmp_path, record):
    (tmp_path / "file.csv").write_text(f"sector,v\n{record}\n")
    with pytest.raises(UnreadableCsvError, match="longer"):
        read_csv(spark, str(tmp_path / "file.csv"))


@pytest.mark.parametrize("line_breaks", [False, True])
def test_multi_split_read_matches_reference_parser(spark, tmp_path, line_breaks):
    fields = ["a", "", " b ", '5" pipe', '"x,y"', '"""q"""', '"a"b', "c\rd", "é\\"]
    long_field = '"' + 'line, ""quoted""\n\nplain\r\n' * 200 + '"'
    fields += ['"\n"', '"x\r\n""\n"",y"', '",\n"'] * line_breaks
    rng = random.Random(1)
    lines = [",".join(rng.choices(fields, k=rng.randint(0, 3))) for _ in range(1500)]
    lines.insert(700, long_field * line_breaks)
    content = f'{BOM}\n"a",b,c\n' + "".join(
        line + rng.choice(["\n", "\r\n"]) for line in lines
    )
    (tmp_path / "file.csv").write_bytes(content.encode())

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        records = read_records(spark, str(tmp_path / "file.csv"))
    assert records.rows.select("place.split").distinct().count() > 5
    rows = collect_rows(records.rows.orderBy("place").select("fields"))
    padded_rows = [
        [field or None for field in [*fields, "", ""][:3]] for (fields,) in rows
    ]
    assert (records.header, padded_rows) == by_hand.parse_csv_document(content)


def test_cli_build_and_build_all(spark, root, tmp_path, capsys):
    options = ["--exclude", "old_prices.csv", "--on-duplicate", "most_complete"]
    main(["build", str(root / "office"), "--output", str(tmp_path / "one"), *options])
    assert "Amount New House Trans" in capsys.readouterr().out
    ordered_df = read_csv(spark, str(tmp_path / "one"), place_column="place").orderBy(
        "place"
    )
    written_df = ordered_df.select("month", "sector", "spend")
    monthly_spend = [(date(2021, 11, 1), 2), (date(2022, 1, 1), 4)]
    assert collect_rows(written_df) == [
        (str(m), sector, spend) for m, spend in monthly_spend for sector in ("007", "a")
    ]

    main(["build-all", str(root), str(tmp_path / "all"), "--month-format", "%Y/%m"])
    assert "no_target" in capsys.readouterr().out
    office_df = read_folder_table(spark, str(tmp_path / "all"), "office")
    assert collect_rows(office_df.selectExpr("max(price)", "max(Price_b_index)")) == [
        (1.5, None)
    ]
