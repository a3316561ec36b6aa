"""Test scoring with a saved forecaster, using synthetic valid and malformed requests."""

import csv
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelcast.cli import main
from panelcast.plans import refresh_sql, scoring, scoring_sql
from panelcast.plans.forecasting import FEATURES
from panelcast.scoring import jobs, requests
from panelcast.scoring.batches import AMOUNT, score_table
from panelcast.scoring.downloads import read_download_csv
from panelcast.sources.tables import STREAM_SCHEMAS, read_table, create_small_dataframe
from tests import by_hand
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, run_sql

SCORING_ROWS_SCHEMA = (
    f"row_id bigint, batch_id bigint, year_month string, sector string, {AMOUNT} double"
)


def run_scoring(spark, model, tmp_path, df, **options):
    df.write.parquet(str(tmp_path / "in"), mode="overwrite")
    return score_table(
        spark, model, str(tmp_path / "in"), str(tmp_path / "out"), **options
    )


def test_batches_are_scored_independently_using_saved_history(
    spark, next_is_one_more, tmp_path
):
    rows = [
        (1, 1, "2020-10", "a", None),
        (2, 1, "2020-9", "a", float("nan")),
        (3, 2, "2020-07", "a", 500.0),
        (4, 2, "2020-08", "a", None),
        (5, 2, "2020-09", "A", None),
        (6, 3, "2020-09", "a", None),
        (7, 3, "soon", "a", None),
        (8, 4, "2020-09", None, None),
    ]
    result = run_scoring(
        spark,
        next_is_one_more,
        tmp_path,
        create_small_dataframe(spark, rows, SCORING_ROWS_SCHEMA),
    )
    assert_same_rows(
        result.select("row_id", "to_predict", "prediction"),
        [
            (1, True, 1.0),
            (2, True, 81.0),
            (3, False, 61.0),
            (4, True, 501.0),
            (5, True, 1.0),
        ],
    )
    rejected_df = spark.read.json(str(tmp_path / "out" / "rejected"))
    assert_same_rows(rejected_df, [(3, "unreadable year_month"), (4, "null sector")])


def test_only_month_and_sector_are_required(spark, next_is_one_more, tmp_path):
    df = create_small_dataframe(
        spark,
        [("2020-09", " A ", "mine", 3)],
        "year_month string, sector string, month string, amount int",
    )
    result = run_scoring(spark, next_is_one_more, tmp_path, df, clean_sectors=True)
    assert collect_rows(
        result.select("month", "amount", "to_predict", "prediction")
    ) == [("mine", 3, True, 81.0)]
    with pytest.raises(ValueError, match="missing required column: sector"):
        run_scoring(spark, next_is_one_more, tmp_path, df.drop("sector"))


def test_cli_scores_csv_file(spark, next_is_one_more, tmp_path):
    (tmp_path / "in.csv").write_text(
        f"year_month,sector,{AMOUNT}\n202009,a,5\n202010,a,NA\n"
    )
    main(["score", next_is_one_more, str(tmp_path / "in.csv"), str(tmp_path / "out")])
    result = spark.read.parquet(str(tmp_path / "out" / "scored"))
    assert_same_rows(
        result.select("year_month", "prediction"), [("202009", 81.0), ("202010", 6.0)]
    )

    (tmp_path / "in.csv").write_text('"year_month,sector"\n"2020-09,a"\n')
    with pytest.raises(ValueError, match="missing required column: year_month"):
        main(
            ["score", next_is_one_more, str(tmp_path / "in.csv"), str(tmp_path / "out")]
        )


def test_scores_json_envelope(spark, next_is_one_more, tmp_path):
    rows = [
        {"year_month": 202009, "sector": "a", AMOUNT: 5},
        {"year_month": 202010, "sector": "a"},
    ]
    (tmp_path / "in.json").write_text(json.dumps({"rows": rows}, indent=2))
    result = score_table(
        spark, next_is_one_more, str(tmp_path / "in.json"), str(tmp_path / "out")
    )
    assert_same_rows(
        result.select("to_predict", "prediction"), [(False, 81.0), (True, 6.0)]
    )


def test_cli_writes_responses_outcomes_and_previews(spark, next_is_one_more, tmp_path):
    observed_row = {"year_month": "2020-09", "sector": "a", AMOUNT: 5}
    full_year_csv = "".join(f"2021-{month},z\n" for month in range(12, 0, -1))
    bodies = [
        (
            "json",
            json.dumps(
                {"rows": [{"year_month": "2020-10", "sector": "a"}, observed_row]}
            ),
        ),
        ("json", json.dumps({"rows": [observed_row]})),
        ("json", json.dumps({"rows": [{"year_month": "2020-10"}]})),
        ("csv", f'note,sector,year_month,{AMOUNT}\n"x,y",a,2020-09,1e1\n,a,2020-10,\n'),
        ("csv", f"year_month,sector\n{full_year_csv}"),
        ("csv", None),
    ]
    log_rows = [
        (request_id, datetime(2025, 1, 1), *request)
        for request_id, request in enumerate(bodies)
    ]
    duplicated_log_df = create_small_dataframe(
        spark, log_rows * 2, STREAM_SCHEMAS["scoring_requests"]
    )
    duplicated_log_df.write.parquet(str(tmp_path / "log"))
    main(["answer", next_is_one_more, str(tmp_path / "log"), str(tmp_path)])

    lines = [
        json.loads(line)
        for (line,) in collect_rows(spark.read.text(str(tmp_path / "json/responses")))
    ]
    prediction = {"sector": "a", "year_month": "2020-10", "prediction": 6.0}
    assert {line["request_id"]: line["response"] for line in lines} == {
        0: {"n_rows_input": 2, "n_rows_pred": 1, "predictions": [prediction]},
        1: {"n_rows_input": 1, "n_rows_pred": 0, "predictions": []},
        2: {"error": "missing required column: sector"},
    }

    outcomes_df = spark.read.json(str(tmp_path / "csv/outcomes"))
    assert_same_rows(
        outcomes_df.select("request_id", "status", "n_rows_input", "n_rows_pred"),
        [(3, "ok", 2, 1), (4, "ok", 12, 12), (5, "malformed", None, None)],
    )
    assert read_download_csv(spark, str(tmp_path / "csv"), 3) == (
        f'note,sector,year_month,{AMOUNT},prediction\n"x,y",a,2020-09,1e1,81.0\n,a,2020-10,,11.0\n'
    )
    with pytest.raises(ValueError, match="not an accepted upload"):
        read_download_csv(spark, str(tmp_path / "csv"), 5)
    preview_df = spark.read.json(str(tmp_path / "csv/preview")).filter("request_id = 4")
    assert_same_rows(
        preview_df.select("position", "year_month"),
        [(n, f"2021-{n}") for n in range(1, 11)],
    )


def create_requests_df(spark, *bodies):
    log_rows = [
        (request_id, datetime(2025, 1, 1), "csv", body)
        for request_id, body in enumerate(bodies)
    ]
    return create_small_dataframe(spark, log_rows, STREAM_SCHEMAS["scoring_requests"])


def test_standard_csv_reader_finds_uploaded_columns_by_name(
    spark, next_is_one_more, tmp_path
):
    note_csv = 'year_month,sector,note\n2020-09,a," two\nlines, ""é"" "\n2020-09,b\n'
    prediction_csv = "prediction,sector,owner,year_month\nhigh,a,me,2020-09\n"
    jobs.score_csv_uploads(
        create_requests_df(spark, note_csv, prediction_csv, note_csv),
        next_is_one_more,
        str(tmp_path),
    )
    files, records = list(tmp_path.glob("scored/*/*/part-*")), []
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    actual = {
        (record.pop("request_id"), record.pop("position")): record for record in records
    }
    base_record = {"year_month": "2020-09", "sector": "a", "prediction": "81.0"}
    assert len(files) == 2 and len(actual) == 5
    assert (
        actual["0", "1"]
        == actual["2", "1"]
        == base_record | {"note": ' two\nlines, "é" '}
    )
    assert actual["0", "2"] == base_record | {
        "sector": "b",
        "note": "",
        "prediction": "1.0",
    }
    assert actual["1", "1"] == base_record | {"owner": "me"}


def test_files_and_uploads_produce_same_predictions(spark, next_is_one_more, tmp_path):
    monthly_amounts = [
        ("2020-09", "9"),
        ("2020-09", "5"),
        ("2020-10", "12d"),
        ("2020-11", ""),
    ]
    body = f"year_month,sector,{AMOUNT}\n" + "".join(
        f"{m},a,{amount}\n" for m, amount in monthly_amounts
    )
    rows = [
        {"year_month": month, "sector": "a", AMOUNT: amount}
        for month, amount in monthly_amounts
    ]
    (tmp_path / "in.csv").write_text(body)
    (tmp_path / "in.json").write_text(json.dumps({"rows": rows}))
    results = [
        jobs.score_csv_uploads(
            create_requests_df(spark, body), next_is_one_more, f"{tmp_path}/upload"
        )
    ]
    for file_format in ("csv", "json"):
        paths = f"{tmp_path}/in.{file_format}", f"{tmp_path}/{file_format}"
        results.append(score_table(spark, next_is_one_more, *paths))
    months = (month for month, _ in monthly_amounts)
    expected = list(zip(months, (False, False, True, True), (81.0, 10.0, 6.0, 1.0)))
    for result in results:
        assert_same_rows(
            result.select("year_month", "to_predict", "prediction"), expected
        )


def test_downloads_contain_all_uploaded_values_and_row_predictions(spark, data_dir):
    expected = run_sql(refresh_sql.REQUEST_PREDICTIONS, data_dir).to_pylist()
    expected = {
        (row["request_id"], row["record_no"]): row["prediction"] for row in expected
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(scoring.scored_upload_downloads(spark, data_dir))
    }
    log_df = read_table(spark, data_dir, "scoring_requests").filter("kind = 'csv'")
    for request_id, body in set(collect_rows(log_df.select("request_id", "body"))):
        status, request_rows = by_hand.parse_request("csv", body)
        if status != "ok":
            continue
        header, records = by_hand.parse_csv_document(body)
        header += ["prediction"] * ("prediction" not in header)
        sorted_indices = sorted(
            range(len(request_rows)),
            key=lambda i: (request_rows[i][1], by_hand.month(request_rows[i][0])),
        )
        for position, i in enumerate(sorted_indices, 1):
            for col_idx, name in enumerate(header):
                *cell, prediction = actual.pop((request_id, position, col_idx + 1))
                if col_idx == header.index("prediction"):
                    assert cell == [name, None] and prediction is not None
                    assert prediction == pytest.approx(
                        expected.get((request_id, i + 1), prediction)
                    )
                else:
                    assert (*cell, prediction) == (name, records[i][col_idx], None)
    assert not actual


def test_large_log_is_deduplicated_without_shuffling_all_bodies(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(requests, "LARGE_LOG_BYTES", 0)
    statuses_df = scoring.validate_requests(spark, odd_dir)
    assert_matches_sql(statuses_df, scoring_sql.REQUEST_STATUSES, odd_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (scoring.score_json_requests, scoring_sql.JSON_REQUEST_FEATURES),
        (scoring.score_csv_uploads, scoring_sql.UPLOAD_FEATURES),
    ],
    ids=["json", "csv"],
)
def test_boosted_trees_predict_from_expected_features(spark, data_dir, job, sql):
    result = job(spark, data_dir)
    assert_matches_sql(result.drop("prediction"), sql, data_dir)
    assert result.dropna(subset=FEATURES).corr("prediction", "amount_lag1") > 0.9
    assert (
        result.groupBy(FEATURES)
        .agg(F.count_distinct("prediction").alias("n"))
        .filter("n != 1")
        .isEmpty()
    )


def test_responses_contain_ordered_predictions_per_request(spark, data_dir):
    predictions = collect_rows(run_sql(refresh_sql.REQUEST_PREDICTIONS, data_dir))
    predictions.sort(key=lambda row: (row[2], by_hand.month(row[3]), row[1]))
    statuses = run_sql(
        f"FROM ({scoring_sql.REQUEST_STATUSES}) WHERE kind = 'json'", data_dir
    )
    response_rows = scoring.json_responses(spark, data_dir).collect()
    assert_same_rows(
        [r[:2] for r in response_rows],
        collect_rows(statuses.select(["request_id", "status"])),
    )
    for response_row in response_rows:
        response = json.loads(response_row.response)
        if response_row.status != "ok":
            assert list(response) == ["error"] and response_row.n_rows_input is None
            continue
        expected_predictions = [
            {"sector": sector, "year_month": month, "prediction": pytest.approx(value)}
            for request_id, _, sector, month, value in predictions
            if request_id == response_row.request_id
        ]
        assert response == {
            "n_rows_input": response_row.n_rows_input,
            "n_rows_pred": len(expected_predictions),
            "predictions": expected_predictions,
        }
