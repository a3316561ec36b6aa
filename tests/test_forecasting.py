from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from panelcast.cli import main
from panelcast.functions.dates import detect_month
from panelcast.ml import validation
from panelcast.ml.forecaster import Forecaster
from panelcast.ml.linear import LeastSquares
from panelcast.ml.trees import Boosting, Forest, TrainingSet
from panelcast.operators.features import Recipe
from panelcast.plans import features_sql, forecasting, panel_sql
from panelcast.plans.features import HOLDOUT_START
from panelcast.plans.forecasting import FEATURES
from panelcast.scoring.batches import AMOUNT
from panelcast.sources.tables import (
    MAIN_TABLE,
    SIDE_TABLES,
    read_table,
    create_small_dataframe,
    table_path,
)
from tests.support import assert_same_rows, month_from_offset, run_sql

CELL_KEYS = ["month", "sector"]


@pytest.fixture(scope="module")
def filled(data_dir) -> pd.DataFrame:
    return run_sql(features_sql.ZERO_FILLED_FEATURES, data_dir).to_pandas()


def split(pdf, start=HOLDOUT_START, end=date.max):
    return pdf[pdf.month < start], pdf[(pdf.month >= start) & (pdf.month <= end)]


def rmse(predictions, pdf) -> float:
    return float(np.sqrt(np.mean((predictions - pdf.amount) ** 2)))


def compute_linear_rmse(train, test, features) -> float:
    def build_design_matrix(pdf):
        return np.column_stack([np.ones(len(pdf)), pdf[features].to_numpy(float)])

    weights, *_ = np.linalg.lstsq(build_design_matrix(train), train.amount)
    return rmse(build_design_matrix(test) @ weights, test)


def mean_rmse(train, test) -> float:
    """Return the test RMSE of a baseline that always predicts the training mean."""
    return rmse(train.amount.mean(), test)


def create_synthetic_df(spark, num_rows=20_000):
    """Create data with a step in ``signal``, plus noise (with NaN/inf), constant and null columns."""
    row_id = F.col("id")
    signal = (row_id * 7919 % 1000).cast("double")
    return spark.range(num_rows).select(
        signal.alias("signal"),
        F.when(row_id % 9 == 0, float("nan"))
        .when(row_id % 9 == 1, float("inf"))
        .otherwise(row_id % 13)
        .alias("noise"),
        F.lit(0.1).alias("constant"),
        F.lit(None).cast("double").alias("empty"),
        (F.when(signal > 600, 100.0).otherwise(0.0) + signal / 100).alias("amount"),
    )


SYNTHETIC_FEATURES = ["signal", "noise", "constant", "empty"]


@pytest.mark.parametrize("learner", [LeastSquares(), Forest(), Boosting()])
def test_fit_rejects_empty_input(spark, learner):
    with pytest.raises(ValueError, match="no rows"):
        learner.fit(create_synthetic_df(spark, 0), SYNTHETIC_FEATURES, "amount")


def test_training_set_keeps_all_rows_with_one_partition_per_core(spark):
    df = create_synthetic_df(spark)
    training_set = TrainingSet.prepare(df, SYNTHETIC_FEATURES, "amount")
    points_df = training_set.only(["signal"]).points
    assert_same_rows(
        points_df.select(vector_to_array(F.col("_features"))[0], "label"),
        df.select("signal", "amount"),
    )
    num_partitions = (
        training_set.points.select(F.spark_partition_id()).distinct().count()
    )
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_folds_are_consecutive_and_end_with_the_last_month(spark):
    months = [month_from_offset(n) for n in range(14)]
    test_ranges = [
        (months.index(f.test_start), months.index(f.test_end))
        for f in validation.make_expanding_folds(months, 3)
    ]
    assert test_ranges == [(5, 7), (8, 10), (11, 13)]
    assert validation.make_expanding_folds(months[:3], 3) == []
    assert (
        validation.assign_folds(
            create_small_dataframe(spark, list(zip(months)), "month date"), []
        ).count()
        == 0
    )


def test_recursive_forecast_with_custom_feature_spec(spark):
    rows = [
        (month_from_offset(n), sector, start + 2.0 * n)
        for n in range(9)
        for sector, start in (("a", 1), ("b", 50))
    ]
    panel_df = create_small_dataframe(
        spark, rows, "month date, sector string, amount double"
    )
    spec = Recipe("amount", lags=(), windows=2, statistics="max")
    forecast_df = Forecaster.fit(
        panel_df, LeastSquares(), spec, "drop_warmup"
    ).forecast(3)
    assert_same_rows(
        forecast_df.select("sector", "month", "prediction"),
        [
            (sector, month_from_offset(n), start + 2.0 * n)
            for n in (9, 10, 11)
            for sector, start in (("a", 1), ("b", 50))
        ],
    )


@pytest.mark.parametrize(
    "job", [forecasting.forest_forecast, forecasting.boosted_forecast]
)
def test_tree_forecasts_beat_mean_baseline_on_holdout(spark, data_dir, filled, job):
    train, test = split(filled)
    result = job(spark, data_dir).toPandas()
    assert_same_rows(
        result[[*CELL_KEYS, "amount"]].values, test[[*CELL_KEYS, "amount"]].values
    )
    assert rmse(result.prediction, result) < 0.5 * mean_rmse(train, test)


def test_model_comparison_ranks_six_models_on_same_test_set(spark, data_dir, filled):
    train, test = split(filled)
    train_by_policy = {
        "fill_zero": train,
        "drop_warmup": train[train.month >= sorted(set(train.month))[6]],
    }
    leaderboard = (
        forecasting.model_comparison(spark, data_dir).toPandas().sort_values("place")
    )
    assert (
        list(leaderboard.place) == [1, 2, 3, 4, 5, 6]
        and leaderboard.rmse.is_monotonic_increasing
    )
    for entry in leaderboard.itertuples():
        assert (entry.n_train, entry.n_test) == (
            len(train_by_policy[entry.policy]),
            len(test),
        )
        assert entry.mae <= entry.rmse < 0.5 * mean_rmse(train, test)
        if entry.model == "linear":
            assert entry.rmse == pytest.approx(
                compute_linear_rmse(train_by_policy[entry.policy], test, FEATURES)
            )


def test_baseline_predicts_every_row_from_side_columns(spark, odd_dir):
    result = forecasting.baseline_side_columns(spark, odd_dir).toPandas()
    assert len(result) == run_sql(panel_sql.SERIES_PANEL, odd_dir).num_rows
    assert np.isfinite(result.prediction).all()
    train, _ = split(result)
    assert not train.is_holdout.any()
    assert rmse(train.prediction, train) < mean_rmse(train, train)


@pytest.mark.parametrize(
    "job", [forecasting.baseline_side_columns, forecasting.forest_forecast]
)
def test_holdout_targets_do_not_leak_into_training(spark, data_dir, tmp_path, job):
    for name in SIDE_TABLES:
        (tmp_path / f"{name}.parquet").symlink_to(table_path(data_dir, name))
    is_holdout = detect_month(F.col("month")) >= HOLDOUT_START
    main_df = read_table(spark, data_dir, MAIN_TABLE)
    modified_df = main_df.withColumn(
        AMOUNT, F.when(is_holdout, "1").otherwise(F.col(AMOUNT))
    )
    modified_df.repartition(3).write.parquet(table_path(str(tmp_path), MAIN_TABLE))

    def get_predictions(input_dir: str):
        return (
            job(spark, input_dir).where(F.col("month") <= HOLDOUT_START).drop("amount")
        )

    assert_same_rows(get_predictions(str(tmp_path)), get_predictions(data_dir))


def test_history_features_dominate_feature_importance(spark, data_dir):
    ranking = (
        forecasting.feature_importance(spark, data_dir).toPandas().set_index("feature")
    )
    assert sorted(ranking.place) == list(range(1, 94))
    assert (
        ranking.importance.sum() == pytest.approx(1) and ranking.importance.min() == 0
    )
    assert ranking.place.idxmin() in FEATURES
    assert ranking.importance[ranking.family == "history"].sum() > 0.8


def test_feature_elimination_matches_brute_force_refit(spark, data_dir, filled):
    side_features = run_sql(panel_sql.UNIQUE_TRAINING_TABLE, data_dir).to_pandas()
    remaining = [*FEATURES, *forecasting.CANDIDATE_SIDE_COLUMNS]
    train, test = split(
        filled.merge(
            side_features[[*CELL_KEYS, *forecasting.CANDIDATE_SIDE_COLUMNS]]
        ).fillna(0)
    )
    expected = []
    for step in range(1, 10):
        train_rmse, removed = min(
            (
                compute_linear_rmse(
                    train, train, [n for n in remaining if n != candidate]
                ),
                candidate,
            )
            for candidate in remaining
        )
        remaining.remove(removed)
        expected.append(
            (
                step,
                removed,
                len(remaining),
                train_rmse,
                compute_linear_rmse(train, test, remaining),
            )
        )
    assert_same_rows(forecasting.feature_elimination(spark, data_dir), expected)


def test_feature_spec_search_matches_brute_force_refit(spark, data_dir, filled):
    pdf = filled.sort_values("month")
    amounts = pdf.groupby("sector").amount
    pdf["amount_lag12"] = amounts.shift(12).fillna(0)
    pdf["amount_rollmean12_s1_mp12"] = amounts.transform(
        lambda a: a.shift().rolling(12).mean()
    ).fillna(0)
    folds = [
        split(pdf, f.test_start, f.test_end)
        for f in validation.make_expanding_folds(sorted(set(pdf.month)), 5)
    ]
    cv_results = sorted(
        (
            float(
                np.mean(
                    [compute_linear_rmse(*fold, spec.feature_names) for fold in folds]
                )
            ),
            name,
            len(spec.feature_names),
        )
        for name, spec in forecasting.CANDIDATE_FEATURE_SPECS.items()
    )
    expected = [
        (name, num_features, cv_rmse, rank)
        for rank, (cv_rmse, name, num_features) in enumerate(cv_results, 1)
    ]
    assert_same_rows(forecasting.feature_recipe_search(spark, data_dir), expected)


def test_random_search_flags_best_candidate_and_saves_refit_model(
    spark, data_dir, filled, tmp_path
):
    trials = forecasting.random_search(spark, data_dir, str(tmp_path)).toPandas()
    folds = [
        split(filled, f.test_start, f.test_end)
        for f in validation.make_expanding_folds(sorted(set(filled.month)), 3)
    ]
    assert_same_rows(
        trials[["candidate", "fold", "n_train", "n_test"]].values.tolist(),
        [
            (c, f, len(train), len(test))
            for c in range(4)
            for f, (train, test) in enumerate(folds)
        ],
    )
    cv_rmse = trials.groupby("candidate").rmse.mean()
    assert list(trials.mean_rmse) == pytest.approx(list(cv_rmse[trials.candidate]))
    assert list(trials.is_best) == list(trials.candidate == cv_rmse.idxmin())
    assert cv_rmse.min() < 0.6 * np.mean([mean_rmse(*fold) for fold in folds])
    saved_model = Forecaster.load(spark, str(tmp_path)).regressor.ensemble
    assert saved_model.getMaxDepth() == trials[trials.is_best].max_depth.iloc[0]


def test_tuning_does_not_worsen_cv_rmse_and_reports_holdout(
    spark, data_dir, filled, tmp_path
):
    result = forecasting.tuned_forecast(spark, data_dir, str(tmp_path)).toPandas()
    train, holdout = split(filled)
    folds = validation.make_expanding_folds(sorted(set(train.month)), 3)
    test_sets = [split(train, fold.test_start, fold.test_end)[1] for fold in folds] + [
        holdout
    ]
    assert_same_rows(
        result[["fold", *CELL_KEYS, "amount"]].values,
        [
            (n, *row)
            for n, test in enumerate(test_sets)
            for row in test[[*CELL_KEYS, "amount"]].values
        ],
    )
    rmse_by_model = {
        name: [
            rmse(rows[f"{name}_prediction"], rows) for _, rows in result.groupby("fold")
        ]
        for name in ("untuned", "tuned")
    }
    assert np.mean(rmse_by_model["tuned"][:3]) <= np.mean(rmse_by_model["untuned"][:3])
    assert max(scores[3] for scores in rmse_by_model.values()) < 0.5 * mean_rmse(
        train, holdout
    )
    report_df = spark.read.json(str(tmp_path / "reports/holdout")).select(
        "settings", "rmse"
    )
    assert_same_rows(
        report_df, [(name, scores[3]) for name, scores in rmse_by_model.items()]
    )
    best_trial = (
        spark.read.json(str(tmp_path / "reports/trials")).where("is_best").first()
    )
    assert (
        Forecaster.load(spark, str(tmp_path)).regressor.ensemble.getNumTrees
        == best_trial.trees
    )


def test_forecaster_save_and_load_preserves_predictions(
    spark, data_dir, filled, tmp_path
):
    train, test = split(filled)
    result = forecasting.model_roundtrip(spark, data_dir, str(tmp_path)).toPandas()
    assert_same_rows(result[test.columns].values, test.values)
    assert (result.prediction_before == result.prediction_after).all()
    assert rmse(result.prediction_after, result) < 0.5 * mean_rmse(train, test)
    with pytest.raises(FileExistsError):
        Forecaster.load(spark, str(tmp_path)).save(str(tmp_path))


def test_next_month_forecast_overwrites_only_its_partition(
    spark, data_dir, filled, tmp_path
):
    existing_rows = [("old", 1.0, date(2024, 12, 1)), ("old", 1.0, date(2025, 1, 1))]
    existing_df = create_small_dataframe(
        spark, existing_rows, "sector string, prediction double, month date"
    )
    existing_df.write.parquet(str(tmp_path / "out"), partitionBy="month")
    result = forecasting.next_month_forecast(
        spark, data_dir, str(tmp_path / "out")
    ).toPandas()

    recent_amounts = (
        filled.sort_values("month", ascending=False).groupby("sector").amount.agg(list)
    )
    expected = [
        (s, date(2025, 1, 1), a[0], a[2], sum(a[:3]) / 3, sum(a[:6]) / 6)
        for s, a in recent_amounts.items()
    ]
    assert_same_rows(result.drop(columns="prediction").values, expected)
    assert result.prediction.corr(result.amount_lag1) > 0.9
    written_df = spark.read.schema(existing_df.schema).parquet(str(tmp_path / "out"))
    assert_same_rows(
        written_df, [existing_rows[0], *result[existing_df.columns].values]
    )


def test_approx_error_quantiles_match_exact_quantiles(spark, data_dir):
    forecasts = forecasting.linear_forecast(spark, data_dir).toPandas()
    errors = (forecasts.prediction - forecasts.amount).abs().groupby(forecasts.month)
    assert_same_rows(
        forecasting.approx_error_quantiles(spark, data_dir),
        [
            (
                m,
                len(e),
                *np.quantile(e, [0.5, 0.9, 0.99], method="inverted_cdf").tolist(),
            )
            for m, e in errors
        ],
    )


def test_history_model_beats_baseline_and_is_published(
    spark, data_dir, filled, tmp_path
):
    train, test = split(filled)
    report_df = forecasting.train_and_publish_model(spark, data_dir, str(tmp_path))
    stages = report_df.toPandas().set_index("stage")
    assert stages.n_features.to_dict() == {"baseline": 89, "features": 4, "tuned": 4}
    assert (stages.n_test == len(test)).all()
    worst_rmse = stages.rmse[["features", "tuned"]].max()
    assert worst_rmse < min(0.5 * mean_rmse(train, test), stages.rmse["baseline"])

    monthly_counts_df = (
        Forecaster.load(spark, str(tmp_path)).forecast(2).groupBy("month").count()
    )
    assert_same_rows(
        monthly_counts_df, [(date(2025, m, 1), filled.sector.nunique()) for m in (1, 2)]
    )


def test_cli_trains_and_forecasts_from_single_csv(spark, tmp_path):
    lines = [
        f"{month_from_offset(n):%Y-%m},{amount},{amount}\n"
        for n in range(30)
        for amount in (10, 500)
    ]
    (tmp_path / "sales.csv").write_text(
        "date,sector,amount new house trans\n" + "".join(lines)
    )
    model_dir = str(tmp_path / "model")
    output_dir = str(tmp_path / "forecasts")
    options = "--main-file sales.csv --holdout-start 2022-01-01 --candidates 1 --trees 3".split()
    main(["train", str(tmp_path), model_dir, *options])
    stages_df = spark.read.json(f"{model_dir}/reports/stages")
    assert_same_rows(stages_df.select("stage"), [("features",), ("tuned",)])

    side_lines = [
        f"{month_from_offset(n):%m/%Y},{amount},{amount}\n"
        for n in range(30)
        for amount in (10, 500)
    ]
    (tmp_path / "hints.csv").write_text("month,sector,hint\n" + "".join(side_lines))
    main(["train", str(tmp_path), f"{model_dir}2", "--month-format", "%m/%Y", *options])
    assert (
        spark.read.json(f"{model_dir}2/reports/stages")
        .where("stage = 'baseline'")
        .first()
        .r2
        > 0.99
    )

    main(["forecast", model_dir, output_dir, "--horizon", "2"])
    assert_same_rows(
        spark.read.parquet(output_dir).select("month", "sector", "prediction"),
        [
            (month_from_offset(n), str(amount), float(amount))
            for n in (30, 31)
            for amount in (10, 500)
        ],
    )
