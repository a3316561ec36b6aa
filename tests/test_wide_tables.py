"""Test column pruning for models trained on wide tables."""

import re

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from panelcast.ml.trees import Forest
from panelcast.workspace import materialize
from tests.support import assert_same_rows, get_query_plan


def test_predict_prunes_features_unused_by_trees(spark):
    id_col = F.col("id")
    features = ["noise", "signal"]
    columns = {"noise": id_col % 7, "signal": id_col % 2, "amount": id_col % 2 * 10.0}
    df = materialize(spark.range(1400).withColumns(columns), "rows")
    model = Forest(trees=2, max_depth=1, feature_share=1).fit(df, features, "amount")
    predictions_df = model.predict(df).select("id", "prediction")
    assert re.search(
        r"FileScan parquet \[id#\w+,signal#\w+\]", get_query_plan(predictions_df)
    )
    assembled_df = VectorAssembler(inputCols=features, outputCol="_features").transform(
        df
    )
    assert_same_rows(
        predictions_df,
        model.ensemble.transform(assembled_df).select("id", "_prediction"),
    )
