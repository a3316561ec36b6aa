"""Feature engineering as ``pyspark.ml`` stages that can be refitted and saved with a model."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.columns import validate_required_columns, select_columns
from panelcast.functions.text import column
from panelcast.operators.features import SORTABLE_TIME_COLUMN, Recipe, Series, fill_zero
from panelcast.operators.history import add_features_with_history, get_history_tail
from panelcast.sources import files
from panelcast.workspace import checkpoint

OUTPUT_MODES = ("all", "drop_sources", "features_only")


class _LagRollerParams(Params, MLReadable, MLWritable):
    series = Param(
        Params._dummy(), "series", "which rows form a series, and their order"
    )
    recipe = Param(Params._dummy(), "recipe", "the lags and windows to derive")
    output = Param(
        Params._dummy(), "output", f"the columns to return, one of {OUTPUT_MODES}"
    )
    idCols = Param(
        Params._dummy(),
        "idCols",
        "input columns that are returned whatever the output",
        TypeConverters.toListString,
    )
    orderCols = Param(
        Params._dummy(),
        "orderCols",
        "input columns by which to sort the result, such as a row number",
        TypeConverters.toListString,
    )

    def getSeries(self) -> Series:
        return self.getOrDefault(self.series)

    def getRecipe(self) -> Recipe:
        return self.getOrDefault(self.recipe)

    @property
    def feature_names(self) -> list[str]:
        """Names of the generated feature columns, available before fitting."""
        return self.getRecipe().feature_names

    def write(self) -> MLWriter:
        return _LagRollerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _LagRollerReader()


class LagRoller(Estimator, _LagRollerParams):
    """Stores each series' latest rows, so features for new rows do not need the training data."""

    def __init__(
        self,
        series: Series,
        recipe: Recipe,
        output: str = "all",
        idCols: Sequence[str] = (),
        orderCols: Sequence[str] = (),
    ):
        super().__init__()
        if output not in OUTPUT_MODES:
            raise ValueError(f"output must be one of {OUTPUT_MODES}")
        self._set(
            series=series,
            recipe=recipe,
            output=output,
            idCols=idCols,
            orderCols=orderCols,
        )

    def transform(self, dataset: DataFrame) -> DataFrame:
        raise RuntimeError(
            "LagRoller is not fitted: call fit() and use the model that it returns"
        )

    def _fit(self, dataset: DataFrame) -> "LagRollerModel":
        series = self.getSeries()
        spec = self.getRecipe()
        id_cols = self.getOrDefault(self.idCols)
        validate_required_columns(dataset, [*series.columns, *spec.columns, *id_cols])
        if (
            not series.with_time(dataset)
            .filter(F.col(SORTABLE_TIME_COLUMN).isNull())
            .isEmpty()
        ):
            raise ValueError(f"column {series.time} holds null or unreadable times")

        drop_by_mode = {
            "all": (),
            "drop_sources": spec.columns,
            "features_only": dataset.columns,
        }
        drop_cols = drop_by_mode[self.getOrDefault(self.output)]
        keep_cols = [
            name for name in dataset.columns if name in id_cols or name not in drop_cols
        ]
        history = checkpoint(get_history_tail(dataset, series, spec))
        return self._copyValues(
            LagRollerModel(history, [*keep_cols, *spec.feature_names])
        )


class LagRollerModel(Model, _LagRollerParams):
    """Computes lag and rolling-window features, continuing each series from a fixed history.

    Attributes:
        history: The latest rows of each training series. Stored as a DataFrame because it grows
            with the number of series.
        output_columns: The columns that ``transform`` returns, fixed at fit time.
    """

    def __init__(self, history: DataFrame, output_columns: Sequence[str]):
        super().__init__()
        self.history = history
        self.output_columns = list(output_columns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        series = self.getSeries()
        features = set(self.feature_names)
        validate_required_columns(
            dataset, (c for c in self.output_columns if c not in features)
        )
        features_df = add_features_with_history(
            dataset, self.history, series, self.getRecipe()
        )

        error = F.raise_error(f"column {series.time} holds null or unreadable times")
        valid_df = series.with_time(features_df).filter(
            F.col(SORTABLE_TIME_COLUMN).isNotNull() | error.isNull()
        )
        if order_cols := self.getOrDefault(self.orderCols):
            valid_df = valid_df.orderBy(*map(column, order_cols))
        return select_columns(valid_df, self.output_columns)


class _LagRollerWriter(MLWriter):
    """Writes any history as Parquet, then the metadata at the path that a pipeline expects."""

    def __init__(self, stage: LagRoller | LagRollerModel):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage, stage_cls = self.stage, type(self.stage)
        params = {param.name: value for param, value in stage.extractParamMap().items()}
        params |= {
            "series": asdict(stage.getSeries()),
            "recipe": asdict(stage.getRecipe()),
        }
        class_name = f"{stage_cls.__module__}.{stage_cls.__name__}"
        metadata = {"class": class_name, "uid": stage.uid, "paramMap": params}
        if isinstance(stage, LagRollerModel):
            stage.history.write.parquet(f"{path}/history")
            metadata["outputColumns"] = stage.output_columns
            metadata["historySchema"] = stage.history.schema.jsonValue()
        files.write_document(self.sparkSession, f"{path}/metadata/part-00000", metadata)


class _LagRollerReader(MLReader):
    def load(self, path: str) -> LagRoller | LagRollerModel:
        metadata = files.read_json_document(
            self.sparkSession, f"{path}/metadata/part-00000"
        )
        params = metadata["paramMap"]
        params |= {
            "series": Series(**params["series"]),
            "recipe": Recipe(**params["recipe"]),
        }
        if "historySchema" not in metadata:
            return LagRoller(**params)._resetUid(metadata["uid"])
        schema = StructType.fromJson(metadata["historySchema"])
        history = self.sparkSession.read.schema(schema).parquet(f"{path}/history")
        model = LagRollerModel(history, metadata["outputColumns"])
        return model._resetUid(metadata["uid"])._set(**params)


class ZeroFiller(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fills missing features with zero, which MLlib's ``Imputer`` does not support."""

    def __init__(self, inputCols: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=inputCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_zero(dataset, self.getInputCols())


def build_forecasting_pipeline(
    series: Series, recipe: Recipe, label: str, regressor: Estimator
) -> Pipeline:
    """Build a pipeline of feature generation, zero filling, vector assembly and a regressor."""
    features = recipe.feature_names
    assembler = VectorAssembler(
        inputCols=features, outputCol=regressor.getFeaturesCol()
    )
    estimator = regressor.copy({regressor.labelCol: label})
    return Pipeline(
        stages=[LagRoller(series, recipe), ZeroFiller(features), assembler, estimator]
    )
