import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from panelcast.ml.forecaster import Forecaster
from panelcast.ml.linear import LinearModel
from panelcast.session import build_session
from panelcast.sources.tables import create_small_dataframe
from tests.odd_tables import write_edge_case_tables
from tests.support import month_from_offset

# Each example runs a Spark job, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("panelcast-tests", local_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(sample_tables / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def next_is_one_more(spark, tmp_path_factory) -> str:
    """Return the path of a saved forecaster that predicts the previous amount plus one.

    Its history has one sector, "a", with amounts 10, 20, ... 80 from January to August 2020.
    """
    rows = [(month_from_offset(n), "a", 10.0 * (n + 1)) for n in range(8)]
    panel_df = create_small_dataframe(
        spark, rows, "month date, sector string, amount double"
    )
    path = str(tmp_path_factory.mktemp("model"))
    Forecaster.from_regressor(LinearModel(["amount_lag1"], [1.0], 1.0), panel_df).save(
        path
    )
    return path
