from unittest.mock import Mock

import pytest

from panelcast.workspace import get_shared_dir


def make_mock_session(spark, master: str, configured_dir: str | None) -> Mock:
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set."""
    session = Mock(_jvm=spark._jvm, _jsc=spark._jsc)
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir(spark, tmp_path):
    session = make_mock_session(spark, "yarn", str(tmp_path))
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_raises_on_cluster_without_checkpoint_dir(spark, master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(spark, master, None))


def test_reuses_shared_dir_within_application(spark):
    assert get_shared_dir(spark) == get_shared_dir(spark)
