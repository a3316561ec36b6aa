import pytest

from panelcast.cli import main
from panelcast.plans import panel_sql
from panelcast.plans.listing import discover_jobs
from tests.support import assert_matches_sql


def test_jobs_command_lists_all_jobs_with_descriptions(spark, capsys):
    main(["jobs"])
    output = capsys.readouterr().out
    assert all(
        name in output and job.__doc__ in output
        for name, job in discover_jobs().items()
    )


def test_run_command_executes_job_by_name(spark, data_dir, tmp_path):
    main(["run", "sector_city_map", data_dir, str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), panel_sql.SECTOR_CITY_PAIRS, data_dir
    )
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", data_dir, str(tmp_path)])
