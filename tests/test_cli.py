import re
from pathlib import Path

import pytest

from cohortlake.cli import main
from cohortlake.genomics.jobs import variant_filter_funnel
from cohortlake.plans.catalog import all_jobs, summary
from cohortlake.streaming.sql import STREAM_LAB_DAILY_SERIES
from tests.compare import assert_matches_sql, assert_rows


def run(spark, tmp_path, *args):
    main([*args, f"--output={tmp_path}/result"])
    return spark.read.parquet(f"{tmp_path}/result")


def test_job_parameters_are_exposed_as_typed_options(spark, small_dir, tmp_path):
    options = [f"--source={small_dir}", "--min-frequency=0.5", "--min-depth=20"]
    result = run(spark, tmp_path, "variant_filter_funnel", *options)
    assert_rows(
        result, variant_filter_funnel(spark, small_dir, min_frequency=0.5, min_depth=20)
    )


def test_streaming_job_processes_available_data_and_stops(spark, small_dir, tmp_path):
    options = [f"--source={small_dir}", f"--lake={tmp_path}/lake"]
    result = run(spark, tmp_path, "stream_lab_daily_series", *options)
    assert_matches_sql(result, small_dir, STREAM_LAB_DAILY_SERIES)


def test_job_that_writes_requires_lake_option(capsys):
    with pytest.raises(SystemExit):
        main(["lab_report", "--source=anywhere"])
    assert "--lake" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    documented_jobs = re.findall(
        r"^\| `(\w+)` \| (.+) \|$", readme.partition("## Jobs")[2], re.MULTILINE
    )
    assert dict(documented_jobs) == {
        name: summary(job) for name, job in all_jobs().items()
    }
