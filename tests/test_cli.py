from dataclasses import replace
from datetime import date

import pytest

from cohortlab.catalog import JOBS
from cohortlab.cli import main
from cohortlab.config import DEFAULTS, StudyConfig
from tests.support import assert_same_rows, defined_result


def test_job_writes_result_and_prints_output_path(spark, tiny_dir, tmp_path, capsys):
    main(["strata_allocate", tiny_dir, str(tmp_path)], spark)
    assert_same_rows(
        spark.read.parquet(capsys.readouterr().out.strip()),
        defined_result(tiny_dir, "strata_allocate"),
    )
    assert (tmp_path / "quarantine" / "strata").is_dir()


def test_loads_config_from_file(spark, tiny_dir, tmp_path, capsys):
    (tmp_path / "study.json").write_text('{"district": "Nowhere"}')
    main(
        [
            "grade_denominators",
            tiny_dir,
            str(tmp_path),
            "--csv",
            "--config",
            str(tmp_path / "study.json"),
        ],
        spark,
    )
    output_df = spark.read.csv(capsys.readouterr().out.strip(), header=True)
    assert [row.students for row in output_df.collect()] == ["0"] * 13


def test_missing_source_exits_with_one_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["grade_rate_report", str(tmp_path / "nowhere"), str(tmp_path)], spark)
    (message,) = capsys.readouterr().err.splitlines()
    assert exc_info.value.code == 1 and "nowhere/visits.parquet" in message


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_config_round_trips_through_json():
    config = replace(
        DEFAULTS,
        start_date=date(2020, 2, 3),
        code_prefixes=("X",),
        school_years=(2019, 2030),
    )
    assert StudyConfig.from_json(config.to_json()) == config


@pytest.mark.parametrize(
    "text", ['{"distrct": "Metro"}', '{"code_prefixes": "R45"}', '{"vintage": "2021"}']
)
def test_rejects_invalid_config(text):
    with pytest.raises(ValueError, match="study parameter"):
        StudyConfig.from_json(text)
