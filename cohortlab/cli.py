"""Command-line interface: ``python -m cohortlab <job> <input folder> <output folder> [options]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortlab.catalog import JOBS
from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.plans.study import Study
from cohortlab.plans.warehouse import extract_cohorts
from cohortlab.session import build_session
from cohortlab.sources.database import Database
from cohortlab.storage.outputs import OutputStore


def _load_config_file(path: str) -> StudyConfig:
    try:
        return StudyConfig.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_setting(text: str) -> tuple[str, str]:
    if "=" not in text:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    name, _, value = text.partition("=")
    return name, value


def _argument_options(default: object) -> dict:
    """Infer the ``add_argument`` options for a job's keyword parameter from its default value."""
    if isinstance(default, StudyConfig):
        return {
            "type": _load_config_file,
            "metavar": "FILE",
            "help": "a JSON object of study parameters",
        }
    if isinstance(default, tuple):
        return _argument_options(default[0]) | {
            "nargs": "*",
            "help": f"default: {' '.join(map(str, default))}",
        }
    if default is None or default is inspect.Parameter.empty:
        return {"required": default is not None}
    return {
        "type": date.fromisoformat if isinstance(default, date) else type(default),
        "help": f"default: {default}",
    }


def _add_job_parser(subparsers, name: str, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.add_argument("data_dir", help="the folder with the source tables")
    parser.add_argument("output_dir", help="the folder for all that the job stores")
    parser.add_argument(
        "--csv", action="store_true", help="store the result as CSV instead of Parquet"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY and parameter.name != "output_dir":
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=argparse.SUPPRESS, **_argument_options(parameter.default)
            )


def _extract_cohorts(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str,
    properties: str | None = None,
    connections: int = 8,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract both cohorts from the database at a JDBC URL, with the ward rules of the folder's site_rules.

    The properties file is a JSON object of credentials and Spark's JDBC options.
    """
    options = (
        json.loads(Path(properties).read_text(encoding="utf-8")) if properties else {}
    )
    database = Database(url, options, connections)
    return extract_cohorts(
        spark,
        database,
        Study(spark, data_dir).rules.units,
        config=config,
        output_dir=output_dir,
    )


COMMANDS = {**JOBS, "extract_cohorts": _extract_cohorts}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, write its result to ``results/<job>`` and print the output directory."""
    parser = argparse.ArgumentParser(
        prog="cohortlab", description="Hospital cohorts and rates per 1,000 students."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in COMMANDS.items():
        _add_job_parser(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output_dir = options.pop("output_dir")
    as_csv = options.pop("csv")
    settings = dict(options.pop("conf") or ())
    if "output_dir" in inspect.signature(COMMANDS[name]).parameters:
        options["output_dir"] = output_dir

    spark = spark or build_session(settings=settings)
    outputs = OutputStore(spark, output_dir)
    result = (
        outputs.csv(f"results/{name}") if as_csv else outputs.table(f"results/{name}")
    )
    try:
        result.replace(COMMANDS[name](spark, **options))
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"cohortlab {name}: error: {error}\n")
    print(result.folders[0])
