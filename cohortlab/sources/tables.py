"""Source tables in an input directory, validated against their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cohortlab.concurrency import run_concurrently
from cohortlab.sources.schemas import SCHEMAS
from cohortlab.storage.files import Folder


class SchemaError(ValueError):
    """Raised when a declared source column is missing or has the wrong type."""


def enforce_schema(rows: DataFrame, name: str) -> DataFrame:
    """Select the columns declared for source ``name``, raising ``SchemaError`` if any is missing or mistyped.

    Only passing the schema to the reader would fill a missing column with nulls and silently produce an empty cohort.
    """
    actual_types = dict(rows.dtypes)
    expected_types = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected}"
        for column, expected in expected_types.items()
        if actual_types.get(column) != expected
    ]
    if mismatches:
        raise SchemaError(f"source {name}: {'; '.join(mismatches)}")
    return (
        rows if rows.columns == list(expected_types) else rows.select(*expected_types)
    )


class Sources:
    """Lazily loaded source tables. ``sources["visits"]`` reads the file or directory ``<data_dir>/visits.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        self._opening: dict[str, Lock] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening.setdefault(name, Lock()):
            if name not in self._tables:
                if not Folder(self.spark, self.data_dir).has(f"{name}.parquet"):
                    raise FileNotFoundError(
                        f"source {name}: there is no {self.path(name)}"
                    )
                self._tables[name] = enforce_schema(
                    self.spark.read.parquet(self.path(name)), name
                )
        return self._tables[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        """Override a source with a DataFrame, such as one read from a database or from submitted files."""
        self._tables[name] = enforce_schema(rows, name)

    def replacing(self, overrides: Mapping[str, DataFrame]) -> "Sources":
        """Return a copy with the given source tables overridden."""
        sources = Sources(self.spark, self.data_dir)
        sources._tables = self._tables | {
            name: enforce_schema(rows, name) for name, rows in overrides.items()
        }
        return sources

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def check(self, names: Iterable[str]) -> None:
        """Load and validate tables concurrently, since each blocks on a file listing and a Parquet footer read."""
        run_concurrently(
            self.spark,
            *(
                partial(self.__getitem__, name)
                for name in names
                if name not in self._tables
            ),
        )

    def files(self, names: Iterable[str]) -> DataFrame:
        """List the tables' current files with their ``source``, ``path``, ``length`` and ``modified`` time."""
        return reduce(
            DataFrame.union,
            (list_files(self.spark, self.path(name), name) for name in names),
        )

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read only the given files of a source table."""
        options = (
            {"basePath": self.path(name)}
            if paths and Folder(self.spark, self.path(name)).exists()
            else {}
        )
        return enforce_schema(
            self.spark.read.schema(SCHEMAS[name]).options(**options).parquet(*paths),
            name,
        )


def list_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Recursively list the files at ``path`` without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    return files.select(
        lit(source).alias("source"),
        "path",
        "length",
        col("modificationTime").alias("modified"),
    )


def fingerprint(files: DataFrame) -> str:
    """Return a fingerprint of a file listing that changes when a file is added, removed or rewritten."""
    return "_".join(
        map(
            str,
            files.selectExpr(
                "count(*)", "bit_xor(xxhash64(path, length, modified))"
            ).first(),
        )
    )
