"""Files submitted by schools, loaded as a table of ``file_path``, ``received_at`` and ``file_bytes``."""

from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from cohortlab.functions.literals import create_literal_df
from cohortlab.operators.skew import target_parallelism
from cohortlab.storage.files import Folder

ENROLLMENT = "enrollment"
ROSTER = "roster"
SCHOOL_LISTS = "schools"


class ParseResult(NamedTuple):
    """Parsed rows and rejected input. Each rejection has a ``file_path`` and a ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def read_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a drop folder, identifying each file by its relative path, e.g. ``roster/2024/upload.xlsx``."""
    root = Folder(spark, folder)
    binary_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root.path)
    )
    relative_path = substr("path", lit(len(root.qualified_path) + 2))
    files = binary_df.select(relative_path.alias("name"), "modificationTime", "content")
    # Spark lists empty files but returns no rows for them. Add them back so they can be quarantined.
    if len(uris := binary_df.inputFiles()) > files.count():
        listed_paths = {
            unquote(urlparse(uri).path)[len(root.absolute_path) + 1 :] for uri in uris
        }
        empty_files = [
            {"name": x, "at": root.modified(x)}
            for x in listed_paths - {x for (x,) in files.select("name").collect()}
        ]
        empty_files_df = create_literal_df(spark, empty_files, "name: string, at: long")
        files = files.union(
            empty_files_df.selectExpr("name", "timestamp_millis(at)", "X''")
        )
    return files.selectExpr(
        "name AS file_path",
        "CAST(modificationTime AS timestamp_ntz) AS received_at",
        "content AS file_bytes",
    )


def filter_by_folder(files: DataFrame, folder: str) -> DataFrame:
    return files.filter(col("file_path").startswith(f"{folder}/"))


def repartition_files(files: DataFrame) -> DataFrame:
    """Distribute files evenly across partitions. Parsing a file costs far more than shuffling it."""
    return files.repartition(
        max(target_parallelism(files.sparkSession), files.rdd.getNumPartitions()),
        "file_path",
    )
