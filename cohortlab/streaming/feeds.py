"""Read source tables as streams and run streaming queries over all available data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortlab.operators.joins import source_bytes
from cohortlab.session import local_defaults
from cohortlab.sources.schemas import SCHEMAS
from cohortlab.sources.tables import Sources, fingerprint
from cohortlab.storage.files import Folder
from cohortlab.storage.intake import added_rows
from cohortlab.storage.outputs import OutputStore
from cohortlab.storage.scratch import materialize

REPLAY_FILES_PER_BATCH = 4
MAX_FILE_AGE = "36500d"
STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# State is unbounded without a watermark, so keep it on disk rather than on the executor heap.
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": ROCKSDB,
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state store preallocates megabytes of disk, regardless of its size.
    f"{STATE_STORE}.rocksdb.allowFAllocate": "false",
}
# With this format, a join opens and commits one state store per partition instead of four. It requires RocksDB.
# A query restarted from a checkpoint keeps its original format.
JOIN_STATE_SETTINGS = {"spark.sql.streaming.join.stateFormatVersion": "3"}


def _sync_replay_files(
    sources: Sources, name: str, folder: Folder, num_files: int
) -> DataFrame:
    """Sync the replay copy of a single-file source by appending its new rows, split across several files."""
    reader = sources.spark.read.schema(SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    version = fingerprint(sources.files([name]))
    if not folder.has(version):
        rows = (
            materialize(added_rows(sources[name], reader.parquet(folder.path)))
            if folder.exists()
            else sources[name]
        )
        folder.publish_rows(
            version, rows, maxRecordsPerFile=rows.count() // num_files + 1
        )
    return reader.parquet(folder.path)


def read_source_stream(
    sources: Sources,
    name: str,
    outputs: OutputStore,
    num_batches: int,
    batch_bytes: int,
) -> DataFrame:
    """Stream source ``name`` with its declared schema, in micro-batches of at most ``batch_bytes`` or one file.

    A small source is still split into about ``num_batches`` micro-batches. A directory is monitored in place, so the
    next run picks up new files. A single file can't be monitored and is replayed from a copy.
    """
    if num_batches < 1 or batch_bytes < 1:
        raise ValueError("a feed needs at least one batch, of at least one byte")
    table = sources[name]
    folder = Folder(sources.spark, sources.path(name))
    reader = sources.spark.readStream.schema(SCHEMAS[name])
    if not folder.exists():
        folder = Folder(sources.spark, outputs.folder(f"replay/{name}"))
        reader = reader.option("recursiveFileLookup", True)
        table = _sync_replay_files(
            sources, name, folder, num_batches * REPLAY_FILES_PER_BATCH
        )
    # Add half a file of headroom so uneven file sizes don't cause an extra micro-batch.
    target_bytes = (
        source_bytes(table) / num_batches * (1 + 0.5 / REPLAY_FILES_PER_BATCH)
    )
    max_bytes = min(batch_bytes, math.ceil(target_bytes) or 1)
    # With the default maxFileAge, Spark skips new files whose modification time is more than a week old.
    return reader.options(
        maxBytesPerTrigger=max_bytes, maxFileAge=MAX_FILE_AGE
    ).parquet(folder.path)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Resume from ``checkpoint_dir``, process all available data, then stop."""
    defaults = STATE_SETTINGS | local_defaults(spark)
    if spark.conf.get(f"{STATE_STORE}.providerClass", ROCKSDB) == ROCKSDB:
        defaults |= JOIN_STATE_SETTINGS
    temp_conf = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    # A query copies the session config when it starts, so the original config can be restored immediately.
    try:
        for name, value in temp_conf.items():
            spark.conf.set(name, value)
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name in temp_conf:
            spark.conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()
