"""Verify that interrupted, restarted and incremental jobs produce the same rows as an uninterrupted run."""

import random
import re
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cohortlab.catalog import JOBS
from cohortlab.plans import maintenance
from cohortlab.sources.schemas import SCHEMAS
from cohortlab.sources.tables import SchemaError, Sources
from cohortlab.storage.files import Folder
from cohortlab.storage.outputs import OutputStore
from cohortlab.streaming.feeds import run_available_now, read_source_stream
from tests.support import recorded_plans, session_settings, write_sources

FEEDS = ("visits", "stays")
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@contextmanager
def power_cut(commit: int, after: bool = False):
    """Fail the enclosed job at its nth commit: between the write and the commit, or post-commit if ``after`` is set."""
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_with_failure(folder, name, text):
        should_fail = next(commit_counter) == commit
        if after or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Folder, "publish_text", publish_with_failure)
        yield


@pytest.fixture
def landing(tiny_dir, tmp_path) -> Path:
    """Create a landing directory with the static tables and an empty subdirectory for each streaming source."""
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    for name in SCHEMAS:
        if name in FEEDS:
            (landing_dir / f"{name}.parquet").mkdir()
        else:
            (landing_dir / f"{name}.parquet").write_bytes(
                Path(tiny_dir, f"{name}.parquet").read_bytes()
            )
    return landing_dir


def test_micro_batches_are_limited_by_byte_size(spark, tiny_dir, tmp_path):
    for name, batch_bytes, expected_batches in (("roomy", 1 << 30, 2), ("tight", 1, 8)):
        outputs = OutputStore(spark, tmp_path / name)
        stream_df = read_source_stream(
            Sources(spark, tiny_dir), "stays", outputs, 2, batch_bytes
        )
        run_available_now(
            spark, stream_df.writeStream.format("noop"), outputs.progress("feed")
        )
        assert (
            len(list(Path(outputs.progress("feed"), "commits").glob("[0-9]*")))
            == expected_batches
        )


def test_upsert_scans_source_once_regardless_of_load_count(spark, tiny_dir):
    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "5000"}
    ), recorded_plans(spark) as plans:
        maintenance.visit_version_upsert(spark, tiny_dir)
    assert len(re.findall("FileScan parquet.*visits.parquet", "".join(plans))) == 1


def test_study_run_validates_all_source_schemas_before_writing(
    spark, tiny_dir, tmp_path
):
    boundaries = pq.read_table(f"{tiny_dir}/boundaries.parquet").drop_columns("crs")
    data_dir = write_sources(tmp_path / "in", tiny_dir, boundaries=boundaries)
    with pytest.raises(SchemaError, match="crs is missing"):
        JOBS["district_study_run"](spark, data_dir, output_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()
