"""Test that incremental loads shuffle only incoming rows, not existing rows in the affected key ranges."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortlab.operators import incremental
from cohortlab.plans.maintenance import visit_version_upsert
from cohortlab.storage import table as tables
from cohortlab.storage.table import KeyedTable
from tests.support import (
    assert_same_rows,
    measured_work,
    session_settings,
    write_sources,
)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(tables, "CHEAP_SHUFFLE_BYTES", 0, raising=False)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_late_updates_do_not_reshuffle_existing_visits(spark, tmp_path):
    first_load_ts = datetime(2020, 1, 1)
    late_load_ts = datetime(2021, 1, 1)
    visits = [
        {"encounter_id": n, "room": "A", "loaded_at": first_load_ts}
        for n in range(10_000)
    ]
    visits += [
        {"encounter_id": n, "loaded_at": late_load_ts} for n in range(0, 10_000, 100)
    ]
    with measured_work(spark) as metrics:
        current_df = visit_version_upsert(spark, write_sources(tmp_path, visits=visits))
    expected = [
        (
            (n, "A", first_load_ts, first_load_ts)
            if n % 100
            else (n, None, late_load_ts, first_load_ts)
        )
        for n in range(10_000)
    ]
    assert_same_rows(
        current_df.select("encounter_id", "room", "loaded_at", "first_loaded_at"),
        expected,
    )
    assert 10_000 <= metrics["shuffled"] < 11_000


def test_hot_key_versions_are_reduced_before_shuffle(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(incremental, "hot_values", lambda df: {"encounter_id": [0]})
    days = [datetime(2020, 1, day) for day in range(1, 11)]
    visits = [{"encounter_id": 0, "loaded_at": day} for day in days] * 500 + [
        {"encounter_id": 1, "loaded_at": days[3]}
    ]
    with measured_work(spark) as metrics:
        current_df = visit_version_upsert(spark, write_sources(tmp_path, visits=visits))
    expected = [(0, days[-1], days[0]), (1, days[3], days[3])]
    assert_same_rows(
        current_df.select("encounter_id", "loaded_at", "first_loaded_at"), expected
    )
    assert metrics["shuffled"] < 100


def test_repeated_upserts_preserve_rows_and_trigger_compaction(spark, tmp_path):
    expected = dict.fromkeys([None, *range(0, 8_000, 2)], 0)
    table = KeyedTable(spark, tmp_path, ["id"]).replace(
        spark.createDataFrame([*expected.items()], "id long, n int")
    )
    file_counts = []
    for batch_no in range(1, 5):
        updates = dict.fromkeys(
            [None, -batch_no, *range(batch_no, 9_000, 333)], batch_no
        )
        updates_df = spark.createDataFrame([*updates.items()], "id long, n int")
        table.upsert(
            updates_df, removing=spark.range(100 * batch_no, 100 * batch_no + 1)
        )
        expected = {
            key: n for key, n in (expected | updates).items() if key != 100 * batch_no
        }
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.lookup(updates_df), updates.items())
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts != sorted(file_counts)


def test_small_merge_scans_existing_rows_once(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    existing_df = spark.range(20_000).selectExpr("nullif(id, 1) AS id", "1L AS n")
    table = KeyedTable(spark, tmp_path / "a table", ["id"]).replace(existing_df)
    ids = [None, None, -5, 0, 1, 30_000, *range(0, 20_000, 500)]
    updates_df = spark.createDataFrame([(key, 10) for key in ids], "id long, n long")
    with measured_work(spark) as metrics:
        table.merge(updates_df, sum_by_id)
    assert_same_rows(table.read(), sum_by_id(existing_df.union(updates_df)))
    assert 20_000 <= metrics["read"] < 21_000


def test_revise_preserves_duplicates_and_leaves_table_unchanged_on_failure(
    spark, tmp_path
):
    existing_df = spark.range(2_000).selectExpr("nullif(id div 2, 0) AS id", "1 AS n")
    table = KeyedTable(spark, tmp_path, ["id"]).replace(existing_df)
    keys_df = spark.createDataFrame([(None,), (None,), (700,), (700,)], "id long")
    with pytest.raises(ValueError, match="columns"):
        table.revise(keys_df, lambda df: df.drop("n"))
    assert_same_rows(table.read(), existing_df)
    table.revise(keys_df, lambda df: df.withColumn("n", lit(2)))
    assert_same_rows(
        table.read(), existing_df.selectExpr("id", "if(id <> 700, 1, 2) AS n")
    )


def test_merge_rejects_function_that_breaks_range_partitioning(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    with pytest.raises(ValueError, match="key by key"):
        table.merge(spark.range(1_000), lambda df: df.repartition(4))
    assert not table.exists
