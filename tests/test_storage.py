from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cohortlab.operators.enrollment import with_canonical_school
from cohortlab.sources.rules import SiteRules
from cohortlab.sources.tables import SchemaError, Sources
from cohortlab.storage.files import Folder
from cohortlab.storage.scratch import scratch_folder
from cohortlab.storage.table import CsvExport, KeyedTable, StoredTable
from tests.support import (
    assert_same_rows,
    physical_plan,
    session_settings,
    write_sources,
)
from tests.test_small_district import make_rule

SCHEMA = "key string, value int"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("settings", [{}, NO_COALESCE_CONF])
def test_upsert_replaces_all_rows_for_key(spark, tmp_path, settings):
    table, expected = KeyedTable(spark, tmp_path, ["key"]), []
    batches = [
        [],
        [("é", 1), ("é", 2), ("b", 1)],
        [("a", 1), (None, 1)],
        [("é", 3), (None, 2), (None, 2)],
    ]
    batches += [[], [("c", 2)]]
    with session_settings(spark, settings):
        for batch_id, batch in enumerate(batches):
            table.upsert(spark.createDataFrame(batch, SCHEMA), {"load": batch_id})
            expected = [row for row in expected if row[0] not in dict(batch)] + batch
            assert_same_rows(StoredTable(spark, tmp_path).read(), expected)
            assert table.notes == {"load": batch_id}
    keys_df = spark.createDataFrame([(None, 0), ("b", 0), ("z", 0)], SCHEMA)
    assert_same_rows(table.lookup(keys_df), [(None, 2), (None, 2), ("b", 1)])
    assert_same_rows(
        table.upsert(keys_df.limit(0), removing=keys_df).read(),
        [("a", 1), ("c", 2), ("é", 3)],
    )


def test_small_upsert_reads_and_rewrites_only_affected_key_ranges(spark, tmp_path):
    with session_settings(spark, NO_COALESCE_CONF):
        table = KeyedTable(spark, tmp_path, ["id"]).replace(
            spark.range(80_000).withColumn("value", lit(0))
        )
    original_files = set(table.read().inputFiles())
    updates_df = spark.createDataFrame(
        [(5, 1), (79_999, 1), (90_000, 1)], "id long, value int"
    )
    affected_files = set(table.lookup(updates_df).inputFiles())
    assert (len(original_files), len(affected_files)) == (8, 2)

    result_df = table.upsert(updates_df).read()
    assert (
        original_files - set(result_df.inputFiles()) == affected_files
        and len(result_df.inputFiles()) == 8
    )
    assert "Exchange" not in physical_plan(result_df) and result_df.count() == 80_001
    assert_same_rows(result_df.filter("value = 1"), updates_df)
    assert table.lookup(spark.range(0, 100_000, 1_000)).count() == 81


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"]).replace(
        spark.createDataFrame([("a", 1)], SCHEMA), {"load": 1}
    )
    failing_df = spark.range(100).selectExpr(
        "'a' AS key", "if(id = 99, raise_error('power cut'), 2) AS value"
    )
    with pytest.raises(Exception, match="power cut"):
        table.upsert(failing_df, {"load": 2})
    assert_same_rows(table.read(), [("a", 1)])
    assert table.notes == {"load": 1}


def test_replace_preserves_existing_files(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("keep")
    table = StoredTable(spark, tmp_path)
    previous_df = table.replace(spark.range(2)).read()
    assert (table.replace(spark.range(5)).read().count(), previous_df.count()) == (5, 2)
    assert (tmp_path / "unrelated.txt").read_text() == "keep"


def test_invalid_table_operations_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()
    with pytest.raises(ValueError, match="keys"):
        KeyedTable(spark, tmp_path, [])
    with pytest.raises(ValueError, match="columns"):
        KeyedTable(spark, tmp_path, ["id"]).upsert(spark.range(1)).upsert(
            spark.range(1).withColumn("more", lit(1))
        )


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("commit", "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "other")
    assert folder.read_text("commit") == "é"


def test_csv_export_round_trip(spark, tmp_path):
    texts = ('say "so", twice', " padded ", "two\nlines", "back\\slash", "", None)
    rows = [(text, 1) for text in texts] + [("é", None)]
    assert_same_rows(
        CsvExport(spark, tmp_path).replace(spark.createDataFrame(rows, SCHEMA)).read(),
        rows,
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session)


def test_schema_error_reports_missing_columns_and_type_mismatches(
    spark, tiny_dir, tmp_path
):
    roster = pq.read_table(f"{tiny_dir}/roster.parquet")
    invalid_roster = roster.select(["patient_id"]).append_column(
        "school", [list(range(roster.num_rows))]
    )
    with pytest.raises(
        SchemaError,
        match="roster: school is bigint, expected string; student_no is missing",
    ):
        Sources(spark, write_sources(tmp_path, roster=invalid_roster)).check(
            ["visits", "roster"]
        )


def test_extra_and_reordered_columns_are_accepted(spark, tiny_dir, tmp_path):
    roster = pq.read_table(f"{tiny_dir}/roster.parquet")
    extended_roster = roster.select([2, 1, 0]).append_column("remark", roster["school"])
    assert_same_rows(
        Sources(spark, write_sources(tmp_path, roster=extended_roster))["roster"],
        roster,
    )


def test_source_override_is_validated_against_schema(spark, tiny_dir):
    sources = Sources(spark, tiny_dir)
    sources["school_types"] = spark.sql(
        "SELECT 1 AS row_no, 'Oak' AS school, 'Magnet' AS school_type"
    )
    assert_same_rows(sources["school_types"], [("Oak", "Magnet")])
    with pytest.raises(SchemaError):
        sources["roster"] = sources["school_types"]


def test_large_alias_list_is_not_truncated(spark, tmp_path):
    aliases = [
        make_rule(-i, "school_alias", f"Name {i % 20_000}", f"Alias {i}")
        for i in range(20_001)
    ]
    rules = SiteRules.from_table(
        Sources(spark, write_sources(tmp_path, site_rules=aliases))["site_rules"]
    )
    schools_df = spark.createDataFrame(
        [("Name 0",), ("Name 19999",), ("Oak",), (None,)], "school string"
    )
    assert_same_rows(
        with_canonical_school(schools_df, rules),
        [("Alias 20000",), ("Alias 19999",), ("Oak",), (None,)],
    )
