"""Verify that skew-handling operators return the same rows as their naive equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id
from cohortlab.operators import seating, skew
from cohortlab.operators.components import connected_components
from cohortlab.operators.expansion import count_copies, expand_range, replicate_rows
from cohortlab.operators.joins import (
    broadcast_if_few_rows,
    broadcast_if_small,
    null_safe_join,
)
from cohortlab.operators.ranking import add_group_row_number
from cohortlab.plans.study import Study
from tests.support import assert_same_rows, physical_plan, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCAST_NO_COALESCE_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame of 60,000 rows, where half have key 0 and a few have a null key."""
    with session_settings(spark, NO_BROADCAST_NO_COALESCE_CONF):
        yield spark.range(60_000).selectExpr(
            "id", "nullif(if(id % 2 = 0, 0, id % 1000), 999) AS key"
        )


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(None, 1, 3)]),
        ("left", [(None, 1, 3), ("a", 2, None)]),
        ("right", [(None, 1, 3), ("b", None, 4)]),
        ("full", [(None, 1, 3), ("a", 2, None), ("b", None, 4)]),
        ("left_semi", [(None, 1)]),
        ("left_anti", [("a", 2)]),
    ],
)
def test_null_safe_join_matches_null_keys(spark, how, expected):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "zip string, x int")
    right_df = spark.createDataFrame([(None, 3), ("b", 4)], "zip string, y int")
    assert_same_rows(null_safe_join(left_df, right_df, how), expected)


def test_null_safe_join_rejects_implicit_cross_join(spark):
    with pytest.raises(ValueError, match="no column"):
        null_safe_join(spark.range(2), spark.range(2).toDF("other"))


def test_aqe_splits_skewed_partition_in_null_safe_join_with_aggregate(spark, lopsided):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = null_safe_join(lopsided, lopsided.groupBy("key").count())
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in physical_plan(joined_df)


def test_broadcast_hints_respect_size_thresholds(spark):
    def get_join_plan(lookup_df):
        return physical_plan(spark.range(10).repartition(2).join(lookup_df, "id"))

    with session_settings(spark, NO_BROADCAST_CONF):
        assert "BroadcastHashJoin" in get_join_plan(
            broadcast_if_small(spark.range(100))
        )
        assert "Broadcast" not in get_join_plan(
            broadcast_if_small(spark.range(100), max_bytes=10)
        )
        assert "BroadcastHashJoin" in get_join_plan(
            broadcast_if_few_rows(spark.range(100))
        )
        assert "Broadcast" not in get_join_plan(
            broadcast_if_few_rows(spark.range(100), max_rows=99)
        )


def test_hot_values_are_detected_by_sampling(spark):
    df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS a", "if(id % 2 = 0, NULL, string(id)) AS b"
    )
    assert skew.hot_values(df) == {"a": [-1], "b": []}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, lopsided, how
):
    lookup_df = spark.range(1500).selectExpr("id % 900 AS key", "id AS value")
    salted_df = skew.salted_join(lopsided, lookup_df, ["key"], [0, 5, 12345], "id", how)
    assert_same_rows(salted_df, lopsided.join(lookup_df, "key", how))
    assert max_partition_fraction(salted_df) < 0.25


def test_group_totals_distribute_hot_key_without_changing_results(lopsided):
    aggregations = {"last": F.max("id"), "size": F.count("*")}
    actual_df = skew.with_group_totals(lopsided, "key", aggregations, hot=[0])
    assert_same_rows(actual_df, skew.with_group_totals(lopsided, "key", aggregations))
    assert max_partition_fraction(actual_df.filter("last >= 0")) < 0.25


def test_group_row_number_distributes_hot_key_and_matches_window_function(lopsided):
    df = lopsided.selectExpr("key", "concat('P', id) AS patient_id")
    expected = (
        row_number().over(Window.partitionBy("key").orderBy("patient_id")).cast("long")
    )
    numbered_df = add_group_row_number(df, ["key"], ["patient_id"], "n")
    assert_same_rows(numbered_df, df.withColumn("n", expected))
    assert max_partition_fraction(numbered_df) < 0.4


def test_slot_assignment_cutoff_is_correct_when_strata_span_partitions(spark):
    counts_by_school = {
        "a": (0, 50),
        "b": (7, 0),
        "c": (1, 300),
        "d": (211, 400),
        "e": (300, 300),
        None: (500, 350),
    }
    patients = [
        (school, "r", "g", f"P{n:03}")
        for school, (_, count) in counts_by_school.items()
        for n in range(1, count + 1)
    ]
    capacities = [
        (school, "r", "g", slots)
        for school, (slots, _) in counts_by_school.items()
        if slots
    ]
    stratum_schema = "school string, race string, gender string"
    with session_settings(spark, NO_BROADCAST_NO_COALESCE_CONF):
        encounters_df = spark.createDataFrame(
            patients * 2, f"{stratum_schema}, patient_id string"
        )
        assignment = seating.Seating(
            encounters_df,
            spark.createDataFrame(capacities, f"{stratum_schema}, slots long"),
        ).materialized()
    expected_occupancy = [
        (
            school,
            "r",
            "g",
            *counts,
            min(counts),
            f"P{min(counts):03}" if min(counts) else None,
        )
        for school, counts in counts_by_school.items()
    ]
    assert_same_rows(assignment.occupancy, expected_occupancy)
    ranked_patients = [
        (*row, int(row[3][1:]), counts_by_school[row[0]][0]) for row in patients
    ]
    assert_same_rows(
        assignment.unseated, [row for row in ranked_patients if row[-2] > row[-1]]
    )


def test_large_range_is_expanded_across_partitions(spark):
    ranges_df = spark.createDataFrame(
        [("a", 1, 50_000), (None, 3, 4), ("c", 1, 0)], "key string, low long, high long"
    )
    expanded_df = expand_range(
        ranges_df, col("low"), col("high"), "n", chunk_rows=333
    ).select("key", "n")
    assert_same_rows(
        expanded_df, [("a", n) for n in range(1, 50_001)] + [(None, 3), (None, 4)]
    )
    assert max_partition_fraction(expanded_df) < 0.25


def test_count_copies_and_replicate_rows_round_trip(spark):
    df = spark.createDataFrame([("a",)] * 7 + [(None,)] * 3 + [("b",)], "value string")
    assert_same_rows(replicate_rows(count_copies(df), chunk_rows=3), df)


def find_connected_components(edges: list[tuple]) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = random.Random(1)
    nodes = [
        f"{rng.choice('Pé😀')}{number}" for number in rng.sample(range(3000), 3000)
    ]
    edges = list(zip(nodes[:600], nodes[1:601])) + [
        (nodes[700], node) for node in nodes[700:1500]
    ]
    edges += [tuple(rng.choices(nodes[1500:], k=2)) for _ in range(900)] * 2
    with session_settings(spark, NO_BROADCAST_NO_COALESCE_CONF):
        components_df = connected_components(
            spark.createDataFrame(edges, "a string, b string")
        )
        assert_same_rows(components_df, find_connected_components(edges).items())


def test_encounter_plan_scans_sources_once_with_filter_pushdown_and_column_pruning(
    spark, tiny_dir
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = physical_plan(
            Study(spark, tiny_dir).graded_encounters.select(
                "grade", "patient_id", "copies"
            )
        )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    visits_scan, patients_scan = (
        next(scan for scan in scans if f"{name}.parquet" in scan)
        for name in ("visits", "patients")
    )
    assert len(scans) == 5
    assert (
        "GreaterThanOrEqual(arrived_at" in visits_scan
        and "StringStartsWith(codes,R45)" in visits_scan
    )
    assert "diagnosis" not in visits_scan and "street" not in patients_scan
