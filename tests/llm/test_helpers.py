import time

from pyspark.sql.functions import count, spark_partition_id

from cohortlab.llm import batches
from cohortlab.llm.groups import SaltedGroups
from cohortlab.llm.learning import bounded_sample
from tests.support import assert_same_rows, session_settings


def test_map_batches_prefetches_only_while_consumer_is_stalled(monkeypatch):
    monkeypatch.setattr(batches, "STALL_SECONDS", 0.2)
    fetched = []
    results = batches.map_batches(
        str, (fetched.append(number) or number for number in range(50))
    )
    assert (next(results), next(results), fetched) == ("0", "1", [0, 1])
    time.sleep(1)
    assert 2 < len(fetched) < 50
    assert list(results) == list(map(str, range(2, 50)))


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        df = spark.range(30_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
        groups = SaltedGroups(df, ["key"], "id")
        members_df = groups.members(groups.summary(count=count("*")))
        assert_same_rows(members_df, df.join(df.groupBy("key").count(), "key"))
        assert (
            max(
                size
                for _, size in members_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 7_500
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5_000, 1, partitions), 100).collect()
        for partitions in (1, 7)
    )
    assert first == second and 70 < len(first) <= 100
