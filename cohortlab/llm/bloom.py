"""Joins with Bloom filter prefiltering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortlab.operators.bloom import BloomFilter
from cohortlab.operators.joins import MAX_BROADCAST_ROWS


def bloom_filtered_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner- or semi-join a wide ``df`` with a narrow lookup table that matches only some of its rows.

    A small ``lookup_df`` is broadcast. Otherwise, a Bloom filter on its keys prefilters ``df`` before a shuffle join.
    """
    lookup_count = lookup_df.count()
    if lookup_count <= broadcast_rows:
        return df.join(broadcast(lookup_df), join_key, how)
    return (
        BloomFilter(lookup_df, join_key, lookup_count)
        .possible_hits(df)
        .join(lookup_df, join_key, how)
    )
