"""Helpers for building small test corpora. All text, including any PII, is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi".split()
# Column names that operators use for their outputs and intermediate results.
CONFLICTING_COLUMNS = """
    id salt digest score spans passages edits ids decoded n_tokens kept component_id count document features key host
    path vector length block root tile confidence
""".split()


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
        )
        + "."
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples or texts indexed from 0, and add the conflicting columns."""
    indexed_rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(indexed_rows, "doc_id long, text string").coalesce(2)
    )


def reference_components(nodes, edges) -> dict:
    component = {node: node for node in nodes}
    while any(component[a] != component[b] for a, b in edges):
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    return component
