"""Probabilistic record linkage for duplicate charts with no shared identifier (Fellegi and Sunter, 1969).

Charts linked by a shared identifier give each field's agreement rate among true matches (m-probability).
Value frequencies give the rate among non-matches (u-probability), so a rare address is strong evidence and
the online school is weak evidence. The number of undetected duplicates is then estimated from the scores.

The first blocking pass requires the same birth date and the same home or school, since anything less is too
little evidence. A second pass adds charts with the same home and school whose birth date is missing on one
chart or differs only in its day, month or year; with any other birth date they are far more likely siblings.
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from cohortlab.operators.expansion import count_copies
from cohortlab.operators.joins import null_safe_join
from cohortlab.storage.scratch import materialize

FIELDS = ("birth_date", "home", "school", "gender", "background")
BLOCKING_PATTERNS = tuple(
    ("birth_date", *others)
    for size in range(1, len(FIELDS))
    for others in combinations(FIELDS[1:], size)
    if {"home", "school"} & set(others)
)
PRIOR_ITERATIONS = 200
# SQL templates that drop a birth date's day, month or year, and roughly how many other dates match on one of them.
DATE_PARTS = ("left({0}, 7)", "overlay({0} PLACING '' FROM 6 FOR 2)", "right({0}, 5)")
NEAR_DATE_COUNT = 58


def build_chart_profiles(
    patients: DataFrame, demographics: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return the comparison fields, with one row per chart, school and background.

    ``home`` combines the first number in the street with the ZIP code, so it is robust to most misspellings.
    """
    charts = patients.selectExpr(
        "patient_id",
        "string(date(birth_date)) AS birth_date",
        "concat(nullif(regexp_extract(street, '[0-9]+', 0), ''), ' ', nullif(left(trim(zip), 5), '')) AS home",
        "nullif(lower(trim(gender)), '') AS gender",
    )
    schools = roster.selectExpr(
        "patient_id", "nullif(lower(trim(school)), '') AS school"
    )
    backgrounds = demographics.selectExpr(
        "patient_id", "nullif(lower(concat_ws('/', ethnicity, race)), '') AS background"
    )
    for attribute_df in (schools, backgrounds):
        charts = charts.join(attribute_df.dropna().distinct(), "patient_id", "left")
    return charts


def _with_blocking_keys(
    profiles: DataFrame, patterns: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Explode each profile into one row per pattern with no null fields, adding the hashed blocking key ``block``."""
    key_exprs = (
        f"if(concat({', '.join(pattern)}) IS NULL, NULL, xxhash64({pattern_idx}, {', '.join(pattern)}))"
        for pattern_idx, pattern in enumerate(patterns)
    )
    return profiles.withColumn(
        "block", expr(f"explode(array({', '.join(key_exprs)}))")
    ).filter("block IS NOT NULL")


def _candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each chart with the first chart in each of its blocks, if that chart is in a different cluster.

    There is a block for every set of values that two charts can share. The first chart in that block
    also has those values, so one pair per block is enough to find a chart's best earlier match.
    Most charts are singletons even in their coarsest blocks and are filtered out first.
    """
    coarse_members = _with_blocking_keys(
        profiles, [pattern for pattern in BLOCKING_PATTERNS if len(pattern) == 2]
    )
    shared_blocks = coarse_members.groupBy("block").count().filter("count > 1")
    members = _with_blocking_keys(
        materialize(null_safe_join(coarse_members, shared_blocks, "left_semi")),
        BLOCKING_PATTERNS,
    )
    representatives = members.groupBy("block").agg(
        expr("min(struct(cluster_id, patient_id)) AS first")
    )
    pairs = null_safe_join(
        members, representatives, where="cluster_id <> first.cluster_id"
    )
    return pairs.selectExpr("patient_id", "first.patient_id AS partner_id")


def _near_birth_date_pairs(profiles: DataFrame) -> DataFrame:
    """Within each home and school, pair charts with the first whose birth date nearly matches, or where either is null."""
    date_parts_sql = ", ".join(template.format("birth_date") for template in DATE_PARTS)
    eligible = profiles.dropna(subset=["home", "school"])
    members = eligible.withColumn(
        "part", expr(f"explode(array_compact(array('', {date_parts_sql})))")
    )
    first_chart = expr("min(struct(cluster_id, patient_id, birth_date)) AS first")
    representatives = members.groupBy("home", "school", "part").agg(first_chart)
    date_condition = "if(part = '', birth_date IS NULL OR first.birth_date IS NULL, birth_date <> first.birth_date)"
    pairs = null_safe_join(
        members,
        representatives,
        where=f"{date_condition} AND cluster_id <> first.cluster_id",
    )
    return pairs.selectExpr("patient_id", "first.patient_id AS partner_id")


def _known_pairs(profiles: DataFrame) -> DataFrame:
    return profiles.filter("patient_id <> cluster_id").selectExpr(
        "patient_id", "cluster_id AS partner_id"
    )


def _value_frequencies(profiles: DataFrame, num_charts: int) -> DataFrame:
    """Return the relative frequency (``share``) and u-probability (``chance``) of each value found on multiple charts."""
    chart_values = (
        profiles.unpivot("patient_id", list(FIELDS), "field", "value")
        .dropna()
        .distinct()
    )
    value_counts = count_copies(chart_values.drop("patient_id"), "n")
    return value_counts.filter("n > 1").selectExpr(
        "field",
        "value",
        f"n / {num_charts} AS share",
        f"(n - 1) / {num_charts - 1} AS chance",
    )


def _compare_pairs(
    pairs: DataFrame, profiles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Add one column per field with the u-probability of the pair's shared value, or null if there is none.

    ``dates_near`` says whether the birth dates agree in two of their three parts, and is null if one is missing.
    """
    partners = profiles.selectExpr(
        "patient_id AS partner_id", f"struct({', '.join(FIELDS)}) AS partner"
    )
    shared_values = [
        expr(f"if({field} = partner.{field}, {field}, NULL) AS {field}")
        for field in FIELDS
    ]
    joined = null_safe_join(null_safe_join(pairs, profiles), partners)
    dates_near_sql = " OR ".join(
        f"{template.format('birth_date')} = {template.format('partner.birth_date')}"
        for template in DATE_PARTS
    )
    pair_cols = [*pairs.columns, "dates_near"]
    unpivoted = joined.withColumn("dates_near", expr(dates_near_sql)).unpivot(
        pair_cols, shared_values, "field", "value"
    )
    return (
        null_safe_join(unpivoted, frequencies, "left")
        .groupBy(*pair_cols)
        .agg(
            *(
                expr(f"min(chance) FILTER (WHERE field = '{field}') AS {field}")
                for field in FIELDS
            )
        )
    )


def _match_weight_sql(known_pairs: DataFrame, frequencies: DataFrame) -> str:
    """Build SQL for a pair's log likelihood ratio from the known pairs. Without any, m-probabilities default to 0.5."""
    m_probs = known_pairs.selectExpr(
        *(f"(count({field}) + 1) / (count(*) + 2)" for field in FIELDS)
    )
    u_probs = frequencies.selectExpr(
        *(f"sum(if(field = '{field}', share * chance, 0))" for field in FIELDS)
    ).fillna(0)
    terms = []
    for field, m_prob, u_prob in zip(FIELDS, m_probs.first(), u_probs.first()):
        mismatch_sql = f"{math.log((1 - m_prob) / (1 - min(u_prob, m_prob))):.6f}D"
        if field == "birth_date":
            typo_rate = known_pairs.selectExpr(
                "(count_if(dates_near AND birth_date IS NULL) + 1) / (count(*) + 2)"
            )
            near_weight = math.log(
                typo_rate.first()[0] / min(NEAR_DATE_COUNT * u_prob or 1, 1)
            )
            mismatch_sql = f"CASE dates_near WHEN true THEN {near_weight:.6f}D WHEN false THEN {mismatch_sql} ELSE 0 END"
        terms.append(
            f"if({field} IS NULL, {mismatch_sql}, greatest(0, ln({m_prob!r}D / {field})))"
        )
    return " + ".join(terms)


def _best_links(comparisons: DataFrame, weight_sql: str) -> DataFrame:
    matching_fields_sql = ", ".join(
        f"nvl2({field}, '{field}', NULL)" for field in FIELDS
    )
    link_sql = f"struct(partner_id AS duplicate_of, concat_ws(', ', {matching_fields_sql}) AS agree_on, match_weight)"
    return (
        comparisons.withColumn("match_weight", expr(weight_sql))
        .groupBy("patient_id")
        .agg(expr(f"min_by({link_sql}, struct(-match_weight, partner_id)) AS best"))
        .select("patient_id", "best.*")
    )


def _estimate_prior_log_odds(links: DataFrame, num_charts: int) -> float:
    """Estimate the log odds that two random charts match, using expectation maximization on binned scores."""
    bins = links.groupBy(expr("round(match_weight, 1)")).count().collect()
    num_pairs, num_duplicates = num_charts * (num_charts - 1) / 2, num_charts / 100
    for _ in range(PRIOR_ITERATIONS):
        num_duplicates = 1 + math.fsum(
            count / (1 + math.exp(-weight) * num_pairs / num_duplicates)
            for weight, count in bins
        )
    return math.log(num_duplicates / num_pairs)


def link_charts(
    profiles: DataFrame, clusters: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Link each probable duplicate chart to its best match in an earlier identity cluster.

    Returns ``patient_id``, ``duplicate_of``, the matching fields (``agree_on``), the log likelihood ratio
    (``match_weight``) and ``probability``. Twins can be false positives, so links are for review, not for merging.
    """
    profiles = materialize(
        profiles.join(clusters.select("patient_id", "cluster_id"), "patient_id")
    )
    num_charts = max(profiles.select("patient_id").distinct().count(), 2)
    frequencies = materialize(_value_frequencies(profiles, num_charts))
    known_pairs = _known_pairs(profiles).withColumn("is_known", lit(True))
    candidates = (
        _candidate_pairs(profiles).union(_near_birth_date_pairs(profiles)).distinct()
    )
    candidates = candidates.withColumn("is_known", lit(False))
    comparisons = materialize(
        _compare_pairs(known_pairs.union(candidates), profiles, frequencies)
    )
    links = _best_links(
        comparisons.filter("NOT is_known"),
        _match_weight_sql(comparisons.filter("is_known"), frequencies),
    )
    probability = 1 / (
        1 + exp(-(col("match_weight") + _estimate_prior_log_odds(links, num_charts)))
    )
    return links.withColumn("probability", probability).filter(
        col("probability") >= min_probability
    )
