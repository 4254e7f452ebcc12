"""Pseudonymization of encounters for release outside the hospital: tokenized patient ids and k-anonymous profiles."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, sha2, unhex, when

from cohortlab.operators.expansion import count_copies
from cohortlab.operators.joins import null_safe_join
from cohortlab.storage.scratch import materialize

QUASI_IDENTIFIERS = ("school", "neighborhood", "race", "gender")
# Quasi-identifiers left unmasked at levels 0, 1 and 2; level 3 masks all of them.
VISIBLE_COLUMNS_BY_LEVEL = (
    QUASI_IDENTIFIERS,
    ("school", "race", "gender"),
    ("race", "gender"),
)
HASH_BLOCK_BYTES = 64


def hmac_sha256(text: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK_BYTES else key).ljust(
        HASH_BLOCK_BYTES, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, text.cast("binary")), 256))), 256
    )


def select_patient_profiles(encounters: DataFrame) -> DataFrame:
    """Select each patient's first quasi-identifier profile in ascending order, nulls last."""
    sort_key = ", ".join(f"{name} IS NULL, {name}" for name in QUASI_IDENTIFIERS)
    min_profiles = encounters.groupBy("patient_id").agg(
        expr(f"min(struct({sort_key})) AS profile")
    )
    return min_profiles.select(
        "patient_id", *(f"profile.{name}" for name in QUASI_IDENTIFIERS)
    )


def assign_mask_levels(profiles: DataFrame, min_group_size: int) -> DataFrame:
    """Count ``patients`` per profile and assign the lowest ``mask_level`` at which its group meets ``min_group_size``.

    Patients released at one level don't count toward the next. The level is null for suppressed profiles.
    """
    profile_counts = count_copies(
        profiles.select(*QUASI_IDENTIFIERS), "patients"
    ).withColumn("mask_level", expr("int(NULL)"))
    for level, visible_columns in enumerate(VISIBLE_COLUMNS_BY_LEVEL):
        group_sizes = (
            profile_counts.filter("mask_level IS NULL")
            .groupBy(*visible_columns)
            .agg(F.sum("patients").alias("alike"))
        )
        mask_level = coalesce("mask_level", when(col("alike") >= min_group_size, level))
        profile_counts = materialize(
            null_safe_join(profile_counts, group_sizes, "left")
            .withColumn("mask_level", mask_level)
            .drop("alike")
        )
    remaining = (
        profile_counts.filter("mask_level IS NULL").agg(F.sum("patients")).first()[0]
        or 0
    )
    return (
        profile_counts.fillna({"mask_level": len(VISIBLE_COLUMNS_BY_LEVEL)})
        if remaining >= min_group_size
        else profile_counts
    )


def pseudonymize_encounters(
    encounters: DataFrame, profiles: DataFrame, mask_levels: DataFrame, secret: str
) -> DataFrame:
    """Return the distinct encounters of released patients, with token, masked profile and year, but no id or date."""
    type_columns = ("category", "admission", "ed")
    cases = encounters.selectExpr(
        "patient_id",
        "encounter_id",
        "year(contact_date) AS contact_year",
        *type_columns,
    ).distinct()
    released = null_safe_join(profiles, mask_levels.filter("mask_level IS NOT NULL"))
    mask_thresholds = {
        name: sum(
            name in visible_columns for visible_columns in VISIBLE_COLUMNS_BY_LEVEL
        )
        for name in QUASI_IDENTIFIERS
    }
    return null_safe_join(cases, released).select(
        hmac_sha256(col("patient_id"), secret).alias("patient_token"),
        *(
            when(col("mask_level") < threshold, col(name)).alias(name)
            for name, threshold in mask_thresholds.items()
        ),
        "mask_level",
        "contact_year",
        *type_columns,
    )
