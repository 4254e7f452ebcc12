"""The study's manually maintained rule lists."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from cohortlab.functions.text import TextPairs, recode
from cohortlab.operators.joins import broadcast_if_small, source_bytes

MAX_INLINE_BYTES = 16 << 10
ALIAS_LISTS = ("school_alias", "area_recode")

Aliases = TextPairs | DataFrame


class Period(NamedTuple):
    """A timezone-naive time interval. A bound of ``None`` leaves that side unbounded."""

    valid_from: datetime | None = None
    from_inclusive: bool = False
    valid_to: datetime | None = None
    to_inclusive: bool = False


@dataclass(frozen=True)
class SiteRules:
    """Site-specific rule lists, each in the order its rules are applied."""

    units: tuple[tuple[str, Period], ...] = ()
    school_edits: TextPairs = ()
    school_aliases: Aliases = ()
    street_fixes: TextPairs = ()
    area_keywords: TextPairs = ()
    area_recodes: Aliases = ()

    @classmethod
    def from_table(cls, site_rules: DataFrame) -> SiteRules:
        """Load ``site_rules``. Rules are inlined into query plans, but aliases stay DataFrames if the table is large."""
        can_inline = source_bytes(site_rules) <= MAX_INLINE_BYTES
        inline_df = (
            site_rules
            if can_inline
            else site_rules.filter(~col("rule_list").isin(*ALIAS_LISTS))
        )
        rules = sorted(inline_df.collect(), key=lambda rule: rule.seq)

        def get_pairs(rule_list: str) -> TextPairs:
            return tuple(
                (rule.match_text, rule.result_text)
                for rule in rules
                if rule.rule_list == rule_list
            )

        def get_aliases(rule_list: str) -> Aliases:
            return (
                get_pairs(rule_list)
                if can_inline
                else site_rules.filter(col("rule_list") == rule_list)
            )

        return cls(
            units=tuple(
                (rule.match_text, Period(*(rule[name] for name in Period._fields)))
                for rule in rules
                if rule.rule_list == "unit"
            ),
            school_edits=get_pairs("school_edit"),
            school_aliases=get_aliases("school_alias"),
            street_fixes=get_pairs("street_fix"),
            area_keywords=get_pairs("area_keyword"),
            area_recodes=get_aliases("area_recode"),
        )


def with_alias(
    df: DataFrame, output_col: str, input_col: str, aliases: Aliases
) -> DataFrame:
    """Add ``output_col`` with the alias from the first exact match on ``input_col``, defaulting to the input value."""
    if not isinstance(aliases, DataFrame):
        return df.withColumn(output_col, recode(col(input_col), aliases))
    lookup_df = aliases.groupBy(col("match_text").alias(input_col)).agg(
        min_by("result_text", "seq").alias(output_col)
    )
    return df.join(broadcast_if_small(lookup_df), input_col, "left").select(
        *df.columns, coalesce(output_col, input_col).alias(output_col)
    )
