"""URL filtering with site rules and a page blocklist.

Each rule and blocklisted page is normalized to one canonical join key, and each URL is exploded into the few
keys that could match it. A blocked Bloom filter drops nearly all non-matching keys before the shuffle, and an
exact hash join removes the remaining false positives.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    left,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from cohortlab.llm.batches import text_or_empty
from cohortlab.llm.groups import SaltedGroups
from cohortlab.operators.bloom import MAX_BLOCKS, BloomFilter
from cohortlab.operators.joins import MAX_BROADCAST_BYTES, null_safe_join
from cohortlab.storage.scratch import materialize

URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"^(?i)(utm_\w+|gclid|fbclid|msclkid|ref)(=|\z)"
# Prefix that distinguishes page keys from rule keys; it never appears in a host or path.
PAGE_MARK = "#"
ROW_OVERHEAD = 64


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and ``/``, ``?`` or ``#``, or an empty string."""
    return _ascii_lower(regexp_extract(url, URL_PARTS, 1))


def extract_path(url: Column) -> Column:
    """Return the path after the host, up to ``?`` or ``#``, or an empty string if there is none."""
    return regexp_extract(url, URL_PARTS, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Removes the scheme, user info, ``www.``, default port, trailing dot or slash, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        substring_index(extract_host(url), "@", -1), r"^www\.|\.?(:80|:443)?\z", ""
    )
    parameters = split(regexp_extract(url, URL_PARTS, 3), "&")
    query = array_join(
        sort_array(
            F.filter(parameters, lambda x: (x != "") & ~x.rlike(TRACKING_PARAMETER))
        ),
        "&",
    )
    return concat_ws(
        "?",
        concat(host, regexp_replace(extract_path(url), r"/\z", "")),
        nullif(query, lit("")),
    )


def _build_lookup_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Combine the rules and blocklist into a lookup table with one row per ``key`` and a ``blocks`` flag."""
    rules = rules.filter((col("host") != "") & col("verdict").isin("allow", "block"))
    key = concat(_ascii_lower(col("host")), text_or_empty("path"))
    entries_df = rules.select(
        key.alias("key"), (col("verdict") == "block").alias("blocks")
    )
    if blocklist is not None:
        blocked_pages_df = blocklist.filter(extract_host(col("url")) != "")
        entries_df = entries_df.union(
            blocked_pages_df.select(
                concat(lit(PAGE_MARK), canonical_url(col("url"))), lit(True)
            )
        )
    return entries_df.groupBy("key").agg(F.max("blocks").alias("blocks"))


def _lookup_keys(max_host_labels: int, path_lengths: list[int]) -> Column:
    """Return a URL's join keys: its page key, plus each host suffix with each path prefix of a rule path's length."""
    page_key = array(concat(lit(PAGE_MARK), canonical_url(col("url"))))
    path_prefixes = transform(
        lit(path_lengths).cast("array<int>"), lambda length: left("path", length)
    )

    def build_rule_keys(n_labels: int) -> Column:
        return transform(
            path_prefixes,
            lambda prefix: concat(substring_index("host", ".", -n_labels), prefix),
        )

    return array_distinct(
        concat(page_key, *map(build_rule_keys, range(1, max_host_labels + 1)))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    *,
    max_blocks: int = MAX_BLOCKS,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, applied ``rule``, ``verdict`` and blocklist flag ``listed``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains
    if its path is a prefix of the URL's path. The longest match takes precedence, and block wins ties. If no rule
    matches, a URL is blocked if its canonical form equals that of a ``url`` in ``blocklist``, and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rules and blocklist URLs without
    a host, and rules with any other verdict, are ignored; a null path matches every path. URLs may have any
    length. Duplicate rows are preserved, other columns are ignored, and any input may be empty.
    """
    entries_df = materialize(_build_lookup_entries(rules, blocklist))
    is_rule = ~col("key").startswith(PAGE_MARK)
    rule_host = when(is_rule, substring_index("key", "/", 1))
    n_entries, estimated_bytes, max_host_labels, path_lengths = entries_df.agg(
        count("*"),
        F.sum(octet_length("key") + ROW_OVERHEAD),
        F.max(array_size(split(rule_host, r"\."))),
        sort_array(collect_set(F.length("key") - F.length(rule_host))),
    ).first()

    urls_df = pages.select(col(id_col).alias("id"), text_or_empty(url_col).alias("url"))
    urls_df = urls_df.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    url_keys_df = urls_df.select(
        "id",
        "url",
        explode(_lookup_keys(max_host_labels or 0, path_lengths)).alias("key"),
    )
    candidates_df = BloomFilter(entries_df, "key", n_entries, max_blocks).possible_hits(
        url_keys_df
    )
    if (estimated_bytes or 0) <= broadcast_bytes:
        matches_df = candidates_df.join(broadcast(entries_df), "key")
    else:
        salted_groups = SaltedGroups(candidates_df, ["key"], "id")
        matches_df = salted_groups.members(
            salted_groups.summary().join(entries_df.hint("shuffle_hash"), "key")
        )

    best_rule = F.max(when(is_rule, struct(F.length("key"), "blocks", "key")))
    best_matches_df = matches_df.groupBy("id", "url").agg(
        best_rule.alias("best"), bool_or(~is_rule).alias("listed")
    )
    is_blocklisted = coalesce("listed", lit(False))
    return null_safe_join(urls_df, best_matches_df, "left").select(
        col("id").alias(id_col),
        "host",
        "path",
        col("best.key").alias("rule"),
        when(coalesce("best.blocks", is_blocklisted), "block")
        .otherwise("allow")
        .alias("verdict"),
        is_blocklisted.alias("listed"),
    )
