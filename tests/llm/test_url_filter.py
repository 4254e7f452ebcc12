import pytest
from pyspark.sql.functions import col, count_if

from cohortlab.llm.bloom import BloomFilter, bloom_filtered_join
from cohortlab.llm.queries import SITE_RULES
from cohortlab.llm.url_filter import apply_url_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

RULES = [
    *SITE_RULES,
    ("allow", "Tie.org", "/a"),
    ("block", "tie.org", "/a"),
    ("block", "all.org", None),
]
IGNORED_RULES = [
    (None, "org", "/"),
    ("maybe", "org", "/"),
    ("block", None, "/"),
    ("block", "", ""),
]
BLOCKLIST = [
    "https://www.bad.org/page/?b=2&a=1",
    "http://a.com/listed",
    "no scheme",
    None,
]
LONG_HOST = "a." * 20_000 + "net"
LONG_PATH = "/es" * 20_000

# Each case is a URL followed by its expected host, path, matched rule, verdict and blocklist flag.
CASES = [
    ("http://a.com/x?y#z", "a.com", "/x", "com/", "allow", False),
    (
        "HTTP://M.Example.COM/en/É",
        "m.example.com",
        "/en/É",
        "example.com/en/",
        "block",
        False,
    ),
    (
        "x://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
        False,
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow", False),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow", False),
    ("http://example.com?/en/", "example.com", "", None, "allow", False),
    ("http://net/fr/\n://com/", "net", "/fr/\n://com/", "net/fr/", "block", False),
    ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow", False),
    ("http://tie.org/about", "tie.org", "/about", "tie.org/a", "block", False),
    ("http://x.all.org", "x.all.org", "", "all.org", "block", False),
    (
        "http://u@BAD.org.:80/page?a=1&utm_x=3&b=2#top",
        "u@bad.org.:80",
        "/page",
        None,
        "block",
        True,
    ),
    ("http://bad.org/page?a=1", "bad.org", "/page", None, "allow", False),
    ("http://a.com/listed", "a.com", "/listed", "com/", "allow", True),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/es/", "block", False),
    *(
        (url, "", "", None, "allow", False)
        for url in (None, "", "no scheme", "example.com/en/", "://")
    ),
]


def run_url_filter(spark, urls: list, rules: list, blocklist: list, **options):
    pages = with_conflicting_columns(
        spark.createDataFrame(urls, "page_id long, url string")
    )
    rules = spark.createDataFrame(rules, "verdict string, host string, path string")
    return apply_url_rules(
        pages,
        rules,
        spark.createDataFrame([(url,) for url in blocklist], "url string"),
        **options,
    )


@pytest.mark.parametrize("options", [{}, {"max_blocks": 1, "broadcast_bytes": 0}])
def test_verdicts_are_exact_even_with_saturated_bloom_filter(spark, options):
    rows = [*enumerate(CASES), (1, CASES[1]), (None, CASES[1])]
    blocklist = BLOCKLIST * 2 + [
        f"http://filler.org/{number}" for number in range(2_000)
    ]
    result_df = run_url_filter(
        spark,
        [(id_, case[0]) for id_, case in rows],
        RULES + IGNORED_RULES,
        blocklist,
        **options,
    )
    assert_same_rows(result_df, [(id_, *case[1:]) for id_, case in rows])


def test_handles_empty_input_tables(spark):
    assert run_url_filter(spark, [], RULES, BLOCKLIST).collect() == []
    assert_same_rows(
        run_url_filter(spark, [(1, "http://a.net/es/")], [], []),
        [(1, "a.net", "/es/", None, "allow", False)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hits_df = BloomFilter(spark.range(20_000), "id", 20_000).possible_hits(
        spark.range(120_000)
    )
    true_positives, false_positives = hits_df.agg(
        count_if(col("id") < 20_000), count_if(col("id") >= 20_000)
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 1_000


def test_bloom_filtered_join_matches_inner_join(spark):
    left_df = spark.range(5_000)
    right_df = spark.range(0, 9_000, 7).selectExpr("int(id) AS id", "id * 2 AS twice")
    assert_same_rows(
        bloom_filtered_join(left_df, right_df, "id", broadcast_rows=0),
        left_df.join(right_df, "id"),
    )
