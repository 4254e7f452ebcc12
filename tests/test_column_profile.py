from cohortlab.operators.quality import profile_text_columns
from tests.support import assert_same_rows, measured_work, physical_plan


def test_profiles_columns_in_single_scan_without_sorting(spark, tmp_path):
    rows = [
        ("b", " x", None),
        ("b", "", None),
        ("a", "  ", None),
        ("a", None, None),
        ("é", None, None),
    ]
    spark.createDataFrame(
        rows * 200, "tied string, gaps string, unused string"
    ).write.parquet(f"{tmp_path}/rows")
    tables = {
        "full": spark.read.parquet(f"{tmp_path}/rows"),
        "empty": spark.createDataFrame([], "n int, text string"),
    }
    profile_df = profile_text_columns(tables)
    assert all(
        "key=[]" in line
        for line in physical_plan(profile_df).splitlines()
        if "SortAggregate" in line
    )
    expected = [
        ("full", "tied", 1000, 0, 0, 0, 3, 3, "a", 400),
        ("full", "gaps", 1000, 400, 400, 200, 3, 4, "", 200),
        ("full", "unused", 1000, 1000, 0, 0, 0, 1, None, 0),
        ("empty", "text", 0, 0, 0, 0, 0, 0, None, 0),
    ]
    with measured_work(spark) as metrics:
        assert_same_rows(profile_df, expected)
    assert 1000 <= metrics["read"] < 1100
