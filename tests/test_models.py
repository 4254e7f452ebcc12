"""Validate estimates and models against exact values, brute-force references or held-out ground truth."""

import random
from datetime import datetime
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortlab.models import admission_risk
from cohortlab.models.admission_risk import score, train_scorecard
from cohortlab.models.clustering import cluster_points
from cohortlab.models.linkage import FIELDS, build_chart_profiles, link_charts
from cohortlab.models.regression import fit_stratum_rates
from cohortlab.models.shrinkage import shrink_ratios
from cohortlab.operators.enrollment import GENDERS, RACES, STRATUM
from cohortlab.plans import comparisons, layers, maps, matching, reports, utilization
from cohortlab.sources.tables import Sources
from tests.support import (
    assert_same_rows,
    defined_result,
    session_settings,
    sorted_rows,
    write_sources,
)

REPORT_SCHEMA = (
    "school string, race string, gender string, students long, patients long"
)
ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def expected_pandas_df(data_dir: str, name: str) -> pd.DataFrame:
    return defined_result(data_dir, name).to_pandas()


def run_and_assert_deterministic(spark, job, data_dir: str) -> pd.DataFrame:
    """Run a job, assert that different partitioning produces identical rows, and return the result."""
    result = job(spark, data_dir).toArrow()
    with session_settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert sorted_rows(job(spark, data_dir)) == sorted_rows(result)
    return result.to_pandas()


def test_visit_length_quantiles_are_within_rank_error(spark, small_dir):
    visits = expected_pandas_df(small_dir, "screened_visits").query(
        "eligible and left_at >= arrived_at"
    )
    minutes = (visits.left_at - visits.arrived_at) // pd.Timedelta(minutes=1)
    groups = dict(list(minutes.groupby([visits.site, visits.arrived_at.dt.year])))
    for site, year, row_count, *quantiles in utilization.approx_visit_length_quantiles(
        spark, small_dir
    ).collect():
        lengths = groups.pop((site, year))
        assert row_count == len(lengths)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in lengths.values
            assert (
                (lengths < value).mean() - 0.002
                <= probability
                <= (lengths <= value).mean() + 0.002
            )
    assert not groups


def fit_ipf(report: pd.DataFrame) -> pd.Series:
    """Fit the stratum rate model by iterative proportional fitting, as a reference implementation."""
    fitted = report.students.astype(float)
    for factor in STRATUM * 100:
        levels = report[factor].fillna("none")
        fitted *= (
            report.patients.groupby(levels).transform("sum")
            / fitted.groupby(levels).transform("sum")
        ).fillna(0)
    return fitted


def test_rate_model_fits_exactly_zero_for_levels_without_patients(spark):
    rng = random.Random(10)
    rows = [
        (
            school,
            race,
            gender,
            rng.randint(20, 90),
            rng.randint(1, 9) * (school != "well" and race != "Black"),
        )
        for school, race, gender in product(["a", "b", None, "well"], RACES, GENDERS)
    ]
    fit = fit_stratum_rates(
        spark.createDataFrame(rows[:3] + rows[4:], REPORT_SCHEMA)
    ).toPandas()
    assert np.allclose(fit.fitted_patients, fit_ipf(fit), rtol=1e-8, atol=0)


def test_rate_model_converges_to_limit_when_mle_does_not_exist(spark):
    rows = [
        ("a", "Black", "Male", 10, 0),
        ("a", "Other", "Male", 10, 5),
        ("b", "Black", "Male", 10, 3),
    ]
    fit = fit_stratum_rates(spark.createDataFrame(rows, REPORT_SCHEMA)).toPandas()
    assert np.allclose(fit.fitted_patients, fit.patients, atol=1e-9)


@pytest.mark.parametrize("schools", [1, 3])
def test_shrinkage_keeps_initial_prior_without_between_school_variance(spark, schools):
    ratios_df = spark.range(schools).selectExpr(
        "string(id) AS school", "5L AS observed", "3D AS expected"
    )
    assert_same_rows(
        shrink_ratios(ratios_df).select("smoothed_ratio", "own_weight"),
        [(1.5, 0.75)] * schools,
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_admission_risk_beats_category_baseline_without_label_leakage(
    spark, small_dir, tmp_path
):
    stays, categories = (
        pq.read_table(f"{small_dir}/{name}.parquet") for name in ("stays", "categories")
    )
    visits = expected_pandas_df(small_dir, "visit_version_upsert").dropna(
        subset=["arrived_at", "codes"]
    )
    visits = visits[visits.codes.str.startswith(("F", "R45"))].sort_values(
        "encounter_id", ignore_index=True
    )
    first_codes = visits.codes.str.split(",").str[0].str.strip(" ")
    visits["category"] = first_codes.map(
        categories.to_pandas().set_index("code").category
    ).fillna("unknown")
    visits["label"] = visits.encounter_id.isin(
        stays["encounter_id"].to_pylist()
    ).astype(int)
    is_holdout = visits.arrived_at >= datetime(2024, 1, 1)
    holdout = visits[is_holdout]
    category_rates = visits[~is_holdout].groupby("category").label.mean()

    scored = (
        utilization.admission_risk_model(spark, small_dir)
        .orderBy("encounter_id")
        .toPandas()
    )
    assert (list(scored.encounter_id), list(scored.admitted)) == (
        list(holdout.encounter_id),
        list(holdout.label),
    )
    assert scored.risk.between(0, 1).all()
    baseline_auc = compute_roc_auc(
        holdout.label, holdout.category.map(category_rates).fillna(0)
    )
    assert compute_roc_auc(scored.admitted, scored.risk) > baseline_auc

    train_stays = stays.filter(
        ~pc.field("encounter_id").isin(list(holdout.encounter_id))
    )
    with session_settings(spark, ALTERNATE_PARTITIONING_CONF):
        rescored_df = utilization.admission_risk_model(
            spark, write_sources(tmp_path, small_dir, stays=train_stays)
        )
        assert list(rescored_df.orderBy("encounter_id").toPandas().risk) == list(
            scored.risk
        )


def test_single_class_scorecard_scores_unseen_terms(spark):
    train_df = spark.createDataFrame(
        [(["site=A"], 0)] * 8, "terms array<string>, admitted int"
    )
    unseen_df = spark.createDataFrame([(["site=B"],)], "terms array<string>")
    assert score(unseen_df, train_scorecard(train_df)).first().risk == pytest.approx(
        0.1, abs=1e-3
    )


def test_scorecard_includes_all_terms_and_requires_convergence(spark, monkeypatch):
    train_df = spark.range(10_000).selectExpr(
        "array(concat('site=', id % 2500)) AS terms", "int(id % 2) AS admitted"
    )
    scorecard = train_scorecard(train_df)
    assert scorecard.count() == 2_501
    # With a standard normal prior and four positive labels, the log-odds w solve w = 4 / (1 + exp(w)), so w = 1.043.
    risks_df = (
        score(train_df, scorecard).selectExpr("admitted", "round(risk, 3)").distinct()
    )
    assert_same_rows(risks_df, [(0, 0.261), (1, 0.739)])
    monkeypatch.setattr(admission_risk, "PASSES_BEFORE_GIVING_UP", 1)
    with pytest.raises(ArithmeticError, match="converge"):
        train_scorecard(train_df)


def assert_kmeans_converged(
    sites: pd.DataFrame, weights: pd.Series, num_clusters: int
) -> float:
    """Assert nearest-centroid assignments and weighted-mean centroids, then return the weighted sum of squares."""
    points = sites[["lon", "lat"]].to_numpy()
    centroids = sites[["site_lon", "site_lat"]].to_numpy()
    distances = np.linalg.norm(points - centroids, axis=1)
    assert sorted(sites.site_no.unique()) == list(range(1, num_clusters + 1))
    assert (
        distances
        <= np.linalg.norm(points[:, None] - np.unique(centroids, axis=0), axis=2).min(
            axis=1
        )
        + 1e-12
    ).all()
    for members in sites.groupby("site_no").indices.values():
        mean = np.average(points[members], axis=0, weights=weights.iloc[members])
        assert np.linalg.norm(mean - centroids[members[0]]) <= 0.001
    return weights @ distances**2


@pytest.mark.parametrize("close_points", [0, 2, 7, 30])
def test_clusters_are_non_empty_for_nearly_coincident_points(spark, close_points):
    points = [(10 + n * 1e-6, 40.0, 1 + n) for n in range(close_points)] + [
        (11.0, 41.0, 1000)
    ]
    sites = cluster_points(
        spark.createDataFrame(points, "lon double, lat double, weight long"), 8
    ).toPandas()
    assert len(sites) == len(points)
    assert_kmeans_converged(sites, sites.weight, min(8, len(points)))


def test_linkage_finds_held_out_duplicates_without_linking_siblings(spark, tmp_path):
    # Synthetic patients with skewed values: a third share one address and a third share one school.
    rng = random.Random(11)
    patients, roster, held_out_pairs = [], [], set()
    for child_id in range(6000):
        family_rng = random.Random(child_id // 2)
        street = (
            "1 Tower Rd"
            if family_rng.random() < 1 / 3
            else f"{family_rng.randint(2, 9999)} Elm St"
        )
        school = (
            "Online"
            if family_rng.random() < 1 / 3
            else f"School {family_rng.randrange(200)}"
        )
        birth_date = datetime.fromordinal(732000 + rng.randrange(5000))
        chart = {
            "gender": rng.choice(GENDERS),
            "birth_date": birth_date,
            "street": street,
            "zip": "00100",
        }
        charts = {f"A{child_id}": {**chart, "record_no": str(child_id)}}
        if child_id < 600:
            record_no = str(child_id) if child_id < 300 else None
            charts[f"B{child_id}"] = {
                **chart,
                "street": f"{street.upper()} APT 2",
                "record_no": record_no,
            }
            held_out_pairs |= set() if record_no else {(f"B{child_id}", f"A{child_id}")}
        patients += [
            {"patient_id": patient_id, **values}
            for patient_id, values in charts.items()
        ]
        roster += [
            {"patient_id": patient_id, "school": school}
            for patient_id in charts
            if rng.random() < 0.97
        ]

    data_dir = write_sources(tmp_path, patients=patients, roster=roster)
    links = run_and_assert_deterministic(
        spark, matching.probabilistic_chart_linkage, data_dir
    )
    predicted_pairs = set(zip(links.patient_id, links.duplicate_of))
    assert len(predicted_pairs & held_out_pairs) / len(predicted_pairs) > 0.9
    assert len(predicted_pairs & held_out_pairs) / len(held_out_pairs) > 0.8
    assert links.probability.between(0.5, 1).all()


def test_linkage_recovers_duplicates_with_masked_cluster_ids(spark, data_root):
    sources = Sources(spark, data_root / "sf0.1")
    clusters_df = matching.patient_identity_clusters(spark, sources.data_dir).select(
        "patient_id", "cluster_id"
    )
    is_masked = "pmod(hash(cluster_id), 3) = 0"
    masked_df = clusters_df.selectExpr(
        "patient_id", f"if({is_masked}, patient_id, cluster_id) AS cluster_id"
    )
    profiles_df = build_chart_profiles(
        sources["patients"], sources["demographics"], sources["roster"]
    )
    true_clusters = dict(clusters_df.collect())
    links = link_charts(profiles_df, masked_df).collect()
    true_positives = [
        link
        for link in links
        if true_clusters[link.patient_id] == true_clusters[link.duplicate_of]
    ]
    assert (
        len(true_positives)
        / clusters_df.where(f"{is_masked} AND patient_id <> cluster_id").count()
        > 0.65
    )


def test_linkage_ignores_duplicate_rows_and_tolerates_birth_date_errors(spark):
    def make_chart(
        patient_id: str,
        child_id: int,
        birth_date: str | None = "",
        cluster_id: str | None = None,
    ) -> tuple:
        birth_date = (
            str(datetime.fromordinal(732000 + child_id).date())
            if birth_date == ""
            else birth_date
        )
        return (
            patient_id,
            birth_date,
            f"{child_id} 00100",
            f"school {child_id % 1000}",
            "male",
            "other",
            cluster_id or patient_id,
        )

    charts = [make_chart(f"A{n}", n) for n in range(3000)] + [
        make_chart(f"B{n}", n, cluster_id=f"A{n}") for n in range(100)
    ]
    charts += [make_chart(f"C{n}", n) for n in range(100, 400)]
    charts += [
        make_chart("missing", 400, None),
        make_chart("mistyped", 401, "1999" + charts[401][1][4:]),
    ]
    charts += [make_chart("sibling", 402, "1999-01-01")]
    charts_df = spark.createDataFrame(charts, ["patient_id", *FIELDS, "cluster_id"])
    links_df = link_charts(charts_df.drop("cluster_id"), charts_df)
    actual_df = links_df.where("patient_id > 'D'").select("patient_id", "duplicate_of")
    assert_same_rows(actual_df, [("missing", "A400"), ("mistyped", "A401")])
    assert_same_rows(
        link_charts(charts_df.union(charts_df).drop("cluster_id"), charts_df), links_df
    )


@pytest.mark.parametrize(
    "job",
    [
        utilization.approx_distinct_patients,
        utilization.approx_visit_length_quantiles,
        utilization.admission_risk_model,
        comparisons.bootstrap_grade_intervals,
        comparisons.stratum_rate_regression,
        maps.outreach_site_clusters,
        matching.probabilistic_chart_linkage,
        reports.complementary_suppression,
        layers.neighborhood_outlines,
    ],
)
def test_empty_input_returns_no_estimates(spark, tmp_path, job):
    assert job(spark, write_sources(tmp_path)).collect() == []
