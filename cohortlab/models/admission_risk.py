"""Predict the probability that an emergency visit ends in admission, using features known on arrival.

The model is a logistic regression on binned features. It is stored as a scorecard, a plain table of
terms such as ``site=MAIN EMERGENCY`` and their log-odds, which a clinician can read and SQL can apply.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, get

from cohortlab.functions.literals import create_literal_df
from cohortlab.operators.encounters import join_categories
from cohortlab.operators.expansion import count_copies
from cohortlab.operators.joins import broadcast_if_small
from cohortlab.operators.skew import salted_join
from cohortlab.storage.scratch import materialize

TOLERANCE = 1e-10
PASSES_BEFORE_GIVING_UP = 2_000
PRIOR_PRECISION = 1.0
DECIMALS = 3
INTERCEPT = "intercept"

FEATURES = {
    "category": "category",
    "site": "site",
    "codes_listed": "least(size(split(codes, ',')), 5)",
    "age_from": "2 * width_bucket(datediff(arrived_at, birth_date) / 365.25D, 0, 24, 12) - 2",
    "hour_from": "3 * (hour(arrived_at) div 3)",
    "gender": "lower(gender)",
}


def with_terms(
    visits: DataFrame,
    patients: DataFrame,
    categories: DataFrame,
    hot_keys: Sequence[str] = (),
) -> DataFrame:
    """Add a ``terms`` array with one entry per feature. Unknown patients and codes get a separate level."""
    patient_lookup = (
        patients.filter("record_no IS NOT NULL")
        .groupBy("record_no")
        .agg(expr("min_by(struct(birth_date, gender), patient_id) AS chart"))
        .select("record_no", "chart.*")
    )
    joined = salted_join(
        visits,
        patient_lookup,
        ["record_no"],
        hot_keys,
        spread_by="encounter_id",
        how="left",
    )
    with_first_code = joined.withColumn(
        "code", expr("trim(substring_index(codes, ',', 1))")
    )
    terms = ", ".join(
        f"concat('{name}=', coalesce(string({sql}), 'unknown'))"
        for name, sql in FEATURES.items()
    )
    return join_categories(with_first_code, categories).withColumn(
        "terms", expr(f"array({terms})")
    )


def train_scorecard(examples: DataFrame) -> DataFrame:
    """Fit a scorecard of ``term`` and ``log_odds`` on rows with ``terms`` and ``admitted``.

    Visits with the same terms and outcome are aggregated into one weighted row, so the cost per iteration
    doesn't grow with the visit count. Every term gets a coefficient. Raises ``ArithmeticError`` if the fit
    doesn't converge.
    """
    weighted_examples = materialize(count_copies(examples.select("terms", "admitted")))
    num_visits, num_admitted = (
        weighted_examples.selectExpr("sum(copies)", "sum(copies * admitted)")
        .fillna(0)
        .first()
    )
    if num_admitted in (0, num_visits):
        log_odds = {
            INTERCEPT: math.log((num_admitted + 1) / (num_visits - num_admitted + 1))
        }
    else:
        vocabulary = sorted(
            term
            for (term,) in weighted_examples.select(explode("terms"))
            .distinct()
            .collect()
        )
        vectors = CountVectorizerModel.from_vocabulary(
            vocabulary, "terms", "features"
        ).transform(weighted_examples)
        model = LogisticRegression(
            labelCol="admitted",
            weightCol="copies",
            regParam=PRIOR_PRECISION / num_visits,
            standardization=False,
            tol=TOLERANCE,
            maxIter=PASSES_BEFORE_GIVING_UP,
        ).fit(vectors)
        if model.summary.totalIterations >= PASSES_BEFORE_GIVING_UP:
            raise ArithmeticError(
                f"the admission model did not converge in {PASSES_BEFORE_GIVING_UP} passes"
            )
        log_odds = {
            INTERCEPT: model.intercept,
            **dict(zip(vocabulary, model.coefficients.toArray().tolist())),
        }
    # Round away floating-point noise caused by the order in which task gradients are summed.
    entries = [
        {"term": term, "log_odds": round(value, DECIMALS)}
        for term, value in log_odds.items()
    ]
    return create_literal_df(
        examples.sparkSession, entries, "term: string, log_odds: double"
    )


def score(examples: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add the predicted ``risk`` by joining each term to the full scorecard. Unseen terms contribute zero log-odds."""
    scored = examples.withColumn(
        "risk", scorecard.filter(col("term") == INTERCEPT).select("log_odds").scalar()
    )
    coefficients = broadcast_if_small(scorecard)
    for feature_idx in range(len(FEATURES)):
        joined = scored.withColumn("term", get("terms", feature_idx)).join(
            coefficients, "term", "left"
        )
        scored = joined.select(
            *examples.columns, expr("risk + coalesce(log_odds, 0) AS risk")
        )
    return scored.withColumn("risk", expr("1 / (1 + exp(-risk))"))
