"""MLlib-based planning models trained on the extracts: reach prediction, focus area suggestion and peer grouping."""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from fedstar.concurrency import run_concurrently
from fedstar.functions.measures import ratio
from fedstar.operators.grouping import first_per_key, aggregate_by
from fedstar.operators.joins import skew_aware_join
from fedstar.plans.facts import INCOME_AMOUNTS
from fedstar.sources.scratch import pin

# Features available when a response is planned. The first is the strongest predictor of its reach.
_NUMERIC_FEATURES = (
    "proposed_people_reach",
    "grant_usd",
    "est_people_affected_alert",
    "people_affected_alert",
    "datediff(end_date, start_date) + 1",
)
_CATEGORICAL_FEATURES = ("funding", "disasters_category", "sub_category", "region")
_FEATURE_HASH_BUCKETS = 256
_MAX_COUNT = 1e18

_CLUSTERING_SEEDS = (1, 2, 3)


def predict_response_reach(responses: DataFrame, last_training_year: int) -> DataFrame:
    """Predict the reach of each staged response that is after `last_training_year` or has no reported reach.

    Reach scales with the size of a response, so the model is a log-log regression. Interaction terms give
    the other numeric features a second set of coefficients when the proposed reach is missing.
    """
    logs = [f"coalesce(ln({feature}), 0)" for feature in _NUMERIC_FEATURES]
    missing = [f"IF({feature} > 0, 0D, 1D)" for feature in _NUMERIC_FEATURES]
    features = {
        f"x{i}": sql
        for i, sql in enumerate(
            [*logs, *missing, *(f"{missing[0]} * {log}" for log in logs[1:])]
        )
    }
    features_df = pin(
        responses.selectExpr(
            "source_row_number AS response_key",
            "reporting_year",
            "actual_people_reached",
            f"IF(reporting_year <= {last_training_year}, ln(actual_people_reached), NULL) AS label",
            *(f"{sql} AS {name}" for name, sql in features.items()),
            *(f"lower({name}) AS {name}" for name in _CATEGORICAL_FEATURES),
        )
    )
    train_df = features_df.where("label IS NOT NULL")
    unlabelled_df = features_df.where("label IS NULL")
    if train_df.isEmpty():
        predictions = unlabelled_df.selectExpr("*", "x0 AS prediction")
    else:
        stages = [
            FeatureHasher(
                inputCols=list(_CATEGORICAL_FEATURES),
                outputCol="labels",
                numFeatures=_FEATURE_HASH_BUCKETS,
            ),
            VectorAssembler(inputCols=[*features, "labels"], outputCol="features"),
            LinearRegression(solver="normal", regParam=0.01),
        ]
        predictions = Pipeline(stages=stages).fit(train_df).transform(unlabelled_df)
    return predictions.selectExpr(
        "response_key",
        "reporting_year",
        "actual_people_reached",
        f"least(greatest(exp(prediction), 1D), {_MAX_COUNT}) AS predicted_reach",
    )


def get_main_focus_areas(budget_lines: DataFrame, last_training_year: int) -> DataFrame:
    """Return the focus area with the largest budget for each project name, and flag the training examples."""
    area_budgets = aggregate_by(
        budget_lines.where("project_name IS NOT NULL"),
        ["project_name", "focus_area"],
        budget="sum(coalesce(budget_amount, 0))",
        first_year="min(reporting_year)",
    )
    return aggregate_by(
        area_budgets,
        ["project_name"],
        main_focus_area="min(struct(focus_area IS NULL, -budget, focus_area)).focus_area",
        is_example=f"count(focus_area) > 0 AND count_if(first_year <= {last_training_year}) > 0",
    )


def suggest_focus_area(budget_lines: DataFrame, last_training_year: int) -> DataFrame:
    """Suggest a focus area for each new or untagged project based on the words in its name.

    Each unigram and bigram votes for the most common area among the training examples that contain it,
    weighted by confidence and support. Every name also includes the empty term, which votes for the most
    common area overall, so a name with only out-of-vocabulary words still gets a suggestion.
    """
    projects = pin(get_main_focus_areas(budget_lines, last_training_year))
    tokens = projects.selectExpr(
        "*",
        r"regexp_extract_all(lower(project_name), r'[\p{L}\p{M}\p{N}]+', 0) AS words",
    )
    bigrams = "transform(words, (word, n) -> concat_ws(' ', word, get(words, n + 1)))"
    terms = tokens.selectExpr(
        *projects.columns,
        f"explode(array_distinct(concat(array(''), words, {bigrams}))) AS term",
    )

    term_counts = aggregate_by(
        terms.where("is_example"), ["term", "main_focus_area"], examples="count(*)"
    )
    term_weights = aggregate_by(
        term_counts,
        ["term"],
        suggested_focus_area="min(struct(-examples, main_focus_area)).main_focus_area",
        weight="CAST(pow(max(examples) / (sum(examples) + 5), 4) AS DECIMAL(18, 17))",
    )
    votes = skew_aware_join(terms.where("NOT is_example"), pin(term_weights), ["term"])
    scores = aggregate_by(
        votes,
        ["project_name", "main_focus_area", "suggested_focus_area"],
        support="sum(weight)",
    )
    suggestions = first_per_key(
        scores,
        ["project_name"],
        ["support IS NULL", "-support", "suggested_focus_area"],
    )
    return suggestions.drop("support")


def income_peer_groups(income: DataFrame, num_groups: int) -> DataFrame:
    """Cluster organisations by their shares of federation, international and local income.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is kept.
    The number of groups is capped at the number of distinct income share combinations.
    """
    sums = {amount: f"sum(coalesce({amount}, 0))" for amount in INCOME_AMOUNTS}
    totals_df = aggregate_by(
        income.where("entity_code_num IS NOT NULL"), ["entity_code_num"], **sums
    )
    total_sql = " + ".join(INCOME_AMOUNTS)
    shares = {
        amount.replace("_income", "_share"): ratio(amount, total_sql)
        for amount in INCOME_AMOUNTS
    }
    valid_df = totals_df.where(
        f"least({', '.join(INCOME_AMOUNTS)}) >= 0 AND {total_sql} > 0"
    )
    shares_df = pin(
        valid_df.selectExpr(
            "entity_code_num", *(f"{sql} AS {name}" for name, sql in shares.items())
        )
    )
    num_groups = shares_df.select(*shares).distinct().limit(num_groups).count()
    if num_groups < 2:
        return shares_df.selectExpr("*", "1 AS peer_group")
    features_df = VectorAssembler(
        inputCols=list(shares), outputCol="features"
    ).transform(shares_df)
    fit_tasks = (
        partial(KMeans(k=num_groups, seed=seed, tol=1e-3).fit, features_df)
        for seed in _CLUSTERING_SEEDS
    )
    model = min(
        run_concurrently(income.sparkSession, *fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    return model.transform(features_df).selectExpr(
        *shares_df.columns, "prediction + 1 AS peer_group"
    )
