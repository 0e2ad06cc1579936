"""Machine learning queries that support planning, trained on the extracts."""

from pyspark.sql import DataFrame, SparkSession

from fedstar.plans import learning, staging
from fedstar.sources.extracts import Extracts


def predict_response_reach(
    spark: SparkSession, data_dir: str, last_training_year: int = 2024
) -> DataFrame:
    """Predict reach for recent responses and for those with no reported reach."""
    return learning.predict_response_reach(
        staging.RESPONSES.staged(Extracts(spark, data_dir)), last_training_year
    )


def suggest_focus_area(
    spark: SparkSession, data_dir: str, last_training_year: int = 2024
) -> DataFrame:
    """Predict a focus area for each new or unlabelled project."""
    return learning.suggest_focus_area(
        staging.BUDGET_FOCUS_AREA.staged(Extracts(spark, data_dir)), last_training_year
    )


def income_peer_groups(
    spark: SparkSession, data_dir: str, groups: int = 4
) -> DataFrame:
    """Cluster organisations by their mix of income sources."""
    return learning.income_peer_groups(
        staging.INCOME.staged(Extracts(spark, data_dir)), groups
    )
