"""Manual decisions by data stewards that resolve ambiguous identities."""

from pyspark.sql import DataFrame

from fedstar.functions.cells import match_key
from fedstar.operators.grouping import last_per_key

COUNTRY_DECISION = "COUNTRY"
HOME_DECISION = "MA_HOME_COUNTRY"


def current_decisions(decisions_df: DataFrame) -> DataFrame:
    """Return the latest active decision per type and key. Inactive decisions never supersede older active ones."""
    active_df = decisions_df.where(
        f"is_active AND decision_type IN ('{COUNTRY_DECISION}', '{HOME_DECISION}') AND trim(raw_key) != ''"
    ).selectExpr(
        "decision_type",
        f"{match_key('raw_key')} AS normalized_key",
        "decision_id",
        "resolved_value",
        "decided_by",
        "decided_at",
        "notes",
    )
    return last_per_key(
        active_df, ["decision_type", "normalized_key"], ["decided_at", "decision_id"]
    )
