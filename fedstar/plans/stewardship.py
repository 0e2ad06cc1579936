"""Data stewardship state persisted across runs: finding history, quarantined rows and review queues."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedstar.config import Run, Settings
from fedstar.functions.cells import match_key
from fedstar.functions.literals import literal, recode
from fedstar.operators.grouping import first_per_key, aggregate_by
from fedstar.operators.joins import broadcast_if_small, compute_salt_factors, lookup
from fedstar.plans import staging
from fedstar.plans.exceptions import FINDING_COLUMNS
from fedstar.plans.identity.decisions import COUNTRY_DECISION, HOME_DECISION
from fedstar.plans.identity.resolution import Identities
from fedstar.plans.responses import response_key, with_identities, with_verdicts
from fedstar.sources.schemas import SCHEMAS

# The decision type that resolves each rule's findings; other findings must be fixed in the source.
DECISION_TYPE_BY_RULE = {"MA-02": HOME_DECISION, "CO-05": COUNTRY_DECISION}

_SOURCE_TABLE = literal(staging.RESPONSES.table.upper())
_SOURCE_ROW_KEY = ("source_file", "source_sheet", "source_row_number")
_QUARANTINE_ID = f"md5(to_json(struct({_SOURCE_TABLE} AS source_table, {', '.join(_SOURCE_ROW_KEY)}))) AS quarantine_id"


def build_history_updates(
    findings_df: DataFrame, history_df: DataFrame | None, run: Run
) -> DataFrame:
    """Build history rows from this run's findings, deduplicated by `exception_key` and preserving `first_detected_at`.

    `findings_df` must be a full evaluation of the rules, because any missing finding is treated as closed.
    """
    key_fields_sql = ", ".join(f"coalesce({name}, '')" for name in FINDING_COLUMNS[:4])
    keyed_df = findings_df.selectExpr(
        f"md5(concat_ws('|', {key_fields_sql})) AS exception_key", *FINDING_COLUMNS
    )
    current_df = first_per_key(keyed_df, ["exception_key"], FINDING_COLUMNS)
    first_detected_expr = literal(run.at)
    if history_df is not None:
        existing_df = history_df.selectExpr("exception_key", "first_detected_at")
        current_df = current_df.join(
            broadcast_if_small(existing_df), "exception_key", "left"
        )
        first_detected_expr = f"coalesce(first_detected_at, {first_detected_expr})"
    return current_df.selectExpr(
        "exception_key",
        *FINDING_COLUMNS,
        f"{literal(run.run_id)} AS load_batch_id",
        f"{first_detected_expr} AS first_detected_at",
        f"{literal(run.at)} AS last_seen_at",
    )


def screen_responses(raw: DataFrame, identities: Identities) -> DataFrame:
    """Classify responses as accepted or rejected. Rejected responses keep their raw row in the `delivered` struct.

    Columns are cast after the joins to avoid shuffling both a raw and a typed copy of each row.
    """
    resolved_df = with_identities(raw, identities).selectExpr(
        "*", f"struct({', '.join(raw.columns)}) AS delivered"
    )
    classified_df = with_verdicts(
        staging.stage(staging.RESPONSES.table, resolved_df), identities.settings
    )
    return classified_df.withColumn(
        "delivered", F.expr("IF(reject_rule IS NULL, NULL, delivered)")
    )


def build_new_quarantine_rows(
    screened_df: DataFrame, existing_df: DataFrame | None, run: Run
) -> DataFrame:
    """Return a snapshot of each rejected response that is not yet quarantined. Released rows are never deleted."""
    raw_fields_sql = ", ".join(
        f"delivered.{name}" for name in SCHEMAS[staging.RESPONSES.table].names
    )
    json_expr = f"to_json(struct({raw_fields_sql}), map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"
    snapshots_df = screened_df.where("reject_rule IS NOT NULL").selectExpr(
        _QUARANTINE_ID,
        "reject_cause AS exception_key",
        f"{_SOURCE_TABLE} AS source_table",
        "source_row_number",
        "load_batch_id",
        f"{json_expr} AS row_data",
        f"{literal(run.at)} AS quarantined_at",
    )
    if existing_df is None:
        return snapshots_df
    return snapshots_df.join(
        broadcast_if_small(existing_df.select("quarantine_id")),
        "quarantine_id",
        "left_anti",
    )


def trace_responses(
    raw: DataFrame, read_table: Callable[[str], DataFrame], settings: Settings
) -> DataFrame:
    """Trace each raw response to the stored tables, returning its load status, measures and quarantine time."""

    def sum_services(fact_table: str, total_col: str) -> DataFrame:
        return aggregate_by(
            read_table(fact_table),
            ["response_key"],
            **{total_col: "sum(CAST(service_count AS DECIMAL(38, 0)))"},
        )

    traced_df = raw.selectExpr(
        *_SOURCE_ROW_KEY, f"{response_key(settings)} AS response_key", _QUARANTINE_ID
    )
    for lookup_df in (
        read_table("fact_response").selectExpr(
            "response_key", "true AS is_loaded", "grant_usd"
        ),
        read_table("rejected_responses").select("response_key", "reject_rule"),
        sum_services("fact_response_service", "service_total"),
        sum_services("fact_response_gender", "gender_total"),
        read_table("quarantine_rows").select("quarantine_id", "quarantined_at"),
    ):
        traced_df = traced_df.join(
            broadcast_if_small(lookup_df), lookup_df.columns[0], "left"
        )
    return traced_df.fillna(False, "is_loaded").select(
        *_SOURCE_ROW_KEY,
        "is_loaded",
        "reject_rule",
        "grant_usd",
        "service_total",
        "gender_total",
        "quarantined_at",
    )


def _get_open_findings(history_df: DataFrame, run: Run | None) -> DataFrame:
    latest_ts = (
        F.expr(literal(run.at))
        if run
        else history_df.selectExpr("max(last_seen_at)").scalar()
    )
    return history_df.where(F.col("last_seen_at") == latest_ts).selectExpr(
        "exception_key",
        *FINDING_COLUMNS,
        "first_detected_at",
        "last_seen_at",
        "datediff(CAST(last_seen_at AS DATE), CAST(first_detected_at AS DATE)) AS days_open",
    )


def _sort_by_priority(findings_df: DataFrame) -> DataFrame:
    # Break ties on the key so that findings with the same severity and date can be split across sort partitions.
    return findings_df.orderBy(F.desc("severity"), "first_detected_at", "exception_key")


def review_queue(history_df: DataFrame, run: Run | None = None) -> DataFrame:
    """Return the open findings with their age.

    Open findings are those with the latest `last_seen_at`. Pass the latest `run` to get an empty queue if that run
    had no findings.
    """
    return _sort_by_priority(_get_open_findings(history_df, run))


def conflict_queue(
    history_df: DataFrame,
    quarantine_df: DataFrame,
    decisions_df: DataFrame,
    run: Run | None = None,
) -> DataFrame:
    """Return each open finding with its required decision type, quarantined row count and current decision."""
    findings_df = _get_open_findings(history_df, run)
    keyed_df = findings_df.selectExpr(
        "*",
        f"{recode('exception_type', DECISION_TYPE_BY_RULE)} AS decision_type",
        f"{match_key('subject')} AS normalized_key",
    )
    quarantine_counts_df = aggregate_by(
        quarantine_df.selectExpr("exception_key AS subject"),
        ["subject"],
        held_rows="count(*)",
    )
    decision_keys = ["decision_type", "normalized_key"]
    subject_salt, decision_salt = compute_salt_factors(
        keyed_df, [["subject"], decision_keys]
    )
    enriched_df = lookup(
        lookup(keyed_df, quarantine_counts_df, ["subject"], fan_out=subject_salt),
        decisions_df,
        decision_keys,
        fan_out=decision_salt,
    )
    return _sort_by_priority(
        enriched_df.selectExpr(
            *findings_df.columns,
            "decision_type AS decision_type_required",
            "decision_type IS NOT NULL AS is_resolvable_via_app",
            "coalesce(held_rows, 0) AS quarantined_row_count",
            "decided_by AS prior_decision_by",
            "decided_at AS prior_decision_at",
            "resolved_value AS prior_decision_value",
        )
    )


def get_release_outcomes(
    previous_rejects_df: DataFrame,
    current_rejects_df: DataFrame,
    fact_response: DataFrame,
    dim_organisation: DataFrame,
) -> DataFrame:
    """Return the outcome of each response rejected in either of two runs, with the organisation UIN if released."""
    previous_df = previous_rejects_df.selectExpr(
        "response_key", "reject_rule AS rule_run1"
    )
    current_df = current_rejects_df.selectExpr(
        "response_key", "reject_rule AS rule_run2"
    )
    loaded_df = broadcast_if_small(fact_response.selectExpr("response_key", "ma_key"))
    joined_df = previous_df.join(current_df, "response_key", "full").join(
        loaded_df, "response_key", "left"
    )
    return lookup(
        joined_df, dim_organisation.selectExpr("ma_key", "ma_uin"), ["ma_key"]
    ).selectExpr(
        "response_key",
        "rule_run1",
        "rule_run2",
        """CASE WHEN rule_run2 IS NULL THEN 'RELEASED'
                WHEN rule_run1 IS NULL THEN 'NEWLY_REJECTED'
                ELSE 'STILL_REJECTED' END AS outcome""",
        "ma_uin",
    )
