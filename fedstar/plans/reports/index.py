"""Registry of parameterless reports, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fedstar.plans import runs, staging, stewardship
from fedstar.plans.reports import assurance, federation, finance, health, humanitarian
from fedstar.plans.star import StarSchema
from fedstar.sources.csv_files import INGESTION_STEPS

# The KPI and governance views that every build publishes for use in SQL.
VIEWS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "budget_variance": finance.budget_variance,
    "budget_variance_by_category": finance.budget_variance_by_category,
    "commodity_execution": finance.commodity_execution,
    "organisation_income": finance.organisation_income,
    "service_delivery": health.service_delivery,
    "cyp_achievement": health.cyp_achievement,
    "client_reach": health.client_reach,
    "youth_engagement": health.youth_engagement,
    "humanitarian_kpis": humanitarian.humanitarian_kpis,
    "humanitarian_service_delivery": humanitarian.humanitarian_service_delivery,
    "displacement_reach": humanitarian.displacement_reach,
    "response_duration": humanitarian.response_duration,
    "gender_equity": humanitarian.gender_equity,
    "safeguarding_services": humanitarian.safeguarding_services,
    "safeguarding_training": humanitarian.safeguarding_training,
    "uin_traceability": federation.uin_traceability,
    "reconcile_summary": assurance.reconcile_summary,
    "reconcile_by_file": assurance.reconcile_by_file,
    "data_freshness": assurance.data_freshness,
    "data_as_of": assurance.data_as_of,
    "not_null_report": lambda star: staging.not_null_report(
        star.table("extract_profile")
    ),
    "review_queue": lambda star: stewardship.review_queue(
        star.table("load_exceptions")
    ),
    "conflict_queue": lambda star: stewardship.conflict_queue(
        star.table("load_exceptions"),
        star.table("quarantine_rows"),
        star.table("current_decisions"),
    ),
    "run_status": lambda star: runs.with_recency(
        star.table(runs.RUN_LOG), "hours_since_last_run"
    ),
    "build_run_status": lambda star: runs.with_recency(
        runs.build_attempts(star.table(runs.BUILD_STEPS)),
        "hours_since_last_run",
        key="run_id, attempt",
    ),
    "ingestion_run_status": lambda star: runs.ingestion_outcomes(
        star.table(INGESTION_STEPS)
    ),
}

REPORTS = VIEWS | {
    "budget_drilldown": finance.budget_drilldown,
    "commodity_execution_ranking": finance.commodity_execution_ranking,
    "role_scoped_budget": finance.role_scoped_budget,
    "income_drilldown": finance.income_drilldown,
    "self_sufficiency_ranking": finance.self_sufficiency_ranking,
    "cyp_by_method_category": health.cyp_by_method_category,
    "method_availability_change": health.method_availability_change,
    "client_metrics": health.client_metrics,
    "youth_service_share_by_country": health.youth_service_share_by_country,
    "response_metrics": humanitarian.response_metrics,
    "cost_per_person_by_funding": humanitarian.cost_per_person_by_funding,
    "displacement_reach_by_region": humanitarian.displacement_reach_by_region,
    "routine_vs_humanitarian_services": humanitarian.routine_vs_humanitarian_services,
    "services_by_gender": humanitarian.services_by_gender,
    "safeguarding_effort": humanitarian.safeguarding_effort,
    "training_metrics": humanitarian.training_metrics,
    "fact_control_totals": assurance.fact_control_totals,
    "count_organisations": federation.count_organisations,
    "federation_scorecard": federation.federation_scorecard,
}

# The primary measure of each KPI view.
KPI_MEASURES = {
    "budget_variance": "budget_amount",
    "budget_variance_by_category": "budget_amount",
    "commodity_execution": "commodity_budget",
    "organisation_income": "federation_income",
    "service_delivery": "services_delivered",
    "cyp_achievement": "cyp_achieved",
    "client_reach": "total_clients",
    "youth_engagement": "youth_services",
    "humanitarian_kpis": "grant_usd",
    "humanitarian_service_delivery": "services_delivered",
    "displacement_reach": "people_reached_displacement",
    "response_duration": "response_duration_days",
    "gender_equity": "female_services",
    "safeguarding_services": "sgbv_services",
    "safeguarding_training": "safeguarding_trainings",
}
