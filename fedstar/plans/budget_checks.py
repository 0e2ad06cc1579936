"""Budget checks and profiles that read the source lines, including null amounts, rather than the fact tables."""

from pyspark.sql import DataFrame

from fedstar.functions.measures import money_sum, ratio
from fedstar.operators.grouping import aggregate_by, union_all
from fedstar.plans import staging
from fedstar.plans.dimensions import get_dimension
from fedstar.plans.facts import BUDGET_SUMS, FACTS
from fedstar.sources.extracts import Extracts

# Maximum allowed difference between the two sheets for a project's budget or actual amount.
SPLIT_TOLERANCE = 1

# 2^14 buckets give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _union_budget_splits(extracts: Extracts) -> DataFrame:
    columns = (
        "entity_code_num",
        "reporting_year",
        "project_name",
        "budget_amount",
        "actual_amount",
    )
    return union_all(
        sheet.staged(extracts, *columns).selectExpr(f"'{split}' AS budget_split", "*")
        for split, sheet in (
            ("FOCUS_AREA", staging.BUDGET_FOCUS_AREA),
            ("EXPENSE", staging.BUDGET_EXPENSE),
        )
    )


def budget_split_check(extracts: Extracts) -> DataFrame:
    """Return projects whose focus-area and expense totals differ, or that appear in only one sheet.

    The sheets are unioned and aggregated once, which also makes key matching null-safe.
    """
    sum_exprs = {
        f"{prefix}_{measure}": money_sum(
            f"IF(budget_split = '{split}', coalesce({measure}_amount, 0), NULL)"
        )
        for measure in ("budget", "actual")
        for prefix, split in (("focus", "FOCUS_AREA"), ("expense", "EXPENSE"))
    }
    project_totals = aggregate_by(
        _union_budget_splits(extracts),
        ["entity_code_num", "reporting_year", "project_name"],
        **sum_exprs,
    )
    max_diff = "greatest(abs(focus_budget - expense_budget), abs(focus_actual - expense_actual))"
    return project_totals.selectExpr(
        "*",
        f"""CASE WHEN expense_budget IS NULL THEN 'ONLY_FOCUS_AREA'
                 WHEN focus_budget IS NULL THEN 'ONLY_EXPENSE'
                 WHEN {max_diff} > {SPLIT_TOLERANCE} THEN 'MISMATCH' END AS finding""",
    ).where("finding IS NOT NULL")


def budget_data_gaps(extracts: Extracts, dim_organisation: DataFrame) -> DataFrame:
    """Count budget lines with no amounts by region and year, so missing data is not mistaken for zero spending."""
    by_entity = aggregate_by(
        _union_budget_splits(extracts),
        ["budget_split", "reporting_year", "entity_code_num"],
        lines="count(*)",
        blank_lines="count_if(budget_amount IS NULL AND actual_amount IS NULL)",
    )
    with_region = get_dimension("dim_organisation").attach(
        by_entity,
        dim_organisation,
        {"region_name": "region_name"},
        on=["entity_code_num"],
    )
    return aggregate_by(
        with_region,
        ["budget_split", "reporting_year", "region_name"],
        line_count="sum(lines)",
        lines_without_figures="sum(blank_lines)",
        gap_share=ratio("sum(blank_lines)", "sum(lines)"),
        organisations_affected="count_if(blank_lines > 0 AND entity_code_num IS NOT NULL)",
    )


def compute_control_totals(raw_focus_lines: DataFrame) -> DataFrame:
    """Compute a stored raw table's row count and actual spending per source file and load batch."""
    return aggregate_by(
        staging.stage(staging.BUDGET_FOCUS_AREA.table, raw_focus_lines),
        ["source_file", "load_batch_id"],
        row_count="count(*)",
        load_ts="max(load_ts)",
        actual_amount=BUDGET_SUMS["actual_amount"],
    )


def approx_project_counts(extracts: Extracts) -> DataFrame:
    """Estimate distinct project and organisation counts per focus area, by year and across all years.

    Only fixed-size HyperLogLog sketches are shuffled. The yearly sketches are merged for the overall row.
    """
    yearly_sketches = aggregate_by(
        staging.BUDGET_FOCUS_AREA.staged(extracts).where("focus_area IS NOT NULL"),
        ["focus_area", "reporting_year"],
        lines="count(*)",
        projects=f"hll_sketch_agg(project_name, {_SKETCH_BITS})",
        organisations=f"hll_sketch_agg(entity_code_num, {_SKETCH_BITS})",
    )
    periods_expr = (
        "stack(2, 'YEAR', reporting_year, 'ALL', NULL) AS (period, reporting_year)"
    )
    return aggregate_by(
        yearly_sketches.selectExpr("* EXCEPT (reporting_year)", periods_expr),
        ["period", "focus_area", "reporting_year"],
        line_count="sum(lines)",
        approx_projects="hll_sketch_estimate(hll_union_agg(projects))",
        approx_organisations="hll_sketch_estimate(hll_union_agg(organisations))",
    )


def approx_utilisation_quantiles(extracts: Extracts) -> DataFrame:
    """Estimate the p10, p50 and p90 of project budget utilisation per year and focus area."""
    fact = FACTS["fact_budget_focus_area"]
    grain_totals = aggregate_by(fact.sheet.staged(extracts), fact.grain, **BUDGET_SUMS)
    funded = grain_totals.where(
        "reporting_year IS NOT NULL AND focus_area IS NOT NULL AND budget_amount > 0"
    )
    utilisation = ratio("actual_amount", "budget_amount")
    quantiles = aggregate_by(
        funded,
        ["reporting_year", "focus_area"],
        grain_count="count(*)",
        p=f"percentile_approx({utilisation}, array(0.1D, 0.5D, 0.9D), {_QUANTILE_ACCURACY})",
    )
    return quantiles.selectExpr(
        "* EXCEPT (p)", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90"
    )
