"""Staging layer: clean and cast raw rows, and run not-null checks on required columns."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fedstar.functions import cells
from fedstar.functions.literals import case_when, literal, create_literal_df
from fedstar.operators.grouping import aggregate_by, union_all
from fedstar.sources import schemas
from fedstar.sources.extracts import Extracts

_TYPE_CONVERTERS = {
    schemas.TEXT: cells.clean,
    schemas.YEAR: cells.to_year,
    schemas.COUNT: cells.to_count,
    schemas.AMOUNT: cells.to_amount,
    schemas.DATE: cells.to_date,
}
_COLUMN_RENAMES = {
    "year": "reporting_year",
    "training_number": "training_count",
    "people_trend": "people_trained",
}

# Above this many columns, codegen emits a method too large for the JVM to JIT-compile, which runs far slower.
_CELLS_PER_CODEGEN_METHOD = 20


def _force_codegen_split(sql: str) -> str:
    """Repeat an expression so subexpression elimination gives it its own generated method. The value is unchanged."""
    return f"greatest({sql}, {sql})"


def stage(table: str, raw_df: DataFrame, *columns: str) -> DataFrame:
    """Clean and cast a batch or streaming raw table, preserving all rows and their lineage.

    `entity_code` is also split into an acronym and a number. If `columns` are given, only those are returned.
    """
    column_exprs = {
        name: name for name in raw_df.columns if name not in schemas.RAW_CELLS[table]
    }
    is_wide = len(schemas.RAW_CELLS[table]) > _CELLS_PER_CODEGEN_METHOD
    for column, column_type in schemas.RAW_CELLS[table].items():
        cast_expr = _TYPE_CONVERTERS[column_type](column)
        column_exprs[_COLUMN_RENAMES.get(column, column)] = (
            _force_codegen_split(cast_expr)
            if is_wide and column_type != schemas.TEXT
            else cast_expr
        )
        if column == "entity_code":
            column_exprs |= {
                "ma_acronym": cells.entity_acronym(column),
                "entity_code_num": cells.entity_number(column),
            }
    return raw_df.selectExpr(
        *(f"{column_exprs[name]} AS {name}" for name in columns or column_exprs)
    )


@dataclass(frozen=True)
class Sheet:
    """Definition of one of the nine extracts: a raw table, or one sheet of it, and its required columns."""

    model_name: str
    table: str
    required: tuple[str, ...]
    source_sheet: str | None = None

    @property
    def condition(self) -> str:
        """SQL predicate that selects this extract's rows from the raw table."""
        return (
            f"source_sheet = {literal(self.source_sheet)}"
            if self.source_sheet
            else "true"
        )

    def raw(self, extracts: Extracts) -> DataFrame:
        """Read the extract's raw rows."""
        return extracts.read(self.table).where(self.condition)

    def staged(self, extracts: Extracts, *columns: str) -> DataFrame:
        """Read and stage the extract's rows, selecting only `columns` if given."""
        return stage(self.table, self.raw(extracts), *columns)


# Returns the staged rows of an extract.
StagedReader = Callable[[Sheet], DataFrame]

# The nine extracts, with the model names used in data-quality reports.
MEMBERSHIP = Sheet(
    "stg_membership", "raw_membership_details", ("entity_code", "reporting_year")
)
BUDGET_FOCUS_AREA = Sheet(
    "stg_budget_focus_area", "raw_budget_focus_area", ("entity_code", "reporting_year")
)
BUDGET_EXPENSE = Sheet("stg_budget_expense", "raw_budget_expense", ("entity_code",))
INCOME = Sheet("stg_total_income", "raw_total_income", ("entity_code",))
HEALTH_SERVICES = Sheet(
    "stg_dhis_srh_service", "raw_dhis_values", ("country_name", "reporting_year"), "SRH"
)
CYP = Sheet("stg_dhis_cyp", "raw_dhis_values", ("country_name",), "CYP")
CLIENT_TOTALS = Sheet(
    "stg_dhis_clients_totals", "raw_dhis_values", ("country_name",), "CLIENTS"
)
RESPONSES = Sheet(
    "stg_humanitarian_er",
    "raw_humanitarian_er",
    ("country", "member_association", "reporting_year"),
)
TRAINING = Sheet("stg_humanitarian_training", "raw_humanitarian_training", ("country",))

SHEETS = (
    MEMBERSHIP,
    BUDGET_FOCUS_AREA,
    BUDGET_EXPENSE,
    INCOME,
    HEALTH_SERVICES,
    CYP,
    CLIENT_TOTALS,
    RESPONSES,
    TRAINING,
)


def extract_profile(
    staged_dfs: Mapping[str, DataFrame],
    *group_cols: str,
    tallies: Iterable[DataFrame] = (),
) -> DataFrame:
    """Compute the row count, latest load time and required-column null counts per extract, source file and year.

    `staged_dfs` maps raw table names to their staged rows, including `delivery`. Rows from an unknown sheet are counted
    under a null `model_name`. The profile feeds the checks and the freshness report, and identifies the data that a
    correction replaces. `group_cols` are additional staged columns to group by. `tallies` are precomputed profiles of
    other tables at the same grain, which are aggregated in place of those tables' rows.
    """
    checked_cols = sorted({column for sheet in SHEETS for column in sheet.required})

    def flag_nulls(table: str) -> DataFrame:
        sheets = [sheet for sheet in SHEETS if sheet.table == table]
        required_cols = sorted(
            {column for sheet in sheets for column in sheet.required}
        )
        return staged_dfs[table].selectExpr(
            f"{literal(table)} AS source_table",
            f"{case_when({sheet.condition: literal(sheet.model_name) for sheet in sheets})} AS model_name",
            "source_file",
            "delivery",
            "reporting_year",
            "load_ts",
            *group_cols,
            "1L AS row_count",
            *(
                f"IF({column} IS NULL, 1L, 0L) AS null_{column}"
                for column in required_cols
            ),
            *(
                f"0L AS null_{column}"
                for column in checked_cols
                if column not in required_cols
            ),
        )

    group_keys = [
        "source_table",
        "model_name",
        "source_file",
        "delivery",
        "reporting_year",
        *group_cols,
    ]
    null_count_aggs = {
        f"null_{column}": f"sum(null_{column})" for column in checked_cols
    }
    combined_df = union_all([*map(flag_nulls, staged_dfs), *tallies])
    return aggregate_by(
        combined_df,
        group_keys,
        row_count="sum(row_count)",
        load_ts="max(load_ts)",
        **null_count_aggs,
    )


def not_null_report(profile_df: DataFrame) -> DataFrame:
    """Return the null count for each required column of each extract, including empty extracts."""
    checks = [
        (sheet.model_name, column) for sheet in SHEETS for column in sheet.required
    ]
    checked_cols = sorted({column for _, column in checks})
    stack_args = ", ".join(
        f"{literal(column)}, null_{column}" for column in checked_cols
    )
    unpivoted_df = profile_df.selectExpr(
        "model_name",
        "row_count",
        f"stack({len(checked_cols)}, {stack_args}) AS (column_name, null_count)",
    )
    keys = ["model_name", "column_name"]
    totals_df = aggregate_by(
        unpivoted_df, keys, row_count="sum(row_count)", null_count="sum(null_count)"
    )
    checks_df = create_literal_df(
        profile_df.sparkSession, checks, model_name="STRING", column_name="STRING"
    )
    return (
        checks_df.join(totals_df, keys, "left")
        .fillna(0)
        .selectExpr("*", "null_count = 0 AS passed")
    )
