"""Row-level access control. A blank scope is unrestricted; an unmatched scope grants no access."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedstar.operators.joins import lookup
from fedstar.operators.numbering import add_row_numbers

_ACCESS_ORDER = (
    "user_email",
    "function_role",
    "region_code",
    "country_iso3",
    "ma_uin",
    "access_level",
)
_ALL_REGIONS = "''"


def user_access(
    users: DataFrame,
    dim_geography: DataFrame,
    dim_country: DataFrame,
    dim_organisation: DataFrame,
) -> DataFrame:
    """Resolve grant scopes to dimension keys. An unmatched scope deactivates the grant instead of widening it."""
    scopes = {
        ("region_code", "geography_key"): dim_geography,
        ("country_iso3", "country_key"): dim_country.withColumnRenamed(
            "iso_alpha3", "country_iso3"
        ),
        ("ma_uin", "ma_key"): dim_organisation,
    }
    order_by = [F.asc_nulls_last(column) for column in _ACCESS_ORDER]
    grants = add_row_numbers(users.selectExpr(*_ACCESS_ORDER), order_by, "access_key")
    for (scope, key), dimension in scopes.items():
        grants = lookup(
            grants, dimension.where(f"{scope} != ''").selectExpr(scope, key), [scope]
        )
    is_active = " AND ".join(
        f"(coalesce({scope}, '') = '' OR {key} IS NOT NULL)" for scope, key in scopes
    )
    return grants.selectExpr(
        "access_key",
        "user_email",
        *(key for _, key in scopes),
        "function_role",
        "access_level",
        f"{is_active} AS is_active",
    )


def role_grants(users: DataFrame) -> DataFrame:
    """Return the regions granted to each shared role. An unrestricted role has a single row with an empty `scope`."""
    grants = users.where("role_name != ''").selectExpr(
        "role_name", f"coalesce(region_code, {_ALL_REGIONS}) AS scope"
    )
    with_widest_scope = grants.distinct().selectExpr(
        "*", "min(scope) OVER (PARTITION BY role_name) AS widest"
    )
    return with_widest_scope.where(f"widest != {_ALL_REGIONS} OR scope = widest").drop(
        "widest"
    )


def apply_role_grants(rows: DataFrame, grants: DataFrame, region_col: str) -> DataFrame:
    """Return each row once per role with access to its region, adding the `role_name`."""
    scoped = rows.selectExpr(
        "*", f"explode(array_distinct(array({region_col}, {_ALL_REGIONS}))) AS scope"
    )
    return lookup(scoped, grants, ["scope"], "inner").drop("scope")
