"""Grouping columns shared across reports."""

from fedstar.plans.reports.metrics import YEAR

COUNTRY_YEAR = (YEAR, "region_name", "country_name_display")
PROVIDER_YEAR = (*COUNTRY_YEAR, "iso_alpha3", "ma_uin", "affiliate_name")
SERVICE_TYPE = (
    "service_type_name",
    "service_group",
    "is_srh",
    "is_sgbv",
    "is_total_rollup",
)
COUNTRY_LEVELS = {"REGION": "region_name", "COUNTRY": "country_name_display"}
