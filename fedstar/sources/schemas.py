"""Explicit schemas for all input tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = "text"
YEAR = "year"
COUNT = "count"
AMOUNT = "amount"
DATE = "date"


def _columns_of_type(logical_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, logical_type)


def _schema(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from column names or (name, type) pairs. The type defaults to string."""
    typed_columns = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType([StructField(*column) for column in typed_columns])


# Service count columns of an emergency response.
SERVICE_COLUMNS = (
    "fp_services",
    "obst_services",
    "gynaec_services",
    "hiv_aids_services",
    "sti_services",
    "sgbv_specialised_services",
    "comprehensive_abortion_care",
    "paediatric_services",
    "fertility_services",
    "urology_services",
    "srh_services",
    "non_srh_services",
)

# Response count columns, mapped to their (gender, service mode).
GENDER_COLUMNS = {
    "male_clinical_services": ("Male", "Clinical Service"),
    "female_clinical_services": ("Female", "Clinical Service"),
    "nonbinary_clinical_services": ("Non-Binary", "Clinical Service"),
    "male_awareness_session": ("Male", "Awareness Session"),
    "female_awareness_session": ("Female", "Awareness Session"),
    "nonbinary_awareness_session": ("Non-Binary", "Awareness Session"),
}

# Business columns of each raw table and their logical types. All of them arrive as strings.
RAW_CELLS = {
    "raw_membership_details": {
        **_columns_of_type(
            TEXT, "region", "affiliate_name", "country_of_operation", "entity_code"
        ),
        "year": YEAR,
        **_columns_of_type(
            TEXT,
            "organisation_name_en",
            "organisation_name",
            "primary_contact",
            "contact_email",
        ),
        **_columns_of_type(
            AMOUNT,
            "grant_y1_usd",
            "grant_y2_provisional_usd",
            "grant_y3_provisional_usd",
        ),
    },
    "raw_budget_focus_area": {
        "entity_code": TEXT,
        "year": YEAR,
        **_columns_of_type(TEXT, "project_name", "focus_area", "strategic_priority"),
        **_columns_of_type(AMOUNT, "budget_amount", "actual_amount"),
    },
    "raw_budget_expense": {
        "entity_code": TEXT,
        "year": YEAR,
        **_columns_of_type(TEXT, "project_name", "expense_category"),
        **_columns_of_type(AMOUNT, "budget_amount", "actual_amount"),
    },
    "raw_total_income": {
        "entity_code": TEXT,
        "year": YEAR,
        **_columns_of_type(
            AMOUNT, "federation_income", "international_income", "local_income"
        ),
    },
    "raw_dhis_values": {
        "year": YEAR,
        "data_name": TEXT,
        "country_name": TEXT,
        "metric_value": AMOUNT,
    },
    "raw_humanitarian_er": {
        "funding": TEXT,
        **_columns_of_type(DATE, "start_date", "end_date"),
        "year": YEAR,
        **_columns_of_type(TEXT, "region", "country", "member_association"),
        "grant_usd": AMOUNT,
        **_columns_of_type(TEXT, "disasters_category", "sub_category"),
        **_columns_of_type(COUNT, "proposed_people_reach", "actual_people_reached"),
        **_columns_of_type(COUNT, "people_affected_alert", "est_people_affected_alert"),
        **_columns_of_type(COUNT, *SERVICE_COLUMNS, *GENDER_COLUMNS),
        **_columns_of_type(
            COUNT, "deliveries_conducted", "clean_delivery_kits", "dignity_hygiene_kits"
        ),
        **_columns_of_type(COUNT, "awareness_session_clients", "trainings_conducted"),
        "cyps": AMOUNT,
        **_columns_of_type(
            COUNT, "unintended_pregnancies_averted", "maternal_deaths_averted"
        ),
    },
    "raw_humanitarian_training": {
        "year": YEAR,
        **_columns_of_type(TEXT, "training_topic", "country"),
        **_columns_of_type(COUNT, "training_number", "people_trend"),
        **_columns_of_type(
            TEXT, "region", "member_association", "funding", "conducted_by"
        ),
    },
}

_LINEAGE_FIELDS = (
    ("source_row_number", LongType()),
    "source_file",
    "source_sheet",
    "load_batch_id",
    ("load_ts", TimestampNTZType()),
)
LINEAGE_COLUMNS = tuple(_schema(*_LINEAGE_FIELDS).names)

SCHEMAS = {
    **{
        table: _schema(*_LINEAGE_FIELDS, *columns)
        for table, columns in RAW_CELLS.items()
    },
    "ref_lists": _schema(
        "list_name",
        "entry_key",
        "country_name_iso_official",
        "country_name_common",
        "iso_alpha3",
        "country_name_display",
        "override_reason",
        "region_name",
        "service_group",
        "source_domain",
        ("is_srh", BooleanType()),
        ("is_sgbv", BooleanType()),
        ("is_total_rollup", BooleanType()),
        "conforms_to_humanitarian",
        "method_category",
        "training_topic_name_std",
        ("is_safeguarding", BooleanType()),
        ("is_youth_related", BooleanType()),
    ),
    "ref_locations": _schema(
        "ma_name_reference",
        "country_reference",
        "sample_location_city",
        ("latitude", DecimalType(9, 4)),
        ("longitude", DecimalType(9, 4)),
    ),
    "ref_user_access": _schema(
        "user_email",
        "region_code",
        "country_iso3",
        "ma_uin",
        "function_role",
        "access_level",
        "role_name",
    ),
    "resolution_decisions": _schema(
        "decision_id",
        "exception_key",
        "decision_type",
        "raw_key",
        "resolved_value",
        "decided_by",
        ("decided_at", TimestampNTZType()),
        "notes",
        ("is_active", BooleanType()),
    ),
    "run_steps": _schema(
        "run_id",
        "run_kind",
        "step_name",
        "status",
        ("started_at", TimestampNTZType()),
        ("completed_at", TimestampNTZType()),
        "target_name",
        "error_message",
    ),
}
