"""A small federation dataset with one example of each edge case.

All data is synthetic, including the names, the addresses and the corrupted cells.
Rows loaded and decisions made at `LATE_TIMESTAMP` are visible only to the second of two runs.
"""

from datetime import datetime
from decimal import Decimal

from tests.support import EARLY_TIMESTAMP, LATE_TIMESTAMP


def make_rows(columns: str, *rows: tuple, **shared) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples, which may omit trailing columns."""
    return [shared | dict(zip(columns.split(), row, strict=False)) for row in rows]


LISTS = [
    *make_rows(
        "entry_key region_name",
        ("NTH", "North"),
        ("NTHW", "North West"),
        ("STH", "South"),
        ("ISL", None),
        list_name="region",
    ),
    *make_rows(
        "entry_key country_name_iso_official country_name_common",
        ("XVE", "Commonwealth of Velmora", "Velmora"),
        ("XBR", "Brannik", None),
        ("XBK", "Republic of Brannikia", "Brannikia"),
        ("XSE", "Sél d’Aruvan", None),
        ("XTI", None, " Tindle Isles "),
        ("XNO", " ", None),
        list_name="country",
    ),
    *make_rows(
        "entry_key iso_alpha3 country_name_display",
        ("CoV", "XVE", "Velmora"),
        ("cov ", "XBR", "Never used"),
        ("The Isles", "XTI", None),
        ("Disputed", "XBR", "Overruled"),
        ("At sea", None, "International waters"),
        list_name="override",
    ),
    *make_rows(
        "entry_key service_group source_domain is_srh is_sgbv is_total_rollup conforms_to_humanitarian",
        ("All visits", "SRH", "DHIS", True, False, True, None),
        ("Birth spacing", "SRH", "DHIS", True, False, False, "fp_services"),
        ("Spacing advice", "SRH", "Field", True, False, False, "fp_services"),
        (
            "Survivors' care",
            "SRH",
            "DHIS",
            True,
            True,
            False,
            "sgbv_specialised_services",
        ),
        ("Unsorted", None, "DHIS", None, None, None, "male_clinical_services"),
        list_name="service_type",
    ),
    *make_rows(
        "entry_key method_category is_total_rollup",
        ("All methods", "Total", True),
        ("Pill", "Short-acting", False),
        ("Implant", None, False),
        list_name="method",
    ),
    *make_rows(
        "entry_key training_topic_name_std is_safeguarding is_youth_related",
        ("Safe care", "Safe care", False, None),
        ("safe care", "Safe care", True, None),
        ("Peers", "Peer support", False, True),
        ("Misc", None, True, True),
        list_name="topic",
    ),
]

MEMBERSHIP = [
    *make_rows(
        "entity_code year region country_of_operation affiliate_name contact_email grant_y1_usd",
        (
            "FPAV (99)",
            "2023",
            "NTH",
            "Velmora",
            "Old Velmora League",
            "desk@fpav.example",
            "1.5E3",
        ),
        (
            " fpav (99) ",
            "2024.0",
            "NTHO",
            "VELMORA ",
            "Velmora Family League",
            "n/a",
            "1,200",
        ),
        ("FPAV (99)", "FY25", "STH", "Velmora", "Undated League", None, "#REF!"),
        (
            "Y2Y (100)",
            "2024",
            "nth",
            "CoV",
            "Youth to Youth 100%_",
            "DESK@fpav.example",
            ".5",
        ),
        ("BRHA 007", "2024", "STHOO", "Brannik", None, "n/a"),
        ("BRHA (12)", "2024", "XYZ", "Zzzz", "Care"),
        ("(55)", "2024", "ISL", "Sel d’Aruvan", "Aruvan Care Circle"),
        ("NONUMBER", "2024", "NTH", "Velmora", "Nobody"),
        (" ", None, None, None, None),
    ),
    *make_rows(
        "entity_code year region country_of_operation affiliate_name",
        ("NEWCO (1)", "2025", "STH", "Brannik", "Newcomers"),
        ("Y2Y (100)", "2025", "NTH", "Velmora", "Young Voices"),
        load_ts=LATE_TIMESTAMP,
        source_file="members_2025.xlsx",
    ),
]

_BUDGET_COLUMNS_TEMPLATE = (
    "entity_code year project_name {} budget_amount actual_amount"
)
_LONG_NAME = 'Long "tale",\twith\nbreaks ' * 200 + "𝄞"

BUDGET_FOCUS_AREA = [
    *make_rows(
        _BUDGET_COLUMNS_TEMPLATE.format("focus_area strategic_priority"),
        (
            "FPAV (99)",
            "2024",
            "Clinics",
            "Youth corners",
            "Next generation",
            "100",
            "50",
        ),
        ("fpav(99)", " 2024 ", "Clinics ", "Youth corners", "Care", "-20", "10"),
        ("FPAV 99", "2024.0", "Clinics", " Youth corners", None, "n/a", "0"),
        ("FPAV (99)", "2024", "clinics", "Policy advocacy", "Voice", "0", "5"),
        ("FPAV (99)", "2019", "Clinics", "Policy advocacy", "Voice", "7", "7"),
        ("Y2Y (100)", "2024", _LONG_NAME, "School CSE", "Next generation", "40", None),
        ("BRHA 007", "2024", "Unknown / Unresolved", None, "Care", "10.005", "1"),
        ("GHOST (404)", "2024", "Ｚed", "Youth corners", None, "", " "),
        (None, "20245", None, None, None, "1e2", "3"),
    ),
    *make_rows(
        _BUDGET_COLUMNS_TEMPLATE.format("focus_area"),
        ("Y2Y (100)", "2024", _LONG_NAME, "School CSE", "2", "21"),
        ("NEWCO (1)", "2025", "Clinics", "Youth corners", "9", "9"),
        load_ts=LATE_TIMESTAMP,
        source_file="zz_addendum.xlsx",
    ),
]

BUDGET_EXPENSE = make_rows(
    _BUDGET_COLUMNS_TEMPLATE.format("expense_category"),
    ("FPAV (99)", "2024", "Clinics", "Commodities", "50", "30"),
    ("FPAV (99)", "2024", "Clinics", "commodities", "31", "30"),
    ("FPAV (99)", "2024", "clinics", "Wages", "1.01", "5"),
    ("BRHA 007", "2024", "Vans", "Commodities", "0", "4"),
    ("BRHA (12)", "2024", "Vans", "Commodities", "8", "-1"),
    (None, "junk", " ", None, "60", "3"),
    ("", None, None, "", "40", "0"),
)

INCOME = make_rows(
    "entity_code year federation_income international_income local_income",
    ("FPAV (99)", "2024", "10", "20", "70"),
    ("FPAV (99)", "2024", "10", "20", "70"),
    ("OTHER (100)", "2024", "5", None, "NaN"),
    ("BRHA 007", "2024", "0", "0", "0"),
    ("BRHA 7", "2024", "-4", "1", "1"),
    ("ANY (777)", "2204", "1", "1", "1"),
    (None, None, None, None, None),
)

_HEALTH_COLUMNS = "year data_name country_name metric_value"
HEALTH = [
    *make_rows(
        _HEALTH_COLUMNS,
        ("2025", "All visits", "Velmora", "30"),
        ("2025", "Birth spacing", "Velmora", "10"),
        ("2025", "Birth spacing", "velmora ", "15"),
        ("2025", "Survivors' care", "Velmorra", "5"),
        ("2025", "Unsorted", "Velmora", "1000"),
        ("2025", "Spacing advice", "Velmora", "1"),
        ("2025", "birth spacing", "Velmora", "1"),
        ("2025", "Birth spacing", "Velmora", "TBC"),
        ("2025", "Birth spacing", "XVE", "2"),
        ("2025", "Birth spacing", "unknown", "0"),
        (None, None, None, None),
        source_sheet="SRH",
        source_file="nth_health.xlsx",
    ),
    *make_rows(
        _HEALTH_COLUMNS,
        ("2025", "Birth spacing", "Brannikia", "7"),
        source_sheet="SRH",
        source_file="NTHW_health.xlsx",
    ),
    *make_rows(
        _HEALTH_COLUMNS,
        ("2025", "Birth spacing", "At sea", "3"),
        source_sheet="Notes",
        source_file="loose.xlsx",
    ),
    *make_rows(
        _HEALTH_COLUMNS,
        ("2023", "All methods", "Velmora", "100"),
        ("2023", "Pill", "Velmora", "99"),
        ("2024", "All methods", "Velmora", "100"),
        ("2024", "Pill", "Velmora", "0"),
        ("2024", "Implant", "CoV", "98.99"),
        ("2023", "Pill", "Brannik", "1"),
        ("2025", "Implant", "Brannik", "1"),
        ("FY24", "Pill", "Zzzzy", "8"),
        source_sheet="CYP",
        source_file="nth_health.xlsx",
    ),
    *make_rows(
        _HEALTH_COLUMNS,
        ("2024", "SDP - Number of SDPs per type", "Velmora", "10"),
        ("2024", "Estimated total clients", "Velmora", "5"),
        ("2024", "Estimated total clients", "Velmora", "7"),
        ("2025", "SDP - Number of SDPs per type", "Velmora", "9"),
        ("2025", "SDP - Number of SDPs per type", "VELMORA", "3"),
        ("2025", "SRH S+R Total", "Velmora", "0"),
        ("2023", "SDP - Number of SDPs per type", "Disputed", "4"),
        ("2023", "Estimated clients aged 10-24", "Disputed", "2"),
        source_sheet="CLIENTS",
        source_file="nth_health.xlsx",
    ),
]

_RESPONSE_COLUMNS = "source_row_number member_association country region"
_CONFLICT_RESPONSE_DEFAULTS = {
    "year": "2024",
    "funding": "Rapid",
    "disasters_category": "Human-caused",
    "sub_category": "Conflict",
}
RESPONSES = [
    *make_rows(
        _RESPONSE_COLUMNS
        + " start_date end_date grant_usd actual_people_reached est_people_affected_alert",
        (1, "FPAV", "Velmora", "NTH", "2024-03-05", "03/04/2024", "100", "12.5", "10"),
        (
            2,
            " fpavx ",
            "Velmora",
            "XYZ",
            "2024-03-05 00:00:00",
            "2024-03-05",
            "50",
            "0",
            "0",
        ),
        (3, "FPAV", "Velmora", "STH", "2024-02-30", "2031-01-01", "1", "1", "1"),
        **_CONFLICT_RESPONSE_DEFAULTS,
        fp_services="0",
        sgbv_specialised_services="4",
        srh_services="99",
        obst_services=" ",
        male_clinical_services="1",
        female_clinical_services="3",
        nonbinary_awareness_session="0",
    ),
    *make_rows(
        _RESPONSE_COLUMNS,
        (4, "TWICE", "Velmora", "NTH"),
        (5, "twice", "Brannik", "STH"),
        (6, "WANDER", "Velmora", "NTH"),
        (7, "WANDER", "Brannik", "NTH"),
        (8, "fedsec", "Zzzz", None),
        (9, None, None, None),
        (10, "BRHA", "The Isles", "ISL"),
        (11, "55", "Sél d’Aruvan", "ISL"),
        (12, "777", "Brannik", "STH"),
        (13, "-1", "Gone Province", "STH"),
        (14, "NEWCO", "Brannik", "STH"),
        (15, "LOCAL", "Brannik", "STH"),
        year="2024",
        sub_category="Conflict",
        grant_usd=" 10 ",
    ),
    *make_rows(
        _RESPONSE_COLUMNS,
        (16, "LOCAL", "Velmora", "NTH"),
        year="2025",
        load_ts=LATE_TIMESTAMP,
        load_batch_id="second",
    ),
]

TRAINING = make_rows(
    "year training_topic country training_number people_trend region member_association funding conducted_by",
    ("2024", "Safe care", "Velmora", "2", "30", "NTH", "FEDSEC", "Core", "Own staff"),
    ("2024", "Safe care", "Velmora", None, "x", "STH", "FPAVY", "Rapid", " Own staff"),
    ("2024", "safe care", "Tindle Isles", "1", "5", "STH", "Y2YS", None, None),
    (
        "2024",
        "Peer support",
        "Brannik",
        "1",
        "5",
        "STH",
        "WANDER",
        "Core",
        "remark " * 300,
    ),
    ("1999", "Peers", "Zzzzyx", "1", "5", None, "FPAVX", "Core", None),
)

LOCATIONS = make_rows(
    "ma_name_reference country_reference sample_location_city latitude longitude",
    ("velmora family", "Velmora", "Port", Decimal("2.0000"), Decimal("2.0000")),
    ("velmora family ", "Velmora", "Hill", Decimal("1.0000"), None),
    ("velmora family", "Velmora", "Lost", None, Decimal("0.0000")),
    ("Family League", "Velmora", "Dale", None, None),
    ("The Aruvan Care Circle Ltd", None, None, Decimal("3.0000"), Decimal("3.0000")),
    ("100%_", "Velmora", None, Decimal("4.0000"), Decimal("4.0000")),
    ("V%a", None, None, None, None),
    (" ", "Velmora", None, None, None),
)

USERS = make_rows(
    "user_email region_code country_iso3 ma_uin function_role access_level role_name",
    ("ana@test.example", None, "", None, "Director", "view", "Board"),
    ("ana@test.example", None, "", None, "Director", "view", "Board"),
    ("bo@test.example", "NTH", None, None, "Analyst", "view", "Board"),
    ("cy@test.example", "NTH", "XVE", "MA-0002", "Analyst", "edit", "North desk"),
    ("di@test.example", "nth", None, None, "Analyst", "view", "Typo desk"),
    (None, None, None, "MA-9999", None, None, ""),
)

DECISIONS = make_rows(
    "decision_id decision_type raw_key resolved_value decided_at is_active decided_by",
    ("d1", "COUNTRY", "disputed", "XVE", datetime(2024, 1, 1), True, "first steward"),
    (
        "d2",
        "COUNTRY",
        " DISPUTED ",
        "XBK",
        datetime(2024, 2, 1),
        True,
        "second steward",
    ),
    ("d3", "COUNTRY", "Disputed", "XSE", datetime(2024, 3, 1), False),
    ("d4", "COUNTRY", "Disputed", "XSE", None, True),
    ("d5", "COUNTRY", "Gone Province", "QQQ", LATE_TIMESTAMP, True),
    ("d6", "COUNTRY", "Zzzz", "XVE", EARLY_TIMESTAMP, None),
    ("d7", "MA_HOME_COUNTRY", "Twice", "XVE", LATE_TIMESTAMP, True),
    ("d8", "MA_HOME_COUNTRY", "TWICE", "XBR", LATE_TIMESTAMP, True),
    ("d9", "country", "Zzzz", "XVE", EARLY_TIMESTAMP, True),
    ("da", "COUNTRY", " ", "XVE", EARLY_TIMESTAMP, True),
)


def _make_timestamp(minute: int, second: int = 0, microsecond: int = 0) -> datetime:
    return datetime(2026, 7, 1, 8, minute, second, microsecond)


RUN_STEPS = make_rows(
    "run_id run_kind step_name status started_at completed_at target_name error_message",
    (
        "b1",
        "BUILD",
        "load",
        "success",
        _make_timestamp(0, 0, 900_000),
        _make_timestamp(0, 1, 100_000),
        "dev",
    ),
    (
        "b1",
        "BUILD",
        "load",
        "success",
        _make_timestamp(0, 0, 900_000),
        _make_timestamp(0, 1, 100_000),
        "dev",
    ),
    (
        "b2",
        "BUILD",
        "load",
        "error",
        _make_timestamp(1),
        _make_timestamp(59),
        "prod",
        "boom",
    ),
    ("b2", "BUILD", "check", "skipped", _make_timestamp(2), _make_timestamp(2), "dev"),
    ("b3", "BUILD", "load", "Success", _make_timestamp(3), _make_timestamp(59), None),
    ("b4", "BUILD", "load", None, _make_timestamp(4), None, None),
    (
        "i1",
        "INGEST",
        "a.xlsx",
        "fail",
        _make_timestamp(5),
        _make_timestamp(6),
        None,
        None,
    ),
    (
        "i1",
        "INGEST",
        "b.xlsx",
        "error",
        _make_timestamp(5),
        _make_timestamp(6),
        None,
        "locked",
    ),
    (
        "i1",
        "INGEST",
        "c.xlsx",
        "error",
        _make_timestamp(6),
        _make_timestamp(6),
        None,
        "also locked",
    ),
    ("i1", "INGEST", "a.xlsx", "success", _make_timestamp(7), _make_timestamp(8)),
    ("i1", "INGEST", "a.xlsx", "success", _make_timestamp(8), _make_timestamp(9)),
    ("i2", "INGEST", "a.xlsx", None, _make_timestamp(10), None),
)

TABLES = {
    "ref_lists": LISTS,
    "raw_membership_details": MEMBERSHIP,
    "raw_budget_focus_area": BUDGET_FOCUS_AREA,
    "raw_budget_expense": BUDGET_EXPENSE,
    "raw_total_income": INCOME,
    "raw_dhis_values": HEALTH,
    "raw_humanitarian_er": RESPONSES,
    "raw_humanitarian_training": TRAINING,
    "ref_locations": LOCATIONS,
    "ref_user_access": USERS,
    "resolution_decisions": DECISIONS,
    "run_steps": RUN_STEPS,
}
