"""Clean and cast spreadsheet cells. Invalid values become null and never fail a job."""

# A valid number is ASCII digits with an optional sign, decimal point and exponent. Spark's cast is more permissive
# (it accepts tabs and non-ASCII digits) and hangs on huge exponents, so cells are validated first.
_DIGITS = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_NUMERIC_PATTERN = (
    rf"\A *[+-]?(?:{_DIGITS}|(?=[0.]*+[1-9]){_DIGITS}[eE][+-]?0*[0-9]{{1,4}}) *\z"
)
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"\A *[+-]?(?:{_DIGITS}[eE]-|(?=[0.]*+[eE]){_DIGITS}[eE]\+?)[0-9]++ *\z"
)

# Supported date formats: yyyy-MM-dd with an optional HH:mm:ss, and MM/dd/yyyy.
_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *\z"
_US_DATE_PATTERN = r"\A *([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4}) *\z"


def clean(cell: str) -> str:
    """Trim leading and trailing spaces and convert empty strings to null."""
    return f"nullif(trim({cell}), '')"


def match_key(cell: str) -> str:
    """Clean and uppercase text for case-insensitive matching."""
    return f"upper({clean(cell)})"


def _parse_decimal(cell: str, precision: int, scale: int) -> str:
    sql_type = f"DECIMAL({precision}, {scale})"
    return (
        f"CASE WHEN {cell} RLIKE r'{_NUMERIC_PATTERN}' THEN try_cast({cell} AS {sql_type}) "
        f"WHEN {cell} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}' THEN CAST(0 AS {sql_type}) END"
    )


def _parse_integer(cell: str, max_digits: int, sql_type: str) -> str:
    """Parse an integer, skipping full validation and decimal rounding for the common digits-only case."""
    rounded = f"CAST({_parse_decimal(cell, max_digits, 0)} AS {sql_type})"
    return rf"IF({cell} RLIKE r'\A[0-9]{{1,{max_digits}}}+\z', try_cast({cell} AS {sql_type}), {rounded})"


def to_amount(cell: str) -> str:
    """Parse an amount as decimal(18,2), rounding half away from zero."""
    return _parse_decimal(cell, 18, 2)


def to_count(cell: str) -> str:
    """Parse and round to an integer of at most 18 digits, e.g. '12.5' becomes 13."""
    return _parse_integer(cell, 18, "BIGINT")


def to_year(cell: str) -> str:
    """Parse a year of at most 4 digits, e.g. '2024.0' becomes 2024 and '20245' becomes null."""
    return _parse_integer(cell, 4, "INT")


def to_date(cell: str) -> str:
    """Parse a date in yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or MM/dd/yyyy format."""
    iso_date = f"regexp_replace({cell}, r'{_US_DATE_PATTERN}', '$3-$1-$2')"
    return f"try_cast(IF({cell} RLIKE r'{_ISO_DATE_PATTERN}|{_US_DATE_PATTERN}', {iso_date}, NULL) AS DATE)"


def entity_number(code: str) -> str:
    """Extract a code's number as a string, preferring digits in parentheses, e.g. 'Y2Y (412)' gives '412'."""
    parenthesized = rf"nullif(regexp_extract({code}, r'\(([0-9]+)\)', 1), '')"
    return f"coalesce({parenthesized}, regexp_substr({code}, '[0-9]+'))"


def entity_acronym(code: str) -> str:
    """Extract and uppercase the text before the opening parenthesis in a code like 'abc (303)'."""
    return match_key(f"substring_index({code}, '(', 1)")
