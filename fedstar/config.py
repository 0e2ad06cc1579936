"""Configurable business rules and run metadata."""

import tomllib
from dataclasses import dataclass
from datetime import UTC, datetime

UNKNOWN_KEY = -1
UNKNOWN_CODE = "UNKNOWN"
UNKNOWN_NAME = "Unknown / Unresolved"


@dataclass(frozen=True)
class Settings:
    """Business rule configuration for a federation.

    Attributes:
        match_threshold: Minimum similarity score (80 to 100) for two names to match.
        source_precedence: Source priority order for resolving a country's region.
        region_suffix: Letter that offices append to their region code; ignored when matching.
        uin_prefix: Prefix of every permanent organisation identifier.
        secretariat_acronym: Acronym used in field reports for the secretariat, which submits no business plan.
        secretariat_name: The secretariat's display name.
        first_year: First year of the date dimension. Earlier dates get the date key -1.
        last_year: Last year of the date dimension. Later dates get the date key -1.
        blocking_rules: Response validation rules that quarantine a row; the first violation is recorded.
        one_response_register: Whether response rows share one numbering sequence across files. Disable if each
            workbook restarts at 1; the response key is then a string that also includes the file and sheet.
    """

    match_threshold: int = 90
    source_precedence: tuple[str, ...] = ("BP", "DHIS", "HUMANITARIAN", "TRAINING")
    region_suffix: str = "O"
    uin_prefix: str = "MA-"
    secretariat_acronym: str = "FEDSEC"
    secretariat_name: str = "Federation Secretariat"
    first_year: int = 2020
    last_year: int = 2030
    blocking_rules: tuple[str, ...] = ("RG-02", "MA-02")
    one_response_register: bool = True

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load settings from a TOML file, using defaults for omitted fields."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in config.items()
            }
        )


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class Run:
    """ID and timestamp of a load. Rows are stamped with these, never wall-clock time, so runs are reproducible."""

    run_id: str
    at: datetime


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
