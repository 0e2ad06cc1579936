"""Build a governed star schema and KPIs from a federation's spreadsheet extracts with PySpark."""

from fedstar.config import Run, Settings
from fedstar.plans.identity.resolution import Identities
from fedstar.plans.load import Load
from fedstar.plans.reports.metrics import measure
from fedstar.session import get_session
from fedstar.sources.csv_files import ingest_csv
from fedstar.sources.extracts import Extracts
from fedstar.sources.store import TableStore

__all__ = [
    "Extracts",
    "Identities",
    "Load",
    "Run",
    "Settings",
    "TableStore",
    "get_session",
    "ingest_csv",
    "measure",
]
