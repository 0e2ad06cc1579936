"""Interface that reports use to query a star schema, whether stored or computed directly from the extracts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

# Dimension table -> {output alias: dimension column}.
Attributes = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class TotalsRequest:
    """A request for partial aggregates of one fact table.

    Attributes:
        fact: Name of the fact table.
        sums: SQL aggregate expressions, keyed by output column name.
        by: Fact columns to group by.
        attributes: Dimensions to group by, and the attributes to select from each.
        where: Filter on `date_key` and other fact columns.
        members: Filter per dimension table that a fact row's dimension member must satisfy.
    """

    fact: str
    sums: Mapping[str, str]
    by: Sequence[str]
    attributes: Attributes
    where: Column | None = None
    members: Mapping[str, Column] = field(default_factory=dict)


class StarSchema(Protocol):
    """Implemented by `Warehouse`, which reads stored tables, and by `Load`, which computes them."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        """Return a warehouse table by name."""

    def fact_rows(self, name: str, attributes: Attributes | None = None) -> DataFrame:
        """Return fact rows with their date keys, measures, load time and the requested dimension attributes."""

    def totals(self, request: TotalsRequest) -> DataFrame:
        """Aggregate a fact table and join the requested dimension attributes.

        Rows are filtered, then aggregated, then joined to their attributes, which minimises the input to both the
        aggregation and the joins. Dimension members with identical attributes remain separate rows.
        """

    def ledger(self, name: str) -> DataFrame:
        """Return reconciliation counts for a fact table's extract, to be summed per `source_file`.

        The counts are the extract's `raw_rows`, the fact's `loaded_rows` and, where applicable, `src_line_count` and
        `rejected_rows`.
        """
