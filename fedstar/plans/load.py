"""Compute the tables of a single warehouse run from the source extracts and the stored state."""

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from enum import StrEnum
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from fedstar.concurrency import once, run_concurrently
from fedstar.config import Run, utc_now
from fedstar.functions.dates import to_year_end_key
from fedstar.functions.literals import literal
from fedstar.operators.grouping import aggregate_by, union_all
from fedstar.operators.joins import (
    broadcast_if_small,
    compute_salt_factors,
    find_frequent_values,
    lookup,
)
from fedstar.operators.numbering import aggregate_with_max_text
from fedstar.plans import (
    access,
    dimensions,
    exceptions,
    responses,
    staging,
    stewardship,
)
from fedstar.plans.facts import (
    FACTS,
    FactSpec,
    DimensionLink,
    FactSources,
    lookup_digests,
)
from fedstar.plans.identity.locations import match_locations
from fedstar.plans.identity.organisations import get_source_keys
from fedstar.plans.identity.resolution import Identities
from fedstar.plans.star import Attributes, TotalsRequest
from fedstar.session import CODEGEN_CONF, defaults
from fedstar.sources.csv_files import INGESTION_STEPS
from fedstar.sources.schemas import RAW_CELLS
from fedstar.sources.scratch import (
    describe_materialised,
    pin,
    materialise_partitioned,
    read_materialised,
)
from fedstar.sources.store import UncommittedTables, StoredTable, TableStore


class LoadMode(StrEnum):
    """The write strategy for a stored table."""

    REBUILD = "REBUILD"
    INSERT_ONLY = "INSERT_ONLY"
    MERGE = "MERGE"


class FactSkipped(Exception):
    """Raised when a fact table is skipped because one of its dimensions failed to write."""


class StepResult(NamedTuple):
    """The outcome of one table write. The status is `success` (with the written table), `error` or `skipped`."""

    name: str
    status: str
    started: datetime
    completed: datetime
    table: StoredTable | None
    error: Exception | None


class Load:
    """A warehouse load over a set of extracts. Tables are computed lazily, on first access.

    Without a `store` it behaves as an initial load, which also allows reporting directly from the extracts.
    `extra_rules` add custom data-quality findings to the exception history; see `exceptions.findings`.
    """

    def __init__(
        self,
        identities: Identities,
        run: Run,
        store: TableStore | None = None,
        extra_rules: Sequence[Callable[["Load"], DataFrame]] = (),
    ):
        self.spark = identities.spark
        self.extracts = identities.extracts
        self.settings = identities.settings
        self.identities = identities
        self.run = run
        self.store = store
        self.extra_rules = extra_rules
        self._being_written: set[str] = set()
        self._work: str | None = None
        self._kept: dict[str, StoredTable] = {}
        self._pins: dict[str, dict] = {}

    def resume(self) -> None:
        """Reuse the previous attempt's completed writes if its run, inputs and settings match this one's."""
        self._work = sha256(
            repr((self.run, self.settings, self.extracts.edition())).encode()
        ).hexdigest()
        if self.store.drafts and self.store.drafts.work == self._work:
            self._kept = {table.name: table for table in self.store.drafts.tables}
            self._pins = dict(self.store.drafts.pins)

    def drafts(self, steps: Sequence[StepResult]) -> UncommittedTables | None:
        """Return the uncommitted output of a failed attempt that a restart can reuse.

        The exception history is excluded and merged again, because the restart may use different rules.
        """

        def try_write_findings(name: str) -> StoredTable | None:
            # Anything that fails here is recomputed on restart, and must not mask the attempt's original error.
            with suppress(Exception):
                return self._kept.get(name) or self.store.replace(
                    name, self._found(name)
                )
            return None

        if self._work is None:
            return None
        written_tables = [
            step.table for step in steps if step.name != "load_exceptions"
        ]
        findings_tables = run_concurrently(
            self.spark, *(partial(try_write_findings, name) for name in _RULES)
        )
        return UncommittedTables(
            self._work,
            [table for table in written_tables + findings_tables if table],
            self._pins,
        )

    def attempt(self, names: Sequence[str]) -> list[StepResult]:
        """Try to write the named tables concurrently, without committing, and return a result for each."""
        return self._side_by_side(self._step, names)

    def save(self, *names: str) -> TableStore:
        """Write and commit the named tables."""
        return self.store.commit(*self._side_by_side(self._write, names))

    def _side_by_side(
        self, write: Callable[[str], object], names: Sequence[str]
    ) -> list:
        self._being_written.update(names)
        with defaults(self.spark, CODEGEN_CONF):
            return run_concurrently(
                self.spark, *(partial(write, name) for name in names)
            )

    def _step(self, name: str) -> StepResult:
        started = utc_now()
        try:
            table = self._write(name)
        except Exception as error:
            return StepResult(
                name,
                "skipped" if isinstance(error, FactSkipped) else "error",
                started,
                utc_now(),
                None,
                error,
            )
        return StepResult(name, "success", started, utc_now(), table, None)

    def _await_dimensions(self, name: str) -> None:
        for link in _filter_links(
            FACTS[name].all_links if name in FACTS else (), self._being_written
        ):
            try:
                self._write(link.table)
            except Exception as error:
                raise FactSkipped(f"{link.table} could not be written.") from error

    @once
    def _write(self, name: str) -> StoredTable:
        if name in self._kept:
            return self._kept[name]
        if name in FACTS:
            return self._write_fact(name)
        match self._mode(name):
            case LoadMode.INSERT_ONLY:
                return self.store.append(name, self.changes(name))
            case LoadMode.MERGE:
                return self.store.upsert(name, self.changes(name), _MERGE_KEYS[name])
            case LoadMode.REBUILD:
                return self.store.replace(name, self.changes(name))

    def _write_fact(self, name: str) -> StoredTable:
        # Wait for the dimensions first: planning the joins scans the source rows, which is wasted if the fact is skipped.
        self._await_dimensions(name)
        return self.store.replace(name, self.changes(name), "date_key")

    def _mode(self, name: str) -> LoadMode:
        return get_load_mode(name)

    def written(self, name: str) -> DataFrame:
        """Write a table if this run has not yet done so, and read it back."""
        return self.store.scan(self._write(name))

    @once
    def changes(self, name: str) -> DataFrame:
        """Return the rows to write: the full table for a rebuild, otherwise the rows to insert or upsert."""
        return self._compute(name)

    def _compute(self, name: str) -> DataFrame:
        return self._fact(name) if name in FACTS else _TABLE_BUILDERS[name](self)

    def staged(self, sheet: staging.Sheet) -> DataFrame:
        """Return the staged rows of an extract."""
        return self._lines(sheet.table).where(sheet.condition)

    @once
    def _lines(self, table: str) -> DataFrame:
        """Stage a raw table. A full build reads and casts it once for all facts, dimensions, rules and profiling."""
        staged_df = staging.stage(table, self._raw(table))
        if not (self._is_whole_build() and table in _STAGED_ONCE):
            return staged_df
        sheets = [
            sheet.source_sheet
            for sheet in staging.SHEETS
            if sheet.table == table and sheet.source_sheet
        ]
        return (
            materialise_partitioned(staged_df, "source_sheet", sheets)
            if sheets
            else self._pin_for_restart(table, staged_df)
        )

    @once
    def tallied(self, sheet: staging.Sheet) -> DataFrame:
        """Return rows covering every source file of an extract and, for a budget sheet, every breakdown value.

        A full build pre-aggregates a budget sheet to row counts by those columns in one pass.
        Otherwise the staged rows are returned.
        """
        if not (self._is_whole_build() and sheet in _PREAGGREGATION_KEYS):
            return self.staged(sheet)
        counts_df = staging.extract_profile(
            {sheet.table: self._lines(sheet.table)}, *_PREAGGREGATION_KEYS[sheet]
        )
        return self._pin_for_restart(f"{sheet.table}_tally", counts_df)

    def _pin_for_restart(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame, reusing the resumed attempt's output if all its files still exist."""
        materialised_df = (
            read_materialised(self.spark, self._pins[name])
            if name in self._pins
            else None
        )
        if materialised_df is None:
            materialised_df = pin(df)
            self._pins[name] = describe_materialised(materialised_df)
        return materialised_df

    def _is_whole_build(self) -> bool:
        return "extract_profile" in self._being_written

    def _raw(self, table: str) -> DataFrame:
        return self.extracts.arrived(table)

    def _profile(self) -> DataFrame:
        preaggregated_sheets = (
            {sheet.table: sheet for sheet in _PREAGGREGATION_KEYS}
            if self._is_whole_build()
            else {}
        )
        readers = {
            table: partial(self._lines, table)
            for table in RAW_CELLS
            if table not in preaggregated_sheets
        }
        if self._shares_responses():
            readers[staging.RESPONSES.table] = self.screened_responses
        staged_dfs = dict(
            zip(readers, run_concurrently(self.spark, *readers.values()), strict=True)
        )
        return staging.extract_profile(
            staged_dfs, tallies=map(self.tallied, preaggregated_sheets.values())
        )

    @once
    def stored(self, name: str) -> DataFrame | None:
        """Return a table as stored by previous runs, or None if it does not exist."""
        return self.store.get(name) if self.store else None

    @once
    def table(self, name: str) -> DataFrame:
        """Return a table with this run's changes applied. A full build reads it back to avoid recomputing it."""
        if name in self._kept:
            return self.written(name)
        if self._is_whole_build() and name in self._being_written:
            # A failed write is reported by its own step. Downstream tables can still use the computed rows.
            with suppress(Exception):
                return self.written(name)
        changes_df = self.changes(name)
        mode = self._mode(name)
        stored_df = None if mode is LoadMode.REBUILD else self.stored(name)
        if stored_df is None:
            return changes_df
        unchanged_df = (
            stored_df.join(changes_df, _MERGE_KEYS[name], "left_anti")
            if mode is LoadMode.MERGE
            else stored_df
        )
        return unchanged_df.unionByName(changes_df)

    def tables(self, *names: str) -> list[DataFrame]:
        """Compute the named tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.table, name) for name in names)
        )

    def fact_rows(self, name: str, attributes: Attributes | None = None) -> DataFrame:
        """See `StarSchema.fact_rows`. Only the dimensions listed in `attributes` are built."""
        fact, attributes = FACTS[name], attributes or {}
        grain_df = self._beside_dimensions(
            lambda: fact.collapse(self._conformed(fact.rows), self.tallied(fact.sheet)),
            fact,
            attributes,
        )
        joined_df = self._attach(
            grain_df, fact.links, attributes, self._conformed(fact.rows)
        )
        return self._stamped(
            self._attach(self._split(fact, joined_df), fact.split_links, attributes)
        )

    def totals(self, request: TotalsRequest) -> DataFrame:
        """See `StarSchema.totals`. Extracts are pre-aggregated by their source join keys while the dimensions build."""
        fact = FACTS[request.fact]
        attributes = request.attributes
        join_keys = [
            column
            for link in _filter_links(fact.all_links, attributes)
            for column in link.columns
        ]

        def preaggregate() -> DataFrame:
            df = self._beside_dimensions(
                partial(self._conformed, fact.rows), fact, request.members
            )
            df = self._stamped(self._restrict(df, fact.links, request.members))
            df = df if request.where is None else df.where(request.where)
            df = self._restrict(
                self._split(fact, df), fact.split_links, request.members
            )
            return pin(
                aggregate_by(
                    df, list(dict.fromkeys([*request.by, *join_keys])), **request.sums
                )
            )

        totals_df = self._beside_dimensions(preaggregate, fact, attributes)
        return self._attach(totals_df, fact.all_links, attributes)

    def ledger(self, name: str) -> DataFrame:
        """See `StarSchema.ledger`. Raw and loaded counts both derive from one scan that counts rows per file and grain."""
        fact = FACTS[name]
        if fact.judged:
            count_aggs = {
                "raw_rows": "count(*)",
                "loaded_rows": "nullif(count_if(is_loaded), 0)",
            }
            rejected_aggs = (
                {"rejected_rows": "count(reject_rule)"}
                if fact.sheet is staging.RESPONSES
                else {}
            )
            return aggregate_by(
                fact.judged(self), ["source_file"], **count_aggs, **rejected_aggs
            )
        raw_counts_df = aggregate_by(
            self.staged(fact.sheet), ["source_file", *fact.grain], raw_rows="count(*)"
        )
        if not fact.grain:
            return raw_counts_df.selectExpr("*", "raw_rows AS loaded_rows")
        raw_counts_df = pin(raw_counts_df)
        line_aggs = (
            {"src_line_count": "sum(raw_rows)"}
            if "src_line_count" in fact.values
            else {}
        )
        loaded_counts_df = aggregate_with_max_text(
            raw_counts_df, fact.grain, "source_file", loaded_rows="1L", **line_aggs
        )
        return union_all([raw_counts_df, loaded_counts_df]).drop(*fact.grain)

    def _shares_responses(self) -> bool:
        return (
            sum(
                fact.sheet is staging.RESPONSES
                for name, fact in FACTS.items()
                if name in self._being_written
            )
            > 1
        )

    @once
    def screened_responses(self) -> DataFrame:
        """Return each response with its resolved identities, validation result and, if rejected, its raw row.

        A run that writes multiple response facts casts, classifies and looks up keys for the responses only once.
        """
        validate = partial(
            stewardship.screen_responses,
            self._raw(staging.RESPONSES.table),
            self.identities,
        )
        if not self._shares_responses():
            return validate()
        parent_fact = FACTS["fact_response"]
        responses_df = self._beside_dimensions(
            validate, parent_fact, _get_key_attributes(parent_fact)
        )
        return pin(
            self._attach(
                responses_df, parent_fact.links, _get_key_attributes(parent_fact)
            )
        )

    @once
    def locations(self) -> DataFrame:
        """Match the reference locations against all organisations registered so far."""
        return pin(
            match_locations(
                self.extracts.read("ref_locations"), self.table("dim_organisation")
            )
        )

    def findings(self) -> DataFrame:
        """Return the findings of all built-in and custom data-quality rules for this run's input."""
        custom_rule_tasks = (
            lambda rule=rule: pin(rule(self)) for rule in self.extra_rules
        )
        return union_all(
            run_concurrently(
                self.spark,
                *(partial(self._found, name) for name in _RULES),
                *custom_rule_tasks,
            )
        )

    @once
    def _found(self, name: str) -> DataFrame:
        return self.written(name) if name in self._kept else pin(_RULES[name](self))

    def budget_findings(self) -> DataFrame:
        """Return the findings of the budget data-quality rules."""
        return exceptions.budget_exceptions(
            self._budget_grains("fact_budget_focus_area", dimensions.FOCUS_AREA),
            self._budget_grains("fact_budget_expense", dimensions.EXPENSE_CATEGORY),
        )

    def _budget_grains(
        self, fact_name: str, dimension: dimensions.Dimension
    ) -> DataFrame:
        """Return a budget fact with the natural key of its breakdown dimension.

        If this run writes the fact, it is read back to avoid aggregating it twice.
        """
        if fact_name not in self._being_written:
            return self.fact_rows(fact_name)
        lookup_df = dimension.known(self.table(dimension.table)).selectExpr(
            dimension.key, *dimension.natural_key
        )
        return lookup(self.written(fact_name), lookup_df, [dimension.key])

    @once
    def _conformed(self, build_rows: Callable[[FactSources], DataFrame]) -> DataFrame:
        return build_rows(self)

    def _fact(self, name: str) -> DataFrame:
        keyed_df = self.fact_rows(name, _get_key_attributes(FACTS[name]))
        return keyed_df.selectExpr(*FACTS[name].keys, *FACTS[name].values, "load_ts")

    def _split(self, fact: FactSpec, df: DataFrame) -> DataFrame:
        return fact.split(df, self.extracts.lists()) if fact.split else df

    def _stamped(self, df: DataFrame) -> DataFrame:
        date_key = to_year_end_key("reporting_year", self.settings)
        return df.drop("load_ts").selectExpr(
            "*", f"{date_key} AS date_key", f"{literal(self.run.at)} AS load_ts"
        )

    def _beside_dimensions(
        self, task: Callable[[], DataFrame], fact: FactSpec, tables: Collection[str]
    ) -> DataFrame:
        """Run a task while building the fact's requested dimensions concurrently, and return the task's result."""
        links = _filter_links(fact.all_links, tables)
        return run_concurrently(
            self.spark, task, *(partial(self._members, link) for link in links)
        )[0]

    @once
    def _members(self, link: DimensionLink) -> DataFrame:
        """Return a dimension's members with the join keys that the link uses."""
        if link.via is None:
            return self.table(link.table)
        mapping_df, members_df = run_concurrently(
            self.spark,
            partial(link.via, self.identities),
            partial(self.table, link.table),
        )
        return mapping_df.join(
            broadcast_if_small(members_df),
            list(dimensions.get_dimension(link.table).natural_key),
        )

    @once
    def _index(self, link: DimensionLink, *columns: tuple[str, str]) -> DataFrame:
        """Build a link's lookup table, shared by all facts that request the same dimension columns."""
        dimension = dimensions.get_dimension(link.table, self.settings)
        return dimension.index(self._members(link), dict(columns), link.columns)

    def _attach(
        self,
        df: DataFrame,
        links: Sequence[DimensionLink],
        attributes: Attributes,
        skew_source_df: DataFrame | None = None,
    ) -> DataFrame:
        """Join the requested dimension attributes, skipping a join if only the key is requested and `df` has it."""
        existing_key_mappings = [
            {name: name} for name in df.columns if name.endswith("_key")
        ]
        links = [
            link
            for link in _filter_links(links, attributes)
            if attributes[link.table] not in existing_key_mappings
        ]
        salt_factors = compute_salt_factors(
            df if skew_source_df is None else skew_source_df,
            (link.columns for link in links),
        )
        for link, salt_factor in zip(links, salt_factors, strict=True):
            dimension = dimensions.get_dimension(link.table, self.settings)
            lookup_df = self._index(link, *attributes[link.table].items())
            df = dimension.attach(
                df,
                self._members(link),
                attributes[link.table],
                link.columns,
                salt_factor,
                lookup_df,
            )
        return df

    def _restrict(
        self,
        df: DataFrame,
        links: Sequence[DimensionLink],
        conditions: Mapping[str, Column],
    ) -> DataFrame:
        links = _filter_links(links, conditions)
        for link, salt_factor in zip(
            links,
            compute_salt_factors(df, (link.columns for link in links)),
            strict=True,
        ):
            dimension = dimensions.get_dimension(link.table, self.settings)
            df = dimension.restrict(
                df,
                self._members(link),
                conditions[link.table],
                link.columns,
                salt_factor,
            )
        return df


def _filter_links(
    links: Sequence[DimensionLink], tables: Collection[str]
) -> list[DimensionLink]:
    return [link for link in links if link.table in tables]


def _get_key_attributes(fact: FactSpec) -> Attributes:
    keys = {
        link.table: dimensions.get_dimension(link.table).key for link in fact.all_links
    }
    return {table: {key: key} for table, key in keys.items()}


def _build_new_countries(load: Load) -> DataFrame:
    regions_df, geography_df = run_concurrently(
        load.spark,
        load.identities.canonical_regions,
        partial(load.table, "dim_geography"),
    )
    stored_df = load.stored("dim_country")
    return dimensions.build_new_countries(
        load.identities.countries(), regions_df, geography_df, stored_df, load.run
    )


def _build_new_organisations(load: Load) -> DataFrame:
    stored_df = load.stored("dim_organisation")
    registered_df, dim_country = run_concurrently(
        load.spark,
        lambda: dimensions.register_organisations(
            load.table("organisation_lookup"), stored_df, load.settings
        ),
        lambda: load.table("dim_country"),
    )
    return dimensions.build_new_organisations(
        registered_df, dim_country, stored_df is None, load.run, load.settings
    )


def _build_new_source_links(load: Load) -> DataFrame:
    dim_organisation = load.table("dim_organisation")
    source_keys_df = get_source_keys(
        load.table("organisation_lookup"), load.identities.aliases()
    )
    return dimensions.build_new_source_links(
        source_keys_df, dim_organisation, load.stored("bridge_source_map"), load.run
    )


def _build_history_updates(load: Load) -> DataFrame:
    return stewardship.build_history_updates(
        load.findings(), load.stored("load_exceptions"), load.run
    )


def _build_new_quarantine_rows(load: Load) -> DataFrame:
    return stewardship.build_new_quarantine_rows(
        load.screened_responses(), load.stored("quarantine_rows"), load.run
    )


def _build_bridge_country_region(load: Load) -> DataFrame:
    return dimensions.bridge_country_region(
        load.identities.region_assignments(), load.table("dim_country")
    )


def _build_user_access(load: Load) -> DataFrame:
    scope_dfs = load.tables("dim_geography", "dim_country", "dim_organisation")
    return access.user_access(load.extracts.read("ref_user_access"), *scope_dfs)


def frequent_members(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the hot keys per `fact`, date key and `dimension`, which reports use to salt skewed joins.

    See `find_frequent_values`.
    """

    def find_hot_keys(name: str) -> DataFrame:
        keys = {
            link.table: dimensions.get_dimension(link.table).key
            for link in FACTS[name].all_links
        }
        hot_keys_df = find_frequent_values(facts[name], ["date_key"], "dimension", keys)
        return hot_keys_df.selectExpr(f"{literal(name)} AS fact", "*")

    return union_all(map(find_hot_keys, facts))


_RULES = {
    "identity_findings": lambda load: exceptions.identity_exceptions(
        load.identities, load.locations()
    ),
    "budget_findings": lambda load: load.budget_findings(),
    "response_findings": lambda load: exceptions.response_exceptions(
        load.screened_responses()
    ),
    "health_findings": lambda load: exceptions.health_exceptions(load, load.identities),
}

# Responses are shared through `screened_responses` instead, and nothing is loaded from the membership records.
_STAGED_ONCE = set(RAW_CELLS) - {staging.RESPONSES.table, staging.MEMBERSHIP.table}

# The source columns of each budget sheet's breakdown dimension.
_PREAGGREGATION_KEYS = {
    staging.BUDGET_FOCUS_AREA: ("focus_area", "strategic_priority"),
    staging.BUDGET_EXPENSE: ("expense_category",),
}

# Facts and data stewards reference these rows, so they are immutable once stored.
_INSERT_ONLY_BUILDERS = {
    "dim_country": _build_new_countries,
    "dim_organisation": _build_new_organisations,
    "bridge_source_map": _build_new_source_links,
    "quarantine_rows": _build_new_quarantine_rows,
}
_MERGE_KEYS = {"load_exceptions": ["exception_key"]}

_MODEL_BUILDERS = _INSERT_ONLY_BUILDERS | {
    "load_exceptions": _build_history_updates,
    "dim_date": lambda load: dimensions.dim_date(load.spark, load.settings),
    "dim_geography": lambda load: dimensions.dim_geography(load.extracts),
    "dim_service_type": lambda load: dimensions.dim_service_type(load.extracts),
    "dim_contraceptive_method": lambda load: dimensions.dim_contraceptive_method(
        load.extracts
    ),
    "dim_training_topic": lambda load: dimensions.dim_training_topic(load.extracts),
    "dim_gender": lambda load: dimensions.dim_gender(load.spark),
    "dim_service_mode": lambda load: dimensions.dim_service_mode(load.spark),
    "dim_focus_area": lambda load: dimensions.dim_focus_area(load.tallied),
    "dim_expense_category": lambda load: dimensions.dim_expense_category(load.tallied),
    "dim_disaster": lambda load: dimensions.dim_disaster(load.staged),
    "dim_funding": lambda load: dimensions.dim_funding(load.staged),
    "dim_project": lambda load: dimensions.dim_project(load.staged),
    "dim_service_point": lambda load: dimensions.dim_service_point(
        load.table("dim_organisation"), load.locations()
    ),
    "bridge_country_region": _build_bridge_country_region,
    "user_access": _build_user_access,
}

_SUPPORT_BUILDERS = {
    "country_lookup": lambda load: load.identities.countries(),
    "organisation_lookup": lambda load: load.identities.organisations(),
    "current_decisions": lambda load: load.identities.decisions(),
    "extract_profile": Load._profile,
    "lookup_digests": lambda load: lookup_digests(
        load.identities, load.table("dim_organisation")
    ),
    "frequent_members": lambda load: frequent_members(
        {name: load.written(name) for name in FACTS}
    ),
    "rejected_responses": lambda load: responses.rejected_responses(
        load.screened_responses()
    ),
    "role_grants": lambda load: access.role_grants(
        load.extracts.read("ref_user_access")
    ),
    INGESTION_STEPS: lambda load: load.extracts.ingestion_steps(),
}

_TABLE_BUILDERS = _MODEL_BUILDERS | _SUPPORT_BUILDERS

# The star schema and its governance tables.
MODEL_TABLES = (*_MODEL_BUILDERS, *FACTS)
# Lookups and run metadata, persisted so that the governance views never have to re-read the extracts.
SUPPORT_TABLES = tuple(_SUPPORT_BUILDERS)


def get_load_mode(name: str) -> LoadMode:
    """Return the load mode of the named table."""
    if name in _INSERT_ONLY_BUILDERS:
        return LoadMode.INSERT_ONLY
    return LoadMode.MERGE if name in _MERGE_KEYS else LoadMode.REBUILD
