"""Identity lookups for a set of extracts, resolved lazily and cached for reuse."""

from pyspark.sql import DataFrame

from fedstar.concurrency import once, run_concurrently
from fedstar.config import DEFAULT_SETTINGS, Settings
from fedstar.functions.literals import create_literal_df
from fedstar.operators.joins import skew_aware_join, lookup, materialise_if_large
from fedstar.plans import staging
from fedstar.plans.identity import organisations, regions, sightings
from fedstar.plans.identity.countries import resolve_countries
from fedstar.plans.identity.decisions import current_decisions
from fedstar.sources.extracts import Extracts
from fedstar.sources.scratch import pin


class Identities:
    """Lookup tables that map spellings and acronyms to countries, regions and organisations.

    Tables shared by many jobs are materialised, so raw tables are scanned and spellings are scored only once.
    """

    def __init__(self, extracts: Extracts, settings: Settings = DEFAULT_SETTINGS):
        self.spark = extracts.spark
        self.extracts = extracts
        self.settings = settings

    @once
    def decisions(self) -> DataFrame:
        """Return the latest active steward decisions."""
        return pin(current_decisions(self.extracts.read("resolution_decisions")))

    @once
    def places(self) -> DataFrame:
        """Return the observed combinations of source, country spelling and region code."""
        return pin(sightings.count_place_occurrences(self.extracts, self.settings))

    @once
    def acronyms(self) -> DataFrame:
        """Return the observed combinations of source, acronym and country spelling."""
        return pin(sightings.get_acronym_occurrences(self.extracts))

    @once
    def records(self) -> DataFrame:
        """Return the latest membership record per entity number."""
        return pin(
            organisations.get_latest_records(staging.MEMBERSHIP.staged(self.extracts))
        )

    @once
    def countries(self) -> DataFrame:
        """Resolve each country spelling to its ISO alpha-3 code."""
        places_df, decisions_df = run_concurrently(
            self.spark, self.places, self.decisions
        )
        return pin(
            resolve_countries(
                places_df, decisions_df, self.extracts.lists(), self.settings
            )
        )

    def regions(self) -> DataFrame:
        """Map each source's region codes to regions in the reference list."""
        return regions.resolve_regions(self.places(), self.extracts.lists())

    @once
    def listed_regions(self) -> DataFrame:
        """Return the reference region codes as both a join key (`reading`) and a match indicator (`entry_key`)."""
        return materialise_if_large(
            self.extracts.lists()
            .table("region")
            .selectExpr("entry_key AS reading", "entry_key")
        )

    @once
    def canonical_regions(self) -> DataFrame:
        """Return the canonical region of each country."""
        return pin(
            regions.canonical_regions(self.places(), self.countries(), self.settings)
        )

    def region_assignments(self) -> DataFrame:
        """Return each source's country-to-region assignments, flagging conflicts with the canonical region."""
        canonical_df = self.canonical_regions()
        return regions.region_assignments(
            self.places(), self.countries(), canonical_df, self.extracts.lists()
        )

    @once
    def plans(self) -> DataFrame:
        """Return the organisations that file a business plan."""
        return organisations.plan_organisations(
            *run_concurrently(self.spark, self.records, self.countries)
        )

    @once
    def credited_organisations(self) -> DataFrame:
        """Return the organisation that each country's health reports are attributed to."""
        return pin(organisations.country_to_organisation(self.plans()))

    @once
    def aliases(self) -> DataFrame:
        """Resolve each field report acronym to an organisation."""
        matches_df, countries_df = run_concurrently(
            self.spark, self._acronym_leads, self.countries
        )
        return pin(
            organisations.link_acronyms(
                self.acronyms(), matches_df, countries_df, self.settings
            )
        )

    def _acronym_leads(self) -> DataFrame:
        input_dfs = run_concurrently(
            self.spark, self.acronyms, self.records, self.decisions
        )
        return pin(organisations.find_best_acronym_matches(*input_dfs, self.settings))

    @once
    def organisations(self) -> DataFrame:
        """Return all organisations, both accepted and rejected."""
        return organisations.resolve_organisations(
            *run_concurrently(self.spark, self.plans, self.aliases), self.settings
        )

    def spelling_codes(self) -> DataFrame:
        """Map each resolved country spelling (`normalized_key`) to its `iso_alpha3` code."""
        return (
            self.countries()
            .where("iso_alpha3 IS NOT NULL")
            .selectExpr("normalized_key", "iso_alpha3")
        )

    def spelling_organisations(self) -> DataFrame:
        """Map each spelling to the `resolved_ma_key` that its country's health reports are attributed to."""
        attribution_df = self.credited_organisations().selectExpr(
            "home_country_iso3 AS iso_alpha3", "resolved_ma_key"
        )
        return lookup(
            self.spelling_codes(), attribution_df, ["iso_alpha3"], "inner"
        ).drop("iso_alpha3")

    @once
    def spelling_places(self) -> DataFrame:
        """Map every spelling to its country code, display name and `canonical_region_code`."""
        canonical_df = self.canonical_regions().drop("canonical_source")
        countries_df = self.countries().selectExpr(
            "normalized_key", "iso_alpha3", "country_name_display"
        )
        return materialise_if_large(
            skew_aware_join(countries_df, canonical_df, ["iso_alpha3"])
        )

    @once
    def acronym_organisations(self) -> DataFrame:
        """Map each `field_acronym`, including the secretariat's, to its `resolved_ma_key` and `is_rejected` flag."""
        aliases_df = self.aliases().selectExpr(
            "ma_acronym AS field_acronym", "resolved_ma_key", "is_rejected"
        )
        acronym = self.settings.secretariat_acronym
        return materialise_if_large(
            aliases_df.union(
                create_literal_df(
                    self.spark, [(acronym, acronym, False)], **dict(aliases_df.dtypes)
                )
            )
        )
