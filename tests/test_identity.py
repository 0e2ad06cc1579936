"""Test identity resolution on the small federation dataset against hand-computed results."""

from decimal import Decimal

from fedstar import Extracts, Identities, Settings
from fedstar.plans import staging
from fedstar.plans.dimensions import permanent_number_sql
from fedstar.plans.identity.duplicates import cluster_organisations
from tests.support import to_multiset, index_by_key, make_df


def test_latest_active_decision_applies(small_load):
    assert index_by_key(
        small_load.identities.decisions(), "normalized_key", "decision_id"
    ) == {
        "DISPUTED": "d2",
        "GONE PROVINCE": "d5",
        "TWICE": "d8",
    }


def test_country_names_resolve_at_first_matching_tier(small_load):
    columns = ("match_method", "iso_alpha3", "country_name_display")
    countries = index_by_key(
        small_load.identities.countries(), "normalized_key", *columns
    )
    assert countries["DISPUTED"] == ("HUMAN_DECISION", "XBK", "Brannikia")
    assert countries["GONE PROVINCE"] == ("HUMAN_DECISION", "QQQ", "Gone Province")
    assert countries["COV"] == ("OVERRIDE", "XVE", "Velmora")
    assert countries["AT SEA"] == ("OVERRIDE", None, "International waters")
    assert countries["BRANNIK"] == ("EXACT", "XBR", "Brannik")
    assert countries["VELMORRA"] == ("FUZZY", "XVE", "Velmora")
    assert countries["SEL D’ARUVAN"] == ("FUZZY", "XSE", "Sél d’Aruvan")
    assert countries["ZZZZ"] == ("NONE", None, "Zzzz")


def test_case_and_whitespace_variants_share_normalized_key(small_load):
    countries = index_by_key(
        small_load.identities.countries(),
        "normalized_key",
        "raw_country_string",
        "source_systems",
    )
    assert countries["VELMORA"] == (
        "VELMORA",
        "BP,DHIS_CLIENTS,DHIS_CYP,DHIS_SRH,HUMANITARIAN,TRAINING",
    )


def test_region_codes_map_to_canonical_codes(small_load):
    regions_df = small_load.identities.regions()
    columns = ("raw_region_code", "canonical_region_code", "match_method")
    assert index_by_key(regions_df.where("source_system = 'BP'"), *columns) == {
        "NTH": ("NTH", "EXACT"),
        "STH": ("STH", "EXACT"),
        "ISL": ("ISL", "EXACT"),
        "NTHO": ("NTH", "NORMALIZED_STRIP_O"),
        "STHOO": ("STH", "NORMALIZED_STRIP_O"),
        "XYZ": (None, "NONE"),
    }
    assert set(index_by_key(regions_df.where("source_system = 'DHIS'"), *columns)) == {
        "NTH",
        "NTHW",
        None,
    }


def test_country_region_comes_from_highest_precedence_source(small_load):
    columns = ("canonical_region_code", "canonical_source")
    regions = index_by_key(
        small_load.identities.canonical_regions(), "iso_alpha3", *columns
    )
    assert regions["XVE"] == ("NTH", "BP")
    assert regions["XBK"] == ("NTH", "DHIS")
    assert regions["XTI"] == ("ISL", "HUMANITARIAN")


def test_source_precedence_and_match_threshold_are_configurable(
    spark, small_dir, tmp_path
):
    config_path = tmp_path / "rules.toml"
    config_path.write_text('match_threshold = 99\nsource_precedence = ["TRAINING"]')
    identities = Identities(
        Extracts(spark, small_dir), Settings.from_toml(str(config_path))
    )
    assert (
        index_by_key(
            identities.canonical_regions(), "iso_alpha3", "canonical_region_code"
        )["XTI"]
        == "STH"
    )
    assert (
        index_by_key(identities.countries(), "normalized_key", "match_method")[
            "VELMORRA"
        ]
        == "NONE"
    )


def test_aliases_match_by_acronym_then_entity_number_then_similarity(small_load):
    aliases = index_by_key(
        small_load.identities.aliases(),
        "ma_acronym",
        "resolved_ma_key",
        "match_method",
        "match_confidence",
    )
    assert aliases["FPAV"] == ("99", "DETERMINISTIC", None)
    assert aliases["55"] == ("55", "DETERMINISTIC", None)
    assert aliases["FPAVX"] == ("99", "FUZZY", 96)
    assert aliases["777"] == ("777", "NONE", None)
    assert "FEDSEC" not in aliases


def test_acronym_in_multiple_countries_is_rejected_until_manually_resolved(small_load):
    columns = ("match_method", "severity", "home_country_iso3", "source_systems")
    organisations = index_by_key(
        small_load.identities.organisations(), "resolved_ma_key", *columns
    )
    assert organisations["WANDER"] == (
        "NONE",
        "REJECT",
        "XBR, XVE",
        "HUMANITARIAN,TRAINING",
    )
    assert organisations["TWICE"] == (
        "HUMAN_DECISION",
        "CONFIRMED",
        "XBR",
        "HUMANITARIAN",
    )
    assert organisations["99"] == (
        "DETERMINISTIC",
        "CONFIRMED",
        "XVE",
        "BP,HUMANITARIAN,TRAINING",
    )
    assert organisations["100"] == ("FUZZY", "CONFIRMED", "XVE", "BP,TRAINING")
    assert organisations["007"] == ("DETERMINISTIC", "CONFIRMED", "XBR", "BP")


def test_surrogate_keys_follow_lexicographic_order_and_secretariat_has_reserved_uin(
    small_load,
):
    assert index_by_key(
        small_load.table("dim_organisation"), "ma_key", "resolved_ma_key", "ma_uin"
    ) == {
        -1: ("-1", "MA-UNKNOWN"),
        1: ("-1", "MA-0001"),
        2: ("007", "MA-0002"),
        3: ("1", "MA-0003"),
        4: ("100", "MA-0004"),
        5: ("12", "MA-0005"),
        6: ("55", "MA-0006"),
        7: ("777", "MA-0007"),
        8: ("99", "MA-0008"),
        9: ("FEDSEC", "MA-0000"),
        10: ("TWICE", "MA-0009"),
    }


def test_uins_are_not_truncated_to_four_digits(spark):
    uins = index_by_key(
        make_df(spark, n=[7, 10000]),
        "n",
        permanent_number_sql("n", Settings(uin_prefix="%d-")),
    )
    assert uins == {7: "%d-0007", 10000: "%d-10000"}


def test_country_reports_are_attributed_to_lexicographically_smallest_entity_number(
    small_load,
):
    columns = ("resolved_ma_key", "is_ambiguous")
    attributions = index_by_key(
        small_load.identities.credited_organisations(), "home_country_iso3", *columns
    )
    assert attributions == {
        "XVE": ("100", True),
        "XBR": ("007", True),
        "XSE": ("55", False),
    }


def test_source_map_uses_best_matching_natural_key_per_source(small_load):
    source_map_df = small_load.table("bridge_source_map").where("ma_key = 8")
    natural_keys = index_by_key(source_map_df, "source_system", "source_natural_key")
    assert natural_keys == {"BP": "99", "HUMANITARIAN": "FPAV", "TRAINING": "FPAVX"}


def test_locations_match_by_literal_substring_in_either_direction(small_load):
    assert index_by_key(
        small_load.locations(),
        "ma_name_reference",
        "matched_affiliate_name",
        "latitude",
    ) == {
        "velmora family": ("Velmora Family League", Decimal(1)),
        "Family League": ("Velmora Family League", None),
        "The Aruvan Care Circle Ltd": ("Care", Decimal(3)),
        "100%_": (None, Decimal(4)),
        "V%a": (None, None),
    }


def test_multiple_location_matches_do_not_duplicate_service_points(small_load):
    service_points_df = small_load.table("dim_service_point").where(
        "ma_key IN (8, 9, 10)"
    )
    assert to_multiset(
        service_points_df.select(
            "service_point_key", "service_point_name", "coordinate_source"
        )
    ) == to_multiset(
        [
            (8, "Velmora Family League (HQ)", "PLACEHOLDER"),
            (9, "MA-0009 (HQ)", "PLACEHOLDER"),
        ]
    )


def test_clusters_entities_by_shared_address_ignoring_placeholders(small_load):
    membership_df = staging.MEMBERSHIP.staged(small_load.extracts)
    clusters = index_by_key(
        cluster_organisations(membership_df), "entity_code_num", "cluster_id"
    )
    assert clusters == {
        "99": "100",
        "100": "100",
        "007": "007",
        "12": "12",
        "55": "55",
        "1": "1",
    }
