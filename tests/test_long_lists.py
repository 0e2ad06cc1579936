"""Test reference lists far larger than any maintained by hand. All entries are synthetic."""

import pytest
from fedstar.operators import fuzzy
from fedstar.queries import dimensions, identity
from tests import small_federation
from tests.support import to_multiset, index_by_key, write_inputs


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    overrides = [
        {"list_name": "override", "entry_key": f"Typo {n}", "iso_alpha3": "XBR"}
        for n in range(60_000)
    ]
    regions = [{"list_name": "region", "entry_key": f"R{n:05}"} for n in range(60_000)]
    members = [
        {
            "entity_code": "A (1)",
            "country_of_operation": "typo 59999",
            "region": "R59999O",
        },
        {"entity_code": "B (2)", "country_of_operation": "Velmorra", "region": "NTH"},
    ]
    entries = [*small_federation.LISTS, *overrides, *regions]
    return write_inputs(
        tmp_path_factory.mktemp("long lists"),
        ref_lists=entries,
        raw_membership_details=members,
    )


def test_last_override_in_large_list_is_applied(spark, folder):
    assert index_by_key(
        identity.resolve_countries(spark, folder),
        "normalized_key",
        "iso_alpha3",
        "match_method",
    ) == {
        "TYPO 59999": ("XBR", "OVERRIDE"),
        "VELMORRA": ("XVE", "FUZZY"),
    }


def test_every_entry_is_assigned_a_surrogate_key(spark, folder):
    members_df = dimensions.reference_dimensions(spark, folder).where(
        "dimension_name = 'dim_geography'"
    )
    codes = ["ISL", "NTH", "NTHW", *(f"R{n:05}" for n in range(60_000)), "STH"]
    assert index_by_key(
        members_df.where("member_key > 0"), "member_key", "member_name"
    ) == dict(enumerate(codes, 1))


def test_country_candidate_ranking_is_independent_of_block_size(
    spark, small_dir, monkeypatch
):
    expected = to_multiset(identity.fuzzy_country_candidates(spark, small_dir))
    monkeypatch.setattr(fuzzy, "_BLOCK_ROWS", 2)
    assert to_multiset(identity.fuzzy_country_candidates(spark, small_dir)) == expected
