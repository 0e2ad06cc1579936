"""Find potential duplicates for data stewards to review. The results do not affect resolved identities."""

from pyspark.sql import DataFrame

from fedstar.config import Settings
from fedstar.operators.components import clusters
from fedstar.operators.fuzzy import cluster_by_similarity
from fedstar.operators.joins import skew_aware_join
from fedstar.plans.identity.organisations import find_similar_acronyms
from fedstar.sources.scratch import pin


def cluster_organisations(membership_df: DataFrame) -> DataFrame:
    """Group entity numbers into connected components by shared acronym or contact email, across all years.

    The graph is bipartite: edges connect entities to their acronyms and emails rather than to each other,
    so a widely shared email adds only one edge per entity.
    """
    attribute_exprs = "'acronym ' || ma_acronym, IF(contains(contact_email, '@'), 'address ' || lower(contact_email), NULL)"
    entities_df = membership_df.where("entity_code_num IS NOT NULL")
    edges_df = pin(
        entities_df.selectExpr(
            "entity_code_num", f"explode(array({attribute_exprs})) AS trait"
        ).distinct()
    )
    return clusters(
        edges_df.select("entity_code_num").distinct(),
        edges_df.where("trait IS NOT NULL"),
    )


def cluster_unresolved_spellings(
    countries_df: DataFrame, settings: Settings
) -> DataFrame:
    """Cluster unresolved country spellings by similarity so they can be reviewed together."""
    unresolved_df = countries_df.where("match_method = 'NONE'").select("normalized_key")
    return cluster_by_similarity(
        unresolved_df, settings.match_threshold
    ).withColumnRenamed("cluster_id", "cluster_key")


def find_acronym_candidates(
    occurrences_df: DataFrame, records_df: DataFrame, settings: Settings
) -> DataFrame:
    """Fuzzy match unrecognised acronyms to business plan organisations. May miss a few matches for long acronyms."""
    pairs_df = pin(
        find_similar_acronyms(occurrences_df, records_df, settings, is_exact=False)
        .drop("first_entity")
        .distinct()
    )
    plans_df = records_df.selectExpr("ma_acronym AS plan_acronym", "entity_code_num")
    return skew_aware_join(plans_df, pairs_df, ["plan_acronym"], "inner").selectExpr(
        "ma_acronym", "entity_code_num", "plan_acronym", "score"
    )
