import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from fedstar.operators import components
from fedstar.operators.containment import find_containment_pairs
from fedstar.operators.fuzzy import (
    find_closest_entries,
    find_similar_pairs,
    cluster_by_similarity,
    repartition_for_scoring,
    add_closest_entries,
)
from fedstar.operators.grouping import first_per_key, last_per_key, nulls_last
from fedstar.operators.joins import (
    compute_salt_factors,
    fits_broadcast,
    lookup,
    salted_join,
    tiled_join,
)
from fedstar.operators.numbering import add_row_numbers
from fedstar.sources.scratch import pin
from tests.support import (
    to_multiset,
    index_by_key,
    make_df,
    reference_connected_components,
    reference_jaro_winkler,
    get_physical_plan,
)

# Prevent Spark from coalescing small test inputs into one partition or broadcasting them.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def random_words(count: int, alphabet: str, lengths: range, seed: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)}
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(6000, numPartitions=32).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = make_df(
        spark, key=[7, 7, 10, 11, None], label=["a", "b", "c", "d", "e"]
    )
    assert to_multiset(salted_join(skewed, lookup_df, ["key"], how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_matches_hot_keys_against_narrower_key_type(spark, skewed):
    lookup_df = spark.range(10).selectExpr("int(id) AS key")
    assert to_multiset(salted_join(skewed, lookup_df, ["key"], "inner")) == to_multiset(
        skewed.join(lookup_df, "key")
    )


def test_lookup_salts_hot_keys_when_broadcast_is_disabled(spark, skewed, configured):
    configured(LARGE_DATA_CONF)
    joined_df = lookup(skewed, spark.range(6000).toDF("key"), ["key"])
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max(row["count"] for row in partition_counts) < 6000 / 4


def test_lookup_salts_input_already_partitioned_by_join_key(spark, skewed, configured):
    configured(LARGE_DATA_CONF)
    joined_df = lookup(
        skewed.repartition(8, "key"), spark.range(6000).toDF("key"), ["key"]
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 6000 / 3
    )


def test_salt_factors_are_proportional_to_key_frequency(skewed):
    key_salt_factor, id_salt_factor = compute_salt_factors(skewed, [["key"], ["id"]])
    factors = index_by_key(
        skewed.select("key", key_salt_factor(["key"]).alias("parts")).distinct(),
        "key",
        "parts",
    )
    assert {key: factor for key, factor in factors.items() if factor > 1} == {
        7: 6,
        None: 6,
    }
    assert id_salt_factor(["id"]) is None


def test_salted_join_does_not_replicate_rows_for_unique_keys(spark):
    assert "Generate" not in get_physical_plan(
        salted_join(spark.range(300_000), spark.range(10), ["id"])
    )


@pytest.mark.parametrize(("left_rows", "right_rows"), [(600, 3), (3, 600), (120, 120)])
def test_tiled_join_distributes_hot_key_on_either_side_across_partitions(
    spark, left_rows, right_rows
):
    left_df = spark.range(left_rows + 50).selectExpr(
        f"greatest(id - {left_rows}, 0) AS key", "id AS a"
    )
    right_key_expr = f"IF(id < 0, -1, greatest(id - {right_rows}, 0)) AS key"
    right_df = spark.range(-40, right_rows + 5).selectExpr(right_key_expr, "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=20)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    partition_counts = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_counts) < sum(partition_counts) / 3


def test_only_tables_of_known_small_size_are_broadcast(spark):
    assert fits_broadcast(pin(spark.range(10)).where("id > 3"))
    assert not fits_broadcast(spark.range(10**9).where("id < 3"))
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["one range", "many ranges"]
)
def test_row_numbers_are_consecutive_in_code_point_order(spark, configured, settings):
    configured(settings)
    names = random_words(3000, "aB \té𝄞ｚ", range(1, 7), seed=1)
    numbered_df = add_row_numbers(
        make_df(spark, name=names).repartition(5), ["name"], "key", after=40
    )
    assert index_by_key(numbered_df, "key", "name") == dict(enumerate(names, 41))


def test_row_numbering_handles_empty_partitions(spark, configured):
    configured(LARGE_DATA_CONF)
    assert add_row_numbers(spark.range(0), ["id"], "key").collect() == []
    numbered_df = add_row_numbers(
        make_df(spark, name=["a"] * 500 + ["b"]), ["name"], "key"
    )
    assert index_by_key(numbered_df, "key", "name") == dict(
        enumerate(["a"] * 500 + ["b"], 1)
    )


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = make_df(
        spark, key=[1, 1, 1, None], rank=[2, None, 1, 5], value=[None, "b", "c", "d"]
    )
    assert index_by_key(last_per_key(df, ["key"], ["rank"]), "key", "value") == {
        1: None,
        None: "d",
    }
    assert index_by_key(first_per_key(df, ["key"], ["rank"]), "key", "value") == {
        1: "b",
        None: "d",
    }
    assert index_by_key(
        first_per_key(df, ["key"], nulls_last("rank")), "key", "value"
    ) == {1: "c", None: "d"}


def test_containment_pairs_match_brute_force(spark):
    long_prefix = "a shared start of more than sixteen letters "
    left = [
        *random_words(120, "ab%", range(1, 24), seed=2),
        long_prefix + "x",
        "𝄞_",
        "so " + long_prefix + "y!",
    ]
    right = [
        *random_words(120, "ab%", range(2, 24), seed=3),
        long_prefix + "y",
        long_prefix + "x",
        "é𝄞_é",
    ]
    pairs_df = find_containment_pairs(
        pin(make_df(spark, a=left)), pin(make_df(spark, b=right))
    )
    assert set(to_multiset(pairs_df)) == {
        (a, b) for a, b in product(left, right) if a in b or b in a
    }
    assert "NestedLoop" not in get_physical_plan(
        pairs_df
    ) and "Cartesian" not in get_physical_plan(pairs_df)


@pytest.mark.parametrize("small_input_bytes", [2**40, 0], ids=["plain", "salted"])
def test_similar_pairs_match_brute_force(spark, monkeypatch, small_input_bytes):
    monkeypatch.setattr("fedstar.operators.fuzzy._SMALL_INPUT_BYTES", small_input_bytes)
    left = [*random_words(200, "ABCDÉ", range(1, 11), seed=4), "X" + "long text " * 20]
    right = [*random_words(200, "abcdé", range(1, 11), seed=5), "long text " * 21]
    pairs_df = find_similar_pairs(
        make_df(spark, a=[*left, None, ""]), make_df(spark, b=right), "a", "b", 90
    )
    scored_pairs = [
        (a, b, reference_jaro_winkler(a.lower(), b)) for a, b in product(left, right)
    ]
    assert get_physical_plan(pairs_df).count("ArrowEvalPython") == 3
    assert set(to_multiset(pairs_df)) == {
        pair for pair in scored_pairs if pair[2] >= 90
    }
    assert "NestedLoop" not in get_physical_plan(
        pairs_df
    ) and "Cartesian" not in get_physical_plan(pairs_df)


def test_scoring_uses_all_partitions_after_aggregation(spark):
    texts_df = spark.range(100_000).selectExpr("string(id % 1000) AS text").distinct()
    assert (
        repartition_for_scoring(texts_df, "text")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == 8
    )


def test_rejects_threshold_too_low_for_signature_blocking(spark):
    with pytest.raises(ValueError, match="between 80 and 100"):
        find_similar_pairs(
            make_df(spark, a=["x"]), make_df(spark, b=["x"]), "a", "b", 60
        )


def test_closest_entries_rank_by_best_score_then_by_entry(spark):
    candidates = [("B", "Martha"), ("A", "zzz"), ("A", "MARTHA"), ("C", "Marta")]
    texts_df = make_df(spark, text=["Marhta", None, "qq"]).coalesce(1)
    closest_df = texts_df.withColumn(
        "top", find_closest_entries(F.col("text"), candidates, 2)
    )
    closest_df = closest_df.withColumn(
        "none", find_closest_entries(F.col("text"), [], 2)
    )
    assert index_by_key(closest_df, "text", "top", "none") == {
        "Marhta": ([("A", 96), ("B", 96)], []),
        None: ([], []),
        "qq": ([("A", 0), ("B", 0)], []),
    }


def test_closest_entries_match_brute_force_when_list_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("fedstar.operators.fuzzy._BLOCK_ROWS", 40)
    candidates = [
        (f"{n % 150:03}", name)
        for n, name in enumerate(random_words(400, "abcDé", range(4, 9), seed=6))
    ]
    candidates += [("long", "abc" * 9)]
    texts = [*random_words(70, "ABcd", range(1, 13), seed=7), "xyz", "abc" * 20, ""]

    def rank_by_brute_force(text: str) -> list[tuple]:
        scored = sorted(
            (reference_jaro_winkler(text.lower(), name.lower()), entry)
            for entry, name in candidates
        )
        return sorted(
            {entry: score for score, entry in scored}.items(),
            key=lambda item: (-item[1], item[0]),
        )[:3]

    candidates_df = spark.createDataFrame(candidates, ["entry", "name"])
    closest_df = add_closest_entries(
        make_df(spark, text=[*texts, None]), "text", candidates_df, 3
    )
    assert index_by_key(closest_df, "text", "closest") == {None: []} | {
        text: rank_by_brute_force(text) for text in texts
    }


def test_connected_components_follow_long_chains_across_partitions(
    spark, configured, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_PER_BLOCK", 100)
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    vertices = [str(n) for n in range(1500)]
    chain_edges = [(str(n), str(n + 1)) for n in range(100, 700)]
    star_edges = [(str(n), "hub") for n in range(800, 1300)]
    edges = [
        *chain_edges,
        *star_edges,
        *chain_edges[:5],
        ("5", "5"),
        ("6", "loose end"),
        ("far", "away"),
    ]
    sources, targets = map(list, zip(*edges, strict=True))
    clusters_df = components.clusters(
        make_df(spark, member=vertices),
        make_df(spark, a=sources, b=targets).repartition(8),
    )
    assert index_by_key(
        clusters_df, "member", "cluster_id", "cluster_size"
    ) == reference_connected_components(vertices, edges)


def test_similarity_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("fedstar.operators.fuzzy._LARGE_CLUSTER", 2)
    near_duplicates = [
        f"{prefix} CAMP, UPPER VALE"
        for prefix in random_words(60, "ABDEGIKO", range(4, 6), seed=6)
    ]
    texts = [*random_words(250, "ABCDEFG", range(2, 9), seed=7), *near_duplicates]
    edges = [
        (a, b)
        for a, b in product(texts, texts)
        if a < b and reference_jaro_winkler(a, b) >= 90
    ]
    clusters_df = cluster_by_similarity(make_df(spark, text=texts), 90)
    assert index_by_key(
        clusters_df, "text", "cluster_id", "cluster_size"
    ) == reference_connected_components(texts, edges)
