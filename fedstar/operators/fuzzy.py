"""Case-insensitive fuzzy matching by Jaro-Winkler similarity. Results are exact by default."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fedstar import functions
from fedstar.functions.signatures import NUM_CHAR_CLASSES, MAX_CHAR_REPEATS, signatures
from fedstar.functions.similarity import (
    MAX_PREFIX,
    PREFIX_WEIGHT,
    find_top_matches,
    jaro_winkler,
    compute_char_bitsets,
    min_required_overlap,
)
from fedstar.operators.components import clusters
from fedstar.operators.grouping import first_per_key, aggregate_by, union_all
from fedstar.operators.joins import (
    lookup,
    get_shuffle_partitions,
    source_bytes,
    tiled_join,
)
from fedstar.sources.scratch import pin

# Serialise the scoring code with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(functions)

# Below this score, strings of almost any two lengths can match and signatures stop being selective.
MIN_THRESHOLD = 80

# Name lists up to this size go in the task closure. Longer ones are matched in tiles of about this many rows per side.
_BLOCK_ROWS = 5000
# Signatures of shorter texts are built from their characters rather than their character-count features.
_LONG_TEXT_LENGTH = 11
_TEXTS_PER_BATCH = 500
# Up to this input size, distributing the work costs more than it saves.
_SMALL_INPUT_BYTES = 256 * 1024
# Texts within a cluster larger than this are never paired with each other.
_LARGE_CLUSTER = 32


def repartition_for_scoring(rows: DataFrame, text: str) -> DataFrame:
    """Spread distinct texts across all partitions, as Spark cannot tell that these small rows are costly to score."""
    if source_bytes(rows) <= _SMALL_INPUT_BYTES:
        return rows
    # Partition by a hash: after a groupBy on the text, Spark would drop a shuffle on the text itself as redundant.
    return rows.repartition(get_shuffle_partitions(rows), F.xxhash64(text))


def _apply_udf_once(udf: Callable[..., Column], *texts: str | Column) -> Column:
    """Apply a UDF to the lower-cased texts, marked nondeterministic only to stop Spark duplicating it in filters."""
    return udf.asNondeterministic()(*map(F.lower, texts))


def _ranked(
    texts: list[str],
    names: Sequence[tuple[str, str]],
    count: int,
    min_scores: np.ndarray,
) -> pa.StructArray:
    """Flatten `find_top_matches` results into (entry, score) structs, in text order with the same number per text."""
    names = sorted(names)
    entries, entry_offsets = np.unique(
        np.array([entry for entry, _ in names], object), return_index=True
    )
    indices, scores = find_top_matches(
        texts,
        [name.lower() for _, name in names],
        entry_offsets,
        min(count, len(entries)),
        min_scores,
    )
    fields = [pa.array(entries[indices.ravel()], pa.string()), pa.array(scores.ravel())]
    return pa.StructArray.from_arrays(fields, ["entry", "score"])


def find_closest_entries(
    text: Column, names: Sequence[tuple[str, str]], count: int
) -> Column:
    """Return the top `count` matches for the text from a bounded list, as an array of (entry, score).

    `names` contains (entry, name) pairs. Each entry takes the score of its best-matching name, and ties
    are broken by ascending entry. A null text yields an empty array.
    """
    count = min(count, len({entry for entry, _ in names}))

    @F.arrow_udf("array<struct<entry: string, score: int>>")
    def find_closest(texts: pa.Array) -> pa.Array:
        non_null = texts.drop_null().to_pylist()
        end_offsets = np.cumsum(texts.is_valid().to_numpy(zero_copy_only=False)) * count
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets),
            _ranked(non_null, names, count, np.zeros(len(non_null))),
        )

    return _apply_udf_once(find_closest, text)


def add_closest_entries(
    rows: DataFrame, text: str, names: DataFrame, count: int
) -> DataFrame:
    """Add a `closest` column with the top matches for the SQL expression `text`; see `find_closest_entries`.

    `names` is a table of any size with `entry` and `name` columns.
    """
    if len(name_rows := names.take(_BLOCK_ROWS + 1)) <= _BLOCK_ROWS:
        return rows.withColumn(
            "closest",
            find_closest_entries(F.expr(text), list(map(tuple, name_rows)), count),
        )
    keyed = pin(rows.selectExpr("*", f"lower({text}) AS _text"))
    closest = _find_closest_in_tiles(
        keyed.select("_text").dropna().distinct(), names, count
    )
    return lookup(keyed, closest, ["_text"]).selectExpr(
        *rows.columns, "coalesce(closest, array()) AS closest"
    )


def _find_closest_in_tiles(texts: DataFrame, names: DataFrame, count: int) -> DataFrame:
    """Find each text's top matches, scoring the nearest name length first to get a cutoff that prunes other lengths."""
    names = pin(names.selectExpr("entry", "name", "length(lower(name)) AS size"))
    # Safe to collect: n distinct lengths require over n * n / 2 characters, so n stays small.
    blocks_by_length = dict(
        aggregate_by(names, ["size"], parts=f"ceil(count(*) / {_BLOCK_ROWS})").collect()
    )
    name_blocks_sql = (
        f"map({', '.join(f'{length}, {n}' for length, n in blocks_by_length.items())})"
    )
    num_text_blocks = texts.count() // _BLOCK_ROWS + 1
    tile_keys = ["size", "name_part", "text_part"]

    def score_tile(text_block: pa.Table, name_block: pa.Table) -> pa.Table:
        name_pairs = list(
            zip(
                name_block["entry"].to_pylist(),
                name_block["name"].to_pylist(),
                strict=True,
            )
        )
        matches = _ranked(
            text_block["_text"].to_pylist(),
            name_pairs,
            count,
            text_block["bar"].to_numpy(),
        )
        repeated = text_block.take(
            np.arange(len(text_block)).repeat(len(matches) // max(len(text_block), 1))
        )
        return pa.table(
            [repeated["_text"], repeated["bar"], *matches.flatten()],
            ["_text", "bar", "entry", "score"],
        )

    def group_by_tile(
        rows: DataFrame,
        own_col: str,
        own_blocks: str | int,
        other_col: str,
        other_blocks: str | int,
    ) -> GroupedData:
        block_sql = f"int(pmod(xxhash64({rows.columns[0]}), {own_blocks})) AS {own_col}"
        replicated = rows.selectExpr(
            "*", block_sql, f"explode(sequence(0, {other_blocks} - 1)) AS {other_col}"
        )
        return replicated.repartition(get_shuffle_partitions(rows), *tile_keys).groupBy(
            *tile_keys
        )

    def match_by_length(queries: DataFrame, lengths_sql: str) -> DataFrame:
        sides = ("text_part", num_text_blocks), (
            "name_part",
            f"{name_blocks_sql}[size]",
        )
        text_tiles = group_by_tile(
            queries.selectExpr("_text", "bar", f"explode({lengths_sql}) AS size"),
            *sides[0],
            *sides[1],
        )
        tiles = text_tiles.cogroup(group_by_tile(names, *sides[1], *sides[0]))
        return tiles.applyInArrow(
            score_tile, "_text string, bar int, entry string, score int"
        ).where("score >= bar")

    def keep_top_matches(matches: DataFrame) -> DataFrame:
        rank = (
            "row_number() OVER (PARTITION BY _text ORDER BY score DESC, entry) AS rank"
        )
        return (
            aggregate_by(matches, ["_text", "entry"], score="max(score)")
            .selectExpr("*", rank)
            .where(f"rank <= {count}")
        )

    nearest_length = f"array_min(transform(map_keys({name_blocks_sql}), n -> struct(abs(n - length(_text)) AS gap, n AS n))).n"
    first_pass = pin(
        keep_top_matches(
            match_by_length(
                texts.selectExpr("*", "0 AS bar"), f"array({nearest_length})"
            )
        )
    )
    min_scores = aggregate_by(
        first_pass, ["_text"], bar=f"IF(count(*) = {count}, min(score), 0)"
    )
    length_penalty = f"abs(n - length(_text)) / greatest(n, length(_text), 1) / 3 * {1 - MAX_PREFIX * PREFIX_WEIGHT}D"
    second_pass = match_by_length(
        min_scores,
        f"filter(array_remove(map_keys({name_blocks_sql}), {nearest_length}), n -> 100.001 - 100 * {length_penalty} >= bar)",
    )
    sorted_matches_sql = (
        "sort_array(collect_list(struct(rank, struct(entry, score) AS found))).found"
    )
    return aggregate_by(
        keep_top_matches(union_all([first_pass, second_pass])),
        ["_text"],
        closest=sorted_matches_sql,
    )


class _SignatureConfig(NamedTuple):
    """Signature settings that both sides of a join must share; see `signatures`."""

    threshold: int
    trait_shares: np.ndarray | None
    is_exact: bool


def _build_signature_config(
    threshold: int, *sides: DataFrame, is_exact: bool = True
) -> _SignatureConfig:
    """Build the signature config from the feature frequencies of long texts in single-column DataFrames.

    Counting is skipped for approximate matching and for inputs so small that feature order does not matter.
    """
    if not MIN_THRESHOLD <= threshold <= 100:
        raise ValueError(
            f"The threshold must lie between {MIN_THRESHOLD} and 100, not {threshold}."
        )
    if not is_exact or max(map(source_bytes, sides)) <= _SMALL_INPUT_BYTES:
        return _SignatureConfig(threshold, None, is_exact)
    texts = union_all(side.toDF("text") for side in sides).where(
        f"length(text) >= {_LONG_TEXT_LENGTH}"
    )
    char_classes_sql = f"sort_array(transform(split(lower(text), ''), c -> ascii(c) % {NUM_CHAR_CLASSES})) AS classes"
    # Add the sentinel feature -1 to every text to get the total text count.
    features_sql = f"transform(classes, (c, n) -> (n + 1 - array_position(classes, c)) * {NUM_CHAR_CLASSES} + c) || array(-1L)"
    features = texts.selectExpr(char_classes_sql).selectExpr(
        f"explode({features_sql}) AS trait"
    )
    counts = np.zeros(NUM_CHAR_CLASSES * MAX_CHAR_REPEATS + 1)
    for feature_id, text_count in (
        features.where(f"trait < {len(counts) - 1}").groupBy("trait").count().collect()
    ):
        counts[feature_id] = text_count
    return _SignatureConfig(threshold, counts[:-1] / max(counts[-1], 1), is_exact)


def _signed(
    rows: DataFrame, text: str, config: _SignatureConfig, is_left: bool
) -> DataFrame:
    """Explode each row into one row per `_signature` of its text, adding the text's length and character bitset."""
    threshold, feature_frequencies, is_exact = config

    def compute_batch(texts: pa.Array) -> pa.Array:
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        chunks = []
        for length in np.unique(lengths):
            same_length_texts = texts.filter(lengths == length).to_pylist()
            text_signatures = signatures(
                same_length_texts, threshold, is_left, feature_frequencies, is_exact
            )
            fields = [
                lengths[lengths == length],
                compute_char_bitsets(same_length_texts),
                pa.array(text_signatures),
            ]
            chunks.append(
                pa.StructArray.from_arrays(fields, ["size", "letters", "signatures"])
            )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(lengths, kind="stable"))
        )

    @F.arrow_udf("struct<size: bigint, letters: bigint, signatures: array<bigint>>")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                compute_batch(texts[i : i + _TEXTS_PER_BATCH])
                for i in range(0, len(texts), _TEXTS_PER_BATCH)
            )

    side = "left" if is_left else "right"
    with_signatures = repartition_for_scoring(
        rows.where(f"{text} != ''"), text
    ).withColumn("_signed", _apply_udf_once(compute_signatures, text))
    return with_signatures.selectExpr(
        *rows.columns,
        f"_signed.size AS _{side}_size",
        f"_signed.letters AS _{side}_letters",
        "explode(_signed.signatures) AS _signature",
    )


def _join_on_signatures(
    left: DataFrame, right: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join on signature, spreading skewed signatures across tasks. There are too many rows to broadcast."""
    join_keys = ["_signature", *extra_keys]
    if max(source_bytes(left), source_bytes(right)) > _SMALL_INPUT_BYTES:
        return tiled_join(left, right, join_keys)
    return left.join(right.hint("merge"), join_keys)


def _verify_candidates(
    candidates: DataFrame, left_text: str, right_text: str, threshold: int
) -> DataFrame:
    """Keep the candidate pairs that reach the threshold. Character bitsets prune most pairs before scoring."""

    @F.arrow_udf("int")
    def score(left: pa.Array, right: pa.Array) -> pa.Array:
        left = left.dictionary_encode()
        right = right.dictionary_encode()
        texts = left.dictionary.to_pylist(), right.dictionary.to_pylist()
        return pa.array(
            jaro_winkler(*texts, left.indices.to_numpy(), right.indices.to_numpy())
        )

    max_overlap = (
        "least(_left_size - bit_count(_left_letters & ~_right_letters),"
        " _right_size - bit_count(_right_letters & ~_left_letters))"
    )
    lower_bound = f"{min_required_overlap(threshold)}D * _left_size * _right_size"
    prefiltered = candidates.where(
        f"{max_overlap} * (_left_size + _right_size) >= {lower_bound}"
    )
    return prefiltered.withColumn(
        "score", _apply_udf_once(score, left_text, right_text)
    ).where(f"score >= {threshold}")


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame,
    left_text: str,
    right_text: str,
    threshold: int,
    is_exact: bool = True,
) -> DataFrame:
    """Return all pairs of left and right rows whose texts score at least `threshold`, with their `score`.

    Both sides may be large: candidates come from an equi-join on signatures, and every match shares at least one.
    A pair is returned once per shared signature, so deduplicate with `distinct` or an aggregate. The inputs should
    contain distinct texts and must not share column names.

    If `is_exact` is false, long texts are joined on locality-sensitive hashes, which miss a few matches but avoid
    nearly all comparisons of unrelated texts. Scores are exact either way.
    """
    config = _build_signature_config(
        threshold, left.select(left_text), right.select(right_text), is_exact=is_exact
    )
    candidates = _join_on_signatures(
        _signed(left, left_text, config, True),
        _signed(right, right_text, config, False),
    )
    matches = _verify_candidates(candidates, left_text, right_text, threshold)
    return matches.selectExpr(*left.columns, *right.columns, "score")


def cluster_by_similarity(texts: DataFrame, threshold: int) -> DataFrame:
    """Cluster a single column of distinct texts by transitive fuzzy matches; see `clusters`.

    A large cluster of near-duplicates has a quadratic number of matches, but needs few to stay connected.
    Each text is therefore first compared with one representative per signature. A second pass compares
    only texts that ended up in different clusters.
    """
    texts = pin(texts)
    config = _build_signature_config(threshold, texts)
    representatives = first_per_key(
        _signed(texts.toDF("b"), "b", config, False), ["_signature"], ["b"]
    )
    initial_pairs = _join_on_signatures(
        _signed(texts.toDF("a"), "a", config, True), representatives
    ).where("a != b")
    initial_edges = _verify_candidates(
        initial_pairs.drop("_signature").distinct(), "a", "b", threshold
    ).select("a", "b")
    initial_clusters = pin(clusters(texts, initial_edges))
    is_large = f"cluster_size > {_LARGE_CLUSTER}"

    def build_join_side(members: DataFrame, text: str) -> DataFrame:
        return _signed(
            members.drop("cluster_size").toDF(text, f"{text}_cluster"),
            text,
            config,
            text == "a",
        )

    left = build_join_side(initial_clusters, "a")
    candidates = _join_on_signatures(
        left, build_join_side(initial_clusters.where(f"NOT {is_large}"), "b")
    )
    if not initial_clusters.where(is_large).isEmpty():
        right = build_join_side(initial_clusters.where(is_large), "b")
        cross_cluster_rows = _join_on_signatures(
            left, right.select("_signature", "b_cluster").distinct()
        ).where("a_cluster < b_cluster")
        candidates = candidates.unionByName(
            _join_on_signatures(cross_cluster_rows, right, "b_cluster")
        )
    cross_cluster_edges = _verify_candidates(
        candidates.where("a_cluster < b_cluster"), "a", "b", threshold
    )
    return clusters(
        texts,
        initial_clusters.drop("cluster_size").union(
            cross_cluster_edges.select("a_cluster", "b_cluster").distinct()
        ),
    )
