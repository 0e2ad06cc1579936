"""Read a corpus and join small annotation tables back to its documents without shuffling all the texts."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedstar.operators.grouping import aggregate_by
from fedstar.operators.joins import (
    compute_salt_factors,
    fits_broadcast,
    salted_join,
    source_bytes,
)

# Identifies rows even if ids are null or duplicated, and sorts by id. Rows with the same id and text share a key.
ROW_KEY = "named_struct('doc_id', bigint(doc_id), 'version', xxhash64(text)) AS row_key"
ROW_KEY_TYPE = "struct<doc_id: bigint, version: bigint>"

# Maximum number of 64-bit words in a key filter, so it can be broadcast regardless of the key count.
_FILTER_WORDS = 1 << 20
_QUANTILE_ACCURACY = 10_000
_MIN_TASK_BYTES = 1 << 20
_MAX_TASK_BYTES = 128 << 20
_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 << 19),
}


@contextmanager
def frugal_jobs(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up each job's shuffle files as soon as it ends.

    Settings already configured on the session are left unchanged. The others are unset on exit.
    """
    temporary_settings = [
        name for name in _LOW_RESOURCE_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in temporary_settings:
        spark.conf.set(name, _LOW_RESOURCE_SETTINGS[name])
    try:
        yield
    finally:
        for name in temporary_settings:
            spark.conf.unset(name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet`, which may be a file or a directory."""
    return repartition_small_input(spark.read.parquet(f"{folder}/{name}.parquet"))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small single-file input across the cores. Larger inputs are already split well by the scan."""
    size_bytes = source_bytes(rows)
    num_partitions = min(
        size_bytes // _MIN_TASK_BYTES, rows.sparkSession.sparkContext.defaultParallelism
    )
    if (
        num_partitions > 1
        and size_bytes < _MAX_TASK_BYTES
        and len(rows.inputFiles()) == 1
    ):
        return rows.repartition(num_partitions, F.xxhash64(rows[0]))
    return rows


def _add_may_match_flag(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Add `_may_match`, which is true for every row whose key is in `keys`. False positives are possible."""
    word_expr = f"pmod(shiftright(xxhash64({on}), 6), {_FILTER_WORDS}) AS _word"
    bit_expr = f"shiftleft(1L, int(xxhash64({on}) & 63))"
    bitmap = aggregate_by(
        keys.selectExpr(word_expr, f"{bit_expr} AS _bit"),
        ["_word"],
        _bits="bit_or(_bit)",
    )
    joined = rows.selectExpr("*", word_expr).join(F.broadcast(bitmap), "_word", "left")
    return joined.selectExpr(
        *rows.columns, f"coalesce(_bits, 0) & {bit_expr} != 0 AS _may_match"
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Drop most rows with no match in `keys`, so that a later exact join shuffles less data."""
    return _add_may_match_flag(rows, keys, on).where("_may_match").drop("_may_match")


def get_texts_by_key(docs: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return `row_key` and `text` once for each distinct key in the materialised table `lookup_keys`."""
    keys = lookup_keys.select("row_key")
    # The deduplication and the join share one shuffle of the texts, provided the key types match and the join is inner.
    keyed_docs = docs.selectExpr(ROW_KEY, "text").withColumn(
        "row_key", F.col("row_key").cast(ROW_KEY_TYPE)
    )
    candidates = prefilter_by_keys(keyed_docs, keys, "row_key").dropDuplicates(
        ["row_key"]
    )
    return candidates.join(keys.distinct().hint("merge"), "row_key")


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join annotations to documents, returning each document as the struct `doc` with its annotation columns.

    `annotations` is a materialised table with at most one row per `row_key`. If it is too large to broadcast, the
    documents are scanned twice, so that only those that may have an annotation are shuffled.
    """
    keyed_docs = docs.selectExpr(ROW_KEY, "struct(*) AS doc")
    if fits_broadcast(annotations):
        return keyed_docs.join(F.broadcast(annotations), "row_key", "left")
    (salt_factor,) = compute_salt_factors(docs, [["bigint(doc_id)"]])
    flagged = _add_may_match_flag(keyed_docs, annotations, "row_key")
    joined = salted_join(
        flagged.where("_may_match"),
        annotations,
        ["row_key"],
        fan_out=lambda _: salt_factor(["row_key.doc_id"]),
    )
    return joined.unionByName(
        flagged.where("NOT _may_match"), allowMissingColumns=True
    ).drop("_may_match")


def replace_text(annotated_docs: DataFrame, text: Column) -> DataFrame:
    """Unpack the documents from `join_annotations`, replacing their text and updating `n_chars` if present."""
    updated = annotated_docs.select("doc", text.alias("text"))
    replacements = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = annotated_docs.schema["doc"].dataType.names
    return updated.select(
        *(replacements.get(name, F.col("doc")[name]).alias(name) for name in columns)
    )


def select_top_k(rows: DataFrame, count: int, key: str, score: str = "0") -> DataFrame:
    """Return the top `count` rows by integer `score`. A hash of `key` breaks ties, so omitting `score` gives a sample.

    A plain top-k would emit `count` rows per task, so approximate quantile thresholds filter out most rows first.
    """
    rank_expr = f"{score} + pmod(xxhash64({key}), {2**53}) / {2**53}"
    row_count, prev_count = rows.count(), math.inf
    while 4 * count < row_count < prev_count:
        fraction = 2 * count / row_count + 2 / _QUANTILE_ACCURACY
        threshold = rows.selectExpr(
            f"approx_percentile({rank_expr}, {1 - fraction}D, {_QUANTILE_ACCURACY})"
        ).first()[0]
        rows = rows.where(F.expr(rank_expr) >= threshold)
        row_count, prev_count = rows.count(), row_count
    return rows.orderBy(F.expr(rank_expr).desc(), key).limit(count)


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean `label` per `doc_id`, ignoring null ids, null labels and ids with conflicting labels."""
    non_null = labels.selectExpr(
        "bigint(doc_id) AS doc_id", f"boolean({label_col}) AS label"
    ).dropna()
    labels_by_doc = aggregate_by(
        non_null, ["doc_id"], label="bool_and(label)", some="bool_or(label)"
    )
    return labels_by_doc.where("label = some").drop("some")
