"""Quality filtering: two fixed rules, and an isolation forest over the statistics that such rules look at.

The forest learns the shape of documents labelled good, so it needs no example of a kind of junk to reject it.
The score above which a document goes is the one that misjudges the fewest labelled rows.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedstar.llm.corpus import ROW_KEY, annotate, known_labels, top_rows
from fedstar.llm.isolation_forest import IsolationForest
from fedstar.llm.texts import (
    WHITESPACE,
    flat,
    gram_hashes,
    mix,
    owners,
    per_text,
    split_words,
    struct_array,
)
from fedstar.operators.grouping import summarise
from fedstar.operators.joins import balanced_join
from fedstar.sources.scratch import pin, temporary_pins

BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_BYTES = np.arange(256)
# The characters that each statistic counts, by their first byte in UTF-8.
_CHARACTER_COUNTS = {
    "word_chars": ~WHITESPACE & (_BYTES & 0xC0 != 0x80),
    "n_symbols": np.isin(_BYTES, list(b"#*$%&|<>")),
    "n_capitals": (_BYTES >= ord("A")) & (_BYTES <= ord("Z")),
    "n_letters": np.array(
        [byte >= 0xC0 or bytes([byte]).isalpha() for byte in range(256)]
    ),
}
_COUNTS = (
    "n_words",
    *_CHARACTER_COUNTS,
    "n_short_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# What the forest sees. All are rates, so that length alone makes no document unusual.
_RATES = (
    "word_chars / n_words",
    "n_symbols / n_words",
    "n_capitals / word_chars",
    "n_letters / word_chars",
    "n_short_words / n_words",
    "n_repeat_words / n_words",
    "n_dup_lines / n_lines",
)
_SHORT_WORD_BYTES = 3
_SCORE_STEPS = 1000


def judge_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> DataFrame:
    """Per row: `doc_id`, its statistics, `base_failed`, its `anomaly` from 0 to 1, and `kept`.

    Words are runs between ASCII white space. `n_dup_lines` counts lines with a word that equal an earlier line, and
    `n_repeat_words` the words in three-word runs that occur twice or more. `labels` has `doc_id` and `quality`
    (1 is good). The forest is grown on at most `sample_rows` good documents; the threshold uses all labelled rows.

    A null or empty text has no words, fails the base rules and has no anomaly. Repeated rows and null ids each get
    their row. Texts are read whole. Without both good and bad examples, only the base rules reject. An anomaly equal to
    the threshold rejects, and an empty table gives an empty one.
    """
    judged = _judged(docs, labels, sample_rows)
    base = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return judged.select(
        "row_key.doc_id",
        *base,
        *(name for name in judged.columns if name not in (*base, "row_key")),
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> DataFrame:
    """The documents that `judge_quality` keeps, with all their columns."""
    rejected = pin(
        _judged(docs, labels, sample_rows)
        .where("NOT kept")
        .select("row_key", "kept")
        .distinct()
    )
    return annotate(docs, rejected).where("kept IS NULL").select("doc.*")


def _judged(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    counts = per_text(
        _statistics,
        f"struct<{', '.join(f'{name}: bigint' for name in _COUNTS)}>",
        "text",
    )
    measured = docs.select(F.expr(ROW_KEY), counts.alias("counts")).select(
        "row_key", "counts.*"
    )
    rates = F.expr(f"IF(base_failed, NULL, array({', '.join(_RATES)}))")
    with temporary_pins(docs.sparkSession) as hold:
        measured = hold(measured.withColumn("base_failed", F.expr(BASE_FAILED)))
        known = hold(known_labels(labels, "quality"))

        def labelled(rows: DataFrame) -> DataFrame:
            passing = rows.where("NOT base_failed").select("row_key.doc_id", "*")
            return balanced_join(passing, known, ["doc_id"], "inner")

        good = top_rows(hold(labelled(measured).where("label")), sample_rows, "row_key")
        sample = _points(good.select(rates).toArrow()[0].combine_chunks())
        scored = pin(measured.withColumn("anomaly", _anomaly(rates, sample)))
        threshold = _threshold(labelled(scored))
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") < threshold)
    )


def _points(rates: pa.ListArray) -> np.ndarray:
    return rates.flatten().to_numpy().reshape(-1, len(_RATES))


def _anomaly(rates: Column, sample: np.ndarray) -> Column:
    if len(sample) < 2:
        return F.when(rates.isNotNull(), 0.5)
    forest = IsolationForest(sample)

    @F.arrow_udf("double")
    def score(lists: pa.Array) -> pa.Array:
        is_missing = lists.is_null().to_numpy(zero_copy_only=False)
        scores = np.zeros(len(lists))
        scores[~is_missing] = forest.anomaly(_points(lists))
        return pa.array(scores, mask=is_missing)

    return score(rates)


def _threshold(labelled: DataFrame) -> float:
    """The middle one of the thresholds that misjudge the fewest rows, from a histogram of their scores."""
    steps = labelled.selectExpr(f"int(anomaly * {_SCORE_STEPS}) AS step", "label")
    bad, good = histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for step, label, rows in summarise(
        steps, ["step", "label"], rows="count(*)"
    ).collect():
        histogram[int(label), step] = rows
    if not bad.any() or not good.any():
        return np.inf
    errors = np.cumsum(bad) + good.sum() - np.cumsum(good)
    best = np.flatnonzero(errors == errors.min())
    return float(best[len(best) // 2] + 1) / _SCORE_STEPS


def _statistics(texts: pa.LargeBinaryArray) -> pa.StructArray:
    data, offsets = flat(texts)
    byte_counts = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets.tolist())]
    )
    lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.to_pylist()
    ]
    words = split_words(texts)
    doc = owners(words.offsets)
    is_short = (np.diff(flat(words.distinct)[1]) <= _SHORT_WORD_BYTES)[words.codes]

    starts = np.flatnonzero(doc[2:] == doc[:-2])
    runs = (
        pa.array(gram_hashes(mix(doc << 32 | words.codes), 3)[starts])
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated = starts[np.bincount(runs)[runs] > 1]
    is_repeated = np.zeros(len(doc), bool)
    is_repeated[repeated[:, None] + np.arange(3)] = True
    return struct_array(
        n_words=np.diff(words.offsets),
        **{
            name: byte_counts[:, counted].sum(axis=1)
            for name, counted in _CHARACTER_COUNTS.items()
        },
        n_short_words=np.bincount(doc[is_short], minlength=len(texts)),
        n_lines=pa.array(map(len, lines)),
        n_dup_lines=pa.array(len(own) - len(set(own)) for own in lines),
        n_repeat_words=np.bincount(doc[is_repeated], minlength=len(texts)),
    )
