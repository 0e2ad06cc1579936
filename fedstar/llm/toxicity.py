"""Toxicity by compression distance: a window that zstandard packs tighter with the toxic dictionary looks toxic.

Toxic documents are mostly ordinary text, so dictionaries of their most frequent content come out nearly alike and
their difference is noise. Each dictionary is therefore trained on what sets its class apart: the words, families of
words with one stem, and phrases that are far more frequent in it. Both also get the ordinary words that resemble
those, so that a look-alike, or one word of a phrase, favours neither.

Overlapping windows of running text are then compressed with both. How much each signed difference in length counts,
and what evidence means which probability, is calibrated on all labelled rows.
"""

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedstar.llm.corpus import known_labels, top_rows
from fedstar.llm.texts import (
    Words,
    gram_hashes,
    offsets_of,
    owners,
    per_text,
    ranges,
    split_words,
    struct_array,
)
from fedstar.operators.grouping import first_per_key, summarise, union_all
from fedstar.operators.joins import balanced_join
from fedstar.sources.scratch import Pin, pin, temporary_pins

# A window is this many words and the next one, so every two neighbours lie together in some window.
_WINDOW_STEP = 5
# A document is as toxic as its worst section of at most this many windows, so length does not dilute a passage.
_SECTION_WINDOWS = 200
_STEM_LENGTHS = range(3, 10)
# About this many stems and phrases at most may seem telling by chance. Calibration discounts the noise that they add.
_CHANCE_STEMS = 20
_CHANCE_PHRASES = 0.1
# Each character of a script without spaces is a word, and a very long word is read as several.
_WORD_BREAKS = {
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]": r" \0 ",
    r"\S{40}": r"\0 ",
}
_NOT_IN_WORDS = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)
# zstandard looks for no matches in the last bytes of its input, and stores a very short input unpacked.
_PADDING = bytes(16)


class Dictionaries:
    """A toxic and an ordinary zstandard dictionary, given as terms from the most to the least important."""

    def __init__(
        self,
        toxic: list[bytes],
        ordinary: list[bytes],
        size: int,
        look_alikes: Sequence[bytes] = (),
    ):
        # The end of a dictionary is the cheapest part to refer to. What both hold lies equally far from it.
        *own, shared = (
            b"".join(b" %b \n" % term for term in terms[::-1])
            for terms in (toxic, ordinary, look_alikes)
        )
        self.contents = [
            (shared + terms.rjust(max(map(len, own)), b"\n") + b"\n" * 8)[-size:]
            for terms in own
        ]

    def __getstate__(self) -> dict:
        return {"contents": self.contents}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        # The faster strategies index only some places of a dictionary, and so miss words that it holds.
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTLAZY2,
            window_log=18,
            hash_log=16,
            chain_log=18,
            search_log=6,
            min_match=6,
        )
        raw = (
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
            for content in self.contents
        )
        return [
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)
            for dictionary in raw
        ]

    def savings(self, windows: list[bytes]) -> np.ndarray:
        """How many bytes shorter each window gets with the toxic dictionary than with the ordinary one."""
        padded = [b" %b %b" % (window, _PADDING) for window in windows]
        toxic, ordinary = (
            np.fromiter(map(len, map(one.compress, padded)), np.int64)
            for one in self._compressors
        )
        return ordinary - toxic

    def section_savings(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        """For each section of each text, how many of its `windows` have each number of bytes `saved`."""
        words = _words(texts)
        counts = -(-np.diff(words.offsets) // _WINDOW_STEP)
        doc = owners(offsets_of(counts))
        nth = ranges(np.zeros_like(counts), counts)
        saved = self.savings(
            _runs(
                words, words.offsets[doc] + nth * _WINDOW_STEP, _WINDOW_STEP + 1
            ).to_pylist()
        )
        sections = np.maximum(-(-counts // _SECTION_WINDOWS), 1)
        firsts = offsets_of(sections)
        least = saved.min(initial=0)
        levels = np.ptp(np.append(saved, 0)) + 1
        section = firsts[doc] + nth * sections[doc] // counts[doc]
        cells, windows = np.unique(section * levels + saved - least, return_counts=True)
        per_section = np.searchsorted(cells, np.arange(firsts[-1] + 1) * levels)
        tallies = pa.ListArray.from_arrays(
            per_section, struct_array(saved=cells % levels + least, windows=windows)
        )
        return pa.ListArray.from_arrays(firsts, tallies)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    dictionary_bytes: int = 1 << 15,
) -> DataFrame:
    """Per row: `doc_id` and `score`, the probability that it would be labelled toxic, from its text alone.

    `labels` has `doc_id` and `toxic` for the rows to learn from. The dictionaries are trained on at most
    `sample_rows` labelled ids of each class. Every word of every text is scored.

    A null or empty text has no windows and gets the score of no evidence. Repeated rows and null ids each get
    their row. Without examples of both classes, every score is the smoothed share of toxic labels. Other columns
    are ignored, and an empty table gives an empty one.
    """
    with temporary_pins(docs.sparkSession) as hold:
        known = hold(known_labels(labels, "toxic"))
        dictionaries = _train(_sample(docs, known, sample_rows), dictionary_bytes, hold)
        tally = "array<struct<saved: bigint, windows: bigint>>"
        sections = per_text(dictionaries.section_savings, f"array<{tally}>", "text")
        measured = pin(docs.select("doc_id", sections.alias("sections")))
        labelled = hold(balanced_join(measured, known, ["doc_id"], "inner"))
        evidence = _evidence(labelled)
        return measured.select(
            "doc_id", _probability(labelled, evidence).alias("score")
        )


def _words(texts: pa.LargeBinaryArray) -> Words:
    lowered = pc.utf8_lower(texts.view(pa.large_string()))
    for pattern, spaced in _WORD_BREAKS.items():
        lowered = pc.replace_substring_regex(lowered, pattern, spaced)
    return split_words(lowered, _NOT_IN_WORDS)


def _runs(words: Words, starts: np.ndarray, size: int) -> pa.LargeBinaryArray:
    """The running text of `size` words from each start, or of as many as its document has left."""
    sizes = np.minimum(
        words.offsets[np.searchsorted(words.offsets, starts, "right")] - starts, size
    )
    listed = pa.LargeListArray.from_arrays(
        offsets_of(sizes), words.distinct.take(words.codes[ranges(starts, sizes)])
    )
    return pc.binary_join(listed, pa.scalar(b" ", pa.large_binary()))


def _sample(docs: DataFrame, known: DataFrame, sample_rows: int) -> DataFrame:
    """The `label` and distinct `terms`, words and pairs of them, of the training documents. Near copies count once."""

    def describe(texts: pa.LargeBinaryArray) -> pa.StructArray:
        words = _words(texts)
        hashes = np.split(words.hashes(), words.offsets[1:-1])
        family = np.array(
            [gram_hashes(own, min(len(own), 5)).min() for own in hashes], np.uint64
        )
        runs = (
            _runs(words, np.arange(len(words.codes)), size).cast(pa.string())
            for size in (1, 2)
        )
        single, pairs = (pa.ListArray.from_arrays(words.offsets, some) for some in runs)
        return struct_array(family=family.view(np.int64), words=single, pairs=pairs)

    drawn = union_all(
        top_rows(known.where(of_class), sample_rows, "doc_id")
        for of_class in ("label", "NOT label")
    )
    chosen = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    about = per_text(
        describe,
        "struct<family: bigint, words: array<string>, pairs: array<string>>",
        "text",
    )
    described = chosen.select("doc_id", "label", about.alias("about"))
    terms = "array_union(about.words, about.pairs) AS terms"
    listed = described.selectExpr("doc_id", "label", "about.family", terms)
    return first_per_key(listed, ["label", "family"], ["doc_id", "xxhash64(terms)"])


def _train(sample: DataFrame, size: int, hold: Pin) -> Dictionaries:
    used = sample.selectExpr("label", "explode(terms) AS term")
    uses = {"toxic": "count_if(label)", "ordinary": "count_if(NOT label)"}
    terms = hold(summarise(used, ["term"], **uses, is_phrase="contains(term, ' ')"))
    toxic = _telling(terms, "toxic", "ordinary", hold)
    ordinary = _telling(terms, "ordinary", "toxic", hold)
    own = [_leading_terms(rated, size, F.desc("uses")) for rated in (toxic, ordinary)]
    lone = Dictionaries(*own, size)
    saved = per_text(
        lambda texts: pa.array(lone.savings(texts.to_pylist())), "bigint", "term"
    )
    others = terms.where("ordinary > 0 AND NOT is_phrase").join(
        toxic.union(ordinary), "term", "left_anti"
    )
    look_alikes = others.withColumn("saved", saved).where("abs(saved) >= 2")
    return Dictionaries(
        *own, size, _leading_terms(look_alikes, size, F.desc("ordinary"))
    )


def _telling(terms: DataFrame, own: str, other: str, keep: Pin) -> DataFrame:
    """Each `term` that sets one class apart from the other, with its `uses` in that class.

    A stem or a phrase is telling if the class uses it eight times as often, with a log-likelihood ratio beyond chance.
    A word needs such a stem, and must itself be twice as frequent. A phrase counts unless one of its words does.
    """
    counted = terms.selectExpr("term", "is_phrase", f"{own} AS a", f"{other} AS b")
    tested = (
        f"count_if(a > 0 AND is_phrase = {is_phrase}) + 1"
        for is_phrase in (False, True)
    )
    own_uses, other_uses, stem_tests, phrase_tests = counted.selectExpr(
        "sum(a)", "sum(b)", *tested
    ).first()
    if not own_uses or not other_uses:
        return counted.selectExpr("term", "a AS uses").limit(0)
    share = own_uses / (own_uses + other_uses)

    def telling(rows: DataFrame, odds: float) -> DataFrame:
        ratio = f"a * ln(a / (a + b) / {share}D) + b * ln(greatest(b, 1) / (a + b) / {1 - share}D)"
        return rows.where(
            f"a > b AND a * {1 - share}D > 8 * b * {share}D AND {ratio} > {math.log(odds)}D"
        )

    stems = ", ".join(
        f"left(term || ' ', {length})"
        for length in (*_STEM_LENGTHS, "length(term) + 1")
    )
    stemmed = counted.where("NOT is_phrase").selectExpr(
        "*", f"explode(array_distinct(array({stems}))) AS stem"
    )
    chosen = telling(
        summarise(stemmed, ["stem"], a="sum(a)", b="sum(b)"), stem_tests / _CHANCE_STEMS
    )
    words = keep(
        stemmed.where(f"a * {1 - share}D > 2 * b * {share}D").join(
            chosen, "stem", "left_semi"
        )
    )
    phrases = telling(counted.where("is_phrase"), phrase_tests / _CHANCE_PHRASES)
    for end in (1, -1):
        split = phrases.withColumn("word", F.substring_index("term", " ", end))
        phrases = split.join(words.selectExpr("term AS word"), "word", "left_anti")
    return keep(union_all([words, phrases]).selectExpr("term", "a AS uses").distinct())


def _leading_terms(terms: DataFrame, size: int, order: Column) -> list[bytes]:
    """The first terms in some order, enough to fill a dictionary of the given size."""
    return (
        terms.orderBy(order, "term")
        .limit(size // 4)
        .selectExpr("binary(term)")
        .toArrow()[0]
        .to_pylist()
    )


def _evidence(labelled: DataFrame) -> Column:
    """The log-likelihood ratio of a document's worst section, from how often each saving occurs in each class."""
    tallies = labelled.selectExpr("label", "inline(flatten(sections))")
    sums = {
        "ordinary": "sum(IF(label, 0, windows))",
        "toxic": "sum(IF(label, windows, 0))",
    }
    # A larger saving never counts for less than a smaller one, so neighbours that are out of order are pooled.
    pools = []
    for saved, *counts in sorted(summarise(tallies, ["saved"], **sums).collect()):
        while pools and pools[-1][2] * counts[0] >= counts[1] * pools[-1][1]:
            saved, *earlier = pools.pop()
            counts = counts[0] + earlier[0], counts[1] + earlier[1]
        pools.append((saved, *counts))
    if len(pools) < 2:
        return F.lit(0.0)
    starts, *windows = np.array(pools).T
    ordinary, toxic = windows / np.sum(windows, axis=1, keepdims=True) + 1 / np.sum(
        windows
    )
    # Smoothing draws rare savings towards no evidence, so the order is restored outwards from the commonest one.
    weights = np.log(toxic / ordinary)
    usual = ordinary.argmax()
    weights[usual:] = np.maximum.accumulate(weights[usual:])
    weights[usual::-1] = np.minimum.accumulate(weights[usual::-1])
    steps = " ".join(
        f"WHEN one.saved < {end} THEN {weight}D"
        for end, weight in zip(starts[1:], weights, strict=False)
    )
    weighed = (
        f"(total, one) -> total + one.windows * CASE {steps} ELSE {weights[-1]}D END"
    )
    return F.expr(
        f"array_max(transform(sections, section -> aggregate(section, 0D, {weighed})))"
    )


def _probability(labelled: DataFrame, evidence: Column) -> Column:
    """A logistic curve over the evidence, fitted to a histogram of all labelled rows by Newton's method."""
    level = F.asinh(F.greatest(evidence, F.lit(0)) / 4)
    counts = (
        labelled.groupBy(F.round(level, 2), F.col("label").cast("int"))
        .count()
        .collect()
    )
    # Half a row of each class keeps the curve finite if the classes are separable or absent.
    x, y, rows = np.array([*counts, (0, 0, 0.5), (0, 1, 0.5)], float).T
    inputs = np.stack([np.ones_like(x), x])
    curve = np.zeros(2)
    penalty = np.diag([0, 0.1])
    for _ in range(50):
        fitted = (1 + np.tanh(curve @ inputs / 2)) / 2
        curvature = inputs * (rows * fitted * (1 - fitted)) @ inputs.T + penalty
        curve += np.linalg.solve(
            curvature, inputs @ (rows * (y - fitted)) - penalty @ curve
        ).clip(-1, 1)
    return 1 / (1 + F.exp(-float(curve[0]) - float(curve[1]) * level))
