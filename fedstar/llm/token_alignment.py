"""Token alignment between two tokenizers, for distillation and vocabulary transfer.

Both tokenizers, A and B, encode the same bytes. The text is split at every token boundary they share, and the tokens
between two shared boundaries form a group. Each A token is linked to every B token in its group.

Each task runs relational operations on Arrow arrays: id lists are flattened with their parent indices, a segmented
cumulative sum gives each token's end offset, and hash joins find the shared (document, end) boundaries and then the
links. Each task counts its id pairs with `Table.group_by`, and Spark merges those partial counts.
"""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedstar.llm.corpus import select_top_k
from fedstar.llm.texts import (
    to_binary_array,
    flat,
    sizes_to_offsets,
    apply_text_udf,
    struct_array,
)
from fedstar.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary
from fedstar.operators.grouping import aggregate_by
from fedstar.operators.joins import skew_aware_join, lookup
from fedstar.sources.scratch import pin

_ALIGNMENT_SCHEMA = (
    "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string,"
    " links: array<struct<a: int, b: int, times: bigint>>>"
)
# A task flushes its partial counts whenever it has buffered this many id pairs.
_PAIRS_PER_BATCH = 4 << 20


class ByteTokenizer:
    """A byte-level BPE tokenizer loaded from a file. It prepends a space and treats special tokens as plain text."""

    def __init__(self, path: str):
        self._vocabulary = Vocabulary(path, finds_special_tokens=False)
        self.spellings = self._vocabulary.spellings

    def encode(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of each text."""
        ids, offsets = flat(self._vocabulary.encode(_prepend_space(texts)))
        return pa.ListArray.from_arrays(
            offsets // TOKEN_ID_DTYPE.itemsize, ids.view(np.int32)
        )


class SentencePieceTokenizer:
    """A tokenizer backed by a SentencePiece model that adds its own prefix space."""

    def __init__(self, path: str):
        self._model = Path(path).read_bytes()
        token_bytes = list(map(self._spelling, range(len(self._processor))))
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self._spans_words = any(b" " in token.lstrip(b" ") for token in token_bytes)

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_processor"
        }

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    def _spelling(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self._processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def encode(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word is encoded once, unless pieces can span words."""
        data, offsets = flat(_prepend_space(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] != ord(" ")) & (not self._spans_words)
        )
        # The model adds a prefix space to each word but not to empty input, so a trailing space stays with its word.
        is_boundary[offsets - 1], is_boundary[offsets] = False, True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        unprefixed_words = pc.binary_replace_slice(
            words.dictionary, 0, 1, b""
        ).to_pylist()
        encoded = pa.array(
            self._processor.encode(unprefixed_words, num_threads=1),
            pa.list_(pa.int32()),
        ).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(word_offsets, offsets)), encoded.values
        )


Tokenizer = ByteTokenizer | SentencePieceTokenizer


def align_tokens(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Return each row's `doc_id`, token counts (`n_a`, `n_b`), group and link counts, and token alignment.

    `groups` lists the ids in order, as `a1,a2|b1;a3|b2,b3`. `links` holds each distinct pair of linked ids `a` and
    `b`, with its occurrence count in `times`.

    A text gets zero counts and an empty alignment if it is null or empty, or if either tokenizer's output does not
    decode to exactly a space followed by the text. Texts are aligned in full, using memory proportional to the longest
    one. Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    aligned = apply_text_udf(_Aligner(a, b).align, _ALIGNMENT_SCHEMA, "text")
    return docs.select("doc_id", aligned.alias("aligned")).select("doc_id", "aligned.*")


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the `documents` that link each id pair (`a`, `b`), and flag the most frequent pair per `a` as `is_best`.

    Duplicate rows are counted separately. All pairs that tie for the highest count are flagged.
    """
    partial_counts = aligned.select("links").mapInArrow(
        _iter_partial_counts, "a int, b int, documents bigint"
    )
    counts = pin(aggregate_by(partial_counts, ["a", "b"], documents="sum(documents)"))
    counts_with_max = lookup(
        counts, aggregate_by(counts, ["a"], most="max(documents)"), ["a"]
    )
    return pin(
        counts_with_max.selectExpr("a", "b", "documents", "documents = most AS is_best")
    )


def add_agreement_metrics(
    aligned: DataFrame, broadcast_pairs: int = 1 << 19
) -> DataFrame:
    """Replace the `links` column from `align_tokens` with metrics of how common those links are in the corpus.

    `n_best` counts a document's links whose pair `is_best` in `count_links`, and `count_sum` sums the document counts
    of all its links. The `broadcast_pairs` most frequent pairs use a broadcast join, so only the links of rarer pairs
    are shuffled. This setting does not affect the result.
    """
    row_expr = "struct(* EXCEPT (links)) AS row"
    indexed = pin(
        aligned.selectExpr("monotonically_increasing_id() AS place", row_expr, "links")
    )
    pair_key_expr = "shiftleft(bigint(a), 32) | b AS pair"
    counts = count_links(indexed).selectExpr(pair_key_expr, "documents", "is_best")
    frequent_pairs = F.broadcast(
        pin(select_top_k(counts, broadcast_pairs, "pair", "documents"))
    )
    links = indexed.selectExpr("place", "inline(links)").selectExpr(
        pair_key_expr, "place", "times"
    )
    with_counts = links.join(frequent_pairs, "pair")
    if counts.count() > broadcast_pairs:
        with_counts = with_counts.union(
            skew_aware_join(
                links.join(frequent_pairs, "pair", "left_anti"),
                counts,
                ["pair"],
                "inner",
            )
        )
    totals = aggregate_by(
        with_counts,
        ["place"],
        n_best="sum(IF(is_best, times, 0))",
        count_sum="sum(times * documents)",
    )
    scored = indexed.select("place", "row").join(totals.hint("merge"), "place", "left")
    return scored.fillna(0, ["n_best", "count_sum"]).select(
        "row.*", "n_best", "count_sum"
    )


def _prepend_space(texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    return pc.binary_replace_slice(texts, 0, 0, b" ")


class _Aligner:
    def __init__(self, a: Tokenizer, b: Tokenizer):
        self._tokenizers = {"a": a, "b": b}

    @cached_property
    def _numerals(self) -> pa.LargeBinaryArray:
        """Lookup table of decimal token ids, each with four suffixes: comma, pipe, semicolon and none."""
        vocab_size = max(
            len(tokenizer.spellings) for tokenizer in self._tokenizers.values()
        )
        ids = pa.array(np.arange(vocab_size).repeat(4)).cast(pa.string())
        delimiters = pa.array([",", "|", ";", ""] * vocab_size)
        return pc.binary_join_element_wise(ids, delimiters, "").cast(pa.large_binary())

    def align(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        (a, a_is_lossless), (b, b_is_lossless) = (
            _tokenize(texts, *side) for side in self._tokenizers.items()
        )
        has_tokens = pc.and_(
            pc.and_(a_is_lossless, b_is_lossless),
            pc.greater(pc.binary_length(texts), 0),
        )
        a, b = (
            tokens.filter(has_tokens.take(tokens["doc"])).combine_chunks()
            for tokens in (a, b)
        )
        a_offsets, b_offsets = _find_group_boundaries(a, b)
        a, b = (
            _assign_groups(tokens, offsets)
            for tokens, offsets in ((a, a_offsets), (b, b_offsets))
        )
        links = _inner_join(
            a.select(["group", "doc", "a"]), b.select(["group", "b"]), ["group"]
        )
        pairs = (
            links.group_by(["doc", "a", "b"], use_threads=False)
            .aggregate([([], "count_all")])
            .sort_by("doc")
        )

        def count_per_doc(doc_idx: pa.ChunkedArray) -> np.ndarray:
            return np.bincount(doc_idx, minlength=len(texts))

        n_a = count_per_doc(a["doc"])
        n_b = count_per_doc(b["doc"])
        linked_a, linked_b, pair_counts = (
            pairs[name].combine_chunks() for name in ("a", "b", "count_all")
        )
        link_structs = struct_array(a=linked_a, b=linked_b, times=pair_counts)
        return struct_array(
            n_a=n_a,
            n_b=n_b,
            n_groups=count_per_doc(a["doc"].take(a_offsets[:-1])),
            n_links=count_per_doc(links["doc"]),
            groups=self._written(
                a, b, a_offsets, b_offsets, sizes_to_offsets(n_a + n_b)
            ),
            links=pa.ListArray.from_arrays(
                sizes_to_offsets(count_per_doc(pairs["doc"])), link_structs
            ),
        )

    def _written(
        self,
        a: pa.Table,
        b: pa.Table,
        a_offsets: np.ndarray,
        b_offsets: np.ndarray,
        doc_offsets: np.ndarray,
    ) -> pa.Array:
        """Format each text's groups as a string. `doc_offsets` delimit the texts in both sides' combined tokens."""
        lookup_idx = np.empty(len(a) + len(b), np.int32)
        lookup_idx[np.arange(len(a)) + b_offsets[a["group"]]] = 4 * a["a"].to_numpy()
        lookup_idx[np.arange(len(b)) + a_offsets[1:][b["group"]]] = (
            4 * b["b"].to_numpy()
        )
        lookup_idx[a_offsets[1:] + b_offsets[:-1] - 1] += 1
        lookup_idx[a_offsets[1:] + b_offsets[1:] - 1] += 2
        lookup_idx[doc_offsets[doc_offsets > 0] - 1] |= 3
        data, offsets = flat(self._numerals.take(lookup_idx))
        return to_binary_array(data, offsets[doc_offsets]).cast(pa.string())


def _tokenize(
    texts: pa.LargeBinaryArray, side: str, tokenizer: Tokenizer
) -> tuple[pa.Table, pa.BooleanArray]:
    """Return each token's `doc`, id and `end` offset within its text, and whether each text was encoded losslessly."""
    id_lists = tokenizer.encode(texts)
    ids = pc.list_flatten(id_lists)
    doc_idx = pc.list_parent_indices(id_lists).cast(pa.int32())
    token_bytes = tokenizer.spellings.take(ids)
    end_offsets = pc.cumulative_sum(pc.binary_length(token_bytes))
    doc_offsets = pa.concat_arrays([pa.array([0]), end_offsets]).take(id_lists.offsets)
    tokens = pa.table(
        {
            "doc": doc_idx,
            side: ids,
            "end": pc.subtract(end_offsets, doc_offsets.take(doc_idx)).cast(pa.int32()),
        }
    )
    return tokens, pc.equal(
        to_binary_array(flat(token_bytes)[0], doc_offsets.to_numpy()),
        _prepend_space(texts),
    )


def _inner_join(left: pa.Table, right: pa.Table, keys: list[str]) -> pa.Table:
    return left.join(right, keys, join_type="inner", use_threads=False)


def _find_group_boundaries(a: pa.Table, b: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each side's group offsets: the first token index of every group, followed by the total token count."""
    a_ends = a.select(["doc", "end"]).append_column(
        "a_cut", pa.array(np.arange(1, len(a) + 1))
    )
    b_ends = b.select(["doc", "end"]).append_column(
        "b_cut", pa.array(np.arange(1, len(b) + 1))
    )
    shared_ends = _inner_join(a_ends, b_ends, ["doc", "end"])
    return np.append(0, np.sort(shared_ends["a_cut"], kind="stable")), np.append(
        0, np.sort(shared_ends["b_cut"], kind="stable")
    )


def _assign_groups(tokens: pa.Table, group_offsets: np.ndarray) -> pa.Table:
    groups = pa.ListArray.from_arrays(group_offsets, pa.nulls(len(tokens)))
    return tokens.append_column("group", pc.list_parent_indices(groups))


def _iter_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_pairs(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        counts = (
            pa.Table.from_batches(buffer)
            .group_by(["a", "b"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        return (
            counts.select(["a", "b", "count_all"])
            .rename_columns(["a", "b", "documents"])
            .to_batches()
        )

    buffer = []
    for batch in batches:
        buffer.append(pa.RecordBatch.from_struct_array(pc.list_flatten(batch["links"])))
        if sum(map(len, buffer)) >= _PAIRS_PER_BATCH:
            yield from count_pairs(buffer)
            buffer = []
    if buffer:
        yield from count_pairs(buffer)
