"""BPE encoding with content-defined chunk deduplication, and decoding.

A rolling hash splits texts at boundaries that depend only on the preceding bytes, so duplicate texts and shared
passages produce identical chunks regardless of position. Each chunk that occurs more than once in the corpus is
encoded once, into a table that is joined back to its occurrences. A text's token ids are the concatenation of its
chunks' ids, with the words around chunk boundaries re-encoded until convergence. The result is identical to
encoding the whole text.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedstar.llm.corpus import ROW_KEY, join_annotations, frugal_jobs
from fedstar.llm.texts import (
    to_binary_array,
    flat,
    splitmix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    apply_text_udf,
    expand_ranges,
    struct_array,
)
from fedstar.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary, find_word_boundaries
from fedstar.operators.grouping import aggregate_by
from fedstar.operators.joins import skew_aware_join
from fedstar.sources.scratch import pin, temporary_pins

_GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint32)
_HASH_WINDOW = 32
_NO_TOKEN = np.iinfo(TOKEN_ID_DTYPE).max


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = 256,
    decode: bool = False,
) -> DataFrame:
    """Encode each row, returning `doc_id`, `ids` (see `vocabulary`) and `reused_bytes` (covered by shared chunks).

    `chunk_bytes` is the approximate chunk size. `decode` adds a `decoded` text column, computed in the same Python
    worker to avoid starting a second one per task.

    Null or empty texts produce no token ids. Duplicate rows and rows with a null `doc_id` are preserved, and no text
    is truncated. Other columns are ignored, and empty input produces an empty DataFrame.
    """

    def encode(
        texts: pa.LargeBinaryArray, shared_chunks: pa.ListArray
    ) -> pa.StructArray:
        ids, reused_bytes = encode_chunked(
            texts, vocabulary, chunk_bytes, shared_chunks
        ).flatten()
        return struct_array(
            ids=ids,
            reused_bytes=reused_bytes,
            **{"decoded": vocabulary.decode(ids)} if decode else {},
        )

    texts = docs_df.select("doc_id", "text")
    annotated_df = join_annotations(
        texts, _encode_shared_chunks(texts, vocabulary, chunk_bytes)
    )
    return_type = (
        f"struct<ids: binary, reused_bytes: bigint{', decoded: string' * decode}>"
    )
    encoded = apply_text_udf(encode, return_type, "doc.text", F.col("shared"))
    return annotated_df.select("doc.doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decoded(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids, including special tokens. Null decodes to an empty string."""
    return apply_text_udf(vocabulary.decode, "string", ids)


def find_chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return chunk offsets, splitting at UTF-8 character boundaries that follow a window with a low Gear hash."""
    hashes = _GEAR_TABLE[data]
    for span in (1 << step for step in range(_HASH_WINDOW.bit_length() - 1)):
        hashes[span:] += hashes[:-span] << span
    cut_points = np.flatnonzero(hashes[:-1] < 2**32 // chunk_bytes) + 1
    # Skip hash windows that overlap the previous text, so each text is chunked independently.
    cut_points = cut_points[
        cut_points - offsets[np.searchsorted(offsets, cut_points) - 1] >= _HASH_WINDOW
    ]
    boundaries = np.union1d(offsets, cut_points[data[cut_points] & 0xC0 != 0x80])
    return np.union1d(
        offsets, boundaries[np.diff(boundaries, prepend=0) >= _HASH_WINDOW]
    )


def _hash_chunks(data: np.ndarray, chunk_offsets: np.ndarray) -> list[bytes]:
    view = memoryview(data)
    return [
        xxhash.xxh3_128_digest(view[start:end])
        for start, end in pairwise(chunk_offsets.tolist())
    ]


def _get_storage_dtype(vocabulary: Vocabulary) -> np.dtype:
    return np.min_scalar_type(len(vocabulary.spellings)).newbyteorder("<")


def _encode_shared_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    """Return the `start` and `ids` of the `shared` chunks for each `row_key`.

    Only digests are shuffled to find duplicate chunks. Each one is extracted from an arbitrary document that contains
    it and encoded there. A skew-aware join spreads the occurrences of very frequent chunks across tasks.
    """

    def encode(chunks: pa.LargeBinaryArray) -> pa.BinaryArray:
        ids, offsets = flat(vocabulary.encode(chunks))
        return to_binary_array(
            ids.view(TOKEN_ID_DTYPE).astype(_get_storage_dtype(vocabulary)),
            offsets // TOKEN_ID_DTYPE.itemsize,
        ).cast(pa.binary())

    chunk_schema = "struct<high: bigint, low: bigint, start: int, size: int>"
    chunk_metadata = apply_text_udf(
        partial(_build_chunk_metadata, chunk_bytes=chunk_bytes),
        f"array<{chunk_schema}>",
        "text",
    )
    digest_cols = ["high", "low"]
    row_key_expr = "struct(doc_id, version) AS row_key"
    with frugal_jobs(texts.sparkSession), temporary_pins(
        texts.sparkSession
    ) as temp_pin:
        occurrences_df = temp_pin(
            texts.select(F.expr(ROW_KEY), chunk_metadata.alias("chunks"))
        ).selectExpr("row_key.*", "inline(chunks)")
        first_occurrence_aggs = {
            name: f"first({name})" for name in ("doc_id", "version", "start", "size")
        }
        duplicates_df = (
            aggregate_by(
                occurrences_df, digest_cols, uses="count(*)", **first_occurrence_aggs
            )
            .where("uses > 1")
            .selectExpr("*", row_key_expr)
        )
        chunks_by_row_df = temp_pin(
            aggregate_by(
                duplicates_df,
                ["row_key"],
                chunks="collect_list(struct(high, low, start, size))",
            )
        )
        chunk_sources_df = join_annotations(texts, chunks_by_row_df).selectExpr(
            "doc.text", "inline(chunks)"
        )
        ids = apply_text_udf(
            encode, "binary", F.expr("substring(binary(text), start + 1, size)")
        )
        encoded_df = temp_pin(
            chunk_sources_df.select(*digest_cols, ids.alias("ids")).distinct()
        )
        reused_df = skew_aware_join(
            occurrences_df.drop("size"), encoded_df, digest_cols, "inner"
        ).selectExpr(row_key_expr, "start", "ids")
        # Duplicate rows share a key, so deduplicate their chunk occurrences before aggregating.
        deduplicated_df = reused_df.repartition("row_key").distinct()
        return pin(
            aggregate_by(
                deduplicated_df, ["row_key"], shared="collect_list(struct(start, ids))"
            )
        )


def _build_chunk_metadata(texts: pa.LargeBinaryArray, chunk_bytes: int) -> pa.ListArray:
    """Return the digest (high and low halves), start offset and size of each text's chunks."""
    data, offsets = flat(texts)
    chunk_offsets = find_chunk_offsets(data, offsets, chunk_bytes)
    high, low = (
        np.frombuffer(b"".join(_hash_chunks(data, chunk_offsets)), np.int64)
        .reshape(-1, 2)
        .T
    )
    list_offsets = np.searchsorted(chunk_offsets, offsets)
    start = np.int32(
        chunk_offsets[:-1] - offsets[offsets_to_parent_indices(list_offsets)]
    )
    size = np.int32(np.diff(chunk_offsets))
    return pa.ListArray.from_arrays(
        list_offsets, struct_array(high=high, low=low, start=start, size=size)
    )


def encode_chunked(
    texts: pa.LargeBinaryArray,
    vocabulary: Vocabulary,
    chunk_bytes: int,
    shared_chunks: pa.ListArray | None = None,
) -> pa.StructArray:
    """Return `ids` and `reused_bytes` for each text, given the `start` and `ids` of its shared chunks."""
    data, offsets = flat(texts)
    chunk_offsets = find_chunk_offsets(data, offsets, chunk_bytes)
    cached_ids = pa.nulls(len(chunk_offsets) - 1, pa.large_binary())
    if shared_chunks is not None and len(entries := shared_chunks.flatten()):
        starts = (
            offsets[shared_chunks.value_parent_indices()]
            + entries.field("start").to_numpy()
        )
        ids, id_offsets = flat(entries.field("ids").cast(pa.large_binary()))
        storage_dtype = _get_storage_dtype(vocabulary)
        upcast_ids = to_binary_array(
            ids.view(storage_dtype).astype(TOKEN_ID_DTYPE),
            id_offsets // storage_dtype.itemsize,
        )
        cached_ids = upcast_ids.take(pc.index_in(chunk_offsets[:-1], pa.array(starts)))
    is_new = cached_ids.is_null().to_numpy(zero_copy_only=False)
    new_ids = vocabulary.encode(to_binary_array(data, chunk_offsets).filter(is_new))
    indices = np.where(
        is_new, len(cached_ids) + np.cumsum(is_new) - 1, np.arange(len(cached_ids))
    )
    token_at = _laid_out(
        pa.concat_arrays([cached_ids, new_ids]).take(indices), vocabulary
    )
    _repair_chunk_boundaries(
        token_at,
        data,
        find_word_boundaries(data, offsets),
        np.setdiff1d(chunk_offsets, offsets),
        vocabulary,
    )
    starts = np.flatnonzero(token_at != _NO_TOKEN)
    return struct_array(
        ids=to_binary_array(token_at[starts], np.searchsorted(starts, offsets)).cast(
            pa.binary()
        ),
        reused_bytes=np.diff(
            sizes_to_offsets(np.diff(chunk_offsets) * ~is_new)[
                np.searchsorted(chunk_offsets, offsets)
            ]
        ),
    )


def _laid_out(encoded: pa.LargeBinaryArray, vocabulary: Vocabulary) -> np.ndarray:
    """Map each byte offset in the texts to the id of the token starting there, or `_NO_TOKEN`."""
    ids = flat(encoded)[0].view(TOKEN_ID_DTYPE)
    starts = sizes_to_offsets(vocabulary.token_bytes[ids])
    token_at = np.full(starts[-1], _NO_TOKEN, TOKEN_ID_DTYPE)
    token_at[starts[:-1]] = ids
    return token_at


def _repair_chunk_boundaries(
    token_at: np.ndarray,
    data: np.ndarray,
    word_offsets: np.ndarray,
    chunk_boundaries: np.ndarray,
    vocabulary: Vocabulary,
) -> None:
    """Re-encode the words at chunk boundaries in place, then the neighbours of changed words, until convergence."""
    words = to_binary_array(data, word_offsets)
    pending = np.unique(np.searchsorted(word_offsets, chunk_boundaries, "right") - 1)
    while len(pending):
        sizes = word_offsets[pending + 1] - word_offsets[pending]
        positions = expand_ranges(word_offsets[pending], sizes)
        reencoded = _laid_out(vocabulary.encode(words.take(pending)), vocabulary)
        changed = pending[
            np.unique(
                offsets_to_parent_indices(sizes_to_offsets(sizes))[
                    reencoded != token_at[positions]
                ]
            )
        ]
        token_at[positions] = reencoded
        pending = np.setdiff1d(
            np.concatenate([changed - 1, changed + 1]).clip(0, len(words) - 1), pending
        )
