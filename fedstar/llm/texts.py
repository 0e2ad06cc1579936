"""Executor-side text utilities: slice Arrow batches and process them as flat arrays of bytes, words and hashes."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITESPACE_MASK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# A slice holds about this many bytes, or a single larger text. Intermediate arrays are a few dozen times its size.
_SLICE_BYTES = 2 << 20
_SLICE_ROWS = 2048
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_text_slices(texts: pa.Array) -> Iterator[pa.LargeBinaryArray]:
    """Yield the texts as binary slices of bounded size, replacing nulls with empty values."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets = flat(texts)
    start = 0
    while start < len(texts):
        byte_limit_end = (
            np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right") - 1
        )
        end = min(max(byte_limit_end, start + 1), start + _SLICE_ROWS)
        yield texts[start:end]
        start = end


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    note: Column | None = None,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of a text or binary column (see `iter_text_slices`).

    If the annotation column `note` is given, its matching slice is passed as a second argument.

    Spark's default Arrow batches of texts span many slices, and the JVM and the worker each hold several copies.
    Unless the session already configures a batch size, it is therefore set to slightly less than one slice.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _SLICE_BYTES * 3 // 4)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_slices(batch))
        pa.default_memory_pool().release_unused()

    def apply_with_annotations(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, annotations in batches:
            for texts in iter_text_slices(batch):
                yield func(texts, annotations[: len(texts)])
                annotations = annotations[len(texts) :]
        pa.default_memory_pool().release_unused()

    udf_func, columns = (
        (apply, [text]) if note is None else (apply_with_annotations, [text, note])
    )
    # Marked nondeterministic only to stop Spark from duplicating the call during filter pushdown.
    return F.arrow_udf(udf_func, return_type).asNondeterministic()(*columns)


def flat(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values' concatenated bytes and their start offsets, including the final end offset."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from the items between consecutive offsets; the inverse of `flat`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def rolling_reduce(
    values: np.ndarray, length: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `length` values by combining two shorter windows, which may overlap."""
    window_size = 1
    while window_size < length:
        shift = min(window_size, length - window_size)
        values = combine(values[:-shift], values[shift:])
        window_size = window_size + shift
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` consecutive hashes."""
    ngram_hashes = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for offset in range(size):
        ngram_hashes *= np.uint64(0xD6E8FEB86659FD93)
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return splitmix64(ngram_hashes)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts: `codes` index into `distinct`, and `offsets` delimit each text."""

    distinct: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that depends only on the word's bytes."""
        data, offsets = flat(self.distinct)
        positions = expand_ranges(
            np.zeros(len(self.distinct), np.int64), np.diff(offsets)
        )
        return splitmix64(
            np.add.reduceat(splitmix64(positions << 8 | data), offsets[:-1])
        )[self.codes]


def split_words(
    texts: pa.Array, separator_mask: np.ndarray = WHITESPACE_MASK
) -> EncodedWords:
    """Split texts into words, the maximal runs of bytes not flagged in `separator_mask`."""
    data, offsets = flat(texts)
    is_word_byte = (~separator_mask)[data]
    is_boundary = np.concatenate([[True], ~is_word_byte])
    is_boundary[offsets] = True
    is_word_start = is_word_byte & is_boundary[:-1]
    word_bytes = data[is_word_byte]
    words = to_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
