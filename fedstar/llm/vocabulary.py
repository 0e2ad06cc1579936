"""Batch encoding and decoding with a byte-level BPE vocabulary, matching the tokenizers library's output.

Token ids are packed into binary values as little-endian uint32, the format that trainers memory-map.
"""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from fedstar.llm.texts import WHITESPACE_MASK, to_binary_array, flat, sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# The byte-level pre-tokenizer's split regex. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_PLAIN_WORD_LENGTH = 100


def _build_unicode_space_endings() -> np.ndarray:
    """Build a boolean lookup table of the byte pairs that can end a non-ASCII whitespace character."""
    spaces = [
        char
        for char in map(chr, range(0x80, 0x3001))
        if char.isspace() or char == "\u180e"
    ]
    return np.isin(
        np.arange(1 << 16), [int.from_bytes(char.encode()[-2:]) for char in spaces]
    )


_UNICODE_SPACE_ENDINGS = _build_unicode_space_endings()


def _ends_in_space(data: np.ndarray, end_offsets: np.ndarray) -> np.ndarray:
    last_byte = data[end_offsets - 1]
    prev_byte = data.take(end_offsets - 2, mode="clip")
    return (last_byte <= ord(" ")) | _UNICODE_SPACE_ENDINGS[
        prev_byte.astype(np.int32) << 8 | last_byte
    ]


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the split offsets that preserve tokenization: text boundaries and the starts of whitespace runs."""
    space_offsets = np.flatnonzero(WHITESPACE_MASK[data])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~_ends_in_space(data, space_offsets)]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Vocabulary:
    """A BPE vocabulary loaded from a tokenizer file on the driver and serialised with each task.

    If `finds_special_tokens` is false, special token strings are encoded as ordinary text.
    """

    def __init__(self, path: str, finds_special_tokens: bool = True):
        self._finds_special_tokens = finds_special_tokens
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer["use_regex"]
            or any(
                token["lstrip"]
                or token["rstrip"]
                or any(map(str.isspace, token["content"]))
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        # The file stores printable bytes as themselves and maps the rest, in order, to U+0100 onwards.
        unprintable = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable, 256))
        id_to_bytes = {
            id_: token.translate(byte_decoder).encode("latin-1")
            for token, id_ in model["vocab"].items()
        }
        self._added = {token["id"]: token["content"].encode() for token in added_tokens}
        id_to_bytes |= self._added
        self.spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self.token_bytes = np.diff(flat(self.spellings)[1])
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        self._ids_are_ranks = merged_ids == sorted(merged_ids)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_ranked")
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = not self._finds_special_tokens
        return tokenizer

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        tokens = enumerate(self.spellings.to_pylist())
        ranks = {
            token: id_ for id_, token in tokens if token and id_ not in self._added
        }
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token ids of each text, encoding each distinct word in the batch only once."""
        data, offsets = flat(texts)
        if not len(data):
            return texts
        boundaries = find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flat(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode words, using tiktoken for plain ones as it applies the same merges in far less time and memory.

        The two libraries may classify rare characters differently, so a word is plain only if all its characters are
        below U+0800 and it cannot contain an added token. Plain words whose boundaries survive concatenation are
        batched into one call.
        """
        data, offsets = flat(words)
        is_fallback_byte = np.arange(256) >= (0xE0 if self._ids_are_ranks else 0)
        is_fallback_byte[[token[0] for token in self._added.values()]] = True
        is_plain = ~np.logical_or.reduceat(is_fallback_byte[data], offsets[:-1]) & (
            np.diff(offsets) <= _MAX_PLAIN_WORD_LENGTH
        )
        is_batched = (
            is_plain
            & WHITESPACE_MASK[data[offsets[:-1]]]
            & ~_ends_in_space(data, offsets[1:])
        )

        batch_data, batch_offsets = flat(words.filter(is_batched))
        ids = self._ranked.encode_to_numpy(
            batch_data.tobytes().decode(), disallowed_special=()
        ).astype(TOKEN_ID_DTYPE)
        batched_ids = to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), batch_offsets)
        )
        unbatched_words = words.filter(~is_batched).view(pa.large_string()).to_pylist()
        unbatched_ids = pa.array(
            map(self._encode_word, unbatched_words, is_plain[~is_batched]),
            pa.large_binary(),
        )
        indices = (
            np.where(
                is_batched,
                np.cumsum(is_batched),
                len(batched_ids) + np.cumsum(~is_batched),
            )
            - 1
        )
        return pa.concat_arrays([batched_ids, unbatched_ids]).take(indices)

    def _encode_word(self, word: str, is_plain: bool) -> bytes:
        if is_plain:
            return np.array(
                self._ranked.encode_ordinary(word), TOKEN_ID_DTYPE
            ).tobytes()
        return np.array(
            self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        ).tobytes()

    def decode(self, encoded: pa.Array) -> pa.StringArray:
        """Decode each token id sequence to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids, offsets = flat(encoded.cast(pa.large_binary()))
        data, token_offsets = flat(
            self.spellings.take(
                np.minimum(ids.view(TOKEN_ID_DTYPE), len(self.spellings) - 1)
            )
        )
        texts = to_binary_array(data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )
