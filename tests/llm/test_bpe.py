from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fedstar.llm import bpe
from fedstar.llm.texts import flat
from fedstar.llm.vocabulary import Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, binary, documents, generate_text
from tests.support import to_multiset

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\u180e",
    "'s",
    "'",
    "ll",
]
FRAGMENTS += [
    "the",
    "ing",
    "É",
    "ß",
    "ж",
    "漢",
    "𝄞",
    "12",
    "²",
    "!!",
    "<|endoftext|>",
    "<|",
    "\0",
    "x" * 60,
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=150
).map("".join)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, min_size=1, max_size=4)


def encode_to_bytes(tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(max_examples=300)
@given(TEXT_LIST_STRATEGY)
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    encoded = vocabulary.encode(binary(texts))
    assert encoded.to_pylist() == [encode_to_bytes(tokenizer, text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_character_classes_match_reference_tokenizer(vocabulary, tokenizer):
    texts = [
        f"x a{c}b 1{c}2 !{c}? {c}{c} '{c} {c}'s\n{c}" for c in map(chr, range(0x900))
    ]
    assert vocabulary.encode(binary(texts)).to_pylist() == [
        encode_to_bytes(tokenizer, text) for text in texts
    ]


@settings(max_examples=300)
@given(TEXT_LIST_STRATEGY)
def test_chunk_boundary_repair_matches_reference_tokenizer(
    vocabulary, tokenizer, texts
):
    texts = [text * 4 for text in texts]
    encoded = bpe.encode_chunked(binary(texts), vocabulary, 32)
    assert encoded.field("ids").to_pylist() == [
        encode_to_bytes(tokenizer, text) for text in texts
    ]


@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_300), max_size=12))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(vocabulary, tokenizer, ids):
    encoded = pa.array([np.array(ids, "<u4").tobytes()], pa.large_binary())
    assert vocabulary.decode(encoded).to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False)
    ]


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(2000, 1)

    def find_boundaries(prefix: str) -> set[int]:
        return set(
            (
                bpe.find_chunk_offsets(*flat(binary([prefix + passage])), 128)
                - len(prefix)
            ).tolist()
        )

    assert (
        len(find_boundaries("") - find_boundaries("some other opening "))
        <= 2
        < len(find_boundaries("")) / 20
    )


def test_chunk_boundaries_are_independent_of_adjacent_texts():
    texts = [generate_text(40, n) for n in range(300)]
    data, offsets = flat(binary(texts))
    per_text_offsets = [
        start + bpe.find_chunk_offsets(*flat(binary([text])), 32)
        for start, text in zip(offsets, texts, strict=False)
    ]
    assert (
        bpe.find_chunk_offsets(data, offsets, 32).tolist()
        == np.unique(np.concatenate(per_text_offsets)).tolist()
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_documents_round_trip_and_reuse_every_shared_chunk(
    spark, vocabulary, tokenizer, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    passage = generate_text(3000, 1)
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(9, -n)}" for n in range(1, 9)
    ] + [generate_text(400_000, 99), *EDGE_CASE_TEXTS, "one"]
    doc_ids = [*range(len(texts) - 2), None, None, 0, *range(100, 400)]
    texts += [texts[0], *["a very common chunk"] * 300]
    encoded_df = bpe.encode_documents(
        documents(spark, texts, doc_ids), vocabulary, decode=True
    )
    rows = encoded_df.withColumn("text", bpe.decoded("ids", vocabulary)).collect()
    expected = [
        (doc_id, encode_to_bytes(tokenizer, text), text or "")
        for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    assert to_multiset(
        [(row.doc_id, row.ids, row.text) for row in rows]
    ) == to_multiset(expected)
    assert all(row.decoded == row.text for row in rows)
    chunk_offsets = (
        bpe.find_chunk_offsets(*flat(binary([text])), 256) for *_, text in expected
    )
    chunks = [
        [text.encode()[start:end] for start, end in pairwise(offsets)]
        for (*_, text), offsets in zip(expected, chunk_offsets, strict=True)
    ]
    chunk_counts = Counter(chunk for doc_chunks in chunks for chunk in doc_chunks)
    reused_bytes = [
        sum(len(chunk) for chunk in doc_chunks if chunk_counts[chunk] > 1)
        for doc_chunks in chunks
    ]
    assert to_multiset((row.doc_id, row.reused_bytes) for row in rows) == to_multiset(
        zip(doc_ids, reused_bytes, strict=True)
    )
    assert reused_bytes[3] > 0.9 * len(passage) and reused_bytes[8] == 0


def test_preserves_rows_when_all_texts_are_null_or_empty(spark, vocabulary):
    assert to_multiset(
        bpe.encode_documents(documents(spark, [None, ""]), vocabulary)
    ) == to_multiset([(0, b"", 0), (1, b"", 0)])


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode_documents(documents(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(tokenizer_dir / "word_bpe_49k.json")
