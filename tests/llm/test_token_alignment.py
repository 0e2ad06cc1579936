import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, product

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fedstar.llm.queries import tokenizer_agreement
from fedstar.llm.token_alignment import (
    ByteTokenizer,
    SentencePieceTokenizer,
    align_tokens,
    count_links,
    add_agreement_metrics,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset


@pytest.fixture(scope="module")
def sides(tokenizer_dir):
    return ByteTokenizer(tokenizer_dir / "byte_bpe_50k.json"), SentencePieceTokenizer(
        tokenizer_dir / "piece_bpe_32k.model"
    )


@pytest.fixture(scope="module")
def plain_groups(tokenizer_dir):
    """Return a token-by-token reference aligner that uses both libraries to map a text to pairs of token ID lists."""
    byte_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    byte_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )

    def decode_piece(token_id: int) -> bytes:
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple[list, list]]:
        if (
            not text
            or b"".join(map(decode_piece, sp_tokenizer.encode(text)))
            != f" {text}".encode()
        ):
            return []
        ids_a = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        ids_b = sp_tokenizer.encode(text)
        # A byte-level token has one character per byte, so its string length is its byte length.
        end_offsets = [
            list(accumulate(map(len, tokens)))
            for tokens in (
                map(byte_tokenizer.id_to_token, ids_a),
                map(decode_piece, ids_b),
            )
        ]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        groups = [([], []) for _ in shared_boundaries]
        for side, token_ids in enumerate((ids_a, ids_b)):
            group_index = 0
            for token_id, end in zip(token_ids, end_offsets[side], strict=True):
                groups[group_index][side].append(token_id)
                group_index += end in shared_boundaries
        return groups

    return align_text


def reference_agreement(
    doc_ids: list, groups_per_doc: list[list[tuple]]
) -> tuple[list[tuple], Counter]:
    links_per_doc = [
        [link for a, b in groups for link in product(a, b)] for groups in groups_per_doc
    ]
    link_counts = Counter(
        link for doc_links in links_per_doc for link in set(doc_links)
    )
    max_counts = Counter()
    for (a, _), count in link_counts.items():
        max_counts[a] = max(max_counts[a], count)
    rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(doc_links),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
            sum(link_counts[link] == max_counts[link[0]] for link in doc_links),
            sum(link_counts[link] for link in doc_links),
        )
        for doc_id, groups, doc_links in zip(
            doc_ids, groups_per_doc, links_per_doc, strict=True
        )
    ]
    return rows, link_counts


@pytest.mark.parametrize("is_large", [False, True])
def test_alignments_and_link_counts_match_reference(
    spark, sides, plain_groups, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    tokenizer_edge_cases = [
        "a▁b",
        " ",
        "  two  blanks  ",
        "<s> <unk></s> <0x41>",
        "\n",
        "ﬁ\ufeff\ufffd",
        "🙂" * 40,
        "1234567" * 9,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        *(generate_text(60, n, 9) for n in range(40)),
        *["the same text"] * 200,
        generate_text(40_000, 1),
    ]
    doc_ids = [None, None, *(n // 2 for n in range(2, len(texts)))]
    expected, link_counts = reference_agreement(doc_ids, list(map(plain_groups, texts)))
    aligned_df = align_tokens(documents(spark, texts, doc_ids), *sides)
    assert to_multiset(
        add_agreement_metrics(aligned_df, 50 if is_large else len(link_counts))
    ) == to_multiset(expected)
    assert {
        (row.a, row.b): row.documents for row in count_links(aligned_df).collect()
    } == link_counts


def test_empty_or_non_round_tripping_texts_have_no_tokens(spark, sides):
    scored_df = add_agreement_metrics(
        align_tokens(documents(spark, [None, "", "a▁b"]), *sides)
    )
    assert to_multiset(scored_df) == to_multiset(
        (n, 0, 0, 0, 0, "", 0, 0) for n in range(3)
    )


def test_tied_pairs_all_count_as_best_and_extra_columns_are_preserved(spark):
    rows = [
        ("x", [(1, 7, 3), (1, 9, 1)]),
        ("y", [(1, 7, 1), (1, 8, 5)]),
        (None, [(1, 8, 1)]),
    ]
    aligned_df = spark.createDataFrame(
        rows, "place string, links array<struct<a: int, b: int, times: bigint>>"
    )
    assert to_multiset(add_agreement_metrics(aligned_df)) == to_multiset(
        [("x", 3, 7), ("y", 6, 12), (None, 1, 2)]
    )


def test_empty_input_returns_no_alignments(spark, sides):
    assert (
        add_agreement_metrics(align_tokens(documents(spark, []), *sides)).collect()
        == []
    )


def test_query_returns_metrics_and_hash_of_alignment_groups(
    spark, tables, plain_groups
):
    docs = pq.read_table(tables / "sf0.001" / "documents.parquet").to_pydict()
    expected, _ = reference_agreement(
        docs["doc_id"], list(map(plain_groups, docs["text"]))
    )
    actual_df = tokenizer_agreement(spark, str(tables / "sf0.001"))
    assert actual_df.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert to_multiset(actual_df) == to_multiset(
        (*row[:5], *row[6:], row[5] and sha256(row[5].encode()).hexdigest())
        for row in expected
    )
