import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fedstar.llm.packing import (
    assemble_sequences,
    best_fit_runs,
    split_into_pieces,
    pack_pieces,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset


def reference_best_fit(lengths: list[int], window: int) -> list[int]:
    """Return sorted sequence lengths from naive best-fit-decreasing bin packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            n for n, used in enumerate(sequence_lengths) if used + length <= window
        ]:
            sequence_lengths[
                max(candidates, key=sequence_lengths.__getitem__)
            ] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_contiguous_sequence_lengths(
    placements: list[tuple[int, int, int]],
) -> list[int]:
    """Assert that (sequence, offset, length) placements are contiguous and return sorted sequence lengths."""
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@given(st.integers(1, 40), st.data())
def test_histogram_packing_matches_reference_best_fit(window, data):
    counts = data.draw(st.dictionaries(st.integers(1, window), st.integers(1, 25)))
    placements, ranks = [], defaultdict(list)
    for run in best_fit_runs(counts, window):
        for n in range(run.pieces):
            sequence, slot = divmod(n, run.per_sequence)
            placements.append(
                (
                    run.first_sequence + sequence,
                    run.first_offset + slot * run.length,
                    run.length,
                )
            )
            ranks[run.length].append(run.first_rank + n)
    assert ranks == {length: list(range(count)) for length, count in counts.items()}
    assert get_contiguous_sequence_lengths(placements) == reference_best_fit(
        list(Counter(counts).elements()), window
    )


def test_packing_plan_stays_small_for_a_trillion_pieces():
    counts = {length: 10**9 + length * 7919 % 1000 * 10**5 for length in range(1, 1025)}
    assert len(best_fit_runs(counts, 1024)) < 20_000


def test_every_token_is_packed_exactly_once(spark, vocabulary, tokenizer, as_if_large):
    window_boundary_texts = ["a" + " a" * count for count in (61, 62, 63, 126)]
    texts = [
        *EDGE_CASE_TEXTS,
        *window_boundary_texts,
        generate_text(20_000, 0),
        *(generate_text(n % 70, n) for n in range(300)),
    ]
    packed = pack_pieces(split_into_pieces(documents(spark, texts), vocabulary, 64), 64)
    pieces = packed.orderBy("doc_id", "start").collect()
    token_ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(token_ids_by_doc[piece.doc_id])
        assert piece.length == min(64, piece.doc_tokens - piece.start)
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids_by_doc == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for n, text in enumerate(texts)
    }
    sequence_lengths = get_contiguous_sequence_lengths(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    )
    assert sequence_lengths == reference_best_fit(
        [piece.length for piece in pieces], 64
    )

    expected = np.full((len(sequence_lengths), 64), 9, "<u4")
    for piece in pieces:
        expected[piece.sequence_id, piece.offset : piece.offset + piece.length] = (
            np.frombuffer(piece.ids, "<u4")
        )
    sequences = (
        assemble_sequences(packed, 64, pad_id=9).orderBy("sequence_id").collect()
    )
    assert b"".join(sequence.ids for sequence in sequences) == expected.tobytes()


def test_layout_is_independent_of_payload_and_partitioning(spark, vocabulary):
    docs = documents(
        spark,
        ["same"] * 3 + [generate_text(n, n) for n in range(57)],
        [4, 4, None, *range(57)],
    )
    pieces = split_into_pieces(docs, vocabulary, 32)
    layout = pack_pieces(pieces.drop("ids").repartition(7), 32)
    assert to_multiset(layout) == to_multiset(pack_pieces(pieces, 32).drop("ids"))
    assert layout.where("start = 0").count() == 60
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(pieces, 16)


def test_packing_handles_empty_input(spark, vocabulary):
    assert (
        assemble_sequences(
            pack_pieces(split_into_pieces(documents(spark, []), vocabulary))
        ).collect()
        == []
    )
