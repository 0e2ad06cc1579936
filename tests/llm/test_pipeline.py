import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from fedstar.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    labels,
    generate_text,
)
from tests.support import to_multiset, index_by_key

FOOTER_TEMPLATE = "Copyright {} by the example press"


def write_corpus(
    spark, corpus_dir, texts: list[str | None], good_ids: list[int], bad_ids: list[int]
) -> str:
    documents(spark, texts).write.parquet(str(corpus_dir / "documents.parquet"))
    labels(
        spark, "quality", [(n, int(n in good_ids)) for n in good_ids + bad_ids]
    ).write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, tokenizer
):
    clean = [generate_text(100 + 10 * n, n, 20) for n in range(60)]
    with_footer = [
        f"{text}\n{FOOTER_TEMPLATE.format(2000 + n)}"
        for n, text in enumerate(clean[:10])
    ]
    # The password is fake.
    with_secret = f"{clean[10]} password=notarealone"
    low_quality = [generate_text(100, 100 + n).replace(" ", "### ") for n in range(6)]
    texts = [
        *with_footer,
        with_secret,
        *clean[11:],
        clean[20],
        apply_random_edits(clean[30], 3, 1),
        *low_quality,
        *EDGE_CASE_TEXTS,
    ]
    corpus_dir = write_corpus(spark, tmp_path, texts, list(range(50)), [62, 63, 64])

    token_ids_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id", "start").collect()
    ):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = dict(enumerate(clean)) | {
        0: with_footer[0],
        10: f"{clean[10]} [REDACTED]",
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 1, 1, 2]),
        ("line_dedup", [None, 1, 1, 2]),
        ("near_dedup", [None, 1, 2, 3, 4]),
        ("secret_scan", [None, 1, 1, 2, 3, 4]),
        ("packing", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    texts = {
        None: generate_text(60, 1),
        1: generate_text(60, 2),
        2: generate_text(50_000, 3),
        3: None,
        4: "",
    }
    docs = documents(spark, [*texts.values(), texts[1]], [*texts, 1])
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(spark, tmp_path, [], [], [])
    )
    if name == "packing":
        assert to_multiset(result.where("start = 0").select("doc_id")) == to_multiset(
            zip(kept)
        )
    else:
        assert result.dtypes == docs.dtypes
        assert to_multiset(result.select("doc_id", "text")) == to_multiset(
            (doc_id, texts[doc_id]) for doc_id in kept
        )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


@pytest.fixture(scope="module")
def two_documents(spark, tmp_path_factory) -> str:
    # The token is fake.
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [f"é token={'ab' * 12} ://a:b@", None],
        [],
        [],
    )


def test_secret_report_lists_and_hashes_spans(spark, two_documents):
    generic_spans = "assign:2:32,hex:8:32"
    report = queries.secret_report(spark, two_documents)
    assert index_by_key(report, *report.columns) == {
        0: (
            1,
            0,
            1,
            hashlib.sha256(generic_spans.encode()).hexdigest(),
            f"{generic_spans},url_login:33:40",
        ),
        1: (0, 0, 0, hashlib.sha256().hexdigest(), ""),
    }


def test_token_queries_hash_little_endian_ids(spark, two_documents, tokenizer):
    text = (
        spark.read.parquet(f"{two_documents}/documents.parquet")
        .where("doc_id = 0")
        .first()
        .text
    )
    id_bytes = np.array(tokenizer.encode(text).ids, "<u4").tobytes()
    digests = queries.token_round_trip(spark, two_documents)
    assert index_by_key(
        digests, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == {
        0: (
            len(id_bytes) // 4,
            hashlib.sha256(id_bytes).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        ),
        1: (0, hashlib.sha256().hexdigest(), hashlib.sha256().hexdigest()),
    }
    layout = queries.packing_layout(spark, two_documents)
    assert {dtype for _, dtype in layout.dtypes} == {"bigint"}
    assert index_by_key(layout, "doc_id", "ids_crc32", "sequence_id", "offset") == {
        0: (zlib.crc32(id_bytes + bytes(4)), 0, 0),
        1: (zlib.crc32(bytes(4)), 0, len(id_bytes) // 4 + 1),
    }
