"""Predefined queries over a directory of Parquet tables: `documents`, `labels`, `conversations` and `embeddings`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedstar.llm import (
    bpe,
    clustering,
    line_templates,
    near_duplicates,
    packing,
    passages,
    quality,
    secret_scan,
    suffix_dedup,
    token_alignment,
    toxicity,
)
from fedstar.llm.corpus import read_table
from fedstar.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary

# Hold out a quarter of the documents from training so the scores can be evaluated on them.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
TOXICITY_THRESHOLD = 0.3
GENERIC_SECRET_KINDS = ("assign", "access", "hex")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Vocabulary(_get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    pieces_df = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    )
    return packing.pack_pieces(pieces_df.drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on the labels outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT {HOLDOUT_CONDITION}")
    return toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), labels
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and count the characters removed from each document."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "length(text) AS before"
    )
    removed_chars_expr = "bigint(coalesce(before - length(text), 0)) AS removed_chars"
    return line_templates.drop_recurring_lines(docs).selectExpr(
        "doc_id", "text", removed_chars_expr
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the isolation forest."""
    return quality.score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_documents(
        read_table(spark, data_dir, "documents"), load_default_vocabulary(), decode=True
    ).select(
        "doc_id",
        F.expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of a passage in an earlier document."""
    return passages.find_repeated_passages(read_table(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest for the generic kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in GENERIC_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*GENERIC_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of eight clusters, with its distance, cluster and total inertia, and centroid digest."""
    assignments_df, clusters_df = clustering.cluster_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    cluster_stats_df = clusters_df.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clusters_df.selectExpr(clustering.overflow_safe_sum("inertia"))
        .scalar()
        .alias("inertia"),
        F.expr(
            "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256"
        ),
    )
    joined_df = assignments_df.join(F.broadcast(cluster_stats_df), "cluster")
    return joined_df.select(
        "vec_id", "cluster", "distance", *cluster_stats_df.columns[1:], "compared"
    )


def bytes_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, returning each document's removal counts and a digest of what remains."""
    return suffix_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def tokenizer_agreement(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and measure how common those alignments are."""
    byte_tokenizer = token_alignment.ByteTokenizer(
        _get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    piece_tokenizer = token_alignment.SentencePieceTokenizer(
        _get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    aligned_df = token_alignment.align_tokens(
        read_table(spark, data_dir, "documents"), byte_tokenizer, piece_tokenizer
    )
    hashed_df = aligned_df.selectExpr(
        "* EXCEPT (groups)", "IF(n_groups > 0, sha2(groups, 256), '') AS groups_sha256"
    )
    return token_alignment.add_agreement_metrics(hashed_df).selectExpr(
        "* EXCEPT (groups_sha256)", "groups_sha256"
    )
