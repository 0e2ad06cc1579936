"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Every stage processes text
without truncation, treats a null ID like any other ID, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedstar.llm import line_templates, near_duplicates, packing, quality, secret_scan
from fedstar.llm.corpus import read_table
from fedstar.llm.queries import load_default_vocabulary
from fedstar.sources.scratch import pin


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, calibrated on the `labels` table in `sf_dir`.

    Null and empty texts are dropped as too short. Duplicate rows are kept or dropped together.
    """
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document containing them, then drop blank documents.

    Null and already blank texts are also dropped. Duplicate rows are preserved and count as a single text.
    """
    cleaned_df = line_templates.drop_recurring_lines(
        docs, line_templates.TemplateConfig(keep_first=True)
    )
    return cleaned_df.where(F.col("text").rlike(r"\S"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Duplicate rows are reduced to one. Null and blank texts never match and are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are preserved, including duplicates, and nulls stay null."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a 1,024-token sequence.

    Null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    """
    return packing.pack_pieces(
        packing.split_into_pieces(docs, load_default_vocabulary())
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs
