"""Synthetic documents for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from fedstar.sources.scratch import pin

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row_key",
    "doc",
    "_word",
    "_salt",
    "_may_match",
    "kept",
    "spans",
    "dropped",
    "ids",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "é 𝄞\u00a0ß 漢字。\n\n\u3000x\u2028y  z \0",
    "it's <|endoftext|>  we'll\n\n see 12,345 ",
    "a" * 5000,
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(num_words: int, seed: int, words_per_line: int = 0) -> str:
    """Generate `num_words` random words, with a line break every `words_per_line` words if given."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "co",
        "di",
        "el",
        "fu",
        "ga",
        "hi",
        "jo",
        "ka",
        "lé",
        "mo",
        "nu",
        "or",
        "pi",
        "st",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply `num_edits` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for n in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{seed}x{n}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [words[index], new_word]]
        )
    return " ".join(words)


def documents(
    spark, texts: list[str | None], doc_ids: list[int | None] | None = None
) -> DataFrame:
    """Materialise documents across several files, including `CLASHING_COLUMNS`. Ids count from 0 unless given."""
    columns = {
        "doc_id": pa.array(
            range(len(texts)) if doc_ids is None else doc_ids, pa.int64()
        ),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.array(([name, None] * len(texts))[: len(texts)], pa.string())
            for name in CLASHING_COLUMNS
        },
    }
    return pin(spark.createDataFrame(pa.table(columns)).repartition(3))


def labels(spark, label_column: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (document id, label) pairs."""
    columns = [pa.array([row[n] for row in rows], pa.int64()) for n in (0, 1)]
    return spark.createDataFrame(pa.table(columns, ["doc_id", label_column]))


def binary(texts: list[str]) -> pa.LargeBinaryArray:
    """Encode texts as the Arrow binary array that a task receives."""
    return pa.array([text.encode() for text in texts], pa.large_binary())


def runs_python(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in Python rather than the JVM."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
