"""Format conversations as training windows within a token budget.

Each turn is rendered as `<|turn|>role<|text|>text<|end|>` plus a newline. Prefix sums of token counts select the
longest span of whole turns that fits. Each subsequent window starts with the system turn and recent history. Its
loss mask covers only new assistant turns, so every response is a training target exactly once.

Very long conversations are split into sections at existing window boundaries (see `chat_windows`). Each section gets
copies of the turns it needs as context, so multiple tasks can format the conversation in parallel.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate, batched, groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fedstar.llm.arrays import let, record
from fedstar.llm.chat_windows import WindowConfig, sections, split_into_windows
from fedstar.llm.texts import apply_text_udf, iter_text_slices
from fedstar.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary
from fedstar.operators.grouping import aggregate_by
from fedstar.operators.joins import skew_aware_join
from fedstar.operators.numbering import add_row_numbers
from fedstar.sources.scratch import pin

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>\n"

# The prefix of this template's markers, plus markers from other common chat templates that a model might obey.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")

_MAX_TURN_INDEX = 2**63 - 1
_WINDOWS_PER_BATCH = 1000


class Turn(NamedTuple):
    """A formatted turn assigned to a section. `head` is its role header and `body` is its escaped text."""

    conv_id: int | None
    section: int
    is_context: bool
    role: str
    head: str
    body: str
    tokens: int


def escape_control_strings(text: Column) -> Column:
    """Insert a backslash after every backslash and after the first character of every control string."""
    prefix_patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return F.regexp_replace(text, "|".join([r"\\", *prefix_patterns]), r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    """Reverse `escape_control_strings`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame, vocabulary: Vocabulary, rules: WindowConfig = WindowConfig()
) -> DataFrame:
    """Build training windows from rows of `conv_id`, `turn`, `role` and `text`.

    Each window has `conv_id`, the sort keys `section` and `part`, `text`, `n_tokens`, `n_repeated` (the number of
    leading turns repeated from earlier windows) and `loss_spans` (code point offsets, end exclusive).

    Null texts and roles are treated as empty. Every row is a turn, including duplicates. Ties on turn number are
    broken by role and text, and null turn numbers sort last. Rows with a null `conv_id` form one conversation.
    Nothing is truncated, other columns are ignored, and empty input produces no windows.
    """
    normalised_df = turns_df.selectExpr(
        "named_struct('id', bigint(conv_id)) AS conversation",
        f"coalesce(bigint(turn), {_MAX_TURN_INDEX}) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    partitioned_df = _assign_sections(normalised_df, vocabulary, rules).repartition(
        "conversation", "section"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "conversation", "section", F.desc("is_context"), "turn", "role", "text"
    )
    formatted_df = sorted_df.withColumns(_written())
    schema = StructType.fromDDL(
        "conv_id bigint, section bigint, part int, text string, n_tokens bigint, n_repeated int,"
        " loss_spans array<struct<start: int, end: int>>"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def iter_turns_with_token_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Turn]:
        for batch in batches:
            turn_texts = pc.binary_join_element_wise(
                batch["head"], batch["body"], END, ""
            )
            encoded_sizes = (
                size
                for text_slice in iter_text_slices(turn_texts)
                for size in pc.binary_length(vocabulary.encode(text_slice)).to_pylist()
            )
            yield from map(
                Turn,
                *(column.to_pylist() for column in batch),
                (size // TOKEN_ID_DTYPE.itemsize for size in encoded_sizes),
            )

    def format_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            (*section_key, part, *window)
            for section_key, section in groupby(
                iter_turns_with_token_counts(batches),
                lambda turn: (turn.conv_id, turn.section),
            )
            for part, window in enumerate(_iter_section_windows(list(section), rules))
        )
        for rows in batched(windows, _WINDOWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    selected_df = formatted_df.select(
        "conversation.id", "section", "is_context", "role", "head", "body"
    )
    return selected_df.mapInArrow(format_sections, schema)


def _written() -> dict[str, Column]:
    return {
        "head": F.concat(
            F.lit(TURN), escape_control_strings(F.col("role")), F.lit(TEXT)
        ),
        "body": escape_control_strings(F.col("text")),
    }


def _assign_sections(
    turns_df: DataFrame, vocabulary: Vocabulary, rules: WindowConfig
) -> DataFrame:
    """Assign each turn a `section`, adding copies flagged `is_context` to the sections that need it as context."""
    turn_counts_df = aggregate_by(turns_df, ["conversation"], turns="count(*)")
    long_conversations_df = pin(
        turn_counts_df.where(f"turns > {rules.section_turns}").select("conversation")
    )
    single_section_cols = {"section": F.lit(0).cast("long"), "is_context": F.lit(False)}
    if long_conversations_df.isEmpty():
        return turns_df.withColumns(single_section_cols)
    single_section_df = skew_aware_join(
        turns_df, long_conversations_df, ["conversation"], "left_anti"
    ).withColumns(single_section_cols)
    formatted = F.concat(*_written().values(), F.lit(END))
    token_count = (
        apply_text_udf(
            lambda texts: pc.binary_length(vocabulary.encode(texts)),
            "bigint",
            formatted,
        )
        / TOKEN_ID_DTYPE.itemsize
    )
    token_counts_df = skew_aware_join(
        turns_df, long_conversations_df, ["conversation"], "left_semi"
    ).withColumn("tokens", F.floor(token_count))
    numbered_df = add_row_numbers(pin(token_counts_df), turns_df.columns, "place")
    return single_section_df.unionByName(
        skew_aware_join(sections(numbered_df, rules), numbered_df, ["place"]).select(
            *single_section_df.columns
        )
    )


def _iter_section_windows(turns: list[Turn], rules: WindowConfig) -> Iterator[tuple]:
    """Yield the windows of one section. Context turns must come first in `turns`."""
    system_index = next(
        (i for i, turn in enumerate(turns) if turn.role == "system"), None
    )
    start = sum(turn.is_context for turn in turns)
    for context_indices, new_indices in split_into_windows(
        [turn.tokens for turn in turns], start, system_index, rules
    ):
        yield _build_window(
            [turns[i] for i in context_indices], [turns[i] for i in new_indices]
        )


def _build_window(
    context_turns: list[Turn], new_turns: list[Turn]
) -> tuple[str, int, int, list[tuple[int, int]]]:
    turns = context_turns + new_turns
    texts = [turn.head + turn.body + END for turn in turns]
    starts = list(accumulate(map(len, texts), initial=0))
    loss_spans = [
        (starts[i] + len(turn.head), starts[i + 1] - len(END))
        for i, turn in enumerate(new_turns, len(context_turns))
        if turn.role == "assistant"
    ]
    return (
        "".join(texts),
        sum(turn.tokens for turn in turns),
        len(context_turns),
        loss_spans,
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into the original `role` and `text` of each turn."""

    def parse_turn(parts: Column) -> Column:
        body = F.substring(parts[1], 1, F.length(parts[1]) - len(END))
        return record(
            role=unescape_control_strings(parts[0]), text=unescape_control_strings(body)
        )

    formatted_turns = F.filter(F.split(text, re.escape(TURN)), lambda _, i: i > 0)
    return F.transform(
        formatted_turns,
        lambda turn_text: let(F.split(turn_text, re.escape(TEXT)), parse_turn),
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by a window's loss mask."""
    spans = F.transform(
        loss_spans,
        lambda span: F.substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape_control_strings(F.array_join(spans, ""))


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute counts and digests of each conversation's turns and loss text, parsed from its windows.

    Comparing these with the source digests verifies that formatting lost no data and duplicated no training target.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, i: i >= F.col("n_repeated")
    )
    serialised_turns = F.transform(
        new_turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parsed_df = windows_df.select(
        "conv_id",
        "section",
        "part",
        serialised_turns.alias("turns"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").alias("chars"),
    )
    schema = StructType.fromDDL(
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
        " formatted_chars bigint, n_windows bigint"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def hash_conversation(conv_id: int | None, windows: Iterator[dict]) -> tuple:
        """Hash a conversation in one task, as SHA-256 is sequential. Windows are streamed rather than buffered."""
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = chars = n_windows = 0
        for window in windows:
            turns_hash.update("".join(window["turns"]).encode())
            loss_hash.update(window["loss"].encode())
            n_turns += len(window["turns"])
            loss_chars += len(window["loss"])
            chars += window["chars"]
            n_windows += 1
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            chars,
            n_windows,
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (window for batch in batches for window in batch.to_pylist())
        for rows in batched(
            (
                hash_conversation(*group)
                for group in groupby(windows, lambda w: w["conv_id"])
            ),
            10_000,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return sorted_df.mapInArrow(hash_partition, schema)
