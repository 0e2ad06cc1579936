"""Skew-aware joins that keep tasks balanced when a key accounts for a large share of the rows."""

import functools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fedstar.functions.literals import literal
from fedstar.operators.grouping import aggregate_by
from fedstar.sources.scratch import pin

# Maps join key columns to the number of salt buckets for each key value, or None if no salting is needed.
SaltFactor = Callable[[Sequence[str]], Column | None]

# Any further key has under 0.1% of the rows and is left to adaptive query execution.
_MAX_HOT_KEYS = 1000
_MIN_ROWS_PER_SALT = 100


def source_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of a DataFrame's sources. Very large if Spark has no size statistics."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is within the broadcast threshold, assuming it is no larger than its sources."""
    return source_bytes(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Use when the other side of the join has no hot keys."""
    return F.broadcast(table) if fits_broadcast(table) else table


def materialise_if_large(table: DataFrame) -> DataFrame:
    """Materialise the table to get its actual size if its sources are too large to broadcast.

    A lookup table is often far smaller than its sources, and materialising it is cheaper than shuffling a fact table.
    """
    return table if fits_broadcast(table) else pin(table)


def compute_salt_factors(
    rows: DataFrame, keys: Iterable[Sequence[str]]
) -> list[SaltFactor]:
    """Return a salt factor for each join key, giving the number of salt buckets for each of its values.

    A single pass with frequent-items sketches counts the hot values of all keys, including null, and is deferred
    until a join needs it. Each value is split in proportion to its count, into buckets of half an average partition.
    """
    sketches = [f"approx_top_k({_key_hash(key)}, {_MAX_HOT_KEYS})" for key in keys]

    @functools.cache
    def get_counts() -> Row:
        return rows.selectExpr(*sketches, "count(*)").first()

    def get_salt_factor(key_index: int, on: Sequence[str]) -> Column | None:
        bucket_size = max(
            get_counts()[-1] / (2 * get_shuffle_partitions(rows)), _MIN_ROWS_PER_SALT
        )
        return _build_salt_factor_column(
            {
                value: math.ceil(count / bucket_size)
                for value, count in get_counts()[key_index]
                if count > bucket_size
            },
            on,
        )

    return [functools.partial(get_salt_factor, i) for i in range(len(sketches))]


def _build_salt_factor_column(
    hot: Mapping[int, int], on: Sequence[str]
) -> Column | None:
    key_hash = _key_hash(on)
    map_args = ", ".join(
        f"{value}L, {num_buckets}" for value, num_buckets in hot.items()
    )
    return (
        F.expr(
            f"IF({key_hash} IN ({', '.join(f'{value}L' for value in hot)}), map({map_args})[{key_hash}], 1)"
        )
        if hot
        else None
    )


def find_frequent_values(
    rows: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Return each `value` in over 0.1% of the rows, per group and column, with `value_rows` and `group_rows`.

    `columns` maps each label in `label_col` to a column. All are sketched together, so rows are grouped only once.
    """
    sketches = ", ".join(
        f"{literal(name)}, approx_top_k({column}, {_MAX_HOT_KEYS})"
        for name, column in columns.items()
    )
    top_values = aggregate_by(
        rows, group_cols, tops=f"map({sketches})", group_rows="count(*)"
    )
    labelled = top_values.selectExpr("*", f"explode(tops) AS ({label_col}, top)")
    value_counts = labelled.selectExpr(
        *group_cols, label_col, "inline(top) AS (value, value_rows)", "group_rows"
    )
    return value_counts.where(
        f"value_rows > greatest(group_rows / {_MAX_HOT_KEYS}, {_MIN_ROWS_PER_SALT})"
    )


def load_salt_factors(
    frequent_values: DataFrame, label_cols: Sequence[str]
) -> Callable[..., SaltFactor]:
    """Like `compute_salt_factors`, but from a single read of stored `find_frequent_values` output.

    Each value gets the largest salt factor that any group needs. `label_cols` identify the join key, and the
    returned function takes their values and returns that key's salt factor.
    """
    bucket_size = f"greatest(group_rows / {2 * get_shuffle_partitions(frequent_values)}, {_MIN_ROWS_PER_SALT})"
    salt_factors = aggregate_by(
        frequent_values,
        [*label_cols, "value"],
        parts=f"max(ceil(value_rows / {bucket_size}))",
    ).where("parts > 1")
    factors_by_key: dict[tuple, dict[int, int]] = {}
    for *key, value_hash, num_buckets in salt_factors.selectExpr(
        *label_cols, _key_hash(["value"]), "parts"
    ).collect():
        factors_by_key.setdefault(tuple(key), {})[value_hash] = num_buckets
    return lambda *key: functools.partial(
        _build_salt_factor_column, factors_by_key.get(key, {})
    )


def build_lazy_salt_factor(rows: DataFrame, key_cols: Sequence[str]) -> SaltFactor:
    """Like `compute_salt_factors`, but evaluated by a subquery each time the join runs, so it can be used in a view.

    Counts are exact because both sides of the join must agree on them. There are fewer than two hot values per task.
    """
    bucket_size = F.greatest(
        rows.selectExpr("count(*)").scalar() / (2 * get_shuffle_partitions(rows)),
        F.lit(_MIN_ROWS_PER_SALT),
    )
    counts = rows.groupBy(F.expr(_key_hash(key_cols)).alias("value")).count()
    hot_keys = counts.select(
        "value", F.ceil(F.col("count") / bucket_size).cast("int").alias("parts")
    ).where("parts > 1")
    salt_factors = hot_keys.selectExpr(
        "map_from_entries(collect_list(struct(value, parts)))"
    ).scalar()
    return lambda on: F.coalesce(
        F.try_element_at(salt_factors, F.expr(_key_hash(on))), F.lit(1)
    )


def _key_hash(key_cols: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key_cols)})"


def _row_hash(rows: DataFrame) -> Column:
    """Return a hash that distributes rows regardless of their clustering and is stable across task retries."""
    hashable_cols = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*hashable_cols, F.spark_partition_id())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    fan_out: SaltFactor | None = None,
) -> DataFrame:
    """Run a `skew_aware_join` against a table that is not yet materialised, applying `materialise_if_large` first."""
    return skew_aware_join(rows, materialise_if_large(table), on, how, fan_out)


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    fan_out: SaltFactor | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a table, using a broadcast join if it is small and `salted_join` otherwise."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, how, fan_out)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    fan_out: SaltFactor | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates only their matching rows in `table`.

    Pass `fan_out` to detect hot keys from a cheaper DataFrame, or to share that scan between joins. `how` may be
    inner, left, left_semi or left_anti.
    """
    fan_out = fan_out or compute_salt_factors(rows, [on])[0]
    num_buckets = fan_out(on)
    # The hint also stops Spark from broadcasting exploded rows, whose size it estimates from their input.
    if num_buckets is None:
        return rows.join(table.hint("merge"), list(on), how)
    salted = rows.withColumn(
        "_salt",
        F.when(num_buckets == 1, 0).otherwise(
            F.pmod(_row_hash(rows), num_buckets).cast("int")
        ),
    )
    # Cast the keys because equal values of different types, such as int and bigint, hash differently.
    num_copies = fan_out(
        [f"try_cast({key} AS {rows.schema[key].dataType.simpleString()})" for key in on]
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_copies - 1))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 500
) -> DataFrame:
    """Run an inner join that handles hot keys on either or both sides.

    Each side's rows for a hot key are split into blocks of about `tile_rows`, and each pair of a left and a right
    block is joined as a separate tile.
    """
    tagged_keys = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    block_counts = {
        "_left_parts": f"int(ceil(count_if(is_left) / {tile_rows}))",
        "_right_parts": f"int(ceil(count_if(NOT is_left) / {tile_rows}))",
    }
    hot_keys = pin(
        aggregate_by(tagged_keys, on, **block_counts).where(
            "greatest(_left_parts, _right_parts) > 1"
        )
    )
    if hot_keys.isEmpty():
        return left.join(right.hint("merge"), list(on))
    tile_keys = [*on, "_left_part", "_right_part"]

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = (
            skew_aware_join(rows, hot_keys, on)
            .fillna(1, list(block_counts))
            .where(f"_{other_side}_parts > 0")
        )
        salted = with_counts.withColumn(
            f"_{side}_part",
            F.pmod(_row_hash(rows), F.col(f"_{side}_parts")).cast("int"),
        )
        replicated = salted.selectExpr(
            "*", f"explode(sequence(0, _{other_side}_parts - 1)) AS _{other_side}_part"
        )
        # Tiles are small but expensive to join, so fix the partition count to stop Spark coalescing them by size.
        return replicated.drop(*block_counts).repartition(
            get_shuffle_partitions(rows), *tile_keys
        )

    return (
        assign_tiles(left, "left", "right")
        .join(assign_tiles(right, "right", "left").hint("merge"), tile_keys)
        .drop(*tile_keys[-2:])
    )
