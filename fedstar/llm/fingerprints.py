"""Document fingerprints that can be subtracted, with built-in functions only.

After Eppstein, Goodrich, Uyeda and Varghese (2011), "What's the difference?". A fingerprint is an invertible Bloom
lookup table of a text's paragraph digests: each digest is added to three cells, which keep a count, the XOR of
their digests and the XOR of their checksums. Subtracting two tables cancels what the versions share. A cell left
with a single digest gives it away, and removing it from its other cells frees more. If this peeling gets stuck,
the versions differ too much for the table, and it is tried again with larger ones.

A table is an array of its non-empty cells, so the work follows the text and never the size of the table.
Everything happens inside one row: there is no shuffle, and hence no hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedstar.llm.arrays import let, record

FINGERPRINT_CELLS = 48

_CELLS_PER_DIGEST = 3
_GROWTH_FACTOR = 8
# The last attempt has far more cells than any text has paragraphs.
_MAX_RETRIES = 12
_PEELING_PASSES = 24


def hash_paragraphs(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs, which are its lines that hold a word."""
    paragraphs = F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"\S")
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(digests: Column) -> Column:
    """A string of bounded length: the number of paragraphs, then `cell:count:digests:checksums` per cell in use."""

    def spelt(cell: Column) -> Column:
        return F.concat_ws(
            ":",
            cell["cell"],
            cell["count"],
            F.hex(cell["digest"]),
            F.hex(cell["checksum"]),
        )

    def written(all_: Column) -> Column:
        cells = F.transform(
            _sum_entries_by_cell(_entries(all_, 1, F.lit(FINGERPRINT_CELLS))), spelt
        )
        return F.concat_ws(",", F.size(all_).cast("string"), cells)

    return let(digests, written)


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """The difference of two versions from their fingerprints alone.

    A struct of the `removed` and `added` digests, the `cells` of the table, and `is_complete`, which is false if
    peeling got stuck; that becomes likely beyond about 30 differing paragraphs.
    """

    def table(written: Column, sign: int) -> Column:
        def cell(parts: Column) -> Column:
            digest, checksum = (F.conv(parts[n], 16, -10).cast("long") for n in (2, 3))
            count = sign * parts[1].cast("int")
            return record(
                cell=parts[0].cast("long"),
                count=count,
                digest=digest,
                checksum=checksum,
            )

        spelt = F.filter(F.split(written, ","), lambda _, n: n > 0)
        return F.transform(F.transform(spelt, lambda one: F.split(one, ":")), cell)

    return _peel_table(
        _sum_entries_by_cell(F.concat(table(old, 1), table(new, -1))),
        F.lit(FINGERPRINT_CELLS).cast("long"),
    )


def compare_versions(docs: DataFrame, *versions: str) -> DataFrame:
    """Per row: `doc_id`, `text`, its `fingerprint`, and for each named column that holds another version, a struct.

    The struct has that version's `text` and `fingerprint`, the digests of the paragraphs `removed` and `added`,
    the `cells` it took to recover them, and `likeness`, the Jaccard similarity of the two sets of paragraphs.

    A null or blank text has no paragraphs, and two such are alike. Neither the order of paragraphs nor their
    repetition counts. Repeated rows and null ids each get their row. Texts are read whole, and an empty table gives an
    empty one.
    """
    texts = (
        record(text=F.col(name), digests=hash_paragraphs(F.col(name)))
        for name in ("text", *versions)
    )
    digested = docs.select("doc_id", F.array(*texts).alias("all"))
    printed = F.transform(
        "all", lambda one: one.withField("fingerprint", fingerprint(one["digests"]))
    )

    def compared(old: Column, new: Column) -> Column:
        def described(found: Column) -> Column:
            shared = F.size(old["digests"]) - F.size(found["removed"])
            union = F.size(old["digests"]) + F.size(found["added"])
            return record(
                text=new["text"],
                fingerprint=new["fingerprint"],
                removed=found["removed"],
                added=found["added"],
                cells=found["cells"],
                likeness=F.coalesce(F.try_divide(shared, union), F.lit(1.0)),
            )

        return let(_diff_with_retries(old, new), described)

    base = F.col("all")[0]
    others = F.transform(
        F.slice("all", 2, len(versions)), lambda other: compared(base, other)
    )
    rows = digested.select("doc_id", printed.alias("all")).select(
        "doc_id", base.alias("base"), others.alias("others")
    )
    named = (F.col("others")[n].alias(name) for n, name in enumerate(versions))
    return rows.select("doc_id", "base.text", "base.fingerprint", *named)


def _diff_with_retries(old: Column, new: Column) -> Column:
    """Subtract the fingerprints, and for as long as that fails, ever larger tables of the same digests."""

    def attempt(cells: Column) -> Column:
        return _peel_table(
            _sum_entries_by_cell(
                F.concat(
                    _entries(old["digests"], 1, cells),
                    _entries(new["digests"], -1, cells),
                )
            ),
            cells,
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_RETRIES),
        subtract_fingerprints(old["fingerprint"], new["fingerprint"]),
        lambda last, _: F.when(last["is_complete"], last).otherwise(
            let(last["cells"] * _GROWTH_FACTOR, attempt)
        ),
    )


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(-1))


def _entries(digests: Column, count: int, cells: Column) -> Column:
    """What adding each digest `count` times does to a table: an entry for one cell in each third of it."""
    third = F.call_function("div", cells, F.lit(_CELLS_PER_DIGEST))

    def entry(digest: Column, n: int) -> Column:
        cell = n * third + F.pmod(F.xxhash64(digest, F.lit(n)), third)
        return record(
            cell=cell, count=F.lit(count), digest=digest, checksum=_checksum(digest)
        )

    return F.flatten(
        F.transform(
            digests,
            lambda one: F.array(*(entry(one, n) for n in range(_CELLS_PER_DIGEST))),
        )
    )


def _sum_entries_by_cell(entries: Column) -> Column:
    """The table that some entries add up to. Sorting brings those of a cell together."""

    def plus(total: Column, entry: Column) -> Column:
        digest, checksum = (
            total[name].bitwiseXOR(entry[name]) for name in ("digest", "checksum")
        )
        return record(
            cell=total["cell"],
            count=total["count"] + entry["count"],
            digest=digest,
            checksum=checksum,
        )

    def cells(ordered: Column) -> Column:
        def cell(first: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(ordered, first + 2, end - first - 1), ordered[first], plus
            )

        def is_last(n: Column) -> Column:
            return ~ordered[n - 1]["cell"].eqNullSafe(F.get(ordered, n)["cell"])

        return let(
            F.filter(F.transform(ordered, lambda _, n: n + 1), is_last),
            lambda ends: F.transform(
                ends, lambda end, n: cell(F.coalesce(F.get(ends, n - 1), F.lit(0)), end)
            ),
        )

    return F.filter(
        let(F.sort_array(entries), cells),
        lambda cell: (cell["count"] != 0) | (cell["checksum"] != 0),
    )


def _peel_table(table: Column, cells: Column) -> Column:
    """Take the digests out of a table of differences. Each pass removes all that stand alone in some cell."""

    def alone(left: Column, count: int) -> Column:
        pure = F.filter(
            left,
            lambda cell: (cell["count"] == count)
            & (cell["checksum"] == _checksum(cell["digest"])),
        )
        return F.array_distinct(pure["digest"])

    def one_pass(state: Column) -> Column:
        def without(found: Column) -> Column:
            undone = F.concat(
                state["left"],
                _entries(found["removed"], -1, cells),
                _entries(found["added"], 1, cells),
            )
            return record(
                left=_sum_entries_by_cell(undone),
                removed=F.concat(state["removed"], found["removed"]),
                added=F.concat(state["added"], found["added"]),
                is_stuck=F.size(found["removed"]) + F.size(found["added"]) == 0,
            )

        return let(
            record(removed=alone(state["left"], 1), added=alone(state["left"], -1)),
            without,
        )

    def outcome(last: Column) -> Column:
        return record(
            removed=last["removed"],
            added=last["added"],
            cells=cells,
            is_complete=F.size(last["left"]) == 0,
        )

    none = F.array().cast("array<bigint>")
    return F.aggregate(
        F.array_repeat(F.lit(0), _PEELING_PASSES),
        record(left=table, removed=none, added=none, is_stuck=F.lit(False)),
        lambda state, _: F.when(
            state["is_stuck"] | (F.size(state["left"]) == 0), state
        ).otherwise(one_pass(state)),
        outcome,
    )
