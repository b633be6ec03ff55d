"""Document fingerprints that tell which paragraphs two versions do not share.

A text is cut into paragraphs (lines and the sentences in them), and each distinct
paragraph has a 63-bit digest that carries its own checksum. The fingerprint is an invertible Bloom lookup table: three rows of cells,
and every digest is combined by exclusive or into one cell of each row.

Combining the cells of two fingerprints cancels the digests they share. What is left
is peeled: a cell whose value has a valid checksum holds a single digest, which is
recorded and taken out of its other cells, and so on. The likeness of two texts is
the Jaccard similarity of their paragraphs, from the two counts and the number of
recovered digests. If peeling gets stuck, because too many paragraphs differ, both
texts are put into larger tables; beyond the largest, the digests are compared one by
one.

Everything is made of Spark's own column functions. Successors of documents are found
from their ids alone, within ranges of ids, so no task orders them all.

Nulls and odd input: a null text counts as empty, has no paragraphs and is fully like
another empty text. Rows without an id have an empty successor. Rows repeated with one
id are each returned; where they are a successor, the least text counts. A single
document is its own successor. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from penscore.sources.stores import materialize

ROWS = 3
# Cells in a row of the first table and of those for retries.
TABLES = (16, 64, 256)
PEEL_ROUNDS = 12
CHECK_BITS = 22
CHECK_MASK = (1 << CHECK_BITS) - 1


def digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs: a hash and, in the low bits, its checksum."""
    def digest(paragraph: Column) -> Column:
        value = F.shiftrightunsigned(F.xxhash64(paragraph), CHECK_BITS + 1)
        return F.shiftleft(value, CHECK_BITS).bitwiseOR(F.xxhash64(value).bitwiseAND(F.lit(CHECK_MASK)))

    parts = F.split(text, r"\n|(?<=[.!?|]) ")
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p != ""), digest))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def _longs(values: Iterable[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def _combine(values: Column, found: Column, cells: int) -> Column:
    """Combine the digests ``found`` with their cells: adds them, or removes those already there."""
    # 13 bits of a digest for each row lead to its cell there. Digests are dealt to groups of
    # cells by the higher bits first, then to the cells of a group. Masks are constants, as
    # these functions run for every digest and cell.
    side = isqrt(cells)

    def row(shift: int) -> Column:
        def places(shift: int) -> tuple[Column, Column]:
            return F.lit((side - 1) << shift).cast("long"), _longs(k << shift for k in range(side))

        (high_mask, highs), (low_mask, lows) = places(shift + side.bit_length() - 1), places(shift)

        def cell(own: Column, low: Column) -> Column:
            return F.aggregate(
                own, F.lit(0).cast("long"), lambda total, d: F.when(d.bitwiseAND(low_mask) == low, total.bitwiseXOR(d)).otherwise(total)
            )

        def group(high: Column) -> Column:
            own = F.filter(found, lambda d: d.bitwiseAND(high_mask) == high)
            # Late in peeling most groups have nothing to remove.
            return _once(own, lambda o: F.when(F.size(o) == 0, _longs([0] * side)).otherwise(F.transform(lows, lambda low: cell(o, low))))

        return F.flatten(F.transform(highs, group))

    rows = F.concat(*(row(CHECK_BITS + 13 * k) for k in range(ROWS)))
    return F.zip_with(values, rows, lambda value, change: value.bitwiseXOR(change))


def table(values: Column, cells: int) -> Column:
    """The cells of all rows, one row after the other. ``cells`` is a power of 4."""
    return _combine(F.array_repeat(F.lit(0).cast("long"), cells * ROWS), values, cells)


def peel(difference: Column, cells: int) -> Column:
    """Number of digests in the combined cells of two tables; null if peeling gets stuck."""
    def single(value: Column, place: Column) -> Column:
        check = F.xxhash64(F.shiftrightunsigned(value, CHECK_BITS)).bitwiseXOR(value).bitwiseAND(F.lit(CHECK_MASK))
        shift = F.lit(CHECK_BITS) + 13 * F.shiftright(place, cells.bit_length() - 1)
        home = F.call_function("shiftright", value, shift).bitwiseXOR(place.cast("long")).bitwiseAND(F.lit(cells - 1).cast("long"))
        return (value != 0) & (check == 0) & (home == 0)

    def state(values: Column, count: Column) -> Column:
        return _once(values, lambda v: F.struct(v.alias("cells"), F.array_distinct(F.filter(v, single)).alias("found"), count.alias("count")))

    def turn(now: Column, _: Column) -> Column:
        return F.when(F.size(now["found"]) == 0, now).otherwise(
            state(_combine(now["cells"], now["found"], cells), now["count"] + F.size(now["found"]))
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), state(difference, F.lit(0)), turn,
        lambda end: F.when(~F.exists(end["cells"], lambda v: v != 0), end["count"]),
    )


def fingerprint(values: Column, smallest: Column) -> Column:
    """A text's digests as a string: their number and the cells of their smallest table in hexadecimal."""
    cells = F.transform(smallest, lambda v: F.lower(F.hex(v)))
    return F.concat_ws(":", F.size(values).cast("string"), F.array_join(cells, "."))


def likeness(a: Column, b: Column, smallest_a: Column | None = None, smallest_b: Column | None = None) -> Column:
    """Jaccard similarity of two texts' digests from their tables, enlarged until peeling succeeds.

    The smallest tables of both are made here unless they are given.
    """
    first = TABLES[0]
    smallest_a = table(a, first) if smallest_a is None else smallest_a
    smallest_b = table(b, first) if smallest_b is None else smallest_b

    def enlarged(cells: int) -> Column:
        # The combined table of two texts is the table of all their digests: shared ones cancel in it.
        # Each digest that is recovered empties a cell, so a table with fewer cells than that is not tried.
        enough = F.abs(F.size(a) - F.size(b)) <= cells * ROWS
        return F.when(enough, _once(F.concat(a, b), lambda both: peel(table(both, cells), cells)))

    recovered = F.coalesce(peel(F.zip_with(smallest_a, smallest_b, lambda x, y: x.bitwiseXOR(y)), first), *map(enlarged, TABLES[1:]))
    one_by_one = F.size(F.array_except(a, b)) + F.size(F.array_except(b, a))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(
        _once(F.coalesce(recovered, one_by_one), lambda differing: (total - differing) / (total + differing))
    )


def successors(texts: DataFrame) -> DataFrame:
    """For each distinct id of (id, text), the next smaller one; for the least, the greatest."""
    spark = texts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = texts.where("id is not null").groupBy("id").agg(F.max(F.length("text")).alias("n_chars"))
    ranged = materialize(ids.repartitionByRange(parts, F.desc("id")).withColumn("part", F.spark_partition_id()), "ranged_ids")
    inside = W.partitionBy("part").orderBy(F.desc("id"))
    # One row per range of ids: its greatest id follows the range before it.
    every = W.partitionBy(F.lit(0)).orderBy("part")
    heads = ranged.groupBy("part").agg(F.max("id").alias("head")).select(
        "part", F.coalesce(F.lead("head").over(every), F.first("head").over(every)).alias("next_head")
    )
    found = ranged.withColumn("next_id", F.lead("id").over(inside)).join(F.broadcast(heads), "part")
    return found.select("id", "n_chars", F.coalesce("next_id", "next_head").alias("next_id"))


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version, and compare both and the next text.

    The edited version has its last third replaced by the beginning of the next text.
    Returns id, n_chars, edited, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    own_id = F.col(id_col).cast("long").alias("id")
    # A struct is never null, so both joins need the same rows and share one shuffle of the texts.
    texts = docs.select(F.struct(own_id).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    links = successors(texts.select("key.id", "text")).select(
        F.struct("id").alias("own_key"), F.col("n_chars").alias("own_chars"), F.struct(F.col("next_id").alias("id")).alias("next_key")
    )
    # Only the part of the next text that is needed, and its digests, travel on.
    given = texts.join(links, texts["key"] == links["next_key"]).select(
        "own_key",
        F.struct(
            F.expr("left(text, cast(floor(own_chars / 3) as int))").alias("tail"),
            digests(F.col("text")).alias("next"),
        ).alias("given"),
    )
    given = given.groupBy("own_key").agg(F.min("given").alias("given"))
    joined = texts.join(given, texts["key"] == given["own_key"], "left").select(
        "key.id", "text", F.length("text").cast("long").alias("n_chars"), F.coalesce("given.tail", F.lit("")).alias("tail"),
        F.coalesce("given.next", F.array().cast("array<bigint>")).alias("next"),
    )
    edited = F.expr("concat(left(text, cast(n_chars - floor(n_chars / 3) as int)), left(tail, cast(floor(n_chars / 3) as int)))")
    cut = joined.withColumn("edited", edited).select(
        "id", "n_chars", "edited", "next", digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("changed"),
    )
    cut = cut.select("*", *[table(F.col(c), TABLES[0]).alias(f"{c}_cells") for c in ("own", "changed", "next")])
    others = F.array(F.struct(F.col("changed").alias("values"), F.col("changed_cells").alias("cells")), F.struct(F.col("next").alias("values"), F.col("next_cells").alias("cells")))
    return cut.select(
        "id", "n_chars", "edited", fingerprint(F.col("own"), F.col("own_cells")).alias("fingerprint"),
        fingerprint(F.col("changed"), F.col("changed_cells")).alias("edited_fingerprint"),
        F.transform(others, lambda other: likeness(F.col("own"), other["values"], F.col("own_cells"), other["cells"])).alias("near"),
    ).select("id", "n_chars", "edited", "fingerprint", "edited_fingerprint", F.col("near")[0].alias("near_edited"), F.col("near")[1].alias("near_next"))
