"""Near-duplicate documents by set sketches of word shingles.

Each text's shingle set is reduced to registers: the minimum of an exponentially
distributed hash over the set, rounded down on a logarithmic scale and truncated
to 16 bits. Registers of two sets agree about as often as the sets overlap, and
the registers of a union are the larger of each pair.

1. Texts with equal sets become one class, represented by its least id.
2. Runs of registers (bands) are hashed. Classes that share a band are candidates.
3. A candidate pair's similarity is estimated by maximum likelihood from how
   many registers are larger, smaller and equal. Pairs far below the threshold
   end here.
4. The remaining pairs are confirmed on the full shingle sets.

A band that very many classes share is not expanded into all pairs. Every member
of a band is compared with its pivot, the member that shares most with others, and
the confirmed links are joined into components. Only pairs between different
components still matter, because documents are grouped by reachability. Bands are
expanded if each of their members has few such pairs in all its bands together. In the
others, members are compared by how they differ from the pivot. The sets of two members differ exactly where these differences
differ, and one of the two members is not linked with the pivot. So their differences
from it must have many shingles in common if they are linked. Both are put in one
order, and only pairs that share a shingle early enough for that are candidates. This
loses no link: it is prefix filtering, applied to differences instead of sets.

With 64 bands of 8 registers a pair at similarity 0.8 shares a band with
probability 0.99999, and at 0.85 with 1 - 1e-9.

Nulls and odd input: documents that are null, empty or only white space have an
empty set, are linked with nothing and form a component each. Rows without an id
are left out. Rows repeated with one id are each returned. An empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penscore.llm.blocks import blocks, bound_batches
from penscore.llm.components import connected_components
from penscore.llm.shingles import mixed, shingle_sets
from penscore.sources.stores import Scratch, materialize

BANDS, BAND_REGISTERS = 64, 8
REGISTERS = BANDS * BAND_REGISTERS
# Base of the logarithmic scale and rate of the exponential hashes: registers stay
# within 16 bits for sets of up to about 1e20 members and cost almost no accuracy.
BASE, RATE = 1.001, 20.0
TOP = 65535
# Open pairs that a member may have in all its bands together; bands of members with more are compared by differences.
PAIRS_PER_MEMBER = 16

SKETCH_SCHEMA = "id long, n_shingles long, set_hash binary, registers binary"


@lru_cache(maxsize=1)
def _hash_parameters() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(29)
    flips = rng.integers(0, 1 << 32, (REGISTERS, 1), dtype=np.uint32)
    factors = rng.integers(0, 1 << 31, (REGISTERS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return flips, factors


def registers(members: np.ndarray) -> np.ndarray:
    """The register values of a set given by its distinct 64-bit hashes."""
    flips, factors = _hash_parameters()
    least = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    low = mixed(members).astype(np.uint32)
    for start in range(0, len(low), 1024):
        part = (low[start : start + 1024] ^ flips) * factors
        np.minimum(least, part.min(axis=1), out=least)
    # -log(1 - u) / rate is exponential; its minimum over the set belongs to the least u.
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype("<u2")


def similarity(larger: np.ndarray, smaller: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of set pairs.

    ``larger`` and ``smaller`` count the registers in which the first sketch
    exceeds, or stays below, the second; ``n_a`` and ``n_b`` are the set sizes.
    """
    equal = REGISTERS - larger - smaller
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)

    def share(x):  # chance that one sketch's register exceeds the other's
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    def fit(j):
        p, q = share(u - v * j), share(v - u * j)
        return larger * np.log(p) + smaller * np.log(q) + equal * np.log(np.clip(1 - p - q, 1e-12, 1))

    low, high = np.zeros(len(u)), np.minimum(u, v) / np.maximum(u, v)
    for _ in range(40):  # the likelihood has one peak
        a, b = low + (high - low) / 3, high - (high - low) / 3
        left = fit(a) >= fit(b)
        high, low = np.where(left, b, high), np.where(left, low, a)
    return (low + high) / 2


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set hash and registers (empty for empty sets) of each row (id, text)."""
    bound_batches(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                both = [
                    int(s.sum(dtype=np.uint64)).to_bytes(8, "little")
                    + int(mixed(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)).to_bytes(8, "little")
                    for s in sets
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, end - start),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(both, pa.binary()),
                        pa.array([registers(s).tobytes() if len(s) else b"" for s in sets], pa.binary()),
                    ],
                    names=["id", "n_shingles", "set_hash", "registers"],
                )

    return docs.mapInArrow(sketch, SKETCH_SCHEMA)


def _estimate(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs (a, b) whose estimated similarity may reach the threshold."""
    # Five standard deviations of the estimate at the threshold.
    least = threshold - 5 * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    @F.pandas_udf("boolean")
    def likely(x: pd.Series, y: pd.Series, n_x: pd.Series, n_y: pd.Series) -> pd.Series:
        a = np.frombuffer(b"".join(x), "<u2").reshape(-1, REGISTERS)
        b = np.frombuffer(b"".join(y), "<u2").reshape(-1, REGISTERS)
        found = similarity((a > b).sum(axis=1), (a < b).sum(axis=1), n_x.to_numpy(float), n_y.to_numpy(float))
        return pd.Series(found >= least)

    side = {
        end: classes.select(
            F.col("id").alias(end), F.col("registers").alias(f"registers_{end}"), F.col("n_shingles").alias(f"n_{end}")
        )
        for end in "ab"
    }
    close = (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold * 0.999999)
    return (
        pairs.join(side["a"], "a").join(side["b"], "b").where(close)
        .where(likely("registers_a", "registers_b", "n_a", "n_b")).select("a", "b")
    )


def _text_sets(texts: set[str], width: int) -> dict[str, np.ndarray]:
    """The shingle set of each text. Texts recur in many pairs; each set is made once."""
    ordered = sorted(texts)
    return dict(zip(ordered, (s for _, _, data, offsets in blocks(pa.array(ordered, pa.string())) for s in shingle_sets(data, offsets, width))))


def _with_texts(pairs: DataFrame, docs: DataFrame, *ends: str) -> DataFrame:
    for end in ends:
        pairs = pairs.join(docs.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs


def _confirm(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose full sets have 100 * common >= percent * united members."""

    @F.pandas_udf("boolean")
    def linked(x: pd.Series, y: pd.Series) -> pd.Series:
        sets, out = _text_sets({*x, *y}, width), []
        for first, second in zip(x, y):
            a, b = sets[first], sets[second]
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(out, dtype=bool)

    return _with_texts(pairs, docs, "a", "b").where(linked("text_a", "text_b")).select("a", "b")


def _pivots(members: DataFrame) -> DataFrame:
    """The pivot of each band: the member whose bands have most members in all, or the least id of several."""
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size"))
    crowd = members.join(sizes, "band").groupBy("id").agg(F.sum("size").alias("crowd"))
    return (
        members.join(crowd, "id").groupBy("band")
        .agg(F.min(F.struct((-F.col("crowd")).alias("order"), "id")).alias("first"))
        .select("band", F.col("first.id").alias("pivot"))
    )


def _open_bands(placed: DataFrame) -> DataFrame:
    """Bands (band, crowded) with pairs between components, and whether these are too many to expand.

    A band's pairs count evenly for its members. A member that shares many bands of
    moderate size has as many pairs as one in a single large band, so its bands count
    together. The bands that are not crowded hold at most PAIRS_PER_MEMBER pairs for each
    member in all.
    """
    n = F.col("n").cast("double")
    share = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(
        ((F.sum(n) * F.sum(n) - F.sum(n * n)) / (2 * F.sum(n))).alias("share")
    ).where("share > 0")
    members = placed.select("band", "id").join(share, "band")
    load = members.groupBy("id").agg(F.sum("share").alias("load"))
    return members.join(load, "id").groupBy("band").agg((F.max("load") > PAIRS_PER_MEMBER).alias("crowded"))


def _expanded(placed: DataFrame) -> DataFrame:
    """All pairs that share a band and lie in different components."""
    a = placed.select("band", F.col("id").alias("a"), F.col("component").alias("component_a"))
    b = placed.select("band", F.col("id").alias("b"), F.col("component").alias("component_b"))
    return a.join(b, "band").where("a < b and component_a <> component_b").select("a", "b").distinct()


def differences(members: np.ndarray, pivot: np.ndarray, percent: int) -> tuple[int, int, int, np.ndarray]:
    """How a set differs from a pivot's set, as far as linked sets must agree on it.

    Returns the number of differing members, two prefix lengths and the differing
    members up to the longer of the two: first those the pivot lacks, then those only it
    has. Two linked sets, the second not linked with the pivot, share a member of the
    first one's first prefix and the second one's second prefix.
    """
    own = np.setdiff1d(members, pivot, assume_unique=True)
    both = np.concatenate([own, np.setdiff1d(pivot, members, assume_unique=True)])
    n = len(both)
    # Linked sets x and y differ in at most (100 - percent) / (100 + percent) of |x| + |y| members.
    shared = -((-n * (100 + percent) - (100 - percent) * (len(pivot) - len(members))) // (2 * (100 + percent)))
    first = n - max(1, shared) + 1
    second = min(n, len(members) * (100 - percent) // percent + 1)
    return n, first, second, both[: max(first, second)]


def _differing(placed: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of different components whose differences from the pivot allow a link.

    placed: (id, component, pivot, apart), where ``apart`` tells that the pivot lies in
    another component.
    """

    @F.pandas_udf("n long, differing long, first long, second long, member array<long>")
    def compared(x: pd.Series, y: pd.Series) -> pd.DataFrame:
        sets = _text_sets({*x, *y}, width)
        rows = [(len(sets[a]), *differences(sets[a], sets[b], percent)) for a, b in zip(x, y)]
        out = pd.DataFrame(rows, columns=["n", "differing", "first", "second", "member"])
        out["member"] = [m.view(np.int64) for m in out["member"]]
        return out

    found = _with_texts(placed, docs, "id", "pivot").select("id", "component", "pivot", "apart", compared("text_id", "text_pivot").alias("d"))
    scratch = Scratch(docs.sparkSession)
    found = scratch.keep(
        found.select("id", "component", "pivot", "apart", "d.*")
        .select("*", F.posexplode("member").alias("place", "shingle")).drop("member"),
        "differences",
    )
    x, y = found.where("place < first").alias("x"), found.where("apart and place < second").alias("y")
    # What two differences can still share from this place on, against what a link needs.
    left = F.least(F.expr("x.differing - x.place"), F.expr("y.differing - y.place"))
    needed = F.expr(f"(x.differing + y.differing) * {100 + percent} - (x.n + y.n) * {100 - percent}")
    same = F.expr("x.pivot = y.pivot and x.shingle = y.shingle and x.component <> y.component")
    pairs = x.join(y, same & (left * (2 * (100 + percent)) >= needed)).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")
    )
    pairs = materialize(pairs.distinct(), "differing_pairs")
    scratch.drop(found)
    return pairs


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % alike.

    Returns id, n_shingles, component_id (the least id reachable) and kept (one
    document of each component), one row per id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id is not null")
    every = materialize(sketches(texts, width), "sketches")
    full = every.where("n_shingles > 0")
    sets = materialize(full.groupBy("set_hash").agg(F.min("id").alias("class_id")), "shingle_sets")
    classes = full.join(
        sets.select(F.col("class_id").alias("id"), F.col("set_hash").alias("own")), "id"
    ).where("set_hash = own").select("id", "n_shingles", "registers")

    size = 2 * BAND_REGISTERS
    band = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * size + 1, F.lit(size))),
    )
    banded = classes.select("id", F.explode(band).alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    scratch = Scratch(docs.sparkSession)
    members = scratch.keep(banded.join(shared.select("band"), "band"), "shared_bands")
    placed = scratch.keep(members.join(_pivots(members), "band"), "placed_bands")
    scratch.drop(members)

    def confirmed(pairs: DataFrame) -> DataFrame:
        likely = scratch.keep(_estimate(pairs, classes, percent / 100), "likely_pairs")
        found = materialize(_confirm(likely, texts, width, percent), "links")
        scratch.drop(likely)
        return found

    def components(links: DataFrame) -> DataFrame:
        found = placed.select("id").distinct().join(connected_components(links), "id", "left")
        return scratch.keep(found.select("id", F.coalesce("component", "id").alias("component")), "components")

    ends = F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")
    tested = scratch.keep(placed.where("id <> pivot").select(*ends).distinct(), "pivot_pairs")
    links = confirmed(tested)
    component = components(links)

    both = placed.join(component, "id").join(component.select(F.col("id").alias("pivot"), F.col("component").alias("home")), "pivot")
    both = scratch.keep(both.select("band", "id", "component", "pivot", F.expr("component <> home").alias("apart")), "open_bands")
    bands = scratch.keep(_open_bands(both), "open_sizes")
    few = _expanded(both.join(bands.where("not crowded"), "band"))
    many = both.join(bands.where("crowded"), "band").where("id <> pivot").select("id", "component", "pivot", "apart").distinct()
    rest = few.union(_differing(many, texts, width, percent)).distinct().join(tested, ["a", "b"], "left_anti")
    rest = scratch.keep(rest, "candidate_pairs")
    scratch.drop(tested, both, bands)
    links = links.union(confirmed(rest))
    scratch.drop(rest, component)
    component = components(links)

    moved = component.where("component <> id").withColumnRenamed("id", "class_id")
    target = materialize(
        sets.join(moved, "class_id", "left").select("set_hash", F.coalesce("component", "class_id").alias("component")),
        "set_components",
    )
    scratch.drop(placed, component)
    out = every.select("id", "n_shingles", "set_hash").join(target, "set_hash", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return out.select("id", "n_shingles", own.alias("component_id"), (F.col("id") == own).alias("kept"))
