"""Remove passages that already occurred earlier in the corpus.

Every byte covered by a string of ``length`` bytes that also starts earlier (in a
document with a smaller id, or further up in the same one) is removed. All strings
are compared as they stand in the input, whole texts included.

1. Each window of ``length`` bytes is assigned to its anchor, the 16-byte run with
   the least hash in it. Equal windows have equal anchors, so only windows whose
   anchor occurs more than once can repeat. Neighbouring windows with one anchor
   form a segment, about one in 43 bytes.
2. Of segments with equal bytes the earliest is the original; all windows of the
   others are repeats.
3. Originals that share an anchor but differ may still have windows in common. They
   are sorted in a suffix array per group of anchors, and neighbours with a common
   prefix of ``length`` bytes are repeats of the earliest of them. An anchor with
   more than ``hot_segments`` different segments is compared window by window
   in a grouped minimum instead, which gives the same result on any number of tasks.
4. The repeated windows of each document are joined into spans and cut out.

Nulls and odd input: a null text counts as empty; texts shorter than ``length``
bytes never change. Rows without an id are compared as the last ones. Rows repeated
with one id count as one document, so they get the same result. An empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penscore.llm.blocks import blocks, bound_batches, text_bytes
from penscore.llm.shingles import SpanHasher, mixed
from penscore.llm.suffixes import common_prefixes, suffix_array
from penscore.sources.stores import materialize

GRAM = 16
GROUP_BYTES = 1 << 20
MISSING_ID = (1 << 63) - 1


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, segment hash, text, first and last window start of each segment of a block."""
    n, width = len(data), length - GRAM + 1
    if n < length:
        return (np.zeros(0, np.int64),) * 5
    hasher = SpanHasher(data, fold_case=False)
    grams = mixed((hasher.total[GRAM:] - hasher.total[:-GRAM]) * hasher.downs[: n - GRAM + 1])
    # The place in the low bits makes the first of equal runs the anchor.
    low = np.uint64((1 << max(20, n.bit_length())) - 1)
    least, span = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = width - span
    least = np.minimum(least[: len(least) - rest], least[rest:])
    anchor = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    start = np.arange(len(anchor))
    valid = start + length <= offsets[1:][text]
    start, anchor, text = start[valid], anchor[valid], text[valid]
    if not len(start):
        return (np.zeros(0, np.int64),) * 5
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    whole = hasher(start[first], start[last] + length)
    own = text[first]
    return grams[anchor[first]].view(np.int64), whole.view(np.int64), own, start[first] - offsets[own], start[last] - offsets[own]


def _anchored(texts: DataFrame, length: int) -> DataFrame:
    """All segments of all texts (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(1)):
                anchor, whole, own, first, last = segments(data, offsets, length)
                ids = batch.column(0).slice(start, end - start).take(pa.array(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(whole), ids, pa.array(first), pa.array((last - first).astype(np.int16))],
                    names=["anchor", "whole", "id", "first", "more"],
                )

    return texts.mapInArrow(run, "anchor long, whole long, id long, first long, more short")


def _with_bytes(wanted: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add the bytes of each segment (anchor, id, first, more)."""
    per_text = wanted.groupBy("id").agg(F.collect_list(F.struct("anchor", "first", "more")).alias("segments"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_pylist(), batch.column(2)
            data, offsets = text_bytes(batch.column(1))
            for row, id_ in enumerate(ids):
                own = lists[row].values
                anchor, first, more = (own.field(k).to_numpy() for k in range(3))
                text = data[offsets[row] : offsets[row + 1]].tobytes()
                cut = [text[a : a + m + length] for a, m in zip(first.tolist(), more.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(np.full(len(cut), id_)), pa.array(first), pa.array(cut, pa.binary())],
                    names=["anchor", "id", "first", "bytes"],
                )

    joined = texts.join(per_text, "id").select("id", "text", "segments")
    return joined.mapInArrow(run, "anchor long, id long, first long, bytes binary")


def repeated_windows(ids: np.ndarray, firsts: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment and place of every window that an earlier segment also holds."""
    sizes = np.array([len(p) for p in pieces])
    # No byte of UTF-8 text is 255, so adding 1 frees 0 for the ends.
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8) + np.uint8(1)
    begins = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(pieces)), sizes + 1)
    order = suffix_array(text, length)
    place = order - begins[owner[order]]
    order = order[place + length <= sizes[owner[order]]]
    group = np.cumsum(common_prefixes(text, order, length) < length)
    own = owner[order]
    start = order - begins[own]
    earliest = np.lexsort((firsts[own] + start, ids[own], group))
    later = np.ones(len(order), bool)
    later[0] = False
    later[1:] = group[earliest][1:] == group[earliest][:-1]
    return own[earliest][later], start[earliest][later]


def _shared(candidates: DataFrame, length: int) -> DataFrame:
    """Repeated windows (id, first, last) among different segments with equal anchors."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        ids, firsts = table["id"].to_numpy(), table["first"].to_numpy()
        own, start = repeated_windows(ids, firsts, table["bytes"].to_pylist(), length)
        order = np.lexsort((start, own))
        own, start = own[order], start[order]
        new = np.ones(len(own), bool)
        new[1:] = (own[1:] != own[:-1]) | (start[1:] != start[:-1] + 1)
        a = np.flatnonzero(new)
        b = np.append(a[1:], len(own)) - 1 if len(a) else a
        return pa.table({"id": ids[own[a]], "first": firsts[own[a]] + start[a], "last": firsts[own[a]] + start[b]})

    volume = candidates.agg(F.sum(F.octet_length("bytes") + 1)).first()[0] or 1
    group = F.pmod(F.xxhash64("anchor"), F.lit(max(1, -(-volume // GROUP_BYTES)))).alias("group")
    return candidates.select("id", "first", "bytes", group).groupBy("group").applyInArrow(run, "id long, first long, last long")


def _shared_one_by_one(candidates: DataFrame, length: int) -> DataFrame:
    """The same as _shared, by a grouped minimum over single windows."""
    windows = candidates.select(
        "id", "first", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias("place"), "bytes"
    ).select("id", (F.col("first") + F.col("place")).alias("start"), F.sha1(F.substring("bytes", F.col("place") + 1, F.lit(length))).alias("window"))
    earliest = windows.groupBy("window").agg(F.min(F.struct("id", "start")).alias("original"), F.count(F.lit(1)).alias("n"))
    later = windows.join(earliest.where("n > 1"), "window").where(F.struct("id", "start") > F.col("original"))
    return later.select("id", F.col("start").alias("first"), F.col("start").alias("last"))


def repeats(texts: DataFrame, length: int, hot_segments: int) -> DataFrame:
    """Starts (id, first, last) of all windows of the texts (id, text) that occurred earlier."""
    bound_batches(texts.sparkSession)
    common = _anchored(texts, length).groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    found = materialize(_anchored(texts, length).join(common, "anchor", "left_semi"), "shared_anchors")
    originals = materialize(
        found.groupBy("anchor", "whole").agg(F.min(F.struct("id", "first", "more")).alias("original")), "original_segments"
    )
    copies = found.join(originals, ["anchor", "whole"]).where(F.struct("id", "first") > F.struct("original.id", "original.first"))
    copied = copies.select("id", "first", (F.col("first") + F.col("more")).alias("last"))
    variants = originals.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    wanted = originals.join(variants, "anchor").select("anchor", "original.*", (F.col("variants") > hot_segments).alias("hot"))
    wanted = materialize(wanted, "differing_segments")
    usual, hot = (_with_bytes(wanted.where(F.col("hot") == kind), texts, length) for kind in (False, True))
    out = copied.union(_shared(materialize(usual, "segment_bytes"), length))
    if wanted.where("hot").take(1):
        out = out.union(_shared_one_by_one(materialize(hot, "hot_segment_bytes"), length))
    return out


def remove_repeats(
    docs: DataFrame, length: int = 100, hot_segments: int = 200_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut repeated passages out of all documents.

    Returns id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes. These
    need not be valid UTF-8, since a span may end inside a character.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(MISSING_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    spans = repeats(texts, length, hot_segments).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    spans = materialize(spans, "repeated_spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows = []
            for row, own in enumerate(batch.column(2)):
                text = data[offsets[row] : offsets[row + 1]]
                steps = np.zeros(len(text) + 1, np.int64)
                if own.is_valid:
                    np.add.at(steps, own.values.field(0).to_numpy(), 1)
                    np.add.at(steps, own.values.field(1).to_numpy() + length, -1)
                gone = np.cumsum(steps[:-1]) > 0
                begins = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), int(gone.sum()), begins, text[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    cut = texts.join(spans, "id", "left").select("id", "text", "spans")
    done = cut.mapInArrow(run, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumn("id", F.nullif("id", F.lit(MISSING_ID)))
