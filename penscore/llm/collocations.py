"""Phrases whose words occur together far more often than their parts would suggest.

Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and into
words at blanks. Every phrase of up to ``longest`` words is counted for each language.

Each task counts the phrases of its texts, sorts them and stores them as weighted
automata (``transducers``), one for each range of beginnings. The automata of one
range meet in one task, which unites them and adds up their counts. A range is a
stretch of the hashed first two words: all phrases with the same beginning share a
range, and frequent words are spread over all ranges. To score a phrase, the counts of
its parts are looked up by composing an automaton of the parts asked for with that of
their range.

Nulls and odd input: a null text counts as empty, a null language as ``und``. Repeated
rows all count. An empty table, or one without frequent phrases, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from penscore.llm import transducers as T
from penscore.llm.blocks import blocks, bound_batches
from penscore.sources.stores import materialize

UNKNOWN = "und"
BLOCK_BYTES = 8 << 20
BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
# So many automata of about equal size are united at a time.
UNITED = 16
COUNTED = "part int, phrases binary"
UNITED_RANGES = "part int, phrases binary, langs array<string>, sizes array<long>"
CUTS = "lang string, phrase string, a long, k int, head string, head_part int, tail string, tail_part int"


def _lookup(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


IS_BREAK, IS_SPACE = _lookup(BREAKS), _lookup(BREAKS + BLANKS)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a block of texts: the sorted vocabulary, each word's number, its text and the words left in its piece."""
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True))) + 1
    held = np.append(0, np.cumsum(ends - starts))
    raw = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(held), pa.py_buffer(LOWER[data[inside]])]
    )
    encoded = raw.dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    piece = np.cumsum(IS_BREAK[data] | edge[:-1])[starts]
    last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)) if len(piece) else piece
    left = np.repeat(last, np.diff(np.append(-1, last))) - np.arange(len(piece)) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    return encoded.dictionary.take(pa.array(order)).cast(pa.binary()), rank[encoded.indices.to_numpy()], text, left


def _count(number: np.ndarray, lang: np.ndarray, left: np.ndarray, longest: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases (language, then 1 to ``longest`` word labels) and their counts."""
    rows, counts = [], []
    place, before, known = np.arange(len(number)), lang, np.arange(lang.max(initial=0) + 1, dtype=np.int32)[:, None]
    for length in range(1, longest + 1):
        fits = left[place] >= length
        place, before = place[fits], before[fits]
        found, *places, count = np.unique(
            before * size + number[place + length - 1], return_inverse=length < longest, return_counts=True
        )
        first, last = np.divmod(found, size)
        known = np.column_stack([known[first], (last + 1).astype(np.int32)])
        rows.append(np.pad(known, ((0, 0), (0, longest - length))))
        counts.append(count)
        before = places[0] if places else None
    return np.concatenate(rows), np.concatenate(counts)


def _parts(hashes: np.ndarray, phrases: np.ndarray, parts: int) -> np.ndarray:
    """The range of each phrase: equal for equal first two words. ``hashes`` has a 0 for label 0."""
    mixed = (hashes[phrases[:, 1]] * T.MIX[0]) ^ (hashes[phrases[:, 2]] * T.MIX[1] if phrases.shape[1] > 2 else np.uint64(0))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * T.MIX[2]
    return ((mixed >> np.uint64(33)) * np.uint64(parts) >> np.uint64(31)).astype(np.int64)


def _hashes(words: pa.Array) -> np.ndarray:
    """A hash of each label's word: a polynomial in its bytes; 0 for label 0."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].astype(np.uint64) + np.uint64(1)
    length = np.diff(ends)
    powers = np.cumprod(np.full(length.max(initial=0), T.MIX[0], np.uint64))
    place = np.arange(len(raw)) - np.repeat(ends[:-1] - ends[0], length)
    return np.concatenate([np.zeros(1, np.uint64), np.add.reduceat(raw * powers[place], ends[:-1] - ends[0])])


def _counted(parts: int, longest: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield from count_texts(pa.Table.from_batches(waiting).combine_chunks())
                waiting, size = [], 0
        if waiting:
            yield from count_texts(pa.Table.from_batches(waiting).combine_chunks())

    def count_texts(table: pa.Table) -> Iterator[pa.RecordBatch]:
        langs = pc.fill_null(table["lang"].combine_chunks(), UNKNOWN).dictionary_encode()
        names = pa.array([name.encode().hex().encode() for name in langs.dictionary.to_pylist()], pa.binary())
        codes = langs.indices.to_numpy()
        for row, _, data, offsets in blocks(table["text"].combine_chunks(), BLOCK_BYTES):
            words, number, text, left = _words(data, offsets)
            if not len(number):
                continue
            found, counts = _count(number, codes[row + text], left, longest, len(words))
            # Languages are labels of the first step, behind the words.
            found[:, 0] += len(words) + 1
            # Small numbers sort faster.
            part = _parts(_hashes(words), found, parts).astype(np.min_scalar_type(parts))
            order = np.argsort(part, kind="stable")
            found, counts, part = found[order], counts[order], part[order]
            begin = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            every = pa.concat_arrays([words, names])
            stored = []
            for first, end in zip(begin, np.append(begin[1:], len(part))):
                used, rows = T.relabel(every, found[first:end])
                stored.append(T.dump(T.build(used, *T.sorted_sums(rows, counts[first:end]))))
            yield pa.RecordBatch.from_arrays([pa.array(part[begin], pa.int32()), pa.array(stored, pa.binary())], ["part", "phrases"])

    return count


def _united(least: int):
    """Unite the automata of each range; rows of a range follow each other."""

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, piles = None, []
        for batch in batches:
            for part, stored in zip(batch["part"].to_pylist(), batch["phrases"]):
                if part != current and piles:
                    yield finish(current, piles)
                    piles = []
                current = part
                add(piles, 0, T.load(stored.as_py()))
        if piles:
            yield finish(current, piles)

    def add(piles: list[list[T.Automaton]], size: int, automaton: T.Automaton) -> None:
        """Pile up automata of about equal size, so that each phrase is copied only a few times."""
        if size == len(piles):
            piles.append([])
        piles[size].append(automaton)
        if len(piles[size]) == UNITED:
            whole, piles[size] = T.union(piles[size]), []
            add(piles, size + 1, whole)

    def finish(part: int, piles: list[list[T.Automaton]]) -> pa.RecordBatch:
        whole = T.union([automaton for pile in piles for automaton in pile])
        rows, counts = T.phrases(whole)
        single = (rows[:, 1] > 0) & (rows[:, 2:] == 0).all(axis=1)
        langs, place = np.unique(rows[single, 0], return_inverse=True)
        sizes = np.zeros(len(langs), np.int64)
        np.add.at(sizes, place, counts[single])
        kept = counts >= least
        frequent = T.dump(T.build(*T.relabel(whole.words, rows[kept]), counts[kept])) if kept.any() else None
        names = [bytes.fromhex(whole.words[int(k) - 1].as_py().decode()).decode() for k in langs]
        return pa.RecordBatch.from_pylist(
            [{"part": part, "phrases": frequent, "langs": names, "sizes": sizes.tolist()}],
            pa.schema([("part", pa.int32()), ("phrases", pa.binary()), ("langs", pa.list_(pa.string())), ("sizes", pa.list_(pa.int64()))]),
        )

    return unite


def _texts(words: pa.Array, rows: np.ndarray) -> list[bytes]:
    """Each row's words, joined by single blanks."""
    held = words.to_pylist()
    return [b" ".join([held[k - 1] for k in row if k]) for row in rows.tolist()]


def _cuts(parts: int):
    """Every frequent phrase with each way to cut it in two, and the ranges that count both parts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored in batch["phrases"]:
                automaton = T.load(stored.as_py())
                rows, counts = T.phrases(automaton)
                hashes = _hashes(automaton.words)
                length = (rows[:, 1:] > 0).sum(axis=1)
                for k in range(1, rows.shape[1] - 1):
                    longer = length > k
                    if not longer.any():
                        continue
                    whole = rows[longer]
                    head, tail = whole.copy(), np.zeros_like(whole)
                    head[:, k + 1 :] = 0
                    tail[:, 0], tail[:, 1 : whole.shape[1] - k] = whole[:, 0], whole[:, k + 1 :]
                    langs = [bytes.fromhex(name.decode()).decode() for name in _texts(automaton.words, whole[:, :1])]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(langs, pa.string()), pa.array(_texts(automaton.words, whole[:, 1:]), pa.binary()).cast(pa.string()),
                        pa.array(counts[longer], pa.int64()), pa.array(np.full(len(whole), k), pa.int32()),
                        pa.array(_texts(automaton.words, head[:, 1:]), pa.binary()).cast(pa.string()),
                        pa.array(_parts(hashes, head, parts), pa.int32()),
                        pa.array(_texts(automaton.words, tail[:, 1:]), pa.binary()).cast(pa.string()),
                        pa.array(_parts(hashes, tail, parts), pa.int32()),
                    ], ["lang", "phrase", "a", "k", "head", "head_part", "tail", "tail_part"])

    return cut


def _count_of(longest: int):
    """Counts of the phrases asked for, from the automaton of their range."""

    def count(counted: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(counted) or not len(asked):
            return asked.select(["lang", "phrase"]).slice(0, 0).append_column("n", pa.array([], pa.int64()))
        langs = [name.encode().hex().encode() for name in asked["lang"].to_pylist()]
        paths = [[lang, *text.encode().split(b" ")] for lang, text in zip(langs, asked["phrase"].to_pylist())]
        words = sorted({word for path in paths for word in path})
        label = {word: k for k, word in enumerate(words, 1)}
        rows = np.array([[label[w] for w in path] + [0] * (longest + 1 - len(path)) for path in paths])
        # Each phrase carries its row number, which comes back beside its count.
        question = T.build(pa.array(words, pa.binary()), *T.sorted_sums(rows, np.arange(len(rows))))
        row, n = T.compose(question, T.load(counted["phrases"][0].as_py()))
        return asked.select(["lang", "phrase"]).take(pa.array(row)).append_column("n", pa.array(n, pa.int64()))

    return count


def _contained(phrase: Column) -> Column:
    """All phrases of two words or more inside a longer one."""
    words = F.split(phrase, " ")
    size = F.size(words)
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.array_join(F.slice(words, start, n), " ")
    )))
    return F.when(size > 2, spans).otherwise(F.array().cast("array<string>"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, best: int = 2000, parts: int | None = None) -> DataFrame:
    """Each language's ``best`` phrases of 2 to ``longest`` words with at least ``least`` occurrences.

    Cut in two, a phrase with ``a`` occurrences whose parts have ``l`` and ``r`` scores
    floor(1,000,000 a a / (l r)). Its lowest-scoring cut counts, the earliest of equal
    ones. Phrases found inside a longer one with at least half as many occurrences are
    left out. ``parts`` is the number of ranges of beginnings, by default twice the
    session's shuffle partitions.

    ``docs`` has text and lang. Returns lang, rank, phrase, a, l, r, n (words of the
    language) and score.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    parts = parts or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = docs.select("text", "lang").mapInArrow(_counted(parts, longest), COUNTED)
    united = materialize(
        counted.repartition("part").sortWithinPartitions("part").mapInArrow(_united(least), UNITED_RANGES), "phrase_counts"
    )
    totals = united.select(F.explode(F.arrays_zip("langs", "sizes")).alias("t")).groupBy(F.col("t.langs").alias("lang")).agg(
        F.sum("t.sizes").alias("n")
    )
    frequent = united.where("phrases is not null").select("part", "phrases")
    cuts = materialize(frequent.select("phrases").mapInArrow(_cuts(parts), CUTS), "phrase_cuts")
    asked = cuts.select("lang", F.col("head").alias("phrase"), F.col("head_part").alias("part")).union(
        cuts.select("lang", "tail", "tail_part")
    ).distinct()
    counts = frequent.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(
        _count_of(longest), "lang string, phrase string, n long"
    )
    counts = materialize(counts, "part_counts")
    exact = "decimal(15,0)"
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
        .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
        .withColumn("score", F.expr(f"(1000000 * (cast(a as {exact}) * cast(a as {exact}))) div (cast(l as {exact}) * cast(r as {exact}))"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
        .select("lang", "phrase", "cut.*")
    )
    inside = cuts.where("k = 1").select("lang", F.explode(_contained(F.col("phrase"))).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(inside, ["lang", "phrase"], "left").where("longer is null or 2 * longer < a")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share first, so that no task sorts all phrases of a language.
    share = F.row_number().over(W.partitionBy("lang", F.crc32("phrase") % 64).orderBy(*order))
    led = free.withColumn("place", share).where(F.col("place") <= best)
    rank = F.row_number().over(W.partitionBy("lang").orderBy(*order)).cast("long")
    return led.withColumn("rank", rank).where(F.col("rank") <= best).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
