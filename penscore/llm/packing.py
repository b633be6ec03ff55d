"""Tokenize documents and pack them into training sequences of equal length.

Each document becomes its token ids and an end id. Documents longer than a
sequence are first cut into full windows. The pieces go to groups of bounded size,
and each group is packed by best-fit decreasing: pieces are taken from long to
short, and a segment tree over remaining capacities finds the fullest open window
that still has room.

Every document has a place on a line as long as all texts together, and a group is
a stretch of that line. The place is a hash of the id or, for documents stored in
training order, where the text lies in its Parquet files. Groups, and sequences
within a group, are numbered along the line, so sequences in order of their number
follow the order of the documents.

Windows left with more than ``slack`` unused places are taken apart again: their
pieces are laid end to end and cut into full windows, and the last part of a group
into windows whose lengths are powers of two. So nearly no padding remains, and
only a few documents are cut.

Nulls and odd input: a null or empty text is one piece holding only the end id.
Rows repeated with one id are each packed. An empty table gives no rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from penscore.llm.blocks import bound_batches
from penscore.sources.stores import materialize

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The fast encoder's pattern fails on about a million blanks in a row.
LONG_BLANKS = re.compile(r"(?<!\s)\s{100000}")
GROUP_BYTES = 4 << 20
# Documents in order get smaller groups where that is needed for this many of them.
ORDERED_GROUPS, LEAST_GROUP_BYTES = 64, 1 << 19
# Rows of a file whose place is found together.
BLOCK_ROWS = 32

PIECES = "place long, id long, start long, doc_tokens long, token_ids binary"
PACKED = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def character_bytes() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character: itself, or the next from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """The encoder of a byte-level BPE tokenizer file's content.

    Texts that hold one of the file's added tokens, or a very long run of blanks,
    are encoded by the tokenizers library, all others by a faster one with equal ids.
    """
    stored, codes = json.loads(vocabulary), character_bytes()
    added = {token["content"] for token in stored.get("added_tokens", [])}
    ranks = {bytes(codes[c] for c in word): k for word, k in stored["model"]["vocab"].items() if word not in added}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    whole = lru_cache(maxsize=1)(lambda: Tokenizer.from_str(vocabulary))

    def encode(text: str) -> np.ndarray:
        if any(token in text for token in added) or LONG_BLANKS.search(text):
            return np.array(whole().encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text)

    return encode


class CapacityTree:
    """Open windows by remaining capacity; finds the least capacity that fits."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._change(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest (capacity, window) with at least ``length`` places."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.windows[capacity].pop()

    def _change(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += by
            node >>= 1


def pack(lengths: list[int], size: int, slack: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of at most ``size`` tokens; returns (piece, from, to, window, offset) parts."""
    tree, windows = CapacityTree(size), []
    for piece in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        left, window = tree.take(lengths[piece]) or (size, len(windows))
        if window == len(windows):
            windows.append([])
        windows[window].append(piece)
        tree.add(left - lengths[piece], window)
    done, loose = [], []
    for pieces in windows:
        (done if size - sum(lengths[p] for p in pieces) <= slack else loose).append(pieces)
    parts = []
    for window, pieces in enumerate(done):
        offset = 0
        for p in pieces:
            parts.append((p, 0, lengths[p], window, offset))
            offset += lengths[p]
    left = sum(lengths[p] for pieces in loose for p in pieces)
    window, room, offset = len(done) - 1, 0, 0
    for p in (p for pieces in loose for p in pieces):
        start = 0
        while start < lengths[p]:
            if not room:
                room = size if left >= size else 1 << (left.bit_length() - 1)
                window, offset = window + 1, 0
            taken = min(room, lengths[p] - start)
            parts.append((p, start, start + taken, window, offset))
            start, room, left, offset = start + taken, room - taken, left - taken, offset + taken
    return parts


def read_text_file(spark: SparkSession, path: str) -> str:
    """The content of one small file on any file system that Spark reads, or a local one of the driver."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"]).decode()
    with open(path, encoding="utf-8") as file:
        return file.read()


def _file_places(docs: DataFrame, volume: Column) -> DataFrame:
    """Where each block of rows begins when the files are read one after the other: file, block and block_place."""
    file = F.col("_metadata.file_path").alias("file")
    block = F.floor(F.col("_metadata.row_index") / BLOCK_ROWS).alias("block")
    blocks = materialize(docs.groupBy(file, block).agg(F.sum(volume).alias("volume")), "block_volumes")
    # One row per file. Part numbers of more than five digits make longer names.
    before = W.orderBy(F.length("file"), "file").rowsBetween(W.unboundedPreceding, -1)
    files = blocks.groupBy("file").agg(F.sum("volume").alias("volume"))
    files = files.select("file", F.coalesce(F.sum("volume").over(before), F.lit(0)).alias("file_place"))
    inside = W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    begins = blocks.select("file", "block", F.coalesce(F.sum("volume").over(inside), F.lit(0)).alias("begin"))
    return begins.join(F.broadcast(files), "file").select("file", "block", (F.col("file_place") + F.col("begin")).alias("block_place"))


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, slack: int = 32,
    id_col: str = "doc_id", text_col: str = "text", in_file_order: bool = False,
) -> DataFrame:
    """Pack all documents; ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file.

    Returns one row per piece: id, start (tokens of its document before it),
    length, doc_tokens, sequence_id, offset in the sequence, and token_ids as
    little-endian unsigned 32-bit integers. With ``in_file_order`` the sequences
    follow the order of the rows in the Parquet files that ``docs`` was read from.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    vocabulary = spark.sparkContext.broadcast(read_text_file(spark, tokenizer))
    text = F.coalesce(F.col(text_col), F.lit(""))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value)
        for batch in batches:
            for first in range(0, len(batch), 100):
                part = batch.slice(first, 100)
                rows = []
                for place, id_, t in zip(*(c.to_pylist() for c in part.columns)):
                    ids = np.append(encode(t), end_id).astype("<u4")
                    rows += [(place, id_, s, len(ids), ids[s : s + size].tobytes()) for s in range(0, len(ids), size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["place", "id", "start", "doc_tokens", "token_ids"],
                )

    def arrange(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("place", "id", "start", "token_ids")])
        raw = table.column("token_ids").to_pylist()
        found = pack([len(t) // 4 for t in raw], size, slack)
        piece, begin, end, window, offset = (np.array(c, np.int64) for c in zip(*found))
        taken = table.select(["id", "start", "doc_tokens"]).take(piece)
        # Windows in order of the mean rank of their tokens' pieces.
        rank = np.bincount(window, piece * (end - begin)) / np.bincount(window, end - begin)
        window = np.argsort(np.argsort(rank, kind="stable"))[window]
        return pa.table({
            "id": taken["id"], "start": pa.array(taken["start"].to_numpy() + begin), "length": end - begin,
            "doc_tokens": taken["doc_tokens"], "sequence_id": (key[0].as_py() << 32) + window, "offset": offset,
            "token_ids": pa.array([raw[p][4 * a : 4 * b] for p, a, b in zip(piece, begin, end)], pa.binary()),
        })

    volume = F.octet_length(text) + F.lit(1).cast("long")
    total = docs.agg(F.sum(volume)).first()[0] or 1
    own = F.col(id_col).cast("long").alias("id"), text.alias("text")
    if in_file_order:
        group_bytes = min(GROUP_BYTES, max(LEAST_GROUP_BYTES, total // ORDERED_GROUPS))
        row = F.col("_metadata.row_index")
        rows = docs.select(F.col("_metadata.file_path").alias("file"), F.floor(row / BLOCK_ROWS).alias("block"), (row % BLOCK_ROWS).alias("turn"), *own)
        placed = rows.join(_file_places(docs, volume), ["file", "block"]).select((F.col("block_place") + F.col("turn")).alias("place"), "id", "text")
    else:
        group_bytes = GROUP_BYTES
        placed = docs.select(F.pmod(F.xxhash64(F.col(id_col)), F.lit(total)).alias("place"), *own)
    # A text has no more tokens than bytes, so a long one reaches no further than the next text's place.
    group = F.floor((F.col("place") + F.col("start")) / group_bytes).alias("group")
    return placed.mapInArrow(cut, PIECES).select("*", group).groupBy("group").applyInArrow(arrange, PACKED)
