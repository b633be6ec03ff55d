"""Text quality from a generalised additive model with pairwise interactions.

Every document is measured by a few numbers (shares of letters, marks and blank
characters, word lengths, repetition). The score is the logistic function of a sum
of lookup tables: one per measure and one per chosen pair of measures, each read at
the document's bins. Tables are learned by cyclic boosting: measures take turns,
and each turn adds a small step of a tree with up to four leaves fitted to what the
model still gets wrong. The pairs are then chosen by how much a four-way split of
both measures would still explain, and boosted in the same way.

Measures are computed over whole texts in Spark tasks. Training takes a bounded
sample of labelled documents (about ``sample`` rows of measures, no texts).

Nulls and odd input: a null text counts as empty; empty texts are measured as zeros
and scored like any other. If labels hold one class only, or none, all scores are
that class's share (0.5 without labels). Rows repeated with one id are each scored.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penscore.llm.blocks import blocks, bound_batches
from penscore.llm.sampling import bounded_sample
from penscore.llm.shingles import SpanHasher, word_spans

MEASURES = (
    "log_bytes", "log_words", "mean_word_bytes", "lower", "upper", "digits", "blanks", "line_ends", "full_stops",
    "other_marks", "beyond_ascii", "marked_word_ends", "distinct_words", "lone_marks",
)
BINS, COARSE = 32, 8

CLASSES = np.full(256, 6, np.uint8)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9, 11, 12, 13), (10,), (44, 46))):
    CLASSES[list(_bytes)] = _kind
CLASSES[128:] = 7


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Measures (texts, measures) of every text of a block."""
    n, lengths = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(n), lengths)
    shares = np.bincount(owner * 8 + CLASSES[data], minlength=8 * n).reshape(n, 8) / np.maximum(lengths, 1)[:, None]
    starts, ends, begins = word_spans(data, offsets)
    words = np.diff(begins)
    many = np.maximum(words, 1)
    text = np.repeat(np.arange(n), words)
    hashes = SpanHasher(data)(starts, ends)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())])
    last = CLASSES[data[ends - 1]] == 6
    alone = last & (ends - starts == 1)
    return np.column_stack([
        np.log1p(lengths), np.log1p(words), np.bincount(text, ends - starts, n) / many, shares,
        np.bincount(text, last, n) / many, distinct / many, np.bincount(text, alone, n) / many,
    ])


@dataclass
class QualityModel:
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: np.ndarray = field(default_factory=lambda: np.zeros((0, BINS)))
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, x[:, k], side="right") for k, c in enumerate(self.cuts)])

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        if self.cuts:
            at = self.bins(x)
            for k, table in enumerate(self.tables):
                total += table[at[:, k]]
            for (a, b), table in zip(self.pairs, self.pair_tables):
                total += table[at[:, a] * COARSE // BINS, at[:, b] * COARSE // BINS]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _split(slope: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
    """Best cut of a range of bins and its gain; 0 if no cut helps."""
    g, h = np.cumsum(slope), np.cumsum(curve)
    gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
    k = int(np.argmax(gain[:-1])) if len(gain) > 1 else 0
    return (k + 1, float(gain[k])) if len(gain) > 1 and gain[k] > 1e-9 else (0, 0.0)


def _tree(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Values of a tree with up to four leaves over the bins of one measure."""
    middle, _ = _split(slope, curve)
    cuts = {0, middle, len(slope)}
    for a, b in ((0, middle), (middle, len(slope))):
        if b > a:
            cuts.add(a + _split(slope[a:b], curve[a:b])[0])
    out, edges = np.zeros(len(slope)), sorted(cuts)
    for a, b in zip(edges, edges[1:]):
        out[a:b] = -slope[a:b].sum() / (curve[a:b].sum() + 1)
    return out


def _quadrants(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """Best four-way split of two measures: its gain and values."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, curve))
    best, values = 0.0, np.zeros_like(slope)
    for i in range(1, len(slope)):
        for j in range(1, len(slope)):
            found = []
            for a, b in ((0, i), (i, len(slope))):
                for c, d in ((0, j), (j, len(slope))):
                    s, w = (x[b, d] - x[a, d] - x[b, c] + x[a, c] for x in (g, h))
                    found.append((s * s / (w + 1), (a, b, c, d), -s / (w + 1)))
            if (gain := sum(f[0] for f in found)) > best:
                best, values = gain, np.zeros_like(slope)
                for _, (a, b, c, d), value in found:
                    values[a:b, c:d] = value
    return best, values


def train(x: np.ndarray, truth: np.ndarray, rounds: int = 200, pairs: int = 6, rate: float = 0.15) -> QualityModel:
    """Boost the tables on measures ``x`` and labels 0 or 1."""
    if not len(truth):
        return QualityModel()
    share = truth.mean()
    if not 0 < share < 1:
        return QualityModel(base=float(np.clip(np.log((share + 1e-9) / (1 - share + 1e-9)), -30, 30)))
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    model = QualityModel([np.unique(np.quantile(x[:, k], steps)) for k in range(x.shape[1])], np.zeros((x.shape[1], BINS)))
    model.base = float(np.log(share / (1 - share)))
    at, total = model.bins(x), np.full(len(x), model.base)

    def wrong() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return p - truth, p * (1 - p)

    for _ in range(rounds):
        for k in range(x.shape[1]):
            slope, curve = wrong()
            step = rate * _tree(np.bincount(at[:, k], slope, BINS), np.bincount(at[:, k], curve, BINS))
            model.tables[k] += step
            total += step[at[:, k]]
    coarse = at * COARSE // BINS

    def cells(a: int, b: int) -> tuple[float, np.ndarray]:
        slope, curve = wrong()
        place = coarse[:, a] * COARSE + coarse[:, b]
        return _quadrants(*(np.bincount(place, v, COARSE**2).reshape(COARSE, COARSE) for v in (slope, curve)))

    ranked = sorted(((cells(a, b)[0], a, b) for a in range(x.shape[1]) for b in range(a)), reverse=True)
    model.pairs = [(a, b) for _, a, b in ranked[:pairs]]
    model.pair_tables = [np.zeros((COARSE, COARSE)) for _ in model.pairs]
    for _ in range(rounds // 10):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            step = rate * cells(a, b)[1]
            table += step
            total += step[coarse[:, a], coarse[:, b]]
    return model


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures of every row, as an array in the order of MEASURES."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(1)):
                found = pa.array(list(measure(data, offsets)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), found], names=["id", "measures"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, "id long, measures array<double>")


def fit(measured: DataFrame, labels: DataFrame, sample: int = 20000, id_col: str = "doc_id", label_col: str = "quality") -> QualityModel:
    """Train on the measures of about ``sample`` documents that have a label (0 or 1)."""
    marked = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    rows = measured.join(bounded_sample(marked, "id", sample), "id").select("id", "measures", "label").collect()
    rows.sort()
    return train(np.array([r["measures"] for r in rows]).reshape(len(rows), len(MEASURES)), np.array([r["label"] for r in rows], float))


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """Score measured rows: id and score (0 to 1, higher: more likely good)."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(x))], names=["id", "score"])

    return measured.mapInArrow(run, "id long, score double")
