"""Toxicity scores from a bidirectional recurrent network with attention pooling.

Each word enters the network as a vector of evidence values: one for the word
itself and one for each of several character runs at its start and end. A value
is the log-odds of toxic against clean training documents that hold that word or
run, so insults in inflected or made-up forms are known by their stems. The
network reads windows of words that overlap by half, attends to the words that
matter, and gives each window a chance. A document's score comes from a logistic
model of the highest and the mean chance over all its windows.

Training takes a bounded sample of labelled documents (about 3,000 toxic and 3,000
clean ones; all of a label that has fewer) and runs in numpy. While training, a document's evidence leaves out the documents of
its own fold, so rare words don't give their own label away.

Nulls and odd input: null, empty and white-space texts have no windows and get the
score of a document without evidence. If the labels hold only one class, or none,
every score is that class's share (0 without labels). Rows repeated with one id
are each scored. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penscore.llm import recurrent
from penscore.llm.blocks import blocks, bound_batches
from penscore.llm.sampling import sample_per_label
from penscore.llm.shingles import SpanHasher, word_spans

WINDOW, STRIDE = 32, 16
HIDDEN = 8
# Bytes taken from a word's start (positive) or end (negative); 0 is the whole word.
PARTS = (0, 4, 5, 6, 7, 8, -4, -6)
SLOTS = 1 << 18
FOLDS = 4


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table slots (words, parts) of every word of a block, and each text's first word."""
    starts, ends, begins = word_spans(data, offsets)
    # Punctuation at the end of a word is not part of it.
    for _ in range(3):
        mark = np.isin(data[ends - 1], np.frombuffer(b".,;:!?*$%&#\"')|", np.uint8)) & (ends - starts > 1)
        ends = ends - mark
    hashes, out = SpanHasher(data), np.empty((len(starts), len(PARTS)), np.int32)
    for k, part in enumerate(PARTS):
        a = starts if part >= 0 else np.maximum(ends + part, starts)
        b = ends if part <= 0 else np.minimum(starts + part, ends)
        out[:, k] = hashes(a, b) % np.uint64(SLOTS)
    return out, begins


def windows_of(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and text of overlapping windows that cover every word."""
    words = np.diff(begins)
    counts = np.where(words > 0, 1 + np.maximum(0, -(-(words - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(words)), counts)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = begins[:-1][text] + STRIDE * turn
    return first, np.minimum(first + WINDOW, begins[1:][text]), text


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-odds of each slot; slots seen in few documents stay near 0."""
    p, q = (toxic + 0.5) / (n_toxic + 1), (clean + 0.5 * n_clean / max(1, n_toxic)) / (n_clean + 1)
    return np.clip(np.log(p / q) * (toxic + clean > 1), -3, 6).astype(np.float32) / 3


@dataclass
class ToxicityModel:
    evidence: np.ndarray  # (parts, slots)
    net: recurrent.Parameters
    pooling: np.ndarray
    base: float = 0.0

    def inputs(self, slots: np.ndarray) -> np.ndarray:
        return np.stack([self.evidence[k][slots[:, k]] for k in range(len(PARTS))], axis=1)


def _gates(net: recurrent.Parameters, x: np.ndarray) -> dict[str, np.ndarray]:
    return {way: x @ net[f"{way}.w"] + net[f"{way}.b"] for way in ("forward", "backward")}


def _attend(net: recurrent.Parameters, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights, pooled states and log-odds of each window."""
    weight = np.where(inside, states @ net["attention"], -1e9)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    return weight, pooled, pooled @ net["out.w"] + net["out.b"][0]


def _laid_out(x: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of word vectors as (time, batch, parts), zero beyond a window's end."""
    place = first + np.arange(WINDOW)[:, None]
    inside = place < end
    return x[np.minimum(place, len(x) - 1)] * inside[:, :, None], inside


def window_chances(net: recurrent.Parameters, x: np.ndarray, first: np.ndarray, end: np.ndarray, batch: int = 1024) -> np.ndarray:
    out = np.empty(len(first), np.float32)
    for at in range(0, len(first), batch):
        taken, inside = _laid_out(x, first[at : at + batch], end[at : at + batch])
        states, _ = recurrent.forward(net, _gates(net, taken))
        out[at : at + batch] = recurrent.sigmoid(_attend(net, states, inside)[2])
    return out


def document_features(chances: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """What the last step sees of each document: highest and mean chance, and its length in windows."""
    most, count = np.zeros(n), np.bincount(text, minlength=n)
    np.maximum.at(most, text, chances)
    total = np.bincount(text, chances, minlength=n)
    mean = total / np.maximum(count, 1)
    return np.stack([np.ones(n), most, mean, np.sqrt(mean), np.minimum(total, 4), np.log1p(count)], axis=1)


def train_network(x: np.ndarray, first: np.ndarray, end: np.ndarray, truth: np.ndarray, steps: int, seed: int) -> recurrent.Parameters:
    """Fit the network to windows that carry their document's label; both classes weigh alike."""
    rng = np.random.default_rng(seed)
    net = recurrent.new_layer(rng, len(PARTS), HIDDEN)
    net["attention"] = np.zeros(2 * HIDDEN, np.float32)
    net["out.w"] = (rng.standard_normal(2 * HIDDEN) / HIDDEN).astype(np.float32)
    net["out.b"] = np.zeros(1, np.float32)
    optimizer, kinds = recurrent.Adam(net, 0.01), [np.flatnonzero(truth == k) for k in (0, 1)]
    for step in range(steps):
        chosen = np.concatenate([rng.choice(kind, 64) for kind in kinds])
        taken, inside = _laid_out(x, first[chosen], end[chosen])
        states, kept = recurrent.forward(net, _gates(net, taken), keep=True)
        weight, pooled, odds = _attend(net, states, inside)
        error = ((recurrent.sigmoid(odds) - truth[chosen]) / len(chosen)).astype(np.float32)
        d_pooled = error[:, None] * net["out.w"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_logit = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_states = weight[:, :, None] * d_pooled + d_logit[:, :, None] * net["attention"]
        gradients = {"out.w": error @ pooled, "out.b": error.sum(keepdims=True), "attention": np.einsum("tb,tbh->h", d_logit, states)}
        d_gates, more = recurrent.backward(net, kept, d_states.astype(np.float32))
        gradients |= more
        for way, d in d_gates.items():
            flat = d.reshape(-1, d.shape[2])
            gradients |= {f"{way}.w": taken.reshape(-1, len(PARTS)).T @ flat, f"{way}.b": flat.sum(axis=0)}
        optimizer.step(gradients, scale=1 - step / steps)
    return net


def logistic(features: np.ndarray, truth: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - truth) + penalty * w
        curve = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(w))
        w -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    return w


def train(texts: list[str], toxic: list[int], steps: int = 500, seed: int = 3) -> ToxicityModel:
    """Fit evidence tables, network and document model to labelled texts."""
    truth = np.array(toxic, np.int64)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros((len(PARTS), 1), np.float32), {}, np.zeros(0), float(truth.mean()) if len(truth) else 0.0)
    # Each class is dealt over all folds, whatever order the texts come in.
    fold = np.empty(len(texts), np.int64)
    for kind in (0, 1):
        own = np.flatnonzero(truth == kind)
        fold[own] = np.arange(len(own)) % FOLDS
    counts = np.zeros((FOLDS, 2, len(PARTS), SLOTS), np.int16)
    parts, begins = [], [np.zeros(1, np.int64)]
    for start, stop, data, offsets in blocks(pa.array(texts)):
        slots, at = word_slots(data, offsets)
        parts.append(slots)
        begins.append(begins[-1][-1] + at[1:])
        for row in range(start, stop):
            own = slots[at[row - start] : at[row - start + 1]]
            for k in range(len(PARTS)):
                counts[fold[row], truth[row], k, np.unique(own[:, k])] += 1
    slots, begins = np.concatenate(parts), np.concatenate(begins)
    total = counts.sum(axis=0, dtype=np.int32)
    sizes = np.array([(truth == 0).sum(), (truth == 1).sum()])
    x = np.empty((len(slots), len(PARTS)), np.float32)
    word_fold = np.repeat(fold, np.diff(begins))
    for f in range(FOLDS):
        rest, left = total - counts[f], sizes - np.array([((truth == c) & (fold == f)).sum() for c in (0, 1)])
        words = np.flatnonzero(word_fold == f)
        for k in range(len(PARTS)):
            x[words, k] = _evidence(rest[1, k], rest[0, k], left[1], left[0])[slots[words, k]]
    first, end, text = windows_of(begins)
    net = train_network(x, first, end, truth[text], steps, seed)
    features = document_features(window_chances(net, x, first, end), text, len(texts))
    evidence = np.stack([_evidence(total[1, k], total[0, k], sizes[1], sizes[0]) for k in range(len(PARTS))])
    return ToxicityModel(evidence, net, logistic(features, truth))


def score_texts(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Toxicity of each text of a block, from all its windows."""
    n = len(offsets) - 1
    if not model.net:
        return np.full(n, model.base)
    slots, begins = word_slots(data, offsets)
    first, end, text = windows_of(begins)
    chances = window_chances(model.net, model.inputs(slots), first, end)
    return 1 / (1 + np.exp(-np.clip(document_features(chances, text, n) @ model.pooling, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 3000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on about ``sample`` documents of each label (0 or 1)."""
    marked = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("label"))
    chosen = sample_per_label(marked, id_col, "label", sample)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Only about two samples of ids, so the texts stay where they are.
    found = rows.join(F.broadcast(chosen.withColumnRenamed(id_col, "id")), "id").select("id", "text", "label").collect()
    found.sort()
    return train([r["text"] for r in found], [int(r["label"]) for r in found])


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row: id and score (0 to 1, higher: more likely toxic)."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(1)):
                found = pa.array(score_texts(shared.value, data, offsets), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), found], names=["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, "id long, score double")
