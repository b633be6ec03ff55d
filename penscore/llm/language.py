"""Language identification with a bidirectional recurrent network over bytes.

The network labels every byte of a text with log-probabilities of the languages;
a document's score is the softmax of their mean over its letters. Texts are cut
into windows of equal length that run as one batch, so a long text costs as much
per byte as a short one, and every byte of every text is read.

Training takes a bounded sample of labelled documents (about 300 of each language,
chosen by a hash of their id; all of a language that has fewer) and runs in numpy by backpropagation through
time. Scoring runs in Spark tasks and returns one row per document.

Nulls and odd input: a null text, or one without a letter, gets the language
``und`` and score 0. Documents with a null language are not used for training. If
there is no labelled document at all, texts with letters get ``mis`` and score 0:
they are in some language, but no name for it is known. Rows repeated with
one id are each scored. An empty table gives no rows.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from penscore.llm import recurrent
from penscore.llm.blocks import bound_batches, text_bytes
from penscore.llm.sampling import sample_per_label

UNKNOWN = "und"
UNNAMED = "mis"
WINDOW = 64
HIDDEN = 8


@dataclass
class LanguageModel:
    languages: list[str]
    layer: recurrent.Parameters

    def gates(self, data: np.ndarray) -> dict[str, np.ndarray]:
        """Input gates of a byte array: a byte's row of the input weights."""
        return {
            way: (self.layer[f"{way}.w"] + self.layer[f"{way}.b"])[data] for way in ("forward", "backward")
        }

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Language scores of every byte of (time, batch) windows, as (time, language, batch)."""
        net, h = self.layer, self.layer["forward.u"].shape[0]
        out = np.zeros((windows.shape[0], len(self.languages), windows.shape[1]), np.float32)
        out += net["out.b"][:, None]
        codes = windows.astype(np.intp)
        recurrent.run_codes(net["forward.w"] + net["forward.b"], net["forward.u"], codes, out, net["out.w"][:h])
        recurrent.run_codes(net["backward.w"] + net["backward.b"], net["backward.u"], codes[::-1], out[::-1], net["out.w"][h:])
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def train(texts: list[str], languages: list[str], steps: int = 500, batch: int = 128, seed: int = 5) -> LanguageModel:
    """Fit the network on texts and their languages; languages weigh alike however many texts they have."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    by_language = []
    for name in names:
        joined = b" ".join(t.encode() for t, other in zip(texts, languages) if other == name and t.strip())
        data = np.frombuffer(joined, np.uint8)
        by_language.append(np.pad(data, (0, max(0, WINDOW + 1 - len(data))), constant_values=32))
    layer = recurrent.new_layer(rng, 256, HIDDEN)
    for way in ("forward", "backward"):
        layer[f"{way}.w"] *= 8
    layer["out.w"] = (rng.standard_normal((2 * HIDDEN, len(names))) / HIDDEN).astype(np.float32)
    layer["out.b"] = np.zeros(len(names), np.float32)
    model, optimizer = LanguageModel(names, layer), recurrent.Adam(layer, 0.01)
    span = np.arange(WINDOW)
    for step in range(steps if len(names) > 1 else 0):
        truth = rng.integers(0, len(names), batch)
        windows = np.stack([by_language[k][rng.integers(0, len(by_language[k]) - WINDOW) + span] for k in truth], axis=1)
        # Half of the windows end early, as short texts do.
        ends = np.where(rng.random(batch) < 0.5, rng.integers(3, WINDOW, batch), WINDOW)
        inside = span[:, None] < ends
        windows = np.where(inside, windows, np.uint8(32))
        states, kept = recurrent.forward(layer, model.gates(windows), keep=True)
        error = _softmax(states @ layer["out.w"] + layer["out.b"])
        error[:, np.arange(batch), truth] -= 1
        error *= inside[:, :, None] / inside.sum()
        flat = error.reshape(-1, len(names))
        gradients = {"out.w": states.reshape(-1, 2 * HIDDEN).T @ flat, "out.b": flat.sum(axis=0)}
        d_gates, recurrent_gradients = recurrent.backward(layer, kept, error @ layer["out.w"].T)
        gradients |= recurrent_gradients
        for way, d in d_gates.items():
            d = d.reshape(-1, 3 * HIDDEN)
            seen = np.zeros((256, d.shape[0]), np.float32)
            seen[windows.reshape(-1), np.arange(d.shape[0])] = 1
            gradients |= {f"{way}.w": seen @ d, f"{way}.b": d.sum(axis=0)}
        optimizer.step(gradients, scale=1 - step / steps)
    return model


def fit(docs: DataFrame, sample: int = 300, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Train on about ``sample`` labelled documents of each language."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = sample_per_label(labelled, id_col, lang_col, sample).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).collect()
    rows.sort()
    return train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def letters(data: np.ndarray) -> np.ndarray:
    """Bytes that belong to letters, for UTF-8 text: ASCII letters and all bytes above 127."""
    low = data | 0x20
    return ((low >= 97) & (low <= 122)) | (data >= 128)


def has_letter(text: str) -> bool:
    """Whether a text without ASCII letters holds a letter of another script."""
    return any(unicodedata.category(c)[0] == "L" for c in set(text))


def score_texts(model: LanguageModel, data: np.ndarray, offsets: np.ndarray, windows: int = 1024) -> np.ndarray:
    """Language probabilities of each text, pooled over all its letters."""
    n = len(offsets) - 1
    counts = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(n), counts)
    first = offsets[:-1][owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    total, seen = np.zeros((n, len(model.languages))), np.zeros(n)
    span = np.arange(WINDOW)[:, None]
    padded = np.concatenate([data, np.full(WINDOW, 32, np.uint8)])
    for at in range(0, len(owner), windows):
        texts, begin = owner[at : at + windows], first[at : at + windows]
        taken = padded[begin + span]
        inside = begin + span < offsets[1:][texts]
        taken = np.where(inside, taken, np.uint8(32))
        weight = (letters(taken) & inside).astype(np.float32)
        logits = model.label(taken)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        pooled = np.einsum("tlb,tb->bl", logits, weight)
        np.add.at(total, texts, pooled)
        np.add.at(seen, texts, weight.sum(axis=0))
    return _softmax(total / np.maximum(seen, 1)[:, None])


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every row: id, lang_pred, score and whether the text has a letter.

    The id may have any type. A struct of all columns brings whole rows back without a join.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            data, offsets = text_bytes(texts)
            found = np.zeros(len(texts), bool)
            marks = np.concatenate([[0], np.cumsum(letters(data) & (data < 128))])
            found[:] = marks[offsets[1:]] > marks[offsets[:-1]]
            for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
                found[i] = has_letter(texts[i].as_py())
            if net is None:
                names, scores = [UNNAMED if ok else UNKNOWN for ok in found], np.zeros(len(texts))
            else:
                chances = score_texts(net, data, offsets)
                best = chances.argmax(axis=1)
                names = [net.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), found.tolist())]
                scores = np.where(found, chances.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(found)],
                names=["id", "lang_pred", "score", "has_letter"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([StructField("id", rows.schema["id"].dataType)])
    schema = schema.add("lang_pred", "string").add("score", "double").add("has_letter", "boolean")
    return rows.mapInArrow(predict, schema)
