"""Language identification by a bidirectional gated recurrent network over the bytes of a text.

One network reads each passage forwards, one backwards; together they label every byte with a
probability per language, and a document has the mean of its bytes' probabilities. The networks are
trained with numpy, by backpropagation through time, on passages of a bounded sample of labelled texts.
Documents are read whole, in passages of one length that are labelled side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.llm.batches import text_slices

UNDETERMINED = "und"
#: Units per direction, bytes per passage, and passages labelled at once.
UNITS, PASSAGE, ROWS = 8, 64, 1024
SCHEMA = "doc_id long, lang_pred string, score double"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def both_ways(data: np.ndarray) -> np.ndarray:
    """Rows of the input table for passages read forwards and backwards: (steps, 2, rows) from (steps, rows) of bytes."""
    return np.stack((data, data[::-1] + np.int64(256)), 1)


def run(steps: np.ndarray, table: np.ndarray, hidden: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of both networks at every position of the passages. keep: gets what each step computed."""
    n = hidden.shape[1]
    h = np.zeros((*steps.shape[1:], n), np.float32)
    out = np.empty((steps.shape[0], steps.shape[2], 2 * n), np.float32)
    for t, row in enumerate(steps):
        x, u = table[row], h @ hidden
        gates = sigmoid(x[..., : 2 * n] + u[..., : 2 * n])
        z, r = gates[..., :n], gates[..., n:]
        c = np.tanh(x[..., 2 * n :] + r * u[..., 2 * n :])
        if keep is not None:
            keep.append((h, z, r, c, u[..., 2 * n :]))
        h = c + z * (h - c)
        out[t, :, :n], out[-1 - t, :, n:] = h
    return out


def run_back(steps: np.ndarray, errors: np.ndarray, hidden: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and of the hidden weights, from the errors of all states."""
    n = hidden.shape[1]
    dh = np.zeros((*steps.shape[1:], n), np.float32)
    d_hidden, d_input = np.zeros_like(hidden), np.empty((*steps.shape, 3 * n), np.float32)
    for t in range(len(steps) - 1, -1, -1):
        h, z, r, c, u = kept[t]
        dh = dh + np.stack((errors[t, :, :n], errors[-1 - t, :, n:]))
        dc = dh * (1 - z) * (1 - c * c)
        d_input[t] = np.concatenate((dh * (h - c) * z * (1 - z), dc * u * r * (1 - r), dc), -1)
        du = d_input[t].copy()
        du[..., 2 * n :] *= r
        d_hidden += h.transpose(0, 2, 1) @ du
        dh = dh * z + du @ hidden.transpose(0, 2, 1)
    d_table, order = np.zeros((512, 3 * n), np.float32), np.argsort(steps, None, kind="stable")
    found, starts = np.unique(steps.ravel()[order], return_index=True)
    d_table[found] = np.add.reduceat(d_input.reshape(-1, 3 * n)[order], starts)
    return d_table, d_hidden


@dataclass
class Model:
    """languages; weights: input table of both directions (bytes to gates), hidden weights, output weights and bias."""

    languages: list[str]
    weights: list[np.ndarray]

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probabilities of each language for every byte. data: (steps, rows)."""
        table, hidden, out, bias = self.weights
        return softmax(run(both_ways(data), table, hidden) @ out + bias)


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in rows of PASSAGE bytes, how many bytes of each row are text, and each text's first row."""
    rows = np.array([-(-len(text) // PASSAGE) for text in texts])
    data = b"".join(text.ljust(n * PASSAGE, b"\0") for text, n in zip(texts, rows.tolist(), strict=True))
    first = np.cumsum(rows) - rows
    used = np.full(int(rows.sum()), PASSAGE)
    used[first + rows - 1] = np.array([len(text) for text in texts]) - (rows - 1) * PASSAGE
    return np.frombuffer(data, np.uint8).reshape(-1, PASSAGE), used, first


def train(texts: list[bytes], labels: list[str], steps: int = 500, batch: int = 192, length: int = 32, seed: int = 1) -> Model:
    """Fit the networks with Adam on random passages of `length` bytes, each language drawn equally often."""
    languages, rng = sorted(set(labels)), np.random.default_rng(seed)
    texts = [text.ljust(length) for text in texts]
    own = [[text for text, label in zip(texts, labels, strict=True) if label == language] for language in languages]
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    weights = [draw(512, 3 * UNITS), draw(2, UNITS, 3 * UNITS), draw(2 * UNITS, len(languages)), draw(len(languages))]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        target = rng.integers(0, len(languages), batch)
        rows = []
        for k in target.tolist():
            text = own[k][rng.integers(len(own[k]))]
            rows.append(np.frombuffer(text, np.uint8, length, int(rng.integers(len(text) - length + 1))))
        data, kept = both_ways(np.stack(rows, 1)), []
        table, hidden, out, bias = weights
        states = run(data, table, hidden, kept)
        errors = softmax(states @ out + bias)
        errors[:, np.arange(batch), target] -= 1
        errors /= length * batch
        gradients = [*run_back(data, errors @ out.T, hidden, kept), states.reshape(-1, 2 * UNITS).T @ errors.reshape(-1, len(languages)), errors.sum((0, 1))]
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, gradients, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Model(languages, weights)


def train_on(labelled: DataFrame, per_language: int = 300) -> Model | None:
    """Train on about `per_language` whole texts of each language of `labelled` (doc_id, text, lang); None if there are none.

    Texts are chosen by a hash of their doc_id, so the sample is the same in every run. Rows without text
    or language are left out.
    """
    rows = labelled.select(F.col("doc_id"), F.col("text").cast("string"), F.col("lang").cast("string")).where("length(text) > 0 and lang is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    # a language's share of texts to take; all of a rare one
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < shares[F.col("lang")])
    sample = sorted((r.lang, r.text) for r in chosen.select("lang", "text").collect())
    return train([text.encode() for _, text in sample], [lang for lang, _ in sample])


def predict(texts: list[str | None], model: Model | None) -> tuple[list[str], list[float]]:
    """The language of each text and its mean probability over the text's bytes."""
    known = [i for i, text in enumerate(texts) if model and text and any(map(str.isalpha, text))]
    languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    if known:
        data, used, first = passages([texts[i].encode() for i in known])
        total = np.empty((len(data), len(model.languages)))
        for start in range(0, len(data), ROWS):
            part = slice(start, start + ROWS)
            inside = np.arange(PASSAGE)[:, None] < used[part]
            total[part] = np.einsum("trl,tr->rl", model.label(data[part].T), inside.astype(np.float32))
        pooled = np.add.reduceat(total, first)
        pooled /= pooled.sum(1, keepdims=True)
        for i, probabilities in zip(known, pooled, strict=True):
            best = int(probabilities.argmax())
            languages[i], scores[i] = model.languages[best], min(1.0, float(probabilities[best]))
    return languages, scores


def identify_languages(documents: DataFrame, model: Model | None) -> DataFrame:
    """Predict the language of every whole text of `documents` (doc_id, text).

    Returns doc_id, lang_pred (a language of the model) and score (0 to 1), one row per document. A null
    text, one without any letter, and any text if there is no model is `und` with score 0. Repeated rows
    each have a row. Other columns are ignored; an empty table gives no rows.
    """

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            languages, scores = predict(batch["text"].to_pylist(), model)
            yield pa.record_batch([batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(identify, SCHEMA)


def keep_identified(documents: DataFrame, model: Model | None, least: float = 0.4) -> DataFrame:
    """`documents` without those whose language can't be told: `und`, or with a score below `least`.

    Without a model, as where no document is labelled, nothing can be told of any language, and all stay.
    """
    if model is None:
        return documents

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            languages, scores = predict(batch["text"].to_pylist(), model)
            told = [language != UNDETERMINED and score >= least for language, score in zip(languages, scores, strict=True)]
            yield batch.filter(pa.array(told, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
