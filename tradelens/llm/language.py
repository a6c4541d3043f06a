"""Language identification by a small bidirectional recurrent network over bytes.

A gated recurrent unit reads each window of a text forwards, another one backwards.  From
both states, every position gets a probability for each language; a document's
probability is their mean over all positions.  The network is trained in numpy by
backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.batches import slices

UNKNOWN = "und"
WINDOW = 64  # bytes that the network reads in one go
AT_ONCE = 1024  # windows
ROWS_PER_LANGUAGE = 600  # most training rows, on average
SNIPPET = 256  # characters taken from each of them, at a place drawn from its whole text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class LanguageModel:
    """Weights by direction (0 forwards, 1 backwards): ``inputs`` for each byte, ``states``
    for the previous state, ``out`` from both states to the languages."""

    languages: list[str]
    inputs: np.ndarray  # (2, 256, 3 * size): update gate, reset gate, candidate
    states: np.ndarray  # (2, size, 3 * size)
    out: np.ndarray  # (2 * size, languages)
    bias: np.ndarray

    def read(self, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The states of both directions at every position of (windows, length) bytes,
        as (length, windows, 2 * size)."""
        count, length = codes.shape
        size = self.states.shape[1]
        table = self.inputs.reshape(512, -1)
        state = np.zeros((2, count, size), np.float32)
        found = np.empty((length, count, 2 * size), np.float32)
        for t in range(length):
            rows = np.stack([codes[:, t], codes[:, length - 1 - t] + np.int32(256)])
            given = table[rows]
            carried = state @ self.states
            gates = _sigmoid(given[..., :2 * size] + carried[..., :2 * size])
            update, reset = gates[..., :size], gates[..., size:]
            new = np.tanh(given[..., 2 * size:] + reset * carried[..., 2 * size:])
            if trace is not None:
                trace.append((rows, state, carried, update, reset, new))
            state = new + update * (state - new)
            found[t, :, :size] = state[0]
            found[length - 1 - t, :, size:] = state[1]
        return found

    def probabilities(self, found: np.ndarray) -> np.ndarray:
        scores = found @ self.out + self.bias
        np.exp(scores, out=scores)
        scores /= scores.sum(-1, keepdims=True)
        return scores

    def label(self, texts: list[bytes]) -> np.ndarray:
        """The mean probability of each language over all positions of each text."""
        windows = np.array([-(-len(t) // WINDOW) for t in texts], dtype=np.int64)
        ends = np.cumsum(windows)
        total = np.zeros((len(texts), len(self.languages)))
        codes = np.frombuffer(b"".join(t.ljust(w * WINDOW, b"\0") for t, w in zip(texts, windows)), np.uint8)
        codes = codes.reshape(-1, WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        for start in range(0, len(codes), AT_ONCE):
            part = codes[start:start + AT_ONCE].astype(np.int32)
            found = self.probabilities(self.read(part))
            found *= (part.T != 0)[..., None]
            np.add.at(total, owner[start:start + AT_ONCE], found.sum(0))
        assert not len(texts) or ends[-1] == len(codes)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def _gradients(model: LanguageModel, codes: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
    trace: list = []
    found = model.read(codes, trace)
    length, count, both = found.shape
    size = both // 2
    error = model.probabilities(found)
    error[:, np.arange(count), wanted] -= 1
    error /= length * count
    out = np.tensordot(found, error, ((0, 1), (0, 1)))
    back = error @ model.out.T
    states = np.zeros_like(model.states)
    given = np.empty((length, 2, count, 3 * size), np.float32)
    later = np.zeros((2, count, size), np.float32)
    for t in range(length - 1, -1, -1):
        rows, state, carried, update, reset, new = trace[t]
        later = later + np.stack([back[t, :, :size], back[length - 1 - t, :, size:]])
        candidate = later * (1 - update) * (1 - new * new)
        gate = later * (state - new) * update * (1 - update)
        let = candidate * carried[..., 2 * size:] * reset * (1 - reset)
        given[t] = np.concatenate([gate, let, candidate], -1)
        carry = np.concatenate([gate, let, candidate * reset], -1)
        states += state.transpose(0, 2, 1) @ carry
        later = later * update + carry @ model.states.transpose(0, 2, 1)
    rows = np.concatenate([step[0].ravel() for step in trace])
    flat = given.reshape(-1, 3 * size)
    inputs = np.stack([np.bincount(rows, flat[:, i], 512) for i in range(3 * size)], -1)
    return [inputs.reshape(model.inputs.shape), states, out, error.sum((0, 1))]


def train(samples: list[tuple[str, bytes]], size: int = 8, steps: int = 500, batch: int = 160, rate: float = 0.02,
          seed: int = 7) -> LanguageModel | None:
    """Fit a network to (language, text) pairs; None without any."""
    samples = sorted((lang, text.ljust(WINDOW, b"\0")) for lang, text in samples if text)
    if not samples:
        return None
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in samples})
    by_language = [[t for lang, t in samples if lang == own] for own in languages]

    def weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5 if shape[-2] < 256 else 0.3, shape).astype(np.float32)

    model = LanguageModel(languages, weights(2, 256, 3 * size), weights(2, size, 3 * size), weights(2 * size, len(languages)),
                          np.zeros(len(languages), np.float32))
    values = [model.inputs, model.states, model.out, model.bias]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        wanted = rng.integers(0, len(languages), batch)
        texts = [by_language[w][rng.integers(len(by_language[w]))] for w in wanted]
        starts = [int(rng.integers(len(t) - WINDOW + 1)) for t in texts]
        codes = np.frombuffer(b"".join(t[s:s + WINDOW] for t, s in zip(texts, starts)), np.uint8).reshape(batch, WINDOW).astype(np.int32)
        speed = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for value, mean, square, gradient in zip(values, means, squares, _gradients(model, codes, wanted)):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            value -= speed * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def train_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE,
             snippet: int = SNIPPET, **options) -> LanguageModel | None:
    """Fit a network to a bounded sample of labelled documents.

    About ``rows_per_language`` rows of each language are drawn, and ``snippet`` characters of each, from
    anywhere in its text.  Rows without text or language are ignored.  Returns None when nothing is left.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL AND length(text) > 0")
    counts = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    draw = F.xxhash64("id", "text")  # so that copies are drawn one by one
    share = F.lit(float(rows_per_language)) / F.col("rows")
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - snippet + 1)).cast("int")
    # The model has weights for each language, so their counts are small, too.  No text is shuffled.
    drawn = rows.join(F.broadcast(counts), "lang").where(F.pmod(draw, F.lit(1_000_000)) < share * 1_000_000).select(
        "lang", F.encode(F.substring("text", place + 1, F.lit(snippet)), "UTF-8").alias("snippet"))
    return train([(row["lang"], bytes(row["snippet"])) for row in drawn.collect()], **options)


def _labels(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            lettered = [i for i, t in enumerate(texts) if model and any(map(str.isalpha, t))]
            found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if lettered:
                shares = model.label([texts[i].encode() for i in lettered])
                scores[lettered] = shares.max(1)
                for i, best in zip(lettered, shares.argmax(1)):
                    found[i] = model.languages[best]
            yield pa.record_batch({"id": batch.column("id"), "lang_pred": pa.array(found), "score": pa.array(scores)})
    return run


def label_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: the id, ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    there is no model.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_labels(model), "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def least_score(held_out: DataFrame, model: LanguageModel | None, quantile: float = 0.005, id_col: str = "doc_id",
                text_col: str = "text", lang_col: str = "lang") -> float:
    """The score, to five places, that all but ``quantile`` of the labelled documents reach.  ``held_out``
    should not have trained the model; all of its documents are read."""
    known = held_out.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    found = label_languages(known, model, id_col, text_col).where(F.col("lang_pred") != UNKNOWN)
    # One row for each rounded score: their number doesn't grow with the documents.
    counts = found.groupBy((F.floor(F.col("score") * 100_000) / 100_000).alias("score")).agg(F.count("*").alias("rows"))
    return counts.agg(F.percentile("score", F.lit(quantile), F.col("rows"))).first()[0] or 0.0


def keep_identified(docs: DataFrame, model: LanguageModel | None, least: float = 0.0, text_col: str = "text") -> DataFrame:
    """The rows whose language can be told, with all their columns: those with a letter and a
    score of ``least`` or more.  Without a model, a letter is enough."""
    label = _labels(model)

    # Only texts go to Python, not whole rows.
    @F.arrow_udf("boolean")
    def identified(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], pa.bool_())
        return pa.array([lang != UNKNOWN and score >= least for found in label([pa.record_batch({"id": texts, "text": texts})]) for lang, score in zip(
            found.column("lang_pred").to_pylist(), found.column("score").to_pylist())], pa.bool_())

    return docs.where(identified(text_col))
