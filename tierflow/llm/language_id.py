"""Language identification by averaged embeddings of hashed subwords.

A text's subwords are all runs of three bytes. Each hashes to a bucket with
an embedding; their mean goes through a linear softmax layer. Both are
trained by stochastic gradient descent. A part of the training rows sets a
temperature, which makes the probabilities match how often predictions are
right, and the confidence below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tierflow.llm.sampling import bounded_sample
from tierflow.llm.text_arrays import segment_sums, text_blocks

UNKNOWN = "und"
BUCKETS = 1 << 14
SIZE = 16
RUN = 3
#: Training texts at most. Enough for some dozens of languages; more change the result little.
MOST_TEXTS = 6_000


class NothingToLearnError(ValueError):
    """No row has both a language and a text with letters."""


def _buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: its first row, the bucket of every subword, and the offsets of its texts."""
    for block in text_blocks(texts):
        data = np.where(block.data < 0x21, 0x20, block.data).astype(np.uint32)
        runs = np.maximum(np.diff(block.text_offsets) - (RUN - 1), 0)
        inside = np.ones(len(data), bool)
        for back in range(1, RUN):
            inside[np.maximum(block.text_offsets[1:] - back, block.text_offsets[:-1])[np.diff(block.text_offsets) > 0]] = False
        code = data.copy()
        for i in range(1, RUN):
            code[:-i] |= data[i:] << np.uint32(8 * i)
        yield block.first_row, ((code[inside] * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64), np.concatenate([[0], np.cumsum(runs)])


@dataclass
class LanguageModel:
    languages: list[str]
    #: What each bucket adds to the score of each language: its embedding times the output layer.
    scores: np.ndarray
    bias: np.ndarray
    least_confidence: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), len(self.languages)))
        for row, buckets, offsets in _buckets(texts):
            sums = segment_sums(self.scores[buckets], offsets)
            out[row : row + len(sums)] = sums / np.maximum(np.diff(offsets), 1)[:, None]
        return _softmax(out + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's buckets and the share of its subwords in each."""
    for batch in batches:
        buckets, shares = [], []
        for _, found, offsets in _buckets(batch.column(1)):
            for a, b in zip(offsets, offsets[1:]):
                own, times = np.unique(found[a:b], return_counts=True)
                buckets.append(own.astype(np.int32))
                shares.append((times / max(b - a, 1)).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["label", "buckets", "shares"]
        )


def train(texts: DataFrame, key: str, text: str, language: str, most: int = MOST_TEXTS, epochs: int = 12) -> LanguageModel:
    """Learn from rows with a language and a text, at most ``most`` of them, picked by a hash of ``key``.

    Raises NothingToLearnError if there is none.
    """
    usable = texts.where(F.col(language).isNotNull() & F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    picked = bounded_sample(texts.where(F.col(language).isNotNull()).select(key), key, most)
    rows = usable.join(F.broadcast(picked), key, "left_semi").select(F.col(language).cast("string"), F.col(text).cast("string"))
    table = rows.mapInArrow(_profiles, "label string, buckets array<int>, shares array<float>").toArrow()
    if not len(table):
        raise NothingToLearnError("no text with a language to learn from")
    labels = np.array(table["label"].to_pylist())
    languages, target = np.unique(labels, return_inverse=True)
    # Row order depends on scheduling, and the result must not.
    shares = [np.asarray(s) for s in table["shares"].to_numpy()]
    buckets = [np.asarray(b) for b in table["buckets"].to_numpy()]
    order = np.lexsort((list(map(len, buckets)), [float(np.dot(b, s)) for b, s in zip(buckets, shares)], target))
    random = np.random.default_rng(7)
    order = random.permutation(order)
    held, learned = order[: len(order) // 5], order[len(order) // 5 :]

    embedding = random.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    output = np.zeros((SIZE, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)

    def dense(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), BUCKETS), np.float32)
        for i, row in enumerate(rows):
            out[i, buckets[row]] = shares[row]
        return out

    for epoch in range(epochs):
        rate = 1.0 - epoch / epochs
        for rows in np.array_split(random.permutation(learned), max(1, len(learned) // 32)):
            x = dense(rows)
            mean = x @ embedding
            error = _softmax(mean @ output + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = error @ output.T
            output -= rate * 10 * mean.T @ error
            bias -= rate * error.sum(axis=0)
            embedding -= rate * 200 * x.T @ back
    scores = embedding @ output
    return _calibrated(languages.tolist(), scores, bias, [(dense(held[i : i + 64]) @ scores) for i in range(0, len(held), 64)], target[held])


def _calibrated(languages: list[str], scores: np.ndarray, bias: np.ndarray, held: list[np.ndarray], target: np.ndarray) -> LanguageModel:
    """Choose the temperature by held-out log loss, and reject what is less sure than all but 1 in 1000 right answers."""
    if not held:
        return LanguageModel(languages, scores, bias, 0.0)
    raw = np.concatenate(held) + bias
    rows = np.arange(len(raw))
    factor = min(np.geomspace(0.1, 10, 41), key=lambda f: -np.log(_softmax(f * raw)[rows, target] + 1e-9).mean())
    sure = _softmax(factor * raw)
    right = sure.argmax(axis=1) == target
    least = float(np.quantile(sure.max(axis=1)[right], 0.001)) if right.any() else 0.0
    return LanguageModel(languages, (factor * scores).astype(np.float32), factor * bias, min(least, 0.5))


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct for each whole text: ``language``, ``confidence`` (0 to 1) and ``accepted``.

    A text that is NULL or has no letter is ``und`` with confidence 0 and not
    accepted. Other texts get the likeliest language, accepted or not.
    """
    schema = "language string, confidence double, accepted boolean"

    @arrow_udf(schema)
    def predict(texts: pa.Array) -> pa.Array:
        sure = model.probabilities(texts)
        best = sure.argmax(axis=1)
        confidence = sure[np.arange(len(sure)), best]
        return pa.StructArray.from_arrays(
            [pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(confidence), pa.array(confidence >= model.least_confidence)],
            ["language", "confidence", "accepted"],
        )

    nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)
