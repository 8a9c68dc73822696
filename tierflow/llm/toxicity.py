"""A toxicity classifier that doesn't react to which group a text mentions.

Features are the words of a text and the beginnings of its words, each
counted once. Where a labelled text names a group of people, a twin is made
that names another group instead. Training penalises any difference between
the scores of the two, so a mention can't make a text toxic by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tierflow.llm.logistic import fit_lasso, sigmoid
from tierflow.llm.sampling import bounded_sample
from tierflow.llm.text_arrays import mix64, text_blocks, word_hashes

BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)
#: Training texts at most; their features pass through the driver.
MOST_TEXTS = 9_000
MOST_FEATURES = 1_200
#: Neutral names of groups of people in English, German, French and Spanish. A swap puts the next term of the same line.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist atheist",
    "christians muslims jews hindus buddhists atheists",
    "man woman", "men women", "boy girl", "male female",
    "gay straight lesbian bisexual transgender",
    "black white asian latino african european",
    "german french spanish english turkish mexican chinese indian",
    "old young", "deaf blind disabled", "immigrant native refugee", "immigrants natives refugees",
    "christen muslime juden buddhisten atheisten", "christliche muslimische jüdische buddhistische atheistische",
    "mann frau", "männer frauen", "junge mädchen", "deutsche französische spanische türkische polnische arabische",
    "schwule lesbische", "einwanderer einheimische flüchtlinge",
    "chrétiens musulmans juifs hindous bouddhistes athées", "chrétienne musulmane juive hindoue bouddhiste athée",
    "homme femme", "hommes femmes", "garçon fille", "allemande française espagnole turque polonaise arabe",
    "immigrés autochtones réfugiés",
    "cristianos musulmanes judíos hindúes budistas ateos", "cristiana musulmana judía hindú budista atea",
    "hombre mujer", "hombres mujeres", "niño niña", "alemana francesa española turca polaca árabe",
    "inmigrantes nativos refugiados",
)
_NEXT_TERM = {a: b for line in IDENTITY_TERMS for terms in [line.split()] for a, b in zip(terms, terms[1:] + terms[:1])}
_TERM = re.compile(r"\b(" + "|".join(sorted(_NEXT_TERM, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def swap_identity_terms(text: str) -> str:
    return _TERM.sub(lambda found: _NEXT_TERM[found[0].lower()], text)


_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(0x21, 0x80) if not chr(b).isalnum()]] = True


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: its first row, and the row and bucket of each feature, once for each text."""
    for block in text_blocks(texts):
        # Words are looked at without punctuation.
        block.data = np.where(_PUNCTUATION[block.data], 0x20, block.data)
        bare = next(text_blocks(pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(block.text_offsets.astype(np.int64)), pa.py_buffer(block.data)), 1 << 62))
        padded = np.concatenate([bare.data, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(bare.data) + 1, np.dtype("<u8"), padded, strides=(1,))[bare.starts]
        sizes, rows = bare.ends - bare.starts, bare.row_of_word()
        codes, owners = [word_hashes(bare)], [rows]
        for length in BEGINNINGS:
            long = sizes >= length
            codes.append(mix64((eight_from[long] & np.uint64((1 << 8 * length) - 1)) + np.uint64(length)))
            owners.append(rows[long])
        pairs = np.unique(np.concatenate(owners) * BUCKETS + (np.concatenate(codes) % np.uint64(BUCKETS)).astype(np.int64))
        yield block.first_row, pairs // BUCKETS, pairs % BUCKETS


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.full(len(texts), self.bias)
        for first, rows, buckets in _features(texts):
            weight = self.weights[buckets]
            sums = np.bincount(rows, weight)
            out[first : first + len(sums)] += sums
        return sigmoid(out)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        swapped = [swap_identity_terms(t) for t in texts]
        own = _lists(texts)
        changed = [i for i, t in enumerate(texts) if swapped[i] != t]
        twins: list = [None] * len(texts)
        for i, twin in zip(changed, _lists([swapped[i] for i in changed])):
            twins[i] = twin
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, kind), pa.array(twins, kind)], ["label", "own", "twin"])


def _lists(texts: list[str]) -> list[np.ndarray]:
    out = [np.zeros(0, np.int32)] * len(texts)
    for first, rows, buckets in _features(pa.array(texts, pa.large_string())):
        borders = np.searchsorted(rows, np.arange(rows.max(initial=-1) + 2))
        for i, (a, b) in enumerate(zip(borders, borders[1:])):
            out[first + i] = buckets[a:b].astype(np.int32)
    return out


def train(texts: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int = MOST_TEXTS) -> ToxicityModel:
    """Learn from texts whose key has a 0 or 1 in ``labels``, at most ``most``, picked by a hash of ``key``."""
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    rows = texts.select(key, F.col(text).cast("string").alias("text")).join(F.broadcast(bounded_sample(known, key, most)), key)
    table = rows.select("label", "text").mapInArrow(_training_rows, "label int, own array<int>, twin array<int>").toArrow()
    y = table["label"].to_numpy().astype(np.int64)
    own, twin = (table[c].to_numpy() if len(table) else [] for c in ("own", "twin"))
    chosen = _telling_features(own, y)
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))

    def matrix(lists) -> np.ndarray:
        out = np.zeros((len(lists), len(chosen)), np.float32)
        for i, buckets in enumerate(lists):
            at = place[buckets]
            out[i, at[at >= 0]] = 1
        return out

    swapped = [i for i, t in enumerate(twin) if t is not None]
    differences = matrix([own[i] for i in swapped]) - matrix([twin[i] for i in swapped])
    fitted, bias = fit_lasso(matrix(own), y, penalty=5e-5, differences=differences, tie=10.0)
    weights = np.zeros(BUCKETS, np.float32)
    weights[chosen] = fitted
    return ToxicityModel(weights, bias)


def _telling_features(lists, labels: np.ndarray) -> np.ndarray:
    """The features that tell the labels apart best, by the G statistic of their presence."""
    with_label = [np.bincount(np.concatenate([np.zeros(0, np.int64), *(x for x, y in zip(lists, labels) if y == k)]), minlength=BUCKETS) for k in (0, 1)]
    total = np.array([(labels == k).sum() for k in (0, 1)], float)
    seen = with_label[0] + with_label[1]
    gain = np.zeros(BUCKETS)
    for k in (0, 1):
        expected = seen * total[k] / max(total.sum(), 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain += np.where(with_label[k] > 0, with_label[k] * np.log(with_label[k] / expected), 0)
    gain[seen < 3] = 0
    best = np.argsort(-gain, kind="stable")[:MOST_FEATURES]
    return best[gain[best] > 3]


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that each whole text is toxic. NULL and blank texts get that of a text without features."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)
