"""A text quality classifier made of a few readable rules.

Shallow trees are grown on statistics of labelled texts. Every path from a
root is a rule, such as "many symbols and few distinct words". A lasso
logistic fit keeps the rules that matter, and these become one Spark column
expression, so scoring a table is a projection over its statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tierflow.llm.logistic import fit_lasso, sigmoid
from tierflow.llm.sampling import bounded_sample
from tierflow.llm.text_arrays import TextBlock, mix64, segment_sums, text_blocks, word_hashes

#: Shares are of bytes or words, as the names say.
STATISTICS = (
    "words", "bytes_per_word", "capitals_per_letter", "digits_per_byte", "symbols_per_byte", "lines_per_word",
    "distinct_per_word", "repeats_per_word", "symbol_words_per_word", "symbol_ends_per_word", "capital_words_per_word",
)
#: Training rows at most; eleven numbers of each pass through the driver.
MOST_TEXTS = 20_000
TREES, DEPTH, LEAST_LEAF = 40, 3, 8


def _byte_class(chosen) -> np.ndarray:
    out = np.zeros(256, bool)
    out[[b for b in range(128) if chosen(chr(b))]] = True
    return out


_CAPITAL = _byte_class(str.isupper)
_LETTER = _byte_class(str.isalpha)
_DIGIT = _byte_class(str.isdigit)
#: ASCII symbols other than the marks of ordinary sentences.
_SYMBOL = _byte_class(lambda c: 0x20 < ord(c) < 0x7F and not c.isalnum() and c not in ".,;:'\"()-?")


def _statistics(block: TextBlock) -> np.ndarray:
    data, ends, words = block.data, block.ends - 1, block.word_counts()
    by_byte = lambda flags: segment_sums(flags[data], block.text_offsets)
    by_word = lambda flags: segment_sums(flags, block.word_offsets)
    hashes, rows = word_hashes(block), block.row_of_word()
    _, first = np.unique(mix64(hashes + rows.astype(np.uint64)), return_index=True)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    size, n = np.maximum(np.diff(block.text_offsets), 1), np.maximum(words, 1)
    letters = np.maximum(by_byte(_LETTER), 1)
    second = data[np.minimum(block.starts + 1, ends)]
    return np.stack(
        [
            words,
            segment_sums(block.ends - block.starts, block.word_offsets) / n,
            by_byte(_CAPITAL) / letters,
            by_byte(_DIGIT) / size,
            by_byte(_SYMBOL) / size,
            segment_sums(data == 0x0A, block.text_offsets) / n,
            np.bincount(rows[first], minlength=block.rows) / n,
            by_word(again) / n,
            by_word(_SYMBOL[data[block.starts]]) / n,
            by_word(_SYMBOL[data[ends]]) / n,
            by_word(_CAPITAL[data[block.starts]] & _CAPITAL[second]) / n,
        ],
        axis=1,
    ).astype(np.float64)


def statistics(text: Column) -> Column:
    """A struct of the ``STATISTICS`` of each whole text, all doubles; NULL and blank texts have zeros."""

    @arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_statistics(block) for block in text_blocks(texts, lower=False)]
        values = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(v)) for v in values.T], list(STATISTICS))

    return measure(text)


@dataclass(frozen=True)
class Condition:
    statistic: int
    above: bool
    border: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        return (values[:, self.statistic] > self.border) == self.above


Rule = tuple[Condition, ...]


@dataclass
class RuleModel:
    rules: list[Rule]
    weights: np.ndarray
    bias: float

    def expression(self, measured: Column) -> Column:
        """The probability of label 1 as a Spark expression over a struct of statistics."""
        total = F.lit(self.bias)
        for rule, weight in zip(self.rules, self.weights):
            fires = F.lit(True)
            for c in rule:
                value = measured[STATISTICS[c.statistic]]
                fires = fires & (value > c.border if c.above else value <= c.border)
            total = total + F.when(fires, float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules in words, the heaviest first."""
        order = np.argsort(-np.abs(self.weights))
        text = lambda c: f"{STATISTICS[c.statistic]} {'>' if c.above else '<='} {c.border:.4g}"
        return [f"{self.weights[i]:+.2f} if " + " and ".join(map(text, self.rules[i])) for i in order]


def _grow_rules(values: np.ndarray, target: np.ndarray, path: Rule, found: set[Rule], pool: np.ndarray) -> np.ndarray:
    """Split rows to fit ``target`` best, add the path of every node to ``found``, and return the fitted values."""
    if path:
        found.add(path)
    fitted = np.full(len(target), target.mean() if len(target) else 0.0)
    if len(path) == DEPTH or len(target) < 2 * LEAST_LEAF:
        return fitted
    best, chosen = 1e-9, None
    for statistic in pool:
        order = np.argsort(values[:, statistic], kind="stable")
        column, sums = values[order, statistic], np.cumsum(target[order])
        left = np.arange(1, len(target))
        gain = sums[:-1] ** 2 / left + (sums[-1] - sums[:-1]) ** 2 / (len(target) - left) - sums[-1] ** 2 / len(target)
        gain[(column[1:] == column[:-1]) | (left < LEAST_LEAF) | (len(target) - left < LEAST_LEAF)] = 0
        at = int(gain.argmax())
        if gain[at] > best:
            best, chosen = gain[at], (int(statistic), float((column[at] + column[at + 1]) / 2))
    if chosen:
        for above in (False, True):
            condition = Condition(chosen[0], above, chosen[1])
            rows = condition.holds(values)
            fitted[rows] = _grow_rules(values[rows], target[rows], (*path, condition), found, pool)
    return fitted


def fit(values: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> RuleModel:
    """Boost shallow trees on parts of the rows, then keep the rules to which the lasso gives a weight."""
    random = np.random.default_rng(11)
    found: set[Rule] = set()
    score = np.zeros(len(labels))
    for _ in range(TREES if 0 < labels.sum() < len(labels) else 0):
        rows = random.choice(len(labels), min(len(labels), max(2 * LEAST_LEAF, len(labels) // 2)), replace=False)
        pool = random.choice(len(STATISTICS), 6, replace=False)
        tree: set[Rule] = set()
        residual = labels - sigmoid(score)
        _grow_rules(values[rows], residual[rows], (), tree, pool)
        found |= tree
        leaves = [r for r in tree if not any(o[: len(r)] == r and len(o) > len(r) for o in tree)]
        for leaf in leaves:
            inside = _fires(leaf, values)
            spread = sigmoid(score[inside])
            score[inside] += 0.3 * residual[inside].sum() / max((spread * (1 - spread)).sum(), 1.0)
    rules = sorted(found, key=repr)
    fires = np.stack([_fires(r, values) for r in rules], axis=1) if rules else np.zeros((len(labels), 0))
    weights, bias = fit_lasso(fires, labels, penalty)
    kept = np.flatnonzero(np.abs(weights) > 1e-3)
    return RuleModel([rules[i] for i in kept], weights[kept], bias)


def _fires(rule: Rule, values: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule])


def train(texts: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int = MOST_TEXTS) -> RuleModel:
    """Learn from texts whose key has a 0 or 1 in ``labels``, at most ``most``, picked by a hash of ``key``.

    Without labels the model gives every text 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    rows = texts.select(key, F.col(text).cast("string").alias("text")).join(F.broadcast(bounded_sample(known, key, most)), key)
    table = rows.select(F.col(key).cast("string").alias("key"), "label", statistics(F.col("text")).alias("s")).select("key", "label", "s.*").toArrow()
    table = table.sort_by([(c, "ascending") for c in table.column_names])  # the same rows in the same order each time
    values = np.stack([table[s].to_numpy() for s in STATISTICS], axis=1) if len(table) else np.zeros((0, len(STATISTICS)))
    return fit(values, table["label"].to_numpy().astype(np.int64))


def quality(text: Column, model: RuleModel) -> Column:
    """The probability that each whole text has quality 1."""
    return model.expression(statistics(text))
