"""Scoring texts with a probabilistic suffix tree learned from the corpus.

The next word depends on the longest run of words before it that the tree
holds as a context. What follows a context is smoothed with what follows the
longest shorter one:

    P(word | context) = (count + SMOOTHING * P(word | shorter)) / (observations + SMOOTHING)

and without context it is the word's add-one share of all words. A context
joins the tree if it was observed ``LEAST_SEEN`` times and predicts what
follows it better than the shorter one does, each observation judged by the
others. So the tree grows with the corpus.

The logarithm of a text's probability is a sum over the runs of words in it:
one term for each run that is a context, and one for each that was seen after
a context. The tree is a table of these terms. Those of frequent runs (of each
length, at most ``1 / FREQUENT_SHARE`` can be) go to every task, and all others
reach the texts that need them by a join.

Runs are counted, judged and looked up in several passes, each for its own share of them.
What a pass shuffles or sends to all tasks is freed when its result is stored, so
that the disk never holds the shuffled runs of all passes at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.text_arrays import TextBlock, segment_sums, text_blocks, word_hashes
from tierflow.sources.tables import freed_shuffles, remove_folder, run_folder

#: The word at which texts end and before which they begin. Numbers of words and runs are even.
BOUNDARY = 0
FREQUENT_SHARE = 2.0**-19
#: A context seen less often than its shorter suffix counts for hardly changes the prediction.
LEAST_SEEN = 32
#: How many observations of a context its shorter suffix counts for.
SMOOTHING = 30.0
#: Passes over the texts for each length of runs, and to score them. Powers of two.
COUNT_PASSES = 2
SCORE_PASSES = 4
#: Runs with this share of all words end so many longer runs that these are dealt out by a salt, too.
BUSY_SHARE = 2.0**-12
SALTS = 64
_COUNTS_HELD = 1_500_000
_FILTER_BITS = 27


def _hash_long(values: np.ndarray, seed: np.ndarray | np.uint64) -> np.ndarray:
    """Spark's ``xxhash64`` of 64-bit integers."""
    p1, p2, p3, p4, p5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turn = lambda x, n: (x << np.uint64(n)) | (x >> np.uint64(64 - n))
    with np.errstate(over="ignore"):
        out = (seed + p5 + np.uint64(8)) ^ (turn(values * p2, 31) * p1)
        out = turn(out, 27) * p1 + p4
        out = (out ^ (out >> np.uint64(33))) * p2
        out = (out ^ (out >> np.uint64(29))) * p3
        return out ^ (out >> np.uint64(32))


def _join_runs(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The number of a run of words, from those of the run without its last and without its first word."""
    seed = _hash_long(context.view(np.uint64), np.uint64(42))
    return _hash_long(suffix.view(np.uint64), seed).view(np.int64) & ~np.int64(1)


def _joined(context: str, suffix: str) -> Column:
    return F.xxhash64(context, suffix).bitwiseAND(F.lit(-2))


@dataclass
class Share:
    """The runs of words that one of ``passes`` passes deals with, by the lowest bits of their numbers that vary."""

    number: int
    passes: int

    def has(self, codes: np.ndarray) -> np.ndarray:
        return codes & 2 * (self.passes - 1) == 2 * self.number

    def column(self, code: str) -> Column:
        return F.col(code).bitwiseAND(F.lit(2 * (self.passes - 1))) == 2 * self.number


def _shares(passes: int) -> list[Share]:
    return [Share(number, passes) for number in range(passes)]


@dataclass
class Tokens:
    """The words of a block as numbers, with a boundary before and after each text."""

    words: np.ndarray
    #: Where each text begins, boundary included.
    offsets: np.ndarray
    #: The place of each word in its text; the boundary before it has place 0.
    places: np.ndarray

    def runs(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, numbers, where they end) of all runs of up to ``longest`` words, the first boundary not being one alone."""
        own = self.words
        yield 1, own, self.places > 0
        for length in range(2, longest + 1):
            own = np.append(own[:1], _join_runs(own[:-1], own[1:]))
            yield length, own, self.places >= length - 1


def tokens_of(block: TextBlock) -> Tokens:
    offsets = block.word_offsets + 2 * np.arange(block.rows + 1)
    out = np.full(offsets[-1], BOUNDARY, np.int64)
    out[np.arange(len(block.starts)) + 2 * block.row_of_word() + 1] = word_hashes(block).view(np.int64) & ~np.int64(1)
    return Tokens(out, offsets, np.arange(len(out)) - np.repeat(offsets[:-1], np.diff(offsets)))


def _bit(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)


def _filter(codes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the bits of all ``code``; others pass it by chance."""
    bit = F.shiftrightunsigned("code", 64 - _FILTER_BITS)
    parts = codes.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, int(shiftrightunsigned(code, {64 - _FILTER_BITS}) & 63)))").alias("bits"))
    with freed_shuffles(codes.sparkSession):
        table = parts.toArrow()
    out = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    out[table["at"].to_numpy()] = table["bits"].to_numpy()
    return out.view(np.uint8)


def _passes(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bit = _bit(codes)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sums of the last array for each value of the first; the others go with it."""
    code, *others, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(code)
    code = code[order]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[: len(code)])
    counts = np.add.reduceat(counts[order], first) if len(first) else counts
    return code[first], *(x[order[first]] for x in others), counts


def _counts(texts: Iterable[pa.RecordBatch], runs_of: Callable[[Tokens], tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (number, ..., n) of the runs that ``runs_of`` finds in texts, summed up in bounded memory."""
    parts, held = [], 0
    for batch in texts:
        for block in text_blocks(batch.column(0)):
            code, *others = runs_of(tokens_of(block))
            parts.append(_summed([(code, *others, np.ones(len(code), np.int64))]))
            held += len(parts[-1][0])
            if held > _COUNTS_HELD:
                parts = [_summed(parts)]
                held = len(parts[0][0])
                if held > _COUNTS_HELD // 2:
                    yield parts[0]
                    parts, held = [], 0
    if held:
        yield _summed(parts)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for counts in _counts(batches, lambda tokens: (tokens.words[tokens.places > 0],)):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in counts], ["word", "n"])


def _count_runs(length: int, share: Share, shared: Broadcast):
    """Rows (context, suffix, salt, n) of all runs of ``length`` words whose context passes the filter and whose suffix is in the share.

    ``shared`` has that filter and the shorter runs that end very many. Where one
    of these is the suffix, ``salt`` is 1 to ``SALTS``, by the context, and else 0.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, busy = shared.value

        def runs_of(tokens: Tokens) -> tuple[np.ndarray, ...]:
            *_, (_, shorter, _) = tokens.runs(length - 1)
            ends = np.flatnonzero((tokens.places >= length - 1) & share.has(shorter))
            ends = ends[_passes(contexts, shorter[ends - 1])]
            context, suffix = shorter[ends - 1], shorter[ends]
            return _join_runs(context, suffix), context, suffix

        for _, context, suffix, n in _counts(batches, runs_of):
            salt = np.where(np.isin(suffix, busy), (context >> 1) % SALTS + 1, 0)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (context, suffix, salt, n)], ["context", "suffix", "salt", "n"])

    return count


@dataclass
class SuffixTree:
    """The tree as a table.

    ``terms`` has the rows (code, n, count, term): a run of words, how often it
    was seen, the same if it is a single word and else 0, and what it adds to
    log10 P. A run that is a context and was also seen after one has two rows.
    """

    tokens: int
    words: int
    longest: int
    terms: DataFrame

    @property
    def often(self) -> float:
        return max(FREQUENT_SHARE * self.tokens, 1)


def _contexts(runs: DataFrame) -> DataFrame:
    """The contexts (context, seen) that predict what follows them better than shorter ones.

    Each observation is predicted from all others, so that chance gains nothing.
    """
    judged = F.sum(F.col("n") * F.log((F.col("n") - 1) / F.col("p") + SMOOTHING))
    found = runs.groupBy("context").agg(F.sum("n").alias("seen"), judged.alias("gain"))
    better = F.col("gain") > F.col("seen") * F.log(F.col("seen") - 1 + SMOOTHING)
    return found.where((F.col("seen") >= LEAST_SEEN) & better).select("context", "seen")


def learn(texts: DataFrame, text: str, longest: int = 3) -> SuffixTree:
    """Learn word counts and the tree, with contexts of up to ``longest`` words, from all rows of ``texts``.

    Reads the texts ``COUNT_PASSES`` times for each length. An empty table gives a tree without
    counts, which finds every text equally likely.
    """
    spark = texts.sparkSession
    own = texts.select(F.col(text).cast("string"))

    counted = own.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words, _ = _stored("word-counts", [counted])
    tokens, distinct = (int(x or 0) for x in words.agg(F.sum("n"), F.count("n")).first())
    none = F.lit(0.0)
    terms = [words.select(F.col("word").alias("code"), "n", F.col("n").alias("count"), none.alias("term"))]
    known = words.select(F.col("word").alias("code"), "n", ((F.col("n") + 1) / (tokens + distinct + 1)).alias("p"))
    smoothed = (F.col("n") + SMOOTHING * F.col("p")) / (F.col("seen") + SMOOTHING)
    gained = F.log10(1 + F.col("n") / (SMOOTHING * F.col("p")))
    zero = F.lit(0).cast("long").alias("count")
    for length in range(2, longest + 2):
        filtered = _filter(known.where(F.col("n") >= LEAST_SEEN))
        if not filtered.any():
            break
        busy = F.col("n") >= max(BUSY_SHARE * tokens, 1)
        with _at_hand(spark, (filtered, known.where(busy).select("code").toArrow()["code"].to_numpy())) as shared:
            salts = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(SALTS).cast("long")))
            alone = known.where(~busy).select(F.col("code").alias("suffix"), F.lit(0).cast("long").alias("salt"), "p")
            shorter = alone.unionAll(known.where(busy).select("code", salts, "p"))

            def counted(share: Share) -> DataFrame:
                rows = own.mapInArrow(_count_runs(length, share, shared), "context long, suffix long, salt long, n long")
                # Dealt out like this, rows are summed up and meet their suffixes in one shuffle.
                rows = rows.repartition("suffix", "salt").groupBy("context", "suffix", "salt").agg(F.sum("n").alias("n"))
                return rows.join(shorter.where(share.column("suffix")), ["suffix", "salt"]).select("context", _joined("context", "suffix").alias("code"), "n", "p")

            runs, folder = _stored("runs", map(counted, _shares(COUNT_PASSES)))
        contexts, _ = _stored("contexts", [_contexts(runs)])
        followed = (runs.where(share.column("context")).join(contexts.where(share.column("context")), "context", "left") for share in _shares(COUNT_PASSES))
        # ``p`` is still that of the suffix here: with it and ``seen``, both the run's own and its term can be told.
        followed, _ = _stored("terms", [x.select("code", "n", "p", "seen") for x in followed])
        remove_folder(spark, folder)
        known = followed.select("code", "n", F.coalesce(smoothed, "p").alias("p"))
        terms.append(contexts.select(F.col("context").alias("code"), F.col("seen").alias("n"), zero, F.log10(SMOOTHING / (F.col("seen") + SMOOTHING)).alias("term")))
        terms.append(followed.where(F.col("seen").isNotNull()).select("code", "n", zero, gained.alias("term")))
    return SuffixTree(tokens, distinct, longest, reduce(DataFrame.unionAll, terms))


@contextmanager
def _at_hand(spark: SparkSession, value: tuple) -> Iterator[Broadcast]:
    """Sends a value of bounded size to all tasks, and removes its copies from all disks afterwards."""
    shared = spark.sparkContext.broadcast(value)
    try:
        yield shared
    finally:
        shared.destroy()


def _stored(name: str, parts: Iterable[DataFrame]) -> tuple[DataFrame, str]:
    """Store tables of the same columns as one, each before the next is computed. Returns it and its folder."""
    for number, part in enumerate(parts):
        if not number:
            spark, schema = part.sparkSession, part.schema
            folder = run_folder(spark, name)
        with freed_shuffles(spark):
            part.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder), folder


def _frequent(tree: SuffixTree) -> tuple[np.ndarray, ...]:
    """The terms of frequent runs, one for each: numbers, log10 P as a single word (0: is none), whether it is one, and term."""
    terms = tree.terms.where(F.col("n") >= tree.often).groupBy("code").agg(F.sum("count").alias("count"), F.sum("term").alias("term")).toArrow().sort_by("code")
    count = terms["count"].to_numpy()
    alone = np.where(count > 0, np.log10((count + 1.0) / (tree.tokens + tree.words + 1)), 0.0)
    return terms["code"].to_numpy(), alone, count > 0, terms["term"].to_numpy()


def _score_rows(longest: int, share: Share, shared: Broadcast):
    """Scores texts by one share of the runs. ``shared`` has the frequent ones of these and a filter that all others with terms pass.

    Rows (key, code, times, n_tokens, n_known, log_counts, log_context): one with the sums of each text, whose
    ``times`` is 0, and one for each run in it whose terms are not at hand."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (codes, *values), others = shared.value
        present = np.zeros(1 << _FILTER_BITS - 3, bool)
        present[_bit(codes) >> np.uint64(3)] = True
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                tokens = tokens_of(block)
                row_of = np.repeat(np.arange(block.rows), np.diff(tokens.offsets))
                sums, rare, rows = np.zeros((3, block.rows)), [], []
                for _, runs, valid in tokens.runs(longest + 1):
                    valid = valid & share.has(runs)
                    own, row = runs[valid], row_of[valid]
                    maybe = np.flatnonzero(present[_bit(own) >> np.uint64(3)])
                    at = np.minimum(np.searchsorted(codes, own[maybe]), max(len(codes) - 1, 0))
                    same = codes[at] == own[maybe] if len(codes) else np.zeros(0, bool)
                    at, found = at[same], maybe[same]
                    for total, value in zip(sums, values):
                        total += np.bincount(row[found], value[at], block.rows)
                    left = _passes(others, own)
                    left[found] = False
                    rare.append(own[left])
                    rows.append(row[left])
                rare, row = np.concatenate(rare), np.concatenate(rows)
                order = np.lexsort((rare, row))
                rare, row = rare[order], row[order]
                new = np.ones(len(rare), bool)
                new[1:] = (rare[1:] != rare[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new)
                times = np.diff(np.append(first, len(rare)))

                texts, blank = block.rows, len(first)
                log_counts, n_known, log_context = sums
                # Each text's tokens are counted in the first pass.
                n_tokens = (np.diff(tokens.offsets) - 1) * (share.number == 0)
                columns = [n_tokens, n_known.astype(np.int64), log_counts, log_context]
                # Rows of sums meet nothing in the join: their numbers are odd.
                apart = _join_runs(segment_sums(tokens.words, tokens.offsets), np.arange(texts)) | 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(np.concatenate([np.arange(texts), row[first]]) + block.first_row)),
                        pa.array(np.concatenate([apart, rare[first]])),
                        pa.array(np.concatenate([np.zeros(texts, np.int64), times])),
                        *(pa.array(np.concatenate([x, np.zeros(blank, x.dtype)])) for x in columns),
                    ],
                    ["key", "code", "times", "n_tokens", "n_known", "log_counts", "log_context"],
                )

    return score


def score(texts: DataFrame, key: str, text: str, tree: SuffixTree) -> DataFrame:
    """Score whole texts: one row for each key.

    Returns ``key``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    seen in training), ``base_score`` (log10 probability by add-one word
    counts alone) and ``score`` (by the tree). NULL and blank texts hold just
    their end. Rows that share a key are scored as one text each and added up.
    Reads the texts ``SCORE_PASSES`` times and stores the sums of each pass.
    """
    rows, frequent = texts.select(F.col(key).alias("key"), F.col(text).cast("string")), _frequent(tree)
    scores = run_folder(texts.sparkSession, "scores")
    for share in _shares(SCORE_PASSES):
        rare = tree.terms.where(share.column("code") & (F.col("n") < tree.often)).select("code", "count", "term")
        own = share.has(frequent[0])
        with _at_hand(texts.sparkSession, (tuple(x[own] for x in frequent), _filter(rare))) as shared, freed_shuffles(texts.sparkSession):
            sums = _sums(rows, tree, share, shared, rare)
            sums.write.mode("append").parquet(scores)
    stored = texts.sparkSession.read.schema(sums.schema).parquet(scores)
    whole = stored.groupBy("key").agg(*(F.sum(x).alias(x) for x in ("n_tokens", "n_known", "log_counts", "log_context")))
    base = F.col("log_counts") - (F.col("n_tokens") - F.col("n_known")) * float(np.log10(tree.tokens + tree.words + 1))
    return whole.select(F.col("key").alias(key), "n_tokens", "n_known", base.alias("base_score"), (base + F.col("log_context")).alias("score"))


def _sums(texts: DataFrame, tree: SuffixTree, share: Share, shared: Broadcast, rare: DataFrame) -> DataFrame:
    """What the runs of one share add to the sums of each ``key``."""
    kind = texts.schema["key"].dataType.simpleString()
    rows = texts.mapInArrow(
        _score_rows(tree.longest, share, shared),
        f"key {kind}, code long, times long, n_tokens long, n_known long, log_counts double, log_context double",
    )
    # A run that is a context and follows one meets two rows, each with a term of its own.
    count, term = F.coalesce("count", F.lit(0)), F.coalesce("term", F.lit(0.0))
    return (
        rows.join(rare.hint("shuffle_hash"), "code", "left")
        .groupBy("key")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(count > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("log_counts") + F.when(count > 0, F.col("times") * F.log10((count + 1) / (tree.tokens + tree.words + 1))).otherwise(0)).alias("log_counts"),
            F.sum(F.col("log_context") + F.col("times") * term).alias("log_context"),
        )
    )
