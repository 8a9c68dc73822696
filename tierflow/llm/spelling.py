"""Group spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such an edit changes the letter counts of a word by two at most
(L1 distance): one letter less and another one more. So words are sorted into
k-d trees by their letter counts, one tree for each word length. A search
leaves out every box of a tree that lies further away than that, and only the
words in the remaining boxes are compared letter by letter.

Counts are kept as 64 bits: for each of 32 letters, whether it occurs, and
whether it occurs again. Then the number of differing bits never exceeds the
L1 distance, and a split of a tree asks for one bit. Letters share a bit pair
where their code points agree in the last five bits; that may let a word
through to the comparison but never holds one back.

Spark deals the words out to the boxes of upper trees, which a bounded sample
of words fixes. Each word also goes, as a question, to the boxes that may hold
a near word. Every task builds the lower part of its own tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.sampling import hashed_sample
from tierflow.sources.tables import scratch_root

#: Letters of Western European languages.
LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
BOX_WORDS = 16_384
LEAF_WORDS = 64
SAMPLE_WORDS = 50_000
QUESTIONS_AT_ONCE = 1 << 16
ONE = np.uint64(1)


def letter_runs(text: Column) -> Column:
    """The maximal runs of letters of a text in order, A-Z in lower case. NULL: none."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(LETTER_RUN), F.lit(0)), F.array().cast("array<string>"))


def count_words(words: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """How often each ``word`` occurs: ``(word, n)`` for those of some length that are frequent enough."""
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= least_count)


def letter_matrix(words: list[str]) -> np.ndarray:
    """One row of letters for each word. All words have the same length."""
    joined = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    return joined.reshape(len(words), -1)


def letter_bits(letters: np.ndarray) -> np.ndarray:
    """The letter counts of each word, as 64 bits."""
    once, twice = np.zeros((2, len(letters)), np.uint64)
    for column in letters.T:
        bit = ONE << (column & 31).astype(np.uint64)
        twice |= once & bit
        once |= bit
    return once | twice << np.uint64(32)


@dataclass
class CountTree:
    """A k-d tree over letter counts. Leaf ``i`` holds ``order[begin[i]:end[i]]``."""

    #: Bit that each node asks for (-1: leaf), its two children (leaf: its number twice), and what the way to it fixes.
    nodes: np.ndarray
    fixed: np.ndarray
    values: np.ndarray
    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    @staticmethod
    def build(counts: np.ndarray, leaf_size: int) -> CountTree:
        """Each split asks for the bit that comes closest to halving the node's words."""
        order = np.arange(len(counts))
        nodes, fixed, values, leaves = [[-1, 0, 0]], [0], [0], []
        open_nodes = [(0, 0, len(counts))]
        while open_nodes:
            node, begin, end = open_nodes.pop()
            own = counts[order[begin:end]]
            if end - begin > leaf_size:
                held = np.unpackbits(own[:, None].view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                bit = int(np.abs(2 * held - len(own)).argmin())
                if 0 < held[bit] < len(own):
                    has = (own >> np.uint64(bit) & ONE).astype(bool)
                    order[begin:end] = np.concatenate([order[begin:end][~has], order[begin:end][has]])
                    middle = end - int(held[bit])
                    nodes[node] = [bit, len(nodes), len(nodes) + 1]
                    open_nodes += [(len(nodes), begin, middle), (len(nodes) + 1, middle, end)]
                    nodes += [[-1, 0, 0], [-1, 0, 0]]
                    fixed += [fixed[node] | 1 << bit] * 2
                    values += [values[node], values[node] | 1 << bit]
                    continue
            nodes[node] = [-1, len(leaves), len(leaves)]
            leaves.append((begin, end))
        begin, end = np.array(leaves).T
        return CountTree(np.array(nodes), np.array(fixed, np.uint64), np.array(values, np.uint64), order, begin, end)

    def search(self, counts: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf, with the positions of those ``counts`` that are within ``reach`` of its box."""
        open_nodes = [(0, np.arange(len(counts)))]
        while open_nodes:
            node, asking = open_nodes.pop()
            apart = np.bitwise_count((counts[asking] ^ self.values[node]) & self.fixed[node])
            asking = asking[apart <= reach]
            bit, left, right = self.nodes[node]
            if not len(asking):
                continue
            if bit < 0:
                yield int(left), asking
            else:
                open_nodes += [(left, asking), (right, asking)]

    def home(self, counts: np.ndarray) -> np.ndarray:
        """The leaf whose box holds each of the ``counts``."""
        leaf = np.zeros(len(counts), np.int64)
        for number, inside in self.search(counts, 0):
            leaf[inside] = number
        return leaf


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit turns word ``a[i]`` into ``b[i]``. ``b`` has as many letters or one more."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    end = np.zeros((len(a), 1), bool)
    same_before = np.concatenate([a == b[:, :-1], end], axis=1).argmin(axis=1)
    same_after = np.concatenate([(a == b[:, 1:])[:, ::-1], end], axis=1).argmin(axis=1)
    return same_before + same_after >= a.shape[1]


class Members:
    """Words of one length in a tree, ready to be searched."""

    def __init__(self, letters: np.ndarray):
        self.length, self.counts = letters.shape[1], letter_bits(letters)
        self.tree, self.letters = CountTree.build(self.counts, LEAF_WORDS), letters

    def near(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``letters``, member) of near words. The lengths differ by one at most."""
        counts = letter_bits(letters)
        # A word with a letter more or less is one count away, not two.
        reach = 2 if letters.shape[1] == self.length else 1
        asks, found = [], []
        for leaf, asking in self.tree.search(counts, reach):
            members = self.tree.order[self.tree.begin[leaf] : self.tree.end[leaf]]
            row, column = np.nonzero(np.bitwise_count(counts[asking][:, None] ^ self.counts[members]) <= reach)
            row, column = asking[row], members[column]
            pair = (letters[row], self.letters[column])
            hit = one_edit(*(pair if letters.shape[1] <= self.length else pair[::-1]))
            asks.append(row[hit])
            found.append(column[hit])
        return np.concatenate(asks or [np.zeros(0, int)]), np.concatenate(found or [np.zeros(0, int)])


class Boxes:
    """The upper trees: which boxes the words of each length are dealt out to. Lengths that the sample lacks share box 0."""

    def __init__(self, sample: list[str], words_of_length: dict[int, int]):
        self.lengths = set(words_of_length)
        by_length: dict[int, list[str]] = {}
        for word in sample:
            by_length.setdefault(len(word), []).append(word)
        self.trees, self.first, self.parts, count = {}, {}, {}, 1
        for length, own in sorted(by_length.items()):
            size = max(1, BOX_WORDS * len(own) // words_of_length[length])
            tree = CountTree.build(letter_bits(letter_matrix(own)), size)
            # Words with the same counts can't be split by them: their box has several parts.
            parts = -(-(tree.end - tree.begin) // size)
            self.trees[length], self.parts[length] = tree, parts
            self.first[length] = count + np.cumsum(parts) - parts
            count += int(parts.sum())

    def deal(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(word, box, member)``: the box where each word belongs, and the others where it may find near words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            letters = letter_matrix(list(words[own]))
            counts = letter_bits(letters)
            spread = (letters * np.arange(1, length + 1, dtype=np.int64) ** 2).sum(axis=1)
            near_lengths = self.lengths & {length - 1, length, length + 1}
            if near_lengths - set(self.trees):
                yield own, np.zeros(len(own), np.int64), np.full(len(own), length not in self.trees)
            for other in near_lengths & set(self.trees):
                tree, first, parts = self.trees[other], self.first[other], self.parts[other]
                home = tree.home(counts) if other == length else np.full(len(own), -1)
                for leaf, asking in tree.search(counts, 2 if other == length else 1):
                    for part in range(parts[leaf]):
                        belongs = (home[asking] == leaf) & (spread[asking] % parts[leaf] == part)
                        yield own[asking], np.full(len(asking), first[leaf] + part), belongs


def _best_near(words: np.ndarray, n: np.ndarray, member: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each word of a box: how many members are near, and the most frequent of them (ties: the first in order)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[member]):
        held = np.flatnonzero(member & (lengths == length))
        letters = letter_matrix(list(words[held]))
        best_first = np.lexsort((*letters.T[::-1], -n[held]))
        held, members = held[best_first], Members(letters[best_first])
        for other in (length - 1, length, length + 1):
            asking = np.flatnonzero(lengths == other)
            for start in range(0, len(asking), QUESTIONS_AT_ONCE):
                own = asking[start : start + QUESTIONS_AT_ONCE]
                asks, found = members.near(letter_matrix(list(words[own])))
                if not len(asks):
                    continue
                order = np.lexsort((found, asks))
                asks, found = asks[order], found[order]
                first = np.flatnonzero(np.append(True, asks[1:] != asks[:-1]))
                best = held[found[first]]
                columns = [pa.array(words[own[asks[first]]], pa.string()), pa.array(np.diff(np.append(first, len(asks)))), pa.array(n[best]), pa.array(words[best], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "near_n", "near"])


def near_words(counted: DataFrame) -> DataFrame:
    """``(word, n_near, form_n, form)`` for each of the distinct words ``(word, n)`` that has near words.

    ``n_near`` counts them; ``form`` is the most frequent, the first in
    code-point order if there are several. ``counted`` is read three times.
    """
    lengths = {r.length: r["count"] for r in counted.groupBy(F.char_length("word").alias("length")).count().collect()}
    sample = [r.word for r in hashed_sample(counted.select("word"), "word", SAMPLE_WORDS, sum(lengths.values())).collect()]
    boxes = Boxes(sample, lengths)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
            for own, box, member in boxes.deal(words):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(box), pa.array(words[own], pa.string()), pa.array(n[own]), pa.array(member)], ["box", "word", "n", "member"]
                )

    def search(box: pa.Table) -> pa.Table:
        found = _best_near(box["word"].to_numpy(), box["n"].to_numpy(), box["member"].to_numpy())
        schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])
        return pa.Table.from_batches(found, schema)

    dealt = counted.select("word", "n").mapInArrow(deal, "box long, word string, n long, member boolean")
    found = dealt.groupBy("box").applyInArrow(search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return merged.select("word", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.near").alias("form"))


def follow(links: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of ``(word, form)`` links from each word ends. Chains must not be circular.

    Every round doubles the length of the followed part.
    """
    spark: SparkSession = links.sparkSession
    scratch_root(spark)
    roots = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = longer.checkpoint()
        roots = longer.drop("moved")
        if not longer.where("moved").take(1):
            return roots


def spelling_variants(counted: DataFrame, dominance: float = 2.0) -> DataFrame:
    """The usual spelling of each of the distinct words ``(word, n)``.

    ``form`` is the most frequent near word if it is at least ``dominance``
    times (above 1) as frequent, else NULL, and ``form_n`` its frequency.
    ``root`` is the end of the chain of forms, the word itself if it has none.
    ``n_near`` is the number of near words. An empty table gives an empty one.
    """
    scratch_root(counted.sparkSession)
    counted = counted.select("word", "n").checkpoint()
    joined = counted.join(near_words(counted), "word", "left")
    usual = F.col("form_n") >= dominance * F.col("n")
    chosen = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = follow(chosen.where(F.col("form").isNotNull()))
    whole = chosen.join(roots, "word", "left")
    return whole.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
