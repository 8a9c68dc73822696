"""Finding benchmark passages in training texts by spaced seeds.

A seed hashes the words at some places of a window and ignores the others, so
a passage is still found if words at ignored places were replaced. Seeds of
the benchmark are looked up at every word of every text. Around a hit, the
words of the benchmark item are compared with the text at the same distance,
and the passage counts if it has a stretch of ``STRETCH`` words of which enough
are the same, whatever share of the item that is, or if the whole item is similar. Within a stretch, the text may
have a few words more or fewer at one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tierflow.llm.text_arrays import TextBlock, mix64, text_blocks, word_hashes

#: Places that count (1) in a window of words. Between them they survive any single replaced word in nine.
MASKS = ("110110100", "101001101", "011100011")
#: Finds the parts before and after an added or missing word, which can be shorter than the masks.
UNBROKEN = "11111"
#: An item with fewer words can't be told from chance within a text. It has to be the whole text.
LEAST_WORDS = 5
#: Items of up to this many words have masks of their own length.
SHORT_WORDS = 12
#: Words that each of those masks looks at.
SHORT_WEIGHT = 4
#: Words that are compared for similarity; of a shorter item, all.
STRETCH = 13
#: Share of a stretch's words that a text must have at the right places.
SIMILARITY = 0.7
#: How many words more or fewer a text may have within a stretch.
SHIFTS = 2
#: Benchmark text that goes to every task at once; a larger benchmark is searched for in several passes.
PASS_BYTES = 16 << 20
_FILTER_BITS = 22


@lru_cache
def short_masks(length: int, similarity: float) -> tuple[str, ...]:
    """Masks over a whole item of ``length`` words. However the words are chosen that a similar text may have
    replaced, one mask ignores them all."""
    weight = min(length, SHORT_WEIGHT)
    replaced = min(int(length * (1 - similarity) + 1e-9), length - weight)
    open_sets = set(combinations(range(length), replaced))
    masks = []
    while open_sets:
        kept = max(combinations(range(length), weight), key=lambda k: sum(not set(k) & set(s) for s in open_sets))
        open_sets = {s for s in open_sets if set(kept) & set(s)}
        masks.append("".join("01"[i in kept] for i in range(length)))
    return tuple(masks)


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed that begins at each word, as far as the window fits."""
    out = np.full(max(len(words) - len(mask) + 1, 0), len(mask), np.uint64)
    for place, counts in enumerate(mask):
        if counts == "1":
            out = (out ^ words[place : place + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
    return mix64(out)


@dataclass
class Passages:
    """Benchmark items ready for lookup; small enough to go to every task."""

    words: np.ndarray
    offsets: np.ndarray
    #: By mask: the sorted seeds, with the item and the place in it that each comes from.
    seeds: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]
    similarity: float

    @staticmethod
    def of(texts: pa.Array, similarity: float = SIMILARITY) -> Passages:
        blocks = list(text_blocks(texts))
        words = np.concatenate([np.zeros(0, np.uint64), *map(word_hashes, blocks)])
        sizes = np.concatenate([np.zeros(0, np.int64), *(b.word_counts() for b in blocks)])
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        found: dict[str, list] = {}
        for item, size in enumerate(sizes.tolist()):
            own = words[offsets[item] : offsets[item + 1]]
            masks = short_masks(size, similarity) if LEAST_WORDS <= size <= SHORT_WORDS else ["1" * size] if 0 < size < LEAST_WORDS else []
            for mask in {*masks, *((*MASKS, UNBROKEN) if size >= len(MASKS[0]) else ())}:
                seeds = _seeds(own, mask)
                found.setdefault(mask, []).append((seeds, np.full(len(seeds), item), np.arange(len(seeds))))
        seeds = {}
        for mask, parts in found.items():
            columns = [np.concatenate(c) for c in zip(*parts)]
            order = np.argsort(columns[0], kind="stable")
            seeds[mask] = tuple(c[order] for c in columns)
        return Passages(words, offsets, seeds, similarity)

    def _hits(self, block: TextBlock, words: np.ndarray) -> np.ndarray:
        """(text, item, word of the block at which the item would begin) of every seed found, each once."""
        found = [np.zeros((0, 3), np.int64)]
        row = block.row_of_word()
        for mask, (seeds, items, places) in self.seeds.items():
            own = _seeds(words, mask)
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[seeds >> np.uint64(64 - _FILTER_BITS)] = True
            at = np.flatnonzero(present[own >> np.uint64(64 - _FILTER_BITS)])
            at = at[row[at] == row[at + len(mask) - 1]]
            if len(mask) < LEAST_WORDS:
                at = at[block.word_counts()[row[at]] == len(mask)]
            first, last = np.searchsorted(seeds, own[at], "left"), np.searchsorted(seeds, own[at], "right")
            times = last - first
            which = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
            found.append(np.stack([np.repeat(row[at], times), items[which], np.repeat(at, times) - places[which]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, first word, words compared, words equal) of every passage found."""
        for block in text_blocks(texts):
            words = word_hashes(block)
            hits = groupby(self._hits(block, words).tolist(), key=lambda hit: hit[:2])
            for (row, item), begins in hits:
                own = self.words[self.offsets[item] : self.offsets[item + 1]]
                text = words[block.word_offsets[row] : block.word_offsets[row + 1]]
                found = (self._passage(own, text, begin - int(block.word_offsets[row])) for *_, begin in begins)
                for first, _, _, _, compared, equal in _distinct([p for p in found if p]):
                    yield block.first_row + row, item, first, compared, equal

    def _passage(self, own: np.ndarray, text: np.ndarray, begin: int) -> tuple[int, int, int, int, int, int] | None:
        """The similar part of an item that would begin at the word ``begin``: its first word and end in the text and
        in the item, words compared, and words equal."""
        size = min(STRETCH, len(own))
        least = self.similarity * size
        straight = _equal(own, text, begin)
        places = begin + np.arange(len(own))
        if straight.sum() >= self.similarity * len(own):
            # Replaced words can be spread so that the whole item is similar, but no stretch is.
            size, least = len(own), self.similarity * len(own)
        if (found := _similar_part(straight, places, size, least)) or size < len(MASKS[0]):
            return found
        for shift in (s for n in range(1, SHIFTS + 1) for s in (n, -n)):
            moved = _equal(own, text, begin + shift)
            if straight.sum() + moved.sum() < least:
                continue
            for before, after, jump in ((straight, moved, shift), (moved, straight, -shift)):
                # Where the text has fewer words, the item's words in between have no partner.
                skip = max(-jump, 0)
                a, b = (np.append(0, np.cumsum(x)) for x in (before, after))
                turn = int(np.argmax(a[: len(a) - skip] + b[-1] - b[skip:]))
                same = np.concatenate([before[:turn], np.zeros(skip, bool), after[turn + skip :]])
                at = places + (0 if before is straight else shift)
                at[turn:] += jump
                if found := _similar_part(same, at, size, least):
                    return found
        return None


def _equal(own: np.ndarray, text: np.ndarray, begin: int) -> np.ndarray:
    """Which words of an item the text has if the item begins at the word ``begin``."""
    out = np.zeros(len(own), bool)
    a, b = max(begin, 0), min(begin + len(own), len(text))
    if a < b:
        out[a - begin : b - begin] = text[a:b] == own[a - begin : b - begin]
    return out


def _similar_part(same: np.ndarray, places: np.ndarray, size: int, least: float) -> tuple[int, int, int, int, int, int] | None:
    """From the first to the last equal word of all stretches in which at least ``least`` words are equal."""
    sums = np.append(0, np.cumsum(same))
    similar = np.flatnonzero(sums[size:] - sums[:-size] >= least)
    if not len(similar):
        return None
    equal = np.flatnonzero(same[similar[0] : similar[-1] + size]) + similar[0]
    first, last = int(equal[0]), int(equal[-1])
    return int(places[first]), int(places[last]) + 1, first, last + 1, last + 1 - first, len(equal)


def _distinct(found: list[tuple[int, int, int, int, int, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Passages of one item in one text, each once: parts that continue each other are joined, and of those that
    share words of the text the one with more equal words stays."""
    out: list = []
    for own in sorted(found):
        if out:
            last = out[-1]
            if own[0] >= last[1] and own[2] >= last[3] and max(own[0] - last[1], own[2] - last[3]) <= SHIFTS:
                out[-1] = (last[0], own[1], last[2], own[3], own[3] - last[2], last[5] + own[5])
                continue
            if own[0] < last[1]:
                out[-1] = max(last, own, key=lambda p: p[5])
                continue
        out.append(own)
    return out


def _passes(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[pa.Array, Passages]]:
    """The benchmark in parts of about ``PASS_BYTES``: item keys and passages."""
    rows = benchmark.where(F.col(text).isNotNull()).select(F.col(item).alias("item"), F.col(text).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PASS_BYTES
    for part in range(parts):
        table = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        yield table["item"].combine_chunks() if len(table) else pa.array([]), Passages.of(table["text"].combine_chunks() if len(table) else pa.array([], pa.string()))


def overlaps(texts: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """Every benchmark passage found in every whole text.

    Returns ``(key, item, first_word, n_words, n_same)``: where the passage begins
    in the text, how many words of the item it spans, and how many are the same. ``key`` and ``item``
    keep their names and types. A passage that occurs twice in a text has two
    rows. NULL and blank texts and items have no overlaps.
    """
    own = texts.select(F.col(key), F.col(text).cast("string"))
    kinds = [own.schema[0].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()]
    schema = f"key {kinds[0]}, item {kinds[1]}, first_word long, n_words long, n_same long"

    def finder(items: pa.Array, passages: Passages):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if found := list(passages.search(batch.column(1))):
                    rows, which, *numbers = (pa.array(c, pa.int64()) for c in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), items.take(which), *numbers], ["key", "item", "first_word", "n_words", "n_same"]
                    )

        return find

    found = None
    for items, passages in _passes(benchmark, item, item_text):
        part = own.mapInArrow(finder(items, passages), schema)
        found = part if found is None else found.unionAll(part)
    return found.withColumnsRenamed({"key": key, "item": item})


def has_overlap(text: Column, benchmark: DataFrame, item: str, item_text: str) -> Column:
    """Whether each whole text holds a benchmark passage. NULL and blank texts hold none."""

    def tester(passages: Passages) -> Column:
        @arrow_udf("boolean")
        def test(texts: pa.Array) -> pa.Array:
            out = np.zeros(len(texts), bool)
            out[[row for row, *_ in passages.search(texts)]] = True
            return pa.array(out)

        return test(text)

    found = F.lit(False)
    for _, passages in _passes(benchmark, item, item_text):
        found = found | tester(passages)
    return found
