"""Token counts of whole texts by a finite-state transducer compiled from a BPE vocabulary.

The transducer reads the bytes of a piece and adds up the number on each
transition, which is how many tokens more (or fewer, after a merge) the bytes
read so far make. Its states are compiled the first time a text reaches them.

Long texts are read in chunks. Where white space follows another character,
a new piece starts whatever came before, so from there on every entry state
leads to the same exit state. A chunk's state map is therefore its text up to
the first such place, a count, and its text after the last one. Maps are
composed pairwise; the order of composition doesn't matter, only that of the
chunks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tierflow.llm.bpe_tables import MergeTables, WordCache, find_pieces, find_words, first_border, merge_tables, segment_splitter

CHUNK_CHARS = 1 << 16
MOST_STATES = 200_000


class CountTransducer:
    """A deterministic transducer from bytes to token counts.

    A state holds every unfinished token that could still end the encoding:
    its bytes so far, the token before it, and how many tokens precede it
    compared with the count so far.
    """

    def __init__(self, tables: MergeTables):
        self.tables = tables
        self.prefixes = {token[:n] for token in tables.token_id for n in range(1, len(token))}
        self.reset()

    def reset(self) -> None:
        self.items: list[tuple] = []
        self.steps: list[dict[int, tuple[int, int]]] = []
        self.numbers: dict[tuple, int] = {}
        self.start = self._state(((b"", None, 0),))

    def _state(self, items: tuple) -> int:
        number = self.numbers.setdefault(items, len(self.items))
        if number == len(self.items):
            self.items.append(items)
            self.steps.append({})
        return number

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        grown = [(begun + bytes((byte,)), before, count) for begun, before, count in self.items[state]]
        last, added = next(
            (token, count + 1)
            for begun, before, count in grown
            if (token := self.tables.token_id.get(begun)) is not None and (before is None or self.tables.fits(before, token))
        )
        open_items = [(begun, before, count - added) for begun, before, count in grown if begun in self.prefixes]
        step = self.steps[state][byte] = self._state((*open_items, (b"", last, 0))), added
        return step

    def count(self, piece: bytes) -> int:
        if len(self.items) > MOST_STATES:  # memory bound; states are compiled again when needed
            self.reset()
        state, total = self.start, 0
        for byte in piece:
            state, added = self.steps[state].get(byte) or self._compile(state, byte)
            total += added
        return total


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to any entry state. ``tail`` is None if no sure border lies in the chunk."""

    head: str
    count: int = 0
    tail: str | None = None


class TokenCounter:
    def __init__(self, vocabulary: str):
        tables = merge_tables(vocabulary)
        count = CountTransducer(tables).count
        self.known = WordCache(lambda word: sum(count(piece.encode()) for piece in find_pieces(word)))
        self.split = segment_splitter(tables.special)

    def between_borders(self, text: str) -> int:
        """Tokens of a text that starts and ends at a sure border."""
        get = self.known.__getitem__
        return sum(1 if special is not None else sum(map(get, find_words(part))) for part, special in self.split(text))

    def chunk_map(self, chunk: str) -> ChunkMap:
        if (first := first_border(chunk)) is None:
            return ChunkMap(chunk)
        # The last word may go on in the next chunk.
        tail = find_words(chunk, first.start())[-1]
        return ChunkMap(chunk[: first.start()], self.between_borders(chunk[first.start() : len(chunk) - len(tail)]), tail)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.between_borders(a.tail + b.head) + b.count, b.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if len(text) <= chunk_chars:
            return self.between_borders(text)
        maps = [self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[i : i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[2 * len(pairs) :]
        whole = maps[0]
        return self.between_borders(whole.head) + whole.count + self.between_borders(whole.tail or "")


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(text: Column, vocabulary: str) -> Column:
    """The number of tokens of each whole text, without added special tokens.

    ``vocabulary`` is the text of a byte-level BPE tokenizer file. Special
    tokens written out in a text count as one token. NULL and empty texts
    have 0 tokens.
    """

    @arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        count = _counter(vocabulary).count
        return pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    return tokens(text)
