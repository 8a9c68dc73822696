"""Byte-level BPE encoding by backtracking, and decoding by an offset table.

An Aho-Corasick automaton finds the longest token that starts at each byte
of a piece. The encoder takes the longest token that may follow the one
before it; where none does, it gives up the last token and tries the next
shorter one in its place. A place that failed once isn't tried again, so the
work grows with the length of the piece and no merge is replayed.

For decoding, the bytes of all tokens lie in one array, and a table of
offsets says where each begins.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tierflow.llm.bpe_tables import MergeTables, WordCache, find_pieces, find_words, merge_tables, segment_splitter


class Encoder:
    def __init__(self, vocabulary: str):
        self.tables = tables = merge_tables(vocabulary)
        self.tokens = ahocorasick.Automaton()
        for token, number in tables.token_id.items():
            self.tokens.add_word(token.decode("latin-1"), (len(token), number))
        self.tokens.make_automaton()
        self.shorter = _shorter_tokens(tables)
        self.sizes = list(map(len, tables.token_bytes))
        self.split = segment_splitter(tables.special)
        self.known = WordCache(self._encode_word)

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.tables.token_id.get(piece)
        if whole is not None:
            return [whole]
        longest: list[int] = [-1] * len(piece)
        for end, (length, number) in self.tokens.iter(piece.decode("latin-1")):
            # Matches come by their end, so a later one from the same start is longer.
            longest[end + 1 - length] = number
        fits, shorter, sizes = self.tables.fits, self.shorter, self.sizes
        failed = bytearray(len(piece) + 1)
        chosen: list[int] = []
        at, token = 0, longest[0]
        while at < len(piece):
            while token >= 0:
                after = at + sizes[token]
                if not failed[after] and (not chosen or fits(chosen[-1], token)):
                    break
                token = shorter[token]
            if token >= 0:
                chosen.append(token)
                at, token = after, longest[after] if after < len(piece) else -1
            else:
                failed[at] = 1
                given_up = chosen.pop()
                at -= sizes[given_up]
                token = shorter[given_up]
        return chosen

    def _encode_word(self, word: str) -> bytes:
        return array("i", [t for piece in find_pieces(word) for t in self.encode_piece(piece.encode())]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        get = self.known.__getitem__
        parts = [
            np.int32(special).tobytes() if special is not None else b"".join(map(get, find_words(part)))
            for part, special in self.split(text)
        ]
        return np.frombuffer(b"".join(parts), np.int32)


def _shorter_tokens(tables: MergeTables) -> list[int]:
    """For each token the longest other token that it begins with, or -1."""
    shorter = [-1] * len(tables.token_bytes)
    for token, number in tables.token_id.items():
        shorter[number] = next((i for n in range(len(token) - 1, 0, -1) if (i := tables.token_id.get(token[:n])) is not None), -1)
    return shorter


class Decoder:
    def __init__(self, vocabulary: str):
        token_bytes = merge_tables(vocabulary).token_bytes
        self.letters = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.offsets = np.cumsum([0, *map(len, token_bytes)])

    def decode(self, ids: np.ndarray) -> str:
        if not len(ids):
            return ""
        begin = self.offsets[ids]
        sizes = self.offsets[ids + 1] - begin
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(begin - ends + sizes, sizes)
        return self.letters[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


@lru_cache(maxsize=2)
def _decoder(vocabulary: str) -> Decoder:
    return Decoder(vocabulary)


def _encoded(texts: pa.Array, vocabulary: str) -> pa.ListArray:
    encoder = _encoder(vocabulary)
    ids = [encoder.encode(t.as_py() or "") for t in texts]
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids) if ids else np.zeros(0, np.int32))


def _decoded(ids: pa.ListArray, vocabulary: str) -> pa.Array:
    decoder = _decoder(vocabulary)
    return pa.array([decoder.decode(a.values.to_numpy()) if a.is_valid else None for a in ids], pa.string())


def encode(text: Column, vocabulary: str) -> Column:
    """The token ids of each whole text as an array of int, without added special tokens.

    ``vocabulary`` is the text of a byte-level BPE tokenizer file. Special
    tokens written out in a text become their own id. NULL and empty texts
    give an empty array.
    """
    return arrow_udf(lambda texts: _encoded(texts, vocabulary), "array<int>")(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of each array of token ids; NULL gives NULL, bytes that are not UTF-8 become U+FFFD."""
    return arrow_udf(lambda arrays: _decoded(arrays, vocabulary), "string")(ids)


def round_trip(text: Column, vocabulary: str) -> Column:
    """A struct of ``ids`` as from ``encode`` and ``text`` as ``decode`` restores it from them.

    For checked encodings: ``decode(encode(text))`` beside ``encode(text)``
    would encode every text twice.
    """

    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, vocabulary)
        return pa.StructArray.from_arrays([ids, _decoded(ids, vocabulary)], ["ids", "text"])

    return arrow_udf(both, "ids array<int>, text string")(text)
