"""Byte-level BPE vocabularies: token bytes, merge order and which tokens may stand side by side.

Reads the JSON file of a public byte-level BPE tokenizer. Encoding a text
means: cut out the special tokens, split the rest into pieces (words with
their leading space, numbers, symbols, white space), then merge the bytes of
each piece in the order of the merge list. Merging never has to be replayed:
a token sequence is the encoding of its bytes exactly when each pair of
neighbours is, and ``MergeTables.fits`` answers that for a pair.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import regex

#: The published split pattern of this tokenizer family.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = float("inf")


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file. Its size is that of the vocabulary, so it can travel with a function."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_of_letter() -> dict[str, int]:
    """The file writes each byte as one letter: visible Latin-1 characters as themselves, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class MergeTables:
    """Lookup tables of one vocabulary."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
            raise ValueError("only byte-level BPE vocabularies without an added leading space are supported")
        if spec.get("normalizer") or model.get("ignore_merges") or not splitter.get("use_regex", True):
            raise ValueError("vocabularies with a normalizer, ignored merges or another split pattern are not supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take in white space or need word edges are not supported")
        letters, ids = _byte_of_letter(), model["vocab"]
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(map(letters.__getitem__, token))
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        #: The time at which a pair merges, and what each merged token consists of.
        self.merge_time: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for time, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.merge_time[pair] = time
            self._parts[ids[left + right]] = (*pair, time)
        self._edges: tuple[dict[int, list], dict[int, list]] = ({}, {})
        self._fits: dict[tuple[int, int], bool] = {}
        single = {i for i in ids.values() if len(self.token_bytes[i]) == 1}
        #: Tokens that merging can produce, by their bytes.
        self.token_id = {self.token_bytes[i]: i for i in sorted(single | self._parts.keys()) if self._reachable(i)}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one edge of ``token`` while it is built, each with the time at which it is used up."""
        known = self._edges[side].get(token)
        if known is None:
            known, at, until = [], token, _NEVER
            while True:
                known.append((at, until))
                if at not in self._parts:
                    break
                until = self._parts[at][2]
                at = self._parts[at][side]
            self._edges[side][token] = known
        return known

    def _crossing_time(self, left: int, right: int) -> float:
        """When the first merge across the border of two tokens would happen, if both are built at the same time."""
        first = _NEVER
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                time = self.merge_time.get((a, b), _NEVER)
                # Equal pairs merge from the left, so a tie goes to what stands further left.
                if time < a_until and time <= b_until and time < first:
                    first = time
        return first

    def _reachable(self, token: int) -> bool:
        if token not in self._parts:
            return True
        left, right, time = self._parts[token]
        return self._crossing_time(left, right) == time

    def fits(self, left: int, right: int) -> bool:
        """Whether the joined bytes of two tokens encode to just these two tokens."""
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) > 1_000_000:  # memory bound; answers are worked out again
                self._fits.clear()
            known = self._fits[left, right] = self._crossing_time(left, right) == _NEVER
        return known


@lru_cache(maxsize=2)
def merge_tables(vocabulary: str) -> MergeTables:
    """The tables of a vocabulary, built once in each process."""
    return MergeTables(vocabulary)


def segment_splitter(special: dict[str, int]) -> Callable[[str], list[tuple[str, int | None]]]:
    """A function that cuts a text at special tokens: (text, None) or (special token, its id)."""
    border = re.compile("(" + "|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)) + ")")

    def split(text: str) -> list[tuple[str, int | None]]:
        if not any(s in text for s in special):
            return [(text, None)]
        return [(part, special.get(part)) for part in border.split(text) if part]

    return split


find_pieces = regex.compile(PIECE_PATTERN).findall

#: The characters that the split pattern takes as white space.
_SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Where white space follows another character, a new piece starts whatever stands before. Words with the
#: white space before them can therefore be encoded one by one, which is quicker than to split into pieces first.
find_words = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+").findall
first_border = re.compile(f"(?<=[^{_SPACES}])(?=[{_SPACES}])").search


class WordCache(dict):
    """Remembers what ``work`` gives for a word.

    Holds at most ``most`` new words and as many older ones. When the new ones are full, they
    become the older ones; an older word that comes again counts as new. So frequent words stay.
    """

    def __init__(self, work: Callable, most: int = 200_000):
        super().__init__()
        self.work, self.most, self.older = work, most, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.work(word)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value
