"""Find secrets in texts with regular expressions and a trigram index.

Most texts hold no secret, so most of the work of trying every rule on every
text is wasted. Each rule's expression is turned into a Boolean query: the
three-byte sequences (trigrams) that every match must contain. Each block of
texts gets an inverted index, from each trigram that some rule asks for to the
texts that hold it. Intersecting these lists leaves few texts, and only there
does the expression run, over the whole text. A rule that demands no trigram,
such as a run of hexadecimal digits, runs on every text.

The index folds A-Z to a-z and works on UTF-8 bytes, so it may keep a text too
many but never loses one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tierflow.llm.text_arrays import text_bytes

INDEX_BYTES = 1 << 20
#: A rule's strings are spelt out up to this many at a time.
MOST_STRINGS = 64

#: Alternatives of a query; each is a set of trigrams that must all occur. One empty set: any text may match.
Query = frozenset[frozenset[bytes]]
ANY_TEXT: Query = frozenset([frozenset()])


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters. Letter case counts for ASCII letters only."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    ignore_case: bool = False

    def compile(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


#: Assigned passwords and keys, cloud access keys and long hexadecimal digests.
COMMON_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=8, ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Formats that their issuers document: private keys, signed web tokens, code-hosting and chat tokens, logins in addresses.
ISSUED_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[^-]+-----END (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("login", r"[a-z]{2,10}://[^\s:/@]{1,64}:[^\s:/@]{3,64}@[A-Za-z0-9.-]+"),
)


def _fewest(query: Iterable[frozenset[bytes]]) -> Query:
    """Without alternatives that demand more than another one."""
    query = set(query)
    return frozenset(a for a in query if not any(b < a for b in query))


def _both(a: Query, b: Query) -> Query:
    """What satisfies ``a`` and ``b``. Where that would get long, the one with fewer alternatives must do."""
    if len(a) * len(b) > MOST_STRINGS:
        return min((q for q in (a, b) if q != ANY_TEXT), key=len, default=ANY_TEXT)
    return _fewest(x | y for x in a for y in b)


def _holding(strings: Iterable[bytes]) -> Query:
    """Texts that hold one of the strings."""
    return _fewest(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _joined(a: set[bytes] | None, b: set[bytes] | None) -> set[bytes] | None:
    if a is None or b is None or len(a) * len(b) > MOST_STRINGS:
        return None
    return {x + y for x in a for y in b}


def _character(code: int) -> set[bytes]:
    return {bytes(chr(code), "utf-8").lower()}


def _strings(node) -> set[bytes] | None:
    """All strings that a part of an expression matches, folded to lower case; None if there are too many."""
    kind, value = node
    if kind is sre.LITERAL:
        return _character(value)
    if kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
        return set().union(*(_character(v) for _, v in value))
    if kind in (sre.AT, sre.ASSERT, sre.ASSERT_NOT):
        return {b""}
    if kind in (sre.SUBPATTERN, sre.ATOMIC_GROUP):
        return _sequence_strings(value[-1] if kind is sre.SUBPATTERN else value)
    if kind is sre.BRANCH:
        parts = [_sequence_strings(part) for part in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT):
        least, most, part = value
        if most <= 4:
            once = _sequence_strings(part)
            counts = [reduce(_joined, [once] * n, {b""}) for n in range(least, most + 1)]
            return None if None in counts else set().union(*counts)
    return None


def _sequence_strings(nodes) -> set[bytes] | None:
    return reduce(_joined, map(_strings, nodes), {b""})


def _demands(node) -> Query:
    """A query that holds for every match of a part whose strings can't be listed."""
    kind, value = node
    if kind in (sre.SUBPATTERN, sre.ATOMIC_GROUP):
        return _sequence_query(value[-1] if kind is sre.SUBPATTERN else value)
    if kind is sre.BRANCH:
        return _fewest(alternative for part in value[1] for alternative in _sequence_query(part))
    if kind in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT) and value[0]:
        return _sequence_query(value[2])
    return ANY_TEXT


def _sequence_query(nodes) -> Query:
    query, run = ANY_TEXT, {b""}
    for node in nodes:
        strings = _strings(node)
        longer = _joined(run, strings)
        if longer is None:
            query = _both(_both(query, _holding(run)), ANY_TEXT if strings else _demands(node))
            run = strings or {b""}
        else:
            run = longer
    return _both(query, _holding(run))


def trigram_query(pattern: str) -> Query:
    """The trigrams that any match of ``pattern`` contains, in lower case: one of the alternatives, with all of its trigrams."""
    return _sequence_query(sre_parser.parse(pattern, re.ASCII))


class TrigramIndex:
    """For each of the trigrams ``asked``, the texts of a block that hold it."""

    def __init__(self, asked: Sequence[bytes]):
        self.asked = sorted(asked)
        self.codes = np.array([int.from_bytes(t, "big") for t in self.asked], np.int64)
        # Two bytes rule out almost every place before the third is looked at.
        self.opens = np.zeros(1 << 16, bool)
        self.opens[self.codes >> 8] = True

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> dict[bytes, np.ndarray]:
        """Sorted text numbers for each trigram. A trigram may also lie across the border of two texts."""
        if len(data) < 3 or not self.asked:
            return {}
        low = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint16)
        places = np.flatnonzero(self.opens[low[:-2] << 8 | low[1:-1]])
        codes = (low[places].astype(np.int64) << 16) | (low[places + 1].astype(np.int64) << 8) | low[places + 2]
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        held = self.codes[at] == codes
        rows = np.searchsorted(offsets, places[held], "right") - 1
        pairs = np.unique(at[held] * len(offsets) + rows)
        borders = np.searchsorted(pairs, np.arange(len(self.asked) + 1) * len(offsets))
        return {t: pairs[borders[i] : borders[i + 1]] - i * len(offsets) for i, t in enumerate(self.asked)}


class Scanner:
    """Finds the matches of all rules in blocks of texts."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = [(number, rule, rule.compile(), trigram_query(rule.pattern)) for number, rule in enumerate(rules)]
        self.index = TrigramIndex({t for *_, query in self.rules for alternative in query for t in alternative})

    def candidates(self, query: Query, postings: dict[bytes, np.ndarray], texts: int) -> np.ndarray:
        """Texts that satisfy a query."""
        if query == ANY_TEXT:
            return np.arange(texts)
        if not postings:
            return np.zeros(0, np.int64)
        lists = [reduce(lambda a, b: np.intersect1d(a, b, True), sorted((postings[t] for t in all_of), key=len)) for all_of in query]
        return np.unique(np.concatenate(lists))

    def spans(self, texts: pa.Array) -> list[list[dict]]:
        """The matches in each text, by start and then by rule."""
        data, offsets = text_bytes(texts)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + INDEX_BYTES, "right")) - 1)
            block = texts[first:last].to_pylist()
            postings = self.index.postings(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            for number, rule, pattern, query in self.rules:
                for row in self.candidates(query, postings, last - first):
                    for match in pattern.finditer(block[row] or ""):
                        if len(match[rule.group]) >= rule.least:
                            found[first + row].append({"start": match.start(), "rule": number, "end": match.end(), "kind": rule.kind})
            first = last
        for spans in found:
            spans.sort(key=lambda span: (span["start"], span["rule"]))
        return found


@lru_cache(maxsize=4)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("rule", pa.int32()), ("end", pa.int64()), ("kind", pa.string())]))


def find_secrets(text: Column, rules: Sequence[Rule] = COMMON_RULES + ISSUED_RULES) -> Column:
    """The secrets of each whole text: an array of ``(start, rule, end, kind)``, by start and then by rule.

    Places are code points from 0, the end exclusive. Matches of one rule don't
    overlap; those of different rules may. NULL and empty texts have none.
    """
    rules = tuple(rules)

    @arrow_udf("array<struct<start: bigint, rule: int, end: bigint, kind: string>>")
    def secrets(texts: pa.Array) -> pa.Array:
        return pa.array(_scanner(rules).spans(texts), SPANS)

    return secrets(text)
