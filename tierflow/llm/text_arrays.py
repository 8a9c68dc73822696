"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Executor tasks receive texts as Arrow arrays. The functions here find every
word of a whole block of texts with a few array passes, without a Python
loop over words or rows. A word is a run of bytes other than the space and
the control characters tab to carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: ``_KEEP[n]`` keeps the first ``n`` bytes of a little-endian 64-bit value.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass
class TextBlock:
    """The bytes and words of consecutive texts. Word ``i`` is ``data[starts[i]:ends[i]]``."""

    first_row: int
    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Words of text ``t``: from ``word_offsets[t]`` to ``word_offsets[t + 1]``.
    word_offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.text_offsets) - 1

    def word_counts(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.word_counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string array and the offsets of its texts; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, lower: bool = True) -> Iterator[TextBlock]:
    """Split texts into blocks of about ``block_bytes`` and find their words.

    Texts are never cut: one longer than the limit is a block of its own.
    """
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        own = offsets[row : stop + 1] - offsets[row]
        part = data[offsets[row] : offsets[stop]]
        yield _find_words(row, _LOWER[part] if lower else part, own)
        row = stop


def _find_words(first_row: int, data: np.ndarray, offsets: np.ndarray) -> TextBlock:
    inside = ~_IS_SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return TextBlock(first_row, data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def word_hashes(block: TextBlock) -> np.ndarray:
    """A 64-bit hash of every word, mixed in eight bytes at a time for all words at once."""
    padded = np.concatenate([block.data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(block.data) + 1, np.dtype("<u8"), padded, strides=(1,))
    length = block.ends - block.starts
    hashes = mix64(length.astype(np.uint64))
    at, left, still = block.starts, length, slice(None)
    while len(at):
        hashes[still] = mix64(hashes[still] ^ (eight_from[at] & _KEEP[np.minimum(left, 8)]))
        longer = np.flatnonzero(left > 8)
        still = longer if isinstance(still, slice) else still[longer]
        at, left = at[longer] + 8, left[longer] - 8
    return hashes


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each segment ``values[offsets[i]:offsets[i + 1]]`` along the first axis; 0 for an empty one."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.result_type(values.dtype, np.int64))
    filled = np.flatnonzero(np.diff(offsets) > 0)
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[filled], axis=0, dtype=out.dtype)
    return out
