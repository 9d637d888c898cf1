"""Words of many texts at once, as numpy arrays, for the operators that count or compare words in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.llm.common import text_of

# Text that is worked on at once, in bytes; a longer text makes a piece of its own.
PIECE_BYTES = 16 << 20


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and what each byte counts as."""

    inside: np.ndarray
    reads_as: np.ndarray


def alphabet(gaps: Iterable[int], lower: bool = False) -> Alphabet:
    """Words are runs of all bytes but ``gaps``; ``lower`` reads A-Z as a-z."""
    inside, reads_as = np.ones(256, bool), np.arange(256, dtype=np.uint8)
    inside[list(gaps)] = False
    if lower:
        reads_as[65:91] += 32
    return Alphabet(inside, reads_as)


# Anything but white space.
PLAIN = alphabet([9, 10, 11, 12, 13, 32])
# Letters in lower case: ASCII letters and all characters beyond ASCII.
LETTERS = alphabet([b for b in range(128) if not chr(b).isalpha()], lower=True)
# The same with ASCII digits.
LETTERS_AND_DIGITS = alphabet([b for b in range(128) if not chr(b).isalnum()], lower=True)


def closed_text(column: str = "text") -> Column:
    """The text (NULL is empty) with a line end behind it, so that neighbouring texts share no word."""
    return F.concat(text_of(column), F.lit("\n"))


def pieces(batches: Iterable[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, cut where ``column`` has reached ``size`` bytes; never within a row."""
    for batch in batches:
        ends, at = _ends(batch.column(column).cast(pa.large_binary())), 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def _ends(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros(1, np.int64)
    return np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]


@dataclass(frozen=True)
class Words:
    """The words of all texts of an array, one after another.

    ``data`` holds the texts' bytes as read, ``starts`` and ``ends`` the place of
    each word in it and ``rows`` the number of words before the end of each
    text.  Equal words have equal ``codes``: their places in ``known``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_ends: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    known: pa.Array

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows)), np.diff(self.rows, prepend=0))


def find_words(column: pa.Array, letters: Alphabet) -> Words:
    """Words of an array of ``closed_text``."""
    column = column.cast(pa.large_binary())
    text_ends = _ends(column)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[text_ends[0] : text_ends[-1]]
    text_ends = text_ends[1:] - text_ends[0]
    inside = letters.inside[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.append(0, edges)
    starts, ends = edges[::2], edges[1::2]
    data = letters.reads_as[data]
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    spelled = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = spelled.dictionary_encode()
    return Words(data, starts, ends, text_ends, np.searchsorted(starts, text_ends), coded.indices.to_numpy(), coded.dictionary)
