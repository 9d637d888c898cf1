"""Finds words that repeat periodically (``a b c a b c a b c``) and collapses them.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that no neighbouring word extends.  Every run holds a Lyndon word of
its period's length, and that is the longest Lyndon word starting there, in one
of the two orders of the alphabet (words by number, or the reverse).  The
first phase of Baier's suffix sorting groups the suffixes by just these words.
So it is carried out under both orders, and each Lyndon word found is extended to
both sides as long as words q apart agree.

A run as long as asked for repeats some ``GRAM`` words in a row within its text.
Only stretches covered by such repeats, and one word on either side of them,
are looked at; others cannot hold a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmill.llm import bytehash
from feedmill.llm.words import PLAIN, Words, closed_text, find_words, pieces

# Least length of a run: in words, and in periods.
MIN_WORDS = 24
MIN_PERIODS = 3
# A run of at least 24 words and 3 periods repeats two thirds of it, 16 words, one period on.
GRAM = MIN_WORDS * (MIN_PERIODS - 1) // MIN_PERIODS


def lyndon_lengths(text: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``text``.

    Suffixes start out grouped by their first letter.  Groups are taken from
    the greatest to the least.  Each suffix of the group lengthens the word of the
    nearest place before it whose group is lower; places lengthened equally
    often leave their old group for a new one just above it.  When a group's turn
    comes, its word is final.  A group is named by its first place in the order
    of all suffixes.
    """
    n = len(text)
    lengths, group = [0] * n, [0] * n
    by_letter: dict[int, list[int]] = {}
    for i, letter in enumerate(text):
        by_letter.setdefault(letter, []).append(i)
    members, size, word, ending = {}, {}, {}, {}
    first = 0
    for letter in sorted(by_letter):
        places = by_letter[letter]
        for i in places:
            group[i] = first
        members[first], size[first], word[first] = places, len(places), 1
        ending[first + len(places)] = first
        first += len(places)
    # Nearest place at or before each that is still in a lower group, one up; 0 is none.
    lower = list(range(n + 1))
    end = n
    while end:
        now = ending[end]
        length = word[now]
        places = [i for i in members.pop(now) if group[i] == now]
        for i in places:
            lengths[i] = length
            lower[i + 1] = i
        times: dict[int, int] = {}
        for i in places:
            while lower[i] != i:
                lower[i] = lower[lower[i]]
                i = lower[i]
            if i:
                times[i - 1] = times.get(i - 1, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for i, count in times.items():
            moves.setdefault((count, group[i]), []).append(i)
        for count, old in sorted(moves, reverse=True):
            moved = moves[count, old]
            top = old + size[old]
            new = top - len(moved)
            word[new] = word[old] + count * length
            if new != old:
                for i in moved:
                    group[i] = new
                members[new], size[new] = moved, len(moved)
                size[old] -= len(moved)
                ending[top], ending[new] = new, old
        end = now
    return lengths


def _agreeing(text: np.ndarray, a: int, b: int, step: int) -> int:
    """How many letters agree from places ``a`` < ``b`` on, forwards (1) or backwards (-1)."""
    room = len(text) - b if step == 1 else a + 1
    done, width = 0, 32
    while done < room:
        width = min(width * 2, room - done)
        low, high = (a + done, b + done) if step == 1 else (a - done - width + 1, b - done - width + 1)
        differ = np.flatnonzero(text[low : low + width] != text[high : high + width])
        if len(differ):
            return done + int(differ[0] if step == 1 else width - 1 - differ[-1])
        done += width
    return done


def find_runs(text: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """Runs of a sequence of numbers as (start, length, period), in this order.

    Runs of three periods or more hold one of their Lyndon words twice in a row, so
    only such words are extended; ``min_periods`` is therefore 3 at least.
    """
    _, text = np.unique(text, return_inverse=True)
    values = bytehash.mix(text.astype(np.uint64) + np.uint64(1))
    sums, letters, found = bytehash.prefix_sums(values), text.tolist(), set()
    for order in (letters, [-x for x in letters]):
        periods = np.array(lyndon_lengths(order), np.int64)
        at = np.flatnonzero(np.arange(len(text)) + 2 * periods <= len(text))
        once, twice = at + periods[at], at + 2 * periods[at]
        at = at[bytehash.span_hashes(sums, at, once) == bytehash.span_hashes(sums, once, twice)]
        reached: dict[int, int] = {}  # end of the last run of each period
        for i, q in zip(at.tolist(), periods[at].tolist()):
            if i + 2 * q <= reached.get(q, 0):
                continue
            start = i - _agreeing(text, i - 1, i + q - 1, -1) if i else 0
            end = i + q + _agreeing(text, i, i + q, 1)
            reached[q] = end
            if end - start >= max(min_words, min_periods * q):
                found.add((start, end - start, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: Words) -> list[tuple[int, int, int]]:
    """Stretches of words (text, start, end) outside which no run can lie."""
    before = np.append(0, words.rows)[:-1]
    row = words.row_of_word()
    n = len(words.codes) - GRAM + 1
    if n <= 0:
        return []
    keys = bytehash.rolling_sums(bytehash.mix(words.codes.astype(np.uint64) + np.uint64(1)), GRAM)
    whole = np.flatnonzero(row[:n] == row[GRAM - 1 :])
    keys = bytehash.mix(keys[whole] + row[whole].astype(np.uint64) * bytehash.BASE)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.unique(whole[np.concatenate([order[1:][same], order[:-1][same]])])
    if not len(again):
        return []
    cut = np.flatnonzero((np.diff(again) > GRAM + 1) | (np.diff(row[again]) > 0))
    firsts, lasts = again[np.append(0, cut + 1)], again[np.append(cut, len(again) - 1)]
    rows = row[firsts]
    return list(zip(rows.tolist(), np.maximum(firsts - 1, before[rows]).tolist(), np.minimum(lasts + GRAM + 1, words.rows[rows]).tolist()))


def _kept_text(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    rows, before = words.row_of_word()[keep], np.append(0, words.rows)
    starts, ends = words.starts[keep], words.ends[keep]
    counts = np.bincount(rows, minlength=len(words.rows))
    # Each word takes along the byte behind it, as a space, unless it is its text's last.
    last = np.zeros(len(rows), bool)
    last[np.cumsum(counts)[counts > 0] - 1] = True
    edges = np.zeros(len(words.data) + 1, np.int8)
    stops = ends + ~last
    edges[starts] += 1
    edges[stops] -= 1
    taken = np.cumsum(edges[:-1], dtype=np.int8).view(bool)
    data = words.data.copy()
    data[ends] = 32
    lengths = np.bincount(rows, weights=stops - starts, minlength=len(before) - 1).astype(np.int64)
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data[taken])])


RUN = T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("period", T.LongType())])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every text, and the text with only the first period of each.

    Returns the id column, runs (start, length, period; by start, then period)
    and collapsed: all words but those that lie in a run behind its first period,
    joined by single spaces.  Words are separated by ASCII white space.  NULL, empty
    and blank texts have no runs and collapse to the empty text.  Every row is
    judged alone, so repeated rows and ids each get a row, and an empty table none.
    A text is worked on as a whole, in one task, with some 60 bytes for each of its bytes.
    """

    def run(batches):
        for piece in pieces(batches, "_text"):
            words = find_words(piece.column("_text"), PLAIN)
            runs: list[list[dict]] = [[] for _ in range(piece.num_rows)]
            extra = np.zeros(len(words.codes) + 1, np.int32)
            for row, start, end in _stretches(words):
                first = int(words.rows[row - 1]) if row else 0
                for at, length, period in find_runs(words.codes[start:end]):
                    runs[row].append({"start": start - first + at, "length": length, "period": period})
                    extra[start + at + period] += 1
                    extra[start + at + length] -= 1
            kept = _kept_text(words, np.cumsum(extra[:-1]) == 0)
            kind = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN.fields]))
            yield pa.RecordBatch.from_arrays([piece.column("_id"), pa.array(runs, kind), kept], names=[id_col, "runs", "collapsed"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return docs.select(docs[id_col].alias("_id"), closed_text(text_col).alias("_text")).mapInArrow(run, schema)


def report_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the most periodic one, and digests.

    The most periodic run has the greatest length in periods (then the smallest start,
    then period); its four columns are NULL where there is none.  runs_sha256
    covers a line ``start,length,period`` for every run, collapsed_sha256 the collapsed text.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.reduce("runs", F.lit(None).cast(RUN), lambda top, r: F.when(top.isNull() | more(r, top), r).otherwise(top))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = collapse_runs(docs).withColumn("top", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
