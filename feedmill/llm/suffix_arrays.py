"""Suffix arrays by induced sorting, and their permuted common prefixes, in numpy.

Both follow the textbook method, but handle many suffixes in one step.  While
the array is filled from one end to the other, every entry puts the suffix
before it into the next free place of that suffix's bucket.  A run of entries
can be handled at once as long as none of them fills a place inside the run.
"""

from __future__ import annotations

import numpy as np


def types_of(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the last one is not."""
    n = len(text)
    change = np.ones(n, bool)
    change[:-1] = text[:-1] != text[1:]
    # Inside a run of equal letters all suffixes have the type of its last one.
    last = np.flatnonzero(change)
    smaller = np.zeros(len(last), bool)
    smaller[:-1] = text[last[:-1]] < text[last[:-1] + 1]
    return np.repeat(smaller, np.diff(last, prepend=-1))


def _induce(order: np.ndarray, text: np.ndarray, wanted: np.ndarray, free: np.ndarray, step: int) -> None:
    """Walk over ``order`` (-1 is empty) and place the suffix before each entry, if wanted.

    ``free`` has the next free place of each letter's bucket; places are filled
    upwards for step 1 and downwards for step -1.
    """
    n = len(order)
    at, width = (0, 256) if step == 1 else (n - 1, 256)
    while 0 <= at < n:
        stop = min(n, at + width) if step == 1 else max(-1, at - width)
        run = order[at:stop] if step == 1 else order[at : (stop if stop >= 0 else None) : -1]
        held = np.flatnonzero(run > 0)
        before = run[held] - 1
        take = wanted[before]
        held, before = held[take], before[take]
        if not len(before):
            at, width = stop, min(width * 2, 1 << 20)
            continue
        letters = text[before]
        # The first place that each entry could fill; later ones lie further on.
        first = (free[letters] - at) * step
        reach = np.minimum.accumulate(first)
        blocked = np.flatnonzero(held[1:] >= reach[:-1])
        ends_in = min(int(reach[-1]), len(run)) if not len(blocked) else 0
        count = len(before) if not len(blocked) else int(blocked[0]) + 1
        if len(blocked):
            ends_in = min(int(reach[count - 1]), len(run))
        before, letters = before[:count], letters[:count]
        by = np.argsort(letters, kind="stable")
        sorted_letters = letters[by]
        heads = np.flatnonzero(np.concatenate([[True], sorted_letters[1:] != sorted_letters[:-1]]))
        counts = np.diff(heads, append=count)
        within = np.arange(count) - np.repeat(heads, counts)
        order[free[sorted_letters] + step * within] = before[by]
        free[sorted_letters[heads]] += step * counts
        at += step * ends_in
        width = min(max(256, 2 * ends_in), 1 << 20)


def _buckets(text: np.ndarray, letters: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.bincount(text, minlength=letters)
    ends = np.cumsum(sizes)
    return ends - sizes, ends - 1


def _sort_from(text: np.ndarray, letters: int, smaller: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given those at ``marks`` in their order within each letter."""
    starts, ends = _buckets(text, letters)
    order = np.full(len(text), -1, np.int32)
    by = np.argsort(text[marks], kind="stable")
    sorted_letters = text[marks][by]
    counts = np.bincount(sorted_letters, minlength=letters)
    within = np.arange(len(marks)) - np.repeat(np.cumsum(counts) - counts, counts)
    order[(ends + 1 - counts)[sorted_letters] + within] = marks[by]
    # The last suffix has none after it; it is the least of its letter.
    free = starts.copy()
    order[free[text[-1]]] = len(text) - 1
    free[text[-1]] += 1
    _induce(order, text, ~smaller, free, 1)
    keep = order >= 0
    keep[keep] = ~smaller[order[keep]]
    order[~keep] = -1
    _induce(order, text, smaller, ends.copy(), -1)
    return order


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``text`` (numbers from 0) by their first ``depth`` letters at least.

    The first sort goes by as many letters as fit into 63 bits.  Then suffixes that
    are still tied are sorted by the rank of what follows, which doubles the letters.
    """
    n, bits = len(text), max(1, int(text.max()).bit_length())
    done = min(63 // bits, depth)
    padded, key = np.append(text, np.zeros(done, text.dtype)), np.zeros(n, np.int64)
    for k in range(done):
        key = (key << bits) | padded[k : k + n]
    order = np.argsort(key)
    key = key[order]
    head = np.append(True, key[1:] != key[:-1])
    # A suffix's rank is the first place of its tie; suffixes past the end come first.
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0)) + 1
    while done < depth:
        tied = ~head
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        who = order[at]
        key = (rank[who] << 32) | rank[np.minimum(who + done, n)]
        by = np.argsort(key)
        key, who = key[by], who[by]
        order[at], head[at] = who, np.append(True, key[1:] != key[:-1])
        rank[who] = np.maximum.accumulate(np.where(head[at], at, 0)) + 1
        done *= 2
    return order


def suffix_array(text: np.ndarray, letters: int) -> np.ndarray:
    """Order of the suffixes of ``text``, whose values lie below ``letters``; up to 2**31 - 1 of them.

    The marked suffixes are sorted by the names of their substrings, and all others
    follow from them.  Names take doubling instead of a recursion: inducing over
    many letters advances in short steps, which cost more than they save.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    smaller = types_of(text)
    # Leftmost-smaller positions start the substrings that are sorted first.
    marks = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(marks) > 1:
        order = _sort_from(text, letters, smaller, marks)
        is_mark = np.zeros(n, bool)
        is_mark[marks] = True
        sorted_marks = order[is_mark[order]]
        names = np.empty(n, np.int32)
        names[sorted_marks] = np.cumsum(np.concatenate([[False], ~_same_substrings(text, smaller, marks, sorted_marks)]))
        # Names start from 1, so that a suffix comes before those that it begins.
        marks = marks[sort_suffixes(names[marks] + 1, len(marks))]
    return _sort_from(text, letters, smaller, marks)


def _same_substrings(text: np.ndarray, smaller: np.ndarray, marks: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each marked substring (up to the next mark) equals the one before it in order."""
    ends = np.empty(len(text), np.int64)
    ends[marks[:-1]], ends[marks[-1]] = marks[1:], len(text)
    a, b = ordered[:-1], ordered[1:]
    sizes = ends[a] - a
    same = (sizes == ends[b] - b) & (ends[a] < len(text)) & (ends[b] < len(text))
    left, k = np.flatnonzero(same), 0
    while len(left):
        equal = text[a[left] + k] == text[b[left] + k]
        same[left[~equal]] = False
        left = left[equal & (sizes[left] > k)]
        k += 1
    return same


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, room: np.ndarray | None = None) -> np.ndarray:
    """For every position, the length it shares with the suffix before it in order.

    From one position to the next the length falls by one at most.  It is
    compared letter by letter, eight at a time, only where the letters before
    the two suffixes differ; elsewhere it is exactly one less than at the
    position before.  ``text`` holds bytes.  ``room`` (default: up to the end)
    limits the length at each position and must fall by one from each to the next
    until it starts anew.
    """
    n = len(text)
    room = np.arange(n, 0, -1) if room is None else room
    before = np.full(n, -1, order.dtype)
    before[order[1:]] = order[:-1]
    fresh = before <= 0
    fresh[0] = True
    fresh[1:] |= room[1:] != room[:-1] - 1
    some = np.flatnonzero(~fresh)
    fresh[some] = text[some - 1] != text[before[some] - 1]
    starts = np.flatnonzero(fresh)
    lengths, most = np.zeros(len(starts), np.int64), np.minimum(room[starts], n - before[starts])
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eights = np.ndarray((n + 1,), "<u8", padded.data, strides=(1,))
    left = np.flatnonzero(before[starts] >= 0)
    while len(left):
        i, j = starts[left] + lengths[left], before[starts[left]] + lengths[left]
        differ = eights[i] ^ eights[j]
        lowest = (differ & (~differ + np.uint64(1))).astype(np.float64)
        lengths[left] += np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        left = left[(differ == 0) & (lengths[left] < most[left])]
    lengths = np.minimum(lengths, np.where(before[starts] >= 0, most, 0))
    return lengths[np.cumsum(fresh) - 1] - (np.arange(n) - np.repeat(starts, np.diff(starts, append=n)))
