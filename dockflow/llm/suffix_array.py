"""Suffix arrays by induced sorting, and common prefixes by text position, in whole-array steps."""

from __future__ import annotations

import numpy as np


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one (S-type); the last suffix is not."""
    change = np.flatnonzero(text[1:] != text[:-1])
    run_ends = np.append(change, len(text) - 1)
    rising = np.append(text[change] < text[change + 1], False)
    return np.repeat(rising, np.diff(run_ends, prepend=-1))


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost-smaller ones (``seeds``).

    Buckets of the first symbol are passed upwards, then downwards; each known suffix puts the one
    before it in place. A bucket is worked off in waves, as runs of a symbol refer to their own bucket.
    """
    n = len(text)
    starts = np.cumsum(counts) - counts
    out = np.empty(n, np.int64)
    head = starts.copy()
    seed_symbols = text[seeds]
    seed_ends = np.searchsorted(seed_symbols, np.arange(len(counts)), side="right")
    seed_starts = np.searchsorted(seed_symbols, np.arange(len(counts)), side="left")

    def place(known: np.ndarray, of_type: bool, up: bool, ends: np.ndarray) -> None:
        before = known[known > 0] - 1
        before = before[smaller[before] == of_type]
        if not len(before):
            return
        symbol = text[before]
        order = np.argsort(symbol, kind="stable")
        symbol = symbol[order]
        first = np.searchsorted(symbol, symbol)
        nth = np.arange(len(symbol)) - first
        out[ends[symbol] + nth if up else ends[symbol] - nth] = before[order]
        added = np.bincount(symbol, minlength=len(counts))
        ends += added if up else -added

    last = text[n - 1]
    out[head[last]] = n - 1
    head[last] += 1
    present = np.flatnonzero(counts)
    for c in present:
        at = starts[c]
        while at < head[c]:
            at, wave = head[c], out[at:head[c]].copy()
            place(wave, False, True, head)
        place(seeds[seed_starts[c]:seed_ends[c]], False, True, head)
    tail = starts + counts - 1
    for c in present[::-1]:
        at = starts[c] + counts[c] - 1
        while at > tail[c]:
            at, wave = tail[c], out[tail[c] + 1:at + 1][::-1].copy()
            place(wave, True, False, tail)
        place(out[starts[c]:head[c]][::-1], True, False, tail)
    return out


def _rank_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the reduced text, from pairs of names that double in reach."""
    rank, reach = names.astype(np.int64), 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[:-reach] = rank[reach:] + 1 if reach < len(rank) else 0
        order = np.argsort(key := rank * (len(rank) + 2) + ahead, kind="stable")
        key = key[order]
        new = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        rank[order] = new
        if new[-1] == len(rank) - 1 or reach >= len(rank):
            return order
        reach *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (small non-negative integers) in sorted order.

    Suffixes are classed as smaller or larger than their successor. The leftmost smaller ones cut
    the text into substrings, which one induced pass sorts and names; the text of names is
    sorted in turn, and a second pass induces the order of all suffixes from it.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    counts = np.bincount(text)
    smaller = suffix_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost, counts)
    rough = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")], counts)
    is_left = np.zeros(n, bool)
    is_left[leftmost] = True
    ordered = rough[is_left[rough]]
    length = np.zeros(n, np.int64)
    length[leftmost] = np.append(np.diff(leftmost) + 1, n - leftmost[-1])
    a, b = ordered[:-1], ordered[1:]
    # The last substring ends the text, so it equals no other.
    same = (length[a] == length[b]) & (a != leftmost[-1]) & (b != leftmost[-1])
    open_pairs, k = np.flatnonzero(same), 0
    while len(open_pairs):
        equal = text[a[open_pairs] + k] == text[b[open_pairs] + k]
        same[open_pairs[~equal]] = False
        k += 1
        open_pairs = open_pairs[equal]
        open_pairs = open_pairs[length[a[open_pairs]] > k]
    names = np.empty(n, np.int64)
    names[ordered] = np.cumsum(np.concatenate([[0], ~same]))
    return _induce(text, smaller, leftmost[_rank_names(names[leftmost])], counts)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each text position, the common prefix of its suffix with the one sorted before it.

    Where both suffixes follow the same symbol, the value is one less than at the position
    before. Only the other positions are compared symbol by symbol.
    """
    n = len(text)
    previous = np.empty(n, np.int64)
    previous[order[1:]] = order[:-1]
    previous[order[0]] = n
    symbols = np.append(text, -1)    # the text's end differs from every symbol
    at = np.arange(n)
    fresh = (at == 0) | (previous == 0) | (previous == n) | (symbols[at - 1] != symbols[previous - 1])
    fresh[1:] |= previous[:-1] == n
    starts = np.flatnonzero(fresh)
    common = np.zeros(len(starts), np.int64)
    active = np.flatnonzero(previous[starts] < n)
    while len(active):
        a, b = starts[active] + common[active], previous[starts[active]] + common[active]
        inside = np.maximum(a, b) < n
        equal = inside & (symbols[np.minimum(a, n)] == symbols[np.minimum(b, n)])
        active = active[equal]
        common[active] += 1
    group = np.cumsum(fresh) - 1
    return np.maximum(common[group] - (at - starts[group]), 0)
