"""Suffix arrays by two-stage sorting, and the strings that occur twice in them."""

from __future__ import annotations

import numpy as np

_SYMBOL_BITS = 9  # bytes are 1 to 256 and an end is 0
_AT_ONCE = 7  # symbols in one 64-bit key


def _larger_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is larger than the one after it; the last one is."""
    step = np.ones(len(text), np.int8)
    step[:-1] = np.sign(text[:-1] - text[1:])
    # An equal neighbour decides nothing: the next unequal one does.
    at = np.where(step != 0, np.arange(len(text)), len(text))
    decided = np.minimum.accumulate(at[::-1])[::-1]
    return step[decided] > 0


def _keys(text: np.ndarray) -> np.ndarray:
    """The first seven symbols of each suffix as one number."""
    padded = np.concatenate([text.astype(np.int64), np.zeros(_AT_ONCE, np.int64)])
    keys = np.zeros(len(text), np.int64)
    for i in range(_AT_ONCE):
        keys = keys << _SYMBOL_BITS | padded[i:len(text) + i]
    return keys


def _sort_directly(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """`starts` ordered by at least `depth` symbols of their suffixes, seven more for those still equal each time."""
    keys = np.append(_keys(text), 0)
    order = starts[np.argsort(keys[starts], kind="stable")]
    group = np.cumsum(np.append(True, np.diff(keys[order]) != 0)[:len(order)])
    open_ = np.arange(len(order))
    for done in range(_AT_ONCE, depth, _AT_ONCE):
        own = group[open_]
        tied = np.zeros(len(own), bool)
        same = own[1:] == own[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        open_, own = open_[tied], own[tied]
        if not len(open_):
            break
        more = keys[np.minimum(order[open_] + done, len(text))]
        by = np.lexsort((more, own))
        order[open_] = order[open_][by]
        more = more[by]
        # Groups are numbered by their first place, so a split leaves the others' numbers alone.
        new = np.append(True, (np.diff(more) != 0) | (np.diff(own) != 0))
        group[open_] = open_[np.flatnonzero(new)][np.cumsum(new) - 1]
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of `text` (symbols 0 to 256), ordered by at least their first `depth` symbols.

    Only suffixes smaller than their successors are sorted directly. Each other
    one stands behind its successor, so one scan over the buckets of first
    symbols, in order, puts them in place: a bucket's own order is final when
    the scan comes to it, and gives the order of the symbols before its suffixes.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    text = text.astype(np.int64)
    direct = _sort_directly(text, np.flatnonzero(~_larger_than_next(text)), depth)
    cuts = np.searchsorted(text[direct], np.arange(258))
    induced: list[list[np.ndarray]] = [[] for _ in range(257)]
    induced[text[-1]].append(np.array([len(text) - 1]))
    result = []
    for symbol in range(257):
        front = np.concatenate(induced[symbol]) if induced[symbol] else np.zeros(0, np.int64)
        bucket = []
        while len(front):  # runs of this symbol, one longer each time
            bucket.append(front)
            front = front[front > 0] - 1
            front = front[text[front] == symbol]
        bucket.append(direct[cuts[symbol]:cuts[symbol + 1]])
        own = np.concatenate(bucket)
        result.append(own)
        before = own[own > 0] - 1
        before = before[text[before] > symbol]
        if len(before):
            symbols = text[before]
            by = np.argsort(symbols, kind="stable")
            edges = np.flatnonzero(np.diff(symbols[by])) + 1
            for part in np.split(before[by], edges):
                induced[text[part[0]]].append(part)
    return np.concatenate(result)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length of the prefix that each suffix in `order` shares with the one before it, up to `most`; 0 for the first."""
    keys = np.append(_keys(text), -1)
    length = np.zeros(len(order), np.int64)
    open_ = np.arange(1, len(order))
    for done in range(0, most, _AT_ONCE):
        a, b = order[open_ - 1] + done, order[open_] + done
        x, y = keys[np.minimum(a, len(text))], keys[np.minimum(b, len(text))]
        same = (x == y) & (a < len(text)) & (b < len(text))
        differ = x[~same] ^ y[~same]
        equal = sum((differ >> _SYMBOL_BITS * (_AT_ONCE - 1 - i) == 0).astype(np.int64) for i in range(_AT_ONCE))
        length[open_[~same]] += equal
        open_ = open_[same]
        length[open_] += _AT_ONCE
    length[1:] = np.minimum(length[1:], len(text) - np.maximum(order[1:], order[:-1]))  # an end equals nothing
    return np.minimum(length, most)
