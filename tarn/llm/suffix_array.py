"""Suffix arrays by induced sorting, and permuted common prefixes, over numpy arrays.

Induced sorting places one suffix from the place of the next.  Here a whole
bucket of suffixes with the same first symbol is induced at once, so that the
loops run over symbols and not over characters.
"""

from __future__ import annotations

import numpy as np

#: Strings with fewer characters per symbol than this are ranked by doubling: their buckets are too small to induce at once.
FILL = 256


def suffix_array(text: np.ndarray, fill: int = FILL) -> np.ndarray:
    """Start positions of all suffixes of an array of whole numbers >= 0, in sorted order."""
    if not len(text):
        return np.zeros(0, np.int64)
    symbols = np.r_[text.astype(np.int64) + 1, 0]
    return _sort(symbols, fill)[1:]


def _sort(text: np.ndarray, fill: int) -> np.ndarray:
    """Suffix array of a text whose last symbol is the only 0."""
    size, symbols = len(text), int(text.max()) + 1
    if size < fill * symbols:
        return _by_doubling(text)

    # a suffix is smaller than the next one (type S) if its first different symbol is
    change = np.sign(np.diff(text))
    following = np.where(change != 0, np.arange(size - 1), size)
    following = np.minimum.accumulate(following[::-1])[::-1]
    smaller = np.r_[change[following] > 0, True]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    order = _induce(text, smaller, leftmost, symbols)
    is_leftmost = np.zeros(size, bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    names = _name(text, leftmost, order)
    if names[-1] + 1 < len(order):
        name_at = np.empty(size, np.int64)
        name_at[order] = names
        order = leftmost[_sort(name_at[leftmost], fill)]
    return _induce(text, smaller, order, symbols)


def _name(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the sorted leftmost-smaller substrings; equal ones share a rank."""
    length_at = np.zeros(len(text), np.int64)
    length_at[leftmost] = np.diff(np.r_[leftmost, len(text) - 1]) + 1
    a, b = order[:-1], order[1:]
    differ = length_at[a] != length_at[b]
    open_pairs = np.flatnonzero(~differ)
    offset = 0
    while len(open_pairs):
        unequal = text[a[open_pairs] + offset] != text[b[open_pairs] + offset]
        differ[open_pairs[unequal]] = True
        offset += 1
        open_pairs = open_pairs[~unequal]
        open_pairs = open_pairs[length_at[a[open_pairs]] > offset]
    return np.r_[0, np.cumsum(differ)]


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, symbols: int) -> np.ndarray:
    """Suffix array from the order of the leftmost-smaller suffixes."""
    size = len(text)
    small = np.uint8 if symbols <= 256 else np.uint16 if symbols <= 65536 else np.int64
    keys = text.astype(small)  # narrow keys sort in linear time
    counts = np.bincount(text, minlength=symbols)
    ends = np.cumsum(counts)
    starts = ends - counts
    result = np.empty(size, np.int64)

    seeds = leftmost[np.argsort(keys[leftmost], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[leftmost], minlength=symbols))
    seed_starts = np.r_[0, seed_ends[:-1]]
    used = np.flatnonzero(counts)

    head = starts.copy()

    def place(block: np.ndarray, wanted: bool, at: np.ndarray, step: int) -> None:
        block = block[block > 0] - 1
        block = block[smaller[block] == wanted]
        if not len(block):
            return
        key = keys[block]
        by_symbol = np.argsort(key, kind="stable")
        block, key = block[by_symbol], key[by_symbol]
        first = np.r_[0, np.flatnonzero(key[1:] != key[:-1]) + 1]
        lengths = np.diff(np.r_[first, len(key)])
        target = key[first].astype(np.int64)
        within = np.arange(len(key)) - np.repeat(first, lengths)
        result[np.repeat(at[target], lengths) + step * within] = block
        at[target] += step * lengths

    for symbol in used.tolist():  # larger suffixes (type L), left to right
        done = starts[symbol]
        while done < head[symbol]:
            block = result[done : head[symbol]].copy()
            done = head[symbol]
            place(block, False, head, 1)
        place(seeds[seed_starts[symbol] : seed_ends[symbol]], False, head, 1)

    tail = ends - 1
    result[0], tail[0] = size - 1, -1
    for symbol in used[::-1].tolist():  # smaller suffixes (type S), right to left
        done = ends[symbol] - 1
        while done > tail[symbol]:
            block = result[tail[symbol] + 1 : done + 1][::-1].copy()
            done = tail[symbol]
            place(block, True, tail, -1)
        place(result[starts[symbol] : head[symbol]][::-1].copy(), True, tail, -1)
    return result


def _by_doubling(text: np.ndarray) -> np.ndarray:
    """Suffix array by ranks of twice the length each time; only suffixes that still share a rank are sorted again."""
    size = len(text)
    rank = np.zeros(size + 1, np.int64)
    rank[:-1] = text
    order, slots, width = np.arange(size), np.arange(size), 0
    while len(slots):
        open_ = order[slots]
        key = rank[open_]
        if width:
            key = key * (size + 1) + rank[np.minimum(open_ + width, size)]
        by_key = np.argsort(key, kind="stable")
        open_, key = open_[by_key], key[by_key]
        order[slots] = open_
        first = np.r_[0, np.flatnonzero(key[1:] != key[:-1]) + 1]
        lengths = np.diff(np.r_[first, len(key)])
        rank[open_] = np.repeat(slots[first] + 1, lengths)  # 0 is beyond the end
        slots = slots[np.repeat(lengths > 1, lengths)]
        width = max(1, 2 * width)
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, stop: int = -1) -> np.ndarray:
    """For each position, the common prefix of its suffix with the one before it in ``order``.

    Symbols equal to ``stop`` match nothing.  If both suffixes follow the same
    symbol, the prefix is one shorter than that of the position before; only
    the others are compared.
    """
    size = len(text)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    position = np.arange(size)
    derived = np.zeros(size, bool)
    derived[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1]) & (text[:-1] != stop)

    # symbols are compared 8 bytes at a time; the room up to a stop or the end limits the result
    step, bits = 8 // text.itemsize, 8 * text.itemsize
    words = np.ndarray((size,), "<u8", np.r_[text, np.zeros(step, text.dtype)].tobytes(), 0, (text.itemsize,))
    stops = np.where(text == stop, position, size)
    room = np.minimum.accumulate(stops[::-1])[::-1] - position
    left = np.flatnonzero(~derived & (before >= 0))
    limit = np.zeros(size, np.int64)
    limit[left] = np.minimum(room[left], room[before[left]])
    prefix = limit.copy()
    length = 0
    left = left[limit[left] > 0]
    while len(left):
        other = words[left + length] ^ words[before[left] + length]
        differ = other != 0
        lowest = other[differ] & (~other[differ] + np.uint64(1))
        ended = left[differ]
        prefix[ended] = np.minimum(limit[ended], length + np.bitwise_count(lowest - np.uint64(1)).astype(np.int64) // bits)
        length += step
        left = left[~differ]
        left = left[limit[left] > length]
    source = np.maximum.accumulate(np.where(derived, 0, position))
    return prefix[source] - (position - source)
