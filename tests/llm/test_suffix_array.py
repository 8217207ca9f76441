"""Suffix arrays and common prefixes against plain sorting."""

import numpy as np
import pytest

from tarn.llm.suffix_array import common_prefixes, suffix_array


def shared(a, b, stop):
    length = 0
    while length < min(len(a), len(b)) and a[length] == b[length] != stop:
        length += 1
    return length


@pytest.mark.parametrize("fill", [1, 256])
@pytest.mark.parametrize("symbols,size", [(1, 40), (2, 1), (2, 300), (3, 1000), (4, 700), (26, 400), (250, 600)])
def test_order_and_prefixes(symbols, size, fill):
    for seed in range(5):
        text = np.random.default_rng(seed).integers(0, symbols, size)
        if seed == 4:
            text = np.tile(text[: size // 7 + 1], 7)
        order = suffix_array(text, fill)
        plain = text.tolist()
        assert order.tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])
        prefixes = common_prefixes(text, order, stop=0)
        for before, here in zip(order, order[1:]):
            assert prefixes[here] == shared(plain[before:], plain[here:], 0)


def test_empty():
    assert suffix_array(np.zeros(0, int)).tolist() == []
