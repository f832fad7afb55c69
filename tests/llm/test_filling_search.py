"""The search for the best filling of a sequence, against all fillings of a few pieces."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelfill.llm.packing import _best_filling, fill_sequences


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 40), max_size=9), st.integers(1, 60))
def test_filling_leaves_the_least_room(pieces, room):
    left = np.bincount(pieces, minlength=room + 41)
    found = _best_filling(left, room)
    assert all(found.count(x) <= left[x] for x in found)
    fits = [sum(c) for n in range(len(pieces) + 1) for c in combinations(pieces, n) if sum(c) <= room]
    assert sum(found) == max(fits)


def test_short_pieces_fill_sequences_almost_whole():
    lengths = np.random.default_rng(1).integers(100, 400, 20_000)
    sequence, offset = fill_sequences(lengths)
    used = np.bincount(sequence, lengths)
    assert used.max() <= 2048 and len(used) <= 1.002 * lengths.sum() / 2048
    order = np.lexsort((offset, sequence))
    ends = (offset + lengths)[order]
    assert all(offset[order][1:] == np.where(np.diff(sequence[order]) == 0, ends[:-1], 0))
