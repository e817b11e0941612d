"""Property tests: cuts follow the rule for any bytes and parameters; the store restores what it ingests."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from chunkrank.functions import chunking
from store_model import brute_cuts

params = st.tuples(st.sampled_from([2, 4, 6, 8, 12]), st.sampled_from([2, 4, 16, 128, 256, 512, 2048, 1 << 30]),
                   st.integers(min_value=1, max_value=6))


@settings(max_examples=300, deadline=None)
@given(data=st.binary(max_size=400), p=params)
def test_cuts_follow_the_rule(data, p):
    m, q, k = p
    mx = m * k
    starts = chunking.cut_offsets(data, m, q, mx)
    assert starts == brute_cuts(data, m, q, mx)
    ends = starts[1:] + [len(data)]
    assert all(0 < b - a <= mx for a, b in zip(starts, ends))
    assert (starts == []) == (len(data) == 0)


@settings(max_examples=200, deadline=None)
@given(prefix=st.binary(min_size=0, max_size=300), edit=st.binary(min_size=1, max_size=5),
       suffix=st.binary(min_size=200, max_size=600))
def test_cuts_resynchronise_after_an_edit(prefix, edit, suffix):
    # Content-defined cuts far enough after an edit are the same before and after it.
    m, q, mx = 8, 16, 64
    a = prefix + suffix
    b = prefix + edit + suffix
    cuts_a = {c - len(prefix) for c in chunking.cut_offsets(a, m, q, mx) if c >= len(prefix) + 2 * mx + m}
    cuts_b = {c - len(prefix) - len(edit) for c in chunking.cut_offsets(b, m, q, mx)
              if c >= len(prefix) + len(edit) + 2 * mx + m}
    tail = len(suffix) - 2 * mx - m
    if tail > 4 * mx:
        common_a = {c for c in cuts_a if c >= 4 * mx}
        common_b = {c for c in cuts_b if c >= 4 * mx}
        assert common_a == common_b


files = st.lists(st.tuples(st.sampled_from(["a", "b", "c/d", "A"]), st.binary(max_size=300)),
                 min_size=1, max_size=6)
