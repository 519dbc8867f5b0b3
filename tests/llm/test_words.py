"""Word splitting and hashing agree with plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow.llm import words as w

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbB \n\t\r\x0b\xa0é.", max_size=30)), max_size=12)


def plain(text: str | None, lower: bool = False) -> list[str]:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@given(TEXTS, st.booleans())
@settings(max_examples=200, deadline=None)
def test_words_and_hashes(texts, lower):
    got, hashes = [], {}
    for found in w.words(pa.array(texts, pa.string()), lower):
        for i in range(found.rows):
            own = range(found.first[i], found.first[i + 1])
            got.append([bytes(found.data[found.starts[k] : found.ends[k]]).decode() for k in own])
            for k, word in zip(own, plain(texts[found.row + i], lower), strict=True):
                assert hashes.setdefault(word, found.hashes[k]) == found.hashes[k]
    assert got == [plain(t) for t in texts]
    assert len(set(hashes.values())) == len(hashes)


@given(TEXTS)
@settings(max_examples=200, deadline=None)
def test_shingle_sets_have_the_sizes_and_overlaps_of_plain_sets(texts):
    expected = []
    for t in texts:
        own = plain(t, lower=True)
        expected.append({tuple(own[i : i + 2]) for i in range(len(own) - 1)} or ({tuple(own)} if own else set()))
    got = [set(keys[a:b].tolist()) for _, keys, ends in w.shingle_sets(pa.array(texts, pa.string()), 2) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    assert [len(s) for s in got] == [len(s) for s in expected]
    for i in range(len(texts)):
        for j in range(i):
            assert len(got[i] & got[j]) == len(expected[i] & expected[j])


def test_texts_over_block_limits_and_slices():
    texts = ["x y"] * 9000 + ["word " * 300_000, "", "z"]
    column = pa.array(["dropped", *texts], pa.string()).slice(1)
    found = list(w.words(column))
    assert sum(f.rows for f in found) == len(texts)
    assert sum(len(f.hashes) for f in found) == 18_000 + 300_000 + 1
    assert len(np.unique(np.concatenate([f.hashes for f in found]))) == 4
