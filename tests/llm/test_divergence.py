"""The audit of sources against a plain count over all documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as hnp

from leadflow.llm.divergence import AuditRule, audit_sources, joint_prices

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, class int"
ODD = [None, "", "  12 !", "É é \x00 x", "a b straße漢字 İ", "word " * 3000]


def made_up_documents():
    """Texts of few and many words, some sources with words of their own, and odd rows."""
    rng = random.Random(8)
    rows = []
    for i in range(240):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["s1", "s1", "s2", "s3", None])
        words = rng.choices(["the", "The", "of", "naïve", f"{source}'s", "x1y", *"abcdefgh"], k=rng.randrange(1, 40))
        rows.append((i, " ".join(words), lang, source, "t", 1, 2))
    rows += [(900 + i, t, "en", "odd\0one", "t", 1, 2) for i, t in enumerate(ODD)]
    rows += [(950, "rare words", "fr", "s1", "t", 1, 2), (951, None, "fr", "s2", "t", 1, 2), (952, None, "en", "silent", "t", 1, 2)]
    return rows + rows[:5]


def plain(rows, rule):
    uses, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang, source].update(found)
        docs[lang].update(set(found))
        sources[lang].add(source)
    out = []
    price = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= rule.least_docs]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {s: shares(uses[lang, s]) for s in names}
        whole = shares(sum((uses[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum(price(own[s][t], own[o][t]) for t in kept), o.encode(), o) for o in names if o != s]
            terms = [(-price(own[s][t], whole[t]), t.encode(), t) for t in kept if uses[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[: rule.top_terms])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("rule", [AuditRule(), AuditRule(least_docs=1, top_terms=3, block_terms=4)])
def test_matches_plain_count(spark, rule):
    rows = made_up_documents()
    got = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(4), rule).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, rule)


@given(hnp.arrays(np.int64, st.tuples(st.integers(0, 12), st.integers(1, 5)), elements=st.integers(1, 10**9 + 1)))
@settings(max_examples=100, deadline=None)
def test_joint_tables_price_each_row(shares):
    got = joint_prices(shares)
    for a in range(shares.shape[1]):
        for b in range(shares.shape[1]):
            assert got[a, b] == sum((p - q) ** 2 // (p + q) for p, q in zip(shares[:, a].tolist(), shares[:, b].tolist(), strict=True))


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
