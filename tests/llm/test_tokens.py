"""Token ids, token files and packing: exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadflow.llm import packing, token_files
from leadflow.llm.tokens import Encoder, read_tokenizer
from leadflow.session import new_run_dir

SPEC = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
PLAIN = Tokenizer.from_str(SPEC)
ENCODER = Encoder(SPEC)


def ids_of(text: str | None, end_id: int) -> list[int]:
    return [*PLAIN.encode(text or "", add_special_tokens=False).ids, end_id]


@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab1' \n\t.,!\xa0 　é漢😀<|", max_size=25), st.text(max_size=20), st.just("x <|endoftext|> y")), max_size=10))
@settings(max_examples=400, deadline=None)
def test_ids_equal_those_of_whole_texts(texts):
    texts = [t if t is None else t.encode("utf-8", "ignore").decode() for t in texts]
    got = [ids[a:b].tolist() for _, ids, ends in ENCODER.encode(pa.array(texts, pa.string()), 2) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    assert got == [ids_of(t, 2) for t in texts]


@given(st.lists(st.text(alphabet="a \n.", max_size=6), max_size=30))
@settings(max_examples=400, deadline=None)
def test_parts_of_other_texts_do_not_change_ids(texts):
    ENCODER.keys[:] = 0
    got = [ids[a:b].tolist() for _, ids, ends in ENCODER.encode(pa.array(texts, pa.string()), 2) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    assert got == [ids_of(t, 2) for t in texts]


def made_up_texts(n: int) -> list[str | None]:
    rng = random.Random(5)
    return [None, "", " ", "word " * 9000, *(" ".join(rng.choices(["the", "of", "lead", "né", "\n", "zqx17"], k=int(rng.paretovariate(0.7)) % 6000)) for _ in range(n))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, 1, 2) for i, t in enumerate(made_up_texts(300))]
    random.Random(1).shuffle(rows)
    return rows, spark.createDataFrame(rows, "doc_id long, text string, part int, length int").repartition(5)


def test_token_files_round_trip(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 5000)
    rows, df = docs
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(df, path, SPEC, 2)
    got = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for row, (doc_id, text, *_) in zip(got, sorted(rows), strict=True):
        ids = ids_of(text, 2)
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_part_of_a_plane_file():
    ids = np.random.default_rng(0).integers(0, 1 << 32, 3 * token_files.BLOCK_IDS + 7).astype(np.uint32)
    planes, ends = token_files.to_planes(ids)
    for a, b in [(0, len(ids)), (0, 0), (70_000, 70_010), (65_535, 131_073), (len(ids) - 3, len(ids))]:
        assert (token_files.from_planes(planes, ends, len(ids), a, b) == ids[a:b]).all()


def test_packing_places_every_id_once(spark, docs):
    rows, df = docs
    places = packing.pack(df, SPEC, 512, 0).cache()
    found, lengths = places.collect(), {r[0]: len(ids_of(r[1], 0)) for r in rows}
    by_doc, by_sequence = {}, {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_doc.keys() == lengths.keys()
    for doc_id, pieces in by_doc.items():
        pieces.sort()
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert [p[1] for p in pieces] == [0, *np.cumsum([p[2] for p in pieces])[:-1]]
        assert sum(p[2] for p in pieces) == lengths[doc_id] and all(p[2] == 512 for p in pieces[1:])
    for parts in by_sequence.values():
        parts.sort()
        assert [p[0] for p in parts] == [0, *np.cumsum([p[1] for p in parts])[:-1]] and sum(p[1] for p in parts) <= 512
    assert len(by_sequence) <= 1.02 * sum(lengths.values()) / 512 + 1
    ids = {r.sequence_id: r.ids for r in packing.filled_sequences(df, places, SPEC).collect()}
    texts = dict(r[:2] for r in rows)
    for r in found:
        own = ids[r.sequence_id][r.offset : r.offset + r.length]
        assert own == ids_of(texts[r.doc_id], 0)[r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())


@given(st.lists(st.integers(0, 30), min_size=40, max_size=40))
@settings(max_examples=200, deadline=None)
def test_plan_uses_each_piece_once(counts):
    counts = np.array([0, *counts])
    made = np.zeros_like(counts)
    for pattern, times in packing.plan_sequences(counts):
        assert times > 0 and sum(pattern) <= 40
        for length in pattern:
            made[length] += times
    assert (made == counts).all()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(empty, path, SPEC, 2)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack(empty, SPEC).count() == 0
