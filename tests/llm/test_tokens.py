"""Tokenizer round trips, packing, and the pipeline's stages."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, drop_low_quality, drop_near_duplicates, drop_repeated_lines, run
from trackline.llm import byte_pairs
from trackline.llm.packing import _WordIds, hilbert_keys, pack_documents
from trackline.llm.words import hash_spans, word_spans
from tests.llm.conftest import words


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.fail("set TOKENIZER_DIR to the folder of tokenizer files")
    return folder


def test_byte_pairs_round_trip_and_pieces_change_nothing(odd_documents, odd_texts, no_documents, tokenizer_dir):
    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    whole = byte_pairs._encoding(byte_pairs._read(ranks))
    encoded = byte_pairs.encode_texts(odd_documents, ranks, piece_chars=7)
    got = [(str(r["doc_id"]), r["ids"], bytes(r["decoded"])) for r in byte_pairs.decode_ids(encoded, ranks).collect()]
    assert sorted(got) == sorted((str(i), whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in odd_texts)
    assert byte_pairs.encode_texts(no_documents, ranks).count() == 0


def test_packing_keeps_every_id_once(odd_documents, odd_texts, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    unique = {i: t for i, t in odd_texts if i is not None}
    rows = pack_documents(odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"]), path, 64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(unique)
    for i, t in unique.items():
        ids, at = tokenizer.encode(t or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert zlib.crc32(np.array(ids[r["start"] : at], "<u4").tobytes()) == r["ids_crc32"]
        assert at == len(ids)
    for spans in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(spans)])]
        assert [o for o, _ in sorted(spans)] == ends[:-1]
        assert ends[-1] == 64 or (ends[-1] < 64 and ends[-1] & (ends[-1] - 1) == 0)
    assert pack_documents(no_documents, path).count() == 0
    assert pack_documents(odd_documents, path).where("start = 0").count() == len(odd_texts)


class _Counted:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode(self, text: str, **options):
        return self.tokenizer.encode(text, **options)

    def encode_batch_fast(self, texts: list[str], **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("odd, most_texts", [("", 17), (" x\x01y \x01 \u0301e \u00a0z 's", 17 + 2 * 64)])
def test_new_words_are_encoded_together(tokenizer_dir, odd, most_texts):
    """Made-up words, some with control characters, combining marks and no-break spaces."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    text = " ".join(f"{a}{b}" for a in words(5, 40).split() for b in "abcdefghijklmnopqrstuvwxyz") + odd
    raw = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_spans(raw, np.array([0, len(raw)]))
    counted = _Counted(tokenizer)
    ids, before = _WordIds(counted).encode(raw, starts, ends, hash_spans(raw, starts, ends))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert np.diff(before).tolist() == [len(tokenizer.encode(raw[a:b].tobytes().decode()).ids) for a, b in zip(starts, ends)]
    assert counted.texts <= most_texts


def test_hilbert_curve_visits_all_cells_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 4, indexing="ij"), -1).reshape(-1, 4)
    keys = hilbert_keys(cells, bits=2)
    along = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(256))
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_stages_keep_the_columns_and_take_odd_rows(spark, odd_documents, sf001):
    docs = odd_documents
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.dtypes == docs.dtypes, name
        assert {(r["score"], r["n_lines"]) for r in kept.collect()} <= {(1.0, "x")}, name
        docs = kept
    assert STAGES[-1][1](spark, docs, sf001).count() > 0
    for name, stage in STAGES:
        assert stage(spark, odd_documents.limit(0), sf001).count() == 0, name


def test_one_of_many_copies_keeps_its_text(spark):
    """Made-up corpus: twelve copies of one text and a text of its own."""
    copied, single = f"{words(1, 40)}\n\n{words(2, 30)}", words(3, 40)
    docs = spark.createDataFrame([(k, copied, len(copied)) for k in range(12)] + [(20, single, len(single))], "doc_id long, text string, n_chars long")
    want = [(0, copied, len(copied)), (20, single, len(single))]
    cleaned = drop_repeated_lines(spark, docs, "")
    assert sorted(tuple(r) for r in cleaned.collect()) == want
    assert sorted(tuple(r) for r in drop_near_duplicates(spark, cleaned, "").collect()) == want


def test_rows_that_repeat_a_doc_id_are_judged_apart(spark):
    """Made-up corpus: repeated rows, and good and too short texts under one doc_id or none."""
    first, second, third = (words(k, 60) for k in (1, 2, 3))
    rows = [(1, first), (1, first), (2, first), (3, second), (3, "too short"), (None, third), (None, "short too"), (None, first)]
    kept = drop_low_quality(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted((r for r in rows if "short" not in r[1]), key=str)
    single = drop_near_duplicates(spark, kept, "").collect()
    assert sorted((tuple(r) for r in single), key=str) == sorted([(1, first), (3, second), (None, third)], key=str)


def test_pipeline_packs_what_the_stages_keep(spark, sf01):
    packed = run(spark, sf01)
    ids = {r[0] for r in packed.select("doc_id").distinct().collect()}
    assert 0.6 * 1000 < len(ids) < 1000
