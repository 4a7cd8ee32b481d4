"""Sharding and packing on rows invented for the tests."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskframe.llm import packing, sharding
from riskframe.llm.ranks import gapless_ranks


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_shards_follow_weights_and_grow_by_few_moves(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "if(id = 5, null, repeat('é', id % 7)) text",
                                        "'x' shard", "1 size")
    rows = sharding.shard_documents(docs, [1, 1, 2], [1, 1, 2, 1]).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 3)
        text = "" if r.doc_id == 5 else "é" * (r.doc_id % 7)
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert abs(len(slots[2]) - 3000) < 200 and abs(len(slots[0]) - 1500) < 200
    assert sharding.shard_documents(docs.limit(0), [1.0]).count() == 0


def test_ranks_have_no_gaps_across_bins(spark):
    rows = spark.range(1000).selectExpr("id", "id % 3 = 0 as g").cache()
    got = defaultdict(list)
    for r in gapless_ranks(rows, "g", ["id"], "n", rows_per_bin=50).collect():
        got[r.g].append(r.n)
    assert {g: sorted(n) == list(range(len(n))) for g, n in got.items()} == {True: True, False: True}


def test_word_tokenizer_gives_the_ids_of_whole_texts(tokenizer_file):
    model = Tokenizer.from_file(tokenizer_file)
    # Made up: case, accents, contractions, runs of punctuation, special tokens, other scripts.
    texts = ["", " ", "Don't, I'VE... (x) a,b. end!%", "\u0130, \u0f52, \ufb01x. e\u0301.", "\u01c5 \xdf \xaa.",
             "a<|endoftext|> b<|endoftext|", "\u65e5\u672c, x\u3002", "3.5km 12% snake_case_ --", "a\tb\n\nc\xa0d"]
    words = packing.WordTokenizer(open(tokenizer_file, encoding="utf-8").read())
    for text, ids in zip(texts, words.ids(texts), strict=True):
        assert ids.tolist() == model.encode(text, add_special_tokens=False).ids, text


def test_packing_round_trip(spark, tokenizer_file):
    model = Tokenizer.from_file(tokenizer_file)
    texts = [None, "", "Don't stop, it's 3.5 km.", "İx ΑΣ <|endoftext|> 日本。", "word " * 9000,
             *[f"Some text no {i}, with more. " * (i % 90 + 1) for i in range(200)]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id int, text string, length int")
    ids = {i: [*model.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    seen, sequences = defaultdict(int), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file).collect():
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[r.doc_id]))
        seen[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert seen == {i: len(x) for i, x in ids.items()}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096
    total = sum(seen.values())
    assert len(sequences) * 4096 < 1.1 * total
    assert packing.pack_documents(docs.limit(0), tokenizer_file).count() == 0


def test_plan_covers_the_histogram():
    histogram = np.random.default_rng(1).integers(0, 40, 33)
    histogram[0] = 0
    used = np.zeros(33, int)
    for lengths, times in packing.plan_windows(histogram):
        assert sum(lengths) <= 32
        np.add.at(used, lengths, times)
    assert (used == histogram).all()
