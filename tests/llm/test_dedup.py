"""Deduplication and leak detection against brute force, on rows invented for the tests."""

import random

import numpy as np
import pytest

from riskframe.llm import decontaminate, line_dedup, simhash, substring_dedup

DOCS = "doc_id long, text string, lang string, n_removed int"


def _texts(seed, n=60):
    """Random texts with shared passages, copies, null and empty ones, and one very long."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = [" ".join(rng.choices(words, k=rng.randint(5, 80))) for _ in range(6)]
    texts = [None, "", " \n\t ", "one", " ".join(rng.choices(words, k=30_000))]
    while len(texts) < n:
        parts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(3)]
        texts.append(rng.choice(["\n", " ", "\t "]).join(
            rng.sample(parts + rng.sample(shared, 2), 5)))
    texts += [texts[7], texts[7], texts[4], texts[9] + " more", texts[9].upper()]
    rng.shuffle(texts)
    return texts


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", 5) for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("cells", [None, 64])
def test_passages_match_brute_force(spark, cells):
    """Also with a sketch so small that every window seems repeated."""
    texts = _texts(1)
    words = [(t or "").encode().split() for t in texts]
    first, expected = {}, {}
    for doc, ws in enumerate(words):
        for i in range(len(ws) - 49):
            first.setdefault(tuple(ws[i:i + 50]), doc)
    for doc, ws in enumerate(words):
        gone = set()
        for i in range(len(ws) - 49):
            if first[tuple(ws[i:i + 50])] < doc:
                gone.update(range(i, i + 50))
        kept = b" ".join(w for i, w in enumerate(ws) if i not in gone).decode()
        expected[doc] = (len(ws), len(gone), kept)
    got = substring_dedup.remove_repeated_passages(_docs(spark, texts), cells=cells)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()} == expected
    assert any(n for _, n, _ in expected.values())


def test_sketch_of_many_blocks_loses_no_repeated_passage(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=200)) for _ in range(60)]
    docs = _docs(spark, texts + texts[:20]).select("doc_id", "text")
    found = {r.doc_id: len(r["keys"]) for r in substring_dedup.repeated_representatives(
        docs, 50, 40 * substring_dedup.BLOCK_CELLS).collect()}
    assert set(range(20)) | set(range(60, 80)) <= set(found)
    assert len(found) < 45


def test_passages_of_rows_with_the_same_or_no_id(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(1, passage), (2, "start " + passage), (2, "short"), (2, passage + " end"), (None, passage)],
        "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed, r.text)
                 for r in substring_dedup.remove_repeated_passages(docs).collect())
    assert got == [("1", 0, passage), ("2", 0, "short"), ("2", 60, "end"), ("2", 60, "start"),
                   ("None", 0, passage)]


def test_repeated_lines_match_brute_force(spark):
    texts = [None, "", "a\nb\nc", "x\na \nb\n\nc\ny", "a\nb", "d\nd\nd\nd\nd", "a\nb\nc", "q\nr\ns\nt"]
    got = line_dedup.remove_repeated_lines(_docs(spark, texts))
    assert got.columns == ["doc_id", "lang", "text", "n_lines", "n_removed"]
    assert {r.doc_id: (r.text, r.n_removed) for r in got.collect()} == {
        0: (None, 0), 1: ("", 0), 2: ("a\nb\nc", 0), 3: ("x\ny", 3), 4: ("a\nb", 0),
        5: ("d", 4), 6: ("", 3), 7: ("q\nr\ns\nt", 0)}


def test_repeated_lines_of_random_texts_match_plain_search(spark):
    rng = random.Random(8)
    texts = ["\n".join(rng.choices(["a", "b", " a", "c ", "", "d"], k=rng.randint(0, 14)))
             for _ in range(50)]
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        lines = [x.strip(" ") for x in text.split("\n") if x.strip(" ")]
        gone = set()
        for i in range(len(lines) - 2):
            run = tuple(lines[i:i + 3])
            if run in seen:
                gone.update(range(i, i + 3))
            seen.add(run)
        expected[doc] = [x for i, x in enumerate(lines) if i not in gone]
    got = line_dedup.remove_repeated_lines(_docs(spark, texts))
    assert {r.doc_id: [x.strip(" ") for x in r.text.split("\n") if x.strip(" ")]
            for r in got.collect()} == expected


def test_repeated_lines_of_rows_with_the_same_or_no_id(spark):
    docs = spark.createDataFrame(
        [(1, "a\nb\nc"), (2, "x\ny\nz\na\nb\nc"), (2, "short"), (None, "a\nb\nc")],
        "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed, r.text)
                 for r in line_dedup.remove_repeated_lines(docs).collect())
    assert got == [("1", 0, "a\nb\nc"), ("2", 0, "short"), ("2", 3, "x\ny\nz"),
                   ("None", 0, "a\nb\nc")]


def test_near_duplicates_match_all_pairs(spark):
    texts = _texts(3)
    texts += [t + " end" for t in texts if t and len(t) > 400]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
           for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    assert {d: p for d, (p, _) in got.items()} == {
        d: simhash.fingerprint(t) for d, t in enumerate(texts)}
    root = list(range(len(texts)))
    for _ in texts:
        for a in root:
            for b in range(len(texts)):
                if (got[a][0] ^ got[b][0]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert {d: c for d, (_, c) in got.items()} == dict(enumerate(root))
    assert len(set(root)) < len(texts)


def test_chains_discard_candidates_and_lose_no_near_pair():
    rng = np.random.default_rng(6)
    # Pairs with four equal segments, as the join finds them, and pairs that differ in a few bits.
    equal = rng.permuted(np.tile([0, 1], (20_000, 4)), axis=1).repeat(8, 1)
    joined, close = equal & rng.integers(0, 2, equal.shape), rng.random((5000, 64)) < 0.04
    flips = np.concatenate([joined, close]).astype(np.uint8)
    near = flips.sum(1) <= 4
    passed = simhash.chain_passes(np.packbits(flips, 1).view(np.uint64)[:, 0], 4)
    assert passed[near].all()
    assert near.sum() < passed.sum() < len(close) + 0.3 * len(joined)


def test_bucket_links_connect_a_dense_group():
    rng = np.random.default_rng(5)
    flips = np.uint64(1) << rng.integers(0, 20, (500, 3), dtype=np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(flips, 1))
    links = simhash.spanning_links(prints, 4)
    assert len(links) == len(prints) - 1
    assert all((a ^ b).bit_count() <= 4 for a, b in links)


def test_leaks_survive_new_numbers_and_names(spark):
    question = ("if Anna buys 12 apples at the market and gives 5 of them to her brother Tom how many "
                "apples does Anna still have when she comes home")
    asked = question.replace("Anna", "Maria").replace("12", "31").replace("5", "8")
    mixed = question.replace("Anna", "Maria", 1)
    other = "a quite different text about the weather in the north and nothing else that matters here"
    docs = _docs(spark, [None, "", f"Intro. {question}!", f"so {asked} ?", mixed, other])
    items = spark.createDataFrame([(7, question, 1), (8, None, 1), (9, "short", 1)],
                                  "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r.n_changed
           for r in decontaminate.find_leaks(docs, items).collect()}
    assert got == {(2, 7): 0, (3, 7): 3}


def test_leaks_in_another_letter_case(spark):
    question = ("When Émile meets Anna in Rome, the two of them walk to the river and count "
                "12 boats, then Anna asks how many boats Émile saw.")
    names = "Anna Berta Carl Dora Emil Frida Gustav Hanna Ida"
    docs = _docs(spark, [question.upper(), f"so: {question.lower()}", f"“{names.lower()}”", "Anna"])
    items = spark.createDataFrame([(1, question), (2, names)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, r.n_changed)
           for r in decontaminate.find_leaks(docs, items).collect()}
    assert got == {(0, 1): (1, 0), (1, 1): (1, 0), (2, 2): (1, 0)}


def test_leaks_among_other_versions(spark):
    question = ("if Anna buys 12 apples at the market and gives 5 of them to her brother Tom how many "
                "apples does Anna still have when she comes home")
    asked = [question.replace("Anna", a).replace("12", str(n)).replace("5", str(n - 9))
             for n, a in enumerate(["Maria", "Ida", "Eva"], 21)]
    longer = [q.replace("market and", "market in the old town and") for q in asked]
    half = question.replace("Anna", "Maria", 1)
    docs = _docs(spark, [" ".join([asked[0], question, asked[1]]), " ".join(asked),
                         " ".join(longer), " ".join([half, half])])
    items = spark.createDataFrame([(i, q) for i, q in enumerate([question, *asked])],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_changed
           for r in decontaminate.find_leaks(docs, items).collect()}
    assert got == {(0, 0): 0, (0, 1): 0, (0, 2): 0, (0, 3): 3,
                   **{(doc, i): 3 * (i == 0) for doc in (1, 2) for i in range(4)}}


def test_leaks_of_short_items(spark):
    items = spark.createDataFrame(
        [(1, "Who wrote Hamlet?"), (2, "What is 12 + 30 - 7?"), (3, "Rome"), (4, " ... "),
         (5, "12 + 30 + 41 + 55 + 16 + 27 + 38 + 49 + 50 = 318")], "item_id long, text string")
    docs = _docs(spark, ["He asked: “who wrote Hamlet”, and again: who wrote hamlet. Rome, Rome!",
                         "what is 12 + 30 - 7", "What is 13 + 30 - 7? Who also wrote Hamlet?",
                         "so 12 + 30 + 41 + 55 + 16 + 27 + 38 + 49 + 50 = 318.", "Romeo", "", None])
    got = sorted((r.doc_id, r.item_id, r.coverage, r.n_changed)
                 for r in decontaminate.find_leaks(docs, items).collect())
    assert got == [(0, 1, 1, 0), (0, 3, 1, 0), (1, 2, 1, 0), (3, 5, 1, 0)]


def test_first_of_near_copies_stays(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(4, text), (9, text), (9, text), (7, "something else altogether here"), (None, text)],
        "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in simhash.keep_first(docs).collect()) == ["4", "7", "None"]


@pytest.mark.parametrize("operator", [
    substring_dedup.remove_repeated_passages, line_dedup.remove_repeated_lines,
    simhash.near_duplicates, simhash.keep_first])
def test_empty_table(spark, operator):
    assert operator(_docs(spark, [])).count() == 0
