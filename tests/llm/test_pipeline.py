"""The corpus pipeline on documents invented for the tests."""

import random

import pytest

import corpus_pipeline

WORDS = """the river runs past old houses where people meet and talk about their day while boats carry
grain wool and timber down to a quiet harbour that smells of salt bread smoke each morning before rain""".split()
ITEM = "how many baskets does a farmer fill when seven trees give forty apples every week"
DOCUMENT = ("doc_id long, text string, lang string, source string, n_chars long, "
            "fingerprint string, length int, line string")


@pytest.fixture
def run(spark, tmp_path):
    def run(texts, labels=(), items=()):
        docs = [(i, t, "en" if i else None, None, len(t or ""), "x", 1, None) for i, t in texts]
        for name, rows, schema in (("documents", docs, DOCUMENT),
                                   ("labels", list(labels), "doc_id long, quality int, toxic int"),
                                   ("benchmark", list(enumerate(items)), "item_id long, text string")):
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return corpus_pipeline.run(spark, str(tmp_path)).collect()
    return run


def prose(count, seed=3):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=80)) for _ in range(count)]


def test_stages_drop_what_they_are_for_and_keep_the_rest(run):
    good = prose(60)
    junk = [t.upper().replace(" ", "!! ") for t in prose(15, seed=4)]
    passage = "\n".join(prose(3, seed=5))
    texts = [*enumerate(good), *enumerate(junk, 100), (200, good[3].replace(" ", "  ")),
             (201, f"{good[4][:200]} {ITEM} {good[5][:200]}"), (202, f"{good[6]}\n{passage}"),
             (203, f"{good[7][::-1]}\n{passage}"), (204, None), (205, ""), (None, " ".join(prose(1, seed=6)))]
    labels = [(i, 1, 0) for i in range(0, 60, 2)] + [(i, 0, 0) for i in range(100, 115, 2)]
    pieces = run(texts, labels, [ITEM, None, "", "river"])
    kept = {p.doc_id for p in pieces}
    assert kept >= {*range(60), 202, 204, None}
    assert not kept & {*range(100, 115), 200, 201, 205}


def test_no_documents(run):
    assert run([]) == []


def test_nothing_left_for_the_last_stage(run):
    assert run([(1, ITEM), (2, f"so {ITEM}")], items=[ITEM]) == []


def test_documents_without_words_are_one_group(run):
    pieces = run([(3, None), (4, ""), (5, " \n\t ")])
    assert [(p.doc_id, p.length) for p in pieces] == [(3, 1)]
