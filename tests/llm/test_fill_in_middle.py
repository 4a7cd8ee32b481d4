"""Fill-in-middle rewriting on texts invented for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from riskframe.llm import fill_in_middle

TEXTS = [None, "", "a", "日本語 \U0001f600 e\u0301 text\r\n\n", "<", "a<b <", "holds <S> a marker", "<P", "\x00 null byte",
         *[f"Some text number {i}.\n" * (i % 7 + 1) for i in range(300)]]


def expected(doc_id, text):
    """The same rewriting, written with slices of the text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_documents_are_cut_at_the_drawn_code_points_and_come_back_whole(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)],
                                 "doc_id int, text string, form string, n int")
    moved = fill_in_middle.move_middles(docs).withColumn(
        "back", fill_in_middle.restored(F.col("output"), F.col("form")))
    rows = {r.doc_id: r for r in moved.collect()}
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(TEXTS):
        assert tuple(rows[i])[1:6] == expected(i, text)
        assert rows[i].back == (text or "")
    assert fill_in_middle.move_middles(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_or_lack_one_stay_apart(spark):
    docs = spark.createDataFrame([(7, "one text"), (7, "one text"), (7, "other"), (None, "no id")],
                                 "doc_id long, text string")
    moved = fill_in_middle.move_middles(docs, rewrite_percent=0).collect()
    assert sorted(r.output for r in moved) == ["no id", "one text", "one text", "other"]


@pytest.mark.parametrize("length", [999, 1000, 1001, 2500])
def test_long_texts_take_several_matches(length):
    units = fill_in_middle.UnitEnds(".", match_units=500)
    assert list(units.of("é" * length)) == list(range(1, length + 1))


def test_other_units():
    words = fill_in_middle.UnitEnds(r"\S+\s*")
    assert list(words.of("two  words")) == [5, 10]
    assert words.of(" starts with a space") is None
    short = fill_in_middle.UnitEnds(r"\S+\s*", match_units=4)
    assert list(short.of("two  words or more")) == [5, 11, 14, 18]
    assert short.of("   ...   ") is None
