"""Quality selection, licence scan, page text and vector search on rows invented for the tests."""

import random
import textwrap

import numpy as np
from pyspark.sql import functions as F

from riskframe.llm import html_text, license_scan, quality, vector_search
from riskframe.llm.page_blocks import block_vectors, read_blocks
from riskframe.llm.page_layouts import made_page


def test_quality_keeps_good_and_drops_junk(spark):
    rng = random.Random(2)
    words = "the river runs past old houses where people meet and talk about their day".split()
    good = [" ".join(rng.choices(words, k=80)) for _ in range(80)]
    junk = [" ".join(rng.choices(words, k=80)).upper().replace(" ", "!! ") for _ in range(20)]
    docs = spark.createDataFrame(
        [(i, t, 1.0) for i, t in enumerate([*good, *junk, None, ""])],
        "doc_id long, text string, log_weight double")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 100, 2)],
                                   "doc_id long, quality int")
    kept = {r.doc_id for r in quality.resample(docs, labels).collect()}
    assert kept == {*range(80), 100, 101}
    assert quality.resample(docs, labels.limit(0)).count() == 102
    assert quality.resample(docs.limit(0), labels).count() == 0


def test_quality_of_documents_that_the_model_was_not_fitted_on(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
                    for name in ("documents", "labels"))
    fitted = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    ratios = spark.sparkContext.broadcast(quality.log_ratios(docs, labels.where(fitted)))
    weight = quality.log_weight(F.col("text"), quality.language(docs), ratios)
    kept = {r.quality: r.share for r in (
        docs.join(labels.where(~fitted).select("doc_id", "quality"), "doc_id")
        .select("quality", (weight > quality.LENIENCE).cast("int").alias("kept"))
        .groupBy("quality").agg(F.avg("kept").alias("share")).collect())}
    assert kept[1] > 0.9 and kept[0] < 0.1


def test_few_labels_in_a_language_count_against_no_text(spark):
    rng = random.Random(5)
    words = [f"{a}{b}o" for a in ("bar", "tel", "mun", "sil", "cor") for b in ("an", "er", "id", "ul")]
    clean = [" ".join(rng.choices(words, k=80)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "es") for i, t in enumerate(["casa verde " * 5000, *clean])],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert quality.resample(docs, labels).count() == 41


def test_cutoff_is_exact(spark):
    keys = spark.range(30_000).select(F.col("id").alias("doc_id"),
                                      F.pmod(F.hash("id"), F.lit(977)).cast("double").alias("key"))
    rows = sorted(((r.key, r.doc_id) for r in keys.collect()), reverse=True)
    for k in (1, 12_345, 30_000):
        assert quality.cutoff(keys, k, bins=10, enough=100) == rows[k - 1]


def test_license_notices(spark):
    docs = spark.createDataFrame([
        (1, "text\nReleased under the MIT license"), (2, None), (3, ""), (4, "Released"),
        (5, "This work is licensed under the GNU General Public License, version 2."),
        (6, "the licence of a driver is no notice of this kind")], "doc_id long, text string")
    assert {(r.doc_id, r.line, r.license) for r in license_scan.scan_licenses(docs).collect()} == {
        (1, 1, "MIT"), (5, 0, "GPL-2.0")}


def test_licenses_of_other_versions_are_not_named(spark):
    gnu = "This work is licensed under the GNU {}General Public License, version {}."
    lines = [gnu.format("Lesser ", "2.1"), gnu.format("Lesser ", "3"), gnu.format("Lesser ", "3.0"), gnu.format("", 1),
             "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.",
             "Licensed under the Apache License, Version 1.1.", "Licensed under CC BY 3.0.",
             "Licensed under CC BY-NC-SA 4.0."]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id int, text string")
    found = {r.doc_id: r.license for r in license_scan.scan_licenses(docs).collect()}
    assert found == {0: "LGPL-2.1", 1: "LGPL-3.0", 2: "LGPL-3.0", 7: "CC-BY-NC-SA-4.0"}


def test_license_texts_over_lines(spark):
    texts = {name: text for name, text in license_scan.TEXTS}
    rows = [(name, "Copyright 2020 Some Body\n\n" + "\n".join(textwrap.wrap(text, 72)))
            for name, text in texts.items()]
    rows += [("one line", "Some Tool. Released under the MIT License. It draws maps of rivers and "
                          "towns, and was licensed under the Apache License, Version 2.0 before."),
             ("prose", "the software and the license of the driver, to the extent of the law " * 40)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string"))
    got = sorted((r.doc_id, r.line, r.license) for r in found.collect())
    assert got == sorted([(name, 2, name) for name in texts]
                         + [("one line", 0, "MIT"), ("one line", 0, "Apache-2.0")])


PAGE = """<html><head><title>T</title><style>p{}</style></head><body>
<nav><ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul></nav>
<article><h1>Tea &amp; cake</h1><p>First <b>part</b>
of   it.<p>Second part of the story, a bit longer than the first.<script>var t="</p>";</script>
<!-- not this --><p>Third part, which ends the story of tea and cake.</article>
<div class="comments"><p>Ann says: nice</p></div><footer>&copy; Site</footer>"""


def test_page_text(spark):
    rows = [(1, "u", PAGE), (2, "v", None), (3, None, ""), (4, "w", "<p"), (5, "x", "<nav>Menu</nav>")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    got = {r.page_id: (r.text, r.n_chars) for r in got.collect()}
    text = ("Tea & cake\nFirst part of it.\nSecond part of the story, a bit longer than the first.\n"
            "Third part, which ends the story of tea and cake.")
    assert got[1] == (text, len(text))
    assert got[2] == got[3] == got[5] == ("", 0)


def test_labeller_on_unseen_layouts():
    rng, right = random.Random(77), []
    for _ in range(20):
        pages = [made_page(rng) for _ in range(8)]
        odds, _ = html_text.score_blocks(html_text.train(), [
            block_vectors([b for b, _ in p]) for p in pages])
        right += [(odds[t, i] > 0) == y for i, p in enumerate(pages) for t, (_, y) in enumerate(p)]
    assert np.mean(right) > 0.96


def test_hidden_and_broken_markup():
    assert [b.text for b in read_blocks("<p>a<br>b<p>c&nbsp;d<style>x")] == ["a b", "c d"]


def test_tags_of_head_and_body_may_be_left_out():
    whole = [b.text for b in read_blocks(PAGE)]
    for tags in (["</head>"], ["</head>", "<body>"], ["<head>", "</head>", "<body>"], ["<html>", "</head>", "<body>"]):
        page = PAGE
        for tag in tags:
            page = page.replace(tag, "")
        assert [b.text for b in read_blocks(page)] == whole
    assert [b.text for b in read_blocks("<head><title>T</title>Plain text")] == ["Plain text"]


def test_shared_places_go_to_the_smallest_ids(spark):
    signs = np.random.default_rng(8).choice([-1.0, 1.0], (120, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(signs)],
                                  "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    for query, near in got.items():
        order = np.lexsort((np.arange(120), -(signs @ signs[query])))
        assert [near[i] for i in range(1, 21)] == [i for i in order if i != query][:20]


def test_nearest_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[500:900] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, shard_rows=500)
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for query, near in got.items():
        scores = (vectors * vectors[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        assert sorted(near) == list(range(1, 11))
        hits += len({i for i, _ in near.values()} & set(best))
        assert all(abs(scores[i] - s) < 1e-9 for i, s in near.values())
    assert hits / (10 * len(got)) > 0.9
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
