"""Main text, whitening and source divergence against plain versions of themselves, on small and odd rows."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from hirelens.llm import divergence, main_text, whitening
from tests.compare import diff, rows_of_spark, rows_of_sql

# Main text

ARTICLE = ("<h1>Rain &amp; wind</h1><p>It rained all day, they say; nobody went out.<p>Short.</p>"
           "<ul><li>One<li>Two</ul><blockquote>So\n it <b>goes</b>&nbsp;on.</blockquote>")
TEXT = "Rain & wind\nIt rained all day, they say; nobody went out.\nShort.\nOne\nTwo\nSo it goes on."
AROUND = ('<header><a href="/">Daily</a> news, every day.</header><nav><ul><li><a>Home</a></ul></nav>'
          '<div class="cookie-notice">We use cookies, dear reader. Accept?</div><script>var a = "</p><p>x";</script>')
AFTER = ('<aside>Also read: a lot, and more.</aside><section id="comments"><article>First, I agree!</article></section>'
         '<form>Your name, please: <input></form><footer>All rights, reserved.</footer>')


@pytest.mark.parametrize("opening, closing", [("<article>", "</article>"), ('<div id="post">', "</div>"),
                                              ("<main><div>", "</div></main>"), ("", "")])
def test_finds_the_article_among_other_parts(opening, closing):
    html = f'<html><head><title>t</title></head><body class="with-sidebar">{AROUND}{opening}{ARTICLE}{closing}{AFTER}'
    assert main_text.main_text(html) == TEXT


def test_paths_with_little_text_are_left_out():
    # Nothing here is named: only length, links and punctuation tell the parts apart.
    links = "<div class=x><p>More <a>about this</a></p><p><a>Something else</a></p></div>"
    story = "<div class=y><h2>Head</h2>" + "<p>A sentence of fair length, with a comma; it ends here.</p>" * 5 + "</div>"
    lines = main_text.main_text(f"<body>{links}<div class=z>Today</div>{story}</body>").split("\n")
    assert lines[0] == "Head" and len(lines) == 6


@pytest.mark.parametrize("html, text", [
    ("", ""), ("no markup < at all", "no markup < at all"), ("<p", "<p"), ("</div></p>", ""), ("<!-- x", ""),
    ("<script>never closed", ""), ('<p title="a > b">x</p>', "x"), ("<p>&lt;p&gt; &#233;&copy</p>", "<p> é©"),
    ("<p>a<br>b</p>", "a b"), ("<p hidden>a</p><p>b</p>", "b")])
def test_odd_pages(html, text):
    assert main_text.main_text(html) == text


def test_every_page_has_a_row(spark):
    rows = [(1, None, None, "k"), (2, "u", "<p>a</p>", None), (2, "u", "<p>a</p>", None), (None, "v", "<div>" * 5000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, main_text.extract_main_text(pages).collect()), key=str)
    assert got == sorted([(1, None, "", 0), (2, "u", "a", 1), (2, "u", "a", 1), (None, "v", "", 0)], key=str)
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


# Whitening

def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(rows)],
                                 "vec_id long, embedding array<float>, i string, n int")


def test_whitened_vectors_match_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = data.tolist() + [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("-inf")] * 6, [1.0, 2.0], []]
    got = whitening.whitened_components(vectors(spark, rows).repartition(5), 4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * data.astype(float)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    found = got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got.explained.to_numpy()[:4], values[::-1][:4] / values.sum())
    whole = x.astype(np.int64)
    assert got.deviation.astype(int).tolist()[::4] == ((len(x) * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert set(got.n) == {300} and got.identity_error.max() < 1e-12


def test_sums_beyond_64_bits_stay_exact(spark):
    rows = [[float(2 ** 30), 0.0], [0.0, float(2 ** 30)], [float(2 ** 30), float(2 ** 30)]]
    got = whitening.whitened_components(vectors(spark, rows)).collect()
    totals = [2 ** 37 + 3_000_000] * 2
    assert {r.vec_id: int(r.deviation) for r in got} == {
        i: sum((3 * (64 * int(c) + 1_000_000) - t) ** 2 for c, t in zip(v, totals)) for i, v in enumerate(rows)}


@pytest.mark.parametrize("rows", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whitening.whitened_components(vectors(spark, rows)).collect() == []


# Source divergence

def documents(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string, source string, terms string, n int")


def test_divergence_matches_plain_sql(spark):
    rng = np.random.default_rng(3)
    words = "a B ä Ü 数据 the The x9y re-do 'tis end".split()
    rows = [(" ".join(rng.choice(words, rng.integers(0, 30))), str(rng.choice(["en", "de", ""])),
             str(rng.choice(["s1", "s2", "s3"])), "t", 1) for _ in range(80)]
    rows += rows[:5] + [(None, None, None, None, None), ("", "en", "silent", None, None), ("12 34", "xx", "a", None, None),
                        ("rare", "xx", "b", None, None), ("long " * 5000, "en", "s1", None, None)]
    docs = documents(spark, rows)
    con = duckdb.connect()
    documents_ = docs.toPandas()
    con.register("documents", documents_)
    want = rows_of_sql(con, divergence.SOURCE_DIVERGENCE_SQL)
    assert diff(rows_of_spark(divergence.source_divergence(docs)), want) == ""
    # The vocabulary may come in several parts.
    assert diff(rows_of_spark(divergence.source_divergence(docs, vocabulary_terms=4)), want) == ""


def test_no_documents_no_divergence(spark):
    assert divergence.source_divergence(documents(spark, [])).collect() == []
