"""Page text, web archives and nearest neighbours."""

import io
import time
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewyard.llm import archives
from reviewyard.llm.archives import archive_pages, payload_digest
from reviewyard.llm.main_text import extract_main_text, main_text
from reviewyard.llm.neighbours import nearest_neighbours

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
<div class="cookie-notice">We use cookies, many, many cookies.</div>
<{0}><h1>Title &amp; more</h1><p>First  <b>para</b>graph,<br>with &eacute;, commas.<p>Second one.
<ul><li>item<li>other</ul></{0}>
<div id="comments"><p>I disagree, strongly, with all of it, and so on, and on.</p></div>
<aside>Read this too</aside><form><p>Name</p></form><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "main", "div", "section"])
def test_article_is_found(tag):
    assert main_text(PAGE.format(tag)) == "Title & more\nFirst paragraph, with é, commas.\nSecond one.\nitem\nother"


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("   ", ""), ("just text", "just text"), ("<p>a", "a"), ("<p>a</div></p>b", "a\nb"),
    ("<article><p>x < y &lt; z</p></article>", "x < y < z"), ("<!-- <p>no</p>", ""), ("<script>x", ""),
    ('<p title="a>b">c</p>', "c"), ("<article><p><b>One.<br><p>Two", "One.\nTwo")])
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("around", [
    '<div class="layout has-sidebar">{}</div>', '<div class="elementor-widget">{}</div>', '<div class="sidebar-layout">{}</div>',
    "<form>{}</form>", '<form><div id="search-page"><fieldset>{}</fieldset></div></form>', '<div class="comments-open">{}</div>'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_is_kept_whatever_holds_it(around, tag):
    article = f'<{tag}><h2 id="how-to-search">How to search</h2><p>Type a word, then press the key, and wait.</p></{tag}>'
    page = '<body><nav><a href="/">Home</a></nav>' + around.format(article + '<div class="sidebar">Read this</div>') + "</body>"
    assert main_text(page) == "How to search\nType a word, then press the key, and wait."


def test_long_comments_stay_out():
    comments = "<li><article><p>I disagree, strongly, with all of it.</p></article></li>" * 30
    for tag in ("article", "div"):
        page = f'<{tag}><p>A short text, which many people read, and few like.</p></{tag}><ol id="comments">{comments}</ol>'
        assert main_text(page) == "A short text, which many people read, and few like."


def test_titles_leads_and_short_sections_beside_the_text_stay():
    long = "<p>Many words, with commas, make a long text, and so it goes on, and on, and on.</p>" * 9
    page = f"""<body><div><h1>Title</h1><p>A lead paragraph.</p><div class="text">{long}</div><h2>More</h2>
        <div><p>Short part</p></div><section><h2>End</h2><p>That was all.</p></section>
        <h3>Elsewhere</h3><p><a href="/x">Another page.</a></p></div></body>"""
    lines = main_text(page).split("\n")
    assert lines[:2] == ["Title", "A lead paragraph."] and lines[11:13] == ["More", "Short part"]
    assert lines[13:] == ["End", "That was all."]
    page = f'<body><div><h1>Title</h1><div><div class="text">{long}</div></div></div></body>'
    assert main_text(page).startswith("Title\nMany words")


@pytest.mark.parametrize(("inner", "text"), [
    ('<p class="ad">Buy now</p><p class="advert">Buy more</p><div class="share-buttons">Share</div>', ""),
    ('<section id="comments"><p>Nice one!</p></section>', ""),
    ('<section class="social-science"><p>Kept.</p></section>', "Kept.\n"),
    ('<div class="share-of-market">Kept.</div>', "Kept.\n"),
    ('<section id="search"><p>Kept.</p></section><div class="search-results-analysis">Too.</div>', "Kept.\nToo.\n"),
    ("<p>one <math><mi>x</mi><mo>=</mo><mn>1</mn></math> two <svg><g><title>t</title></g></svg>three "
     "<button>b</button>four<script>x<y</script> five</p>", "one x=1 two three four five\n"),
])
def test_parts_of_an_article(inner, text):
    """Adverts and comments go, whatever holds them; sections stay whatever their name; inline parts split no block."""
    line = "A long line of the article, with commas, which goes on for quite a while."
    assert main_text(f"<body><article><p>{line}</p>{inner}<p>{line}</p></article></body>") == f"{line}\n{text}{line}"


@pytest.mark.parametrize("part", ["a <b ", "<b>x", "</i>x", "<p><b>", '<b x=">" ', "<ul><li>", "< ", "<b><div>x</div>"])
def test_time_grows_with_broken_pages(part):
    started = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 20  # hours, if each tag read the rest of the page


def test_deep_and_long_pages():
    assert main_text("<div>" * 5000 + "deep") == "deep"
    assert len(main_text("<article><p>" + "word, " * 100_000)) == 599_999


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(5, "u5", "same"), (3, "u3", "same"), (9, "u9", "same"), (1, None, None), (2, "u 2", ""), (7, "u7", "é" * 70_000)]
    return spark.createDataFrame([(*x, "c") for x in rows], "page_id long, url string, html string, refers_to string")


def test_pages_keep_ids_and_lengths(pages):
    found = {r.page_id: (r.url, r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert found[1] == (None, "", 0) and found[5] == ("u5", "same", 4) and found[7][2] == 70_000


def test_archives_give_back_every_page(pages):
    found = {r.page_id: r for r in archive_pages(pages).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 5: ("revisit", 3), 7: ("response", None), 9: ("revisit", 3)}
    for row in pages.collect():
        payload = (row.html or "").encode()
        assert (found[row.page_id].payload_bytes, found[row.page_id].payload_digest) == (len(payload), payload_digest(payload))


def test_small_payloads_are_never_revisits(pages):
    found = {r.page_id: r.record_type for r in archive_pages(pages, least_bytes=5).collect()}
    assert set(found.values()) == {"response"}


def test_members_of_plain_and_wide_zip_files():
    for wide in (False, True):
        target = io.BytesIO()
        with zipfile.ZipFile(target, "w", zipfile.ZIP_STORED) as package:
            package.comment = b"note"
            for name in ("a", "b/c"):
                with package.open(name, "w", force_zip64=wide) as member:
                    member.write(name.encode() * 100)
        data = target.getvalue()
        places = archives.members(pa.PythonFile(io.BytesIO(data), "r"), len(data))
        assert {x: data[a:a + n] for x, (a, n) in places.items()} == {"a": b"a" * 100, "b/c": b"b/c" * 100}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(1500, 16)) + rng.normal(size=(1, 16)) * 3 * (i % 3) for i in range(2)])
    vectors[100:140] = vectors[100]  # many equal vectors
    rows = [(i, x.tolist(), 1) for i, x in enumerate(vectors)]
    rows += [(5000, None, 1), (5050, [0.0] * 16, 1), (5100, [float("nan")] * 16, 1), (5150, [None] * 16, 1), (5200, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard int")
    found = nearest_neighbours(frame, F.col("vec_id") % 50 == 0).toPandas().sort_values(["query_id", "rank"])
    length = np.linalg.norm(vectors, axis=1)
    hits = 0
    for i in range(0, 3000, 50):
        scores = vectors @ vectors[i] / length / length[i]
        scores[i] = -2
        best = np.lexsort((np.arange(3000), -np.round(scores, 12)))[:5]
        own = found[found.query_id == i]
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, scores[own.vec_id], atol=1e-12)
        hits += len(set(best) & set(own.vec_id))
    assert len(found) == 300 and hits >= 0.97 * 300


def test_fewer_vectors_than_asked_for(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(frame, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert nearest_neighbours(frame.where("false"), F.col("vec_id") == 0).collect() == []
