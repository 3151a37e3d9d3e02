"""Embedding groups against brute force, and article extraction on labelled and odd pages."""

from __future__ import annotations

import numpy as np
import pytest

from bazaar.llm import embeddings, page_text
from bazaar.llm.page_blocks import leaf_blocks
from bazaar.llm.page_samples import labelled_pages


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.13).astype(np.float32).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(200 + i, vectors[0], 0) for i in range(5)] + [(3, vectors[3], 1), (300, vectors[0], None), (301, None, 0),
             (302, [0.0] * 16, 0), (303, [float("nan")] + [1.0] * 15, 0), (304, [None] + [1.0] * 15, 0), (305, [], 1),
             (306, vectors[1][:8], 1), (307, [2 * x for x in vectors[0]], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = [v is not None and len(v) and None not in v and np.isfinite(v).all() and any(v) and label is not None
              for _, v, label in rows]
    links, group = [0] * len(rows), list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if usable[a] and usable[b] and rows[a][2] == rows[b][2] and len(rows[a][1]) == len(rows[b][1]):
                x, y = np.array(rows[a][1], float), np.array(rows[b][1], float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    links[a] += 1
                    links[b] += 1
                    group = [group[b] if g == group[a] else g for g in group]
    first = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    want = sorted((r[0], n, first[g], r[0] == first[g]) for r, n, g in zip(rows, links, group))
    assert sum(links) > 100
    assert sorted(map(tuple, embeddings.similar_vectors(spark, frame).collect())) == want
    assert embeddings.similar_vectors(spark, frame.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    return page_text.fit_article_model(labelled_pages(page_text.TRAINING_PAGES))


def test_held_out_blocks_are_labelled_right(model):
    wrong = total = 0
    for page in labelled_pages(200, seed=7):
        blocks, truth = page_text.marked_blocks(page)
        wrong += sum(a != b for a, b in zip(page_text.article_labels(blocks, model), truth))
        total += len(truth)
    assert wrong < 0.01 * total


def test_article_without_furniture(model):
    # A made-up page with unclosed tags, a script holding markup, and furniture inside the article.
    html = """<html><head><title>no</title><script>var t = "</p>";</script></head><body>
      <nav><a href=/>Home</a> <a href=/x>News</a></nav><div class="cookie-notice">We use cookies on this site.</div>
      <article><h1>A title &amp; more</h1><p>First <b>bold
      part</b> of a longer sentence, with words.<p>Second &lt;tag&gt; sentence is here too.
      <div class="ad">Buy this wonderful thing today, it is cheap.</div><p>Third sentence ends the text.</article>
      <section class="comments"><p>I disagree with all of this article.</p></section>
      <footer>&copy; Example</footer></body></html>"""
    assert page_text.article_text(html, model) == (
        "A title & more First bold part of a longer sentence, with words. Second <tag> sentence is here too. "
        "Third sentence ends the text.")


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<div>", "<a href=/>", ""])
def test_head_left_open_ends_where_the_body_starts(start):
    head = "<html><head><title>no</title> <meta charset=utf-8><style>p {}</style><script>no()</script>\n"
    assert [b.text for b in leaf_blocks(f"{head}<noscript><img src=x><p>no</noscript>{start}Text of the page.")] == [
        "Text of the page."]
    assert [b.text for b in leaf_blocks(f"{head}</head>{start}Text of the page.")] == ["Text of the page."]


def test_text_that_is_not_shown_is_no_block():
    page = ("<p hidden>no <b>no</b></p><p>First.</p><div style='color: red; Display : none'><p>no</p><ul><li>no</ul></div>"
            "<p style='display: block'>Last.</p>")
    assert [b.text for b in leaf_blocks(page)] == ["First.", "Last."]


def test_odd_pages(spark, model):
    pages = [None, "", "<", "<p", "</div></div>", "<!-- open", "<div>" * 3000 + "x", "&amp" * 10]
    frame = spark.createDataFrame([(i, None, html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    got = page_text.extract_articles(spark, frame, model).collect()
    assert len(got) == len(pages) and all(r["n_chars"] == len(r["text"]) for r in got)
    assert page_text.extract_articles(spark, frame.limit(0), model).count() == 0
    assert leaf_blocks("a<br>b<p>c")[0].text == "a" or leaf_blocks("a<br>b<p>c")[0].text == "a b"
