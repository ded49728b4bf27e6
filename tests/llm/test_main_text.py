"""Main text of pages with ordinary class names, repeated headings and varied layouts."""

from __future__ import annotations

import random

import pytest

from amity.llm import main_text

PAGES = "page_id long, url string, html string, host string"


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article><p>Text.</p></article></body>",
    "<main class=no-sidebar><p>Text.</p></main>",
    "<article class='post comments-open'><p>Text.</p></article>",
    "<article><section id=social-history><p>Text.</p></section></article>",
    "<div class='with-comments content'><p class=notice>Text.</p></div>",
])
def test_ordinary_names_do_not_empty_a_page(page):
    assert [text for name, text, _ in main_text.blocks(page) if "!" not in name] == ["Text."]


@pytest.mark.parametrize("name", ["cookie-notice", "navLeft", "comments", "ad_slot", "site-footer", "sidebar-right-top", "x comment-list"])
def test_parts_beside_the_article_are_dropped(name):
    assert all("!" in path for path, _, _ in main_text.blocks(f"<div class='{name}'><p>Beside.</p></div>"))


def test_headings_stay_and_template_texts_go(spark):
    rows = [(i, f"http://a.org/{i}", f"<article><h2>Abstract</h2><p>A text on matter {i}.</p><div>Subscribe now.</div></article>", "x") for i in range(9)]
    found = main_text.extracted(spark.createDataFrame(rows + rows[:1], PAGES)).collect()
    # The last block is the same on all pages; only the wrapper can tell that.
    assert sorted(r.text for r in found) == sorted(f"Abstract A text on matter {i}." for i in [0, *range(9)])


def test_wrapper_of_varied_pages_stays_short():
    rng = random.Random(1)
    kinds = ["<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<div><p>{}</p></div>", "<table><tr><td>{}</table>", "<blockquote>{}</blockquote>"]
    whole = None
    for _ in range(800):
        page = "<article>" + "".join(rng.choice(kinds).format(rng.random()) for _ in range(60)) + "</article>"
        own = main_text.Wrapper.of_page(main_text.blocks(page))
        whole = whole.aligned(own) if whole else own
    assert len(whole.groups) < 200 and whole.pages == 800


def test_empty_table(spark):
    assert main_text.extracted(spark.createDataFrame([], PAGES)).count() == 0
