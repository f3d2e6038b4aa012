"""Main text of hand-made pages, and the cut against all labellings."""

from __future__ import annotations

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm.main_text import extract_main_text, main_text, minimum_cut

# Made-up pages: what they hold, and their article.
STORY = "The river rose all night. By morning the lower fields were under water."
PAGES = {
    "marked article": (
        f"<body><header><h1>Daily News</h1></header><nav><a href=/>Home</a></nav><main><h1>Flood</h1>"
        f"<p>{STORY}</p></main><footer>&copy; Daily News</footer>", f"Flood {STORY}"),
    "header within the article": (
        f"<article><header><h1>Flood</h1></header><p>{STORY}<aside>Buy boots now!</aside>"
        f"<p>It fell on Monday.</article><p>All rights reserved.", f"Flood {STORY} It fell on Monday."),
    "only class names": (
        f"<div class='site has-sidebar'><div class=top-menu><ul><li><a>Home</a><li><a>Sport</a></ul>"
        f"</div><div class='entry-content'><h1>Flood</h1><p>{STORY}</p></div><div id=sidebar>"
        f"<p>Weather for the week, all towns and all days, with wind.</p></div></div>", f"Flood {STORY}"),
    "readers' comments": (
        f"<article><h1>Flood</h1><p>{STORY}</p></article><section class=comments><article><p>My cellar "
        f"is full of water and nobody came to help us.</p></article></section>", f"Flood {STORY}"),
    "comments within the article": (
        f"<article><p>{STORY}</p><div id='comments'><p>I saw it too. It was terrible to watch.</p></div>"
        f"</article>", STORY),
    "no marks at all": (
        f"<table><tr><td><a>Home</a><td><a>Sport</a><td><a>Culture</a></table><p>{STORY}<p>It rained "
        f"for nine days, said the mayor.<div><a>Next page</a></div>",
        f"{STORY} It rained for nine days, said the mayor."),
    "a form around the page": (
        f"<form action=/page><div><h1>Flood</h1><p>{STORY}</p></div><div class=search>Search this site"
        f"<input name=q><select><option>News</select></div></form>", f"Flood {STORY}"),
    "a menu without marks in the article": (
        f"<article><p>{STORY}</p><ul><li><a>More floods</a></li><li><a>More rain</a></li><li><a>Maps"
        f"</a></li></ul></article>", STORY),
    "a cookie notice": (
        f"<div class='cookie-notice'><p>We use cookies to make this site better for you.</p></div>"
        f"<article><p>{STORY}</p></article>", STORY),
    "hidden text and scripts": (
        f"<article><p>{STORY}</p><p hidden>Not shown.</p><script>if (a < b) x('</p>')</script>"
        f"<style>p > b {{}}</style><!-- <p>old</p> --></article>", STORY),
    "white space, references and inline elements": (
        "<article><p>Fish\n &amp;&nbsp; chips<br>cost <b>t</b>en&#8364;.</p>\t<p>a&lt;b&am</p></article>",
        "Fish & chips cost ten€. a<b&am"),
    "nothing": ("", ""), "only a menu": ("<nav><a>Home</a></nav>", ""), "no page": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_the_cut_is_the_cheapest_labelling():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(1, 8)
        costs = [rng.randint(-40, 40) / 8 for _ in range(n)]
        edges = [(a, b, rng.randint(0, 24) / 8) for a in range(n) for b in range(a)
                 if rng.random() < .5]

        def price(labels):
            return (sum(max(c, 0) if not k else max(-c, 0) for c, k in zip(costs, labels))
                    + sum(c for a, b, c in edges if labels[a] != labels[b]))

        assert price(minimum_cut(costs, edges)) == min(
            map(price, itertools.product([True, False], repeat=n)))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(
    ["<p>", "</p>", "<div class=ad>", "</div>", "<article>", "</article>", "<li>", "</ul>", "<ul>", "<",
     "&", "&#x", "<!", "<![x[", "<!--", "-->", "]]>", "<?", "<a href='", "'>", "</", "<script>", "word ",
     "</script>", "<b hidden>", "</b>", "<td>", "</table>", "\x00", "<br/>", "<table", " a=b", ">"])))
def test_any_markup_is_read(parts):
    main_text("".join(parts))


def test_long_and_deep_pages():
    assert main_text("<article>" + "<p>One more.</p>" * 20_000 + "</article>").count("more") == 20_000
    assert main_text("<div>" * 20_000 + f"<p>{STORY}") == STORY
    mixed = "<h2><a>Link</a></h2><p>A sentence with some more words in it.</p>" * 3_000
    assert main_text(mixed).count("sentence") == 3_000


def test_table_of_pages(spark, docs):
    html = PAGES["marked article"][0]
    rows = [(1, "u", html, 5), (1, "u", html, 5), (None, None, None, 6)]
    got = extract_main_text(spark.createDataFrame(
        rows, "page_id long, url string, html string, n_chars int"))
    text = f"Flood {STORY}"
    assert [tuple(r) for r in got.collect()] == [
        (1, "u", text, len(text))] * 2 + [(None, None, "", 0)]
    assert extract_main_text(got.withColumn("html", got.text).limit(0)).count() == 0
