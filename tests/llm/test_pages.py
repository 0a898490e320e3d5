from __future__ import annotations

import itertools
import time

import pytest

from refinery.llm import pages

ARTICLE = ("<h1>Title &amp; more</h1><p>First <b>bold</b>\n  text with <a href='/x'>a link</a>.<p>Second &lt;p&gt; "
           "paragraph, long enough to look like prose.<br>New line<ul><li>item one<li>item two</ul>")
WANT = ("Title & more\n\nFirst bold text with a link.\n\nSecond <p> paragraph, long enough to look like prose. New line"
        "\n\nitem one\n\nitem two")
#: Pages made up for the tests: the same article in different surroundings.
MAKES = {
    "plain": "<html><head><title>t</title><script>var a='</p><p>no';</script></head><body><nav><ul><li><a href=/>Home</a>"
             "</ul></nav><article>{}</article><footer>&copy; me</footer></body></html>",
    "cut off": "<nav><a href=/>Home</a></nav><div class=ad>Buy now</div><article>{}</article><footer>us <a href=\"",
    "main": "<header><h1>Site</h1></header><!-- <p>no --><aside class='side'>Most read</aside><main id=main>{}</main>"
            "<section id='comments'><p>I disagree with all of this.</p></section><form><label>Mail</label><p>Join</p></form>",
    "divisions": "<div class='top-menu'><a href=/a>A</a> <a href=/b>B</a></div><div class='cookie-notice'><p>We use cookies.</p>"
                 "</div><div class='post-content'>{}</div><div class='sidebar'><p>Related</p></div><div id='footer'>2020</div>",
    "grid": "<body class='has-sidebar'><div class=siteHeader><p>News of the town</p></div><div id='main-content'><div><div class=c8>{}"
            "<div class='related-posts'><ul><li><a href=/r>Read on</a></ul></div></div><div class='c4 sidebar'><p>Most read this week, "
            "a longer text of the site.</p></div></div></div><section id=comments><ol><li><div class=content><p>A reader wrote this "
            "long comment.</p><p>And a second paragraph of it.</p></div></ol></section></body>",
    "category": "<nav><a href=/>Home</a></nav><article class='post category-cookies tag-search'>{}</article><footer>us</footer>",
    "about cookies": "<nav><a href=/>Home</a></nav><article id=cookies>{}</article><footer>us</footer>",
    "sidebar wrap": "<div class=site-header><p>News of the town</p></div><div id='content-sidebar-wrap'><div id='content'>{}</div>"
                    "<div id=sidebar><p>Most read this week, a longer text of the site.</p></div></div><div id=footer>2020</div>",
    "form": "<body><form id=aspnetForm action=/><div id=header><p>News of the town</p></div><div><div>{}</div></div>"
            "<div id=footer><p>A longer text about the makers of this site.</p></div></form></body>",
    "form with article": "<form id=form1><article>{}</article></form>",
    "many comments": "<div class=entry>{}</div><div id=comments>" + "<div><div class=content><p>A reader wrote this long comment "
                     "about the text.</p><p>And a second paragraph of it.</p></div></div>" * 50 + "</div>",
    "teasers": "<main>{}</main><div class=sidebar>" + "<article><h2>Other news</h2><p>A few words about other news of this "
               "week.</p></article>" * 9 + "</div>",
    "unnamed": "<div><ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul></div><div>{}</div><div><a href=/3>Imprint</a></div>",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(MAKES["plain"].format(f"<h1>{i}</h1>" + f"<p>Some words of page {i}, and a few more.</p>" * (i % 7)),) for i in range(60)]
    return pages.train_page_model(spark.createDataFrame([*rows, (None,), ("",)], "html string"))


def test_article_is_found_in_all_makes(spark, model):
    rows = [(i, m.format(ARTICLE), "own") for i, m in enumerate(MAKES.values())]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id int, html string, TEXT string"), model)
    assert found.columns == ["page_id", "html", "text"]
    assert {r.page_id: r.text for r in found.collect()} == {i: WANT for i in range(len(MAKES))}


@pytest.mark.parametrize("kept", [
    "<p class=search>About search engines.</p>", "<div class='story-header'><p>About search engines.</p></div>",
    "<blockquote class=social>About search engines.</blockquote>", "<section id=comment-on-policy><p>About search engines.</p></section>"])
def test_names_of_subjects_keep_text_of_an_article(model, kept):
    page = f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>Some words of the page.</p>{kept}<p>The end of it.</p></article>"
    assert model.main_text(page) == "Title\n\nSome words of the page.\n\nAbout search engines.\n\nThe end of it."


def test_forms_inside_an_article_are_left_out(model):
    form = "<form><p>Your mail</p><input></form>"
    page = "<article><h1>Title</h1><p>Some words.</p>{}<p>The end of it.</p></article>"
    assert model.main_text(page.format(form)) == "Title\n\nSome words.\n\nThe end of it."
    division = "<div><div class=content><h1>Title</h1><p>Some words of the page.</p>{}<p>The end of it.</p></div></div>"
    assert model.main_text(division.format(form)) == "Title\n\nSome words of the page.\n\nThe end of it."


@pytest.mark.parametrize("piece", ["<div>", "<a \"", "<p><td><div>", "<p", "<!-- ", "<li><ul>", "<a '\">", "<form>", "<x\"y"])
def test_time_grows_with_the_page_only(model, piece):
    start = time.process_time()
    model.main_text("<article><p>Some words.</p></article>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 60


def test_unclosed_comments_hide_the_rest(model):
    assert model.main_text("<article><p>Some words of the page.</p><!-- <p>no</p> nor this") == "Some words of the page."


def test_odd_pages(spark, model):
    rows = [(None,), ("",), ("<",), ("<article>",), ("<article><p>" + "long words " * 50_000 + "</p></article>",),
            ("<div>" * 3000 + "<article><p>deep text here</p></article>",)]
    found = [r.text for r in pages.extract_text(spark.createDataFrame(rows, "html string"), model).collect()]
    assert found[:2] == ["", ""] and found[3] == "" and len(found[4]) == 549_999 and found[5] == "deep text here"
    assert pages.extract_text(spark.createDataFrame([], "html string"), model).collect() == []


def test_marginals_equal_the_sum_over_all_labellings(model):
    nodes, _ = pages.read_page("<div><article><p>one two three</p><ul class=menu><li>x</ul></article><p>y</p></div>")
    fits, keys = zip(((1.0, 0.0, 0.0), None), *map(model.own, nodes[1:]))
    between = model.between()
    total, content = 0.0, [0.0] * len(nodes)
    for kinds in itertools.product(range(3), repeat=len(nodes)):
        chance = 1.0
        for i, n in enumerate(nodes):
            chance *= fits[i][kinds[i]]
            if i:
                chance *= between[keys[i]][kinds[n.parent]][kinds[i]]
        total += chance
        content = [c + chance * (k == pages.MAIN) for c, k in zip(content, kinds)]
    assert model.content(nodes) == pytest.approx([c / total for c in content])
