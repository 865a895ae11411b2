"""Main-text extraction on small made-up pages."""

import random
import time

import pytest

from adrank.llm.html_text import Page, extract_text, main_text

PROSE = "A sentence of the article that is long enough to count as prose, with a comma."


def page(body, extra=""):
    return (f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var x='</p>';</script></head><body>"
            f"<nav><ul><li><a href='/'>Home of many links and words</a></ul></nav><!-- <p>hidden</p> -->{extra}{body}"
            f"<footer>&copy; somebody</footer>")


def test_keeps_the_article_only(spark):
    article = (f"<article class='post-12'><header><h1>Head &amp; line</h1></header><p>{PROSE}<b> bold\n\t text</b><br>end"
               "<p>Short.<ul><li>One<li><a href='#'>Two</a></ul><div class='share'>Share!</div></article>"
               f"<section class='comments'><p>{PROSE}</p><p>{PROSE}</p></section><aside>{PROSE}</aside>")
    cookie = f"<div class='cookie-notice'>{PROSE}</div><div class='ad'>Buy</div>"
    rows = [(k, "http://h/x", page(article, cookie), 1) for k in range(3)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    expected = f"Head & line\n{PROSE} bold text end\nShort.\nOne\nTwo"
    assert [r.text for r in found] == [expected] * 3


def test_the_host_outvotes_an_odd_page(spark):
    usual = page(f"<div class='main'><p>{PROSE}</p></div><div class='box'><p>x</p></div>")
    odd = page(f"<div class='main'><p>Brief.</p></div><div class='box'><p>{PROSE * 3}</p></div>")
    rows = [(k, "http://h/", usual) for k in range(9)] + [(9, "http://h/", odd), (10, "http://other/", odd)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == PROSE and found[9] == "Brief." and found[10] == PROSE * 3


def test_subdivisions_keep_what_stands_around_them(spark):
    parts = f"<div class='part'><p>{PROSE}</p></div>" * 3
    article = page(f"<article><h1>Head</h1><p>Lead.</p>{parts}<article><p>A reader's reply. {PROSE}</p></article></article>")
    plain = page(f"<div class='post'><h1>Head</h1>Lead.<section><p>{PROSE}</p></section><blockquote>{PROSE}</blockquote>"
                 f"<ul><li>{PROSE}</ul></div>")
    pages = spark.createDataFrame([(1, "//a", article), (2, "//b", plain)], "page_id long, url string, html string")
    assert {r.text for r in extract_text(pages).collect()} == {"\n".join(["Head", "Lead.", PROSE, PROSE, PROSE])}


def test_careless_markup(spark):
    rows = [(1, "//a", f"<head><title>x</title><body><p>{PROSE}<svg width='1'/> <a href=/it's>It's</a> good"),
            (2, "//b", f"<div class='post'><p>{PROSE}</p><a href='#'><div>In a link</a>after it</div>")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: f"{PROSE} It's good", 2: f"{PROSE}\nIn a link\nafter it"}


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, ""), (None, "x", "no markup &lt; at all"), (2, "http://h", "<p>cut off <b"), (2, "//h", "<script>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted((r.text for r in extract_text(pages).collect())) == ["", "", "", "cut off", "no markup < at all"]
    assert extract_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("names", [
    "no-sidebar", "content has-sidebar", "post type-post category-social", "post tag-cookies", "comments-open",
    "entry share-enabled", "sidebar", "widget"])
@pytest.mark.parametrize("form", [
    "<article class='{0}'><h1>Head</h1><p>{1}</p></article>", "<div class='{0}'><article><h1>Head</h1><p>{1}</p></article></div>",
    "<div class='{0}'><h1>Head</h1><p>{1}</p></div>"])
def test_names_do_not_hide_the_article(names, form):
    around = f"<div class='comments'><p>{PROSE}</p><article><p>{PROSE * 4}</p></article></div><div class='menu'>Menu</div>"
    assert main_text(Page(page(form.format(names, PROSE * 5), around)), []) == f"Head\n{PROSE * 5}"


def test_text_in_several_containers_comes_whole(spark):
    body = (f"<div class='top'><a href='/'>Site of many names</a> and more</div><div class='post'><h1>Head {{0}}</h1><div class='lead'>"
            f"Lead {{0}}.</div><div class='text'><p>{PROSE}</p><p>{PROSE}</p></div></div>")
    rows = [(k, "http://h/", page(body.format(k))) for k in range(5)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in found) == [f"Head {k}\nLead {k}.\n{PROSE}\n{PROSE}" for k in range(5)]


def test_every_word_of_a_made_up_article_is_kept_and_nothing_else():
    rng = random.Random(2)
    for _ in range(200):
        expected, article = [], ""
        for k in range(rng.randrange(1, 9)):
            words = " ".join(rng.choice(["tea", "caf\u00e9", "&lt;x&gt;", "<b>bold</b>", "<a href='#'>link</a>"]) for _ in range(20))
            article += rng.choice(["<p>{}</p>", "<p>{}", "<div class='part'>{}</div>", "<h2>{}</h2>", "<ul><li>{}</ul>"]).format(words)
            expected.append(words.replace("<b>bold</b>", "bold").replace("<a href='#'>link</a>", "link")
                            .replace("&lt;x&gt;", "<x>"))
        assert main_text(Page(page(f"<article>{article}</article>")), []) == "\n".join(expected)


def test_deep_and_long_pages_take_time_in_proportion():
    started = time.monotonic()
    deep = "<div>" * 10_000 + PROSE
    assert main_text(Page(deep), []) == PROSE
    spread = "".join(f"<div class='{'ab'[k % 2]}'></i>{PROSE}" for k in range(10_000))
    assert main_text(Page(spread), [])
    assert time.monotonic() - started < 5
