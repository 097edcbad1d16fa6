"""Web pages made up for the tests: broken markup, repeated sentences and misleading names."""

import pytest

from denialkit.llm.pages import main_texts


def texts(spark, pages):
    rows = spark.createDataFrame([(i, "http://a.example/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in main_texts(rows).orderBy("id").collect()]


@pytest.mark.parametrize("html, text", [
    ("<p>One<![foo[x]]> two</p>", "One two"), ("<![CDATA[x]]><p>One</p>", "One"), ("<p>One<![if", None),
    ("<p>One</b></div><div>two", "One two"), ("<p class=>a</p><p =''>b</p>", "a b"), ("<!DOCTYPE x [<!ENTITY y 'z'>]><p>One</p>", None),
    ("<<p>>One", None), ("&#xD800; &#0; &bogus; a", None), ("<p>One</p><!-- never closed", None), ("<" * 3000, None)])
def test_broken_markup_does_not_stop_the_job(spark, html, text):
    got = texts(spark, [html, "<p>Next</p>"])
    assert got[1] == "Next" and text in (None, got[0])


def test_a_sentence_that_many_articles_share_stays(spark):
    shared = "<h2>Summary</h2><p>The results were as expected.</p>"
    box = "<ul><li>Home</li><li>Archive</li></ul>"
    pages = [f"<body>{box}<article><h1>Story {i}</h1>{shared}<p>Own text {i}</p></article></body>" for i in range(15)]
    assert texts(spark, pages) == [f"Story {i} Summary The results were as expected. Own text {i}" for i in range(15)]


def test_names_never_remove_the_whole_text(spark):
    inner = "<h1>Title</h1><p>All of the text.</p><nav>Menu</nav>"
    assert texts(spark, [f'<div class="main banner">{inner}</div>', f'<div class="banner">Ad</div><div>{inner}</div>']) == [
        "Title All of the text."] * 2
