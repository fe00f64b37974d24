"""Content of made-up pages."""

from __future__ import annotations

from tessera.llm.main_text import extract_main_text, main_text

LONG = "A paragraph of the article, with enough words to look like prose &amp; no menu."

PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div class="cookie-notice">We use cookies and tell you so at length, in a whole sentence.</div>
<article><h1>The <b>title</b></h1><p>{LONG}</p><script>var no = "</p>";</script>
<div class="ad">Buy this thing now, it is very good and quite cheap, they say.</div>
<p>Short&nbsp;one.</p><ul><li>first item</li><li>second<br>item</li></ul><form>Write <input></form>
<p>{LONG}</p></article><aside>Related reading about something else entirely.</aside>
<section id="comments"><p>I read this with great interest and have an opinion on it.</p></section>
<footer>Imprint</footer></body></html>"""


def test_article_without_what_surrounds_it():
    text = LONG.replace("&amp;", "&")
    assert main_text(PAGE).split("\n\n") == ["The title", text, "Short one.", "first item", "second item", text]


def test_page_without_article_element():
    page = f"<div class='menu'><a>x</a></div><div><h2>Head</h2><p>{LONG}</p><p>{LONG}<p>{LONG}</div><footer>f</footer>"
    assert main_text(page).count("A paragraph") == 3
    assert "f" not in main_text(page).split("\n\n")


def test_no_text_of_the_content_is_dropped():
    text = LONG.replace("&amp;", "&")
    link = f"<p><a href='/x'>{LONG}</a></p>"
    menu = "<ul><li><a href='/a'>One</a></li><li><a href='/b'>Two</a></li></ul>"
    assert main_text(f"{menu}<p>{LONG}</p>{link}<p>{LONG}</p>{link}").split("\n\n") == [text] * 4
    for name in ("share-price", "search-results", "social-history", "alert-levels"):
        assert main_text(f"<article><p>{LONG}</p><div class='{name}'>{LONG}</div></article>").count(text) == 2
    for name in ("share", "social-share-buttons", "search-form"):
        assert main_text(f"<article><p>{LONG}</p><div class='{name}'>{LONG}</div></article>") == text
    short = f"<article><p>{LONG * 30}</p></article><article><p>Short news.</p></article>"
    assert main_text(short).endswith("Short news.")


def test_repeated_rows_and_a_very_long_page(spark):
    page = "<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>"
    rows = extract_main_text(spark.createDataFrame([(1, page), (1, page)], "page_id long, html string")).collect()
    assert [r["text"].count("A paragraph") for r in rows] == [20_000] * 2


def test_head_without_end_tag_and_closed_drawings():
    text = LONG.replace("&amp;", "&")
    head = "<!doctype html><html><head><meta charset=utf-8><title>No</title><style>p{}</style>"
    for start in ("<body>", "", "<div>", "<svg/>", "<body><svg><title/><style/></svg>", "<body><math/>"):
        assert main_text(f"{head}{start}<p>{LONG}</p>") == text
    assert main_text(f"{head}{LONG}") == text
    assert main_text(f"{head}<script>var no;</script><link rel=x></head><body><p>{LONG}") == text


def test_article_is_kept_whatever_its_topics():
    text = LONG.replace("&amp;", "&")
    around = "<div>A line outside</div>{}<div class='comment content'><p>I read this.</p></div>"
    topics = "post category-social tag-search"
    for tag, names in (("article", topics), ("div", topics), ("article", "post social"), ("div", "content search")):
        page = around.format(f"<{tag} class='{names}'><p>{LONG}</p><p>{LONG}</p></{tag}>")
        assert main_text(page).count(text) == 2, names
        assert "I read" not in main_text(page)
    # Longer comments don't push out an article for its topics.
    page = f"<article class='{topics}'><p>{LONG}</p></article><p>Outside</p><div class='post-comments'>{LONG * 9}</div>"
    assert main_text(page) == text


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "<p"), (4, "<div>" * 5000 + "deep"), (5, "&#x41;<p>&lt;b&gt;"), (6, "<script>x")]
    table = spark.createDataFrame([(i, h, "old") for i, h in pages], "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}
    assert got[1] == got[2] == got[6] == "" and got[4] == "deep" and got[5] == "A\n\n<b>"
    assert extract_main_text(table.where("false")).count() == 0
