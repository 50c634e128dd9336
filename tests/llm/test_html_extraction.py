"""Main text of web pages; the pages here are made up for the tests."""

import re
import time
from html import unescape

import pytest

from herdspark.llm.html_extraction import LineParser, extract_text, main_text

BODY = " ".join(["A sentence of the article with some more words in it."] * 6)


def test_given_pages(spark, data_root):
    """These pages hold their text in one article element."""
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    for r in pages.collect():
        inner = re.search(r"<article>(.*?)</article>", r.html, re.S)[1]
        assert found[r.page_id] == " ".join(unescape(re.sub(r"<[^>]*>", " ", inner)).split())


@pytest.mark.parametrize("around", [
    "<nav><a href=x>Home</a></nav>{}<footer>All rights</footer>",
    "<header><h1>Site name</h1></header>{}<aside>See also</aside>",
    "<div class='sidebar left'><p>More</p></div>{}<div id='comments'><p>" + BODY + "</p></div>",
    "<div class='cookie-notice'>We use cookies</div>{}<form><label>Mail</label><input></form>",
    "<script>if (a < b) document.write('</p>')</script>{}<style>p > b {{}}</style><noscript>Turn it on</noscript>",
    "<div id='header'><p>Site name</p></div>{}<div class='legal copyright'>(c) Site</div>",
    "<div class=adBanner>Buy now<br>today</div><!-- <p>old</p> -->{}<div role='contentinfo'>Imprint</div>",
])
def test_what_surrounds_the_article_is_left_out(around):
    article = f"<article><h1>Title</h1><p>{BODY}</p><p>Short &amp; sweet.</p><p>{BODY}</article>"
    page = f"<html><head><title>T</title></head><body>{around.format(article)}</body></html>"
    assert main_text(page) == f"Title {BODY} Short & sweet. {BODY}"


def test_blocks_and_white_space():
    page = "<body><div>One<b>two</b>\n  three<br>four</div><p>five &#233;&nbsp;six<p>seven</body>"
    assert main_text(page) == "Onetwo three four five é six seven"


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "plain text"), (4, "u", "<p>cut off <b"), (5, "u", "<div>" * 2000 + "deep"),
            (6, "u", "<nav>only a menu</nav>"), (6, "u", "<p>" + "long " * 200_000)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found[:3]] == ["", "", "plain text"] and found[3].text.startswith("cut off")
    assert found[4].text == "deep" and found[5].text == "" and len(found[6].text) == 999_999


def test_article_in_plain_blocks():
    page = f"""<div class="page"><div class="header">Site</div><ul class="menu"><li><a href=1>One</a><li><a href=2>Two</a></ul>
    <div class="post"><div class="post-header"><h1>Title</h1></div><p>{BODY}</p><p>Short.</p><p>{BODY}</p></div>
    <div class="widget-area sidebar"><h3>Latest</h3></div></div>"""
    assert main_text(page) == f"Title {BODY} Short. {BODY}"


COMMENT = "<p>" + "Thanks for this long and careful text, I have sent it to some friends. " * 3 + "</p>"
CONTENT = f"<h1>Title</h1><p>{BODY}</p><p>Short.</p><p>{BODY}</p>"


@pytest.mark.parametrize("page", [
    "<div class='col no-sidebar'><div class='post'>{}</div></div>",
    "<div class='content-sidebar-wrap'><main class='content'>{}</main><aside>" + COMMENT + "</aside></div>",
    "<div class='wrap with-sidebar'><article class='post comments-open'>{}</article></div>",
    "<article>{}<article class='comment'>" + COMMENT + "</article></article>",
    "<div class='entry'>{}</div><ol class='commentlist'><li>" + COMMENT + "</li></ol>",
    "<div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div><div>{}</div><div>(c) Site</div>",
    "<table><tr><td><a href=1>One</a><br><a href=2>Two</a></td><td>{}</td></tr></table>",
    "<nav><ul><li>Home<li>More</ul><article>{}</article>",
    "<form id='page'><article>{}</article></form>",
    "<article>{}<p style='display: none'>Unseen</p><p hidden>Unseen</p></article>",
])
def test_layouts(page):
    assert main_text(f"<body class='single has-sidebar'>{page.format(CONTENT)}</body>") == f"Title {BODY} Short. {BODY}"


@pytest.mark.parametrize("page", [
    "<form id=aspnetForm><div class=menu><a href=x>Home</a></div><div id=content>{}</div><div id=footer>Imprint</div></form>",
    "<div id=main><form action=/page.aspx><div id=content>{}</div></form></div>",
    "<nav><a href=x>Home</a><div class=post>{}</div>",
    "<div id=content>{}<form><div class=text>Get our letter by mail every week, free of charge</div><input></form></div>",
])
def test_a_form_or_menu_around_the_page(page):
    assert main_text(f"<body>{page.format(CONTENT)}</body>") == f"Title {BODY} Short. {BODY}"


LINKS = "".join(f"<a href=/{i}>Topic {i}</a> " for i in range(8))
LIST = "<ul>" + "".join(f"<li><a href=/{i}>Topic {i}</a></li>" for i in range(8)) + "</ul>"
STORIES = "".join(f"<div><a href=/{i}><b>Another story with quite a title</b></a> <i>3 May</i></div>" for i in range(5))


@pytest.mark.parametrize("page", [
    f"<div class=a1><div class=b1>{LINKS}</div><div class=b2>ARTICLE</div><div class=b3>{LIST}</div></div>",
    f"<table><tr><td>{LIST}</td><td>ARTICLE</td><td>{LINKS}</td></tr></table>",
    f"<section>{LIST}</section><section>ARTICLE</section><section>{STORIES}</section>",
    f"{LIST}<div>ARTICLE</div>{LIST}",
    f"<div>{LIST}</div>ARTICLE<div>{LIST}</div>",
    f"<div><div>{STORIES}</div><div>ARTICLE</div></div>",
    f"<div class=x><div class=y><div class=z>ARTICLE</div></div><div class=y>{LINKS}</div></div>",
    f"<div><span>{LINKS}</span></div><div><div>ARTICLE</div></div><div><small>Imprint</small> <small>Contact</small></div>",
    "<div>" + "<p><a href=1>One</a> | <a href=2>Two</a></p>" * 5 + "</div><div>ARTICLE</div>",
    "<div>ARTICLE</div><table>" + "<tr><td><a href=1>Mon</a></td><td><b>12</b></td></tr>" * 10 + "</table>",
    f"<div><div>{LIST}</div></div><blockquote>ARTICLE</blockquote>",
    f"<div><img src=1><b>Brand</b></div><div>{LINKS}</div><div>ARTICLE</div><div><b>Brand</b> <i>Street 5</i></div>",
])
def test_ratios_find_the_article_where_names_say_nothing(page):
    html = f"<body>{page.replace('ARTICLE', CONTENT)}</body>"
    expected = f"Title {BODY} Short. {BODY}"
    assert main_text(html) == expected
    parser = LineParser()
    parser.feed(html)
    assert " ".join(body for body, _, _ in parser.finish()) != expected


@pytest.mark.parametrize("page", ["<div>{}</i>", "<i><p>x{}</p>", "<b>{}</p>", "<form>{}<div class=post>x"])
def test_broken_markup_takes_time_in_proportion(page):
    """A search through all open tags for each of these would take minutes."""
    before, after = page.split("{}")
    start = time.process_time()
    main_text(before * 50_000 + after * 50_000)
    assert time.process_time() - start < 10


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
