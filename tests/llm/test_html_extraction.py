"""Tests for main text extraction on synthetic HTML pages."""

import pytest

from shelfcast.llm.html_extraction import extract_main_text, with_main_text

FIRST_PARAGRAPH = (
    "The harbour opened in spring, after years of delay, and ships came at once."
)
SECOND_PARAGRAPH = (
    "Trade grew quickly, although the road inland, never repaired, held it back."
)
BOILERPLATE_TEXT = (
    "Something else entirely, with commas, more commas, and a good deal of length, too."
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = f"<article><p>{BOILERPLATE_TEXT}</article>" * 20
LINKS_HTML = "".join(
    f'<li><a href="/{n}">A rather long headline, number {n}</a>' for n in range(30)
)


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<head><title>{BOILERPLATE_TEXT}</title><body><div>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}</div>",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}</main><footer>{BOILERPLATE_TEXT}</footer>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>All rights reserved</div>",
        f'<article>{ARTICLE_HTML}</article><div id="comments">{COMMENTS_HTML}</div>',
        f'<div class="cookieNotice"><p>{BOILERPLATE_TEXT}</div><div class="post has-sidebar">{ARTICLE_HTML}</div>',
        f'<article><p>{FIRST_PARAGRAPH}<div class="ad">{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}<ul>{LINKS_HTML}</ul></article>',
        f"<article>{ARTICLE_HTML}<aside>{BOILERPLATE_TEXT}</aside><form><p>{BOILERPLATE_TEXT}<input></form></article>",
        f'<form><nav>{BOILERPLATE_TEXT}</nav><article>{ARTICLE_HTML}</article></form><script>x="<p>{BOILERPLATE_TEXT}"</script>',
        f'<div class="sidebar-wrap"><main>{ARTICLE_HTML}</main><div class="sidebar">{BOILERPLATE_TEXT}</div></div>',
        f"<div><div><p>{FIRST_PARAGRAPH}</p></div></div><div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<article><section><p>{FIRST_PARAGRAPH}</section><section><div><p>{SECOND_PARAGRAPH}</div></section>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}</table>",
        f"<div><p><b>{FIRST_PARAGRAPH}<br><p hidden>{BOILERPLATE_TEXT}<p>{SECOND_PARAGRAPH}</b></i><!-- {BOILERPLATE_TEXT} --></div></div>",
        f'<div>{ARTICLE_HTML}<p style="display: none">{BOILERPLATE_TEXT}</p><svg><text>x</text></svg><![bad]></div>',
        "<div>" * 20_000 + ARTICLE_HTML,
        f"<div><p>This site stores small files, as most do.</p></div><div>{ARTICLE_HTML}</div>",
        f"{ARTICLE_HTML}<!-- never closed <p>{BOILERPLATE_TEXT}</p>",
        ARTICLE_HTML + '<a href="cut off ' * 20_000,
    ],
    ids=range(19),
)
def test_extracts_article_and_drops_boilerplate(page):
    assert extract_main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="content-sidebar-wrap"><div>{}</div><div class="sidebar">{noise}</div></div>',
        '<div class="page header-fixed"><div class="nav-open"><article>{}</article></div></div>',
        '<article class="post comments-open">{}</article><div id="comments">{noise}</div>',
        '<div>{}</div><div class="comments-area"><h1>Comments</h1>{noise}</div>',
        '<div class="sidebar"><h1>About us</h1>{noise}</div><div>{}</div>',
        '<header class="site top"><h1>Site</h1>{noise}</header><div>{}</div>',
    ],
)
def test_layout_class_names_do_not_exclude_article(layout):
    page = layout.format(
        f"<h1>Harbour</h1>{ARTICLE_HTML}", noise=f"<p>{BOILERPLATE_TEXT}</p>" * 5
    )
    assert extract_main_text(page) == f"Harbour\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{ARTICLE_HTML}</div><section><h2>20 Comments</h2>{COMMENTS_HTML}</section>",
        f"<article>{ARTICLE_HTML}<div><h3>Comentarios (20)</h3>{COMMENTS_HTML}</div></article>",
        f'<div>{ARTICLE_HTML}</div><div id="disqus_thread">{COMMENTS_HTML}</div>',
        f'<div>{ARTICLE_HTML}<ol class="commentlist"><li>{BOILERPLATE_TEXT}</ol></div>',
        f'<article>{ARTICLE_HTML}<ins class="adsbygoogle">{BOILERPLATE_TEXT}</ins></article>',
        f'<div>{ARTICLE_HTML}<p class="copyright">{BOILERPLATE_TEXT}</p></div>',
        f"<article>{ARTICLE_HTML}<h3>More from the coast</h3><ul>{LINKS_HTML}</ul></article>",
        f'<div>{ARTICLE_HTML}</div><h3>Have your say</h3><div class="comments">{COMMENTS_HTML}</div>',
    ],
    ids=range(8),
)
def test_drops_trailing_boilerplate_and_its_headings(page):
    assert extract_main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    ("page", "title"),
    [
        (
            f'<div><header class="entry-header"><h1>Harbour</h1></header>{ARTICLE_HTML}</div>',
            "Harbour",
        ),
        (
            f'<article><h2>Harbour</h2><div class="ad">{BOILERPLATE_TEXT}</div>{ARTICLE_HTML}</article>',
            "Harbour",
        ),
        (
            f"<div><h2>Comments on the harbour</h2>{ARTICLE_HTML}</div>",
            "Comments on the harbour",
        ),
        (f"<div><h1>Comments</h1>{ARTICLE_HTML}</div>", "Comments"),
        (f"<article><h2>Comments</h2>{ARTICLE_HTML}</article>", "Comments"),
    ],
    ids=range(5),
)
def test_keeps_article_title(page, title):
    assert extract_main_text(page) == f"{title}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_heading_before_ad_and_subsection_or_at_end_of_article():
    ad_html = f'<div class="ad">{BOILERPLATE_TEXT}</div>'
    page = f"<article><h2>A</h2>{ad_html}<h3>B</h3>{ARTICLE_HTML}<h2>C</h2></article>{ad_html}"
    assert extract_main_text(page) == f"A\nB\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nC"


def test_anchor_id_does_not_mark_heading_as_boilerplate():
    page = f'<div><p>{FIRST_PARAGRAPH}<h2 id="social-history">Social history</h2><p>{SECOND_PARAGRAPH}</div>'
    assert (
        extract_main_text(page)
        == f"{FIRST_PARAGRAPH}\nSocial history\n{SECOND_PARAGRAPH}"
    )


def test_preserves_block_order_and_strips_inline_markup():
    page = (
        "<article><header><h1>Fish &amp;\n chips</h1></header>Loose"
        '<p> a<b>b</b>  <a href="/">c</a>\t&lt;d&gt; &#x1F600;&eacute; </p><p> </p>'
        '<ul><li>One<li>Two</ul><p><a href="/">Only a link</a></p>end</article>'
    )
    assert (
        extract_main_text(page)
        == "Fish & chips\nLoose\nab c <d> 😀é\nOne\nTwo\nOnly a link\nend"
    )


@pytest.mark.parametrize(
    "page", ["", f"<nav>{BOILERPLATE_TEXT}</nav>", f"<ul>{LINKS_HTML}</ul>"]
)
def test_page_without_article_returns_empty_text(page):
    assert extract_main_text(page) == ""


def test_handles_oversized_and_malformed_character_references():
    assert (
        extract_main_text(f"a &#{'9' * 5000}; &#{'0' * 5000}66; 1 < 2 &amp")
        == "a \ufffd B 1 < 2 &"
    )


def test_long_article_is_not_truncated():
    assert extract_main_text(f"<div>{ARTICLE_HTML * 5000}</div>").count("\n") == 9999


def test_preserves_columns_and_maps_null_html_to_empty_text(spark):
    pages = spark.createDataFrame(
        [(1, "old", ARTICLE_HTML), (2, "old", None)], ["id", "text", "html"]
    )
    assert with_main_text(pages).collect() == [
        (1, f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}", ARTICLE_HTML),
        (2, "", None),
    ]
