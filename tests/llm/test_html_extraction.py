import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chalkline.llm import queries
from chalkline.llm.html_extraction import extract_main_text, get_main_text
from tests.llm.corpus import collect_by_id, stored
from tests.support import frame, collect_sorted_rows

# The pages in these tests are synthetic.
FIRST_PARAGRAPH = "The council met on Monday, and after a long debate, agreed to repair the bridge. Work starts in May."
SECOND_PARAGRAPH = "Residents, who have waited for years, welcomed the news; some, however, doubt the budget."
ARTICLE_HTML = f"<h1>Bridge to reopen</h1><p>{FIRST_PARAGRAPH}</p><p>Yes</p><ul><li>steel<li>paint</ul><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = (
    f"Bridge to reopen\n{FIRST_PARAGRAPH}\nYes\nsteel\npaint\n{SECOND_PARAGRAPH}"
)
MENU_HTML = "".join(
    f'<li><a href="/{n}">Section number {n}, latest.</a>' for n in range(30)
)
COMMENTS_HTML = (
    9 * f"<div><p>Well, I never. {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</p></div>"
)

LAYOUTS = {
    "semantic": f"<header>Daily. News.</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><p>{FIRST_PARAGRAPH}</p></aside><footer>{SECOND_PARAGRAPH}</footer>",
    "meaningless names": f'<div class="a"><ul>{MENU_HTML}</ul></div><div class="b"><div class="c">{ARTICLE_HTML}</div>'
    '<div class="d"><p>Weather: mild.</p></div></div><div class="e">We use cookies. Accept?</div><p>Made here.</p>',
    "table": f"<table><tr><td id=l><ul>{MENU_HTML}</ul><td id=m>{ARTICLE_HTML}<td id=r>Buy now!</table>",
    "long comments": f'<div class="post">{ARTICLE_HTML}</div><section id="readerComments">{COMMENTS_HTML}</section>',
    "unnamed comments": f"<article>{ARTICLE_HTML}</article><section>{COMMENTS_HTML}</section>",
    "clutter inside": f'<article><div class="ad-slot">{FIRST_PARAGRAPH}</div>{ARTICLE_HTML}<form>Your mail, please.<input></form>'
    '<script>if (a < b) x("<p>no")</script><p hidden>No.</p>'
    '<div><p><a href="/more">Read more, now.</a></div></article>',
    "comments inside": f'<article>{ARTICLE_HTML}<section class="comment-list">{COMMENTS_HTML}</section></article>',
    "comments beside": f'<main><article>{ARTICLE_HTML}</article><section id="latest-comments">{COMMENTS_HTML}</section></main>',
    "short appeal inside": f'<article>{ARTICLE_HTML}<div class="share-this"><h3>Liked it?</h3><p>Tell us!</div></article>',
    "wrapped in a form": f'<form><div class="layout has-sidebar"><div class="x">{ARTICLE_HTML}</div></div></form>',
    "own header": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1><p>By a reporter</p></header>')}</article>",
    "headline above": f"<div class='x'>{ARTICLE_HTML.replace('</h1>', '</h1><div class=y>')}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        get_main_text(
            f"<html><head><title>T.</title></head><body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("holder", ["article", "main"])
@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            f'<section id="social-impact"><h2>Impact</h2><p>{SECOND_PARAGRAPH}<div class="ad">Buy!</section>',
            f"Impact\n{SECOND_PARAGRAPH}",
        ),
        (
            f'<h2 id="related-work">Related work</h2><p>{FIRST_PARAGRAPH}</p>',
            f"Related work\n{FIRST_PARAGRAPH}",
        ),
        (f'<div class="market-share">{FIRST_PARAGRAPH}</div>', FIRST_PARAGRAPH),
        (f'<div class="notice">{50 * SECOND_PARAGRAPH}</div>', 50 * SECOND_PARAGRAPH),
    ],
    ids=["section", "heading", "division", "label"],
)
def test_keeps_article_text_with_boilerplate_keyword_in_id_or_class(holder, part, text):
    page = f"<nav>{MENU_HTML}</nav><{holder}>{10 * ARTICLE_HTML}{part}</{holder}><footer>{SECOND_PARAGRAPH}</footer>"
    assert get_main_text(page) == "\n".join([*10 * [ARTICLE_TEXT], text])


def test_long_block_with_boilerplate_keyword_does_not_replace_article():
    assert ARTICLE_TEXT in get_main_text(
        f'<main><div>{ARTICLE_HTML}</div><div id="social-impact">{COMMENTS_HTML}</div></main>'
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;amp; &lt;b&gt; &#233;&#x1F642;\n\t<b>b</b>old <i>x</p>",
            "a &amp; <b> é🙂 bold x",
        ),
        ("plain, with 1 < 2 &amp", "plain, with 1 < 2 &"),
        ("<p>one<p>two</div></span><p>three<a href='cut", "one\ntwo\nthree"),
        ("<p>kept<![if x]><!-- never closed <p>lost", "kept"),
        ("<nav>Home.</nav><article></article><footer>Bye.</footer>", ""),
    ],
)
def test_handles_entities_whitespace_and_malformed_html(page, text):
    assert get_main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <script> <![ <!-- < > &# ; a . <svg/> </body>".split()
        )
    )
)
def test_arbitrary_markup_yields_no_errors_or_blank_lines(fragments):
    assert "\n\n" not in get_main_text("".join(fragments))


def test_query_returns_exact_article_text(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in stored(medium_dir, "pages")
    }
    assert (
        collect_by_id(queries.page_texts(spark, medium_dir), "text", "page_id")
        == expected
    )


def test_handles_null_long_deeply_nested_and_duplicate_pages(spark):
    schema = "page_id long, html string, text int"
    pages = [
        (0, None),
        (1, ""),
        (2, 20_000 * f"<p>{FIRST_PARAGRAPH}"),
        (3, 20_000 * "<div>" + FIRST_PARAGRAPH),
        (None, "x"),
        (None, "x"),
    ]
    actual = collect_sorted_rows(
        extract_main_text(frame(spark, [(*page, 7) for page in pages], schema)),
        "page_id",
        "text",
    )
    assert actual == [
        (0, ""),
        (1, ""),
        (2, "\n".join(20_000 * [FIRST_PARAGRAPH])),
        (3, FIRST_PARAGRAPH),
        (None, "x"),
        (None, "x"),
    ]
    assert extract_main_text(frame(spark, [], schema)).collect() == []
