from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.page_outline import PageOutline
from riskloom.llm.queries import page_main_text
from riskloom.llm.style_tree import extract_main_text
from riskloom.llm.tables import read_table
from tests.llm.samples import to_multiset, create_test_df, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
FRAGMENTS = "<p>|</p>|<div>|</div>|</body>|<b hidden>|</b>|<td>|<tr>|<hr class=ad>|<form>|<h1>|<|>|'|&#|x".split(
    "|"
)


def collect_extracted_text(spark, rows):
    return to_multiset(
        extract_main_text(create_test_df(spark, rows, PAGES_SCHEMA)).select(
            "page_id", "text"
        )
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a <b>bo</b>ld\n\t word<br>next<p>two &amp;amp; &#x41;&lt;p&gt;",
            ["a bold word next", "two &amp; A<p>"],
        ),
        (
            "<SCRIPT>x = '</p>'</script >a<!-- <p>b -->c<style>p{}</style><title>t</title>",
            ["ac"],
        ),
        (
            "<div title='a > b'>1 < 2</div></span>tail<ul><li>x<li>y</ul>",
            ["1 < 2", "tail", "x", "y"],
        ),
        (
            "<p>a<span hidden><span>b</span>c</span>d<svg/>e<button>f</button><img hidden>g",
            ["adeg"],
        ),
        ("<p>cut<a href='", ["cut"]),
        ("<p>&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_html_into_text_blocks(source, blocks):
    assert [text for _, text in PageOutline(source).blocks] == blocks


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    assert all(
        text == text.strip() != ""
        for _, text in PageOutline(" ".join(fragments)).blocks
    )


def test_query_returns_exact_article_text(spark, medium_dir):
    def extract_article(source):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_table(spark, medium_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert to_multiset(page_main_text(spark, medium_dir)) == to_multiset(expected)


def test_removes_per_host_templates_using_entropy_only(spark, no_broadcasts):
    """The markup has no semantic hints to identify the article, and its position differs between the two hosts."""
    long_notice = generate_text(1, 300)
    common_line = generate_text(2, 8)
    rows, expected = [], []
    for n in range(12):
        paragraphs = [
            generate_text(100 + n, 40),
            generate_text(200 + n, 30),
            common_line,
        ]
        article_html = "".join(f"<p>{text}" for text in paragraphs)
        timing_notice = f"Page served in {n * 37} milliseconds"
        for host, sections in enumerate(
            [
                (long_notice, article_html, timing_notice),
                (article_html, timing_notice, long_notice),
            ]
        ):
            source = (
                "<div>"
                + "".join(f"<div>{section}</div>" for section in sections)
                + "</div>"
            )
            rows += [(100 * host + n, f"https://Site{host}.example:80/{n}", source)] * (
                40 if n == 0 else 1
            )
            expected += [(100 * host + n, "\n".join(paragraphs))] * (
                40 if n == 0 else 1
            )
    assert collect_extracted_text(spark, rows) == to_multiset(expected)


def test_uses_markup_for_single_page_hosts_and_handles_edge_cases(spark):
    source = (
        "<body class='has-sidebar'><header>Site</header><div><a href=/>Home</a> <a href=/x>More</a></div>"
        "<div id='cookie-bar'>We use cookies</div><main><article><header><h1>Title</h1></header>"
        "<p>First <a href=/y>link</a>.<ul><li>Item</ul><div class='ad-slot'>Buy</div><h2 id='related-work'>Part</h2>"
        f"<table><tr><td>1<td>2</table><p>{generate_text(1, 30)}<footer>Tags</footer></article>"
        f"<section class='comments'><article><p>{generate_text(2, 200)}</article>"
        "</section><form>Name</form></main><aside>More</aside><footer>Legal</footer>"
    )
    long_text = generate_text(3, 100_000)
    rows = [
        (1, "http://a.example", source),
        (2, None, None),
        (None, "::", "plain"),
        (3, None, ""),
        (3, None, "<nav>x"),
    ]
    rows.append((4, "http://b.example", "<div>" * 5000 + long_text))
    article = f"Title\nFirst link.\nItem\nPart\n1\n2\n{generate_text(1, 30)}"
    assert collect_extracted_text(spark, rows) == to_multiset(
        [(1, article), (2, ""), (None, "plain"), (3, ""), (3, ""), (4, long_text)]
    )


def test_preserves_article_inside_boilerplate_like_markup(spark):
    post = "<div class='post tag-social'><header><h1>Title</h1></header><p>Text</div>"
    rows = [
        (1, None, f"<header>Site</header>{post}"),
        (2, None, f"<form><div>Search</div><div>{post}</div></form>"),
    ]
    assert collect_extracted_text(spark, rows) == to_multiset(
        [(1, "Title\nText"), (2, "Title\nText")]
    )


def test_handles_empty_input(spark):
    assert not collect_extracted_text(spark, [])
