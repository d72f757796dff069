"""Tests for main text extraction on pages with known article text. All pages and hosts are synthetic."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bitacora.llm import jobs, main_text
from bitacora.llm.page_outlines import outline
from bitacora.storage import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    prose,
    stored_rows,
    with_clashing_columns,
)
from tests.support.frames import (
    evaluate_on_texts,
    assert_rows,
    row_multiset,
    make_df,
    records,
)

PAGES_SCHEMA = "page_id long, url string, html string"
LINKS = '<a href="/a">Home</a> <a href="/b">News of the day</a> <a href="/c">About</a>'
# Page templates: {first} and {rest} are the article paragraphs, and {other} is boilerplate text.
LAYOUTS = {
    "semantic": (
        "<header><h1>{other}</h1></header><nav>{links}</nav><main><article>{first}<aside>{other}</aside>{rest}"
        "<footer>{other}</footer></article><section id=comments><article><p>{other}</p></article></section></main>"
    ),
    "classes": (
        '<div class="page has-sidebar"><div class=cookieNotice>{other}</div><div class="entry post-{number}">{first}'
        '<div class="ad-slot">{other}</div>{rest}<ul><li>{links}</ul></div><div class=sidebar><p>{other}</div></div>'
    ),
    "meaningless classes": (
        "<div class=c1>{links}</div><div class=c2><div class=c3>{first}{rest}</div><div class=c4><p>{other}</p></div>"
        "<div class=c5><div class=c6><p>{other}</p></div><div class=c6><p>{other}</p></div></div></div>"
    ),
    "table": "<table><tr><td class=l>{links}<td class=m>{first}{rest}<td class=r>{other}<tr><td>{other}</table>",
    "split": "<div class=t>{first}</div><div class=k>{links}</div><div class=t>{rest}</div><footer>{other}</footer>",
    "one form": "<form><div class=menu>{other}</div><div id=content>{first}{rest}</div></form>",
}


def render_page(layout, page_id, paragraph_lengths):
    """Return the HTML of a synthetic page and its expected article text."""
    first, *rest = (
        prose(f"{page_id} {index}", length)
        for index, length in enumerate(paragraph_lengths)
    )
    parts = {
        "first": f"<p>{first}</p>",
        "rest": "".join(f"<p>{text}</p>" for text in rest),
    }
    page = LAYOUTS[layout].format(
        **parts, links=LINKS, other=prose(page_id, 25, "xyz"), number=1000 + page_id
    )
    return (
        f"<html><head><title>Title</title></head><body>{page}</body></html>",
        " ".join([first, *rest]),
    )


def extract_single_page_text(page):
    blocks, containers = outline(page)
    best = max(containers)
    return " ".join(blocks[best.first : best.stop])


@pytest.mark.parametrize("hosts", ["one for each layout", "one for all layouts"])
def test_extracts_articles_from_all_layouts_despite_longer_boilerplate(spark, hosts):
    rng, rows, expected = random.Random(3), [], []
    for page_id in range(120):
        layout = list(LAYOUTS)[page_id % len(LAYOUTS)]
        is_short = page_id < 12 and layout != "one form"
        page, article = render_page(
            layout,
            page_id,
            [2, 3] if is_short else [rng.randint(20, 60) for _ in range(4)],
        )
        host = layout.replace(" ", "-") if hosts == "one for each layout" else "all"
        rows.append((page_id, f"https://{host}.example/{page_id}", page))
        expected.append((page_id, article))
    result_df = main_text.extract_main_text(
        make_df(spark, PAGES_SCHEMA, rows).repartition(4)
    )
    assert_rows(result_df.select("page_id", "text"), expected)


def test_consensus_corrects_misleading_page_only_within_same_host(spark):
    misleading_page, article = render_page("meaningless classes", 0, [2])
    rows = [
        (
            n,
            f"http://One.example:80/{n}",
            render_page("meaningless classes", n, [90, 90])[0],
        )
        for n in range(1, 4)
    ]
    rows += [
        (0, "https://one.example", misleading_page),
        (8, "https://two.example/", misleading_page),
        (9, None, misleading_page),
    ]
    outlines_df = materialize(
        main_text.outline_pages(make_df(spark, PAGES_SCHEMA, rows))
    )
    content_paths_df = main_text.select_content_paths(outlines_df)
    assert records(content_paths_df) == [
        {"host": "one.example", "winners": ["body/div.c2/div.c3"]}
    ]
    broadcast_df, salted_df = (
        main_text.extract_from_outlines(outlines_df, content_paths_df, limit)
        for limit in (1000, 0)
    )
    assert row_multiset(broadcast_df) == row_multiset(salted_df)
    results_by_page = {
        row["page_id"]: (row["text"] == article, row["by_consensus"])
        for row in records(salted_df)
    }
    assert [results_by_page[page_id] for page_id in (0, 8, 9)] == [
        (True, True),
        (False, False),
        (False, False),
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text\n", "just text"),
        ("<p>a&amp;b &lt;i&gt; &#233;&#x41;&nbsp; c &amp;amp;", "a&b <i> éA c &amp;"),
        ("<p>un<b>bro</b>ken<br>line<p>next</p>tail", "unbroken line next tail"),
        (
            '<script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no --><P>yes',
            "yes",
        ),
        ("<p title=\"a > b\" x='<'>1 < 2 <3 <![if x]>ok", "1 < 2 <3 ok"),
        (
            "<p>seen<span hidden>no</span></p><div style='display: none'>no</div><button>no</button>",
            "seen",
        ),
        (
            "<article><p><a href=x>A whole link</a></p><p>b</p></article>",
            "A whole link b",
        ),
        (
            "<article><h2 id=related-work>R</h2><pre><span class=comment># c</span></pre></article>",
            "R # c",
        ),
        (
            "<article><p class=notice>no<p>yes<ul><li class=ad>no<li>too</ul></article>",
            "yes too",
        ),
        (
            "<article><p><b>open<aside><p>no</aside><p>too<nav><ul><li>no</ul></nav></article>",
            "open too",
        ),
        (
            "<div class=page-with-sidebar><article class=sponsored>All there is.</article></div>",
            "All there is.",
        ),
        (
            "<main><h1>T</h1><section><p>a long part</section><section><li>b</section></main>",
            "T a long part b",
        ),
        (
            "<nav>never closed<article><p>The article is longer.</article>",
            "The article is longer.",
        ),
        (
            "<nav>menu</nav><form>Name <input></form><div class=ad>buy</div><footer>bye</footer>",
            "",
        ),
        ("<p>cut <a href='x", "cut"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_single_page_text(page) == text


@pytest.mark.parametrize(
    "piece",
    ["<div class=a>x", "<", "<a ", "<!--", "</b>", "<li>", '<p x="', "<b><p>", "&#1"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    outline(piece * 50_000)
    assert time.process_time() - start_time < 5


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<div>|</div>|<td>|<a href>|</a>|<nav>|<|w |&".split("|")
        )
    )
)
def test_outline_normalizes_whitespace_and_body_spans_all_blocks(fragments):
    blocks, containers = outline("".join(fragments))
    assert all(block == " ".join(block.split()) != "" for block in blocks)
    assert (containers[-1].path, containers[-1].first, containers[-1].stop) == (
        "body",
        0,
        len(blocks),
    )


def test_extracts_host_from_url_variants(spark):
    urls = [
        "HTTPS://u:p@A.example:8/x?y",
        "a.example/x",
        "//a.example#z",
        "a.example:80",
        "http://[::1]/",
    ]
    hosts = evaluate_on_texts(spark, main_text.host_of, [*urls, "/x", "", None])
    assert hosts == [*["a.example"] * 4, "[::1]", None, None, None]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = prose(1, 400_000)
    rows = [(1, "http://a.example/", text) for text in EDGE_CASE_TEXTS] * 2 + [
        (None, None, f"<p>{long_text}")
    ]
    pages = with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows)).selectExpr(
        "*", "'kept' AS host", "1 AS Text", "2 AS page"
    )
    actual = records(main_text.extract_main_text(pages))
    normalized_texts = [" ".join((text or "").split()) for text in EDGE_CASE_TEXTS]
    assert sorted(row["text"] for row in actual) == sorted(
        [*normalized_texts, *normalized_texts, long_text]
    )
    assert_extra_columns_preserved(actual[0])
    assert (actual[0]["host"], actual[0]["page"]) == ("kept", 2)
    assert records(main_text.extract_main_text(pages.limit(0))) == []


def test_job_extracts_article_element_from_every_sample_page(spark, small_dir):
    def extract_article_text(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in stored_rows(small_dir, "pages")
    ]
    result_df = jobs.page_texts(spark, small_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_rows(result_df, [(*row, len(row[2])) for row in expected])
