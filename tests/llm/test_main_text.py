"""Tests for main text extraction from synthetic HTML pages."""

import html
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civiclake.llm import queries
from civiclake.llm.corpus import read_table
from civiclake.llm.main_text import (
    find_max_subarray,
    fit_content_shares,
    extract_main_text,
)
from tests.llm.support import documents
from tests.support import collect_sorted_rows

BODY = "The council met on Monday and agreed to rebuild the bridge before the winter floods return."
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "Local news", "Sport", "Contact us")
)

PAGES = {
    None: "",
    "": "",
    "<html><body><nav>Menu</nav><div class=ad>Buy now</div><article> </article><footer>Bye</footer>": "",
    "Just text, 1 < 2 &amp; 3 &#0000000062; 2 &#"
    + "9" * 5000
    + ";": "Just text, 1 < 2 & 3 > 2 \ufffd",
    "<ARTICLE><h1>Hi</h1><p><b>un</b>broken\n\tword<br><p>a&nbsp;b &lt;p&gt;<p>No.</ARTICLE>": (
        "Hi unbroken word a b <p> No."
    ),
    f'<title>T</title><script>x="</p>"</script><style>p{{}}</style><!-- <p>no --><p title="a>b">{BODY}<!-- cut': BODY,
    f"""<header>Site</header><div id="cookie-notice"><p>{BODY}</div><main><article><header><h1>Bridge</h1></header>
        <p>{BODY}</p><div class="ad slot"><p>Buy</div><aside>See also</aside><p hidden>No</p><ul><li>One<li>Two</ul>
        <form><button>Send</button></form><section class="comments"><article>{BODY * 9}</article></section></article>
        <div><p>{BODY * 9}</p></div></main>""": f"Bridge {BODY} One Two",
    f'<body class="sidebar"><form><div class="post-body"><p>{BODY}</div><input name=q></form>': BODY,
    f"<div><ul>{LINKS}</ul></div><div><h1>Bridge</h1><p>{BODY}</p><p>Yes.</p></div>"
    f"<div><ul>{LINKS}</ul></div><div>Bye</div>": f"Bridge {BODY} Yes.",
    "<article>" + f"<div><p><i>{BODY}" * 5000 + "</u>" * 5000: " ".join([BODY] * 5000),
}


@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[low:high])
        for high in range(len(scores) + 1)
        for low in range(high + 1)
    )


def test_extracts_article_text_without_boilerplate(spark, samples):
    content_shares = fit_content_shares(
        read_table(spark, str(samples / "sf0.01"), "pages")
    )
    pages_df = documents(spark, [*enumerate(PAGES), *enumerate(PAGES)])
    assert collect_sorted_rows(
        pages_df.select("doc_id", extract_main_text("text", content_shares))
    ) == sorted([*enumerate(PAGES.values())] * 2)


def test_content_shares_are_learned_from_labelled_pages(spark):
    unlabelled_df = documents(
        spark,
        [(1, f"<pre>{BODY}</pre><hr><hr><blockquote>{BODY.upper()}</blockquote>")],
    )
    for content_tag, boilerplate_tag, expected in (
        ("pre", "blockquote", BODY),
        ("blockquote", "pre", BODY.upper()),
    ):
        labelled_html = f"<{boilerplate_tag}>Elsewhere</{boilerplate_tag}><hr><article><{content_tag}>Here</{content_tag}></article>"
        content_shares = fit_content_shares(
            documents(spark, [*enumerate([labelled_html] * 20), (None, None)]), "text"
        )
        assert collect_sorted_rows(
            unlabelled_df.select(extract_main_text("text", content_shares))
        ) == [(expected,)]


def test_empty_input_returns_no_content_shares_or_rows(spark):
    assert fit_content_shares(documents(spark, []), "text") == {}
    assert (
        collect_sorted_rows(documents(spark, []).select(extract_main_text("text", {})))
        == []
    )


def test_extracts_sample_articles_with_and_without_article_tags(spark, samples):
    source_dir = str(samples / "sf0.01")
    pages_df = read_table(spark, source_dir, "pages")
    articles = [
        (
            page_id,
            " ".join(
                html.unescape(
                    re.sub(
                        "<.*?>",
                        " ",
                        re.search("(?s)<article>(.*)</article>", page_html)[1],
                    )
                ).split()
            ),
        )
        for page_id, page_html in collect_sorted_rows(pages_df, "page_id", "html")
    ]
    assert (
        collect_sorted_rows(queries.page_texts(spark, source_dir), "page_id", "text")
        == articles
    )

    content_shares = fit_content_shares(pages_df.filter("page_id % 2 = 0"))
    held_out_df = pages_df.filter("page_id % 2 = 1").select(
        "page_id",
        extract_main_text(F.expr("replace(html, 'article>', 'div>')"), content_shares),
    )
    assert (
        len(set(collect_sorted_rows(held_out_df)) & set(articles))
        >= 0.98 * len(articles) / 2
    )
