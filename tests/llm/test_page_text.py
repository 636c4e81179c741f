"""Article extraction on small made-up pages whose parts are hard to tell apart."""

from __future__ import annotations

import pytest

from shopmarts.llm.page_text import extract_text, main_text

ONE = "The river runs down to the harbour, past the old mill, and on to the sea."
TWO = "In winter it freezes, and people walk across it, slowly, from bank to bank."
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/news>News</a></li><li><a href=/shop>Shop</a></li></ul>"


@pytest.mark.parametrize("page,expected", [
    (f'<div class="content has-sidebar"><p>{ONE}</p><p>{TWO}</p></div>', [ONE, TWO]),
    (f'<body>{MENU}<div class="content has-sidebar"><p>{ONE}</p></div><div class="sidebar">Weather, sunny.</div>', [ONE]),
    (f'<article><p>{ONE} <a class="share" href=x>Share</a> {TWO}</p></article>', [f"{ONE} {TWO}"]),
    (f'<article><p>{ONE}</p><span class="comments-link">3 <span>comments</span></span><p>{TWO}</p></article>', [ONE, TWO]),
    (f'<article><p>{ONE}<span class="share">Share</p><p>{TWO}</p></article>', [ONE, TWO]),
    (f'<article><header class="entry-header"><h1>Rivers</h1></header><p>{ONE}</p></article>', ["Rivers", ONE]),
    (f'<div class="post-header"><h1>Rivers</h1></div><p>{ONE}</p>', ["Rivers", ONE]),
    (f"<article><figure><img src=x><figcaption>The mill</figcaption></figure><p>{ONE}</p></article>", ["The mill", ONE]),
    (f"<body>{MENU}<h1>Rivers</h1><p>{ONE}</p><p>{TWO}</p>{MENU}</body>", ["Rivers", ONE, TWO]),
    (f"<article>{MENU}<p>{ONE}</p><ul><li>mill</li><li>harbour</li></ul><p><a href=x>Read on</a></p></article>",
     [ONE, "mill", "harbour", "Read on"]),
    (f'<article><p>{ONE}</p></article><div id="comments"><p>{TWO * 20}</p><p>{TWO * 20}</p></div>', [ONE]),
    ('<div class="cookie-notice">We use cookies, sorry.</div><nav>Home</nav>', []),
    ('<div class="ad">Buy now, pay later.</div><article><p>No stops at all</p></article>', ["No stops at all"]),
    ("", []), (None, []), ("no markup &amp; no end", ["no markup & no end"]),
])
def test_article_text(page, expected):
    assert main_text(page) == "\n\n".join(expected)


def test_rows_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, "a", f"<p>{ONE}</p>"), (1, "a", f"<p>{ONE}</p>"), (None, None, None)], "page_id long, text string, html string")
    found = sorted((str(x.page.page_id), x.page.text, x.text) for x in extract_text(pages).collect())
    assert found == [("1", "a", ONE), ("1", "a", ONE), ("None", None, "")]
    assert extract_text(pages.where("false")).count() == 0
