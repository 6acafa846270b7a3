"""The main text of small invented pages."""

from __future__ import annotations

import pytest

from corridorlab.llm import page_text

LONG = "Plain words of a paragraph that goes on for a while, as they do."
MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"
LIST = "<div><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a><li><a href='/c'>Sport</a></ul></div>"
BODY = f"<h1>A title</h1><p>{LONG}<p>Second   one,\n<b>bold</b> &amp; caf&eacute;.<br>After a break.</p><p>End.</p>"
TEXT = f"A title\n{LONG}\nSecond one, bold & café. After a break.\nEnd."
PAGES = {
    "labelled": (f"<!DOCTYPE html><head><title>x</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{MENU}"
                 f"<!-- <p>no</p> --><div class='ad'>Buy this now, it is cheap.</div><article>{BODY}</article><footer>&copy; us</footer></body>", TEXT),
    "inside": (f"<main><header><h1>A title</h1></header><p>{LONG}</p><aside>More about it</aside><div class='ad-box'><p>Buy now</p></div>"
               f"<form>Your mail <input name=a></form><p>End.</p><section id='comments'><p>{LONG}</p></section></main>", f"A title\n{LONG}\nEnd."),
    "comments as articles": (f"<article>{BODY}</article><article class='comment'><p>{LONG} {LONG}</p></article>", TEXT),
    "unlabelled": (f"<body><div class='top-nav'>Home News</div>{LIST}<div id=content>{BODY}</div>{LIST}<div role='contentinfo'>Imprint of us</div>", TEXT),
    "cookie notice": (f"<div class='cookieNotice'><p>{LONG}</p></div><header>Our site</header>{BODY}", TEXT),
    "only classes of others": (f"<div class='widget'>{BODY}</div>", TEXT),
    "about the page": (f"<div class='has-sidebar'>{BODY}</div>", TEXT),
    "cut off": (f"<article><p>{LONG}</p><p>Then it en", f"{LONG}\nThen it en"),
    "cut off in a tag": (f"<article><p>{LONG}</p><p class='a", LONG),
    "short parts": (f"<article><div><h1>Title</h1></div><div><div><p>{LONG}</p></div></div><div><p>End.</p></div></article>", f"Title\n{LONG}\nEnd."),
    "no tags": ("just  text &lt;b&gt;", "just text <b>"),
    "odd tags": (f"<p title='a > b'>1 < 2 and</nav></p><p x=\">{LONG}</p>", f"1 < 2 and\n{LONG}"),
    "script only": ("<script>let a = 1;", ""),
    "empty": ("", ""),
}


@pytest.fixture(scope="module")
def weights(spark):
    label = f"<body>{MENU}{LIST}<div>Log in here</div><article>{BODY}{BODY}<ul><li>One of them</ul></article><div><a href=x>Imprint</a></div></body>"
    return page_text.fit(spark.createDataFrame([(label,)] * 20 + [(None,), ("",)], "html string"))


def test_weights_have_the_sign_of_their_kind(weights):
    assert all(0 < value < 1 if " " in kind else value < 0 for kind, value in weights.items())
    assert weights["p text"] > 0.9 and weights["li link"] < 0.1 and weights["nav"] < -2


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name, weights):
    page, text = PAGES[name]
    assert page_text.main_text(page, weights) == text


def test_pages_keep_their_columns(spark, weights):
    rows = [(1, "u", page, "old") for page, _ in PAGES.values()] + [(None, None, None, None)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id int, `odd name` string, html string, text string"), weights)
    assert found.columns == ["page_id", "odd name", "html", "text"]
    assert sorted(row.text for row in found.collect()) == sorted([text for _, text in PAGES.values()] + [""])
    assert page_text.fit(found.where("false")) == {}


def test_very_long_pages_take_linear_time(weights):
    for page in ("<p>word " * 100_000, "<b>" * 300_000 + "</i>" * 300_000, "<div>" * 100_000 + "end", "<a title='" * 20_000, "<" * 300_000, "a &amp; " * 200_000):
        page_text.main_text(page, weights)
