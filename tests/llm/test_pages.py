"""Main text of made-up pages."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.llm.page_blocks import Block, blocks
from shelfcast.llm.page_text import block_vectors, extract_main_text, generated_page, main_texts, trained_labeller

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie notice"><p>We use cookies.</p></div><!-- <p>hidden</p> -->
<article><h1>Birds &amp; trees</h1><p>The first   part<br>goes on, with <b>bold
words</b>.<p>The second part &#8212; it ends.</p></article>
<aside class="sidebar"><p>Popular stories</p></aside><div class="comments"><p>I do not agree with this.</p></div>
<form><label>Mail</label><input name="q"></form><footer>&copy; 2020 Site</footer></body></html>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "v", ""), (None, "w", "<p>cut off &am"), (4, "x", "<nav><a>Home</a></nav>" + "<p>word " * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'kept' AS text")
    found = extract_main_text(pages).collect()
    by_id = {r["page_id"]: r for r in found}
    assert len(found) == len(rows)
    assert by_id[1]["text"] == "Birds & trees\n\nThe first part goes on, with bold words.\n\nThe second part — it ends."
    assert by_id[2]["text"] == by_id[3]["text"] == "" and by_id[1]["n_chars"] == len(by_id[1]["text"])
    assert extract_main_text(pages.limit(0)).count() == 0


def test_labeller_on_unseen_layouts():
    random = np.random.default_rng(12345)
    pages = [generated_page(random) for _ in range(100)]
    found = trained_labeller().predict([block_vectors(p) for p, _ in pages])
    assert np.mean([np.mean((f >= 0.5) == labels) for f, (_, labels) in zip(found, pages, strict=True)]) > 0.97


def test_blocks_keep_text_and_path():
    found = blocks('<div id="main"><p>a<b>b</b> c<ul><li>x<li>y</ul>tail')
    assert [b.text for b in found] == ["ab c", "x", "y", "tail"] and ".main" in found[0].path


@pytest.mark.parametrize(
    "icon",
    [
        '<svg class="icon" viewBox="0 0 9 9"/>',
        "<SVG />",
        '<svg viewBox="0 0 9 9"><path d="M0 0"/>',
        "<svg><title>hidden</title></svg>",
        "<svg><foreignObject><p>hidden</p></foreignObject></svg>",
        "<svg-icon></svg-icon>",
        "<noscript>",
        '<template id="t">',
        "<script>hidden</script>",
    ],
)
def test_text_after_hidden_elements_stays(icon):
    for later in ("", "<svg><text>hidden</text></svg>"):
        assert [b.text for b in blocks(f"<p>one</p>{icon}<p>two</p>{later}<p>three</p>")] == ["one", "two", "three"]


def test_unclosed_raw_text_hides_the_rest():
    for tag in ("script", "style", "textarea"):
        assert [b.text for b in blocks(f"<p>one</p><{tag}>var a = 1;<p>two</p>")] == ["one"]


def test_many_unclosed_elements_are_read_once():
    assert len(blocks("<template><noscript><svg><p>x</p>" * 20_000)) == 20_000


@pytest.mark.parametrize("around", ["footer", "aside", "nav", pytest.param("section", marks=pytest.mark.xfail(reason="one class name among thirty others is not enough"))])
def test_outer_elements_count_in_deeply_nested_layouts(around):
    names = "mt 4 px 2 flex items center justify between grid cols gap text sm font medium rounded shadow lg bg white w full max auto".split()

    def nested(inner: str) -> str:
        for i in range(6):
            inner = f'<div class="{" ".join(names[(5 * i + j) % len(names)] for j in range(6))}">{inner}</div>'
        return inner

    article = "".join(f"<p>The birds came back in spring number {i}, and the trees were green again.</p>" for i in range(4))
    other = "<p>We sell old maps and other things here, all year.</p><p>Call the shop.</p>"
    page = f'<body><article><h1>Birds</h1>{nested(article)}</article><{around} class="comments">{nested(other)}</{around}></body>'
    text = main_texts([page], trained_labeller())[0]
    assert text.startswith("Birds\n\nThe birds") and text.count("spring") == 4 and "maps" not in text and "shop" not in text


def test_every_word_of_a_block_counts():
    first, second = (block_vectors([Block("word " * 200 + end, ("p",))]) for end in ("birds", "trees"))
    assert not np.array_equal(first, second)
