"""Test malformed HTML parsing, decoding against exhaustive search, and extraction on synthetic pages."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from offblock.llm.extraction.boosting import (
    BoostingSettings,
    fit_boosted_trees,
    predict_logits,
)
from offblock.llm.extraction.dom import parse_html
from offblock.llm.extraction.extractor import decode, default_extractor, train_extractor
from offblock.llm.extraction.layouts import generate_synthetic_pages
from tests.llm.corpora import count_by_columns, documents, generate_text

TITLE = "A title of the day"
FIRST = generate_text(1, 70)
SECOND = generate_text(2, 50)
OTHER = generate_text(3, 45)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
MAIN_TEXT = f"{TITLE}\n\n{FIRST}\n\nYes.\n\n{SECOND}"
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "World news", "Contact")
)
PAGES = {
    "bare": ARTICLE_HTML,
    "semantic": f"""<header><p>Daily paper</p><nav><ul>{LINKS}</ul></nav></header>
        <main><article>{ARTICLE_HTML}
        </article><aside><h2>About</h2><p>{OTHER}</p></aside></main><footer>© us</footer>""",
    "classes": f"""<div id="cookieBanner">We use cookies. {OTHER}</div>
        <div class="top-menu"><ul>{LINKS}
        </ul></div><div class="post">{ARTICLE_HTML}</div><div class="sidebar"><p>{OTHER}</p></div>""",
    "no cues": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{ARTICLE_HTML}</div>
        <div class="x3">© us <a href="/terms">Terms</a> <a href="/privacy">Privacy</a></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Imprint</a></table>",
    "long comments": f"""<article>{ARTICLE_HTML}</article><section id="comments"><h2>3 comments</h2>
        {f'<article class="comment"><p>{generate_text(4, 200)}</p></article>' * 3}</section>""",
    "clutter inside": f"""<article><h1>{TITLE}</h1><p>{FIRST}<div class="ad">{OTHER}</div><p>Yes.
        <p>{SECOND}<form><p>Join our list</p><input><button>Go</button></form></article>""",
    "no container": f"""{ARTICLE_HTML}<div><h3>Comments</h3><div><b>Kim</b> wrote:<p>{OTHER}</p>
        <a href="#">Reply</a></div></div><div>© us. All rights reserved.</div>""",
    "compound names": f"""<div class="maincontent">{ARTICLE_HTML}<div class="usercomments"><p>{OTHER}""",
    "topics as classes": f'<article class="post tag-advertising has-comments">{ARTICLE_HTML}</article>',
    "wrapped in a form": f"<form><nav><ul>{LINKS}</ul></nav><div id=content>{ARTICLE_HTML}</div></form>",
}


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp; b&nbsp;&#x1F600;\n c<p>d<b>e</b>f", ["a & b 😀 c", "def"]),
        (
            "<p><b>one<br>two<br> <br>three<p>four</b> five",
            ["one two", "three", "four five"],
        ),
        (
            '<title>t</title><SCRIPT>a="</p>"</SCRIPT><style>p{}</style>x<!-- <p>y -->z',
            ["xz"],
        ),
        ('<p title="a > b" class=x>1 < 2 &lt;i&gt;</div></span>', ["1 < 2 <i>"]),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div>c<button>d</button><svg/>e',
            ["ce"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f", [*"abcdef"]),
        ('<p>cut <a href="x', ["cut"]),
        ("a<script>never closed", ["a"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["� A"]),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
    ],
    ids=range(10),
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [node.text for node in parse_html(page) if node.text] == blocks


def test_random_markup_does_not_raise():
    rng = random.Random(0)
    tags = "p li td tr h1 h2 a b div br hr table svg script x-y".split()
    fragments = [f"<{slash}{tag}>" for slash in ("", "/") for tag in tags]
    fragments += [*"<>&\"'= ", "text", "<!--"]
    pages = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    assert len(default_extractor().extract(pages)) == len(pages)


def test_decoding_matches_exhaustive_search():
    nodes = parse_html("<div><p>a<p>b</div><div>c<p>d</p><div></div></div>")
    rng = random.Random(0)
    indices = range(len(nodes))
    children = [
        [n for n in indices[1:] if nodes[n].parent == parent] for parent in indices
    ]
    valid_masks = [
        mask
        for mask in product([False, True], repeat=len(nodes))
        if all(
            mask[node.parent]
            and (node.text or any(mask[child] for child in children[n]))
            for n, node in enumerate(nodes)
            if mask[n]
        )
    ]
    for _ in range(300):
        logits = [rng.gauss(0, 2) for _ in nodes]
        best_mask = max(valid_masks, key=lambda mask: np.dot(mask, logits))
        assert decode(nodes, logits) == [
            node for node, selected in zip(nodes, best_mask) if selected
        ]


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4, 6000))
    targets = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = fit_boosted_trees(
        features[:, :4000], targets[:4000], BoostingSettings(trees=20, depth=3)
    )
    assert (
        (predict_logits(trees, features[:, 4000:]) > 0) == targets[4000:]
    ).mean() > 0.96


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_handwritten_layout(layout):
    assert default_extractor().extract([PAGES[layout]]) == [MAIN_TEXT]


def test_f1_score_on_held_out_layouts():
    pages, expected_texts = zip(*generate_synthetic_pages(400, seed=1))
    matched = total = 0
    for actual, expected in zip(
        default_extractor().extract(pages), expected_texts, strict=True
    ):
        actual = set(actual.split("\n\n"))
        expected = set(expected.split("\n\n"))
        matched = matched + 2 * len(actual & expected)
        total = total + len(actual) + len(expected)
    assert matched / total > 0.97


def test_handles_edge_case_rows_and_long_pages(spark):
    paragraphs = [generate_text(n, 30) for n in range(8000)]
    long_page = f"<nav><ul>{LINKS}</ul></nav><article><p>{'<p>'.join(paragraphs)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "<script>x()</script>"),
        *[(None, ARTICLE_HTML)] * 2,
        (5, long_page),
    ]
    main_text_col = default_extractor().main_text(col("text"))
    assert count_by_columns(
        documents(spark, rows).withColumn("text", main_text_col), "doc_id", "text"
    ) == {
        **{(n, ""): 1 for n in (1, 2, 3)},
        (None, MAIN_TEXT): 2,
        (5, "\n\n".join(paragraphs)): 1,
    }
    assert documents(spark, []).select(main_text_col).collect() == []


def test_learns_site_specific_layout_from_annotated_pages(spark):
    def make_annotated_page(seed):
        summary = generate_text(seed, 30)
        body = generate_text(seed + 1000, 90)
        html = (
            f'<div class="promo alert">{summary}</div><article><p>{body}</p></article>'
        )
        return html, f"{summary}\n\n{body}"

    rows = [*map(make_annotated_page, range(150)), (None, "x")]
    annotated_df = spark.createDataFrame(rows, "html string, main_text string")
    html, main_text = make_annotated_page(999)
    assert default_extractor().extract([html]) != [main_text]
    assert train_extractor(annotated_df).extract([html]) == [main_text]
