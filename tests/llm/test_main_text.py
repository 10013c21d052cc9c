"""Tests for main text extraction. All pages are synthetic and, unless noted, not from the training page generator."""

import html
import re
from itertools import product

import numpy as np
import pytest

from civiclake.llm import queries
from civiclake.llm.boosting import fit_boosted_trees
from civiclake.llm.dom import DomForest, NodeKind
from civiclake.llm.layouts import training_page
from civiclake.llm.main_text import (
    decode,
    extract_main_text,
    main_text_labels,
    compute_node_features,
    train_extractor,
)
from civiclake.llm.tables import read_web_pages
from tests.builders import values
from tests.llm.corpora import prose, table, add_conflicting_columns

TITLE = "A walk along the river"
PARAGRAPHS = [
    f"{prose(i, length)}, and {prose(-i, 9)}."
    for i, length in enumerate((50, 25, 70, 40))
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "World", "Sport", "Culture", "About us")
)
NOTICE = "We use cookies to improve your visit. By staying on this site, you agree to our use of them."
COPYRIGHT_NOTICE = "Copyright 2031 Example Media. All rights reserved, and no part may be copied without permission."


def make_comment_thread(template: str, n_words: int = 30) -> str:
    return "".join(
        template.format(f"reader{i}", f"{prose(f'remark {i}', n_words)}.")
        for i in range(4)
    )


LAYOUTS = {
    "semantic": f"""<header><h1>Example Times</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><h1>{TITLE}</h1>{BODY}</article>
        <section id="comments"><h2>Comments</h2>{make_comment_thread("<article><b>{}</b><p>{}</p></article>", 120)}</section></main>
        <aside><h3>About</h3><p>{prose("about", 90)}.</p></aside><footer><p>{COPYRIGHT_NOTICE}</p></footer>""",
    "named": f"""<div id="cookieBanner">{NOTICE}</div><div class="top-menu"><ul>{LINKS}</ul></div>
        <div class="wrap has-sidebar"><div class="sidebar"><p>{prose("side", 60)}.</p></div>
        <div class="post"><h1>{TITLE}</h1><div class="entry-content">{BODY}</div></div>
        <div class="comment-list">{make_comment_thread('<div class="comment"><span>{}</span><p>{}</p></div>')}</div></div>
        <div id="footer">{COPYRIGHT_NOTICE}</div>""",
    "anonymous": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2"><p>{NOTICE}</p></div>
        <div class="x3"><div class="x4"><h1>{TITLE}</h1>{BODY}</div>
        <div class="x5">{make_comment_thread("<div><div>{}</div><p>{}</p></div>")}</div>
        <div class="x6"><h3>More</h3><ul>{LINKS}</ul></div></div><div class="x7"><p>{COPYRIGHT_NOTICE}</p></div>""",
    "tables": f"""<table><tr><td colspan=2><a href="/">Example Times</a><tr><td><ul>{LINKS}</ul>
        <td><h1>{TITLE}</h1>{"<br><br>".join(PARAGRAPHS)}<tr><td colspan=2><font size=1>{COPYRIGHT_NOTICE}</font></table>""",
    "interrupted": f"""<nav><ul>{LINKS}</ul></nav><article><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}
        <div class="advert"><p>{prose("buy", 40)}.</p></div><p>{PARAGRAPHS[1]}<p>{PARAGRAPHS[2]}
        <form><p>Sign up, and get the best stories every morning.</p><button>Go</button></form><p>{PARAGRAPHS[3]}
        <div class="comments">{make_comment_thread("<p>{}: {}</p>")}</div></article>""",
    "one form": f"""<form action="/page"><div><ul>{LINKS}</ul></div><div><h1>{TITLE}</h1>{BODY}</div>
        <div>{COPYRIGHT_NOTICE}</div></form>""",
    "open anchor": f'<a name="top"><ul>{LINKS}</ul><h1>{TITLE}</h1>{BODY}',
    "bare": f"<h1>{TITLE}</h1>{BODY}",
}


def make_pages_df(spark, documents):
    return table(spark, enumerate(documents), "page_id bigint, html string")


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(make_pages_df(spark, []))


@pytest.fixture
def extract(spark, model):
    def extract_texts(*documents):
        return [
            text
            for _, text in values(
                extract_main_text(make_pages_df(spark, documents), model),
                "page_id",
                "text",
            )
        ]

    return extract_texts


def extract_visible_text(document: str) -> str:
    forest = DomForest([document])
    return forest.page_texts(forest.kind == NodeKind.TEXT)[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(extract, layout):
    assert extract(
        f"<html><head><title>Example</title></head><body>{LAYOUTS[layout]}</body></html>"
    ) == [ARTICLE]


def test_keeps_short_and_non_paragraph_article_blocks(extract):
    blocks = "<h2>Notes</h2><ul><li>One<li>Two</ul><p>No.<blockquote>So be it</blockquote><table><td>1<td>2</table>"
    page = (
        f"<nav><ul>{LINKS}</ul></nav><article><h1>{TITLE}</h1>{BODY}{blocks}</article>"
    )
    assert extract(page, "<p>Just this.</p>", "No markup at all") == [
        f"{ARTICLE}\nNotes\nOne\nTwo\nNo.\nSo be it\n1\n2",
        "Just this.",
        "No markup at all",
    ]


def test_precision_and_recall_on_held_out_generated_pages(model):
    forest = DomForest(map(training_page, range(10_000, 10_500)))
    predictions, (labels, _) = decode(
        forest, model.log_odds(compute_node_features(forest))
    ), main_text_labels(forest)
    char_counts = np.array([len(text) for text in forest.text])
    assert char_counts[predictions & labels].sum() >= 0.97 * max(
        char_counts[predictions].sum(), char_counts[labels].sum()
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    rows = (
        queries.article_texts(spark, sample_dir)
        .join(read_web_pages(spark, sample_dir), "page_id")
        .collect()
    )
    assert rows
    for row in rows:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", row.html)[1].replace("<b>", ""),
        )
        assert row.text == "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert row.n_chars == len(row.text)


@pytest.mark.parametrize(
    ("document", "text"),
    [
        ("<p> a\n\t b&amp;c&nbsp;&#233;&#x1F600; &lt;p&gt; </p>", "a b&c é😀 <p>"),
        ("a<b>b</b> <i>c</i><br>d<div>e</div>f", "ab c\nd\ne\nf"),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no</p> -->a<![CDATA[b]]><?pi ?>',
            "a",
        ),
        ("<P title='a>b' CLASS=x>1 < 2</P></div></p>3", "1 < 2\n3"),
        (
            'a<span hidden>b</span><button>c</button><svg a="1"/>d<p style="display: none">e<b>f</p>g',
            "ad\ng",
        ),
        ("a<p cut='off", "a"),
        ("a<!-- never closed <p>b", "a"),
    ],
)
def test_html_parsing_matches_browser_rendering(document, text):
    assert extract_visible_text(document) == text


def test_decode_returns_highest_scoring_valid_assignment():
    forest = DomForest(["<div><p>a</p><div><p>b</p>c</div></div><p>d</p>"])
    assignments = np.array(list(product([False, True], repeat=len(forest.text))))
    valid_assignments = assignments[
        (assignments <= assignments[:, forest.parent]).all(axis=1)
    ]
    for log_odds in np.random.default_rng(1).normal(size=(50, len(forest.text))):
        assert (
            decode(forest, log_odds)
            == valid_assignments[(valid_assignments @ log_odds).argmax()]
        ).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(2).normal(size=(6_000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] + features[:, 2] > 0)
    trees = fit_boosted_trees(features[:4_000], labels[:4_000].astype(float))
    assert ((trees.log_odds(features[4_000:]) > 0) == labels[4_000:]).mean() > 0.93


def test_handles_null_empty_large_and_deeply_nested_pages(extract):
    long_body = [f"{prose(seed, 30)}." for seed in range(12_000)]
    large_page = (
        f"<nav><ul>{LINKS}</ul></nav><article><p>{'<p>'.join(long_body)}</article>"
    )
    nested_page = f"{'<div>' * 5_000}<h1>{TITLE}</h1>{BODY}"
    nav_only_page = f"<nav><ul>{LINKS}</ul></nav>"
    assert extract(None, "", nav_only_page, large_page, nested_page) == [
        "",
        "",
        "",
        "\n".join(long_body),
        ARTICLE,
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, model):
    pages_df = table(
        spark, [(None, LAYOUTS["bare"])] * 2, "page_id bigint, html string"
    )
    extracted_df = extract_main_text(add_conflicting_columns(pages_df, "text"), model)
    assert (
        values(extracted_df, "page_id", "text", "id")
        == [(None, ARTICLE, "untouched")] * 2
    )
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
