import html
import re
from itertools import product

import numpy as np
import pytest

from millrace.execution import create_local_dataframe
from millrace.llm.dom import parse_page
from millrace.llm.html_extraction import (
    extract_main_text,
    fit_node_model,
    build_weak_labels,
)
from millrace.llm.node_features import Forest, decode
from millrace.llm.page_layouts import SyntheticLayout
from millrace.llm.queries import page_main_texts
from millrace.sources.tables import read_table
from tests.llm.corpus import random_text, with_clashing_columns

TITLE = random_text(5, 1)
FIRST = random_text(45, 2)
SECOND = random_text(60, 3)
THIRD = random_text(8, 4)
ASIDE = random_text(25, 5)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"

# Synthetic sites, handwritten independently of the layouts the model is trained on.
SITES = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><h1>{TITLE}</h1><p>{FIRST}</p>
        <aside>{ASIDE}</aside><p>{SECOND}<p>{THIRD}<footer>Share this</footer></article><section id=comments>
        <h2>Replies</h2><article><p>{random_text(200, 6)}</article></section></main><footer><p>{ASIDE}</footer>""",
    "named": f"""<div class=cookieNotice>{ASIDE}<button>OK</button></div><div id=menu>{MENU}</div>
        <div class="wrap has-sidebar"><div class=post><h2>{TITLE}</h2><p>{FIRST}</p><div class=ad_slot>{ASIDE}</div>
        <p>{SECOND}</p><p>{THIRD}</p></div><div class=sidebar><h3>About</h3><p>{ASIDE}</p></div></div>
        <form><label>Your address</label><input></form><div class=footer>All rights reserved</div>""",
    "unnamed": f"""<div class=c1>{MENU}</div><div class=c2><div class=c3><h1>{TITLE}</h1>{BODY}</div><div class=c4>
        <div class=c5><b>Ann</b><p>{ASIDE}</p></div><div class=c5><b>Bo</b><p>{random_text(30, 7)}</p></div></div></div>
        <div class=c6>{MENU}<p>All rights reserved</p></div>""",
    "table": f"""<table><tr><td>{MENU}</td><td><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}<br><br>{THIRD}</td></tr>
        <tr><td colspan=2>All rights reserved. <a href=/>Contact</a></td></tr></table>""",
}


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return fit_node_model(build_weak_labels(read_table(spark, medium_dir, "pages")))


def extract_texts(spark, model, html_pages):
    pages_df = create_local_dataframe(
        spark, enumerate(html_pages), "page_id bigint, html string"
    )
    rows = (
        extract_main_text(with_clashing_columns(pages_df, "text", "n_chars"), model)
        .orderBy("page_id")
        .collect()
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


def test_parser_repairs_markup_and_drops_non_rendered_content():
    page_html = """<title>No</title><script>x = "</p>"</script><!-- no --><p>A &amp;lt;
        <b>b</b>c<svg><text>no</text></svg> &#233;&nbsp;d<p>e<br>f</span></div>
        <ul><li>g<li>h</ul><style>p {}</style>1 < 2"""
    nodes = parse_page(page_html)
    assert [node.text for node in nodes if node.text] == [
        "A &lt; bc é d",
        "e",
        "f",
        "g",
        "h",
        "1 < 2",
    ]
    assert {
        nodes[node.parent].tag for node in nodes if node.tag == "li" and not node.text
    } == {"ul"}


def test_decode_finds_highest_scoring_consistent_labelling():
    forest = Forest(["<div><p>a</p><div><p>b</p>c</div></div><p>d</p>"])
    labellings = np.array(list(product([False, True], repeat=len(forest.nodes))))
    consistent = labellings[(labellings <= labellings[:, forest.parent]).all(axis=1)]
    for scores in np.random.default_rng(1).normal(size=(50, len(forest.nodes))):
        assert (
            decode(forest, scores).tolist()
            == consistent[np.argmax(consistent @ scores)].tolist()
        )


def test_decode_excludes_zero_score_subtree():
    forest = Forest(["<p>a</p><p>b</p>"])
    assert forest.texts(decode(forest, np.array([1.0, -2.0, 2.0, -1.0, 2.0]))) == ["b"]


def test_inline_boilerplate_is_separate_node_reinserted_in_place_if_kept():
    forest = Forest(
        [
            "<p>a <span class=ad>b<span>c</span></span>d <i hidden>e</p><ins class=ad>f<div>g</div></ins>h"
        ]
    )
    assert forest.texts(forest.is_text) == ["a bcd e\nf\ng\nh"]
    assert forest.texts(forest.above(forest.marks["advert"]) == 0) == ["a d\nh"]


def test_synthetic_layouts_use_full_articles(spark):
    paragraphs = [random_text(5, seed) for seed in range(100)]
    pages_df = create_local_dataframe(
        spark, [(f"<div><p>{'<p>'.join(paragraphs)}",)], "html string"
    )
    assert any(
        paragraphs[-1] in row.main_text
        for row in build_weak_labels(pages_df, layout_pages=20).collect()
    )


def test_extracts_exact_article_from_most_unseen_random_layouts(spark, model):
    layouts = [
        SyntheticLayout([random_text(40, seed + i) for i in range(5)], seed)
        for seed in range(7000, 7600)
    ]
    texts = extract_texts(spark, model, [layout.page() for layout in layouts])
    exact_match_rate = np.mean(
        [text == layout.main_text for text, layout in zip(texts, layouts, strict=True)]
    )
    assert exact_match_rate > 0.85


def test_job_extracts_full_article_without_boilerplate_from_edge_case_markup(
    spark, table_dir
):
    excluded_snippets = [
        "<div><video src=a.mp4></div>",
        "<svg><text>label</text>",
        "<svg><svg><text>inner</text></svg><text>outer</text></svg>",
        f"<ins class=adsbygoogle>{ASIDE}</ins>",
        f"<span class=ad>{THIRD}</span>",
    ]
    cases = dict.fromkeys(excluded_snippets, [])
    for attribute in ("class=ad", "hidden"):
        cases[f"<p>{ASIDE} <span {attribute}>Buy now</span> {THIRD}</p>"] = [
            f"{ASIDE} {THIRD}"
        ]
    for section_id in ("related-work", "discussion"):
        cases[
            f"<section id={section_id}><h2>{section_id}</h2><p>{ASIDE}</p><p>{THIRD}</p></section>"
        ] = [section_id, ASIDE, THIRD]
        cases[f"<section id={section_id}><p>{ASIDE}</p></section>"] = [ASIDE]
    template = f"<nav>{MENU}</nav><article><h1>{TITLE}</h1><p>{FIRST}</p>{{}}<p>{SECOND}</p></article><footer>Bye</footer>"
    data_dir = table_dir(
        "pages",
        [
            {"page_id": page_id, "html": template.format(snippet)}
            for page_id, snippet in enumerate(cases)
        ],
    )
    actual = [
        row.text.split("\n")
        for row in sorted(page_main_texts(spark, data_dir).collect())
    ]
    assert actual == [[TITLE, FIRST, *lines, SECOND] for lines in cases.values()]


def test_extracts_exact_article_from_unseen_pages(spark, large_dir, model):
    def parse_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page_html, re.S)[1].replace("<b>", ""),
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    result_pdf = extract_main_text(
        read_table(spark, large_dir, "pages"), model
    ).toPandas()
    assert (result_pdf.text == result_pdf.html.map(parse_article_text)).mean() >= 0.999


def test_extracts_article_from_unseen_handwritten_layouts(spark, model):
    text_by_site = dict(
        zip(SITES, extract_texts(spark, model, SITES.values()), strict=True)
    )
    assert text_by_site == dict.fromkeys(SITES, f"{TITLE}\n{FIRST}\n{SECOND}\n{THIRD}")


def test_handles_edge_case_pages(spark, model):
    paragraphs = [random_text(30, seed) for seed in range(10_000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}"
    nested_page = f"{'<div>' * 5000}<article><h1>{TITLE}</h1>{BODY}"
    texts = extract_texts(
        spark,
        model,
        [None, "", "<", f"<nav>{MENU}</nav>", long_page, long_page, nested_page],
    )
    assert (
        texts[:2] == ["", ""]
        and texts[3] == ""
        and texts[4] == texts[5] == "\n".join(paragraphs)
    )
    assert texts[6] == f"{TITLE}\n{FIRST}\n{SECOND}\n{THIRD}"


def test_job_handles_empty_table(spark, table_dir):
    result_df = page_main_texts(spark, table_dir("pages", []))
    assert (
        result_df.columns == ["page_id", "url", "text", "n_chars"]
        and result_df.count() == 0
    )
