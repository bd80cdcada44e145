"""Test main-text extraction: block parsing, held-out decision tree accuracy and page layouts."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from pitchlab.llm import queries
from pitchlab.llm.html_blocks import BLOCK_TYPE, text_blocks
from pitchlab.llm.labelled_pages import NUM_PAGES, generate_labelled_pages
from pitchlab.llm.main_text import SHALLOW_FEATURES, extract_main_text, fit_block_tree
from pitchlab.llm.trees import tree_to_sql
from tests.builders import make_df
from tests.compare import get_executed_plan, collect_rows
from tests.llm.corpus import count_by_columns, prose
from tests.llm.page_designs import PAGE_LAYOUTS, MENU, EXPECTED_TEXT

SCHEMA = "page_id bigint, url string, html string"
TAGS = "<p>,</p>,<h1>,</h2>,<li>,<a href>,<b hidden>,<b id=ad>,</b>,<article>,<header>,<svg>"


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def extract_block_texts(markup):
    return [block[0] for block in text_blocks(markup)]


@pytest.mark.parametrize(
    ("markup", "wanted"),
    [
        ("<p>a<b>b</b>c <i> d</i>\n\te<br>f<p>g", ["abc d e f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;&copy &nope;",
            ["<p> &amp; éA © &nope;"],
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A �"]),
        (
            'a<script>var t = "</p>";</SCRIPT >b<style>p {}</style><!-- <p>c --><!-->d',
            ["abd"],
        ),
        ("<p title=\"a > b\" x='>'>1 < 2 <3</p>", ["1 < 2 <3"]),
        ("<!DOCTYPE html><?xml?><![if x]><title>t</title></div></p>a", ["a"]),
        (
            "a<select><option>b</select><svg/><p style='display: none'>c</p>d",
            ["a", "d"],
        ),
        (
            "a<b hidden>x<b>y</b>z</b>b<img hidden>c<i hidden>never closed<p>d",
            ["abc", "d"],
        ),
        (
            "a<span class=ad>b</span>c <span class=comment># d</span>",
            ["a", "b", "c # d"],
        ),
        ("a<script>never closed", ["a"]),
        ("a<!-- never closed", ["a"]),
        ("a<p class=never", ["a"]),
        (" \n", []),
    ],
)
def test_splits_html_into_plain_text_blocks(markup, wanted):
    assert extract_block_texts(markup) == wanted


def test_blocks_have_word_link_and_position_features():
    markup = (
        "<nav><a href=x>ab</a> cd</nav><article><h1>e</h2><p>f g 文字文字</article>"
    )
    menu, headline, body = (
        dict(zip(BLOCK_TYPE.names, block)) for block in text_blocks(markup)
    )
    assert (menu["words"], menu["link_density"], menu["in_furniture"]) == (2, 0.5, True)
    assert (headline["heading"], headline["in_article"], menu["depth_in_story"]) == (
        1,
        True,
        -1,
    )
    assert (body["words"], body["heading"], body["sibling_share"]) == (5, 0, 1.0)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*"<>/\"'=& x", *TAGS.split(",")])))
def test_blocks_are_non_empty_with_normalized_whitespace(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_block_texts("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "</b>x<p>", "<a x='", "<", "<!--", "<script ", "&#1"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start = time.process_time()
    text_blocks(piece * 50_000)
    assert time.process_time() - start < 10


def test_tree_to_sql_matches_mllib_predictions(spark):
    label_expr = "double(x * y + rand(3) > 1) AS label"
    points = spark.range(2000).selectExpr("rand(1) AS x", "rand(2) AS y", label_expr)
    points = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points
    )
    model = DecisionTreeClassifier(maxDepth=6).fit(points)
    assert model.depth == 6
    assert (
        model.transform(points)
        .filter(f"prediction <> {tree_to_sql(model, ['x', 'y'])}")
        .isEmpty()
    )


def test_held_out_precision_and_recall_meet_thresholds(spark, tree):
    pages = generate_labelled_pages(spark, range(NUM_PAGES, NUM_PAGES + 300))
    pages = pages.selectExpr("xxhash64(html) AS page_id", "main_blocks AS url", "html")
    baseline_tree = fit_block_tree(
        generate_labelled_pages(spark), features=SHALLOW_FEATURES
    )
    for model, threshold in (tree, 0.97), (baseline_tree, 0.7):
        rows = collect_rows(extract_main_text(pages, model))
        n_correct = sum(len(set(row["url"]) & set(row["paragraphs"])) for row in rows)
        n_expected, n_extracted = (
            sum(len(row[column]) for row in rows) for column in ("url", "paragraphs")
        )
        assert n_correct >= threshold * max(n_expected, n_extracted)


def test_extracts_article_from_every_layout(spark, tree):
    pages = make_df(
        spark, SCHEMA, [(1, name, markup) for name, markup in PAGE_LAYOUTS.items()]
    )
    extracted = extract_main_text(pages, tree)
    assert dict(extracted.select("url", "text").collect()) == dict.fromkeys(
        PAGE_LAYOUTS, EXPECTED_TEXT
    )
    assert (
        "Exchange" not in get_executed_plan(extracted)
        and get_executed_plan(extracted).count("EvalPython") == 1
    )


def test_returns_text_for_every_edge_case_page(spark, tree):
    paragraphs = [prose(seed % 50, 30) for seed in range(20_000)]
    rows = [(1, None, None), (2, "u", ""), (3, "u", f"<nav>{MENU}</nav>")]
    rows += [(None, "u", PAGE_LAYOUTS["tags"])] * 2 + [
        (4, "u", f"<article><p>{'<p>'.join(paragraphs)}")
    ]
    conflicting_columns = dict.fromkeys(
        ["blocks", "block", "i", "text", "paragraphs", "a.b"], F.lit("extra")
    )
    pages = make_df(spark, SCHEMA, rows).withColumns(conflicting_columns)
    expected = {
        (1, ""): 1,
        (2, ""): 1,
        (3, ""): 1,
        (None, EXPECTED_TEXT): 2,
        (4, " ".join(paragraphs)): 1,
    }
    assert (
        count_by_columns(extract_main_text(pages, tree), "page_id", "text") == expected
    )
    assert extract_main_text(pages.limit(0), tree).isEmpty()


def test_tree_trained_without_labels_keeps_all_text(spark):
    fallback_tree = fit_block_tree(
        make_df(spark, "html string, main_blocks array<string>", [("a", None)])
    )
    pages = make_df(spark, SCHEMA, [(1, "u", "<nav>a</nav>b")])
    assert extract_main_text(pages, fallback_tree).first()["text"] == "a b"


def test_main_text_matches_article_element_on_sample_data(spark, data_root):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pq.read_table(f"{data_root}/sf0.1/pages.parquet").to_pylist()
    actual = collect_rows(queries.page_main_texts(spark, f"{data_root}/sf0.1"))
    assert all(row["n_chars"] == len(row["text"]) for row in actual)
    expected = {page["page_id"]: extract_article_text(page["html"]) for page in pages}
    assert [
        row["page_id"] for row in actual if row["text"] != expected[row["page_id"]]
    ] == []
    assert len(actual) == len(pages)
