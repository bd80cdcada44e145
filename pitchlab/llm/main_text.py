"""Extract the article from a web page by classifying its text blocks.

Boilerplate tends to be short, link-heavy and clustered, so a block is classified by its own
word count and link density and by those of its neighbours (Kohlschütter et al., "Boilerplate
detection using shallow text features", 2010). These features cannot distinguish an advert from a
headline, or a comment from a paragraph, so the model also uses structural features from the HTML.

A decision tree is trained on labelled pages with MLlib, then compiled to a SQL filter on each
page's array of blocks, so extraction needs no shuffle.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pitchlab.functions import evaluate_once, alias_columns
from pitchlab.llm.html_blocks import BLOCK_TYPE, text_blocks
from pitchlab.llm.trees import tree_to_sql
from pitchlab.plans.scratch import materialize

# Maximum size of the training sample.
MAX_BLOCKS = 50_000
MAX_DEPTH = 10
MIN_BLOCKS_PER_LEAF = 10

# SQL expression for each feature of ``block``, the i-th element of ``blocks``.
SHALLOW_FEATURES = {
    f"{prefix}{field}": f"coalesce({block_sql}.{field}, 0)"
    for prefix, block_sql in {
        "": "block",
        "previous_": "get(blocks, i - 1)",
        "next_": "get(blocks, i + 1)",
    }.items()
    for field in ("words", "link_density")
}
FEATURES = SHALLOW_FEATURES | {
    name: f"double(block.{name})" for name in BLOCK_TYPE.names[3:]
}


def page_blocks() -> Column:
    """Parse the ``html`` column into a ``blocks`` array, in document order."""

    @F.arrow_udf(from_arrow_type(pa.list_(BLOCK_TYPE)))
    def parse_blocks(pages: pa.Array) -> pa.Array:
        decoded_pages = (page.as_py().decode(errors="replace") for page in pages)
        return pa.array(map(text_blocks, decoded_pages), pa.list_(BLOCK_TYPE))

    return evaluate_once(parse_blocks(F.expr("binary(coalesce(html, ''))"))).alias(
        "blocks"
    )


def fit_block_tree(
    labelled_pages: DataFrame,
    max_blocks: int = MAX_BLOCKS,
    features: Mapping[str, str] = FEATURES,
) -> str:
    """Train on a deterministic sample of at most ``max_blocks`` blocks and return the tree as SQL.

    Args:
        labelled_pages: Pages with ``html`` and the expected texts in ``main_blocks``. Rows with
            null ``main_blocks`` are skipped. If there are no blocks, the tree keeps all text.
    """
    features_sql = ", ".join(f"double({feature})" for feature in features.values())
    example_sql = f"""struct(
        xxhash64(page, i) AS draw,
        double(array_contains(main_blocks, block.text) IS TRUE) AS label,
        array({features_sql}) AS numbers)"""
    sample = materialize(
        labelled_pages.where("main_blocks IS NOT NULL")
        .select("main_blocks", page_blocks(), *alias_columns(page="xxhash64(html)"))
        .selectExpr(f"inline(transform(blocks, (block, i) -> {example_sql}))")
        .orderBy("draw", "label")
        .limit(max_blocks)
    )
    if sample.isEmpty():
        return "1"
    classifier = DecisionTreeClassifier(
        maxDepth=MAX_DEPTH, minInstancesPerNode=MIN_BLOCKS_PER_LEAF, seed=1
    )
    tree = classifier.fit(
        sample.withColumn("features", array_to_vector(F.col("numbers")))
    )
    return tree_to_sql(tree, list(features.values()))


def extract_main_text(pages: DataFrame, tree_sql: str) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and that text's ``paragraphs``.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with
    a space in document order. Pages are parsed in full regardless of length or nesting. Null HTML
    or a page without main text yields an empty string. Null ids and URLs are preserved, duplicate
    rows each get a result, other columns are ignored, and empty input produces empty output.

    Args:
        tree_sql: The SQL expression returned by ``fit_block_tree``.
    """
    paragraphs_sql = f"filter(blocks, (block, i) -> {tree_sql} = 1).text"
    return (
        pages.select("page_id", "url", page_blocks())
        .select("page_id", "url", *alias_columns(paragraphs=paragraphs_sql))
        .withColumn("text", F.array_join("paragraphs", " "))
    )
