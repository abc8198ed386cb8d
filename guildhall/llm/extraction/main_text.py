"""Train the tree model on labelled pages and apply it to extract main text without a shuffle."""

from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.llm.extraction.dom import Page, parse, strip_hints
from guildhall.llm.extraction.features import features, extract_marked_blocks
from guildhall.llm.extraction.tree_model import Forest, TreeModel
from guildhall.llm.text import null_to_empty
from guildhall.llm.workers import map_values, portions, ship_library


def extract_main_text(
    html: Column | str, model: TreeModel, min_probability: float = 0.5
) -> Column:
    """Return all blocks with a content probability of at least ``min_probability``, one per line.

    Entities are decoded and whitespace is collapsed within each block. A null, empty or textless
    page yields an empty string, and malformed HTML is parsed on a best-effort basis. The result
    depends only on ``html``, so other columns and duplicate rows do not affect it.
    """
    ship_library()

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        batches = (
            batch[0].to_pylist()
            for batch in portions(pa.record_batch([pages], ["html"]))
        )
        texts = [
            pa.array(extract_main_texts(batch, model, min_probability), pa.string())
            for batch in batches
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return extract(null_to_empty(html))


def extract_main_texts(
    htmls: Sequence[str], model: TreeModel, min_probability: float = 0.5
) -> list[str]:
    """Extract the main text of each page in a non-empty batch."""
    pages = [parse(html) for html in htmls]
    marginals = iter(
        model.marginals(
            Forest.join([_build_feature_tree(page) for page in pages])
        ).tolist()
    )
    return [
        "\n".join(
            node.text
            for node, marginal in zip(nodes, islice(marginals, len(nodes)), strict=True)
            if node.text and marginal >= min_probability
        )
        for _, nodes in pages
    ]


def marked_text(html: Column | str) -> Column:
    """Return a weak label: the text of the page's single article or main element, else null."""

    def extract_label(page_html: str) -> str | None:
        blocks = extract_marked_blocks(parse(page_html))
        return "\n".join(blocks) if blocks else None

    return map_values(null_to_empty(html), extract_label, "string")


def train_extractor(
    labelled_df: DataFrame, sample_size: int = 256, max_page_bytes: int = 100_000
) -> TreeModel:
    """Fit the model on pages with ``html`` and ``main_text`` (one block per line) columns.

    Up to ``sample_size`` pages of at most ``max_page_bytes`` are sampled by hash, skipping rows
    with nulls. Each page is augmented with a copy stripped of semantic tags and names, so the
    model learns to handle pages that lack them. Returns the prior if the sample is empty.
    """
    html_hash = F.xxhash64("html")
    num_buckets = max(labelled_df.count() // (2 * sample_size), 1)
    sampled_df = labelled_df.where(F.pmod(html_hash, F.lit(num_buckets)) == 0)
    sampled_df = sampled_df.where(F.octet_length("html") <= max_page_bytes).select(
        "html", "main_text"
    )
    sample = (
        sampled_df.distinct()
        .orderBy(F.isnull("main_text"), html_hash)
        .take(sample_size)
    )
    trees, labels = [], []
    for html, main_text in (row for row in sample if row.main_text is not None):
        page, lines = parse(html), set(main_text.split("\n"))
        trees += [_build_feature_tree(page), _build_feature_tree(strip_hints(page))]
        labels += 2 * [
            bool(node.text) * (1 if node.text in lines else -1) for node in page.nodes
        ]
    return TreeModel.fit(Forest.join(trees), np.array(labels)) if trees else TreeModel()


def _build_feature_tree(page: Page) -> Forest:
    parents, depths = np.array([(node.parent, node.depth) for node in page.nodes]).T
    return Forest(parents, depths, features(page))
