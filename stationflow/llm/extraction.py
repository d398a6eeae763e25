"""Extract the main text of web pages using a graphical model of the DOM tree, trained on labelled pages."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from stationflow.llm.dom import PageBatch, subtree_sums
from stationflow.llm.runtime import or_empty, apply_batch_udf
from stationflow.llm.tree_model import BOILERPLATE, CONTENT, WRAPPER, Forest, TreeModel

TRAINING_PAGES = 600


def train(labelled_pages: DataFrame, max_pages: int = TRAINING_PAGES) -> TreeModel:
    """Fit the model on ``html`` pages labelled with their main ``text``, ignoring rows where either is null.

    Training runs on the driver, on a hash-based sample of up to ``max_pages`` pages. Raises ``ValueError`` if the
    sample is empty.
    """
    sample = (
        labelled_pages.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html", "text"))
        .take(max_pages)
    )
    if not sample:
        raise ValueError("training needs at least one labelled page")
    pages = PageBatch(row.html for row in sample)
    forest = pages.forest()
    return TreeModel.fit(
        forest, _label_node_states(pages, forest, [row.text for row in sample])
    )


def extract(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add or replace ``text`` (the main text of each full ``html`` page) and ``n_chars``, without a shuffle.

    Text nodes with a content probability above 0.5 are joined in document order, with character references decoded and
    whitespace collapsed to single spaces. Scripts, styles, form controls and hidden elements are always excluded.
    Malformed markup is parsed roughly as a browser would. Null or empty pages produce an empty string, and duplicate
    rows are preserved. Empty input returns an empty DataFrame.
    """

    def extract_main_texts(html_docs: pa.Array) -> pa.Array:
        batch = PageBatch(html_docs.to_pylist())
        is_content = (model.content_marginals(batch.forest()) > 0.5).tolist()
        page_ids = batch.page_of_nodes().tolist()
        texts_by_page: list[list[str]] = [[] for _ in batch.roots]
        for node, text in batch.texts.items():
            if is_content[node]:
                texts_by_page[page_ids[node]].append(text)
        return pa.array(map(" ".join, texts_by_page), pa.string())

    extracted = pages.withColumn(
        "text", apply_batch_udf(extract_main_texts, "string", or_empty("html"))
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _label_node_states(
    pages: PageBatch, forest: Forest, main_texts: list[str]
) -> np.ndarray:
    """Label each node's state from its page's main text. Wrappers are proper ancestors of all the content."""
    page_ids = pages.page_of_nodes()
    unmatched_texts = [f" {' '.join(text.split())} " for text in main_texts]
    is_content = np.zeros(len(page_ids))
    # Match the longest text nodes first so that a menu entry is not mistaken for a word in the article.
    for node, text in sorted(
        pages.texts.items(),
        key=lambda item: (-len(item[1]), pages.nodes[item[0]].doubts),
    ):
        before, matched, after = unmatched_texts[page_ids[node]].partition(f" {text} ")
        if matched:
            is_content[node], unmatched_texts[page_ids[node]] = (
                1,
                f"{before} \n {after}",
            )

    content_counts = subtree_sums(forest, is_content)
    states = np.where(content_counts > 0, CONTENT, BOILERPLATE)
    has_all_content = (content_counts > 0) & (
        content_counts == content_counts[pages.roots][page_ids]
    )
    states[
        forest.parents[has_all_content & (forest.depths > 0) & (is_content == 0)]
    ] = WRAPPER
    return states
