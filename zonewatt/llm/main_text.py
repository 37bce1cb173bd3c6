"""Main text extraction from web pages using a graphical model over the DOM tree.

Each element and text block is classified as content or boilerplate. Features score individual nodes, and parent-child
potentials favour matching labels, so a short line in an article is kept and a long line in a footer is dropped.
Belief propagation over the tree computes each block's marginal probability of being content.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.llm.batches import Batches, Columns, map_batches, with_batch_columns
from zonewatt.llm.html_tree import FEATURES, HINT_FEATURES, PageTrees
from zonewatt.llm.tables import bounded_sample, sanitize_text
from zonewatt.llm.tree_model import Nodes, TreeModel
from zonewatt.llm.words import to_object_array

# Initial weights for training, retained where the labelled pages provide no evidence.
_PRIOR_WEIGHTS = {
    "in_chrome": -14,
    "in_content": 4,
    "outside_content": -4,
    "text": -2,
    "title": 3,
    "links": -6,
    "length": 1,
    "densest": 2,
    "stock_phrase": -2,
}
PRIOR_MODEL = TreeModel(
    np.array([_PRIOR_WEIGHTS.get(name, 0.0) for name in FEATURES]),
    np.stack([np.eye(2), 2 * np.eye(2)]),
)

_NODE_SCHEMA = (
    "to_parent long, depth long, kind long, label long, features array<double>"
)


def label_pages_by_landmarks(pages: DataFrame, sample_size: int = 400) -> DataFrame:
    """Build weakly labelled training data (``html``, ``main_text``) from up to ``sample_size`` unlabelled pages.

    Labels come from the text inside ``<article>`` or ``<main>``. Pages without such text are excluded.
    """

    def extract_landmark_text(html: pa.Array) -> Columns:
        trees = PageTrees(to_object_array(html))
        return {"main_text": trees.joined(trees.landmark_text())}

    sample = bounded_sample(pages.select("html"), sample_size, "html")
    return with_batch_columns(
        sample, sanitize_text("html"), "main_text string", extract_landmark_text
    ).filter(F.col("main_text") != "")


def fit_extractor(
    labelled_pages: DataFrame, sample_size: int = 400, max_page_nodes: int = 2_000
) -> TreeModel:
    """Train the extractor on pages with ``html`` and ``main_text``, which lists one content block per line.

    Uses at most ``sample_size`` pages of up to ``max_page_nodes`` nodes to limit the data collected to the driver.
    Each page is augmented with a copy whose markup hint features are masked, so the model generalizes to pages
    without hints. Rows with a null are ignored. Returns ``PRIOR_MODEL`` if there are no usable pages.
    """
    sample = bounded_sample(
        labelled_pages.select("html", "main_text").dropna(),
        sample_size,
        "html",
        "main_text",
    )
    sample = sample.select(
        *(sanitize_text(name).alias(name) for name in sample.columns)
    )
    table = map_batches(sample, _NODE_SCHEMA, _labelled_nodes, max_page_nodes).toArrow()
    if not table.num_rows:
        return PRIOR_MODEL
    parent_offsets, depth, kind, labels = (
        np.tile(column.to_numpy(), 2) for column in table.columns[:4]
    )
    unmasked_features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    features = np.vstack(
        [unmasked_features, unmasked_features * ~np.isin(FEATURES, HINT_FEATURES)]
    )
    return PRIOR_MODEL.fit(
        Nodes(np.arange(len(depth)) - parent_offsets, depth, kind, features), labels
    )


def _labelled_nodes(batches: Batches, max_page_nodes: int) -> Iterator[Columns]:
    for batch in batches:
        trees = PageTrees(to_object_array(batch["html"]))
        content_lines = [
            {" ".join(line.split()) for line in text.split("\n")}
            for text in to_object_array(batch["main_text"])
        ]
        is_content = np.array(
            [
                text in content_lines[page_idx]
                for page_idx, text in zip(trees.page_of, trees.texts)
            ]
        )
        nodes = trees.nodes()
        node_indices = np.flatnonzero(
            np.bincount(trees.page_of)[trees.page_of] <= max_page_nodes
        )
        yield {
            "to_parent": node_indices - nodes.parent[node_indices],
            "depth": nodes.depth[node_indices],
            "kind": nodes.kind[node_indices],
            "label": (np.where(is_content, 1, -1) * trees.is_text)[node_indices],
            "features": list(nodes.features[node_indices]),
        }


def with_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with all blocks in ``html`` whose content probability exceeds ``threshold``.

    Character references are decoded, whitespace within each block is collapsed, and blocks are joined with newlines
    in document order. Scripts, styles, controls and hidden elements are always excluded. A null or empty page yields
    an empty string, and malformed markup is parsed on a best-effort basis. Rows are processed independently, without
    a shuffle. An existing ``text`` column is replaced, and other columns are preserved.
    """

    def extract_main_text(html: pa.Array) -> Columns:
        trees = PageTrees(to_object_array(html))
        return {"text": trees.joined(model.marginals(trees.nodes()) > threshold)}

    return with_batch_columns(
        pages, sanitize_text("html"), "text string", extract_main_text
    )
