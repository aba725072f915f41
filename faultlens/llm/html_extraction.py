"""Extract the main text of web pages using gradient-boosted trees and DOM-constrained decoding.

The model predicts the log odds that each node contains main text. Classifying nodes independently could select a
paragraph but reject its container. The decoder instead finds the most likely set of nodes in which every selected
node has a selected parent.
"""

from __future__ import annotations

from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.llm.batches import TextBatch, sizes_to_offsets, lists, make_text_udf
from faultlens.llm.boosting import BoostedTrees, fit_boosted_trees
from faultlens.llm.dom import DomForest
from faultlens.llm.dom_features import extract_node_features
from faultlens.llm.frames import with_expensive_column
from faultlens.llm.page_layouts import generate_synthetic_pages

MAX_NODES = 80_000
NUM_SYNTHETIC_PAGES = 1_100

_SLICE_BYTES = 1 << 20


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract the main text of each full ``html`` page into ``text``, replacing any column with that name.

    The text holds the selected blocks in document order, one per line, with character references decoded and
    whitespace collapsed. It is empty if the page is null, empty or has no main text. Malformed HTML is parsed on a
    best-effort basis. Rows are processed independently, without a shuffle, so identical pages produce identical
    text and empty input returns no rows.
    """
    extract_udf = make_text_udf(
        partial(_extract_batch, model), "text string", _SLICE_BYTES
    )
    return with_expensive_column(pages, "text", extract_udf("html")["text"])


def fit_extractor(training_df: DataFrame, max_nodes: int = MAX_NODES) -> BoostedTrees:
    """Train an extractor on ``html`` pages labelled with their ``main_text``, one block per line.

    Spark parses and labels all pages, then the ``max_nodes`` nodes with the lowest hashes are collected for training.
    Rows with a null in either column are ignored. With no training examples, the model is neutral and keeps all text.
    """
    label_udf = make_text_udf(
        _label_nodes,
        "nodes array<struct<features: array<float>, main: boolean>>",
        _SLICE_BYTES,
    )
    labelled_df = training_df.dropna(subset=["html", "main_text"]).select(
        F.xxhash64("html").alias("page"),
        F.posexplode(label_udf("html", "main_text")["nodes"]),
    )
    nodes_df = labelled_df.select(F.xxhash64("page", "pos").alias("draw"), "col.*")
    sample = nodes_df.orderBy("draw").limit(max_nodes).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(extract_node_features(DomForest([]))))
    )
    return fit_boosted_trees(features, sample["main"].to_numpy())


def fit_default_extractor(spark: SparkSession) -> BoostedTrees:
    """Train an extractor on common layouts from ``page_layouts``. Hand-labelled crawl pages give a better model."""
    return fit_extractor(generate_synthetic_pages(spark, NUM_SYNTHETIC_PAGES))


def decode_tree(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximizes total log odds, subject to every selected node having a selected parent.

    Parents must precede their children, and a root is its own parent.
    """
    subtree_scores = list(log_odds)
    for node in range(len(parents) - 1, -1, -1):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    is_selected = [score >= 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        is_selected[node] = is_selected[node] and is_selected[parent]
    return is_selected


def _parse(pages: TextBatch) -> tuple[DomForest, np.ndarray, list[slice]]:
    """Parse ``pages`` and return the DOM forest, the node feature matrix and each page's slice of nodes."""
    forest = DomForest(
        page.decode(errors="replace") for page in pages.array.to_pylist()
    )
    features = np.stack(
        list(extract_node_features(forest).values()), axis=1, dtype=np.float32
    )
    return (
        forest,
        features,
        [slice(*bounds) for bounds in pairwise([*forest.roots, len(features)])],
    )


def _extract_batch(model: BoostedTrees, pages: TextBatch) -> dict:
    forest, features, page_slices = _parse(pages)
    is_selected = decode_tree(forest.parents, model.log_odds(features).tolist())
    return {
        "text": [
            "\n".join(
                filter(
                    None, compress(forest.texts[page_slice], is_selected[page_slice])
                )
            )
            for page_slice in page_slices
        ]
    }


def _label_nodes(pages: TextBatch, main_texts: pa.Array) -> dict:
    forest, features, page_slices = _parse(pages)
    is_main = []
    for page_slice, main_text in zip(page_slices, main_texts.to_pylist()):
        main_blocks = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
        is_main += [text in main_blocks for text in forest.texts[page_slice]]
    main_prefix_sums = sizes_to_offsets(is_main)
    fields = [
        lists(np.arange(len(features) + 1) * features.shape[1], features.ravel()),
        main_prefix_sums[forest.ends] > main_prefix_sums[:-1],
    ]
    return {
        "nodes": lists(
            [*forest.roots, len(features)],
            pa.StructArray.from_arrays(fields, ["features", "main"]),
        )
    }
