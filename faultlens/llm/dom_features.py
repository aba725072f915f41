"""Language-independent DOM node features for the main text extraction model."""

from __future__ import annotations

import numpy as np

from faultlens.llm.batches import sizes_to_offsets
from faultlens.llm.dom import TAG_GROUP_IDS, HINT_BITS, DomForest

_MAX_DISTANCE = 99


def extract_node_features(forest: DomForest) -> dict[str, np.ndarray]:
    """Return named feature arrays describing each node's tag, attribute hints, subtree, siblings and ancestors."""
    columns = (
        forest.parents,
        forest.ends,
        forest.depths,
        forest.groups,
        forest.hints,
        forest.link_chars,
    )
    parent, end, depth, group_id, hints, node_link_chars = (
        np.array(column, dtype=np.int64) for column in columns
    )
    node_chars = np.fromiter(map(len, forest.texts), np.int64)
    node = np.arange(len(parent))

    def in_tag_group(*names: str) -> np.ndarray:
        return np.isin(group_id, [TAG_GROUP_IDS[name] for name in names])

    def sum_subtree(values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[end] - prefix_sums[:-1]

    def find_ancestor(mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, falling back to its root."""
        ancestor = np.where(mask, node, parent)
        while not np.array_equal(ancestor, next_ancestor := ancestor[ancestor]):
            ancestor = next_ancestor
        return ancestor

    def distance_to(ancestor: np.ndarray) -> np.ndarray:
        return np.where(ancestor == root, _MAX_DISTANCE, depth - depth[ancestor])

    root = find_ancestor(depth == 0)
    chars = sum_subtree(node_chars)
    non_link_chars = sum_subtree(node_chars - node_link_chars)
    block_counts = sum_subtree(in_tag_group("text"))
    link_density = _safe_ratio(chars - non_link_chars, chars)
    page_share = _safe_ratio(non_link_chars, non_link_chars[root])
    title_counts = sum_subtree(in_tag_group("title"))
    article_counts = sum_subtree(in_tag_group("article", "main"))

    has_boilerplate_hint = in_tag_group("surround", "form", "control") | (
        hints & ~(HINT_BITS["content"] | HINT_BITS["header"]) > 0
    )
    has_header_hint = in_tag_group("header") | (hints & HINT_BITS["header"] > 0)
    has_content_hint = (
        in_tag_group("article", "main") | (hints & HINT_BITS["content"] > 0)
    ) & ~has_boilerplate_hint
    # Page wrappers are not boilerplate, even when they are forms or have a class such as "with-sidebar".
    is_page_wrapper = (page_share > 0.3) & (
        sum_subtree(in_tag_group("title", "main")) > 0
    ) | (page_share > 0.98)
    boilerplate_ancestor = find_ancestor(has_boilerplate_hint & ~is_page_wrapper)
    header_ancestor = find_ancestor(has_header_hint)
    content_ancestor = find_ancestor(has_content_hint)

    # A node's container is its nearest ancestor-or-self with multiple text blocks, excluding paragraphs, headings,
    # lists and list items. Feature names refer to it as "box".
    container = find_ancestor(
        ~in_tag_group("text", "paragraph", "title", "heading", "list", "item")
        & (block_counts > 1)
    )
    container_chars = np.bincount(
        container,
        (node_chars - node_link_chars) * (boilerplate_ancestor == root),
        len(node),
    )
    max_container_chars = np.zeros(len(node))
    np.maximum.at(max_container_chars, root, container_chars)
    has_title = (
        np.bincount(
            container,
            in_tag_group("title")
            & (boilerplate_ancestor == root)
            & (link_density < 0.5),
            len(node),
        )
        > 0
    )

    is_child = depth > 0
    sibling_counts = np.bincount(parent, is_child, len(node))[parent]
    _, sibling_group_ids, sibling_group_sizes = np.unique(
        parent * len(TAG_GROUP_IDS) + group_id, return_inverse=True, return_counts=True
    )
    blocks_before = sizes_to_offsets(in_tag_group("text"))
    titles_before = sizes_to_offsets(in_tag_group("title"))
    element = np.where(in_tag_group("text"), parent, node)
    return {
        "is_text": in_tag_group("text"),
        **{
            f"tag_{name}": in_tag_group(name)[element]
            for name in TAG_GROUP_IDS
            if name != "text"
        },
        **{
            f"named_{name}": (hints | hints[element]) & bit > 0
            for name, bit in HINT_BITS.items()
        },
        "depth": depth,
        "chars": chars,
        "blocks": block_counts,
        "text_density": chars / (end - node),
        "link_density": link_density,
        "page_share": page_share,
        "titles": title_counts,
        "articles": article_counts,
        "page_position": _safe_ratio(
            blocks_before[node] - blocks_before[root], block_counts[root]
        ),
        "titles_before": titles_before[end] - titles_before[root],
        "titles_after": titles_before[end[root]] - titles_before[end],
        "page_names_content": sum_subtree(
            has_content_hint & (boilerplate_ancestor == root)
        )[root],
        "page_articles": sum_subtree(
            in_tag_group("article") & (boilerplate_ancestor == root)
        )[root],
        "siblings": sibling_counts[element],
        "alike_siblings": sibling_group_sizes[sibling_group_ids][element],
        "share_of_siblings": _safe_ratio(chars, chars[parent])[element],
        "sibling_mean_chars": _safe_ratio(chars[parent], sibling_counts)[element],
        "sibling_link_density": link_density[parent][element],
        "steps_to_surround": distance_to(boilerplate_ancestor),
        "steps_to_header": distance_to(header_ancestor),
        "steps_to_content": distance_to(content_ancestor),
        "steps_to_article": distance_to(find_ancestor(in_tag_group("article"))),
        "steps_to_fullest_box": distance_to(
            find_ancestor(
                (container_chars == max_container_chars[root]) & (container_chars > 0)
            )
        ),
        "steps_to_titled_box": distance_to(find_ancestor(has_title)),
        "surround_share": page_share[boilerplate_ancestor],
        "steps_to_box": depth - depth[container],
        "box_fullness": _safe_ratio(
            container_chars[container], max_container_chars[root]
        ),
        "box_link_density": link_density[container],
        "box_share": page_share[container],
        "box_blocks": block_counts[container],
        "box_is_page": in_tag_group("page")[container],
        "box_is_titled": has_title[container],
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
