"""DOM node features for main-text extraction: subtree statistics, hints, position and siblings.

The features do not use the words of the text, so they are language-independent. Runs on executors.
"""

import numpy as np

from tallyhouse.llm.dom import HINT_KEYWORDS, NODE_KIND_IDS, DomForest


class TreeAggregator:
    """Vectorised aggregations and lookups over all nodes of a forest."""

    def __init__(self, forest: DomForest) -> None:
        self.parent = np.array(forest.parent)
        self.end = np.array(forest.end)
        self.nodes = np.arange(len(self.parent))
        self.is_child = self.parent != self.nodes
        self._roots = np.array(forest.roots)
        self.page = np.cumsum(~self.is_child) - 1
        self.root = self._roots[self.page]

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def on_path(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged nodes on the path from the root to each node, inclusive."""
        end_counts = np.bincount(self.end[flags], minlength=len(flags) + 1)
        return np.cumsum(flags - end_counts[:-1])

    def in_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * self.is_child, len(values))

    def earlier_in_page(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def best_in_page(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the index of the first node in its page with the maximum value."""
        is_max = values == np.maximum.reduceat(values, self._roots)[self.page]
        argmax = np.minimum.reduceat(
            np.where(is_max, self.nodes, len(values)), self._roots
        )
        return argmax[self.page]

    def siblings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's previous and next sibling indices, or -1 where there is none."""
        next_sibling = np.where(
            self.is_child & (self.end < self.end[self.parent]), self.end, -1
        )
        prev_sibling = np.full_like(next_sibling, -1)
        prev_sibling[next_sibling[next_sibling >= 0]] = self.nodes[next_sibling >= 0]
        return prev_sibling, next_sibling

    def relation(self, anchor: np.ndarray) -> np.ndarray:
        """Encode positions relative to ``anchor``: 0 before, 1 ancestor, 2 inside, 3 after."""
        return np.select(
            [self.end <= anchor, self.nodes < anchor, self.nodes < self.end[anchor]],
            [0, 1, 2],
            3,
        )


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix of shape ``(n_features, n_nodes)``."""
    agg = TreeAggregator(forest)
    parent, root = agg.parent, agg.root
    kind = np.array(forest.kind)
    hints = np.array(forest.cues)
    is_kind = {name: kind == kind_id for name, kind_id in NODE_KIND_IDS.items()}
    has_hint = {
        name: (hints >> bit & 1).astype(bool) for bit, name in enumerate(HINT_KEYWORDS)
    }

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    own_chars = np.fromiter(map(len, forest.text), np.int64, len(kind))
    own_nonlink_chars = own_chars - np.array(forest.link_chars)
    ends_sentence = np.array(
        [text.endswith((".", "!", "?", "。")) for text in forest.text]
    )
    chars = agg.in_subtree(own_chars)
    nonlink_chars = agg.in_subtree(own_nonlink_chars)
    n_blocks = agg.in_subtree(is_kind["text"])
    link_density = safe_divide(chars - nonlink_chars, chars)
    page_share = safe_divide(nonlink_chars, nonlink_chars[root])
    # Measure text directly under a node or in its child paragraphs, as is typical of article bodies.
    is_leaf_box = is_kind["box"] & (agg.end - agg.nodes == 2)
    prose_chars = agg.in_children(
        nonlink_chars * (is_kind["text"] | is_kind["paragraph"] | is_leaf_box)
    )
    paragraph_share = safe_divide(
        agg.in_children(nonlink_chars * is_kind["paragraph"]), prose_chars
    )
    subtree_features = [
        chars,
        n_blocks,
        link_density,
        page_share,
        safe_divide(nonlink_chars, nonlink_chars[parent]),
        safe_divide(nonlink_chars, agg.in_subtree(np.array(forest.tags))),
        safe_divide(prose_chars, nonlink_chars[root]),
        safe_divide(agg.in_subtree(ends_sentence), n_blocks),
        agg.in_subtree(np.array(forest.controls)),
        agg.in_subtree(is_kind["headline"]),
        is_kind["box"] * paragraph_share[parent],
        kind,
    ]
    ancestor_features = [
        values[ancestor]
        for ancestor in (parent, parent[parent])
        for values in subtree_features
    ]

    # Hints on the headline's ancestors, such as "has-sidebar", describe layout, not boilerplate.
    headline = agg.best_in_page(is_kind["headline"] * (1 + nonlink_chars))
    has_boilerplate_hint = hints > 1
    is_boilerplate = has_boilerplate_hint & ~(
        (agg.relation(headline) == 1) & (page_share > 0.25)
    )
    boilerplate_depth = agg.on_path(is_boilerplate)
    hint_features = [
        boilerplate_depth,
        has_boilerplate_hint,
        has_hint["content"],
        safe_divide(
            agg.in_subtree(own_nonlink_chars * (boilerplate_depth == 0)), nonlink_chars
        ),
        *(
            agg.on_path(flags & (is_boilerplate | ~has_boilerplate_hint))
            for flags in has_hint.values()
        ),
        *(
            agg.on_path(is_kind[name])
            for name in ("article", "main", "headline", "list", "inset")
        ),
        agg.in_subtree(is_kind["article"])[root],
        agg.in_subtree(has_hint["content"])[root],
    ]

    depth = agg.on_path(agg.is_child)
    box_depth = agg.on_path(is_kind["box"])
    is_body_candidate = ~is_kind["paragraph"] & ~is_leaf_box & (boilerplate_depth == 0)
    body = agg.best_in_page(
        prose_chars * is_body_candidate * np.where(agg.relation(headline) == 1, 3, 1)
    )
    position_features = [
        depth,
        safe_divide(agg.earlier_in_page(own_chars), chars[root]),
        n_blocks[root] - agg.earlier_in_page(is_kind["text"]) - n_blocks,
        agg.earlier_in_page(is_kind["headline"]),
    ]
    for anchor in (body, parent[body], parent[headline]):
        position_features += [
            agg.relation(anchor),
            depth - depth[anchor],
            box_depth - box_depth[anchor],
        ]
        position_features.append(page_share[anchor])

    n_siblings = agg.in_children(np.ones(len(kind)))[parent]
    _, group_ids, group_sizes = np.unique(
        parent * len(is_kind) + kind, return_inverse=True, return_counts=True
    )
    sibling_features = [
        n_siblings,
        safe_divide(group_sizes[group_ids], n_siblings),
        safe_divide(chars * n_siblings, chars[parent]),
    ]
    for sibling in agg.siblings():
        node_features = (chars, link_density, kind, has_boilerplate_hint)
        sibling_features += [
            np.where(sibling >= 0, values[sibling], -1) for values in node_features
        ]
    return np.array(
        [
            *subtree_features,
            *ancestor_features,
            *hint_features,
            *position_features,
            *sibling_features,
        ],
        np.float32,
    )
