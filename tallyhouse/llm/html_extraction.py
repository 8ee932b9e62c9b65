"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each node contains main text. Decoding then finds the most
likely selection in which every selected node's ancestors are also selected. This drops well-written
paragraphs inside comment sections and retains low-scoring wrappers that contain an article.
"""

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.dom import NODE_KIND_IDS, DomForest
from tallyhouse.llm.dom_features import TreeAggregator, extract_node_features
from tallyhouse.llm.layouts import generate_synthetic_page
from tallyhouse.llm.rows import bounded_sample
from tallyhouse.llm.words import chunks
from tallyhouse.workspace import ScratchSpace, materialize

_BLOCK_SEPARATOR = "\n\n"


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    Character references are decoded, whitespace within blocks is collapsed, and blocks are joined
    in document order with blank lines. Scripts, styles and hidden elements are always excluded.

    Null pages and pages without main text give an empty string. Each input row produces one output
    row, including rows with null or duplicate IDs. Empty input gives empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, column="html"):
            forest = DomForest(chunk["html"].to_pylist())
            keep_mask = decode(
                forest.parent, model.log_odds(extract_node_features(forest)).tolist()
            )
            texts = pa.array(_join_text_blocks(forest, keep_mask), pa.string())
            yield chunk.drop_columns("html").append_column("text", texts)

    html = F.make_valid_utf8("html").alias("html")
    return pages.select(F.col("page_id").cast("bigint"), "url", html).mapInArrow(
        extract_batches, "page_id bigint, url string, text string"
    )


def decode(parent: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the node mask that maximises total log-odds while keeping every kept node's parent.

    Parents must precede their children, and a root is its own parent.
    """
    subtree_scores = list(log_odds)
    for node in reversed(range(len(subtree_scores))):
        if subtree_scores[node] > 0 and parent[node] != node:
            subtree_scores[parent[node]] += subtree_scores[node]
    keep_mask = [score > 0 for score in subtree_scores]
    for node, parent_node in enumerate(parent):
        keep_mask[node] = keep_mask[node] and keep_mask[parent_node]
    return keep_mask


def _join_text_blocks(forest: DomForest, keep_mask: Sequence[bool]) -> list[str]:
    page_slices = (slice(root, forest.end[root]) for root in forest.roots)
    return [
        _BLOCK_SEPARATOR.join(filter(None, compress(forest.text[p], keep_mask[p])))
        for p in page_slices
    ]


def fit_extractor(labelled_pages: DataFrame, max_nodes: int = 150_000) -> BoostedTrees:
    """Train on pages with ``html`` and ground-truth ``text`` in the extractor's output format.

    The model is fitted on a sample of up to roughly ``max_nodes`` nodes to limit the data collected
    to the driver. Null values are treated as empty. Empty input gives a model that selects nothing.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, column="html"):
            forest = DomForest(chunk["html"].to_pylist())
            agg = TreeAggregator(forest)
            target_blocks = [
                set((text or "").split(_BLOCK_SEPARATOR)) - {""}
                for text in chunk["text"].tolist()
            ]
            is_main = [
                text in target_blocks[page] for page, text in zip(agg.page, forest.text)
            ]
            columns = np.vstack(
                [extract_node_features(forest), agg.in_subtree(np.array(is_main)) > 0]
            )
            keys = chunk["key"].to_numpy()[agg.page] ^ (agg.nodes - agg.root)
            yield pa.record_batch(
                {"key": keys, "node": [node.tobytes() for node in columns.T]}
            )

    utf8_columns = [F.make_valid_utf8(name).alias(name) for name in ("html", "text")]
    pages = labelled_pages.select(F.xxhash64("html").alias("key"), *utf8_columns)
    with ScratchSpace() as scratch:
        nodes = scratch.store(
            pages.mapInArrow(build_examples, "key bigint, node binary"), "nodes"
        )
        if not (n_nodes := nodes.count()):
            return BoostedTrees([])
        sampled_nodes = nodes.filter(
            F.pmod(F.xxhash64("key"), F.lit(n_nodes)) < max_nodes
        ).distinct()
        sample = sampled_nodes.toArrow().sort_by(
            [("key", "ascending"), ("node", "ascending")]
        )
    rows = np.frombuffer(b"".join(sample["node"].to_numpy()), np.float32).reshape(
        len(sample), -1
    )
    return BoostedTrees.fit(np.ascontiguousarray(rows[:, :-1].T), rows[:, -1])


def generate_training_pages(
    pages: DataFrame, sample_size: int = 300, layouts: int = 1200
) -> DataFrame:
    """Generate training data for :func:`fit_extractor` from unlabelled pages.

    Samples up to ``sample_size`` pages and auto-labels those with unambiguous markup. Their articles
    are then rendered into a total of ``layouts`` additional synthetic pages. Placeholder text is
    used if no page can be labelled.
    """

    def auto_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, column="html"):
            texts = _extract_unambiguous_articles(DomForest(chunk["html"].to_pylist()))
            yield chunk.append_column("text", pa.array(texts, pa.string()))

    def render_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            articles = zip(chunk["text"].to_pylist(), chunk["id"].to_pylist())
            synthetic_pages = [
                generate_synthetic_page(_get_blocks_or_placeholders(text, seed), seed)
                for text, seed in articles
            ]
            yield pa.record_batch(
                list(map(list, zip(*synthetic_pages))), ["html", "text"]
            )

    spark = pages.sparkSession
    schema = "html string, text string"
    sampled_pages = bounded_sample(
        pages.select("page_id", "html"), sample_size, F.col("page_id"), pages.count()
    )
    labelled_pages = sampled_pages.select(
        F.make_valid_utf8("html").alias("html")
    ).mapInArrow(auto_label, schema)
    labelled_pages = materialize(
        labelled_pages.filter(F.col("text") != ""), "self-labelled"
    )
    # The bounded sample is a single sorted partition, so the generated IDs are deterministic.
    indexed_articles = (
        labelled_pages.select("text").coalesce(1).sortWithinPartitions("text")
    )
    indexed_articles = indexed_articles.withColumn(
        "article", F.monotonically_increasing_id()
    )
    seeds = spark.range(layouts).withColumn(
        "article", F.col("id") % max(labelled_pages.count(), 1)
    )
    seeded_articles = seeds.join(indexed_articles, "article", "left").select(
        "id", "text"
    )
    n_partitions = spark.sparkContext.defaultParallelism
    return labelled_pages.union(
        seeded_articles.repartition(n_partitions).mapInArrow(render_pages, schema)
    )


def _extract_unambiguous_articles(forest: DomForest) -> list[str]:
    """Return the text of each page's sole ``article`` if it has no box nodes or boilerplate hints."""
    agg = TreeAggregator(forest)
    kind = np.array(forest.kind)
    is_article = kind == NODE_KIND_IDS["article"]
    n_ambiguous = agg.in_subtree(
        (kind == NODE_KIND_IDS["box"]) | (np.array(forest.cues) > 1)
    )
    is_unambiguous = (
        is_article & (n_ambiguous == 0) & (agg.in_subtree(is_article)[agg.root] == 1)
    )
    return _join_text_blocks(forest, (agg.on_path(is_unambiguous) > 0).tolist())


def _get_blocks_or_placeholders(text: str | None, seed: int) -> list[str]:
    if text:
        return text.split(_BLOCK_SEPARATOR)
    lengths = np.random.default_rng(seed).geometric(1 / 45, size=20)
    return [f"{'filler ' * length}{index}." for index, length in enumerate(lengths)]
