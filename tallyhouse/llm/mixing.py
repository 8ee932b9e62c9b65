"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a target of 2.4 epochs contributes two guaranteed copies of every document. The
remaining 0.4 is a fixed-size sample: each document gets an inclusion probability based on its
importance, and those with the lowest ratio of random odds to inclusion odds are selected. Only
built-in Spark functions are used, on rows that exclude the document text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.rows import join_by_id, text_or_empty
from tallyhouse.operators.sequences import SlicedSequences
from tallyhouse.operators.skew import broadcast_or_skew_join
from tallyhouse.workspace import materialize


def word_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the count of ASCII-whitespace-delimited words."""
    size = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    return materialize(docs.select("doc_id", "source", size.alias("size")), "sizes")


def assign_round_robin_weights(
    doc_sizes: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = doc_sizes.select(
        F.lit(0).alias("all"), F.isnull("source").alias("last"), "source"
    )
    ordered = SlicedSequences.cut_hot_keys(
        sources.distinct(), ["all"], ["last", "source"]
    )
    weight_index = (F.col("rank") - 1) % len(weights)
    weight = F.lit([float(weight) for weight in weights])[weight_index.cast("int")]
    return ordered.with_running(F.sum, rank=F.lit(1)).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    A budget of ``share`` times the total size is split across sources by ``weight``. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed to the others.
    Each source's sampled size is within half a document of its target, so when all sizes are 1 the
    number of sampled documents is fixed.

    Sampling probability is proportional to ``importance``, which defaults to 1 where it is not a
    positive number. The random values depend only on ``seed`` and the ids, so runs are repeatable.

    A null source is treated as a separate source, and a source without a weight gets no budget.
    Null sizes are treated as 0, and such documents get no copies. Rows with null or duplicate ids
    are handled normally; ranking ties are broken by id and size. Empty input gives empty output.
    """
    raw_importance = F.lit(1.0) if importance is None else importance.cast("double")
    docs = doc_sizes.select(
        "doc_id",
        _null_safe_source_key(),
        F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
        F.when((raw_importance > 0) & (raw_importance < float("inf")), raw_importance)
        .otherwise(1.0)
        .alias("importance"),
    )
    sources = docs.groupBy("key").agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("importance")).alias("mass"),
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        sources.join(source_weights, "key", "left").fillna({"weight": 0.0}), "sources"
    )
    targets = sources.withColumn(
        "target", _capped_target_size(sources, share, max_epochs)
    )

    allocated = _allocate_copies(
        broadcast_or_skew_join(docs, targets, ["key"], ["doc_id"])
    )
    return _sample_copies(allocated, seed).select(
        "doc_id", "key.source", "size", "source_size", "target", "copies"
    )


def _null_safe_source_key() -> Column:
    """Build a null-safe join key for ``source``; structs compare equal even with null fields."""
    return F.struct("source").alias("key")


def _capped_target_size(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute each source's target size by water-filling.

    The size per unit of weight is raised until no additional source reaches its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= size_per_weight * weight
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return F.least(cap, size_per_weight * weight)
        size_per_weight = max(
            size_per_weight, (share * total_size - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped


def _allocate_copies(docs: DataFrame) -> DataFrame:
    """Add the guaranteed copy count (``certain``) and the probability of one more (``chance``)."""
    epochs = F.floor(F.try_divide("target", "source_size"))
    remainder = F.greatest(F.col("target") - epochs * F.col("source_size"), F.lit(0.0))
    inclusion_prob = F.least(
        F.try_divide(remainder * F.col("importance"), "mass"), F.lit(1.0)
    )
    expected = F.when(F.col("size") > 0, epochs + inclusion_prob).otherwise(0.0)
    return docs.withColumns(
        {"certain": F.floor(expected), "chance": expected - F.floor(expected)}
    )


def _sample_copies(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``, sampling in rank order until each source's size is closest to its target.

    To avoid sorting a whole source, ranks are bucketed into slices, each offset by the cumulative
    size of the preceding ones. Both the slice count and the documents per slice grow as the square
    root of the source's document count.
    """

    def log_odds(probability: Column) -> Column:
        return F.log(probability) - F.log1p(-probability)

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2**52
    is_eligible = F.col("chance") > 0
    rank = log_odds(uniform) - F.when(is_eligible, log_odds(F.col("chance"))).otherwise(
        0
    )
    eligible_size = F.when(is_eligible, F.col("size")).otherwise(0)
    slice_id = F.floor(rank * F.sqrt("documents"))
    ranked = docs.withColumns({"rank": rank, "slice": slice_id, "stake": eligible_size})
    ranked = materialize(ranked, "ranking")

    source_window = Window.partitionBy("key")
    preceding_size = F.sum("stake").over(source_window.orderBy("slice")) - F.col(
        "stake"
    )
    slice_offsets = (
        ranked.groupBy("key", "slice")
        .agg(
            F.sum("stake").alias("stake"),
            F.sum(F.col("certain") * F.col("size")).alias("sure"),
        )
        .select(
            "key",
            "slice",
            (F.sum("sure").over(source_window) + preceding_size).alias("offset"),
        )
    )
    slice_window = Window.partitionBy("key", "slice").orderBy("rank", "doc_id", "size")
    running_size = F.sum("stake").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_sampled = is_eligible & (
        F.col("offset") + running_size - F.col("stake") / 2 <= F.col("target")
    )
    return ranked.join(slice_offsets, ["key", "slice"]).withColumn(
        "copies", F.col("certain") + is_sampled.cast("int")
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each document by its copy count in ``mix``, numbering each ``copy`` from 1.

    Rows with the same id split its copies evenly, with rounding. Rows with a null id are dropped,
    and any existing ``copy`` column is replaced.
    """
    copies = F.round(F.avg("copies")).cast("int").alias("copy")
    copy_counts = materialize(
        mix.groupBy("doc_id").agg(copies).filter(F.col("copy") > 0), "taken"
    )
    sampled_docs = join_by_id(docs.drop("copy"), copy_counts, "inner")
    return sampled_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copy")))
