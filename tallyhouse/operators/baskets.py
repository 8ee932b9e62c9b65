"""Market basket analysis. A basket is the set of distinct products in an order.

Enumerating pairs is quadratic in basket size, so it is done only for small baskets. Large baskets
are searched for candidate pairs instead, which still gives exact counts. A pair that occurs in two
baskets must occur in a small basket or in the smaller of two large ones. The largest basket thus
generates no candidates, and other large baskets only pair products also found in a larger one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.predicates import has_text
from tallyhouse.operators.skew import (
    SALT_COLUMN,
    SkewProfile,
    measure_skew,
    skew_join,
    repartition_for_workload,
)
from tallyhouse.workspace import materialize

_PAIR_KEY = ["product_a", "product_b"]


def find_frequent_pairs(
    orders: DataFrame, min_baskets: int = 2, small_basket_limit: int = 64
) -> DataFrame:
    """Find product pairs that occur in at least ``min_baskets`` baskets, with their lift.

    ``small_basket_limit`` only selects the algorithm for a basket and never affects the result.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    valid_orders = orders.filter(has_text("order_id") & has_text("product_id"))
    items = materialize(
        valid_orders.select("order_id", "product_id").distinct(), "basket-items"
    )
    sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    basket_count, max_size = sizes.agg(F.count("*"), F.max("size")).first()
    skew = measure_skew(items, ["product_id"])

    if (max_size or 0) <= small_basket_limit:
        pairs = _count_small_basket_pairs(items)
    else:
        large_baskets = sizes.filter(F.col("size") > small_basket_limit)
        items_with_size = materialize(
            skew_join(items, large_baskets, ["order_id"], ["product_id"], "left"),
            "sized",
        )
        pairs = _add_large_basket_counts(
            _count_small_basket_pairs(items_with_size.filter(F.isnull("size"))),
            items_with_size.filter(F.isnotnull("size")),
            skew,
            lane_size=small_basket_limit,
        )

    frequent_pairs = pairs.filter(F.col("baskets_both") >= min_baskets)
    lift = (
        F.col("baskets_both")
        * float(basket_count)
        / F.col("baskets_a")
        / F.col("baskets_b")
    )
    return _with_basket_counts(frequent_pairs, items, skew).select(
        *_PAIR_KEY, "baskets_both", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _with_basket_counts(
    pairs: DataFrame, items: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Add each product's basket count in ``items``, dropping pairs where either count is 0."""
    product_counts = items.groupBy("product_id").count()
    for side in "ab":
        counts = product_counts.toDF(f"product_{side}", f"baskets_{side}")
        pairs = skew_join(pairs, counts, [f"product_{side}"], _PAIR_KEY, skew=skew)
    return pairs


def _count_small_basket_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("order_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("all")
    )
    remaining_products = F.slice("all", F.col("index") + 2, F.array_size("all"))
    return (
        baskets.select("all", F.posexplode("all").alias("index", "product_a"))
        .select("product_a", F.explode(remaining_products).alias("product_b"))
        .groupBy(_PAIR_KEY)
        .agg(F.count("*").alias("baskets_both"))
    )


def _find_large_basket_candidates(
    items: DataFrame, skew: SkewProfile, lane_size: int
) -> DataFrame:
    """Find pairs that may also occur in a larger basket, salting each basket across tasks."""
    rank = F.struct("size", "order_id")
    largest_baskets = items.groupBy("product_id").agg(F.max(rank).alias("largest"))
    ranked = skew_join(items, largest_baskets, ["product_id"], ["order_id"], skew=skew)
    in_larger_basket = ranked.filter(rank < F.col("largest")).select(
        "order_id", "product_id"
    )
    shared_items = materialize(in_larger_basket, "recurring")
    sizes = shared_items.groupBy("order_id").agg(F.count("*").alias("size"))
    shared_items = skew_join(shared_items, sizes, ["order_id"], ["product_id"])

    num_salts = F.ceil(F.col("size") / lane_size)
    salt = F.pmod(F.xxhash64("product_id"), num_salts).alias(SALT_COLUMN)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias(SALT_COLUMN)
    left = shared_items.select("order_id", F.col("product_id").alias("product_a"), salt)
    right = shared_items.select(
        "order_id", F.col("product_id").alias("product_b"), all_salts
    )
    join_keys = ["order_id", SALT_COLUMN]
    joined = repartition_for_workload(right, join_keys).join(
        repartition_for_workload(left, join_keys).hint("shuffle_hash"), join_keys
    )
    return joined.filter(F.col("product_a") < F.col("product_b")).select(*_PAIR_KEY)


def _add_large_basket_counts(
    pairs: DataFrame, items: DataFrame, skew: SkewProfile, lane_size: int
) -> DataFrame:
    """Add co-occurrences in large baskets to the pair counts from small baskets.

    For each candidate pair, baskets containing the rarer product are probed for the other product.
    """
    pairs = materialize(pairs, "small-pairs")
    candidates = (
        pairs.select(*_PAIR_KEY)
        .union(_find_large_basket_candidates(items, skew, lane_size))
        .distinct()
    )
    a_is_rarer = F.col("baskets_a") <= F.col("baskets_b")
    probes = _with_basket_counts(candidates, items, skew).select(
        *_PAIR_KEY,
        F.when(a_is_rarer, F.col("product_a"))
        .otherwise(F.col("product_b"))
        .alias("rarer"),
        F.when(a_is_rarer, F.col("product_b"))
        .otherwise(F.col("product_a"))
        .alias("other"),
    )
    basket_items = items.select("order_id", "product_id")
    basket_lookup = basket_items.toDF("order_id", "rarer")
    matches = skew_join(probes, basket_lookup, ["rarer"], _PAIR_KEY, skew=skew).join(
        basket_items.toDF("order_id", "other"), ["order_id", "other"], "left_semi"
    )
    return (
        pairs.unionByName(matches.select(*_PAIR_KEY, F.lit(1).alias("baskets_both")))
        .groupBy(_PAIR_KEY)
        .agg(F.sum("baskets_both").alias("baskets_both"))
    )
