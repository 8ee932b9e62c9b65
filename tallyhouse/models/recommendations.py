"""Product recommendations for each buyer.

Buyers are clustered into preference groups by label propagation. Each iteration assigns products to
the group that orders them most, then buyers to the group with the highest total purchase weight.
Products popular in a buyer's group are recommended first, followed by globally popular ones. Every
step is linear in the number of purchases; no product or buyer pairs are generated. Purchase, buyer
and product tables use shuffle joins, so none of them has to fit in a single process's memory.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import round_amount
from tallyhouse.functions.predicates import has_text
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.sequences import SlicedSequences
from tallyhouse.operators.skew import (
    SkewProfile,
    with_shuffle_join_hint,
    broadcast_or_skew_join,
    measure_skew,
    skew_join,
    repartition_for_workload,
)
from tallyhouse.workspace import materialize

# Group labels are product IDs, so the empty string cannot collide with a real group.
_GLOBAL_GROUP = ""
_POSITIONS_PER_ROW = 1024


def _select_top_voted_group(votes: DataFrame, key: str, weight: str) -> DataFrame:
    vote_totals = votes.groupBy(key, "taste").agg(
        round_amount(F.sum(weight)).alias("votes")
    )
    return vote_totals.groupBy(key).agg(
        F.max(F.struct("votes", "taste"))["taste"].alias("taste")
    )


def _join_buyers(
    purchases: DataFrame, buyers: DataFrame, skew: SkewProfile
) -> DataFrame:
    return skew_join(
        purchases,
        with_shuffle_join_hint(buyers),
        ["user_id"],
        ["product_id"],
        skew=skew,
    )


def assign_preference_groups(
    purchases: DataFrame, buyer_skew: SkewProfile, num_iterations: int
) -> DataFrame:
    """Assign each buyer a group (``taste``). IDF weighting discounts widely purchased products."""
    product_skew = measure_skew(purchases, ["product_id"])

    def join_on_product(left: DataFrame, right: DataFrame) -> DataFrame:
        return skew_join(
            left,
            with_shuffle_join_hint(right),
            ["product_id"],
            ["user_id"],
            skew=product_skew,
        )

    total_buyers = purchases.agg(F.count_distinct("user_id")).scalar()
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    weight = F.col("orders") * F.log(total_buyers / F.col("buyers"))
    weighted = materialize(
        join_on_product(purchases, buyer_counts).withColumn("weight", weight),
        "weighted",
    )

    initial_groups = weighted.withColumn("taste", F.col("product_id"))
    buyer_groups = _select_top_voted_group(initial_groups, "user_id", "weight")
    for _ in range(num_iterations):
        product_groups = _select_top_voted_group(
            _join_buyers(weighted, buyer_groups, buyer_skew), "product_id", "orders"
        )
        buyer_groups = _select_top_voted_group(
            join_on_product(weighted, product_groups), "user_id", "weight"
        )
    return buyer_groups


def recommend_products(
    orders: DataFrame, cutoff: datetime, limit: int = 10, num_iterations: int = 3
) -> DataFrame:
    """Recommend up to ``limit`` not-yet-ordered products to each buyer seen before ``cutoff``."""
    is_training_row = (
        has_text("user_id")
        & has_text("product_id")
        & (F.col("event_time") < F.lit(cutoff))
    )
    purchases = materialize(
        orders.filter(is_training_row)
        .groupBy("user_id", "product_id")
        .agg(F.count("*").alias("orders")),
        "purchases",
    )
    buyer_skew = measure_skew(purchases, ["user_id"])
    candidate_limits = purchases.groupBy("user_id").agg(
        (F.count("*") + limit).alias("depth")
    )
    memberships = materialize(
        assign_preference_groups(purchases, buyer_skew, num_iterations).join(
            with_shuffle_join_hint(candidate_limits), "user_id"
        ),
        "members",
    ).withColumn("taste", F.explode(F.array("taste", F.lit(_GLOBAL_GROUP))))

    popularity = materialize(
        _join_buyers(purchases, memberships, buyer_skew)
        .groupBy("taste", "product_id")
        .agg((-F.count("*")).alias("minus_buyers")),
        "popularity",
    )
    rankings = SlicedSequences.cut_hot_keys(
        popularity, ["taste"], ["minus_buyers", "product_id"]
    ).with_running(F.sum, position=F.lit(1))

    # For a buyer with n purchased products, the best `limit` new ones are in a group's top n + limit.
    starts = F.sequence(F.lit(1), "depth", F.lit(_POSITIONS_PER_ROW))
    stop = F.least("depth", F.col("start") + _POSITIONS_PER_ROW - 1)
    position_ranges = memberships.withColumn("start", F.explode(starts))
    candidate_positions = repartition_for_workload(
        position_ranges, ["user_id", "start"], work=buyer_skew.rows * limit
    ).select("user_id", "taste", F.explode(F.sequence("start", stop)).alias("position"))
    preference = F.min(F.struct(F.col("taste") == _GLOBAL_GROUP, "position"))
    candidates = (
        broadcast_or_skew_join(
            candidate_positions,
            rankings.drop("minus_buyers"),
            ["taste", "position"],
            ["user_id"],
        )
        .groupBy("user_id", "product_id")
        .agg(preference.alias("preference"))
        .join(with_shuffle_join_hint(purchases), ["user_id", "product_id"], "left_anti")
    )
    recommendations = top_per_group(
        candidates, ["user_id"], ["preference"], limit, "suggestion_rank"
    )
    return recommendations.select("user_id", "suggestion_rank", "product_id")
