"""Test that tables that grow with the input use shuffle joins, regardless of compressed size."""

from pyspark.sql import functions as F

from tallyhouse.models import recommendations
from tallyhouse.operators.skew import BROADCAST_BYTES_CONF, broadcast_or_skew_join
from tallyhouse.sources.tables import ORDER_EVENTS
from tallyhouse.workspace import materialize
from tests.support import time_at, make_dataframe, order, to_sorted_rows


def test_summary_above_threshold_is_not_broadcast_despite_small_files(spark, capsys):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "1000")
    summary_df = session.range(100).withColumn("text", F.lit("x" * 100))
    joined_df = broadcast_or_skew_join(session.range(200), summary_df, ["id"], ["id"])
    assert len(joined_df.collect()) == 100
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_recommendations_do_not_broadcast_purchases_buyers_or_products(
    spark, capsys, monkeypatch
):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(recommendations, "materialize", explain_and_materialize)
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    orders = [
        order(b + p, user_id=b, product_id=p) for b, p in ("ax", "ay", "bx", "cz", "cx")
    ]
    recommended_df = recommendations.recommend_products(
        make_dataframe(session, ORDER_EVENTS, orders), time_at(1)
    )
    assert sorted(
        buyer + product for buyer, _, product in to_sorted_rows(recommended_df)
    ) == [
        "az",
        "by",
        "bz",
        "cy",
    ]
    recommended_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
