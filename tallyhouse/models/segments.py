"""Buyer segmentation using k-means on order frequency and total spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.buyers import compute_buyer_totals
from tallyhouse.workspace import materialize

# A standard deviation below this is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-9
_CELLS_PER_STDDEV = 50


def segment_buyers(
    orders: DataFrame, num_segments: int = 5, num_restarts: int = 2
) -> DataFrame:
    """Return each buyer's totals and ``segment``, numbered from 0 by increasing activity.

    Both totals are log-transformed and standardised. Buyers are first binned into a fine grid, so
    the cost of the k-means iterations does not depend on the number of buyers. The best model
    across restarts then assigns each buyer a segment from their exact totals.
    """
    buyers = materialize(compute_buyer_totals(orders), "buyers")
    features = [F.log("order_count"), F.log("revenue")]
    moments = buyers.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled:
        return buyers.withColumn("segment", F.lit(0))

    grid = buyers.groupBy(*[F.floor(feature * _CELLS_PER_STDDEV) for feature in scaled])
    cell_centroid = array_to_vector(F.array(*map(F.avg, scaled))).alias("features")
    binned = grid.agg(cell_centroid, F.count("*").alias("buyers")).select(
        "features", "buyers"
    )
    cells = materialize(binned, "buyer-cells")
    kmeans = KMeans(k=num_segments, weightCol="buyers", maxIter=50, tol=5e-3)
    models = [kmeans.fit(cells, {kmeans.seed: seed}) for seed in range(num_restarts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    activity = [float(centre.sum()) for centre in best_model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment = (
        F.array_position(F.lit(clusters_by_activity), F.col("prediction")).cast("int")
        - 1
    )
    buyer_features = buyers.withColumn("features", array_to_vector(F.array(*scaled)))
    return best_model.transform(buyer_features).select(
        *buyers.columns, segment.alias("segment")
    )
