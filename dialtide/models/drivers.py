"""Segment drivers by completed orders, cancellations and call volume."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit, log1p

from dialtide.functions.rules import is_test_driver
from dialtide.operators.aggregates import distinct_counts, filtered_counts
from dialtide.session import cached, materialize
from dialtide.settings import STATUS_CANCELLED, STATUS_COMPLETED
from dialtide.sources.tables import Source, read_table

ACTIVITY_FEATURES = ("completed_orders", "cancelled_orders", "or_calls", "nor_calls")

KMEANS_RESTARTS = 3


def driver_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count each non-test driver's completed and cancelled orders and order and non-order calls."""
    status = col("status")
    has_order = col("order_id").isNotNull()
    outcomes = {
        "completed_orders": status == STATUS_COMPLETED,
        "cancelled_orders": status == STATUS_CANCELLED,
    }
    order_counts = (
        read_table(spark, source, "delivery_orders")
        .groupBy("driver_id")
        .agg(*filtered_counts(outcomes))
    )
    call_counts = distinct_counts(
        read_table(spark, source, "caller_responses"),
        ["driver_id"],
        "id",
        {"or_calls": has_order, "nor_calls": ~has_order},
    )
    return (
        read_table(spark, source, "drivers")
        .filter(~is_test_driver())
        .select(col("id").alias("driver_id"))
        .join(order_counts, "driver_id", "left")
        .join(call_counts, "driver_id", "left")
        .fillna(0, ACTIVITY_FEATURES)
    )


def _fit_best_kmeans(points: DataFrame, segments: int) -> KMeansModel:
    """Return the lowest-cost model of several runs, as k-means can hit a poor local optimum."""
    kmeans = KMeans(k=segments, weightCol="count")
    models = (kmeans.setSeed(seed).fit(points) for seed in range(KMEANS_RESTARTS))
    return min(models, key=lambda model: model.summary.trainingCost)


def driver_contact_segments(
    spark: SparkSession, source: Source, *, segments: int = 5, tasks: int = 4
) -> DataFrame:
    """Cluster non-test drivers on log-transformed activity counts. Segment 0 is the least active.

    Drivers with identical counts are merged into one weighted point. The points are hashed by value
    into ``tasks`` partitions, so the seeded runs do not depend on the source's physical layout.
    """
    drivers = materialize(driver_activity(spark, source))
    features = array_to_vector(array(*(log1p(name) for name in ACTIVITY_FEATURES)))
    weighted_points = drivers.groupBy(*ACTIVITY_FEATURES).count()
    if weighted_points.count() < 2:
        return drivers.withColumn("segment", lit(0))

    partitioned = weighted_points.repartition(tasks, *ACTIVITY_FEATURES)
    with cached(
        partitioned.sortWithinPartitions(*ACTIVITY_FEATURES).withColumn(
            "features", features
        )
    ) as points:
        model = _fit_best_kmeans(points, segments)
    centroids = model.clusterCenters()
    cluster_order = sorted(
        range(len(centroids)), key=lambda index: centroids[index].sum()
    )
    segment = array_position(lit(cluster_order), col("prediction")) - 1
    return model.transform(drivers.withColumn("features", features)).select(
        *drivers.columns, segment.cast("int").alias("segment")
    )
