"""K-means customer segmentation on the RFM measures, as an alternative to the fixed bands."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.sinks import Mode, Table, Warehouse

CLUSTERS_TABLE = Table(
    "models",
    "rfm_clusters",
    "cluster_id int, centre array<double>, axis_means array<double>, axis_deviations array<double>",
)


def train_clusters(measures: DataFrame, warehouse: Warehouse, k: int = 4) -> None:
    """Fit k-means on the standardized measures, and save the scaling parameters and centroids.

    Clusters are numbered by ascending mean monetary value. ``measures`` is read several times,
    so it should be materialized.
    """
    customer_count, means, stddevs = measures.agg(
        F.count("*"),
        F.array(*[F.avg(expr) for expr in _features()]),
        F.array(
            *[
                F.when(F.min(expr) < F.max(expr), F.stddev_pop(expr))
                for expr in _features()
            ]
        ),
    ).first()
    if not customer_count:
        return
    features = array_to_vector(F.array(*_standardize_features(means, stddevs)))
    examples = measures.select("monetary", features.alias("features"))
    model = _fit_best_kmeans(examples, k, smallest=customer_count / 50)
    avg_monetary = (
        model.transform(examples)
        .groupBy("prediction")
        .agg(F.avg("monetary").alias("mean"))
    )
    cluster_order = [
        row.prediction
        for row in sorted(avg_monetary.collect(), key=lambda row: row.mean)
    ]
    centroids = F.lit(
        [model.clusterCenters()[index].tolist() for index in cluster_order]
    )
    clusters = measures.sparkSession.tvf.posexplode(centroids).select(
        (F.col("pos") + 1).alias("cluster_id"),
        F.col("col").alias("centre"),
        F.lit(means).alias("axis_means"),
        F.lit(stddevs).cast("array<double>").alias("axis_deviations"),
    )
    CLUSTERS_TABLE.load(warehouse, clusters, Mode.REPLACE)


def assign_clusters(measures: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the ``cluster_id`` of the nearest saved centroid, including for unseen customers."""
    candidates = [F.lit(None).cast("struct<distance: double, cluster_id: int>")]
    for cluster in CLUSTERS_TABLE.read(warehouse).collect():
        features = _standardize_features(cluster.axis_means, cluster.axis_deviations)
        distance = sum(
            (value - coord) ** 2 for value, coord in zip(features, cluster.centre)
        )
        candidates.append(
            F.struct(
                distance.alias("distance"),
                F.lit(cluster.cluster_id).alias("cluster_id"),
            )
        )
    return measures.withColumn(
        "cluster_id", F.array_min(F.array(*candidates))["cluster_id"]
    )


def _fit_best_kmeans(
    examples: DataFrame, k: int, smallest: float, max_attempts: int = 4
) -> KMeansModel:
    """Return the lowest-cost model from up to ``max_attempts`` k-means runs.

    Retry with a new seed while any cluster has fewer than ``smallest`` rows, which suggests that
    it only captures outliers.
    """
    models = []
    for seed in range(max_attempts):
        models.append(
            KMeans(k=k, seed=seed, solver="row", maxIter=100, tol=0.005).fit(examples)
        )
        if min(models[-1].summary.clusterSizes) >= smallest:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def _features() -> list[Column]:
    return [
        F.col("recency_days").cast("double"),
        F.log1p("frequency"),
        F.log1p(F.greatest("monetary", F.lit(0.0))),
    ]


def _standardize_features(
    means: list[float], stddevs: list[float | None]
) -> list[Column]:
    """Return each feature's z-score, or 0 for a constant feature (no standard deviation)."""
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(_features(), means, stddevs)
    ]
