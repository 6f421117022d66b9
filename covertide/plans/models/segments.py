"""Cluster companies into peer groups with similar claims."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide.functions.measures import is_finite
from covertide.functions.text import normalize_label
from covertide.plans.usable_rows import with_standard_ein
from covertide.sources.tables import Tables
from covertide.storage.scratch import materialize

FEATURE_COLUMNS = ("log_claims", "log_mean_amount", "medical_share")
# A standard deviation at or below this is rounding error, so the feature is treated as constant.
_MIN_SPREAD = 1e-12
# Clusters are compact if they leave no more than this fraction of the variance unexplained.
_COMPACTNESS_THRESHOLD = 0.45


def build_company_features(claims: DataFrame) -> DataFrame:
    """Compute each company's claim volume, claim size and medical share, using positive amounts."""
    return (
        with_standard_ein(claims.filter(is_finite("amount") & (F.col("amount") > 0)))
        .groupBy("company_ein")
        .agg(
            F.log(F.count("*")).alias("log_claims"),
            F.log(F.avg("amount")).alias("log_mean_amount"),
            (
                F.count_if(normalize_label("claim_type") == "medical") / F.count("*")
            ).alias("medical_share"),
        )
    )


def cluster_companies(
    claims: DataFrame, num_clusters: int = 5, starts: int = 3, seed: int = 0
) -> DataFrame:
    """Return each company's features and its k-means `segment`, fitted on standardized features.

    K-means can converge to a poor local optimum, so up to `starts` seeds are tried until the
    clusters are compact, and the lowest-cost model is used. Segments are numbered in ascending
    order of claim volume.
    """
    companies = materialize(build_company_features(claims))
    feature_stats = companies.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if stddev is not None and stddev > _MIN_SPREAD
    ]
    if not scaled_features:
        return companies.withColumn("segment", F.lit(0))

    training_data = companies.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    models = []
    for attempt in range(starts):
        models.append(
            KMeans(k=num_clusters, seed=seed + attempt, maxIter=100, tol=0.01).fit(
                training_data
            )
        )
        summary = models[-1].summary
        if summary.trainingCost <= _COMPACTNESS_THRESHOLD * len(scaled_features) * sum(
            summary.clusterSizes
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(training_data).select(
        *companies.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five peer groups by claim volume, claim size and medical share."""
    return cluster_companies(Tables(spark, data_dir).claims)
