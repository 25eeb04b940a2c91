"""Customer segmentation using k-means instead of fixed spend thresholds."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, lit, log1p, stddev_pop

from tillhouse.functions.numbers import is_positive_finite
from tillhouse.reports.customers import compute_rfm_metrics
from tillhouse.session import run_concurrently

RFM_FEATURES = ["recency_days", "frequency", "spend"]
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 2


def cluster_customers(
    sales: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's RFM metrics and cluster_no, numbered from 1 by ascending mean spend.

    The features are heavy-tailed and in different units, so they are log-scaled and standardised.
    """
    customers = compute_rfm_metrics(
        sales.where(is_positive_finite(F.col("total_amount")))
    )
    log_features = [log1p(name) for name in RFM_FEATURES]
    stats = customers.agg(
        *[array(avg(col), stddev_pop(col)) for col in log_features]
    ).collect()[0]
    scaled = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats)
        if _has_variance(stddev)
    ]
    if not scaled:
        return customers.withColumn("cluster_no", lit(1))

    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))
    estimators = [
        KMeans(k=num_clusters, seed=seed + n, maxIter=50, tol=0.01)
        for n in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        sales.sparkSession, *[partial(kmeans.fit, features_df) for kmeans in estimators]
    )
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    by_spend = sorted(
        predictions.groupBy("prediction").avg("spend").collect(), key=lambda row: row[1]
    )
    cluster_no = array_position(
        lit([row.prediction for row in by_spend]), F.col("prediction")
    )
    return predictions.select(
        *customers.columns, cluster_no.cast("int").alias("cluster_no")
    )


def _has_variance(stddev: float | None) -> bool:
    """Check whether a standard deviation exceeds the floating-point noise from summation order."""
    return stddev is not None and stddev > 1e-12
