"""K-means segmentation of accounts into groups such as wholesalers and occasional buyers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.outcome import Outcome, converged, record_outcome
from tallyhouse.operators.accounts import account_rfm_metrics
from tallyhouse.session import cached, repartition_deterministically

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_accounts(
    sales: DataFrame, place: str, k: int = 5, max_passes: int = 1000
) -> Outcome:
    """Assign each account to one of at most `k` segments, numbered by descending mean spend.

    Recency, frequency and spend are log-transformed and standardized so that the largest accounts do not
    each form their own segment. Stores the scaling parameters and the centroids, in segment order.
    """
    accounts = account_rfm_metrics(sales)
    moments = accounts.agg(
        *[
            F.array(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name))).alias(name)
            for name in RFM_COLUMNS
        ]
    )
    scaling = moments.first().asDict()
    if accounts.isEmpty():
        return record_outcome(accounts.withColumn("segment", F.lit(1)), place, {}, {})
    scaled_features = [
        F.round((F.log1p(name) - mean) / (stddev or 1.0), 9)
        for name, (mean, stddev) in scaling.items()
    ]
    training_data = repartition_deterministically(
        accounts, "customer_id_hash"
    ).withColumn("features", array_to_vector(F.array(*scaled_features)))
    with cached(training_data):
        # Unlike the default solver, the row solver handles fewer than k distinct points.
        kmeans_model = KMeans(
            k=k, seed=1, maxIter=max_passes, tol=0.02, solver="row"
        ).fit(training_data)
    predictions = kmeans_model.transform(training_data)
    cluster_spend = predictions.groupBy("prediction").agg(
        F.avg("monetary").alias("spend")
    )
    cluster_ids = [
        row.prediction
        for row in cluster_spend.orderBy(F.desc("spend"), "prediction").take(k)
    ]
    segment = F.array_position(F.lit(cluster_ids), F.col("prediction")).cast("int")
    centroids = kmeans_model.clusterCenters()
    model = {
        "mean_and_deviation_of_log": scaling,
        "centres": [centroids[c].tolist() for c in cluster_ids],
    }
    segmented_accounts = predictions.select(*accounts.columns, segment.alias("segment"))
    has_converged = converged("Segmenting", kmeans_model.summary.numIter, max_passes)
    return record_outcome(
        segmented_accounts,
        place,
        model,
        {
            "squared_distance": kmeans_model.summary.trainingCost,
            "converged": has_converged,
        },
    )
