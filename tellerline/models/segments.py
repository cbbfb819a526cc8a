"""Client segmentation by account holdings and activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerline import policy
from tellerline.models.fitting import fit_until_converged
from tellerline.operators.ledger import account_activity
from tellerline.scale.joins import lookup
from tellerline.scale.scratch import Pin, pin

_PROFILE_COLUMNS = ("account_count", "foreign_share", "sent", "received")
_FEATURE_EXPRESSIONS = (
    "ln(1 + account_count)",
    "foreign_share",
    "ln(1 + sent)",
    "ln(1 + received)",
)

# k-means can produce an empty cluster, in which case it is retried with the next seed.
_SEEDS = range(10)


def client_segments(
    accounts: DataFrame, ledger: DataFrame, num_segments: int = 6
) -> DataFrame:
    """Return each account holder's profile and ``segment``, using k-means on standardised features.

    Most clients share their profile with many others. The model is fitted to the distinct profiles
    weighted by client count, which gives the same optimum with far fewer rows.
    """
    profiles = (
        accounts.join(account_activity(ledger), "account_id", "left")
        .groupBy("client_id")
        .agg(
            F.count("*").alias("account_count"),
            F.avg((F.col("currency") != policy.BASE_CURRENCY).cast("int")).alias(
                "foreign_share"
            ),
            F.expr("coalesce(sum(sent), 0) AS sent"),
            F.expr("coalesce(sum(received), 0) AS received"),
        )
    )
    stddevs = {
        c: F.expr(f"IF(min({c}) < max({c}), stddev_pop({c}), NULL)")
        for c in _FEATURE_EXPRESSIONS
    }
    clients = pin(profiles, **stddevs)
    profile_counts = pin(clients.frame.groupBy(*_PROFILE_COLUMNS).count())
    # Distances are translation-invariant, so the features need scaling but not centring.
    features = F.array(*(F.expr(c) / (clients[c] or 1.0) for c in _FEATURE_EXPRESSIONS))
    assignments = _assign_clusters(profile_counts, features, num_segments).select(
        *_PROFILE_COLUMNS, "segment"
    )
    return lookup(clients.frame, assignments, _PROFILE_COLUMNS).select(
        "client_id", *_PROFILE_COLUMNS, "segment"
    )


def _assign_clusters(
    profile_counts: Pin, features: Column, num_segments: int
) -> DataFrame:
    if profile_counts.rows <= num_segments:
        segment_id = F.monotonically_increasing_id().cast("int")
        sorted_profiles = profile_counts.frame.coalesce(1).sortWithinPartitions(
            *_PROFILE_COLUMNS
        )
        return sorted_profiles.withColumn("segment", segment_id)

    training_data = profile_counts.frame.withColumn(
        "features", array_to_vector(features)
    )
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            seed=seed,
            maxIter=100,
            tol=0.01,
        )
        assignments = (
            fit_until_converged(kmeans, training_data)
            .transform(training_data)
            .drop("features")
        )
        pinned = pin(assignments, used=F.size(F.collect_set("segment")))
        if pinned["used"] == num_segments:
            return pinned.frame
    raise RuntimeError(
        f"k-means left one of {num_segments} segments empty with every seed"
    )
