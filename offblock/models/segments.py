"""Cluster recurring flights by delay behaviour to identify those that need different terms or more staff."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.delays import is_late
from offblock.operators.current import read_flown_departures
from offblock.sources.workspace import checkpoint_to_shared_dir

SEVERE_MINUTES = 60
_SHARE_COLUMNS = ("late_share", "severe_share", "handling_share")


def build_flight_profiles(departures: DataFrame, min_departures: int = 4) -> DataFrame:
    """Compute each recurring flight's share of late, severely late and handling-delayed departures."""
    conditions = (
        is_late(),
        F.col("dly_real") > SEVERE_MINUTES,
        F.col("dly_wo_hndlg") < F.col("dly_real"),
    )
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(_SHARE_COLUMNS, conditions)
    ]
    return (
        departures.dropna(subset=["carrier", "flt_n"])
        .groupBy("carrier", "flt_n")
        .agg(F.count("*").alias("departures"), *shares)
        .filter(F.col("departures") >= min_departures)
    )


def with_clusters(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add each profile's k-means ``cluster``, numbered from least to most delayed."""
    profiles = checkpoint_to_shared_dir(profiles)
    # Shares computed from few departures often repeat, so fit on distinct points weighted by count.
    distinct_df = checkpoint_to_shared_dir(profiles.groupBy(*_SHARE_COLUMNS).count())
    num_clusters = min(num_clusters, distinct_df.count())
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    feature_vector = array_to_vector(F.array(*_SHARE_COLUMNS)).alias("features")
    train_df = distinct_df.select(feature_vector, "count")
    model = KMeans(
        k=num_clusters, weightCol="count", maxIter=100, tol=1e-3, seed=seed
    ).fit(train_df)

    delay_scores = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(delay_scores)), key=delay_scores.__getitem__)
    cluster = (F.array_position(F.lit(cluster_order), F.col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(profiles.select("*", feature_vector)).select(
        *profiles.columns, cluster.alias("cluster")
    )


def flight_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recurring flights into four segments by delay behaviour."""
    return with_clusters(build_flight_profiles(read_flown_departures(spark, data_dir)))
