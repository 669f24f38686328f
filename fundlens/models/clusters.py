"""Cluster funds into peer groups by observed risk and return rather than declared category."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp

from fundlens.conventions import TRADING_DAYS_PER_YEAR
from fundlens.functions.finance import annualised_volatility
from fundlens.operators.timeseries import with_drawdown, with_returns
from fundlens.runtime import materialize

PROFILE_COLUMNS = ["annual_return", "volatility", "max_drawdown"]
MIN_RETURNS = 90


def risk_profiles(prices: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute annualised return and volatility, and max drawdown, for funds with enough history."""
    return (
        with_drawdown(with_returns(prices, "amfi_code", "nav"), "amfi_code", "nav")
        .groupBy("amfi_code")
        .agg(
            count("daily_return").alias("returns"),
            (avg("daily_return") * TRADING_DAYS_PER_YEAR).alias("annual_return"),
            annualised_volatility(stddev_samp("daily_return")).alias("volatility"),
            F.min("drawdown").alias("max_drawdown"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def cluster_funds(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Add a ``cluster`` label from k-means on the standardised risk profiles.

    The number of clusters is capped at the number of distinct profiles.
    """
    profiles = materialize(profiles)
    num_clusters = (
        profiles.select(*PROFILE_COLUMNS).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    stages = [
        VectorAssembler(inputCols=PROFILE_COLUMNS, outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters, predictionCol="cluster", maxIter=50, tol=1e-3, seed=seed
        ),
    ]
    labelled = Pipeline(stages=stages).fit(profiles).transform(profiles)
    return labelled.select(*profiles.columns, "cluster")
