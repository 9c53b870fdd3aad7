"""Customers in segments of similar recency, frequency and spend, by k-means."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.plans.purchase_reports import customer_rfm
from kinora.plans.inputs import purchase_table
from kinora.session import stored

SEGMENTS = 5
#: Starts that are tried until every segment has a customer.
STARTS = 10


def customer_segments(rfm: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """``segment`` of each customer with a purchase date and spend, from 1 for the highest mean spend.

    Frequency and spend count by their logarithms, refunds beyond purchases as
    no spend, and each measure is scaled to equal variance.
    """
    customers = rfm.where("recency_days IS NOT NULL AND monetary IS NOT NULL").select(
        "customer_id", "recency_days", "frequency", "monetary"
    )
    points = stored(
        customers.withColumn("_frequency", F.log1p("frequency"))
        .withColumn("_monetary", F.log1p(F.greatest("monetary", F.lit(0.0))))
        .withColumn("_recency", F.col("recency_days").cast("double")),
        "customer-points",
    )
    distinct = points.select("_recency", "_frequency", "_monetary").distinct().limit(segments).count()
    if distinct < 2:
        return points.select("customer_id", F.lit(1).alias("segment"), "recency_days", "frequency", "monetary")
    scaler = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_recency", "_frequency", "_monetary"], outputCol="_measures"),
            StandardScaler(inputCol="_measures", outputCol="_point", withMean=True),
        ]
    )
    scaled = scaler.fit(points).transform(points)
    for start in range(STARTS):
        kmeans = KMeans(k=distinct, featuresCol="_point", predictionCol="_found", maxIter=300, tol=1e-6, seed=start, initSteps=10)
        model = kmeans.fit(scaled)
        if sum(size > 0 for size in model.summary.clusterSizes) == distinct:
            break
    found = model.transform(scaled)
    # One row for each segment.
    means = found.groupBy("_found").agg(F.avg("monetary").alias("mean")).collect()
    order = [row["_found"] for row in sorted(means, key=lambda row: (-row["mean"], row["_found"]))]
    number = F.array_position(F.array(*map(F.lit, order)), F.col("_found")).cast("int")
    return found.select("customer_id", number.alias("segment"), "recency_days", "frequency", "monetary")


def customer_segments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_segments(customer_rfm(purchase_table(spark, tables_dir)))
