"""Patient segmentation by hospital and physician care utilisation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.records import event_columns, sum_money, is_valid_patient
from wardsift.layout import CLAIMS, PATIENT, STAYS
from wardsift.sources.scratch import materialize

MEASURES = ("stay_count", "claim_count", "payee_count", "expd_total")


def compute_utilisation(stays: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute each patient's stay, claim and distinct payee counts, and spending floored at 0."""
    records = stays.select(event_columns(STAYS)).unionByName(
        claims.select(*event_columns(CLAIMS), "paye_num", "expd_amt"),
        allowMissingColumns=True,
    )
    by_patient = (
        records.filter(is_valid_patient())
        .drop("event_date")
        .distinct()
        .groupBy(PATIENT)
    )
    return by_patient.agg(
        F.count_if(F.col("dataset") == STAYS.name).alias("stay_count"),
        F.count_if(F.col("dataset") == CLAIMS.name).alias("claim_count"),
        F.count_distinct("paye_num").alias("payee_count"),
        F.greatest(sum_money(), F.lit(0)).alias("expd_total"),
    )


def segment_patients(
    utilisation: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` column to the output of ``compute_utilisation``.

    Runs k-means on the log-transformed, standardised measures. Segments are numbered from lowest
    to highest utilisation.
    """
    utilisation = materialize(utilisation)
    if not any(
        utilisation.agg(*(F.min(name) < F.max(name) for name in MEASURES)).first()
    ):
        return utilisation.withColumn("segment", F.lit(0))
    log_transformed = utilisation.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, MEASURES)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled = scaler.fit(log_transformed).transform(log_transformed)
    model = KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.005).fit(scaled)
    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(scaled).select(
        *utilisation.columns, segment.cast("int").alias("segment")
    )
