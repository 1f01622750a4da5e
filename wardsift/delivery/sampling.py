"""Deterministic patient-level sampling that preserves full patient histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.records import event_columns, is_valid_patient
from wardsift.layout import CLAIMS, PATIENT, STAYS
from wardsift.sources.store import Store


def is_sampled(rate: float, seed: int) -> Column:
    """Return whether a patient is in the sample.

    Sampling hashes only the seed and the patient key, so it is consistent across tables and runs
    and needs no join. A higher rate yields a superset of the sample.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the sampling rate must lie between 0 and 1, got {rate}")
    patient_hash = F.xxhash64(F.lit(seed).cast("bigint"), F.col(PATIENT).cast("bigint"))
    return F.shiftrightunsigned(patient_hash, 32) < int(rate * 2**32)


def sample_patients(
    stays: DataFrame, claims: DataFrame, rate: float, seed: int, store: Store
) -> DataFrame:
    """Write ``sampled_stays`` and ``sampled_claims``; return all patients with a sample flag."""
    in_sample = is_sampled(rate, seed)
    metadata = {"rate": rate, "seed": seed}
    store.write(
        "sampled_stays", stays.filter(is_valid_patient() & in_sample), notes=metadata
    )
    store.write(
        "sampled_claims", claims.filter(is_valid_patient() & in_sample), notes=metadata
    )
    events = stays.select(event_columns(STAYS)).union(
        claims.select(event_columns(CLAIMS))
    )
    return (
        events.filter(is_valid_patient())
        .groupBy(PATIENT)
        .agg(
            F.count_if(F.col("dataset") == STAYS.name).alias("stay_rows"),
            F.count_if(F.col("dataset") == CLAIMS.name).alias("claim_rows"),
        )
        .withColumn("sampled", in_sample)
    )
