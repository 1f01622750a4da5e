"""Physician patient-sharing networks, a proxy for practices, which claims do not record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.records import is_valid_patient
from wardsift.layout import CLAIMS, PATIENT
from wardsift.operators.components import connected_components
from wardsift.operators.joins import with_group_aggregates
from wardsift.operators.records import deduplicate_records
from wardsift.sources.scratch import materialize


def find_patient_sharing_networks(
    claims: DataFrame, min_shared_patients: int = 3
) -> DataFrame:
    """Return each visit payee with their network's ID (its lowest payee number) and size.

    Each patient's most visited payee is paired with their other payees, so the pair count is
    linear rather than quadratic in payees. Pairs supported by at least ``min_shared_patients``
    patients become edges, and each connected component is a network.
    """
    visits = claims.filter(
        is_valid_patient() & (F.col("clm_tp") == "visit") & F.isnotnull("paye_num")
    )
    unique_visits = deduplicate_records(visits, CLAIMS, "paye_num")
    visit_counts = materialize(unique_visits.groupBy(PATIENT, "paye_num").count())
    main_payee = F.min(F.struct(-F.col("count"), "paye_num"))["paye_num"]
    payee_pairs = with_group_aggregates(
        visit_counts, [PATIENT], "paye_num", main_payee.alias("main_payee")
    )
    edges = (
        payee_pairs.filter(F.col("paye_num") != F.col("main_payee"))
        .groupBy(
            F.least("paye_num", "main_payee"), F.greatest("paye_num", "main_payee")
        )
        .count()
        .filter(F.col("count") >= min_shared_patients)
        .drop("count")
    )
    components = connected_components(edges).withColumnRenamed("node", "paye_num")
    aggregates = [
        F.min("paye_num").alias("network_id"),
        F.count("*").alias("network_size"),
    ]
    networks = with_group_aggregates(components, ["component"], "paye_num", *aggregates)
    payees = visit_counts.select("paye_num").distinct()
    return payees.join(networks, "paye_num", "left").select(
        "paye_num",
        F.coalesce("network_id", "paye_num").alias("network_id"),
        F.coalesce("network_size", F.lit(1)).alias("network_size"),
    )
