"""Link stays into chains using recorded inter-hospital transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.records import is_valid_patient
from wardsift.layout import PATIENT, STAYS
from wardsift.operators.components import connected_components
from wardsift.operators.joins import with_group_aggregates
from wardsift.operators.records import deduplicate_records

_TRANSFER_KEYS = [PATIENT, "sender", "receiver", "day"]


def build_transfer_edges(stays: DataFrame) -> DataFrame:
    """Build an edge list of stay ids whose connected components are the transfer chains.

    Two stays match if each references the other's hospital and the receiving stay begins on the
    sending stay's separation date or the day after. All stays on either side of a transfer belong
    to the same chain, so each is linked to the lowest id in the group instead of pairwise.
    """
    transfers_out = stays.filter(F.isnotnull("hosp_to")).select(
        "dad_id",
        PATIENT,
        F.col("hospital").alias("sender"),
        F.col("hosp_to").alias("receiver"),
        F.explode(F.array("separation_date", F.date_add("separation_date", 1))).alias(
            "day"
        ),
        F.lit(True).alias("is_sent"),
    )
    transfers_in = stays.filter(F.isnotnull("hosp_from")).select(
        "dad_id",
        PATIENT,
        F.col("hosp_from").alias("sender"),
        F.col("hospital").alias("receiver"),
        F.col("admission_date").alias("day"),
        F.lit(False).alias("is_sent"),
    )
    matched_transfers = with_group_aggregates(
        transfers_out.union(transfers_in).dropna().distinct(),
        _TRANSFER_KEYS,
        "dad_id",
        F.min("dad_id").alias("lowest_id"),
        (F.max("is_sent") != F.min("is_sent")).alias("has_both_sides"),
        having=F.col("has_both_sides"),
    )
    return matched_transfers.select("dad_id", "lowest_id")


def build_transfer_chains(stays: DataFrame) -> DataFrame:
    """Return each stay with the id, size and date range of its transfer chain.

    A stay with no matched transfer forms a chain of size one.
    """
    valid_stays = stays.filter(is_valid_patient())
    components = connected_components(
        build_transfer_edges(valid_stays)
    ).withColumnRenamed("node", "dad_id")
    deduplicated = deduplicate_records(
        valid_stays, STAYS, "admission_date", "separation_date"
    )
    chained_stays = with_group_aggregates(
        deduplicated.join(components, "dad_id"),
        ["component"],
        "dad_id",
        F.min("dad_id").alias("chain_id"),
        F.count("*").alias("chain_stays"),
        F.min("admission_date").alias("chain_start"),
        F.max("separation_date").alias("chain_end"),
    )
    unmatched_stays = deduplicated.join(components, "dad_id", "anti")
    return chained_stays.select(
        "dad_id", "chain_id", "chain_stays", "chain_start", "chain_end"
    ).union(
        unmatched_stays.select(
            "dad_id", "dad_id", F.lit(1), "admission_date", "separation_date"
        )
    )
