"""Predefined pattern mining jobs over the stays and claims in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsift.mining.lookalikes import find_similar_patients
from wardsift.mining.networks import find_patient_sharing_networks
from wardsift.mining.patterns import mine_care_pathways, mine_diagnosis_sets
from wardsift.mining.related_codes import suggest_codes
from wardsift.sources.tables import TableSources, read_records, read_table


def frequent_diagnosis_sets(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Find sets of two to four diagnosis categories that frequently co-occur in a stay."""
    return mine_diagnosis_sets(read_table(spark, data_dir, "stays"))


def frequent_care_pathways(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Find frequent sequences of two or three main diagnoses in patient histories."""
    return mine_care_pathways(read_table(spark, data_dir, "stays"))


def payee_networks(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Find networks of physicians who share patients."""
    return find_patient_sharing_networks(read_table(spark, data_dir, "claims"))


def similar_patients(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Find pairs of patients with near-identical hospital diagnosis histories."""
    return find_similar_patients(read_table(spark, data_dir, "stays"))


def related_code_suggestions(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Suggest the top five additions per code list and code system."""
    stays, claims = read_records(spark, data_dir)
    return suggest_codes(stays, claims, read_table(spark, data_dir, "code_lists"))
