"""Built-in jobs for processing clinical codes and code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsift.coding import lists, search, typed_codes
from wardsift.functions.logic import null_as_false
from wardsift.plans.definitions import AIRWAY, CARDIAC
from wardsift.sources.store import Store
from wardsift.sources.tables import TableSources, read_records, read_table


def normalize_diagnosis(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Return each submitted diagnosis code in raw form and with dots removed."""
    return typed_codes.normalize_submitted_diagnoses(
        read_table(spark, data_dir, "stay_submissions")
    )


def normalize_intervention(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Normalize submitted intervention codes and count their uses and spelling variants."""
    return typed_codes.count_intervention_spellings(
        read_table(spark, data_dir, "stay_submissions")
    )


def code_pattern_match(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Match each stay's second diagnosis code against a set of wildcard patterns."""
    patterns = ["J44", "J_5", "I%81", "_J4", "J44.", ""]
    return search.find_pattern_matches(
        read_table(spark, data_dir, "stays"), "diag_code_2", patterns
    )


def null_safe_code_match(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Return non-null airway and cardiac flags for each claim, so they can be safely negated."""
    is_airway = null_as_false(AIRWAY.on_claim())
    is_cardiac = null_as_false(CARDIAC.on_claim())
    return read_table(spark, data_dir, "claims").select(
        "msp_id",
        is_airway.alias("is_airway"),
        is_cardiac.alias("is_cardiac"),
        (~is_airway & ~is_cardiac).alias("is_neither"),
    )


def stay_code_index(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the stay code slots and save them as the long-format table ``stay_codes``."""
    index = search.build_code_index(read_table(spark, data_dir, "stays"))
    # Sort each file by code so later lookups can skip most Parquet pages.
    sorted_index = index.sortWithinPartitions("code_system", "code")
    return Store(spark, output_dir).save("stay_codes", sorted_index)


def stay_code_list_tags(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Tag each stay with its matching code lists and summarize the matched slots."""
    stays = read_table(spark, data_dir, "stays")
    return lists.tag_stays(stays, read_table(spark, data_dir, "code_lists"))


def code_list_coverage(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Count the records and patients matched by each code list entry."""
    stays, claims = read_records(spark, data_dir)
    return lists.compute_code_coverage(
        stays, claims, read_table(spark, data_dir, "code_lists")
    )


def missed_code_matches(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Find records that airway extracts miss because of the stored code format."""
    return search.find_near_misses(*read_records(spark, data_dir), AIRWAY)


def diagnosis_prefix_rollup(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Count stays and patients at each level of the diagnosis hierarchy."""
    return search.roll_up_by_prefix(read_table(spark, data_dir, "stays"))
