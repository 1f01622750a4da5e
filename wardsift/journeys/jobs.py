"""Job entry points for patient journey analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsift.functions.dates import DateWindow
from wardsift.journeys import around_stays, episodes, panel, timeline, transfers
from wardsift.plans.definitions import ALL_YEARS
from wardsift.sources.store import Store
from wardsift.sources.tables import TableSources, read_records, read_table


def patient_timeline(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Sequence each patient's stays and claims chronologically, with the days between them."""
    return timeline.build_contact_history(*read_records(spark, data_dir))


def patient_month_panel(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Build and save a monthly panel of each patient's services, spending and hospital nights."""
    panel_df = panel.build_monthly_panel(
        *read_records(spark, data_dir), DateWindow.of(*ALL_YEARS)
    )
    return Store(spark, output_dir).save("patient_months", panel_df)


def claims_during_stay(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Summarize the physician services billed during each hospital stay."""
    return around_stays.summarize_inpatient_claims(*read_records(spark, data_dir))


def post_discharge_followup(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Find the first physician service within 30 days after each stay's separation."""
    return around_stays.find_first_followups(*read_records(spark, data_dir))


def readmission_30d(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Flag discharges followed by a readmission within 30 days, excluding transfers."""
    return around_stays.readmissions(read_table(spark, data_dir, "stays"))


def episodes_of_care(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Merge each patient's overlapping and adjacent stays into episodes."""
    return episodes.merge_episodes(read_table(spark, data_dir, "stays"))


def washout_index_stays(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Select each patient's index stays. Only an index stay starts a 30-day washout period."""
    return episodes.select_index_stays(read_table(spark, data_dir, "stays"))


def transfer_chains(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Assign a shared chain id to stays connected by transfers."""
    return transfers.build_transfer_chains(read_table(spark, data_dir, "stays"))
