"""Reports on physician spending and continuity of care."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.records import is_dated_record, sum_money
from wardsift.layout import CLAIMS, PATIENT
from wardsift.operators.joins import salted_join, lanes_in_use
from wardsift.operators.ordering import with_preceding_aggregates
from wardsift.operators.records import deduplicate_records
from wardsift.sources.scratch import materialize


def compute_spend_rollup(claims: DataFrame) -> DataFrame:
    """Roll up claims, patients, services and spending by year, specialty and fee item.

    ``detail_level`` is the number of these columns that a row is grouped by. Subtotals are summed
    from the finest-grained aggregates to avoid duplicating each claim once per level.
    """
    levels = ["service_year", "clm_spec", "fitm"]
    deduped_claims = _distinct_claims_with_year(
        claims, "clm_spec", "fitm", "paid_serv", "expd_amt"
    )
    spending = deduped_claims.groupBy(*levels).agg(
        F.count("*").alias("claims"),
        F.sum("paid_serv").alias("paid_serv"),
        F.sum("expd_amt").alias("expd_amt"),
    )
    dated_claims = claims.filter(is_dated_record(CLAIMS)).withColumn(
        "service_year", F.year("serv_dt")
    )
    base_aggregates = spending.unionByName(
        _additive_patient_counts(dated_claims, levels), allowMissingColumns=True
    )

    detail_level = len(levels) - F.bit_count(F.grouping_id())
    patient_counts = F.array(
        *(F.sum(F.col("new_patients")[depth]) for depth in range(len(levels) + 1))
    )
    totals = base_aggregates.rollup(*levels).agg(
        F.zeroifnull(F.sum("claims")).alias("claim_count"),
        F.zeroifnull(patient_counts[detail_level]).alias("patient_count"),
        F.zeroifnull(F.sum("paid_serv")).alias("paid_services"),
        sum_money().alias("expd_total"),
        detail_level.alias("detail_level"),
    )
    return totals.select("detail_level", *totals.columns[:-1])


def find_top_spenders(claims: DataFrame, percent: int = 5) -> DataFrame:
    """Return each year's top ``percent`` of patients by spending, including ties at the cutoff.

    Ties share a rank. Ranks are computed over ranges of the distinct totals, so no single task
    sorts a whole year.
    """
    year_col = "service_year"
    total = F.col("expd_total")
    patient_count = F.col("patients")
    by_patient = _distinct_claims_with_year(claims, "expd_amt").groupBy(
        year_col, PATIENT
    )
    spending = materialize(by_patient.agg(sum_money().alias("expd_total")))
    yearly_totals = spending.groupBy(year_col).agg(
        F.count("*").alias("year_patients"), F.sum(total).alias("year_total")
    )
    by_amount = spending.groupBy(year_col, total)
    amount_counts = by_amount.agg(F.count("*").alias("patients"), lanes_in_use(PATIENT))
    ranked = with_preceding_aggregates(
        amount_counts, [year_col], [total.desc()], sums={"ahead": patient_count}
    )
    is_top = 100 * F.col("ahead") < percent * F.col("year_patients")
    top_amounts = ranked.join(F.broadcast(yearly_totals), year_col).filter(is_top)

    previous_top_year = F.lag(year_col).over(
        Window.partitionBy(PATIENT).orderBy(year_col)
    )
    return salted_join(spending, top_amounts, [year_col, "expd_total"], PATIENT).select(
        year_col,
        PATIENT,
        total,
        (F.col("ahead") + 1).alias("spend_rank"),
        F.try_divide(total.cast("double"), "year_total").alias("spend_share"),
        previous_top_year.eqNullSafe(F.col(year_col) - 1).alias("also_previous_year"),
    )


def compute_visit_continuity(claims: DataFrame, min_visits: int = 3) -> DataFrame:
    """Compute each patient's usual payee, that payee's visit share, and the Bice-Boxerman index.

    The index is the proportion of visit pairs with the same payee, derived from visit counts.
    """
    is_visit = (
        is_dated_record(CLAIMS) & (F.col("clm_tp") == "visit") & F.isnotnull("paye_num")
    )
    visits = claims.filter(is_visit).select(PATIENT, "paye_num", "serv_dt").distinct()
    payee_counts = visits.groupBy(PATIENT, "paye_num").agg(F.count("*").alias("visits"))
    count, total = F.col("visits"), F.sum("visits")
    patient_metrics = payee_counts.groupBy(PATIENT).agg(
        total.alias("visit_count"),
        F.min(F.struct(-count, "paye_num"))["paye_num"].alias("usual_payee"),
        (F.max(count) / total).alias("usual_share"),
        F.try_divide(F.sum(count * (count - 1.0)), total * (total - 1.0)).alias(
            "continuity_index"
        ),
    )
    return patient_metrics.filter(F.col("visit_count") >= min_visits)


def _additive_patient_counts(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Compute patient counts, grouped by all ``levels``, that sum to exact distinct subtotals.

    Element ``n`` of ``new_patients`` is for subtotals by the first ``n`` levels: it counts a
    patient only in the first of their groups within the subtotal. The window runs over a patient's
    distinct groups, so its size does not depend on their record count.
    """
    keys = [PATIENT, *levels]
    patient_window = Window.partitionBy(PATIENT).orderBy(*levels)
    change_flags = [
        ~F.lag(key).over(patient_window).eqNullSafe(F.col(key)) for key in keys
    ]
    flagged = (
        df.select(keys)
        .distinct()
        .withColumn("is_new", F.array(*accumulate(change_flags, or_)))
    )
    counts = [F.count_if(F.col("is_new")[depth]) for depth in range(len(keys))]
    return flagged.groupBy(*levels).agg(F.array(*counts).alias("new_patients"))


def _distinct_claims_with_year(claims: DataFrame, *columns: str) -> DataFrame:
    year = F.year("serv_dt").alias("service_year")
    return deduplicate_records(
        claims.filter(is_dated_record(CLAIMS)), CLAIMS, year, *columns
    )
