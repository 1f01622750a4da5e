"""Detect weeks in which a diagnosis is billed for unusually many patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.dates import DateWindow, date_literal
from wardsift.functions.records import is_valid_patient
from wardsift.layout import ICD9, PATIENT
from wardsift.operators.code_matching import slot_codes


def compute_code_alerts(
    claims: DataFrame, window: DateWindow, num_weeks: int = 8, z_threshold: int = 3
) -> DataFrame:
    """Compare each code's weekly patient count to a rolling baseline, in a window of whole weeks.

    The baseline spans ``num_weeks`` weeks, including those with zero patients. It excludes the
    previous week so that the onset of an outbreak does not mask its growth. The baseline standard
    deviation has a lower bound of 1.
    """
    week_start = F.date_sub("serv_dt", F.weekday("serv_dt")).alias("week_start")
    weekly_counts_df = (
        slot_codes(
            claims.filter(is_valid_patient() & window.contains("serv_dt")),
            [ICD9],
            PATIENT,
            week_start,
        )
        .groupBy("code", "week_start")
        .agg(F.count_distinct(PATIENT).alias("patient_count"))
    )
    lookback_days = 7 * (num_weeks + 1)
    code_window = Window.partitionBy("code").orderBy(F.unix_date("week_start"))
    baseline_window = code_window.rangeBetween(-lookback_days, -14)

    # Use integer arithmetic so that rounding errors cannot flip an alert at the threshold.
    count = F.col("patient_count").cast("decimal(10,0)")
    variance_scale = num_weeks * (num_weeks - 1)
    total, sum_squares = (
        F.zeroifnull(F.sum(value).over(baseline_window))
        for value in (count, count * count)
    )
    scaled_variance = F.greatest(
        num_weeks * sum_squares - total * total, F.lit(variance_scale)
    )
    excess = num_weeks * count - total
    alert_columns = {
        "baseline_mean": total.cast("double") / num_weeks,
        "baseline_sd": F.sqrt(scaled_variance.cast("double") / variance_scale),
        "alert": (excess > 0)
        & (
            (num_weeks - 1) * excess * excess
            > z_threshold**2 * num_weeks * scaled_variance
        ),
    }
    has_baseline = F.datediff("week_start", date_literal(window.start)) >= lookback_days
    return weekly_counts_df.withColumns(alert_columns).filter(has_baseline)
