"""Tests for per-task data volume as input tables grow. All records are synthetic."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from tests.support import assert_matches_sql, get_executed_operators, settings
from tests.tables import claim, stay, write_tables
from wardsift.functions.dates import DateWindow
from wardsift.journeys.jobs import patient_month_panel
from wardsift.journeys.panel import build_monthly_panel
from wardsift.plans.definitions import ALL_YEARS
from wardsift.reports.jobs import claim_spend_rollup
from wardsift.sources.tables import read_records


def test_panel_partition_count_scales_with_input_size(spark, tmp_path):
    num_partitions = 2 * spark.sparkContext.defaultParallelism + 8
    patient_ids = range(1, 50 * num_partitions + 1)
    stays = [stay(i, "2021-01-30", "2021-02-02", patient=i) for i in patient_ids]
    claims = [
        claim(i, "2021-04-01", i if i % 2 else 1, expd_amt="1.25") for i in patient_ids
    ]
    data_dir = write_tables(tmp_path, stays=stays, claims=claims * 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        records = read_records(spark, data_dir)
        panel = build_monthly_panel(
            *records, DateWindow.of(*ALL_YEARS), rows_per_task=150
        )
        assert_matches_sql(panel, patient_month_panel, data_dir)
        partition_totals = (
            panel.groupBy(F.spark_partition_id()).agg(F.sum("admissions")).collect()
        )
    window_ops = [
        op for op in get_executed_operators(panel) if op.nodeName() == "Window"
    ]
    assert {op.outputPartitioning().numPartitions() for op in window_ops} == {
        num_partitions
    }
    assert max(admissions for _, admissions in partition_totals) < 100


def test_rollup_is_exact_without_expanding_claims_per_grouping_level(spark, tmp_path):
    services = product(
        range(1, 101), ["2020-12-31", "2021-01-01"], [None, "00"], [None, "", "1"]
    )
    claims = [
        claim(
            i,
            service_date,
            patient,
            clm_spec=specialty,
            fitm=item,
            paid_serv=1,
            expd_amt="1.25",
        )
        for i, (patient, service_date, specialty, item) in enumerate(services)
        if i % 17 > 6
    ]
    data_dir = write_tables(tmp_path, claims=claims + claims[:20])
    totals = claim_spend_rollup(spark, data_dir)
    assert_matches_sql(totals, claim_spend_rollup, data_dir)
    metrics = [
        op.metrics().get("numOutputRows") for op in get_executed_operators(totals)
    ]
    assert (
        max(metric.get().value() for metric in metrics if metric.isDefined())
        == len(claims) + 20
    )
