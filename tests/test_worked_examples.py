"""Tests with hand-computed expected results for the most error-prone business rules."""

from __future__ import annotations

from datetime import date, timedelta

from tests.support import collect_sorted_rows
from tests.tables import claim, entries, make_df, stay
from wardsift.cohorts.profile import find_prior_conditions
from wardsift.cohorts.survival import compute_followup_times, kaplan_meier
from wardsift.journeys.episodes import select_index_stays, merge_episodes
from wardsift.journeys.transfers import build_transfer_chains
from wardsift.plans.definitions import COPD
from wardsift.quality.billing import match_reversals
from wardsift.reports.physicians import find_top_spenders

ASTHMA_LIST = entries(("asthma", "icd10", "J45"), ("asthma", "icd9", "493"))


def day(offset):
    return date(2021, 1, 1) + timedelta(offset)


def spans(spark, *intervals):
    return make_df(
        spark,
        "stays",
        [stay(n, day(a), day(b)) for n, (a, b) in enumerate(intervals, 1)],
    )


def test_nested_stay_does_not_end_episode(spark):
    assert collect_sorted_rows(
        merge_episodes(spans(spark, (0, 10), (2, 3), (11, 12), (14, 14)))
    ) == [
        (1, day(0), day(12), 3, 0),
        (1, day(14), day(14), 1, 0),
    ]


def test_non_index_stay_does_not_extend_washout_period(spark):
    stays = spans(spark, (0, 1), (0, 90), (31, 80), (32, 32), (62, 62), (63, 63))
    assert collect_sorted_rows(select_index_stays(stays)) == [
        (1, 1, 1, 2),
        (4, 1, 2, 1),
        (6, 1, 3, 0),
    ]


def test_transfer_requires_matching_source_and_destination_hospitals(spark):
    stays = [
        stay(5, day(0), day(2), hospital="A", hosp_to="B"),
        stay(4, day(3), day(6), hospital="B", hosp_from="A", hosp_to="A"),
        stay(3, day(6), None, hospital="A", hosp_from="B"),
        stay(2, day(2), day(2), hospital="B"),
        stay(1, day(4), day(4), hospital="B", hosp_from="A"),
    ]
    chains = build_transfer_chains(make_df(spark, "stays", stays))
    assert collect_sorted_rows(chains) == [
        (1, 1, 1, day(4), day(4)),
        (2, 2, 1, day(2), day(2)),
        *((dad_id, 3, 3, day(0), day(6)) for dad_id in (3, 4, 5)),
    ]


def test_lookback_boundaries_are_exact_for_every_admission_date(spark):
    cases = [
        (offset, days_before)
        for offset in range(365)
        for days_before in (0, 1, 365, 366)
    ]
    stays = [stay(n, day(a), patient=n) for n, (a, _) in enumerate(cases, 1)]
    claims = [
        claim(n, day(a - b), n, diag_cd="493") for n, (a, b) in enumerate(cases, 1)
    ]
    result = find_prior_conditions(
        make_df(spark, "stays", stays),
        make_df(spark, "claims", claims),
        make_df(spark, "code_lists", ASTHMA_LIST),
        day(0),
        day(364),
    )
    actual = {
        row.dad_id: (row.lookback_claims, row.conditions) for row in result.collect()
    }
    assert actual == {
        n: (1, ["asthma"]) if days_before in (1, 365) else (0, [])
        for n, (_, days_before) in enumerate(cases, 1)
    }


def test_censored_patients_leave_the_risk_set_without_lowering_survival(spark):
    entry_days = {1: 0, 2: 0, 3: 80, 4: 0}
    claims = [claim(n, day(d), n, diag_cd="496") for n, d in entry_days.items()]
    admission_days = {1: 10, 2: 50, 4: 0}
    stays = [
        stay(n, day(d), patient=n, diag_code_1="J440")
        for n, d in admission_days.items()
    ]
    followup_times = compute_followup_times(
        make_df(spark, "stays", stays),
        make_df(spark, "claims", claims),
        COPD,
        study_end=day(100),
    )
    assert sorted(kaplan_meier(followup_times).collect()) == [
        (10, 4, 1, 0, 0.75),
        (20, 3, 0, 1, 0.75),
        (50, 2, 1, 0, 0.375),
        (100, 1, 0, 1, 0.375),
    ]


def test_top_spenders_include_ties_at_cutoff(spark):
    amounts = ["9.00", "5.00", "5.00", *["1.00"] * 18]
    claims = [
        claim(n, patient=n, expd_amt=amount) for n, amount in enumerate(amounts, 1)
    ]
    result = find_top_spenders(make_df(spark, "claims", claims))
    assert collect_sorted_rows(result.select("patient_master_key", "spend_rank")) == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_no_claim_is_reversed_twice(spark):
    amounts = ["10.00", "-10.00", "-10.00", "7.00", "7.00", "-7.00"]
    claims = [
        claim(n, paye_num="1", fitm="1", expd_amt=a) for n, a in enumerate(amounts, 1)
    ]
    pairs = match_reversals(make_df(spark, "claims", claims * 2))
    assert collect_sorted_rows(pairs.select("msp_id", "reversed_msp_id")) == [
        (2, 1),
        (3, None),
        (6, 5),
    ]
