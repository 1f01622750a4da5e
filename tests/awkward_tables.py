"""Small edge-case tables with nulls, duplicates, ties, boundary values and a skewed patient key.

All records are synthetic, and their codes, dates and notes are deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests.tables import entries
from wardsift.layout import DIAGNOSIS_SLOTS, INTERVENTION_SLOTS, MAX_PATIENT_KEY

INVALID_KEYS = [None, 0, -1, MAX_PATIENT_KEY + 1]
EDGE_DAYS = "2019-01-01 2020-12-01 2020-12-15 2021-01-01 2021-12-31 2022-12-17 2022-12-31".split()
DAY_OFFSETS = [
    -366,
    -365,
    -31,
    -30,
    -14,
    -1,
    0,
    0,
    0,
    1,
    1,
    2,
    14,
    15,
    30,
    31,
    364,
    365,
    366,
]
DIAGNOSES = "J440 J441 J45 J459 I210 I500 I4081 E119 Z000 K35 N18 F32".split()
BAD_DIAGNOSES = [
    "J44.0",
    "j440",
    " J45",
    "*J44",
    "AJ44",
    "J4",
    "",
    "Ｊ45",
    "J😀5",
    "J\\4",
    "J\n5",
]
INTERVENTIONS = [
    "1WZ19HH",
    "1WY19",
    "1LZ19HHU7",
    "1.WZ.19",
    "1wz19",
    "3AB20A",
    "2AA",
    "",
]
CLAIM_CODES = [
    "493",
    "496",
    "491",
    "410",
    "428",
    "4939",
    "493.9",
    "493 ",
    "49_",
    "02I",
    "",
    None,
]
HOSPITALS = ["A", "A", "B", "B", "b", "", None]
NOTES = [
    None,
    "",
    "NA",
    " padded ",
    'a "b", c',
    "a\nb",
    "a\r\nb",
    "end\\",
    "\\N",
    "ζολ 😀",
    '""',
]
AMOUNTS = [None, "0.00", "10.00", "10.00", "25.50", "-10.00", "9999999999.99"]
FLOAT_VALUES = [None, 0.0, 0.1, 0.7, 1.25, 3.5, -1.0, float("nan"), float("inf")]
DATE_STRINGS = [
    "2021-03-04",
    " 2020-02-29 ",
    "2021-03-04T23:40:00-08:00",
    "2021-03-04 x\ny",
]
BAD_DATE_STRINGS = [
    None,
    "",
    "2021-02-29",
    "2021-03",
    "20210304",
    "0000-01-01",
    "2021-03-04\n",
]
AGE_FILTERS = [None, None, "18,40", "18,65", "65+", "17.5,40.5", "40,18", "0+"]
BAD_AGE_FILTERS = ["65", "18-65", "abc+", "1,2,3", "", "65+\n"]

CODE_LISTS = entries(
    ("airway", "icd10", "J44"),
    ("airway", "icd10", "J44.0"),
    ("airway", "icd10", "J44"),
    ("airway", "cci", "1.WZ.19"),
    ("airway", "icd9", "493"),
    ("airway", "icd9", "493"),
    ("airway", "icd9", "493.9"),
    ("Cardiac", "icd10", "I2_.0"),
    ("Cardiac", "icd9", "410"),
    ("a/b=ü %", "icd9", "428"),
    ("", "icd9", "49_"),
    ("007", "icd9", ""),
    ("everything", "cci", ".-"),
    ("wild", "icd10", "%81"),
    ("wild", "cci", "3%A"),
    ("other", "snomed", "493"),
    ("broad_screen", "icd10", "J_5"),
    ("broad_screen", "icd10", "J\\"),
    ("broad_screen", "icd10", "E11.9"),
    ("broad_screen", "icd10", "*J"),
    ("broad_screen", "icd10", "I%1"),
    ("broad_screen", "icd10", "J4400"),
)


def generate_edge_case_tables(seed, size=400):
    """Generate rows for all six tables, keyed by table name."""
    generator = _RowGenerator(seed, patients=size // 6)
    claim_ids = range(1, 3 * size)
    return {
        "stays": generator.with_copies([generator.stay(n) for n in range(1, size)]),
        "claims": generator.with_copies([generator.claim(n) for n in claim_ids]),
        "claim_revisions": generator.with_copies(
            [generator.revision(n, claim_ids) for n in range(size)]
        ),
        "stay_submissions": generator.with_copies(
            [generator.submission(n) for n in range(size // 2)]
        ),
        "code_lists": CODE_LISTS,
        "study_requests": [generator.request(n) for n in range(-5, 45)],
    }


class _RowGenerator(random.Random):
    def __init__(self, seed, patients):
        super().__init__(seed)
        self.patients = patients

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        self.shuffle(rows)
        return rows

    def mostly(self, common_values, rare_values, rare_probability=0.1):
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def patient(self):
        if self.random() < 0.3:
            return MAX_PATIENT_KEY
        return self.mostly(range(1, self.patients), INVALID_KEYS)

    def day(self):
        typical_date = date.fromisoformat(self.choice(EDGE_DAYS)) + timedelta(
            self.choice(DAY_OFFSETS)
        )
        return self.mostly(
            [typical_date], [None, None, date(1900, 1, 1), date(2099, 12, 31)], 0.06
        )

    def later(self, start_date):
        if start_date is None or self.random() < 0.08:
            return self.day()
        return start_date + timedelta(self.choice([0, 0, 1, 1, 2, 14, 30]))

    def stay(self, row_number):
        admission_date = self.day()
        diagnosis_slots = [
            "diag_code_1",
            *self.sample(DIAGNOSIS_SLOTS, self.choice([0, 1, 2, 3, 9])),
        ]
        intervention_slots = self.sample(INTERVENTION_SLOTS, self.choice([0, 0, 1, 2]))
        return {
            "dad_id": row_number * 7919 % 100_003,
            "patient_master_key": self.patient(),
            "gender": self.mostly("FM", ["f", "U", "", None], 0.2),
            "age_year": self.mostly(
                [0, 17, 18, 30, 40, 41, 64, 65, 66, 120], [None, -1, 999]
            ),
            "admission_date": admission_date,
            "separation_date": self.later(admission_date),
            "hospital": self.choice(HOSPITALS),
            "hosp_from": self.mostly([None], HOSPITALS, 0.6),
            "hosp_to": self.mostly([None], HOSPITALS, 0.6),
            "care_level": self.choice(["acute", "day", None]),
            "alc_days": self.choice([None, 0, 3, -2, 2**31 - 1]),
            "cmg_mcc_label": self.choice(["Heart, other", "Lung", None]),
            "cmg_cmg_label": self.choice(NOTES),
            "cmg_expct_stay_days": self.choice(FLOAT_VALUES),
            "grpr_riw": self.choice(FLOAT_VALUES),
            "diag_code_2": self.mostly([None], DIAGNOSES + BAD_DIAGNOSES, 0.5),
            **{
                slot: self.mostly(DIAGNOSES, BAD_DIAGNOSES, 0.25)
                for slot in diagnosis_slots
            },
            **{slot: self.choice(INTERVENTIONS) for slot in intervention_slots},
            "load_date": "2022-01-01",
            "coder_note": self.mostly(NOTES, ["long, " * 2_000], 0.01),
        }

    def claim(self, claim_id):
        service_date = self.day()
        patient_key = self.patient()
        return {
            "msp_id": claim_id,
            "patient_master_key": patient_key,
            "paye_num": self.mostly(
                [f"0{(patient_key or 0) % 5}{n}" for n in "abé"], [None, "", "7"]
            ),
            "clnt_gndr": self.mostly("FM", ["f", "", None]),
            "clnt_birth_year": self.mostly(
                [1956, 1980, 2003], [None, 0, 2031, -(2**31)]
            ),
            "serv_dt": service_date,
            "fitm": self.choice(["00100", "00100", "100", None]),
            "paid_serv": self.choice([None, 1, -1, 2**31 - 1]),
            "clm_tp": self.mostly(["visit"], ["Visit", "lab", None], 0.3),
            "clm_spec": self.choice(["00", "15", None]),
            "first_paid_date": self.later(service_date),
            "expd_amt": self.choice(AMOUNTS),
            "diag_cd": self.choice(CLAIM_CODES),
            "diag_cd_2": self.mostly([None], CLAIM_CODES, 0.3),
            "diag_cd_3": self.mostly([None], CLAIM_CODES, 0.2),
            "load_date": self.choice(["2021-06-01", "2021-12-31", "2022-01-01"]),
        }

    def revision(self, revision_id, claim_ids):
        timestamps = [
            "2021-06-01 08:00",
            "2021-12-31 23:59:59.999999",
            "2022-01-01 00:00",
        ]
        return self.claim(self.choice(claim_ids[-200:]) + 20) | {
            "revision_id": revision_id,
            "revised_at": self.choice(timestamps),
            "change_type": self.mostly("IUUD", ["X", "u", None]),
        }

    def typed_codes(self, codes, max_length):
        length = self.mostly([1, 2, 3], [None, 0, max_length, max_length + 1], 0.3)
        if length is None:
            return None
        return [
            self.mostly(codes, [None, "", "..", "-"], 0.3 / length)
            for _ in range(length)
        ]

    def submission(self, submission_id):
        return {
            "submission_id": submission_id,
            "received_at": self.choice(["2021-06-01 08:00", "2021-06-02 08:00"]),
            "dad_id": self.mostly(range(40), [None]),
            "patient_master_key": self.patient(),
            "age_year": self.choice([None, 30]),
            "hospital": self.choice(HOSPITALS),
            "admission_text": self.mostly(DATE_STRINGS, BAD_DATE_STRINGS, 0.15),
            "separation_text": self.mostly(
                [*DATE_STRINGS, "0001-01-01"], BAD_DATE_STRINGS, 0.15
            ),
            "diag_codes": self.typed_codes(["J44.0", "J440", "j.4-5 "], 25),
            "interv_codes": self.typed_codes(
                ["1.WZ.19.HH-U7", "1WZ19HHU7", "1.wz"], 20
            ),
        }

    def request(self, request_id):
        def sample_codes(choices):
            sampled = self.sample(choices, self.randint(1, 3))
            return self.mostly([None, [], sampled, sampled], [[*sampled, None]], 0.05)

        return {
            "request_id": request_id,
            "dataset": self.mostly(["stays", "claims"], ["Stays", None], 0.05),
            "start_date": self.mostly(
                [*EDGE_DAYS[:4], "0001-01-01"], BAD_DATE_STRINGS + DATE_STRINGS
            ),
            "end_date": self.mostly([*EDGE_DAYS[2:], "9999-12-31"], BAD_DATE_STRINGS),
            "age_filter": self.mostly(AGE_FILTERS, BAD_AGE_FILTERS),
            "icd_codes": sample_codes(
                ["J44.0", "J45", "J4", "J_5", "I%81", "J\\", "J44000"]
            ),
            "cci_codes": sample_codes(["1.WZ.19", "1LZ19HH-U7", ".-", "3%A"]),
            "diag_codes": sample_codes(["493", "496", "493.9", "49%", ""]),
        }
