"""Column names, presets and schema definitions for the health record tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PATIENT = "patient_master_key"

# Keys outside this range belong to test and placeholder records.
MIN_PATIENT_KEY = 1
MAX_PATIENT_KEY = 1_999_999_999

# Code system identifiers used in code lists.
ICD10 = "icd10"
CCI = "cci"
ICD9 = "icd9"

DIAGNOSIS_SLOTS = tuple(f"diag_code_{n}" for n in range(1, 26))
INTERVENTION_SLOTS = tuple(f"interv_code_{n}" for n in range(1, 21))
CLAIM_SLOTS = ("diag_cd", "diag_cd_2", "diag_cd_3")
SLOTS = {ICD10: DIAGNOSIS_SLOTS, CCI: INTERVENTION_SLOTS, ICD9: CLAIM_SLOTS}

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_MONEY = DecimalType(12, 2)

# Warehouse columns included in a standard stay extract, in output order.
_STAY_FIELDS = {
    PATIENT: _ID,
    "dad_id": _ID,
    "gender": _TEXT,
    "age_year": _INT,
    "admission_date": _DATE,
    "separation_date": _DATE,
    "file_year": _INT,
    "hospital": _TEXT,
    "hosp_from": _TEXT,
    "hosp_to": _TEXT,
    "care_level": _TEXT,
    "alc_days": _INT,
    "grpr_mthd_label": _TEXT,
    "cmg_mcc_label": _TEXT,
    "cmg_cmg_label": _TEXT,
    "cmg_expct_stay_days": DoubleType(),
    "grpr_riw": DoubleType(),
    "cmgp_riw_atpcl_label": _TEXT,
    "cacs_mac_label": _TEXT,
    "cacs_cd_label": _TEXT,
    **dict.fromkeys(DIAGNOSIS_SLOTS + INTERVENTION_SLOTS, _TEXT),
}

# Warehouse columns included in a standard claim extract, in output order.
_CLAIM_FIELDS = {
    PATIENT: _ID,
    "msp_id": _ID,
    "paye_num": _TEXT,
    "clnt_gndr": _TEXT,
    "clnt_a_grp": _TEXT,
    "clnt_birth_year": _INT,
    "serv_dt": _DATE,
    "paye_stat": _TEXT,
    "fitm": _TEXT,
    "paid_serv": _INT,
    "clm_tp": _TEXT,
    "clm_spec": _TEXT,
    "first_paid_date": _DATE,
    "last_paid_date": _DATE,
    "pmepd_amt": _MONEY,
    "pmeni_amt": _MONEY,
    "pmerl_amt": _MONEY,
    "expd_amt": _MONEY,
    "billed_service": _INT,
    "int_amt": _MONEY,
    "bcp_amt": _MONEY,
    "billed_service_clfn_code": _TEXT,
    "msp_claim_payment_category": _TEXT,
    **dict.fromkeys(CLAIM_SLOTS, _TEXT),
}

STAY_PRESET = tuple(_STAY_FIELDS)
CLAIM_PRESET = tuple(_CLAIM_FIELDS)


def _build_schema(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


STAY_SCHEMA = _build_schema(**_STAY_FIELDS, load_date=_DATE, coder_note=_TEXT)
CLAIM_SCHEMA = _build_schema(**_CLAIM_FIELDS, load_date=_DATE, claim_note=_TEXT)
REVISION_SCHEMA = _build_schema(
    revision_id=_ID, revised_at=TimestampNTZType(), change_type=_TEXT, **_CLAIM_FIELDS
)
SUBMISSION_SCHEMA = _build_schema(
    submission_id=_ID,
    received_at=TimestampNTZType(),
    dad_id=_ID,
    patient_master_key=_ID,
    age_year=_INT,
    hospital=_TEXT,
    admission_text=_TEXT,
    separation_text=_TEXT,
    diag_codes=ArrayType(_TEXT),
    interv_codes=ArrayType(_TEXT),
)


@dataclass(frozen=True)
class Dataset:
    """Column mapping that lets stays and claims be processed through a common interface."""

    name: str
    record_id: str
    event_date: str
    diagnosis_slots: tuple[str, ...]
    preset: tuple[str, ...]


STAYS = Dataset("stays", "dad_id", "admission_date", DIAGNOSIS_SLOTS, STAY_PRESET)
CLAIMS = Dataset("claims", "msp_id", "serv_dt", CLAIM_SLOTS, CLAIM_PRESET)
