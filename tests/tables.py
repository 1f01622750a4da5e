"""Factories for small input tables. All test records are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardsift.layout import (
    CLAIM_SCHEMA,
    REVISION_SCHEMA,
    STAY_SCHEMA,
    SUBMISSION_SCHEMA,
)

SCHEMAS = {
    "stays": to_arrow_schema(STAY_SCHEMA),
    "claims": to_arrow_schema(CLAIM_SCHEMA),
    "claim_revisions": to_arrow_schema(REVISION_SCHEMA),
    "stay_submissions": to_arrow_schema(SUBMISSION_SCHEMA),
    "code_lists": pa.schema(
        {
            "entry_id": pa.int64(),
            **dict.fromkeys(["list_name", "code_system", "code"], pa.string()),
        }
    ),
    "study_requests": pa.schema(
        {
            "request_id": pa.int64(),
            **dict.fromkeys(
                ["dataset", "start_date", "end_date", "age_filter"], pa.string()
            ),
            **dict.fromkeys(
                ["icd_codes", "cci_codes", "diag_codes"], pa.list_(pa.string())
            ),
        }
    ),
}


def stay(dad_id, admitted="2020-12-05", separated="2020-12-10", patient=1, **overrides):
    defaults = {"age_year": 30, "diag_code_1": "Z000", "load_date": "2021-01-01"}
    dates = {"admission_date": admitted, "separation_date": separated}
    return (
        {"dad_id": dad_id, "patient_master_key": patient} | defaults | dates | overrides
    )


def claim(msp_id, service_date="2020-12-05", patient=1, **overrides):
    defaults = {"clnt_birth_year": 1990, "diag_cd": "780", "load_date": "2021-01-01"}
    return (
        {"msp_id": msp_id, "patient_master_key": patient, "serv_dt": service_date}
        | defaults
        | overrides
    )


def revision(revision_id, revised_at, change_type, msp_id, **overrides):
    metadata = {
        "revision_id": revision_id,
        "revised_at": revised_at,
        "change_type": change_type,
    }
    return metadata | claim(msp_id, **overrides)


def request(
    request_id, start="2021-01-01", end="2021-12-31", dataset="claims", **overrides
):
    date_range = {"start_date": start, "end_date": end}
    return {"request_id": request_id, "dataset": dataset} | date_range | overrides


def entries(*code_entries):
    """Build code list rows from (list name, code system, code) tuples."""
    columns = ("entry_id", "list_name", "code_system", "code")
    return [
        dict(zip(columns, (entry_id, *entry)))
        for entry_id, entry in enumerate(code_entries, 1)
    ]


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the named table's schema.

    Missing columns are null. Dates, timestamps and decimals may be passed as strings.
    """
    schema = SCHEMAS[table_name]
    columns = {
        f.name: [_cast_value(row.get(f.name), f.type) for row in rows] for f in schema
    }
    return pa.table(columns, schema=schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table in ``data_dir`` and return the directory."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        # Write to a temp file and rename it so a running stream never reads a partial file.
        temp_file = table_dir / "_draft"
        pq.write_table(make_arrow_table(table_name, rows), temp_file)
        temp_file.rename(table_dir / f"delivery-{file_index}.parquet")
    return str(data_dir)


def _cast_value(value, arrow_type):
    if isinstance(value, str):
        if pa.types.is_date(arrow_type):
            return date.fromisoformat(value)
        if pa.types.is_timestamp(arrow_type):
            return datetime.fromisoformat(value)
        if pa.types.is_decimal(arrow_type):
            return Decimal(value)
    return value
