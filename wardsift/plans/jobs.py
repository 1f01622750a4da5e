"""Predefined extract jobs for the stays and claims in a data directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.functions.ages import service_age
from wardsift.functions.records import event_columns, sum_money, is_valid_patient
from wardsift.layout import (
    CCI,
    CLAIM_PRESET,
    CLAIM_SLOTS,
    CLAIMS,
    ICD9,
    ICD10,
    PATIENT,
    STAY_PRESET,
    STAYS,
)
from wardsift.operators.code_matching import codes_on_list, stays_on_list
from wardsift.plans.definitions import (
    AIRWAY,
    ALL_YEARS,
    CARDIAC,
    PILOT_WINDOW,
    SENIORS,
    STUDIED_INTERVENTION,
    STUDY_YEAR,
    WORKING_AGE,
    YOUNG_ADULTS,
)
from wardsift.plans.extract import ClaimExtract, Extract, StayExtract
from wardsift.plans.inspection import overview, preview
from wardsift.plans.monthly import MONTH_COLUMN, store_by_month
from wardsift.plans.recurring import refresh_study
from wardsift.plans.requests import claim_request_report, serve_requests
from wardsift.plans.study import NamedExtract, extract_from, run_study
from wardsift.sources.store import Store
from wardsift.sources.tables import (
    CatalogTable,
    TableSources,
    read_table,
    register_table,
    resolve_source,
)

PILOT_STUDY = {
    "stay_extract": StayExtract(*PILOT_WINDOW, age=YOUNG_ADULTS, columns=STAY_PRESET),
    "claim_extract": ClaimExtract(
        *PILOT_WINDOW, age=YOUNG_ADULTS, columns=CLAIM_PRESET
    ),
}

_STAY_BASE_COLUMNS = (
    "dad_id",
    PATIENT,
    "age_year",
    "admission_date",
    "separation_date",
)
_CLAIM_BASE_COLUMNS = ("msp_id", PATIENT, "clnt_birth_year", "serv_dt")


def study_run(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Run and store both pilot study extracts, and return their records."""
    stored_extracts = run_study(
        _build_study(data_dir, PILOT_STUDY), Store(spark, output_dir)
    )
    event_dfs = [
        stored_extracts[name].rows.select(
            *event_columns(extract.dataset), extract.age().cast("int").alias("age")
        )
        for name, extract in PILOT_STUDY.items()
    ]
    return reduce(DataFrame.unionByName, event_dfs)


def preview_rows(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Return the six records with the lowest IDs in each pilot study extract."""

    def build_preview(df: DataFrame, extract: Extract) -> DataFrame:
        first_code = F.col(extract.dataset.diagnosis_slots[0]).alias("first_code")
        return preview(
            df.select(*event_columns(extract.dataset), first_code), "record_id"
        )

    preview_df = _inspect_pilot_extracts(spark, data_dir, build_preview)
    return preview_df.select(
        "dataset", "row_no", "record_id", PATIENT, "event_date", "first_code"
    )


def table_overview(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Return the size, column names, types and first values of each pilot study extract."""

    def build_overview(df: DataFrame, extract: Extract) -> DataFrame:
        overview_df = overview(df, extract.dataset.record_id)
        return overview_df.select(F.lit(extract.dataset.name).alias("dataset"), "*")

    return _inspect_pilot_extracts(spark, data_dir, build_overview)


def stay_preset(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract the pilot study stays with the 65 preset columns."""
    return _run(spark, data_dir, PILOT_STUDY["stay_extract"])


def claim_preset(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract the pilot study claims with the 26 preset columns."""
    return _run(spark, data_dir, PILOT_STUDY["claim_extract"])


def airway_stay_extract(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract working-age stays with COPD, asthma or one of two interventions, for all years."""
    extract = StayExtract(
        *ALL_YEARS,
        age=WORKING_AGE,
        diagnoses=AIRWAY.stay_prefixes,
        interventions=["1.WZ.19", "1.LZ.19.HH-U7"],
        columns=STAY_PRESET,
    )
    return _run(spark, data_dir, extract)


def airway_claim_extract(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract working-age claims for COPD or asthma in the pilot window."""
    extract = ClaimExtract(
        *PILOT_WINDOW,
        age=WORKING_AGE,
        diagnoses=AIRWAY.claim_codes,
        columns=CLAIM_PRESET,
    )
    return _run(spark, data_dir, extract)


def scan_table(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Read all columns of the study year's stays from the catalog by qualified table name."""
    source = CatalogTable(register_table(spark, data_dir, "stays"))
    return extract_from(spark, source, StayExtract(*STUDY_YEAR))


def select_columns(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract the billing columns of young adults' claims in a custom column order."""
    columns = ["expd_amt", "msp_id", "fitm", "expd_amt", "paye_num"]
    return _run(
        spark, data_dir, ClaimExtract(*STUDY_YEAR, age=YOUNG_ADULTS, columns=columns)
    )


def stay_within_window(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract stays that both began and ended in the study year."""
    return _run(spark, data_dir, StayExtract(*STUDY_YEAR, columns=_STAY_BASE_COLUMNS))


def claim_in_window(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract claims with a service date in the study year."""
    return _run(spark, data_dir, ClaimExtract(*STUDY_YEAR, columns=_CLAIM_BASE_COLUMNS))


def valid_patient_key(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Return all stays and claims, excluding test and placeholder records."""
    valid_dfs = [
        read_table(spark, data_dir, dataset.name)
        .filter(is_valid_patient())
        .select(event_columns(dataset))
        for dataset in (STAYS, CLAIMS)
    ]
    return reduce(DataFrame.unionByName, valid_dfs)


def stay_age_band(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract young adults' stays for all years, using the recorded age."""
    return _run(
        spark,
        data_dir,
        StayExtract(*ALL_YEARS, age=YOUNG_ADULTS, columns=_STAY_BASE_COLUMNS),
    )


def stay_age_open(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract seniors' cardiac stays in the study year."""
    extract = StayExtract(
        *STUDY_YEAR,
        age=SENIORS,
        diagnoses=CARDIAC.stay_prefixes,
        columns=_STAY_BASE_COLUMNS,
    )
    return _run(spark, data_dir, extract)


def claim_age_band(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract claims for all years where the patient was a young adult in the service year."""
    return _run(
        spark,
        data_dir,
        ClaimExtract(*ALL_YEARS, age=YOUNG_ADULTS, columns=_CLAIM_BASE_COLUMNS),
    )


def claim_age_open(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract cardiac claims for all years where the patient was a senior in the service year."""
    extract = ClaimExtract(*ALL_YEARS, age=SENIORS, diagnoses=CARDIAC.claim_codes)
    age = service_age().try_cast("int").alias("age")
    return _run(spark, data_dir, extract).select("msp_id", PATIENT, "serv_dt", age)


def age_at_service(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Return each claim's service year and the patient age used by claim extracts."""
    return read_table(spark, data_dir, "claims").select(
        "msp_id",
        F.year("serv_dt").alias("service_year"),
        service_age().try_cast("int").alias("age"),
    )


def stay_diagnosis_prefix(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract stays for all years with a diagnosis on the large ``broad_screen`` code list."""
    stays = _run(spark, data_dir, StayExtract(*ALL_YEARS))
    matched_df = stays_on_list(
        stays, read_table(spark, data_dir, "code_lists"), "broad_screen"
    )
    return matched_df.select(
        "dad_id", PATIENT, "admission_date", "separation_date", "diag_code_1"
    )


def stay_intervention_prefix(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract study year stays matching any of three intervention codes, ignoring punctuation."""
    extract = StayExtract(
        *STUDY_YEAR,
        interventions=["1WZ", "1.WY.19", "1.LZ.19.HH-U7"],
        columns=[*_STAY_BASE_COLUMNS, "hospital"],
    )
    return _run(spark, data_dir, extract)


def stay_either_code(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract study year stays with an airway diagnosis, the studied intervention, or both."""
    extract = StayExtract(
        *STUDY_YEAR,
        diagnoses=AIRWAY.stay_prefixes,
        interventions=STUDIED_INTERVENTION,
        columns=_STAY_BASE_COLUMNS,
    )
    return _run(spark, data_dir, extract)


def claim_diagnosis_exact(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Extract claims for all years with an exact asthma or COPD code in any diagnosis slot."""
    extract = ClaimExtract(
        *ALL_YEARS,
        diagnoses=AIRWAY.claim_codes,
        columns=_CLAIM_BASE_COLUMNS + CLAIM_SLOTS,
    )
    return _run(spark, data_dir, extract)


def materialize_extract(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Write working-age claims for all years, partitioned by month, and return monthly totals."""
    store = Store(spark, output_dir)
    name = "working_age_claims"
    extract = ClaimExtract(*ALL_YEARS, age=WORKING_AGE, columns=CLAIM_PRESET)
    store_by_month(_run(spark, data_dir, extract), extract, store, name)
    stored_df = store.view(name)
    return stored_df.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(PATIENT).alias("patient_count"),
        sum_money().alias("expd_total"),
    )


def request_batch_stays(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Store an extract for each valid stay request, and return the matching stays per request."""
    stays = read_table(spark, data_dir, "stays")
    requests = read_table(spark, data_dir, "study_requests")
    extracts = serve_requests(stays, requests, STAYS, Store(spark, output_dir))
    return extracts.select("request_id", "dad_id", PATIENT)


def request_batch_claims(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Store an extract for each valid claim request, and report status and size per request."""
    claims = read_table(spark, data_dir, "claims")
    requests = read_table(spark, data_dir, "study_requests")
    extracts = serve_requests(claims, requests, CLAIMS, Store(spark, output_dir))
    return claim_request_report(requests, extracts)


def warehouse_screening_study(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Store working-age records matching the broad screening lists. Record IDs are not required."""
    code_lists = read_table(spark, data_dir, "code_lists")
    circulatory_codes = map(str, range(4000, 5000))
    extracts = {
        "screened_stays": StayExtract(
            *ALL_YEARS,
            age=WORKING_AGE,
            diagnoses=["_J4", *codes_on_list(code_lists, "broad_screen", ICD10)],
            interventions=codes_on_list(code_lists, "procedures_broad", CCI),
        ),
        "screened_claims": ClaimExtract(
            *ALL_YEARS,
            age=WORKING_AGE,
            diagnoses=[
                *codes_on_list(code_lists, "broad_screen", ICD9),
                *circulatory_codes,
            ],
        ),
    }
    stored_extracts = run_study(
        _build_study(data_dir, extracts), Store(spark, output_dir)
    )
    event_dfs = [
        stored_extracts[name].rows.select(
            F.lit(extract.dataset.name).alias("dataset"),
            PATIENT,
            F.col(extract.dataset.event_date).alias("event_date"),
            extract.age().cast("int").alias("age"),
        )
        for name, extract in extracts.items()
    ]
    return reduce(DataFrame.unionByName, event_dfs)


def catalog_study_delivery(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Write all request extracts, the cardiac archives and their cohort, and return the manifest.

    Stays and claims in a data directory are registered in the catalog and read by qualified name.
    """
    extracts = {
        "stays": StayExtract(
            *ALL_YEARS, diagnoses=CARDIAC.stay_prefixes, columns=STAY_PRESET
        ),
        "claims": ClaimExtract(
            *ALL_YEARS, diagnoses=CARDIAC.claim_codes, columns=CLAIM_PRESET
        ),
    }
    sources = data_dir
    if not isinstance(data_dir, Mapping):
        sources = {
            name: CatalogTable(register_table(spark, data_dir, name))
            for name in extracts
        }
    requests = read_table(spark, data_dir, "study_requests")
    return refresh_study(
        _build_study(sources, extracts), requests, Store(spark, output_dir)
    )


def _build_study(
    data_dir: TableSources, extracts: Mapping[str, Extract]
) -> list[NamedExtract]:
    return [
        NamedExtract(name, resolve_source(data_dir, extract.dataset.name), extract)
        for name, extract in extracts.items()
    ]


def _run(spark: SparkSession, data_dir: TableSources, extract: Extract) -> DataFrame:
    return extract_from(spark, resolve_source(data_dir, extract.dataset.name), extract)


def _inspect_pilot_extracts(
    spark: SparkSession,
    data_dir: TableSources,
    inspect_fn: Callable[[DataFrame, Extract], DataFrame],
) -> DataFrame:
    dfs = [
        inspect_fn(_run(spark, data_dir, extract), extract)
        for extract in PILOT_STUDY.values()
    ]
    return reduce(DataFrame.unionByName, dfs)
