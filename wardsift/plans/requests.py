"""Process a table of extract requests in one pass over the records.

Requests remain a DataFrame throughout. An equi-join on a month key pairs each record with the
requests whose date window covers its month, and the remaining predicates filter the joined rows.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.ages import AGE_PATTERN, service_age
from wardsift.functions.codes import (
    non_null_codes,
    literal_prefix,
    matches_prefix,
    stored_diagnosis,
    stored_intervention,
)
from wardsift.functions.dates import parse_date_strict, month_index
from wardsift.functions.logic import all_of, any_of, first_failed_check
from wardsift.functions.records import MONEY_TOTAL_TYPE, sum_money, is_valid_patient
from wardsift.layout import (
    CLAIM_SLOTS,
    CLAIMS,
    DIAGNOSIS_SLOTS,
    INTERVENTION_SLOTS,
    PATIENT,
    STAYS,
    Dataset,
)
from wardsift.operators.records import compute_checksums
from wardsift.sources.store import Store
from wardsift.sources.tables import require_columns

_CODE_COLUMNS = {STAYS: ("icd_codes", "cci_codes"), CLAIMS: ("diag_codes",)}
_AGE_FILTER_PATTERN = rf"\A({AGE_PATTERN})(?:,({AGE_PATTERN})|\+)\z"

# Months are bucketed into this many join keys to cap each request's fan-out for any window length.
_MONTH_KEYS = 60
# Join key for stays with separation before admission, which can match a window with neither date.
_INVERTED_KEY = _MONTH_KEYS
# Each request adds a partition directory to the table manifest, which must fit on the driver.
_MAX_REQUESTS = 100_000


def require_request_columns(
    records: DataFrame, requests: DataFrame, dataset: Dataset
) -> None:
    """Raise if the records or requests are missing a required column."""
    require_columns(records, dataset.preset, dataset.name)
    request_columns = ["request_id", "dataset", "start_date", "end_date", "age_filter"]
    require_columns(
        requests, [*request_columns, *_CODE_COLUMNS[dataset]], "the requests"
    )


def validate_requests(requests: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a dataset's requests and add a ``rejection`` reason, which is null for valid ones."""
    code_columns = _CODE_COLUMNS[dataset]
    parsed_df = requests.filter(F.col("dataset") == dataset.name).withColumns(
        {
            "first_day": parse_date_strict("start_date"),
            "last_day": parse_date_strict("end_date"),
            "min_age": F.regexp_extract("age_filter", _AGE_FILTER_PATTERN, 1).try_cast(
                "double"
            ),
            "max_age": F.regexp_extract("age_filter", _AGE_FILTER_PATTERN, 2).try_cast(
                "double"
            ),
            **{name: F.coalesce(name, F.array()) for name in code_columns},
        }
    )
    checks = {
        "unreadable_start_date": F.isnotnull("first_day"),
        "unreadable_end_date": F.isnotnull("last_day"),
        "malformed_age_band": F.isnull("age_filter") | F.isnotnull("min_age"),
        "null_code": F.forall(F.concat(*code_columns), F.isnotnull),
    }
    return parsed_df.withColumn("rejection", first_failed_check(checks))


def match_stays(stays: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each row of ``stays`` once per matching accepted request, with ``request_id``."""
    requests = accepted.withColumns(
        {
            "month_key": F.explode(_window_keys(STAYS)),
            "diagnoses": _parse_prefixes("icd_codes", stored_diagnosis),
            "interventions": _parse_prefixes("cci_codes", stored_intervention),
        }
    )
    admission_date = F.col("admission_date")
    separation_date = F.col("separation_date")
    conditions = [
        admission_date >= F.col("first_day"),
        separation_date <= F.col("last_day"),
        _in_age_band(F.col("age_year")),
        (F.size("icd_codes") + F.size("cci_codes") == 0)
        | _starts_with_any(F.col("stored_diagnoses"), F.col("diagnoses"))
        | _starts_with_any(F.col("stored_interventions"), F.col("interventions")),
    ]
    keyed_df = stays.filter(is_valid_patient()).withColumns(
        {
            "month_key": _month_key(STAYS),
            "stored_diagnoses": non_null_codes(DIAGNOSIS_SLOTS),
            "stored_interventions": non_null_codes(INTERVENTION_SLOTS),
        }
    )
    joined_df = keyed_df.join(requests, "month_key")
    return joined_df.filter(all_of(conditions)).select("request_id", *stays.columns)


def match_claims(claims: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each row of ``claims`` once per matching accepted request, with ``request_id``."""
    requests = accepted.withColumn("month_key", F.explode(_window_keys(CLAIMS)))
    service_date = F.col("serv_dt")
    conditions = [
        service_date.between(F.col("first_day"), F.col("last_day")),
        _in_age_band(service_age()),
        (F.size("diag_codes") == 0)
        | any_of(F.array_contains("diag_codes", F.col(slot)) for slot in CLAIM_SLOTS),
    ]
    keyed_df = claims.filter(is_valid_patient()).withColumn(
        "month_key", _month_key(CLAIMS)
    )
    joined_df = keyed_df.join(requests, "month_key")
    return joined_df.filter(all_of(conditions)).select("request_id", *claims.columns)


def serve_requests(
    records: DataFrame,
    requests: DataFrame,
    dataset: Dataset,
    store: Store,
    requests_per_pass: int = 200,
) -> DataFrame:
    """Store an extract for each accepted request and return all their rows, with ``request_id``.

    ``requested_<dataset>`` has one partition per accepted request, with the preset columns.
    ``rejected_<dataset>_requests`` contains the rejected requests and their rejection reasons.

    Reruns skip completed requests unless their arguments or the records in their months changed,
    and remove the extracts of rejected and withdrawn requests. Batches are written to a draft
    table, which is resumed after a restart and published only once it is complete.
    """
    require_request_columns(records, requests, dataset)
    match_fn = match_stays if dataset is STAYS else match_claims
    records = records.select(*dataset.preset)
    table_name = f"requested_{dataset.name}"

    validated = validate_requests(requests, dataset)
    rejected = validated.filter(F.isnotnull("rejection")).select(
        *requests.columns, "rejection"
    )
    store.write(f"rejected_{dataset.name}_requests", rejected)
    accepted = validated.filter(F.isnull("rejection"))

    draft_store = store.drafts()
    fingerprints = _compute_fingerprints(records, accepted, dataset)
    stored_fingerprints = draft_store.notes(table_name).get("finished", {})
    completed = dict(stored_fingerprints.items() & fingerprints.items())
    if completed != stored_fingerprints or not draft_store.version(table_name):
        empty_df = records.limit(0).select(
            F.lit(None).cast("bigint").alias("request_id"), "*"
        )
        stale_ids = stored_fingerprints.keys() - completed.keys()
        draft_store.append(
            table_name,
            empty_df,
            "request_id",
            {"finished": completed},
            replacing=stale_ids,
        )

    for batch_ids in batched(
        sorted(fingerprints.keys() - completed.keys(), key=int), requests_per_pass
    ):
        completed |= {request_id: fingerprints[request_id] for request_id in batch_ids}
        # The batch size is bounded, so broadcast the requests to avoid shuffling the records.
        batch_df = F.broadcast(
            accepted.filter(F.col("request_id").isin(*map(int, batch_ids)))
        )
        draft_store.append(
            table_name,
            match_fn(records, batch_df),
            "request_id",
            {"finished": completed},
        )
    store.publish_draft(table_name)
    return store.read(table_name)


def claim_request_report(requests: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return one row per claim request with its status and, if accepted, its extract totals."""
    totals_df = extracts.groupBy("request_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(PATIENT).alias("patient_count"),
        sum_money().alias("expd_total"),
    )
    is_accepted = F.isnull("rejection")
    return (
        validate_requests(requests, CLAIMS)
        .join(totals_df, "request_id", "left")
        .select(
            "request_id",
            is_accepted.alias("accepted"),
            F.when(is_accepted, F.zeroifnull("row_count")).alias("row_count"),
            F.when(is_accepted, F.zeroifnull("patient_count")).alias("patient_count"),
            F.when(is_accepted, F.zeroifnull("expd_total"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("expd_total"),
        )
    )


def _compute_fingerprints(
    records: DataFrame, accepted: DataFrame, dataset: Dataset
) -> dict[str, str]:
    """Map each request ID to a hash of its arguments and all of its candidate records."""
    checksums = compute_checksums(
        records.filter(is_valid_patient()), _month_key(dataset)
    )
    checksum_array = F.lit([checksums.get(key, "") for key in range(_INVERTED_KEY + 1)])
    window_checksums = F.transform(
        _window_keys(dataset), lambda key: checksum_array[key]
    )
    hash_input = F.struct(
        "start_date",
        "end_date",
        "age_filter",
        *_CODE_COLUMNS[dataset],
        window_checksums,
    )
    fingerprints_df = accepted.select(
        F.col("request_id").cast("string"), F.md5(F.to_json(hash_input))
    )
    rows = fingerprints_df.take(_MAX_REQUESTS + 1)
    if len(rows) > _MAX_REQUESTS:
        raise ValueError(
            f"one store takes at most {_MAX_REQUESTS} requests per dataset"
        )
    return dict(rows)


def _month_key(dataset: Dataset) -> Column:
    event_date = F.col(dataset.event_date)
    key = F.pmod(month_index(event_date), F.lit(_MONTH_KEYS))
    if dataset is STAYS:
        return F.when(F.col("separation_date") < event_date, _INVERTED_KEY).otherwise(
            key
        )
    return key


def _window_keys(dataset: Dataset) -> Column:
    first_month = month_index("first_day")
    last_month = F.least(
        F.greatest(month_index("last_day"), first_month), first_month + _MONTH_KEYS - 1
    )
    keys = F.transform(
        F.sequence(first_month, last_month),
        lambda month: F.pmod(month, F.lit(_MONTH_KEYS)),
    )
    return F.array_append(keys, _INVERTED_KEY) if dataset is STAYS else keys


def _in_age_band(age: Column) -> Column:
    within_max_age = F.isnull("max_age") | (age <= F.col("max_age"))
    return F.isnull("min_age") | ((age >= F.col("min_age")) & within_max_age)


def _parse_prefixes(code_column: str, normalize: Callable[[Column], Column]) -> Column:
    """Normalize a request's prefixes into literals, their lengths, and wildcard patterns."""
    prefixes = F.transform(code_column, normalize)
    literals = F.filter(prefixes, lambda prefix: literal_prefix(prefix) == prefix)
    lengths = F.array_distinct(F.transform(literals, F.length))
    prefix_struct = F.struct(literals, lengths, F.array_except(prefixes, literals))
    return prefix_struct.cast(
        "struct<plain: array<string>, lengths: array<int>, patterns: array<string>>"
    )


def _starts_with_any(codes: Column, prefixes: Column) -> Column:
    def truncate_codes(length: Column) -> Column:
        return F.transform(codes, lambda code: F.left(code, length))

    def matches_pattern(pattern: Column) -> Column:
        # Non-constant patterns are compiled on every evaluation, so check the literal prefix first.
        prefix = literal_prefix(pattern)
        return F.exists(
            codes, lambda code: code.startswith(prefix) & matches_prefix(code, pattern)
        )

    code_prefixes = F.flatten(F.transform(prefixes["lengths"], truncate_codes))
    has_literal_match = F.arrays_overlap(code_prefixes, prefixes["plain"])
    return has_literal_match | F.exists(prefixes["patterns"], matches_pattern)
