"""Phenotype model that predicts a hospital-confirmed disease from physician claims alone."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.cohorts.selection import with_case_flag
from wardsift.functions.ages import service_age
from wardsift.functions.codes import code_prefix
from wardsift.functions.records import is_valid_patient
from wardsift.layout import CLAIM_SLOTS, CLAIMS, PATIENT
from wardsift.models.features import scaled_age
from wardsift.models.logistic import build_logistic_regression
from wardsift.operators.records import deduplicate_records
from wardsift.plans.definitions import Disease
from wardsift.sources.scratch import materialize

# Select categories whose case count is at least four standard deviations from the expected count.
_MIN_CHI_SQUARE = 16.0


def predict_case_probabilities(
    stays: DataFrame, claims: DataFrame, disease: Disease, n_folds: int = 3
) -> DataFrame:
    """Return ``is_case`` and its out-of-fold probability for each patient with a claim.

    The predictors are age, claim count and the diagnosis categories selected by a chi-square
    test. Patients are assigned to folds by key hash. To avoid label leakage, feature selection
    and training for each fold use only the other folds.
    """
    fold = F.col("fold")
    profiles = _build_claim_profiles(claims).withColumn(
        "fold", F.pmod(F.xxhash64(PATIENT), F.lit(n_folds))
    )
    patients = materialize(with_case_flag(profiles, stays, disease))
    counts = materialize(_category_counts(patients))

    @inheritable_thread_target(claims.sparkSession)
    def fit_fold(held_out_fold: int) -> Column:
        categories = _select_predictive_categories(counts.filter(fold != held_out_fold))
        training = patients.filter(fold != held_out_fold)
        return F.when(
            fold == held_out_fold, _fit_probability_expr(training, categories)
        )

    with ThreadPoolExecutor(n_folds) as pool:
        probability = F.coalesce(*pool.map(fit_fold, range(n_folds)))
    return patients.select(PATIENT, "is_case", probability.alias("case_probability"))


def _fit_probability_expr(training: DataFrame, categories: list[str]) -> Column:
    """Fit a logistic model and return its probability expression, or 0.5 if ``training`` is empty."""
    if training.isEmpty():
        return F.lit(0.5)
    model = build_logistic_regression().fit(_build_examples(training, categories))
    age_coef, log_claims_coef, *category_coefs = model.coefficients.toArray().tolist()
    log_odds = (
        model.intercept
        + age_coef * F.col("age")
        + log_claims_coef * F.col("log_claims")
    )
    if categories:
        coef_by_category = F.map_from_arrays(F.lit(categories), F.lit(category_coefs))
        log_odds = F.aggregate(
            "categories",
            log_odds,
            lambda acc, category: acc + F.zeroifnull(coef_by_category[category]),
        )
    return 1 / (1 + F.exp(-log_odds))


def _build_examples(patients: DataFrame, categories: list[str]) -> DataFrame:
    """Add ``label`` and a sparse ``features`` vector to each patient row."""
    input_cols = ["age", "log_claims"]
    if categories:
        vectorizer = CountVectorizerModel.from_vocabulary(
            categories, "categories", "category_flags"
        )
        patients = vectorizer.transform(patients)
        input_cols = [*input_cols, "category_flags"]
    examples = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        patients
    )
    return examples.withColumn("label", F.col("is_case").cast("double"))


def _build_claim_profiles(claims: DataFrame) -> DataFrame:
    """Aggregate each patient's three-character diagnosis categories, scaled age and log claim count."""
    age = scaled_age(service_age()).alias("age")
    unique_claims = deduplicate_records(
        claims.filter(is_valid_patient()), CLAIMS, age, *CLAIM_SLOTS
    )
    claim_codes = unique_claims.select(
        PATIENT, "age", F.explode(F.array(*CLAIM_SLOTS)).alias("code")
    )
    return claim_codes.groupBy(PATIENT).agg(
        F.collect_set(code_prefix("code")).alias("categories"),
        F.max("age").alias("age"),
        F.ln(F.count("*") / len(CLAIM_SLOTS)).alias("log_claims"),
    )


def _category_counts(patients: DataFrame) -> DataFrame:
    """Count patients and cases by fold and category. The null category holds the fold totals."""
    category = F.explode(F.concat("categories", F.array(F.lit(None))))
    return (
        patients.withColumn("category", category)
        .groupBy("fold", "category")
        .agg(F.count("*").alias("patients"), F.count_if("is_case").alias("cases"))
    )


def _select_predictive_categories(counts: DataFrame) -> list[str]:
    n_patients = F.sum("patients")
    n_cases = F.sum("cases")
    (prevalence,) = (
        counts.filter(F.isnull("category")).agg(n_cases / n_patients).first()
    )
    if prevalence in (None, 0, 1):
        return []
    chi_square = (n_cases - prevalence * n_patients) ** 2 / (
        prevalence * (1 - prevalence) * n_patients
    )
    scored = counts.groupBy("category").agg(chi_square.alias("chi_square"))
    selected = scored.filter(F.col("chi_square") >= _MIN_CHI_SQUARE)
    return sorted(row.category for row in selected.collect())
