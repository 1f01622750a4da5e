"""Frequent itemset and sequential pattern mining over diagnosis categories.

Both searches are level-wise and extend only frequent patterns (Apriori). The minimum support
bounds the number of frequent patterns regardless of data size, and a fixed maximum length
prevents a combinatorial explosion on stays with many diagnoses.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.codes import code_prefix, non_null_codes
from wardsift.functions.records import is_dated_record, is_valid_patient
from wardsift.layout import DIAGNOSIS_SLOTS, PATIENT, STAYS
from wardsift.operators.joins import adaptive_join, tiled_join
from wardsift.operators.records import deduplicate_records
from wardsift.sources.scratch import materialize

MIN_SUPPORT = Fraction("0.002")


def mine_diagnosis_sets(
    stays: DataFrame,
    max_size: int = 4,
    min_stays: int = 5,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Return frequent itemsets of two or more categories, with their stay counts and lift."""
    categories = F.array_distinct(
        non_null_codes([code_prefix(slot) for slot in DIAGNOSIS_SLOTS])
    )
    unique_stays = deduplicate_records(
        stays.filter(is_valid_patient()),
        STAYS,
        F.sort_array(categories).alias("remaining"),
    )
    baskets = materialize(
        unique_stays.groupBy("remaining").agg(F.count("*").alias("stays"))
    )
    (total_stays,) = baskets.agg(F.zeroifnull(F.sum("stays"))).first()
    is_frequent = F.col("stay_count") >= max(
        min_stays, math.ceil(min_support * total_stays)
    )
    stay_count = F.sum("stays").alias("stay_count")

    by_item = baskets.select(F.explode("remaining").alias("item"), "stays").groupBy(
        "item"
    )
    support = (F.col("stay_count") / total_stays).alias("share")
    frequent_items = materialize(
        by_item.agg(stay_count).filter(is_frequent).select("item", support)
    )

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        """Extend each itemset occurrence, emitting a row per later frequent category in its basket."""
        candidates = occurrences.select(
            "*", F.posexplode("remaining").alias("pos", "item")
        )
        return adaptive_join(candidates, frequent_items, ["item"]).select(
            F.array_append("categories", F.col("item")).alias("categories"),
            F.slice("remaining", F.col("pos") + 2, len(DIAGNOSIS_SLOTS)).alias(
                "remaining"
            ),
            (F.col("chance") * F.col("share")).alias("chance"),
            "stays",
        )

    empty_itemset = {
        "categories": F.array().cast("array<string>"),
        "chance": F.lit(1.0),
    }
    occurrences = extend_itemsets(baskets.withColumns(empty_itemset))
    lift = (F.sum("stays") / total_stays / F.max("chance")).alias("lift")
    levels = []
    for _ in range(2, max_size + 1):
        occurrences = extend_itemsets(occurrences)
        itemset_stats = occurrences.groupBy("categories").agg(stay_count, lift)
        levels.append(materialize(itemset_stats.filter(is_frequent)))
        occurrences = adaptive_join(occurrences, levels[-1], ["categories"], "semi")
    return reduce(DataFrame.unionByName, levels)


def mine_care_pathways(
    stays: DataFrame,
    max_steps: int = 3,
    min_patients: int = 3,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Return frequent sequences of two or more main diagnosis categories.

    Admission dates must be strictly increasing along a sequence. Histories hold one row per
    patient and category, with its admission dates. Greedily matching each step to its earliest
    date is enough to decide whether a patient follows a pathway, so the work per patient is
    bounded by the number of frequent patterns and does not grow with their number of stays.
    """
    category = code_prefix("diag_code_1").alias("category")
    admissions = (
        stays.filter(is_dated_record(STAYS))
        .select(PATIENT, category, "admission_date")
        .dropna()
    )
    admission_dates = F.sort_array(F.collect_set("admission_date")).alias("days")
    histories = materialize(
        admissions.groupBy(PATIENT, "category").agg(admission_dates)
    )
    total_patients = histories.select(PATIENT).distinct().count()

    def find_frequent_patterns(df: DataFrame, pattern_col: str) -> DataFrame:
        pattern_counts = df.groupBy(pattern_col).agg(
            F.count("*").alias("patient_count")
        )
        min_count = max(min_patients, math.ceil(min_support * total_patients))
        return materialize(pattern_counts.filter(F.col("patient_count") >= min_count))

    histories = adaptive_join(
        histories, find_frequent_patterns(histories, "category"), ["category"], "semi"
    )
    prefixes = histories.select(
        PATIENT, F.array("category").alias("pathway"), F.array_min("days").alias("day")
    )
    candidates = tiled_join(
        prefixes, histories, PATIENT, spread_by="category", tile_rows=32
    )
    levels = []
    for _ in range(2, max_steps + 1):
        prefixes = candidates.filter(F.element_at("days", -1) > F.col("day")).select(
            PATIENT,
            F.array_append("pathway", F.col("category")).alias("pathway"),
            F.array_min(F.filter("days", lambda day: day > F.col("day"))).alias("day"),
        )
        levels.append(find_frequent_patterns(prefixes, "pathway"))
        extensions = adaptive_join(
            prefixes, _generate_candidate_extensions(levels[-1]), ["pathway"]
        )
        candidates = extensions.join(histories, [PATIENT, "category"])
    return reduce(DataFrame.unionByName, levels)


def _generate_candidate_extensions(frequent_pathways: DataFrame) -> DataFrame:
    """Return the candidate next categories for each pathway.

    An extended pathway qualifies only if it is frequent with its first step removed.
    """
    overlap_length = F.size("pathway") - 1
    heads = frequent_pathways.select(
        "pathway", F.slice("pathway", 2, overlap_length).alias("overlap")
    )
    tails = frequent_pathways.select(
        F.slice("pathway", 1, overlap_length).alias("overlap"),
        F.element_at("pathway", -1).alias("category"),
    )
    return heads.join(tails, "overlap").drop("overlap")
