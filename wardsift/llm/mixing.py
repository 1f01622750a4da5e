"""Corpus sampling that matches target token proportions across several dimensions at once.

Documents are aggregated into cells, one per combination of dimension values (e.g. source, language
and topic). Iterative proportional fitting (raking) then scales the cells' sampling rates to each
dimension's targets in turn, until all are met. Of all rates that meet the targets, these distort
the corpus least. The implementation uses only DataFrame expressions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.llm.documents import enrich_from_lookup, uniform_hash, unique_column_name
from wardsift.sources.scratch import materialize

log = logging.getLogger(__name__)

# Either a weight per value (unlisted values get zero), or an exponent applied to the observed
# proportions: 1 preserves them and 0 makes them uniform.
Target = Mapping[str | None, float] | float

_SWEEPS_PER_JOB = 6
_MAX_JOBS = 30
_TOLERANCE = 1e-5
# Cap the scale factor to prevent overflow when a group can never reach its target.
_MAX_SCALE_FACTOR = 1e9
# Rake up to this many cells in a single partition to avoid a shuffle per step.
_CELLS_PER_TASK = 200_000


@dataclass(frozen=True)
class MixtureConfig:
    """Target token proportions by column, for a sample of ``budget`` times the corpus's tokens.

    No document is sampled more than ``max_copies`` times. If a group is too small for its target,
    all its documents are sampled at that cap and the remainder is distributed by weight among the
    dimension's other groups. If all weighted groups are too small, the sample is under budget.
    """

    targets: Mapping[str, Target]
    budget: float = 0.5
    max_copies: int = 1

    def __post_init__(self) -> None:
        if not self.targets or not 0 < self.budget <= self.max_copies:
            raise ValueError(
                "a mixture needs targets and a budget above 0 and up to max_copies"
            )
        explicit_weights = [
            target.values()
            for target in self.targets.values()
            if isinstance(target, Mapping)
        ]
        if any(min(weights, default=-1) < 0 for weights in explicit_weights):
            raise ValueError("target weights must be given and must not be negative")

    def cell(self) -> Column:
        """Return a document's cell key: a struct of its dimension values."""
        return F.struct(*self.targets)


def sample_mixture(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column, seed: int = 0
) -> DataFrame:
    """Return the sample: each row repeated as per ``with_copy_counts``, with columns unchanged."""
    rates = compute_sampling_rates(docs, mixture, tokens)
    copy_col = unique_column_name(docs, "copy")

    def explode_copies(cell: Column) -> dict[str, Column]:
        return {
            copy_col: F.explode(F.array_repeat(F.lit(0), _copy_count(cell.rate, seed)))
        }

    return enrich_from_lookup(docs, mixture.cell(), rates, explode_copies).drop(
        copy_col
    )


def with_copy_counts(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column, seed: int = 0
) -> DataFrame:
    """Add the cell's ``sampling_rate`` and the number of sampled ``copies`` to every row.

    Sampling uses a hash of ``seed`` and ``doc_id``, so it is deterministic, and rows with the same
    id (including null) get the same random value. Null is a distinct value in each dimension.
    A document with null or zero ``tokens`` adds nothing to its cell's total but is still sampled
    at the cell's rate. Long documents count in full, and empty input produces empty output.
    Extra columns pass through, but are overwritten by output columns of the same name.
    """
    return enrich_from_lookup(
        docs,
        mixture.cell(),
        compute_sampling_rates(docs, mixture, tokens),
        lambda cell: {
            "sampling_rate": cell.rate,
            "copies": _copy_count(cell.rate, seed),
        },
    )


def compute_sampling_rates(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column
) -> DataFrame:
    """Return each ``cell`` with its total ``tokens`` and ``rate`` (expected copies per document)."""
    total_tokens = F.zeroifnull(F.sum(tokens)).cast("double").alias("tokens")
    cells = materialize(docs.groupBy(mixture.cell().alias("cell")).agg(total_tokens))
    is_small = cells.count() <= _CELLS_PER_TASK

    def coalesce_if_small(cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if is_small else cells

    rate = F.least("scale", F.lit(float(mixture.max_copies)))
    cells = _with_target_tokens(coalesce_if_small(cells), mixture).withColumn(
        "scale", F.lit(float(mixture.budget))
    )
    scale_updates = [
        _update_scale_factor(i, dimension, rate)
        for i, dimension in enumerate(mixture.targets)
    ]
    for _ in range(_MAX_JOBS):
        cells = coalesce_if_small(cells)
        for _ in range(_SWEEPS_PER_JOB):
            cells = cells.withColumn("last_rate", rate)
            for scale in scale_updates:
                cells = cells.withColumn("scale", scale)
        cells = materialize(cells)
        if cells.filter(F.abs(rate - F.col("last_rate")) > _TOLERANCE * rate).isEmpty():
            break
    else:
        log.warning(
            "the sampling rates have not settled; the targets may contradict each other"
        )
    return cells.select("cell", "tokens", rate.alias("rate"))


def _group_total(value: Column, dimension: str) -> Column:
    return F.sum(value).over(Window.partitionBy(F.col("cell")[dimension]))


def _with_target_tokens(cells: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add ``goals``: the target token count of the cell's group in each dimension."""
    sizes = [_group_total(F.col("tokens"), dimension) for dimension in mixture.targets]
    weights = [
        _group_weight(target, F.col("cell")[dimension], F.col("sizes")[i])
        for i, (dimension, target) in enumerate(mixture.targets.items())
    ]
    cells = cells.withColumn("sizes", F.array(*sizes)).withColumn(
        "weights", F.array(*weights)
    )
    target_tokens = [
        F.col("weights")[i] * ratio
        for i, ratio in enumerate(_compute_tokens_per_weight(cells, mixture))
    ]
    return cells.select("cell", "tokens", F.array(*target_tokens).alias("goals"))


def _compute_tokens_per_weight(cells: DataFrame, mixture: MixtureConfig) -> list[float]:
    """Return the tokens per unit of weight that each dimension needs to reach the sample size.

    Uses water-filling: a saturated group contributes its full capacity, which raises the ratio for
    the others. All dimensions thus target the same total; otherwise raking would favour the last.
    """
    tokens, ratios = F.col("tokens"), [0.0] * len(mixture.targets)
    capacity = mixture.max_copies * tokens
    capacity_aggs = (
        F.sum(F.when(F.col("weights")[i] > 0, capacity)) for i in range(len(ratios))
    )
    corpus_tokens, *capacities = cells.agg(F.sum(tokens), *capacity_aggs).first()
    if not corpus_tokens:
        return ratios
    if not all(capacities):
        raise ValueError(
            "the targets of some dimension give weight to no value of the corpus"
        )
    target_total = min(mixture.budget * corpus_tokens, *capacities)

    def update_ratio(dim_idx: int, ratio: float) -> Column:
        size = F.col("sizes")[dim_idx]
        weight = F.col("weights")[dim_idx]
        is_saturated = weight * ratio > mixture.max_copies * size
        remaining_tokens = target_total - F.zeroifnull(
            F.sum(F.when(is_saturated, capacity))
        )
        # Weight each cell by its fraction of the group so that each group is counted once.
        remaining_weight = F.sum(
            F.when(~is_saturated, weight * F.try_divide(tokens, size))
        )
        return F.greatest(
            F.try_divide(remaining_tokens, remaining_weight), F.lit(ratio)
        )

    while True:
        prev_ratios, ratios = ratios, list(
            cells.agg(*starmap(update_ratio, enumerate(ratios))).first()
        )
        if all(new <= old * (1 + _TOLERANCE) for old, new in zip(prev_ratios, ratios)):
            return ratios


def _group_weight(target: Target, value: Column, size: Column) -> Column:
    if not isinstance(target, Mapping):
        return F.pow(size, float(target))
    cases = (
        F.when(value.eqNullSafe(key), float(weight)) for key, weight in target.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def _update_scale_factor(dim_idx: int, dimension: str, rate: Column) -> Column:
    """Return a cell's scale factor after one raking step towards its group's target."""
    tokens = F.col("tokens") * rate
    scale = F.col("scale")
    sampled_tokens = _group_total(tokens, dimension)
    shortfall = F.col("goals")[dim_idx] - sampled_tokens
    # Cells capped at max_copies cannot grow, so uncapped cells must cover the whole shortfall.
    uncapped_tokens = _group_total(F.when(scale == rate, tokens), dimension)
    relative_change = F.try_divide(
        shortfall, F.when(shortfall > 0, uncapped_tokens).otherwise(sampled_tokens)
    )
    return F.least(
        scale * (1 + F.zeroifnull(relative_change)), F.lit(_MAX_SCALE_FACTOR)
    )


def _copy_count(rate: Column, seed: int) -> Column:
    return F.floor(rate + uniform_hash(F.lit(seed), "doc_id")).cast("int")
