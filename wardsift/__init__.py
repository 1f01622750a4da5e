"""Build study extracts and cohorts from hospital stays and physician claims with Apache Spark."""

from wardsift.layout import CLAIM_PRESET, STAY_PRESET
from wardsift.plans.extract import (
    ClaimExtract,
    StayExtract,
    extract_claims,
    extract_stays,
)
from wardsift.plans.study import NamedExtract, extract_from, run_study
from wardsift.session import build_session
from wardsift.sources.keyed import KeyedTable
from wardsift.sources.store import Store
from wardsift.sources.tables import CatalogTable, ParquetFiles
from wardsift.sources.warehouse import WarehouseView

__all__ = [
    "CLAIM_PRESET",
    "STAY_PRESET",
    "CatalogTable",
    "ClaimExtract",
    "KeyedTable",
    "NamedExtract",
    "ParquetFiles",
    "StayExtract",
    "Store",
    "WarehouseView",
    "build_session",
    "extract_claims",
    "extract_from",
    "extract_stays",
    "run_study",
]
