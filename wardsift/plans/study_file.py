"""Load study configuration from TOML, so that new studies require no code changes."""

from __future__ import annotations

import os
import tomllib
from pathlib import Path
from string import Template
from typing import Any

from wardsift.plans.extract import ClaimExtract, StayExtract
from wardsift.plans.study import NamedExtract
from wardsift.sources.tables import CatalogTable, ParquetFiles, Source
from wardsift.sources.warehouse import WarehouseView

_EXTRACT_TYPES = {
    extract_cls.dataset.name: extract_cls for extract_cls in (StayExtract, ClaimExtract)
}


def read_study(path: str | Path) -> list[NamedExtract]:
    """Parse a study file into one extract per section, named after the section.

    Each section specifies ``dataset``, ``source`` and the arguments of that dataset's extract.
    ``columns = "preset"`` selects the standard columns. An invalid config raises ``ValueError``.
    """
    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    study = []
    for name, config in sections.items():
        try:
            study.append(_parse_named_extract(name, **config))
        except (TypeError, ValueError) as error:
            raise ValueError(f"[{name}] in {path}: {error}") from error
    return study


def read_sources(path: str | Path) -> dict[str, Source]:
    """Load table sources for the predefined jobs from a TOML file with one section per table."""
    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    try:
        return {name: _parse_source(config) for name, config in sections.items()}
    except (TypeError, ValueError) as error:
        raise ValueError(f"{path}: {error}") from error


def _parse_named_extract(
    name: str, dataset: str, source: Any, **arguments: Any
) -> NamedExtract:
    if dataset not in _EXTRACT_TYPES:
        raise ValueError(
            f"dataset must be one of {list(_EXTRACT_TYPES)}, got {dataset!r}"
        )
    extract_cls = _EXTRACT_TYPES[dataset]
    if arguments.get("columns") == "preset":
        arguments["columns"] = extract_cls.dataset.preset
    return NamedExtract(name, _parse_source(source), extract_cls(**arguments))


def _parse_source(config: Any) -> Source:
    match config:
        case {"parquet": str(path)}:
            return ParquetFiles(path)
        case {"table": str(name)}:
            return CatalogTable(name)
        case {"url": str()}:
            options = {
                key: _expand_env_vars(value)
                for key, value in config.get("options", {}).items()
            }
            return WarehouseView(**config | {"options": options})
    raise ValueError("source needs one of the keys parquet, table or url")


def _expand_env_vars(value: Any) -> str:
    """Expand ``$NAME`` environment variables, which keeps passwords out of study files."""
    try:
        return Template(str(value)).substitute(os.environ)
    except KeyError as name:
        raise ValueError(f"the environment variable {name} is not set") from None
