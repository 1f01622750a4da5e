"""Broadcast the vocabulary files of public tokenizers to executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_MAX_BYTES = 64 << 20


def broadcast_vocabulary(spark: SparkSession, vocab_file: str) -> Broadcast[bytes]:
    """Broadcast a local file's contents, resolving relative paths against ``$TOKENIZER_DIR``."""
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), vocab_file)
    if not path.is_file():
        raise FileNotFoundError(
            f"no vocabulary {path}: give its full path or set {TOKENIZER_DIR_ENV_VAR}"
        )
    if path.stat().st_size > _MAX_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return spark.sparkContext.broadcast(path.read_bytes())
