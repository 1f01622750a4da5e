"""Test word and token metrics against a Python reference, and the bands derived from them."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_sentence, split_words
from wardsift.llm.fertility import apply_fertility_rules
from wardsift.llm.jobs import fertility_rules
from wardsift.sources.tables import read_table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
TO_CYRILLIC = str.maketrans("abdeiklmnoprstuvw", "абдеиклмнопрстувш")


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 5 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_handle_edge_case_texts_null_ids_and_duplicate_rows(spark):
    boundary_texts = [
        f"a b c d e {generate_sentence(1, size)} a b c d e" for size in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a <b>\n\na <b>\n \n \na <b>\r\na <b>",
        generate_sentence(2, 9),
    ]
    texts += [generate_sentence(2, 10), generate_sentence(3, 120_000), "twice"]
    rows = [*enumerate(texts), (len(texts) - 1, "twice"), (None, None, None, None)]
    actual = apply_fertility_rules(
        documents(spark, rows, ["kept", "script", "n_words"])
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)

    model_path = str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for row in actual:
        text = texts[row.doc_id or 0]
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_base_counts(text)
        token_counts = Counter(
            token for ids in tokenizer.encode(split_words(text)) for token in ids
        )
        shares = {
            token: count / token_counts.total() for token, count in token_counts.items()
        }
        assert row.n_tokens == token_counts.total()
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in shares.values())
        )
        byte_share = sum(
            share for token, share in shares.items() if tokenizer.is_byte(token)
        )
        assert row.byte_fallback_share == pytest.approx(byte_share)
        assert not (row.kept and row.base_failed)


def test_applies_bands_per_script(spark):
    rng = random.Random(5)
    latin = [(generate_sentence(i, 150), "en") for i in range(30)] + [
        (generate_sentence(30, 150), None)
    ]
    cyrillic = [
        (generate_sentence(i, 150).translate(TO_CYRILLIC), "ru") for i in range(30)
    ]
    # Deliberately corrupted synthetic texts, keyed by the metric each should fail.
    corrupted = {
        "chars_per_token": " ".join(f"a{rng.getrandbits(40):x}" for _ in range(150)),
        "byte_fallback_share": generate_sentence(40, 150).replace("a", ""),
        "token_entropy": " ".join(
            "".join(rng.choices(["ba", "de"], k=4)) for _ in range(150)
        ),
    }
    texts = [*latin, *cyrillic, *((text, "rare") for text in corrupted.values())]
    docs = documents(spark, [(i, *fields) for i, fields in enumerate(texts)])
    rows = apply_fertility_rules(docs).sort("doc_id").collect()
    assert [row.kept for row in rows] == [True] * 61 + [False] * 3
    assert [row.script for row in rows[30:32]] == ["latin", "cyrillic"]
    assert all(reason in row.outside_bands for reason, row in zip(corrupted, rows[61:]))


def test_empty_input_returns_no_rows(spark):
    assert apply_fertility_rules(documents(spark, [])).collect() == []


def test_job_computes_exact_counts_and_keeps_high_quality_documents(spark, sample_dir):
    texts = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    result_df = fertility_rules(spark, sample_dir).join(texts, "doc_id", "full")
    rows = result_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == compute_base_counts(row.text)
        for row in rows
    )
    high_quality, low_quality = (
        [row.kept for row in rows if row.quality == label] for label in (1, 0)
    )
    assert sum(high_quality) >= 0.97 * len(high_quality) and sum(
        low_quality
    ) <= 0.15 * len(low_quality)
