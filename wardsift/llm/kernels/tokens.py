"""Tokenising a batch by encoding each of its distinct words only once."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardsift.llm.kernels.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_runs,
    segment_sums,
)
from wardsift.llm.kernels.words import (
    match_bytes,
    to_binary_array,
    iter_text_slices,
    to_utf8_buffers,
)

# Splits texts into UTF-8 parts, and gives the offsets that cut these into texts again.
SplitFn = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# The larger a batch of text, the smaller the share of its words that are distinct.
TOKENISE_BYTES = 20 << 20

_TOKEN_LISTS = pa.list_(pa.uint32())
_JOINED_BYTES = 1 << 10
# The first bytes of all control and white space characters of Unicode.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Chunk(NamedTuple):
    """Some ``rows`` of a batch: the numbers of their parts, and the offsets that cut them up."""

    rows: slice
    parts: pa.Array
    offsets: np.ndarray

    def tokens(self, spellings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The texts' tokens laid end to end, and how many each has."""
        spelled = spellings.take(self.parts)
        return spelled.flatten().to_numpy(), segment_sums(
            spelled.value_lengths().to_numpy(), self.offsets
        )


def dictionary_encode_parts(
    texts: pa.Array, split: SplitFn
) -> tuple[pa.Array, list[Chunk]]:
    """The distinct parts of one or more texts, and the texts in terms of them.

    Most repeats are found within small chunks, whose hash tables stay in the processor's cache.
    """
    slices, numbered, offsets = list(iter_text_slices(texts)), [], []
    for rows in slices:
        parts, cuts = split(texts[rows])
        numbered.append(parts.dictionary_encode())
        offsets.append(cuts)
    numbered = pa.chunked_array(numbered).unify_dictionaries().chunks
    # Arrow would otherwise keep the memory of its hash tables for the worker's next task.
    pa.default_memory_pool().release_unused()
    chunks = map(Chunk, slices, (own.indices for own in numbered), offsets)
    return numbered[0].dictionary.cast(pa.large_string()), list(chunks)


def tokenize_parts(
    parts: pa.Array, encode: Callable[[list[str]], Iterable[list[int]]]
) -> pa.ListArray:
    """The tokens of each part, holding only a few as Python objects at a time."""
    blocks = (
        list(encode(parts[some].to_pylist()))
        for some in iter_text_slices(parts, 1 << 14)
    )
    arrays = [pa.array(block, _TOKEN_LISTS) for block in blocks]
    return pa.chunked_array(arrays, _TOKEN_LISTS).combine_chunks()


class TextEncoder:
    """Gives exactly the ids of a ``tokenizers`` definition, without adding special tokens."""

    def __init__(self, definition: bytes) -> None:
        # A task has one core, on which the library's own threads would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = _bytes_per_token(json.loads(definition))
        # White space before an added token counts as the end of a text, not as leading a word.
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.no_word = _WHITESPACE_LEAD_BYTES + b"".join(
            token.content.encode()[:1] for token in added
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For consecutive slices of the texts, their ids laid end to end and how many each has."""
        if self.token_bytes is None:
            distinct, chunks = dictionary_encode_parts(texts, _split_per_text)
            spellings = tokenize_parts(distinct, self._encode)
        else:
            split = partial(_split_at_token_boundaries, no_word=self.no_word)
            distinct, chunks = dictionary_encode_parts(texts, split)
            spellings = self._spell_joined(distinct)
        for chunk in chunks:
            yield chunk.rows, *chunk.tokens(spellings)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _spell_joined(self, parts: pa.Array) -> pa.ListArray:
        """Encode many parts as one text where that changes no token, and cut the ids by bytes."""
        content, offsets = to_utf8_buffers(parts)
        starts = offsets[:-1]
        opens_text = ~_leading_space_mask(content, offsets, self.no_word)[starts]
        opens_text[find_runs(starts // _JOINED_BYTES)[0]] = True
        joined = to_binary_array(content, np.append(starts[opens_text], len(content)))
        ids = tokenize_parts(joined.cast(pa.large_string()), self._encode).flatten()
        token_offsets = lengths_to_offsets(self.token_bytes[ids.to_numpy()])
        return to_list_array(ids, np.diff(np.searchsorted(token_offsets, offsets)))


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """The length of each token, if the tokenizer is plain byte-level BPE with its usual split."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    contents = pa.array([token["content"] for token in added], pa.string())
    is_plain = (
        definition["normalizer"] is None
        and (splitter.get("type"), splitter.get("use_regex", True))
        == ("ByteLevel", True)
        and not splitter["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and len(_split_at_token_boundaries(contents, _WHITESPACE_LEAD_BYTES)[0])
        == len(added)
        and all(token["content"] == token["content"].strip() for token in added)
    )
    if not is_plain:
        return None
    lengths = {number: len(token) for token, number in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


def _split_per_text(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return to_binary_array(*to_utf8_buffers(texts)), np.arange(len(texts) + 1)


def _split_at_token_boundaries(
    texts: pa.Array, no_word: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Cut where byte-level BPE always does: at a word's leading space, and at punctuation."""
    content, offsets = to_utf8_buffers(texts)
    is_cut = _leading_space_mask(content, offsets, no_word)
    follows_letter = match_bytes(content[:-1], string.ascii_letters.encode())
    is_cut[1:-1] |= follows_letter & match_bytes(content[1:], b".,:;!?\"')#*$%&")
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return to_binary_array(content, cuts), np.searchsorted(cuts, offsets)


def _leading_space_mask(
    content: np.ndarray, offsets: np.ndarray, no_word: bytes
) -> np.ndarray:
    """For each byte and the end, whether a space or line break there leads a word of its text.

    A word is anything that does not begin with one of the bytes ``no_word``.
    """
    flags = np.zeros(len(content) + 1, bool)
    flags[:-2] = match_bytes(content[:-1], b" \n") & ~match_bytes(content[1:], no_word)
    flags[offsets - 1] = False
    return flags
