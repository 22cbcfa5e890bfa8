"""Tokenize whole texts using a vocabulary in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from salescube.llm.words import find_continuation_bytes
from salescube.runtime.files import Folder

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE uses to split text before applying merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level BPE vocabulary; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LONG_RUN_THRESHOLD = 2000
_WORD_END_PATTERN = re.compile(rb"\S\s")


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the contents of a vocabulary file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    A path without a URI scheme refers to the driver's local filesystem.
    """
    path = str(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    folder, _, filename = (
        path if ":/" in path else f"file://{os.path.abspath(path)}"
    ).rpartition("/")
    return spark.sparkContext.broadcast(Folder(spark, folder).read_text(filename))


class Encoder:
    """Text encoder that matches the IDs from ``tokenizers`` without special-token insertion, padding or truncation.

    Plain byte-level BPE vocabularies use ``tiktoken`` as a fast path, which yields the same IDs three
    times as fast. All other vocabularies fall back to ``tokenizers``, as do texts with an added token
    or a very long run without a word boundary, on which ``tiktoken`` would differ or stall.
    """

    def __init__(self, vocabulary: str):
        self._vocabulary = vocabulary
        config = json.loads(vocabulary)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._fast = None
        if ranks := _get_mergeable_ranks(config):
            self._fast = tiktoken.Encoding(
                "ranks",
                pat_str=_PRETOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def ids(self, text: bytes) -> np.ndarray:
        """Return the token IDs of a UTF-8 text as unsigned 32-bit integers."""
        if self._is_plain(text):
            return self._fast.encode_to_numpy(
                text.decode(errors="replace"), disallowed_special=()
            )
        return np.array(
            self._general.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
            np.uint32,
        )

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points, widening partial characters to whole ones."""
        if not self._is_plain(text):
            offsets = self._general.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).offsets
            return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)
        byte_lengths = self._token_bytes[
            self._fast.encode_to_numpy(
                text.decode(errors="replace"), disallowed_special=()
            )
        ]
        ends = np.cumsum(byte_lengths)
        starts = ends - byte_lengths
        if text.isascii():
            return starts, ends
        continuation_offsets = find_continuation_bytes(text)
        return starts - np.searchsorted(
            continuation_offsets, starts, "right"
        ), ends - np.searchsorted(continuation_offsets, ends)

    def _is_plain(self, text: bytes) -> bool:
        if self._fast is None or any(token in text for token in self._added):
            return False
        ends = range(_LONG_RUN_THRESHOLD, len(text), _LONG_RUN_THRESHOLD)
        return all(
            _WORD_END_PATTERN.search(text, end - _LONG_RUN_THRESHOLD, end)
            for end in ends
        )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> Encoder:
    """Return the encoder for the given vocabulary JSON, cached per process."""
    return Encoder(vocabulary)


def _get_mergeable_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs, or return None unless the vocabulary is plain byte-level BPE with IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        config["post_processor"],
        pre_tokenizer.get("add_prefix_space"),
    )
    unsupported_options += tuple(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        return None
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(0x100 + n): byte for n, byte in enumerate(unprintable)
    }
    merges = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merges]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merges]
    }
