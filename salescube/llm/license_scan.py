"""Detect licence notices and SPDX identifier tags with a single Aho-Corasick pass over each document's words."""

from __future__ import annotations

from functools import cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    flatten,
    lit,
    sort_array,
)

from salescube.llm.corpus import with_struct_fields
from salescube.llm.license_expressions import evaluate, get_restriction_score
from salescube.llm.words import ALPHANUMERIC, WordBatch
from salescube.llm.workers import build_struct_list_array, make_text_udf

SPDX_TAG = "spdx license identifier"

# Names of the most common licences, mapped to their families.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Additional licence names and phrases from standard notices.
LICENSE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu gpl": "gpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "cc0": "public-domain",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

_NOTICE_SCHEMA = (
    "struct<word: long, start: long, end: long, phrase: string, labels: array<string>, expression: string, "
    "restriction: double>"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, licence ``notices``, their distinct sorted ``labels`` and a restriction ``score``.

    Matching ignores ASCII case, ASCII punctuation and whitespace, and matches may overlap. Each notice
    holds the zero-based index of its first ``word``, its ``start`` and ``end`` code point offsets, the
    matched ``phrase``, its licence families as ``labels``, and their ``restriction``. For an SPDX tag,
    the last two come from the ``expression`` that follows it; malformed expressions are labelled
    ``unknown``. All notices in a document apply, so ``score`` is their maximum restriction, or 0 if
    there are none.
    """
    scanned = with_struct_fields(
        docs,
        make_text_udf(_scan_batch, f"n_words long, notices array<{_NOTICE_SCHEMA}>")(
            "text"
        ),
    )
    labels = sort_array(array_distinct(flatten("notices.labels")))
    return scanned.withColumns(
        {
            "labels": labels,
            "score": coalesce(array_max("notices.restriction"), lit(0.0)),
        }
    )


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, family in {SPDX_TAG: None, **LICENSE_NAMES, **LICENSE_PHRASES}.items():
        automaton.add_word(f" {phrase} ", (phrase, family))
    automaton.make_automaton()
    return automaton


def _scan_batch(texts: list[bytes]) -> tuple:
    words = WordBatch([text.lower() for text in texts], ALPHANUMERIC)
    normalised, offsets = words.normalised()
    matches = []
    for text, doc_start, doc_end in zip(normalised, words.first, words.first[1:]):
        for end, (phrase, family) in _build_automaton().iter(text):
            first_word = doc_start + np.searchsorted(
                offsets[doc_start:doc_end], end - len(phrase) - 1
            )
            matches.append(
                (first_word, first_word + phrase.count(" ") + 1, phrase, family)
            )
    matches.sort()

    batch_text = words.data.decode("latin-1")
    fields = {"phrase": [], "labels": [], "expression": [], "restriction": []}
    for _, end_word, phrase, family in matches:
        parsed = None
        if family is None:
            position = words.ends[end_word - 1]
            parsed = evaluate(
                batch_text, position + batch_text.startswith(":", position)
            )
            family = "unknown"
        fields["phrase"].append(phrase)
        fields["labels"].append(sorted(parsed.families) if parsed else [family])
        fields["expression"].append(parsed and parsed.expression)
        fields["restriction"].append(
            parsed.restriction if parsed else get_restriction_score(family)
        )

    starts, ends = np.array([match[:2] for match in matches], np.int64).reshape(-1, 2).T
    doc_indices, (start, end) = words.owners[starts], words.character_spans(
        starts, ends
    )
    notice_counts = np.bincount(doc_indices, minlength=len(texts))
    return words.counts, build_struct_list_array(
        notice_counts,
        word=starts - words.first[doc_indices],
        start=start,
        end=end,
        **fields,
    )
