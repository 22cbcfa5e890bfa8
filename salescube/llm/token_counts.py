"""Count a document's tokens and attribute each to one of its sections or fields.

Tokens can span section boundaries, so tokenizing sections separately would not match what a model
sees. Instead, each document is tokenized once and the tokens' character spans are joined with the
section intervals. A token contained in a section is attributed to that section. A token that crosses
a boundary is attributed to one of the sections it overlaps, chosen by ``rule``:

- ``"largest"``: the section with the largest character overlap, with ties going to the earlier one;
- ``"first"`` or ``"last"``: the first or last overlapping section.

Both counting functions add ``n_tokens``, ``n_unassigned`` (tokens that overlap no section) and ``sections``.
Each section has a ``name``, ``start`` and ``end`` in code points, ``n_tokens``, and ``n_crossing`` (how
many of its tokens were attributed by ``rule``). Section and unassigned counts sum to the total ``n_tokens``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit

from salescube.llm.corpus import temp_column_name, with_struct_fields
from salescube.llm.tokenizer import encoder_for, broadcast_vocabulary
from salescube.llm.words import concat_ranges
from salescube.llm.workers import build_struct_list_array, run_bounds, make_text_udf

ATTRIBUTION_RULES = ("largest", "first", "last")

_SECTION_SCHEMA = (
    "struct<name: string, start: long, end: long, n_tokens: long, n_crossing: long>"
)
_RESULT_SCHEMA = f"n_tokens long, n_unassigned long, sections array<{_SECTION_SCHEMA}>"


def count_section_tokens(
    docs: DataFrame,
    boundary: str = r"\n\s*",
    rule: str = "largest",
    vocabulary: str | None = None,
) -> DataFrame:
    """Count the tokens in each section of ``text``, splitting on paragraphs by default.

    Each match of the ``boundary`` regex ends a section, and sections are named by their zero-based
    index. Null or empty text has no tokens and no sections.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)
    count_udf = make_text_udf(
        partial(
            _count_by_boundary,
            vocab_broadcast,
            _validate_rule(rule),
            re.compile(boundary),
        ),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(docs, count_udf("text"))


def count_field_tokens(
    docs: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest",
    vocabulary: str | None = None,
) -> DataFrame:
    """Concatenate the ``fields`` columns with ``separator`` and count the tokens attributed to each.

    Each field becomes a section of the same name. Nulls are treated as empty; separators belong to no field.
    """
    if not fields:
        raise ValueError("name at least one field")
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)
    text_col = temp_column_name()
    count_udf = make_text_udf(
        partial(
            _count_by_field,
            vocab_broadcast,
            _validate_rule(rule),
            list(fields),
            len(separator),
        ),
        _RESULT_SCHEMA,
    )
    docs_with_text = docs.withColumn(text_col, concat_ws(separator, *values))
    return with_struct_fields(
        docs_with_text, count_udf(text_col, array(*map(length, values)))
    ).drop(text_col)


def _validate_rule(rule: str) -> str:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    return rule


def _count_by_boundary(
    vocabulary: Broadcast, rule: str, boundary: re.Pattern, texts: list[bytes]
) -> tuple:
    sections = []
    for text in (text.decode(errors="replace") for text in texts):
        split_points = sorted(
            {0, len(text), *(match.end() for match in boundary.finditer(text))}
        )
        sections.append(np.array(list(pairwise(split_points)), np.int64).reshape(-1, 2))
    names = [
        str(index) for text_sections in sections for index in range(len(text_sections))
    ]
    return _attribute_tokens(vocabulary, rule, texts, sections, names)


def _count_by_field(
    vocabulary: Broadcast,
    rule: str,
    fields: list[str],
    gap: int,
    texts: list[bytes],
    sizes: pa.Array,
) -> tuple:
    lengths = sizes.flatten().to_numpy().reshape(len(texts), -1)
    ends = np.cumsum(lengths + gap, axis=1) - gap
    return _attribute_tokens(
        vocabulary,
        rule,
        texts,
        np.stack([ends - lengths, ends], axis=2),
        fields * len(texts),
    )


def _attribute_tokens(
    vocabulary: Broadcast,
    rule: str,
    texts: list[bytes],
    sections: Sequence,
    names: list[str],
) -> tuple:
    """Attribute tokens to sections, using batch-wide offsets so that one interval join covers all texts."""
    spans = list(map(encoder_for(vocabulary.value).spans, texts))
    text_offsets = np.cumsum([0, *map(len, texts[:-1])])
    n_tokens = np.array([len(starts) for starts, _ in spans])
    n_sections = np.array(list(map(len, sections)))
    token_bounds = (
        np.concatenate(bounds) + np.repeat(text_offsets, n_tokens)
        for bounds in zip(*spans)
    )
    start, end = np.concatenate(sections).T
    shift = np.repeat(text_offsets, n_sections)
    n_contained, n_crossing = join_spans(
        *token_bounds, start + shift, end + shift, rule
    )

    text_indices = np.repeat(np.arange(len(texts)), n_sections)
    n_assigned = np.bincount(text_indices, n_contained + n_crossing, len(texts)).astype(
        np.int64
    )
    section_structs = build_struct_list_array(
        n_sections,
        name=names,
        start=start,
        end=end,
        n_tokens=n_contained + n_crossing,
        n_crossing=n_crossing,
    )
    return n_tokens, n_tokens - n_assigned, section_structs


def join_spans(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-section counts of fully contained tokens and of boundary-crossing tokens assigned by ``rule``.

    Tokens and sections are both sorted, so binary search finds each section's token range. Only the
    few boundary-crossing tokens at either end of that range are materialized.
    """
    first = np.searchsorted(token_ends, section_starts, "right")
    last = np.where(
        section_ends > section_starts,
        np.searchsorted(token_starts, section_ends),
        first,
    )
    inner_first = np.clip(np.searchsorted(token_starts, section_starts), first, last)
    inner_last = np.clip(
        np.searchsorted(token_ends, section_ends, "right"), inner_first, last
    )

    counts = np.concatenate([inner_first - first, last - inner_last])
    token_indices = concat_ranges(np.concatenate([first, inner_last]), counts)
    section_indices = np.repeat(np.tile(np.arange(len(section_starts)), 2), counts)
    overlap = np.minimum(
        token_ends[token_indices], section_ends[section_indices]
    ) - np.maximum(token_starts[token_indices], section_starts[section_indices])
    order = np.lexsort(
        (
            section_indices,
            {"largest": -overlap, "first": section_indices, "last": -section_indices}[
                rule
            ],
            token_indices,
        )
    )
    assigned_sections = section_indices[order][run_bounds(token_indices[order])[:-1]]
    return inner_last - inner_first, np.bincount(
        assigned_sections, minlength=len(section_starts)
    )
