"""Shuffle-free license detection over full document texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.chunks import map_texts
from tillwise.llm.license_templates import TEMPLATES
from tillwise.llm.token_automata import Automaton, Match, tokenise_texts

SCAN_SCHEMA = "n_words long, matches array<struct<label: string, template: int, start: long, end: long, coverage: double>>"


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    name: str = "licenses",
) -> DataFrame:
    """Add a struct column with each text's word count and its ``matches`` against the (label, markup) ``templates``.

    Each match has a template index and a zero-based word span from ``start`` to ``end`` (exclusive). ``coverage`` is
    the fraction of the template's required and optional text that matched. Matches may overlap and are sorted by
    start, then by template. Null text is treated as empty and has no matches. Rows are processed independently,
    including duplicates. The result is written to column ``name``, replacing it if it exists.
    """
    labels = [label for label, _ in templates]
    automaton = Automaton([markup for _, markup in templates])

    def match_to_struct(match: Match) -> tuple:
        coverage = match.n_fixed / automaton.lengths[match.template]
        return labels[match.template], match.template, match.start, match.end, coverage

    def scan_batch(texts: pa.Array) -> list[tuple]:
        words = tokenise_texts(texts)
        matches_per_text = [
            list(map(match_to_struct, matches)) for matches in automaton.search(words)
        ]
        return list(zip(np.diff(words.bounds).tolist(), matches_per_text))

    return docs.withColumn(name, map_texts(scan_batch, SCAN_SCHEMA, text_col))
