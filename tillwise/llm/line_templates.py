"""Removal of lines whose template recurs across documents, such as "Posted by <*> on <*>".

Lines are grouped by a fixed-depth parse tree, as in the Drain log parser (He et al., 2017): first by token count,
then by each leading token. Tokens that contain a digit are masked as variables up front. Drain then merges the lines
in a leaf in arrival order. This implementation derives templates from counts instead, so the result does not depend
on how the corpus is partitioned. A field's *support* is the number of distinct lines in the leaf with the same token
at the same position. A line's highest-support fields are constant; those with under half their support are variable.

Each leaf is mined in a single task. For oversized leaves, a distributed aggregation computes the same support counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.chunks import (
    Columns,
    map_chunks,
    map_partitions,
    map_texts,
    row_key,
    iter_text_chunks,
    text_or_empty,
)
from tillwise.llm.words import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    mix64,
    split_words,
)
from tillwise.operators.joins import lookup_join
from tillwise.runtime import materialize

# Maximum number of tokens per leaf that a single task holds in memory.
LEAF_TOKENS = 2**20

_LINES_SCHEMA = "array<struct<number: int, leaf: long, line: long, n_tokens: int>>"
_FIELDS_SCHEMA = "leaf long, line long, fields array<long>"
_LINE_TEMPLATE_SCHEMA = "line long, template long"
_WILDCARD = np.uint64(0)


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_tokens: int = LEAF_TOKENS,
    passage_tokens: int = 50,
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_documents`` documents.

    Lines longer than ``passage_tokens`` tokens are deduplicated once they occur in two documents. Below
    ``min_documents``, such a line is treated as a copied passage rather than boilerplate, so its first occurrence in
    the document with the lowest id is kept.

    Lines are split on line feeds and tokens on ASCII whitespace. ``similarity`` is the minimum fraction of non-leading
    tokens that stay constant in a template. A line in which every token contains a digit matches only itself. Blank
    lines are kept, as are shorter lines that repeat in fewer than ``min_documents`` documents.

    All input rows are returned, with the zero-based numbers of the removed lines in ``dropped_lines``, which replaces
    any existing column of that name. Null text becomes an empty string. Rows with the same id and text count as one
    document; null ids need no special handling.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    tree = _ParseTree(leading_tokens, similarity)
    doc_key = F.xxhash64(row_key(id_col, text_col)).alias("doc")
    line_metadata = map_texts(tree.lines_of, _LINES_SCHEMA, text_col).alias("lines")
    parsed = materialize(docs.select(F.col(id_col).alias("id"), doc_key, line_metadata))
    lines = parsed.select("id", "doc", F.inline("lines"))

    leaf_sizes = lines.groupBy("leaf").agg(F.sum("n_tokens").alias("n_tokens"))
    large_leaves = materialize(
        leaf_sizes.filter(F.col("n_tokens") > leaf_tokens).select("leaf")
    )
    texts = docs.select(text_or_empty(text_col).alias("text"))
    leaf_lines = map_chunks(
        texts, tree.distinct_lines, "leaf long, line long, text string"
    )
    small_leaf_lines = lookup_join(
        leaf_lines, large_leaves, "leaf", "left_anti", keys_like=lines
    ).repartition("leaf")
    templates = map_partitions(
        small_leaf_lines.sortWithinPartitions("leaf"),
        tree.mine_leaves,
        _LINE_TEMPLATE_SCHEMA,
    )
    if not large_leaves.isEmpty():
        large_leaf_lines = lookup_join(
            leaf_lines, large_leaves, "leaf", "left_semi", keys_like=lines
        )
        supports = _with_support_counts(
            map_chunks(
                large_leaf_lines,
                lambda chunk: tree.with_fields(chunk).columns,
                _FIELDS_SCHEMA,
            )
        )
        templates = templates.union(
            map_partitions(supports, tree.mine_counted, _LINE_TEMPLATE_SCHEMA)
        )

    is_passage = (F.col("n_tokens") > passage_tokens).alias("is_passage")
    joined = lookup_join(
        lines.select("id", "doc", "number", "line", is_passage),
        materialize(templates),
        "line",
    )
    occurrences = joined.select(
        "id",
        "doc",
        "number",
        "is_passage",
        F.coalesce("template", "line").alias("template"),
    )
    dropped = _find_recurring_occurrences(occurrences, min_documents)
    dropped_by_doc = dropped.groupBy("doc").agg(
        F.sort_array(F.collect_set("number")).alias("numbers")
    )

    rows = docs.select(doc_key, F.struct("*").alias("row")).join(
        dropped_by_doc.hint("shuffle_hash"), "doc", "left"
    )
    line_numbers = F.coalesce("numbers", F.array().cast("array<int>"))
    cleaned_text = F.arrow_udf(_remove_lines, "string")(
        text_or_empty(F.col("row")[text_col]), line_numbers
    )
    column_names = docs.drop("dropped_lines").columns
    columns = [
        (cleaned_text if name == text_col else F.col("row")[name]).alias(name)
        for name in column_names
    ]
    return rows.select(*columns, line_numbers.alias("dropped_lines"))


def _find_recurring_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return all occurrences of frequent templates, and all but the first of each passage shared across documents."""
    position = F.struct("id", "doc", "number")
    first_position = F.min(F.when(F.col("is_passage"), position)).alias("first")
    stats = occurrences.groupBy("template").agg(
        F.count_distinct("doc").alias("n_documents"), first_position
    )
    is_frequent = F.col("n_documents") >= min_documents
    is_duplicate = (F.col("n_documents") > 1) & F.col("first").isNotNull()
    recurring = stats.filter(is_frequent | is_duplicate).select(
        "template", F.when(~is_frequent, F.col("first")).alias("kept")
    )
    return lookup_join(occurrences, materialize(recurring), "template", "inner").filter(
        ~position.eqNullSafe(F.col("kept"))
    )


def _with_support_counts(lines: DataFrame) -> DataFrame:
    """Add per-field support counts as ``supports``, without collecting a whole leaf in one task."""
    fields = materialize(lines.distinct()).select(
        "leaf", "line", F.posexplode("fields").alias("place", "field")
    )
    shared_fields = materialize(
        fields.groupBy("leaf", "place", "field").count().filter("count > 1")
    )
    field_counts = lookup_join(
        fields, shared_fields, ["leaf", "place", "field"]
    ).fillna({"count": 1})
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("place", "field", "count"))
    ).alias("counted")
    per_line = field_counts.groupBy("leaf", "line").agg(sorted_fields)
    return per_line.select("leaf", "line", "counted.field", "counted.count").toDF(
        "leaf", "line", "fields", "supports"
    )


def _remove_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    n_dropped = pc.list_value_length(numbers).to_numpy()
    offsets = lines.offsets.to_numpy()
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[np.repeat(offsets[:-1], n_dropped) + numbers.flatten().to_numpy()] = False
    return pc.binary_join(
        to_list_array(
            lines.flatten().filter(keep_mask), offsets - sizes_to_offsets(n_dropped)
        ),
        "\n",
    )


@dataclass(frozen=True)
class _ParseTree:
    """Executor-side line parsing and template mining.

    Leaves are keyed by a hash of their path, and lines by a hash of their masked tokens. Fields after the leading
    tokens are compared by 64-bit hashes, since narrower hashes would collide in a large leaf. Lines are shuffled to
    their leaf as text, which is smaller than the field hashes.
    """

    leading_tokens: int
    similarity: float

    def lines_of(self, texts: pa.Array) -> pa.Array:
        """Return the line number, leaf hash, line hash and token count of each text's non-blank lines."""
        lines, offsets = self._parse(texts, "number", "leaf", "line", "n_tokens")
        return to_list_array(lines.to_struct_array(), offsets)

    def distinct_lines(self, chunk: pa.RecordBatch) -> Columns:
        """Return the leaf hash, line hash and text of each distinct line in the chunk."""
        return _deduplicate_lines(
            self._parse(chunk["text"], "leaf", "line", "text")[0]
        ).columns

    def with_fields(self, lines: pa.RecordBatch) -> pa.RecordBatch:
        """Replace the text of each line with its field hashes."""
        return self._parse(lines["text"], "leaf", "line", "fields")[0]

    def mine_leaves(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Mine templates from lines that are sorted by leaf."""
        for lines in _rebatch_by_leaf(batches):
            _, leaf_indices, leaf_sizes = np.unique(
                lines["leaf"].to_numpy(), return_inverse=True, return_counts=True
            )
            parsed = [
                self.with_fields(chunk)
                for chunk in iter_text_chunks(
                    [lines.filter(leaf_sizes[leaf_indices] > 1)]
                )
            ]
            if not parsed:
                continue
            lines = pa.concat_batches(parsed)
            fields, offsets = _field_keys(lines)
            _, field_indices, counts = np.unique(
                fields, return_inverse=True, return_counts=True
            )
            yield self._generalise(lines, fields, offsets, counts[field_indices])

    def mine_counted(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Mine templates from lines with precomputed support counts."""
        for lines in batches:
            yield self._generalise(
                lines, *_field_keys(lines), lines["supports"].flatten().to_numpy()
            )

    def _parse(
        self, texts: pa.Array, *columns: str
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        split_lines = pc.split_pattern(texts, "\n")
        text_offsets = split_lines.offsets.to_numpy()
        words = split_words(split_lines.flatten())
        n_tokens = np.diff(words.bounds)
        line_indices = offsets_to_row_indices(words.bounds)
        positions = np.arange(len(line_indices)) - words.bounds[line_indices]
        has_digit = pc.match_substring_regex(words.vocabulary, "[0-9]").to_numpy(
            zero_copy_only=False
        )[words.codes]
        is_masked = (
            has_digit & (row_sums(has_digit, words.bounds) < n_tokens)[line_indices]
        )
        token_hashes = mix64(
            np.where(is_masked, _WILDCARD, words.hashes()[words.codes])
            + positions.astype(np.uint64)
        )
        is_leading = positions < self.leading_tokens
        n_leading = np.minimum(n_tokens, self.leading_tokens)
        leaf_hashes = mix64(
            row_sums(token_hashes[is_leading], sizes_to_offsets(n_leading))
            + n_tokens.astype(np.uint64)
        )
        lines = pa.record_batch(
            {
                "number": concat_ranges(
                    np.zeros(len(texts), int), np.diff(text_offsets)
                ),
                "leaf": leaf_hashes.view(np.int64),
                "line": row_sums(token_hashes, words.bounds).view(np.int64),
                "n_tokens": n_tokens,
                "fields": to_list_array(
                    token_hashes[~is_leading].view(np.int64),
                    sizes_to_offsets(n_tokens - n_leading),
                ),
                "text": split_lines.flatten(),
            }
        )
        return lines.select(columns).filter(n_tokens > 0), sizes_to_offsets(
            row_sums(n_tokens > 0, text_offsets)
        )

    def _generalise(
        self,
        lines: pa.RecordBatch,
        fields: np.ndarray,
        offsets: np.ndarray,
        supports: np.ndarray,
    ) -> Columns:
        """Return the lines that have a variable field, each with a template hash of its constant fields."""
        line_indices = offsets_to_row_indices(offsets)
        sorted_supports = supports[np.lexsort((-supports, line_indices))]
        cutoff_indices = (
            offsets[:-1] + np.ceil(self.similarity * np.diff(offsets)).astype(int) - 1
        )
        is_variable = 2 * supports < sorted_supports[cutoff_indices[line_indices]]
        templates = row_sums(np.where(is_variable, _WILDCARD, fields), offsets).view(
            np.int64
        )
        has_variable = row_sums(is_variable, offsets) > 0
        return lines["line"].filter(has_variable), templates[has_variable]


def _deduplicate_lines(lines: pa.RecordBatch) -> pa.RecordBatch:
    return lines.take(
        np.sort(np.unique(lines["line"].to_numpy(), return_index=True)[1])
    )


def _field_keys(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash each field (which already encodes its position) with its leaf. Return the keys and per-line offsets."""
    n_fields = pc.list_value_length(lines["fields"]).to_numpy()
    keys = (
        np.repeat(lines["leaf"].to_numpy(), n_fields)
        + lines["fields"].flatten().to_numpy()
    )
    return mix64(keys.view(np.uint64)), sizes_to_offsets(n_fields)


def _rebatch_by_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate lines sorted by leaf and rebatch them so that no leaf spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        lines = _deduplicate_lines(pa.concat_batches([*pending, batch]))
        last_leaf_start = np.searchsorted(
            lines["leaf"].to_numpy(), lines["leaf"][-1].as_py()
        )
        pending = [lines[last_leaf_start:]]
        yield lines[:last_leaf_start]
    yield from pending
