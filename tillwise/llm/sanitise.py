"""Information-theoretic sanitisation (Sánchez and Batet, "C-sanitized: a privacy model", 2016).

Masking an e-mail address is not enough if the owner's rare surname remains in the text. A protected entity ``e``
carries ``-log p(e)`` bits of information, of which a term ``t`` discloses ``log(p(e | t) / p(e))``, their
pointwise mutual information. Probabilities are estimated from corpus-wide document frequencies. A term above the
disclosure threshold is generalised to its class, or redacted if the class also exceeds the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.chunks import Columns, map_chunks, map_texts, text_or_empty
from tillwise.llm.identifiers import PII_PREFILTER_PATTERN, Mention, find_identifiers
from tillwise.llm.words import (
    NOT_ALPHANUMERIC,
    distinct,
    offsets_to_row_indices,
    split_words,
)
from tillwise.operators.joins import lookup_join
from tillwise.runtime import materialize

SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, replacement: string>>"
)
REDACTION_PLACEHOLDER = "[removed]"

# A term with no configured class is generalised to a prefix of this length.
_STEM_LETTERS = 3

# Smoothing pseudo-count: extra documents assumed per term, containing each entity at its corpus-wide rate.
_PRIOR_DOCUMENTS = 0.5

_TERM = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")


class Span(NamedTuple):
    """A text span in code point offsets (end exclusive) and its replacement."""

    kind: str
    start: int
    end: int
    replacement: str


def sanitise(
    docs: DataFrame,
    text_col: str = "text",
    protected: Collection[str] = (),
    classes: Mapping[str, str] | None = None,
    max_disclosure: float = 0.9,
) -> DataFrame:
    """Add the ``spans`` to redact and the ``sanitised`` text to every row.

    Entities are all direct identifiers plus the ``protected`` words. Terms are case-insensitive alphanumeric
    tokens. A term co-occurs with an entity in every document that contains both, regardless of distance.
    If it discloses more than the fraction ``max_disclosure`` of the entity's information, it is replaced throughout
    those documents, even if there is only one. ``classes`` maps terms to their generalisations.

    Spans are ordered by kind (identifiers, ``protected``, ``term``), then by start. Spans of different kinds may
    overlap, in which case the earliest one's replacement is used. Text with no entity is unchanged, and null becomes
    empty. Duplicate rows are each counted and returned. Existing ``spans`` and ``sanitised`` columns are overwritten.
    """
    class_labels = {term.lower(): f"[{name}]" for term, name in (classes or {}).items()}
    scanner = _TextScanner(frozenset(word.lower() for word in protected), class_labels)
    flagged = docs.select(
        F.struct("*").alias("row"),
        map_texts(scanner.holds_entity, "boolean", text_col).alias("exposed"),
    )
    text = text_or_empty(F.col("row")[text_col]).alias("text")
    sensitive_docs = materialize(
        flagged.filter("exposed").select(
            F.monotonically_increasing_id().alias("doc"), "row"
        )
    )

    texts = sensitive_docs.select("doc", text)
    entities = _group_entities(
        map_chunks(texts, scanner.entities, "doc long, entity string")
    )
    terms = map_chunks(texts, scanner.terms, "doc long, term string")
    term_counts = map_chunks(
        docs.select(text_or_empty(text_col).alias("text")),
        scanner.term_counts,
        "term string, n_term long",
    )
    disclosing_terms = _find_disclosing_terms(
        entities, terms, term_counts, docs.count(), max_disclosure
    )
    terms_by_doc = (
        disclosing_terms.groupBy("doc")
        .agg(F.collect_set("term").alias("terms"))
        .hint("shuffle_hash")
    )

    to_rewrite = sensitive_docs.join(terms_by_doc, "doc", "left").select(
        "doc", text, "terms"
    )
    rewritten = map_chunks(
        to_rewrite, scanner.rewrite, f"doc long, spans {SPANS_SCHEMA}, sanitised string"
    )
    unchanged = flagged.filter("NOT exposed").select(
        "row", F.array().cast(SPANS_SCHEMA), text
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.drop("spans", "sanitised").columns
    ]
    result = (
        sensitive_docs.join(rewritten, "doc")
        .select("row", "spans", "sanitised")
        .union(unchanged)
    )
    return result.select(*passthrough_cols, "spans", "sanitised")


def _group_entities(mentions: DataFrame) -> DataFrame:
    """Return each document's entity groups, with their document frequency ``n_entity``.

    Entities that occur in exactly the same documents are disclosed by the same terms, so grouping them joins a list
    of addresses to its terms only once. The ``group`` key is a 64-bit hash of the group's document ids.
    """
    mentions = materialize(mentions)
    groups = mentions.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("doc")).alias("group"), F.count("*").alias("n_entity")
    )
    grouped = lookup_join(mentions, materialize(groups), "entity", "inner")
    return materialize(grouped.select("doc", "group", "n_entity").distinct())


def _find_disclosing_terms(
    entities: DataFrame,
    terms: DataFrame,
    term_counts: DataFrame,
    n_docs: int,
    max_disclosure: float,
) -> DataFrame:
    """Return each document's terms that exceed ``max_disclosure`` for any of its entities.

    A term-entity pair is pruned if the term is too frequent to exceed the threshold even if it occurred in all the
    entity's documents. This bounds the number of candidate pairs without affecting the result.
    """

    def exceeds_threshold(n_both: Column, n_entity: Column) -> Column:
        return (
            _disclosure_score(n_both, F.col("n_term"), n_entity, n_docs)
            > max_disclosure
        )

    def can_disclose(n_entity: Column) -> Column:
        return exceeds_threshold(F.least("n_term", n_entity), n_entity)

    # Document frequencies are integers, so m mentions yield fewer than sqrt(2 m) distinct values to collect.
    entity_freqs = F.lit(entities.agg(F.collect_set("n_entity")).first()[0]).cast(
        "array<bigint>"
    )
    doc_freqs = term_counts.groupBy("term").agg(F.sum("n_term").alias("n_term"))
    terms = materialize(terms)
    candidate_freqs = doc_freqs.join(
        terms.select("term").distinct().hint("shuffle_hash"), "term"
    )
    rare_terms = lookup_join(
        terms,
        materialize(candidate_freqs.filter(F.exists(entity_freqs, can_disclose))),
        "term",
        "inner",
    )
    pairs = materialize(
        rare_terms.join(entities, "doc").filter(can_disclose(F.col("n_entity")))
    )
    cooccurrences = pairs.groupBy("group", "term", "n_entity", "n_term").count()
    disclosing_pairs = materialize(
        cooccurrences.filter(
            exceeds_threshold(F.col("count"), F.col("n_entity"))
        ).select("group", "term")
    )
    return lookup_join(pairs, disclosing_pairs, ["group", "term"], "left_semi").select(
        "doc", "term"
    )


def _disclosure_score(
    n_both: Column, n_term: Column, n_entity: Column, n_docs: int
) -> Column:
    """Return the fraction of an entity's information that a term discloses, or null if the entity carries none.

    The estimate is smoothed because, in a corpus of a few dozen documents, even common words may occur only once.
    """
    prior = n_entity / n_docs
    posterior = (n_both + _PRIOR_DOCUMENTS * prior) / (n_term + _PRIOR_DOCUMENTS)
    return F.try_divide(F.log2(posterior / prior), -F.log2(prior))


@dataclass(frozen=True)
class _TextScanner:
    """Executor-side scanning and redaction. Classes are counted like terms; brackets or ``*`` prevent collisions."""

    protected: frozenset[str]
    classes: Mapping[str, str]

    def holds_entity(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that mention an entity."""
        prefilter = "|".join([PII_PREFILTER_PATTERN, *map(re.escape, self.protected)])
        has_entity = pc.match_substring_regex(
            texts, prefilter, ignore_case=True
        ).to_numpy(zero_copy_only=False)
        candidates = np.flatnonzero(has_entity)
        has_entity[candidates] = [
            bool(self._mentions(*text_pair))
            for text_pair in _zip_with_normalised(texts.take(candidates))
        ]
        return has_entity

    def term_counts(self, chunk: pa.RecordBatch) -> Columns:
        """Return the document frequency of each term and class within the chunk."""
        vocabulary, codes, _ = self._distinct_terms(chunk["text"])
        return vocabulary, np.bincount(codes)

    def terms(self, chunk: pa.RecordBatch) -> Columns:
        """List each document's distinct terms and classes."""
        vocabulary, codes, row_indices = self._distinct_terms(chunk["text"])
        return chunk["doc"].take(row_indices), vocabulary.take(codes)

    def entities(self, chunk: pa.RecordBatch) -> Columns:
        """List each document's distinct entities."""
        rows = []
        for doc_id, text_pair in zip(
            chunk["doc"].to_pylist(), _zip_with_normalised(chunk["text"])
        ):
            rows += {
                (doc_id, f"{mention.kind}:{mention.value}")
                for mention in self._mentions(*text_pair)
            }
        return list(zip(*rows))

    def rewrite(self, chunk: pa.RecordBatch) -> Columns:
        """Mask each document's entities and generalise or redact its disclosing ``terms``."""
        spans_per_doc, sanitised_texts = [], []
        for (text, normalised), disclosing_terms in zip(
            _zip_with_normalised(chunk["text"]), chunk["terms"].to_pylist()
        ):
            mentions = self._mentions(text, normalised)
            spans = [
                Span(kind, start, end, f"[{kind}]") for kind, start, end, _ in mentions
            ]
            if disclosing_terms:
                class_by_term = dict(
                    zip(
                        disclosing_terms,
                        self._classes_of(pa.array(disclosing_terms)).to_pylist(),
                    )
                )
                replacements = {
                    term: REDACTION_PLACEHOLDER if label in class_by_term else label
                    for term, label in class_by_term.items()
                }
                matches = _find_terms_outside_mentions(normalised, mentions)
                spans += [
                    Span("term", *match.span(), replacements[match[0]])
                    for match in matches
                    if match[0] in replacements
                ]
            spans_per_doc.append(spans)
            sanitised_texts.append(_replace_spans(text, spans))
        return chunk["doc"], spans_per_doc, sanitised_texts

    def _distinct_terms(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the vocabulary of terms and classes, and the code and row index of each distinct term-text pair."""
        words = split_words(_normalise_texts(texts), NOT_ALPHANUMERIC)
        classes = self._classes_of(words.vocabulary).dictionary_encode()
        row_indices = offsets_to_row_indices(words.bounds)
        class_codes = len(words.vocabulary) + classes.indices.to_numpy()[words.codes]
        pair_keys = [
            distinct(codes.astype(np.int64) * len(texts) + row_indices)
            for codes in (words.codes, class_codes)
        ]
        return pa.concat_arrays([words.vocabulary, classes.dictionary]), *np.divmod(
            np.concatenate(pair_keys), len(texts)
        )

    def _mentions(self, text: str, normalised: str) -> list[Mention]:
        matches = _TERM.finditer(normalised) if self.protected else ()
        protected_mentions = [
            Mention("protected", *match.span(), match[0])
            for match in matches
            if match[0] in self.protected
        ]
        return [*find_identifiers(text), *protected_mentions]

    def _classes_of(self, terms: pa.Array) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, _STEM_LETTERS), "*", ""
        )
        if not self.classes:
            return stems
        return pc.coalesce(
            pa.array(map(self.classes.get, terms.to_pylist()), pa.string()), stems
        )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation and symbols with spaces, preserving code point offsets."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def _zip_with_normalised(texts: pa.Array) -> Iterator[tuple[str, str]]:
    return zip(texts.to_pylist(), _normalise_texts(texts).to_pylist())


def _find_terms_outside_mentions(
    normalised: str, mentions: list[Mention]
) -> list[re.Match]:
    matches, position = [], 0
    for start, end in sorted((mention.start, mention.end) for mention in mentions):
        matches += _TERM.finditer(normalised, position, start)
        position = max(position, end)
    return [*matches, *_TERM.finditer(normalised, position)]


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], span.replacement]
        position = max(position, span.end)
    return "".join(parts) + text[position:]
