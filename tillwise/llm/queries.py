"""Corpus jobs. Each applies one operator, with production settings, to a full table in a data directory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import bpe
from tillwise.llm.exact_dedup import build_index
from tillwise.llm.html_text import extract_main_text
from tillwise.llm.hyperminhash import SimilarityConfig
from tillwise.llm.identifiers import PII_KINDS
from tillwise.llm.license_templates import PHRASES
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.line_templates import drop_recurring_lines
from tillwise.llm.mixing import MixPlan, plan_mix
from tillwise.llm.near_dedup import find_near_duplicate_groups
from tillwise.llm.quality import SubwordModel, fit_classifier
from tillwise.llm.sanitise import sanitise
from tillwise.llm.search import top_inner_products
from tillwise.sources.tables import EMBEDDINGS, Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int")
PAGES = Table("pages", "page_id bigint, url string, html string")

MIN_QUALITY = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and redact each document's direct identifiers (PII) and the terms that disclose them.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` hashes only the direct identifier spans.
    """
    sanitised = sanitise(DOCUMENTS.read(spark, data_dir, "doc_id", "text"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitised.select(
        "doc_id",
        *[
            F.array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates by text and mark the highest id in each group as kept."""
    return (
        build_index(DOCUMENTS.read(spark, data_dir, "doc_id", "text"))
        .groups()
        .withColumnRenamed("id", "doc_id")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag the 20% holdout set excluded from training."""
    scored = train_quality_model(spark, data_dir).score(
        DOCUMENTS.read(spark, data_dir, "doc_id", "text")
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions. The base columns count only the short, fixed phrases.

    ``score`` is the highest template coverage among the document's matches, or 0 if there are none.
    """
    scanned = scan_licenses(DOCUMENTS.read(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "licenses.*"
    )
    scanned = scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(PHRASES))
    )

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.array_size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def near_copies(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicates into connected components by shingle similarity and mark the lowest id in each as kept."""
    docs = DOCUMENTS.read(spark, data_dir, "doc_id", "text")
    groups = find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words, threshold)
    ).withColumnRenamed("id", "doc_id")
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``.

    Components are quantised (multiplied by ``scale`` and floored) so that the scores are exact integers.
    """

    def quantise(value: Column) -> Column:
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    embeddings = EMBEDDINGS.read(spark, data_dir, "vec_id", "embedding")
    vectors = embeddings.withColumn("embedding", F.transform("embedding", quantise))
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return top_inner_products(vectors, queries, k).withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    allocations = plan_training_mix(
        DOCUMENTS.read(spark, data_dir, "doc_id", "source", "text")
    ).documents
    return allocations.select(
        F.col("key.id").alias("doc_id"), *allocations.drop("key").columns
    )


def texts_without_boilerplate(
    spark: SparkSession, data_dir: str, min_documents: int = 5
) -> DataFrame:
    """Remove lines whose template recurs across documents, returning the cleaned text and removed line numbers."""
    return drop_recurring_lines(
        DOCUMENTS.read(spark, data_dir, "doc_id", "text"), min_documents
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(PAGES.read(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    return tokenise_with_digests(
        DOCUMENTS.read(spark, data_dir, "doc_id", "text"), tokenizer_dir
    ).drop("ids")


JOBS = (
    personal_data,
    exact_copies,
    quality_scores,
    license_labels,
    near_copies,
    nearest_embeddings,
    source_mix,
    texts_without_boilerplate,
    page_texts,
    token_digests,
)


def train_quality_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = LABELS.read(spark, data_dir).filter(~_is_holdout())
    return fit_classifier(
        DOCUMENTS.read(spark, data_dir, "doc_id", "text"), labels, "quality"
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return plan_mix(docs, weights=(3, 1, 2), budget_share=1.5, max_epochs=2)


def tokenise_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's token ``ids``, with SHA-256 digests of the space-separated ids and of the decoded text."""
    tokenizer = bpe.Tokenizer.load(TOKENIZER_FILE, tokenizer_dir)
    return (
        bpe.round_trip(docs, tokenizer)
        .select("doc_id", "tokens.*")
        .select(
            "doc_id",
            F.array_size("ids").cast("bigint").alias("n_tokens"),
            F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            F.sha2("decoded", 256).alias("decoded_sha256"),
            "ids",
        )
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
