"""A fastText-style text classifier (Joulin et al., "Bag of Tricks", 2017), trained in NumPy.

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is represented by
the mean of its embeddings, which a softmax layer maps to class probabilities. Training runs stochastic gradient
descent on shards of the examples, one task per shard, and averages the shard models after every epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.defaults import SEED
from tillwise.llm.chunks import (
    Columns,
    map_partitions,
    map_texts,
    iter_text_chunks,
    text_or_empty,
)
from tillwise.llm.words import (
    TokenisedTexts,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    split_words,
)
from tillwise.runtime import materialize

MAX_EXAMPLES = 16_000

# Shard models are averaged on the executors in this many parts, so the driver only collects a single model.
_MODEL_PARTS = 64

# Fibonacci hashing: multiplying by this odd constant (2 ** 64 / golden ratio) mixes every bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A training example: its distinct embedding indices, their relative frequencies, and its label.
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. An epoch processes ``steps`` examples per shard."""

    classes: int = 2
    buckets: int = 2**17
    width: int = 8
    shortest_gram: int = 2
    longest_gram: int = 4
    shards: int = 8
    epochs: int = 3
    steps: int = 2_000
    learning_rate: float = 0.3
    seed: int = SEED


@dataclass(frozen=True)
class SubwordModel:
    """The learned embeddings (``vectors``) and the softmax layer (``output``), whose last row is the bias."""

    settings: TrainingConfig
    vectors: np.ndarray
    output: np.ndarray

    def score(
        self,
        docs: DataFrame,
        text_col: str = "text",
        label: int = 1,
        output_col: str = "score",
    ) -> DataFrame:
        """Add the predicted probability of ``label`` as ``output_col``, replacing any existing column of that name.

        The score depends only on the row's full text. Null texts and texts without words are scored by the bias alone.
        """
        # The output layer is linear, so apply it once to the embeddings instead of to each document's mean.
        logit_table = docs.sparkSession.sparkContext.broadcast(
            (self.vectors @ self.output[:-1]).T.copy()
        )
        settings, bias = self.settings, self.output[-1]

        def predict_proba(texts: pa.Array) -> np.ndarray:
            return _softmax(
                Features.of(texts, settings).means(logit_table.value) + bias
            )[:, label]

        return docs.withColumn(output_col, map_texts(predict_proba, "double", text_col))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    settings: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a classifier for classes 0, 1, ... in ``label_col`` on the texts of up to ``max_examples`` labelled ids.

    Sampling, sharding and step order are determined by the seed and the ids, so training is reproducible.
    Null ids, out-of-range labels and labels without a document are ignored, and duplicate rows count once.
    With no training examples, the model predicts a uniform distribution for every text.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    id_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    valid_labels = id_labels.filter(
        F.col("label").between(0, settings.classes - 1)
    ).join(texts.select("id"), "id", "left_semi")
    id_hash = F.xxhash64(F.lit(settings.seed), "id")
    sample = materialize(
        valid_labels.distinct().orderBy(id_hash, "id", "label").limit(max_examples)
    )
    # With fewer examples than steps, replicate examples across shards so that no shard cycles over just a few.
    n_replicas = min(
        math.ceil(settings.shards * settings.steps / max(sample.count(), 1)),
        settings.shards,
    )
    shard = (
        ((F.pmod(id_hash, F.lit(settings.shards)) + F.col("turn")) % settings.shards)
        .cast("int")
        .alias("shard")
    )
    replica_index = F.explode(F.sequence(F.lit(1), F.lit(n_replicas)))
    sampled_texts = texts.join(F.broadcast(sample), "id").distinct()
    sharded = sampled_texts.withColumn("turn", replica_index).select(
        "id", "text", "label", shard
    )
    examples = materialize(
        sharded.repartitionById(settings.shards, "shard").sortWithinPartitions(
            "id", "label", "text"
        )
    )

    weights = (
        np.random.default_rng(settings.seed).normal(
            size=(settings.width, settings.classes)
        )
        / settings.width**0.5
    )
    output = np.vstack([weights, np.zeros(settings.classes)]).astype(np.float32)
    model = SubwordModel(
        settings, np.zeros((settings.buckets, settings.width), np.float32), output
    )
    for epoch in range(settings.epochs):
        model = _train_epoch(model, examples, epoch)
    return model


def filter_by_score(
    docs: DataFrame, model: SubwordModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows whose predicted probability of class 1 is at least ``min_score``, unchanged."""
    scored = model.score(
        docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    )
    return scored.filter(F.col("score") >= min_score).select("row.*")


@dataclass(frozen=True)
class Features:
    """Embedding indices for a batch of texts: each distinct word's subwords, and the bigram ending at each word."""

    words: TokenisedTexts
    subwords: np.ndarray
    subword_owners: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: TrainingConfig) -> Features:
        """Hash the words (preserving case and punctuation), their bigrams and the character n-grams of ``<word>``."""
        words = split_words(texts)
        hashes = words.hashes()
        padded_words = "".join(
            pc.binary_join_element_wise("<", words.vocabulary, ">", "").to_numpy(
                zero_copy_only=False
            )
        )
        code_points = np.frombuffer(padded_words.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        char_to_word = offsets_to_row_indices(
            sizes_to_offsets(pc.utf8_length(words.vocabulary).to_numpy() + 2)
        )
        subwords = [hashes]
        word_indices = [np.arange(len(hashes))]
        ngrams = code_points * _HASH_MULTIPLIER
        for size in range(1, settings.longest_gram + 1):
            if size >= settings.shortest_gram:
                valid_starts = np.flatnonzero(
                    char_to_word[: len(ngrams)] == char_to_word[size - 1 :]
                )
                subwords.append(ngrams[valid_starts])
                word_indices.append(char_to_word[valid_starts])
            ngrams = (ngrams[:-1] + code_points[size:]) * _HASH_MULTIPLIER

        current = hashes[words.codes]
        previous = np.roll(current, 1)
        previous[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0
        # Hashing bigrams by difference gives all repeated-word bigrams one embedding, which generalises to unseen ones.
        indices = [
            _hash_to_bucket(values, settings.buckets)
            for values in (np.concatenate(subwords), previous - current)
        ]
        return cls(words, indices[0], np.concatenate(word_indices), indices[1])

    def means(self, columns: np.ndarray) -> np.ndarray:
        """Mean-pool ``columns`` (one value per embedding index) over each text. Texts without words get 0."""
        codes = self.words.codes
        text_indices = offsets_to_row_indices(self.words.bounds)
        n_texts = len(self.words.bounds) - 1
        feature_counts = row_sums(
            np.bincount(self.subword_owners).take(codes) + 1, self.words.bounds
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            word_sums = np.bincount(self.subword_owners, values.take(self.subwords))
            return np.bincount(
                text_indices, word_sums.take(codes) + values.take(self.pairs), n_texts
            )

        return np.column_stack(
            [sum_per_text(values) / np.maximum(feature_counts, 1) for values in columns]
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct embedding indices and their relative frequencies."""
        by_word = self.subwords[np.argsort(self.subword_owners, kind="stable")]
        sizes = np.bincount(self.subword_owners)
        offsets = sizes_to_offsets(sizes)
        for start, stop in pairwise(self.words.bounds):
            codes = self.words.codes[start:stop]
            features = np.concatenate(
                [
                    by_word[concat_ranges(offsets[codes], sizes[codes])],
                    self.pairs[start:stop],
                ]
            )
            indices, counts = np.unique(features, return_counts=True)
            yield indices.astype(np.int32), (counts / len(features)).astype(np.float32)


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def _train_epoch(model: SubwordModel, examples: DataFrame, epoch: int) -> SubwordModel:
    settings = model.settings
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(
        np.append(model.vectors, model.output)
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = [
            (*bag, label)
            for chunk in iter_text_chunks(batches)
            for bag, label in zip(
                Features.of(chunk["text"], settings).bags(), chunk["label"].to_pylist()
            )
        ]
        if shard:
            shard_id = TaskContext.get().partitionId()
            weights = broadcast_weights.value.copy()
            np.random.default_rng([settings.seed, epoch, shard_id]).shuffle(shard)
            _run_sgd_epoch(*_unpack_layers(weights, settings), shard, settings, epoch)
            for part_index, part in enumerate(np.array_split(weights, _MODEL_PARTS)):
                yield [part_index], [shard_id], [len(shard)], [part.tobytes()]

    shard_weights = map_partitions(
        examples, train_shard, "place long, shard long, n long, weights binary"
    )
    parts = sorted(
        shard_weights.groupBy("place")
        .applyInArrow(_average_shard_weights, "place long, weights binary")
        .collect()
    )
    broadcast_weights.destroy()
    if not parts:
        return model
    averaged_weights = np.frombuffer(
        b"".join(part.weights for part in parts), np.float32
    )
    return SubwordModel(settings, *_unpack_layers(averaged_weights, settings))


def _unpack_layers(
    weights: np.ndarray, settings: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    vectors, output = np.split(weights, [settings.buckets * settings.width])
    return vectors.reshape(-1, settings.width), output.reshape(-1, settings.classes)


def _average_shard_weights(shards: pa.Table) -> pa.Table:
    """Average one model part across shards, weighted by example count and summed in a deterministic order."""
    rows = shards.sort_by("shard").to_pylist()
    total = sum(np.frombuffer(row["weights"], np.float32) * row["n"] for row in rows)
    return pa.table(
        {
            "place": [rows[0]["place"]],
            "weights": [(total / sum(row["n"] for row in rows)).tobytes()],
        }
    )


def _run_sgd_epoch(
    vectors: np.ndarray,
    output: np.ndarray,
    shard: list[Example],
    settings: TrainingConfig,
    epoch: int,
) -> None:
    """Run one epoch of in-place SGD on cross-entropy loss. The learning rate decays linearly to 0 over all epochs."""
    for step, (indices, freqs, label) in zip(range(settings.steps), cycle(shard)):
        learning_rate = settings.learning_rate * (
            1 - (epoch + step / settings.steps) / settings.epochs
        )
        embeddings = vectors.take(indices, axis=0)
        hidden = np.append(freqs @ embeddings, np.float32(1))
        error = _softmax(hidden @ output)
        error[label] -= 1
        # Normalise the update so that a step moves the mean embedding equally far for long and short texts.
        vectors[indices] = embeddings - np.outer(
            freqs / (freqs @ freqs), learning_rate * (output[:-1] @ error)
        )
        output -= learning_rate * np.outer(hidden, error)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
