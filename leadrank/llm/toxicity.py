"""Toxicity scoring with positive-unlabelled (PU) learning from confirmed toxic documents.

No negative labels are needed: the corpus is a mixture with a known toxic class prior, and the risk
on clean text is estimated by subtracting the toxic contribution (Kiryo et al., 2017). Spark selects
features by document frequency, trains one linear classifier per shard, and averages the weights.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, xxhash64

from leadrank.llm.batches import (
    Words,
    distinct_per_list,
    hash_strings,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_sorted_indices,
    split_batches,
    unnest,
    sanitize_text,
)
from leadrank.llm.steps import stored_steps

STEM_LENGTH = 5
MIN_EVIDENCE = 6.0
MIN_PRECISION = 0.4
DOCUMENTS_PER_SHARD = 20_000
STEPS = 300
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-5
MAX_LOGIT = 30.0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over hashed word and stem features (``cues``); the last weight is the bias."""

    cues: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        confirmed: DataFrame,
        prior: float,
        max_confirmed: int = 20_000,
    ) -> "ToxicityModel":
        """Fit on all ``docs`` as unlabelled data, with the ``confirmed`` doc ids as positives.

        ``prior`` is the toxic fraction of the corpus. Confirmed ids are deduplicated, nulls are
        dropped, and at most ``max_confirmed`` are sampled by hash. With no positives or no
        documents, the model predicts the prior for every text.
        """
        ids = confirmed.select("doc_id").dropna().distinct()
        sampled_ids = ids.orderBy(xxhash64("doc_id")).limit(max_confirmed)
        examples = docs.select("doc_id", "text").join(
            broadcast(sampled_ids), "doc_id", "semi"
        )
        with stored_steps(docs.sparkSession) as store:
            toxic = store(examples.groupBy("doc_id").agg(F.max("text").alias("text")))
            positives, total = toxic.count(), docs.count()
            if not positives or not 0 < prior < 1:
                with np.errstate(divide="ignore"):
                    log_odds = np.log([prior]) - np.log1p([-prior])
                return cls(np.zeros(0, np.int64), log_odds.clip(-MAX_LOGIT, MAX_LOGIT))
            candidates, toxic_freq = _repeated_features(toxic)
            doc_freq = _document_counts(docs, candidates)
            features = candidates[
                _select_features(toxic_freq, positives, doc_freq, total, prior)
            ]
            num_shards = math.ceil(total / DOCUMENTS_PER_SHARD)
            return cls(
                features,
                _train_averaged_classifier(docs, toxic, features, prior, num_shards),
            )

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity score from 0 to 1 per text; null or empty text has no features."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(CueMatrix(*_find_cues(texts, self.cues)).margins(self.weights))
            )

        return map_texts(text, score_batch, "double")


class CueMatrix:
    """Sparse binary document-feature matrix, with an implicit last column of ones for the bias."""

    def __init__(self, indices: np.ndarray, offsets: np.ndarray) -> None:
        self.cues = indices
        self.owners = offsets_to_parent_indices(offsets)
        self.count = len(offsets) - 1

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, weights[self.cues], self.count) + weights[-1]

    def flagged(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score (the sigmoid loss for the negative class) and its gradient."""
        scores = _sigmoid(self.margins(weights))
        margin_grads = scores * (1 - scores) / self.count
        feature_grads = np.bincount(
            self.cues, margin_grads[self.owners], len(weights) - 1
        )
        return scores.mean(), np.append(feature_grads, margin_grads.sum())


def minimise_risk(
    toxic: CueMatrix, unlabelled: CueMatrix, dim: int, prior: float
) -> np.ndarray:
    """Minimise the non-negative positive-unlabelled risk over ``dim`` features with Adam.

    The risk is ``prior * (1 - toxic_mean) + max(0, corpus_mean - prior * toxic_mean)``, using the
    mean scores of ``toxic`` and ``unlabelled``. The clamped term only goes negative through
    overfitting, in which case the step performs gradient ascent on it instead.
    """
    weights = np.append(np.zeros(dim), math.log(prior / (1 - prior)))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        toxic_mean, toxic_grad = toxic.flagged(weights)
        corpus_mean, corpus_grad = unlabelled.flagged(weights)
        clean_risk = corpus_mean - prior * toxic_mean
        clean_grad = corpus_grad - prior * toxic_grad
        grad = clean_grad - prior * toxic_grad if clean_risk >= 0 else -clean_grad
        grad += WEIGHT_DECAY * weights
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.001 * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12
        weights -= LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
    return weights


def _word_features(words: Words) -> np.ndarray:
    """Return the word hash and the stem (prefix) hash of each distinct word."""
    stems = pc.dictionary_encode(
        pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LENGTH)
    )
    stem_hashes = ~hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    return np.column_stack([hash_strings(words.vocabulary), stem_hashes]).view(np.int64)


def _extract_features(texts: pa.Array) -> pa.ListArray:
    words = Words.of_letters(texts)
    features = _word_features(words)
    lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.full(len(features), 2)), features.ravel()
    )
    values, offsets = distinct_per_list(*unnest(words.expand(lists)))
    return pa.ListArray.from_arrays(offsets, values)


def _find_cues(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's features as CSR indices and offsets. ``features`` must be sorted."""
    words = Words.of_letters(texts)
    indices = find_sorted_indices(features, _word_features(words)).astype(np.int32)
    lists = pa.ListArray.from_arrays(
        lengths_to_offsets((indices >= 0).sum(axis=1)), indices[indices >= 0]
    )
    return distinct_per_list(*unnest(words.expand(lists)))


def _repeated_features(toxic: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features found in multiple toxic examples, and their document counts."""
    features = toxic.select(
        explode(map_texts("text", _extract_features, "array<long>")).alias("cue")
    )
    table = features.groupBy("cue").count().where("count > 1").toArrow().sort_by("cue")
    return table["cue"].to_numpy(), table["count"].to_numpy()


def _document_counts(docs: DataFrame, candidates: np.ndarray) -> np.ndarray:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(candidates), np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                _find_cues(batch["text"], candidates)[0], minlength=len(counts)
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "value": counts[counts > 0]}
        )

    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count, "place long, value long"
    )
    return _sum_to_vector(counts, len(candidates))


def _select_features(
    toxic_freq: np.ndarray,
    positives: int,
    doc_freq: np.ndarray,
    total: int,
    prior: float,
) -> np.ndarray:
    """Return the indices of features that are significantly overrepresented in toxic examples."""
    expected = doc_freq * positives / total
    log_likelihood_ratio = toxic_freq * np.log(toxic_freq / expected) - (
        toxic_freq - expected
    )
    precision = prior * toxic_freq / expected
    return np.flatnonzero(
        (log_likelihood_ratio >= MIN_EVIDENCE) & (precision > max(MIN_PRECISION, prior))
    )


def _train_averaged_classifier(
    docs: DataFrame,
    toxic: DataFrame,
    features: np.ndarray,
    prior: float,
    num_shards: int,
) -> np.ndarray:
    """Train on the toxic examples against each shard of the corpus, and average the weights."""

    def vectorize(texts: pa.Array) -> pa.ListArray:
        indices, offsets = _find_cues(texts, features)
        return pa.ListArray.from_arrays(offsets, indices)

    def train_shard(shard: pa.Table) -> pa.Table:
        unlabelled = CueMatrix(*unnest(shard.sort_by("draw")["cues"].combine_chunks()))
        weights = minimise_risk(CueMatrix(*examples), unlabelled, len(features), prior)
        return pa.table(
            {"place": np.arange(len(weights)), "value": weights / num_shards}
        )

    features_col = map_texts("text", vectorize, "array<int>").alias("cues")
    examples = unnest(
        toxic.select("doc_id", features_col)
        .toArrow()
        .sort_by("doc_id")[1]
        .combine_chunks()
    )
    weights = (
        docs.select(features_col, xxhash64("doc_id", "text").alias("draw"))
        .withColumn("shard", pmod("draw", lit(num_shards)))
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "place long, value double")
    )
    return _sum_to_vector(weights, len(features) + 1)


def _sum_to_vector(entries: DataFrame, size: int) -> np.ndarray:
    """Sum ``value`` by the index column ``place`` into a dense vector of length ``size``."""
    table = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(table["place"].to_numpy(), table["value"].to_numpy(), size)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins.clip(-MAX_LOGIT, MAX_LOGIT)))
