"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent factor vector, and each pair of terms in a text contributes the dot product
of their vectors. This lets the model learn interactions, such as an insult and a group name that are toxic only in
combination. There is no upfront feature selection: all terms are hashed into one sparse feature space, and
regularization keeps uninformative ones at zero.
"""

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import (
    enumerate_groups,
    list_array,
    counts_to_offsets,
    run_bounds,
)
from stationcast.llm.fitting import SparseParameters, sigmoid
from stationcast.llm.frames import bounded_sample, map_texts, stored
from stationcast.llm.words import HashFilter, split_terms
from stationcast.storage import short_lived_scratch

STEM_BYTES = (4, 6)
HASH_BITS = 22
_SPARE_BITS = 64 - HASH_BITS
_BATCH_ROWS = 32
# About one term in a million reaches this log-likelihood ratio by chance.
_EVIDENCE_THRESHOLD = 12


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on all terms of at most ``sample_rows`` labelled documents.

    The penalties shrink weights and entire factor vectors to zero. A weight is penalized more heavily the weaker its
    term's univariate association with the label. The toxic and non-toxic classes have equal total weight.
    """

    sample_rows: int = 20_000
    factors: int = 4
    steps: int = 1500
    weight_penalty: float = 0.15
    factor_penalty: float = 10.0
    weight_rate: float = 0.2
    factor_rate: float = 0.02
    seed: int = 0


class TermPresence(NamedTuple):
    """Sparse binary document-term matrix for ``n_texts`` texts, stored as distinct (text, term) pairs."""

    texts: np.ndarray
    terms: np.ndarray
    n_texts: int


def _hash_words_and_stems(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for all words, then for prefixes of longer words as approximate stems."""
    words = split_terms(texts)
    text_idx = words.text_of_word
    yield text_idx, words.hashes()
    for size in STEM_BYTES:
        long_idx = np.flatnonzero(words.ends - words.starts > size)
        yield text_idx[long_idx], replace(
            words, starts=words.starts[long_idx], ends=words.starts[long_idx] + size
        ).hashes()


def hash_terms(texts: pa.Array, term_filter: HashFilter | None = None) -> TermPresence:
    """Return each text's distinct ``HASH_BITS``-bit term hashes, skipping any that ``term_filter`` rejects."""
    pairs = []
    for text_idx, hashes in _hash_words_and_stems(texts):
        terms = hashes >> _SPARE_BITS
        selected = (
            slice(None)
            if term_filter is None
            else np.flatnonzero(term_filter.may_hold(terms << _SPARE_BITS))
        )
        pairs.append(text_idx[selected] << HASH_BITS | terms[selected].view(np.int64))
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_bounds(pairs)[:-1]]
    return TermPresence(pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1), len(texts))


def _sum_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return (
        np.array([np.bincount(groups, column, size) for column in values.T])
        .reshape(values.shape[1], size)
        .T
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """Sparse model with one row of ``weights`` and ``factors`` per hashed term in ``vocabulary``.

    Parameters of out-of-vocabulary terms are implicitly zero.
    """

    vocabulary: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, presence: TermPresence) -> tuple[np.ndarray, np.ndarray]:
        text_idx, rows, n_texts = presence
        factor_sums = _sum_by_group(text_idx, self.factors.take(rows, axis=0), n_texts)
        unary = self.weights - (self.factors**2).sum(axis=1) / 2
        return (
            self.bias
            + np.bincount(text_idx, unary[rows], n_texts)
            + (factor_sums**2).sum(axis=1) / 2,
            factor_sums,
        )

    def logits(self, presence: TermPresence) -> np.ndarray:
        """Compute each text's logit from terms given as vocabulary indices.

        The pairwise interactions sum to half of (the square of the sum minus the sum of squares).
        """
        return self._forward(presence)[0]

    def gradients(self, presence: TermPresence, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the summed logistic loss with respect to the bias, weights and factors."""
        (logits, factor_sums), n_terms = self._forward(presence), len(self.weights)
        errors = sigmoid(logits) - labels
        weight_grad = np.bincount(presence.terms, errors[presence.texts], n_terms)
        pair_grad = _sum_by_group(
            presence.terms,
            (errors[:, None] * factor_sums).take(presence.texts, axis=0),
            n_terms,
        )
        return [
            errors.sum(keepdims=True),
            weight_grad,
            pair_grad - weight_grad[:, None] * self.factors,
        ]

    def _score(self, texts: pa.Array) -> pa.Array:
        text_idx, terms, n_texts = hash_terms(
            texts, HashFilter(self.vocabulary.astype(np.uint64) << _SPARE_BITS)
        )
        rows = np.searchsorted(self.vocabulary, terms)
        in_vocab = self.vocabulary.take(rows, mode="clip") == terms
        return pa.array(
            sigmoid(
                self.logits(TermPresence(text_idx[in_vocab], rows[in_vocab], n_texts))
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score as having no known terms."""
        return map_texts(text, self._score, "double")


def _penalty_multipliers(
    toxic_counts: np.ndarray, total_counts: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Return a penalty multiplier per term, based on its log-likelihood ratio.

    It is 1 for a term significantly more frequent in toxic texts and rises to 100 as the evidence weakens.
    """

    def compute_llr(observed: np.ndarray, class_rate: float) -> np.ndarray:
        return observed * np.log(
            np.maximum(observed, 1) / np.maximum(total_counts * class_rate, 1e-9)
        )

    llr = compute_llr(toxic_counts, toxic_rate) + compute_llr(
        total_counts - toxic_counts, 1 - toxic_rate
    )
    return (
        np.clip(
            llr * (toxic_counts > total_counts * toxic_rate) / _EVIDENCE_THRESHOLD,
            0.1,
            1,
        )
        ** -2
    )


def _fit(
    batches: Iterable[pa.RecordBatch], config: TrainingConfig
) -> FactorizationMachine:
    rows = (
        row
        for batch in batches
        for row in zip(batch["doc_id"], batch["toxic"], batch["terms"], strict=True)
    )
    examples = sorted(
        (doc_id.as_py(), label.as_py(), terms.values.to_numpy())
        for doc_id, label, terms in rows
    )
    labels = np.array([label for _, label, _ in examples], int)
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for _, label, terms in examples:
        counts[label, terms] += 1
    vocab = np.flatnonzero(counts.any(axis=0))
    term_to_row = counts_to_offsets(counts.any(axis=0)).astype(np.int32)
    counts = counts[:, vocab]

    rng = np.random.default_rng(config.seed)
    penalty_scale = _penalty_multipliers(
        counts[1], counts.sum(axis=0), labels.sum() / max(len(labels), 1)
    )
    bias = SparseParameters(np.log([[1 / 2]]), config.weight_rate, 0.0)
    weights = SparseParameters(
        np.zeros((len(vocab), 1)),
        config.weight_rate,
        config.weight_penalty * penalty_scale,
    )
    initial_factors = rng.normal(0, 0.02, (len(vocab), config.factors))
    factors = SparseParameters(
        initial_factors, config.factor_rate, config.factor_penalty
    )

    def build_model(term_rows: np.ndarray, step: int) -> FactorizationMachine:
        epochs = step * _BATCH_ROWS / max(len(labels), 1)
        params = weights.at(term_rows, epochs)[:, 0], factors.at(term_rows, epochs)
        return FactorizationMachine(vocab[term_rows], bias.at([0], epochs)[0], *params)

    classes = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    for step in range(config.steps if classes else 0):
        batch_idx = np.concatenate(
            [rng.choice(members, _BATCH_ROWS // len(classes)) for members in classes]
        )
        terms = [examples[i][2] for i in batch_idx]
        encoded = pa.array(np.concatenate(terms)).dictionary_encode()
        active_rows = term_to_row[encoded.dictionary.to_numpy()]
        presence = TermPresence(
            enumerate_groups([*map(len, terms)])[0],
            encoded.indices.to_numpy().astype(int),
            len(terms),
        )
        model = build_model(active_rows, step)
        bias_grad, weight_grad, factor_grad = model.gradients(
            presence, labels[batch_idx]
        )
        bias.learn([0], model.bias[None], bias_grad[None])
        weights.learn(active_rows, model.weights[:, None], weight_grad[:, None])
        factors.learn(active_rows, model.factors, factor_grad)
    full_model = build_model(np.arange(len(vocab)), config.steps)
    return build_model(
        np.flatnonzero((full_model.weights != 0) | full_model.factors.any(axis=1)),
        config.steps,
    )


def _term_lists(texts: pa.Array) -> pa.Array:
    text_idx, terms, n_texts = hash_terms(texts)
    return list_array(
        terms.astype(np.int32),
        counts_to_offsets(np.bincount(text_idx, minlength=n_texts)),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train on the ``docs`` whose ``doc_id`` has a ``toxic`` label (zero or nonzero) in ``labels``.

    Label rows with a null id or value are dropped, duplicates count once, and conflicting labels resolve to toxic.
    If an id has several texts, the last in code point order is used. With no training examples, the model scores
    every text 1/3. Training runs in a single task over the bounded sample; only the model is collected to the driver.
    """

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"fields": [pickle.dumps(vars(_fit(batches, config)))]})

    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("long").alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with short_lived_scratch():
        sampled_labels = bounded_sample(
            stored(doc_labels.join(docs, "doc_id", "semi")),
            config.sample_rows,
            ["doc_id"],
        )
        examples = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        texts = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        sample = texts.select(
            "doc_id",
            "toxic",
            map_texts("text", _term_lists, "array<int>").alias("terms"),
        )
        model_rows = (
            sample.repartition(1).mapInArrow(fit_sample, "fields binary").collect()
        )
    return (
        FactorizationMachine(**pickle.loads(model_rows[0].fields))
        if model_rows
        else _fit([], config)
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if ``score >= 0.5``) columns of ``docs``.

    Each row is scored independently on its full text, without truncation, so null ids and duplicate rows are allowed.
    Null and empty texts score as having no known terms. Empty input produces empty output.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
