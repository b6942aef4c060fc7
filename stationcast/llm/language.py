"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Every language has a codeword, and one logistic classifier over hashed byte n-grams predicts each bit. Decoding is
loss-weighted (Escalera, Pujol and Radeva, 2010): each bit is weighted per language by its accuracy on that
language's training texts, so inaccurate or uninformative bits have less influence.
"""

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.batches import chunk_text_batches
from stationcast.llm.fitting import minimize_adam, sigmoid
from stationcast.llm.frames import (
    limit_arrow_batch_bytes,
    bounded_sample,
    map_texts,
    with_fields,
)
from stationcast.llm.words import is_letter_byte, text_bytes

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
AMBIGUITY_MARGIN = 0.2
MAX_FOREIGN_SHARE = 0.5
# A script is considered known if it exceeds this fraction of the letters in any training language.
MIN_SCRIPT_SHARE = 0.01

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_BATCH_ROWS = 256
# First code point of each script range: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, then one range per 128
# code points, then kana, ideographs, Yi and others, Hangul, and the rest.
_SCRIPT_RANGE_STARTS = (
    0,
    0x370,
    0x400,
    0x530,
    0x590,
    0x600,
    *range(0x700, 0x3000, 128),
    0x3040,
    0x3400,
    0xA000,
    0xAC00,
    0xD800,
)
_SPARSE_ENTRY_DTYPE = np.dtype([("cell", np.int32), ("value", np.float32)])


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``sample_rows`` documents are sampled, allocated equally across languages.

    Each document is used in full and as excerpts of ``excerpt_chars`` characters, because short texts are the
    hardest to classify. Each text is hashed into ``2 ** hash_bits`` features.
    """

    sample_rows: int = 4000
    excerpt_chars: tuple[int, ...] = (8, 16, 40, 120)
    hash_bits: int = 12
    steps: int = 400
    seed: int = 0


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for a few languages, otherwise Hadamard rows."""
    rows = np.arange(num_languages)[:, None]
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        return 1 - 2 * (np.arange(1, 2**num_languages // 2) >> rows & 1)
    columns = np.arange(1, 1 << (num_languages - 1).bit_length())
    return 1 - 2 * (np.bitwise_count(rows & columns).astype(np.int64) & 1)


def ngram_profiles(texts: pa.Array, hash_bits: int) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of its hashed n-grams.

    Each run of non-letters is collapsed to a single space.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    is_letter = is_letter_byte(data)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[1:] - 1] = is_letter[offsets[1:] - 1]
    keep_mask[offsets] = keep_mask[-8:] = True
    lengths = np.add.reduceat(keep_mask, offsets, dtype=np.int64)[:-1]
    # Pad each text with spaces so that its trailing n-grams do not overlap the next text.
    data = np.insert(
        np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask],
        np.repeat(np.cumsum(lengths), 3),
        ord(" "),
    )
    row_offsets = np.repeat(np.arange(len(texts)) << hash_bits, lengths + 3)
    windows = np.ndarray(len(row_offsets), "<u4", data, strides=(1,)).copy()
    has_letter = windows & 0xFFFF != 0x2020
    row_offsets = row_offsets[has_letter]
    windows = windows[has_letter]
    counts = np.zeros(len(texts) << hash_bits, np.float32)
    for size in NGRAM_BYTES:
        hashes = ((windows & np.uint32(256**size - 1)) + np.uint32(size)) * np.uint32(
            0x9E3779B1
        )
        counts += np.bincount(
            row_offsets + (hashes >> (32 - hash_bits)), minlength=len(counts)
        )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def script_counts(texts: pa.Array) -> np.ndarray:
    """Count the letters in each text by script."""
    data, offsets = text_bytes(texts)
    non_ascii = np.flatnonzero(data >= 0x80)
    characters = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<U1"
    )
    script_ids = (
        np.searchsorted(_SCRIPT_RANGE_STARTS, characters.view("<u4"), "right") - 1
    )
    flat_indices = (
        np.searchsorted(offsets, non_ascii[data[non_ascii] >= 0xC0]) - 1
    ) * len(_SCRIPT_RANGE_STARTS) + script_ids
    counts = np.bincount(
        flat_indices[np.strings.isalpha(characters)],
        minlength=len(texts) * len(_SCRIPT_RANGE_STARTS),
    )
    counts[:: len(_SCRIPT_RANGE_STARTS)] += np.add.reduceat(
        (data | 0x20) - np.uint8(ord("a")) < 26, offsets, dtype=np.int64
    )[:-1]
    return counts.reshape(len(texts), -1)


@dataclass(frozen=True)
class LanguageClassifier:
    """Fitted language identification model.

    ``code`` and ``reliability`` have one row per language. Both, along with ``weights`` and ``bias``, have one
    column per codeword bit. ``scripts`` is a boolean mask of the scripts used by the training languages.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    scripts: np.ndarray

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert per-bit logits to language probabilities using the weighted loss against each codeword."""
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        losses = sum(
            np.logaddexp(0, -bit * logits) @ (bit_weights * (self.code == bit)).T
            for bit in (1, -1)
        )
        # Two codewords differ in about half of their bits, so twice the mean loss is on the scale of one logit.
        likelihoods = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        probs = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            profiles = ngram_profiles(texts, len(self.weights).bit_length() - 1)
            has_letter = (
                pc.match_substring_regex(texts, _LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            probs[:, 2:] = (
                self.decode(profiles @ self.weights.astype(np.float64) + self.bias)
                * has_letter[:, None]
            )
        # The first two columns are placeholders that act as the top two predictions when all probabilities are zero.
        second_prob, top_prob = np.sort(probs, axis=1)[:, -2:].T.copy()
        predicted_langs = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        letter_counts = script_counts(texts)
        is_unknown_script = (
            letter_counts @ ~self.scripts
            > MAX_FOREIGN_SHARE * letter_counts.sum(axis=1)
        )
        fields = [
            predicted_langs,
            pa.array(top_prob),
            pa.array((top_prob - second_prob < AMBIGUITY_MARGIN) | is_unknown_script),
        ]
        return pa.StructArray.from_arrays(
            fields, names=["lang_pred", "score", "ambiguous"]
        )

    def predict(self, text_col: Column | str = "text") -> Column:
        """Return a struct of the predicted language ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag.

        A prediction is ambiguous if the second-best language is within ``AMBIGUITY_MARGIN``, or if most letters are
        in scripts unseen during training, which makes the predicted bits meaningless. Null texts, texts without
        letters and all inputs to a model with no languages get ``und`` with a score of 0 and are flagged ambiguous.
        """
        return map_texts(text_col, self._predict, _PREDICTION_SCHEMA)


def _sample_excerpt(size: int) -> Column:
    start = F.pmod(
        F.hash("text", F.lit(size)), F.greatest(F.length("text") - size, F.lit(1))
    )
    return F.substring("text", 1 + start, F.lit(size))


def _sparse_profiles(
    batches: Iterable[pa.RecordBatch], hash_bits: int
) -> Iterator[tuple[str, bytes, list]]:
    """Yield each text's language, non-zero profile entries as ``_SPARSE_ENTRY_DTYPE`` bytes, and script counts."""
    for chunk in chunk_text_batches(batches):
        profiles = ngram_profiles(chunk["text"], hash_bits)
        letter_counts = script_counts(chunk["text"]).tolist()
        for lang, profile, counts_by_script in zip(
            chunk["lang"].to_pylist(), profiles, letter_counts, strict=True
        ):
            indices = np.flatnonzero(profile)
            entries = np.empty(len(indices), _SPARSE_ENTRY_DTYPE)
            entries["cell"], entries["value"] = indices, profile[indices]
            yield lang, entries.tobytes(), counts_by_script


def _fit_classifier(
    batches: Iterable[pa.RecordBatch], config: TrainingConfig
) -> LanguageClassifier:
    examples = sorted(_sparse_profiles(batches, config.hash_bits))
    languages, labels = np.unique(
        np.array([lang for lang, *_ in examples], object), return_inverse=True
    )
    codewords = build_codewords(len(languages))
    weights = np.zeros((1 << config.hash_bits, codewords.shape[1]), np.float32)
    bias = np.zeros(codewords.shape[1], np.float32)
    rng = np.random.default_rng(config.seed)

    def to_dense(rows: np.ndarray) -> np.ndarray:
        packed = [examples[row][1] for row in rows]
        entries = np.frombuffer(b"".join(packed), _SPARSE_ENTRY_DTYPE)
        matrix = np.zeros((len(rows), len(weights)), np.float32)
        row_indices = np.repeat(
            np.arange(len(rows)),
            [len(profile) // _SPARSE_ENTRY_DTYPE.itemsize for profile in packed],
        )
        matrix[row_indices, entries["cell"]] = entries["value"]
        return matrix

    def compute_gradients() -> list[np.ndarray]:
        rows = rng.integers(len(labels), size=_BATCH_ROWS)
        inputs = to_dense(rows)
        errors = (
            sigmoid(inputs @ weights + bias) - (codewords[labels[rows]] > 0)
        ) / _BATCH_ROWS
        return [inputs.T @ errors + 1e-6 * weights, errors.sum(axis=0)]

    correct_counts = np.ones(codewords.shape)
    if len(languages) > 1:
        minimize_adam(
            [weights, bias], compute_gradients, config.steps, rates=[0.1, 0.01]
        )
        for rows in np.array_split(
            np.arange(len(labels)), -(-len(labels) // _BATCH_ROWS)
        ):
            np.add.at(
                correct_counts,
                labels[rows],
                (to_dense(rows) @ weights + bias) * codewords[labels[rows]] > 0,
            )
    letter_counts = np.zeros((len(languages), len(_SCRIPT_RANGE_STARTS)))
    for label, (*_, counts_by_script) in zip(labels, examples, strict=True):
        letter_counts[label] += counts_by_script
    known_scripts = (
        letter_counts > MIN_SCRIPT_SHARE * letter_counts.sum(axis=1, keepdims=True)
    ).any(axis=0)
    return LanguageClassifier(
        tuple(languages), codewords, correct_counts, weights, bias, known_scripts
    )


def fit_language_classifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageClassifier:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters.

    Training runs in the single task that receives the bounded sample; only the model is collected to the driver.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"fields": [pickle.dumps(vars(_fit_classifier(batches, config)))]}
        )

    limit_arrow_batch_bytes(docs.sparkSession)
    labelled_df = docs.select(
        "doc_id", F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string")
    )
    sample_df = bounded_sample(
        labelled_df.dropna(subset="lang"),
        config.sample_rows,
        ["doc_id", "text"],
        stratum="lang",
    )
    text_variants = F.array("text", *map(_sample_excerpt, config.excerpt_chars))
    train_df = sample_df.select("lang", F.explode(text_variants).alias("text")).filter(
        F.col("text").rlike(_LETTER_PATTERN)
    )
    model_rows = (
        train_df.coalesce(1).mapInArrow(fit_partition, "fields binary").collect()
    )
    return (
        LanguageClassifier(**pickle.loads(model_rows[0].fields))
        if model_rows
        else _fit_classifier([], config)
    )


def identify_language(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add the fields of ``LanguageClassifier.predict`` to ``docs``, replacing columns with the same names.

    Each row is classified independently from its full, untruncated text, so null ids and duplicate rows are allowed.
    Null and empty texts get ``und``. Ties go to the language that sorts first. Empty input gives empty output.
    """
    return with_fields(docs, model.predict())


def filter_by_language(
    docs: DataFrame, model: LanguageClassifier, languages: tuple[str, ...] | None = None
) -> DataFrame:
    """Filter ``docs`` to rows unambiguously classified as one of ``languages`` (default: all model languages)."""
    prediction = model.predict()
    allowed_languages = model.languages if languages is None else languages
    return docs.filter(
        ~prediction["ambiguous"] & prediction["lang_pred"].isin(*allowed_languages)
    )
