"""Language identification using averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each word's character n-grams are hashed into an embedding table, and a text is represented by their mean
embedding. Both layers are trained with stochastic gradient descent. Held-out documents are then used
to calibrate the probabilities and choose the score threshold below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staywatch.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
    is_run_start,
)
from staywatch.llm.batches import Columns, with_computed_columns
from staywatch.llm.sampling import Sample, SampleLimit, draw_stratified_sample
from staywatch.llm.words import (
    SPACE,
    Words,
    lowercase_code_points,
    build_translation_table,
)

UNDETERMINED = "und"
SAMPLE_LIMIT = SampleLimit(rows=4000, text_bytes=4 * 2**20)
TARGET_PRECISION = 0.99
# Always reject a prediction that is more likely wrong than right.
MIN_THRESHOLD = 0.5

SPLIT_ON_NON_LETTERS = build_translation_table(rb"[^A-Za-z\x80-\xFF]", fold_case=True)
SUBWORD_LENGTHS = (1, 2, 3, 4, 5)
BUCKET_BITS = 16
# Padding bucket for n-grams that would cross a word boundary. Its embedding stays zero.
NO_SUBWORD = 0
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
WORDS_PER_BATCH = 2**13

DIMENSIONS = 16
PASSAGE_WORDS = 8
MINIBATCH_SIZE = 128
TARGET_STEPS = 400
MAX_EPOCHS = 20
LEARNING_RATE = 1.0
CALIBRATION_INTERVAL = 8
TEMPERATURES = (0.15, 0.2, 0.3, 0.45, 0.7, 1.0, 1.5, 2.2)
SHORT_TEXT_PENALTIES = (0.0, 0.5, 1.0, 2.0, 4.0)


@dataclass(frozen=True)
class Subwords:
    """Hashed n-grams for a vocabulary: word ``w`` maps to ``buckets[offsets[w]:offsets[w + 1]]``."""

    buckets: np.ndarray
    offsets: np.ndarray
    characters: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> Subwords:
        """Hash each word's n-grams. Spaces mark word boundaries, so prefixes and suffixes are distinct n-grams."""
        code_points, offsets = lowercase_code_points(vocabulary)
        padded = np.pad(code_points, (1, max(SUBWORD_LENGTHS)), constant_values=SPACE)
        buckets = np.empty((len(code_points), len(SUBWORD_LENGTHS)), np.uint16)
        hashes = np.zeros(len(code_points), np.uint32)
        within_word = np.ones(len(code_points), bool)
        for column, length in enumerate(SUBWORD_LENGTHS):
            last_chars = padded[length - 1 :][: len(code_points)]
            hashes = (hashes + last_chars) * HASH_MULTIPLIER
            buckets[:, column] = (hashes >> (32 - BUCKET_BITS)) * (
                within_word if length > 1 else last_chars != SPACE
            )
            within_word &= (last_chars != SPACE) | (length == 1)
        return cls(buckets.ravel(), offsets * len(SUBWORD_LENGTHS), code_points)

    def spelled_with(self, alphabet: np.ndarray) -> np.ndarray:
        """Return a mask of the words that contain only characters in ``alphabet``."""
        return ~run_sums(
            ~np.isin(self.characters, alphabet), self.offsets // len(SUBWORD_LENGTHS)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    The logits for a text of ``n`` words are divided by ``temperature + short_penalty / sqrt(n)``. A word with
    a character outside ``alphabet`` gets a zero vector, since its buckets were trained on other n-grams.
    """

    languages: list[str]
    alphabet: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    short_penalty: float = 0.0
    threshold: float = MIN_THRESHOLD

    def probabilities(self, words: Words) -> np.ndarray:
        """Return calibrated probabilities with one row per text and one column per language."""
        return _softmax(
            self.logits(words), words.counts, self.temperature, self.short_penalty
        )

    def logits(self, words: Words) -> np.ndarray:
        # Mean pooling and the output projection are both linear, so project first when few languages make it cheaper.
        project_first = len(self.languages) < DIMENSIONS
        table = self.embeddings @ self.weights if project_first else self.embeddings
        table_with_count = np.column_stack(
            [table, np.arange(len(table)) != NO_SUBWORD]
        ).astype(np.float32)
        vocabulary, word_ids = words.vocabulary()
        word_sums = np.empty((len(vocabulary), table_with_count.shape[1]), np.float32)
        for start in range(0, len(vocabulary), WORDS_PER_BATCH):
            subwords = Subwords.of(vocabulary[start : start + WORDS_PER_BATCH])
            batch_sums = word_sums[start : start + WORDS_PER_BATCH]
            batch_sums[:] = run_sums(
                table_with_count.take(subwords.buckets, axis=0), subwords.offsets
            )
            batch_sums[~subwords.spelled_with(self.alphabet), :-1] = 0
        text_sums = run_sums(
            word_sums.astype(float).take(word_ids, axis=0), words.bounds
        )
        means = text_sums[:, :-1] / np.maximum(text_sums[:, -1:], 1)
        return means if project_first else means @ self.weights

    def predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            ]
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        probabilities = self.probabilities(Words.split(texts, SPLIT_ON_NON_LETTERS))
        predictions = np.where(
            has_letter, probabilities.argmax(axis=1), len(self.languages)
        )
        scores = probabilities.max(axis=1) * has_letter
        return [
            pa.array([*self.languages, UNDETERMINED]).take(predictions),
            scores,
            ~has_letter | (scores < self.threshold),
        ]


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = SAMPLE_LIMIT,
    target_precision: float = TARGET_PRECISION,
) -> LanguageModel:
    """Fit a model on a bounded sample of ``docs (doc_id, text)`` with languages from ``labels (doc_id, label)``.

    Uses the lowest rejection threshold that achieves ``target_precision`` on the calibration set.
    """
    return train(draw_stratified_sample(docs, labels, bound), target_precision)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the columns ``lang_pred``, ``score`` (its calibrated probability) and ``rejected``.

    ``lang_pred`` is the most likely language, even when ``rejected`` for low confidence; ties are broken
    by sort order. If the text is null or has no letters, or the model was trained without labels, the
    result is ``und`` with score 0 and is rejected. Duplicate rows get the same prediction.
    """
    return with_computed_columns(
        docs, model.predict, "lang_pred string, score double, rejected boolean"
    )


def train(sample: Sample, target_precision: float = TARGET_PRECISION) -> LanguageModel:
    """Train with SGD, holding out every eighth document of each language for calibration."""
    rng = np.random.default_rng(0)
    holdout_mask = np.zeros(len(sample.labels), bool)
    for language in range(len(sample.classes)):
        holdout_mask[
            np.flatnonzero(sample.labels == language)[
                CALIBRATION_INTERVAL - 1 :: CALIBRATION_INTERVAL
            ]
        ] = True
    train_texts, holdout_texts = (
        Words.split(sample.texts.filter(mask), SPLIT_ON_NON_LETTERS)
        for mask in (~holdout_mask, holdout_mask)
    )
    model = _fit_sgd(
        sample.classes,
        *_split_into_passages(train_texts, sample.labels[~holdout_mask], rng),
        rng,
    )
    return _calibrate(
        model, holdout_texts, sample.labels[holdout_mask], target_precision, rng
    )


def _split_into_passages(
    texts: Words, labels: np.ndarray, rng: np.random.Generator
) -> tuple[Words, np.ndarray]:
    """Split texts into labelled passages of random length, since short texts are the hardest to classify."""
    bounds = np.union1d(
        texts.bounds, np.flatnonzero(rng.random(texts.bounds[-1]) < 1 / PASSAGE_WORDS)
    )
    return (
        replace(texts, bounds=bounds),
        labels[offsets_to_run_ids(texts.bounds)[bounds[:-1]]],
    )


def _fit_sgd(
    languages: list[str], passages: Words, labels: np.ndarray, rng: np.random.Generator
) -> LanguageModel:
    """Minimize cross-entropy with minibatch SGD for one epoch, or several if the sample is small."""
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))).astype(
        np.float32
    )
    vocabulary, word_ids = passages.vocabulary()
    subwords = Subwords.of(vocabulary)
    lengths = passages.counts
    steps_per_epoch = -(-len(labels) // MINIBATCH_SIZE)
    num_steps = min(max(TARGET_STEPS, steps_per_epoch), MAX_EPOCHS * steps_per_epoch)
    batch_size = min(MINIBATCH_SIZE, len(labels))
    for step, batch in enumerate(
        np.resize(rng.permutation(len(labels)), (num_steps, batch_size))
    ):
        batch_word_ids = word_ids[
            expand_ranges(passages.bounds[batch], passages.bounds[batch + 1])
        ]
        starts = subwords.offsets[batch_word_ids]
        stops = subwords.offsets[batch_word_ids + 1]
        buckets = subwords.buckets[expand_ranges(starts, stops)]
        rows = np.repeat(
            np.repeat(np.arange(len(batch)), lengths[batch]), stops - starts
        )
        is_valid = buckets != NO_SUBWORD
        learning_rate = LEARNING_RATE * (1 - step / num_steps)
        _sgd_step(
            embeddings,
            weights,
            rows[is_valid],
            buckets[is_valid],
            labels[batch],
            learning_rate,
        )
    return LanguageModel(languages, np.unique(subwords.characters), embeddings, weights)


def _sgd_step(
    embeddings: np.ndarray,
    weights: np.ndarray,
    rows: np.ndarray,
    buckets: np.ndarray,
    labels: np.ndarray,
    learning_rate: float,
) -> None:
    """Update both layers in place from a minibatch, where passage ``rows[i]`` contains subword ``buckets[i]``."""
    subword_counts = np.bincount(rows, minlength=len(labels))
    pooling_weights = (1 / np.maximum(subword_counts, 1)).astype(np.float32)[:, None]
    means = (
        run_sums(embeddings.take(buckets, axis=0), lengths_to_offsets(subword_counts))
        * pooling_weights
    )
    errors = learning_rate * (
        _softmax(means @ weights) - (labels[:, None] == np.arange(weights.shape[1]))
    ).astype(np.float32)
    order = np.argsort(buckets, kind="stable")
    run_starts = np.flatnonzero(is_run_start(buckets[order]))
    gradients = (errors @ weights.T * pooling_weights).take(rows[order], axis=0)
    embeddings[buckets[order[run_starts]]] -= np.add.reduceat(gradients, run_starts)
    weights -= means.T @ errors / len(labels)


def _calibrate(
    model: LanguageModel,
    texts: Words,
    labels: np.ndarray,
    target_precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Grid-search the temperature and short-text penalty by likelihood, then choose the rejection threshold.

    The search weights full texts and their passages equally; the threshold uses full texts only.
    Returns the model unchanged if the texts contain no words.
    """
    if not texts.counts.any():
        return model
    text_logits, (passages, passage_labels) = model.logits(texts), _split_into_passages(
        texts, labels, rng
    )
    datasets = [
        (text_logits, texts.counts, labels),
        (model.logits(passages), passages.counts, passage_labels),
    ]
    # Smooth the labels, as in Platt scaling, to avoid overconfidence on a small calibration set.
    smoothing = 1 / (len(labels) + 2)

    def log_likelihood(params: tuple[float, float]) -> float:
        log_probs = (
            (np.log(_softmax(logits, counts, *params) + 1e-300), y_true)
            for logits, counts, y_true in datasets
        )
        return sum(
            (1 - smoothing) * log_p[np.arange(len(y_true)), y_true].mean()
            + smoothing * log_p.mean()
            for log_p, y_true in log_probs
        )

    temperature, penalty = max(
        product(TEMPERATURES, SHORT_TEXT_PENALTIES), key=log_likelihood
    )
    probabilities = _softmax(text_logits, texts.counts, temperature, penalty)
    scores = probabilities.max(axis=1)
    order = np.argsort(-scores)
    precision = np.cumsum(
        probabilities.argmax(axis=1)[order] == labels[order]
    ) / np.arange(1, len(labels) + 1)
    min_score = scores[order][precision >= target_precision].min(
        initial=target_precision
    )
    threshold = (
        MIN_THRESHOLD
        if precision[-1] >= target_precision
        else max(min_score, MIN_THRESHOLD)
    )
    return replace(
        model,
        temperature=temperature,
        short_penalty=penalty,
        threshold=float(threshold),
    )


def _softmax(
    logits: np.ndarray,
    word_counts: np.ndarray | int = 1,
    temperature: float = 1,
    penalty: float = 0,
) -> np.ndarray:
    scaled = logits / np.reshape(
        temperature + penalty / np.sqrt(np.maximum(word_counts, 1)), (-1, 1)
    )
    exp_logits = np.exp(scaled - scaled.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
