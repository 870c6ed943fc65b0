"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a latent vector, and the dot product of two vectors models the interaction
between their terms. An insult combined with a mention of a group can therefore score higher than the
two do separately, which a linear model cannot express. Terms are hashes of words and their stems. Each
is scaled by its squared log-count ratio between the classes (after Wang and Manning, 2012), which prevents
overfitting on a few hundred labels. The model keeps the ``MAX_TERMS`` most discriminative terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staywatch.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
    sigmoid,
    is_run_start,
)
from staywatch.llm.batches import (
    Columns,
    with_computed_columns,
    slice_bounds,
    temp_column_name,
)
from staywatch.llm.factorization import FACTORS, FactorizationMachine, SparseRows
from staywatch.llm.sampling import Sample, SampleLimit, draw_stratified_sample
from staywatch.llm.words import (
    LOWERCASE_SPLIT_ON_PUNCTUATION,
    HASH_MULTIPLIER,
    Words,
    lowercase_code_points,
)

THRESHOLD = 0.3
SAMPLE_LIMIT = SampleLimit(rows=8000, text_bytes=24 * 2**20)
MAX_TERMS = 1024
STEM_LENGTHS = (4, 5, 6, 7)
SHORT_TEXT_WORDS = 100
# Smoothing pseudo-count per term, split between the classes in proportion to their total term frequency.
TERM_FREQUENCY_PRIOR = 30
MAX_SCALE = 5


@dataclass(frozen=True)
class TermVocabulary:
    """A model's term hashes and their scale factors."""

    hashes: np.ndarray
    scales: np.ndarray

    @classmethod
    def choose(cls, texts: pa.Array, is_toxic: np.ndarray) -> TermVocabulary:
        """Select the top terms by squared log ratio of toxic to clean frequency. Both classes must be present."""
        partial_sums = pa.concat_tables(
            _sum_term_frequencies_by_class(texts[chunk], is_toxic[chunk])
            for chunk in slice_bounds(texts)
        )
        totals = partial_sums.group_by("term", use_threads=False).aggregate(
            [("toxic", "sum"), ("clean", "sum")]
        )
        hashes, *class_freqs = (
            totals[name].to_numpy() for name in ("term", "toxic_sum", "clean_sum")
        )
        prior = TERM_FREQUENCY_PRIOR / max(sum(freqs.sum() for freqs in class_freqs), 1)
        toxic_rates, clean_rates = (
            freqs / max(freqs.sum(), 1) + prior for freqs in class_freqs
        )
        term_scores = np.log(toxic_rates / clean_rates) ** 2
        top_indices = np.lexsort((hashes, -term_scores))[:MAX_TERMS]
        return cls(
            hashes[top_indices],
            MAX_SCALE * term_scores[top_indices] / term_scores.max(initial=1e-9),
        )

    def features(self, texts: pa.Array) -> SparseRows:
        flat_indices = [np.zeros(0, int)]
        values = [np.zeros(0)]
        num_features = max(len(self.hashes), 1)
        for chunk in slice_bounds(texts):
            words = Words.split(texts[chunk], LOWERCASE_SPLIT_ON_PUNCTUATION)
            rows, columns = self._occurrences(words)
            indices, counts = np.unique(
                rows * num_features + columns, return_counts=True
            )
            flat_indices.append(indices + chunk.start * num_features)
            values.append(
                _scaled_term_frequency(counts, words.counts[indices // num_features])
                * self.scales[indices % num_features]
            )
        rows, columns = np.divmod(np.concatenate(flat_indices), num_features)
        return SparseRows(
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            columns,
            np.concatenate(values),
            num_features,
        )

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and feature index of every occurrence of an in-vocabulary term."""
        vocabulary, word_ids = words.vocabulary()
        hashes = _hashed_terms(vocabulary)
        columns = (
            pc.index_in(hashes.ravel(), value_set=pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
        )
        term_offsets = lengths_to_offsets(
            (columns >= 0).reshape(hashes.shape).sum(axis=1)
        )
        starts = term_offsets[word_ids]
        stops = term_offsets[word_ids + 1]
        return (
            np.repeat(offsets_to_run_ids(words.bounds), stops - starts),
            columns[columns >= 0][expand_ranges(starts, stops)],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``prior_shift`` is added to the logit to correct for oversampling the minority class."""

    terms: TermVocabulary
    machine: FactorizationMachine
    prior_shift: float

    def scores(self, texts: pa.Array) -> Columns:
        return [
            sigmoid(self.machine.logits(self.terms.features(texts)) + self.prior_shift)
        ]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit = SAMPLE_LIMIT
) -> ToxicityModel:
    """Fit on a bounded sample of ``docs (doc_id, text)`` that have a row in ``labels (doc_id, label)``; 1 is toxic.

    The model always scores 0 if the sample has no toxic texts, and always 1 if it has only toxic texts.
    """
    return train(draw_stratified_sample(docs, labels, bound))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add or replace a column with the probability that the whole text is toxic. Null text is treated as empty."""
    return with_computed_columns(docs, model.scores, f"`{column}` double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Duplicate rows are all kept or all dropped."""
    score_col = temp_column_name()
    return (
        score_toxicity(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def train(sample: Sample, factors: int = FACTORS) -> ToxicityModel:
    is_toxic = sample.is_class(1)
    if is_toxic.any() and not is_toxic.all():
        terms = TermVocabulary.choose(sample.texts, is_toxic)
        weights = sample.weights
        prior_shift = float(
            np.log(weights[is_toxic].mean() / weights[~is_toxic].mean())
        )
    else:
        terms = TermVocabulary(np.zeros(0, np.uint32), np.zeros(0))
        prior_shift = np.inf if is_toxic.any() else -np.inf
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(terms.features(sample.texts), is_toxic, factors),
        prior_shift,
    )


def _scaled_term_frequency(
    term_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return sublinear term frequency: the square root of the count in short texts, or of the rate in long ones."""
    return np.sqrt(term_counts / (1 + word_counts / SHORT_TEXT_WORDS))


def _hashed_terms(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of 32-bit hashes per word: the full word, then its stems, with 0 where the word is too short."""
    code_points, offsets = lowercase_code_points(vocabulary)
    starts, stops = offsets[:-1], offsets[1:]
    char_positions = np.arange(len(code_points)) - np.repeat(starts, stops - starts)
    char_hashes = (
        char_positions.astype(np.uint64) << 21 | code_points
    ) * HASH_MULTIPLIER
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum((char_hashes ^ char_hashes >> 32) * HASH_MULTIPLIER),
        ]
    )
    ends = np.column_stack([stops, *(starts + length for length in STEM_LENGTHS)])
    hashes = (
        (prefix_sums.take(ends, mode="clip") - prefix_sums[starts, None]) >> 32
    ).astype(np.uint32)
    hashes[:, 1:] *= ends[:, 1:] < stops[:, None]
    return hashes


def _sum_term_frequencies_by_class(texts: pa.Array, is_toxic: np.ndarray) -> pa.Table:
    """Sum each term's scaled frequency separately over the toxic and the clean texts."""
    words = Words.split(texts, LOWERCASE_SPLIT_ON_PUNCTUATION)
    vocabulary, word_ids = words.vocabulary()
    term_doc_keys = (_hashed_terms(vocabulary).astype(np.int64) * len(texts))[
        word_ids
    ] + offsets_to_run_ids(words.bounds)[:, None]
    term_doc_keys, counts = np.unique(
        term_doc_keys[term_doc_keys >= len(texts)], return_counts=True
    )
    terms, rows = np.divmod(term_doc_keys, len(texts))
    offsets = np.append(np.flatnonzero(is_run_start(terms)), len(terms))
    freqs = _scaled_term_frequency(counts, words.counts[rows]).astype(np.float32)
    sums = {
        "toxic": run_sums(freqs * is_toxic[rows], offsets),
        "clean": run_sums(freqs * ~is_toxic[rows], offsets),
    }
    return pa.table({"term": terms[offsets[:-1]].astype(np.uint32), **sums})
