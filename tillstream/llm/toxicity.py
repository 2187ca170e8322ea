"""Toxicity classification using positive-unlabelled (PU) learning, which needs no confirmed clean documents.

Unlabelled text is a mixture of both classes. Given the class prior, the loss on clean text can therefore be estimated
as the loss on unlabelled text minus the prior-weighted loss on toxic text. A flexible model drives this estimate
below zero by overfitting, so it is clamped at zero (Kiryo, Niu, du Plessis and Sugiyama,
"Positive-unlabeled learning with non-negative risk estimator", 2017).

A text's *terms* are its words (lowercased runs of letters) and their prefixes, which act as stems for inflected forms.
Spark computes document frequencies over the corpus and selects terms indicative of toxicity as features (*cues*). A
linear classifier over the cues is then fitted in numpy on a bounded sample, and Spark applies it to each full text.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, xxhash64

from tillstream.functions.sql import named_columns
from tillstream.llm.arrays import (
    lengths_to_bounds,
    mix64,
    parent_indices,
    sorted_unique,
    concat_ranges,
)
from tillstream.llm.chunks import (
    Columns,
    to_list_array,
    as_numpy,
    list_lengths,
    map_chunks,
)
from tillstream.llm.piece_model import to_code_points
from tillstream.llm.texts import Words, select_ids_and_texts, split_words
from tillstream.scratch import pin

STEM_LENGTHS = (4, 5, 6, 7)
# Model size limits: candidate terms (the most frequent in toxic examples), and cues selected from those candidates.
MOST_TERMS, MOST_CUES = 500_000, 4_096
# Minimum log-likelihood ratio, against chance, of a cue's frequency in toxic examples.
MIN_EVIDENCE = 5.0

_STEPS, _STEP_SIZE, _RIDGE = 300, 0.1, 0.01


class Features(NamedTuple):
    """Sparse binary features as (``text``, ``cue``) index pairs, plus the word count of each text."""

    text: np.ndarray
    cue: np.ndarray
    word_counts: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """Length normalization factor. Downweights cues in long texts, where they are more likely to occur by chance."""
        return (1 + self.word_counts / 100) ** -0.25

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's predicted probability. ``weights`` holds one weight per cue, followed by the bias."""
        log_odds = (
            np.bincount(self.text, weights[self.cue], len(self.word_counts))
            * self.scale
            + weights[-1]
        )
        return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class Model:
    cues: pd.Index
    weights: np.ndarray


def train(
    docs: DataFrame,
    confirmed_toxic: DataFrame,
    toxic_share: float,
    most_examples: int = 20_000,
) -> Model:
    """Train on ``docs`` as unlabelled data, using those with a ``doc_id`` in ``confirmed_toxic`` as positives.

    ``toxic_share`` is the class prior: the fraction of all documents that are toxic, confirmed or not. The classifier
    is fitted on about ``most_examples`` unlabelled documents and at most that many positives, sampled by id hash.

    Null text is treated as empty, rows of ``docs`` are not deduplicated, and null ids never match a positive. With no
    positives, the model classifies nothing as toxic.
    """
    texts = select_ids_and_texts(docs)
    doc_count = texts.count()
    labels = confirmed_toxic.selectExpr(
        "bigint(doc_id) AS doc_id", "true AS is_toxic"
    ).distinct()
    positives = broadcast(pin(labels.orderBy(xxhash64("doc_id")).limit(most_examples)))
    cues = _select_cue_terms(
        texts, texts.join(positives, "doc_id", "left_semi"), doc_count, toxic_share
    )

    is_sampled = f"pmod(xxhash64(doc_id), {max(doc_count, 1)}) < {most_examples}"
    sample = texts.join(positives, "doc_id", "left").where(f"is_toxic OR {is_sampled}")
    schema = "is_toxic BOOLEAN, is_drawn BOOLEAN, cues ARRAY<SMALLINT>, words BIGINT"
    examples = map_chunks(
        sample.selectExpr("is_toxic IS NOT NULL", is_sampled, "text"),
        partial(_build_examples, cues),
        schema,
    )
    is_toxic, is_unlabelled, cue_lists, word_counts = (
        column.combine_chunks() for column in examples.toArrow().columns
    )
    features = Features(
        parent_indices(list_lengths(cue_lists)),
        as_numpy(cue_lists.flatten()),
        as_numpy(word_counts),
    )
    return Model(
        cues,
        fit(
            features,
            len(cues),
            as_numpy(is_toxic),
            as_numpy(is_unlabelled),
            toxic_share,
        ),
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` in [0, 1] based only on its text, and ``predicted`` (1 if score >= 0.5).

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty text gets the
    lowest score.
    """

    def score_chunk(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        return doc_ids, _extract_features(texts, model.cues).probabilities(
            model.weights
        )

    scores = map_chunks(
        select_ids_and_texts(docs), score_chunk, "doc_id BIGINT, score DOUBLE"
    )
    return scores.selectExpr("*", "int(score >= 0.5) AS predicted")


def fit(
    features: Features,
    cue_count: int,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    toxic_share: float,
) -> np.ndarray:
    """Minimise the non-negative PU risk under the sigmoid loss with Adam, keeping cue weights non-negative."""
    pos_coef = toxic_share * is_toxic / max(is_toxic.sum(), 1)
    neg_coef = is_unlabelled / max(is_unlabelled.sum(), 1) - pos_coef
    l2_penalty = _RIDGE / max(is_unlabelled.sum(), 1)
    initial_prob = np.clip(toxic_share, 0.01, 0.49)
    weights = np.append(np.zeros(cue_count), np.log(initial_prob / (1 - initial_prob)))
    moment1, moment2 = np.zeros((2, len(weights)))
    for step in range(1, _STEPS + 1):
        probs = features.probabilities(weights)
        # Risk = pos_coef @ (1 - probs) + max(neg_coef @ probs, 0). If neg_coef @ probs < 0, do gradient ascent on it instead.
        logit_grad = (
            (neg_coef - pos_coef if neg_coef @ probs >= 0 else -neg_coef)
            * probs
            * (1 - probs)
        )
        cue_grad = np.bincount(
            features.cue, (logit_grad * features.scale)[features.text], cue_count
        )
        gradient = np.append(cue_grad + l2_penalty * weights[:-1], logit_grad.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        weights -= (
            _STEP_SIZE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _select_cue_terms(
    texts: DataFrame, toxic_texts: DataFrame, doc_count: int, toxic_share: float
) -> pd.Index:
    """Select the top terms by log-likelihood ratio, among those with an estimated P(toxic | term) of at least 0.5."""
    candidates = (
        _document_frequencies(toxic_texts)
        .where("documents > 1")
        .orderBy(desc("documents"), "term")
    )
    terms, toxic_freq = map(as_numpy, candidates.limit(MOST_TERMS).toArrow().columns)
    terms, total_freq = pd.Index(terms), np.zeros(len(terms))
    if terms.empty:
        return terms
    matched_terms, counts = map(
        as_numpy, _document_frequencies(texts, terms).toArrow().columns
    )
    total_freq[terms.get_indexer(matched_terms)] = counts
    expected = toxic_texts.count() / (doc_count + 1)
    observed = toxic_freq / total_freq
    llr = toxic_freq * np.log(observed / expected)
    llr += (total_freq - toxic_freq) * np.log(
        np.maximum(1 - observed, 1e-12) / (1 - expected)
    )
    eligible_idx = np.flatnonzero(
        (llr >= MIN_EVIDENCE) & (toxic_share * observed / expected >= 0.5)
    )
    return terms[
        eligible_idx[np.argsort(-llr[eligible_idx], kind="stable")[:MOST_CUES]]
    ]


def _document_frequencies(
    texts: DataFrame, vocabulary: pd.Index | None = None
) -> DataFrame:
    """Count the ``documents`` that contain each ``term``."""

    def count_chunk_terms(chunk: pa.Array) -> Columns:
        _, term_idx, terms = _extract_terms(split_words(chunk), vocabulary)
        counts = np.bincount(term_idx, minlength=len(terms))
        return terms.to_numpy()[counts > 0], counts[counts > 0]

    partial_counts = map_chunks(
        texts.select("text"), count_chunk_terms, "term BIGINT, documents BIGINT"
    )
    return partial_counts.groupBy("term").agg(
        *named_columns(documents="sum(documents)")
    )


def _build_examples(
    cues: pd.Index, is_toxic: pa.Array, is_drawn: pa.Array, texts: pa.Array
) -> Columns:
    text_idx, cue_idx, word_counts = _extract_features(texts, cues)
    bounds = lengths_to_bounds(np.bincount(text_idx, minlength=len(texts)))
    return (
        is_toxic,
        is_drawn,
        to_list_array(cue_idx.astype(np.int16), bounds),
        word_counts,
    )


def _extract_features(texts: pa.Array, cues: pd.Index) -> Features:
    words = split_words(texts)
    text_idx, cue_idx, _ = _extract_terms(words, cues)
    return Features(text_idx, cue_idx, np.diff(words.bounds))


def _extract_terms(
    words: Words, vocabulary: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray, pd.Index]:
    """Return the distinct (text, term) pairs in text order as two index arrays, plus the vocabulary of term hashes.

    If ``vocabulary`` is given, terms outside it are ignored.
    """
    runs = split_words(
        pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM]+", " ")
    )
    code_points, lengths = to_code_points(runs.distinct.take(runs.codes))
    # Cumulative sums of (position, letter) hashes give a hash for each prefix. A full run uses the bitwise complement.
    positions = concat_ranges(0, lengths)
    bounds = lengths_to_bounds(lengths)
    sums = lengths_to_bounds(
        mix64((positions << 32 | code_points).view(np.uint64)).view(np.int64)
    )
    run_idx = [
        np.arange(len(lengths)),
        *(np.flatnonzero(lengths >= length) for length in STEM_LENGTHS),
    ]
    stems = (
        sums[bounds[idx] + size] - sums[bounds[idx]]
        for idx, size in zip(run_idx[1:], STEM_LENGTHS, strict=True)
    )
    term_hashes = np.concatenate([~np.diff(sums[bounds]), *stems])
    vocabulary = (
        pd.Index(sorted_unique(term_hashes)) if vocabulary is None else vocabulary
    )
    term_idx = vocabulary.get_indexer(term_hashes)
    word_idx = parent_indices(np.diff(runs.bounds))[np.concatenate(run_idx)]
    word_terms = sorted_unique(word_idx[term_idx >= 0] << 32 | term_idx[term_idx >= 0])

    counts = np.bincount(word_terms >> 32, minlength=len(words.distinct))
    text_words = sorted_unique(
        (parent_indices(np.diff(words.bounds)) << 32 | words.codes)[
            counts[words.codes] > 0
        ]
    )
    word_codes = text_words & 0xFFFFFFFF
    terms = (
        word_terms[
            concat_ranges(lengths_to_bounds(counts)[word_codes], counts[word_codes])
        ]
        & 0xFFFFFFFF
    )
    text_terms = sorted_unique(
        np.repeat(text_words - word_codes, counts[word_codes]) | terms
    )
    return text_terms >> 32, text_terms & 0xFFFFFFFF, vocabulary
