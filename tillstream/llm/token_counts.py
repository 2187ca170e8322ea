"""Count unigram model tokens using dynamic programming over a trie of pre-tokens.

A unigram tokenizer splits a pre-token into the pieces with the highest total log-probability (Kudo, "Subword
regularization", 2018). The best score of a prefix does not depend on what follows it, so the distinct pre-tokens of
each chunk are stored in a trie, and each node's forward score and token count are computed once for all pre-tokens
sharing that prefix. A document's token count is the sum of the counts at its pre-tokens' terminal nodes.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstream.llm.arrays import lengths_to_bounds, parent_indices, concat_ranges
from tillstream.llm.chunks import Columns, as_numpy, map_chunks
from tillstream.llm.piece_model import (
    to_code_points,
    pre_tokenize,
    read_model,
    utf8_lengths,
)
from tillstream.llm.texts import select_ids_and_texts

# SentencePiece's log-probability penalty for an unknown character, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0

_CHUNK_BYTES = 4 << 20
_POINT_BITS = 21
# Scores are quantized to multiples of this step, so sums are exact and ties do not depend on summation order.
_SCORE_STEP = 2.0**-20


class Trie(NamedTuple):
    """Array-backed trie with nodes numbered breadth-first from the root (0). ``levels`` holds the per-level offsets."""

    parent: np.ndarray
    point: np.ndarray
    levels: np.ndarray
    terminals: np.ndarray


def count_tokens(docs: DataFrame, log_probabilities: dict[str, float]) -> DataFrame:
    """Return each row's ``doc_id``, ``n_pre_tokens``, and its best segmentation's ``n_tokens`` and ``log_probability``.

    Ties go to the segmentation with the longer final piece. An out-of-vocabulary character counts as one token per
    UTF-8 byte (byte fallback). BOS and EOS tokens are not counted.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty text yields zeros.
    """
    lattice = _Lattice(log_probabilities)

    def count_chunk_tokens(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        pre_tokens = pre_tokenize(texts)
        trie = build_trie(pre_tokens.distinct)
        scores, counts = lattice.forward(trie)
        terminals = trie.terminals[pre_tokens.codes]
        lengths = np.diff(pre_tokens.bounds)
        token_counts = np.diff(lengths_to_bounds(counts[terminals])[pre_tokens.bounds])
        return (
            doc_ids,
            lengths,
            token_counts,
            np.bincount(parent_indices(lengths), scores[terminals], len(lengths)),
        )

    schema = (
        "doc_id BIGINT, n_pre_tokens BIGINT, n_tokens BIGINT, log_probability DOUBLE"
    )
    return map_chunks(
        select_ids_and_texts(docs), count_chunk_tokens, schema, _CHUNK_BYTES
    )


def unigram_scores(model_path: str) -> dict[str, float]:
    """Return the log-probability of each piece in a SentencePiece model.

    Unigram model scores are already log-probabilities. BPE model scores are integers that only rank the pieces, so
    their probabilities are derived from the ranks using Zipf's law.
    """
    model = read_model(model_path)
    scores = model.scores[list(model.pieces.values())]
    if np.array_equal(scores, np.round(scores)):
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    return dict(zip(model.pieces, _quantize_scores(scores).tolist(), strict=True))


def build_trie(strings: pa.Array) -> Trie:
    """Build a trie from distinct, non-empty strings.

    In sorted order, each string adds nodes for the characters after its common prefix with the previous string.
    """
    order = as_numpy(pc.sort_indices(strings))
    code_points, lengths = to_code_points(strings.take(order))
    bounds = lengths_to_bounds(lengths)
    depth = concat_ranges(0, lengths)
    positions = np.arange(len(code_points))
    prev_length = np.repeat(np.append(0, lengths)[:-1], lengths)
    is_mismatch = (depth >= prev_length) | (
        code_points != code_points[positions - prev_length]
    )
    is_new = (
        np.maximum.accumulate(np.where(is_mismatch, positions, -1)) >= positions - depth
    )

    # With nodes sorted by (depth, position), a node's parent is the last node created before it on the previous level.
    nodes = np.sort(depth[is_new] << 32 | positions[is_new])
    parent = np.searchsorted(nodes, nodes - (1 << 32))
    terminals = np.empty(len(order), np.int64)
    terminals[order] = (
        np.searchsorted(nodes, (lengths - 1) << 32 | (bounds[1:] - 1)) + 1
    )
    levels = 1 + lengths_to_bounds(np.bincount(nodes >> 32))
    return Trie(
        np.append(0, parent),
        np.append(0, code_points[nodes & 0xFFFFFFFF]),
        levels,
        terminals,
    )


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.round(scores / _SCORE_STEP) * _SCORE_STEP


class _Lattice:
    """Vocabulary automaton that matches pieces in reverse, so it can traverse a trie from a node towards the root."""

    def __init__(self, log_probabilities: dict[str, float]):
        suffixes = sorted(
            {
                piece[start:]
                for piece in log_probabilities
                for start in range(len(piece))
            }
        )
        state_ids = {
            suffix: state_id for state_id, suffix in enumerate(["", *suffixes])
        }
        self._steps = pd.Index(
            [
                state_ids[suffix[1:]] << _POINT_BITS | ord(suffix[0])
                for suffix in suffixes
            ]
        )
        self._scores = _quantize_scores(
            np.array([log_probabilities.get(suffix, -np.inf) for suffix in state_ids])
        )
        self._scores[0] = -np.inf
        self._unknown_score = (
            self._scores[np.isfinite(self._scores)].min() - UNKNOWN_PENALTY
        )

    def forward(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and token count of the best segmentation of each node's prefix (Viterbi forward pass)."""
        suffix_states = self._endings(trie)
        is_unknown = np.isinf(self._scores[suffix_states[:, -1]])
        char_scores = np.where(
            is_unknown, self._unknown_score, self._scores[suffix_states[:, -1]]
        )
        char_token_counts = np.where(is_unknown, utf8_lengths(trie.point), 1)
        scores = np.zeros(len(trie.parent))
        counts = np.zeros(len(trie.parent), np.int64)
        # For each node in the current level, the ancestor where each suffix starts. Columns match `suffix_states`.
        ancestors = np.zeros((1, suffix_states.shape[1]), np.int64)
        prev_start = 0
        for start, end in pairwise(trie.levels.tolist()):
            parent = trie.parent[start:end]
            ancestors = np.concatenate(
                [ancestors[parent - prev_start, 1:], parent[:, None]], axis=1
            )
            prev_start = start
            path_scores = self._scores[suffix_states[start:end]]
            path_scores[:, -1] = char_scores[start:end]
            path_scores += scores[ancestors]
            best_idx = np.arange(end - start), path_scores.argmax(axis=1)
            best_ancestor = ancestors[best_idx]
            scores[start:end] = path_scores[best_idx]
            counts[start:end] = counts[best_ancestor] + np.where(
                best_ancestor == parent, char_token_counts[start:end], 1
            )
        return scores, counts

    def _endings(self, trie: Trie) -> np.ndarray:
        """Return the automaton states for each node's suffixes of length n, ..., 2, 1, or 0 if no piece has the suffix."""
        columns = []
        nodes = cursors = np.arange(1, len(trie.parent))
        states = np.zeros(len(nodes), np.int64)
        while len(nodes) or not columns:
            states = (
                self._steps.get_indexer(states << _POINT_BITS | trie.point[cursors]) + 1
            )
            columns.append(np.zeros(len(trie.parent), np.int32))
            columns[-1][nodes] = states
            is_active = (states > 0) & (trie.parent[cursors] > 0)
            nodes = nodes[is_active]
            cursors = trie.parent[cursors[is_active]]
            states = states[is_active]
        return np.stack(columns[::-1], axis=1)
