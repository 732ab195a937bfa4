"""Linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO tagging."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from muster.llm.arrays import expand_group_indices

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_LOG_ZERO = -1e9
_LOG_ONE_HOT = np.where(np.eye(len(TAGS)), 0, _LOG_ZERO).astype(np.float32)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF parameterised by `weights[feature, tag]` and `transitions[tag, next tag]`.

    Sequences are concatenated, with `sizes[i]` tokens in sequence `i`, and each is implicitly
    padded with an `OUTSIDE` token at both ends. Features are passed as one array per feature slot,
    holding one feature index per token.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_slots: Iterable[np.ndarray],
        tags: np.ndarray,
        sizes: np.ndarray,
        n_features: int,
        n_epochs: int = 4,
        batch_size: int = 64,
        l2: float = 0.01,
    ) -> Self:
        """Maximise the tag likelihood with AdaGrad over unshuffled mini-batches of sequences."""
        active_features, features = np.unique(
            np.column_stack(list(feature_slots)), return_inverse=True
        )
        parameters = np.zeros((len(TAGS) + len(active_features), len(TAGS)))
        transitions = parameters[: len(TAGS)]
        weights = parameters[len(TAGS) :]
        squared_grad_sum = np.full(parameters.shape, 0.1)
        offsets = np.append(0, np.cumsum(sizes))
        for start in list(range(0, len(sizes), batch_size)) * n_epochs:
            seq_lengths = sizes[start : start + batch_size]
            batch = slice(offsets[start], offsets[start + len(seq_lengths)])
            scores = weights[features[batch]].sum(axis=1)
            emission_grad, transition_grad = _compute_gradient(
                scores, transitions, tags[batch], seq_lengths
            )
            gradient = -l2 * parameters
            gradient[: len(TAGS)] += transition_grad
            np.add.at(gradient[len(TAGS) :], features[batch], emission_grad[:, None, :])
            squared_grad_sum += gradient**2
            parameters += 0.5 * gradient / np.sqrt(squared_grad_sum)
        full_weights = np.zeros((n_features, len(TAGS)), np.float32)
        full_weights[active_features] = weights
        return cls(full_weights, transitions.astype(np.float32))

    def decode(
        self, feature_slots: Iterable[np.ndarray], sizes: np.ndarray
    ) -> np.ndarray:
        """Return the most likely tags for each sequence."""
        scores = np.zeros((sizes.sum(), len(TAGS)), np.float32)
        for features in feature_slots:
            scores += self.weights.take(features, axis=0)
        # Insert a forced OUTSIDE token after each sequence so all can be decoded as one chain.
        positions = np.arange(len(scores)) + np.repeat(np.arange(len(sizes)), sizes)
        chain = np.tile(_LOG_ONE_HOT[OUTSIDE], (len(scores) + len(sizes), 1))
        chain[positions] = scores
        return viterbi(chain, self.transitions)[positions]


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tags for a token chain with an implicit `OUTSIDE` at both ends.

    A chain of n tokens is split into about sqrt(n) blocks of sqrt(n) tokens, vectorised across
    blocks. The first pass tries every possible preceding tag to find the best tag at each block
    boundary, and the second decodes each block from that tag. The result is exact and takes
    O(sqrt(n)) sequential steps.
    """
    block_size = math.isqrt(len(scores)) + 1
    padded = np.tile(_LOG_ONE_HOT[OUTSIDE], (block_size * block_size, 1))
    padded[: len(scores)] = scores - scores[:, :1]
    emissions = np.ascontiguousarray(
        padded.reshape(block_size, block_size, -1).transpose(1, 2, 0)
    )

    def viterbi_step(best_scores: np.ndarray, emission: np.ndarray) -> np.ndarray:
        return (best_scores[..., None, :] + transitions[:, :, None]).max(
            axis=-3
        ) + emission

    block_scores = np.repeat(_LOG_ONE_HOT[:, :, None], block_size, axis=2)
    for emission in emissions:
        block_scores = viterbi_step(block_scores, emission)
    best_scores, backpointers = _LOG_ONE_HOT[OUTSIDE].astype(float), []
    for block in block_scores.transpose(2, 0, 1):
        path_scores = best_scores[:, None] + block
        best_scores = path_scores.max(axis=0)
        backpointers.append(path_scores.argmax(axis=0))
    boundary_tags = [OUTSIDE]
    for backpointer in reversed(backpointers):
        boundary_tags.append(backpointer[boundary_tags[-1]])
    boundary_tags = np.array(boundary_tags[::-1])

    trellis = [_LOG_ONE_HOT[:, boundary_tags[:-1]]]
    for emission in emissions[:-1]:
        trellis.append(viterbi_step(trellis[-1], emission))
    tags = [boundary_tags[1:]]
    for best_scores in reversed(trellis[1:]):
        tags.append((best_scores + transitions[:, tags[-1]]).argmax(axis=0))
    return np.array(tags[::-1]).T.ravel()[: len(scores)]


def _compute_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected per-token tag and transition counts, via forward-backward."""
    seq_ids, positions = expand_group_indices(sizes)
    one_hot = np.eye(len(TAGS))
    potentials = np.tile(one_hot[OUTSIDE], (sizes.max() + 2, len(sizes), 1))
    observed = potentials.copy()
    potentials[positions + 1, seq_ids] = np.exp(
        scores - scores.max(axis=1, keepdims=True)
    )
    observed[positions + 1, seq_ids] = one_hot[tags]
    exp_transitions = np.exp(transitions)
    forward = potentials.copy()
    backward = potentials.copy()
    for t in range(1, len(potentials)):
        forward[t] *= forward[t - 1] @ exp_transitions
        forward[t] /= forward[t].sum(axis=1, keepdims=True)
        backward[-1 - t] *= backward[-t] @ exp_transitions.T
        backward[-1 - t] /= backward[-1 - t].sum(axis=1, keepdims=True)
    pair_scores = forward[:-1, :, :, None] * exp_transitions * backward[1:, :, None, :]
    count_diff = observed[:-1, :, :, None] * observed[1:, :, None, :]
    count_diff -= pair_scores / pair_scores.sum(axis=(2, 3), keepdims=True)
    return count_diff.sum(axis=2)[positions, seq_ids], count_diff.sum(axis=(0, 1))
