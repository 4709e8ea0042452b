"""Batched forward-backward inference over linear chains, in NumPy.

The chains are concatenated. Arrays have one row per state and one column per position, and `ends` marks
the last position of each chain.
"""

import math
from dataclasses import dataclass

import numpy as np

# Clamp log-potentials so that no state has zero probability and messages cannot underflow in float32.
_MIN_LOG_POTENTIAL = -30


@dataclass(frozen=True)
class Posterior:
    """Unary potentials and incoming forward and backward messages for each position."""

    transitions: np.ndarray
    ends: np.ndarray
    potentials: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        beliefs = self.forward * self.potentials * self.backward
        return beliefs / beliefs.sum(axis=0)

    def transition_counts(self) -> np.ndarray:
        """Return the expected transition count for each pair of states."""
        edge_starts = np.flatnonzero(~self.ends[:-1])
        left = (self.forward * self.potentials)[:, edge_starts]
        right = (self.potentials * self.backward)[:, edge_starts + 1]
        normalizers = ((self.transitions.T @ left) * right).sum(axis=0)
        return self.transitions * ((left / normalizers) @ right.T)


def forward_backward(
    unary_scores: np.ndarray, transition_scores: np.ndarray, ends: np.ndarray
) -> Posterior:
    """Compute the exact posterior from unary and transition log-potentials."""
    potentials = np.exp(
        np.maximum(unary_scores - unary_scores.max(axis=0), _MIN_LOG_POTENTIAL),
        dtype=np.float32,
    )
    transitions = np.exp(transition_scores - transition_scores.max(), dtype=np.float32)
    forward = _compute_forward_messages(potentials, transitions, ends)
    backward = _compute_forward_messages(
        potentials[:, ::-1], transitions.T, np.roll(ends, 1)[::-1]
    )[:, ::-1]
    return Posterior(transitions, ends, potentials, forward, backward)


def _compute_forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position.

    Looping over n positions would be slow for long texts, so the loop is vectorized across about sqrt(n)
    blocks. The first pass computes each block's transfer matrix. Chaining these gives each block's
    incoming message, which the second pass propagates through the block.
    """
    num_states, length = potentials.shape
    block_size = math.isqrt(length) // 2 + 1
    num_blocks = length // block_size + 1
    padding = num_blocks * block_size - length
    potentials_by_step = np.pad(
        potentials, ((0, 0), (0, padding)), constant_values=1
    ).reshape(num_states, num_blocks, block_size)
    potentials_by_step = np.ascontiguousarray(potentials_by_step.transpose(2, 0, 1))
    ends_by_step = np.pad(ends, (0, padding)).reshape(num_blocks, block_size).T

    def propagate(messages: np.ndarray, step: int) -> np.ndarray:
        beliefs = messages * potentials_by_step[step]
        next_messages = transitions.T @ beliefs
        boundary_blocks = np.flatnonzero(ends_by_step[step])
        next_messages[:, :, boundary_blocks] = beliefs[:, :, boundary_blocks].sum(
            axis=1, keepdims=True
        )
        next_messages *= 1 / next_messages.sum(axis=(0, 1))
        return next_messages

    transfer_matrices = np.eye(num_states, dtype=np.float32)[:, :, None]
    for step in range(block_size):
        transfer_matrices = propagate(transfer_matrices, step)

    incoming_messages = np.full((1, num_states, num_blocks), 1 / num_states, np.float32)
    for block in range(1, num_blocks):
        message = (
            incoming_messages[0, :, block - 1] @ transfer_matrices[:, :, block - 1]
        )
        incoming_messages[0, :, block] = message / message.sum()

    result = np.empty_like(potentials_by_step)
    for step in range(block_size):
        result[step] = incoming_messages[0]
        incoming_messages = propagate(incoming_messages, step)
    return result.transpose(1, 2, 0).reshape(num_states, -1)[:, :length]
