"""The forward-backward algorithm on concatenated linear chains of arbitrary lengths."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_CONVERGENCE_TOLERANCE = 1e-12


def _forward_messages(
    potentials: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the total weight of all paths leading to each position and label, up to a scaling factor.

    Positions are split into vectorized lanes, so one long chain costs no more than many short ones. Each lane depends
    on the last message of the previous lane, so passes repeat until these boundary messages converge, which gives the
    exact result. The influence of earlier positions decays quickly, so two passes are usually enough.
    """
    n_positions, n_labels = potentials.shape
    lane_length = max(math.isqrt(n_positions) // 2, 16)
    n_lanes = math.ceil(n_positions / lane_length)
    padding = n_lanes * lane_length - n_positions
    weights = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1).reshape(
        n_lanes, lane_length, n_labels
    )
    weights = np.ascontiguousarray(weights.transpose(1, 2, 0))
    is_chain_start = np.pad(is_first, (0, padding)).reshape(n_lanes, lane_length).T
    messages = np.empty_like(weights)
    incoming = np.ones((n_labels, n_lanes))
    for _ in range(n_lanes):
        message = incoming
        for step in range(lane_length):
            messages[step] = np.where(is_chain_start[step], 1.0, message)
            message = transitions.T @ (messages[step] * weights[step])
            message /= message.sum(axis=0)
        previous_incoming = incoming
        incoming = np.roll(message, 1, axis=1)
        if np.allclose(
            incoming[:, 1:],
            previous_incoming[:, 1:],
            rtol=_CONVERGENCE_TOLERANCE,
            atol=0,
        ):
            break
    return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_positions]


@dataclass(frozen=True)
class Posterior:
    """The posterior distribution over label sequences in a linear-chain conditional random field (CRF)."""

    forward: np.ndarray
    backward: np.ndarray
    potentials: np.ndarray
    is_first: np.ndarray
    transitions: np.ndarray

    @classmethod
    def of(
        cls, scores: np.ndarray, is_first: np.ndarray, transition_scores: np.ndarray
    ) -> "Posterior":
        """Run forward-backward on emission ``scores[position, label]`` and ``transition_scores[previous, next]``."""
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        transitions = np.exp(transition_scores)
        forward = _forward_messages(potentials, is_first, transitions) * potentials
        backward = _forward_messages(
            potentials[::-1], np.roll(is_first, -1)[::-1], transitions.T
        )[::-1]
        return cls(forward, backward, potentials, is_first, transitions)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        weights = self.forward * self.backward
        return weights / np.einsum("ta->t", weights)[:, None]

    def transition_counts(self) -> np.ndarray:
        """Return the expected number of transitions between each pair of labels."""
        next_positions = np.flatnonzero(~self.is_first)
        prev_weights = self.forward[next_positions - 1]
        next_weights = (self.potentials * self.backward)[next_positions]
        normalizers = np.einsum(
            "ta,ta->t", prev_weights @ self.transitions, next_weights
        )
        return (prev_weights / normalizers[:, None]).T @ next_weights * self.transitions


def iter_chunked_marginals(
    scores: np.ndarray,
    codes: np.ndarray,
    is_first: np.ndarray,
    transition_scores: np.ndarray,
    chunk_size: int,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield exact marginals for ``chunk_size`` positions at a time, where position t has ``scores[codes[t]]``.

    An initial backward pass stores only the message that each chunk sends to the previous one.
    """

    def compute_posterior(start: int, forward_message: np.ndarray | int) -> Posterior:
        chunk_scores = scores.take(codes[start : start + chunk_size], axis=0)
        chunk_scores[0] += forward_message
        chunk_scores[-1] += backward_messages.get(start + chunk_size, 0)
        return Posterior.of(
            chunk_scores,
            np.append(True, is_first[start + 1 : start + chunk_size]),
            transition_scores,
        )

    starts, backward_messages, forward_message = range(0, len(codes), chunk_size), {}, 0
    for start in reversed(starts):
        if not is_first[start]:
            chunk = compute_posterior(start, 0)
            backward_messages[start] = np.log(
                chunk.transitions @ (chunk.potentials[0] * chunk.backward[0])
            )
    for start in starts:
        chunk = compute_posterior(start, 0 if is_first[start] else forward_message)
        # Divide out the next chunk's backward message to avoid counting it twice.
        forward_message = np.log(
            chunk.forward[-1]
            / np.exp(backward_messages.get(start + chunk_size, 0))
            @ chunk.transitions
        )
        yield slice(start, start + chunk_size), chunk.marginals()
