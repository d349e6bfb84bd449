"""A small bidirectional LSTM with a CRF output layer (Huang, Xu and Yu, 2015), in NumPy.

Equal-length windows are batched as array columns, so each time step is one matrix multiplication
for the whole batch in both directions. Gates use hard sigmoid and states use softsign activations,
which are much cheaper than their exponential counterparts.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_FLOAT = np.float32


class Network(NamedTuple):
    """Model parameters. ``gates`` and ``output`` are indexed by direction: forward, then backward.

    ``gates`` maps the hidden state, the embedding and a bias term to the forget, input and output
    gates and the cell candidate. ``transitions[a, b]`` scores tag ``b`` following tag ``a``.
    """

    embeddings: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray


class _LstmStep(NamedTuple):
    """One time step in both directions. ``gates`` holds the activations for each gate type."""

    inputs: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def init_network(
    vocab_size: int, num_tags: int, size: int, rng: np.random.Generator
) -> Network:
    """Randomly initialise a network with embedding and hidden dimension ``size``."""
    gates = rng.normal(0, 0.08, (2, 4, size, 2 * size + 1))
    gates[:, 3] *= 3
    gates[:, :, :, -1] = np.array([0.75, 0.5, 0.5, 0])[:, None]
    params = (
        rng.normal(0, 0.5, (size, vocab_size)),
        gates.reshape(2, 4 * size, -1),
        rng.normal(0, 0.3, (2, num_tags, size)),
        np.eye(num_tags),
    )
    return Network(*(param.astype(_FLOAT) for param in params))


def _softsign(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=denominator if out is None else out)


def _run_lstm(network: Network, windows: np.ndarray) -> Iterator[_LstmStep]:
    """Yield each LSTM time step. Buffers are overwritten between steps for cache locality."""
    size = network.output.shape[2]
    batch_size = windows.shape[1]
    inputs = np.zeros((2, 2 * size + 1, batch_size), _FLOAT)
    inputs[:, -1] = 1
    gates = np.empty((2, 4, size, batch_size), _FLOAT)
    forget_gate, input_gate, output_gate, candidate = gates.swapaxes(0, 1)
    cell = np.zeros((2, size, batch_size), _FLOAT)
    hidden = inputs[:, :size]
    for symbol_ids in zip(windows, windows[::-1]):
        for direction in (0, 1):
            network.embeddings.take(
                symbol_ids[direction], 1, inputs[direction, size:-1], "clip"
            )
        np.matmul(network.gates, inputs, out=gates.reshape(2, -1, batch_size))
        np.clip(gates[:, :3], _FLOAT(0), _FLOAT(1), out=gates[:, :3])
        _softsign(candidate, out=candidate)
        cell *= forget_gate
        cell += input_gate * candidate
        next_hidden = _softsign(cell)
        next_hidden *= output_gate
        yield _LstmStep(inputs, gates, cell, next_hidden)
        hidden[:] = next_hidden


def _compute_emissions(
    network: Network, steps: Iterator[_LstmStep], shape: tuple[int, int]
) -> np.ndarray:
    """Compute emission scores, indexed by (position, tag, window)."""
    scores = np.zeros((shape[0], len(network.transitions), shape[1]), _FLOAT)
    for t, step in enumerate(steps):
        forward, backward = network.output @ step.hidden
        scores[t] += forward
        scores[-1 - t] += backward
    return scores


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path for each window, overwriting the emission ``scores`` in place."""
    for t in range(1, len(scores)):
        scores[t] += (scores[t - 1][:, None] + transitions[:, :, None]).max(axis=0)
    tags = np.empty((len(scores), scores.shape[2]), np.uint8)
    tags[-1] = scores[-1].argmax(axis=0)
    for t in range(len(scores) - 2, -1, -1):
        tags[t] = (scores[t] + transitions.take(tags[t + 1], 1)).argmax(axis=0)
    return tags


def decode(network: Network, windows: np.ndarray) -> np.ndarray:
    """Predict the most likely tag sequences. ``windows`` holds symbol IDs by (position, window)."""
    scores = _compute_emissions(network, _run_lstm(network, windows), windows.shape)
    return viterbi_decode(scores, network.transitions)


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` and its score and transition gradients."""
    scores = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_trans = np.exp(transitions.astype(np.float64))
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scale = np.empty_like(exp_scores[:, :1])
    for t in range(len(exp_scores)):
        if t:
            alpha[t] *= exp_trans.T @ alpha[t - 1]
        scale[t] = alpha[t].sum(axis=0)
        alpha[t] /= scale[t]
    exp_scores /= scale
    for t in range(len(exp_scores) - 1, 0, -1):
        beta[t - 1] = exp_trans @ (exp_scores[t] * beta[t])
    one_hot = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(np.float64)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_trans * (alpha[:-1] @ (exp_scores * beta)[1:].mT).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        loss,
        (alpha * beta - one_hot).astype(_FLOAT),
        expected_counts - observed_counts,
    )


def loss_and_gradient(
    network: Network, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, Network]:
    """Compute the CRF loss for a batch and its gradient using backpropagation through time."""
    steps = [
        _LstmStep(*(array.copy() for array in step))
        for step in _run_lstm(network, windows)
    ]
    scores = _compute_emissions(network, iter(steps), windows.shape)
    loss, d_scores, d_transitions = _crf_loss(scores, network.transitions, tags)
    inputs, gates, cells, hidden = map(np.stack, zip(*steps))
    forget_gate, input_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
    size = hidden.shape[2]
    activated_cells = _softsign(cells)
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_hidden = network.output.mT @ d_scores

    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    d_candidate = input_gate * (1 - np.abs(candidate)) ** 2
    d_gates = np.stack([prev_cells, candidate, activated_cells, d_candidate], axis=2)
    d_gates[:, :, :3] *= (gates[:, :, :3] > 0) & (gates[:, :, :3] < 1)
    d_gates_flat = d_gates.reshape(len(windows), 2, 4 * size, -1)
    dh_dc = output_gate * (1 - np.abs(activated_cells)) ** 2
    d_inputs = np.empty_like(inputs)
    d_cell = np.zeros_like(cells[0])
    d_hidden_next = 0
    for t in range(len(windows) - 1, -1, -1):
        d_hidden_total = d_hidden[t] + d_hidden_next
        d_cell += d_hidden_total * dh_dc[t]
        d_gates[t] *= np.stack([d_cell, d_cell, d_hidden_total, d_cell], axis=1)
        d_inputs[t] = network.gates.mT @ d_gates_flat[t]
        d_cell *= forget_gate[t]
        d_hidden_next = d_inputs[t, :, :size]

    d_embedded = (d_inputs[:, 0, size:-1] + d_inputs[::-1, 1, size:-1]).swapaxes(0, 1)
    vocab_size = network.embeddings.shape[1]
    return loss, Network(
        np.stack(
            [
                np.bincount(windows.ravel(), row.ravel(), vocab_size)
                for row in d_embedded
            ]
        ),
        (d_gates_flat @ inputs.mT).sum(axis=0),
        (d_scores @ hidden.mT).sum(axis=0),
        d_transitions,
    )


def fit(
    network: Network,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float = 0.02,
) -> None:
    """Train ``network`` in place with Adam, normalising gradients to unit L2 norm."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(num_steps):
        _, grads = loss_and_gradient(network, *sample_batch())
        grad_norm = np.sqrt(sum(np.sum(grad**2) for grad in grads)) + 1e-9
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad / grad_norm - m)
            v += 0.01 * ((grad / grad_norm) ** 2 - v)
            param -= learning_rate * (1 - step / num_steps) * m / np.sqrt(v + 1e-12)
