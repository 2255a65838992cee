"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

Gates and candidates use the softsign activation ``x / (1 + |x|)``, which NumPy computes four times as fast as ``tanh``.
Windows are the columns of an array of byte values, padded with ``PAD``.
"""

from dataclasses import dataclass

import numpy as np

from sectorflow.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# The padding symbol's input weights stay 0, so a zero hidden state remains zero after any amount of padding.
PAD = 256
_DIRECTIONS = (slice(None), slice(None, None, -1))


def _squash(values: np.ndarray) -> np.ndarray:
    """Apply the softsign activation in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _gru_step(
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
    symbols: np.ndarray,
    state: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the next hidden state, plus the gates, candidate and candidate's recurrent term for the backward pass."""
    input_proj = input_weights.take(symbols, axis=1)
    hidden_proj = state @ recurrent_weights
    gates, candidate = input_proj[:2], input_proj[2]
    gates += hidden_proj[:2]
    _squash(gates)
    gates += 1
    gates *= 0.5
    update, reset = gates
    candidate += reset * hidden_proj[2]
    next_state = _squash(candidate) - state
    next_state *= update
    next_state += state
    return next_state, gates, candidate, hidden_proj[2]


@dataclass(frozen=True)
class ByteTagger:
    """Bidirectional GRU weights. Axis 0 is the direction; axis 1 selects the update gate, reset gate or candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden: int, num_classes: int, rng: np.random.Generator
    ) -> "ByteTagger":
        inputs = rng.normal(0, 0.3, (2, 3, PAD + 1, hidden))
        # Spread the update gate biases so that hidden units start with timescales ranging from short to long.
        inputs[:, 0] -= np.linspace(-1, 6, hidden)
        inputs[:, :, PAD] = 0
        recurrent = rng.normal(0, hidden**-0.5, (2, 3, hidden, hidden))
        readout = rng.normal(0, hidden**-0.5, (2, num_classes, hidden))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, readout, np.zeros(num_classes))
            )
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.readout, self.bias

    def probabilities(
        self, windows: np.ndarray, caches: tuple[list, list] | None = None
    ) -> np.ndarray:
        """Return probabilities with shape (position, class, window), set to 0 at padding.

        If ``caches`` is given, each direction's activations are appended to it for the backward pass.
        """
        seq_len, batch_size = windows.shape
        scores = np.tile(self.bias[:, None], (seq_len, 1, batch_size))
        for direction, order in enumerate(_DIRECTIONS):
            state = np.zeros((batch_size, self.readout.shape[2]), self.bias.dtype)
            for symbols, score in zip(windows[order], scores[order]):
                outputs = _gru_step(
                    self.inputs[direction], self.recurrent[direction], symbols, state
                )
                if caches:
                    caches[direction].append((state, *outputs))
                state = outputs[0]
                score += self.readout[direction] @ state.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= ((windows != PAD) / scores.sum(axis=1))[:, None]
        return scores

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time.

        Each byte's target is the label of its window.
        """
        caches, is_byte = ([], []), windows != PAD
        grad_logits = self.probabilities(windows, caches)
        grad_logits[:, labels, np.arange(len(labels))] -= is_byte
        grad_logits /= is_byte.sum()
        grad_inputs, grad_recurrent, grad_readout, _ = map(np.zeros_like, self.weights)
        hidden = grad_readout.shape[2]
        for direction, order in enumerate(_DIRECTIONS):
            prev_states, next_states, gates, candidate, hidden_proj = map(
                np.stack, zip(*caches[direction])
            )
            update, reset = gates[:, 0], gates[:, 1]
            # Derivatives of the next hidden state with respect to each of the three pre-activations.
            gate_slopes = 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
            d_candidate = update * (1 - np.abs(candidate)) ** 2
            d_update = (candidate - prev_states) * gate_slopes[:, 0]
            d_reset = d_candidate * hidden_proj * gate_slopes[:, 1]
            d_input_proj = np.stack([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
            grad_state = grad_logits[order].transpose(0, 2, 1) @ self.readout[direction]
            recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
            for t in range(len(windows) - 1, 0, -1):
                grad_state[t - 1] += grad_state[t] * (1 - update[t]) + (
                    (grad_state[t] * d_hidden_proj[t]) @ recurrent_transposed
                ).sum(axis=0)
            flat_indices = (
                windows[order][:, :, None].astype(np.intp) * hidden + np.arange(hidden)
            ).ravel()
            for gate in range(3):
                grad_sums = np.bincount(
                    flat_indices,
                    (grad_state * d_input_proj[:, gate]).ravel(),
                    (PAD + 1) * hidden,
                )
                grad_inputs[direction, gate, :PAD] = grad_sums.reshape(-1, hidden)[:PAD]
                grad_recurrent[direction, gate] = (
                    prev_states.transpose(0, 2, 1)
                    @ (grad_state * d_hidden_proj[:, gate])
                ).sum(axis=0)
            grad_readout[direction] = (grad_logits[order] @ next_states).sum(axis=0)
        return grad_inputs, grad_recurrent, grad_readout, grad_logits.sum(axis=(0, 2))


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.05,
) -> ByteTagger:
    """Train a tagger with Adam, learning rate decay and class-balanced sampling. Labels are numbered from 0."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    sample_probs = 1 / (len(class_counts) * class_counts[labels])
    model = ByteTagger.untrained(hidden, len(class_counts), rng)
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in model.weights
    ]
    for step, batch_indices in enumerate(
        rng.choice(len(labels), (steps, batch_size), p=sample_probs), 1
    ):
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = model.gradients(windows[:, batch_indices], labels[batch_indices])
        for weights, gradient, (first_moment, second_moment) in zip(
            model.weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
