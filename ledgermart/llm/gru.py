"""A NumPy gated recurrent unit (GRU) language model with a class-factored softmax.

A token's probability is P(class) * P(token | class), so each step scores a few dozen outputs
instead of the whole vocabulary. Sequences are processed in batches, and each sequence's hidden
state is carried from one window of steps to the next. Arrays are laid out as (step, feature,
batch), which keeps every gate contiguous.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# End-of-document token. As an input, it resets the hidden state to zero for the next document.
END_TOKEN = 0
CLASS_SIZE = 64

_MAX_LANES = 512
# To reach the minimum number of updates, a short stream uses a smaller batch, then multiple passes.
_LEAST_UPDATES = 96
_LEAST_LANES = 32
_MOST_PASSES = 3
_SCORING_BATCH_SIZE = 8192


@dataclass(frozen=True)
class _WindowActivations:
    """Activations from the forward pass over one window."""

    embedded: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    before: np.ndarray
    after: np.ndarray


class Network:
    """A GRU whose weights are named views into the single array ``flat``."""

    def __init__(
        self, num_classes: int, hidden_size: int, flat: np.ndarray | None = None
    ):
        shapes = [
            (num_classes * CLASS_SIZE, hidden_size),
            (3 * hidden_size, hidden_size),
            (3 * hidden_size, 1),
            (3 * hidden_size, hidden_size),
            (num_classes, hidden_size + 1),
            (num_classes, CLASS_SIZE, hidden_size + 1),
        ]
        bounds = np.cumsum([math.prod(shape) for shape in shapes])
        self.classes = num_classes
        self.width = hidden_size
        self.flat = np.zeros(bounds[-1], np.float32) if flat is None else flat
        # Gate order is (candidate, update, reset) for input weights and (update, reset, candidate)
        # for recurrent weights. The last column of both output layers is their bias.
        (
            self.embedding,
            self.input,
            self.bias,
            self.recurrent,
            self.to_class,
            self.to_member,
        ) = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.flat, bounds[:-1]), shapes)
        )

    def __reduce__(self):
        return Network, (self.classes, self.width, self.flat)

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, hidden_size: int, seed: int
    ) -> "Network":
        """Initialize a network to predict the unigram ``frequencies`` regardless of context."""
        by_class = frequencies.reshape(-1, CLASS_SIZE)
        network = cls(len(by_class), hidden_size)
        rng = np.random.default_rng(seed)
        # Small embeddings keep tokens unseen in training from perturbing the hidden state, and
        # large input weights let observed tokens take effect early.
        gains = (
            (network.embedding, 0.05),
            (network.input, 2),
            (network.recurrent, 0.5),
        )
        for weights, gain in gains:
            weights[:] = rng.normal(0, gain / math.sqrt(hidden_size), weights.shape)
        network.bias[hidden_size : 2 * hidden_size] = -1
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def with_weights(self, flat: np.ndarray) -> "Network":
        """Return a network of the same shape backed by the weights in ``flat``."""
        return Network(self.classes, self.width, flat)

    def trained(
        self, streams: Iterable[np.ndarray], window: int, rate: float
    ) -> "Network":
        """Return a copy trained with Adam on all ``streams``, backpropagating ``window`` steps."""
        network = self.with_weights(self.flat.copy())
        moment1 = np.zeros_like(self.flat)
        moment2 = np.zeros_like(self.flat)
        updates = 0
        for stream in streams:
            batch_size = min(
                max(len(stream) // (window * _LEAST_UPDATES), _LEAST_LANES), _MAX_LANES
            )
            min_tokens = batch_size * window * _LEAST_UPDATES
            steps = math.ceil(
                np.clip(min_tokens, len(stream), _MOST_PASSES * len(stream))
                / batch_size
            )
            # Split the stream into consecutive sequences, wrapping around at the end.
            inputs, targets = (
                np.resize(tokens, (batch_size, steps)).T.copy()
                for tokens in (np.roll(stream, 1), stream)
            )
            state = np.zeros((self.width, batch_size), self.flat.dtype)
            for start in range(0, steps, window):
                step_slice = slice(start, start + window)
                grad, state = network.gradient(
                    inputs[step_slice], targets[step_slice], state
                )
                updates += 1
                moment1 += 0.1 * (grad - moment1)
                moment2 += 0.01 * (grad * grad - moment2)
                step_size = rate * math.sqrt(1 - 0.99**updates) / (1 - 0.9**updates)
                network.flat -= step_size * moment1 / (np.sqrt(moment2) + 1e-5)
        return network

    def log_likelihoods(self, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each document delimited by ``offsets``."""
        lengths = np.diff(offsets)
        totals = np.zeros(len(offsets) - 1)
        for batch in np.array_split(
            np.argsort(-lengths), math.ceil(len(lengths) / _MAX_LANES)
        ):
            state = np.zeros((self.width, len(batch)), self.flat.dtype)
            start = 0
            while len(active := batch[lengths[batch] > start]):
                window = min(
                    _SCORING_BATCH_SIZE // len(active),
                    lengths[active[len(active) // 2]] - start,
                )
                steps = np.arange(start, start + window)[:, None]
                pos = np.minimum(offsets[active] + steps, len(stream) - 1)
                states = self._unroll(stream[pos - 1], state[:, : len(active)]).after
                scores = _SoftmaxOutputs(self, states, stream[pos]).log_probabilities()
                totals[active] += (scores * (steps < lengths[active])).sum(
                    axis=0, dtype=np.float64
                )
                state, start = states[-1], start + window
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's mean loss and the final hidden state."""
        grad = self.with_weights(np.zeros_like(self.flat))
        hidden_size = self.width
        activations = self._unroll(inputs, state)
        d_outputs = _SoftmaxOutputs(self, activations.after, targets).backward(grad)
        # Per-step gradients: candidate, update, reset, and the candidate's recurrent term.
        d_gates = np.empty(
            (len(inputs), 4 * hidden_size, inputs.shape[1]), self.flat.dtype
        )
        d_state = np.zeros_like(state)
        carry_mask = (inputs != END_TOKEN).astype(self.flat.dtype)
        for step in reversed(range(len(inputs))):
            candidate, update, reset = activations.gates[step].reshape(
                3, hidden_size, -1
            )
            d_candidate, d_update, d_reset, d_recurrent = d_gates[step].reshape(
                4, hidden_size, -1
            )
            d_state += d_outputs[step]
            gated_grad = d_state * update
            np.multiply(gated_grad, 1 - candidate * candidate, out=d_candidate)
            np.multiply(gated_grad, candidate - activations.after[step], out=d_update)
            np.multiply(d_candidate, reset, out=d_recurrent)
            np.multiply(
                d_recurrent * activations.recalled[step], 1 - reset, out=d_reset
            )
            d_state += self.recurrent.T @ d_gates[step, hidden_size:] - gated_grad
            d_state *= carry_mask[step]
        d_input_proj = d_gates[:, : 3 * hidden_size]
        grad.recurrent[:] = (d_gates[:, hidden_size:] @ activations.before.mT).sum(
            axis=0
        )
        grad.input[:] = (d_input_proj @ activations.embedded).sum(axis=0)
        grad.bias[:, 0] = d_input_proj.sum(axis=0).sum(axis=1)
        d_embedded = self.input.T @ d_input_proj
        tokens = inputs.ravel().astype(np.intp)
        for feature, column in enumerate(grad.embedding.T):
            column[:] = np.bincount(tokens, d_embedded[:, feature].ravel(), len(column))
        return grad.flat / targets.size, activations.after[-1]

    def _unroll(self, inputs: np.ndarray, state: np.ndarray) -> _WindowActivations:
        hidden_size = self.width
        embedded = self.embedding.take(inputs, axis=0)
        gates = self.input @ embedded.mT
        gates += self.bias
        recurrent_terms, h_prev, h_next = np.empty(
            (3, len(inputs), *state.shape), self.flat.dtype
        )
        for step, carry_mask in enumerate(
            (inputs != END_TOKEN).astype(self.flat.dtype)
        ):
            state = np.multiply(state, carry_mask, out=h_prev[step])
            state_proj = self.recurrent @ state
            candidate = gates[step, :hidden_size]
            update_reset = gates[step, hidden_size:]
            update_reset += state_proj[: 2 * hidden_size]
            update_reset *= 0.5
            np.tanh(update_reset, out=update_reset)
            update_reset += 1
            update_reset *= 0.5
            recurrent_terms[step] = state_proj[2 * hidden_size :]
            candidate += update_reset[hidden_size:] * recurrent_terms[step]
            np.tanh(candidate, out=candidate)
            state = np.add(
                state,
                update_reset[:hidden_size] * (candidate - state),
                out=h_next[step],
            )
        return _WindowActivations(embedded, gates, recurrent_terms, h_prev, h_next)


class _SoftmaxOutputs:
    """The class and within-class softmaxes of a window, with positions sorted by target class."""

    def __init__(self, network: Network, states: np.ndarray, targets: np.ndarray):
        classes = (targets.ravel() // CLASS_SIZE).astype(np.uint16)
        self._network = network
        self._shape = targets.shape
        order = np.argsort(classes, kind="stable")
        self._unsort = np.empty_like(order)
        self._unsort[order] = positions = np.arange(len(order))
        features = np.ones((*targets.shape, network.width + 1), states.dtype)
        features[:, :, :-1] = states.mT
        self._features = features.reshape(len(order), -1).take(order, axis=0)
        bounds = np.searchsorted(
            classes[order], np.arange(network.classes + 1)
        ).tolist()
        self._runs = [
            (i, slice(a, b)) for i, (a, b) in enumerate(pairwise(bounds)) if a < b
        ]
        token_logits = np.empty((CLASS_SIZE, len(order)), states.dtype)
        for class_id, span in self._runs:
            np.matmul(
                network.to_member[class_id],
                self._features[span].T,
                out=token_logits[:, span],
            )
        self._layers = [
            (network.to_class @ self._features.T, (classes[order], positions)),
            (token_logits, (targets.ravel()[order] % CLASS_SIZE, positions)),
        ]
        for logits, _ in self._layers:
            logits -= logits.max(axis=0)

    def log_probabilities(self) -> np.ndarray:
        """Return the log-probability of each target, with shape (step, batch)."""
        total = sum(
            logits[target] - np.log(np.exp(logits).sum(axis=0))
            for logits, target in self._layers
        )
        return total[self._unsort].reshape(self._shape)

    def backward(self, grad: Network) -> np.ndarray:
        """Write the output layers' gradients to ``grad`` and return the hidden state gradients."""
        for d_logits, target in self._layers:
            np.exp(d_logits, out=d_logits)
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits[target] -= 1
        (d_class_logits, _), (d_token_logits, _) = self._layers
        grad.to_class[:] = d_class_logits @ self._features
        d_features = d_class_logits.T @ self._network.to_class
        for class_id, span in self._runs:
            grad.to_member[class_id] = d_token_logits[:, span] @ self._features[span]
            d_features[span] += (
                d_token_logits[:, span].T @ self._network.to_member[class_id]
            )
        return (
            d_features.take(self._unsort, axis=0)
            .reshape(*self._shape, -1)[:, :, :-1]
            .mT
        )
