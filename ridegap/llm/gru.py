"""A GRU language model over token ids with a class-factored softmax (Cho et al., 2014; Goodman, 2001).

Token 0 marks the end of a document. Each document starts from a zero hidden state with that token as
input. Activations have one column per sequence, so each gate is a contiguous block of rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ridegap.llm.arrays import RaggedArray, concat_ranges, split_by_budget
from ridegap.llm.training import Adam, Parameters, sigmoid

END = 0
_BATCH_SIZE = 256
_WINDOW_STEPS = 24
# Short token streams use a smaller batch size so they still yield about this many updates.
_MIN_WINDOWS = 50
_SCORED_AT_ONCE = 1 << 13
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class Network:
    """GRU parameters and softmax class boundaries. Each class is a contiguous range of token ids."""

    parameters: Parameters
    class_starts: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, hidden: int, classes: int) -> Network:
        """Initialize a network that predicts the unigram distribution. Frequent tokens get smaller classes."""
        mass = np.sqrt(counts)
        cumulative_mass = (np.cumsum(mass) - mass) / mass.sum()
        _, starts, token_classes = np.unique(
            (cumulative_mass * classes).astype(int),
            return_index=True,
            return_inverse=True,
        )
        class_totals = np.add.reduceat(counts, starts)
        rng = np.random.default_rng(0)
        # The output matrix has one row per class, followed by one per token. The last column holds the biases.
        weights = {
            "embedding": rng.normal(0, 0.1, (len(counts), hidden)),
            "input": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)),
            "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
            "bias": np.concatenate(
                [np.zeros(hidden), np.linspace(-1, 3, hidden), np.zeros(hidden)]
            )[:, None],
            "output": np.zeros((len(starts) + len(counts), hidden + 1)),
        }
        weights["output"][:, -1] = np.log(
            np.concatenate(
                [
                    class_totals / class_totals.sum(),
                    counts / class_totals[token_classes],
                ]
            )
        )
        return cls(
            {name: array.astype(np.float32) for name, array in weights.items()},
            np.append(starts, len(counts)),
        )

    @property
    def hidden(self) -> int:
        return self.parameters["recurrent"].shape[1]

    def flattened(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.parameters.values()])

    def with_values(self, flat_weights: np.ndarray) -> Network:
        """Return a network of the same shape with parameters from a vector in :meth:`flattened` order."""
        parts = np.split(
            flat_weights,
            np.cumsum([values.size for values in self.parameters.values()]),
        )
        weights = {
            name: part.reshape(values.shape)
            for (name, values), part in zip(self.parameters.items(), parts)
        }
        return Network(weights, self.class_starts)

    def _drive(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token embeddings and their input projections for the three gates."""
        embedded = self.parameters["embedding"].take(tokens, axis=0)
        return (
            embedded,
            self.parameters["input"] @ embedded.swapaxes(-1, -2)
            + self.parameters["bias"],
        )

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Run one GRU step and return the next hidden state and the activations needed for backpropagation."""
        size = len(state)
        hidden_proj = self.parameters["recurrent"] @ state
        gates = sigmoid(input_proj[: 2 * size] + hidden_proj[: 2 * size])
        reset, update = gates[:size], gates[size:]
        gated_hidden = reset * hidden_proj[2 * size :]
        candidate = np.tanh(input_proj[2 * size :] + gated_hidden)
        gated_delta = update * (state - candidate)
        return candidate + gated_delta, (
            state,
            reset,
            update,
            gated_hidden,
            candidate,
            gated_delta,
        )

    def _logits(self, rows: slice, states: np.ndarray) -> np.ndarray:
        logits = self.parameters["output"][rows] @ states.T
        logits -= logits.max(axis=0)
        return logits

    def _log_probabilities(
        self, rows: slice, states: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        logits = self._logits(rows, states)
        return logits[labels, np.arange(len(labels))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def _sum_over_factors(
        self, states: np.ndarray, targets: np.ndarray, factor_fn: Callable
    ) -> np.ndarray:
        """For each target, sum ``factor_fn(output rows, states, labels)`` over the class and within-class softmaxes."""
        num_classes = len(self.class_starts) - 1
        classes = np.repeat(
            np.arange(num_classes, dtype=np.uint16), np.diff(self.class_starts)
        )[targets]
        padded = np.ones((len(targets), self.hidden + 1), states.dtype)
        padded[:, :-1] = states.T
        order = np.argsort(classes, kind="stable")
        padded = padded.take(order, axis=0)
        classes = classes[order].astype(int)
        targets = targets[order]
        result = factor_fn(slice(num_classes), padded, classes)
        bounds = np.searchsorted(classes, np.arange(num_classes + 1)).tolist()
        starts = self.class_starts.tolist()
        for first, last, start, end in zip(bounds, bounds[1:], starts, starts[1:]):
            if last > first and end > start + 1:
                rows = slice(num_classes + start, num_classes + end)
                result[first:last] += factor_fn(
                    rows, padded[first:last], targets[first:last] - start
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return result.take(inverse_order, axis=0)

    def log_likelihoods(self, documents: RaggedArray) -> np.ndarray:
        """Return the log-likelihood (natural log) of each document. Each must have at least one token.

        Documents are sorted longest first and processed as one batch, in windows of bounded size. The
        hidden state carries over between windows, so each token is conditioned on all preceding tokens.
        """
        order = np.argsort(-documents.sizes, kind="stable")
        sizes = documents.sizes[order]
        starts = documents.offsets[order]
        batch_sizes = np.searchsorted(-sizes, -np.arange(sizes[0]))
        state = np.zeros((self.hidden, len(order)), self.parameters["bias"].dtype)
        totals = np.zeros(len(order))
        for window_start, window_end in split_by_budget(batch_sizes, _SCORED_AT_ONCE):
            counts = batch_sizes[window_start:window_end]
            doc_indices = concat_ranges(np.zeros_like(counts), counts)
            steps = np.repeat(np.arange(window_start, window_end), counts)
            positions = starts[doc_indices] + steps
            _, input_proj = self._drive(
                np.where(steps > 0, documents.values[positions - 1], END)
            )
            states = []
            for batch_size, end in zip(counts.tolist(), np.cumsum(counts).tolist()):
                state, _ = self._step(
                    input_proj[:, end - batch_size : end], state[:, :batch_size]
                )
                states.append(state)
            log_probs = self._sum_over_factors(
                np.hstack(states), documents.values[positions], self._log_probabilities
            )
            totals += np.bincount(order[doc_indices], log_probs, len(order))
        return totals

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Parameters, np.ndarray]:
        """Return the gradients of a window's summed loss, truncated at its first step, and the final hidden state.

        ``inputs`` and ``targets`` have shape ``(steps, batch_size)``.
        """
        size, weights = self.hidden, self.parameters
        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        embedded, input_proj = self._drive(inputs)
        state_mask = (inputs != END).astype(state.dtype)
        states, activation_cache = [], []
        for step in range(len(inputs)):
            state, activations = self._step(input_proj[step], state * state_mask[step])
            states.append(state)
            activation_cache.append(activations)

        def backprop_softmax(
            rows: slice, padded: np.ndarray, labels: np.ndarray
        ) -> np.ndarray:
            grad_logits = np.exp(self._logits(rows, padded))
            grad_logits *= 1 / grad_logits.sum(axis=0)
            grad_logits[labels, np.arange(len(labels))] -= 1
            gradients["output"][rows] = grad_logits @ padded
            return grad_logits.T @ weights["output"][rows, :-1]

        grad_states = self._sum_over_factors(
            np.hstack(states), targets.ravel(), backprop_softmax
        )
        grad_states = grad_states.reshape(*inputs.shape, size)
        grad_input_proj = np.empty_like(input_proj)
        grad_next = 0
        for step in reversed(range(len(inputs))):
            prev_state, reset, update, gated_hidden, candidate, gated_delta = (
                activation_cache[step]
            )
            grad_state = np.add(grad_states[step].T, grad_next, order="C")
            grad_candidate = grad_state * (1 - update)
            grad_pre_tanh = grad_candidate * (1 - candidate * candidate)
            grad_hidden_proj = np.vstack(
                [
                    grad_pre_tanh * gated_hidden * (1 - reset),
                    grad_candidate * gated_delta,
                    grad_pre_tanh * reset,
                ]
            )
            grad_input_proj[step, : 2 * size], grad_input_proj[step, 2 * size :] = (
                grad_hidden_proj[: 2 * size],
                grad_pre_tanh,
            )
            gradients["recurrent"] += grad_hidden_proj @ prev_state.T
            grad_next = (
                weights["recurrent"].T @ grad_hidden_proj + grad_state * update
            ) * state_mask[step]

        gradients["input"] = (grad_input_proj @ embedded).sum(axis=0)
        gradients["bias"] = grad_input_proj.sum(axis=0).sum(axis=1, keepdims=True)
        flat_indices = (inputs.reshape(-1, 1) * size + np.arange(size)).ravel()
        np.add.at(
            gradients["embedding"].reshape(-1),
            flat_indices,
            (grad_input_proj.swapaxes(1, 2) @ weights["input"]).ravel(),
        )
        return gradients, state

    def learn(self, tokens: np.ndarray, optimizer: Adam, learning_rate: float) -> None:
        """Train for one epoch with truncated BPTT on concatenated documents, split into parallel sequences."""
        batch_size = min(_BATCH_SIZE, len(tokens) // (_WINDOW_STEPS * _MIN_WINDOWS) + 1)
        shape = (batch_size, -(-len(tokens) // batch_size))
        inputs, targets = (
            np.resize(stream, shape).T.astype(int, order="C")
            for stream in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self.hidden, batch_size), np.float32)
        for start in range(0, len(inputs), _WINDOW_STEPS):
            window = slice(start, start + _WINDOW_STEPS)
            gradients, state = self.gradients(inputs[window], targets[window], state)
            grad_norm = (
                sum(float(np.vdot(values, values)) for values in gradients.values())
                ** 0.5
            )
            scale = 1 / max(batch_size * _WINDOW_STEPS, grad_norm / _MAX_GRADIENT_NORM)
            optimizer.step(
                {name: values * scale for name, values in gradients.items()},
                learning_rate,
            )
