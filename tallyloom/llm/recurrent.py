"""A bidirectional GRU layer (Cho et al., 2014) with attention pooling (Yang et al., 2016).

It maps each window of input vectors to one logit. Both directions are computed together along a leading axis
of size two, and hidden states use the last axis for windows, so every operation is vectorised over long rows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "recurrent": sample_normal(2, 3 * n_hidden, n_hidden),
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "keys": sample_normal(n_hidden // 2, 2 * n_hidden),
        "query": sample_normal(n_hidden // 2),
        "output": sample_normal(2 * n_hidden),
        "offset": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """A forward pass over ``inputs`` of shape (steps, windows, features); ``valid_mask`` is false for padding.

    The output is stored in ``logits``. Set ``record`` to save the activations that :meth:`gradients` needs.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        valid_mask: np.ndarray,
        record: bool = False,
    ):
        n_steps, n_windows, _ = inputs.shape
        n_hidden = weights["recurrent"].shape[-1]
        self._weights = weights
        self._inputs = inputs
        self._tape = []
        self._states = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
        state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
        mask = valid_mask[:, None].astype(inputs.dtype)
        for step in range(n_steps):
            timesteps = [step, n_steps - 1 - step]
            input_proj = weights["input"] @ inputs[timesteps].mT + weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
            )
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:] * mask[timesteps]
            recurrent_term = hidden_proj[:, 2 * n_hidden :]
            candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * recurrent_term)
            if record:
                self._tape.append(
                    (timesteps, state, reset, update, recurrent_term, candidate)
                )
            state = state + update * (candidate - state)
            (
                self._states[timesteps[0], :n_hidden],
                self._states[timesteps[1], n_hidden:],
            ) = state

        self._keys = np.tanh(weights["keys"] @ self._states)
        scores = np.where(valid_mask, weights["query"] @ self._keys, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        # The output layer is linear, so it can be applied to each hidden state before pooling.
        self._votes = weights["output"] @ self._states
        self.logits = (self._attention * self._votes).sum(axis=0) + weights["offset"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        n_hidden = self._weights["recurrent"].shape[-1]
        d_step_logits = self._attention * d_logits
        d_scores = d_step_logits * (self._votes - (self.logits - weights["offset"]))
        d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - self._keys**2)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["keys"].T @ d_keys
        )
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "bias")
        } | {
            "keys": (d_keys @ self._states.mT).sum(axis=0),
            "query": np.einsum("tkw,tw->k", self._keys, d_scores),
            "output": np.einsum("thw,tw->h", self._states, d_step_logits),
            "offset": d_logits.sum(keepdims=True),
        }

        d_inputs = np.zeros_like(self._inputs)
        d_state = 0.0
        for timesteps, prev_state, reset, update, recurrent_term, candidate in reversed(
            self._tape
        ):
            d_state = d_state + np.stack(
                [d_states[timesteps[0], :n_hidden], d_states[timesteps[1], n_hidden:]]
            )
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            grads["input"] += d_input_proj @ self._inputs[timesteps]
            grads["recurrent"] += d_hidden_proj @ prev_state.mT
            grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            for step, d_input in zip(
                timesteps, d_input_proj.mT @ weights["input"], strict=True
            ):
                d_inputs[step] += d_input
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
        return grads, d_inputs


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay. Updates the weights in place."""

    def __init__(self, weights: Weights, weight_decay: float):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, (exp_avg, exp_avg_sq) in self._moments.items():
            exp_avg += 0.1 * (gradients[name] - exp_avg)
            exp_avg_sq += 0.001 * (gradients[name] ** 2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.999**self._steps)) + 1e-8
            self._weights[name] -= learning_rate * (
                exp_avg / (1 - 0.9**self._steps) / denom
                + self._decay * self._weights[name]
            )
