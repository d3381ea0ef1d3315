"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape ``(step, window, feature)``. Internally, both directions run together on arrays of
shape ``(direction, feature, window)``, so that each gate is one contiguous block.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights, biasing the update gates to timescales of 2 to about 50 steps."""
    bias = np.zeros((2, 3 * hidden_size, 1))
    bias[:, :hidden_size, 0] = np.linspace(0, -4, hidden_size)
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": bias,
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


@dataclass
class ForwardPass:
    """Per-window ``logits`` and the activations cached for the backward pass."""

    logits: np.ndarray
    inputs: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learn: bool = False
) -> ForwardPass:
    """Run the GRU over each window in both directions and pool per-step logits with attention.

    Padding steps, where ``mask`` is false, leave the hidden state unchanged and get no attention.
    """
    seq_len, batch_size, _ = inputs.shape
    hidden_size = weights["state"].shape[2]
    inputs = np.stack([inputs, inputs[::-1]], axis=1)
    update_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    states = np.empty((seq_len, 2, hidden_size, batch_size), inputs.dtype)
    gates = []
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    for step in range(seq_len):
        x_proj = weights["input"] @ inputs[step].transpose(0, 2, 1)
        x_proj += weights["bias"]
        h_proj = weights["state"] @ state
        gate_values = sigmoid(
            x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size]
        )
        update = gate_values[:, :hidden_size] * update_mask[step]
        reset = gate_values[:, hidden_size:]
        candidate = np.tanh(
            x_proj[:, 2 * hidden_size :] + reset * h_proj[:, 2 * hidden_size :]
        )
        if learn:
            gates.append(
                (state, update, reset, h_proj[:, 2 * hidden_size :], candidate)
            )
        state = state + update * (candidate - state)
        states[step, 0], states[-1 - step, 1] = state

    states = states.reshape(seq_len, 2 * hidden_size, batch_size)
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states + weights["offset"]
    return ForwardPass(
        (attention * step_logits).sum(axis=0),
        inputs,
        gates,
        states,
        attention,
        step_logits,
    )


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the weight and input gradients for a forward pass run with ``learn=True``."""
    seq_len, _, batch_size = cache.states.shape
    hidden_size = weights["state"].shape[2]
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (cache.votes - cache.logits)
    d_states = d_step_logits[:, None] * weights["output"][:, None]
    d_states += d_scores[:, None] * weights["attention"][:, None]
    d_states = np.stack(
        [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
    )

    prev_states, update, reset, h_proj, candidate = map(np.stack, zip(*cache.gates))
    candidate_grad = update * (1 - candidate**2)
    update_grad = (candidate - prev_states) * update * (1 - update)
    reset_grad = candidate_grad * h_proj * reset * (1 - reset)
    d_x_proj = np.stack([update_grad, reset_grad, candidate_grad], axis=2)
    d_h_proj = np.stack([update_grad, reset_grad, candidate_grad * reset], axis=2)

    carry = 1 - update
    w_state_t = weights["state"].transpose(0, 2, 1)
    d_next = 0
    for step in reversed(range(seq_len)):
        d_states[step] += d_next
        d_h_proj[step] *= d_states[step][:, None]
        d_next = d_states[step] * carry[step] + w_state_t @ d_h_proj[step].reshape(
            2, -1, batch_size
        )
    d_x_proj = (d_x_proj * d_states[:, :, None]).reshape(seq_len, 2, -1, batch_size)
    d_h_proj = d_h_proj.reshape(d_x_proj.shape)

    gradients = {
        "input": (d_x_proj @ cache.inputs).sum(axis=0),
        "state": (d_h_proj @ prev_states.swapaxes(2, 3)).sum(axis=0),
        "bias": d_x_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("sfw,sw->f", cache.states, d_scores),
        "output": np.einsum("sfw,sw->f", cache.states, d_step_logits),
        "offset": d_logits.sum(keepdims=True),
    }
    d_inputs = d_x_proj.swapaxes(2, 3) @ weights["input"]
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
