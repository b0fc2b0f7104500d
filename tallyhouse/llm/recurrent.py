"""A bidirectional GRU with attention pooling, and the Adam optimizer used to train it.

Arrays have shape (step, feature, window). Both directions are computed together along a leading axis of size 2.
"""

import numpy as np

from tallyhouse.llm.arrays import softmax

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape)
        for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return the hidden states of both directions at every step. Padded steps leave the state unchanged."""
    hidden_size = weights["state"].shape[2]
    inputs, mask = _stack_bidirectional(inputs), _stack_bidirectional(
        mask[:, None].astype(inputs.dtype)
    )
    states = np.zeros((len(inputs) + 1, 2, hidden_size, inputs.shape[3]), inputs.dtype)
    for step, state in enumerate(states[:-1]):
        input_proj = weights["input"] @ inputs[step]
        state_proj = weights["state"] @ state
        input_proj += weights["gate_bias"]
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size] * mask[step]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + reset * state_proj[:, 2 * hidden_size :]
        )
        np.add(state, update * (candidate - state), out=states[step + 1])
        if tape is not None:
            tape.append(
                (
                    inputs[step],
                    state,
                    update,
                    reset,
                    candidate,
                    state_proj[:, 2 * hidden_size :],
                )
            )
    return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the attention weights, per-step logits and pooled logits, before the output bias is added."""
    attention = softmax(np.where(mask, weights["attention"] @ states, -1e9), axis=0)
    step_logits = weights["output"] @ states
    return attention, step_logits, (attention * step_logits).sum(axis=0)


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the logit of each window. `mask` has shape (step, window) and is false on padding."""
    return (
        _attention_pool(weights, _forward(weights, inputs, mask), mask)[2]
        + weights["output_bias"]
    )


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the mean cross-entropy loss through time and return the weight and input gradients."""
    tape, hidden_size = [], weights["state"].shape[2]
    states = _forward(weights, inputs, mask, tape)
    attention, step_logits, pooled_logits = _attention_pool(weights, states, mask)
    grad_logits = (
        (sigmoid(pooled_logits + weights["output_bias"]) - labels) / len(labels)
    ).astype(inputs.dtype)
    grad_step_logits = attention * grad_logits
    grad_attn_scores = grad_step_logits * (step_logits - pooled_logits)
    gradients = {
        name: np.zeros_like(weights[name]) for name in ("input", "state", "gate_bias")
    }
    gradients["output_bias"] = grad_logits.sum(keepdims=True)
    gradients["output"] = np.einsum("tfw,tw->f", states, grad_step_logits)
    gradients["attention"] = np.einsum("tfw,tw->f", states, grad_attn_scores)
    grad_states = (
        weights["output"][:, None] * grad_step_logits[:, None]
        + weights["attention"][:, None] * grad_attn_scores[:, None]
    )
    grad_states = np.stack(
        [grad_states[:, :hidden_size], grad_states[::-1, hidden_size:]], axis=1
    )

    grad_state, grad_inputs = 0, np.zeros_like(inputs)
    for step in reversed(range(len(tape))):
        step_input, state, update, reset, candidate, state_proj = tape[step]
        grad_state = grad_state + grad_states[step]
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_update = grad_state * (candidate - state) * update * (1 - update)
        grad_reset = grad_candidate * state_proj * reset * (1 - reset)
        grad_input_proj = np.concatenate(
            [grad_update, grad_reset, grad_candidate], axis=1
        )
        grad_state_proj = np.concatenate(
            [grad_update, grad_reset, grad_candidate * reset], axis=1
        )
        gradients["input"] += grad_input_proj @ step_input.mT
        gradients["state"] += grad_state_proj @ state.mT
        gradients["gate_bias"] += grad_input_proj.sum(axis=2, keepdims=True)
        grad_forward, grad_reverse = weights["input"].mT @ grad_input_proj
        grad_inputs[step] += grad_forward
        grad_inputs[-1 - step] += grad_reverse
        grad_state = grad_state * (1 - update) + weights["state"].mT @ grad_state_proj
    return gradients, grad_inputs


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Updates the weights in place."""

    def __init__(self, weights: Weights, decay: float = 0.0, floor: float = 1e-8):
        self.weights = weights
        self.decay = decay
        self.floor = floor
        self.steps = 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            first_moment = self.means[name] / (1 - 0.9**self.steps)
            second_moment = self.squares[name] / (1 - 0.99**self.steps)
            self.weights[name] -= learning_rate * (
                first_moment / (np.sqrt(second_moment) + self.floor)
                + self.decay * self.weights[name]
            )
