"""Forward and backward passes of a single-layer causal self-attention model on batches of windows.

A window holds ``overlap`` context subwords followed by ``stride`` prediction positions. Each of
those attends to itself and to earlier positions, with a learned relative position bias. With a
single head, the query and key projections fuse into one matrix, as do value and output.

The output layer is a class-factored softmax (Goodman, 2001): the network predicts the probability
of each subword class, and within a class probabilities are proportional to corpus frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# These bounds on weights and attention scores keep exponentials from overflowing float32.
MAX_WEIGHT = 2.5
MAX_SCORE = 30.0
MAX_WIDTH = 32

# exp2 is much cheaper than exp, so logits are scaled by log2(e) before exponentiation.
_LOG2_E = math.log2(math.e)
# Positions per block in the output layer (the widest layer), chosen so a block fits in cache.
_OUTPUT_BLOCK = 768


class Weights(NamedTuple):
    """Named views into a flat parameter vector."""

    embedding: np.ndarray
    query_key: np.ndarray
    distance_bias: np.ndarray
    value_output: np.ndarray
    class_output: np.ndarray


@dataclass(frozen=True)
class Shape:
    """Network dimensions.

    The ``embeddings - 1`` most frequent subwords each have their own embedding and the rest share
    one. Every subword has its own output probability.
    """

    width: int = 16
    overlap: int = 8
    stride: int = 24
    classes: int = 64
    embeddings: int = 2048

    def __post_init__(self) -> None:
        if min(self.overlap, self.stride, self.classes, self.embeddings) < 1:
            raise ValueError("All sizes of the network must be positive")
        if self.width not in range(2, MAX_WIDTH + 1, 2):
            raise ValueError(f"The width must be even, and from 2 to {MAX_WIDTH}")

    @property
    def window(self) -> int:
        """The number of subwords in a window."""
        return self.overlap + self.stride

    def layout(self) -> list[tuple[int, ...]]:
        """Return the array shape of each ``Weights`` field."""
        square = (self.width, self.width)
        embedding = (self.embeddings, self.width)
        output = (self.width, self.classes)
        return [embedding, square, (self.window,), square, output]

    def weights(self, flat_params: np.ndarray) -> Weights:
        """Split a flat parameter vector into named views without copying."""
        parts = np.split(
            flat_params, np.cumsum([np.prod(dims) for dims in self.layout()])[:-1]
        )
        return Weights(*map(np.reshape, parts, self.layout()))

    def initial(self, seed: int) -> np.ndarray:
        """Initialize small random parameters with attention that decays with distance.

        The attention output contributes to predictions from the first step; otherwise a short
        training run would only learn to use the previous subword.
        """
        size = sum(np.prod(dims) for dims in self.layout())
        flat_params = (
            np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        )
        weights = self.weights(flat_params)
        weights.embedding[:] *= 3
        weights.value_output[:] += 2 * np.eye(self.width)
        weights.distance_bias[:] = -0.5 * np.log1p(np.arange(self.window))
        return flat_params


class _Activations(NamedTuple):
    seen: np.ndarray
    keys: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray


class Network:
    """Model parameters together with the prior (corpus frequency) of each output class.

    ``inputs`` holds embedding indices, one row of length ``window`` per window. ``targets`` holds
    the output class of the next subword for each of the last ``stride`` positions.
    """

    def __init__(
        self, shape: Shape, parameters: np.ndarray, class_priors: np.ndarray
    ) -> None:
        self.shape = shape
        self.parameters = parameters.copy()
        self._weights = shape.weights(self.parameters)
        self._gradient = np.zeros_like(parameters)
        self._slopes = shape.weights(self._gradient)
        self._shares = class_priors.astype(parameters.dtype)
        distance = np.arange(shape.overlap, shape.window)[:, None] - np.arange(
            shape.window
        )
        self._visible = (distance >= 0).astype(parameters.dtype)
        self._distance = np.maximum(distance, 0)
        self._ones = np.ones(shape.window, parameters.dtype)
        self._row_starts = np.arange(_OUTPUT_BLOCK) * shape.classes
        self._pairs = np.arange(shape.embeddings * shape.width // 2).reshape(
            shape.embeddings, -1
        )

    def _attend(self, inputs: np.ndarray) -> _Activations:
        """Run the attention forward pass per window on contiguous arrays (fastest for BLAS)."""
        shape = self.shape
        weights = self._weights
        limit = MAX_SCORE * _LOG2_E
        embedded = weights.embedding.take(inputs, axis=0)
        keys = embedded.swapaxes(1, 2).copy()
        residual = embedded[:, shape.overlap :].copy()
        queries = residual @ (weights.query_key * _LOG2_E)
        attention = queries @ keys
        np.exp2(attention.clip(-limit, limit, out=attention), out=attention)
        attention *= np.exp(weights.distance_bias).take(self._distance) * self._visible
        flat_attention = _flatten_windows(attention)
        flat_attention *= (1 / (flat_attention @ self._ones))[:, None]
        context = attention @ embedded
        hidden = context @ weights.value_output
        hidden += residual
        np.tanh(hidden, out=hidden)
        return _Activations(
            embedded, keys, residual, queries, attention, context, hidden
        )

    def _outputs(self, hidden: np.ndarray, targets: np.ndarray) -> Iterator[tuple]:
        """Yield each block's slice, exp(logits), flat target indices and softmax normalizers."""
        output_weights = self._weights.class_output * _LOG2_E
        for start in range(0, len(hidden), _OUTPUT_BLOCK):
            block = slice(start, start + _OUTPUT_BLOCK)
            exp_logits = hidden[block] @ output_weights
            np.exp2(exp_logits, out=exp_logits)
            target_indices = self._row_starts[: len(exp_logits)] + targets[block]
            yield block, exp_logits, target_indices, exp_logits @ self._shares

    def log_boosts(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return ln(P(class | context) / class prior) for the target class at each position."""
        outputs = self._outputs(
            _flatten_windows(self._attend(inputs).hidden), targets.ravel()
        )
        log_ratios = [
            np.log(exp_logits.take(idx)) - np.log(norm)
            for _, exp_logits, idx, norm in outputs
        ]
        return np.concatenate(log_ratios).reshape(targets.shape)

    def _output_errors(
        self, hidden: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> None:
        """Backpropagate the output layer and overwrite ``hidden`` with its pre-tanh gradient."""
        grad = self._slopes.class_output
        target_priors = self._shares.take(targets)
        loss_weights = mask.astype(hidden.dtype) / int(np.count_nonzero(mask))
        # The logit gradient is errors * scale * priors; apply both factors to smaller arrays.
        backward_weights = (self._weights.class_output * self._shares).T.copy()
        grad[:] = 0
        for block, errors, target_indices, norm in self._outputs(hidden, targets):
            errors.ravel()[target_indices] -= norm / target_priors[block]
            hidden_block = hidden[block]
            scale = (
                (loss_weights[block] / norm)
                .repeat(self.shape.width)
                .reshape(hidden_block.shape)
            )
            scaled = hidden_block * scale
            grad += scaled.T @ errors
            scaled *= hidden_block
            scale -= scaled
            np.matmul(errors, backward_weights, out=hidden_block)
            hidden_block *= scale
        grad *= self._shares

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log likelihood where ``mask`` is true.

        Gradients reuse the buffers of activations that are no longer needed but still in cache.
        """
        weights, grads = self._weights, self._slopes
        embedded, keys, residual, queries, attention, context, d_hidden = self._attend(
            inputs
        )
        self._output_errors(_flatten_windows(d_hidden), targets.ravel(), mask.ravel())

        grads.value_output[:] = _flatten_windows(context).T @ _flatten_windows(d_hidden)
        d_context = d_hidden @ weights.value_output.T.copy()
        d_scores = d_context @ keys
        d_scores -= np.einsum("bpw,bpw->bp", d_context, context)[..., None]
        d_scores *= attention
        d_scores_sum = np.ones(len(inputs), d_scores.dtype) @ d_scores.reshape(
            len(inputs), -1
        )
        grads.distance_bias[:] = np.bincount(self._distance.ravel(), d_scores_sum)
        d_queries = np.matmul(d_scores, embedded, out=context)
        grads.query_key[:] = _flatten_windows(residual).T @ _flatten_windows(d_queries)
        d_hidden += np.matmul(d_queries, weights.query_key.T.copy(), out=residual)

        queries *= 1 / _LOG2_E
        d_embedded = np.matmul(d_scores.swapaxes(1, 2), queries, out=embedded)
        d_embedded += np.matmul(
            attention.swapaxes(1, 2), d_context, out=keys.reshape(embedded.shape)
        )
        d_embedded[:, self.shape.overlap :] += d_hidden
        # Scatter-add cost is per element, so pack adjacent floats into one complex number.
        pair_dtype = np.result_type(d_embedded, np.complex64)
        indices = self._pairs.take(inputs, axis=0)
        grads.embedding[:] = 0
        np.add.at(
            grads.embedding.view(pair_dtype).ravel(),
            indices.ravel(),
            d_embedded.view(pair_dtype).ravel(),
        )
        return self._gradient


def _flatten_windows(values: np.ndarray) -> np.ndarray:
    """Return a 2D view with one row per position across all windows."""
    return values.reshape(-1, values.shape[-1])
