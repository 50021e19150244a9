"""NumPy implementation of a log-bilinear next-symbol model (Mnih and Hinton, ICML 2007).

The context embeddings are projected linearly to a predicted vector, and a symbol's score is the
dot product of that vector with its output embedding. Training uses noise-contrastive estimation
(NCE; Mnih and Teh, ICML 2012), which discriminates each target from a few noise samples and so
avoids the softmax. Scoring uses the exact softmax.

An n-gram is a row of symbols: the context, oldest first, followed by the target.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_NOISE_SAMPLES = 16
# Number of n-grams that share noise samples, so the noise can be scored with a matrix product.
_NOISE_GROUP_SIZE = 128
BATCH_NGRAMS = 16 * _NOISE_GROUP_SIZE
_SOFTMAX_ROWS = 256


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model with scores relative to `prior`, the unigram and noise distribution.

    Symbol `len(prior)` pads the context before the start of a text.
    """

    prior: np.ndarray
    context: int
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def initial(
        cls, prior: np.ndarray, context: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Create an untrained model that predicts the prior for any context."""
        size = sum(
            rows * columns
            for rows, columns in _parameter_shapes(len(prior), context, dimensions)
        )
        model = cls(prior, context, dimensions, np.zeros(size, np.float32))
        inputs, projection, _, _ = model._matrices(model.parameters)
        inputs[:] = np.random.default_rng(seed).normal(0, 0.1, inputs.shape)
        projection[:] = np.tile(np.eye(dimensions), (context, 1)) / context
        return model

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each n-gram's target given its context."""
        inputs, projection, outputs, bias = self._matrices(self.parameters)
        offset = bias[:, 0] + np.log(self.prior)
        weights = np.exp(offset).astype(np.float32)
        outputs_t = np.ascontiguousarray(outputs.T)
        log_probs = offset[ngrams[:, -1]]
        for start in range(0, len(ngrams), _SOFTMAX_ROWS):
            batch = ngrams[start : start + _SOFTMAX_ROWS]
            scores = (
                inputs.take(batch[:, :-1], axis=0).reshape(len(batch), -1)
                @ projection
                @ outputs_t
            )
            scores -= scores.max()
            target_scores = scores[np.arange(len(batch)), batch[:, -1]]
            normalizers = np.exp(scores, out=scores) @ weights
            log_probs[start : start + len(batch)] += target_scores - np.log(normalizers)
        return log_probs

    def trained(
        self, chunks: Iterable[np.ndarray], learning_rate: float, seed: int
    ) -> tuple[np.ndarray, int]:
        """Run one AdaGrad pass over `chunks` and return the new parameters and the n-gram count."""
        rng = np.random.default_rng(seed)
        parameters, n_seen = self.parameters.copy(), 0
        squared_grad_sum = np.ones_like(parameters)
        noise_cdf = np.cumsum(self.prior)[:-1]
        for ngrams in chunks:
            n_seen += len(ngrams)
            n_groups = -(-len(ngrams) // _NOISE_GROUP_SIZE)
            order = np.resize(
                rng.permutation(len(ngrams)), n_groups * _NOISE_GROUP_SIZE
            )
            for start in range(0, len(order), BATCH_NGRAMS):
                batch = ngrams.take(order[start : start + BATCH_NGRAMS], axis=0)
                draws = rng.random((len(batch) // _NOISE_GROUP_SIZE, _NOISE_SAMPLES))
                gradient = self.gradient(
                    parameters, batch, np.searchsorted(noise_cdf, draws)
                )
                squared_grad_sum += gradient * gradient
                parameters += learning_rate * gradient / np.sqrt(squared_grad_sum)
        return parameters, n_seen

    def gradient(
        self, parameters: np.ndarray, ngrams: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood. `noise` has one row per n-gram group."""
        inputs, projection, outputs, bias = self._matrices(parameters)
        contexts, targets = ngrams[:, :-1], ngrams[:, -1]
        context_vectors = inputs.take(contexts, axis=0).reshape(len(ngrams), -1)
        predicted = context_vectors @ projection
        grouped = predicted.reshape(len(noise), -1, self.dimensions)
        target_vectors = outputs.take(targets, axis=0)
        noise_vectors = outputs.take(noise, axis=0)

        log_odds = bias[:, 0] - float(np.log(noise.shape[1]))
        d_target_logits = 1 - _sigmoid(
            np.einsum("nd,nd->n", predicted, target_vectors) + log_odds[targets]
        )
        d_noise_logits = -_sigmoid(
            grouped @ noise_vectors.mT + log_odds[noise][:, None, :]
        )
        d_predicted = d_target_logits[:, None] * target_vectors + (
            d_noise_logits @ noise_vectors
        ).reshape(predicted.shape)

        gradient = np.zeros_like(parameters)
        d_inputs, d_projection, d_outputs, d_bias = self._matrices(gradient)
        _scatter_add(d_inputs, contexts, d_predicted @ projection.T)
        d_projection += context_vectors.T @ d_predicted
        _scatter_add(d_outputs, targets, d_target_logits[:, None] * predicted)
        _scatter_add(d_outputs, noise, d_noise_logits.mT @ grouped)
        _scatter_add(d_bias, targets, d_target_logits)
        _scatter_add(d_bias, noise, d_noise_logits.sum(axis=1))
        return gradient

    def _matrices(self, flat_parameters: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, context projection, output embeddings and biases."""
        views, start = [], 0
        for rows, columns in _parameter_shapes(
            len(self.prior), self.context, self.dimensions
        ):
            views.append(
                flat_parameters[start : start + rows * columns].reshape(rows, columns)
            )
            start += rows * columns
        return views


def _parameter_shapes(
    n_symbols: int, context: int, dimensions: int
) -> list[tuple[int, int]]:
    return [
        (n_symbols + 1, dimensions),
        (context * dimensions, dimensions),
        (n_symbols, dimensions),
        (n_symbols, 1),
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """`matrix[rows] += values`, counting a repeated row each time."""
    flat_indices = np.arange(matrix.size).reshape(matrix.shape).take(rows, axis=0)
    matrix += np.bincount(flat_indices.ravel(), values.ravel(), matrix.size).reshape(
        matrix.shape
    )
