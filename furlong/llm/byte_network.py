"""A byte-level convolutional network with multiple filter widths, max pooling and a softmax.

The input is one-hot, so a filter's activation at a position is the sum of one table lookup per
byte it covers. Only the position selected by max pooling gets a gradient, keeping training cheap.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from furlong.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

WINDOW_BYTES = 128
_PADDING = ord(" ")
_WINDOWS_PER_BATCH = 64


class ByteNetwork:
    """Text classifier with `classes` outputs and `filters` filters for each width in `widths`."""

    def __init__(self, classes: int, widths: Sequence[int], filters: int):
        self._random = np.random.default_rng(0)
        self.kernels = [self._noise(width, 256, filters) for width in widths]
        self.weights = self._noise(len(widths) * filters, classes)
        self.bias = np.zeros(classes, np.float32)

    def _noise(self, *shape: int) -> np.ndarray:
        return 0.1 * self._random.standard_normal(shape, np.float32)

    def predict(self, texts: Ragged) -> np.ndarray:
        """Return each text's class probabilities as a length-weighted mean over its windows.

        Windows overlap so that every filter-width byte span is fully contained in at least one.
        """
        stride = WINDOW_BYTES - max(map(len, self.kernels)) + 1
        counts = np.maximum(-(-texts.lengths // stride), 1)
        starts = np.repeat(texts.offsets[:-1], counts) + stride * concat_ranges(
            0, counts
        )
        lengths = np.minimum(
            np.repeat(texts.offsets[1:], counts) - starts, WINDOW_BYTES
        )
        windows = _extract_windows(_sliding_window_view(texts), starts, lengths)
        batches = np.array_split(windows, -(-len(starts) // _WINDOWS_PER_BATCH), axis=1)
        pooled = [
            np.hstack([x.max(axis=0) for x in self._responses(batch)])
            for batch in batches
        ]
        weighted = self._softmax(np.vstack(pooled)) * np.maximum(lengths, 1)[:, None]
        totals = np.add.reduceat(weighted, lengths_to_offsets(counts)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)

    def fit(
        self, texts: Ragged, labels: np.ndarray, steps: int, learning_rate: float = 0.15
    ) -> None:
        """Minimize cross-entropy with Adagrad on windows of random offset and length.

        Sampling is class-balanced so that rare classes are learned as well as common ones.
        """
        parameters = [*self.kernels, self.weights, self.bias]
        accumulators = [np.full_like(parameter, 1e-6) for parameter in parameters]
        sample_weights = 1 / np.bincount(labels)[labels]
        window_view = _sliding_window_view(texts)
        shape = steps, _WINDOWS_PER_BATCH
        for batch in self._random.choice(
            len(labels), shape, p=sample_weights / sample_weights.sum()
        ):
            target_lengths = self._random.integers(
                WINDOW_BYTES // 8, 3 * WINDOW_BYTES // 2, len(batch)
            )
            lengths = np.minimum(
                np.minimum(target_lengths, WINDOW_BYTES), texts.lengths[batch]
            )
            max_offsets = texts.lengths[batch] - lengths
            starts = texts.offsets[batch] + self._random.integers(max_offsets + 1)
            gradients = self.gradients(
                _extract_windows(window_view, starts, lengths), labels[batch]
            )
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                parameter -= learning_rate * gradient / np.sqrt(accumulator)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients for each kernel, the weights and the bias."""
        feature_maps = list(self._responses(windows))
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        logit_grads = self._softmax(pooled)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)

        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        pooled_grads = np.split(logit_grads @ self.weights.T, len(self.kernels), axis=1)
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            window_idx, filter_idx = np.indices(pooled_grad.shape)
            max_idx = feature_map.argmax(axis=0)
            for shift, table in enumerate(kernel_grad):
                np.add.at(
                    table,
                    (windows[max_idx + shift, window_idx], filter_idx),
                    pooled_grad,
                )
        return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a feature map of shape (positions, windows, filters) for each kernel width."""
        windows = windows.astype(np.intp, order="C")
        for kernel in self.kernels:
            n_positions = WINDOW_BYTES - len(kernel) + 1
            feature_map = kernel[0].take(windows[:n_positions], axis=0)
            for shift in range(1, len(kernel)):
                feature_map += kernel[shift].take(
                    windows[shift : shift + n_positions], axis=0
                )
            yield feature_map

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sliding_window_view(texts: Ragged) -> np.ndarray:
    padded = np.pad(texts.values, (0, WINDOW_BYTES))
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)


def _extract_windows(
    window_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a byte matrix with one column per window, padded with spaces."""
    return np.where(
        np.arange(WINDOW_BYTES) < lengths[:, None], window_view[starts], _PADDING
    ).T
