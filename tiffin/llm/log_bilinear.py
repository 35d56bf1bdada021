"""A NumPy log-bilinear language model, trained with noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The predicted vector is the sum of the context embeddings, each multiplied by its position matrix. A unit's logit is
the dot product of that vector with its output embedding, plus its log prior. Units form a square grid of classes and
members (a two-level hierarchical softmax), so exact normalisation takes two softmaxes, each over one side of the grid.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np

from tiffin.llm.words import earlier, offsets

_NOISE_SAMPLES = 16
_NOISE_GROUP_SIZE = 64
_TRAINING_BATCH = 4096
# Small enough for a batch's logits to stay in the CPU cache.
_SCORING_BATCH = 1024
_LEARNING_RATE = 0.1


@dataclass
class LogBilinear:
    """A log-bilinear model. `prior` is the square matrix of unit probabilities; `weights` is the flat parameter vector."""

    prior: np.ndarray
    context: int
    width: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, prior: np.ndarray, context: int, width: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model that predicts the prior regardless of context."""
        num_rows = (prior.size + 1) + context * width + (len(prior) + prior.size)
        model = cls(prior, context, width, np.zeros(num_rows * width, np.float32))
        inputs, positions, _ = model._parts(model.weights)
        inputs[:] = np.random.default_rng(seed).normal(0, 0.1, inputs.shape)
        positions[:] = np.tile(np.eye(width) / context, (context, 1))
        return model

    def histories(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each unit's context window for texts of the given `lengths`, padded with a start-of-text unit."""
        return np.stack(
            [
                earlier(units, lengths, lag, self.prior.size)
                for lag in range(1, self.context + 1)
            ],
            axis=1,
        )

    def train(
        self,
        histories: np.ndarray,
        units: np.ndarray,
        grad_sq_sums: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad pass in random order. `grad_sq_sums` accumulates squared gradients in place across calls."""
        indices = np.resize(
            rng.permutation(len(units)),
            (-(-len(units) // _NOISE_GROUP_SIZE), _NOISE_GROUP_SIZE),
        )
        noise = rng.choice(
            self.prior.size, (len(indices), _NOISE_SAMPLES), p=self.prior.ravel()
        )
        num_steps = -(-indices.size // _TRAINING_BATCH)
        scale = np.empty_like(grad_sq_sums)
        for batch, batch_noise in zip(
            np.array_split(indices, num_steps), np.array_split(noise, num_steps)
        ):
            gradient = self.gradient(
                histories.take(batch.ravel(), axis=0),
                units.take(batch.ravel()),
                batch_noise,
            )
            grad_sq_sums += np.square(gradient, out=scale)
            gradient /= np.sqrt(grad_sq_sums, out=scale)
            gradient *= _LEARNING_RATE
            self.weights -= gradient

    def gradient(
        self, histories: np.ndarray, units: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the NCE loss gradient for the target units and their classes. Each group of targets shares a noise row.

        Noise is sampled from the prior, so the prior cancels out of the odds that a sample is the target.
        """
        gradient = np.zeros_like(self.weights)
        (_, positions, outputs), (grad_inputs, grad_positions, grad_outputs) = map(
            self._parts, (self.weights, gradient)
        )
        embedded, predicted = self._predict(histories)
        scatter_add = partial(_scatter_add_rows, cells=self._cells)

        noise_rows = np.hstack(self._output_rows(noise))
        grouped = predicted.reshape(len(noise), -1, self.width)
        noise_embeddings = outputs[noise_rows]
        errors = _nce_posterior(
            grouped @ noise_embeddings.transpose(0, 2, 1).copy(), noise.shape[1]
        )
        scatter_add(grad_outputs, noise_rows, errors.transpose(0, 2, 1) @ grouped)
        grad_predicted = (errors @ noise_embeddings).reshape(predicted.shape)
        for target_rows in self._output_rows(units):
            target_embeddings = outputs.take(target_rows, axis=0)
            errors = (
                _nce_posterior(
                    np.einsum("ij,ij->i", predicted, target_embeddings), noise.shape[1]
                )
                - 1
            )
            errors = np.repeat(errors, self.width).reshape(predicted.shape)
            scatter_add(grad_outputs, target_rows, errors * predicted)
            grad_predicted += errors * target_embeddings

        grad_predicted[:, -1] = 0
        grad_positions[:] = embedded.T @ grad_predicted
        scatter_add(grad_inputs, histories, grad_predicted @ positions.T)
        return gradient

    def log_probabilities(self, histories: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the natural log of each unit's probability given its history, normalised over all units."""
        side = len(self.prior)
        outputs = self._parts(self.weights)[2].copy()
        outputs[:, -1] += np.log(
            np.concatenate([self.prior.sum(axis=1), self.prior.ravel()])
        )
        (classes, *members), log_probs = outputs.reshape(
            side + 1, side, self.width
        ), np.empty(len(units))
        by_class = np.argsort((units // side).astype(np.uint16), kind="stable")
        bounds = offsets(np.bincount(units // side, minlength=side))
        for class_id in range(side):
            for start in range(bounds[class_id], bounds[class_id + 1], _SCORING_BATCH):
                batch = by_class[
                    start : min(start + _SCORING_BATCH, bounds[class_id + 1])
                ]
                _, predicted = self._predict(histories.take(batch, axis=0))
                log_probs[batch] = _log_softmax(classes @ predicted.T, class_id)
                log_probs[batch] += _log_softmax(
                    members[class_id] @ predicted.T, units[batch] % side
                )
        return log_probs

    @cached_property
    def _cells(self) -> np.ndarray:
        return np.arange((len(self.prior) + self.prior.size) * self.width).reshape(
            -1, self.width
        )

    def _parts(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, position matrices and output embeddings (classes, then units)."""
        num_inputs = self.prior.size + 1
        return np.split(
            weights.reshape(-1, self.width),
            [num_inputs, num_inputs + self.context * self.width],
        )

    def _output_rows(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return units // len(self.prior), units + len(self.prior)

    def _predict(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context embeddings and predicted vectors.

        The last component of a prediction is fixed at 1, so the last component of an output embedding acts as its bias.
        """
        inputs, positions, _ = self._parts(self.weights)
        embedded = inputs.take(histories, axis=0).reshape(len(histories), -1)
        predicted = embedded @ positions
        predicted[:, -1] = 1
        return embedded, predicted


def _nce_posterior(logits: np.ndarray, num_noise_samples: int) -> np.ndarray:
    """Compute the NCE posterior in place, overwriting `logits`, because allocation costs more than the arithmetic."""
    odds = np.exp(np.minimum(logits, 60, out=logits), out=logits)
    return np.divide(odds, odds + num_noise_samples, out=odds)


def _log_softmax(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return the log probability of the target row in each column of `logits`."""
    logits -= logits.max(axis=0)
    return logits[targets, np.arange(logits.shape[1])] - np.log(
        np.exp(logits, out=logits).sum(axis=0)
    )


def _scatter_add_rows(
    table: np.ndarray, rows: np.ndarray, values: np.ndarray, cells: np.ndarray
) -> None:
    """Add values to possibly repeated rows. `np.add.at` is only fast with flat indices, which `cells` holds per row."""
    # The fast path also requires both operands to share the same dtype object, which an unpickled array does not.
    scalar_type = table.dtype.type
    np.add.at(
        table.ravel().view(scalar_type),
        cells.take(rows, axis=0).ravel(),
        values.ravel().view(scalar_type),
    )
