"""A feed-forward network with ReLU activations and early stopping, neither of which MLlib supports.

In each epoch, every shard runs Adam from the shared weights and the results are averaged
(iterative parameter mixing, McDonald et al. 2010). The same pass evaluates the shared weights on a
validation split. Sharding depends only on the rows and the seed, so training is deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from larder.learning.passes import (
    Batch,
    PointSet,
    tree_reduce,
    deterministic_uniforms,
    concat_batches,
)
from larder.learning.training_set import TrainingSet, softmax
from larder.sources.scratch import cached, checkpoint

# Adam's decay rates for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999

_SHARD_ROWS = 2_048
_MINIBATCH_SIZE = 32
_COPIES_PER_BLOCK = 100_000

# Minimum decrease in mean log loss that counts as an improvement for early stopping.
_MIN_IMPROVEMENT = 1e-3


@dataclass(frozen=True)
class Network:
    """A network defined by its layer widths and a flat vector of weights and biases."""

    widths: np.ndarray
    parameters: np.ndarray

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return class probabilities as the softmax of the output layer."""
        return softmax(_forward_pass(self._layers(), points)[-1])

    def log_loss(self, points: np.ndarray, labels: np.ndarray) -> float:
        """Return the cross-entropy loss summed over all points."""
        return -np.log(
            self.probabilities(points)[np.arange(len(points)), labels] + 1e-12
        ).sum()

    def gradient(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of ``log_loss`` with respect to the parameters by backpropagation."""
        layers, gradients = self._layers(), []
        *inputs, logits = _forward_pass(layers, points)
        error = softmax(logits)
        error[np.arange(len(points)), labels] -= 1
        for layer, layer_input in zip(reversed(layers), reversed(inputs)):
            gradients = [(layer_input.T @ error).ravel(), error.sum(axis=0), *gradients]
            error = (error @ layer[:-1].T) * (layer_input > 0)
        return np.concatenate(gradients)

    def _layers(self) -> list[np.ndarray]:
        """Split the parameters into one matrix per layer, with the bias in the last row."""
        layers, start = [], 0
        for fan_in, fan_out in pairwise(self.widths):
            layers.append(
                self.parameters[start : start + (fan_in + 1) * fan_out].reshape(
                    -1, fan_out
                )
            )
            start += layers[-1].size
        return layers


@dataclass(frozen=True)
class NeuralNetwork:
    """A network learner that stops early once validation loss has not improved for ``patience`` epochs."""

    hidden: tuple[int, ...] = (128, 64, 32)
    max_passes: int = 500
    held_back: float = 0.1
    patience: int = 10
    learning_rate: float = 1e-3
    weight_penalty: float = 1e-4

    name = "Neural Network"
    description = "rectified feed-forward network, trained by Adam with weights averaged across shards"

    def fit(self, training: TrainingSet) -> list[Network]:
        """Fit one network per held-out fold, keeping the weights with the lowest validation loss."""
        points = replace(
            training.points, rows=checkpoint(_assign_shards(training.points))
        )
        with cached(points.blocks):
            return self._train(points, training)

    def _train(self, points: PointSet, training: TrainingSet) -> list[Network]:
        widths = np.array([points.width, *self.hidden, training.classes])
        config = _TrainingConfig(
            widths,
            self.held_back,
            self.learning_rate,
            self.weight_penalty,
            training.seed,
        )
        runs = active_runs = [
            _TrainingRun(fold, _initialize_parameters(widths, training.seed))
            for fold in training.left_out
        ]
        for epoch in range(self.max_passes):
            initial_states = [(run.left_out, run.state) for run in active_runs]
            totals = tree_reduce(
                points.blocks.mapPartitions(
                    partial(_train_partition, initial_states, config, epoch)
                )
            )
            for run, epoch_totals in zip(active_runs, totals):
                run.absorb(epoch_totals)
            active_runs = [
                run for run in active_runs if run.stale_passes < self.patience
            ]
            if not active_runs:
                break
        return [Network(widths, run.best_parameters) for run in runs]


@dataclass(frozen=True)
class _TrainingConfig:
    """Training settings sent to each task."""

    widths: np.ndarray
    held_back: float
    learning_rate: float
    weight_penalty: float
    seed: int


class _TrainingRun:
    """Training progress of one network. ``state`` holds the parameters, Adam's two moments and the step count."""

    def __init__(self, left_out: int, parameters: np.ndarray) -> None:
        self.left_out = left_out
        self.state = np.pad(parameters, (0, 2 * len(parameters) + 1))
        self.best_parameters = parameters
        self.best_loss = np.inf
        self.stale_passes = 0

    def absorb(self, epoch_totals: np.ndarray) -> None:
        """Track the validation loss of the epoch's initial weights, then advance to the shard-averaged state."""
        train_count, validation_count, total_loss = epoch_totals[:3]
        loss = total_loss / validation_count if validation_count else np.inf
        self.stale_passes = (
            0 if loss < self.best_loss - _MIN_IMPROVEMENT else self.stale_passes + 1
        )
        if loss <= self.best_loss:
            self.best_parameters, self.best_loss = (
                self.state[: len(self.best_parameters)],
                loss,
            )
        if train_count:
            self.state = (epoch_totals[3:] / train_count).astype(np.float32)


def _initialize_parameters(widths: np.ndarray, seed: int) -> np.ndarray:
    """Draw weights and biases using Glorot uniform initialisation (Glorot and Bengio 2010)."""
    rng = np.random.default_rng(seed)
    layer_parameters = [
        rng.uniform(-1, 1, (fan_in + 1) * fan_out) * np.sqrt(6 / (fan_in + fan_out))
        for fan_in, fan_out in pairwise(widths)
    ]
    return np.concatenate(layer_parameters, dtype=np.float32)


def _forward_pass(layers: list[np.ndarray], points: np.ndarray) -> list[np.ndarray]:
    """Return the input, each hidden layer's activations, and the output logits."""
    activations = [points]
    for layer in layers[:-1]:
        activations.append(np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0))
    return [*activations, activations[-1] @ layers[-1][:-1] + layers[-1][-1]]


def _assign_shards(points: PointSet) -> DataFrame:
    """Hash rows into sorted shards. Duplicate rows are salted with a sequence number to avoid skew."""
    block_offset = f"block * {_COPIES_PER_BLOCK}"
    return (
        points.rows.groupBy(
            col("point").cast("array<float>").alias("point"), "label", "fold", "draw"
        )
        .count()
        .selectExpr(
            "*", f"explode(sequence(0, (count - 1) div {_COPIES_PER_BLOCK})) AS block"
        )
        .repartition(points.partitions, "draw", "point", "block")
        .selectExpr(
            "*",
            f"explode(sequence({block_offset} + 1, least({block_offset} + {_COPIES_PER_BLOCK}, count)))",
        )
        .selectExpr(
            "point", "label", "fold", "draw", "xxhash64(draw, point, label, col) AS lot"
        )
        .selectExpr("*", f"pmod(lot, {ceil(points.count / _SHARD_ROWS)}) AS shard")
        .repartitionById(points.partitions, expr(f"int(shard % {points.partitions})"))
        .sortWithinPartitions("shard", "lot")
    )


def _train_partition(
    starts: list[tuple[int, np.ndarray]],
    recipe: _TrainingConfig,
    number: int,
    blocks: Iterator[Batch],
) -> Iterator[np.ndarray]:
    """Train every run on each shard in the partition, yielding one result array per shard."""
    if partition := concat_batches(blocks):
        partition["point"] = partition["point"].astype(np.float32)
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(partition["shard"])) + 1, None]
        ):
            shard = {name: column[start:end] for name, column in partition.items()}
            yield np.array(
                [
                    _train_shard(shard, *fold_and_state, recipe, number)
                    for fold_and_state in starts
                ]
            )


def _train_shard(
    shard: Batch,
    left_out: int,
    initial_state: np.ndarray,
    recipe: _TrainingConfig,
    number: int,
) -> np.ndarray:
    """Train on one shard for epoch ``number``.

    Return the training and validation row counts, the summed validation loss before training,
    and the updated state weighted by the training row count.
    """
    points = shard["point"]
    labels = shard["label"]
    fold_mask = shard["fold"] != left_out
    validation_mask = fold_mask & (
        deterministic_uniforms(shard["draw"], 0) < recipe.held_back
    )
    train_indices = np.random.default_rng([recipe.seed, number]).permutation(
        np.flatnonzero(fold_mask & ~validation_mask)
    )
    loss = Network(recipe.widths, initial_state[: len(initial_state) // 3]).log_loss(
        points[validation_mask], labels[validation_mask]
    )
    state = initial_state.copy()
    _run_adam(state, points[train_indices], labels[train_indices], recipe)
    return np.r_[
        len(train_indices),
        validation_mask.sum(),
        loss,
        state.astype(np.float64) * len(train_indices),
    ]


def _run_adam(
    state: np.ndarray, points: np.ndarray, labels: np.ndarray, recipe: _TrainingConfig
) -> None:
    """Run one epoch of minibatch Adam over the given rows, updating ``state`` in place."""
    parameters, first_moment, second_moment = state[:-1].reshape(3, -1)
    network = Network(recipe.widths, parameters)
    for start in range(0, len(points), _MINIBATCH_SIZE):
        minibatch = slice(start, start + _MINIBATCH_SIZE)
        gradient = (
            network.gradient(points[minibatch], labels[minibatch])
            + recipe.weight_penalty * parameters
        )
        gradient /= _MINIBATCH_SIZE
        state[-1] += 1
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (np.square(gradient) - second_moment)
        step_size = (
            recipe.learning_rate
            * np.sqrt(1 - _SQUARE_DECAY ** state[-1])
            / (1 - _MEAN_DECAY ** state[-1])
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
