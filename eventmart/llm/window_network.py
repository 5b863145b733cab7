"""A small network that predicts a masked token from the tokens on both sides of it.

The concatenated context embeddings feed one tanh layer. The output is factored as in
Goodman, "Classes for fast maximum entropy training" (2001): one softmax picks among ``n`` classes
and a second among the class's ``n`` slots. Frequent tokens have a slot each. In a shared slot, a
binary tree with separate weights at each internal node (fork) picks the token (Morin and Bengio,
"Hierarchical probabilistic neural network language model", 2005). So every token is predicted from
its context, probabilities sum to exactly 1, and the cost per word is logarithmic in vocabulary size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from eventmart.llm.texts import lengths_to_offsets

# Logits are clipped to this magnitude because float32 exp overflows slightly above it.
LOGIT_RANGE = 80.0

# Parameters are updated in tiles of about this size so that they stay in the CPU cache.
TILE_ENTRIES = 2**16


class LayerGradient(NamedTuple):
    """The weights and gradient (``slope``) for a subset of one layer's rows.

    The weights are a view if ``rows`` is a slice, and otherwise a copy.
    """

    layer: str
    rows: slice | np.ndarray
    weights: np.ndarray
    slope: np.ndarray


class Layers(NamedTuple):
    """Per-layer views into a flat parameter vector.

    The hidden layer has an extra unit fixed at 1, so the last output weights act as biases.
    """

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    class_weights: np.ndarray
    slot_weights: np.ndarray
    fork_weights: np.ndarray


class Softmax(NamedTuple):
    """One softmax level for a batch, with a weight matrix per slice of targets in ``runs``.

    ``cells`` holds each target's index into the flattened logits.
    """

    layer: str
    weights: np.ndarray
    runs: list[slice]
    cells: np.ndarray


class TreePaths(NamedTuple):
    """The internal nodes on the targets' leaf-to-root paths, grouped by level from the leaves up.

    ``owners`` holds the batch indices of targets with a non-empty path, deepest first. A level of
    n nodes belongs to the first n of them. ``turns`` is 1 for a right branch and -1 for a left one.
    """

    levels: list[slice]
    owners: np.ndarray
    forks: np.ndarray
    turns: np.ndarray

    def heads(self) -> list[slice]:
        """Return the prefix slice of ``owners`` for each level."""
        return [slice(level.stop - level.start) for level in self.levels]

    def owner_of_each(self) -> np.ndarray:
        """Return the target's batch index for each entry of ``forks``."""
        return np.concatenate([self.owners[prefix] for prefix in self.heads()])


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. ``reach`` is the number of context tokens on each side.

    It has ``vocabulary`` tokens (at least one per slot), numbered by descending frequency.
    """

    classes: int = 64
    reach: int = 2
    embedding: int = 12
    hidden: int = 32
    vocabulary: int = 0

    @property
    def tokens(self) -> int:
        """The number of tokens, which is also the id of the input padding token."""
        return max(self.vocabulary, self.classes**2)

    def initial_parameters(self, counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return parameters that predict the smoothed unigram distribution for any context."""
        parameters = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        layers = self._layers(parameters)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        fan_in = len(layers.hidden_weights)
        layers.hidden_weights[:] = rng.normal(
            0, fan_in**-0.5, layers.hidden_weights.shape
        )
        smoothed_counts = counts + 0.5
        by_class = np.bincount(self._slots, smoothed_counts).reshape(
            self.classes, self.classes
        )
        layers.class_weights[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        layers.slot_weights[:, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        paths = self._paths(np.arange(self.tokens))
        branches = 2 * paths.forks + (paths.turns > 0)
        left, right = (
            np.bincount(branches, smoothed_counts[paths.owner_of_each()])
            .reshape(-1, 2)
            .T
        )
        layers.fork_weights[:, -1] = np.log(right / left)
        return parameters

    def windows(self, rows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each token's context window within its own text, excluding the token itself."""
        positions = np.arange(len(tokens)) + self.reach * (rows + 1)
        padded = np.full(
            positions.max(initial=0) + self.reach + 1, self.tokens, np.int32
        )
        padded[positions] = tokens
        positions -= self.reach
        context_offsets = [
            offset for offset in range(2 * self.reach + 1) if offset != self.reach
        ]
        return np.stack(
            [padded[offset:].take(positions) for offset in context_offsets], axis=1
        )

    def batches(
        self, tokens: np.ndarray, order: np.ndarray, size: int
    ) -> Iterator[np.ndarray]:
        """Split positions into batches, each sorted by class as the methods below expect."""
        classes = self._classes.take(tokens).take(order)
        for batch in _fixed_size_slices(len(order), size):
            yield order[batch].take(np.argsort(classes[batch], kind="stable"))

    def log_probs(
        self, parameters: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each target given its window."""
        layers = self._layers(parameters)
        paths = self._paths(targets)
        hidden = _hidden_activations(layers, _embed_windows(layers.embeddings, windows))
        slot_log_probs = sum(
            _target_log_probs(level, hidden)
            for level in self._softmaxes(layers, targets)
        )
        odds_against = _tree_node_terms(layers, hidden, paths)[1]
        return slot_log_probs - np.bincount(
            paths.owner_of_each(), np.log1p(odds_against), len(targets)
        )

    def gradient(
        self, parameters: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the targets' summed negative log-likelihood."""
        gradient = np.zeros_like(parameters)
        layer_grads = self._layers(gradient)
        for layer, rows, _, grad in self._slopes(
            self._layers(parameters), windows, targets
        ):
            getattr(layer_grads, layer)[rows] = grad
        return gradient

    def descend(
        self,
        parameters: np.ndarray,
        grad_sq_sums: np.ndarray,
        windows: np.ndarray,
        targets: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply one in-place AdaGrad step, updating only the parameters that the batch uses."""
        layers = self._layers(parameters)
        accumulators = self._layers(grad_sq_sums)
        for layer, rows, weights, grad in self._slopes(layers, windows, targets):
            accumulator = getattr(accumulators, layer)
            if isinstance(rows, slice):
                _adagrad_update(weights, accumulator[rows], grad, learning_rate)
                continue
            accumulator_rows = accumulator.take(rows, axis=0)
            _adagrad_update(weights, accumulator_rows, grad, learning_rate)
            _scatter_rows(accumulator, rows, accumulator_rows)
            _scatter_rows(getattr(layers, layer), rows, weights)

    def _slopes(
        self, layers: Layers, windows: np.ndarray, targets: np.ndarray
    ) -> Iterator[LayerGradient]:
        """Backpropagate, yielding the gradient in chunks. Rows are not read again once yielded.

        Memory traffic costs more here than arithmetic, so each layer frees its arrays before the
        next one starts. ``hidden_grad`` accumulates the contributions of all output layers.
        """
        tokens, _, inverse = _unique_rows(windows.ravel().astype(np.intp))
        embeddings = layers.embeddings.take(tokens, axis=0)
        inverse = inverse.reshape(windows.shape)
        inputs = _embed_windows(embeddings, inverse)
        hidden = _hidden_activations(layers, inputs)
        hidden_grad = np.zeros_like(hidden)
        for level in self._softmaxes(layers, targets):
            yield from _softmax_gradients(level, hidden, hidden_grad)
        yield from _tree_node_gradients(
            layers, self._paths(targets), hidden, hidden_grad
        )

        hidden_grad *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        weight_grad = inputs.T @ hidden_grad
        bias_grad = np.ones(len(hidden_grad), hidden_grad.dtype) @ hidden_grad
        del inputs, hidden
        yield LayerGradient(
            "embeddings",
            tokens,
            embeddings,
            _embedding_gradients(layers, inverse, hidden_grad),
        )
        yield LayerGradient(
            "hidden_weights", slice(None), layers.hidden_weights, weight_grad
        )
        yield LayerGradient("hidden_bias", slice(None), layers.hidden_bias, bias_grad)

    @cached_property
    def _shapes(self) -> list[tuple[int, ...]]:
        units = self.hidden + 1
        return [
            (self.tokens + 1, self.embedding),
            (2 * self.reach * self.embedding, units),
            (units,),
            (1, units, self.classes),
            (self.classes, units, self.classes),
            (self.tokens - self.classes**2, units),
        ]

    def _layers(self, parameters: np.ndarray) -> Layers:
        parts = zip(
            _slices_from_sizes(map(math.prod, self._shapes)), self._shapes, strict=True
        )
        return Layers(*(parameters[part].reshape(shape) for part, shape in parts))

    def _softmaxes(
        self, layers: Layers, targets: np.ndarray
    ) -> tuple[Softmax, Softmax]:
        """Build the class softmax and the within-class slot softmax for the targets."""
        slots = self._slots.take(targets)
        classes = slots // self.classes
        row_offsets = np.arange(len(slots)) * self.classes
        slots_in_class = slots - classes * self.classes
        class_slices = _slices_from_sizes(
            np.bincount(classes, minlength=self.classes).tolist()
        )
        return (
            Softmax(
                "class_weights",
                layers.class_weights,
                [slice(None)],
                row_offsets + classes,
            ),
            Softmax(
                "slot_weights",
                layers.slot_weights,
                class_slices,
                row_offsets + slots_in_class,
            ),
        )

    @cached_property
    def _starts(self) -> np.ndarray:
        """The first token of each slot. The number of extra tokens per slot grows geometrically."""
        slots = self.classes**2
        extra = (
            np.geomspace(1, self.tokens - slots + 1, slots + 1).round().astype(np.int64)
            - 1
        )
        return np.arange(slots + 1) + extra

    @cached_property
    def _slots(self) -> np.ndarray:
        """The slot of each token."""
        return np.repeat(
            np.arange(self.classes**2, dtype=np.int32), np.diff(self._starts)
        )

    @cached_property
    def _classes(self) -> np.ndarray:
        """The class of each token, in the smallest dtype since that sorts fastest."""
        return (self._slots // self.classes).astype(np.min_scalar_type(self.classes))

    @cached_property
    def _leaves(self) -> np.ndarray:
        """Each token's heap index in its slot, and the offset from heap index to ``fork_weights`` row.

        A slot of n tokens is a binary heap with internal nodes 1 to n - 1 and leaves n to 2n - 1.
        """
        starts = self._starts[self._slots]
        leaves = self._starts[self._slots + 1] + np.arange(self.tokens) - 2 * starts
        return np.stack([leaves, starts - self._slots - 1], axis=1, dtype=np.int32)

    def _paths(self, targets: np.ndarray) -> TreePaths:
        leaves, offsets = self._leaves.take(targets, axis=0).T
        depths = np.frexp(leaves)[1].astype(np.int8) - 1
        sizes = [
            np.count_nonzero(depths > level) for level in range(depths.max(initial=1))
        ]
        target_indices = np.argsort(-depths, kind="stable")[: sizes[0]]
        leaves, offsets = leaves[target_indices], offsets[target_indices]
        nodes = np.concatenate(
            [leaves[:size] >> level for level, size in enumerate(sizes)]
        )
        parents = np.concatenate([offsets[:size] for size in sizes]) + (nodes >> 1)
        signs = (2 * (nodes & 1) - 1).astype(np.float32)
        return TreePaths(
            _slices_from_sizes(sizes), target_indices, parents.astype(np.intp), signs
        )


def _embed_windows(embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return embeddings.take(windows, axis=0).reshape(len(windows), -1)


def _hidden_activations(layers: Layers, inputs: np.ndarray) -> np.ndarray:
    hidden = inputs @ layers.hidden_weights
    np.tanh(np.add(hidden, layers.hidden_bias, out=hidden), out=hidden)
    hidden[:, -1] = 1
    return hidden


def _softmax_terms(level: Softmax, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exponentiated logits and their sum for each target."""
    scores = np.empty((len(hidden), level.weights.shape[-1]), hidden.dtype)
    for group, weights in zip(level.runs, level.weights, strict=True):
        hidden[group].dot(weights, scores[group])
    np.exp(scores.clip(-LOGIT_RANGE, LOGIT_RANGE, out=scores), out=scores)
    return scores, scores @ np.ones(scores.shape[1], scores.dtype)


def _target_log_probs(level: Softmax, hidden: np.ndarray) -> np.ndarray:
    scores, totals = _softmax_terms(level, hidden)
    return np.log(scores.take(level.cells) / totals.astype(float))


def _tree_node_terms(
    layers: Layers, hidden: np.ndarray, paths: TreePaths
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path node's weights and the odds against the branch taken there."""
    weights = layers.fork_weights.take(paths.forks, axis=0)
    activations = hidden.take(paths.owners, axis=0)
    logits = np.empty(len(weights), hidden.dtype)
    for level, prefix in zip(paths.levels, paths.heads(), strict=True):
        np.einsum("ij,ij->i", weights[level], activations[prefix], out=logits[level])
    logits *= -paths.turns
    return weights, np.exp(logits.clip(-LOGIT_RANGE, LOGIT_RANGE))


def _softmax_gradients(
    level: Softmax, hidden: np.ndarray, hidden_grad: np.ndarray
) -> Iterator[LayerGradient]:
    """Yield a softmax's weight gradients and add its input gradient to ``hidden_grad``."""
    scores, totals = _softmax_terms(level, hidden)
    # The logit gradient is score / total, minus 1 for the target. The division is applied
    # to the narrower arrays on the other side of each matrix product instead.
    scores.ravel()[level.cells] -= totals
    inv_totals = (1 / totals)[:, None]
    buffer = hidden * inv_totals
    for tile in _tile_slices(level.weights):
        grads = np.empty_like(level.weights[tile])
        for group, weights, grad in zip(
            level.runs[tile], level.weights[tile], grads, strict=True
        ):
            errors, activations = scores[group], buffer[group]
            activations.T.dot(errors, grad)
            # The activations are no longer needed, so reuse their buffer for their gradient.
            errors.dot(weights.T, activations)
        yield LayerGradient(level.layer, tile, level.weights[tile], grads)
    buffer *= inv_totals
    hidden_grad += buffer


def _tree_node_gradients(
    layers: Layers, paths: TreePaths, hidden: np.ndarray, hidden_grad: np.ndarray
) -> Iterator[LayerGradient]:
    """Yield the tree nodes' weight gradients and add their input gradient to ``hidden_grad``."""
    width = hidden.shape[1]
    weights, odds_against = _tree_node_terms(layers, hidden, paths)
    errors = -paths.turns * odds_against / (1 + odds_against)
    weights *= errors[:, None]
    input_grad = weights[paths.levels[0]]
    for level, prefix in zip(paths.levels[1:], paths.heads()[1:], strict=True):
        input_grad[prefix] += weights[level]
    input_grad += hidden_grad.take(paths.owners, axis=0)
    _scatter_rows(hidden_grad, paths.owners, input_grad)
    del weights, input_grad

    # Most nodes occur once, so put one entry per node first and add the duplicates to it.
    nodes, unique_indices, inverse = _unique_rows(paths.forks)
    duplicate_indices = np.delete(np.arange(len(inverse)), unique_indices)
    order = np.concatenate([unique_indices, duplicate_indices])
    grads = hidden.take(paths.owner_of_each().take(order), axis=0)
    grads *= errors.take(order)[:, None]
    node_grads = grads[: len(nodes)]
    duplicate_grads = grads[len(nodes) :]
    flat_indices = width * inverse.take(duplicate_indices)[:, None] + np.arange(width)
    np.add.at(node_grads.ravel(), flat_indices.ravel(), duplicate_grads.ravel())
    for tile in _tile_slices(node_grads):
        weights = layers.fork_weights.take(nodes[tile], axis=0)
        yield LayerGradient("fork_weights", nodes[tile], weights, node_grads[tile])


def _embedding_gradients(
    layers: Layers, indices: np.ndarray, hidden_grad: np.ndarray
) -> np.ndarray:
    """Return the gradients of a batch's embeddings, given each context token's index into them."""
    weights_by_position = layers.hidden_weights.reshape(
        indices.shape[1], -1, hidden_grad.shape[1]
    )
    grads_by_dim = (
        np.concatenate(weights_by_position.swapaxes(0, 1)) @ hidden_grad.T
    ).reshape(-1, indices.size)
    indices = indices.T.ravel()
    sums = np.array(
        [np.bincount(indices, grads) for grads in grads_by_dim], hidden_grad.dtype
    )
    return sums.T.copy()


def _adagrad_update(
    weights: np.ndarray,
    grad_sq_sums: np.ndarray,
    grad: np.ndarray,
    learning_rate: float,
) -> None:
    scale = grad * grad
    grad_sq_sums += scale
    grad /= np.sqrt(grad_sq_sums, out=scale)
    grad *= learning_rate
    weights -= grad


def _scatter_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter each row as a single record, which is much faster than an element-wise scatter."""
    row_dtype = f"V{table.shape[1] * table.itemsize}"
    table.view(row_dtype).put(rows, values.view(row_dtype))


def _unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique row ids, the index of one occurrence of each, and inverse indices."""
    indices = np.arange(len(rows), dtype=np.min_scalar_type(len(rows)))
    lookup = np.empty(rows.max(initial=0) + 1, indices.dtype)
    lookup[rows] = indices
    unique = np.sort(rows.compress(lookup.take(rows) == indices))
    unique_indices = lookup.take(unique)
    lookup[unique] = indices[: len(unique)]
    return unique, unique_indices, lookup.take(rows).astype(np.intp)


def _tile_slices(table: np.ndarray) -> list[slice]:
    return _fixed_size_slices(
        len(table), math.ceil(TILE_ENTRIES / math.prod(table.shape[1:]))
    )


def _fixed_size_slices(length: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, length, size)]


def _slices_from_sizes(sizes: Iterable[int]) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(accumulate(sizes, initial=0))]
