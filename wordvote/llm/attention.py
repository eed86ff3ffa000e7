"""Single-layer causal self-attention with a hierarchical softmax and backpropagation, in NumPy.

A text is processed in overlapping windows. Each window predicts its last ``stride`` tokens and uses
the rest only as context, so every token is predicted exactly once and always with context. With x
the embedding of the token before a position, and X the window's embeddings up to that token::

    h = tanh(x + softmax(x Q X' + relative position bias) X V)

With a single head, the key and output projections fold into Q and V. The probability of the next
token is the product of the branch probabilities along its path in a Huffman tree, each a small
softmax over h (Morin and Bengio, 2005). Probabilities therefore sum to 1 over the vocabulary, while
each position needs only a few dozen logits.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise, starmap

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wordvote.ragged import Ragged, run_start_mask, lengths_to_offsets, concat_ranges

# Sized so that a chunk's arrays fit in the CPU cache.
_WINDOWS_PER_CHUNK = 140
# BLAS has a small-matrix kernel, twice as fast, for products of up to this many multiplications.
_SMALL_MATMUL_THRESHOLD = 10**6
# Logits are computed in base 2 because exp2 is faster than exp. They are clipped to +/- _MOST_BITS,
# which keeps every softmax denominator positive and finite.
_BITS_PER_NAT, _MOST_BITS = 1 / math.log(2), 48
_INITIAL_SCALE = 0.2
# Added to the accumulated squared gradients to damp a row's first few updates.
_INITIAL_ACCUMULATOR = 1.0
# Every position contributes to these two matrices, so they need a lower learning rate.
_LEARNING_RATE_SCALES = {"query": 0.25, "value": 0.25}


@dataclass(frozen=True)
class NetworkShape:
    """Hyperparameters: embedding ``width``, ``window`` and ``stride`` in tokens, tree ``fan_out``."""

    width: int = 16
    window: int = 32
    stride: int = 24
    fan_out: int = 16

    def __post_init__(self):
        if not 1 <= self.stride <= self.window or self.fan_out < 2 or self.width % 2:
            raise ValueError(
                "need 1 <= stride <= window, a fan_out above 1 and an even width"
            )


def build_windows(
    texts: Ragged, shape: NetworkShape, start_id: int, pad_id: int
) -> Ragged:
    """Split each text into rows of ``window + 1`` token ids, the last ``stride`` being targets.

    Texts are left-padded with ``start_id`` and right-padded with ``pad_id``.
    """
    n_left_pad = shape.window - shape.stride + 1
    n_windows = -(-texts.lengths // shape.stride)
    starts = lengths_to_offsets(n_left_pad + n_windows * shape.stride)
    padded = np.full(starts[-1] + shape.window + 1, pad_id, np.min_scalar_type(pad_id))
    padded[starts[:-1, None] + np.arange(n_left_pad)] = start_id
    padded[concat_ranges(starts[:-1] + n_left_pad, texts.lengths)] = texts.values
    window_starts = (
        np.repeat(starts[:-1], n_windows) + concat_ranges(0, n_windows) * shape.stride
    )
    return Ragged(
        sliding_window_view(padded, shape.window + 1)[window_starts],
        lengths_to_offsets(n_windows),
    )


@dataclass(frozen=True)
class HuffmanTree:
    """A canonical Huffman tree. Ids are ranked by depth; each node covers a range of ``ranks``.

    Each array in ``levels`` holds the branch taken at that level by the trailing ranks (those deep
    enough to reach it). Branch b belongs to node b // fan_out, and the last node is the root. The
    padding id ranks last.
    """

    ranks: np.ndarray
    levels: list[np.ndarray]
    branch_counts: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, fan_out: int) -> HuffmanTree:
        """Build the tree that minimizes the expected path length for these positive token counts."""
        depths = _huffman_depths(counts, fan_out)
        order = np.lexsort((-counts, depths))
        levels, branches, n_nodes = [], np.zeros(0, np.int64), 0
        for n_leaves in np.bincount(depths)[:0:-1]:
            branches = np.append(np.arange(n_leaves), n_leaves + branches // fan_out)
            levels.insert(0, branches + n_nodes * fan_out)
            n_nodes += branches[-1] // fan_out + 1
        branch_counts = sum(
            np.bincount(lvl, counts[order][-len(lvl) :], n_nodes * fan_out)
            for lvl in levels
        )
        ranks = np.append(np.argsort(order), len(order)).astype(
            np.min_scalar_type(len(order))
        )
        return cls(ranks, levels, branch_counts.reshape(-1, fan_out))

    @property
    def n_ids(self) -> int:
        """The vocabulary size, which is also the rank of the padding id."""
        return len(self.ranks) - 1


class AttentionNetwork:
    """A network whose weights and per-row AdaGrad accumulators are views of one ``state`` vector.

    The last unit of h is always 1, so the last row of each node's weights is its bias.
    """

    def __init__(
        self, shape: NetworkShape, tree: HuffmanTree, state: np.ndarray | None = None
    ):
        self.shape, self.tree = shape, tree
        sizes = {
            "embeddings": (len(tree.ranks), shape.width),
            "query": (shape.width, shape.width),
            "value": (shape.width, shape.width),
            "distances": (shape.window, 1),
            "nodes": (len(tree.branch_counts), shape.width * shape.fan_out),
        }
        bounds = lengths_to_offsets(
            [n for size in sizes.values() for n in (math.prod(size), size[0])]
        )
        self.state = np.zeros(bounds[-1], np.float32) if state is None else state
        parts = np.split(self.state, bounds[1:-1])
        self.weights = {
            name: part.reshape(sizes[name]) for name, part in zip(sizes, parts[::2])
        }
        self._squares = dict(zip(sizes, parts[1::2]))
        positions = np.arange(shape.window)
        self._distances = positions[-shape.stride :, None] - positions

    @classmethod
    def untrained(
        cls, shape: NetworkShape, tree: HuffmanTree, seed: int
    ) -> AttentionNetwork:
        """Initialize a network that predicts the tree's unigram distribution in any context."""
        network = cls(shape, tree)
        rng = np.random.default_rng(seed)
        for name in ("embeddings", "query", "value"):
            network.weights[name][:] = rng.normal(
                0, _INITIAL_SCALE, network.weights[name].shape
            )
        network.weights["distances"][:, 0] = -np.abs(np.arange(shape.window) - 1) / 2
        branch_probs = tree.branch_counts / tree.branch_counts.sum(
            axis=1, keepdims=True
        )
        biases = np.log(np.maximum(branch_probs, 2.0**-_MOST_BITS))
        network.weights["nodes"][:, -shape.fan_out :] = biases
        return network

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target token, or 0 for padding."""
        ranks, hidden = self._targets(windows)
        log_probs = np.empty(ranks.shape, hidden.dtype)
        for chunk in _chunk_slices(len(windows)):
            self._attend(windows[chunk], hidden[chunk])
            log_probs[chunk] = self._at_root(hidden[chunk], ranks[chunk]).log_chances()
        traversal = _TreeTraversal(self, hidden, ranks)
        np.add.at(log_probs.ravel(), traversal.places, traversal.choices.log_chances())
        return log_probs * (ranks < self.tree.n_ids)

    def gradients(
        self, windows: np.ndarray
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return the sparse loss gradient of each weight matrix as (row indices, row gradients)."""
        width = self.shape.width
        chunks = _chunk_slices(len(windows))
        ranks, hidden = self._targets(windows)
        chunk_activations = [
            self._attend(windows[chunk], hidden[chunk]) for chunk in chunks
        ]
        traversal = _TreeTraversal(self, hidden, ranks)
        grad_positions, rows, grad_nodes = traversal.gradients()

        grad_embeddings = _RowSums(windows[:, :-1], width, hidden.dtype)
        chunk_grads = []
        for chunk, activations in zip(chunks, chunk_activations):
            grad_hidden = grad_positions.take(rows[chunk].ravel(), axis=0)
            grad_context, *dense_grads = self._backward(
                hidden[chunk], ranks[chunk], grad_hidden, *activations
            )
            grad_embeddings.add(windows[chunk, :-1], grad_context)
            chunk_grads.append(dense_grads)
        grad_root, grad_value, grad_query, grad_scores = map(sum, zip(*chunk_grads))
        causal_mask = self._distances >= 0
        grad_distances = (
            np.bincount(self._distances[causal_mask], grad_scores[causal_mask])
            * _BITS_PER_NAT
        )
        return {
            "embeddings": (grad_embeddings.rows, grad_embeddings.sums),
            "query": (np.arange(width), grad_query * _BITS_PER_NAT),
            "value": (np.arange(width), grad_value),
            "distances": (np.arange(self.shape.window), grad_distances[:, None]),
            "nodes": (
                np.append(traversal.nodes, -1),
                np.vstack([grad_nodes, grad_root.ravel()]),
            ),
        }

    def learn(self, windows: np.ndarray, learning_rate: float) -> None:
        """Apply one row-wise AdaGrad update."""
        for name, (rows, gradient) in self.gradients(windows).items():
            accum = self._squares[name]
            accum[rows] += np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            step_sizes = (
                learning_rate
                * _LEARNING_RATE_SCALES.get(name, 1)
                / np.sqrt(accum[rows] + _INITIAL_ACCUMULATOR)
            )
            self.weights[name][rows] -= gradient * step_sizes[:, None]

    def _targets(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the target token's rank at each position and an uninitialized buffer for h."""
        ranks = self.tree.ranks.take(windows[:, -self.shape.stride :])
        return ranks, np.empty((*ranks.shape, self.shape.width), self.state.dtype)

    def _attend(
        self, windows: np.ndarray, hidden: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Write h into ``hidden`` and return the activations needed for the backward pass."""
        width = self.shape.width
        stride = self.shape.stride
        context = self.weights["embeddings"].take(windows[:, :-1], axis=0)
        inputs = context[:, -stride:].reshape(-1, width)
        keys = _contiguous_transpose(context)
        queries = (inputs @ (self.weights["query"] * _BITS_PER_NAT)).reshape(
            hidden.shape
        )

        attention = _odds(queries @ keys)
        position_weights = _odds(
            self.weights["distances"].take(self._distances) * _BITS_PER_NAT
        )
        attention *= position_weights * (self._distances >= 0)
        normalizers = _tiled_row_sums(attention, width)
        attended = attention @ context
        attended /= normalizers
        hidden = hidden.reshape(-1, width)
        np.matmul(attended.reshape(-1, width), self.weights["value"], out=hidden)
        np.tanh(np.add(hidden, inputs, out=hidden), out=hidden)
        hidden[:, -1] = 1
        return attended, normalizers, attention, queries, inputs, keys, context

    def _at_root(self, hidden: np.ndarray, ranks: np.ndarray) -> _BranchSoftmax:
        root = self.weights["nodes"][-1].reshape(self.shape.width, -1) * _BITS_PER_NAT
        logits = hidden.reshape(-1, len(root)) @ root
        branches = self.tree.levels[0]
        return _BranchSoftmax(logits, branches.take(ranks, mode="clip") - branches[0])

    def _backward(
        self,
        hidden: np.ndarray,
        ranks: np.ndarray,
        grad: np.ndarray,
        *activations: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate h's non-root ``grad`` to X, the root, V and (in base 2) Q and the scores."""
        attended, normalizers, attention, queries, inputs, keys, context = activations
        grad_logits = self._at_root(hidden, ranks).errors()
        width = self.shape.width
        grad_logits[np.flatnonzero(ranks == self.tree.n_ids)] = 0
        hidden = hidden.reshape(-1, width)
        grad += grad_logits @ _contiguous_transpose(
            self.weights["nodes"][-1].reshape(width, -1)
        )
        grad *= 1 - hidden * hidden

        grad_attended = (grad @ _contiguous_transpose(self.weights["value"])).reshape(
            queries.shape
        )
        grad_attended /= normalizers
        grad_context = attention.mT @ grad_attended
        grad_attended *= 1 / _BITS_PER_NAT
        grad_scores = grad_attended @ keys
        grad_scores -= _tiled_row_sums(
            np.multiply(grad_attended, attended, out=grad_attended), self.shape.window
        )
        grad_scores *= attention
        grad_queries = (grad_scores @ context).reshape(-1, width)
        grad_context += grad_scores.mT @ queries
        grad_value = attended.reshape(-1, width).T @ grad
        grad_query = inputs.T @ grad_queries
        grad += grad_queries @ _contiguous_transpose(
            self.weights["query"] * _BITS_PER_NAT
        )
        grad_context[:, -self.shape.stride :] += grad.reshape(queries.shape)
        return (
            grad_context,
            hidden.T @ grad_logits,
            grad_value,
            grad_query,
            grad_scores.sum(axis=0),
        )


class _BranchSoftmax:
    """A row-wise softmax over branch logits, with the target branch for each row."""

    def __init__(self, logits: np.ndarray, branches: np.ndarray):
        self._odds = _odds(logits)
        self._taken = branches + np.arange(0, logits.size, logits.shape[1]).reshape(
            branches.shape
        )

    def log_chances(self) -> np.ndarray:
        normalizers = _tiled_row_sums(self._odds, 1).reshape(self._taken.shape)
        return np.log(self._odds.take(self._taken) / normalizers)

    def errors(self) -> np.ndarray:
        """Return the gradient of the logits. This overwrites ``_odds``, so call it only once."""
        self._odds /= _tiled_row_sums(self._odds, self._odds.shape[1])
        np.subtract.at(
            self._odds.ravel(), self._taken.ravel(), self._odds.dtype.type(1)
        )
        return self._odds


class _TreeTraversal:
    """The branch softmaxes (``choices``) below the root, ordered by level and then by rank.

    This keeps the positions (``places``) at each of the ``nodes`` contiguous, so they share a matmul.
    """

    def __init__(
        self, network: AttentionNetwork, hidden: np.ndarray, ranks: np.ndarray
    ):
        tree = network.tree
        width = network.shape.width
        fan_out = network.shape.fan_out
        order = np.argsort(ranks, axis=None, stable=True)[
            : np.count_nonzero(ranks < tree.n_ids)
        ]
        neg_indices = ranks.take(order).astype(np.int64) - tree.n_ids
        levels = [
            lvl[neg_indices[neg_indices.searchsorted(-len(lvl)) :]]
            for lvl in tree.levels[1:]
        ]
        self._shape = ranks.shape
        self._sizes = [*map(len, levels), 0]
        self.places = np.concatenate(
            [order[len(order) - size :] for size in self._sizes]
        )
        branches = np.concatenate([*levels, order[:0]])
        node_ids = branches // fan_out

        run_starts = np.flatnonzero(run_start_mask(node_ids))
        self.nodes = node_ids[run_starts]
        self._runs = list(
            starmap(slice, pairwise([*run_starts.tolist(), len(node_ids)]))
        )
        self._weights = network.weights["nodes"][self.nodes].reshape(-1, width, fan_out)
        self._inputs = hidden.reshape(-1, width).take(self.places, axis=0)
        logits = np.empty((len(node_ids), fan_out), hidden.dtype)
        for run, weights in zip(self._runs, self._weights * _BITS_PER_NAT):
            np.matmul(self._inputs[run], weights, logits[run])
        self.choices = _BranchSoftmax(logits, branches - node_ids * fan_out)

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of h, each position's row index into them, and the node gradients."""
        grad_logits, (n_choices, width) = self.choices.errors(), self._inputs.shape
        grad_inputs = np.empty((n_choices + 1, width), grad_logits.dtype)
        grad_nodes = np.empty_like(self._weights)
        for run, weights, grad_node in zip(
            self._runs, _contiguous_transpose(self._weights), grad_nodes
        ):
            np.matmul(grad_logits[run], weights, grad_inputs[run])
            np.dot(self._inputs[run].T, grad_logits[run], grad_node)

        # Each level's positions are a suffix of the first level's. Paths ending at the root get zeros.
        n_positions, grad_inputs[-1] = self._sizes[0], 0
        for start, end in pairwise(accumulate(self._sizes)):
            grad_inputs[n_positions - (end - start) : n_positions] += grad_inputs[
                start:end
            ]
        rows = np.full(self._shape, -1)
        rows.ravel()[self.places[:n_positions]] = np.arange(n_positions)
        return grad_inputs, rows, grad_nodes.reshape(-1, width * grad_logits.shape[1])


class _RowSums:
    """Scatter-adds vectors into ``sums`` for ``rows``, two floats at a time via a complex view."""

    def __init__(self, rows: np.ndarray, width: int, dtype: np.dtype):
        self.rows = np.flatnonzero(np.bincount(rows.ravel()) > 0)
        self.sums = np.zeros((len(self.rows), width), dtype)
        self._pairs = self.sums.view(np.promote_types(dtype, np.complex64))
        self._cells = np.arange(self._pairs.size).reshape(self._pairs.shape)
        self._places = np.empty(self.rows.max(initial=0) + 1, np.int64)
        self._places[self.rows] = np.arange(len(self.rows))

    def add(self, rows: np.ndarray, vectors: np.ndarray) -> None:
        flat_indices = self._cells.take(self._places.take(rows), axis=0)
        np.add.at(
            self._pairs.ravel(),
            flat_indices.ravel(),
            vectors.ravel().view(self._pairs.dtype),
        )


def _huffman_depths(counts: np.ndarray, fan_out: int) -> np.ndarray:
    heap = list(zip(counts.tolist(), range(len(counts))))
    heapq.heapify(heap)
    # Only the deepest node may have fewer than fan_out children.
    internal_nodes, n_children = [], (len(heap) - 2) % (fan_out - 1) + 2
    while len(heap) > 1:
        weights, children = zip(*(heapq.heappop(heap) for _ in range(n_children)))
        heapq.heappush(heap, (sum(weights), len(counts) + len(internal_nodes)))
        internal_nodes.append(list(children))
        n_children = fan_out
    depths = np.zeros(len(counts) + len(internal_nodes), np.int64)
    for node in reversed(range(len(internal_nodes))):
        depths[internal_nodes[node]] = depths[len(counts) + node] + 1
    return depths[: len(counts)]


def _contiguous_transpose(matrices: np.ndarray) -> np.ndarray:
    """Return a transposed copy; small matmuls are twice as fast with a row-major right operand."""
    return matrices.mT.copy()


def _odds(logits: np.ndarray) -> np.ndarray:
    """Clip the logits and apply exp2, both in place."""
    if max(logits.max(initial=0), -logits.min(initial=0)) > _MOST_BITS:
        logits.clip(-_MOST_BITS, _MOST_BITS, out=logits)
    return np.exp2(logits, out=logits)


def _tiled_row_sums(values: np.ndarray, n_copies: int) -> np.ndarray:
    """Return tiled row sums using a matmul, as NumPy reduces and broadcasts slowly on a short axis."""
    ones = _ones(values.shape[-1], n_copies, values.dtype)
    rows = values.reshape(-1, len(ones))
    step = max(1, _SMALL_MATMUL_THRESHOLD // ones.size)
    sums = np.empty((len(rows), n_copies), values.dtype)
    for start in range(0, len(rows), step):
        np.matmul(rows[start : start + step], ones, sums[start : start + step])
    return sums.reshape(*values.shape[:-1], n_copies)


@cache
def _ones(n_rows: int, n_columns: int, dtype: np.dtype) -> np.ndarray:
    return np.ones((n_rows, n_columns), dtype)


def _chunk_slices(n_windows: int) -> list[slice]:
    return [
        slice(i, i + _WINDOWS_PER_CHUNK)
        for i in range(0, n_windows, _WINDOWS_PER_CHUNK)
    ]
