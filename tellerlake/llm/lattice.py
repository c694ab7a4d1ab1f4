"""Segmentation lattice for a batch of texts, stored in flat arrays.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices,
and each distinct word in a batch is built only once. A node is a byte position in a word, and an
edge is a piece that starts at that position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tellerlake.llm.vocabulary import Vocabulary

# Sentinel target node for the last edge of every word.
WORD_END = -1

# Multiplier and increment of Knuth's 64-bit linear congruential generator.
_LCG = np.uint64(6364136223846793005), np.uint64(1442695040888963407)


class PieceTrie:
    """Trie for vectorised prefix matching of vocabulary pieces. State 0 is the dead state and state 1 is the root."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        surfaces = vocabulary.surfaces.take(vocabulary.text_ids).to_pylist()
        prefixes = sorted(
            {surface[:end] for surface in surfaces for end in range(len(surface) + 1)},
            key=len,
        )
        states = {prefix: state_id for state_id, prefix in enumerate(prefixes, start=1)}
        self._next = np.zeros((len(states) + 1) * 256, np.min_scalar_type(len(states)))
        self._next[
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        ] = range(2, len(states) + 1)
        self._piece = np.full(len(states) + 1, -1, np.int32)
        self._piece[[states[surface] for surface in surfaces]] = vocabulary.text_ids
        self._is_character = np.zeros(len(vocabulary.surfaces), bool)
        self._is_character[vocabulary.text_ids] = [
            len(surface.decode()) == 1 for surface in surfaces
        ]

    def matches(
        self, codes: np.ndarray, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, indices into positions, piece ids)`` for the pieces matched in ``codes``.

        ``remaining_bytes`` is the distance from each position to the end of its word, and must be
        sorted in ascending order. Positions without a single-character match get a byte fallback
        piece, so every position has an outgoing edge.
        """
        active = np.arange(len(positions))
        states = np.ones(len(positions), np.intp)
        length = 0
        needs_byte_fallback = np.ones(len(positions), bool)
        while len(active):
            states = self._next.take(
                states << 8 | codes[length:].take(positions.take(active))
            )
            length += 1
            matched = np.flatnonzero(states != 0)
            active = active.take(matched)
            states = states.take(matched).astype(np.intp)
            pieces = self._piece.take(states)
            terminal = np.flatnonzero(pieces >= 0)
            starts = active.take(terminal)
            pieces = pieces.take(terminal)
            needs_byte_fallback[starts[self._is_character.take(pieces)]] = False
            yield length, starts, pieces
            n_exhausted = active.searchsorted(
                remaining_bytes.searchsorted(length, side="right")
            )
            active = active[n_exhausted:]
            states = states[n_exhausted:]
        starts = np.flatnonzero(needs_byte_fallback)
        yield 1, starts, self.vocabulary.byte_ids[codes[positions[starts]]]


class Lattice:
    """All segmentations of the texts, weighted by the product of their piece probabilities raised to ``alpha``.

    Attributes:
        word_offsets: The words of text i span ``word_offsets[i]`` to ``word_offsets[i + 1]`` (exclusive).
        word_node: The start node of each word.
        first_edge: The outgoing edges of node n span ``first_edge[n]`` to ``first_edge[n + 1]`` (exclusive).
        piece, target: The piece id and target node of each edge.
        probability: The transition probability of each edge, given its source node.
    """

    def __init__(self, texts: Sequence[bytes], trie: PieceTrie, alpha: float) -> None:
        words, self.word_offsets = _split_words(texts)
        bounds = np.frombuffer(
            words.dictionary.buffers()[1], np.int64, len(words.dictionary) + 1
        )
        codes = np.frombuffer(words.dictionary.buffers()[2], np.uint8, bounds[-1])

        # Number nodes by the bytes remaining in their word, so every edge points to a lower node id.
        remaining_bytes = bounds[1:].repeat(np.diff(bounds)) - np.arange(len(codes))
        positions = remaining_bytes.astype(
            np.min_scalar_type(remaining_bytes.max(initial=0))
        ).argsort(kind="stable")
        remaining_bytes = remaining_bytes.take(positions)
        position_to_node = np.full(len(codes) + 1, WORD_END, np.int32)
        position_to_node[positions] = np.arange(len(codes), dtype=np.int32)
        self.word_node = position_to_node[bounds[:-1]][words.indices.to_numpy()]
        position_to_node[bounds] = WORD_END

        self._lay_out_edges(
            list(trie.matches(codes, positions, remaining_bytes)),
            positions,
            position_to_node,
        )
        self._weigh_edges(alpha * trie.vocabulary.log_probabilities, remaining_bytes)

    def edges_beside(self, edge: int) -> range:
        """Return all outgoing edges of the source node of ``edge``."""
        return self.edges_of(self.first_edge.searchsorted(edge, side="right") - 1)

    def edges_of(self, node: int) -> range:
        """Return the outgoing edges of a node."""
        return range(self.first_edge[node], self.first_edge[node + 1])

    def sample_words(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path for each word from its own uint64 seed. Return the edges in order and each word's offset."""
        words = np.arange(len(seeds))
        nodes = self.word_node
        steps = []
        lengths = np.zeros(len(seeds), np.intp)
        while len(words):
            seeds = seeds * _LCG[0] + _LCG[1]
            edges = self._choose(nodes, (seeds >> np.uint64(11)) * 2.0**-53)
            steps.append((words, edges))
            lengths[words] = len(steps)
            nodes = self.target.take(edges)
            active = np.flatnonzero(nodes != WORD_END)
            words = words.take(active)
            nodes = nodes.take(active)
            seeds = seeds.take(active)
        offsets = np.append(0, lengths.cumsum())
        path = np.empty(offsets[-1], np.intp)
        for step, (words, edges) in enumerate(steps):
            path[step:][offsets.take(words)] = edges
        return path, offsets

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Select an outgoing edge for each node by inverse transform sampling from uniform ``draws``."""
        edges = self.first_edge.take(nodes)
        # Scale the draws down slightly so rounding errors in a node's probabilities cannot overrun its last edge.
        draws = draws * (1 - 1e-12) - self.probability.take(edges)
        pending = np.arange(len(nodes))
        while len(to_advance := np.flatnonzero(draws >= 0)):
            pending = pending.take(to_advance)
            edges[pending] = next_edges = edges.take(pending) + 1
            draws = draws.take(to_advance) - self.probability.take(next_edges)
        return edges

    def _lay_out_edges(
        self, matches: list, positions: np.ndarray, position_to_node: np.ndarray
    ) -> None:
        """Group edges by source node, longest piece first because it is usually the most likely."""
        degrees = np.bincount(
            np.concatenate([nodes for _, nodes, _ in matches]), minlength=len(positions)
        )
        self.first_edge = np.append(0, degrees.cumsum())
        self.piece, self.target = np.empty((2, self.first_edge[-1]), np.int32)
        write_offsets = self.first_edge[1:].copy()
        for length, nodes, pieces in matches:
            write_offsets[nodes] = edges = write_offsets.take(nodes) - 1
            self.piece[edges] = pieces
            self.target[edges] = position_to_node[length:].take(positions.take(nodes))

    def _weigh_edges(
        self, log_weights: np.ndarray, remaining_bytes: np.ndarray
    ) -> None:
        """Compute edge probabilities with the backward algorithm, batching nodes by ``remaining_bytes``."""
        self.probability = np.empty(len(self.piece))
        log_backward = np.zeros(len(remaining_bytes) + 1)
        levels = remaining_bytes.searchsorted(
            np.arange(remaining_bytes.max(initial=0) + 1), side="right"
        )
        for start, end in zip(levels, levels[1:]):
            bounds = self.first_edge[start : end + 1]
            edges = slice(bounds[0], bounds[-1])
            source_nodes = np.arange(end - start).repeat(np.diff(bounds))
            scores = log_weights.take(self.piece[edges]) + log_backward.take(
                self.target[edges]
            )
            max_scores = np.full(end - start, -np.inf)
            np.maximum.at(max_scores, source_nodes, scores)
            weights = np.exp(scores - max_scores.take(source_nodes))
            totals = np.bincount(source_nodes, weights)
            log_backward[start:end] = max_scores + np.log(totals)
            self.probability[edges] = weights / totals.take(source_nodes)


def _split_words(texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts, including leading spaces, and each text's word offset."""
    prefixed_texts = [b" " + text if text else b"" for text in texts]
    text_bounds = np.cumsum([0, *map(len, prefixed_texts)])
    joined = b"".join(prefixed_texts)
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    return words.dictionary_encode(), bounds.searchsorted(text_bounds)
