"""Subword lattices for summing over all segmentations of a word in log space (Kudo, 2018)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from deskmart.llm import blocks
from deskmart.llm.blocks import Texts
from deskmart.llm.pair_table import MISSING, PairHashTable

# Sentinel outside the byte range, so that no piece can match across a word boundary.
_WORD_END = 256


class PieceTrie:
    """Trie for vectorized matching of subword pieces. Pieces must be distinct and include every single byte."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        children: dict[tuple[int, int], int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault((node, byte), len(children) + 1)
            terminal_nodes.append(node)
        self._children = PairHashTable(children)
        self._piece_at = np.full(len(children) + 1, MISSING, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece id of every match. The last symbol must not occur in any piece."""
        starts = np.arange(len(symbols), dtype=np.int32)
        nodes = np.zeros(len(symbols), np.int32)
        matches_by_length = []
        while len(starts):
            nodes = self._children.get(nodes, symbols[starts + len(matches_by_length)])
            starts = starts[nodes != MISSING]
            nodes = nodes[nodes != MISSING]
            ids = self._piece_at[nodes]
            match_starts = starts[ids != MISSING]
            matches_by_length.append(
                (
                    match_starts,
                    match_starts + len(matches_by_length) + 1,
                    ids[ids != MISSING],
                )
            )
        return [np.concatenate(arrays) for arrays in zip(*matches_by_length)]


class Lattice:
    """Segmentation lattices for a block of words, with one edge per piece match.

    Every segmentation passes through the positions that no match spans. Words are split at those positions into
    independent segments whose probabilities multiply, so even a megabyte without spaces needs no more steps than
    its longest segment. Each segment has a node before each byte and one after the last.
    """

    def __init__(
        self, words: Texts, trie: PieceTrie, log_probabilities: np.ndarray
    ) -> None:
        symbols = np.insert(words.data.astype(np.int32), words.bounds[1:], _WORD_END)
        starts, ends, self._pieces = trie.matches(symbols)
        self._words = np.repeat(
            np.arange(len(words), dtype=np.int32), words.lengths + 1
        )[starts]
        self._weights = log_probabilities[self._pieces]
        self._n_pieces = len(log_probabilities)

        starts = starts - self._words
        ends = ends - self._words
        split_points = _find_split_points(starts, ends, len(words.raw))
        self._word_bounds = np.searchsorted(split_points, words.bounds)
        self._stretches = np.repeat(
            np.arange(len(split_points) - 1, dtype=np.int32), np.diff(split_points)
        )[starts]
        self._starts, self._ends = starts + self._stretches, ends + self._stretches
        node_offsets = blocks.lengths_to_offsets(np.diff(split_points) + 1)
        self._firsts = node_offsets[:-1]
        self._lasts = node_offsets[1:] - 1

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all its segmentations."""
        return blocks.sum_segments(
            self._sweep(self._firsts, self._starts, self._ends)[self._lasts],
            self._word_bounds,
        )

    def expected_uses(self, frequencies: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by word frequency."""
        forward = self._sweep(self._firsts, self._starts, self._ends)
        backward = self._sweep(self._lasts, self._ends, self._starts)
        log_posteriors = (
            forward[self._starts]
            + self._weights
            + backward[self._ends]
            - forward[self._lasts][self._stretches]
        )
        return np.bincount(
            self._pieces,
            np.exp(log_posteriors) * frequencies[self._words],
            self._n_pieces,
        )

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log of the total weight of all paths from a segment's origin to each node.

        All segments are processed together, one byte per step.
        """
        steps = np.abs(targets - origins[self._stretches])
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = self._weights[order]
        totals = np.full(self._lasts[-1] + 1, -np.inf)
        totals[origins] = 0
        for start, end in pairwise(blocks.lengths_to_offsets(np.bincount(steps)).data):
            np.logaddexp.at(
                totals,
                targets[start:end],
                totals[sources[start:end]] + weights[start:end],
            )
        return totals


def _find_split_points(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return the positions from 0 to ``size`` that are not strictly inside any match."""
    max_ends = np.zeros(size + 1, ends.dtype)
    np.maximum.at(max_ends, starts + 1, ends)
    return np.flatnonzero(np.maximum.accumulate(max_ends) <= np.arange(size + 1))
