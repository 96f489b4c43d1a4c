"""A segmentation lattice for a batch of texts, with sampling without replacement.

A segmentation's probability is proportional to the product of its pieces' probabilities, each to the power
``alpha``. Texts are split into *chunks* wherever no piece spans two adjacent bytes. Chunks are segmented
independently, so the lattice is built once for each distinct chunk.
"""

import heapq
import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

from homestand.llm.arrays import (
    to_binary_array,
    mix64,
    counts_to_offsets,
    ranges,
    to_uniform,
)
from homestand.llm.piece_vocabulary import NO_PIECE, PieceVocabulary
from homestand.llm.texts import Texts


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice in compressed sparse row (CSR) layout.

    The outgoing edges of node ``n`` are ``first_edges[n]:first_edges[n + 1]``, longest piece first. ``nodes`` maps
    each byte of the texts to its node. ``log_chances`` holds each edge's log-probability conditional on its source
    node, so a path's log-probability is the sum over its edges.
    """

    chunk_bounds: np.ndarray
    nodes: np.ndarray
    first_edges: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    log_chances: np.ndarray
    cumulative_chances: np.ndarray

    @classmethod
    def of(cls, texts: Texts, vocabulary: PieceVocabulary, alpha: float) -> "Lattice":
        """Build the lattice over the distinct chunks and compute edge probabilities with a backward pass."""
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.bridged.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = to_binary_array(np.diff(bounds), texts.data).dictionary_encode()
        chunks = Texts.of(encoded.dictionary)
        nodes = ranges(chunks.offsets[encoded.indices.to_numpy()], np.diff(bounds))

        remaining_bytes = np.repeat(
            chunks.offsets[1:], np.diff(chunks.offsets)
        ) - np.arange(len(chunks.data))
        edge_offsets, pieces, lengths = _build_edges(
            chunks.data, remaining_bytes, vocabulary
        )
        log_probs = _edge_log_probs(
            chunks.offsets,
            edge_offsets,
            lengths,
            (alpha * vocabulary.log_probs)[pieces],
        )
        return cls(
            bounds,
            nodes,
            edge_offsets,
            pieces,
            lengths,
            log_probs,
            _cumulative_probs(edge_offsets, log_probs),
        )

    def draw(self, offsets: np.ndarray, seeds: np.ndarray) -> "Draw":
        """Sample one segmentation per text. Each random choice depends only on the text's seed and the offset in it."""
        positions = self.chunk_bounds[:-1]
        ends = self.chunk_bounds[1:]
        stream_seeds = np.repeat(
            seeds - offsets[:-1].view(np.uint64),
            np.diff(np.searchsorted(positions, offsets)),
        )
        sampled_edges = np.full(len(self.nodes), -1, np.int32)
        while len(positions):
            edges = self.first_edges[self.nodes[positions]]
            uniforms = to_uniform(mix64(stream_seeds + positions.view(np.uint64)))
            to_advance = np.flatnonzero(uniforms > self.cumulative_chances[edges])
            while len(to_advance):
                edges[to_advance] += 1
                to_advance = to_advance[
                    uniforms[to_advance] > self.cumulative_chances[edges[to_advance]]
                ]
            sampled_edges[positions] = edges
            positions = positions + self.lengths[edges]
            active = np.flatnonzero(positions < ends)
            positions = positions[active]
            ends = ends[active]
            stream_seeds = stream_seeds[active]
        starts = np.flatnonzero(sampled_edges >= 0)
        return Draw(starts, sampled_edges[starts])


class Draw(NamedTuple):
    """One sampled segmentation of all texts: its edges and their starting byte offsets."""

    starts: np.ndarray
    edges: np.ndarray


class Sample(NamedTuple):
    """A segmentation with its log-probability and its log inclusion probability for this sample size."""

    edges: np.ndarray
    log_prob: float
    log_inclusion: float


class _Subtree(NamedTuple):
    """The paths with prefix ``path[:depth]``, which ends at byte ``at``.

    Once ``path`` has been sampled, it is excluded and ``emitted`` holds its log-probability.
    """

    path: np.ndarray
    depth: int
    at: int
    log_prefix: float
    emitted: float | None = None

    @property
    def log_mass(self) -> float:
        if self.emitted is None:
            return self.log_prefix
        remaining_fraction = -math.expm1(self.emitted - self.log_prefix)
        return (
            self.log_prefix + math.log(remaining_fraction)
            if remaining_fraction > 1e-12
            else -math.inf
        )


def sample_without_replacement(
    lattice: Lattice, draws: Sequence[Draw], start: int, end: int, seed: int
) -> list[Sample]:
    """Return the paths through one text with the highest Gumbel-perturbed log-probabilities, one for each draw.

    This is equivalent to sampling without replacement (Kool, van Hoof and Welling, 2019). It uses A* search, where a
    subtree's priority is the maximum perturbed score of its paths, sampled top-down. The argmax path is distributed
    like an ordinary sample from the subtree, so an unused draw completes it. The subtree is then requeued without
    that path and split only when popped again. If the text has fewer segmentations than draws, all are returned.
    """
    rng = random.Random(seed)
    tie_breaker = count()
    samples = []
    queue = [
        (
            -_sample_gumbel(rng, 0.0),
            next(tie_breaker),
            _Subtree(np.zeros(0, np.int32), 0, start, 0.0),
        )
    ]
    while queue and len(samples) < len(draws):
        neg_priority, _, subtree = heapq.heappop(queue)
        if subtree.emitted is None:
            path = _complete_path(lattice, subtree, draws[len(samples)], end, rng)
            samples.append((path, float(lattice.log_chances[path].sum())))
            successors = [subtree._replace(path=path, emitted=samples[-1][1])]
            best_successor = None
        else:
            successors = list(_split_subtree(lattice, subtree))
            best_successor = max(
                successors,
                key=lambda successor: _sample_gumbel(rng, successor.log_mass),
                default=None,
            )
        for successor in successors:
            if successor.log_mass > -math.inf:
                priority = (
                    -neg_priority
                    if successor is best_successor
                    else -np.logaddexp(
                        neg_priority, -_sample_gumbel(rng, successor.log_mass)
                    )
                )
                heapq.heappush(queue, (-priority, next(tie_breaker), successor))
    threshold = -queue[0][0] if queue else -math.inf
    return [
        Sample(path, log_prob, _gumbel_log_survival(log_prob - threshold))
        for path, log_prob in samples
    ]


def _split_subtree(lattice: Lattice, subtree: _Subtree) -> Iterator[_Subtree]:
    path, depth, position, log_prefix, emitted_log_prob = subtree
    if depth == len(path):
        return
    node = lattice.nodes[position]
    for edge in range(lattice.first_edges[node], lattice.first_edges[node + 1]):
        next_position = position + int(lattice.lengths[edge])
        next_log_prefix = log_prefix + float(lattice.log_chances[edge])
        if edge == path[depth]:
            yield _Subtree(
                path, depth + 1, next_position, next_log_prefix, emitted_log_prob
            )
        else:
            yield _Subtree(
                np.append(path[:depth], edge), depth + 1, next_position, next_log_prefix
            )


def _complete_path(
    lattice: Lattice, subtree: _Subtree, draw: Draw, end: int, rng: random.Random
) -> np.ndarray:
    """Sample edges up to a piece boundary of ``draw``, then reuse its suffix, which has the required distribution."""
    position, new_edges = subtree.at, []
    while (
        position < end
        and draw.starts.take(draw.starts.searchsorted(position), mode="clip")
        != position
    ):
        edge = lattice.first_edges[lattice.nodes[position]]
        uniform = rng.random()
        while uniform > lattice.cumulative_chances[edge]:
            edge += 1
        new_edges.append(edge)
        position += int(lattice.lengths[edge])
    suffix_start, suffix_end = draw.starts.searchsorted([position, end])
    return np.concatenate(
        [
            subtree.path,
            np.array(new_edges, np.int64),
            draw.edges[suffix_start:suffix_end],
        ]
    )


def _sample_gumbel(rng: random.Random, location: float) -> float:
    return location - math.log(max(rng.expovariate(1.0), 1e-300))


def _gumbel_log_survival(margin: float) -> float:
    """Return the log-probability that a Gumbel variable exceeds its location minus ``margin``."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))


def _build_edges(
    data: np.ndarray, remaining_bytes: np.ndarray, vocabulary: PieceVocabulary
) -> tuple[np.ndarray, ...]:
    """Build edges by traversing the trie from every byte at once. Out-of-vocabulary characters use byte fallback."""
    trie, matches = vocabulary.trie, []
    character_bytes = (
        1 + (data >= 0xC0).view(np.uint8) + (data >= 0xE0) + (data >= 0xF0)
    )
    in_vocabulary = np.zeros(len(data), bool)
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    for length in count(1):
        children = (trie.bases[nodes] + data[length - 1 :][starts]).astype(np.int64)
        active = np.flatnonzero(trie.parents[children] == nodes)
        if not len(active):
            break
        starts, nodes = starts[active], children[active]
        pieces = trie.pieces[nodes]
        terminals = np.flatnonzero(pieces != NO_PIECE)
        sources = starts[terminals]
        matches.append((sources, pieces[terminals], length))
        in_vocabulary[sources[character_bytes[sources] == length]] = True
        extendable = np.flatnonzero(remaining_bytes[starts] > length)
        starts = starts[extendable]
        nodes = nodes[extendable]
    fallback_positions = np.flatnonzero(~in_vocabulary)
    matches = [
        *reversed(matches),
        (fallback_positions, vocabulary.byte_pieces[data[fallback_positions]], 1),
    ]

    edge_offsets = counts_to_offsets(
        np.bincount(
            np.concatenate([sources for sources, _, _ in matches]), minlength=len(data)
        )
    )
    next_slots = edge_offsets.copy()
    pieces = np.empty(edge_offsets[-1], np.int32)
    lengths = np.empty(edge_offsets[-1], np.int16)
    for sources, piece_ids, length in matches:
        slots = next_slots[sources]
        pieces[slots], lengths[slots], next_slots[sources] = (
            piece_ids,
            length,
            slots + 1,
        )
    return edge_offsets, pieces, lengths


def _edge_log_probs(
    chunk_offsets: np.ndarray,
    edge_offsets: np.ndarray,
    lengths: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Compute each edge's log-probability given its source node, using the backward algorithm within each chunk."""
    # A chunk's end is also the next chunk's start, whose total no edge needs, so it can stay 0.
    log_totals = np.zeros(len(edge_offsets))
    log_probs = np.empty(len(scores))
    chunk_starts = chunk_offsets[:-1]
    nodes = chunk_offsets[1:] - 1
    while len(nodes):
        out_degrees = edge_offsets[nodes + 1] - edge_offsets[nodes]
        edges = ranges(edge_offsets[nodes], out_degrees)
        sources = np.repeat(np.arange(len(nodes)), out_degrees)
        log_weights = scores[edges] + log_totals[nodes[sources] + lengths[edges]]
        max_log_weights = np.full(len(nodes), -np.inf)
        np.maximum.at(max_log_weights, sources, log_weights)
        log_sums = max_log_weights + np.log(
            np.bincount(sources, np.exp(log_weights - max_log_weights[sources]))
        )
        log_probs[edges] = log_weights - log_sums[sources]
        active = np.flatnonzero(nodes > chunk_starts)
        log_totals[nodes[active]] = log_sums[active]
        chunk_starts = chunk_starts[active]
        nodes = nodes[active] - 1
    return log_probs


def _cumulative_probs(edge_offsets: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
    cdf = np.exp(log_probs)
    edges = edge_offsets[:-1] + 1
    last_edges = edge_offsets[1:] - 1
    cdf[last_edges] = 1.0
    while len(edges):
        active = np.flatnonzero(edges < last_edges)
        edges = edges[active]
        last_edges = last_edges[active]
        cdf[edges] += cdf[edges - 1]
        edges = edges + 1
    return cdf
