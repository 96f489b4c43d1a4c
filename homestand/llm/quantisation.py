"""Binary codes for unit vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

MAX_COMPONENTS = 128
MAX_TABLES = 96

_ROTATION_STEPS = 20
_PROBES = 2_000
_NOISE = 1e-3


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as the signs of ``(vector - centre) @ projection``, split into one key per hash table.

    Each key has ``key_bits`` bits. Two codes whose Hamming distance is less than the number of tables share at least
    one key (Norouzi, Punjani and Fleet, 2012), as do most with a larger distance. Pairs with a Hamming distance above
    ``radius`` aren't worth reranking.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return a row of hash table keys for each unit vector."""
        signs = (
            fold_to_width(vectors, len(self.centre)) - self.centre
        ) @ self.projection > 0
        bits_by_table = signs.reshape(
            len(vectors), self.projection.shape[1] // self.key_bits, self.key_bits
        )
        return bits_by_table @ (
            np.uint32(1) << np.arange(self.key_bits, dtype=np.uint32)
        )


def fit_quantiser(
    sample: np.ndarray, threshold: float, key_bits: int, recall: float, seed: int = 42
) -> Quantiser:
    """Fit a quantiser with enough hash tables to achieve ``recall`` on pairs exactly at the cosine threshold.

    These pairs are generated by rotating sample vectors towards one another. Each learned rotation of the principal
    components gives one bit per component, and additional rotations use new random initialisations. If
    ``MAX_TABLES`` tables are not enough, the key length is reduced.
    """
    rng = np.random.default_rng(seed)
    # Add random unit vectors to regularise the mean and principal axes when the sample is tiny or low-rank.
    augmented = np.vstack(
        [sample, _l2_normalise(rng.normal(size=(sample.shape[1] + 1, sample.shape[1])))]
    )
    centre = augmented.mean(axis=0)
    principal_axes = np.linalg.eigh(
        (augmented - centre).T @ (augmented - centre)
    ).eigenvectors[:, -MAX_COMPONENTS:]
    components = (augmented - centre) @ principal_axes
    probes, neighbours = (
        side - centre for side in _generate_pairs_at_cosine(threshold, sample, rng)
    )

    projection = np.zeros((len(centre), 0))
    num_tables = 1
    bit_flips = np.zeros((len(probes), 0), bool)
    while True:
        num_bits = num_tables * key_bits
        while projection.shape[1] < num_bits:
            rotated_axes = principal_axes @ learn_rotation(components, rng)
            projection = np.hstack([projection, rotated_axes])
            bit_flips = np.hstack(
                [
                    bit_flips,
                    (probes @ rotated_axes > 0) != (neighbours @ rotated_axes > 0),
                ]
            )
        missed = (
            bit_flips[:, :num_bits]
            .reshape(len(bit_flips), num_tables, key_bits)
            .any(axis=2)
            .all(axis=1)
        )
        if 1 - missed.mean() >= recall or (num_tables, key_bits) == (MAX_TABLES, 1):
            distances = bit_flips[:, :num_bits].sum(axis=1)
            return Quantiser(
                centre,
                projection[:, :num_bits],
                key_bits,
                math.ceil(distances.max() + 4 * distances.std()),
            )
        num_tables, key_bits = (
            (num_tables + 1, key_bits)
            if num_tables < MAX_TABLES
            else (MAX_TABLES // 2, key_bits - 1)
        )


def learn_rotation(
    components: np.ndarray, rng: np.random.Generator, steps: int = _ROTATION_STEPS
) -> np.ndarray:
    """Learn an ITQ rotation by alternating between binarising the data and solving an orthogonal Procrustes problem."""
    rotation = np.linalg.qr(rng.normal(size=(components.shape[1],) * 2)).Q
    for _ in range(steps):
        u, _, vt = np.linalg.svd(components.T @ np.sign(components @ rotation))
        rotation = u @ vt
    return rotation


def fold_to_width(vectors: np.ndarray, width: int) -> np.ndarray:
    """Resize vectors to ``width`` by zero-padding shorter ones and summing the ``width``-sized slices of longer ones."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % width)))
    return padded.reshape(len(vectors), padded.shape[1] // width, width).sum(axis=1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _generate_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    probes, targets = sample[rng.integers(len(sample), size=(2, _PROBES))]
    targets = targets + _NOISE * rng.normal(size=targets.shape)
    orthogonal = _l2_normalise(
        targets - probes * np.sum(probes * targets, axis=1, keepdims=True)
    )
    return probes, cosine * probes + math.sqrt(1 - cosine**2) * orthogonal
