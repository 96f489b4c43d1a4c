"""Array representation of a SentencePiece model: piece bytes, log-probabilities and a lookup trie."""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
NO_PIECE = -1

_SPACE_MARK = "▁"
_NORMALISATION_PROBE = " ﬁ  Ａ\té "


def default_model_path() -> str:
    """Return the path of the default model in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@dataclass(frozen=True)
class PieceTrie:
    """A double-array trie rooted at node 0. Node ``n`` has the child ``c = bases[n] + byte`` if ``parents[c] == n``."""

    bases: np.ndarray
    parents: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, piece_to_id: dict[bytes, int]) -> "PieceTrie":
        """Build the trie, allocating a separate slot range for each node's children."""
        next_bytes: dict[bytes, set[int]] = {}
        for piece in piece_to_id:
            for length, byte in enumerate(piece):
                next_bytes.setdefault(piece[:length], set()).add(byte)
        size = 512 + sum(
            max(bytes_) - min(bytes_) + 1 for bytes_ in next_bytes.values()
        )
        bases, parents, pieces = (
            np.full(size, fill_value, np.int32) for fill_value in (0, -1, NO_PIECE)
        )
        nodes, next_slot = {b"": 0}, 256
        for prefix in sorted(next_bytes, key=len):
            node = nodes[prefix]
            base = next_slot - min(next_bytes[prefix])
            bases[node], next_slot = base, base + max(next_bytes[prefix]) + 1
            for byte in next_bytes[prefix]:
                child = prefix + bytes([byte])
                nodes[child], parents[base + byte], pieces[base + byte] = (
                    base + byte,
                    node,
                    piece_to_id.get(child, NO_PIECE),
                )
        return cls(bases, parents, pieces)


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary. ``bridged`` flags each byte bigram that occurs within some piece."""

    surfaces: pa.BinaryArray
    log_probs: np.ndarray
    byte_pieces: np.ndarray
    bridged: np.ndarray
    trie: PieceTrie

    @classmethod
    def load(cls, model_path: str) -> "PieceVocabulary":
        """Load a local model file. The model must use byte fallback and must not normalise text.

        A unigram model's scores are log-probabilities. A BPE model only has a merge order, which follows frequency,
        so its pieces are assigned probabilities by rank using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_path)
        piece_ids = range(model.get_piece_size())
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        escaped_probe = f" {_NORMALISATION_PROBE}".replace(" ", _SPACE_MARK)
        if (
            not all(map(model.is_byte, byte_pieces))
            or model.normalize(_NORMALISATION_PROBE) != escaped_probe
        ):
            raise ValueError(
                f"{model_path} can't restore every text: it normalises or has no byte fallback."
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(): piece_id
            for piece_id in normal_ids
        }
        id_to_piece = {piece_id: piece for piece, piece_id in piece_to_id.items()} | {
            n: bytes([b]) for b, n in enumerate(byte_pieces)
        }

        log_probs = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        if np.all(log_probs == np.round(log_probs)):
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            log_probs[normal_ids] = np.log(zipf_weights / zipf_weights.sum())
        log_probs[byte_pieces] = log_probs[normal_ids].min()
        bigram_mask = np.zeros(1 << 16, bool)
        bigram_mask[
            [
                first << 8 | second
                for piece in piece_to_id
                for first, second in zip(piece, piece[1:])
            ]
        ] = True
        surfaces = pa.array(
            [id_to_piece.get(piece_id, b"") for piece_id in piece_ids], pa.binary()
        )
        return cls(
            surfaces,
            log_probs,
            np.array(byte_pieces, np.int32),
            bigram_mask,
            PieceTrie.of(piece_to_id),
        )


def join_piece_bytes(
    surfaces: pa.BinaryArray, piece_ids: pa.ListArray
) -> pa.BinaryArray:
    """Concatenate the bytes of each list of pieces and strip the leading space added by encoding."""
    offsets = pc.subtract(piece_ids.offsets, piece_ids.offsets[0])
    pieces = pa.ListArray.from_arrays(
        offsets, surfaces.take(piece_ids.flatten()), mask=piece_ids.is_null()
    )
    joined = pc.binary_join(pieces, b"")
    return pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, b""), joined
    )
