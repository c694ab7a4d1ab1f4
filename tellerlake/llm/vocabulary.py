"""The pieces of a SentencePiece model, as UTF-8 bytes with log probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The model data needed for encoding and decoding, small enough to serialize with every task.

    Attributes:
        surfaces: Token bytes indexed by id, with space markers replaced by spaces; empty for control tokens.
        log_probabilities: Token log probabilities indexed by id.
        text_ids: Ids of the tokens that are matched against text.
        byte_ids: Byte-fallback token ids indexed by byte value, used for out-of-vocabulary characters.
    """

    surfaces: pa.BinaryArray
    log_probabilities: np.ndarray
    text_ids: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Load the vocabulary from a local model file. Executors don't need access to the file.

        A unigram model's scores are its log probabilities. A BPE model only ranks its tokens, so
        probabilities are derived from the ranks using Zipf's law. The model must be lossless: it has
        byte fallback, normalization only adds one leading space, and no token spans two words.
        """
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        text_ids = [
            i for i in ids if not any(check(i) for check in special_token_checks)
        ]
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        surfaces = {
            i: model.id_to_piece(i).replace(_SPACE_MARK, " ").encode() for i in text_ids
        }

        probe = "Ａ  ﬁ\n"
        preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
        spans_words = any(b" " in surface.lstrip(b" ") for surface in surfaces.values())
        if spans_words or not preserves_text or not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_path} is not a lossless model with byte fallback and pieces within words"
            )
        surfaces |= {i: bytes([value]) for value, i in enumerate(byte_ids)}

        scores = np.array([model.get_score(i) for i in text_ids])
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(text_ids) + 1)
            scores = np.log(zipf / zipf.sum())
        log_probabilities = np.full(len(ids), scores.min())
        log_probabilities[text_ids] = scores
        surfaces_by_id = pa.array([surfaces.get(i, b"") for i in ids], pa.binary())
        return cls(
            surfaces_by_id,
            log_probabilities,
            np.array(text_ids, np.int32),
            np.array(byte_ids, np.int32),
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text; null if the list is null or has a null or out-of-range id.

        Control tokens are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        in_vocabulary = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self.surfaces))
        )
        tokens = self.surfaces.take(pc.if_else(in_vocabulary, ids.values, None))
        joined = pc.if_else(
            ids.is_valid(),
            pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b""),
            None,
        )
        texts = [
            raw and raw.removeprefix(b" ").decode(errors="replace")
            for raw in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())
