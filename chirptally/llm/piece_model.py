"""Array-backed SentencePiece BPE model: alphabet, merge rules and pre-token boundaries."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from chirptally.llm.arrays import Ragged
from chirptally.llm.merging import DELETED_ID, MergeRules, SkipFn

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Detects models that normalise text, trim whitespace, add no leading space or are not BPE.
_PROBE_TEXT = "  Ｕnbelievable ﬁndings,\tthey said:  1234 Ünïcödé 語 \U00010348\n"

_NUM_CODE_POINTS = 0x110000


class PieceModel:
    """A model loaded from ``path``. It must be BPE with byte fallback and no normalisation."""

    def __init__(self, path: str) -> None:
        processor = SentencePieceProcessor(model_file=path)
        self.size = processor.get_piece_size()
        self.unknown = processor.unk_id()
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
            for token_id in range(self.size)
            if not any(is_special(token_id) for is_special in special_checks)
        }
        self.rules = _build_merge_rules(
            vocab, {i: processor.get_score(i) for i in vocab.values()}
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

        self._alphabet = np.full(
            _NUM_CODE_POINTS, self.unknown, np.min_scalar_type(self.size)
        )
        for piece, token_id in vocab.items():
            if len(piece) == 1:
                self._alphabet[ord(piece)] = token_id

        # No token spans two characters that are never adjacent in a piece. Kind 0 never merges.
        bigrams = {
            pair
            for piece in vocab
            for pair in pairwise(piece)
            if vocab.keys() >= {*pair}
        }
        mergeable_ids = sorted(
            {vocab[character] for pair in bigrams for character in pair}
        )
        self._kinds = np.zeros(self.size, np.int32)
        self._kinds[mergeable_ids] = np.arange(1, len(mergeable_ids) + 1)
        self._apart = np.ones((len(mergeable_ids) + 1,) * 2, bool)
        for left, right in bigrams:
            self._apart[self._kinds[vocab[left]], self._kinds[vocab[right]]] = False

        token_bytes = [b""] * self.size
        token_bytes[self.unknown] = processor.decode([self.unknown]).encode()
        for piece, token_id in vocab.items():
            token_bytes[token_id] = piece.encode()
        for byte, token_id in enumerate(self._byte_ids):
            token_bytes[token_id] = bytes([byte])
        self.spellings = pa.array(token_bytes, pa.large_binary())

        if self.encode(
            self.characters([_PROBE_TEXT])
        ).values.tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )

    def characters(self, texts: list[str]) -> Ragged:
        """Convert texts to input code points, prepending a space to each non-empty text."""
        return Ragged.of_code_points([f" {text}" if text else "" for text in texts])

    def pretokens(self, characters: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the pre-tokens and each text's offsets into them.

        A pre-token is a run of character ids that can be merged independently. An out-of-vocabulary
        character forms its own pre-token, with the id ``unknown``.
        """
        symbols = self._alphabet.take(characters.values)
        kinds = self._kinds.take(symbols)
        is_boundary = self._apart.take(np.roll(kinds, 1) * len(self._apart) + kinds)
        return Ragged(symbols, characters.offsets).cut(is_boundary)

    def encode(self, characters: Ragged, skip_fn: SkipFn | None = None) -> Ragged:
        """Encode each text as token ids, using byte fallback for out-of-vocabulary characters."""
        merged = self.rules.apply(self.pretokens(characters)[0], skip_fn)
        tokens = Ragged(merged, characters.offsets).keep(merged != DELETED_ID)
        oov_chars = characters.values[merged == self.unknown]
        oov_bytes = np.frombuffer(
            oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        insert_indices = np.repeat(
            np.flatnonzero(tokens.values == self.unknown), utf8_widths(oov_chars) - 1
        )
        ids = np.insert(tokens.values, insert_indices, self.unknown)
        ids[ids == self.unknown] = self._byte_ids[oov_bytes]
        return Ragged(
            ids, tokens.offsets + np.searchsorted(insert_indices, tokens.offsets)
        )


def utf8_widths(code_points: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")


def _build_merge_rules(vocab: dict[str, int], scores: dict[int, float]) -> MergeRules:
    """Build a rule for each pair of pieces that forms a third; higher-scoring results rank first."""
    ranks = {
        score: rank
        for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
    }
    return MergeRules(
        (vocab[piece[:split]], vocab[piece[split:]], token_id, ranks[scores[token_id]])
        for piece, token_id in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    )
