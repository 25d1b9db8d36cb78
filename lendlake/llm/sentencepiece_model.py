"""Parse a SentencePiece model file and rebuild the model from ``tokenizers`` library components."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from lendlake.llm.character_map import CharacterMap, parse_charsmap_rules

# The metaspace marker, which represents a space inside pieces.
SPACE_MARKER = "▁"

_UNIGRAM, _BPE = 1, 2
_VARINT, _LENGTH_PREFIXED = 0, 2
_WIRE_TYPE_BYTES = {1: 8, 5: 4}


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class SentencePieceModel:
    """The vocabulary and encoding settings from a model file. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    collapses_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> SentencePieceModel:
        """Parse the protobuf. Raises ``ValueError`` unless it is a unigram or BPE model that marks leading spaces."""
        # Field numbers and defaults come from sentencepiece_model.proto.
        messages = defaultdict(list)
        for field_number, value in _fields(model_bytes):
            messages[field_number].append(value)
        trainer_spec, normalizer_spec = (
            dict(_fields(b"".join(messages[field_number]))) for field_number in (2, 3)
        )
        if (
            trainer_spec.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or trainer_spec.get(24)
            or not normalizer_spec.get(5, True)
        ):
            raise ValueError(
                "only unigram and BPE models that mark leading spaces are supported"
            )
        pieces = [
            Piece(
                piece[1].decode(),
                struct.unpack("<f", piece.get(2, bytes(4)))[0],
                PieceType(piece.get(3, PieceType.NORMAL)),
            )
            for piece in (dict(_fields(message)) for message in messages[1])
        ]
        return cls(
            pieces=pieces,
            is_unigram=trainer_spec.get(3, _UNIGRAM) == _UNIGRAM,
            byte_fallback=bool(trainer_spec.get(35)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(2, b""),
            adds_prefix=bool(normalizer_spec.get(3, True)),
            collapses_spaces=bool(normalizer_spec.get(4, True)),
        )

    @property
    def splits_at_words(self) -> bool:
        """True if no piece crosses a word boundary, so words can be encoded independently."""
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def normalizing_steps(self) -> list[Callable[[str], str]]:
        """Return the enabled normalizers: the character map (user-defined pieces exempt) and extra space removal."""
        steps: list[Callable[[str], str]] = []
        if self.character_map:
            identity_rules = {
                piece.text: piece.text
                for piece in self.pieces
                if piece.kind == PieceType.USER_DEFINED
            }
            steps.append(
                CharacterMap(parse_charsmap_rules(self.character_map) | identity_rules)
            )
        if self.collapses_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " ").normalize_str)
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""
                ).normalize_str
            )
        return steps

    def encoder(self) -> Tokenizer:
        """Build a tokenizer that encodes normalized text whose prefix space has already been added."""
        tokenizer = Tokenizer(
            self._unigram() if self.is_unigram else self._byte_pairs()
        )
        tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
        tokenizer.add_tokens(
            [
                piece.text
                for piece in self.pieces
                if piece.kind == PieceType.USER_DEFINED
            ]
        )
        return tokenizer

    def decoder(self) -> Tokenizer:
        """Build a tokenizer that decodes ids to text, dropping control pieces and the added prefix space."""
        surfaces = [
            self.unknown_surface if piece.kind == PieceType.UNKNOWN else piece.text
            for piece in self.pieces
        ]
        tokenizer = Tokenizer(
            models.WordLevel(
                {text: piece_id for piece_id, text in enumerate(surfaces)},
                self.unknown_surface,
            )
        )
        tokenizer.add_special_tokens(
            [piece.text for piece in self.pieces if piece.kind == PieceType.CONTROL]
        )
        steps = [
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Replace(SPACE_MARKER, " "),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*steps, decoders.Strip(" ", left=int(self.adds_prefix))]
        )
        return tokenizer

    @property
    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED):
                return piece.text, piece.score
            if piece.kind == PieceType.BYTE:
                return piece.text, byte_penalty_score
            # Input spaces are replaced by the marker, so prefixing a plain space keeps this piece from ever matching.
            return f" {piece.text}", 0.0

        byte_penalty_score = (
            len("<0x00>") * min(piece.score for piece in self.pieces) - 1
        )
        return models.Unigram(
            [to_vocab_entry(piece) for piece in self.pieces],
            self._unknown_id,
            self.byte_fallback,
        )

    def _byte_pairs(self) -> models.BPE:
        """Build the BPE model, deriving the merges because the file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        # On tied scores the leftmost pair merges first, which is the pair with the longest left piece.
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        vocab = {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)}
        unk_token = self.pieces[self._unknown_id].text
        return models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            cache_capacity=0,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = 0
        for i, byte in enumerate(message[offset : offset + 10]):
            value |= (byte & 0x7F) << (7 * i)
            if byte < 0x80:
                offset += i + 1
                return value
        raise ValueError("not a SentencePiece model: a number is cut short")

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _VARINT:
            yield field_number, read_varint()
            continue
        length = (
            read_varint()
            if wire_type == _LENGTH_PREFIXED
            else _WIRE_TYPE_BYTES.get(wire_type)
        )
        if length is None or offset + length > len(message):
            raise ValueError(
                "not a SentencePiece model: a field is of no known type or cut short"
            )
        offset += length
        yield field_number, message[offset - length : offset]
