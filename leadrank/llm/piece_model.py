"""A SentencePiece model file as tables: its pieces, where words may be cut, and what ids spell."""

import math
import struct
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadrank.llm.batches import (
    Words,
    strings_to_bytes,
    lengths_to_offsets,
    bytes_to_strings,
    unnest,
)

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10
UNKNOWN_SURFACE = " ⁇ "

# Field numbers and enumerations of the model file format.
PIECES, TRAINER, NORMALISER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
ALGORITHM, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP, LEADING_SPACE, SQUEEZE_SPACES = 2, 3, 4
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BYTE_PAIRS = 1, 2


@dataclass(frozen=True)
class PieceCodec:
    """The part of a model that tasks need, to cut texts into words and to spell ids out."""

    leading_space: bool
    separable: np.ndarray
    surfaces: pa.Array
    opens_word: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self.surfaces) <= 1 << 16 else "<u4")

    def words(self, texts: pa.Array) -> Words:
        """Cut texts wherever no piece could span the cut, so words can be encoded on their own."""
        if SPACE_MARK.encode() in strings_to_bytes(texts)[0].tobytes():
            texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return Words.cut(texts, self.separable)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """Return the bytes that each list of ids spells; an id outside the model spells nothing."""
        ids, offsets = unnest(lists)
        silent = np.flatnonzero(pc.binary_length(self.surfaces).to_numpy() == 0)
        spoken = (
            (ids >= 0) & (ids < len(self.surfaces)) & ~np.isin(ids, silent, kind="sort")
        )
        if not spoken.all():
            ids = ids[spoken].astype(np.int32)
            offsets = lengths_to_offsets(spoken)[offsets]
        data, starts = strings_to_bytes(self.surfaces.take(ids))
        texts = bytes_to_strings(data, starts[offsets], pa.binary())
        padded = self.leading_space & self.opens_word[np.append(ids, 0)[offsets[:-1]]]
        return pc.if_else(padded, pc.binary_replace_slice(texts, 0, 1, b""), texts)


@dataclass(frozen=True)
class PieceModel:
    """``pieces`` has each ``piece``, its id as bytes, its ``score``, ``head`` and ``tail``.

    In a byte-pair model, ``head[n - 1]`` is the score of the merge that swallows the piece's first
    n characters: infinite if they never form a symbol, and minus infinity for the whole piece.
    ``tail`` tells the same of its last n characters.
    """

    pieces: pa.Table
    merges_pairs: bool
    byte_ids: np.ndarray
    spelling: PieceCodec

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a lossless unigram or byte-pair model: one with byte fallback, that keeps text."""
        model = _parse_protobuf_fields(Path(path).read_bytes())
        trainer, normaliser = (
            _parse_protobuf_fields(_last_field_value(model, part, b""))
            for part in (TRAINER, NORMALISER)
        )
        entries = [_parse_protobuf_fields(entry) for entry in model[PIECES]]
        texts = [entry[TEXT][-1].decode().replace(SPACE_MARK, " ") for entry in entries]
        kinds = np.array([_last_field_value(entry, KIND, NORMAL) for entry in entries])
        algorithm = _last_field_value(trainer, ALGORITHM, UNIGRAM)
        if (
            algorithm not in (UNIGRAM, BYTE_PAIRS)
            or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}
            or (kinds == BYTE).sum() != 256
            or _last_field_value(trainer, SPACE_AS_SUFFIX, 0)
            or _last_field_value(normaliser, CHARACTER_MAP, b"")
            or _last_field_value(normaliser, SQUEEZE_SPACES, 1)
        ):
            raise ValueError(f"{path} is not a lossless unigram or byte-pair model")
        ids = np.flatnonzero(kinds == NORMAL).tolist()
        scores = {
            texts[i]: struct.unpack(
                "<f", _last_field_value(entries[i], SCORE, bytes(4))
            )[0]
            for i in ids
        }
        spelling = _build_codec(
            texts, kinds, bool(_last_field_value(normaliser, LEADING_SPACE, 1))
        )
        codes = np.arange(len(texts), dtype=spelling.id_type)
        rows = [
            {
                "piece": texts[i],
                "ids": codes[[i]].tobytes(),
                "score": scores[texts[i]],
                **ends,
            }
            for i in ids
            if (ends := _merge_history(texts[i], scores, algorithm == BYTE_PAIRS))
        ]
        byte_ids = codes[[texts.index(f"<0x{byte:02X}>") for byte in range(256)]]
        return cls(
            pa.Table.from_pylist(rows), algorithm == BYTE_PAIRS, byte_ids, spelling
        )

    @property
    def longest_piece(self) -> int:
        return pc.max(pc.utf8_length(self.pieces["piece"])).as_py()

    @property
    def unknown_score(self) -> float:
        return pc.min(self.pieces["score"]).as_py() - UNKNOWN_PENALTY


def _merge_history(
    piece: str, scores: dict[str, float], merges_pairs: bool
) -> dict | None:
    """Return a piece's ``head`` and ``tail``, or nothing if merging can never produce it."""
    head, tail = ([math.inf] * (len(piece) - 1) + [-math.inf] for _ in range(2))
    symbols, latest = list(piece), math.inf
    while merges_pairs and len(symbols) > 1:
        offers = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        score = max(offers)
        if score == -math.inf:
            return None
        if score > latest:
            raise ValueError(
                f"the merges that make {piece!r} are not in order of their scores"
            )
        at, latest = offers.index(score), score
        if at == 0:
            head[len(symbols[0]) - 1] = score
        if at == len(offers) - 1:
            tail[len(symbols[-1]) - 1] = score
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
    return {"head": head, "tail": tail}


def _build_codec(
    texts: list[str], kinds: np.ndarray, leading_space: bool
) -> PieceCodec:
    separable = np.ones((256, 256), bool)
    surfaces = []
    separable[:, 0x80:0xC0] = False
    for text, kind in zip(texts, kinds.tolist()):
        if kind == NORMAL:
            surfaces.append(text.encode())
            for pair in pairwise(surfaces[-1]):
                separable[pair] = False
        elif kind == BYTE:
            surfaces.append(bytes.fromhex(text[3:5]))
        else:
            surfaces.append(UNKNOWN_SURFACE.encode() if kind == UNKNOWN else b"")
    opens_word = (kinds == NORMAL) & np.array([text.startswith(" ") for text in texts])
    return PieceCodec(leading_space, separable, pa.array(surfaces), opens_word)


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Return the values of a protocol buffer's fields by number, as integers or bytes."""
    fields, at = defaultdict(list), 0

    def varint() -> int:
        nonlocal at
        value, shift = 0, 0
        while True:
            byte, at = message[at], at + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while at < len(message):
        number, wire_type = divmod(varint(), 8)
        if wire_type == 0:
            fields[number].append(varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or varint()
            fields[number].append(message[at : at + size])
            at += size
    return fields


def _last_field_value(
    fields: dict[int, list], number: int, default: int | bytes
) -> int | bytes:
    return (fields.get(number) or [default])[-1]
