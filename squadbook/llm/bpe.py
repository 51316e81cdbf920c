"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank file.

SentencePiece merges characters, so every byte is mapped to one character. It always merges the
pair whose concatenation scores highest, so scoring each piece by its negative rank reproduces the
vocabulary's merge order. There is no training or normalisation. Encoding and decoding each take one
pass without a shuffle; the model (about 1 MB) is serialised in the task closure.
"""

import base64
import struct
from array import array
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from squadbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
)
from squadbook.llm.corpus import map_documents, select_texts
from squadbook.llm.pre_tokens import SPLIT_PATTERN, Splitter

# Map byte b to the character U+0100 + b to avoid whitespace and control characters.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Per-task token id cache limits: number of entries, and pre-token length in characters.
_REMEMBERED, _REMEMBERED_LENGTH = 300_000, 32


@dataclass(frozen=True)
class Vocabulary:
    """A serialised SentencePiece model whose token ids are the ranks, and its pre-tokeniser."""

    model: bytes
    splitter: Splitter

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a vocabulary from a file with a base64 token and its rank on each line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens) != list(range(len(lines))):
            raise ValueError(
                f"The ranks in {path} must count from 0 without gaps or repeats."
            )
        model = serialise_model([tokens[rank] for rank in range(len(lines))])
        return cls(model, Splitter.of(pattern))


def serialise_model(tokens: list[bytes]) -> bytes:
    """Serialise ``tokens``, given in rank order, as a BPE ``ModelProto`` message."""
    if len({token for token in tokens if len(token) == 1}) != 256:
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )

    # Field numbers and enum values come from SentencePiece's protobuf schema.
    normal, unknown, control, bpe = 1, 2, 3, 2

    def encode_piece(text: str, rank: int, piece_type: int) -> bytes:
        return _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, -float(rank))
            + _encode_field(3, piece_type),
        )

    pieces = [
        (
            encode_piece(_token_to_chars(token), rank, normal)
            if token
            else encode_piece(f"<{rank}>", rank, control)
        )
        for rank, token in enumerate(tokens)
    ]
    trainer_spec = _encode_field(2, _encode_field(3, bpe))
    # Disable the dummy prefix, extra whitespace removal and whitespace escaping.
    normaliser_spec = _encode_field(
        3,
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0),
    )
    return b"".join(
        [
            *pieces,
            encode_piece("<unk>", len(tokens), unknown),
            trainer_spec,
            normaliser_spec,
        ]
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise the full text of each row of ``docs``, returning ``doc_id`` and ``token_ids``.

    Special token strings are encoded as ordinary text. Null or empty text produces no tokens.
    Duplicate rows and rows with a null ``doc_id`` are encoded like any others. Other columns are
    ignored, and empty input produces no rows.
    """
    codec = _Codec(vocabulary)
    return map_documents(
        select_texts(docs),
        lambda batch: [codec.encode(batch["text"])],
        "token_ids array<int>",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    Null lists and null token ids produce no bytes. An out-of-vocabulary id raises an error.
    """
    codec = _Codec(vocabulary)
    return map_documents(
        encoded.select("doc_id", "token_ids"),
        lambda batch: [codec.decode(batch["token_ids"])],
        "decoded binary",
        sized_by="token_ids",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass; ``lossless`` is true if the result matches the input text."""
    codec = _Codec(vocabulary)

    def encode_and_decode(batch: pa.RecordBatch) -> list[pa.Array]:
        token_ids = codec.encode(batch["text"])
        decoded = codec.decode(token_ids)
        return [token_ids, decoded, pc.equal(decoded, batch["text"].cast(pa.binary()))]

    output_ddl = "token_ids array<int>, decoded binary, lossless boolean"
    return map_documents(select_texts(docs), encode_and_decode, output_ddl)


class _Codec:
    """Encodes and decodes batches. The model is loaded lazily in each task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def encode(self, batch: pa.Array) -> pa.Array:
        split = self.vocabulary.splitter.split
        get_ids = self._ids.__getitem__
        rows = [b"".join(map(get_ids, split(text))) for text in batch.to_pylist()]
        offsets = lengths_to_offsets(np.array([len(row) // 4 for row in rows]))
        return to_list_array(np.frombuffer(b"".join(rows), np.int32), offsets)

    def decode(self, batch: pa.Array) -> pa.Array:
        data, token_offsets = flatten_bytes(
            self._tokens.take(batch.flatten()).fill_null(b"")
        )
        lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
        return to_binary_array(data, token_offsets[lengths_to_offsets(lengths)])

    @property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return self._ids.processor

    @cached_property
    def _ids(self) -> "_PackedIds":
        return _PackedIds(
            sentencepiece.SentencePieceProcessor(model_proto=self.vocabulary.model)
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        token_strings = ("" if piece.startswith("<") else piece for piece in pieces)
        return pa.array(
            [
                piece.translate(_CHAR_TO_BYTE).encode("latin-1")
                for piece in token_strings
            ]
        )


class _PackedIds(dict):
    """A bounded cache that maps each pre-token to its token ids, packed as 32-bit integers."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self.processor = processor
        self.unknown = processor.unk_id()

    def __missing__(self, pre_token: str) -> bytes:
        chars = _token_to_chars(pre_token.encode())
        # A pre-token in the vocabulary is emitted as one token, even if no merges produce it.
        piece_id = self.processor.piece_to_id(chars)
        ids = self.processor.encode(chars) if piece_id == self.unknown else [piece_id]
        packed = array("i", ids).tobytes()
        if len(self) >= _REMEMBERED:
            self.clear()
        if len(pre_token) <= _REMEMBERED_LENGTH:
            self[pre_token] = packed
        return packed


def _token_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
