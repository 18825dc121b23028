"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

Nothing is trained: each entry of the vocabulary becomes a piece whose score is
its negative rank, so the model merges in the order of the ranks. Pieces are
made of characters that stand for single bytes, and normalisation is off.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
import struct
from array import array

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ledgerkit.llm.common import texts

#: Cuts a text into pre-tokens; merges never cross their borders.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
#: The character that stands for each byte; none of them has a meaning of its own in a model.
BYTE_CHARS = "".join(chr(0x100 + b) for b in range(256))
#: Encoded parts of texts that a worker keeps for later texts.
REMEMBERED = 600_000


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file, in the order of the ranks, which must run from 0 without a gap."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value & (1 << 64) - 1)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _piece(text: str, score: float, kind: int) -> bytes:
    return _message(1, _message(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))


def model_proto(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece model in which a token's id is its rank."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_piece(_as_chars(token), -rank, normal) for rank, token in enumerate(vocabulary)]
    pieces.append(_piece("<unk>", 0, unknown))
    trainer = _number(3, bpe) + _number(40, len(vocabulary)) + b"".join(_number(f, -1) for f in (41, 42, 43))  # no start, end, padding
    normalizer = _message(1, b"identity") + b"".join(_number(f, 0) for f in (3, 4, 5))  # spaces stay as they are
    return b"".join(pieces) + _message(2, trainer) + _message(3, normalizer)


def _as_chars(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", BYTE_CHARS)[0]


class Codec:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [codecs.charmap_encode(self.model.id_to_piece(i), "strict", {0x100 + b: b for b in range(256)})[0]
                  for i in range(self.model.unk_id())]
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.split = regex.compile(SPLIT)
        self.joined_spaces = re.compile(r"\s ")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers.

        A pre-token begins before each space that follows no other white
        space, so texts are cut there first. Most of these parts are known from
        earlier texts; the pre-tokens of the others are encoded together.
        """
        cut = [self.split.findall(t) if self.joined_spaces.search(t) else t.replace(" ", "\0 ").split("\0")
               if "\0" not in t else self.split.findall(t) for t in texts]
        parts = set().union(*cut)
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = {p: [p] if p[1:].isalpha() and p[0] == " " else self.split.findall(p) for p in parts.difference(self.known)}
        tokens = list(set().union(*new.values()))
        ids = {t: array("I", i).tobytes() for t, i in
               zip(tokens, self.model.encode([_as_chars(t.encode()) for t in tokens], num_threads=1))}
        self.known.update((p, b"".join(map(ids.__getitem__, own))) for p, own in new.items())
        return [b"".join(map(self.known.__getitem__, c)) for c in cut]

    def decode(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, np.uint32)
        lengths = self.lengths[tokens]
        ends = np.cumsum(lengths)
        return self.bytes[np.repeat(self.starts[tokens] - ends + lengths, lengths) + np.arange(lengths.sum())].tobytes()


_codecs: dict[int, Codec] = {}


def _codec(model) -> Codec:
    """One codec for each worker process and model."""
    if id(model.value) not in _codecs:
        _codecs.clear()
        _codecs[id(model.value)] = Codec(model.value)
    return _codecs[id(model.value)]


def encoder(spark: SparkSession, rank_file: str):
    """A column function: text to token ids, as little-endian unsigned 32-bit integers. Null counts as empty."""
    model = spark.sparkContext.broadcast(model_proto(read_ranks(rank_file)))

    @F.arrow_udf(BinaryType())
    def encode(column: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array(codec.encode([t or "" for t in column.to_pylist()]), pa.binary())

    return encode


def decoder(spark: SparkSession, rank_file: str):
    """The inverse of ``encoder``: ids to the text's bytes. Null stays null."""
    model = spark.sparkContext.broadcast(model_proto(read_ranks(rank_file)))

    @F.arrow_udf(BinaryType())
    def decode(column: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([None if i.as_py() is None else codec.decode(i.as_py()) for i in column], pa.binary())

    return decode


DIGEST = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                     StructField("decoded_sha256", StringType())])


def encoded_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, and SHA-256 of its token ids and of the bytes they decode to.

    Only doc_id and text are read. Null texts count as empty: no tokens.
    """
    model = docs.sparkSession.sparkContext.broadcast(model_proto(read_ranks(rank_file)))

    @F.arrow_udf(DIGEST)
    def digest(column: pa.Array) -> pa.Array:
        codec, rows = _codec(model), []
        for ids in codec.encode([t or "" for t in column.to_pylist()]):
            rows.append({"n_tokens": len(ids) // 4, "ids_sha256": hashlib.sha256(ids).hexdigest(),
                         "decoded_sha256": hashlib.sha256(codec.decode(ids)).hexdigest()})
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document. ``tokenizers``: folder of the rank file, else TOKENIZER_DIR."""
    return encoded_digests(texts(spark, folder), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
