"""SentencePiece encoding and decoding by a table of distinct words.

Such models write each space as a marker in front of the next word. Where no
piece holds a marker behind another character, merges never cross from one
marked word to the next, so a word gets the same ids wherever it stands. For
each batch of texts, every distinct marked word is segmented once, and the
texts' ids are joined from this table by the positions of their words.
"""

from __future__ import annotations

import hashlib
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ledgerkit.llm.common import texts

MODEL = "piece_bpe_32k.model"
MARKER = "▁"


class PieceCodec:
    """Encodes texts to ids, with the ids that begin and end a text, and decodes them."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARKER in name.lstrip(MARKER) for name in names) or self.model.encode(" a  a ", out_type=str)[-1] != MARKER:
            raise ValueError("the model has pieces that cross from one word to the next, or drops spaces")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers. Null counts as empty."""
        spaced = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARKER, " ")
        # A word begins at a space that follows another character; more spaces belong to the word after them.
        words = pc.split_pattern(pc.replace_substring_regex(spaced, "([^ ]) ", r"\1" + MARKER), MARKER)
        places = words.flatten().dictionary_encode()
        ids, ends = self._segmented(places.dictionary.to_numpy(zero_copy_only=False).tolist())
        place = places.indices.to_numpy()
        lengths = np.diff(ends, prepend=0)[place]
        stops = np.cumsum(lengths)
        joined = ids[np.repeat(ends[place] - stops, lengths) + np.arange(lengths.sum())]
        borders = np.append(0, stops)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        begin, end = np.array([[self.model.bos_id()], [self.model.eos_id()]], np.uint32)
        return [np.concatenate([begin, joined[a:b] if filled else joined[:0], end]).tobytes()
                for a, b, filled in zip(borders, borders[1:], pc.not_equal(spaced, "").to_pylist())]

    def _segmented(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and where each word's ids end.

        The library puts the first marker in front of a word, but takes an empty text for no word; at the end
        of a text it is a marker alone.
        """
        found = self.model.encode(words, num_threads=1)
        if "" in words:
            found[words.index("")] = [self.model.piece_to_id(MARKER)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum(np.fromiter(map(len, found), np.int64))

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, np.uint32).tolist())


_codecs: dict[int, PieceCodec] = {}


def _codec(model) -> PieceCodec:
    """One codec for each worker process and model."""
    if id(model.value) not in _codecs:
        _codecs.clear()
        _codecs[id(model.value)] = PieceCodec(model.value)
    return _codecs[id(model.value)]


def _shared(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as model:
        return spark.sparkContext.broadcast(model.read())


def encoder(spark: SparkSession, model_file: str):
    """A column function: text to ids, as little-endian unsigned 32-bit integers. Null counts as empty: begin and end."""
    model = _shared(spark, model_file)

    @F.arrow_udf(BinaryType())
    def encode(column: pa.Array) -> pa.Array:
        return pa.array(_codec(model).encode(column), pa.binary())

    return encode


def decoder(spark: SparkSession, model_file: str):
    """The inverse of ``encoder``: ids to text, markers as spaces. Null stays null."""
    model = _shared(spark, model_file)

    @F.arrow_udf(StringType())
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if i.as_py() is None else _codec(model).decode(i.as_py()) for i in column], pa.string())

    return decode


DIGEST = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                     StructField("decoded_sha256", StringType())])


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, and SHA-256 of its ids and of the text they decode to.

    Only doc_id and text are read; repeated rows and ids each give a row. Null
    texts count as empty: they have the two ids that begin and end a text.
    """
    model = _shared(docs.sparkSession, model_file)

    @F.arrow_udf(DIGEST)
    def digest(column: pa.Array) -> pa.Array:
        codec = _codec(model)
        rows = [{"n_tokens": len(ids) // 4, "ids_sha256": hashlib.sha256(ids).hexdigest(),
                 "decoded_sha256": hashlib.sha256(codec.decode(ids).encode()).hexdigest()} for ids in codec.encode(column)]
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Id count and digests of every document. ``tokenizers``: folder of the model, else TOKENIZER_DIR."""
    return piece_digests(texts(spark, folder), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL))
