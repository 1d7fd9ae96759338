"""SentencePiece encoding and decoding with a unigram model over a piece vocabulary.

The text, with a space put before it, is segmented into the pieces of the
highest total log score; characters that no piece covers become byte pieces.
Pieces start with the white-space marker or hold none, so every run of spaces
with the word behind it is segmented by itself, each distinct one once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .piece_trie import PieceTrie
from .runs import hash_runs, ragged
from .tables import read

MARKER = "▁"
MODEL = "piece_bpe_32k.model"

#: Distinct words whose pieces a worker remembers, and bytes of text it takes at once.
REMEMBERED = 200_000
SLICE = 500_000

ENCODED = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_tokens", T.LongType()),
                        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                        T.StructField("round_trip", T.BooleanType())])


class PieceCodec:
    """Encoder and decoder of one vocabulary.

    ``pieces`` are the vocabulary's texts in order of their ids, with a space
    for the marker; single-byte stand-ins are given by ``byte_ids``.  The
    vocabulary is ordered by frequency, so the log score of the piece at rank r
    is that of Zipf's law, -log(r), and a byte costs more than any piece.
    """

    def __init__(self, pieces: list[bytes | None], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, np.array(byte_ids, np.int32)
        usable = [i for i, piece in enumerate(pieces) if piece]
        self.score = np.zeros(len(pieces))
        self.score[usable] = -np.log(np.arange(1, len(usable) + 1)) - np.log(np.log(len(usable) + 1) + 1)
        self.score[self.byte_ids] = self.score.min() - 10
        self.trie = PieceTrie({pieces[i]: i for i in usable})
        self.cut_lines = not any(b"\n" in pieces[i] for i in usable)
        self.forget()

    @classmethod
    def load(cls, path: str) -> PieceCodec:
        """Read the pieces of a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        pieces = [None if special(i) else model.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
        return cls(pieces, [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.starts, self.counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def unit_starts(self, letters: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Where a unit begins: a run of spaces with the word behind it, or a line feed."""
        space = letters == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        if self.cut_lines:
            feed = letters == 10
            first |= feed
            first[1:] |= feed[:-1]
        first[text_starts] = True
        return np.flatnonzero(first)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and their number per text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        joined = b" ".join([b"", *texts])
        letters = np.frombuffer(joined, np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        text_starts = np.cumsum(sizes) - sizes
        starts = self.unit_starts(letters, text_starts)
        units, distinct = pd.factorize(hash_runs(letters + np.uint64(1), starts))
        firsts = np.empty(len(distinct), np.int64)
        firsts[units[::-1]] = np.arange(len(units))[::-1]
        number, fresh = self.known, []
        known = np.empty(len(distinct), np.int64)
        for at, (value, first) in enumerate(zip(distinct.tolist(), firsts.tolist())):
            if (own := number.get(value)) is None:
                own = number[value] = len(number)
                fresh.append(first)
            known[at] = own
        ends = np.append(starts, len(letters))
        ids, counts = self.trie.segment([joined[starts[i]:ends[i + 1]] for i in fresh], self.score, self.byte_ids)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        units = known[units]
        totals = np.concatenate([[0], np.cumsum(self.counts[units])])
        bounds = totals[np.searchsorted(starts, np.append(text_starts, len(letters)))]
        return ragged(self.ids, self.starts, self.counts, units), np.diff(bounds)

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts = [piece or b"" for piece in self.pieces]
        for byte, number in enumerate(self.byte_ids):
            texts[number] = bytes([byte])
        counts = np.array([len(text) for text in texts])
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(counts) - counts, counts

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Texts of ids that lie in a row, ``sizes`` of them per text."""
        letters, starts, counts = self.spelled
        text = ragged(letters, starts, counts, ids).tobytes()
        totals = np.concatenate([[0], np.cumsum(counts[ids])])
        ends = np.cumsum(sizes)
        return [text[a + 1:b] for a, b in zip(totals[ends - sizes].tolist(), totals[ends].tolist())]


def sliced(texts: pa.Array, most: int) -> Iterator[slice]:
    """Cut a column into slices of about ``most`` bytes, one text at least."""
    start = total = 0
    for at, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        total += size
        if total >= most:
            yield slice(start, at + 1)
            start, total = at + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Token ids of every text, checked by decoding them again.

    Returns doc_id, n_tokens, token_ids and round_trip (whether the decoded ids
    give the text back), one row per input row.  Null and empty texts give the
    ids of a single space.  The model file is read here and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCodec.load(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            for part in sliced(batch.column(1), SLICE):
                raw = [(text or "").encode("utf-8", "surrogatepass") for text in batch.column(1)[part].to_pylist()]
                ids, sizes = codec.encode(raw)
                same = [a == b for a, b in zip(raw, codec.decode(ids, sizes))]
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array(sizes), pa.ListArray.from_arrays(offsets, ids), pa.array(same)],
                    names=ENCODED.names)
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED)


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts of rows with doc_id and token_ids; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(PieceCodec.load(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids in batch.column(1):
                own = np.array(ids.as_py() or [], np.int32)
                text = shared.value.decode(own, np.array([len(own)]))[0].decode("utf-8", "replace")
                texts.append(text if ids.is_valid else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document of the folder."""
    return encode_texts(read(spark, folder, "documents"), model_path or default_model())
