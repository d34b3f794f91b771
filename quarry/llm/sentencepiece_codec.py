"""Encoding texts with a SentencePiece model and decoding them again.

Pieces hold white space only at their start, so no merge reaches across the start of
a word. A text is therefore cut before each run of blanks, every distinct unit is
encoded once per task by the library, and the ids of all units are gathered with NumPy.
The result equals the encoding of the whole text, and a giant document costs no more per
word than a short one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.llm.words import BYTE_CODE, Block, run_hashes, text_blocks

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
# Distinct units that a task remembers, about 40 bytes each.
REMEMBERED_UNITS = 500_000
BLOCK_BYTES = 1 << 20


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]``, end to end."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def unit_starts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of a block begin, and the blanks before them, which belong to no unit.

    A text that ends in a blank or holds the blank's own symbol is one unit.
    """
    data, (firsts, ends) = block.data, (block.offsets[:-1], block.offsets[1:])
    blank = data == 0x20
    cut = blank.copy()
    cut[1:] &= ~blank[:-1]
    filled = firsts < ends
    cut[firsts[filled]] = False
    whole = filled & blank[ends - 1] if len(data) else filled
    marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
    whole[np.searchsorted(block.offsets, marks, "right") - 1] = True
    for i in np.flatnonzero(whole):
        cut[firsts[i]:ends[i]] = False
    blanks = np.flatnonzero(cut)
    return np.sort(np.concatenate([firsts[filled], blanks + 1])), blanks


class Encoder:
    """Ids of texts, with the ids of recent units remembered."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = self.processor.id_to_piece(list(range(self.processor.get_piece_size())))
        self.separable = not any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in pieces)
        self._forget()

    def _forget(self) -> None:
        self.units = np.zeros(0, np.uint64)
        self.first = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, block: Block, starts: np.ndarray, stops: np.ndarray, hashes: np.ndarray) -> None:
        """Encode the units of ``hashes`` that are not known yet."""
        new, at = np.unique(hashes, return_index=True)
        if len(self.units):
            fresh = self.units[np.minimum(np.searchsorted(self.units, new), len(self.units) - 1)] != new
            new, at = new[fresh], at[fresh]
        if not len(new):
            return
        data = block.data.tobytes()
        texts = [data[i:j].decode() for i, j in zip(starts[at].tolist(), stops[at].tolist(), strict=True)]
        found = self.processor.encode(texts, num_threads=1)
        size = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.int32, int(size.sum()))])
        place = np.searchsorted(self.units, new)
        self.units = np.insert(self.units, place, new)
        self.first, self.size = np.insert(self.first, place, first), np.insert(self.size, place, size)

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's texts, end to end, and the bounds of each text's part."""
        if self.separable:
            starts, blanks = unit_starts(block)
        else:
            starts, blanks = block.offsets[:-1][np.diff(block.offsets) > 0], np.zeros(0, np.int64)
        codes = BYTE_CODE[block.data]
        codes[blanks] = 0
        hashes = run_hashes(codes, starts)
        stops = np.append(starts[1:], len(codes))
        stops = stops - np.isin(stops - 1, blanks, assume_unique=True)
        if len(self.units) > REMEMBERED_UNITS:
            self._forget()
        self._learn(block, starts, stops, hashes)
        known = np.searchsorted(self.units, hashes)
        size = self.size[known]
        ends = np.concatenate([[0], np.cumsum(size)])
        return gather(self.ids, self.first[known], size), ends[np.searchsorted(starts, block.offsets)]


def decoding_table(model: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes that the ids stand for, end to end, with each id's start and size; control pieces stand for none."""
    processor = SentencePieceProcessor(model_proto=model)
    table = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            table.append(bytes([int(piece[3:5], 16)]))
        elif processor.is_control(i):
            table.append(b"")
        elif processor.is_unknown(i):
            table.append(" ⁇ ".encode())
        else:
            table.append(piece.replace(BLANK, " ").encode())
    size = np.array([len(x) for x in table])
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum(size) - size, size


def joined_texts(ids: np.ndarray, bounds: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Array:
    """The text of each run of ``ids``, without the blank that encoding puts before it; broken bytes are replaced."""
    data, first, size = table
    ends = np.concatenate([[0], np.cumsum(size[ids])])[bounds]
    text = gather(data, first[ids], size[ids])
    filled = np.flatnonzero(np.diff(ends))
    lead = filled[text[ends[filled]] == 0x20]
    text = np.delete(text, ends[lead])
    less = np.zeros(len(ends), dtype=np.int64)
    less[lead + 1] = 1
    ends = ends - np.cumsum(less)
    texts = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text))
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = text.tobytes()
        texts = pa.array([raw[i:j].decode(errors="replace") for i, j in zip(ends[:-1], ends[1:], strict=True)], pa.large_string())
    return texts.cast(pa.string())


def _model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the array column ``ids`` in place of any column of that name; null and empty texts have no ids."""
    model = docs.sparkSession.sparkContext.broadcast(_model_bytes(model_file))
    docs = docs.drop(ids)
    place = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value)
        for batch in batches:
            for block in text_blocks(batch.column(place), BLOCK_BYTES):
                found, bounds = encoder(block)
                listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found))
                part = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([*part.columns, listed], names=[*part.schema.names, ids])

    return docs.mapInArrow(encode, docs.withColumn(ids, F.array().cast("array<int>")).schema)


def decode_texts(encoded: DataFrame, model_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids in column ``text``; null ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(_model_bytes(model_file))
    encoded = encoded.drop(text)
    place = encoded.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(model.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                listed = part.column(place).fill_null([])
                bounds = np.concatenate([[0], np.cumsum(listed.value_lengths().to_numpy(zero_copy_only=False))])
                texts = joined_texts(listed.flatten().to_numpy(), bounds, table)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, text])

    return encoded.mapInArrow(decode, encoded.withColumn(text, F.lit("")).schema)


def run_encode_texts(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every text of the ``documents`` table in folder ``root``, and whether decoding gives the text back.

    The model lies in the folder that TOKENIZER_DIR names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    decoded = decode_texts(encode_texts(docs, model_file), model_file)
    return decoded.select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )
