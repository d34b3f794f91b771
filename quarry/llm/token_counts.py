"""Tokens per section of a text, counted on one encoding of the whole text.

Counting sections one by one encodes text twice and splits tokens that span a
boundary. Here each document is encoded once; the byte length of every token gives
its span, and the spans are joined with the sections' bounds.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How the rank files of this kind split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"


def _encoding(rank_lines: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file and the byte length of each of its tokens."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding, lengths


def line_bounds(text: bytes) -> np.ndarray:
    """First byte of each line; a line feed belongs to the line that it ends."""
    breaks = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == ord("\n")) + 1
    return np.concatenate([[0], breaks[breaks < len(text)]])


def section_token_counts(docs: DataFrame, rank_file: str, crossing: str = "first", id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, section, first_byte, n_bytes, n_tokens`` for each line of every text.

    A token that spans several lines counts for the line with its first byte, or with its last byte for
    ``crossing="last"``; so a document's counts always add up to its number of
    tokens. Sections are numbered from 0. Null and empty texts have one empty section.
    """
    if crossing not in ("first", "last"):
        raise ValueError(f"crossing is 'first' or 'last', not {crossing!r}")
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(ranks.value)
        for batch in batches:
            rows, firsts, sizes, tokens = [], [], [], []
            for i, content in enumerate(batch.column(1).to_pylist()):
                data = (content or "").encode()
                ends = np.cumsum(lengths[encoding.encode_to_numpy(content or "")])
                bounds = line_bounds(data)
                at = ends - 1 if crossing == "last" else np.concatenate([[0], ends[:-1]])[:len(ends)]
                section = np.searchsorted(bounds, at, "right") - 1
                rows.append(np.full(len(bounds), i))
                firsts.append(bounds)
                sizes.append(np.diff(bounds, append=len(data)))
                tokens.append(np.bincount(section, minlength=len(bounds)))
            if rows:
                yield pa.record_batch({
                    "doc_id": batch.column(0).take(pa.array(np.concatenate(rows))),
                    "section": np.concatenate([np.arange(len(x)) for x in rows]).astype(np.int32),
                    "first_byte": np.concatenate(firsts).astype(np.int64),
                    "n_bytes": np.concatenate(sizes).astype(np.int64),
                    "n_tokens": np.concatenate(tokens).astype(np.int64),
                })

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return columns.mapInArrow(count, "doc_id long, section int, first_byte long, n_bytes long, n_tokens long")


def run_section_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per line of the whole ``documents`` table, with the rank file in the folder that TOKENIZER_DIR names."""
    return section_token_counts(
        spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
