"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 256
END_ID = 0
SPECIAL = "<|endoftext|>"
# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, ids array<int>"
)


class OpenSequences:
    """A fixed number of sequences that still have room, found by their free space.

    Bit ``n`` of ``free`` is set while a sequence with ``n`` free places is open, so the
    tightest fit is the lowest set bit from the wanted length up. When all are in use
    and none fits, the fullest one closes.
    """

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.free, self.count, self.made = 0, 0, 0
        self.by_free: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        stack = self.by_free[free]
        sequence = stack.pop()
        if not stack:
            self.free &= ~(1 << free)
        self.count -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``size`` tokens."""
        fitting = self.free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            sequence, free = self.made, self.length
            self.made += 1
            if size < free and self.count == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        left = free - size
        if left:
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.length - free


@lru_cache(maxsize=1)
def _encoder(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of the documents of ``docs`` (doc_id, text, any other columns) and their places.

    A document is its token ids and one end id; a null text counts as empty. Documents
    longer than ``length`` are cut into pieces of ``length``, of which only the first may be
    shorter. Each task packs the documents it reads, so nothing is shuffled, and holds
    the free space of ``OPEN_SEQUENCES`` sequences at most. Repeated rows are packed as
    often as they occur; an empty table gives no pieces.

    ``tokenizer_dir`` (default: TOKENIZER_DIR) holds the vocabulary as
    byte_bpe_50k.tiktoken, the ranks of byte_bpe_50k.json: the ids are the same, made
    several times as fast.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, open_sequences = _encoder(ranks), OpenSequences(length, OPEN_SEQUENCES)
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "", allowed_special="all")
                ids.append(END_ID)
                ids = np.array(ids, "<u4")
                start, end = 0, (len(ids) - 1) % length + 1
                for piece in range((len(ids) - 1) // length + 1):
                    part = ids[start:end]
                    sequence, offset = open_sequences.place(len(part))
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part), first + sequence, offset, part.view("<i4")))
                    start, end = end, end + length
            if rows:
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
                arrays = [pa.array(c, t) for c, t in zip(columns, types)]
                offsets = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(columns[7]))))
                yield pa.RecordBatch.from_arrays(arrays, SCHEMA.replace(",", "").split()[::2])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)
