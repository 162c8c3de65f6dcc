"""Packing of tokenised documents into sequences of equal length.

Attention costs a sequence a part linear in its tokens and a part quadratic in the length
of each document in it. Documents are taken in descending length, and each goes to the
sequence that is cheapest so far among those with room for it; where none has room, it is
cut to fill the cheapest. So sequences end up full and about equally expensive.

Every task packs the rows it reads, a bounded number of tokens at a time: nothing is
shuffled, no source or group meets in one task, and a lost task is simply run again. Each
such batch leaves less than one sequence of padding.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.session import ensure_on_executors

CAPACITY = 2048
# The id that ends each document.
END_ID = 1
# Tokens that one batch holds in memory before it is packed.
BATCH_TOKENS = 4_000_000
# Cost of a token by itself, and of each pair of tokens in one document.
LINEAR, QUADRATIC = 1.0, 1.0 / 2048

# Where the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = "<|endoftext|>"
PIECES = (
    "piece_start bigint, piece_tokens bigint, piece_ids array<int>, piece_crc32 bigint, document_tokens bigint, "
    "sequence_id bigint, sequence_offset bigint, sequence_tokens bigint"
)


class _Words(dict):
    """The ids of each word after a space, as bytes; words not met before are encoded when asked for."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        self[word] = found = np.array(self._encode(" " + word), np.uint32).tobytes()
        return found


class Encoder:
    """Token ids of the vocabulary ``byte_bpe_50k`` in ``folder``.

    Tokens never cross a single space before a word, so a text is looked up word by word in
    a table of words met before, which is emptied when it grows large. Texts with runs of
    white space or the name of a special token are encoded whole.
    """

    def __init__(self, folder: str, most_words: int = 400_000):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._words = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self._known = _Words(self._words.encode_ordinary)
        self._most = most_words
        self._gaps = re.compile(r"\s\s|\s\Z")

    def __call__(self, text: str) -> np.ndarray:
        if SPECIAL in text:
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)
        if self._gaps.search(text):
            return np.array(self._words.encode_ordinary(text), np.uint32)
        first, *rest = text.split(" ")
        if len(self._known) > self._most:
            self._known.clear()
        start = np.array(self._words.encode_ordinary(first), np.uint32).tobytes()
        return np.frombuffer(start + b"".join(map(self._known.__getitem__, rest)), np.uint32)


def place(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token of documents of these lengths.

    The number of sequences is the smallest possible, so all of them together have less than
    ``capacity`` tokens of room left.
    """
    pieces, sequence = [], 0
    rest = []
    for document, length in enumerate(lengths):
        start = 0
        while length - start >= capacity:  # a full sequence for itself
            pieces.append((document, start, capacity, sequence, 0))
            start, sequence = start + capacity, sequence + 1
        if start < length:
            rest.append((length - start, document, start))
    count = -(-sum(r[0] for r in rest) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    for length, document, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            fits = room >= length
            to = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            part = min(length, int(room[to]))
            pieces.append((document, start, part, sequence + to, capacity - int(room[to])))
            room[to] -= part
            cost[to] += LINEAR * part + QUADRATIC * part * part
            length, start = length - part, start + part
    return pieces


def pack(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per piece: the columns of ``documents`` but ``text``, the piece's ids and where it lies.

    The ``piece_ids`` of a sequence, in the order of ``sequence_offset``, are its training input.
    ``piece_start`` counts the document's ids before the piece, ``document_tokens`` all of
    them with the closing id; ``piece_crc32`` is the CRC-32 of the piece's ids as unsigned
    little-endian 32-bit numbers. A null or empty text is the closing id alone. Repeated
    rows are packed as often as they occur. Columns named like the results are replaced.
    """
    ensure_on_executors(documents.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    names = [p.split()[0] for p in PIECES.split(", ")]
    kept = documents.drop("_row", *names).withColumn("_row", F.struct(*[c for c in documents.columns if c not in ("text", *names)]))
    row_type = kept.schema["_row"].dataType.simpleString()

    def packed(rows: list[pa.StructArray], ids: list[np.ndarray], first: int) -> pa.RecordBatch:
        lengths = np.array([len(x) for x in ids])
        table = np.array(place(lengths.tolist(), capacity), np.int64).reshape(-1, 5)
        held = np.bincount(table[:, 3], table[:, 2]).astype(np.int64)
        parts = [ids[d][s : s + n] for d, s, n, _, _ in table.tolist()]
        ends = np.append(0, np.cumsum(table[:, 2])).astype(np.int32)
        columns = [
            pa.concat_arrays(rows).take(pa.array(table[:, 0])),
            table[:, 1],
            table[:, 2],
            pa.ListArray.from_arrays(ends, np.concatenate(parts).view(np.int32)),
            np.array([zlib.crc32(x.astype("<u4", copy=False)) for x in parts], np.int64),
            lengths[table[:, 0]],
            table[:, 3] + first,
            table[:, 4],
            held[table[:, 3]],
        ]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["_row", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(folder)
        first = TaskContext.get().partitionId() << 33
        rows, ids, tokens = [], [], 0
        for batch in batches:
            taken = 0
            for i, text in enumerate(batch.column("text").to_pylist(), start=1):
                found = np.append(encode(text or ""), np.uint32(END_ID))
                ids.append(found)
                tokens += len(found)
                if tokens >= batch_tokens:
                    out = packed([*rows, batch.column("_row")[taken:i]], ids, first)
                    first = pc.max(out.column("sequence_id")).as_py() + 1
                    yield out
                    rows, ids, tokens, taken = [], [], 0, i
            if taken < batch.num_rows:
                rows.append(batch.column("_row")[taken:])
        if ids:
            yield packed(rows, ids, first)

    return kept.select("_row", "text").mapInArrow(run, f"_row {row_type}, {PIECES}").select("_row.*", *names)
