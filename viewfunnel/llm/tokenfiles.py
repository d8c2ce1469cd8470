"""Corpora as binary token files with a shared compression dictionary.

Every document's ids are serialised as an array of the narrowest unsigned
type the vocabulary fits and compressed on their own, so a single short
document can be read without its neighbours.  What short documents lose by
that, one zstandard dictionary trained on serialised id arrays gives back.

A file holds, in order: the SHA-256 of the dictionary it needs; the
compressed documents; an index of ``(doc_id, end, tokens)`` per document; and
a trailer with the index's place, the number of documents and the width of an
id.  Files are written and read through ``pyarrow.fs``, so their folder may be
on any store that knows (shared disks, HDFS, object stores).
"""

from __future__ import annotations

import bisect
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewfunnel.llm.tokens import shared_encoder
from viewfunnel.session import materialize, share_package

TRAILER = "<QQB"
INDEX = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("end", "<u8"), ("tokens", "<u8")])

# The dictionary is trained on so many short documents at most, picked by a
# hash from the whole table.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 64 * 1024

# Bytes of a token file read at once when all its documents are wanted.
BLOCK = 1 << 20


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def train_dictionary(docs: DataFrame, tokenizer: str, width: int, doc_id: str = "doc_id", text: str = "text") -> bytes:
    """A dictionary for serialised id arrays; empty when there is no text.

    Of all short documents the share is drawn, by a hash of id and text, that
    gives twice the sample on average, so tasks send no more texts the more there
    are.  Too few samples to train on are used as they are: any bytes can serve
    as a dictionary.
    """
    short = docs.select(F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("draw"), F.col(f"`{text}`").alias("text"))
    short = short.where(F.length("text").between(1, SAMPLE_CHARS))
    share = min(1.0, 2 * SAMPLE_DOCUMENTS / max(short.count(), 1))
    drawn = short.where(F.pmod("draw", F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = drawn.orderBy("draw", "text").limit(SAMPLE_DOCUMENTS).collect()
    encoder = shared_encoder(tokenizer)
    samples = [serialised(encoder.encode(row.text), width) for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def serialised(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def loaded(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


class TokenFile:
    """One token file, opened for reading."""

    def __init__(self, folder: str, name: str, dictionary: bytes) -> None:
        files, path = open_folder(folder)
        self.file = files.open_input_file(f"{path}/{name}")
        size = self.file.size()
        self.file.seek(size - struct.calcsize(TRAILER))
        self.index_at, count, self.width = struct.unpack(TRAILER, self.file.read())
        self.file.seek(0)
        if self.file.read(32) != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was written with another dictionary")
        self.file.seek(self.index_at)
        self.index = np.frombuffer(self.file.read(count * INDEX.itemsize), INDEX)
        self.reader = zstandard.ZstdDecompressor(dict_data=loaded(dictionary))

    def __len__(self) -> int:
        return len(self.index)

    def __iter__(self) -> Iterator[np.ndarray]:
        """The ids of all documents in order, read a block at a time."""
        first, ends = 0, self.index["end"].astype("i8")
        while first < len(self):
            start = int(ends[first - 1]) if first else 32
            last = max(first + 1, int(np.searchsorted(ends, start + BLOCK, "right")))
            self.file.seek(start)
            block, offset = memoryview(self.file.read(int(ends[last - 1]) - start)), start
            for end in ends[first:last].tolist():
                yield np.frombuffer(self.reader.decompress(block[start - offset : end - offset]), f"<u{self.width}").astype("<u4")
                start = end
            first = last

    def ids(self, i: int) -> np.ndarray:
        """The ids of the file's ``i``-th document, its end id included."""
        start = int(self.index["end"][i - 1]) if i else 32
        self.file.seek(start)
        packed = self.file.read(int(self.index["end"][i]) - start)
        return np.frombuffer(self.reader.decompress(packed), f"<u{self.width}").astype("<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of document ``doc_id``, or None if the file lacks it."""
        first = int(np.count_nonzero(self.index["known"] == 0))
        i = bisect.bisect_left(self.index["doc_id"], doc_id, lo=first)
        return self.ids(i) if i < len(self) and self.index["doc_id"][i] == doc_id else None


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, bytes]:
    """Write all of ``docs`` to token files in ascending ``doc_id`` order.

    ``tokenizer`` is the text of a ``tokenizers`` JSON file.  Each document is
    its text's ids and then ``end_id``; a NULL text counts as empty.  NULL ids
    come first, and rows with equal ids are ordered by text, so repeated rows
    each keep their place.  Other columns are ignored.

    Returns the list of files (``file, part, documents, tokens, start``:
    ``start`` is the number of ids in all files before) and the dictionary,
    which is also stored beside them.  A task writes under a new name each
    time it is tried and only a finished one is listed, so a lost executor
    leaves at most a file that nothing refers to.
    """
    spark = docs.sparkSession
    share_package(spark)
    width = 2 if shared_encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4
    dictionary = train_dictionary(docs, tokenizer, width, doc_id, text)
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    with files.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))
    end = int(end_id).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, dictionary = shared.value
        encoder = shared_encoder(tokenizer)
        packer = zstandard.ZstdCompressor(dict_data=loaded(dictionary))
        name = f"tokens-{uuid.uuid4().hex}.bin"
        files, path = open_folder(folder)
        index, at, tokens = [], 32, 0
        out = None
        for batch in batches:
            if out is None:
                out = files.open_output_stream(f"{path}/{name}")
                out.write(hashlib.sha256(dictionary).digest())
            for number, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(body.as_py()) + end
                at += out.write(packer.compress(serialised(ids, width)))
                tokens += len(ids) // 4
                index.append((number or 0, number is not None, at, len(ids) // 4))
        if out is None:
            return
        out.write(np.array(index, INDEX).tobytes())
        out.write(struct.pack(TRAILER, at, len(index), width))
        out.close()
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict(
            {"file": [name], "part": pa.array([part], pa.int32()), "documents": [len(index)], "tokens": [tokens]}
        )

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(write, "file string, part int, documents long, tokens long").transform(materialize)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("long"))
    return written.withColumn("start", start), dictionary


def read_token_files(spark: SparkSession, folder: str, files: DataFrame, dictionary: bytes) -> DataFrame:
    """Every document of the listed files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    share_package(spark)
    shared = spark.sparkContext.broadcast(dictionary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held = TokenFile(folder, name, shared.value)
                tokens = held.index["tokens"].astype("i8")
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(held.index["doc_id"], mask=held.index["known"] == 0),
                        "start": start + np.cumsum(tokens) - tokens,
                        "n_tokens": tokens,
                        "ids_crc32": np.array([zlib.crc32(ids.tobytes()) for ids in held], "i8"),
                    }
                )

    count = max(1, files.count())
    spread = files.select("file", "start").repartition(count)
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
