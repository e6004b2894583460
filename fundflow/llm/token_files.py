"""Token ids of documents in seekable zstandard files.

A file holds one independent zstandard frame per document, with the ids as
little-endian integers of the width the vocabulary needs.  After them come the
document ids, in a frame of their own, and a seek table in zstandard's seekable
format: a skippable frame with each frame's compressed and decompressed size and
checksum, ending in a footer of fixed size.  Any zstandard tool can decompress
such a file; a reader that wants some documents reads the end of the file and
then just their frames.

Documents are range-partitioned by id, so files follow each other in id order and
no task holds more than its share.
"""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.encoding import shared_encoder
from fundflow.llm.shared_files import new_file, open_file
from fundflow.llm.text import saved
from fundflow.session import work_path

# Files are written and read on executors; ship the code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values fixed by the zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER, FOOTER_BYTES = "<IBI", 9
NO_ID = -(1 << 63)


class TokenFileWriter:
    """Writes one file; ``stream`` is any binary stream."""

    def __init__(self, stream, width: int, level: int = 1):
        self.stream, self.dtype = stream, f"<u{width}"
        self.compressor = zstandard.ZstdCompressor(level=level, write_content_size=True)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.stream.write(packed)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._frame(ids.astype(self.dtype).tobytes())
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        self._frame(np.array(self.doc_ids, dtype="<i8").tobytes())
        table = np.array(self.entries, dtype="<u4").tobytes() + struct.pack(FOOTER, len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


class TokenFileReader:
    """Reads chosen documents of one file; ``file`` allows random reads."""

    def __init__(self, file, width: int):
        self.file, self.dtype = file, f"<u{width}"
        end = file.size()
        frames, flags, magic = struct.unpack(FOOTER, file.read_at(FOOTER_BYTES, end - FOOTER_BYTES))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file with a seek table")
        start = end - FOOTER_BYTES - 12 * frames
        self.entries = np.frombuffer(file.read_at(12 * frames, start), dtype="<u4").reshape(-1, 3).astype(np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries[:, 0])])
        self.decompressor = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self._frames(frames - 1, frames)[0], dtype="<i8")

    def _frames(self, first: int, last: int) -> list[bytes]:
        """Decompressed frames from ``first`` up to ``last``, in one read."""
        start = int(self.offsets[first])
        data = memoryview(self.file.read_at(int(self.offsets[last]) - start, start))
        out = []
        for i in range(first, last):
            at = int(self.offsets[i]) - start
            frame = self.decompressor.decompress(data[at:at + int(self.entries[i, 0])])
            if xxhash.xxh64_intdigest(frame) & 0xFFFFFFFF != self.entries[i, 2]:
                raise ValueError(f"damaged frame {i}")
            out.append(frame)
        return out

    def __len__(self) -> int:
        return len(self.doc_ids)

    def documents(self, first: int, last: int) -> list[np.ndarray]:
        return [np.frombuffer(frame, dtype=self.dtype) for frame in self._frames(first, last)]

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Ids of the document, once for each time the file holds it."""
        first, last = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return self.documents(int(first), int(last))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Encode the whole texts of ``docs`` into files in ``folder``; returns the table of files.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  A null or
    empty text has the end id alone.  Null ids come first.  The table has
    ``part`` (the files' order), ``path``, ``width`` (bytes per id), ``n_docs`` and ``n_ids``.
    """
    folder = folder or work_path(docs.sparkSession, "token-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        width = 2 if max(end_id, encoder.tokenizer.get_vocab_size() - 1) < 1 << 16 else 4
        writer, n_ids = None, 0
        for batch in batches:
            for key, ids in zip(batch.column("doc_key").to_pylist(), encoder.all_ids(batch.column("text"))):
                if writer is None:
                    path, stream = new_file(folder, ".ids.zst")
                    writer = TokenFileWriter(stream, width)
                writer.add(key, np.append(ids, end_id))
                n_ids += len(ids) + 1
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([path]), pa.array([width], pa.int32()),
                 pa.array([len(writer.doc_ids)]), pa.array([n_ids])], names=["part", "path", "width", "n_docs", "n_ids"])

    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_key"),
                           F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_key").sortWithinPartitions("doc_key", F.xxhash64("text")))
    return saved(ordered.mapInArrow(run, "part int, path string, width int, n_docs long, n_ids long"), "token-file-table")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each stored document.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as 32-bit integers.  Files are read frame by frame.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, width, start in zip(batch["path"], batch["width"], batch["start"]):
                with open_file(path) as file:
                    reader = TokenFileReader(file, width)
                    for first in range(0, len(reader), 500):
                        texts = reader.documents(first, min(first + 500, len(reader)))
                        lengths = np.array([len(t) for t in texts], dtype=np.int64)
                        keys = reader.doc_ids[first:first + len(texts)]
                        yield pd.DataFrame({
                            "doc_id": pd.Series(keys, dtype="Int64").mask(keys == NO_ID),
                            "start": start + np.cumsum(lengths) - lengths, "n_tokens": lengths,
                            "ids_crc32": [zlib.crc32(t.astype("<u4").tobytes()) for t in texts]})
                        start += int(lengths.sum())

    # One row per file: the running total is over a small table.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    tasks = max(1, files.count())
    return (saved(placed, "token-file-starts").repartition(tasks)
            .mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))
