"""Web archives in WARC files, found again through a two-level capture index.

Pages are written as gzipped WARC records, one task per group of pages and file.
Of pages with the same payload one is stored as a response, the others as
revisits that refer to it.

The index lists every record under its reversed-host URL key, so that a site's
pages stand together.  It is sorted across files; within a file the lines are
packed into compressed blocks, followed by a sparse directory of each block's
first key.  A lookup chooses the file by its key range, binary-searches the
directory, and reads one block or few, then just the bytes of the records.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import math
import re
import struct
import sys
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.shared_files import new_file, open_file
from fundflow.llm.text import saved, small_side
from fundflow.session import work_path

# Archives are written and read on executors; ship the code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_FILE_BYTES = 1 << 30
BLOCK_LINES = 3000
READ_BYTES = 4 << 20
TASK_BYTES = 64 << 20
FOOTER, FOOTER_BYTES = "<QI", 12
ENTRY = "page_id long, key string, path string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then port, path and query; scheme, case of the host and fragment don't count."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").rstrip("."), parts.port
    except ValueError:  # not a URL; it is its own key
        return ")" + quote(url or "", safe="/:?&=%")
    host = host.removeprefix("www.")
    place = f":{port}" if port and (parts.scheme, port) not in (("http", 80), ("https", 443)) else ""
    return (",".join(reversed(host.split("."))) + place + ")" + quote(parts.path or "/", safe="/%:@!$&'()*+,;=~")
            + (f"?{quote(parts.query, safe='/%:@!$&()*+,;=~?')}" if parts.query else ""))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    revisit = original is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name(page_id)),
            ("WARC-Target-URI", re.sub(r"[^\x21-\x7e]", lambda m: quote(m[0]), url or "")), ("WARC-Date", date),
            ("WARC-Payload-Digest", f"sha1:{digest}")]
    if revisit:
        head += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", name(original))]
    head += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return "".join(["WARC/1.1\r\n", *[f"{k}: {v}\r\n" for k, v in head], "\r\n"]).encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:]), rest


def parse_record(data: bytes) -> dict:
    """The fields of one gzipped record.  A response's payload is checked against its digest."""
    headers, rest = _headers(gzip.decompress(data))
    http, payload = _headers(rest[:int(headers["Content-Length"])])
    number = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and _digest(payload) != digest:
        raise ValueError(f"damaged payload of record {headers['WARC-Record-ID']}")
    return {"page_id": number(headers["WARC-Record-ID"]), "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
            "record_type": headers["WARC-Type"], "refers_to": number(headers.get("WARC-Refers-To")),
            "url": headers["WARC-Target-URI"], "payload": None if revisit else payload}


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                   folder: str | None = None) -> DataFrame:
    """Write a record for each row of ``pages``; returns where each is: its ``key``, ``path``, ``offset`` and ``length``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not
    read.  The payload is the html in UTF-8, empty for a null.  Of equal
    payloads of at least ``min_revisit_bytes`` bytes the page with the largest
    id is the response (each of its rows, should the id repeat).
    """
    folder = folder or work_path(pages.sparkSession, "warc")
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n"))
    originals = (digests.filter(F.col("n") >= min_revisit_bytes).groupBy(F.col("digest").alias("_digest"))
                 .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream, at = None, 0
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if stream is None or at >= MAX_FILE_BYTES:
                    if stream is not None:
                        stream.close()
                    path, stream = new_file(folder, ".warc.gz")
                    at = 0
                page_id, original = (None if pd.isna(i) else int(i) for i in (row.page_id, row.original))
                content = row.html.encode()
                data = gzip.compress(_record(page_id, row.url, content, _digest(content), original, date), 5, mtime=0)
                stream.write(data)
                out.append((page_id, url_key(row.url), path, at, len(data)))
                at += len(data)
            yield pd.DataFrame(out, columns=["page_id", "key", "path", "offset", "length"]).astype({"page_id": "Int64"})
        if stream is not None:
            stream.close()

    found = (pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
             .join(small_side(saved(originals, "warc-originals")), F.col("digest") == F.col("_digest"), "left"))
    other = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("original")), F.col("original"))
    # Ids travel as text: pandas would turn a column with nulls into floating-point numbers.
    return saved(found.select(F.col("page_id").cast("string"), "url", "html", other.cast("string").alias("original"))
                 .mapInPandas(run, ENTRY), "warc-records")


def write_index(records: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the sorted index of :func:`write_archives`'s records; returns its files with their first and last key."""
    folder = folder or work_path(records.sparkSession, "warc-index")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream, at, directory, lines, last = None, 0, [], [], ""

        def flush() -> None:
            nonlocal at, lines
            data = gzip.compress("\n".join(f"{k} {json.dumps(v)}" for k, v in lines).encode(), mtime=0)
            stream.write(data)
            directory.append((lines[0][0], at, len(data)))
            at, lines = at + len(data), []

        for batch in batches:
            for page_id, key, *place in batch.itertuples(index=False):
                if stream is None:
                    path, stream = new_file(folder, ".cdx.gz")
                lines.append((key, [None if pd.isna(page_id) else int(page_id), *place]))
                last = key
                if len(lines) == BLOCK_LINES:
                    flush()
        if stream is not None:
            if lines:
                flush()
            data = gzip.compress(json.dumps(directory).encode(), mtime=0)
            stream.write(data + struct.pack(FOOTER, at, len(data)))
            stream.close()
            yield pd.DataFrame([(path, directory[0][0], last)], columns=["path", "first_key", "last_key"])

    ordered = records.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return saved(ordered.mapInPandas(run, "path string, first_key string, last_key string"), "warc-index-files")


class IndexFile:
    """One index file; reads its directory at once and blocks as needed, the last one being kept."""

    def __init__(self, path: str):
        self.file = open_file(path)
        at, length = struct.unpack(FOOTER, self.file.read_at(FOOTER_BYTES, self.file.size() - FOOTER_BYTES))
        self.directory = json.loads(gzip.decompress(self.file.read_at(length, at)))
        self.first_keys = [key for key, _, _ in self.directory]
        self.kept = None

    def block(self, i: int) -> tuple[list[str], list[str]]:
        """Keys of a block in order, and what it says of each."""
        if self.kept is None or self.kept[0] != i:
            _, at, length = self.directory[i]
            lines = gzip.decompress(self.file.read_at(length, at)).decode().split("\n")
            keys, _, values = zip(*[line.partition(" ") for line in lines])
            self.kept = i, keys, values
        return self.kept[1:]

    def find(self, key: str) -> Iterator[list]:
        """Entries of a key: page id, archive, offset and length of each record."""
        for i in range(max(0, bisect.bisect_left(self.first_keys, key) - 1), len(self.directory)):
            if self.first_keys[i] > key:
                break
            keys, values = self.block(i)
            yield from map(json.loads, values[bisect.bisect_left(keys, key):bisect.bisect_right(keys, key)])


def find_captures(index: DataFrame, urls: DataFrame) -> DataFrame:
    """``path``, ``offset`` and ``length`` of every capture of the URLs in column ``url`` of ``urls``.

    URLs are looked up in the order of their keys, each once, so a task reads
    neighbouring index blocks only.  It finds the files by their key ranges and the
    blocks in their directories.  URLs without a capture give no rows.
    """
    # One row per index file.
    files = [tuple(r) for r in index.orderBy("first_key", "last_key").select("path", "first_key", "last_key").collect()]
    last_keys = [last for _, _, last in files]

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": [url_key(url) for url in batch["url"]]}).drop_duplicates()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, found = {}, []
        for batch in batches:
            for key in batch["key"]:
                # A key may go on in the files that follow.
                for path, first, _ in files[bisect.bisect_left(last_keys, key):]:
                    if first > key:
                        break
                    if path not in opened:
                        opened = {path: IndexFile(path)}
                    for entry in opened[path].find(key):
                        found.append(entry[1:])
                        if len(found) == BLOCK_LINES:
                            yield pd.DataFrame(found, columns=["path", "offset", "length"])
                            found = []
        yield pd.DataFrame(found, columns=["path", "offset", "length"])

    wanted = urls.select("url").mapInPandas(keys, "key string").distinct()
    return saved(wanted.repartitionByRange("key").sortWithinPartitions("key")
                 .mapInPandas(find, "path string, offset long, length long"), "warc-captures")


def lookup(index: DataFrame, url: str) -> list[dict]:
    """All captures of ``url``, by binary search and range reads."""
    found = []
    for path, at, length in find_captures(index, index.sparkSession.createDataFrame([(url,)], "url string")).collect():
        with open_file(path) as file:
            found.append(parse_record(file.read_at(length, at)))
    return found


def read_records(captures: DataFrame) -> DataFrame:
    """The records at the places that ``captures`` (stored) names, read back from the archives.

    Places are dealt out by archive and neighbourhood, about ``TASK_BYTES`` of
    archives to a task, which reads neighbouring records together.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, places in batch.groupby("path", sort=False):
                with open_file(path) as file:
                    run: list[tuple[int, int]] = []
                    for at, length in [*zip(places["offset"].tolist(), places["length"].tolist()), (-1, 0)]:
                        if run and (at != sum(run[-1]) or at + length - run[0][0] > READ_BYTES):
                            start = run[0][0]
                            data = memoryview(file.read_at(sum(run[-1]) - start, start))
                            out = pd.DataFrame([parse_record(data[a - start:a - start + n]) for a, n in run])
                            yield out[["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]].astype(
                                {"page_id": "Int64", "refers_to": "Int64"})
                            run = []
                        run.append((at, length))

    # Spark would judge by the size of these short rows and give them all to one task.
    total = captures.agg(F.sum("length")).first()[0] or 0
    tasks = max(math.ceil(total / TASK_BYTES), captures.sparkSession.sparkContext.defaultParallelism)
    near = F.floor(F.col("offset") / READ_BYTES)
    return (captures.repartition(tasks, "path", near).sortWithinPartitions("path", "offset")
            .mapInPandas(records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))
