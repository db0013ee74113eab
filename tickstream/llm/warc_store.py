"""Web captures in WARC archives, found again through a two-level index.

`write_archives` writes captures as gzipped WARC records, one archive per task.  Of records with
equal payloads only one is written in full; the others refer to it.  `build_index` sorts the
captures by a key that starts with the reversed host name, so a site's pages lie together, and
writes them as compressed blocks of lines, with a sparse directory of each block's first key.
`lookup` searches the directory by bisection, reads only the blocks that can hold a wanted
address, and `read_records` then reads only the wanted byte ranges of the archives.

Files are written under fresh names in a folder that all executors share (any file system that
Arrow knows: file, hdfs, s3, gs), and tables name the files that count.  So what a lost or
repeated task leaves behind is never read.

Defined cases: a null payload is an empty one; a null address is found by a null address; of
equal payloads the record with the smallest id is the full one (all of them, if rows repeat that
id), and records without an id are always written in full; one address may have any number of
captures, in any number of blocks.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.tables import read_table, written
from tickstream.session import run_dir

#: Captures in a compressed block of the index.
BLOCK_LINES = 3000
#: Captures in an index file, and the most files; beyond their product the files grow.
FILE_LINES = 5_000_000
MOST_FILES = 4096
#: Copies of the table of repeated payloads, among which the rows of one payload are dealt.
DEALT = 16
#: Bytes of an archive read at once where wanted records adjoin.
READ_BYTES = 4_000_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:capture:"

ENTRY = pa.schema([
    ("url_key", pa.string()), ("id", pa.int64()), ("url", pa.string()),
    ("archive", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
])
ENTRY_DDL = "url_key string, id long, url string, archive string, start long, length long"
RECORD = pa.schema([
    ("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("intact", pa.bool_()),
])
RECORD_DDL = (
    "id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, "
    "refers_to long, intact boolean"
)


def url_key(url: str | None) -> str:
    """Sort key of an address: `http://www.Example.com:80/a?b` gives `com,example,www:80)/a?b`."""
    if url is None:
        return ""
    rest = url.split("://", 1)[-1]
    host = re.match(r"[^/?#]*", rest)[0]
    name, colon, port = host.rpartition(":") if re.search(r":\d*$", host) else (host, "", "")
    return ",".join(reversed(name.lower().split("."))) + colon + port + ")" + rest[len(host):]


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def record_bytes(capture: dict, written_at: str) -> bytes:
    """One WARC record: a response, or a revisit if the capture refers to another."""
    content = capture["payload"] or b""
    refers_to = capture["refers_to"]
    # A header must stay on its line.
    address = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", capture["url"] or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture['size']}\r\n\r\n"
    block = http.encode() + content
    digest = base64.b32encode(bytes.fromhex(capture["digest"])).decode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{uuid.uuid4() if capture['id'] is None else capture['id']}>",
        "WARC-Date": written_at,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed_record(record: bytes) -> dict:
    """A record's type, payload, the payload's size and digest, and what the record refers to.

    `intact` tells whether the block has the digest and the payload the size and digest that the
    headers state.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    intact = headers["WARC-Block-Digest"] == f"sha1:{base32_sha1(block)}"
    refers_to = headers.get("WARC-Refers-To")
    if refers_to is None:
        intact &= (size, digest) == (len(payload), base32_sha1(payload))
        size, digest = len(payload), base32_sha1(payload)
    return {
        "record_type": headers["WARC-Type"], "payload": None if refers_to else payload, "payload_bytes": size,
        "payload_digest": digest, "refers_to": refers_to and int(refers_to[1:-1].removeprefix(RECORD_ID)), "intact": intact,
    }


def with_references(captures: DataFrame, smallest: int) -> DataFrame:
    """Adds size, digest and refers_to to captures (id, url, payload), and drops repeated payloads."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    # The rows of one payload, perhaps a third of all, are dealt over many tasks by their part.
    captures = captures.select("id", "url", payload.alias("payload")).select(
        "*", F.length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest"),
        F.pmod(F.xxhash64("id", "url"), F.lit(DEALT)).alias("part"),
    )
    first = captures.where(F.col("size") >= smallest).groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("copies"))
    repeated = written(first.where(F.col("copies") > 1).drop("copies"), "repeated-payloads")
    repeated = repeated.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DEALT - 1).cast("long"))))
    refers_to = F.when(F.col("id") != F.col("first"), F.col("first"))
    return captures.join(repeated, ["digest", "part"], "left").withColumn("refers_to", refers_to).select(
        "id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", "digest", "refers_to"
    )


def write_archives(captures: DataFrame, folder: str, smallest: int = 0) -> DataFrame:
    """Writes captures (id, url, payload) to archives in `folder`; returns where each record lies.

    Payloads of at least `smallest` bytes are written once.
    """
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archived(batches):
        batches = filter(len, batches)
        first = next(batches, None)
        if first is None:
            return
        system, path = storage(folder)
        system.create_dir(path)
        name = f"captures-{uuid.uuid4().hex}.warc.gz"
        at = 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as archive:
            for batch in chain([first], batches):
                rows = []
                for capture in batch.to_pylist():
                    packer = zlib.compressobj(wbits=31)
                    record = packer.compress(record_bytes(capture, written_at)) + packer.flush()
                    archive.write(record)
                    rows.append((url_key(capture["url"]), capture["id"], capture["url"], name, at, len(record)))
                    at += len(record)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ENTRY)], schema=ENTRY)

    return written(with_references(captures, smallest).mapInArrow(archived, ENTRY_DDL), "captures")


class IndexFile:
    """A file of the index: its directory, and its blocks by number."""

    def __init__(self, folder: str, name: str):
        system, path = storage(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        self.first_keys, self.places = json.loads(zlib.decompress(self.file.read_at(length, size - 8 - length)))

    def blocks_with(self, key: str) -> range:
        """Numbers of the blocks that can hold a key."""
        return range(max(0, bisect_left(self.first_keys, key) - 1), bisect_right(self.first_keys, key))

    def block(self, number: int) -> list[list]:
        start, length = self.places[number]
        return json.loads(zlib.decompress(self.file.read_at(length, start)))


def build_index(entries: DataFrame, folder: str, block_lines: int = BLOCK_LINES, file_lines: int = FILE_LINES) -> DataFrame:
    """Writes the index of captures to `folder`; returns each index file's name, first and last key."""
    files = min(MOST_FILES, -(-entries.count() // file_lines)) or 1
    ordered = entries.repartitionByRange(files, "url_key", "id", "start").sortWithinPartitions("url_key", "id", "start")

    def indexed(batches):
        system, path = storage(folder)
        system.create_dir(path)
        name = f"index-{uuid.uuid4().hex}"
        lines, first_keys, places, at, last = [], [], [], 0, None
        with system.open_output_stream(f"{path}/{name}", compression=None) as file:

            def write_block(block):
                nonlocal at
                data = zlib.compress(json.dumps(block).encode())
                file.write(data)
                first_keys.append(block[0][0])
                places.append((at, len(data)))
                at += len(data)

            for batch in batches:
                lines += map(list, zip(*(column.to_pylist() for column in batch.columns)))
                while len(lines) >= block_lines:
                    write_block(lines[:block_lines])
                    last = lines[block_lines - 1][0]
                    del lines[:block_lines]
            if lines:
                write_block(lines)
                last = lines[-1][0]
            directory = zlib.compress(json.dumps([first_keys, places]).encode())
            file.write(directory + len(directory).to_bytes(8, "little"))
        if first_keys:
            yield pa.RecordBatch.from_pydict({"file": [name], "first_key": [first_keys[0]], "last_key": [last]})

    return written(ordered.mapInArrow(indexed, "file string, first_key string, last_key string"), "index-files")


def lookup(urls: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """All captures of the addresses in the column `url`, as entries; repeated addresses count once.

    Wanted keys are sorted, so a task reads the directory of few index files, and then by block,
    so every block is read by one task, or by a few if very many keys fall into it.
    """
    # At most MOST_FILES rows.
    files = sorted((r.first_key, r.last_key, r.file) for r in index.collect())
    firsts, lasts = [f[0] for f in files], [f[1] for f in files]
    found_blocks = pa.schema([("file", pa.string()), ("block", pa.int32()), ("url", pa.string())])

    def search(batches):
        name = opened = None
        for batch in batches:
            rows = []
            for key, url in zip(*(column.to_pylist() for column in batch.columns)):
                for at in range(bisect_left(lasts, key), bisect_right(firsts, key)):
                    if files[at][2] != name:
                        name = files[at][2]
                        opened = IndexFile(folder, name)
                    rows += ((name, number, url) for number in opened.blocks_with(key))
            for low in range(0, len(rows), 50_000):
                columns = zip(*rows[low:low + 50_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, found_blocks)], schema=found_blocks)

    def read(batches):
        at, captures = None, {}
        for batch in batches:
            rows = []
            for name, number, url in zip(*(column.to_pylist() for column in batch.columns)):
                if (name, number) != at:
                    at, captures = (name, number), {}
                    for entry in IndexFile(folder, name).block(number):
                        captures.setdefault(entry[2], []).append(entry)
                rows += captures.get(url, ())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ENTRY)], schema=ENTRY)

    key = F.udf(lambda url: url_key(url))
    wanted = urls.select("url").distinct().select(key("url").alias("url_key"), "url")
    wanted = wanted.repartitionByRange("url_key", "url").sortWithinPartitions("url_key")
    blocks = wanted.mapInArrow(search, "file string, block int, url string")
    return blocks.repartitionByRange("file", "block", "url").sortWithinPartitions("file", "block").mapInArrow(read, ENTRY_DDL)


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Reads the records that entries point to; adjoining ones together."""
    ordered = entries.repartitionByRange("archive", "start").sortWithinPartitions("archive", "start")

    def read(batches):
        system, path = storage(folder)
        name = file = None
        for batch in batches:
            entries = batch.to_pylist()
            at = 0
            while at < len(entries):
                if entries[at]["archive"] != name:
                    name = entries[at]["archive"]
                    file = system.open_input_file(f"{path}/{name}")
                start, stop, end = entries[at]["start"], at, entries[at]["start"]
                while stop < len(entries) and (entries[stop]["archive"], entries[stop]["start"]) == (name, end) and (
                    stop == at or end - start < READ_BYTES
                ):
                    end += entries[stop]["length"]
                    stop += 1
                data = memoryview(file.read_at(end - start, start))
                rows = []
                for entry in entries[at:stop]:
                    low = entry["start"] - start
                    record = parsed_record(zlib.decompress(data[low:low + entry["length"]], wbits=31))
                    rows.append({"id": entry["id"], "url": entry["url"], **record})
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD)
                at = stop

    return ordered.mapInArrow(read, RECORD_DDL)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, then finds every page's address in the index and reads its records back."""
    pages = read_table(spark, data_dir, "pages")
    folder = run_dir(spark, "archives")
    captures = pages.select(F.col("page_id").cast("long").alias("id"), "url", F.col("html").alias("payload"))
    index = build_index(write_archives(captures, folder), folder)
    records = read_records(lookup(pages, index, folder), folder)
    return records.select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact"
    )
