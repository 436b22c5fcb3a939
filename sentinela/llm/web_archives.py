"""Web archives: WARC records stored in ZIP packages, written and read in parallel.

A package follows the layout web-archive players use: ``archive/data.warc.gz``
with the records, each compressed by itself, and ``indexes/index.cdxj`` with
one line for each of them.  The ZIP only stores both, so that a record is a
byte range of the package.  The reader finds the members through the ZIP or ZIP64 directory at
the end of the file, reads all indexes and then just the ranges of the records,
each in the member that its index line names; nothing is extracted.

Packages are written by Spark's text writer, which reaches every file system
Spark does and replaces the work of lost tasks.  It ends each row with a line
feed, so the bytes are cut into rows where they hold one; the package's last
byte is a line feed as well, its ZIP comment.  One partition becomes one package.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Shorter payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 100
#: Neighbouring records are fetched together up to this many bytes.
READ_BYTES = 4_000_000
#: Packages are handed to the text writer in rows of about this size.
ROW_BYTES = 500_000
RECORD = "record_id string, url string, record_type string, refers_to string, payload_digest string, " \
         "payload_bytes long, payload binary"
_UNKNOWN = 0xFFFFFFFF


def plan_records(captures: DataFrame) -> DataFrame:
    """Decide which captures are stored and which refer to an equal payload.

    ``captures`` has a numeric ``id``, ``url`` and ``payload`` (binary).  The
    smallest id of each payload stores it; a NULL id comes last.  Rows that
    repeat the smallest id store it too."""
    known = captures.withColumn("digest", F.sha2("payload", 256))
    shared = (known.filter(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    later = F.col("id").isNull() | (F.col("id") > F.col("first"))
    return known.join(shared, "digest", "left").withColumn("first", F.when(later, F.col("first")))


def _record(row: dict) -> tuple[bytes, dict]:
    """One WARC record, and its index line without the offset."""
    revisit = row["first"] is not None
    payload = row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    # Line breaks would end a header early.
    url = re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
    record_id = "" if row["id"] is None else f"urn:capture:{row['id']}"
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{record_id}>",
               "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{row['digest']}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if revisit:
        headers["WARC-Refers-To"] = f"<urn:capture:{row['first']}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    data = gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)
    return data, {"url": url, "filename": DATA, "length": len(data)}


def _local_header(name: str) -> bytes:
    # Sizes and checksum follow the data (flag 8), as they aren't known yet.
    return struct.pack("<4s5H3I2H", b"PK\x03\x04", 45, 8, 0, 0, 33, 0, _UNKNOWN, _UNKNOWN, len(name), 20) \
        + name.encode() + struct.pack("<2H2Q", 1, 16, 0, 0)


def _directory(members: list[tuple[str, int, int, int]], at: int) -> bytes:
    """ZIP64 directory of (name, header offset, size, checksum), with a line feed as its comment."""
    entries = b"".join(
        struct.pack("<4s6H3I5H2I", b"PK\x01\x02", 45, 45, 8, 0, 0, 33, crc, _UNKNOWN, _UNKNOWN, len(name), 28, 0, 0, 0,
                    0, _UNKNOWN) + name.encode() + struct.pack("<2H3Q", 1, 24, size, size, offset)
        for name, offset, size, crc in members)
    end64 = struct.pack("<4sQ2H2I4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, len(members), len(members), len(entries), at)
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, at + len(entries), 1)
    end = struct.pack("<4s4H2IH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, _UNKNOWN, _UNKNOWN, 1)
    return entries + end64 + locator + end + b"\n"


def _package(rows: Iterable[dict]) -> Iterator[bytes]:
    """The bytes of one package, part by part."""
    written, lines, members = 0, [], []
    name, begin, size, crc, lead = DATA, 0, 0, 0, _local_header(DATA)

    def closed() -> bytes:
        members.append((name, begin, size, crc))
        return struct.pack("<4sI2Q", b"PK\x07\x08", crc, size, size)

    for row in rows:
        data, line = _record(row)
        lines.append(f"{line['url'].replace(' ', '%20')} {json.dumps(line | {'offset': size})}\n".encode())
        yield lead + data
        written, size, crc, lead = written + len(lead) + len(data), size + len(data), zlib.crc32(data, crc), b""
    if not lines:
        return
    lead = closed()
    name, begin, index = INDEX, written + len(lead), b"".join(sorted(lines))
    size, crc = len(index), zlib.crc32(index)
    part = lead + _local_header(INDEX) + index
    yield part
    lead = closed()
    yield lead + _directory(members, written + len(part) + len(lead))


def _text_rows(parts: Iterable[bytes]) -> Iterator[bytes]:
    """Cut bytes that end with a line feed at line feeds, and leave those out."""
    held = b""
    for part in parts:
        held += part
        if len(held) > ROW_BYTES and (end := held.rfind(b"\n")) >= 0:
            yield held[:end]
            held = held[end + 1:]
    if held:
        yield held[:-1]


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write captures (``id``, ``url``, ``payload``) as packages into a new folder."""
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, 100)
                for row in batch.slice(start, 100).to_pylist())
        for part in _text_rows(_package(rows)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], ["part"])

    plan_records(captures).mapInArrow(packed, "part binary") \
        .select(F.col("part").cast("string")).write.option("lineSep", "\n").text(folder)


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Name -> (first byte, size) of a package's members, from its ZIP or ZIP64 directory."""
    length = file.size()
    tail_at = max(0, length - 22 - 0xFFFF)
    tail = file.read_at(length - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)  # the mark can stand inside the comment
    if end < 0:
        raise ValueError("not a ZIP package: it has no end-of-directory record")
    size, start = struct.unpack_from("<2I", tail, end + 12)
    locator = file.read_at(20, tail_at + end - 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        size, start = struct.unpack_from("<2Q", file.read_at(56, struct.unpack_from("<Q", locator, 8)[0]), 40)
    directory, at, found = file.read_at(size, start), 0, {}
    while at < len(directory):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, names, extras, comments = struct.unpack_from("<2I3H", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode()
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, held = struct.unpack_from("<2H", extra)
            if kind == 1:  # holds, in this order, those of the values that don't fit above
                wide = iter(struct.unpack_from(f"<{held // 8}Q", extra, 4))
                plain = next(wide) if plain == _UNKNOWN else plain
                packed = next(wide) if packed == _UNKNOWN else packed
                header = next(wide) if header == _UNKNOWN else header
            extra = extra[4 + held:]
        if method == 0:  # a compressed member has no byte ranges to read
            skip = struct.unpack("<2H", file.read_at(4, header + 26))
            found[name] = (header + 30 + sum(skip), packed)
        at += 46 + names + extras + comments
    return found


def index_lines(file: pa.NativeFile, found: dict[str, tuple[int, int]]) -> dict[str, list[dict]]:
    """Archive member -> the index lines of its records, from all indexes of a package."""
    indexes = [name for name in found if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", name)]
    if not indexes:
        raise ValueError("the package has no index that can be read in place")
    lines: dict[tuple[str, int], dict] = {}  # two indexes can list the same record
    for index in indexes:
        start, size = found[index]
        text = file.read_at(size, start)
        for line in (gzip.decompress(text) if index.endswith(".gz") else text).splitlines():
            if line.strip() and not line.startswith(b"!"):
                entry = json.loads(line[line.index(b" {"):])
                # Other writers leave out the folder, and write numbers as text.
                name = entry["filename"] if entry["filename"] in found else f"archive/{entry['filename']}"
                if name not in found:
                    raise ValueError(f"{index} names {entry['filename']}, which the package doesn't store")
                offset = int(entry["offset"])
                lines[name, offset] = entry | {"offset": offset, "length": int(entry["length"])}
    members_lines: dict[str, list[dict]] = {}
    for (name, _), entry in lines.items():
        members_lines.setdefault(name, []).append(entry)
    return members_lines


def _ranges(lines: list[dict]) -> Iterator[tuple[int, int, list[dict]]]:
    """Group index lines in file order so that each group is one read."""
    group: list[dict] = []
    for line in sorted(lines, key=lambda line: line["offset"]):
        if group and line["offset"] + line["length"] - group[0]["offset"] > READ_BYTES:
            yield group[0]["offset"], group[-1]["offset"] + group[-1]["length"], group
            group = []
        group.append(line)
    if group:
        yield group[0]["offset"], group[-1]["offset"] + group[-1]["length"], group


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    kind, name = headers["WARC-Type"], lambda key: headers.get(key, "<>")[1:-1] or None
    if kind == "revisit":  # its HTTP headers are those of the payload that it refers to
        size, payload = int(re.search(rb"Content-Length: (\d+)", http)[1]), None
    elif hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {name('WARC-Record-ID')} doesn't match its digest")
    else:
        size = len(payload)
    return name("WARC-Record-ID"), headers["WARC-Target-URI"], kind, name("WARC-Refers-To"), digest, size, payload


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the packages in a folder.

    A revisit has no payload of its own: digest and size are those of the
    record it refers to.  Empty files are skipped."""
    from pyarrow import fs

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
            with store.open_input_file(name) as file:
                found = members(file)
                reads = ((found[member][0], *part) for member, lines in index_lines(file, found).items()
                         for part in _ranges(lines))
                for data, start, stop, group in reads:
                    block = file.read_at(stop - start, data + start)
                    rows = [_parsed(gzip.decompress(block[(at := line["offset"] - start):at + line["length"]]))
                            for line in group]
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(schema.names, row)) for row in rows], schema=schema)

    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                        for name, kind in (field.split() for field in RECORD.split(", "))])
    files = spark.read.format("binaryFile").load(folder).filter("length > 0").select("path")
    return files.repartition(max(1, files.count())).mapInArrow(records, RECORD)
