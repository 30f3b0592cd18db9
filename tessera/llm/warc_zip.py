"""Web archives packed in ZIP files: write pages as WARC records and read single records.

An archive is a ZIP file whose members are stored, not compressed: ``archive/data.warc.gz``
holds the records, each a gzip member of its own, and ``indexes/index.cdxj`` their places.
A reader needs the ZIP directory at the end of the file and the index; then it fetches each
record by its byte range, without unpacking anything else. Archives of other tools, with several
record files and indexes, are read alike.

Archives are reached through Arrow's file systems, so their folder may be a local or mounted
path (``file:``) or an object store or HDFS that Arrow supports on every executor.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored, text_blocks

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Endings of index files; one that ends in .gz is unpacked first.
INDEX_ENDINGS = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
#: Bytes of records that a task should fetch.
FETCHED_BYTES = 32 << 20
#: Size at which a task closes an archive and starts the next.
ARCHIVE_BYTES = 1 << 30
_URN = "urn:page:"

PLACES = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("length", pa.int64())])

_END = struct.Struct("<4s4H2IH")
_END64_PLACE = struct.Struct("<4sIQI")
_END64 = struct.Struct("<4sQ2H2I4Q")
_MEMBER = struct.Struct("<4s6H3I5H2I")
_LOCAL = struct.Struct("<4s5H3I2H")


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    if folder.startswith(("s3a:", "s3n:")):  # names that only Hadoop uses
        folder = "s3:" + folder[4:]
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in Base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_first_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` with the same ``html``, null for that page.

    Pages of fewer than ``min_bytes`` bytes never refer to others. A null ``html`` counts as
    empty. Rows that repeat the smallest ``page_id`` are all first copies, and so are pages
    without an id where no equal page has one.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    first = pages.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    return pages.join(first, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first_id"))
                                         & (F.octet_length("html") >= min_bytes),
                                         F.col("first_id")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, at: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_URN}{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>",
        "WARC-Date": at,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_URN}{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, captured_at: datetime | None = None,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` (see :func:`with_first_copies`).

    Returns the archives' paths (``archive``) and their numbers of ``records``. A task that
    runs again writes new files; only those that are listed here count.
    """
    at = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open_folder(folder)
        files.create_dir(path)
        rows = (row for block, payloads in text_blocks(batches, "html") for row in zip(
            *(block.column(block.schema.get_field_index(c)).to_pylist() for c in ("page_id", "url", "refers_to")),
            payloads))
        row = next(rows, None)
        while row:
            name, size, lines = f"{uuid.uuid4().hex}.wacz", 0, []
            with files.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row and size < archive_bytes:
                        page_id, url, refers_to, payload = row
                        data = gzip.compress(_record(page_id, url, payload, refers_to, at), 6, mtime=0)
                        member.write(data)
                        place = {"url": url, "offset": size, "length": len(data), "filename": "data.warc.gz"}
                        lines.append(f"{''.join((url or '-').split())} {at} {json.dumps(place)}\n")
                        size += len(data)
                        row = next(rows, None)
                archive.writestr(INDEX, "".join(lines))
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [len(lines)]})

    return stored(pages.select("page_id", "url", "html", "refers_to").mapInArrow(
        written, "archive string, records long"), "archives")


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and length of every stored member's bytes, from the directory of a ZIP file.

    Reads the end record, the ZIP64 end record if there is one, the central directory and
    the members' local headers. Leaves out compressed members, since nothing in them has a byte
    range. Raises ``ValueError`` for a file that isn't a ZIP file.
    """
    size = file.size()
    tail_start = max(0, size - _END.size - 0xFFFF)
    tail = file.read_at(size - tail_start, tail_start)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no end record: not a ZIP file, or cut off")
    *_, count, length, start, _ = _END.unpack_from(tail, at)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        place = tail_start + at - _END64_PLACE.size
        mark, _, end64, _ = _END64_PLACE.unpack(file.read_at(_END64_PLACE.size, place))
        if mark == b"PK\6\7":
            *_, count, length, start = _END64.unpack(file.read_at(_END64.size, end64))
    directory, members, at = file.read_at(length, start), {}, 0
    for _ in range(count):
        (_, _, _, _, method, _, _, _, packed, full, name_len, extra_len, note_len, _, _, _,
         header) = _MEMBER.unpack_from(directory, at)
        at += _MEMBER.size
        name = directory[at:at + name_len].decode()
        packed, header = _zip64_values(directory[at + name_len:at + name_len + extra_len], full, packed, header)
        at += name_len + extra_len + note_len
        if method:
            continue
        *_, name_len, extra_len = _LOCAL.unpack(file.read_at(_LOCAL.size, header))
        members[name] = header + _LOCAL.size + name_len + extra_len, packed
    return members


def _zip64_values(extra: bytes, full: int, packed: int, header: int) -> tuple[int, int]:
    """Packed size and header place, taken from the ZIP64 field where they don't fit 32 bits."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            full, packed, header = (next(values) if x == 0xFFFFFFFF else x for x in (full, packed, header))
        at += 4 + length
    return packed, header


def _indexed(lines: bytes) -> Iterator[dict]:
    """The entries of an index: a key, a time and a JSON object in each line, after lines that start with "!"."""
    for line in lines.decode().split("\n"):
        if line.strip() and not line.startswith("!"):
            entry = json.loads(line.split(" ", 2)[2])
            yield entry | {"filename": entry["filename"].removeprefix("archive/")}


def record_places(archives: DataFrame) -> DataFrame:
    """List the records of archives (column ``archive``): ``archive``, ``start``, ``length``.

    Takes every line of every index in an archive; each names the file that holds its record.
    Raises ``ValueError`` where there is no index, or no such file, among the stored members.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for batch in batches for x in batch.column(0).to_pylist()):
            files, name = _open_folder(path)
            with files.open_input_file(name) as file:
                members = zip_members(file)
                indexes = [x for x in members if x.startswith("indexes/") and x.endswith(INDEX_ENDINGS)]
                if not indexes:
                    raise ValueError(f"{path} has no stored index")
                for index in indexes:
                    start, length = members[index]
                    lines = file.read_at(length, start)
                    places = list(_indexed(gzip.decompress(lines) if index.endswith(".gz") else lines))
                    if missing := {x["filename"] for x in places} - {x.removeprefix("archive/") for x in members}:
                        raise ValueError(f"{path} has no stored {min(missing)}")
                    yield pa.RecordBatch.from_pydict({
                        "archive": [path] * len(places),
                        "start": [members[f"archive/{x['filename']}"][0] + int(x["offset"]) for x in places],
                        "length": [int(x["length"]) for x in places]}, PLACES)

    return archives.select("archive").mapInArrow(listed, "archive string, start long, length long")


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by their names in lower case, without the first line."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _joined_chunks(body: bytes) -> bytes:
    """An HTTP body sent in chunks, each after a line with its size."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0 and (size := int(body[at:end].split(b";")[0], 16)):
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def read_record(data: bytes) -> dict:
    """Take one WARC record apart, packed by gzip or not: its fields and its payload.

    Revisits have no payload; their length and digest are those that the record states. A
    SHA-1 digest must fit the payload as sent or with its chunks joined, else the record is
    damaged and raises ``ValueError``.
    """
    head, _, rest = (data if data.startswith(b"WARC/") else gzip.decompress(data)).partition(b"\r\n\r\n")
    fields = _fields(head)
    block, http = rest[:int(fields["content-length"])], {}
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(lines)
    kind, stated = fields["warc-type"], fields.get("warc-payload-digest", "")
    digest = stated.removeprefix("sha1:") if stated.startswith("sha1:") else None
    if kind == "revisit":
        size, payload = http.get("content-length"), None
    else:
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"record {fields['warc-record-id']} is cut off")
        as_sent = payload
        if http.get("transfer-encoding", "").lower() == "chunked":
            payload = _joined_chunks(payload)
        if digest and digest not in (payload_digest(payload), payload_digest(as_sent)):
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        size, digest = len(payload), payload_digest(payload)

    def page(field: str) -> int | None:
        name = fields.get(field, "").strip("<>")
        return int(name.removeprefix(_URN)) if name.startswith(_URN) else None

    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
            "payload": payload, "payload_bytes": None if size is None else int(size), "payload_digest": digest,
            "refers_to": page("warc-refers-to")}


def read_records(places: DataFrame) -> DataFrame:
    """Fetch records by their byte ranges (see :func:`record_places`).

    Returns ``page_id``, ``url``, ``record_type``, ``payload`` (null for revisits, which have
    none), ``payload_bytes`` and ``payload_digest`` of the full payload (null where a revisit
    doesn't state them), and ``refers_to``. Records that :func:`write_archives` didn't write have
    no ``page_id``.
    """
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("refers_to", pa.int64())])

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            found, held = [], 0
            for archive, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != path:
                    files, name = _open_folder(archive)
                    path, file = archive, files.open_input_file(name)
                found.append(read_record(file.read_at(length, start)))
                held += len(found[-1]["payload"] or b"")
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(found, kinds)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, kinds)

    # Archives differ in size, so ranges of them, in the order they lie in, go to the tasks. The table
    # of places is small for what it points to, so the records' length sets the number of tasks.
    places = stored(places, "places")
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // FETCHED_BYTES
    return places.repartitionByRange(tasks, "archive", "start").sortWithinPartitions("archive", "start").mapInArrow(
        fetched, "page_id long, url string, record_type string, payload binary, payload_bytes long, "
                 "payload_digest string, refers_to long")
