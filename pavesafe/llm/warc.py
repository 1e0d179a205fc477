"""Web archives: writing pages as WARC records and reading them back.

Long records are cut into segments.  The reader groups continuation records by
the record they continue, puts them in order, checks the total length and undoes
the chunked transfer framing of the HTTP response inside.

Archives are gzip text files in which every record ends with the blank line that
the format asks for.  Spark reads a gzip file whole and in order within one task,
a record at a time, so file size does not matter.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm.frames import map_texts, table
from pavesafe.sources.workspace import new_work_dir, stored

VERSION = b"WARC/1.1\r\n"
CHUNK_BYTES = 8_192
SEGMENT_BYTES = 65_536
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of a binary column in base32: four digits for each five of the hexadecimal form."""
    digest = F.sha1(data)
    quads = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes | None:
    """The payload inside chunked transfer framing, or None if the framing is broken."""
    parts, at = [], 0
    while True:
        line = framed.find(b"\r\n", at)
        try:
            size = int(framed[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        if size < 0 or line + 2 + size > len(framed):
            return None
        if not size:
            return b"".join(parts)
        parts.append(framed[line + 2 : line + 2 + size])
        at = line + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return VERSION + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def _page_records(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> Iterator[bytes]:
    name = f"<urn:page:{page or ''}:{digest}>"
    fields = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": (url or "").replace("\r", "").replace("\n", "") or None, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        more = {"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>"}
        yield _record(more | fields | {"Content-Type": "application/http;msgtype=response"}, _HEAD + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = _HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    first = {"WARC-Type": "response"} | fields | {"Content-Type": "application/http;msgtype=response"}
    yield _record(first | ({"WARC-Segment-Number": 1} if len(parts) > 1 else {}), parts[0])
    for number, part in enumerate(parts[1:], 2):
        total = {"WARC-Segment-Total-Length": len(block)} if number == len(parts) else {}
        own = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Date": date}
        yield _record(own | {"WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number} | total, part)


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per page to new archive files under ``path``.

    Of pages with equal payloads the one with the largest key becomes a response
    and the others revisit it.  Null html is an empty payload.  Rows that repeat
    key and payload of a response are responses too.
    """
    page = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    page = page.withColumn("digest", sha1_base32(F.encode("html", "UTF-8")))
    groups = page.groupBy("digest").agg(F.max("page").alias("last"), F.count("*").alias("n")).filter("n > 1")
    known = stored(groups.select(F.col("digest").alias("same"), "last"), "payloads")
    refers_to = F.when(~F.col("page").eqNullSafe(F.col("last")), F.col("last"))
    rows = page.join(known, page["digest"] == known["same"], "left").select(
        F.col("page").cast("string").alias("page"), "url", "html", "digest", refers_to.cast("string").alias("refers_to")
    )

    def run(batch: pa.RecordBatch):
        columns = [batch[c].to_pylist() for c in ("page", "url", "html", "digest", "refers_to")]
        records = [r for p, u, h, d, to in zip(*columns) for r in _page_records(p, u, h.encode(), d, to, date)]
        yield pa.RecordBatch.from_pydict({"record": pa.array(records, pa.binary())})

    records = map_texts(rows, "html", run, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives: ``record_id``, ``record_type``, ``url``, ``digest``, ``refers_to``, ``origin``, ``segment``, ``total`` and ``block``.

    ``origin`` is the record that a segment belongs to, null for records in one piece.
    """
    # The text between two version lines is a record, unless its block holds such a line itself.
    pieces = spark.read.option("lineSep", VERSION.decode()).text(path).select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"))
    schema = "record_id string, record_type string, url string, digest string, refers_to string, origin string, segment int, total long, block binary"
    names = [f.strip().split()[0] for f in schema.split(",")]

    def parse(record: bytes) -> dict | None:
        """The fields of a record, or None if its block is not complete yet."""
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode(errors="replace").split("\r\n"))}
        size = int(fields["content-length"])
        if len(rest) < size:
            return None
        number = fields.get("warc-segment-number")
        return {
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": fields.get("warc-refers-to"),
            "origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]) if number else None,
            "segment": int(number) if number else None,
            "total": int(t) if (t := fields.get("warc-segment-total-length")) else None,
            "block": rest[:size],
        }

    def run(batches):
        held, held_file = None, None
        types = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            found = []
            for piece, file in zip(batch["piece"].to_pylist(), batch["file"].to_pylist()):
                record = held + VERSION + piece if held is not None and file == held_file else piece
                if not record:
                    continue
                fields = parse(record)
                held, held_file = (record, file) if fields is None else (None, None)
                if fields:
                    found.append(fields)
            yield pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], t) for n, t in zip(names, types)], names)

    return pieces.mapInArrow(run, schema)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records: segments joined in order, with ``intact`` false where one is missing or the total length is wrong."""
    whole = records.filter("origin is null").select("record_id", "record_type", "url", "digest", "refers_to", "block", F.lit(True).alias("intact"))
    segments = records.filter("origin is not null")
    joined = segments.groupBy("origin").agg(
        F.max(F.when(F.col("segment") == 1, F.struct("record_type", "url", "digest", "refers_to"))).alias("first"),
        F.count(F.when(F.col("segment") == 1, 1)).alias("copies"),
        F.max("total").alias("total"),
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"),
    )
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    last = F.element_at("parts", -1)["segment"]
    joined = joined.select(
        F.col("origin").alias("record_id"),
        "first.*",
        block.alias("block"),
        F.coalesce((F.length(block) == F.col("total")) & (last == F.size("parts")), F.lit(False)).alias("intact"),
        F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))).alias("copy"),
    )
    return whole.unionByName(joined.drop("copy"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the archives: ``page`` and ``refers_to`` as text, ``record_type``, ``url``, ``payload``, ``payload_bytes``, ``payload_digest``, ``intact``.

    Revisits have no payload of their own; their size and digest are those of the
    payload that they revisit.  A payload whose framing or digest is wrong is null
    and not intact.
    """
    schema = "page string, record_type string, refers_to string, url string, payload binary, payload_bytes long, payload_digest string, intact boolean"

    def run(batches):
        for batch in batches:
            out: list[list] = [[] for _ in range(8)]
            for r in batch.to_pylist():
                head, _, body = r["block"].partition(b"\r\n\r\n")
                page = r["record_id"].removeprefix("<urn:page:").split(":")[0] or None
                to = r["refers_to"].removeprefix("<urn:page:").split(":")[0] if r["refers_to"] else None
                payload, size, digest, intact = None, None, r["digest"], r["intact"]
                if r["record_type"] == "revisit":
                    size = next((int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")), None)
                elif intact:
                    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
                    found = base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()
                    intact = payload is not None and found == digest
                    payload = payload if intact else None
                    size = len(payload) if intact else None
                for column, value in zip(out, (page, r["record_type"], to, r["url"], payload, size, digest, intact)):
                    column.append(value)
            types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], [f.strip().split()[0] for f in schema.split(",")])

    return reassemble(read_records(spark, path)).mapInArrow(run, schema)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list what each page's record holds."""
    path = new_work_dir(spark, "archive")
    write_archive(table(spark, folder, "pages"), path)
    pages = read_payloads(spark, path)
    return pages.select(F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "intact")
