"""Writes web pages as WARC archives and reads archives back.

Long records are written in segments: the first one, and continuation records that name its
identifier. The reader gathers segments by that identifier, puts them in order, checks the
total length and decodes the chunked transfer framing of the HTTP message.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.common import map_batches

SEGMENT_CHARS = 16_384
CHUNK_CHARS = 4_096
RECORDS_PER_FILE = 2_000  # bounds the memory that a reader of one archive takes
CRLF = "\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def frame_chunks(text: str) -> str:
    """HTTP chunked transfer coding; chunks end between characters."""
    parts = (text[i : i + CHUNK_CHARS] for i in range(0, len(text), CHUNK_CHARS))
    return "".join(f"{len(p.encode()):x}{CRLF}{p}{CRLF}" for p in parts) + f"0{CRLF}{CRLF}"


def unframe_chunks(body: bytes) -> bytes:
    """The payload of a chunked message body; chunk extensions and trailers are passed over."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        if len(out[-1]) < size:
            raise ValueError("a chunk ends early")
        at = end + 2 + size + 2


def page_records(row: int, page_id: int | None, url: str | None, html: str, original: int | None, revisit: bool, date: str) -> list[str]:
    """The WARC records of one page, without the blank lines after each."""
    payload = html.encode()
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{row}/{page_id}')}>"
    head = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
    if revisit:
        blocks = [f"{head}Content-Length: {len(payload)}{CRLF}{CRLF}"]
    else:
        block = f"{head}Transfer-Encoding: chunked{CRLF}{CRLF}{frame_chunks(html)}"
        blocks = [block[i : i + SEGMENT_CHARS] for i in range(0, len(block), SEGMENT_CHARS)]
    # Blanks and control characters have no place in a header line.
    target = re.sub(r"[\s\x00-\x1f\x7f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "") or "about:blank"
    common = [f"WARC-Date: {date}", f"WARC-Target-URI: {target}"]
    own = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response"]
    own += [f"X-Page-ID: {page_id}"] * (page_id is not None)
    if revisit:
        own += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"X-Refers-To-Page-ID: {original}"]
    out, total = [], sum(len(b.encode()) for b in blocks)
    for number, block in enumerate(blocks, 1):
        lines = ["WARC/1.1", *common]
        lines += own if number == 1 else ["WARC-Type: continuation", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}/{number}')}>", f"WARC-Segment-Origin-ID: {name}"]
        if len(blocks) > 1:
            lines.append(f"WARC-Segment-Number: {number}")
            lines += [f"WARC-Segment-Total-Length: {total}"] * (number == len(blocks))
        out.append(CRLF.join([*lines, f"Content-Length: {len(block.encode())}", "", block]))
    return out


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2025-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record for each row of pages to gzipped WARC files in a new folder.

    Of rows with equal payloads of least_bytes or more, those with the smallest id are
    response records and the others revisits of it. A NULL html is an empty payload; a NULL
    id is never the smallest unless all are NULL, and then all are responses.
    """
    html = F.coalesce(html_col, F.lit(""))
    # Row numbers come from the scan, so a task that is run again gives the same ones.
    rows = pages.select(F.monotonically_increasing_id().alias("n"), F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    # Stored, so that Spark can split the rows of a payload that very many pages share.
    firsts = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first").checkpoint()

    def start():
        def step(batch: pa.RecordBatch) -> dict:
            out = []
            for r in batch.to_pylist():
                revisit = r["first"] is not None and r["id"] != r["first"] and len(r["html"].encode()) >= least_bytes
                out += page_records(r["n"], r["id"], r["url"], r["html"], r["first"], revisit, date)
            return {"value": pa.array(out, pa.string())}

        return step

    records = map_batches(rows.join(firsts, "digest", "left"), start, "value string")
    # Two line ends close every record.
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse_archive(data: bytes) -> list[tuple[dict[str, str], bytes]]:
    """Headers (names in small letters) and block of every record of an archive."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    out, at = [], 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split(CRLF)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size = int(headers["content-length"])
        out.append((headers, data[end + 4 : end + 4 + size]))
        at = end + 4 + size + 4
    return out


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in a folder, segments still apart."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    schema = "origin string, segment int, total long, record_type string, page_id long, refers_to long, url string, digest string, block binary"

    def start():
        def step(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {k: [] for k in ("origin", "segment", "total", "record_type", "page_id", "refers_to", "url", "digest", "block")}
            for content in batch.column("content"):
                for h, block in parse_archive(content.as_py()):
                    row = (
                        h.get("warc-segment-origin-id", h["warc-record-id"]), _number(h.get("warc-segment-number")), _number(h.get("warc-segment-total-length")),
                        h["warc-type"], _number(h.get("x-page-id")), _number(h.get("x-refers-to-page-id")), h.get("warc-target-uri"),
                        h.get("warc-payload-digest", "").removeprefix("sha1:"), block,
                    )
                    for values, value in zip(out.values(), row, strict=True):
                        values.append(value)
            kinds = {"segment": pa.int32(), "block": pa.binary(), **dict.fromkeys(("total", "page_id", "refers_to"), pa.int64())}
            return {k: pa.array(v, kinds.get(k, pa.string())) for k, v in out.items()}

        return step

    return map_batches(files, start, schema)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of the archives in a folder: page_id, url, record_type, refers_to, payload (NULL for
    revisits), payload_bytes and payload_digest.

    A record that lacks a segment, or whose total length or digest is wrong, ends the job.
    """
    records = read_records(spark, folder)
    names = ("record_type", "page_id", "refers_to", "url", "digest")
    whole = records.where("segment IS NULL").select(*names, "total", F.array("block").alias("blocks"))
    first = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in names]
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    joined = records.where("segment IS NOT NULL").groupBy("origin").agg(*first, F.max("total").alias("total"), parts.alias("parts"))
    complete = F.when(F.element_at("parts", -1)["segment"] == F.size("parts"), F.col("parts.block"))
    rows = whole.unionByName(joined.select(*names, F.coalesce("total", F.lit(-1)).alias("total"), complete.alias("blocks")))

    def start():
        def step(batch: pa.RecordBatch) -> dict:
            payloads, sizes = [], []
            for r in batch.select(["record_type", "total", "digest", "blocks"]).to_pylist():
                message = b"".join(r["blocks"] or [])
                if r["blocks"] is None or r["total"] is not None and len(message) != r["total"]:
                    raise ValueError("a segmented record is incomplete")
                head, _, body = message.partition(b"\r\n\r\n")
                fields = {k.lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
                if r["record_type"] == "revisit":
                    payloads.append(None)
                    sizes.append(int(fields[b"content-length"]))
                    continue
                payload = unframe_chunks(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body
                if r["digest"] and payload_digest(payload) != r["digest"]:
                    raise ValueError("a payload differs from its digest")
                payloads.append(payload)
                sizes.append(len(payload))
            same = {k: batch.column(k) for k in ("page_id", "url", "record_type", "refers_to")}
            return same | {"payload": pa.array(payloads, pa.binary()), "payload_bytes": pa.array(sizes, pa.int64()), "payload_digest": batch.column("digest")}

        return step

    return map_batches(rows, start, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")
