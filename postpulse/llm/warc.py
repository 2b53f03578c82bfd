"""Write web archives with an index of every record, and read chosen records by byte range.

The index comes first: each writing task appends compressed records to an archive of its
own and returns, per record, the archive, offset, length, URL and payload digest.  Readers
choose records from the index alone, sort them by place and fetch neighbouring ones with
one read.  Archives are named at random per attempt, and only the attempt whose index
rows Spark commits is ever read, so a lost executor costs a retry and no record.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import stored
from postpulse.session import new_work_dir

ARCHIVE_BYTES = 1 << 30
GAP_BYTES = 64 << 10
READ_BYTES = 16 << 20
TASK_BYTES = 64 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("archive string, offset long, length long, record_id long, url string, "
         "payload_digest string, record_type string, refers_to long")
RECORDS = ("record_id long, url string, record_type string, refers_to long, payload binary, "
           "payload_bytes long, payload_digest string")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: int | None, url: str | None, digest: str, refers_to: int | None, payload: bytes, date: str) -> bytes:
    """One WARC record, compressed by itself; a revisit has no payload of its own.

    A record without id gets a random one, which :func:`read_records` reads back as none.
    """
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if record_id is None else f"<urn:record:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else f"<urn:record:{refers_to}>",
        "Content-Length": len(payload),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(head.encode() + b"\r\n" + payload + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def _number(reference: str | None) -> int | None:
    scheme, _, number = (reference or "").strip("<>").rpartition(":")
    return int(number) if scheme == "urn:record" else None


def _frame(rows: list[tuple], columns: str) -> pd.DataFrame:
    """Rows as a pandas frame whose whole numbers stay exact beside NULLs."""
    names = [c.split() for c in columns.split(", ")]
    values = list(zip(*rows)) if rows else [()] * len(names)
    return pd.DataFrame({name: pd.array(v, dtype="Int64") if kind == "long" else pd.Series(v, dtype=object)
                         for (name, kind), v in zip(names, values)})


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) into ``folder``; returns the index.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest
    ``page_id`` is stored as response and the others as revisits of it.  A NULL html is an
    empty payload, a NULL url an empty one.  A page without id is a response.  Equal pages are counted per digest, never
    gathered.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    latest = (pages.where(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("latest"), F.count("*").alias("copies")).where("copies > 1"))
    refers_to = F.when(F.col("latest") != F.col("page_id"), F.col("latest"))
    rows = pages.join(latest, "sha1", "left").select(
        F.col("page_id").cast("string"), "url", refers_to.cast("string").alias("refers_to"), "sha1", F.when(refers_to.isNull(), F.col("payload")).alias("payload"))

    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, archive, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, target, sha1, payload in batch.itertuples(index=False):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{archive}", compression=None)
                page_id, target = (None if pd.isna(v) else int(v) for v in (page_id, target))  # text until here: pandas rounds long ids
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                data = record(page_id, url, digest, target, payload or b"", date)
                out.write(data)
                index.append((archive, offset, len(data), page_id, url, digest, "response" if target is None else "revisit", target))
                offset += len(data)
            yield _frame(index, INDEX)
        if out:
            out.close()

    return stored(rows.mapInPandas(write, INDEX), "archive-index").withColumn(
        "archive", F.concat(F.lit(folder.rstrip("/") + "/"), "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name, with payload, its size and its digest.

    A revisit has no payload in its archive, so its size is 0.  Its digest is that of the full
    payload, which the record named by ``refers_to`` holds.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for span in _spans(batch):
                store, path = fs.FileSystem.from_uri(span[0][0])
                start = span[0][1]
                with store.open_input_file(path) as archive:
                    data = archive.read_at(span[-1][1] + span[-1][2] - start, start)
                rows = []
                for _, offset, length in span:
                    headers, payload = parse_record(data[offset - start:offset - start + length])
                    rows.append((_number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
                                 _number(headers.get("WARC-Refers-To")), payload, len(payload),
                                 digest_of(payload) if headers["WARC-Type"] == "response" else headers["WARC-Payload-Digest"].removeprefix("sha1:")))
                yield _frame(rows, RECORDS)

    places = index.select("archive", "offset", "length")
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1  # index rows are small, what they name is not
    return places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInPandas(read, RECORDS)


def _spans(places: pd.DataFrame) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted places in lists that one read each can fetch: same archive, small gaps, bounded length."""
    span: list[tuple[str, int, int]] = []
    for archive, offset, length in places.itertuples(index=False):
        if span and (archive != span[-1][0] or offset > span[-1][1] + span[-1][2] + GAP_BYTES
                     or offset + length - span[0][1] > READ_BYTES):
            yield span
            span = []
        span.append((archive, offset, length))
    if span:
        yield span


def archive_round_trip(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive all pages, read every record back and describe each page's full payload.

    (page_id, payload_bytes, payload_digest, record_type, refers_to, url), one row per page, also
    for pages that are stored twice or have no id.  A revisit takes its size from a response with
    the same digest.
    """
    index = write_archives(pages, new_work_dir(pages.sparkSession, "archives"), min_revisit_bytes)
    read = stored(read_records(index).drop("payload"), "records")
    sizes = stored(read.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("full_bytes")), "payload-sizes")
    return read.join(sizes, "payload_digest").select(
        F.col("record_id").alias("page_id"), F.col("full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "url")
