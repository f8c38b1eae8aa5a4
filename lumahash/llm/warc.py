"""Writing pages to WARC archives and reading selected records back.

Every record is its own gzip member, so it can be read without the rest of its
file.  Writing returns an index with the file, offset and length of each
record.  Reading starts from index rows: neighbouring byte ranges are joined
and fetched with one request each.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumahash.runtime import materialize, prepare

SMALLEST_SHARED = 100       # payloads of fewer bytes are always stored in full
GAP = 1 << 16               # bytes read in vain rather than starting another request
LARGEST_READ = 1 << 23      # a request stops growing at this size

INDEX = ("page_id {id}, url string, record_type string, refers_to {id}, payload_digest string, payload_bytes bigint, "
         "file string, offset bigint, length bigint")
RECORDS = "page_id {id}, url string, record_type string, refers_to {id}, payload_digest string, payload binary"


def _file_system(path: str):
    """File system and path within it.  Hadoop writes ``file:/x`` for ``file:///x``."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def _record_id(page, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {digest}')}>"


def _uri(url: str) -> str:
    return quote(url, safe=":/?#[]@!$&'()*+,;=%~")


def _record(page, url: str | None, digest: str, payload: bytes, date: str, first=None, first_url: str | None = None) -> bytes:
    """A response or, if ``first`` names the page with the same payload, a revisit of it."""
    head = [f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page, digest)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + _uri(url))
    if first is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_record_id(first, digest)}", f"Refers-To-Page: {quote(str(first))}"]
        if first_url is not None:
            head.append("WARC-Refers-To-Target-URI: " + _uri(first_url))
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return b"WARC/1.1\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[str, str | None, bytes | None]:
    """An uncompressed record's type, the page it refers to, and its HTTP body (none for a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Type"] == "revisit":
        return "revisit", unquote(fields["Refers-To-Page"]), None
    return fields["WARC-Type"], None, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write one record per page to gzipped WARC files in ``folder``, a new path
    that all executors can write to, and return the index.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is stored in full (``response``); the others are ``revisit``
    records that refer to it.  A null page is an empty payload.  A page without
    id refers to the first that has one; rows that repeat a page are all
    stored like it.

    Each task writes its own file under a name that no other attempt uses, so
    a repeated task leaves at most a file that the index does not name.
    """
    spark = prepare(pages.sparkSession)
    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.octet_length("payload") >= SMALLEST_SHARED).select("page_id", "url", "digest")
    first = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    firsts = materialize(shared.groupBy("digest").agg(first.alias("page"), F.count(F.lit(1)).alias("n")).where("n > 1")
                         .select("digest", F.col("page.page_id").alias("first"), F.col("page.url").alias("first_url")), "first-pages")
    revisits = materialize(shared.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("first")))
                           .distinct().select(F.col("page_id").alias("id"), F.col("digest").alias("same"), "first", "first_url"), "revisits")
    decided = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("same")), "left")
    decided = decided.select("page_id", "url", "first", "digest", F.octet_length("payload").cast("bigint").alias("bytes"),
                             F.when(F.col("first").isNull(), F.col("payload")).alias("payload"), "first_url")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"{folder.rstrip('/')}/pages-{context.partitionId():05d}-{context.taskAttemptId()}.warc.gz"
        system, path = _file_system(name)
        out, place = None, 0
        for batch in batches:
            if out is None and batch.num_rows:
                system.create_dir(path.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(path, compression=None)
            offsets, lengths, kinds = [], [], []
            for page, url, first, digest, payload, first_url in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 3, 5, 6))):
                record_type = "response" if first is None else "revisit"
                press = zlib.compressobj(4, wbits=31)
                member = press.compress(_record(page, url, digest, (payload or "").encode(), date, first, first_url)) + press.flush()
                out.write(member)
                offsets.append(place)
                lengths.append(len(member))
                kinds.append(record_type)
                place += len(member)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(kinds, pa.string()), batch.column(2),
                                   batch.column(3), batch.column(4), pa.array([name] * len(kinds), pa.string()),
                                   pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                                  names=["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes",
                                         "file", "offset", "length"])
        if out is not None:
            out.close()

    return materialize(decided.mapInArrow(write, INDEX.format(id=kind)), "archive-index")


def _requests(offsets: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last+1 row of each byte range to fetch, for rows in file order."""
    start = 0
    for i in range(1, len(offsets) + 1):
        if (i == len(offsets) or offsets[i] - (offsets[i - 1] + lengths[i - 1]) > GAP
                or offsets[i] + lengths[i] - offsets[start] > LARGEST_READ):
            yield start, i
            start = i


def read_records(index: DataFrame) -> DataFrame:
    """The records that the given index rows name, with their payloads.

    Type, reference and payload come from the records themselves.  A revisit has
    no payload of its own (null); its digest is that of the page it refers to.  An empty index gives no rows.
    """
    prepare(index.sparkSession)
    kind = index.schema["page_id"].dataType.simpleString()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = np.asarray(batch.column(5).to_pylist(), dtype=object)
            cuts = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1).tolist(), len(files)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low == high:
                    continue
                system, path = _file_system(files[low])
                part = batch.slice(low, high - low)
                offsets, lengths = part.column(6).to_numpy(), part.column(7).to_numpy()
                with system.open_input_file(path) as source:
                    for first, last in _requests(offsets, lengths):
                        base = int(offsets[first])
                        data = source.read_at(int(offsets[last - 1] + lengths[last - 1]) - base, base)
                        types, pages, payloads = zip(*(
                            parse_record(zlib.decompress(data[o - base:o - base + n], wbits=31))
                            for o, n in zip(offsets[first:last].tolist(), lengths[first:last].tolist())))
                        page_id, url, digest = (part.column(i).slice(first, last - first) for i in (0, 1, 4))
                        yield pa.record_batch([page_id, url, pa.array(types), pa.array(pages, pa.string()).cast(page_id.type),
                                               digest, pa.array(payloads, pa.binary())],
                                              names=["page_id", "url", "record_type", "refers_to", "payload_digest", "payload"])

    wanted = index.select("page_id", "url", "record_type", "refers_to", "payload_digest", "file", "offset", "length")
    return (wanted.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, RECORDS.format(id=kind)))
