"""Write web captures as WARC archives, read them back and put each exchange together again.

Archives are text files to Spark: a record ends in an empty line, so the text writer lays
records out exactly, and the reader cuts a file at every version line.
Where a payload contains the beginning of such a line itself, the record's declared length tells that
it goes on. Archives are compressed as a whole, so that one task reads each from start to end.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.session import materialize

_VERSION = b"WARC/1.0\r\n"
#: Versions 1.0 and 1.1 are read; their version lines begin alike.
_CUT = b"WARC/1."
CAPTURES = ("response", "revisit", "resource")
#: Payloads below this size are kept with every capture.
LEAST_REVISIT_BYTES = 1000

RECORDS = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, payload_digest string, http_header string, payload binary"
)


def mark_revisits(captures: DataFrame, key: str, payload: str = "payload", least: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add ``digest``, ``record_type`` and ``first``: the capture to store, for a payload that others repeat.

    Of captures with equal payloads of ``least`` bytes or more, the one with the
    largest key is the response and the others revisit it.
    """
    captures = captures.withColumn("digest", F.sha1(F.coalesce(F.col(payload), F.lit(b""))))
    large = F.coalesce(F.octet_length(payload), F.lit(0)) >= least
    stored = captures.filter(large).groupBy("digest").agg(F.max(key).alias("stored"))
    marked = captures.join(stored, "digest", "left")
    first = F.when(large & (F.col("stored") != F.col(key)), F.col("stored"))
    return marked.withColumn("first", first).drop("stored").withColumn(
        "record_type", F.when(F.col("first").isNull(), "response").otherwise("revisit")
    )


def _field(name: str, value: Column) -> Column:
    clean = F.regexp_replace(value, r"[\r\n]+", " ")
    return F.when(value.isNull(), "").otherwise(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records, whose columns are those of :data:`RECORDS`, as gzip-compressed archives in a new folder.

    A null field is left out. A revisit is written without its payload.
    """
    http = F.coalesce(F.col("http_header").cast("binary"), F.lit(b""))
    payload = F.when(F.col("record_type") != "revisit", F.col("payload"))
    block = F.concat(http, F.coalesce(payload, F.lit(b"")))
    concurrent = F.array_join(
        F.transform("concurrent_to", lambda c: F.concat(F.lit("WARC-Concurrent-To: "), c, F.lit("\r\n"))), ""
    )
    head = F.concat(
        F.lit(_VERSION.decode()), _field("WARC-Type", F.col("record_type")), _field("WARC-Record-ID", F.col("record_id")),
        _field("WARC-Target-URI", F.col("target_uri")), _field("WARC-Date", F.col("date")),
        F.coalesce(concurrent, F.lit("")), _field("WARC-Refers-To", F.col("refers_to")),
        _field("WARC-Payload-Digest", F.col("payload_digest")),
        F.when(F.col("http_header").isNotNull(), "Content-Type: application/http\r\n").otherwise(""),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"),
    )
    lines = records.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _parse(record: bytes) -> tuple | None:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    block = rest[: int(fields["content-length"][0])]
    http = None
    if fields.get("content-type", [""])[0].startswith("application/http"):
        http, split, block = block.partition(b"\r\n\r\n")
        http = (http + split).decode("utf-8", "replace")

    def one(name: str) -> str | None:
        return fields.get(name, [None])[0]

    return (
        one("warc-record-id"), one("warc-type"), one("warc-target-uri"), one("warc-date"),
        fields.get("warc-concurrent-to", []), one("warc-refers-to"), one("warc-payload-digest"), http, block,
    )


def _is_whole(record: bytes) -> bool:
    head, found, rest = record.partition(b"\r\n\r\n")
    for line in head.split(b"\r\n") if found else []:
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length":
            return len(rest) >= int(value)
    return False


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip-compressed archives, with the columns of :data:`RECORDS`.

    A record that breaks off at the end of its archive is left out.
    """
    names = [f.split(" ")[0] for f in RECORDS.split(", ")]
    schema = pa.schema(
        [(n, pa.list_(pa.string()) if n == "concurrent_to" else pa.binary() if n == "payload" else pa.string()) for n in names]
    )

    def run(batches):
        archive, parts = None, []
        for batch in batches:
            rows = []
            for file, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if file != archive:
                    archive, parts = file, None  # what comes before the first version line
                    continue
                parts = [*(parts or []), piece]
                record = _CUT.join(parts)
                if _is_whole(record):
                    rows.append(_parse(record))
                    parts = None
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    lines = spark.read.option("lineSep", _CUT.decode()).text(path)
    return lines.select("_metadata.file_path", F.col("value").cast("binary").alias("value")).mapInArrow(run, RECORDS)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture``, and the ``request`` and ``metadata`` records of the same exchange.

    A request or metadata record belongs to the capture that it names as concurrent,
    or that names it, or else to the capture of a record that it names. ``capture``
    holds all columns of the capture's record. ``metadata`` is sorted by record id;
    of several requests the first by id is taken. Copies of a record count once; those that
    belong to no capture are left out. The records are kept in the session's shared folder, so that archives are parsed once.
    """
    records = materialize(records)
    is_capture = F.col("record_type").isin(*CAPTURES)
    captures = records.filter(is_capture).select("record_id", F.struct("*").alias("capture")).dropDuplicates(["record_id"])
    named = records.select("record_id", "record_type", F.explode("concurrent_to").alias("other"))
    forward = named.filter(~is_capture).select("record_id", "other")
    links = forward.unionByName(named.filter(is_capture).select(F.col("other").alias("record_id"), F.col("record_id").alias("other")))
    ids = captures.select(F.col("record_id").alias("other"))
    direct = links.join(ids, "other", "left_semi").groupBy("record_id").agg(F.min("other").alias("owner"))
    through = direct.select(F.col("record_id").alias("other"), "owner")
    further = links.join(direct, "record_id", "left_anti").join(through, "other").groupBy("record_id").agg(F.min("owner").alias("owner"))
    owned = records.filter(~is_capture).dropDuplicates(["record_id"]).join(direct.unionByName(further), "record_id")
    rest = owned.select(
        "owner", "record_type", F.struct("record_id", "target_uri", "date", "http_header", "payload").alias("record")
    )
    companions = rest.groupBy(F.col("owner").alias("record_id")).agg(
        F.min_by("record", F.when(F.col("record_type") == "request", F.col("record.record_id"))).alias("request"),
        F.array_sort(F.collect_list(F.when(F.col("record_type") == "metadata", F.col("record")))).alias("metadata"),
    )
    return captures.join(companions, "record_id", "left").select(
        "capture", "request", F.coalesce("metadata", F.array()).alias("metadata")
    )
