r"""Web archives of pages, and a globally ordered index of their captures.

Spark's text writer and reader handle the files, so they can lie in any store that Spark reaches. Every record begins with a line that
names the format's version. That line separates the rows of the text files; a payload that holds it is stored in base64, so
that it separates records only. Payloads that occur more than once are stored once, and the other records refer to that one.

The index is merged from sorted runs: every task sorts its captures by URL key, time and record into a run and
cuts it at common bounds, and a loser tree merges the pieces of all runs between two bounds.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.shared import materialise

_VERSION = "WARC/1.1\r\n"
_END = "\r\n\r\n"
#: Captures that one run and, on average, one range of the index hold.
_RUN_ROWS, _RANGE_ROWS = 50_000, 100_000
#: Keys that are looked at to choose the bounds of ranges.
_SAMPLE_ROWS = 20_000


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32: 20 bits, so five hexadecimal digits, make four characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """A URL without its scheme, port and leading www, the host's parts from last to first, so that a site's pages lie together."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\d*\.)?", "")
    host = F.regexp_replace(F.regexp_extract(rest, r"^[^/?#]*", 0), r":\d*$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/?#]*", ""))


def _first_records(pages: DataFrame) -> DataFrame:
    """For each payload of several pages the smallest page id. Hashes are aggregated before they are shuffled."""
    hashes = pages.where("page_id is not null").select("page_id", F.sha1("payload").alias("sha1"), F.xxhash64("payload").alias("hash"))
    copies = hashes.groupBy("sha1", "hash").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return materialise(copies.drop("n"), "payload-copies")


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None, compression: str = "none") -> None:
    """A record for every page in a new folder ``path`` of archives.

    ``pages`` has ``page_id``, ``url`` and ``html``, which may be null; other columns serve only ``captured_at``, the time of each
    capture, which is now if not given. Of pages with equal html the smallest id has a response record, the others have revisits that refer to it. Pages
    without an id, and rows that repeat the smallest id, have responses. Line breaks in a URL are percent-encoded.
    """
    at = F.current_timestamp() if captured_at is None else captured_at
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"), at.alias("at"))
    # The copies are written before, so that the join knows their size; often there are few and no page is shuffled.
    keyed = pages.withColumns({"sha1": F.sha1("payload"), "hash": F.xxhash64("payload")})
    records = keyed.join(_first_records(pages), ["sha1", "hash"], "left").withColumn("again", F.coalesce(F.col("first") != F.col("page_id"), F.lit(False)))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    size = F.octet_length("payload").cast("string")
    split = F.contains("payload", F.lit(_VERSION))
    form = F.when(~F.col("again") & split, F.lit("Content-Transfer-Encoding: base64\r\n")).otherwise("")
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", size), form, F.lit("\r\n"))
    block = F.concat(answer, F.when(F.col("again"), "").when(split, F.base64(F.col("payload").cast("binary"))).otherwise(F.col("payload")))
    page = lambda c: F.concat(F.lit("<page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    records = records.withColumn("block", block)
    header = F.concat(
        F.lit(_VERSION), line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")), line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))),
        F.when(F.col("again"), F.concat(line("WARC-Refers-To", page("first")), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")), line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"),
    )
    records.select(F.concat(header, "block").alias("record")).write.option("lineSep", _END).option("compression", compression).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of archives, in which no payload holds a record's first line.

    Returns ``record_id``, ``url``, ``captured_at``, ``record_type``, ``refers_to`` (a record id), ``payload_digest`` (without its algorithm),
    ``payload_bytes`` and ``payload`` (binary; null for a revisit, whose digest and size are those of the full payload). A record shorter than it says is an error.
    """
    text = spark.read.option("lineSep", _VERSION).schema("value string").text(path)
    record = text.where("value != ''")
    head = F.substring_index("value", _END, 1)
    record = record.select(F.concat(F.lit("\r\n"), head, F.lit("\r\n")).alias("head"), F.expr("substring(cast(value as binary), octet_length(substring_index(value, '\r\n\r\n', 1)) + 5)").alias("rest"))

    def field(name: str, source: str = "head") -> Column:
        found = F.regexp_extract(source, f"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
        return F.when(found != "", found)

    length = field("Content-Length").cast("int")
    cut = F.when(F.octet_length("rest") >= length, F.substring(F.col("rest"), F.lit(1), length)).otherwise(F.raise_error(F.concat(F.lit("shorter than it says: record "), field("WARC-Record-ID"))))
    record = record.withColumn("block", cut)
    # The answer's own header ends at the first empty line.
    answer = record.withColumn("answer", F.substring_index(F.decode("block", "ISO-8859-1"), _END, 1))
    answer = answer.withColumns({"answer": F.concat(F.lit("\r\n"), "answer", F.lit("\r\n")), "body": F.expr("substring(block, length(answer) + 5)")})
    revisit = F.lower(field("WARC-Type")) == "revisit"
    payload = F.when(~revisit, F.when(F.lower(field("Content-Transfer-Encoding", "answer")) == "base64", F.unbase64(F.col("body").cast("string"))).otherwise(F.col("body")))
    return answer.select(
        field("WARC-Record-ID").alias("record_id"), field("WARC-Target-URI").alias("url"), field("WARC-Date").cast("timestamp").alias("captured_at"), F.lower(field("WARC-Type")).alias("record_type"),
        field("WARC-Refers-To").alias("refers_to"), F.regexp_replace(field("WARC-Payload-Digest"), "^[^:]*:", "").alias("digest"), field("Content-Length", "answer").cast("long").alias("size"), payload.alias("payload"),
    ).select("record_id", "url", "captured_at", "record_type", "refers_to", F.when(F.col("payload").isNull(), F.col("digest")).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"), F.coalesce(F.octet_length("payload").cast("long"), "size").alias("payload_bytes"), "payload")


def merged(runs: list[list]) -> Iterator[tuple[int, int]]:
    """The places (run, position) of the items of sorted runs in their common order, by a loser tree; of equal items the earlier run's comes first.

    Each inner node holds the run that lost there, so an item costs one comparison for each level.
    """
    k = len(runs)
    at = [0] * k

    def before(a: int, b: int) -> bool:
        """Whether run a's next item comes before run b's; a run at its end comes last."""
        if a < 0 or b < 0:
            return b < 0
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        x, y = runs[a][at[a]], runs[b][at[b]]
        return x < y or (x == y and a < b)

    winners = [-1] * k + list(range(k))
    losers = [-1] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if k else -1
    while best >= 0 and at[best] < len(runs[best]):
        yield best, at[best]
        at[best] += 1
        node = (best + k) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _runs(bounds: list[str]):
    """Sorted runs, cut at the bounds: a row for each piece, with its captures packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pieces() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).sort_by("key").combine_chunks()
            keys = table.column("key").to_pylist()
            cuts = [0, *(bisect.bisect_left(keys, b) for b in bounds), len(keys)]
            parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
            packed = []
            for _, a, b in parts:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema) as out:
                    out.write_table(table.slice(a, b - a))
                packed.append(sink.getvalue().to_pybytes())
            return pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()), pa.array(packed, pa.binary())], names=["part", "piece"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= _RUN_ROWS:
                yield pieces()
                held = []
        if sum(b.num_rows for b in held):
            yield pieces()

    return run


def _merge(pieces: pa.Table) -> pa.Table:
    tables = [pa.ipc.open_stream(p).read_all() for p in pieces.column("piece").to_pylist()]
    starts = [0]
    for t in tables:
        starts.append(starts[-1] + t.num_rows)
    order = [starts[run] + i for run, i in merged([t.column("key").to_pylist() for t in tables])]
    out = pa.concat_tables(tables).take(pa.array(order, pa.int64())).drop_columns(["key"])
    part = pieces.column("part")[0].as_py()
    return out.append_column("part", pa.array([part] * len(order), pa.int32())).append_column("place", pa.array(range(len(order)), pa.int64()))


def capture_index(records: DataFrame) -> DataFrame:
    """All captures in the order of their URL key, time and record id, given by ``part`` and ``place``.

    ``records`` has at least ``record_id``, ``url`` and ``captured_at``, each of which may be null; all its columns return, so leave payloads out. Captures of one URL
    follow each other in time. An empty table gives no rows.
    """
    parts = [url_key(F.col("url")), F.coalesce(F.date_format("captured_at", "yyyyMMddHHmmssSSSSSS"), F.lit("")), F.coalesce("record_id", F.lit(""))]
    keyed = materialise(records.withColumn("key", F.concat_ws("\x01", *parts)), "captures")
    # As many bounds as make ranges of a size that one task merges in memory; keys are distinct where record ids are.
    ranges = keyed.count() // _RANGE_ROWS + 1
    sample = sorted(r.key for r in keyed.select("key").orderBy(F.xxhash64("key")).limit(_SAMPLE_ROWS if ranges > 1 else 0).collect())
    bounds = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    schema = keyed.drop("key").withColumns({"part": F.lit(0), "place": F.lit(0).cast("long")}).schema
    return keyed.mapInArrow(_runs(bounds), "part int, piece binary").groupBy("part").applyInArrow(_merge, schema)
