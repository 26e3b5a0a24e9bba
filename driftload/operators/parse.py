"""Data-member operators: decoding, headers, line statistics and record parsing.

``dump_lines`` holds every data member as physical lines. Statistics per member
are plain aggregations (partial aggregation keeps a huge member cheap). Record
parsing needs the lines of a member in order, because a quoted field may span
lines; it runs as a chunked three-level scan (see ``driftload.operators.scan``)
so that one enormous member is still spread over many bounded tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.functions.text import (
    LATIN1_BOM,
    DumpFormat,
    RecordPatterns,
    decode_text,
    header_names,
    normalise_line,
    record_fields,
)
from driftload.operators import scan
from driftload.operators.archives import with_app
from driftload.session import bounded_broadcast, materialise
from driftload.sources.landing import Landing


@dataclass(frozen=True)
class ScanLayout:
    """How ordered lines are cut into bounded groups for the record scan.

    ``chunk_lines`` line numbers make one chunk (one task group of lines) and
    ``chunks_per_block`` chunks one block (one task group of chunk summaries).
    A member of up to chunk_lines * chunks_per_block * (blocks one task can
    hold) lines is parsed without any group exceeding those bounds.
    """

    chunk_lines: int = 1 << 18
    chunks_per_block: int = 1 << 10


def text_decode(landing: Landing, fmt: DumpFormat = DumpFormat()) -> DataFrame:
    """Every raw line decoded, with a final CR dropped and other CRs as LFs."""
    return landing.lines.select(
        "archive_id", "member", "line_no", normalise_line(decode_text(F.col("raw"), fmt)).alias("text")
    )


def _per_format(landing: Landing, fmt: DumpFormat, fields: tuple, step) -> list:
    """Run a step for the lines of each distinct dump format; `fmt` is that of stores without formats."""
    if landing.formats is None:
        return [step(landing, fmt)]
    lines = with_app(landing.lines, landing)
    return [step(landing.replace(lines=lines.filter(apps), formats=None), f) for f, apps in landing.formats.distinct(*fields)]


def member_headers(landing: Landing, fmt: DumpFormat = DumpFormat()) -> DataFrame:
    """Every data member's header line and column names, each in its application's format."""
    return reduce(DataFrame.unionByName, _per_format(landing, fmt, ("separator", "quote", "encoding"), _headers))


def _headers(landing: Landing, fmt: DumpFormat) -> DataFrame:
    """Every data member's header line (lowest line number) and its column names.

    The first line number of each member is found without reading any text, and only
    those lines' texts are then aggregated: choosing among all lines by their text
    would sort every task's share of the store. The result has one small row per
    member and serves both the header checks and the record scan.
    """
    first = landing.lines.groupBy("archive_id", "member").agg(F.min("line_no").alias("first_line_no"))
    first = materialise(first.select(F.col("archive_id").alias("of_archive"), F.col("member").alias("of_member"), "first_line_no"))
    is_first = (
        F.col("archive_id").eqNullSafe(F.col("of_archive"))
        & F.col("member").eqNullSafe(F.col("of_member"))
        & F.col("line_no").eqNullSafe(F.col("first_line_no"))
    )
    return landing.lines.join(bounded_broadcast(first), is_first, "left_semi").groupBy("archive_id", "member").agg(
        F.min("line_no").alias("header_line_no"),
        header_names(decode_text(F.min_by("raw", "line_no"), fmt), fmt).alias("columns"),
    )


def header_scan(landing: Landing, fmt: DumpFormat = DumpFormat()) -> DataFrame:
    """Ordered, normalised column names of every data member's header."""
    return member_headers(landing, fmt).select("archive_id", "member", "columns")


def dump_scan(landing: Landing) -> DataFrame:
    """Physical lines and bytes (line feeds included) of every data member."""
    return landing.lines.groupBy("archive_id", "member").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.length("raw") + 1).cast("bigint").alias("bytes"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def encoding_anomalies(landing: Landing) -> DataFrame:
    """Line-ending, byte-order-mark, non-ASCII and blank-line counts per member."""
    text = F.decode(F.col("raw"), "ISO-8859-1")
    return landing.lines.groupBy("archive_id", "member").agg(
        F.count_if(text.endswith("\r")).alias("crlf_lines"),
        F.min_by(text.startswith(LATIN1_BOM), F.col("line_no")).alias("bom"),
        F.count_if(text.rlike("[\\x{80}-\\x{FF}]")).alias("non_ascii_lines"),
        F.count_if((text == "") | (text == "\r")).alias("blank_lines"),
    )


@dataclass(frozen=True)
class ParsedMembers:
    """Result of parsing data members.

    ``records``: archive_id, member, record_no, fields -- one row per record of
    every member that parses. ``status``: archive_id, member, parses, records --
    one row per data member that has lines.
    """

    records: DataFrame
    status: DataFrame


def _chunk_of(line_no, size: int):
    return ((line_no - F.pmod(line_no, F.lit(size))) / F.lit(size)).cast("bigint")


def parse_members(
    landing: Landing,
    fmt: DumpFormat = DumpFormat(),
    layout: ScanLayout = ScanLayout(),
    headers: DataFrame | None = None,
) -> ParsedMembers:
    """Split every data member into records and fields, with one plan for each distinct dump format."""
    fields = ("separator", "quote", "null_token", "encoding")
    parsed = _per_format(landing, fmt, fields, lambda part, f: _parse_members(part, f, layout, headers))
    return ParsedMembers(
        records=reduce(DataFrame.unionByName, (x.records for x in parsed)),
        status=reduce(DataFrame.unionByName, (x.status for x in parsed)),
    )


def _parse_members(landing: Landing, fmt: DumpFormat, layout: ScanLayout, headers: DataFrame | None) -> ParsedMembers:
    """Split the data members of one format into records and fields.

    The header line is dropped, blank lines between records are skipped, and a
    member with an unterminated quote or text after a closing quote parses to
    nothing. Record numbers count the records of a member from 1.
    """
    pats = RecordPatterns(fmt)
    lines = landing.lines.select(
        "archive_id",
        "member",
        "line_no",
        _chunk_of(F.col("line_no"), layout.chunk_lines).alias("chunk"),
        normalise_line(decode_text(F.col("raw"), fmt)).alias("text"),
    )
    if headers is None:
        headers = materialise(_headers(landing, fmt))
    first_lines = headers.select(
        "archive_id", "member", "header_line_no", _chunk_of(F.col("header_line_no"), layout.chunk_lines).alias("chunk")
    )
    lines = lines.join(bounded_broadcast(first_lines), ["archive_id", "member", "chunk"], "left")

    # A physical line may hold line breaks once CRs are normalised; each piece is
    # its own line for the scan, ordered by (line_no, sub).
    pieces = F.when(F.col("text").contains("\n"), F.split("text", "\n")).otherwise(F.array("text"))
    q = fmt.quote
    has_quote = F.col("text").contains(q)
    from_outside = (
        F.when(~has_quote, 0)
        .when(F.col("text").rlike(pats.outside_to_outside), 0)
        .when(F.col("text").rlike(pats.outside_to_inside), 1)
        .otherwise(2)
    )
    from_inside = (
        F.when(~has_quote, 1)
        .when(F.col("text").rlike(pats.inside_to_inside), 1)
        .when(F.col("text").rlike(pats.inside_to_outside), 0)
        .when(F.col("text").rlike(pats.inside_to_reopened), 1)
        .otherwise(2)
    )
    is_header = F.coalesce(F.col("line_no") == F.col("header_line_no"), F.lit(False))
    elements = (
        lines.select(
            "archive_id", "member", "chunk", "line_no", is_header.alias("is_header"), F.posexplode(pieces).alias("sub", "text")
        )
        .select(
            "archive_id",
            "member",
            "chunk",
            "line_no",
            F.col("sub").cast("int").alias("sub"),
            "text",
            F.when(F.col("is_header"), 0).otherwise(from_outside).cast("int").alias("fo"),
            F.when(F.col("is_header"), 1).otherwise(from_inside).cast("int").alias("fq"),
            F.when(F.col("is_header") | (F.col("text") == ""), 0).otherwise(1).cast("bigint").alias("starts"),
        )
    )
    summary_schema = (
        "archive_id bigint, member string, chunk bigint, exit_0 int, exit_1 int, count_0 bigint, count_1 bigint"
    )
    chunks = (
        elements.select("archive_id", "member", "chunk", "line_no", "sub", "fo", "fq", "starts")
        .groupBy("archive_id", "member", "chunk")
        .applyInArrow(scan.summarise_chunk, summary_schema)
        .withColumn("block", F.floor(F.col("chunk") / F.lit(layout.chunks_per_block)).cast("bigint"))
    )
    chunk_schema = (
        "archive_id bigint, member string, block bigint, chunk bigint, entered_0 int, entered_1 int, "
        "before_0 bigint, before_1 bigint, exit_0 int, exit_1 int, count_0 bigint, count_1 bigint"
    )
    chunk_scan = chunks.groupBy("archive_id", "member", "block").applyInArrow(scan.scan_chunks, chunk_schema)
    blocks = chunk_scan.groupBy("archive_id", "member", "block").agg(
        F.max("exit_0").alias("exit_0"),
        F.max("exit_1").alias("exit_1"),
        F.max("count_0").alias("count_0"),
        F.max("count_1").alias("count_1"),
    )
    block_schema = (
        "archive_id bigint, member string, block bigint, block_entered int, block_before bigint, "
        "final_state int, records bigint"
    )
    block_scan = blocks.groupBy("archive_id", "member").applyInArrow(scan.scan_blocks, block_schema)
    be = F.col("block_entered")
    resolved = chunk_scan.join(block_scan, ["archive_id", "member", "block"]).select(
        "archive_id",
        "member",
        "chunk",
        (F.col("final_state") == scan.OUTSIDE).alias("parses"),
        "records",
        F.when(be == 0, F.col("entered_0")).when(be == 1, F.col("entered_1")).otherwise(2).alias("chunk_entered"),
        (F.col("block_before") + F.when(be == 0, F.col("before_0")).when(be == 1, F.col("before_1")).otherwise(0)).alias(
            "chunk_before"
        ),
    )
    # One row per chunk: small, and reused by the status and by the line pass.
    resolved = materialise(resolved)
    status = resolved.groupBy("archive_id", "member").agg(
        F.bool_and("parses").alias("parses"), F.max("records").alias("records")
    )
    status = status.select(
        "archive_id", "member", "parses", F.when(F.col("parses"), F.col("records")).alias("records")
    )
    entries = bounded_broadcast(
        resolved.filter("parses").select("archive_id", "member", "chunk", "chunk_entered", "chunk_before")
    )
    located_schema = (
        "archive_id bigint, member string, line_no bigint, sub int, text string, record_no bigint, single_line boolean"
    )
    in_record = (
        elements.join(entries, ["archive_id", "member", "chunk"])
        .groupBy("archive_id", "member", "chunk")
        .applyInArrow(scan.locate_records, located_schema)
    )
    single = in_record.filter("single_line").select("archive_id", "member", "record_no", "text")
    multi = (
        in_record.filter(~F.col("single_line"))
        .groupBy("archive_id", "member", "record_no")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "sub", "text"))).alias("parts"))
        .select("archive_id", "member", "record_no", F.array_join(F.col("parts.text"), "\n").alias("text"))
    )
    records = single.unionByName(multi).select(
        "archive_id", "member", "record_no", record_fields(F.col("text"), fmt).alias("fields")
    )
    return ParsedMembers(records=records, status=status)


def delimited_parse(landing: Landing, fmt: DumpFormat = DumpFormat(), layout: ScanLayout = ScanLayout()) -> DataFrame:
    """Every record of every data member that parses, fields in file order."""
    return parse_members(landing, fmt, layout).records


def null_token(landing: Landing, fmt: DumpFormat = DumpFormat(), layout: ScanLayout = ScanLayout()) -> DataFrame:
    """Per member with records: all fields, nulls, empty strings and literal NULL texts."""
    fields = F.col("fields")
    return (
        delimited_parse(landing, fmt, layout)
        .groupBy("archive_id", "member")
        .agg(
            F.sum(F.size(fields)).cast("bigint").alias("fields"),
            F.sum(F.size(F.filter(fields, lambda x: x.isNull()))).cast("bigint").alias("nulls"),
            F.sum(F.size(F.filter(fields, lambda x: x == ""))).cast("bigint").alias("empties"),
            F.sum(F.size(F.filter(fields, lambda x: x == fmt.null_token))).cast("bigint").alias("null_texts"),
        )
    )


# Reference SQL (DuckDB dialect) over the landing tables, used by the tests.

DUMP_SCAN_SQL = """
SELECT archive_id, member, count(*) AS lines, CAST(sum(octet_length(raw) + 1) AS BIGINT) AS bytes,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM dump_lines GROUP BY archive_id, member
"""

ENCODING_ANOMALIES_SQL = """
SELECT archive_id, member,
       count(*) FILTER (WHERE right(hex(raw), 2) = '0D') AS crlf_lines,
       arg_min(starts_with(hex(raw), 'EFBBBF'), line_no) AS bom,
       count(*) FILTER (WHERE regexp_matches(hex(raw), '^(..)*?[89A-F].')) AS non_ascii_lines,
       count(*) FILTER (WHERE octet_length(raw) = 0 OR hex(raw) = '0D') AS blank_lines
FROM dump_lines GROUP BY archive_id, member
"""
