"""Read a folder of CSV files into a DataFrame of numbered lines.

Files are read as plain text so that large files can be split across tasks. Multiline records,
which contain line breaks inside quoted fields, are then reassembled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.filesystem import Folder
from pitchledger.functions.aggregates import named_columns
from pitchledger.functions.csv_syntax import (
    closes_quoted_field,
    opens_quoted_field,
    stays_in_quoted_field,
)
from pitchledger.functions.literals import literal
from pitchledger.operators.ordered import OrderedGroups
from pitchledger.operators.skew import fits_broadcast
from pitchledger.operators.sparse import KeyBloomFilter
from pitchledger.schema import CSV_LINES_SCHEMA
from pitchledger.sources.table_files import empty_frame
from pitchledger.workspace import materialize

# Bin size, in lines, for the range join of lines to spans. Binning supports spans of any length.
BLOCK_LINES = 256

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_csv_lines(
    spark: SparkSession, location: str, subfolders: Sequence[str] | None = None
) -> DataFrame:
    """Recursively read the lines of all ``*.csv`` files in ``location`` or the given subfolders.

    Columns: ``line_id`` (1-based line number within the file), ``folder`` (relative to
    ``location``), ``file_name`` and ``line_text`` (without its line ending).
    """
    root = Folder(spark, location)
    paths = [root.location]
    if subfolders is not None:
        paths = [root.path(name) for name in subfolders if root.exists(name)]
    if not paths:
        return empty_frame(spark, CSV_LINES_SCHEMA)

    text = spark.read.text(paths, pathGlobFilter="*.csv", **_TEXT_OPTIONS)
    return split_into_lines(_with_source_path(text, root))


def stream_csv_text(spark: SparkSession, location: str, file_name: str) -> DataFrame:
    """Stream files named ``file_name`` under ``location``. Each micro-batch contains whole files."""
    root = Folder(spark, location)
    text = spark.readStream.text(
        root.path("*"), pathGlobFilter=file_name, **_TEXT_OPTIONS
    )
    return _with_source_path(text, root)


def split_into_lines(text: DataFrame) -> DataFrame:
    """Convert an unmodified ``stream_csv_text`` micro-batch to the ``read_csv_lines`` format."""
    lines = _merge_multiline_records(_number_lines(text), are_few=fits_broadcast(text))
    return lines.selectExpr(
        "line_id",
        "substr(file, 1, length(file) - length(substring_index(file, '/', -1)) - 1) AS folder",
        "substring_index(file, '/', -1) AS file_name",
        f"{_without_carriage_return('text')} AS line_text",
    )


def _with_source_path(text: DataFrame, root: Folder) -> DataFrame:
    """Add each line's file path relative to ``root``, file size and input split offset.

    Batch and streaming reads format URIs differently, so the scheme and authority are stripped.
    """
    uris = (
        "url_decode(replace(_metadata.file_path, '+', '%2B'))",
        literal(root.path("")),
    )
    path, prefix = (f"regexp_replace({uri}, '^[^/]*(//[^/]*)?', '')" for uri in uris)
    return text.selectExpr(
        f"substr({path}, length({prefix}) + 1) AS file",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS split_start",
        "value AS text",
    )


def _number_lines(text: DataFrame) -> DataFrame:
    """Number each file's lines using per-split line counts, without shuffling the lines.

    A trailing carriage return is later stripped from every line. A final line with no line feed
    gets an extra one here, so that a carriage return in its data is preserved.
    """
    position_exprs = (
        "monotonically_increasing_id() AS scan_no",
        "octet_length(text) + 1 AS bytes",
    )
    scanned_df = materialize(text.selectExpr("*", *position_exprs), "csv-text")
    splits_df = scanned_df.groupBy("file", "file_bytes", "split_start").agg(
        *named_columns(
            last_scan_no="max(scan_no)", lines="count(*)", bytes="sum(bytes)"
        )
    )
    # Allow for a 3-byte byte order mark (BOM), which the reader strips.
    ends_with_newline = "file_bytes - sum(bytes) OVER (PARTITION BY file) IN (0, 3)"
    offsets_df = splits_df.selectExpr(
        "file",
        "split_start",
        "sum(lines) OVER (PARTITION BY file ORDER BY split_start) - last_scan_no AS offset",
        f"if({ends_with_newline}, NULL, sum(lines) OVER (PARTITION BY file)) AS unended_line",
    )
    numbered_df = scanned_df.join(
        materialize(offsets_df, "csv-splits"), ["file", "split_start"]
    )
    return numbered_df.selectExpr(
        "file",
        "scan_no + offset AS line_id",
        "if(scan_no + offset = unended_line, text || chr(13), text) AS text",
    )


def _merge_multiline_records(lines: DataFrame, are_few: bool) -> DataFrame:
    """Merge the lines of each well-formed multiline record into a single row.

    For large inputs (``are_few`` is false), a Bloom filter selects the lines that may be in a span,
    and these are merged once and materialized. The rest are not shuffled, even on repeated reads.
    """
    spans_df = materialize(_quoted_spans(lines), "csv-spans")
    if spans_df.isEmpty():
        return lines
    if are_few:
        return _assemble_records(lines, spans_df)
    bloom = KeyBloomFilter.of(_spanned_lines(spans_df))
    candidates_df = materialize(bloom.candidates(lines), "csv-spanned")
    return bloom.others(lines).union(
        materialize(_assemble_records(candidates_df, spans_df), "csv-joined")
    )


def _assemble_records(lines: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each valid span and pass the other lines through unchanged.

    ``lines`` must include every line covered by ``spans_df``.
    """
    record_spans_df = materialize(_valid_record_spans(lines, spans_df), "csv-records")
    sorted_texts = "sort_array(collect_list(struct(line_id, text))).text"
    grouped = _join_spans(lines, record_spans_df, "inner").groupBy("file", "first_line")
    single_line_df = _join_spans(lines, record_spans_df, "left_anti").select(
        *lines.columns
    )
    return single_line_df.union(
        grouped.agg(*named_columns(text=f"array_join({sorted_texts}, chr(10))"))
    )


def _quoted_spans(lines: DataFrame) -> DataFrame:
    """Find spans: line ranges from an unclosed quote to the line that may close it.

    Only a line with an odd number of quotes can open or close a span. It is paired with the next
    such line if the two are a valid opening and closing, so a stray quote invalidates only its own
    line rather than the rest of the file.
    """
    quote_count = "octet_length(text) - octet_length(replace(text, '\"'))"
    unbalanced_df = lines.filter(f"({quote_count}) % 2 = 1").selectExpr(
        "file",
        "line_id",
        f"{opens_quoted_field('text')} AS opens",
        f"{closes_quoted_field('text')} AS closes",
    )
    paired = OrderedGroups.of(
        materialize(unbalanced_df, "csv-quotes"), ["file"], ["line_id"]
    ).with_nearby(
        1,
        lambda window: {
            "last_line": F.lead(F.expr("if(closes, line_id, NULL)")).over(window)
        },
    )
    spans_df = paired.rows.filter("opens AND last_line IS NOT NULL")
    return spans_df.selectExpr("file", "line_id AS first_line", "last_line")


def _valid_record_spans(lines: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return the spans that a sequential CSV parser would read as single records.

    A span is invalid if an interior line has malformed quoting. A line like ``",x`` can end one span
    and start the next; in such a chain of overlapping spans, every other span is a record.
    """
    misquoted_df = lines.filter(
        f"contains(text, '\"') AND NOT {stays_in_quoted_field('text')}"
    )
    invalid_df = (
        _join_spans(misquoted_df.drop("text"), spans_df, "inner")
        .filter("line_id NOT IN (first_line, last_line)")
        .select("file", "first_line")
        .distinct()
    )
    valid_df = materialize(
        spans_df.join(invalid_df, invalid_df.columns, "left_anti"), "csv-spans"
    )
    with_chain_ids = (
        OrderedGroups.of(valid_df, ["file"], ["first_line"])
        .with_nearby(
            1, lambda window: {"previous_end": F.lag("last_line").over(window)}
        )
        .with_running_sums(chain="if(previous_end = first_line, 0, 1)")
    )
    chains = OrderedGroups.of(with_chain_ids.rows, ["file", "chain"], ["first_line"])
    numbered_df = chains.with_running_sums(span_no="1").rows
    return numbered_df.filter("span_no % 2 = 1").select(*spans_df.columns)


def _join_spans(lines: DataFrame, spans_df: DataFrame, how: str) -> DataFrame:
    """Range-join each line to the spans that contain it in the same file."""
    same_block = f"file = span_file AND line_id div {BLOCK_LINES} = block"
    in_span = "line_id >= first_line AND line_id <= last_line"
    return lines.join(
        _span_blocks(spans_df), F.expr(f"{same_block} AND {in_span}"), how
    )


def _spanned_lines(spans_df: DataFrame) -> DataFrame:
    """Explode spans, block by block, into the ``file`` and ``line_id`` of every line they cover."""
    start_expr = f"greatest(first_line, block * {BLOCK_LINES})"
    end_expr = f"least(last_line, (block + 1) * {BLOCK_LINES} - 1)"
    line_id_expr = f"explode(sequence({start_expr}, {end_expr})) AS line_id"
    return _span_blocks(spans_df).selectExpr("span_file AS file", line_id_expr)


def _span_blocks(spans_df: DataFrame) -> DataFrame:
    block_expr = (
        f"explode(sequence(first_line div {BLOCK_LINES}, last_line div {BLOCK_LINES}))"
    )
    return spans_df.selectExpr(
        "file AS span_file", "first_line", "last_line", f"{block_expr} AS block"
    )


def _without_carriage_return(text: str) -> str:
    return (
        f"if(endswith({text}, chr(13)), substr({text}, 1, length({text}) - 1), {text})"
    )
