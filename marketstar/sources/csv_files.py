"""Read untrusted CSV files, reassembling multiline records and matching columns by header.

Files are read as text lines so that large files can be split across tasks. Most multiline records
are merged within their file block; see `line_breaks`. The rest depend on whether a block starts
inside a quoted field, which depends on all preceding blocks. Each block computes a state
transition (its final quote state for either initial state), and a parallel prefix scan over the
transitions gives every block its actual initial state. Only the lines of these remaining records
are shuffled. An unclosed quote invalidates only its own line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstar.operators.lookup import lookup_join
from marketstar.operators.ordered import sort_and_index, with_running_sum
from marketstar.operators.scan import prefix_scan
from marketstar.schema import RecordType
from marketstar.scratch import materialize
from marketstar.sources.line_breaks import merge_lines_within_blocks

IN_WIRE_ORDER = "in_wire_order"

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
_ENDS_INSIDE_QUOTES_PATTERN = rf'^(?:{FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_CLOSES_QUOTES_PATTERN = rf'^{_QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z'


@dataclass(frozen=True)
class CsvReadResult:
    """The `records` from files with a valid header, and the files `refused` for an invalid one.

    Each record has `topic`, `path`, `line_id`, its starting `line_no` and its `line_text`.
    `IN_WIRE_ORDER` holds the record projected to the wire fields in schema order, or null if its
    fields don't match the header. If the header already matches the wire schema exactly, the
    record is passed through for the decoder to validate. Each refused file lists its `missing`
    and `repeated` fields.
    """

    records: DataFrame
    refused: DataFrame


def read_records(
    spark: SparkSession, files: Mapping[RecordType, Sequence[str]]
) -> CsvReadResult:
    """Read the files and directories for each record type, ignoring unknown columns."""
    scans = {
        kind: spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
        for kind, paths in files.items()
    }
    scans_with_topic = (
        scan.selectExpr(f"'{kind.topic}' AS topic", "value AS line_text", "_metadata")
        for kind, scan in scans.items()
    )
    lines = merge_lines_within_blocks(
        _with_quote_flags(
            _with_file_metadata(reduce(DataFrame.union, scans_with_topic))
        )
    )
    records = _merge_multiline_records(*_number_lines_by_block(lines, "line_id"))
    record_text = strip_carriage_return(F.col("line_text"))

    expected_names = F.coalesce(
        *(
            F.when(F.col("topic") == k.topic, F.lit([f.wire for f in k.fields]))
            for k in files
        )
    )
    header_names = F.transform(
        _split_fields(record_text), lambda name: F.regexp_replace(name, '^"|"$', "")
    )
    # An empty file has no header line, so all of its fields are reported as missing.
    input_files = reduce(
        DataFrame.union, (_list_input_files(scan, kind) for kind, scan in scans.items())
    )
    headers = materialize(
        input_files.join(records.where("line_no = 1"), ["topic", "path"], "full")
        .select(
            "topic",
            "path",
            expected_names.alias("wanted"),
            F.coalesce(header_names, F.array()).alias("names"),
        )
        .selectExpr(
            "topic",
            "path",
            "size(names) AS width",
            "transform(wanted, name -> int(array_position(names, name))) AS places",
            "array_except(wanted, names) AS missing",
            "filter(wanted, name -> size(filter(names, other -> other = name)) > 1) AS repeated",
        )
    )
    is_valid_header = "size(missing) + size(repeated) = 0"
    is_exact_match = F.expr("places = sequence(1, width)").alias("as_it_is")
    layouts = headers.where(is_valid_header).select(
        "topic", "path", "width", "places", is_exact_match
    )
    reorder_expr = (
        "array_join(transform(places, place -> element_at(fields, place)), ',')"
    )
    in_wire_order = F.when(F.col("as_it_is"), record_text).when(
        F.expr("array_size(fields) = width"), F.expr(reorder_expr)
    )
    aligned_records = (
        lookup_join(records, layouts, ["topic", "path"], "inner")
        .withColumn("fields", F.when(~F.col("as_it_is"), _split_fields(record_text)))
        .withColumn(IN_WIRE_ORDER, in_wire_order)
    )
    return CsvReadResult(
        aligned_records.select(
            "topic", "path", "line_id", "line_no", "line_text", IN_WIRE_ORDER
        ),
        headers.where(f"NOT {is_valid_header}").select(
            "topic", "path", "missing", "repeated"
        ),
    )


def with_line_numbers(scan: DataFrame, name: str) -> DataFrame:
    """Add each row's `path`, its `line_no` in that file, and a global line number as `name`.

    Avoids sorting the rows by running a prefix scan over the row count of each file block.
    """
    return _number_lines_by_block(
        _with_file_metadata(scan).withColumn("_lines", F.lit(1)), name
    )[0].drop("block")


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _split_fields(record: Column) -> Column:
    """Split a record into raw fields, keeping quotes. Return null if the record is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(
        record.rlike(rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"), raw_fields
    )


def _normalize_uri(path: str) -> Column:
    """Normalize `scheme:///` to `scheme:/`, since Spark uses both for URIs without a host."""
    return F.regexp_replace(path, "^([^:/]+):///", "$1:/").alias("path")


def _list_input_files(scan: DataFrame, kind: RecordType) -> DataFrame:
    paths = F.explode(F.split(F.lit("\n".join(scan.inputFiles())), "\n")).alias(
        "listed"
    )
    listing = scan.sparkSession.range(0, 1, 1, 1).select(paths).where("listed <> ''")
    return listing.select(
        F.lit(kind.topic).alias("topic"), _normalize_uri("listed")
    ).distinct()


def _with_file_metadata(scan: DataFrame) -> DataFrame:
    return scan.withColumns(
        {
            "path": F.col("_metadata.file_path"),
            "_start": F.col("_metadata.file_block_start"),
            "_length": F.col("_metadata.file_block_length"),
            "_size": F.col("_metadata.file_size"),
            "_row": F.monotonically_increasing_id(),
        }
    ).drop("_metadata")


def _with_quote_flags(lines: DataFrame) -> DataFrame:
    """Flag whether each line `opens` or `closes` a quoted field; null for an even quote count."""
    text = F.col("line_text")
    has_odd_quotes = F.col("_quotes") % 2 == 1
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    return (
        lines.withColumn("_quotes", quote_count)
        .withColumn(
            "opens", F.when(has_odd_quotes, text.rlike(_ENDS_INSIDE_QUOTES_PATTERN))
        )
        .withColumn(
            "closes", F.when(has_odd_quotes, text.rlike(_CLOSES_QUOTES_PATTERN))
        )
        .drop("_quotes")
    )


def _number_lines_by_block(placed: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Number rows as in `with_line_numbers`, and add each row's `block` index within its file.

    Return the numbered rows and the highest block index. Each row spans `_lines` line numbers.
    """
    placed = materialize(placed.withColumn("path", _normalize_uri("path")))
    by_block = placed.groupBy("path", "_start", "_length", "_size")
    blocks = materialize(
        by_block.agg(F.min("_row").alias("first"), F.sum("_lines").alias("value"))
    )
    min_block_length = F.expr(
        "coalesce(min(_length) FILTER (WHERE _start + _length < _size), 1)"
    )
    block_size, last_start = blocks.agg(
        min_block_length, F.coalesce(F.max("_start"), F.lit(0))
    ).first()
    blocks = blocks.withColumn("block", F.expr(f"_start DIV {block_size}"))
    last_block = last_start // block_size

    block_prefix_sums = prefix_scan(
        blocks, "path", "block", lambda a, b: a + b, F.expr("0L"), last_block
    )
    file_line_counts = sort_and_index(
        blocks.groupBy("path").agg(F.sum("value").alias("lines")), "path"
    )
    offsets = block_prefix_sums.join(
        with_running_sum(file_line_counts, "lines", "through"), "path"
    ).selectExpr(
        "path",
        "_start",
        "block",
        "before + 1 - first AS line_no",
        f"before + 1 - first + through - lines AS {name}",
    )
    numbered = lookup_join(placed, materialize(offsets), ["path", "_start"], "inner")
    line_number_cols = {
        column: F.col(column) + F.col("_row") for column in (name, "line_no")
    }
    numbered = numbered.withColumns(line_number_cols).drop(
        "_start", "_length", "_size", "_row", "_lines"
    )
    return numbered, last_block


def _merge_multiline_records(lines: DataFrame, last_block: int) -> DataFrame:
    """Merge the lines of each remaining multiline record into one row.

    A record spans from a line that ends inside quotes to the next line with an odd quote count,
    provided that line closes the quoted field.
    """
    odd_quote_lines = materialize(_scan_odd_quote_lines(lines))
    block_transitions = odd_quote_lines.groupBy("path", "block").agg(
        F.max_by("through", "line_id").alias("value")
    )
    block_prefixes = prefix_scan(
        block_transitions,
        "path",
        "block",
        _compose_transitions,
        _identity_transition(),
        last_block,
    )
    line_prefix = _compose_transitions(F.col("before"), F.col("before_in_block"))
    closing_lines = lookup_join(
        odd_quote_lines.where("closes"),
        materialize(block_prefixes.drop("value")),
        ["path", "block"],
    )
    record_line_ids = materialize(
        closing_lines.where(line_prefix.if_outside)
        .withColumn("start", line_prefix.last_line)
        .selectExpr("start", "explode(sequence(start, line_id)) AS line_id")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line_text")))
    merged_records = materialize(
        lines.join(record_line_ids, "line_id")
        .groupBy("topic", "path", F.col("start").alias("line_id"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines.line_text, "\n").alias("line_text"),
        )
    )
    other_records = lines.drop("block", "opens", "closes").join(
        record_line_ids, "line_id", "left_anti"
    )
    return other_records.unionByName(merged_records)


def _scan_odd_quote_lines(lines: DataFrame) -> DataFrame:
    """Return unresolved lines with an odd quote count, with their cumulative state transitions.

    Both transitions start at the beginning of the block: `before_in_block` excludes the line and
    `through` includes it. A line that could both open and close a field toggles the quote state.
    Any other line resets the state: to inside quotes if it opens a field, otherwise to outside.
    """
    block_window = Window.partitionBy("path", "block").orderBy("line_id")
    opens = F.col("opens")
    closes = F.col("closes")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(~(opens & closes), opens != flipped), ignorenulls=True
    ).over(block_window)
    end_states = (
        F.coalesce("settled", F.lit(starts_inside)) != flipped
        for starts_inside in (False, True)
    )
    return (
        lines.where(opens.isNotNull())
        .withColumn("flipped", F.count_if(opens & closes).over(block_window) % 2 == 1)
        .withColumn("settled", last_reset)
        .withColumn("through", _quote_transition(*end_states, F.col("line_id")))
        .withColumn(
            "before_in_block",
            F.coalesce(F.lag("through").over(block_window), _identity_transition()),
        )
        .select("path", "block", "line_id", "closes", "before_in_block", "through")
    )


def _quote_transition(
    if_outside: Column, if_inside: Column, last_line: Column
) -> Column:
    """Build a struct describing the quote state transition over a range of lines.

    `if_outside` and `if_inside` indicate whether the range ends inside quotes for each initial
    state. `last_line` is the id of its last line with an odd quote count.
    """
    fields = {"if_outside": if_outside, "if_inside": if_inside, "last_line": last_line}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _identity_transition() -> Column:
    return _quote_transition(F.lit(False), F.lit(True), F.lit(None).cast("long"))


def _compose_transitions(first: Column, second: Column) -> Column:
    end_states = (
        F.when(is_inside, second.if_inside).otherwise(second.if_outside)
        for is_inside in (first.if_outside, first.if_inside)
    )
    return _quote_transition(*end_states, F.coalesce(second.last_line, first.last_line))
