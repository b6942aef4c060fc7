"""Parse delivered text files into numbered lines with named columns.

Every file has its own header, and malformed lines must be reported with their line numbers.
Spark's CSV reader supports neither, so lines are split with native expressions.
The ``fault`` column records why a line could not be parsed; field values are validated downstream.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.sql import to_columns, literal
from stationcast.networks import EXPORT_MEASURES, EXPORT_STATION_HEADER, READING_HEADERS
from stationcast.operators.columns import evaluate_once
from stationcast.operators.lookup import attach_stats
from stationcast.operators.totals import with_exclusive_prefix_sum
from stationcast.session import create_small_df
from stationcast.sources.tables import find_table, read_table
from stationcast.storage import materialize

BYTE_ORDER_MARK = "\ufeff"
LINES_PER_CHUNK = 1024

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_STATUS_SQL = "CASE WHEN header_no IS NULL THEN 'empty' WHEN places IS NULL THEN 'bad_header' ELSE 'read' END AS status"

# Matches a CSV field: double-quoted (with quotes escaped by doubling), unquoted or empty.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'


@dataclass(frozen=True)
class Layout:
    """A file format defined by SQL builders: ``fields`` splits a line and ``places`` locates ``columns`` in a header.

    They evaluate to null for a malformed line or header. ``cell`` decodes a raw field into its value, and
    ``landmarks`` are substrings that every valid header contains.
    """

    name: str
    columns: tuple[str, ...]
    fields: Callable[[str], str]
    places: Callable[[str], str]
    landmarks: tuple[str, ...]
    cell: Callable[[str], str] = str


def _occurs_once(fields: str, name: str) -> str:
    return f"size({fields}) - size(array_remove({fields}, {literal(name)})) = 1"


def _field_index(fields: str, name: str) -> str:
    return f"INT(array_position({fields}, {literal(name)}) - 1)"


def _semicolon_fields(line: str) -> str:
    return f"split({line}, ';')"


def _export_column_indices(header: str) -> str:
    station_index = _field_index(header, EXPORT_STATION_HEADER)
    last_index = len(EXPORT_MEASURES) + 1
    is_valid = f"size({header}) = {last_index + 1} AND {_occurs_once(header, EXPORT_STATION_HEADER)}"
    return f"IF({is_valid}, array({station_index}) || array_remove(sequence(0, {last_index}), {station_index}), NULL)"


def _comma_fields(line: str) -> str:
    return rf"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                     WHEN {line} || ',' RLIKE r'^(?:(?:{_CSV_FIELD_PATTERN}),)++\z'
                     THEN regexp_extract_all({line} || ',', r'({_CSV_FIELD_PATTERN}),') END"""


def _unquote(field: str) -> str:
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _reading_column_indices(header: str) -> str:
    is_valid = " AND ".join(
        _occurs_once(header, name) for name in READING_HEADERS.values()
    )
    return f"IF({is_valid}, array({', '.join(_field_index(header, name) for name in READING_HEADERS.values())}), NULL)"


WIDE = Layout(
    "wide",
    ("station", "time_text", *EXPORT_MEASURES),
    _semicolon_fields,
    _export_column_indices,
    (EXPORT_STATION_HEADER,),
)
LONG = Layout(
    "long",
    tuple(READING_HEADERS),
    _comma_fields,
    _reading_column_indices,
    (*READING_HEADERS.values(),),
    _unquote,
)


def _parse_header(files: DataFrame, layout: Layout) -> DataFrame:
    """Replace the ``header`` line with its field count and the indices of the layout's columns."""
    header_names = F.expr(
        f"transform({layout.fields('header')}, field -> {layout.cell('field')})"
    )
    return evaluate_once(files, "names", header_names).selectExpr(
        "* EXCEPT (header, names)",
        "size(names) AS n_fields",
        f"{layout.places('names')} AS places",
    )


def _split_cells(lines: DataFrame, layout: Layout) -> DataFrame:
    # A higher-order function over the fields would disable whole-stage codegen for all per-line processing.
    return evaluate_once(lines, "fields", F.expr(layout.fields("line"))).selectExpr(
        "* EXCEPT (fields, n_fields, places)",
        *(
            layout.cell(f"get(fields, places[{i}])") + f" AS {column}"
            for i, column in enumerate(layout.columns)
        ),
        """CASE WHEN places IS NULL THEN 'bad_header'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN size(fields) <> n_fields THEN 'field_count' END AS fault""",
    )


def read_deliveries(
    spark: SparkSession, source: str, layout: Layout | None = None
) -> DataFrame:
    """Read the ``delivered_files`` table, or load a folder's files into the same schema.

    ``file_id`` is a hash of the path and content, so a modified file counts as a new delivery.
    ``received_at`` is the file's modification time, or null for an empty file. Without a ``layout``,
    a file is inferred to be wide if its first non-blank line contains a semicolon. Each file is
    loaded as one row, so use :func:`read_text_lines` for files larger than a few tens of megabytes.
    """
    if find_table(spark, source, "delivered_files"):
        return read_table(spark, source, "delivered_files")
    files = spark.read.format("binaryFile").load(source, recursiveFileLookup=True)
    # Spark lists zero-byte files, but its readers skip them.
    all_paths = create_small_df(
        spark,
        [(unquote(uri).replace(":///", ":/", 1),) for uri in files.inputFiles()],
        "path string",
    )
    empty_files = all_paths.join(files.select("path"), "path", "left_anti").withColumn(
        "content", F.lit(b"")
    )
    inferred_layout = rf"IF(STRING(content) RLIKE r'^{BYTE_ORDER_MARK}?\s*+[^\n;]*+;', 'wide', 'long')"
    return files.unionByName(empty_files, allowMissingColumns=True).selectExpr(
        "xxhash64(path, content) AS file_id",
        "path AS file_name",
        f"{inferred_layout if layout is None else literal(layout.name)} AS layout",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS received_at",
        "STRING(content) AS file_text",
    )


def _parse_delivery_headers(deliveries: DataFrame, layout: Layout) -> DataFrame:
    text = f"IF(startswith(file_text, '{BYTE_ORDER_MARK}'), substr(file_text, 2), file_text)"
    matching_deliveries = deliveries.filter(f"layout = {literal(layout.name)}")
    files = (
        evaluate_once(
            matching_deliveries,
            "lines",
            F.expr(rf"split(replace({text}, '\r\n', '\n'), '\n')"),
        )
        .selectExpr("* EXCEPT (file_text)", "get(array_remove(lines, ''), 0) AS header")
        .selectExpr("*", "array_position(lines, header) AS header_no")
    )
    return _parse_header(files, layout)


def delivery_status(deliveries: DataFrame, layout: Layout) -> DataFrame:
    """Return the ``status`` (empty, bad_header or read) of each delivery with the given layout."""
    return _parse_delivery_headers(deliveries, layout).selectExpr(
        "file_id", _STATUS_SQL
    )


def delivery_lines(
    deliveries: DataFrame, layout: Layout, with_status: bool = False
) -> DataFrame:
    """Parse the data lines of all deliveries with the given layout, repartitioning large files across tasks.

    ``with_status`` adds the file's ``status`` to each line, plus one row per file with a null ``line``.
    """
    lines_expr, status_cols = (
        ("array(STRING(NULL)) || coalesce(lines, array())", [_STATUS_SQL])
        if with_status
        else ("lines", [])
    )
    lines = (
        _parse_delivery_headers(deliveries, layout)
        .selectExpr("*", f"posexplode({lines_expr}) AS (place, line)")
        .withColumn("line_no", F.col("place") + (0 if with_status else 1))
        .filter("line IS NULL OR line <> '' AND line_no > header_no")
        .selectExpr(
            "file_id",
            "received_at",
            "line_no",
            "line",
            "n_fields",
            "places",
            *status_cols,
        )
        .repartition("file_id", F.expr(f"line_no DIV {LINES_PER_CHUNK}"))
    )
    return _split_cells(lines, layout)


def _summarize_splits(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return each input split's line count and first non-empty line (position only, unless it could be a header)."""
    # Aggregating a string would force a sort-based aggregation of all lines, so group by the few header candidates.
    is_header_candidate = " AND ".join(
        f"contains(line, {literal(name)})" for name in layout.landmarks
    )
    partial_stats = lines.groupBy(
        "file_name",
        "block",
        F.expr(f"IF({is_header_candidate}, line, '')").alias("text"),
    ).agg(
        *to_columns(
            "count(*) AS size",
            "min(serial) AS first_serial",
            "min(serial) FILTER (WHERE line <> '') AS opening",
        )
    )
    agg_exprs = [
        "sum(size) AS size",
        "min(first_serial) AS first_serial",
        "min(opening) AS opening",
    ]
    return partial_stats.groupBy("file_name", "block").agg(
        *to_columns(*agg_exprs, "min_by(text, opening) AS opening_line")
    )


def read_text_lines(
    spark: SparkSession, paths: str | Sequence[str], layout: Layout
) -> DataFrame:
    """Read the data lines of UTF-8 files of any size, processing input splits in parallel.

    ``line_no`` numbers lines within a file and ``line_id`` across all files in path order. An initial
    scan materializes only the line count and first line of each split, never the full text.
    """
    # The default depends on the number of executors, so pin it to give both scans the same input splits.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    text = spark.read.text(
        paths if isinstance(paths, str) else list(paths),
        lineSep="\n",
        recursiveFileLookup=True,
    )
    raw = text.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )
    split_stats = materialize(_summarize_splits(raw, layout))
    split_offsets = (
        with_exclusive_prefix_sum(split_stats, [], ["file_name", "block"], "size")
        .selectExpr(
            "*",
            "before - min(before) OVER (PARTITION BY file_name) - first_serial + 1 AS to_line_no",
            "before - first_serial + 1 AS to_line_id",
        )
        .selectExpr(
            "* EXCEPT (before, opening, opening_line)",
            "min(opening + to_line_no) OVER (PARTITION BY file_name) AS header_no",
            "min_by(opening_line, opening + to_line_no) OVER (PARTITION BY file_name) AS header",
        )
    )
    line_no = """IF(serial - first_serial BETWEEN 0 AND size - 1, serial + to_line_no,
                    raise_error(file_name || ' or the size of splits changed while it was read')) AS line_no"""
    lines = (
        attach_stats(
            raw,
            _parse_header(split_offsets, layout),
            ["file_name", "block"],
            F.expr("serial DIV 1000000"),
        )
        .selectExpr("*", "serial + to_line_id AS line_id", line_no)
        .filter("line_no > coalesce(header_no, 0) AND line <> ''")
        .select("line_id", "file_name", "line_no", "line", "n_fields", "places")
    )
    return _split_cells(lines, layout)
