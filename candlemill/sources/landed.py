"""Read and parse landed text files. Each holds one fetch of one ticker, as CSV with a header or as JSON Lines.

A file with any malformed record is skipped entirely, since no part of a truncated or corrupt response can be trusted.
Each file is parsed within its own row, so validation needs no regrouping and one bad file never affects another.
"""

import re
from collections.abc import Collection, Iterator
from datetime import date, datetime, time, timedelta
from urllib.parse import quote
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.dates import EXCHANGE_ZONE, to_local_date, is_in_dates
from candlemill.operators.ranking import with_position
from candlemill.schemas import NUMERIC_COLUMNS
from candlemill.session import create_literal_df, get_shuffle_partitions
from candlemill.storage.files import list_matching_names, qualify_path

CSV = "csv"
JSON = "json"

# The vendor's name for each column.
_SOURCE_FIELD_NAMES = {name: name.capitalize() for name in ("date", *NUMERIC_COLUMNS)}

_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_OPTIONAL_NUMBER_PATTERN = r"^([+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?)?\z"

_JSON_RECORD_DDL = ", ".join(
    f"{field} {'string' if name == 'date' else 'double'}"
    for name, field in _SOURCE_FIELD_NAMES.items()
)
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'bad'"


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read `<path>/<ticker>/<name>.<format>` files, one row per file. Folders may also be named `ticker=<ticker>`.

    A file's ID is its landing time in epoch milliseconds times a million, plus its rank by path among files from the
    same millisecond. IDs therefore increase in landing order and stay stable as other files are added or removed.
    """
    non_empty_files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).filter("length > 0")
    non_empty_files = non_empty_files.selectExpr(
        "path",
        "modificationTime AS landed_at",
        "make_valid_utf8(string(content)) AS body",
    )
    all_files = non_empty_files.unionByName(
        _list_empty_files(spark, path).withColumn("body", F.lit(""))
    )
    return with_position(all_files, ["landed_at"], ["path"]).selectExpr(
        "unix_millis(landed_at) * 1000000 + position AS file_id",
        r"regexp_extract(path, r'/(?:ticker=)?([^/]*)/[^/]*$') AS ticker",
        r"lower(regexp_extract(path, r'\.([^./]*)$')) AS file_format",
        "landed_at",
        "body",
        "path",
    )


def _list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` and `landed_at` of zero-byte files, which Spark's readers skip. Listing runs on executors."""
    root = qualify_path(spark, path)

    def scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", root), safe=":/@")
        )
        for batch in batches:
            entries = filesystem.get_file_info(
                [f"{base_path}/{name}" for name in batch["name"].to_pylist()]
            )
            for folder in (
                entry.path for entry in entries if entry.type == fs.FileType.Directory
            ):
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(folder, recursive=True)
                )
                empty_files = [
                    file for file in file_infos if file.is_file and file.size == 0
                ]
                relative_paths = pa.array(
                    [file.path.removeprefix(base_path) for file in empty_files],
                    pa.string(),
                )
                mtimes_ms = pa.array(
                    [file.mtime_ns // 10**6 for file in empty_files], pa.int64()
                )
                yield pa.record_batch({"name": relative_paths, "millis": mtimes_ms})

    folders = create_literal_df(
        spark,
        zip(list_matching_names(spark, f"{path}/*")),
        schemas.build_schema(name=schemas.STRING),
    )
    listed_files = folders.repartition(get_shuffle_partitions(spark)).mapInArrow(
        scan_folders, "name string, millis bigint"
    )
    visible_files = listed_files.filter("name NOT RLIKE '/[._]'")
    return visible_files.select(
        F.concat(F.lit(root), "name").alias("path"),
        F.timestamp_millis("millis").alias("landed_at"),
    )


def select_by_landing_date(
    files: DataFrame, run_dates: Collection[date] | None = None
) -> DataFrame:
    """Add `run_date`, the landing date in the exchange's time zone, and filter to `run_dates` if given."""
    dated_files = files.withColumn("run_date", to_local_date("landed_at"))
    if run_dates:
        # Unlike the `run_date` filter, this range predicate is pushed down to the scan.
        start, end = (
            datetime.combine(day, time(), ZoneInfo(EXCHANGE_ZONE))
            for day in (min(run_dates), max(run_dates))
        )
        dated_files = dated_files.filter(
            (F.col("landed_at") >= start)
            & (F.col("landed_at") < end + timedelta(days=1))
        )
    return (
        dated_files
        if run_dates is None
        else dated_files.filter(is_in_dates("run_date", run_dates))
    )


def _build_record_sql(
    is_well_formed: str, date_field: str, numeric_fields: list[str]
) -> str:
    """Build the SQL struct expression for a record. A null date marks the record as malformed."""
    date_sql = f"if({is_well_formed} AND {date_field} RLIKE r'{_DATE_PATTERN}', try_cast(left({date_field}, 10) AS date), NULL)"
    return f"struct({date_sql} AS date, {', '.join(f'{value} AS {name}' for name, value in zip(NUMERIC_COLUMNS, numeric_fields))})"


def _parse_csv_records() -> Column:
    date_field, *numeric_fields = (
        f"get(cells, positions[{index}])" for index in range(len(_SOURCE_FIELD_NAMES))
    )
    checks = [
        "size(cells) = size(header)",
        *(f"{field} RLIKE r'{_OPTIONAL_NUMBER_PATTERN}'" for field in numeric_fields),
    ]
    record_sql = _build_record_sql(
        " AND ".join(checks),
        date_field,
        [f"try_cast({field} AS double)" for field in numeric_fields],
    )
    return F.expr(
        f"transform(transform(slice(lines, 2, size(lines)), line -> split(line, ',')), cells -> {record_sql})"
    )


def _parse_json_records() -> Column:
    # Spark stops parsing after the first complete JSON value. To reject trailing content, require each line to parse
    # both as the only member of an object and as the only element of an array.
    wrapped_line_sql = """'{"record":' || line || '}'"""
    parsed_sql = f"from_json({wrapped_line_sql}, 'record struct<{_JSON_RECORD_DDL}>, bad string', map({_STRICT_JSON_OPTIONS}))"
    validated_sql = f"if(json_array_length('[' || line || ']') = 1, {parsed_sql}, NULL)"
    date_field, *numeric_fields = (
        f"parsed.record.{field}" for field in _SOURCE_FIELD_NAMES.values()
    )
    record_sql = _build_record_sql("parsed.bad IS NULL", date_field, numeric_fields)
    return F.expr(
        f"transform(transform(lines, line -> {validated_sql}), parsed -> {record_sql})"
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Replace each file's `body` with its parsed `records` and a `fault`, which is null unless the file is corrupt."""
    header_sql = f"if(file_format = '{CSV}', split(get(lines, 0), ','), NULL)"
    unique_position_sql = "if(size(array_remove(header, field)) = size(header) - 1, array_position(header, field) - 1, NULL)"
    field_names_sql = ", ".join(f"'{field}'" for field in _SOURCE_FIELD_NAMES.values())
    file_format = F.col("file_format")
    fault_sql = f"""
        CASE
            WHEN size(lines) = 0 THEN NULL
            WHEN file_format NOT IN ('{CSV}', '{JSON}') THEN 'unknown_format'
            WHEN file_format = '{CSV}' AND exists(positions, position -> position IS NULL) THEN 'bad_header'
            WHEN exists(records, record -> record.date IS NULL) THEN 'bad_record'
        END"""
    return (
        # Rebalance first: the text is highly compressible and slow to parse, so the input splits are too coarse.
        files.hint("rebalance")
        .withColumn(
            "lines",
            F.expr(
                r"array_remove(split(replace(coalesce(body, ''), '\r\n', '\n'), '\n'), '')"
            ),
        )
        .withColumn("header", F.expr(header_sql))
        .withColumn(
            "positions",
            F.expr(
                f"transform(array({field_names_sql}), field -> CAST({unique_position_sql} AS int))"
            ),
        )
        .withColumn(
            "records",
            F.when(file_format == CSV, _parse_csv_records()).otherwise(
                _parse_json_records()
            ),
        )
        .withColumn("fault", F.expr(fault_sql))
        .drop("body", "lines", "header", "positions")
    )


def explode_file_records(parsed_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid files into one row per record, numbered from 1 within each file, retaining `extra_columns`."""
    exploded = parsed_files.selectExpr(
        "*", "posexplode(if(fault IS NULL, records, NULL)) AS (index, record)"
    )
    return exploded.selectExpr(
        "file_id", "index + 1 AS record_no", "ticker", "record.*", *extra_columns
    )


def get_skipped_files(parsed_files: DataFrame) -> DataFrame:
    """Return the corrupt or empty files, with their `fault` or 'empty' as the `reason`."""
    skipped = parsed_files.filter("fault IS NOT NULL OR size(records) = 0")
    return skipped.withColumn("reason", F.expr("coalesce(fault, 'empty')")).select(
        *schemas.SKIPPED_FILES.names
    )
