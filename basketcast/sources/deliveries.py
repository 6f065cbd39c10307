"""Parse delivered CSV files: map fields by each file's header, cast valid records and retain invalid ones.

Spark's CSV reader maps fields by position and trims, pads or coerces malformed input. Deliveries
vary in column order and need strict parsing, so their lines are validated with column
expressions instead. The input has one row per line: `file_name`, `line_no` and `line`.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketcast.functions.columns import aliased_columns
from basketcast.sources import files, schemas
from basketcast.sources.literals import create_small_dataframe
from basketcast.sources.scratch import materialize

# Patterns for valid field values. The digit limits keep every match within the range of its type.
_ID = "[0-9]{1,18}"
_COUNT = "[0-9]{1,9}"
_OPTIONAL_ID = f"(?:{_ID})?"
_OPTIONAL_DAYS = rf"(?:{_COUNT}(?:\.{_COUNT})?)?"
_ANY_TEXT = "(?s:.*)"

# A quoted or unquoted field. Possessive quantifiers keep the regex engine from recursing on long names.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


@dataclass(frozen=True)
class DeliveryFormat:
    """The folder, schema and per-field validation patterns for one type of delivered file."""

    folder: str
    schema: StructType
    patterns: Mapping[str, str]
    quoted: bool = False


ORDER_FILES = DeliveryFormat(
    "orders/",
    schemas.ORDERS,
    {
        "order_id": _ID,
        "user_id": _ID,
        "eval_set": "prior|train|test",
        "order_number": _COUNT,
        "order_dow": _COUNT,
        "order_hour_of_day": _COUNT,
        "days_since_prior_order": _OPTIONAL_DAYS,
    },
)
LINE_FILES = DeliveryFormat(
    "lines/",
    schemas.LINES,
    {
        "order_id": _ID,
        "product_id": _ID,
        "add_to_cart_order": _COUNT,
        "reordered": "[01]",
    },
)
PRODUCT_FILES = DeliveryFormat(
    "products/",
    schemas.PRODUCTS,
    {
        "product_id": _ID,
        "product_name": _ANY_TEXT,
        "aisle_id": _OPTIONAL_ID,
        "department_id": _OPTIONAL_ID,
    },
    quoted=True,
)


class ParsedDelivery(NamedTuple):
    """Valid and invalid records, keyed by `file_name` and `line_no`. Each record is in exactly one of the two."""

    good: DataFrame
    bad: DataFrame


def filter_delivery_files(
    csv_rows: DataFrame, file_format: DeliveryFormat
) -> DataFrame:
    """Return the lines of the files under `file_format.folder`."""
    return csv_rows.filter(F.col("file_name").startswith(file_format.folder))


def read_delivery_folder(
    spark: SparkSession, folder: str, file_format: DeliveryFormat
) -> DataFrame:
    """Read the UTF-8 files in the format's subfolder, returning the same columns as `filter_delivery_files`.

    File names are relative to `folder`. Every file also gets a null line 0, so that empty files are included.
    """
    path = f"{folder}/{file_format.folder}"
    if not files.exists(spark, path):
        return create_small_dataframe(spark, [], schemas.CSV_ROWS.toDDL())
    text_df = spark.read.text(path, recursiveFileLookup=True)
    placeholders = [{"file_name": uri, "line_no": 0} for uri in text_df.inputFiles()]
    lines = number_lines(text_lines(text_df)).unionByName(
        create_small_dataframe(spark, placeholders, schemas.CSV_ROWS.toDDL())
    )
    relative_path_sql = (
        f"replace(substring_index(file_name, '/{file_format.folder}', -1), '+', '%2B')"
    )
    return lines.withColumn(
        "file_name",
        F.expr(f"concat('{file_format.folder}', url_decode({relative_path_sql}))"),
    )


def parse_delivery(csv_rows: DataFrame, file_format: DeliveryFormat) -> ParsedDelivery:
    """Split the records into typed valid rows, and invalid rows with their raw text and a rejection `reason`.

    Line 1 of a file is its header; every later line that is neither null nor empty is a record.
    The records are parsed once, into an intermediate table that both results read.
    """
    records = (
        csv_rows.filter("line_no > 1 AND line != ''")
        .join(
            materialize(_parse_valid_headers(csv_rows, file_format)),
            "file_name",
            "left",
        )
        .withColumn("fields", _parse_fields(file_format))
        .select(
            "*",
            *aliased_columns(
                **{
                    name: f"get(fields, places[{i}])"
                    for i, name in enumerate(file_format.schema.names)
                }
            ),
        )
    )
    reason = (
        F.when(F.isnull("places"), "unusable header")
        .when(F.isnull("fields"), "broken quoting")
        .when(F.expr("size(fields) != width"), "wrong number of fields")
    )
    for name, pattern in file_format.patterns.items():
        reason = reason.when(
            ~F.col(name).rlike(rf"\A(?:{pattern})\z"), f"invalid {name}"
        )
    typed_columns = {
        field.name: F.expr(f"nullif({field.name}, '')").try_cast(field.dataType)
        for field in file_format.schema
    }
    columns = [
        "file_name",
        "line_no",
        "reason",
        *aliased_columns(**typed_columns, line="IF(reason IS NULL, NULL, line)"),
    ]
    checked = materialize(records.withColumn("reason", reason).select(*columns))
    return ParsedDelivery(
        good=checked.filter("reason IS NULL").select(
            "file_name", "line_no", *typed_columns
        ),
        bad=checked.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "line", "reason"
        ),
    )


def text_lines(text_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each row of a batch or streaming text source."""
    return text_df.select(
        *aliased_columns(
            file_name="_metadata.file_path",
            split="_metadata.file_block_start",
            line="value",
        )
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert the output of `text_lines` to `file_name`, `line_no` and `line`.

    A large file is read by many tasks. Each numbers its own split, and the line counts of the
    earlier splits are then added as an offset, so no task has to read a whole file.
    """
    lines = materialize(lines.withColumn("serial", F.monotonically_increasing_id()))
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(*aliased_columns(n_lines="count(*)", last_serial="max(serial)"))
        .select(
            "file_name",
            "split",
            (F.sum("n_lines").over(cumulative_window) - F.col("last_serial")).alias(
                "shift"
            ),
        )
    )
    return lines.join(offsets, ["file_name", "split"]).selectExpr(
        "file_name", "serial + shift AS line_no", "line"
    )


def _parse_valid_headers(csv_rows: DataFrame, file_format: DeliveryFormat) -> DataFrame:
    """Return the field count (`width`) and column indices (`places`) of each file with a valid header.

    A header is valid if it contains every schema column exactly once.
    """
    names = file_format.schema.names
    header_checks = (
        F.expr(f"size(fields) - size(array_remove(fields, '{name}')) = 1")
        for name in names
    )
    indices_sql = ", ".join(
        f"int(array_position(fields, '{name}')) - 1" for name in names
    )
    return (
        csv_rows.filter("line_no = 1")
        .withColumn("fields", _parse_fields(file_format))
        .filter(reduce(and_, header_checks))
        .select(
            "file_name",
            *aliased_columns(width="size(fields)", places=f"array({indices_sql})"),
        )
    )


def _parse_fields(file_format: DeliveryFormat) -> Column:
    """Parse `line` into an array of field values, or null if its quoting is malformed."""
    if not file_format.quoted:
        return F.split("line", ",")
    terminated_line = F.concat("line", F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD}),"), 1)
    return F.when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD}),)++\z"),
        F.transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
