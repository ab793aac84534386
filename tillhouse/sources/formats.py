"""Parse CSV and JSON Lines with an explicit schema. Malformed lines produce rows with nulls instead of errors."""

from enum import Enum

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_csv,
    from_json,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    ltrim,
    replace,
    size,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.sources.feeds import Columns, to_ddl

# Corrupt record column, for debugging: the raw text of a record that did not fully parse, otherwise null.
UNPARSED = "_unparsed"

# Tables consist mostly of IDs and timestamps, which Spark's default codec, Snappy, barely compresses.
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads "" as null unless nullValue is overridden. The sentinel uses Unicode noncharacters, absent from real text.
_CSV_OPTIONS = {
    "escape": '"',
    "columnNameOfCorruptRecord": UNPARSED,
    "nullValue": "\ufdd0null\ufdd1",
}
# Make the CSV reader return each line unsplit. Unlike the text reader, it can skip the header.
_WHOLE_LINE_OPTIONS = {
    **_CSV_OPTIONS,
    "sep": "\ufdd2",
    "quote": "\ufdd3",
    "escape": "\ufdd3",
    "lineSep": "\n",
}
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": UNPARSED,
}

# Escape sequences for embedded line breaks in the warehouse's own CSV exports, keeping each record on one line.
_ESCAPES = {"\ufdd4": "\ufdd4e", "\n": "\ufdd4n", "\r": "\ufdd4r"}
_DECIMAL = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf(inity)?)\s*$"


class CsvDialect(Enum):
    """A source system's CSV dialect. Both dialects map fields by position and escape quotes by doubling them.

    ``LINES`` has one record per line, so an unbalanced quote corrupts only that line and files are splittable across
    tasks. Empty fields are null. ``RFC4180`` allows multiline quoted fields and reads ``""`` as an empty string, but
    each file is read by one task, and an unbalanced quote causes subsequent lines to be quarantined as one record.
    """

    LINES = "lines"
    RFC4180 = "rfc4180"

    def scan(
        self, reader: DataFrameReader | DataStreamReader, path: str, columns: Columns
    ) -> DataFrame:
        """Read raw records from the files under ``path``."""
        if self is CsvDialect.LINES:
            return reader.options(**_WHOLE_LINE_OPTIONS).csv(
                path, record_schema({"value": "string"}), header=True
            )
        return reader.options(**_CSV_OPTIONS).csv(
            path, _csv_schema(columns), header=True, multiLine=True
        )

    def parse(
        self, raw_df: DataFrame, columns: Columns, is_export: Column
    ) -> DataFrame:
        """Parse the output of ``scan`` into ``columns``. ``is_export`` flags rows from ``prepare_csv_export``."""
        if self is CsvDialect.LINES:
            lines_df = raw_df.withColumn("value", coalesce(UNPARSED, "value")).drop(
                UNPARSED
            )
            df = parse_csv_lines(lines_df, "value", columns, keeps_empty=is_export)
        else:
            is_single_record = isnull(UNPARSED) | ~col(UNPARSED).rlike(r"\S\s*\n\s*\S")
            df = raw_df.withColumns(
                {name: when(is_single_record, col(name)) for name in columns}
            )
            df = _cast_double_columns(df, columns, concat_ws(",", *columns))
        string_cols = [name for name, dtype in columns.items() if dtype == "string"]
        return df.withColumns(
            {
                name: when(is_export, _unescape(name)).otherwise(col(name))
                for name in string_cols
            }
        )


def prepare_csv_export(df: DataFrame, columns: Columns) -> DataFrame:
    """Escape line breaks in string columns so that values round-trip through either CSV dialect."""

    def escape_line_breaks(value: Column) -> Column:
        for char, escape_sequence in _ESCAPES.items():
            value = replace(value, lit(char), lit(escape_sequence))
        return value

    return df.withColumns(
        {
            name: escape_line_breaks(col(name))
            for name, dtype in columns.items()
            if dtype == "string"
        }
    )


def _unescape(value: Column | str) -> Column:
    for char, escape_sequence in reversed(_ESCAPES.items()):
        value = replace(value, lit(escape_sequence), lit(char))
    return value


def _csv_schema(columns: Columns) -> str:
    return record_schema(
        {
            name: "string" if dtype == "double" else dtype
            for name, dtype in columns.items()
        }
    )


def _cast_double_columns(
    df: DataFrame, columns: Columns, raw_record: Column
) -> DataFrame:
    """Cast the double columns, which are read as strings because Spark would accept Java literals such as 5d."""
    double_cols = [name for name, dtype in columns.items() if dtype == "double"]
    casts = {
        name: when(col(name).rlike(_DECIMAL), col(name).try_cast("double"))
        for name in double_cols
    }
    cast_failures = [
        when(isnotnull(name) & cast_value.isNull(), raw_record)
        for name, cast_value in casts.items()
    ]
    return df.withColumns({**casts, UNPARSED: coalesce(UNPARSED, *cast_failures)})


def record_schema(columns: Columns) -> str:
    """Return the DDL read schema: ``columns`` plus the corrupt record column."""
    return to_ddl({**columns, UNPARSED: "string"})


def is_blank(line_col: str) -> Column:
    """Check whether a line is empty or all spaces, ignoring the carriage return left by a CRLF line ending."""
    return ltrim(line_col).isin("", "\r")


def is_well_formed_json(line_col: str) -> Column:
    """Check whether a line is exactly one JSON value. Parsing it as an array element also detects trailing text."""
    sentinel = xxhash64(line_col).cast("string")
    json_array = concat(lit("["), col(line_col), lit(","), sentinel, lit("]"))
    items = from_json(json_array, "array<string>", _JSON_OPTIONS)
    return F.slice(items, 2, 2).eqNullSafe(array(sentinel))


def parse_csv_lines(
    lines_df: DataFrame,
    line_col: str,
    columns: Columns,
    keeps_empty: Column | bool = False,
) -> DataFrame:
    """Replace ``line_col`` with its parsed CSV fields, stripping a trailing carriage return and skipping blank lines."""
    text = when(
        col(line_col).endswith("\r"), left(line_col, length(line_col) - 1)
    ).otherwise(col(line_col))
    df = _expand_record(
        lines_df.where(~is_blank(line_col)),
        from_csv(text, _csv_schema(columns), _CSV_OPTIONS),
    )
    string_cols = [name for name, dtype in columns.items() if dtype == "string"]
    df = df.withColumns(
        {name: when((col(name) != "") | keeps_empty, col(name)) for name in string_cols}
    )
    return _cast_double_columns(df, columns, text).drop(line_col)


def parse_json_lines(lines_df: DataFrame, line_col: str, columns: Columns) -> DataFrame:
    """Replace ``line_col`` with its parsed JSON fields, skipping blank lines.

    A type mismatch nulls only the affected field, while malformed JSON nulls every field. By default, Spark
    returns partial results for truncated records and ignores trailing text, so each line is parsed inside a
    wrapper object that fails in both cases. The wrapper ends with a hash of the line as a sentinel, so the
    line cannot close it early. Only lines that fail this parse are parsed again.
    """
    sentinel = xxhash64(line_col)
    wrapped = concat(
        lit('{"_items":['),
        col(line_col),
        lit('],"_seal":'),
        sentinel.cast("string"),
        lit("}"),
    )
    wrapper_columns = {"_items": f"array<struct<{to_ddl(columns)}>>", "_seal": "bigint"}
    parsed_wrapper = from_json(wrapped, record_schema(wrapper_columns), _JSON_OPTIONS)
    is_valid = isnull(UNPARSED) & (size("_items") == 1) & (col("_seal") == sentinel)
    partial_record = when(
        is_well_formed_json(line_col),
        from_json(line_col, to_ddl(columns), _JSON_OPTIONS),
    )
    parsed_df = _expand_record(
        lines_df.where(~is_blank(line_col)), parsed_wrapper
    ).withColumns(
        {
            "_record": when(is_valid, col("_items")[0]).otherwise(partial_record),
            UNPARSED: when(is_valid, None).otherwise(col(line_col)),
        }
    )
    passthrough_cols = [name for name in lines_df.columns if name != line_col]
    return _expand_record(parsed_df, col("_record")).select(
        *passthrough_cols, *columns, UNPARSED
    )


def _expand_record(df: DataFrame, record: Column) -> DataFrame:
    """Flatten the ``record`` struct into top-level columns.

    The ``inline`` generator parses each line once. With a projection, the optimizer may reparse it for every field.
    """
    return df.select("*", inline(array(record)))
