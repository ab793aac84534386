"""Removing runs of lines that occur earlier in the corpus. Only built-in functions run on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillhouse.llm.corpus import unused_column_name, row_key
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

_WINDOW_HASH_COLUMNS = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Cut from ``text`` every line that lies in a later occurrence of a window of consecutive lines.

    Lines end at line feeds and are compared exactly, by a 128-bit hash of the window. Windows overlap, and the
    first occurrence is that with the least ``doc_id`` (null last, equal ids by a hash of the text), then the least
    position. Adds ``n_lines`` (before), ``n_removed_lines`` and ``removed_spans``: the merged ranges of removed
    lines, counted from 0, ``end`` exclusive.

    Every row is returned, with an empty text if all its lines go. Null texts, which have 0 lines, and texts with
    fewer lines than a window stay as they are, and so do windows of blank lines only. Rows with the same id and
    text are one document and get the same result. No rows give no rows.
    """
    windows = materialize(_hash_line_windows(docs, window_lines))
    place = struct(isnull("document.doc_id").alias("lacks_id"), "document", "start")
    firsts = windows.groupBy(_WINDOW_HASH_COLUMNS).agg(
        F.min(place).alias("first"), count("*").alias("occurrences")
    )
    later = lookup_join(
        windows, firsts.where("occurrences > 1"), _WINDOW_HASH_COLUMNS, "inner"
    ).where(place != col("first"))

    document, starts, lines, kept = (
        unused_column_name(docs, name)
        for name in ("document", "starts", "lines", "kept")
    )
    cuts = later.groupBy(col("document").alias(document)).agg(
        sort_array(collect_set("start")).alias(starts)
    )
    docs = docs.join(cuts, row_key().eqNullSafe(col(document)), "left")
    docs = docs.withColumns(
        {lines: F.split("text", "\n"), starts: coalesce(starts, array())}
    )

    covered = flatten(
        transform(starts, lambda start: sequence(start, start + window_lines - 1))
    )
    docs = docs.withColumn(
        kept, array_except(transform(lines, lambda _, index: index), covered)
    )
    results = {
        "text": array_join(transform(kept, lambda index: col(lines)[index]), "\n"),
        "n_lines": zeroifnull(array_size(lines)).cast("bigint"),
        "n_removed_lines": zeroifnull(array_size(lines) - array_size(kept)).cast(
            "bigint"
        ),
        "removed_spans": _merge_window_ranges(col(starts), window_lines),
    }
    return docs.withColumns(results).drop(document, starts, lines, kept)


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """The ``document``, ``start`` and two halves of the hash of every window that is not blank."""

    def window(start: Column) -> Column:
        content = F.slice("lines", start + 1, window_lines)
        halves = [
            xxhash64(lit(half), content).alias(half) for half in _WINDOW_HASH_COLUMNS
        ]
        counts = (size(content) == window_lines) & exists(
            content, lambda line: line.rlike(r"\S")
        )
        return struct(start.alias("start"), *halves, counts.alias("counts"))

    split = docs.select(
        row_key().alias("document"), F.split("text", "\n").alias("lines")
    )
    windows = split.select(
        "document", inline(transform("lines", lambda _, start: window(start)))
    )
    return windows.where("counts").drop("counts")


def _merge_window_ranges(starts: Column, window_lines: int) -> Column:
    """The ranges that windows with these ascending starts cover, joined where they overlap or touch."""

    def apart(earlier: Column, later: Column) -> Column:
        return coalesce(later - earlier > window_lines, lit(True))

    opening = F.filter(
        starts, lambda start, index: apart(get(starts, index - 1), start)
    )
    closing = F.filter(
        starts, lambda start, index: apart(start, get(starts, index + 1))
    )
    return zip_with(
        opening,
        closing,
        lambda a, b: struct(a.alias("start"), (b + window_lines).alias("end")),
    )
