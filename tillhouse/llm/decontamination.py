"""Benchmark contamination detection: flag documents with exact or fuzzy matches of benchmark items."""

import math
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tillhouse.llm.corpus import unused_column_name, apply_text_udf, row_key
from tillhouse.llm.edit_search import ItemIndex
from tillhouse.operators.joins import union_all
from tillhouse.session import materialize

_MATCHES_TYPE = (
    "array<struct<item_id long, item_words int, edits int, start long, end long>>"
)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    min_words: int = 8,
    recall: float = 0.99,
    block_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add ``matches``, the ``benchmark`` items (``item_id``, ``text``) found in each text, and a ``contaminated`` flag.

    An item matches if its word-level edit distance to a passage of the text is at most ``max_edit_share`` of the
    item's word count. Case, punctuation and whitespace are ignored, and each Chinese or Japanese character counts as
    a word. Every match is verified and reports the exact minimum number of ``edits``, plus the ``start`` and exclusive
    ``end``, in code points, of the first passage at that distance. Recall is about ``recall`` at the edit distance
    threshold, and higher for closer matches. Items may have any length, but those with fewer than ``min_words``
    words are ignored because they would match by chance.

    The benchmark is indexed and broadcast in blocks of about ``block_bytes`` of text, with one pass over the corpus
    per block, so no task holds two indexes. All passes but the last materialize only their matches, which are joined
    back to the documents in a single join. The corpus is never copied, and is not shuffled if there is only one block.

    Null and empty texts and items never match. Duplicate items count once, distinct items with the same text are all
    listed, and each row of ``docs`` is evaluated independently. Empty input produces empty output, and an empty
    benchmark flags nothing.
    """
    if not (0 <= max_edit_share < 1 and 0 < recall <= 1):
        raise ValueError(
            "max_edit_share must be from 0 to below 1, and recall above 0 and at most 1"
        )
    items_df = materialize(
        benchmark.select("item_id", "text").where(isnotnull("text")).distinct()
    )
    num_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )

    def search_block(block_id: int) -> Column:
        block = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        block = block.sort_by([("text", "ascending"), ("item_id", "ascending")])
        index = ItemIndex(
            block["text"].combine_chunks(), max_edit_share, min_words, recall, seed
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            (index, block["item_id"].to_pylist())
        )
        return apply_text_udf(docs, partial(_search, broadcast_index), _MATCHES_TYPE)

    match_dfs = (
        docs.select(row_key(), explode(search_block(i))).toDF("key", "match")
        for i in range(1, num_blocks)
    )
    materialized_dfs = [materialize(df) for df in match_dfs]
    result_df = docs.withColumn("matches", search_block(0))
    if materialized_dfs:
        result_df = _add_matches(result_df, union_all(materialized_dfs))
    return result_df.withColumns(
        {"matches": sort_array("matches"), "contaminated": size("matches") > 0}
    )


def _add_matches(docs: DataFrame, matches_df: DataFrame) -> DataFrame:
    key_col = unused_column_name(docs, "key")
    extra_col = unused_column_name(docs, "more")
    doc_matches_df = (
        matches_df.groupBy("key").agg(collect_set("match")).toDF(key_col, extra_col)
    )
    docs = docs.join(doc_matches_df, row_key().eqNullSafe(col(key_col)), "left")
    return docs.withColumn(
        "matches", concat("matches", coalesce(extra_col, array()))
    ).drop(key_col, extra_col)


def _search(shared: Broadcast, texts: pa.Array) -> list[list[tuple]]:
    index, item_ids = shared.value
    return [
        [(item_ids[i], index.lengths[i], *matches[i]) for i in matches]
        for matches in index.search(texts)
    ]
