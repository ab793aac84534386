"""Exact Jaccard similarity self-join of documents on word n-grams, using rarest-first prefix filtering.

1. Rank shingles by corpus frequency (``shingles``) and deduplicate identical sets.
2. Partition sets by anchor into size-bounded cells, which co-locates near duplicates and splits large groups.
3. Join cells on their prefix n-grams, applying length and positional filters. Each candidate cell pair is a tile.
4. Filter and verify the set pairs of each tile in one task (``tiles``). No pair belongs to more than one tile.
5. Emit link counts and a spanning forest per tile, never the pairs, and merge the forests into connected components.

The number of tiles for a group is quadratic in its number of cells. To avoid this, sets known to be connected are
assigned to a cluster (the ``party`` column) before step 3, and pairs within a cluster are not compared.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import unused_column_name, row_key
from tillhouse.llm.shingles import build_ranked_sets
from tillhouse.llm.tiles import LINKS_SCHEMA, find_core_clique, core_of, join_tile
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize, settings

CELL_SHINGLES = 1 << 19

# Every step materializes its output, so its shuffle files can be cleaned up as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_sets: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its distinct n-grams of
    ``shingle_words`` words, or its whole word sequence if that is shorter. Two documents are linked when their
    Jaccard similarity is at least ``threshold``. ``component_id`` is the minimum id in the connected component, and
    ``n_links`` counts directly linked documents. ``cell_sets`` only affects task size. Links among close variants of
    one text are counted in linear time. Each less similar variant is verified against its whole group, distributed
    across tiles; ``drop_near_duplicates`` avoids that cost too.

    Null and empty texts have no shingles or links. Each row is a separate document, so duplicate rows link to each
    other. Rows with null ids are matched but never supply a component id. Empty input produces empty output.
    """
    components = _compute_components(
        docs, shingle_words, threshold, cell_sets, all_links=True
    )
    return components.selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_sets: int = 1024,
) -> DataFrame:
    """Keep the row with the minimum id in each component (see ``jaccard_components``), with all its columns.

    Null ids sort last, and rows with the same id and text are deduplicated.
    """
    key_col = unused_column_name(docs, "key")
    components = _compute_components(
        docs, shingle_words, threshold, cell_sets, all_links=False
    )
    canonical_keys = components.where("row = first.row").select(
        struct("doc_id", "text_hash").alias(key_col)
    )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _compute_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    cell_sets: int,
    all_links: bool,
) -> DataFrame:
    """Label each row with its component's canonical document (``first``) and, if ``all_links``, its ``n_links``."""
    if not (0 < threshold <= 1 and shingle_words > 0):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles need a word"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash", "row")
    with settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows = build_ranked_sets(docs, shingle_words, ratio)
        join = _SimilarityJoin(
            rows.where(isnotnull("anchor")).withColumn("prefix_length", size("prefix")),
            ratio,
            cell_sets,
        )
        by_fingerprint = join.rows.groupBy("fingerprint", "size", "anchor")
        sets = by_fingerprint.agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
        sets = join.deal(
            sets.withColumns(
                {"row": col("first.row"), "party": lit(None).cast("bigint")}
            )
        )
        if not sets.where("cells > 1").isEmpty():
            sets = join.regroup(
                sets, join.cliques(sets) if all_links else join.chains(sets)
            )

        links = join.links(sets, join.tiles(sets))
        components = _label_components(
            links.select("row", "root").union(sets.select("row", "party"))
        )
        degrees = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
        sets = sets.join(components, "row", "left").join(degrees, "row", "left")
        sets = materialize(sets.withColumn("component", coalesce("component", "row")))

    canonical_docs = sets.groupBy("component").agg(F.min("first").alias("first"))
    sets = sets.withColumn("party", coalesce("party", "row"))
    sets = lookup_join(
        sets,
        sets.groupBy("party").agg(F.sum("copies").alias("members")),
        ["party"],
        "inner",
    )
    sets = sets.select(
        "fingerprint",
        "component",
        (zeroifnull("n_links") + col("members") - 1).alias("n_links"),
    )
    labelled = lookup_join(
        rows, lookup_join(sets, canonical_docs, ["component"], "inner"), ["fingerprint"]
    )
    return labelled.withColumns(
        {"first": coalesce("first", sort_key), "n_links": zeroifnull("n_links")}
    )


def _label_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.toDF("a", "b")).withColumnRenamed("node", "row")


@dataclass(frozen=True, eq=False)
class _SimilarityJoin:
    """The similarity join steps. ``rows`` holds the shingles; ``sets`` is narrow, with one row per distinct set.

    A tile is an array of one or two cells. Sets in one cluster (``party``) are known to be connected and need no tile.
    """

    rows: DataFrame
    threshold: Fraction
    cell_sets: int

    def deal(self, sets: DataFrame) -> DataFrame:
        """Hash-partition each (anchor, cluster) group into cells capped at about ``cell_sets`` or ``CELL_SHINGLES``."""
        sets = sets.drop("cells").withColumn("home", xxhash64("anchor", "party"))
        load = greatest(col("size") / CELL_SHINGLES, lit(1 / self.cell_sets))
        sets = lookup_join(
            sets,
            sets.groupBy("home").agg(ceil(F.sum(load)).alias("cells")),
            ["home"],
            "inner",
        )
        return materialize(
            sets.withColumn(
                "cell", xxhash64("home", pmod(xxhash64("fingerprint"), "cells"))
            )
        )

    def regroup(self, sets: DataFrame, clusters: DataFrame) -> DataFrame:
        """Reassign sets to cells so that no cell mixes different ``clusters`` (``row``, ``party``)."""
        return self.deal(sets.drop("party").join(clusters, "row", "left"))

    def cliques(self, sets: DataFrame) -> DataFrame:
        """Find clusters whose members are all pairwise linked, comparing each set with at most one core.

        Each multi-cell group takes its core from one representative cell. Every cell is tested against the largest
        group it shares a prefix n-gram with. Results are exact for any core; a poor one only adds work to the tiles.
        """
        threshold = self.threshold
        representatives = (
            sets.where("cells > 1")
            .groupBy("home", "cells")
            .agg(F.min("cell").alias("cell"))
        )
        cores = (
            self._send(sets, representatives)
            .groupBy("cell")
            .applyInArrow(core_of, "model long, core binary")
        )

        postings = materialize(self._postings(sets).select("ngram", "cell"))
        largest_groups = (
            postings.join(representatives, "cell")
            .groupBy("ngram")
            .agg(F.max(struct("cells", "cell")).alias("group"))
        )
        assignments = (
            lookup_join(postings, largest_groups, ["ngram"], "inner")
            .groupBy("cell")
            .agg(F.max("group")["cell"].alias("model"))
        )
        cell_cores = materialize(
            lookup_join(assignments, cores, ["model"], "inner").withColumnRenamed(
                "cell", "tried"
            )
        )

        cogrouped = (
            self._send(sets, cell_cores.selectExpr("tried AS cell"))
            .groupBy("cell")
            .cogroup(cell_cores.groupBy("tried"))
        )
        members = cogrouped.applyInArrow(
            lambda cell, core: find_core_clique(cell, core, threshold),
            "row long, model long",
        )
        members = materialize(members)
        return lookup_join(
            members,
            members.groupBy("model").agg(F.min("row").alias("party")),
            ["model"],
        ).drop("model")

    def chains(self, sets: DataFrame) -> DataFrame:
        """Find connected clusters by joining each cell of a multi-cell group to the next cell only."""
        multi_cell_sets = sets.where("cells > 1")
        next_cell = lead("cell").over(Window.partitionBy("ngram").orderBy("cell"))
        cell_pairs = (
            self._postings(multi_cell_sets)
            .select("cell", next_cell.alias("next"))
            .dropna()
            .distinct()
        )
        components = _label_components(
            self.links(
                multi_cell_sets, cell_pairs.select(array("cell", "next").alias("tile"))
            ).drop("n_links")
        )
        large_components = (
            components.groupBy("component").count().where(col("count") > self.cell_sets)
        )
        return lookup_join(
            components, large_components, ["component"], "inner"
        ).selectExpr("row", "component AS party")

    def tiles(self, sets: DataFrame) -> DataFrame:
        """Build tiles for single cells and for cell pairs that pass the prefix, length and positional filters."""
        postings = materialize(self._postings(sets))
        # Pair clusters before expanding to cells, to avoid generating rows for cell pairs within a cluster.
        units = postings.select("ngram", "unit").distinct()
        unit_pairs = lookup_join(
            postings, units.withColumnRenamed("unit", "other"), ["ngram"], "inner"
        ).where("unit < other")
        pairs = unit_pairs.alias("a").join(
            postings.alias("b"), expr("a.ngram = b.ngram AND a.other = b.unit")
        )

        numer = self.threshold.numerator
        denom = self.threshold.denominator
        pairs = pairs.where(
            f"least(a.longest, b.longest) * {denom} >= greatest(a.shortest, b.shortest) * {numer}"
        )
        pairs = pairs.where(
            f"least(a.remaining, b.remaining) * {numer + denom} >= (a.shortest + b.shortest) * {numer}"
        )
        cross_cell_tiles = (
            pairs.selectExpr("a.cell AS a", "b.cell AS b")
            .distinct()
            .select(array("a", "b").alias("tile"))
        )
        self_join_cells = (
            sets.where(isnull("party")).groupBy("cell").count().where("count > 1")
        )
        return cross_cell_tiles.union(self_join_cells.select(array("cell")))

    def links(self, sets: DataFrame, tiles: DataFrame) -> DataFrame:
        """Replicate each set to every tile that contains its cell, then join within each tile."""
        threshold = self.threshold
        tile_sets = self._send(sets, tiles.withColumn("cell", explode("tile")))
        return materialize(
            tile_sets.groupBy("tile").applyInArrow(
                lambda tile: join_tile(tile, threshold), LINKS_SCHEMA
            )
        )

    def _send(self, sets: DataFrame, target_cells: DataFrame) -> DataFrame:
        """Join each row of ``target_cells`` to all sets in its ``cell`` and attach their shingles."""
        matched_sets = lookup_join(
            sets.select("row", "cell", "copies"), target_cells, ["cell"], "inner"
        )
        return self.rows.select("row", "size", "shared", "prefix_length").join(
            matched_sets, "row"
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Aggregate by prefix n-gram and cell: min and max set size, and max shingles remaining from that n-gram on."""
        numer = self.threshold.numerator
        denom = self.threshold.denominator
        assignments = sets.select(
            "row", "cell", coalesce("party", "cell").alias("unit")
        )
        prefixes = self.rows.select("row", "size", "prefix", "prefix_length").join(
            assignments, "row"
        )
        postings = prefixes.select("*", posexplode("prefix").alias("place", "ngram"))
        remaining = expr(
            f"(size * {numer} + {denom - 1}) DIV {denom} + prefix_length - place - 1"
        )
        bounds = (
            F.min("size").alias("shortest"),
            F.max("size").alias("longest"),
            F.max(remaining).alias("remaining"),
        )
        return postings.groupBy("ngram", "unit", "cell").agg(*bounds)
