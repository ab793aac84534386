"""Exact frequent itemset mining, extending itemsets one item at a time.

Only frequent itemsets are extended, and only with items that co-occur in a basket. This is still quadratic
for large baskets, so candidate generation uses the pigeonhole principle: an itemset with minimum support
*t* must occur in a basket outside the *t* - 1 largest that contain its prefix. Those baskets are never
exploded, only probed for candidates generated elsewhere. Other large baskets are split into blocks (the
``shelf`` column) that are joined in separate tasks. No basket is dropped or has to fit in a single row.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.ranking import top_n_per_key
from tillhouse.session import materialize

ITEMS_PER_BLOCK = 32
# Caps the per-itemset list of baskets skipped during candidate generation. Skipping fewer is still exact.
_MAX_SET_ASIDE = 256


class Baskets:
    """Mine distinct (``basket``, ``item``) rows for itemsets that occur in at least ``min_baskets`` baskets."""

    def __init__(
        self,
        members: DataFrame,
        min_baskets: int,
        items_per_block: int = ITEMS_PER_BLOCK,
    ):
        self.min_baskets = min_baskets
        frequent = members.groupBy("item").count().where(col("count") >= min_baskets)
        frequent_members = lookup_join(members, frequent, ["item"], "left_semi")
        block_counts = frequent_members.groupBy("basket").agg(
            ceil(count("*") / items_per_block).alias("shelves")
        )
        self.members = materialize(
            lookup_join(frequent_members, block_counts, ["basket"], "inner")
        )
        block_id = pmod(xxhash64("item"), col("shelves")).alias("shelf")
        self._shelves = self.members.groupBy("basket", block_id).agg(
            collect_list("item").alias("stock")
        )

    def frequent_pairs(self) -> DataFrame:
        """Return frequent pairs as sorted ``items`` with their support count in ``baskets``."""
        return self._extend(self._singles())[0]

    def frequent_sets(self) -> DataFrame:
        """Return frequent itemsets of two or more items, with the same schema as ``frequent_pairs``."""
        levels, occurrences = [], self._singles()
        for size in itertools.count(2):
            frequent, extended = self._extend(occurrences)
            levels.append(materialize(frequent))
            # Apriori property: an itemset at the next level needs all of its size + 1 subsets here to be frequent.
            if levels[-1].count() <= size:
                return union_all(levels)
            occurrences = materialize(
                lookup_join(extended, levels[-1], ["items"], "left_semi")
            )

    def _singles(self) -> DataFrame:
        return self.members.select(array("item").alias("items"), "basket", "shelves")

    def _extend(self, occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the frequent itemsets that are one item larger, and a superset of their occurrences."""
        basket_info = struct("basket", "shelves")
        is_large = col("shelves") > 1
        max_skipped = min(self.min_baskets - 1, _MAX_SET_ASIDE)
        largest = top_n_per_key(
            occurrences.where(is_large),
            ["items"],
            [desc("shelves"), "basket"],
            max_skipped,
        )
        skipped_baskets = largest.groupBy("items").agg(
            collect_list(basket_info).alias("aside")
        )
        other_large = lookup_join(
            occurrences.where(is_large), largest, ["items", "basket"], "left_anti"
        )

        candidates = self._unpack(
            union_all([occurrences.where(~is_large), other_large])
        )
        counts = candidates.groupBy("items", "item").agg(count("*").alias("baskets"))
        probe_matches = (
            lookup_join(counts, skipped_baskets, ["items"], "inner")
            .where(col("baskets") + F.size("aside") >= self.min_baskets)
            .select("items", "item", inline("aside"))
            .join(self.members, ["basket", "item"], "left_semi")
        )
        partial_counts = union_all(
            [counts, probe_matches.select("items", "item", lit(1).alias("baskets"))]
        )
        support = partial_counts.groupBy(_extend_itemset()).agg(
            F.sum("baskets").alias("baskets")
        )
        extended = union_all([candidates, probe_matches]).select(
            _extend_itemset(), "basket", "shelves"
        )
        return support.where(col("baskets") >= self.min_baskets), extended

    def _unpack(self, occurrences: DataFrame) -> DataFrame:
        """Pair each itemset occurrence with every ``item`` in its basket that sorts after its last item."""
        per_block = occurrences.withColumn(
            "shelf", explode(sequence(lit(0), col("shelves") - 1))
        )
        joined = lookup_join(per_block, self._shelves, ["basket", "shelf"], "inner")
        exploded = joined.select(
            "items", explode("stock").alias("item"), "basket", "shelves"
        )
        return exploded.where(col("item") > element_at("items", -1))


def _extend_itemset() -> Column:
    return concat("items", array("item")).alias("items")
