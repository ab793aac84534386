"""Product recommendations for each buyer.

A mixture model assigns buyers to a few clusters (the ``taste`` column) by purchase history. The full catalog is
ranked per cluster, and each buyer gets their cluster's top products that they have not bought yet. The cost is
linear in the number of purchases: there is no product-product or buyer-catalog cross join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from tillhouse.functions.times import utc_midnight
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_n_per_key
from tillhouse.operators.timeline import Timeline
from tillhouse.plans.retail import open_retail
from tillhouse.session import materialize
from tillhouse.sources.warehouse import resolve_warehouse

DEFAULT_CUTOFF = date(2025, 5, 12)
NUM_CLUSTERS = 16
# Smooth each cluster's scores toward global popularity, as if it had this many extra average buyers.
_PRIOR_STRENGTH = 10
_RANKS_PER_ROW = 1_024
_TRAINING_ITERATIONS = 5
# Lower bound on a product's lift (cluster popularity relative to average), so no single product rules out a cluster.
_MIN_LIFT = 0.3
# Weights are summed as fixed-point integers, so summation order cannot change the recommendations.
_FIXED_POINT_SCALE = 1_000_000


def _index_ids(pairs: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Return each non-null id with its pair count (``bought``) and a surrogate key that is cheaper to shuffle."""
    counts = (
        pairs.dropna(subset=id_col).groupBy(id_col).agg(F.count("*").alias("bought"))
    )
    return materialize(counts.withColumn(index_col, monotonically_increasing_id()))


def assign_clusters(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each buyer's most likely cluster (``taste``) and number of products purchased (``bought``).

    Clusters are initialized by hash. In each iteration, every buyer splits a vote across the clusters, votes are summed
    per product, and each buyer's odds shift toward the clusters that the *other* buyers of their products voted for.
    Buyer and product weights are both DataFrames, and every iteration is a full pass over the purchases.
    """
    initial_odds = [
        expr(f"double(pmod(xxhash64(customer_id), {NUM_CLUSTERS}) = {k})")
        for k in range(NUM_CLUSTERS)
    ]
    buyers = customers.select("buyer", "bought", array(*initial_odds).alias("odds"))
    for _ in range(_TRAINING_ITERATIONS):
        buyers = _update_cluster_odds(
            purchases, materialize(_compute_buyer_votes(buyers))
        )
    return buyers.selectExpr(
        "buyer", "bought", "int(array_position(odds, array_max(odds))) - 1 AS taste"
    )


def _compute_buyer_votes(buyers: DataFrame) -> DataFrame:
    """Compute each buyer's ``vote``, downweighting heavy buyers: a trade account carries little signal per product."""
    scaled = buyers.withColumn(
        "scale",
        expr(
            f"{_FIXED_POINT_SCALE} / sqrt(bought) / aggregate(odds, 0D, (a, b) -> a + b)"
        ),
    )
    return scaled.selectExpr(
        "buyer", "transform(odds, part -> bigint(part * scale)) AS vote"
    )


def _update_cluster_odds(purchases: DataFrame, votes: DataFrame) -> DataFrame:
    """Recompute each buyer's cluster ``odds``.

    Purchases are joined to product vote totals before buyer votes. This way each row is shuffled with only one weight
    vector, and is already partitioned by buyer when the evidence is aggregated.
    """
    vote_sums = array(*[F.sum(col("vote")[k]) for k in range(NUM_CLUSTERS)])
    totals = [total + 1 for total in votes.agg(vote_sums).first()[0]]
    purchase_votes = lookup_join(purchases, votes, ["buyer"], "inner")
    product_totals = purchase_votes.groupBy("product").agg(vote_sums.alias("tally"))
    joined = lookup_join(
        lookup_join(purchases, product_totals, ["product"], "inner"),
        votes,
        ["buyer"],
        "inner",
    )

    other_votes = [f"(tally[{k}] - vote[{k}])" for k in range(NUM_CLUSTERS)]
    joined = joined.withColumn(
        "voters", expr(" + ".join(other_votes)) + _FIXED_POINT_SCALE
    )
    lifts = [
        f"({vote} * {sum(totals) / total}D + {_FIXED_POINT_SCALE}) / voters"
        for vote, total in zip(other_votes, totals)
    ]
    evidence = [
        f"sum(bigint({_FIXED_POINT_SCALE} * ln({lift} + {_MIN_LIFT}))) / {_FIXED_POINT_SCALE} / sqrt(count(*))"
        for lift in lifts
    ]
    buyer_evidence = joined.groupBy("buyer").agg(
        F.count("*").alias("bought"), array(*map(expr, evidence)).alias("evidence")
    )
    return buyer_evidence.withColumn(
        "odds", expr("transform(evidence, part -> exp(part - array_max(evidence)))")
    )


def rank_catalog(
    purchases: DataFrame, buyers: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank all products per cluster, from 0, by ``score``: the smoothed share of members who bought the product."""
    cluster_sizes = dict(buyers.groupBy("taste").count().collect())
    total_buyers = sum(cluster_sizes.values())

    def build_score(k: int) -> Column:
        smoothed_count = (
            count_if(col("taste") == k) + _PRIOR_STRENGTH * F.count("*") / total_buyers
        )
        return struct(
            lit(k).alias("taste"),
            (smoothed_count / (cluster_sizes[k] + _PRIOR_STRENGTH)).alias("score"),
        )

    by_product = lookup_join(purchases, buyers, ["buyer"]).groupBy("product")
    scored = by_product.agg(
        array(*map(build_score, cluster_sizes)).alias("likings")
    ).join(products, "product", "left")
    scores = materialize(scored.select("product", "product_id", inline("likings")))
    scores = scores.withColumn("worse", -col("score"))
    ranked = Timeline.fit(scores, ["taste"], ["worse", "product_id"]).scan(
        scores, total_before={"rank": lit(1)}
    )
    return ranked.drop("worse")


def recommend(sold_lines: DataFrame, count: int) -> DataFrame:
    """Return each buyer's top ``count`` products among those that others have bought and they have not."""
    pairs = materialize(sold_lines.select("customer_id", "product_id").distinct())
    if pairs.isEmpty():
        return pairs.select(
            "customer_id",
            lit(1).alias("position"),
            "product_id",
            lit(0.0).alias("score"),
        )
    customers = _index_ids(pairs, "customer_id", "buyer")
    products = _index_ids(pairs, "product_id", "product")
    indexed = lookup_join(
        lookup_join(pairs, products.drop("bought"), ["product_id"]),
        customers,
        ["customer_id"],
    )
    purchases = materialize(indexed.select("buyer", "product"))
    buyers = materialize(assign_clusters(purchases, customers))

    # For a buyer with n purchased products, the top n + count ranks contain enough new ones. Generate the ranks
    # in chunks so that row and task sizes stay bounded for heavy buyers.
    max_rank = col("bought") + count - 1
    rank_chunks = buyers.withColumn(
        "first", explode(sequence(lit(0), max_rank, lit(_RANKS_PER_ROW)))
    )
    ranks = sequence("first", least(col("first") + _RANKS_PER_ROW - 1, max_rank))
    buyer_ranks = rank_chunks.repartition("buyer", "first").withColumn(
        "rank", explode(ranks)
    )
    ranked = rank_catalog(purchases, buyers, products).where(
        col("rank") <= buyers.agg(F.max(max_rank)).first()[0]
    )
    candidates = lookup_join(buyer_ranks, ranked, ["taste", "rank"], "inner")
    unpurchased = candidates.join(purchases, ["buyer", "product"], "left_anti")
    recommendations = top_n_per_key(unpurchased, ["buyer"], ["rank"], count).join(
        customers, "buyer"
    )
    return recommendations.select("customer_id", "position", "product_id", "score")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    count: int = 10,
    root: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Train on orders before the cutoff and publish the top ``count`` recommendations for each buyer."""
    history = (
        open_retail(spark, data_dir)
        .sold_lines()
        .where(col("timestamp") < utc_midnight(cutoff))
    )
    return resolve_warehouse(spark, root, environment).publish(
        "product_recommendations", recommend(history, count)
    )
