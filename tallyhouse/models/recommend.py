"""Product recommendations per account, based on item-to-item similarity and overall popularity.

A product's score is the fraction of accounts that bought it plus its total similarity to the account's
purchases. Candidates are limited to neighbours of those purchases and the top popular products, so cost
scales with the number of purchases rather than with accounts times products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.outcome import Outcome, record_outcome
from tallyhouse.operators.baskets import basket_items, count_cooccurrences
from tallyhouse.operators.ranking import global_aggregate, running_totals, top_per_group
from tallyhouse.session import (
    repartition_for_compute,
    materialize,
    estimate_num_partitions,
)
from tallyhouse.sources.layers import replace_layer

CUSTOMER_HASH_COLUMN = "customer_id_hash"
ACCOUNT_COLUMN = "account"
PURCHASE_KEY = [ACCOUNT_COLUMN, "stock_code"]

# Pseudocount added to the similarity denominator to damp chance co-occurrences of rare products.
SHRINKAGE = 5
POSITIONS_PER_ROW = 10_000


def recommend_products(
    sales: DataFrame,
    place: str,
    k: int = 10,
    holdout_days: int = 90,
    min_shared: int = 3,
    min_fraction: float = 0.1,
) -> Outcome:
    """Recommend `k` products per account that it had not bought by `holdout_days` before the last sale.

    Two products are similar if they co-occur in at least `min_shared` baskets and `min_fraction` of each
    one's baskets. Holdout purchases are only used to count hits for the model and a popularity baseline.
    """
    last_sale_date = sales.agg(F.max("sale_date")).first()[0]
    in_history = F.col("sale_date") <= F.date_sub(
        F.lit(last_sale_date).cast("date"), holdout_days
    )
    history = sales.filter(in_history)
    # Use numeric surrogate keys, since the customer hash would dominate the size of each shuffled row.
    account_ids = materialize(
        sales.select(CUSTOMER_HASH_COLUMN)
        .distinct()
        .withColumn(ACCOUNT_COLUMN, F.monotonically_increasing_id())
    )
    sales_with_ids = sales.join(account_ids, CUSTOMER_HASH_COLUMN)
    purchases = materialize(
        sales_with_ids.filter(in_history).select(*PURCHASE_KEY).distinct()
    )
    popularity = replace_layer(_compute_popularity(purchases), f"{place}/popularity")
    neighbours = replace_layer(
        _find_similar_products(history, min_shared, min_fraction), f"{place}/neighbours"
    )

    baseline = materialize(_most_popular_unpurchased(purchases, popularity, k))
    recommendations = materialize(
        _rank_candidates(purchases, baseline, popularity, neighbours, k)
    )
    all_recommendations = recommendations.select(
        *PURCHASE_KEY, F.lit(True).alias("learned")
    ).union(baseline.select("*", F.lit(False)))
    hits = all_recommendations.join(
        sales_with_ids.filter(~in_history), PURCHASE_KEY, "left_semi"
    ).agg(
        F.count_if("learned").alias("hits"),
        F.count_if(~F.col("learned")).alias("baseline_hits"),
    )
    customer_recommendations = recommendations.join(account_ids, ACCOUNT_COLUMN).select(
        CUSTOMER_HASH_COLUMN, "rank", "stock_code", "score"
    )
    return record_outcome(
        customer_recommendations,
        place,
        {"tables": ["popularity", "neighbours"]},
        hits.first().asDict(),
    )


def _rank_candidates(
    purchases: DataFrame,
    baseline: DataFrame,
    popularity: DataFrame,
    neighbours: DataFrame,
    k: int,
) -> DataFrame:
    """Return each account's top `k` unpurchased products from `baseline` and the neighbours of `purchases`.

    No other product can rank in the top `k`: it has no similarity, and `k` candidates are more popular.
    """
    # Join popularity before the neighbour join fans out; `position` then serves as the product key.
    neighbour_popularity = popularity.withColumnRenamed("stock_code", "neighbour")
    similar_products = purchases.join(
        neighbours.join(neighbour_popularity, "neighbour"), "stock_code"
    )
    purchased_or_popular = purchases.withColumn("owned", F.lit(True)).union(
        baseline.withColumn("owned", F.lit(False))
    )
    score_components = (
        purchased_or_popular.join(popularity, "stock_code")
        .select(
            ACCOUNT_COLUMN, "position", "share", F.lit(0.0).alias("similarity"), "owned"
        )
        .union(
            similar_products.select(
                ACCOUNT_COLUMN, "position", "share", "similarity", F.lit(False)
            )
        )
    )
    # Co-locate each account's candidates so most are pruned locally. Salt large accounts to limit skew.
    salt_counts = purchases.groupBy(ACCOUNT_COLUMN).agg(
        F.ceil(F.count("*") / POSITIONS_PER_ROW).alias("salts")
    )
    salted = score_components.join(
        materialize(salt_counts.filter(F.col("salts") > 1)), ACCOUNT_COLUMN, "left"
    )
    salted = salted.withColumn(
        "salt", F.pmod("position", F.coalesce("salts", F.lit(1)))
    ).drop("salts")
    candidates = (
        repartition_for_compute(salted, ACCOUNT_COLUMN, "salt")
        .groupBy(ACCOUNT_COLUMN, "salt", "position")
        .agg(
            F.max("share").alias("share"),
            F.sum("similarity").alias("affinity"),
            F.bool_or("owned").alias("owned"),
        )
        .filter(~F.col("owned"))
        .withColumn("score", F.round(F.col("share") + F.col("affinity"), 9))
    )
    ranked = top_per_group(candidates, ACCOUNT_COLUMN, [F.desc("score"), "position"], k)
    return ranked.join(popularity, "position").select(
        ACCOUNT_COLUMN, "rank", "stock_code", "score"
    )


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's `share` of all accounts and its rank (`position`) by number of buyers."""
    buyer_counts = purchases.groupBy("stock_code").count()
    share = F.col("count") / global_aggregate(
        purchases, F.count_distinct(ACCOUNT_COLUMN)
    )
    ranked = running_totals(
        buyer_counts, [F.desc("count"), "stock_code"], position=F.lit(1)
    )
    return ranked.select("stock_code", "position", share.alias("share"))


def _find_similar_products(
    history: DataFrame, min_shared: int, min_fraction: float
) -> DataFrame:
    """Return all neighbours of each product, scored by Jaccard similarity over baskets with shrinkage."""
    pairs = count_cooccurrences(basket_items(history), min_shared, min_fraction)
    union_size = F.col("product_baskets") + F.col("partner_baskets") - F.col("shared")
    product = F.col("product").cast("string")
    partner = F.col("partner").cast("string")
    return pairs.select(
        F.stack(F.lit(2), product, partner, partner, product).alias(
            "stock_code", "neighbour"
        ),
        (F.col("shared") / (union_size + SHRINKAGE)).alias("similarity"),
    )


def _most_popular_unpurchased(
    purchases: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return the `k` most popular products that each account has not bought.

    For an account with n purchases, these are within the top n + `k` positions. Positions are generated
    in chunks so that large accounts are spread across many tasks.
    """
    start = F.col("start")
    max_position = F.col("count") + k
    candidates = (
        purchases.groupBy(ACCOUNT_COLUMN)
        .count()
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), max_position, F.lit(POSITIONS_PER_ROW))),
        )
        .repartition(estimate_num_partitions(purchases), ACCOUNT_COLUMN, "start")
        .withColumn(
            "position",
            F.explode(
                F.sequence(start, F.least(start + POSITIONS_PER_ROW - 1, max_position))
            ),
        )
        .join(popularity, "position")
    )
    return top_per_group(
        candidates.join(purchases, PURCHASE_KEY, "left_anti"),
        ACCOUNT_COLUMN,
        ["position"],
        k,
    ).select(*PURCHASE_KEY)
