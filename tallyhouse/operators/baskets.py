"""Market basket analysis. A basket is the set of products with the same invoice number.

All results are exact and include every basket, regardless of size.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_sum
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.kernels import count_partners
from tallyhouse.operators.ranking import global_aggregate, top_per_group
from tallyhouse.session import (
    repartition_for_compute,
    materialize,
    estimate_num_partitions,
)

PRODUCTS_PER_SLICE = 1024
BASKETS_PER_SALT = 50_000
# An item takes a few bytes in storage, but hundreds once joined with its array of partners.
ITEMS_PER_TASK = 400_000


def basket_items(sales: DataFrame) -> DataFrame:
    """Materialize the distinct (`basket`, `product`) pairs, where `product` is the numeric stock code."""
    product = F.col("stock_code").cast("bigint")
    return materialize(
        sales.select(
            F.col("invoice_no").alias("basket"), product.alias("product")
        ).distinct()
    )


def count_cooccurrences(
    items: DataFrame,
    min_shared: int,
    min_fraction: float = 0.0,
    slice_size: int = PRODUCTS_PER_SLICE,
    baskets_per_salt: int = BASKETS_PER_SALT,
) -> DataFrame:
    """Count pairs of `basket_items` that share at least `min_shared` baskets and `min_fraction` of each one's baskets.

    Returns each pair once: `product`, `partner`, `shared`, `product_baskets` and `partner_baskets`.

    To avoid shuffling raw pairs, each product's baskets are sent as arrays to one task, which counts its
    partners and prunes the infrequent ones. Three techniques limit skew:

    - Baskets are shuffled in slices of about `slice_size` products.
    - Products in more than `baskets_per_salt` baskets are salted across several tasks.
    - Each product's `min_shared` - 1 largest oversized baskets are deferred. They cannot meet the threshold
      on their own, so they are never expanded, only checked against candidate pairs from other baskets.
    """
    oversized_baskets = materialize(
        items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > slice_size)
    )
    oversized_items = items.join(oversized_baskets, "basket")
    deferred = (
        top_per_group(
            oversized_items, "product", [F.desc("size"), "basket"], min_shared - 1
        )
        .groupBy("product")
        .agg(F.collect_list("basket").alias("deferred"))
    )
    products = materialize(
        items.groupBy("product")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_shared)
        .join(deferred, "product", "left")
        .withColumn("deferred", F.coalesce("deferred", F.array()))
        .withColumn(
            "needed",
            F.greatest(F.lit(min_shared), F.ceil(F.col("baskets") * min_fraction)),
        )
    )
    frequent_items = (
        items.join(products, "product")
        .join(oversized_baskets, "basket", "left")
        .fillna({"size": slice_size})
    )
    num_partitions = max(
        estimate_num_partitions(frequent_items),
        math.ceil(items.count() / ITEMS_PER_TASK),
    )
    pairs = _generate_candidate_pairs(
        frequent_items, slice_size, baskets_per_salt, num_partitions
    )
    if not oversized_baskets.isEmpty():
        pairs = _add_deferred_baskets(pairs, products, oversized_items)
    for side in ("product", "partner"):
        side_counts = products.select(
            F.col("product").alias(side),
            F.col("baskets").alias(f"{side}_baskets"),
            "needed",
        )
        pairs = (
            pairs.join(side_counts, side)
            .filter(F.col("shared") >= F.col("needed"))
            .drop("needed")
        )
    return pairs.select(
        "product", "partner", "shared", "product_baskets", "partner_baskets"
    )


def _generate_candidate_pairs(
    frequent_items: DataFrame,
    slice_size: int,
    baskets_per_salt: int,
    num_partitions: int,
) -> DataFrame:
    """Count pairs in non-deferred baskets, keeping those that could meet the threshold with the deferred ones."""
    slice_count = F.ceil(F.col("size") / slice_size)
    salt_count = F.ceil(F.col("baskets") / baskets_per_salt)
    # Order products by hash in every basket, so each pair is counted only under its first product.
    product_hash = F.pmod(F.xxhash64("product"), F.lit(2**31))
    slice_index = F.shiftright(product_hash * slice_count, 31)
    slices = (
        frequent_items.select("basket", "product", slice_index.alias("slice"))
        .repartition(num_partitions, "basket", "slice")
        .groupBy("basket", "slice")
        .agg(
            F.sort_array(F.collect_list(F.struct(product_hash, "product")))[
                "product"
            ].alias("partners")
        )
    )
    slice_lookups = frequent_items.filter(
        ~F.array_contains("deferred", F.col("basket"))
    ).select(
        "basket",
        F.explode(F.sequence(slice_index, slice_count - 1)).alias("slice"),
        "product",
        F.pmod(F.xxhash64("basket"), salt_count).alias("salt"),
        # Tasks see only partial counts for a salted product, so they cannot prune its pairs.
        F.when(salt_count > 1, 1)
        .otherwise(F.col("needed") - F.size("deferred"))
        .alias("floor"),
    )
    later_partners = F.slice(
        "partners",
        F.array_position("partners", F.col("product")) + 1,
        F.size("partners"),
    )
    return (
        slice_lookups.repartition(num_partitions, "basket", "slice")
        .join(slices, ["basket", "slice"])
        .select("product", "salt", "floor", later_partners.alias("partners"))
        .repartition(num_partitions, "product", "salt")
        .sortWithinPartitions("product")
        .mapInArrow(count_partners, "product bigint, partner bigint, shared bigint")
        .groupBy("product", "partner")
        .agg(F.sum("shared").alias("shared"))
    )


def _add_deferred_baskets(
    pairs: DataFrame, products: DataFrame, oversized_items: DataFrame
) -> DataFrame:
    basket_contents = oversized_items.select(
        "basket", F.col("product").alias("partner"), F.lit(True).alias("present")
    )
    return (
        pairs.join(products, "product")
        .select(
            "product", "partner", "shared", F.explode_outer("deferred").alias("basket")
        )
        .join(basket_contents, ["basket", "partner"], "left")
        .groupBy("product", "partner")
        .agg((F.max("shared") + F.count("present")).alias("shared"))
    )


def product_pairs(sales: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_shared` baskets, with their lift."""
    items = basket_items(sales)
    sides = [
        F.struct(
            F.col(side).cast("string").alias("code"),
            F.col(f"{side}_baskets").alias("baskets"),
        )
        for side in ("product", "partner")
    ]
    a, b = F.least(*sides), F.greatest(*sides)
    total_baskets = global_aggregate(items, F.count_distinct("basket").cast("double"))
    return count_cooccurrences(items, min_shared).select(
        a["code"].alias("stock_code_a"),
        b["code"].alias("stock_code_b"),
        F.col("shared").alias("baskets"),
        a["baskets"].alias("baskets_a"),
        b["baskets"].alias("baskets_b"),
        (
            total_baskets
            * F.col("shared")
            / F.col("product_baskets")
            / F.col("partner_baskets")
        ).alias("lift"),
    )


def product_families(
    sales: DataFrame, min_shared: int = 3, min_jaccard: float = 0.25
) -> DataFrame:
    """Group all products into families (connected components), each identified by its minimum stock code.

    An edge requires at least `min_shared` shared baskets and a Jaccard similarity of at least `min_jaccard`.
    """
    pairs = count_cooccurrences(basket_items(sales), min_shared, min_jaccard)
    union_size = F.col("product_baskets") + F.col("partner_baskets") - F.col("shared")
    edges = pairs.filter(F.col("shared") >= min_jaccard * union_size).select(
        F.col("product").cast("string"), F.col("partner").cast("string")
    )
    members = materialize(
        sales.groupBy("stock_code")
        .agg(money_sum("revenue").alias("revenue"))
        .join(
            find_connected_components(edges, "product", "partner").toDF(
                "stock_code", "root"
            ),
            "stock_code",
            "left",
        )
        .select(
            "stock_code", F.coalesce("root", "stock_code").alias("family"), "revenue"
        )
    )
    families = materialize(
        members.groupBy("family").agg(
            F.count("*").alias("family_size"),
            money_sum("revenue").alias("family_revenue"),
        )
    )
    return members.join(families, "family").select(
        "stock_code", "family", "family_size", "family_revenue"
    )


def frequent_itemsets(
    sales: DataFrame, min_baskets: int = 10, min_support: float = 0.02
) -> DataFrame:
    """Find itemsets of any size that occur in at least `min_baskets` baskets and meet `min_support`.

    Infrequent products are pruned before baskets are built, which bounds even the largest basket by the
    mean basket size divided by `min_support`, and identical baskets are merged. Each pass then extends
    only the frequent itemsets by one product, within their partitions. Only counts are shuffled, whereas
    FP-growth would gather all baskets of a product, at least `min_support` of the data, in one task.
    """
    items = basket_items(sales)
    total_baskets = items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    frequent_products = materialize(
        items.groupBy("product").count().filter(F.col("count") >= min_count)
    )
    baskets = (
        items.join(frequent_products, "product", "left_semi")
        .groupBy("basket")
        .agg(
            F.sort_array(F.collect_list(F.col("product").cast("string"))).alias("rest")
        )
        .groupBy("rest")
        .agg(
            F.count("*").alias("baskets"),
            F.lit(None).cast("string").alias("stock_codes"),
        )
    )
    occurrences = repartition_for_compute(baskets)
    levels = []
    # Apriori property: a frequent itemset of size n + 1 has n + 1 frequent subsets of size n.
    while not levels or levels[-1].count() > len(levels):
        candidates = (
            materialize(occurrences)
            .select("*", F.posexplode("rest").alias("place", "code"))
            .select(
                F.concat_ws(",", "stock_codes", "code").alias("stock_codes"),
                F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
                "baskets",
            )
        )
        support_counts = candidates.groupBy("stock_codes").agg(
            F.sum("baskets").alias("baskets")
        )
        levels.append(materialize(support_counts.filter(F.col("baskets") >= min_count)))
        occurrences = candidates.filter(F.size("rest") > 0).join(
            levels[-1], "stock_codes", "left_semi"
        )
    return reduce(DataFrame.union, levels).select(
        "stock_codes",
        F.size(F.split("stock_codes", ",")).alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )
