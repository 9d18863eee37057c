"""Market basket analysis: find products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup, union_by_name
from tallyline.operators.ranking import top_k
from tallyline.operators.shop.carts import MAX_CART_LINES
from tallyline.operators.shop.reports import IS_NOT_CANCELED
from tallyline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_concurrently,
)

TOP_COMPANIONS = 5
MIN_COOCCURRENCES = 2

_PAIR_KEYS = ("product_id", "companion_id")


def _count_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count product pairs in baskets of bounded size.

    Identical baskets are exploded once, and each pair is counted in one direction before being mirrored.
    """
    return (
        basket_items.groupBy("order_id")
        .agg(F.expr("sort_array(collect_list(product_id)) AS basket"))
        .filter("size(basket) > 1")
        .groupBy("basket")
        .count()
        .selectExpr("*", "posexplode(basket) AS (position, first)")
        .selectExpr(
            "first",
            "explode(slice(basket, position + 2, size(basket))) AS second",
            "count",
        )
        .groupBy("first", "second")
        .agg(F.sum("count").alias("together"))
        .selectExpr(
            "stack(2, first, second, second, first) AS (product_id, companion_id)",
            "together",
        )
    )


def _find_candidate_pairs(
    pairs: DataFrame,
    basket_items: DataFrame,
    products: DataFrame,
    k: int,
    min_cooccurrences: int,
) -> DataFrame:
    """Find the pairs that could reach a product's top ``k`` through oversized baskets alone.

    A companion's support is an upper bound on its co-occurrence count, so it must reach the product's
    ``floor``, its k-th highest count so far. Products with the same signature are equivalent, so one
    represents the group, and only the group's ``k + 1`` smallest ids can qualify as companions.
    """
    kth_pairs = top_k(pairs, ["product_id"], [F.desc("together")], k, "place").filter(
        f"place = {k}"
    )
    thresholds = products.join(
        kth_pairs.select("product_id", "together"), "product_id", "left"
    )
    eligible_products = thresholds.withColumn(
        "floor", F.greatest("together", F.lit(min_cooccurrences))
    ).filter("support >= floor")
    representatives = eligible_products.groupBy("signature").agg(
        F.min("product_id").alias("product_id"), F.min("floor").alias("floor")
    )
    companion_groups = (
        top_k(
            products.filter(f"support >= {min_cooccurrences}"),
            ["signature"],
            ["product_id"],
            k + 1,
            "place",
        )
        .groupBy("signature", "support")
        .agg(
            F.min("product_id").alias("product_id"),
            F.collect_list("product_id").alias("least_ids"),
        )
    )
    basket_companions = lookup(
        basket_items, companion_groups, "product_id", "inner"
    ).select("order_id", "support", "least_ids")
    cooccurrences = (
        lookup(
            lookup(basket_items, representatives, "product_id", "inner"),
            basket_companions,
            "order_id",
            "inner",
        )
        .filter("support >= floor")
        .groupBy("signature", F.sort_array("least_ids").alias("ids"))
        .count()
        .withColumn("companion_id", F.explode("ids"))
    )
    top_companions = top_k(
        cooccurrences, ["signature"], [F.desc("count"), "companion_id"], k + 1, "place"
    )
    return (
        lookup(eligible_products, top_companions, "signature", "inner")
        .filter("product_id != companion_id")
        .select(*_PAIR_KEYS)
    )


def _add_oversized_basket_counts(
    pairs: DataFrame, basket_items: DataFrame, k: int, min_cooccurrences: int
) -> DataFrame:
    """Add exact counts from oversized baskets for existing pairs and any others that could reach the top ``k``.

    A product's ``signature`` is a 128-bit digest of the set of oversized baskets that contain it.
    """
    digest = "struct(count(*), bit_xor(xxhash64(order_id)), bit_xor(xxhash64(order_id, order_id))) AS signature"
    pairs, products = materialize_concurrently(
        pairs,
        basket_items.groupBy("product_id").agg(
            F.count("*").alias("support"), F.expr(digest)
        ),
    )
    candidate_pairs = _find_candidate_pairs(
        pairs, basket_items, products, k, min_cooccurrences
    )
    all_pairs = materialize(
        union_by_name([pairs, candidate_pairs])
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("together").alias("together"))
    )
    support_counts = products.drop("signature")
    pairs_with_support = lookup(all_pairs, support_counts, "product_id", "inner")
    oriented_pairs = lookup(
        pairs_with_support,
        support_counts.toDF("companion_id", "other_support"),
        "companion_id",
        "inner",
    ).selectExpr(
        *_PAIR_KEYS,
        "IF(support <= other_support, product_id, companion_id) AS rarer",
        "IF(support <= other_support, companion_id, product_id) AS commoner",
    )
    candidate_baskets = lookup(
        oriented_pairs,
        basket_items.selectExpr("order_id", "product_id AS rarer"),
        "rarer",
        "inner",
    )
    matched_baskets = lookup(
        candidate_baskets,
        basket_items.selectExpr("order_id", "product_id AS commoner"),
        ["order_id", "commoner"],
        "inner",
    )
    partial_counts = union_by_name(
        [all_pairs, matched_baskets.selectExpr(*_PAIR_KEYS, "1L AS together")]
    )
    return partial_counts.groupBy(*_PAIR_KEYS).agg(F.sum("together").alias("together"))


def products_bought_together(
    orders: DataFrame,
    order_items: DataFrame,
    k: int = TOP_COMPANIONS,
    min_cooccurrences: int = MIN_COOCCURRENCES,
    cart_size: int = MAX_CART_LINES,
) -> DataFrame:
    """Return each product's top ``k`` co-purchased products in non-canceled orders, with confidence and lift.

    Pairs are enumerated only for baskets of at most ``cart_size`` products, the API limit by default.
    Larger baskets are still counted exactly by a separate path, so ``cart_size`` never affects the result.
    """
    non_canceled_orders = orders.filter(IS_NOT_CANCELED).selectExpr("id AS order_id")
    basket_items = materialize(
        lookup(order_items, non_canceled_orders, "order_id", "left_semi")
        .select("order_id", "product_id")
        .distinct()
    )
    basket_sizes, metrics = materialize_with_metrics(
        basket_items.groupBy("order_id").count(),
        baskets="count(*)",
        oversized=f"count_if(count > {cart_size})",
    )
    if metrics["oversized"]:
        oversized = basket_sizes.filter(f"count > {cart_size}")
        pairs = _count_basket_pairs(
            lookup(basket_items, oversized, "order_id", "left_anti")
        )
        pairs = _add_oversized_basket_counts(
            pairs,
            lookup(basket_items, oversized, "order_id", "left_semi"),
            k,
            min_cooccurrences,
        )
    else:
        pairs = _count_basket_pairs(basket_items)

    ranked = top_k(
        pairs.filter(f"together >= {min_cooccurrences}"),
        ["product_id"],
        [F.desc("together"), "companion_id"],
        k,
        "companion_rank",
    )
    support_counts = basket_items.groupBy("product_id").count()
    ranked = ranked.join(support_counts.toDF("product_id", "own_baskets"), "product_id")
    return lookup(
        ranked,
        support_counts.toDF("companion_id", "companion_baskets"),
        "companion_id",
        "inner",
    ).selectExpr(
        "product_id",
        "companion_rank",
        "companion_id",
        "together",
        "together / own_baskets AS confidence",
        f"confidence * {metrics['baskets']} / companion_baskets AS lift",
    )
