"""Items that often come together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDE = 100      # items of a basket from which its pairs are made by several tasks


def frequent_pairs(lines: DataFrame, basket: str, item: str, min_share: str = "0.001") -> DataFrame:
    """``item_a, item_b, both, n_a, n_b, lift`` of the items that share at least ``min_share`` of all baskets.

    ``both`` counts the baskets with both items, ``n_a`` and ``n_b`` those with each one, and ``lift`` is
    the number of shared baskets over that expected by chance. Repeated lines count once, and so do
    lines without item or basket not at all. ``min_share`` is a decimal number, so the limit is exact.

    Items too rare to reach the limit alone are dropped before any pair is made. What is left of a
    basket is bounded by the number of frequent items, which depends on the share and not on the
    number of baskets. The pairs of wide baskets are made in other tasks, item by item, and all pairs
    are counted before they are shuffled.
    """
    held = lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct().checkpoint()
    total = held.select("basket").distinct().count()
    least = F.lit(Decimal(min_share)) * F.lit(total)
    counts = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    baskets = (held.join(counts.select("item"), "item").groupBy("basket")
               .agg(F.sort_array(F.collect_list("item")).alias("items")).where(F.size("items") > 1))
    heads = baskets.select("basket", F.size("items").alias("width"), F.posexplode("items").alias("at", "item_a"), "items").select(
        "basket", "width", "item_a", F.slice("items", F.col("at") + 2, F.col("width")).alias("others"))
    heads = heads.where(F.col("width") <= WIDE).unionByName(heads.where(F.col("width") > WIDE).repartition("basket", "item_a"))
    pairs = (heads.select("item_a", F.explode("others").alias("item_b")).groupBy("item_a", "item_b")
             .agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= least))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    expected = F.col("n_a").cast("double") * F.col("n_b")
    return pairs.select("item_a", "item_b", "both", "n_a", "n_b", (F.col("both").cast("double") * total / expected).alias("lift"))
