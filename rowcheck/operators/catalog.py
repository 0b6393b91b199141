"""Events against the product list: prices that do not fit and product codes that are misspelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcheck.functions.text import strip_unicode_blanks
from rowcheck.operators.rules import silver_rows

LOWEST, HIGHEST = "0.85", "1.15"  # tills price within 15 % of the list
MAX_EDITS = 2


def price_fits(price: Column, base_price: Column) -> Column:
    """Whether tills may charge ``price``: within 15 % of the list price, limits rounded to cents. NaN never fits."""
    limit = lambda share: F.round(base_price.cast("decimal(18,4)") * F.lit(share).cast("decimal(3,2)"), 2).cast("double")
    return (price >= limit(LOWEST)) & (price <= limit(HIGHEST))


def misfit_prices(evaluated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid events whose price does not fit the list price of their product, with both and their ratio."""
    listed = catalog.select(F.col("sku").alias("listed_sku"), "base_price")
    priced = silver_rows(evaluated).join(listed, F.col("sku") == F.col("listed_sku")).drop("listed_sku")
    misfits = priced.filter(~price_fits(F.col("price"), F.col("base_price")))
    return misfits.withColumn("price_ratio", F.try_divide("price", "base_price"))


def shortened(text: Column, letters: int) -> Column:
    """All texts that up to ``letters`` deletions leave of ``text``, itself included."""
    one_less = lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
        lambda i: F.concat(F.substr(t, F.lit(1), i - F.lit(1)), F.substr(t, i + F.lit(1))),
    )
    found = F.array(text)
    for _ in range(letters):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, one_less))))
    return found


def sku_repairs(bronze: DataFrame, catalog: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each SKU value missing from ``catalog``, the listed SKUs at most ``max_edits`` letters away.

    Letter case and outer blanks do not count. Two texts that few edits part have a text in common
    that as few deletions leave of each, so only pairs that share one are compared. ``fitting_events`` of
    a value's ``events`` have a price that the listed SKU may cost.
    """
    listed = catalog.select(F.col("sku").alias("suggested_sku"), "base_price")
    prices = bronze.filter("sku IS NOT NULL").groupBy("sku", "price").agg(F.count(F.lit(1)).alias("n"))
    prices = prices.join(listed.select(F.col("suggested_sku").alias("sku")), "sku", "left_anti")
    longest = catalog.agg(F.max(F.length("sku"))).first()[0] or 0
    values = prices.select("sku").distinct().withColumn("clean", F.upper(strip_unicode_blanks(F.col("sku"))))
    values = values.filter(F.length("clean") <= longest + max_edits)
    left = values.select("sku", "clean", F.explode(shortened(F.col("clean"), max_edits)).alias("rest"))
    right = listed.select("*", F.explode(shortened(F.col("suggested_sku"), max_edits)).alias("rest"))
    pairs = (
        left.join(right, "rest")
        .select("sku", "suggested_sku", "base_price", F.levenshtein("clean", "suggested_sku").alias("distance"))
        .filter(F.col("distance") <= max_edits)
        .distinct()
    )
    fits = F.coalesce(price_fits(F.col("price"), F.col("base_price")), F.lit(False))
    return pairs.join(prices, "sku").groupBy("sku", "suggested_sku", "distance").agg(
        F.sum("n").alias("events"), F.sum(F.when(fits, F.col("n")).otherwise(F.lit(0))).alias("fitting_events")
    )
