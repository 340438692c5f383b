"""Prices and weights from unit values: an export price index and estimates of missing net weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.plans.totals import exact_sum, is_detail, medians, usable_weight


def possible_exports(lines: DataFrame) -> DataFrame:
    """Lines that name exports anywhere, so that repeats of other lines need not be found."""
    return lines.where(F.lower("line").contains("export"))


def export_price_index(records: DataFrame) -> DataFrame:
    """How export prices changed from year to year, per country and (with country null) worldwide.

    Only commodities exported in both of two neighbouring years are compared.
    Their prices per kilogram are weighted with the amounts of the earlier and
    of the later year, and the change is the geometric mean of the two results.
    Changes multiply to an index that starts at 100 in ``base_year``, and again
    after each year that has nothing to compare with.
    """
    exports = records.where((F.col("flow") == "EXPORT") & (F.col("trade_usd") > 0) & usable_weight() & is_detail())
    per_country = exports.groupBy(F.upper("country").alias("country"), "year", "comm_code").agg(
        exact_sum("trade_usd").alias("usd"), F.sum("weight_kg").alias("now_kg")
    )
    everywhere = per_country.groupBy("year", "comm_code").agg(exact_sum("usd").alias("usd"), F.sum("now_kg").alias("now_kg"))
    sums = per_country.unionByName(everywhere.withColumn("country", F.lit(None).cast("string")))
    sums = sums.withColumn("now_usd", F.col("usd").cast("double"))

    by_year = Window.partitionBy("country", "comm_code").orderBy("year")
    matched = F.lag("year").over(by_year) == F.col("year") - 1
    compared = sums.select(
        "*", F.when(matched, F.lag("now_usd").over(by_year)).alias("before_usd"), F.when(matched, F.lag("now_kg").over(by_year)).alias("before_kg")
    )
    now, before = F.col("now_usd") / F.col("now_kg"), F.col("before_usd") / F.col("before_kg")
    amounts_before = F.sum(now * F.col("before_kg")) / F.sum("before_usd")
    amounts_now = F.sum(F.when(F.col("before_usd").isNotNull(), F.col("now_usd"))) / F.sum(before * F.col("now_kg"))
    changes = compared.groupBy("country", "year").agg(
        F.count("before_usd").alias("n_matched"), F.sqrt(amounts_before * amounts_now).alias("price_change")
    )

    base = F.max(F.when(F.col("price_change").isNull(), F.col("year"))).over(Window.partitionBy("country").orderBy("year"))
    chain = Window.partitionBy("country", "base_year").orderBy("year")
    index = 100 * F.product(F.coalesce("price_change", F.lit(1.0))).over(chain)
    return changes.withColumn("base_year", base).select("country", "year", "n_matched", "price_change", index.alias("price_index"), "base_year")


def estimated_net_weights(records: DataFrame) -> DataFrame:
    """The net weight of every record: as reported, or its value at the usual price per kilogram.

    The usual price is the median of the same commodity in the same year or,
    where that year has none, in all years. ``basis`` says which was used.
    ``records`` is read several times and should be a stored table.
    """
    rows = records.where(is_detail()).select("feed_file", "byte_offset", "comm_code", "year", "trade_usd", F.when(usable_weight(), F.col("weight_kg")).alias("weight_kg"))
    donors = rows.where((F.col("trade_usd") > 0) & F.col("weight_kg").isNotNull()).select(
        "comm_code", F.struct("comm_code", "year").alias("code_year"), (F.col("trade_usd") / F.col("weight_kg")).alias("unit_value")
    )
    yearly = medians(donors, "code_year", "unit_value").select("code_year.*", F.col("median").alias("year_price"))
    overall = medians(donors, "comm_code", "unit_value").withColumnRenamed("median", "price")
    priced = rows.join(yearly, ["comm_code", "year"], "left").join(overall, "comm_code", "left")

    def first_of(reported: Column | str, nothing: Column | str, year: Column | str, commodity: Column | str) -> Column:
        return (
            F.when(F.col("weight_kg").isNotNull(), reported).when(F.col("trade_usd") <= 0, nothing)
            .when(F.col("year_price").isNotNull(), year).when(F.col("price").isNotNull(), commodity).otherwise(nothing)
        )

    weight = first_of(F.col("weight_kg"), F.lit(None), F.col("trade_usd") / F.col("year_price"), F.col("trade_usd") / F.col("price"))
    return priced.select(
        "feed_file", "byte_offset", "comm_code", "year", "trade_usd", weight.alias("net_weight_kg"),
        first_of("reported", "none", "year", "commodity").alias("basis"),
    )
