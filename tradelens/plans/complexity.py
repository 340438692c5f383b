"""Economic complexity: who exports many things that few others do.

Countries and the categories in which they specialise form a network. Taking
means over neighbours back and forth leaves, besides a constant, one slowest
changing pattern: the complexity of countries and categories. Spark reduces the
network to one number per pair of categories; the pattern is the second
eigenvector of that small table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.plans.totals import category_exports, specialisation

#: The pairs of categories are gathered for the eigenvector; a code list has about a hundred.
MOST_CATEGORIES = 2_000
#: Eigenvalues closer than this count as equal.
SAME = 1e-9


def second_pattern(pairs: list[tuple[str, str, float]]) -> dict[str, float | None]:
    """The second eigenvector by category, or nulls where no single one is second.

    ``pairs`` holds, for two categories, the sum over the countries specialised
    in both of 1 / (the country's number of categories); a category with itself
    also gives its weight on the diagonal, its number of countries, as the sum of its row.
    """
    names = sorted({a for a, _, _ in pairs})
    place = {name: i for i, name in enumerate(names)}
    shared = np.zeros((len(names), len(names)))
    for a, b, amount in pairs:
        shared[place[a], place[b]] = amount
    # Means over neighbours are not symmetric, but this similar matrix is.
    root = np.sqrt(shared.sum(1))
    values, vectors = np.linalg.eigh(shared / np.outer(root, root)) if names else ([], None)
    single = len(names) > 1 and values[-2] > SAME and values[-1] - values[-2] > SAME and (len(names) == 2 or values[-2] - values[-3] > SAME)
    return {name: float(vectors[i, -2] / root[i]) if single else None for name, i in place.items()}


def economic_complexity_ranking(records: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Rank countries and categories by complexity, from the exports of all years from first to last.

    ``complexity`` has mean 0 and standard deviation 1 among countries and among
    categories. It is null where the network has no second pattern, as with a
    single category or with groups of countries that share none.
    """
    years = F.col("year").between(first_year if first_year is not None else 0, last_year if last_year is not None else 9999)
    exports = category_exports(records.where(years)).checkpoint()
    links = specialisation(exports).where(F.col("specialisation") >= 1 - 1e-9).select("country", "category").checkpoint()
    if links.select("category").distinct().count() > MOST_CATEGORIES:
        raise ValueError(f"more than {MOST_CATEGORIES} categories")

    counted = links.withColumn("share", 1 / F.count(F.lit(1)).over(Window.partitionBy("country")))
    other = links.withColumnRenamed("category", "other")
    pairs = counted.join(other, "country").groupBy("category", "other").agg(F.sum("share").alias("amount"))
    pattern = second_pattern([tuple(r) for r in pairs.collect()])
    scores = links.sparkSession.createDataFrame(list(pattern.items()), "category string, score double")

    countries = links.join(scores, "category").groupBy("country").agg(F.count(F.lit(1)).alias("n_links"), F.avg("score").alias("complexity"))
    sign = F.when(F.corr("complexity", "n_links").over(Window.partitionBy()) < 0, -1).otherwise(1)
    countries = countries.withColumn("complexity", F.col("complexity") * sign).checkpoint()
    categories = links.join(countries.select("country", "complexity"), "country").groupBy("category").agg(
        F.count(F.lit(1)).alias("n_links"), F.avg("complexity").alias("complexity")
    )

    kind = Window.partitionBy("kind")
    both = countries.select(F.lit("country").alias("kind"), F.col("country").alias("name"), "n_links", "complexity").unionByName(
        categories.select(F.lit("category").alias("kind"), F.col("category").alias("name"), "n_links", "complexity")
    )
    spread = F.stddev_pop("complexity").over(kind)
    scaled = both.withColumn("complexity", F.when(spread > 0, (F.col("complexity") - F.avg("complexity").over(kind)) / spread))
    return scaled.withColumn("position", F.row_number().over(kind.orderBy(F.desc("complexity"), "name")).cast("bigint"))
