"""Models over the typed trade table: country trade-profile clusters,
category prediction from the commodity description and code, and a
next-year value forecast per country.

The heavy part of each is a grouped aggregate over the trade rows (value per
country and category, token counts per category, yearly totals); the
models then train on the small aggregated tables with Spark ML or, for the
forecast, closed-form least squares written as aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.sources.sinks import checkpoint_dir

# ------------------------------------------------------------ clusters


def category_shares(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Per upper-cased country: its share of trade value in each category, as a dense vector.

    The vector has one place for each category of the code list, in order, and
    a first one for all others. Rows without a category or value are ignored.
    """
    valued = clean.where(F.col("category").isNotNull() & (F.col("trade_usd") > 0)).select(
        F.upper("country").alias("country"), "category", F.col("trade_usd").cast("double").alias("value")
    )
    per_cat = valued.groupBy("country", "category").agg(F.sum("value").alias("value"))
    listed = sorted(r[0] for r in codes.select(F.lower(F.trim("category"))).distinct().dropna().collect())
    place = F.array_position(F.array(*map(F.lit, listed)), F.col("category")).cast("int")
    per_place = per_cat.groupBy("country", place.alias("idx")).agg(
        F.sum("value").alias("value"), F.max(F.struct("value", "category")).alias("top")
    )
    per_country = per_place.groupBy("country").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "value"))).alias("by_idx"),
        F.sum("value").alias("total"),
        F.max("top").alias("top"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(len(listed))),
        lambda i: F.coalesce(F.element_at("by_idx", i), F.lit(0.0)) / F.col("total"),
    )
    return per_country.select(
        "country", "total", F.col("top.category").alias("top_category"),
        (F.col("top.value") / F.col("total")).alias("top_share"), array_to_vector(shares).alias("features"),
    )


def country_trade_profile_clusters(clean: DataFrame, codes: DataFrame, k: int = 6, seed: int = 7, max_iter: int = 100) -> DataFrame:
    """K-means over category-share vectors, iterated until the centres stop moving.

    Returns one row per country: its cluster, distance to the cluster
    centre, total value and largest category.
    """
    checkpoint_dir(clean.sparkSession)
    profiles = category_shares(clean, codes).checkpoint()
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features").fit(profiles)
    centers = model.clusterCenters()
    out = model.transform(profiles)
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    diff = F.zip_with(vector_to_array("features"), F.element_at(centre_arr, F.col("prediction") + 1),
                      lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return out.select(
        "country", F.col("prediction").alias("cluster"), dist.alias("distance"),
        F.col("total").cast("double").alias("total_value"), "top_category", "top_share",
    )


# --------------------------------------------------- category prediction


def _text(df: DataFrame) -> DataFrame:
    # Words of the description plus the code's chapter (first two digits) as tokens; the
    # chapter tells more than a word, so it counts as several.
    chapter = F.when(
        F.col("comm_code").rlike(r"\A[0-9]{6}\z"), F.repeat(F.concat(F.lit(" chapter"), F.substring("comm_code", 1, 2)), F.lit(5))
    )
    return df.withColumn("text", F.concat_ws(" ", F.lower(F.coalesce("commodity", F.lit(""))), chapter))


def category_from_description(lines: DataFrame, codes: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Predict the category of every line from its description and its code's chapter.

    A naive Bayes model learns from the code list and from lines that have a
    listed category. All rows of a ``test_share`` of the codes, chosen by a
    hash, stay out of the training; they are marked ``held_out``, so accuracy
    is measured on codes the model has never seen. ``correct`` is null for
    lines without a category.
    """
    listed = codes.select("commodity", "comm_code", F.lower(F.trim("category")).alias("category"))
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip").fit(listed)
    held_out = F.coalesce(F.pmod(F.xxhash64("comm_code", F.lit("held out")), F.lit(1000)) < int(1000 * test_share), F.lit(False))
    rows = _text(lines).withColumn("held_out", held_out)
    known = _text(listed).select("category", "comm_code", "text").unionByName(rows.select("category", "comm_code", "text"))
    train = known.where(~held_out & F.col("category").isNotNull())
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 15),
        IDF(inputCol="tf", outputCol="features"),
    ]).fit(train)
    model = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5).fit(
        indexer.transform(words.transform(train))
    )
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_label.transform(model.transform(words.transform(rows))).select(
        "feed_file", "byte_offset", "comm_code", "commodity", "category", "predicted", "held_out",
        (F.col("predicted") == F.col("category")).alias("correct"),
    )


# -------------------------------------------------------------- forecast


def yearly_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.upper("country").alias("country"), "year").agg(
        F.sum(F.col("trade_usd").cast("double")).alias("total")
    )


#: Squared years that pull a country's trend towards none; ten years of totals have 82 of their own.
TREND_PRIOR = 10.0


def trade_value_forecast(clean: DataFrame) -> DataFrame:
    """Next-year total trade value per country from its yearly growth.

    A line is fitted to the logarithms of the totals, with a slope shrunk
    towards zero, so that few years give little trend and a forecast is never
    negative; a negative total counts as zero. All sums are aggregated per country; no series is gathered.
    """
    t = yearly_totals(clean).select("country", "year", "total", F.log1p(F.greatest("total", F.lit(0.0))).alias("y"))
    s = t.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.avg("year").alias("mean_year"), F.avg("y").alias("mean_y"),
        F.covar_pop("year", "y").alias("covariance"), F.var_pop("year").alias("variance"),
        F.max("year").alias("last_year"),
        F.max_by("total", "year").alias("last_total"),
    )
    n = F.col("n_years")
    slope = n * F.col("covariance") / (n * F.col("variance") + TREND_PRIOR)
    nxt = F.col("last_year") + 1
    return s.select(
        "country", "n_years", "last_year", "last_total",
        slope.alias("growth"),
        nxt.alias("forecast_year"),
        F.greatest(F.lit(0.0), F.expm1(F.col("mean_y") + slope * (nxt - F.col("mean_year")))).alias("forecast_value"),
    )
