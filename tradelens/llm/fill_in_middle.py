r"""Fill-in-the-middle examples: a document is cut into prefix, middle and suffix, and the middle goes last.

Cuts fall between lines. A regular expression counts the lines; a second one,
written for each row, repeats the pattern of a line as often as the prefix and
the middle have lines, and captures all three parts in one match. Its repeats
are possessive: they never give back a line, so a text of any number of lines
is read once, without a growing stack.

Where a text is cut, and which part comes first, depends only on its id and a
seed, so that a repeated run gives the same examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import table

LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"


def draws(doc_id: Column, seed: int, count: int) -> list[Column]:
    """Repeatable random numbers below 2^32 for an id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50, seed: int = 7) -> DataFrame:
    """One training example for each row of ``docs`` (doc_id, text).

    Columns: doc_id, n (lines of the text), form and output. ``percent`` of the
    texts are rearranged: as ``psm`` (prefix, suffix, middle), or for
    ``suffix_first_percent`` of them as ``spm``. The others, empty texts and
    texts that already contain a marker stay as they are, in form ``plain``. A
    null text counts as empty. Rows with equal ids are cut by the same draws.
    """
    text = F.coalesce("text", F.lit(""))
    first, second, third, fourth = draws(F.col("doc_id"), seed, 4)
    counted = docs.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(LINE)).cast("long").alias("n"))
    cuts = [draw % (F.col("n") + 1) for draw in (first, second)]
    plain = (F.col("n") == 0) | F.col("text").rlike(MARKERS) | (third % 100 >= percent)
    form = F.when(plain, "plain").when(fourth % 100 < suffix_first_percent, "spm").otherwise("psm")
    placed = counted.select("*", F.least(*cuts).alias("start"), F.greatest(*cuts).alias("end"), form.alias("form"))

    def lines(count: Column) -> Column:
        return F.concat(F.lit(f"((?:{LINE}){{"), count.cast("string"), F.lit("}+)"))

    parts = F.concat(F.lit(r"\A"), lines(F.col("start")), lines(F.col("end") - F.col("start")), F.lit(r"((?s:.*+))\z"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", parts, order))
    return placed.select("doc_id", "n", "form", output.alias("output"))


def taken_apart(examples: DataFrame) -> DataFrame:
    """Add prefix, middle and suffix to examples, read from ``output`` alone; null in form ``plain``."""
    parts = examples.withColumn("parts", F.when(F.col("form") != "plain", F.split("output", MARKERS, -1)))
    first, second = F.col("parts")[1], F.col("parts")[2]
    psm = F.col("form") == "psm"
    return parts.select(
        *examples.columns,
        F.when(psm, first).otherwise(second).alias("prefix"), F.col("parts")[3].alias("middle"), F.when(psm, second).otherwise(first).alias("suffix"),
    )


def example_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange all ``documents``, rebuild each text from its example, and return digests of both."""
    parts = taken_apart(fill_in_middle(table(spark, tables_dir, "documents")))
    restored = F.when(F.col("form") == "plain", F.col("output")).otherwise(F.concat("prefix", "middle", "suffix"))
    return parts.select(
        "doc_id", "n", "form", F.length("prefix").cast("long").alias("prefix_chars"), F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
