"""Language identification by fusing evidence of several kinds.

The posterior of a document's language combines, as independent evidence, the
likelihood of its text (byte trigrams), the language that its markup declares,
the country suffix of its address, and a prior of its host. Host priors come
from a grouped count of what the texts themselves say, smoothed towards the
host's parent domain, which is smoothed towards all documents.

Texts of no known language have a class of their own, in which all trigrams are
equally likely. A text belongs to it unless a known language explains it better.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import arrow_map, stored, table, without

LANGUAGES = ("de", "en", "es", "fr")
#: The class of all other languages and of texts in none.
OTHER = "other"
#: Documents with a declared language that the text model is fitted on, on average.
TRAINING_ROWS = 20_000
BUCKETS = 1 << 15
#: Neighbouring trigrams overlap, and long texts add little; so evidence is scaled and levels off.
TRIGRAM_WEIGHT = 0.3
ENOUGH_TRIGRAMS = 400
#: Share of a language's trigrams that are like those of any text; the same for each, however much text it was fitted on.
UNSEEN = 0.03
#: How often a declaration or an address suffix names the true language.
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7
#: Documents that a parent's shares count as when they smooth a host's own.
SMOOTHING = 20.0
#: Least prior of a language, so that a large host can still have single texts in another one.
RARE = 0.001
#: Least posterior of an accepted document.
CONFIDENT = 0.5

#: The main language of country suffixes.
SUFFIX_LANGUAGE = {"de": "de", "at": "de", "uk": "en", "us": "en", "au": "en", "ie": "en", "nz": "en", "es": "es", "mx": "es", "ar": "es", "co": "es", "cl": "es", "pe": "es", "fr": "fr"}

#: Other spellings of the languages in declarations.
SPELLINGS = {"deu": "de", "ger": "de", "german": "de", "deutsch": "de", "eng": "en", "english": "en", "spa": "es", "spanish": "es", "español": "es", "fra": "fr", "fre": "fr", "french": "fr", "français": "fr"}
#: Codes that say that a language is unknown, mixed or absent.
NO_LANGUAGE = ("und", "mul", "mis", "zxx")

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def trigram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all byte trigrams of a column of texts, and where each text's begin.

    Texts are joined with two spaces, so that each has as many trigrams as bytes.
    Those with a digit share the bucket ``BUCKETS``: numbers and keys are in no language.
    """
    data = [(t or "").encode() for t in texts.to_pylist()]
    letters = LOWER[np.frombuffer(b"  ".join([*data, b""]), np.uint8)].astype(np.uint32)
    codes = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(17)
    digit = (letters >= ord("0")) & (letters <= ord("9"))
    codes[digit[:-2] | digit[1:-1] | digit[2:]] = BUCKETS
    starts = np.cumsum([0, *(len(d) + 2 for d in data)])
    return codes, starts


def declared_language(tag: Column, languages: tuple[str, ...] = LANGUAGES) -> Column:
    """The language that a tag like ``en-US`` names: one of ``languages`` or ``OTHER``; null if it names none."""
    word = F.lower(F.regexp_extract(tag.cast("string"), r"^\s*(\p{L}+)", 1))
    code = F.coalesce(*(F.when(word == s, n) for s, n in SPELLINGS.items()), word)
    return F.when(code.isin(*languages), code).when(F.length(code).between(2, 3) & ~code.isin(*NO_LANGUAGE), OTHER)


def fit_text_model(docs: DataFrame, declared: str, languages: tuple[str, ...] = LANGUAGES, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Log likelihoods (bucket, language) of trigrams, from about ``rows`` documents with a declared language.

    The last column is that of ``OTHER``. A language without documents is less likely than it for any text.
    """
    language = declared_language(F.col(declared), languages)
    usable = docs.where(language.isin(*languages))
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))).select("text", language.alias("language"))

    def run(batches):
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            if batch.num_rows:
                codes, starts = trigram_codes(batch.column(0))
                for name, a, b in zip(batch.column(1).to_pylist(), starts, starts[1:], strict=False):
                    counts[languages.index(name)] += np.bincount(codes[a : max(a, b - 2)], minlength=BUCKETS + 1)[:BUCKETS]
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], names=["counts"])

    # The sample is small, so a few tasks add it up and each returns one table of fixed size.
    total = np.zeros((len(languages), BUCKETS))
    for r in chosen.repartition(12).mapInArrow(run, "counts binary").toLocalIterator():
        total += np.frombuffer(r[0], np.int64).reshape(total.shape)
    shares = (1 - UNSEEN) * total / np.maximum(1, total.sum(1, keepdims=True)) + UNSEEN / BUCKETS
    likely = np.vstack([shares, np.full(BUCKETS, 1 / BUCKETS)]).T
    return np.log(np.vstack([likely, np.ones(len(languages) + 1)])).astype(np.float32)  # digits tell nothing


def reliable(said: Column, language: str, right: float, languages: tuple[str, ...]) -> Column:
    """Log likelihood of what a source says, if ``language`` is true; 0 where it says nothing known."""
    wrong = (1 - right) / max(1, len(languages) - 1)
    return F.when(said == language, float(np.log(right))).when(said.isin(*languages), float(np.log(wrong))).otherwise(0.0)


def identify_languages(docs: DataFrame, declared: str, host: str, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """The language of every document and whether it is accepted.

    ``declared`` and ``host`` name columns: a language tag and a host name, each
    may be null. Returns one row per row of ``docs``: doc_id, language,
    probability, kept and text_key (MD5 of the text). A document is rejected if
    its text has no letters, its language is ``OTHER``, or no language has a
    posterior of ``CONFIDENT``.
    """
    model = fit_text_model(docs, declared, languages)
    classes = (*languages, OTHER)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, starts = trigram_codes(batch.column(4))
        sums = np.zeros((batch.num_rows, len(classes)))
        for i, (a, b) in enumerate(zip(starts, starts[1:], strict=False)):
            n = max(0, b - 2 - a)
            for at in range(a, a + n, 1 << 16):
                sums[i] += model[codes[at : min(a + n, at + (1 << 16))]].sum(0, dtype=np.float64)
            sums[i] *= TRIGRAM_WEIGHT * min(1.0, ENOUGH_TRIGRAMS / max(1, n))
        sums -= sums.max(1, keepdims=True)
        letters = pa.array([any(map(str.isalpha, t or "")) for t in batch.column(4).to_pylist()])
        return pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(4)), letters, *map(pa.array, sums.T)], names=["doc_id", "text_key", "declared", "host", "letters", *text])

    text = [f"text_{i}" for i in range(len(classes))]
    source = docs.select("doc_id", F.md5("text").alias("text_key"), declared_language(F.col(declared), languages).alias("declared"), F.lower(F.col(host).cast("string")).alias("host"), "text")
    found = arrow_map(source, run, f"doc_id {kind}, text_key string, declared string, host string, letters boolean, {', '.join(f'{t} double' for t in text)}")
    found = stored(found, "language-evidence")

    # What the texts alone say, per host, parent domain and in all.
    weight = sum((F.exp(t) for t in text[1:]), F.exp(text[0]))
    votes = found.where("letters").select("host", *((F.exp(t) / weight).alias(t) for t in text))
    per_host = votes.groupBy("host").agg(*(F.sum(t).alias(t) for t in text)).withColumn("parent", F.substring_index("host", ".", -2))
    per_host = stored(per_host, "host-votes")
    everywhere = np.array(per_host.agg(*(F.coalesce(F.sum(t), F.lit(0.0)) for t in text)).first(), float) + 1
    everywhere /= everywhere.sum()
    smooth = lambda own, parents: [((F.coalesce(o, F.lit(0.0)) + SMOOTHING * p) / (sum((F.coalesce(x, F.lit(0.0)) for x in own), F.lit(0.0)) + SMOOTHING)) for o, p in zip(own, parents, strict=True)]
    parents = per_host.groupBy("parent").agg(*(F.sum(t).alias(t) for t in text))
    parents = parents.select("parent", *(p.alias(f"parent_{i}") for i, p in enumerate(smooth([F.col(t) for t in text], [F.lit(float(x)) for x in everywhere]))))
    priors = per_host.join(parents, per_host["parent"].eqNullSafe(parents["parent"]))
    priors = priors.select(F.col("host").alias("_host"), *(p.alias(f"prior_{i}") for i, p in enumerate(smooth([F.col(t) for t in text], [F.col(f"parent_{i}") for i in range(len(text))]))))

    suffix = F.substring_index("host", ".", -1)
    by_suffix = F.coalesce(*(F.when(suffix == s, n) for s, n in SUFFIX_LANGUAGE.items()))
    fused = [
        F.col(text[i]) + F.log(F.greatest(F.coalesce(F.col(f"prior_{i}"), F.lit(float(everywhere[i]))), F.lit(RARE))) + reliable(F.col("declared"), name, DECLARED_RIGHT, classes) + reliable(by_suffix, name, SUFFIX_RIGHT, classes)
        for i, name in enumerate(classes)
    ]
    joined = found.join(priors, found["host"].eqNullSafe(priors["_host"]), "left").select("doc_id", "text_key", "letters", F.array(*(F.struct(f.alias("log"), F.lit(n).alias("language")) for f, n in zip(fused, classes, strict=True))).alias("all"))
    best = F.array_max("all")
    total = F.aggregate("all", F.lit(0.0), lambda s, x: s + F.exp(x["log"] - best["log"]))
    result = joined.select("doc_id", best["language"].alias("language"), (1 / total).alias("probability"), "letters", "text_key")
    return result.select("doc_id", "language", "probability", (F.col("letters") & (F.col("language") != OTHER) & (F.col("probability") >= CONFIDENT)).alias("kept"), "text_key")


def without_unknown_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language can't be told; ``lang`` is declared, ``source`` the host."""
    return without(docs, identify_languages(docs, "lang", "source").where("not kept"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all ``documents``."""
    return identify_languages(table(spark, tables_dir, "documents"), "lang", "source").drop("text_key")
