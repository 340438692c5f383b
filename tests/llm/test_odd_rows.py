"""Every operator on documents with nulls in each column, empty and very long texts,
repeated rows and further columns whose names the operators use themselves."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradelens.llm import bpe, fill_in_middle, language, line_dedup, line_frequency, ngram_join, packing, quality, resampling, sharding, toxicity

LONG = "the house and the water of that light " * 20_000
CLASHING = ["_text", "_id", "_key", "text_key", "score", "predicted", "label", "same", "id", "n", "size", "shard", "nth", "group", "row", "host", "lines", "length", "piece", "words", "kept", "language", "class_id", "fold"]


@pytest.fixture(scope="module")
def docs(spark):
    plain = [(i, f"the morning light of house {i} and the water in that green place of people {i * i}", "en", "a.org") for i in range(30)]
    odd = [
        (None, "the water and the people of that house in the green light", "en", "a.org"), (100, None, "en", "a.org"), (101, "", "en", None),
        (102, "and the house of water in that light for the people", None, "b.org"), (103, LONG, "de", "b.org"), (104, " \n\t ", "", ""), (None, None, None, None),
    ]
    repeated = [plain[3]] * 3 + [(200 + i, plain[4][1], "en", "c.org") for i in range(3)]
    rows = spark.createDataFrame(plain + odd + repeated, "doc_id long, text string, lang string, source string")
    return rows.select("*", *(F.lit(i).alias(c) for i, c in enumerate(CLASHING))).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def labels(spark):
    known = [(i, int(i % 3 > 0), int(i % 5 == 0)) for i in range(30)]
    return spark.createDataFrame([*known, known[1], (None, 1, 0), (7, None, None), (None, None, None), (999, 1, 1)], "doc_id long, quality int, toxic int")


OPERATORS = {
    "quality": quality.score_documents,
    "sharding": lambda docs, labels: sharding.shard_documents(docs, 5),
    "line frequency": lambda docs, labels: line_frequency.judge_documents(docs),
    "language": lambda docs, labels: language.identify_languages(docs, "lang", "source"),
    "toxicity": toxicity.score_toxicity,
    "near-duplicates": lambda docs, labels: ngram_join.near_duplicate_classes(docs),
    "line deduplication": lambda docs, labels: line_dedup.without_repeated_lines(docs),
    "importance resampling": lambda docs, labels: resampling.resample(docs, docs),
    "fill in the middle": lambda docs, labels: fill_in_middle.taken_apart(fill_in_middle.fill_in_middle(docs)),
    "token digests": lambda docs, labels: bpe.round_trip_digests(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_row(docs, labels, name):
    rows = OPERATORS[name](docs, labels).select("doc_id").collect()
    assert sorted(str(r[0]) for r in rows) == sorted(str(r[0]) for r in docs.select("doc_id").collect())
    assert OPERATORS[name](docs.limit(0), labels.limit(0)).count() == 0


def test_pieces_cover_each_row(docs):
    rows = packing.pack_documents(docs).collect()
    assert sum(r.piece == 0 for r in rows) == docs.count()
    assert sum(r.length for r in rows if r.doc_id == 103) > 100_000


def test_stages_keep_all_columns_and_whole_rows(spark, docs, labels):
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/odd-labels-{id(docs)}"
    labels.write.parquet(f"{folder}/labels.parquet")
    before = set(docs.collect())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert set(kept.collect()) <= before
        assert stage(spark, docs.limit(0), folder).columns == docs.columns
