"""Quality, language, toxicity, line rules, archives and the pipeline on small rows.

All texts, labels and insults are made up for the tests.
"""

import gzip
import hashlib
import random
import tempfile

import pytest

from tradelens.llm import language, line_frequency, quality, toxicity, warc

WORDS = {
    "en": "the and of to in that house water green light morning people",
    "de": "der und die von zu dass haus wasser grün licht morgen leute",
    "es": "el y la de que los casa agua verde luz mañana gente",
    "fr": "le et la des que les maison eau vert lumière matin gens",
}


def sentence(rng, lang="en", n=60):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n)).capitalize() + "."


def test_quality_on_held_out_documents(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        good = i % 3 != 0
        rows.append((i, sentence(rng) if good else " ".join(w + rng.choice(["###", "$$$"]) for w in sentence(rng).split()), 9))
        labels.append((i, int(good)))
    rows += [(1000, None, 9), (1001, "", 9), (None, "the end", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    known = spark.createDataFrame([*labels, (5, None), (None, 1), (1, 1), (1, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_documents(docs, known).collect()}
    assert len(got) == len(rows)
    held = [i for i, _ in labels if got[i].held_out]
    assert len(held) > 100
    assert sum(got[i].predicted == labels[i][1] for i in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_documents(docs, none).first().score == pytest.approx(0.5)
    assert quality.score_documents(docs.limit(0), none).count() == 0


def test_language_by_text_declaration_and_host(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, lang), lang, f"{lang}.example.org") for i, lang in enumerate([*WORDS] * 30)]
    rows += [
        (1000, sentence(rng, "de"), "en", None),  # the text outweighs a wrong declaration
        (1001, "ok", None, "fr.example.org"),  # hardly any text: the host decides
        (1002, "12 34", None, None), (1003, None, "en", None), (1004, "", None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in language.identify_languages(docs, "lang", "source").collect()}
    assert all(got[i].language == lang and got[i].kept for i, _, lang, _ in rows[:120])
    assert got[1000].language == "de" and got[1001].language == "fr"
    assert not any(got[i].kept for i in (1002, 1003, 1004))
    assert language.identify_languages(docs.limit(0), "lang", "source").count() == 0


def test_texts_in_no_known_language(spark):
    rng = random.Random(7)
    # Twice as much English as anything else, and least French.
    known = [(i, sentence(rng, lang), lang, "a.org") for i, lang in enumerate(["en"] * 80 + ["de"] * 40 + ["es"] * 40 + ["fr"] * 10)]
    foreign = [
        "Сегодня утром мы пошли на рынок и купили свежий хлеб для всей семьи.",
        "Dzisiaj rano poszliśmy na targ i kupiliśmy świeży chleb oraz jabłka.",
        "Tänään aamulla menimme torille ja ostimme tuoretta leipää ja omenoita.",
        "今朝、私たちは市場に行き、新鮮なパンと牛乳とりんごを買いました。",
        "Bu sabah pazara gittik ve bütün aile için taze ekmek ve süt aldık.",
        *("".join(rng.choice("abcdefghijklmnopqrstuvwxyz  ") for _ in range(80)) for _ in range(5)),
    ]
    rows = known + [(1000 + i, t, None, "a.org") for i, t in enumerate(foreign)]
    rows += [(2000, "ok", "ru-RU", None), (2001, "ok", "en-GB", None), (2002, sentence(rng), "est", None), (2003, sentence(rng), "und", None)]
    rows += [(2004, "the house and the water " + "7b64b2440cde2e3b0 " * 9, "en", None)]  # a made-up key
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in language.identify_languages(docs, "lang", "source").collect()}
    assert all(got[i].language == lang and got[i].kept for i, _, lang, _ in known)
    assert all(got[1000 + i].language == language.OTHER and not got[1000 + i].kept for i in range(len(foreign)))
    assert not got[2000].kept  # hardly any text: the declaration decides
    assert got[2001].language == "en" and got[2001].kept
    assert all(got[i].language == "en" and got[i].kept for i in (2002, 2003, 2004))


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(8)
    insults = ["blorf", "snarg", "gruntle"]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 4 == 0
        rows.append((i, sentence(rng) + (f" you {rng.choice(insults)}{rng.choice(['', 'ish', 'er'])}" if toxic else "")))
        labels.append((i, 1, int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, known).collect()}
    held = [i for i, _, _ in labels if got[i].held_out]
    assert sum(got[i].is_toxic == bool(labels[i][2]) for i in held) >= 0.97 * len(held)
    assert not got[5000].is_toxic and not got[5001].is_toxic
    assert toxicity.score_toxicity(docs, known.limit(0)).count() == 902
    named = [df.selectExpr("concat('doc ', doc_id) as doc_id", "* except (doc_id)") for df in (docs, known)]
    found = {r.doc_id: r for r in toxicity.score_toxicity(*named).collect()}
    assert sum(found[f"doc {i}"].is_toxic == bool(toxic) for i, _, toxic in labels) >= 0.97 * len(labels)


def test_lines_that_many_documents_of_a_host_share(spark):
    rng = random.Random(9)
    menu = "home about contact page 7 of this site and more of it here"
    rows = [(i, f"{menu}\n{sentence(rng)}", "a") for i in range(30)]
    rows += [(100 + i, f"{menu.upper().replace('7', str(i))}\n{menu}\nid {i}", "a") for i in range(3)]
    rows += [(200, f"{menu}\n{menu} x", "b"), (300, None, "a"), (301, "", None), (302, "one two", "a")]
    rows += [(400 + i, "the same text of more than ten words that was copied often here", "a") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_frequency.judge_documents(docs, max_documents=20).collect()}
    assert all(got[i].kept for i in range(30))
    assert not any(got[100 + i].kept for i in range(3))  # nothing but the menu
    assert all(got[400 + i].kept for i in range(50))  # copies count once
    assert got[300].base_failed and got[301].base_failed and got[302].base_failed and got[302].n_words == 2


def test_limit_of_shared_lines_follows_the_size_of_the_host(spark):
    rng = random.Random(10)
    menu = "home about contact page of this site and more of it here"
    rows = []
    for host, size, share in (("small", 40, 0.2), ("large", 4000, 0.2), ("rare small", 40, 0.1), ("rare large", 4000, 0.04)):
        for i in range(size):
            shared = i < share * size
            rows.append((len(rows), f"{menu}\nid {rng.random()}" if shared else sentence(rng, n=20), host, shared))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shared boolean")
    got = {r.doc_id: r.kept for r in line_frequency.judge_documents(docs).collect()}
    assert all(got[i] == host.startswith("rare") for i, _, host, shared in rows if shared)


def test_texts_without_shared_lines(spark):
    rng = random.Random(12)
    own = [f"{sentence(rng)}\n\n{sentence(rng)}" for _ in range(20)]
    rows = [(i, f"Home  page {i}\n{t}\nhome page 5", "a") for i, t in enumerate(own)] + [(100, None, "a"), (101, "Home page 1\nx", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_frequency.judge_documents(docs, with_text=True).collect()}
    # The number of a page has one digit or two; both forms are on at least ten pages.
    assert got == dict(enumerate(own)) | {100: None, 101: "Home page 1\nx"}


def test_repeated_windows():
    words = b"a b c d e x a b c d e y".split()
    assert line_frequency.repeated_words(words) == 10
    assert line_frequency.repeated_words(b"a a a a a a".split()) == 6
    assert line_frequency.repeated_words(b"a b c d e".split()) == 0


def test_archives_round_trip(spark):
    long = b"x" * 150
    payloads = {
        3: long, 1: long, 2: b"y" * 99, 4: b"y" * 99, 5: None, 6: b"", 7: b"\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n" * 3, 8: bytes(range(256)), 9: b"WARC/1.", 10: b"\r\n\r\n",
    }
    rows = [(i, None if i == 8 else f"http://example.org/a {i}", p) for i, p in payloads.items()]
    path = tempfile.mkdtemp(prefix="archives-") + "/warc"
    warc.write_archives(spark.createDataFrame(rows, "id long, url string, payload binary"), path)
    records = warc.read_archives(spark, path)
    assert records.count() == 3 * len(rows)
    got = {int(r.capture.rstrip(">").rpartition(":")[2]): r for r in warc.assemble_transactions(records).collect()}
    assert set(got) == set(payloads)
    for i, payload in payloads.items():
        response = got[i].response
        assert response.digest == "sha256:" + hashlib.sha256(payload or b"").hexdigest()
        assert response.type == ("revisit" if i == 3 else "response")
        assert bytes(response.payload) == (b"" if i == 3 else payload or b"")
        assert bytes(got[i].metadata[0].block) == b"payload-length: %d\r\n" % len(payload or b"")
        assert bytes(got[i].requests[0].block).startswith(b"GET ")
    assert got[3].response.refers_to == "<urn:capture:response:1>"


def record(kind, name, block, *concurrent, length=None):
    """A made-up WARC record."""
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *(f"WARC-Concurrent-To: <{c}>" for c in concurrent), f"Content-Length: {length or len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_from_elsewhere(spark):
    """One file ends inside a record, and records name each other in either direction."""
    path = tempfile.mkdtemp(prefix="archives-")
    whole = [record("response", "r", b"HTTP/1.1 200 OK\r\n\r\nbody WARC/1.0 of r", "q1"), record("request", "q1", b"one"), record("request", "q2", b"two", "r"), record("metadata", "m", b"note", "r", "other"), record("warcinfo", "i", b"")]
    files = {"a": [record("request", "q3", b"three", "cut"), record("response", "cut", b"part", length=10_000)], "b": whole, "c": [record("response", "late", b"x"), b"WARC/1.0\r\nWARC-Type: resp"], "d": []}
    for name, records in files.items():
        with gzip.open(f"{path}/{name}.warc.gz", "wb") as out:
            out.write(b"".join(records))
    found = warc.read_archives(spark, path).coalesce(1)
    assert {r.record_id: r.complete for r in found.collect()} == {"<q3>": True, "<cut>": False, "<r>": True, "<q1>": True, "<q2>": True, "<m>": True, "<i>": True, "<late>": True, None: False}
    got = {r.capture: r for r in warc.assemble_transactions(found).collect()}
    assert got.keys() == {"<r>", "<late>"}
    assert bytes(got["<r>"].response.payload) == b"body WARC/1.0 of r"
    assert [bytes(q.block) for q in got["<r>"].requests] == [b"one", b"two"] and [q.record_id for q in got["<r>"].metadata] == ["<m>"]
    assert got["<late>"].requests is None


def test_archived_pages(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    html = {1: "x" * 200, 2: None, 3: "x" * 200, 4: "short", 5: "short", 6: "ü" * 80}
    pages = spark.createDataFrame([(i, f"http://a.org/{i} b", h, "?") for i, h in html.items()], "page_id long, url string, html string, payload string")
    pages.write.parquet(f"{folder}/some/pages.parquet")
    pages.limit(0).write.parquet(f"{folder}/none/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, f"{folder}/some").collect()}
    data = {i: (h or "").encode() for i, h in html.items()}
    assert got == {i: (len(d), hashlib.sha256(d).hexdigest(), "revisit" if i == 3 else "response", 1 if i == 3 else None) for i, d in data.items()}
    assert warc.archived_pages(spark, f"{folder}/none").count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    rng = random.Random(11)
    folder = tempfile.mkdtemp(prefix="pipeline-")
    good = [(i, sentence(rng, [*WORDS][i % 4], 80), [*WORDS][i % 4], f"s{i % 5}", 0) for i in range(200)]
    bad = [(1000 + i, " ".join(w + "###" for w in sentence(rng).split()), "en", "s1", 0) for i in range(60)]
    copies = [(2000 + i, good[i][1], good[i][2], "s1", 0) for i in range(20)]
    spark.createDataFrame(good + bad + copies, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], 1, 0) for r in good] + [(r[0], 0, 0) for r in bad], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == {r[0] for r in good}
