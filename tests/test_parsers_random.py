"""Value parsers against an independent parser of the JVM number grammar, on
random short strings built from the characters numbers are made of."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tradelens.functions.numbers import integer_value, real_value

ALPHABET = "0123456789+-.eExXpPfFdDaANnIity \t"
HEX = set("0123456789abcdefABCDEF")


def _digits(s, i, allowed):
    j = i
    while j < len(s) and s[j] in allowed:
        j += 1
    return j


def java_real(text: str):
    s = text
    while s and ord(s[0]) <= 32:
        s = s[1:]
    while s and ord(s[-1]) <= 32:
        s = s[:-1]
    body, sign = s, 1.0
    if body[:1] in "+-" and body:
        sign = -1.0 if body[0] == "-" else 1.0
        body = body[1:]
    if body == "NaN":
        return float("nan")
    if body == "Infinity":
        return sign * float("inf")
    core = body[:-1] if body[-1:] in ("f", "F", "d", "D") else body
    if core[:2] in ("0x", "0X"):
        i = 2
        j = _digits(core, i, HEX)
        k = j
        frac = 0
        if k < len(core) and core[k] == ".":
            k2 = _digits(core, k + 1, HEX)
            frac = k2 - k - 1
            k = k2
        if j - i + frac == 0 or k >= len(core) or core[k] not in "pP":
            return None
        e = k + 1
        if e < len(core) and core[e] in "+-":
            e += 1
        if _digits(core, e, "0123456789") != len(core) or e == len(core):
            return None
        return sign * float.fromhex(core)
    i = _digits(core, 0, "0123456789")
    n_int = i
    n_frac = 0
    if i < len(core) and core[i] == ".":
        j = _digits(core, i + 1, "0123456789")
        n_frac = j - i - 1
        i = j
    if n_int + n_frac == 0:
        return None
    if i < len(core) and core[i] in "eE":
        e = i + 1
        if e < len(core) and core[e] in "+-":
            e += 1
        if e == len(core) or _digits(core, e, "0123456789") != len(core):
            return None
        i = len(core)
    if i != len(core):
        return None
    return sign * float(core)


def java_long(s: str):
    body = s[1:] if s[:1] in ("+", "-") else s
    if not body or any(c not in "0123456789" for c in body):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=10), min_size=150, max_size=300))
def test_real_parser_matches_brute_force(spark, texts):
    extra = ["0x1p3", "0X1.8P1", "0x.8p1f", "1e400", "-Infinity", "+NaN", "1.", ".5e1", "0x1p", "0xp1", "Infinityd"]
    values = texts + extra
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", real_value("v").alias("x")).collect()}
    for i, v in enumerate(values):
        assert _same(got[i], java_real(v)), repr(v)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+- .", max_size=21), min_size=150, max_size=300))
def test_integer_parser_matches_brute_force(spark, texts):
    values = texts + ["9223372036854775807", "-9223372036854775808", "9223372036854775808", "+007", " 1"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", integer_value("v").alias("x")).collect()}
    for i, v in enumerate(values):
        assert got[i] == java_long(v), repr(v)


def java_split(line: str) -> list[str]:
    # The JVM's String.split with limit 0: a line with no separator is one
    # field; otherwise trailing empty fields are dropped.
    if ";" not in line:
        return [line]
    parts = line.split(";")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=';a b"\t', max_size=14), min_size=150, max_size=300))
def test_split_matches_brute_force(spark, lines):
    from tradelens.operators.records import FIELD_NAMES, split_records

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "byte_offset int, line string")
    got = {r.byte_offset: r for r in split_records(df).collect()}
    for i, line in enumerate(lines):
        fields = java_split(line)
        r = got[i]
        assert r.n_fields == len(fields), repr(line)
        for k, name in enumerate(FIELD_NAMES):
            assert r[name] == (fields[k] if k < len(fields) else None), (repr(line), name)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet="aZß \t\x00\x01\x1f éİ;", max_size=8), min_size=100, max_size=200))
def test_normalized_keys_are_trimmed_and_stable(spark, texts):
    from pyspark.sql import functions as F

    from tradelens.functions.text import normalize

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    for case in ("upper", "lower", "none"):
        out = df.select("i", "v", normalize("v", case).alias("k")).select(
            "i", "v", "k", normalize("k", case).alias("kk")
        )
        for r in out.collect():
            assert r.k == r.kk, (case, repr(r.v))
            assert not r.k or (ord(r.k[0]) > 32 and ord(r.k[-1]) > 32), (case, repr(r.v))
            stripped = r.v.strip("".join(chr(c) for c in range(33)))
            if case == "none":
                assert r.k == stripped
    assert df.select(normalize(F.lit("\tstraße "), "upper").alias("k")).first().k == "STRASSE"
