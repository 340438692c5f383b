"""Byte-pair encoding and decoding as a transducer with bounded lookahead.

The tokenizer file's merge list decides how far to the right of a position the
text can still change the tokens at it: a merge can only be prevented by an
earlier merge that overlaps its right end, which in turn only an even earlier
one can prevent. The longest such chain gives the *sufficient lookahead*. In a
piece longer than a few times that length, the encoder merges one window of it
after another and emits the tokens that the bytes behind can no longer change.
Shorter pieces are merged whole. The words and ids of a text are held at once,
so memory grows with the longest text. Decoding is a state machine that takes ids one after another
and holds back at most the bytes of one unfinished character.

Nothing crosses white space, so whole words are encoded once and remembered in
tables of bounded size. New words of several texts are merged together, as rows
of arrays.
"""

from __future__ import annotations

import codecs
import gc
import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradelens.llm.tables import arrow_map, table

#: File names are looked up in the folder that this environment variable names.
TOKENIZER_FOLDER = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "word_bpe_49k.json"
#: Words remembered in one table by each Python worker; it keeps three, together about 240 MB.
REMEMBERED_WORDS = 400_000
#: White space of the Unicode standard; Python's own str.split also splits at these four.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words of several texts that are looked up together, and bytes of a piece that is merged together with others.
WORDS_AT_ONCE = 600_000
SHORT = 32
#: The rank of a pair that no merge joins.
NEVER = 1 << 60
NOT_SPACE = "\x1c\x1d\x1e\x1f"


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def plain(text: str) -> bool:
    """Whether a text has Latin-1 characters only, whose normal form is their lower case."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class Encoder:
    """Encodes texts with one tokenizer file: byte-level BPE in which nothing crosses white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if split["type"] != "Split" or split["behavior"] != "Removed" or not split["invert"] or r"[^\s" not in split["pattern"]["Regex"]:
            raise ValueError(f"{path} keeps white space, which this encoder drops")
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", WHITE_SPACE))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        ids = self.vocab
        self.merged = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [ids[a + b] for a, b in merges]
        self.made_ids = np.array(self.made, np.int64)
        pairs = np.array([a << 32 | b for a, b in self.merged], np.int64)
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        letters = byte_letters()
        self.first = [ids[c] for c in letters]
        self.last = [ids[c + self.suffix] for c in letters]
        #: Ranks of two neighbouring bytes, before the end of a piece and at its end.
        self.first_ranks = self.ranks_of(np.array(self.first)[:, None], np.array(self.first)[None])
        self.last_ranks = self.ranks_of(np.array(self.first)[:, None], np.array(self.last)[None])
        self.width = {i: len(t.removesuffix(self.suffix) if self.suffix else t) for t, i in ids.items()}
        self.lookahead = sufficient_lookahead(merges, self.suffix)
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the merges to ``tokens``, lowest rank first, leftmost first among equals."""
        get = self.merged.get
        ranks = [get(pair, NEVER) for pair in pairwise(tokens)]
        ranks.append(NEVER)
        while (best := min(ranks)) is not NEVER:
            i = ranks.index(best)
            tokens[i] = new = self.made[best]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get((tokens[i - 1], new), NEVER)
            if i + 1 < len(tokens):
                ranks[i] = get((new, tokens[i + 1]), NEVER)
        return tokens

    def piece(self, data: bytes) -> list[int]:
        """The tokens of one piece, emitted as soon as the bytes behind the window can't change them."""
        window, out, at = 4 * self.lookahead, [], 0
        while len(data) - at > window:
            end = at + window
            for token in self.merge([self.first[b] for b in data[at:end]]):
                if at + self.width[token] > end - self.lookahead:
                    break
                out.append(token)
                at += self.width[token]
        tail = [self.first[b] for b in data[at:]]
        tail[-1] = self.last[data[-1]]
        return out + self.merge(tail)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """``merge`` for many whole pieces of one length at once; their ids as 32-bit numbers.

        Every row that is not finished merges one pair per step, so the rows
        that go on always have equally many tokens.
        """
        letters = np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)
        tokens = np.array(self.first, np.int64)[letters]
        tokens[:, -1] = np.array(self.last, np.int64)[letters[:, -1]]
        ranks, row = self.first_ranks[letters[:, :-1], letters[:, 1:]], np.arange(len(pieces))
        if ranks.shape[1]:
            ranks[:, -1] = self.last_ranks[letters[:, -2], letters[:, -1]]
        out = [b""] * len(pieces)
        while len(row):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            best = ranks[np.arange(len(row)), at] if ranks.shape[1] else np.full(len(row), NEVER)
            done = best == NEVER
            if done.any():
                width, data = 4 * tokens.shape[1], tokens[done].astype("<u4").tobytes()
                for i, r in enumerate(row[done].tolist()):
                    out[r] = data[i * width : (i + 1) * width]
                tokens, ranks, row, at, best = (x[~done] for x in (tokens, ranks, row, at, best))
                if not len(row):
                    break
            every, size = np.arange(len(row)), tokens.shape[1]
            tokens[every, at] = self.made_ids[best]
            tokens = tokens[np.arange(size) != at[:, None] + 1].reshape(len(row), size - 1)
            ranks = ranks[np.arange(size - 1) != at[:, None]].reshape(len(row), size - 2)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < size - 2)
            ranks[left, at[left] - 1] = self.ranks_of(tokens[left, at[left] - 1], tokens[left, at[left]])
            ranks[right, at[right]] = self.ranks_of(tokens[right, at[right]], tokens[right, at[right] + 1])
        return out

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of the merges of many pairs."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NEVER)

    def learn(self, words: set[str]) -> None:
        """Encode and remember words, which hold no white space."""
        whole: dict[str, str] = {}  # words that are one piece
        parts: dict[str, list[str] | tuple[str, str]] = {}
        for word in words:
            if word.isalpha() and (word.isascii() or plain(word)):
                whole[word] = word.lower()
                continue
            if word[-1] in ".,;:" and word[:-1].isalpha() and plain(word):
                parts[word] = (word[:-1].lower(), word[-1])
                continue
            found = parts[word] = []
            for part in self.special_split.split(word) if self.special_split and "<" in word else (word,):
                if part in self.special:
                    found.append(part)
                elif part:
                    part = part.lower() if plain(part) else self.normalize(part)
                    found += (part,) if part.isalpha() else self.pieces.findall(part)
        known = self.parts
        if len(known) >= REMEMBERED_WORDS:
            known.clear()
            known.update((t, np.array([i], "<u4").tobytes()) for t, i in self.special.items())
        by_length: dict[int, list[tuple[str, bytes]]] = defaultdict(list)
        for piece in set(whole.values()).union(*parts.values()) - known.keys():
            data = piece.encode()
            by_length[len(data)].append((piece, data))
        for length, pieces in by_length.items():
            names, data = zip(*pieces, strict=True)
            if length <= SHORT:
                known.update(zip(names, self.merge_many(data), strict=True))
            else:
                known.update((n, np.array(self.piece(d), "<u4").tobytes()) for n, d in pieces)
        self.words.update(zip(whole, map(known.__getitem__, whole.values()), strict=True))
        self.words.update((w, b"".join([known[p] for p in found])) for w, found in parts.items())

    def encode_many(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text (null: none), as little-endian 32-bit numbers."""
        at = 0
        while at < len(texts):
            words: list[list[str]] = []
            collecting = gc.isenabled()
            gc.disable()  # the many short-lived lists hold no cycles; each collection would walk them all
            try:
                count = 0
                while at < len(texts) and count < WORDS_AT_ONCE:
                    text = texts[at] or ""
                    some = regex.findall(f"[^{WHITE_SPACE}]+", text) if any(c in text for c in NOT_SPACE) else text.split()
                    words.append(some)
                    at, count = at + 1, count + len(some)
                if len(self.words) >= REMEMBERED_WORDS:  # words not seen for that long are forgotten
                    self.older, self.words = self.words, {}
                unseen = set().union(*words) - self.words.keys()
                again = unseen & self.older.keys()
                self.words.update((w, self.older[w]) for w in again)
                self.learn(unseen - again)
            finally:
                if collecting:
                    gc.enable()
            ids = self.words.__getitem__
            for some in words:
                yield b"".join(map(ids, some))

    def encode(self, text: str | None) -> bytes:
        return next(self.encode_many([text]))


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str) -> int:
    """Bytes to the right of a position beyond which the text can't change the tokens at it.

    Needs a merge list in which each token is made by one merge, after the
    merges that make its parts; then merges apply in the order of their ranks.
    """
    made: set[str] = set()
    joined = {a + b for a, b in merges}
    if len(joined) != len(merges):
        raise ValueError("two merges make the same token")
    beyond: dict[str, int] = {}  # by left part: how far behind its end the merges so far reach
    longest = 1
    for a, b in merges:
        if (a in joined and a not in made) or (b in joined and b not in made):
            raise ValueError("a merge comes before those that make its parts")
        made.add(a + b)
        whole = a + b
        bare = len(whole.removesuffix(suffix)) if suffix else len(whole)
        chain = max((beyond.get(whole[i:], 0) for i in range(1, len(whole))), default=0)
        longest = max(longest, bare + chain)
        right = len(b.removesuffix(suffix)) if suffix else len(b)
        beyond[a] = max(beyond.get(a, 0), right + chain)
    return longest + 1  # the end of a piece shows one byte later


class Decoder:
    """Turns ids into text, one after another.

    A tokenizer file without a decoder joins the tokens, as written in the
    vocabulary, with single spaces; one with a byte-level decoder joins the
    bytes, and an unfinished character waits for its next byte.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.as_bytes = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        byte = {c: b for b, c in enumerate(byte_letters())}
        self.parts = {i: bytes(byte[c] for c in t) if self.as_bytes and all(c in byte for c in t) else t.encode() for i, t in names.items()}
        self.reset()

    def reset(self) -> None:
        self.started = False
        self.pending = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int]) -> str:
        """The text that these further ids complete."""
        if not ids:
            return ""
        glue = b"" if self.as_bytes else b" "
        data = (glue if self.started else b"") + glue.join(map(self.parts.__getitem__, ids))
        self.started = True
        return self.pending.decode(data)

    def finish(self) -> str:
        rest = self.pending.decode(b"", final=True)
        self.reset()
        return rest


def tokenizer_path(name: str) -> str:
    """A path as given, or a file name in the tokenizer folder of this process."""
    return name if os.path.isabs(name) else os.path.join(os.environ[TOKENIZER_FOLDER], name)


@lru_cache(maxsize=2)
def encoder(name: str) -> Encoder:
    """The encoder of a tokenizer file, built once in each Python worker."""
    return Encoder(tokenizer_path(name))


@lru_cache(maxsize=2)
def decoder(name: str) -> Decoder:
    return Decoder(tokenizer_path(name))


def encode_texts(df: DataFrame, text: str = "text", out: str = "ids", tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Add ``out``: the token ids of ``text`` as an array; an empty array for null or empty texts.

    An existing column named ``out`` is replaced.
    """
    kept = df.drop(out)
    schema = T.StructType([*kept.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType(), False))])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = encoder(tokenizer)
        ids = list(codec.encode_many(batch.column(batch.schema.get_field_index(text)).to_pylist()))
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype("i4")
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        return pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, out])

    return arrow_map(kept, run, schema)


def decode_ids(df: DataFrame, ids: str = "ids", out: str = "decoded", tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Add ``out``: the text of the token ids; empty for null or empty arrays."""
    kept = df.drop(out)
    schema = T.StructType([*kept.schema.fields, T.StructField(out, T.StringType())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = decoder(tokenizer)
        texts = [codec.feed(x or []) + codec.finish() for x in batch.column(batch.schema.get_field_index(ids)).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, out])

    return arrow_map(kept, run, schema)


#: Ids that are turned into text or digits at a time.
STEP = 65_536


def round_trip_digests(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Encode every text, decode its ids again, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the decoded text). Null counts as empty text.
    Ids and decoded text pass through in steps and are never held for a whole
    long document as Python objects.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        to_ids, to_text = encoder(tokenizer), decoder(tokenizer)
        counts, id_digests, text_digests = [], [], []
        for data in to_ids.encode_many(batch.column(1).to_pylist()):
            ids = np.frombuffer(data, "<u4")
            digits, decoded = hashlib.sha256(), hashlib.sha256()
            for at in range(0, len(ids), STEP):
                some = ids[at : at + STEP].tolist()
                digits.update((" " * (at > 0) + " ".join(map(str, some))).encode())
                decoded.update(to_text.feed(some).encode())
            decoded.update(to_text.finish().encode())
            counts.append(len(ids))
            id_digests.append(digits.hexdigest())
            text_digests.append(decoded.hexdigest())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests), pa.array(text_digests)], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = T.StructType([docs.schema["doc_id"]]).add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return arrow_map(docs.select("doc_id", "text"), run, schema)


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return round_trip_digests(table(spark, tables_dir, "documents"))
