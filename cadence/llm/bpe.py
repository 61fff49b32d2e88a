"""Byte-pair encoding and decoding of whole texts with a given word-level vocabulary.

The vocabulary is a tokenizer file whose model merges byte symbols inside words and marks word ends.
Frequent words, counted over the whole corpus, are compiled with their ids into a transducer
(`cadence.llm.lexicon`) that every executor memory-maps; all other words are merged exactly, so the lexicon's
size changes the speed and never the ids.
"""

from __future__ import annotations

import atexit
import hashlib
import heapq
import json
import os
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from shutil import copyfile
from unicodedata import normalize
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cadence.llm.columns import documents, texts_as_str
from cadence.llm.lexicon import Lexicon, write_lexicon
from cadence.session import checkpointed

VOCABULARY = "word_bpe_49k.json"

LEXICON_SHARE = 1e-6
"""Words that make up at least this share of the corpus are compiled into the lexicon, so a million at most; the others
are merged when met."""

HELD = 500_000
"""Distinct words that one process keeps at hand at a time."""

TEXTS_AT_ONCE = 1_000
AT_ONCE = 20_000
"""Texts whose words are looked up together, and words that are merged together."""

LONG = 32
"""Longer words, in bytes, are merged one by one."""

NEVER = 1 << 40

END = "</w>"
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
UNSPACED = regex.compile(r"\P{White_Space}+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def spaced_words(text: str) -> list[str]:
    """The lower-cased stretches between white space, after canonical composition."""
    text = normalize("NFC", text).replace("Σ", "σ").lower()  # a final sigma gets no form of its own
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split() takes these for white space
        return UNSPACED.findall(text)
    return text.split()


class Vocabulary:
    """Symbols, merges and special tokens of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids, merges = data["model"]["vocab"], data["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in chain(ids.items(), self.special.items())}
        self.inner = np.array([ids[s] for s in byte_symbols()])
        self.last = np.array([ids[s + END] for s in byte_symbols()])
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges])
        self.order = np.argsort(pairs)  # the ranks, in order of their pairs
        self.pairs = pairs[self.order]
        self.joined = np.array([ids[a + b] for a, b in merges])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs.tolist())}

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours; NEVER for pairs that aren't joined."""
        wanted = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[place] == wanted) & (left >= 0) & (right >= 0), self.order[place], NEVER)

    def merge(self, letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words in a row, and each word's number of ids.

        `letters` has a row of bytes for each word, which has at least one.  In each round every word joins its pair
        of neighbours of the lowest rank, the leftmost of equal ones, until no word has one to join.
        """
        n, width = letters.shape
        column = np.arange(width)
        ids = np.where(column < lengths[:, None], self.inner[letters], -1)
        ids[np.arange(n), lengths - 1] = self.last[letters[np.arange(n), lengths - 1]]
        # A column of nothing at both ends saves asking whether a neighbour exists.
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=-1)
        after, before = (np.tile(np.arange(width + 2) + step, (n, 1)) for step in (1, -1))
        ranks = np.full(ids.shape, NEVER)
        ranks[:, :-1] = self.rank_of(ids[:, :-1], ids[:, 1:])
        going = np.arange(n)
        while len(going):
            at = ranks[going].argmin(axis=1)
            rank = ranks[going, at]
            going, at, rank = (x[rank < NEVER] for x in (going, at, rank))
            gone = after[going, at]
            right, left = after[going, gone], before[going, at]
            ids[going, at], ids[going, gone] = self.joined[rank], -1
            after[going, at], before[going, right] = right, at
            ranks[going, gone] = NEVER
            ranks[going, at] = self.rank_of(ids[going, at], ids[going, right])
            ranks[going, left] = self.rank_of(ids[going, left], ids[going, at])
        kept = ids >= 0
        return ids[kept], kept.sum(axis=1)

    def merge_long(self, word: bytes) -> list[int]:
        """The same for one word of any length, with a heap of pairs and linked neighbours."""
        ids = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])] if len(word) > 1 else [int(self.last[word[0]])]
        n, rank_of, joined = len(ids), self.ranks.get, self.joined.tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (rank := rank_of(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            gone = after[i]
            if ids[i] < 0 or gone == n or rank_of(ids[i] << 32 | ids[gone]) != rank:
                continue  # one of the two has been joined to another since
            ids[i], ids[gone] = joined[rank], -1
            after[i] = right = after[gone]
            if right < n:
                before[right] = i
            for a, b in ((before[i], i), (i, right)):
                if a >= 0 and b < n and (rank := rank_of(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(heap, (rank, a))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as the bytes of 32-bit numbers."""
        found = {w: as_bytes(self.merge_long(w)) for w in words if len(w) > LONG}
        short = [w for w in words if len(w) <= LONG]
        for part in (short[i : i + AT_ONCE] for i in range(0, len(short), AT_ONCE)):
            ids, sizes = self.merge(*letters_of(part))
            packed, ends = as_bytes(ids), (4 * np.cumsum(sizes)).tolist()
            found.update((w, packed[a:b]) for w, a, b in zip(part, [0, *ends], ends))
        return [found[w] for w in words]


def as_bytes(ids) -> bytes:
    return np.asarray(ids, np.int32).tobytes()


def letters_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes, one row each, and their lengths."""
    lengths = np.array([*map(len, words)])
    width = max(1, lengths.max(initial=0))
    joined = b"".join(w.ljust(width, b"\0") for w in words)
    return np.frombuffer(joined, np.uint8).reshape(len(words), width), lengths


class Encoder:
    """Encodes texts: words from the lexicon, else by merging.  Words of the latest batches stay at hand, up to HELD."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.ids: dict[str, bytes] = {}  # the bytes of 32-bit ids, which are joined fast and held tightly

    def learn(self, texts: list[list[str]]) -> None:
        """Have the ids of all words of these texts at hand."""
        new = set().union(*texts) - self.ids.keys()
        if len(self.ids) + len(new) > HELD:
            self.ids.clear()
            new = set().union(*texts)
        rest = [*new]
        if self.lexicon and rest:
            words = [w.encode() for w in rest]
            usable = [i for i, w in enumerate(words) if len(w) <= LONG]
            ranks = np.full(len(words), -1)
            ranks[usable] = self.lexicon.find(*letters_of([words[i] for i in usable]))
            self.ids.update((rest[i], as_bytes(self.lexicon.output(ranks[i]))) for i in np.flatnonzero(ranks >= 0))
            rest = [rest[i] for i in np.flatnonzero(ranks < 0)]
        parts = [[p.encode() for p in WORD.findall(w)] for w in rest]
        distinct = [*set(chain.from_iterable(parts))]
        of_part = dict(zip(distinct, self.vocabulary.encode_words(distinct)))
        self.ids.update((w, b"".join(map(of_part.__getitem__, p))) for w, p in zip(rest, parts))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts.  Special tokens written out in a text count as such."""
        special, out = self.vocabulary.special, []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[at : at + TEXTS_AT_ONCE]
            split = [self.specials.split(t) if self.specials and self.specials.search(t) else [t] for t in some]
            words = [[p if p in special else spaced_words(p) for p in parts] for parts in split]
            self.learn([p for parts in words for p in parts if not isinstance(p, str)])
            for parts in words:
                found = (as_bytes(special[p]) if isinstance(p, str) else b"".join(map(self.ids.__getitem__, p)) for p in parts)
                out.append(np.frombuffer(b"".join(found), np.int32))
        return out


def frequent_words(texts: DataFrame, share: float) -> list[str]:
    """The spaced words that make up at least `share` of all those that occur more than once in a one-column DataFrame."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in texts_as_str(batch.column(0)):
                counts.update(spaced_words(text))
                if len(counts) > HELD:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    repeated = checkpointed(counts.filter("n > 1"))
    total = repeated.agg(F.sum("n")).first()[0] or 0
    return [r.word for r in repeated.filter((F.col("n") >= share * total) & (F.octet_length("word") <= LONG)).select("word").collect()]


@lru_cache(maxsize=2)
def _encoder(vocabulary: str, lexicon: str) -> Encoder:
    return Encoder(Vocabulary(SparkFiles.get(vocabulary)), Lexicon(SparkFiles.get(lexicon)))


@lru_cache(maxsize=2)
def _tokens(vocabulary: str) -> dict[int, str]:
    return Vocabulary(SparkFiles.get(vocabulary)).tokens


class BytePairCoder:
    """Column functions that encode and decode with one vocabulary.

    `corpus` is a one-column DataFrame of the texts whose frequent words the lexicon gets.  Spark hands the
    vocabulary and the lexicon out to every executor, also to those that join later.
    """

    def __init__(self, corpus: DataFrame, vocabulary: str, lexicon_share: float = LEXICON_SHARE):
        context, name = corpus.sparkSession.sparkContext, uuid4().hex
        self.vocabulary, self.lexicon = f"vocabulary-{name}.json", f"lexicon-{name}.npy"
        words = frequent_words(corpus, lexicon_share)
        folder = tempfile.TemporaryDirectory(prefix="lexicon-")  # on the driver, which serves it to the executors to the end
        atexit.register(folder.cleanup)
        copyfile(vocabulary, os.path.join(folder.name, self.vocabulary))
        coder = Encoder(Vocabulary(vocabulary))
        write_lexicon(os.path.join(folder.name, self.lexicon), {w.encode(): ids.tolist() for w, ids in zip(words, coder.encode(words))})
        for file in (self.vocabulary, self.lexicon):
            context.addFile(os.path.join(folder.name, file))

    def encode(self, text: Column) -> Column:
        """The ids of each whole text, as array<int>; null counts as an empty text, which has none."""
        names = self.vocabulary, self.lexicon

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            ids = _encoder(*names).encode(texts_as_str(texts))
            starts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(starts, np.concatenate([np.empty(0, np.int32), *ids]))

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The tokens of each id list, special ones too, joined by spaces; null counts as an empty list."""
        name = self.vocabulary

        @F.arrow_udf("string")
        def decode(lists: pa.Array) -> pa.Array:
            token = _tokens(name).__getitem__
            return pa.array([" ".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else "" for x in lists], pa.string())

        return decode(ids)

    def of_coded(self, text: Column, function: Callable[[list[int], str], dict], columns: str) -> Column:
        """A struct of columns that a function makes of each text's ids and of what they decode to.

        It runs beside the coder, so a text is encoded once, and neither its ids nor the decoded text have to travel.
        """
        names, fields = (self.vocabulary, self.lexicon), to_arrow_type(StructType.fromDDL(columns))

        @F.arrow_udf(f"struct<{columns}>")
        def code(texts: pa.Array) -> pa.Array:
            coder, token, parts = _encoder(*names), _tokens(names[0]).__getitem__, []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                lists = (ids.tolist() for ids in coder.encode(texts_as_str(texts[at : at + TEXTS_AT_ONCE])))
                parts.append(pa.array([function(ids, " ".join(map(token, ids))) for ids in lists], fields))
            return pa.concat_arrays(parts) if parts else pa.array([], fields)

        return code(text)


def coded_digests(ids: list[int], decoded: str) -> dict:
    """The number of ids, and digests of the ids and of the decoded text."""
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return {"n_tokens": len(ids), "ids_sha256": sha256(" ".join(map(str, ids))), "decoded_sha256": sha256(decoded)}


def encoded_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both show at a glance whether two runs agree."""
    docs = documents(spark, tables)
    coder = BytePairCoder(docs.select("text"), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    digests = coder.of_coded(F.col("text"), coded_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", digests.alias("coded")).select("doc_id", "coded.*")
