import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm import bpe
from cadence.llm.lexicon import Lexicon, write_lexicon
from tests.llm.odd import ODD_TEXTS, no_documents, odd_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(VOCABULARY)


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(VOCABULARY)


def test_lexicon_finds_its_words_only(tmp_path):
    rng = random.Random(1)
    words = {bytes(rng.choices(b"abc\xc3", k=rng.randint(0, 6))): [rng.randrange(99) for _ in range(rng.randint(0, 3))] for _ in range(500)}
    write_lexicon(str(tmp_path / "l.npy"), words)
    lexicon = Lexicon(str(tmp_path / "l.npy"))
    asked = [*words, b"abd", b"abcabcabc", b"c" * 7]
    ranks = lexicon.find(*bpe.letters_of(asked))
    assert [lexicon.output(r).tolist() if r >= 0 else None for r in ranks] == [*words.values(), None, None, None]
    write_lexicon(str(tmp_path / "none.npy"), {})
    assert Lexicon(str(tmp_path / "none.npy")).find(*bpe.letters_of([b"a", b""])).tolist() == [-1, -1]


def test_ids_equal_the_reference_tokenizer(vocabulary, reference):
    coder, rng = bpe.Encoder(vocabulary), random.Random(2)
    alphabet = "aabbéÉÅ'sS tT\u0301İΣςΩ1२½²\x1c\x1f\x85  !?_-$€😀中日\u00a0©\x00ſK'reLLǅ"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 14))) + rng.choice(["", "<|endoftext|>", "<|startoftext|>x"]) for _ in range(3000)]
    texts += ["ab!" * 20_000, "thinking" * 5_000, *filter(None, ODD_TEXTS)]
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


def test_round_trip_through_columns(spark, reference):
    docs = odd_documents(spark)
    coder = bpe.BytePairCoder(docs.select("text"), VOCABULARY)
    rows = docs.select("text", coder.encode(F.col("text")).alias("coded")).select("text", "coded", coder.decode(F.col("coded")).alias("back")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.coded == ids and row.back == reference.decode(ids, skip_special_tokens=False)


def test_no_documents(spark):
    docs = no_documents(spark)
    assert docs.select(bpe.BytePairCoder(docs.select("text"), VOCABULARY).encode(F.col("text"))).count() == 0


def test_report_of_all_documents_encodes_each_text_once(spark, reference, sf001):
    found = bpe.encoded_documents(spark, sf001, VOCABULARY)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("code(text") == 1
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in found.collect():
        ids = reference.encode(texts[row.doc_id], add_special_tokens=False).ids
        digests = (sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), reference.decode(ids, skip_special_tokens=False)))
        assert tuple(row) == (row.doc_id, len(ids), *digests)
    assert len(texts) == found.count()
