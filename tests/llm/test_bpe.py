"""Encoding and decoding agree with the tokenizers library."""

import os
import random

import pytest

tokenizers = pytest.importorskip("tokenizers")

from sieve.llm import bpe

DEFINITION = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(DEFINITION), reason="no tokenizer files")

# Made-up texts for the test.
TEXTS = ["", " ", "Hello world", "it's we'll I'd 'S  x", "a\n\n  b\t\r\n c   ", "naïve café 数据 🙂👩‍👩‍👧 ① ½", "\x00\x1c\x1f\x85\xa0 x",
         "<|endoftext|>", "a<|endoftext|><|endoftext|> b <|endoftext", "a" * 5000, " " * 3000 + "x", "ab" * 3000 + "!?" * 2000,
         "12345678901234567890 3.14", "ſ ǅ ʰ ͅ ́x", "﻿x​‍y"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(DEFINITION)


@pytest.fixture(scope="module")
def codec():
    with open(DEFINITION, encoding="utf-8") as file:
        return bpe.BytePairCodec(file.read())


def test_same_ids_and_text_as_the_library(library, codec):
    random.seed(3)
    alphabet = "aaeeth the  \n\t'sd.,!|#1234é数🙂\x1c\x85 <|>"
    texts = TEXTS + ["".join(random.choices(alphabet, k=random.randrange(200))) for _ in range(500)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids, repr(text[:80])
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_cut_characters_decode_like_the_library(library, codec):
    for text in ("数据🙂é", "🙂🙂"):
        ids = codec.encode(text).tolist()
        for cut in range(len(ids) + 1):
            for part in (ids[:cut], ids[cut:]):
                assert codec.decode(part) == library.decode(part, skip_special_tokens=False)


def test_columns(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(99, None)]
    df = spark.createDataFrame(rows, "id long, text string")
    out = (df.withColumn("ids", bpe.encoder(spark, DEFINITION)("text"))
           .withColumn("back", bpe.decoder(spark, DEFINITION)("ids")).collect())
    assert {r.id: r.back for r in out} == {i: t or "" for i, t in rows}
    both = df.select("id", bpe.round_trip(spark, DEFINITION)("text").alias("coded")).select("id", "coded.*").collect()
    assert {(r.id, tuple(r.token_ids), r.decoded_text) for r in both} == {(r.id, tuple(r.ids), r.back) for r in out}
    assert spark.createDataFrame([], "text string").select(bpe.encoder(spark, DEFINITION)("text")).collect() == []
