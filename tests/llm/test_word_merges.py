"""Byte-pair ids and decoded texts against the tokenizers library."""

import os
import random

from tokenizers import Tokenizer

from cohortlens.llm.word_merges import TOKENIZER_FILE, decode_words, encode_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

# Made up for the test: control strings, broken white space and rare letters.
ODD = [None, "", " ", "\t\n", "Hello  World's 123 ünï İstanbul ß ", "a<|endoftext|>b <|ENDOFTEXT|> é é<|startoftext|>",
       "　x y​z\x1cq\x85w", "ab\x00c", "…!!!??? don't I'LL ſ's ’s", "日本語 テスト😀😀", "aaaa aaaaaaa hahahahaha",
       " e<|endoftext|>́x", " ", "x՘y ࢏", "same row", "same row"]


def test_equals_the_library(spark, documents):
    rng = random.Random(1)
    texts = [*ODD, *("".join(rng.choices("aehiost", k=rng.randrange(60))) for _ in range(500)),
             *("".join(chr(rng.randrange(32, 0x3000)) for _ in range(rng.randrange(60))) for _ in range(500)),
             "日本語の長い文章" * 5000, "a" * 50_000, "long text " * 50_000]
    docs = documents(texts)
    encoded = encode_words(docs, PATH)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert {r.doc_id: r.decoded for r in decode_words(encoded, PATH).collect()} == {i: r.decoded for i, r in rows.items()}
    library = Tokenizer.from_file(PATH)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].token_ids == ids and rows[i].n_tokens == len(ids), text
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_rows_without_id_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "one two", 1), (None, "one two", 2)], "doc_id long, text string, token_ids int")
    rows = encode_words(docs, PATH).collect()
    assert [r.n_tokens for r in rows] == [2, 2] and rows[0].doc_id is None


def test_empty_table(spark, documents):
    docs = documents(["x"]).where("false")
    assert decode_words(encode_words(docs, PATH), PATH).collect() == []
