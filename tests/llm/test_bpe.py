"""Tokens equal those of the tokenizers library, and decode to the same text."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.conftest import data_root
from veilwork.llm import bpe, queries

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    draw = random.Random(5)
    return [None, "", " ", "a<|endoftext|> b  <|endoftext|>", "I'm  here\n\n we'll\tsee 123", "日本語のテキスト 𐍈 ՘", " " * 2000 + "x",
            "a" * 3001, "".join(draw.choices("abcdefgh", k=4000)), "".join(draw.choices("aab", k=2000)),
            "".join(chr(draw.choice([draw.randrange(32, 0xD7FF), draw.randrange(32, 600)])) for _ in range(5000))]


def test_equal_to_library(spark):
    rows = [(i, text, "kept", 1) for i, text in enumerate(odd_texts() * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, tokens int")
    found = bpe.encode_texts(docs, FILE)
    found = found.withColumn("decoded", bpe.decode_tokens(found["tokens"], FILE)).collect()
    library = Tokenizer.from_file(FILE)
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["tokens"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False) == (row["text"] or "")
        assert row["other"] == "kept"


def test_partial_characters_decode_as_in_library(spark):
    ids = Tokenizer.from_file(FILE).encode("日本語", add_special_tokens=False).ids[:-1]
    packed = spark.createDataFrame([(np.array(ids, "<u4").tobytes(),), (None,)], "tokens binary")
    found = [r[0] for r in packed.select(bpe.decode_tokens(packed["tokens"], FILE)).collect()]
    assert found == [Tokenizer.from_file(FILE).decode(ids, skip_special_tokens=False), ""]


def test_empty_table(spark):
    assert bpe.encode_texts(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_a_task_never_encodes_and_decodes_at_once(spark):
    found = queries.encode_documents(spark, os.path.join(data_root(), "sf0.001"), FILE)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
