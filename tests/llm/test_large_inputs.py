"""Inputs of unusual size: very long white space, and many documents that begin alike."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from promiselens.llm import near_duplicates, packing
from promiselens.llm.vocabularies import END_OF_TEXT, LONG_RUN, byte_encoding, token_ids, tokenizer_file
from promiselens.session import small_batches


@pytest.mark.parametrize("after", ["", "word", ".", " x", END_OF_TEXT, END_OF_TEXT + " y"])
@pytest.mark.parametrize("end_is_special", [True, False])
def test_ids_beside_long_white_space_stay_the_same(after, end_is_special):
    encoding = byte_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))
    special = {"allowed_special": {END_OF_TEXT}} if end_is_special else {"disallowed_special": ()}
    for space in (" " * LONG_RUN, "\n" * LONG_RUN, " \n\t" * LONG_RUN):
        text = "It is." + space + after + space + "end"
        assert token_ids(encoding, text, end_is_special).tolist() == encoding.encode(text, **special)


def test_millions_of_spaces_are_packed_whole(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = packing.pack(docs, ranks, end_id=1).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4")
        assert ids[-1] == 1 and byte_encoding(ranks).decode(ids[:-1].tolist()) == texts[doc_id]


def test_no_link_is_lost_in_a_very_large_node(spark):
    rng, count, least = np.random.default_rng(9), 10_500, 60
    tokens = np.tile(np.arange(near_duplicates.TOKENS, dtype=np.uint16), (count, 1))  # a common template
    tokens[:, :6] = rng.integers(0, 60_000, (count, 6))
    twins = rng.permutation(count)[:400].reshape(-1, 2)
    tokens[twins[:, 1]] = tokens[twins[:, 0]]
    rows = [(i, own.tobytes(), np.zeros(1, np.int64).tobytes()) for i, own in enumerate(tokens)]
    sets = spark.createDataFrame(rows, "doc_id long, tokens binary, nodes binary").repartition(8)
    found = {tuple(sorted(r)) for r in near_duplicates.loose_links(sets, least).collect()}
    assert found == {tuple(sorted(pair)) for pair in twins.tolist()}


def test_long_texts_reach_python_workers_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_bytes(column: pa.Array) -> pa.Array:
        return pa.array([column.nbytes] * len(column), pa.int64())

    def largest() -> int:
        texts = spark.range(0, 300, 1, 1).select(F.repeat(F.concat(F.lit("word "), "id"), 10_000).alias("text"))
        return texts.select(batch_bytes("text").alias("size")).agg(F.max("size")).first()[0]

    with small_batches(spark, 1 << 20):
        assert largest() < 1 << 21
    assert largest() > 1 << 23
