"""What Python tasks hold in memory must stay small."""

from __future__ import annotations

import os
import random
import string
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe
from ledgerline.session import prepare_session


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "bytes"])

    texts = prepare_session(spark).range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    found = texts.mapInArrow(sizes, "n long, bytes long").collect()
    assert sum(r["n"] for r in found) == 2000
    assert max(r["bytes"] for r in found) < 5 << 20


def test_tokenizer_keeps_little_for_each_new_word():
    tokenizer = byte_bpe.Tokenizer(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    rng = random.Random(6)
    text = " ".join("".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(20_000))
    tracemalloc.start()
    try:
        assert sum(1 for _ in tokenizer.encode(text)) > 20_000
        assert tracemalloc.get_traced_memory()[0] < 1400 * 20_000
    finally:
        tracemalloc.stop()
