"""Round trips of the coder and of whole file sets; texts and ids are made up for the test."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import range_coder, token_files


@pytest.mark.parametrize("seed", range(6))
def test_frames_give_back_their_ids(seed):
    draw = np.random.default_rng(seed)
    kinds = [np.zeros(0, int), np.array([5]), np.full(3000, 7), draw.integers(0, 50000, 9000), np.tile(draw.integers(0, 2**31, 40), 100), (draw.pareto(0.5, 20000) * 3).astype(int) % 60000]
    ids = kinds[seed]
    frame = range_coder.encode(ids, block=512)
    assert (range_coder.decode(frame) == ids).all()
    if seed == 4:
        assert len(frame) < 2 * len(ids)
    if len(ids) > 10:
        damaged = bytearray(frame)
        damaged[-20] ^= 1
        with pytest.raises(ValueError):
            range_coder.decode(bytes(damaged))


def test_files_hold_the_library_ids_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = np.random.default_rng(2)
    pieces = ["th", "ER", "ing", " ", "é", "́", "\n", "ΟΣ", "İ", "1", "!", "\t", "'s", "  ", "<|endoftext|>", "\x1c", "漢", "\U0001f600", "É", "ß", "_", "|", "***", "ñ", "`", "~", "µ", "ÿ"]
    texts = [None, "", " \n"] + ["".join(draw.choice(pieces, draw.integers(1, 60))) for _ in range(300)]
    order = draw.permutation(len(texts)).tolist()
    docs = spark.createDataFrame([(i, texts[i], "x") for i in order], "doc_id long, text string, data string").repartition(5)
    token_files.write_token_files(docs, f"{tmp_path}/files", frame_ids=1000)
    got = token_files.read_token_files(spark, f"{tmp_path}/files")
    sums = {r[0]: r[1] for r in got.select("doc_id", token_files.crc_of(F.col("token_ids"))).collect()}
    start = 0
    for row in got.orderBy("doc_id").collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.token_ids) == (start, want), repr(texts[row.doc_id])
        assert sums[row.doc_id] == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)


def test_no_documents(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/files")
    assert token_files.read_token_files(spark, f"{tmp_path}/files").count() == 0
