"""The stages of the corpus pipeline, each over what the one before kept."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from parkline.llm import bpe


def _documents() -> list[tuple]:
    draw = random.Random(8)
    prose = lambda n: " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.choice([2, 5, 7]))) for _ in range(n))
    rows = [(i, prose(60), "en", "s0") for i in range(40)]
    rows += [(100 + i, rows[i][1] + " more", "en", "s0") for i in range(10)]  # near copies
    rows += [(200, "same words again and again " * 20, "en", "s0"), (201, "too short", "en", "s0"), (202, None, None, None)]
    return rows + [(300, prose(40) + " password: hunter22", "en", "s0")]  # a credential made up for this test


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    rows = [(*r, len(r[1] or "")) for r in _documents()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic")).limit(5).write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ranks = {number: token for token, number in bpe.read_ranks(bpe.rank_file()).items()}
    texts = {r.doc_id: b"".join(ranks[i] for i in np.frombuffer(r.ids, "<u4").tolist()).decode() for r in found}
    assert set(texts) <= {*range(40), 300} and len(texts) >= 40
    assert "hunter22" not in texts.get(300, "")
    assert all(texts[i] == rows[i][1] for i in range(40) if i in texts)
