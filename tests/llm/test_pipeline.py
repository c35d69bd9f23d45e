"""The whole pipeline over a few documents made up for this test."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from termrank.llm.tokens import default_tokenizer


def test_stages_take_effect_in_order(spark, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(900)]
    text = lambda: " ".join(rng.choices(words, k=120))
    good, copied = [text() for _ in range(40)], text()
    rows = [(i, t, "en", "web", 1) for i, t in enumerate(good)] + [(i, copied, "en", "web", 1) for i in (70, 71, 71)]
    rows += [(80, "too short", "en", "web", 1), (81, None, None, None, None), (None, text(), "en", "web", 1)]
    rows += [(90, text() + " token=abcdefgh12", "en", "web", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] for r in packed), key=str) == sorted([*range(40), 70, 90, None], key=str)
    ids = next(r["ids"] for r in packed if r["doc_id"] == 90)
    decoded = Tokenizer.from_file(default_tokenizer()).decode(np.frombuffer(ids, "<u4").tolist())
    assert "abcdefgh12" not in decoded.replace(" ", "") and "secret" in decoded
