"""Cuts and reordered texts against a plain Python version of the same rules."""

import hashlib
import random
import re

import numpy as np

from termrank.llm.infill import ArrayContainer, BitmapContainer, BoundarySet, RunContainer, fill_in_middle, restored
from pyspark.sql import functions as F


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_is_restored(spark):
    rng = random.Random(5)
    texts = [None, "", "a", " ", "<", "<P", "x<S>y", "<M>", "été\u0000 𝄞𝄞 naïve\r\nX1", "word " * 40_000, "a" * 200_000 + "é" + "b" * 70_000, "1234" * 50_000]
    texts += ["".join(rng.choices("ab Zé𝄞<>PSM\n", k=rng.randrange(60))) for _ in range(400)]
    data = [(i if i % 9 else None, t, "mine") for i, t in enumerate(texts)]
    df = spark.createDataFrame(data * 2, "doc_id long, text string, infill string")
    out = fill_in_middle(df)
    got = out.withColumn("back", restored(F.col("infill.output"), F.col("infill.form"))).collect()
    assert len(got) == 2 * len(data)
    for r in got:
        assert tuple(r["infill"]) == expected(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")
    assert {r["infill"]["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(df.limit(0)).collect() == []


def test_every_container_selects_every_member():
    rng = np.random.default_rng(3)
    words = rng.choice(np.frombuffer(b"abcdef ,", np.uint8), 150_000)
    sparse = np.where(rng.random(150_000) < 0.001, 32, 97).astype(np.uint8)
    for utf8, kind in ((words, BitmapContainer), (sparse, ArrayContainer), (np.full(150_000, 32, np.uint8), RunContainer)):
        ends = BoundarySet(utf8)
        assert isinstance(ends.containers[0], kind)
        places = [m.end() for m in re.finditer(b"[a-z]+|[^a-z]", utf8.tobytes())]
        assert len(ends) == len(places) and [ends.offset(i) for i in range(0, len(places), 97)] == [0, *places][: len(places) : 97]
