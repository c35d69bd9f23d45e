"""Encoding against the tokenizer itself; packing against its constraints and small optima."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termrank.llm.packing import fullest, pack, plan_bins, token_pieces
from termrank.llm.tokens import TextDecoder, TextEncoder, decode_ids, default_tokenizer, encode_and_decode, encode_ids

ODD_TEXTS = [
    None, "", " \n\t", "plain words, it's fine", "x\x1cy z", "<|endoftext|> and<|startoftext|>", "éà̧",
    "ΑΣ ΌΣΟΣ İstanbul ǅ", "한국어 텍스트 一二三", "a" * 9001, "ab1!?" * 3000, "é" * 5000, "word " * 5000, "'s't'll're" * 900,
]


@pytest.fixture(scope="module")
def small_leaves():
    return TextEncoder(default_tokenizer(), leaf_chars=24)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abcdeésnrt'’!?1280̧́한글ΣİA<|>*"), min_size=20, max_size=400))
def test_joined_halves_equal_the_whole_encoding(small_leaves, text):
    assert small_leaves.encode_piece(text).tolist() == small_leaves._ids(text)


def test_special_tokens_and_language_like_runs_survive_any_cut(small_leaves):
    rng = random.Random(5)
    words = ["<|endoftext|>", "the", "straße", "it's", "übung", "and", "123", "...", "ing", "<|end", "of", "text|>"]
    for _ in range(300):
        text = "".join(rng.choices(words, k=rng.randint(5, 60)))
        assert small_leaves.encode_piece(text).tolist() == small_leaves._ids(text)


def test_columns_equal_the_tokenizer_on_odd_texts(spark):
    path = default_tokenizer()
    own = TextEncoder(path).tokenizer
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "id int, text string, decoded string")
    got = df.select("id", encode_ids(F.col("text"), path).alias("ids"), encode_and_decode(F.col("text"), path).alias("both")).select(
        "*", decode_ids(F.col("ids"), path).alias("decoded"))
    for r in got.collect():
        assert (r["both"]["ids"], r["both"]["text"]) == (r["ids"], r["decoded"])
        ids = own.encode(ODD_TEXTS[r["id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == own.decode(ids, skip_special_tokens=False)
    assert df.limit(0).select(encode_ids(F.col("text"), path), encode_and_decode(F.col("text"), path)).collect() == []


@given(st.integers(0, 60), st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=6))
def test_fullest_is_the_best_subset_sum(room, counts):
    items = [n for n, c in counts.items() for _ in range(c)]
    sums = {0}
    for n in items:
        sums |= {s + n for s in sums if s + n <= room}
    chosen = fullest(room, counts)
    assert sum(chosen) == max(sums) and all(chosen.count(n) <= counts[n] for n in chosen)


def test_plan_places_every_piece_once_in_few_bins():
    rng = random.Random(1)
    counts = {n: rng.randint(1, 50) for n in range(1, 50)}
    plan = plan_bins(counts, 100)
    total = sum(n * c for n, c in counts.items())
    placed = dict.fromkeys(counts, 0)
    bins = 0
    for i, (n, first, first_bin, per_bin, _) in enumerate(plan):
        last = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == n else counts[n]
        assert first == placed[n]
        placed[n] = last
        bins = max(bins, first_bin + -(-(last - first) // per_bin))
    assert placed == counts
    assert bins <= 1.01 * total / 100 + 1


def test_packed_sequences_are_gapless_and_whole(spark):
    # The same length many times, one text over several sequences, null and repeated rows.
    texts = ["same words here"] * 40 + [None, "", "", "w " * 700] + ["t " * n for n in range(1, 60)]
    docs = spark.createDataFrame([(i % 90, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    pieces = token_pieces(docs, default_tokenizer(), capacity=64)
    rows = pack(pieces, capacity=64).collect()
    assert len(rows) == pieces.count()
    by_sequence = {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r["length"] for r in rows)
    assert len(by_sequence) <= -(-total // 64) + 1


def test_packing_no_rows_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    packed = pack(token_pieces(docs, default_tokenizer()))
    assert packed.columns == ["doc_id", "ids", "piece", "start", "length", "sequence_id", "offset"]
    assert packed.collect() == []


def test_decoded_texts_equal_the_tokenizers_own():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        size = tokenizer.get_vocab_size()
        lists = [[], [5], None, [size - 1, 0, size - 2], list(range(300, 900)), [7, size + 9, 8], []]
        for chosen in (lists, lists[:5], lists[:1]):
            rows = pa.array([None if x is None else np.array(x, "<u4").tobytes() for x in chosen], pa.binary())
            expected = [None if x is None else tokenizer.decode(x, skip_special_tokens=False) for x in chosen]
            assert TextDecoder(tokenizer).decode(rows).to_pylist() == expected
