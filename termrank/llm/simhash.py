"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Each document gets a 64-bit fingerprint from all its word shingles. Fingerprints that differ in
few bits are linked, and documents linked through any chain form one component.

The comparison is exact. Distinct fingerprints are cut into ``radius + 1`` bands; two that differ
in at most ``radius`` bits agree in one band at least, so each band value is a bucket that is
compared within itself. Buckets are cut into tiles ordered by population count, tile pairs are
compared with exclusive-or and bit counts, and pairs of tiles whose population counts lie further
apart than the radius are skipped, since such fingerprints cannot be close. A pair of tiles
returns only the links of a spanning forest, never all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from termrank.llm.tokens import bounded_slices
from termrank.operators.components import connected_components
from termrank.session import materialize

SHINGLE_WORDS = 4
RADIUS = 4
TILE = 2048
SEED = 42


def text_fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text: bit i is set if it is in over half of the shingles' hashes."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts, k = np.append(0, ends[:-1]), min(words, len(found))
    places = zip(starts[: len(found) - k + 1].tolist(), (ends[k - 1 :] - 1).tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in places], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The text's fingerprint as a signed long; null and wordless texts give 0."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        rows = [text_fingerprint(x or b"", words) for part in bounded_slices(texts) for x in part.to_pylist()]
        return pa.array(np.array(rows, np.uint64).view(np.int64))

    return of(text.cast("binary"))


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs from two tiles (or one tile twice) within the radius."""
    left, right = (x[np.argsort(np.bitwise_count(x), kind="stable")] for x in (left, right))
    ones, part, links = np.bitwise_count(right).astype(np.int64), None, []
    for i in range(0, len(left), block):
        rows = left[i : i + block]
        low, high = int(np.bitwise_count(rows[0])) - radius, int(np.bitwise_count(rows[-1])) + radius
        near = slice(np.searchsorted(ones, low), np.searchsorted(ones, high, "right"))
        apart = rows[:, None] ^ right[None, near]
        close = (np.bitwise_count(apart) <= radius) & (apart != 0)
        for row in np.flatnonzero(close.any(axis=1)):
            if part is None:  # the part that each fingerprint belongs to so far
                nodes = np.unique(np.concatenate([left, right]))
                part, at = np.arange(len(nodes)), np.searchsorted(nodes, right)
            own, others = part[np.searchsorted(nodes, rows[row])], np.flatnonzero(close[row]) + near.start
            parts, first = np.unique(part[at[others]], return_index=True)
            links += [(rows[row], right[k]) for p, k in zip(parts, others[first]) if p != own]
            if len(parts) > 1 or parts[0] != own:
                part[np.isin(part, parts)] = own
    a, b = np.array(links, np.uint64).reshape(-1, 2).T
    return a, b


def linked_fingerprints(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that join all distinct ``fp`` within the radius, directly or through others."""
    bands = radius + 1
    edges = [64 * i // bands for i in range(bands + 1)]
    values = [
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("fp", a).bitwiseAND((1 << (b - a)) - 1).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    rows = prints.select("fp", F.bit_count("fp").alias("ones"), F.explode(F.array(*values)).alias("k")).select("fp", "ones", "k.*")
    # A bucket's tiles follow its population counts; a count with many rows spreads over several.
    sizes = rows.groupBy("band", "value", "ones").agg(F.count("*").alias("n"))
    by_ones = Window.partitionBy("band", "value").orderBy("ones")
    spots = sizes.select(
        "band", "value", "ones", "n", (F.sum("n").over(by_ones) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("band", "value")).alias("all"),
    )
    small = spots.where(F.col("all") > 1)
    # Hash of the fingerprint in [0, 1): spreads equal population counts evenly.
    spread = F.pmod(F.xxhash64("fp"), F.lit(1 << 20)) / (1 << 20)
    tiled = rows.join(small, ["band", "value", "ones"]).withColumn(
        "tile", F.floor((F.col("before") + F.floor(F.col("n") * spread)) / tile)
    )
    tiles = small.select(
        "band", "value", "ones",
        F.explode(F.sequence(F.floor(F.col("before") / tile), F.floor((F.col("before") + F.col("n") - 1) / tile))).alias("tile"),
    ).groupBy("band", "value", "tile").agg(F.min("ones").alias("low"), F.max("ones").alias("high"))
    other = tiles.select("band", "value", F.col("tile").alias("t2"), F.col("low").alias("l2"), F.col("high").alias("h2"))
    near = tiles.join(other, ["band", "value"]).where(
        (F.col("l2") <= F.col("high") + radius) & (F.col("low") <= F.col("h2") + radius)
    )
    pair = [F.least("tile", "t2").alias("i"), F.greatest("tile", "t2").alias("j")]
    key = ["band", "value", "i", "j"]
    placed = tiled.join(near.select("band", "value", "tile", *pair), ["band", "value", "tile"])
    work = placed.select(*key, (F.col("tile") == F.col("i")).alias("first"), "fp")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for batch in batches:
            whole = pd.concat([rest, batch], ignore_index=True)
            starts = _group_starts(whole[key])
            yield _compare_groups(whole[: starts[-1]], starts, radius)
            rest = whole[starts[-1] :]  # its pair of tiles may go on in the next batch
        yield _compare_groups(rest, np.array([0]), radius)

    return work.repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, "a bigint, b bigint")


def _group_starts(keys: pd.DataFrame) -> np.ndarray:
    values = keys.to_numpy()
    return np.flatnonzero(np.append(True, (values[1:] != values[:-1]).any(axis=1)))


def _compare_groups(rows: pd.DataFrame, starts: np.ndarray, radius: int) -> pd.DataFrame:
    out = [(np.array([], np.uint64),) * 2]
    if len(rows):
        first, prints = rows["first"].to_numpy(bool), rows["fp"].to_numpy(np.int64).view(np.uint64)
        for a, b in zip(starts, [*starts[1:], len(rows)]):
            x, left = prints[a:b], first[a:b]
            if b > a:
                out.append(close_pairs(x[left], x if left.all() else x[~left], radius))
    a, b = map(np.concatenate, zip(*out))
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def simhash_components(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``radius``
    differing bits. Null and wordless texts have fingerprint zero, which is linked like any other.
    Repeated rows stay; a null ``doc_id`` is never the smallest unless its component has no other.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp")), "simhash_prints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    parts = connected_components(linked_fingerprints(distinct.select("fp"), radius))
    joined = distinct.join(parts.withColumnRenamed("node", "fp"), "fp", "left")
    named = joined.select("fp", "least", F.coalesce("component", "fp").alias("component"))
    # Written, so that the join isn't bound to the grouping by component: a large one can be split.
    named = materialize(named, "fingerprint_components")
    least = materialize(named.groupBy("component").agg(F.min("least").alias("component_id")), "component_ids")
    label = named.join(least, "component").select("fp", "component_id")
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return prints.join(label, "fp").select("doc_id", hexed, "component_id")
