"""A uniform shuffle of rows into shards of exactly equal size.

Drawing a shard for each row would leave sizes uneven. Instead the number of rows that each block
of the input sends to each bin of the output is drawn first, from the multivariate hypergeometric
distribution that a uniform permutation of all rows would give. Each block then permutes its own
rows and deals them out by those numbers, and each bin permutes what it has received. A shard is
a run of consecutive bins, so the whole is a uniform permutation cut into shards, and no task
ever holds more than one block or one bin.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.session import materialize

BLOCK_ROWS = 20_000
MOST_BLOCKS = 4096
#: Numpy draws hypergeometric counts only from fewer items than this.
NUMPY_MOST = 10**9


def _rounding(n: int) -> float:
    """How far Stirling's formula for log n! falls short."""
    if n < 16:
        return math.lgamma(n + 1) - (n * math.log(n) - n + math.log(2 * math.pi * n) / 2 if n else 0.0)
    return 1 / (12 * n) - 1 / (360 * n**3)


def log_binomial(k: int, n: int, p: float) -> float:
    """Log-probability of ``k`` successes in ``n`` trials, to many digits also for huge ``n``."""

    def excess(count: int, expected: float) -> float:  # count log(count / expected) + expected - count
        ratio = (count - expected) / expected
        return expected * ((1 + ratio) * math.log1p(ratio) - ratio) if count else expected

    off = excess(k, n * p) + excess(n - k, n * (1 - p))
    spread = sum(math.log(2 * math.pi * part) for part in (k, n - k) if part) - math.log(2 * math.pi * n)
    return _rounding(n) - _rounding(k) - _rounding(n - k) - off - spread / 2


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int, most: int = NUMPY_MOST) -> int:
    """How many of ``drawn`` items are good; exact for any size, unlike numpy's method above ``most``.

    Given its sum, one of two binomial counts is hypergeometric. So the count is drawn as a binomial
    one and kept as often as the other count could make up the rest.
    """
    if good + bad < most:
        return int(rng.hypergeometric(good, bad, drawn))
    if good > bad:
        return drawn - hypergeometric(rng, bad, good, drawn, most)
    if drawn < good:  # good items among the drawn ones are drawn items among the good ones
        return hypergeometric(rng, drawn, good + bad - drawn, good, most)
    if good == 0 or drawn == good + bad:
        return good
    p = drawn / (good + bad)
    highest = log_binomial(min(bad, int((bad + 1) * p)), bad, p)
    while True:
        k = int(rng.binomial(good, p))
        if 0 <= drawn - k <= bad and math.log(1 - rng.random()) <= log_binomial(drawn - k, bad, p) - highest:
            return k


def spread(rng: np.random.Generator, bins: np.ndarray, drawn: int, most: int = NUMPY_MOST) -> np.ndarray:
    """How many of ``drawn`` rows fall into each bin, if the bins hold so many rows in all."""
    total = int(bins.sum())
    if total < most:
        # The default method would hold every single row; this one counts.
        return rng.multivariate_hypergeometric(bins, drawn, method="marginals")
    if len(bins) == 1:
        return np.array([drawn])
    half = len(bins) // 2
    first = int(bins[:half].sum())
    left = hypergeometric(rng, first, total - first, drawn, most)
    return np.concatenate([spread(rng, bins[:half], left, most), spread(rng, bins[half:], drawn - left, most)])


def sent_by(block: int, rows: np.ndarray, bins: np.ndarray, seed: int) -> np.ndarray:
    """Rows that one block sends to each bin: its row of the communication matrix.

    The matrix is drawn by halving the blocks: first what each half sends to every bin, then what
    each quarter does, and so on. Every draw has a seed of its own, so a block follows the halves
    that it lies in and needs no other part of the matrix.
    """
    low, high = 0, len(rows)
    while high - low > 1:
        middle = (low + high) // 2
        first = spread(np.random.default_rng([seed, 0, low, high]), bins, int(rows[low:middle].sum()))
        if block < middle:
            bins, high = first, middle
        else:
            bins, low = bins - first, middle
    return bins


def even(total: int, parts: int) -> np.ndarray:
    """``total`` cut into ``parts`` whole numbers at most one apart."""
    return np.diff(np.arange(parts + 1) * total // parts)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0).

    Shard sizes differ by one row at most. Every row is placed once, whatever it holds: nulls and
    repeated rows are rows like any other. Input columns with the added names are replaced. Give it
    keys rather than long texts, and join the rest later. Each block draws its own row of the matrix;
    there are at most ``MOST_BLOCKS``, which grow beyond ``block_rows`` when there are more rows.
    """
    kept = df.drop("shard", "slot", "_row", "_to")
    stored = materialize(kept.withColumn("_row", F.monotonically_increasing_id()), "shard_rows")
    total = stored.count()
    blocks = min(MOST_BLOCKS, -(-total // block_rows)) or 1
    block = F.pmod(F.xxhash64("_row"), F.lit(blocks)).cast("int")
    counts = np.zeros(blocks, np.int64)
    for r in stored.groupBy(block.alias("block")).count().collect():
        counts[r["block"]] = r["count"]
    shard_sizes = even(total, shards)
    per_shard = max(1, -(-blocks // shards))
    sizes = np.concatenate([even(n, per_shard) for n in shard_sizes])
    before = (np.cumsum(sizes).reshape(shards, per_shard) - sizes.reshape(shards, per_shard))
    first_slot = (before - before[:, :1]).ravel()

    def deal(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row")
        bins = np.repeat(np.arange(len(sizes)), sent_by(key[0], counts, sizes, seed))
        return rows.assign(_to=np.random.default_rng([seed, 1, key[0]]).permutation(bins))

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        order = np.random.default_rng([seed, 2, key[0]]).permutation(len(rows))
        rows = rows.sort_values("_row")
        return pd.DataFrame({"_row": rows["_row"], "shard": key[0] // per_shard, "slot": first_slot[key[0]] + order})

    dealt = stored.select("_row").groupBy(block.alias("_block")).applyInPandas(deal, "_row bigint, _to int")
    placed = dealt.groupBy("_to").applyInPandas(settle, "_row bigint, shard int, slot bigint")
    return stored.join(placed, "_row").drop("_row")
