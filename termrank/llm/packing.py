"""Packing token sequences into as few fixed-length training sequences as possible.

Bins are filled by minimum bin slack. A bin takes the longest piece left, then the set of
remaining pieces that leaves the least room, found by a subset-sum over a bitset of reachable
fills. Only lengths matter for that, so the plan is made from the count of pieces per length (at
most ``capacity`` numbers, however many documents there are), and a filling is repeated for as
long as the counts allow. Spark then numbers the pieces of each length and each piece looks up
its place in the plan, so no task or driver ever holds the pieces of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termrank.llm.tokens import encode_ids
from termrank.session import materialize

CAPACITY = 4096
END_OF_TEXT = 1


def fullest(room: int, counts: dict[int, int]) -> list[int]:
    """Lengths, at most ``counts`` of each, with the largest sum that is at most ``room``."""
    reach, steps, most = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            steps.append((length, reach))
            reach |= (reach << length) & most
            if reach >> room:
                break
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go: rows of (length, first number, first bin, pieces per bin, offset).

    Pieces of one length are numbered from 0. Those from ``first number`` to the next row of the
    length go, ``pieces per bin`` at a time, into consecutive bins, side by side from ``offset``.
    """
    left, used, rows, bins = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = [longest, *fullest(capacity - longest, {n: c for n, c in left.items() if c})]
        left[longest] += 1
        need = {n: chosen.count(n) for n in sorted(set(chosen), reverse=True)}
        times, offset = min(left[n] // k for n, k in need.items()), 0
        for n, k in need.items():
            rows.append((n, used[n], bins, k, offset))
            offset += n * k
            used[n] += times * k
            left[n] -= times * k
            if not left[n]:
                del left[n]
        bins += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """The documents' token ids, each followed by ``end_id``, cut only where over ``capacity``.

    Adds ``piece`` (from 0), ``start`` (tokens of the document before it), ``length`` and ``ids``
    (binary, see ``tokens``) to the columns of ``docs`` without ``text``. A null text is empty and
    gives the end token alone.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "piece", "start", "length", "ids")]
    end = F.lit(end_id.to_bytes(4, "little"))
    whole = docs.select(*kept, F.concat(encode_ids(F.col("text"), tokenizer), end).alias("ids"))
    tokens = F.length("ids") / 4
    pieces = whole.select("*", F.explode(F.sequence(F.lit(0), (F.ceil(tokens / capacity) - 1).cast("int"))).alias("piece"))
    return pieces.withColumns(
        {
            "start": F.col("piece").cast("long") * capacity,
            "length": F.least(F.lit(capacity), tokens - F.col("piece") * capacity).cast("long"),
            "ids": F.substring("ids", F.col("piece") * 4 * capacity + 1, F.lit(4 * capacity)),
        }
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every row is placed once, repeated rows included; the pieces of a sequence lie side by side
    from 0. Input columns named like the added ones are replaced. No rows give no rows.
    """
    kept = pieces.drop("sequence_id", "offset", "_row")
    stored = materialize(kept.withColumn("_row", F.monotonically_increasing_id()), "packing_pieces")
    # Numbering by (length, writing task) keeps a length that many pieces share out of one task.
    part = F.shiftright("_row", 33).alias("_part")
    narrow = stored.select("_row", F.col("length").cast("long"), part)
    blocks = materialize(narrow.groupBy("length", "_part").agg(F.count("*").alias("n")), "packing_counts")
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths from {min(counts)} to {max(counts)} do not fit sequences of {capacity}")
    plan = plan_bins(counts, capacity)
    keys = plan[:, 0] << 45 | plan[:, 1]

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        n, i = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        _, first, first_bin, per_bin, offset = plan[np.searchsorted(keys, n << 45 | i, "right") - 1].T
        bins, beside = np.divmod(i - first, per_bin)
        return pa.StructArray.from_arrays([first_bin + bins, offset + beside * n], ["sequence_id", "offset"])

    before = F.coalesce(
        F.sum("n").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    own = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row"))
    numbered = narrow.withColumn("_own", own).join(
        blocks.select("length", "_part", before.alias("_before")), ["length", "_part"]
    )
    placed = numbered.select("_row", place("length", F.col("_before") + F.col("_own") - 1).alias("_at"))
    return stored.join(placed, "_row").select(*[F.col(f"`{c}`") for c in kept.columns], "_at.*")
