"""Repeatable samples that leave no label out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termrank.operators.joins import broadcast_if_small
from termrank.session import materialize

#: Digits of a digest that sort records into buckets; a label has at most 16 to this power of them.
_BUCKET_DIGITS = 4


def one_in_each_label(records: DataFrame, one_in: int = 10, key: str = "line_id", label: str = "category") -> DataFrame:
    """One record in ``one_in`` of each label, rounded up: those whose ``key`` has the smallest SHA-256.

    The choice depends on the keys and labels alone, so every run draws the same records. No label
    is ranked as a whole: records are counted by the first digits of their digest, the buckets that
    fit are taken entirely, and only the bucket in which a label's sample ends is sorted. Pass a
    written table; it is read twice.
    """
    hashed = records.withColumn("_digest", F.sha2(F.col(key).cast("string"), 256)).withColumn("_bucket", F.substring("_digest", 1, _BUCKET_DIGITS))
    per_label = Window.partitionBy(label)
    up_to = per_label.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    wanted = F.ceil(F.sum("_rows").over(per_label) / one_in)
    rooms = sizes.withColumn("_room", wanted - F.sum("_rows").over(up_to) + F.col("_rows")).where("_room > 0")
    near = hashed.join(broadcast_if_small(materialize(rooms, "sample_buckets")), [label, "_bucket"])
    place = F.row_number().over(Window.partitionBy(label, "_bucket").orderBy("_digest"))
    last = near.where("_room < _rows").withColumn("_place", place).where("_place <= _room")
    return near.where("_room >= _rows").select(records.columns).union(last.select(records.columns))
