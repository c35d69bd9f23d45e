"""Labels derived from review fields, for scoring a corpus by something other than category."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def helpfulness_label(helpful: str = "helpful") -> Column:
    """Readers' verdict from a ``[helpful votes, total votes]`` pair.

    'helpful' when readers voted and at least half found the review helpful, 'unhelpful'
    when fewer than half did, 'unrated' without votes: a null, short or long pair, a null
    count or a total of zero.
    """
    up = F.try_element_at(F.col(helpful), F.lit(1))
    total = F.try_element_at(F.col(helpful), F.lit(2))
    rated = F.col(helpful).isNotNull() & (F.size(helpful) == 2) & up.isNotNull() & (total > 0)
    return (
        F.when(~F.coalesce(rated, F.lit(False)), F.lit("unrated"))
        .when(up * 2 >= total, F.lit("helpful"))
        .otherwise(F.lit("unhelpful"))
    )
