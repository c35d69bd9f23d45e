"""How steady a selection is: terms are ranked again with one part of the records left out at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termrank.operators.corpus import document_terms
from termrank.operators.counts import contingency_cells
from termrank.operators.scoring import chi_square_scores, top_terms
from termrank.session import materialize


def selection_stability(corpus: DataFrame, stop: DataFrame, k: int = 75, parts: int = 10) -> DataFrame:
    """Per (label, term) selected from all records or by any run: ``rank, runs, best_rank, worst_rank``.

    ``corpus`` carries ``part``, from 0 to ``parts`` - 1; run i selects the top ``k`` terms of each
    label from the records outside part i. ``rank`` is the term's rank over all records and ``runs``
    the number of runs selecting it. The text is read once: records are counted per part, and a run's
    counts are the sum of all parts less its own.
    """
    in_parts = [F.count_if(F.col("part") == i).alias(f"part{i}") for i in range(parts)]

    def by_run(counted: DataFrame, keys: list[str], name: str) -> DataFrame:
        """The count of every run that has any records; run -1 leaves nothing out."""
        total = sum((F.col(f"part{i}") for i in range(1, parts)), F.col("part0"))
        left = [(-1, total)] + [(i, total - F.col(f"part{i}")) for i in range(parts)]
        runs = F.array(*[F.struct(F.lit(i).alias("run"), n.alias(name)) for i, n in left])
        return counted.select(*keys, F.inline(runs)).where(F.col(name) > 0)

    docs = materialize(corpus.groupBy("category").agg(*in_parts), "label_sizes")
    sizes = by_run(docs, ["category"], "m")
    n = sizes.groupBy("run").agg(F.sum("m").alias("n"))
    pairs = by_run(document_terms(corpus, stop).groupBy("category", "term").agg(*in_parts), ["category", "term"], "a")
    cells = contingency_cells(pairs, sizes, n, scope=["run"])
    top = top_terms(chi_square_scores(cells, scope=["run"]), k, scope=["run"])
    in_run = F.when(F.col("run") >= 0, F.col("rank"))
    return top.groupBy("category", "term").agg(
        F.max(F.when(F.col("run") < 0, F.col("rank"))).alias("rank"),
        F.count(in_run).cast("int").alias("runs"),
        F.min(in_run).alias("best_rank"),
        F.max(in_run).alias("worst_rank"),
    )
