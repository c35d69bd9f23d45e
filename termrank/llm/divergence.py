"""How far the sources of a language differ in their words.

For every pair of sources the audit adds up, over the shared vocabulary, how far their shares of
each term lie apart; it also lists the terms that each source uses more than its language does.
A source that stands far from all others deserves a look before it is mixed into training data.

Most sources use most terms equally often or not at all, so comparing term by term repeats the
same subtraction. The vocabulary is therefore held in columns, one for each source: terms are put
in an order that brings equal counts together, each column is kept as runs of equal values, and
two columns are compared run by run, each difference counted as often as the run is long.

Vocabularies are cut into blocks by a hash of the term, each small enough for one task, so a
language may hold most documents. Words are counted inside each task before any shuffle.

All arithmetic is exact. A share is ``1 + floor(10^9 (count + 5) / (N + 5 V))``, where N counts the
source's words and V is the size of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termrank.llm.tokens import bounded_slices
from termrank.operators.joins import broadcast_if_small
from termrank.session import materialize

#: What each byte of UTF-8 text becomes: A-Z their lower case, all other ASCII but a-z a space.
FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
SLICE_BYTES = 16_000_000
BLOCK_CELLS = 1_000_000
SHARE = "1 + (1000000000BD * ({count} + 5)) div ({total} + 5 * terms)"


def folded_words(texts: pa.Array) -> pa.ListArray:
    """Each text's runs of ASCII letters and of characters beyond ASCII, A-Z in lower case; there
    can be empty words too."""
    texts = texts.cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[edges[0] : edges[-1]].tobytes().translate(FOLDED)
    buffers = [None, pa.py_buffer(edges - edges[0]), pa.py_buffer(data)]
    return pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, count, docs``: occurrences and documents of each word, added up for
    every few thousand documents without nulls."""
    for batch in batches:
        start = 0
        for texts in bounded_slices(batch["text"], SLICE_BYTES):
            words = folded_words(texts)
            coded = words.flatten().dictionary_encode()
            terms = max(len(coded.dictionary), 1)
            doc = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
            in_doc, times = np.unique(doc * terms + coded.indices.to_numpy(), return_counts=True)
            keys = [batch[name].slice(start, len(texts)).dictionary_encode() for name in ("lang", "source")]
            group = keys[0].indices.to_numpy().astype(np.int64) * len(keys[1].dictionary) + keys[1].indices.to_numpy()
            in_group = group[in_doc // terms] * terms + in_doc % terms
            found, at, docs = np.unique(in_group, return_inverse=True, return_counts=True)
            group, term = np.divmod(found, terms)
            lang, source = np.divmod(group, len(keys[1].dictionary))
            names = [k.dictionary.take(pa.array(code)) for k, code in zip(keys, (lang, source))]
            count = np.bincount(at, times, len(found)).astype(np.int64)
            columns = [*names, coded.dictionary.take(pa.array(term)).cast(pa.string()), pa.array(count), pa.array(docs)]
            yield pa.record_batch(columns, ["lang", "source", "term", "count", "docs"])
            start += len(texts)


def kept_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang, source, term, count, lang_count`` of terms in at least ``least_docs`` documents of
    the language."""
    counted = docs.mapInArrow(count_words, "lang string, source string, term string, count long, docs long")
    counts = counted.where("term != ''").groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", "term")  # at most one row for each source
    summed = counts.withColumn("lang_docs", F.sum("docs").over(everywhere)).withColumn("lang_count", F.sum("count").over(everywhere))
    return summed.where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs")


def group_sizes(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """``lang, source, total, lang_total, terms, blocks`` of every group, also those without terms."""
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count(F.lit(1)).alias("sources"))
    vocabulary = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    langs = langs.join(vocabulary, "lang", "left").fillna(0, ["terms"])
    blocks = F.ceil(F.greatest(F.lit(1), F.col("terms") * F.col("sources") / BLOCK_CELLS)).cast("int")
    return groups.join(langs.withColumn("blocks", blocks).drop("sources"), "lang")


class Runs:
    """A column of values as the starts of runs of equal values, and the value of each run."""

    def __init__(self, column: np.ndarray):
        self.starts = np.flatnonzero(np.append(True, column[1:] != column[:-1])[: len(column)])
        self.values, self.size = column[self.starts], len(column)

    def distance(self, other: Runs) -> int:
        """The sum of absolute differences, run by run."""
        starts = np.union1d(self.starts, other.starts)
        mine, theirs = (x.values[np.searchsorted(x.starts, starts, "right") - 1] for x in (self, other))
        return int(np.abs(mine - theirs) @ np.diff(starts, append=self.size))


def clustered(columns: np.ndarray) -> np.ndarray:
    """The same columns with their rows put in an order that makes few runs.

    Rows are sorted by all columns, those with the fewest different values first.
    """
    variety = [len(np.unique(column)) for column in columns]
    return columns[:, np.lexsort(columns[np.argsort(variety)[::-1]])]


def compare_block(block: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over one block of a language's vocabulary.

    Rows without a term give each source's share of a term that it doesn't use.
    """
    source, term = (block[name].combine_chunks().dictionary_encode() for name in ("source", "term"))
    code, at = source.indices.to_numpy(), term.indices.to_numpy(zero_copy_only=False)
    share = block["share"].to_numpy()
    unused = term.indices.is_null().to_numpy(zero_copy_only=False)
    base = np.zeros(len(source.dictionary), np.int64)
    base[code[unused]] = share[unused]
    columns = np.repeat(base[:, None], len(term.dictionary), axis=1)
    columns[code[~unused], at[~unused].astype(np.int64)] = share[~unused]
    runs = [Runs(column) for column in clustered(columns)]
    pairs = np.array(list(combinations(range(len(runs)), 2)), np.int64).reshape(-1, 2)
    names = [source.dictionary.take(pa.array(side)) for side in pairs.T]
    lang = pa.repeat(block["lang"][0], len(pairs))
    return pa.table([lang, *names, pa.array([runs[a].distance(runs[b]) for a, b in pairs], pa.int64())], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` lists all other sources of the language with their distance; part ``term`` the
    ``top`` terms whose share is furthest above the language's. Both are ranked by value, then
    item. The vocabulary of a language holds the terms found in ``least_docs`` of its documents.

    Null texts, languages and sources count as empty ones; repeated rows count each. Columns
    other than ``text, lang, source`` are not read. No documents give no rows.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    kept = materialize(kept_counts(docs, least_docs), "kept_terms")
    groups = materialize(group_sizes(docs, kept), "source_sizes")
    used = kept.join(broadcast_if_small(groups), ["lang", "source"]).withColumn("share", F.expr(SHARE.format(count="count", total="total")))

    entries = used.select("lang", F.expr("pmod(xxhash64(term), blocks)").cast("int").alias("block"), "source", "term", "share")
    unused = F.when(F.col("terms") > 0, F.expr(SHARE.format(count="0", total="total"))).otherwise(0)
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    base = groups.select("lang", every_block, "source", F.lit(None).cast("string").alias("term"), unused.alias("share"))
    parts = entries.union(base).groupBy("lang", "block").applyInArrow(compare_block, "lang string, source string, item string, value long")
    lesser, greater = F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")
    distances = parts.groupBy("lang", lesser, greater).agg(F.sum("value").alias("value"))
    pair = lambda source, item: distances.select("lang", F.col(source).alias("source"), F.lit("pair").alias("part"), F.col(item).alias("item"), "value")

    above = F.col("share") - F.expr(SHARE.format(count="lang_count", total="lang_total"))
    terms = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    pairs = pair("source", "item").union(pair("item", "source")).withColumn("rank", rank)
    return pairs.union(terms.withColumn("rank", rank).where(F.col("rank") <= top))
