"""Credentials in text: fixed formats, and strings that a battery of tests finds random.

Three formats are always reported: a named assignment (``assign``), a cloud access key
(``access``) and a long hexadecimal number (``hex``). Other keys have no format but are random,
so runs of key characters are tested too. The alphabet of a run is inferred (hexadecimal, base32,
one case of letters with digits, both cases with digits, or base64), and three tests are combined: chi-squared uniformity over the alphabet, runs above
and below its middle, and serial correlation. Short ordinary words can pass such tests by chance.
The level to pass is therefore set for each alphabet and length from the whole corpus: runs
without digits, which are words and not keys, show how many false finds each level lets through,
and the loosest level that keeps them under a share of all finds is used. Copies of a string count
once, so a passage that is copied often does not set the level.

Everything is built from SQL functions. Positions are code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 6
FALSE_SHARE = 0.05
LEVELS = (0.001, 0.01, 0.05, 0.1, 0.2, 0.3, 0.5)
ALPHABETS = {
    16: ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    32: ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    36: ("^([a-z0-9]+|[A-Z0-9]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    62: ("^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    64: ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
PLACEHOLDER = "[secret]"
BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of :data:`BLOCK` items; one empty block if it has none."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / BLOCK).cast("int")),
                       lambda k: F.slice(items, k * BLOCK + 1, F.lit(BLOCK)))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each integer of an array, all up to it merged: a running sum or maximum, from 0.

    Appending copies an array, so totals are first taken within blocks, then over the blocks.
    """
    def append(done: Column, x: Column) -> Column:
        return F.concat(done, F.array(merge(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)), x)))

    def joined(within: Column) -> Column:
        ends = F.transform(within, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(0)))
        return _let(F.aggregate(ends, F.array(F.lit(0)), append),
                    lambda before: F.flatten(F.transform(within, lambda b, k: F.transform(b, lambda x: merge(before[k], x)))))

    none = F.array().cast("array<int>")
    return _let(values, lambda v: _let(F.transform(_blocks(v), lambda b: F.aggregate(b, none, append)), joined))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of (start, end, value) of all matches; ``value`` is the given group."""
    expression = F.lit(pattern)
    found = F.regexp_extract_all(text, expression, F.lit(0))
    parts = F.arrays_zip(found.alias("found"), F.regexp_extract_all(text, expression, F.lit(group)).alias("value"),
                         F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"))

    def placed(part: Column, end: Column) -> Column:
        return F.struct((end - F.length(part["found"])).alias("start"), end.alias("end"), part["value"].alias("value"))

    def place(parts: Column) -> Column:
        lengths = F.transform(parts, lambda x: F.length(x["gap"]) + F.length(x["found"]))
        return F.zip_with(parts, running(lengths, lambda a, b: a + b), placed)

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), _let(parts, place)).otherwise(none)


def _each(items: Column, **fields: Callable[[Column], Column]) -> Column:
    """Adds fields to every struct of an array."""
    def widen(x: Column) -> Column:
        for name, of in fields.items():
            x = x.withField(name, of(x))
        return x
    return F.transform(items, widen)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def randomness(candidates: Column) -> Column:
    """Adds ``size`` (of the alphabet), ``band`` (of the length) and ``p`` to each candidate.

    ``p`` is the chance that a uniformly random string of the alphabet looks at least as regular.
    """
    size = lambda x: F.coalesce(*[F.when(x["value"].rlike(pattern), k) for k, (pattern, _) in ALPHABETS.items()])
    sized = _each(candidates, size=size)

    def places(x: Column) -> Column:
        letters = F.coalesce(*[F.when(x["size"] == k, F.lit(letters)) for k, (_, letters) in ALPHABETS.items()])
        plain = F.when(x["size"].isin(16, 36), F.lower(x["value"])).otherwise(F.translate(x["value"], "-_", "+/"))
        return F.transform(F.split(plain, ""), lambda c: F.instr(letters, c) - (x["size"] + 1) / 2)

    def squares(x: Column) -> Column:
        # Squared letter counts, summed over the string, or over the alphabet where that is shorter.
        count = lambda a: F.size(F.filter(x["at"], lambda b: a == b)).cast("double")
        alphabet = F.transform(F.sequence(F.lit(1), x["size"]), lambda k: k - (x["size"] + 1) / 2)
        long = _total(F.transform(alphabet, lambda a: F.pow(count(a), 2)))
        return F.when(F.size(x["at"]) > x["size"], long).otherwise(_total(F.transform(x["at"], count)))

    placed = _each(sized, at=places)
    next_to = lambda x, f: _total(F.zip_with(F.slice(x["at"], 1, F.size(x["at"]) - 1), F.slice(x["at"], 2, F.size(x["at"]) - 1), f))
    counted = _each(
        placed,
        n=lambda x: F.size(x["at"]).cast("double"),
        squares=squares,
        high=lambda x: F.size(F.filter(x["at"], lambda a: a > 0)).cast("double"),
        changes=lambda x: next_to(x, lambda a, b: ((a > 0) != (b > 0)).cast("double")),
        products=lambda x: next_to(x, lambda a, b: a * b),
    )

    def scores(x: Column) -> Column:
        k, n, pairs = x["size"], x["n"], 2 * x["high"] * (x["n"] - x["high"])
        chi = (k / n * x["squares"] - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        spread = F.greatest(F.sqrt(F.greatest(pairs * (pairs - n), F.lit(0.0)) / (n * n * (n - 1))), F.lit(0.1))
        runs = (x["changes"] - pairs / n) / spread
        serial = x["products"] / ((k * k - 1) / 12 * F.sqrt(n - 1))
        return F.pow(F.greatest(chi, F.lit(0.0)), 2) + F.pow(runs, 2) + F.pow(serial, 2)

    # Chi-squared with 3 degrees of freedom to a normal deviate (cube root), and that to a chance.
    deviate = lambda x: (F.cbrt(scores(x) / 3) - (1 - 2 / 27)) / (2 / 27) ** 0.5
    tested = _each(counted, z=deviate)
    return F.transform(tested, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"), x["size"].alias("size"),
        F.floor(2 * F.log2(x["n"])).cast("int").alias("band"),
        (1 / (1 + F.exp(F.least(1.5976 * x["z"] + 0.07056 * F.pow(x["z"], 3), F.lit(700.0))))).alias("p"),
    ))


def passing_levels(docs: DataFrame, false_share: float = FALSE_SHARE) -> dict[str, float]:
    """For each alphabet and length band, the loosest level with few enough false finds."""
    found = docs.select(F.explode(randomness(matches(F.coalesce("text", F.lit("")), CANDIDATE))).alias("x")).select("x.*")
    word = ~F.col("value").rlike("[0-9]")
    key = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    found = found.select("size", "band", "p", word.alias("word"), key.alias("key"), F.xxhash64("value").alias("value")).distinct()
    sums = [F.count_if(F.col(name) & (F.col("p") >= level)).alias(f"{name}{i}") for name in ("word", "key") for i, level in enumerate(LEVELS)]
    levels = {}
    for r in found.groupBy("size", "band").agg(*sums).collect():  # a few alphabets by the log of the length
        good = [level for i, level in enumerate(LEVELS) if r[f"key{i}"] and r[f"word{i}"] <= false_share * r[f"key{i}"]]
        if good:
            levels[f"{r['size']}:{r['band']}"] = good[0]
    return levels


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Adds ``secrets``, an array of (start, rank, end, kind) ordered by start, then kind.

    Finds of one kind do not overlap. A random string inside another find is not reported again.
    Null and empty texts have no secrets; every row stays.
    """
    text = F.coalesce("text", F.lit(""))
    levels = passing_levels(docs, false_share)

    def of(kind: str, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct(
            x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind")))

    assigned = F.filter(matches(text, ASSIGN, 1), lambda x: F.length(x["value"]) >= LEAST_VALUE)
    known = F.concat(of("assign", assigned), of("access", matches(text, ACCESS)), of("hex", matches(text, HEX)))
    if not levels:
        return docs.withColumn("secrets", F.array_sort(known))
    least = F.create_map(*[F.lit(v) for item in levels.items() for v in item])
    mixed = lambda x: x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]")
    candidates = F.filter(matches(text, CANDIDATE), mixed)
    random = F.filter(randomness(candidates), lambda x: x["p"] >= F.try_element_at(least, F.concat_ws(":", x["size"], x["band"])))
    found = docs.withColumn("secrets", F.array_sort(F.concat(known, of("random", random))))
    return found.withColumn("secrets", F.when(F.size("secrets") > 0, _let(F.col("secrets"), _uncovered)).otherwise(F.col("secrets")))


def _uncovered(finds: Column) -> Column:
    """Ordered finds without the random ones that lie inside a find of another kind."""
    chance = lambda x: x["rank"] == KINDS.index("random")
    reach = running(F.transform(finds, lambda x: F.when(chance(x), 0).otherwise(x["end"])), F.greatest)
    return _let(reach, lambda ends: F.filter(finds, lambda x, i: ~chance(x) | (ends[i] < x["end"])))


def written(secrets: Column) -> Column:
    """``kind:start:end`` of each find, comma-joined."""
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redacted(text: Column, secrets: Column) -> Column:
    """The text with each find, or run of overlapping finds, replaced by ``[secret]``."""
    def between(block: Column) -> Column:
        """The kept text before each find of a block; cut from the block's own text, as places are counted from its start."""
        first = block[0]["from"]
        own = F.substring(text, first + 1, F.element_at(block, -1)["to"] - first)
        return _let(own, lambda t: F.array_join(F.transform(block, lambda x: F.substring(t, x["from"] - first + 1, x["to"] - x["from"])), PLACEHOLDER))

    def cut(ends: Column) -> Column:
        """``ends`` holds how far the finds up to each one reach."""
        before = lambda i: F.when(i > 0, ends[F.greatest(i - 1, F.lit(0))]).otherwise(0)
        gaps = F.filter(F.transform(secrets, lambda x, i: F.struct(before(i).alias("from"), x["start"].alias("to"))), lambda x: x["from"] <= x["to"])
        kept = _let(gaps, lambda g: F.array_join(F.transform(_blocks(g), between), PLACEHOLDER))
        return F.concat(kept, F.lit(PLACEHOLDER), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    return F.when(F.size(secrets) > 0, _let(running(F.transform(secrets, lambda x: x["end"]), F.greatest), cut)).otherwise(text)
