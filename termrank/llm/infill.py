"""Fill-in-the-middle training texts: a document cut in three and written out of order.

A model that learns to continue text learns to fill gaps too if some texts are moved round, so
that the middle comes last. A text is cut only between units: a run of ASCII letters is one unit,
any other character is one by itself. The two cuts and the form are drawn from a hash of the
document's id, so every run gives the same result.

Finding the n-th unit of a text is a *select* on the set of places where units end. The set is
kept as compressed bitmaps are: one container for every 65,536 characters, which is a sorted
array, a bitmap or a list of runs, whichever is smallest, with the number of units before each
container and inside it. A cut is then found by two binary searches, and a very long text takes
at most a few bytes for each character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER = 1 << 16
BLOCK_BYTES = 1 << 22
CUT = T.StructType([T.StructField("n", T.LongType()), T.StructField("first", T.IntegerType()), T.StructField("second", T.IntegerType())])


class ArrayContainer:
    """A sorted array of the members, for sparse ranges."""

    def __init__(self, members: np.ndarray):
        self.values = np.flatnonzero(members).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.values[k])


class BitmapContainer:
    """One bit for each position, with the number of members up to the end of each word."""

    def __init__(self, members: np.ndarray):
        packed = np.packbits(members, bitorder="little")
        self.words = np.pad(packed, (0, -len(packed) % 8)).view("<u8")
        self.up_to = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.up_to, k, "right"))
        inside = k - int(self.up_to[word - 1]) if word else k
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[inside])


class RunContainer:
    """Starts of runs of neighbouring members, with the number of members before each run."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts = starts.astype(np.uint16)
        self.before = np.cumsum(ends - starts) - (ends - starts)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def smallest_container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The container that takes the fewest bytes for these members (one flag for each position)."""
    edges = np.flatnonzero(np.diff(members, prepend=False, append=False))
    sizes = 4 * (len(edges) // 2), 2 * int(np.count_nonzero(members)), len(members) // 8 + 1
    if sizes[0] < min(sizes[1:]):
        return RunContainer(edges[::2], edges[1::2])
    return ArrayContainer(members) if sizes[1] <= sizes[2] else BitmapContainer(members)


class BoundarySet:
    """Where the units of a text end, as character offsets."""

    def __init__(self, utf8: np.ndarray):
        letter = letters(utf8)
        ends = np.ones(len(letter), bool)
        np.logical_and(letter[:-1], letter[1:], out=ends[:-1])
        np.logical_not(ends[:-1], out=ends[:-1])
        parts = [ends[i : i + CONTAINER] for i in range(0, len(ends), CONTAINER)]
        self.containers = [smallest_container(part) for part in parts]
        self.before = np.cumsum([0, *map(np.count_nonzero, parts)])

    def __len__(self) -> int:
        """The number of units."""
        return int(self.before[-1])

    def offset(self, units: int) -> int:
        """The number of characters in the first ``units`` units."""
        if units == 0:
            return 0
        at = int(np.searchsorted(self.before, units - 1, "right")) - 1
        return at * CONTAINER + self.containers[at].select(units - 1 - int(self.before[at])) + 1


def letters(utf8: np.ndarray) -> np.ndarray:
    """For each character of UTF-8 bytes, whether it is an ASCII letter."""
    blocks = (utf8[i : i + BLOCK_BYTES] for i in range(0, len(utf8), BLOCK_BYTES))
    # A byte 10xxxxxx continues a character; setting the bit of 32 turns upper into lower case.
    flags = [((b | 32) - np.uint8(97) < 26)[b & 0xC0 != 0x80] for b in blocks]
    return np.concatenate(flags) if flags else np.zeros(0, bool)


@F.arrow_udf(CUT)
def cut_offsets(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Units of each text, and the character offsets of the cuts drawn by two whole numbers."""
    values = text.cast(pa.large_binary())
    edges = np.frombuffer(values.buffers()[1], np.int64)[values.offset :][: len(values) + 1]
    data = values.buffers()[2]
    utf8 = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    found = np.zeros((3, len(values)), np.int64)
    draws = zip(edges, edges[1:], one.to_pylist(), other.to_pylist())
    for i, (start, end, a, b) in enumerate(draws):
        ends = BoundarySet(utf8[start:end])
        n = len(ends)
        first, second = sorted((a % (n + 1), b % (n + 1)))
        found[:, i] = n, ends.offset(first), ends.offset(second)
    columns = [pa.array(found[0]), pa.array(found[1], pa.int32()), pa.array(found[2], pa.int32())]
    return pa.StructArray.from_arrays(columns, ["n", "first", "second"])


def draw(doc_id: Column, k: int, seed: int) -> Column:
    """The ``k``-th of eight whole numbers below 2^32 that belong to a document and a seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """``docs`` with a column ``infill``: ``n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the text's units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain``; each part follows its own mark. About ``plain_percent`` of the texts stay
    plain, as do empty texts and those that already hold a mark; they have no part lengths.

    A null text counts as empty and a null id as the empty id. Repeated rows give equal results.
    Other columns pass through; one already named ``infill`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = cut_offsets(text, draw(F.col("doc_id"), 0, seed), draw(F.col("doc_id"), 1, seed))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (draw(F.col("doc_id"), 2, seed) % 100 >= 100 - plain_percent)
    swapped = draw(F.col("doc_id"), 3, seed) % 100 < suffix_first_percent
    form = F.when(plain, "plain").when(swapped, "spm").otherwise("psm")

    first, second = cut["first"], cut["second"]
    prefix = F.concat(F.lit(PREFIX), F.substr(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substr(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, second + 1))
    output = F.when(plain, text).when(swapped, F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    length = lambda chars: F.when(~plain, chars.cast("long"))
    return docs.withColumn("infill", F.struct(
        cut["n"].alias("n"), form.alias("form"), length(first).alias("prefix_chars"),
        length(second - first).alias("middle_chars"), output.alias("output"),
    ))


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` written in ``form``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )
