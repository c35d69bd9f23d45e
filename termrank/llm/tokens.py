"""Encoding whole texts to token ids, and decoding them, with a tokenizer file.

``encode_ids`` and ``decode_ids`` are column functions. Token ids travel as binary columns,
little-endian unsigned 32-bit integers (``numpy.frombuffer(ids, "<u4")``), a quarter of the
size of an array of longs and directly hashable in SQL.

The result is exactly the tokenizer's own encoding of the whole text. Tokens never cross white
space, so a text is the concatenation of its white-space-separated pieces, and each distinct
piece is encoded once per task. A piece without white space can itself be very long (base64,
minified code, languages written without spaces), and merging one long run is slow. Such a piece
is halved down to short leaves, which the tokenizer encodes in parallel, and the halves are
joined again up the tree: the text around each join is re-encoded in a growing window until it
shares a token with the encoding on either side, and the window then replaces what lay between
these two tokens. Neighbouring tokens that stand next to each other in one encoding may do so in
any other, which makes the joined result exact.

A null text encodes as the empty text.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Encoding, Tokenizer

LEAF_CHARS = 2048
CACHED_PIECES = 600_000
SLICE_BYTES = 6_000_000


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Part:
    """The tokens of ``text[start:end]``: ids, and the characters that each token covers."""

    def __init__(self, start: int, end: int, ids: np.ndarray, spans: np.ndarray):
        self.start, self.end, self.ids, self.spans = start, end, ids, spans

    @classmethod
    def of(cls, start: int, end: int, encoding: Encoding) -> Part:
        spans = np.array(encoding.offsets, np.int64).reshape(-1, 2) + start
        return cls(start, end, np.array(encoding.ids, np.uint32), spans)


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS, cached: int = CACHED_PIECES):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._ids("a b") != self._ids("a") + self._ids("b") or self._ids(" \n"):
            raise ValueError(f"{path}: the tokenizer must drop white space")
        self.leaf_chars, self.cached = leaf_chars, cached
        added = self.tokenizer.get_added_tokens_decoder().values()
        #: No token that a join has cut in two, and no contraction, reaches further than this.
        self.guard = max([4, *(len(token.content) for token in added)])
        self.pieces: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_piece(self, text: str) -> np.ndarray:
        """Ids of one text without white space, however long, by joining encoded halves."""
        bounds = [0, len(text)]
        while bounds[1] > self.leaf_chars:
            bounds = sorted({*bounds, *((a + b) // 2 for a, b in zip(bounds, bounds[1:]))})
        leaves = [text[a:b] for a, b in zip(bounds, bounds[1:])]
        encoded = self.tokenizer.encode_batch(leaves, add_special_tokens=False)
        parts = [Part.of(a, b, e) for a, b, e in zip(bounds, bounds[1:], encoded)]
        while len(parts) > 1:
            parts = [self._join(text, *parts[i : i + 2]) for i in range(0, len(parts), 2)]
        return parts[0].ids

    def _join(self, text: str, left: Part, right: Part) -> Part:
        at, reach = left.end, 4 * self.guard
        while True:
            reach *= 2
            before = np.flatnonzero(left.spans[:, 0] <= at - reach)
            after = np.flatnonzero(right.spans[:, 1] >= at + reach)
            start = int(left.spans[before[-1], 0]) if len(before) else left.start
            end = int(right.spans[after[0], 1]) if len(after) else right.end
            window = Part.of(start, end, self.tokenizer.encode(text[start:end], add_special_tokens=False))
            first = (0, 0) if start == left.start else self._shared(text, left, window, start, at - self.guard)
            last = (
                (len(right.ids) - 1, len(window.ids) - 1)
                if end == right.end
                else self._shared(text, right, window, at + self.guard, end)
            )
            if first and last:
                parts = [(left, slice(0, first[0])), (window, slice(first[1], last[1] + 1)), (right, slice(last[0] + 1, None))]
                ids, spans = (np.concatenate([getattr(p, name)[s] for p, s in parts]) for name in ("ids", "spans"))
                return Part(left.start, right.end, ids, spans)

    @staticmethod
    def _shared(text: str, side: Part, window: Part, low: int, high: int) -> tuple[int, int] | None:
        """Positions in both of one token with the same id and characters, inside ``low:high``.

        Tokens that share a character with a neighbour do not count, nor do those next to a
        combining mark, which could still be reordered or composed.
        """

        def clear(part: Part) -> dict[tuple[int, int, int], int]:
            a, b = part.spans[:, 0], part.spans[:, 1]
            free = (a >= np.append(0, b[:-1])) & (b <= np.append(a[1:], b[-1:])) & (a >= low) & (b <= high)
            return {(int(part.ids[i]), int(a[i]), int(b[i])): int(i) for i in np.flatnonzero(free)}

        found, other = clear(side), clear(window)
        for key in found.keys() & other.keys():
            edges = text[key[1] : key[1] + 1] + text[key[2] : key[2] + 1]
            if not any(map(unicodedata.combining, edges)):
                return found[key], other[key]
        return None

    def _learn(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of new pieces, encoded many to a call: setting up a call costs more than a piece."""
        for i in range(0, len(pieces), 500):
            group = pieces[i : i + 500]
            short = [p if len(p) <= self.leaf_chars else "" for p in group]
            encoding = self.tokenizer.encode("\n".join(short), add_special_tokens=False)
            starts = np.fromiter((a for a, _ in encoding.offsets), np.int64, len(encoding))
            edges = (4 * np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in short)]))).tolist()
            ids = np.array(encoding.ids, "<u4").tobytes()
            for piece, known, a, b in zip(group, short, edges, edges[1:]):
                if known:
                    self.pieces[piece] = ids[a:b]
                yield ids[a:b] if known or not piece else self.encode_piece(piece).astype("<u4").tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text of a string array, as a binary array."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.pieces) > self.cached:
            self.pieces.clear()
        values = list(map(self.pieces.get, distinct))
        new = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(new, self._learn([distinct[i] for i in new])):
            values[i] = value
        flat = np.frombuffer(b"".join(values), "<u4")
        size = np.fromiter(map(len, values), np.int64, len(values)) // 4
        begin = np.cumsum(size) - size
        code = coded.indices.to_numpy()
        long = size[code]
        ends = np.append(0, np.cumsum(long))
        ids = flat[np.repeat(begin[code] - ends[:-1], long) + np.arange(ends[-1])]
        offsets = (4 * ends[words.offsets.to_numpy() - words.offsets[0].as_py()]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, kept between batches and tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already keeps every core busy
    return TextEncoder(path)


def bounded_slices(values: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string or binary array of about ``most`` bytes, one row at least."""
    sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes.astype(np.int64)) // most
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(values)]
    return (values.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def encode_ids(text: Column, tokenizer: str) -> Column:
    """Token ids of each whole text as binary; ``tokenizer`` is a file every executor can read."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        done = [encoder(tokenizer).encode(x) for x in bounded_slices(texts)]
        return pa.concat_arrays(done) if done else pa.array([], pa.binary())

    return encode(text)


class TextDecoder:
    """Decodes ids exactly as ``Tokenizer.decode(ids, skip_special_tokens=False)`` does."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        names = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        #: Every token's text by id, if texts are simply tokens with spaces between them.
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)]) if tokenizer.decoder is None else None

    def decode(self, values: pa.Array) -> pa.Array:
        """The text of each row of a binary array of ids; null stays null."""
        rows = pc.fill_null(values, b"")
        size = pc.binary_length(rows).to_numpy() // 4
        ids = np.frombuffer(b"".join(rows.to_pylist()), "<u4")
        if self.names is not None and (not len(ids) or ids.max() < len(self.names)):
            tokens = self.names.take(pa.array(ids))
            if not tokens.null_count:
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), tokens), " ")
                return pc.if_else(values.is_valid(), texts, None)
        texts = self.tokenizer.decode_batch([x.tolist() for x in np.split(ids, np.cumsum(size)[:-1])], skip_special_tokens=False)
        return pa.array([text if known else None for text, known in zip(texts, values.is_valid().to_pylist())], pa.string())


@lru_cache(maxsize=2)
def decoder(path: str) -> TextDecoder:
    """One decoder per Python worker."""
    return TextDecoder(encoder(path).tokenizer)


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """The tokenizer's text for binary token ids, special tokens included; null stays null."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        done = [decoder(tokenizer).decode(part) for part in bounded_slices(values)]
        return pa.concat_arrays(done) if done else pa.array([], pa.string())

    return decode(ids)


def encode_and_decode(text: Column, tokenizer: str) -> Column:
    """``ids`` as :func:`encode_ids` gives them, and the ``text`` that :func:`decode_ids` makes of them.

    Decoding a column of fresh ids would encode each text again, or take a second Python worker.
    """
    both = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("text", T.StringType())])

    @F.arrow_udf(both)
    def code(texts: pa.Array) -> pa.Array:
        ids = [encoder(tokenizer).encode(part) for part in bounded_slices(texts)]
        decoded = [decoder(tokenizer).decode(part) for part in ids]
        if not ids:
            ids, decoded = [pa.array([], pa.binary())], [pa.array([], pa.string())]
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(decoded)], ["ids", "text"])

    return code(text)
