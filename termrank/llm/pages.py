"""The main text of web pages, found by consensus between the pages of a host.

Pages of one host share a template. Each page is outlined as containers, named by their path of
tags and classes with numbers generalised, and votes for the container that holds its article:
from the top down, the smallest one outside which only boilerplate stands, without going below an
``article`` or past a heading. Boilerplate is link text and what half of the host's different
pages repeat. Spark counts the votes per host, and every page is extracted again from the host's
most voted container that holds most of the page's own running text, or else from its own choice.

Left out wherever they stand: navigation, headers, footers, sidebars, notices, adverts, forms,
scripts, styles and reader comments. The text of each block becomes one line.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termrank.llm.tokens import bounded_slices
from termrank.session import materialize

CONTAINERS = frozenset("html body main article section div blockquote table ul ol dl figure details center".split())
LEFT_OUT = frozenset(
    "nav header footer aside form script style noscript template iframe svg object button select textarea title menu dialog".split()
)
LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr address figcaption caption summary option".split())
#: Names in a class, id or role that mark what is not part of an article.
MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social "
    "sponsored subscribe widget".split()
)
#: First words of names that tell a state of an element, such as ``with-sidebar``, and not what it is.
STATES = frozenset("has hide is no not show with without".split())
#: Containers nested deeper than this count as part of the one at this depth.
DEEPEST = 60
#: Text on this share of a host's different pages, and on two at least, belongs to their template.
REPEATED = 0.5
HOST_PATHS = 8


def article_container(paths: list[str], weights: list[int], headed: Collection[str]) -> str:
    """The smallest container with all the weight of the blocks at ``paths``, '' for the whole page."""
    total, below = defaultdict(int), defaultdict(set)
    for path, n in zip(paths, weights):
        total[path] += n
    for path, n in list(total.items()):
        while path:
            above = path.rpartition("/")[0]
            below[above].add(path)
            total[above] += n
            path = above
    at = ""
    while below[at] and at not in headed and not re.search(r"/(article|main)[^/]*$", at):
        best = max(sorted(below[at]), key=total.__getitem__)
        if total[best] < total[at] or not total[best]:
            break
        at = best
    return at


def mark_of(attributes: dict[str, str | None]) -> str:
    """'out' for an element named as no part of an article, 'maybe' or 'talk' (reader comments) if a
    longer name only contains such a word, '' for all others."""
    found = ""
    for name in " ".join(attributes.get(k) or "" for k in ("class", "id", "role")).lower().split():
        words = re.findall("[a-z]+", name)
        marks = MARKS.intersection(words)
        if marks and marks.issuperset(words):
            return "out"
        if marks and words[0] not in STATES:
            found = "talk" if marks & {"comment", "comments"} else found or "maybe"
    return found


class Outline(HTMLParser):
    """Blocks of running text of a page, in order, each with the path of its container.

    A container whose name only contains a marking word (``entry-header``) is left out unless it
    holds a first-level heading or, if it isn't named for comments, most of the running text.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, int]] = [("", "", False, 0)]  # tag, path, left out, doubtful container
        self.depth: Counter[str] = Counter()  # open elements of each tag
        self.doubtful: list[tuple[int, str]] = [(0, "")]  # the doubtful container around it, and its mark
        self.titled: set[int] = set()
        self.blocks: list[tuple[str, str]] = []
        self.headings: list[tuple[str, int]] = []
        self.within: list[int] = []
        self.running: list[int] = []  # characters of each block, less those of links and as much again
        self.linked = 0
        self.text: list[str] = []
        self.in_link = self.marked = False
        self.feed(html)
        self.close()
        self._end_block()
        self._decide()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text and not self.marked:
            self.blocks.append((self.open[-1][1], text))
            self.within.append(self.open[-1][3])
            self.running.append(max(0, len(text) - 2 * self.linked))
        self.marked, self.linked = False, 0

    def _decide(self) -> None:
        """Drop the blocks and headings of doubtful containers that turn out to be no part of the article."""
        held = [0] * len(self.doubtful)
        for at, n in zip(self.within, self.running):
            held[at] += n
        for at in range(len(held) - 1, 0, -1):  # inner containers come after those around them
            around = self.doubtful[at][0]
            held[around] += held[at]
            if at in self.titled:
                self.titled.add(around)
        kept = [True]
        for at, (around, mark) in enumerate(self.doubtful[1:], 1):
            kept.append(kept[around] and (at in self.titled or mark == "maybe" and 2 * held[at] > held[0]))
        stay = [kept[at] for at in self.within]
        self.blocks = [block for block, ok in zip(self.blocks, stay) if ok]
        self.running = [n for n, ok in zip(self.running, stay) if ok]
        self.headed = {path for path, at in self.headings if kept[at]}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.text.append(" ")
        if tag not in CONTAINERS and tag not in LEFT_OUT and tag not in LINES:
            return
        self._end_block()
        named = dict(attrs)
        mark = mark_of(named) if tag != "body" and tag != "html" else ""
        _, path, out, at = self.open[-1]
        if tag in LINES:
            heading = tag[0] == "h" and tag != "hr"
            self.marked = mark != "" and not heading
            if heading and not out:
                self.headings.append((path, at))
                if tag == "h1":
                    self.titled.add(at)
            return
        if mark in ("maybe", "talk"):
            self.doubtful.append((at, mark))
            at = len(self.doubtful) - 1
        if len(self.open) <= DEEPEST:
            classes = sorted(re.sub(r"\d+", "#", c) for c in (named.get("class") or "").lower().split())
            path = f"{path}/{'.'.join([tag, *classes])}"
        self.open.append((tag, path, out or mark == "out" or tag in LEFT_OUT, at))
        self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in LINES:
            self._end_block()
        elif tag in CONTAINERS or tag in LEFT_OUT:
            self._end_block()
            while self.depth[tag]:
                closed = self.open.pop()[0]
                self.depth[closed] -= 1
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
            self.linked += len(data) * self.in_link

    def keys(self) -> list[int]:
        """A number for the text of each block, the same on every page."""
        return [int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True) for _, text in self.blocks]

    def weights(self, repeated: Collection[int] = ()) -> list[int]:
        """Characters of running text in each block, 0 for texts that the host repeats."""
        return [0 if key in repeated else n for key, n in zip(self.keys(), self.running)] if repeated else self.running

    def own_choice(self, repeated: Collection[int] = ()) -> str:
        """The path of the container that holds this page's article, '' for the whole page."""
        return article_container([path for path, _ in self.blocks], self.weights(repeated), self.headed)

    def main_text(self, known: list[str], repeated: Collection[int] = ()) -> str:
        """Text of the first known container with most of the running text, or else of the page's own choice."""
        weights = self.weights(repeated)
        for path in known:
            held = sum(n for (own, _), n in zip(self.blocks, weights) if own == path or own.startswith(path + "/"))
            if 2 * held > sum(weights):
                return self.inside(path)
        return self.inside(self.own_choice(repeated))

    def inside(self, path: str) -> str:
        """The text in containers with this path, one line for each block."""
        return "\n".join(text for own, text in self.blocks if own == path or own.startswith(path + "/") or not path)


def outlined(html: Column) -> Column:
    """``page`` (a number for its whole text), ``blocks`` (path, key, n) and ``headed`` of a page."""

    @F.arrow_udf("struct<page: bigint, blocks: array<struct<path: string, key: bigint, n: bigint>>, headed: array<string>>")
    def outline(pages: pa.Array) -> pa.Array:
        out = []
        for html in (x for part in bounded_slices(pages) for x in part.to_pylist()):
            own = Outline(html or "")
            keys = own.keys()
            blocks = [{"path": path, "key": key, "n": n} for (path, _), key, n in zip(own.blocks, keys, own.running)]
            page = int.from_bytes(blake2b(repr(keys).encode(), digest_size=8).digest(), "big", signed=True)
            out.append({"page": page, "blocks": blocks, "headed": sorted(own.headed)})
        block = pa.struct({"path": pa.string(), "key": pa.int64(), "n": pa.int64()})
        return pa.array(out, pa.struct({"page": pa.int64(), "blocks": pa.list_(block), "headed": pa.list_(pa.string())}))

    return outline(html)


def article_path(outline: Column, repeated: Column) -> Column:
    """Path of the container that an outlined page itself would take as its article."""

    @F.arrow_udf("string")
    def choose(outlines: pa.Array, templates: pa.Array) -> pa.Array:
        out = []
        for page, known in zip(outlines.to_pylist(), templates.to_pylist()):
            known = set(known or [])
            weights = [0 if b["key"] in known else b["n"] for b in page["blocks"]]
            out.append(article_container([b["path"] for b in page["blocks"]], weights, page["headed"]))
        return pa.array(out, pa.string())

    return choose(outline, repeated)


def text_at(html: Column, paths: Column, repeated: Column) -> Column:
    """Main text of a page, given the containers and the repeated texts of its host."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array, choices: pa.Array, templates: pa.Array) -> pa.Array:
        out, at = [], 0
        for part in bounded_slices(pages):
            hosts = zip(choices.slice(at, len(part)).to_pylist(), templates.slice(at, len(part)).to_pylist())
            out += [Outline(page or "").main_text(known or [], set(same or [])) for page, (known, same) in zip(part.to_pylist(), hosts)]
            at += len(part)
        return pa.array(out, pa.string())

    return extract(html, paths, repeated)


def repeated_texts(outlines: DataFrame) -> DataFrame:
    """``_repeated``, the keys of the texts that each ``_host`` repeats; copies of a page count once."""
    pages = outlines.select("_host", "outline.page").distinct().groupBy("_host").agg(F.count("*").alias("pages"))
    texts = outlines.select("_host", "outline.page", F.explode("outline.blocks.key").alias("key")).distinct().groupBy("_host", "key").count()
    # At most twice as many texts as a page of the host has on average.
    often = texts.where("count > 1").join(pages, "_host").where(F.col("count") >= REPEATED * F.col("pages"))
    return often.groupBy("_host").agg(F.collect_list("key").alias("_repeated"))


def main_text(pages: DataFrame) -> DataFrame:
    """Pages with ``text`` and ``n_chars`` (code points) in place of ``html``.

    Every row stays. A null or empty page gives the empty text; pages without a host in ``url``
    stand alone. Other input columns pass through, replaced where they have an added name.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    outlines = materialize(pages.where(host != "").select(host.alias("_host"), outlined(F.col("html")).alias("outline")), "page_outlines")
    # Written first, so that Spark knows their size and need not shuffle the pages when it is small.
    repeated = materialize(repeated_texts(outlines), "page_templates")
    choice = article_path(F.col("outline"), F.col("_repeated")).alias("path")
    votes = outlines.join(repeated, "_host", "left").select("_host", choice).groupBy("_host", "path").count()
    first = F.row_number().over(Window.partitionBy("_host").orderBy(F.desc("count"), "path"))
    ranked = votes.where("path <> ''").withColumn("rank", first).where(F.col("rank") <= HOST_PATHS)
    chosen = ranked.groupBy("_host").agg(F.sort_array(F.collect_list(F.struct("rank", "path")))["path"].alias("_paths"))
    chosen = materialize(chosen.join(repeated, "_host", "full"), "page_paths")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text", "n_chars")]
    joined = pages.withColumn("_host", host).join(chosen, "_host", "left")
    texts = joined.select(*kept, text_at(F.col("html"), F.col("_paths"), F.col("_repeated")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
