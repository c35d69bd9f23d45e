"""Licences named or quoted in documents, by similarity to licence templates.

A document, its paragraphs and its lines are each compared with every template by the Dice
coefficient of their sets of word pairs, after lower-casing and dropping punctuation. So are all
windows of a template's length, wherever they begin, as notices also stand inside sentences.

Two sets can only reach a coefficient if they share enough pairs. A text that has none of a
template's longest pairs, a good third of them, cannot match it, and nearly all text is skipped by
that. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8
#: Licence identifiers with the notices and texts that are published for them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the '
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        'distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to '
        'the following conditions:'
    )),
    ("ISC", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies."
    )),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("MIT", "under the MIT License"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("GPL-2.0", "under the GNU General Public License, version 2"),
    ("GPL-3.0", "under the GNU General Public License, version 3"),
    *((name, (
        f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General Public License as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )) for name, what, kind, version in (
        ("GPL-2.0", "program", "", "2"), ("GPL-3.0", "program", "", "3"), ("LGPL-2.1", "library", "Lesser", "2.1"),
        ("LGPL-3.0", "library", "Lesser", "3"), ("AGPL-3.0", "program", "Affero", "3"),
    )),
    ("MPL-2.0", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/."
    )),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((path.stem, path.read_text("utf-8")) for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))),
)
#: Windows of long templates first begin at every hundredth of their length; if none matches, at every place.
STARTS = 100


def normalized(text: Column) -> Column:
    """Lower-cased words of letters and digits, one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def all_pairs(text: Column) -> Column:
    """The neighbouring word pairs of a normalized text, in order."""
    pairs = lambda w: F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.concat_ws(" ", a, b))
    return _let(F.split(text, " "), lambda w: F.when(F.size(w) > 1, pairs(w)).otherwise(F.array().cast("array<string>")))


def word_pairs(text: Column) -> Column:
    """The set of neighbouring word pairs of a normalized text."""
    return F.array_distinct(all_pairs(text))


def _windows(pairs: Column, against: Column, ratio: float, most: float) -> Column:
    """All windows (less, license, start, end) of the pairs of a text that match a template, ``less`` at most ``most``."""
    size = lambda t: F.size(t["pairs"])
    least = lambda t: F.ceil(size(t) / ratio).cast("int")

    def matching(t: Column) -> Column:
        def dice(i: Column) -> Column:
            own = F.array_distinct(F.slice(pairs, i + 1, t["length"]))
            return _let(own, lambda x: 2 * F.size(F.array_intersect(x, t["pairs"])) / (F.size(x) + size(t)))

        # A window that begins at a shared pair and has enough of them before its end.
        hits = F.filter(F.transform(pairs, lambda x, i: F.when(F.array_contains(t["pairs"], x), i)), lambda i: i.isNotNull())
        starts = _let(hits, lambda h: F.filter(h, lambda i, k: F.get(h, k + least(t) - 1) < i + t["length"]))

        def good(some: Column) -> Column:
            scored = F.transform(some, lambda i: F.struct(
                (-dice(i)).alias("less"), t["license"].alias("license"), i.alias("start"), (i + t["length"]).alias("end")))
            return F.filter(scored, lambda x: x["less"] <= most)

        step = F.greatest(F.lit(1), F.floor(size(t) / STARTS))
        spaced = lambda every: good(F.filter(every, lambda i, k: k % step == 0))
        return _let(starts, lambda every: _let(spaced(every), lambda x: F.when((F.size(x) > 0) | (step == 1), x).otherwise(good(every))))

    near = _let(F.array_distinct(pairs), lambda own: F.filter(against, lambda t: F.size(F.array_intersect(t["pairs"], own)) >= least(t)))
    return F.flatten(F.transform(near, matching))


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """Adds ``licenses``: (dice, license, text) of every part that matches, the closest first.

    A part reports its closest template; equal ones by name. A licence that no part matches is
    reported with its closest window, unless another licence is closer there. Whole texts are read.
    Null and empty texts match nothing, and every row stays.
    """
    known = docs.sparkSession.createDataFrame(list(templates), "license string, text string")
    rows = known.select("license", all_pairs(normalized(F.col("text"))).alias("all")).collect()
    sets = [list(dict.fromkeys(r["all"])) for r in rows]
    sizes = [len(x) for x in sets]
    # Dice = 2 * shared / (a + b) with shared <= min(a, b) bounds the ratio of the sizes, and shared >= a / ratio.
    ratio = (2 - least) / least + 1e-9
    shortest, longest = min(sizes) / ratio, max(sizes) * ratio
    against = F.array(*[
        F.struct(F.lit(r["license"]).alias("license"), F.split(F.lit(",".join(x)), ",").alias("pairs"), F.lit(len(r["all"])).alias("length"))
        for r, x in zip(rows, sets)
    ])
    # Fewer than a / ratio pairs are left without these, so every match has one of them.
    anchors = sorted({pair for x in sets for pair in sorted(x, key=lambda pair: (-len(pair), pair))[: int(len(x) - len(x) / ratio) + 1]})

    text = F.coalesce("text", F.lit(""))
    parts = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n[\x20\t\r]*\n"), F.array(text)))
    paired = F.transform(parts, lambda x: F.struct(word_pairs(normalized(x)).alias("pairs"), x.alias("text")))
    near = F.filter(paired, lambda x: F.size(x["pairs"]).between(shortest, longest))

    def closest(x: Column) -> Column:
        n = lambda t: F.size(t["pairs"])
        sized = F.filter(against, lambda t: (n(t) <= ratio * n(x)) & (n(x) <= ratio * n(t)))
        dice = lambda t: 2 * F.size(F.array_intersect(t["pairs"], x["pairs"])) / (n(t) + n(x))
        scored = F.transform(sized, lambda t: F.struct((-dice(t)).alias("less"), t["license"].alias("license")))
        return F.array_min(scored)

    def matches(pairs: Column) -> Column:
        matched = F.transform(near, lambda x: F.struct(closest(x).alias("best"), x["text"].alias("text")))
        found = F.filter(matched, lambda x: -x["best"]["less"] >= least)
        return _let(found, lambda whole: F.concat(whole, _let(_windows(pairs, against, ratio, -least), lambda w: inside(pairs, whole, w))))

    def inside(pairs: Column, whole: Column, windows: Column) -> Column:
        rank = lambda x: F.struct(x["less"], x["license"])
        closer = lambda x, y: (y["start"] < x["end"]) & (x["start"] < y["end"]) & (rank(y) < rank(x))

        def first(name: Column) -> Column:
            others = F.filter(windows, lambda y: y["license"] != name)
            own = F.filter(windows, lambda x: x["license"] == name)
            return _let(others, lambda o: F.array_min(F.filter(own, lambda x: ~F.exists(o, lambda y: closer(x, y)))))

        def words(x: Column) -> Column:
            of = F.slice(pairs, x["start"] + 1, x["end"] - x["start"])
            return F.concat_ws(" ", F.transform(of, lambda p: F.substring_index(p, " ", 1)), F.substring_index(F.element_at(of, -1), " ", -1))

        names = F.array_except(F.transform(windows, lambda x: x["license"]), F.transform(whole, lambda x: x["best"]["license"]))
        new = F.filter(F.transform(names, first), lambda x: x.isNotNull())
        return F.transform(new, lambda x: F.struct(F.struct(x["less"].alias("less"), x["license"].alias("license")).alias("best"), words(x).alias("text")))

    none = F.array().cast("array<struct<best:struct<less:double,license:string>,text:string>>")
    found = _let(all_pairs(normalized(text)), lambda pairs: F.when(F.exists(pairs, lambda x: x.isin(anchors)), matches(pairs)).otherwise(none))
    named = F.transform(F.array_sort(found), lambda x: F.struct((-x["best"]["less"]).alias("dice"), x["best"]["license"].alias("license"), x["text"].alias("text")))
    return docs.withColumn("licenses", named)
