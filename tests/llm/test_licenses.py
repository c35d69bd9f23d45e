"""Licence matching against set arithmetic in Python."""

import re

from termrank.llm.licenses import LEAST_DICE, TEMPLATES, find_licenses


def pairs(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return {*zip(words, words[1:])}


def expected(text):
    found = set()
    for part in {text, *text.split("\n"), *re.split(r"\n[ \t\r]*\n", text)}:
        own = pairs(part)
        scores = [(-2 * len(own & pairs(t)) / (len(own) + len(pairs(t))), name) for name, t in TEMPLATES if own]
        if scores and -min(scores)[0] >= LEAST_DICE:
            found.add((round(-min(scores)[0], 9), min(scores)[1]))
    return found


def test_matches_equal_brute_force(spark):
    mit = next(t for _, t in TEMPLATES if len(t) > 300)
    texts = [
        None, "", "\n\n", "All rights reserved.", "prose here\nReleased under the MIT License\nmore prose",
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-SA 4.0.",
        mit.replace(", ", ",\n") + "\n\nother paragraph", mit.upper() + " extra words at the end", "the mit license is one that many people like",
        "word " * 50_000, "All rights reserved. " * 300,
    ]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "doc_id long, text string, licenses string")
    got = find_licenses(df).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        assert {(round(x["dice"], 9), x["license"]) for x in r["licenses"]} == expected(texts[r["doc_id"]] or "")
    assert find_licenses(df.limit(0)).collect() == []


def test_notices_inside_other_text(spark):
    gpl = next(t for n, t in TEMPLATES if n == "GPL-3.0" and t.startswith("This program is free"))
    full = max((t for n, t in TEMPLATES if n == "Apache-2.0"), key=len)
    prose = "many words of prose stand here " * 40
    texts = {
        "This project is licensed under the MIT License.": ["MIT"], "Distributed under the MIT License.": ["MIT"],
        prose + gpl + " " + prose: ["GPL-3.0"], prose + full.replace("\n", " ") + prose: ["Apache-2.0"], prose: [],
        prose + "It is licensed under the GNU General Public License, version 2, and " + prose: ["GPL-2.0"],
        # The second notice is less exact than the first one is for version 3.
        prose + "This work is licensed under the GNU General Public License, version 2. " + prose
        + "This work is now licensed to you under the GNU General Public License, version 3. " + prose: ["GPL-2.0", "GPL-3.0"],
    }
    got = find_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["text"]: sorted({x["license"] for x in r["licenses"]}) for r in got} == texts


def test_a_long_licence_that_only_one_or_two_windows_match_is_found(spark):
    """Made-up licence of 450 words, changed until it is only just close enough at its very start."""
    words = [f"w{i}" for i in range(450)]
    for changed, names in ((44, ["Long"]), (45, [])):
        quoted = [f"x{i}" if i % 10 == 5 and i < 10 * changed else w for i, w in enumerate(words)]
        text = " ".join(["prose"] * 99 + words[:3] + ["more", "prose"] * 4 + quoted + ["end"] * 99)
        got = find_licenses(spark.createDataFrame([(text,)], "text string"), templates=(("Long", " ".join(words)),)).first()
        assert [x["license"] for x in got["licenses"]] == names
