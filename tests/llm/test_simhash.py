"""SimHash fingerprints, exact linking and components against brute force."""

import random
import re

import numpy as np
import xxhash

from termrank.llm.simhash import linked_fingerprints, simhash_components, text_fingerprint
from termrank.operators.components import connected_components


def brute_components(links, nodes):
    part = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(part[a], part[b])
            changed |= part[a] != low or part[b] != low
            part[a] = part[b] = low
    return part


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition():
    for text in ["", " \t", "One", "a b c", "É É\x1c x y Z z", "the same the same the same the same", "w " * 70_001]:
        assert text_fingerprint(text.encode()) == brute_fingerprint(text)


def test_chains_and_stars_give_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 400)] + [(5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if None not in x and x[0] != x[1]]
    assert got == brute_components(real, {n for x in real for n in x})
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_links_join_exactly_what_is_close_across_tiles(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for center in list(prints)[:6]:  # groups of near copies, one of them far larger than a tile
        for _ in range(200 if center == min(prints) else 12):
            prints.add(center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    prints |= {0, 1, 15, 2**63, 2**64 - 1}
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = linked_fingerprints(spark.createDataFrame(signed, "fp long"), tile=16)
    got = [tuple(int(np.int64(v).view(np.uint64)) for v in r) for r in links.collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in got)
    ordered = sorted(prints)
    close = [(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1 :] if (a ^ b).bit_count() <= 4]
    assert brute_components(got, prints) == brute_components(close, prints)


def test_documents_keep_every_row(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (3, text), (3, text), (None, text), (9, None), (8, ""), (7, "A single other text"), (None, "alone here")]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, fp string")
    got = sorted(((r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash_components(df).collect()), key=str)
    least = {text: 3, None: 8, "": 8, "A single other text": 7, "alone here": None}
    assert got == sorted(((i, f"{brute_fingerprint(t):016x}", least[t]) for i, t in rows), key=str)
    assert simhash_components(df.limit(0)).collect() == []
