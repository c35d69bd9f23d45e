"""Document statistics against direct counting; the robust verdict on texts made up here."""

import random
import re
from collections import Counter

from termrank.llm.quality import judge, with_statistics
from termrank.session import materialize

TEXTS = [
    None, "", " \n \t\x0b", "one", "a b c a b c", "x x x x x", "x x x", "a b c d\na b c d\n\n \na b c d\r", "É#*\x1c$ %&|<> é z\x85",
    "ab c a bc a b c", "tick tock " * 9000, " ".join(map(str, range(20_000))) + " 5 6 7 8",
]


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_statistics_equal_direct_counting(spark):
    df = spark.createDataFrame([(i, t, 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    for r in with_statistics(df).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts(TEXTS[r["doc_id"]])


def test_junk_goes_and_clean_documents_stay(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(3000)]
    clean = lambda n: " ".join(rng.choices(words, k=n))
    junk = lambda n: " ".join(w + rng.choice(["###", "%%%", "$$$"]) for w in rng.choices(words, k=n))
    rows = [(i, clean(rng.randint(60, 3000)), "en", "hot") for i in range(300)] + [(1000 + i, junk(200), "en", "hot") for i in range(120)]
    rows += [(2000 + i, clean(200), "en", f"small{i}") for i in range(40)] + [(3000, junk(200), "en", "small1")]
    rows += [(4000, clean(20_000), "en", "hot"), (4001, clean(100), None, None), (4002, None, "en", "hot"), (4003, clean(49), "en", "hot")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    measured = materialize(with_statistics(df).drop("text"), "test_statistics")
    kept = {r["doc_id"]: r["kept"] for r in judge(measured).collect()}
    assert len(kept) == len(rows)
    assert {i for i, k in kept.items() if not k} == {*range(1000, 1120), 3000, 4002, 4003}
    assert judge(measured.limit(0)).collect() == []


def test_junk_of_small_sources_and_rare_languages_goes(spark):
    rng = random.Random(5)
    clean = lambda: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 900)))
    junk = lambda: " ".join(w + "###" for w in clean().split())
    rows = [(i, clean(), "en", "hot") for i in range(200)]
    rows += [(1000, junk(), "en", "small"), (1001, clean(), "en", "small"), (1002, junk(), "xx", "rare"), (1003, clean(), "xx", "rare")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    measured = materialize(with_statistics(df).drop("text"), "test_statistics")
    assert {r["doc_id"] for r in judge(measured).where("NOT kept").collect()} == {1000, 1002}
