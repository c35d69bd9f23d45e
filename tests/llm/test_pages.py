"""Main text of pages made up for these tests, well-formed and not."""

import tracemalloc

from termrank.llm.pages import Outline, main_text

LONG = "Some running text that fills a paragraph of the article, again and again. " * 4
PAGE = (
    "<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var t='</p>';</script></head><body>"
    "<header>Site name</header><nav><ul><li><a href=/a>Menu</a></ul></nav><!-- note --><div class='ad'>Buy now</div>"
    "<div class='row5'><article><h1>Fish &amp; chips</h1><p><b>First\n  line<br>goes on<p>" + LONG + "</p>"
    "<div class='cookie-notice'>We use cookies</div><p class='sponsored'>Paid</p><form>Name</form>"
    "<div class=comments><p>I agree</p></div></article></div><aside>Links</aside><footer>&copy; us</footer></body></html>"
)
TEXT = "Fish & chips\nFirst line goes on\n" + LONG.strip()


def test_article_without_its_surroundings():
    outline = Outline(PAGE)
    assert outline.own_choice() == "/html/body/div.row#/article"
    assert outline.inside(outline.own_choice()) == TEXT
    assert outline.inside(Outline(PAGE.replace("row5", "row17")).own_choice()) == TEXT


def test_hosts_agree_and_odd_pages_have_defined_results(spark):
    plain = "<div class=top><p>Teaser of another story, long enough to win on this page alone.</p></div><div class=story><p>{}</p></div>"
    rows = [(i, f"http://h.example/{i}", plain.format(LONG), 1) for i in range(5)]
    rows += [
        (10, "http://h.example/short", plain.format("Short."), 1), (11, None, None, 1), (12, "no url", "", 1),
        (13, "http://x.example", "just text &lt; no tags", 1), (14, "http://x.example", "<p>cut off <a hre", 1),
        (0, "http://h.example/0", plain.format(LONG), 1), (15, "http://y.example", "<script>never closed", 1),
        (16, "http://y.example", "<div>" * 3000 + "deep", 1),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = main_text(df)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    rows = got.collect()
    texts = {r["page_id"]: r["text"] for r in rows}
    assert len(rows) == df.count() and all(r["n_chars"] == len(r["text"]) for r in rows)
    assert texts[0] == LONG.strip() and texts[10] == "Short."
    assert texts[11] == texts[12] == texts[15] == "" and texts[13] == "just text < no tags"
    assert texts[14].startswith("cut off") and texts[16] == "deep"
    assert main_text(df.limit(0)).collect() == []


def test_no_running_text_is_lost_beside_a_larger_container():
    part = "<p>A paragraph before the list.</p>"
    page = f"<body><div class=menu><a href=/a>Another page</a></div><div class=story><header><h1>Title</h1></header><div>{part}</div><ul><li>{LONG}</ul></div></body>"
    outline = Outline(page)
    assert outline.inside(outline.own_choice()) == "A paragraph before the list.\n" + LONG.strip()


def test_pages_in_the_rarer_layout_of_a_host_keep_their_article(spark):
    usual = [(i, f"http://h.example/{i}", f"<div class=story><p>{i} {LONG}</p></div>") for i in range(9)]
    rare = [(9, "http://h.example/9", f"<div class=story><p>By the editor</p></div><div class=report><p>9 {LONG}</p></div>")]
    texts = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(usual + rare, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"{i} {LONG.strip()}" for i in range(9)} | {9: f"By the editor\n9 {LONG.strip()}"}


def test_names_that_only_contain_a_marking_word_do_not_lose_the_article():
    story = f"<p>{LONG}</p>"
    own = lambda html: (lambda o: o.inside(o.own_choice()))(Outline(html))
    assert own(f"<body><nav>Menu</nav><div class='content with-sidebar'>{story}</div></body>") == LONG.strip()
    assert own(f"<body><article class='post no-comments'>{story}</article></body>") == LONG.strip()
    assert own(f"<body><div class='widget-area-main'>{story}</div><p>x</p></body>").startswith(LONG.strip())
    assert own(f"<body><article><div class='entry-header'><h1>Title</h1></div>{story}</article></body>") == "Title\n" + LONG.strip()
    assert own(f"<body><article><h1 class='page-header'>Title</h1>{story}</article></body>") == "Title\n" + LONG.strip()


def test_longer_surroundings_than_the_article_are_still_left_out():
    for name in ("ad", "comments", "comment-list", "cookie-notice", "sidebar"):
        outline = Outline(f"<body><article><h1>Title</h1><p>Short.</p><div class='{name}'><p>{LONG}</p></div></article></body>")
        assert outline.inside(outline.own_choice()) == "Title\nShort."


def test_deep_nesting_takes_little_memory():
    page = "".join(f"<div class=c{i}>word {i} " for i in range(50_000)) + "</section>" * 50_000
    tracemalloc.start()
    outline = Outline(page)
    text = outline.inside(outline.own_choice())
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text.split("\n") == [f"word {i}" for i in range(50_000)] and most < 60e6
