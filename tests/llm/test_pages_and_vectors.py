"""Pages, URLs, conversations and vectors over small tables with odd rows. All inputs are made up."""

import itertools
import string

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import conversations, main_text, neighbours, url_filter


def test_main_text():
    page = (
        "<html><head><title>No</title><script>var a='</p>';</script></head><body><div id=cookie-notice>We use</div>"
        "<nav><a href=/>Home</a></nav><article><header><h1>Head &amp; more</h1></header><p>First <b>bo</b>ld,\n a &lt; b.<p title=don't>End."
        '<div class="ad">Buy</div><p>Last</p><section id="comments"><p>I agree</p></section></article><footer>Foot</footer></body></html>'
    )
    assert main_text.main_text(page) == "Head & more First bold, a < b. End. Last"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p></p>") == ""
    assert main_text.main_text("x" * 200_000) == "x" * 200_000


def test_long_article_keeps_its_short_parts():
    long = "long body of text " * 50
    page = (
        f"<body><p>Outside</p></div><article><header><h1><a href=/>Title</a></h1></header><p>{long}</p><aside>Aside</aside><p>After</p>"
        "</div></div><div><div><p>Nested</p></div></div><section id=comments><article>I agree</article></section></article><p>Below</p></body>"
    )
    assert main_text.main_text(page) == f"Title {long}After Nested"


def test_text_after_open_head_and_closed_svg():
    page = "<html><head><meta charset=x><title>No</title><style>p {}</style><body><p>One<svg class='menu'/><p>Two<svg><text>No</text></svg> three"
    assert main_text.main_text(page) == "One Two three"
    assert main_text.main_text("<p>One</p><script src='a>b/'>no</script><p>Two<script>no") == "One Two"


def test_frames_titles_and_replies():
    long = "long body of text " * 50
    text = long.strip()
    for page, expected in [
        (f'<div class="sidebar-right wrapper"><article>{long}</article></div><footer>Foot</footer>', text),
        (f'<div class="header-fixed"><p>{long}</p></div>', text),
        (f"<form id=f><h1>Title</h1><p>{long}</p><div class=sidebar>Side</div></form>", f"Title {text}"),
        (f"<main><h1>Title</h1><article><p>{long}</p></article><article>Card</article></main>", f"Title {text}"),
        (f"<article>{long}</article><div id=comments><article>{long}</article></div><div class=related><article>{long}</article></div>", text),
        (
            f"<div><div><h1>Title</h1></div></div><div><div><p>{long}</p></div></div><div><div><h2>Section</h2><p>short</p></div></div>"
            "<div><div><h3>Popular</h3><a href=/>many words in links to pages</a></div></div>",
            f"Title {text} Section short",
        ),
        ("<div class=ad>A long advert text</div><article>Hi</article>", "Hi"),
        ("<div class=ad>A long advert text</div><article></article>", ""),
        ("<p>x" * 50_000 + "</i>" * 50_000, " ".join("x" * 50_000)),
    ]:
        assert main_text.main_text(page) == expected


def test_unwanted_hosts(spark):
    hosts = "essex.ac.uk racetrack.org diabetes.org downloads.org garden.org free-poker.org m.casino-win.org cheappoker.org".split()
    hosts += [f"site{'abcdefghijklmnopqrst'[i]}.org" for i in range(20)]
    titles = "<title>es cheap garden dia</title>"
    pages = spark.createDataFrame([(i, f"http://{host}/en/{i}", titles) for i, host in enumerate(hosts)], "page_id long, url string, html string")
    blocked = {r.host for r in url_filter.judge_urls(pages).where("verdict = 'block'").collect()}
    assert blocked == {"free-poker.org", "m.casino-win.org", "cheappoker.org"}


def test_most_likely_words():
    splitter = url_filter.Splitter({"the": 50, "rapist": 1, "therapist": 4, "finder": 5}, 60)
    assert splitter.split("therapistfinder") == ["therapist", "finder"]
    assert splitter.split("thefinderqqqq") == ["the", "finder", "qqqq"]
    assert splitter.split("q" * 5000) == ["q" * 5000] and splitter.split("") == []


def test_url_rules(spark):
    urls = [
        (0, None), (1, "no scheme"), (2, "http://A.Example.com/en/x?q"), (3, "https://www.example.com/en/"),
        (4, "https://x.net/fr/1#a"), (5, "http://cheapcasino.example.org/de/"), (6, "http://garden.example.org/de/"), (7, "http://b.com"),
    ]
    pages = spark.createDataFrame([(i, u, "<title>cheap garden</title>", "x") for i, u in urls], "page_id long, url string, html string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert found[3][2:] == ("www.example.com/en/", "allow") and found[4][2:] == ("net/fr/", "block")
    assert found[5][3] == "block" and found[6][3] == "allow" and found[7] == ("b.com", "", None, "allow")


def test_rare_words_count_in_large_vocabularies(spark):
    common = ["q" + "".join(x) for x in itertools.islice(itertools.product(string.ascii_lowercase, repeat=4), 200_000)]
    rows = [(1, "http://alphabet.org/", f"<title>alphabet {' '.join(common * 2)}</title>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert url_filter.judge_urls(pages).first().verdict == "allow"


def test_snapshots_collapse(spark):
    turns = [("user", "hi"), ("assistant", None), (None, "more")]
    rows = [(c, t, *turns[t], 0) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for t in range(n)] + [(5, 0, "user", "bye", 0), (5, 0, "user", "bye", 0)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n int")
    found = {r.conv_id: (r.n_turns, r.text) for r in conversations.rendered_conversations(frame).collect()}
    assert set(found) == {3, 5} and found[5] == (1, "<|im_start|>user\nbye<|im_end|>")
    assert found[3][1].count("<|im_start|>") == 3
    assert conversations.rendered_conversations(frame.limit(0)).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8)) * rng.uniform(0.5, 2, size=(600, 1))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(600, None, ""), (601, [0.0] * 8, ""), (602, [float("nan")] * 8, ""), (603, [None] * 8, ""), (604, [1.0], "")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 600, 20):
        own = [r for r in found if r.query_id == query]
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
        assert [r.rank for r in own] == list(range(1, 21))
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 600
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest_neighbours(frame.where("vec_id < 3"), F.lit(True)).count() == 6


def test_neighbours_across_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(40, 8))[rng.integers(40, size=5000)] + 0.3 * rng.normal(size=(5000, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + rows[:1000], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        assert sorted(own["rank"]) == list(range(1, 21)) and own["vec_id"].nunique() == 20
        hits += len(set(own["vec_id"]) & set(np.argsort(-scores)[:20].tolist()))
    assert found["query_id"].nunique() == 250 and hits >= 0.9 * 5000


def test_cells_come_by_distance():
    a, b = np.random.default_rng(2).random((2, 7))
    sums = [a[i] + b[j] for i, j in neighbours.cells_by_distance(a, b)]
    assert len(sums) == 49 and sums == sorted(sums)
