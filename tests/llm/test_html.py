"""Main text of small pages written for the test, and suffix arrays against plain counting."""

from collections import Counter

import numpy as np
import pyarrow as pa

from surveyweave.llm import html
from surveyweave.llm.html import main_text, read_page, suffix_ranks, suffix_runs

PAGES = "page_id bigint, url string, html string, host string, rest string, key string"


def test_articles_without_furniture():
    page = """<title>T</title><header><h1>Site</h1></header><nav>Home</nav><article class="post"><header><h1>A &amp;amp; <b>B</b>old</h1></header>
        <p>one<br>two\n three<p class="ad big">buy<p>x &lt; y<!-- > no --> &copy<ul><li>i<li>j</ul><section id="comments"><article>reader</article></section>
        <form><input>send</form><script>"</article>"</script>end</article><footer>foot</footer>"""
    text, rest = read_page(page)
    assert text == "A &amp; Bold one two three x < y © i j end"
    assert [t for _, t in rest] == ["Site", "Home", "buy", "reader", "send", "foot"] and all(apart for apart, _ in rest)
    assert read_page("<form><div role=main>a<div>b</div>c</div></form>d")[0] == "a b c"
    assert read_page("a < b <3 <i>c</i>d<") == ("", [(False, "a < b <3 cd<")])


def test_broken_markup_ends_in_time():
    for page in ("<" * 200_000, '<a b="' * 50_000, "<!--" * 50_000, "<nav><div>" * 50_000 + "</p></b>" * 50_000, "<script>" * 50_000, "<article>" * 50_000 + "</article>" * 50_000):
        read_page(page)


def test_suffix_arrays_equal_plain_counting():
    draw = np.random.default_rng(0)
    words, page = draw.integers(0, 2, 900).astype(np.uint64), np.sort(draw.integers(0, 20, 900))
    starts = [tuple(w for w, p in zip(words[i : i + 8], page[i : i + 8]) if p == page[i]) for i in range(900)]
    ranks = suffix_ranks(words, page)
    assert [starts[i] for i in np.argsort(ranks, kind="stable")] == sorted(starts)
    assert len(set(zip(ranks, starts))) == len(set(ranks)) == len(set(starts))
    texts = [" ".join("ab"[int(w)] for w in words[page == p]) for p in range(20)]
    batch = pa.RecordBatch.from_arrays([pa.array([1] * 20), pa.array([7, 8] * 10), pa.array(texts)], ["pages", "host", "rest"])
    found = Counter((p % 2, run) for p, text in enumerate(texts) for run in {tuple(text.split()[i : i + 8]) for i in range(len(text.split()) - 7)})
    got = [n for part in suffix_runs(iter([batch])) for n in part.column(1).to_pylist()]
    assert sorted(got) == sorted(found.values())


def test_repeated_runs_go_where_no_article_is_marked(spark):
    menu, own = "<div>News Sport Weather Culture Travel Food</div><div>All rights reserved by us</div>", lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    plain = [(i, f"http://A.com/{i}", f"{menu}<p>{own(i)}</p>") for i in range(5)]
    rows = [*plain, (5, "http://a.com/5", plain[4][2]), (6, "http://b.com/", f"{menu}<p>{own(6)}</p>"), (7, "http://a.com/7", f"{menu}<article>{own(1)} {own(2)}</article>")]
    rows += [(8, None, None), (9, "", ""), (None, "http://a.com/4", plain[4][2]), (10, "http://a.com", f"<p>{own(10)} " * 20_000), *[(11, "http://c.com", f"<p>{own(11)}")] * 9]
    got = sorted(map(tuple, main_text(spark.createDataFrame([(*row, None, "r", "k") for row in rows], PAGES).repartition(3)).collect()), key=str)
    kept = "News Sport Weather Culture Travel Food All rights reserved by us "
    text = {**{i: own(i) for i in range(5)}, 5: own(4), None: own(4), 6: kept + own(6), 7: f"{own(1)} {own(2)}", 8: "", 9: "", 10: " ".join([own(10)] * 20_000), 11: own(11)}
    assert got == sorted(((i, url, text[i], 11 if i is None or i in (*range(6), 7) else 0) for i, url, _ in rows), key=str)


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], PAGES)).count() == 0 and html.LONG & (html.LONG - 1) == 0
