"""Articles are told from what surrounds them. All pages here are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tests.conftest import data_dir
from turnstile.llm.main_text import best_run, extract, learn_costs, main_text, page_texts

WORDS = "The station opened again today after long work on its roof and platforms were"


def test_page_furniture_is_left_out():
    page = f"""<html><head><title>Title</title><style>p{{}}</style><script>if (a < b) "</p>"</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></li></ul></nav>
      <div class="cookie-notice">We use cookies</div><div class="side-bar sidebar"><p>{WORDS}</p></div>
      <article><header><h1>Roof &amp; rail</h1></header><p>{WORDS}<br>bright&nbsp; and <b>b</b>old.
      <div class=ad>Buy now</div><p>See <a href=x title="a > b">more</a>.</p><!-- note --><ul><li>One<li>Two</ul>
      <section id="comments"><p>{WORDS} {WORDS}</p></section></article><form>Name <input></form><footer>&copy; Us</footer>"""
    assert main_text(page, {}) == f"Roof & rail\n\n{WORDS} bright and bold.\n\nSee more.\n\nOne\n\nTwo"


def test_page_without_marked_article():
    menu = "".join(f"<li><a href=/{k}>Page {k}</a></li>" for k in range(20))
    page = f"<body><div><ul>{menu}</ul></div><div><h1>Roof</h1><p>{WORDS}</p><p>{WORDS}</p></div><ul>{menu}</ul></body>"
    assert main_text(page, {}) == f"Roof\n\n{WORDS}\n\n{WORDS}"


def test_odd_sources():
    for source in (None, "", "<p", "<!-- open", "<script>x", "</p></p>", "<a b='"):
        assert main_text(source, {}) == ""
    assert main_text("plain words &lt;3", {}) == "plain words <3" and main_text("<", {}) == "<"
    assert len(main_text("<p>" + "word " * 300_000, {})) == 5 * 300_000 - 1
    main_text("<div>" * 50_000 + "x", {})


def test_best_run_equals_trying_all():
    rng = random.Random(8)
    for _ in range(300):
        scores = [rng.randint(-5, 5) for _ in range(rng.randint(0, 12))]
        start, end = best_run(scores)
        assert sum(scores[start:end]) == max([0] + [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)])


def test_names_that_only_look_like_page_furniture():
    text = f"<h1>Roof</h1><p>{WORDS}</p>"
    for page, found in {
        f'<body class="search"><div class="site no-sidebar">{text}</div></body>': f"Roof\n\n{WORDS}",
        f'<div><h2 id="search">Search</h2><p>{WORDS}</p><h2 id="alert-levels">Alerts</h2><p>{WORDS}</p></div>':
            f"Search\n\n{WORDS}\n\nAlerts\n\n{WORDS}",
        f'<div><p title="a hidden gem">{WORDS}</p></div><div hidden>{WORDS} {WORDS}</div>': WORDS,
    }.items():
        assert main_text(page, {}) == found


def test_learnt_weights_change_results(spark):
    box = f'<div class="box"><p>{WORDS} {WORDS}</p></div>'
    page = f'<body>{box}<div class="story"><p>{WORDS}</p></div></body>'
    everything = f"{WORDS} {WORDS}\n\n{WORDS}"
    assert main_text(page, {}) == everything  # nothing is known of boxes yet
    labelled = f'<body>{box}<article><div class="story"><p>{WORDS}</p></div><div class="comments">{WORDS}</div></article></body>'
    rows = [(n, str(n), labelled) for n in range(10)]
    costs = learn_costs(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert main_text(page, costs) == WORDS
    assert main_text(labelled, costs) == WORDS
    few = learn_costs(spark.createDataFrame(rows[:4], "page_id long, url string, html string"))
    assert main_text(page, few) == everything


@pytest.mark.parametrize("marked", [True, False])
def test_articles_are_found_with_and_without_their_marks(spark, marked):
    """The marks of all pages, or none, teach the weights; no page to extract from has any."""
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").collect()]
    plain = [(i, u, re.sub(r"</?article>", "", h)) for i, u, h in rows]
    costs = learn_costs(spark.createDataFrame(rows if marked else plain, "page_id long, url string, html string"))
    for (_, _, html), (_, _, bare) in zip(rows, plain, strict=True):
        article = re.search(r"<article>(.*?)</article>", html, re.DOTALL)[1]
        assert main_text(bare, costs) == main_text(f"<article>{article}</article>", {})


def test_pages_table(spark):
    base = data_dir("sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    rows = page_texts(spark, base).collect()
    assert len(rows) == len(pages)
    squeeze = lambda s: re.sub(r"\s+", "", s)
    import html
    for r in rows:
        article = re.search(r"<article>(.*?)</article>", pages[r.page_id], re.DOTALL)[1]
        assert squeeze(r.text) == squeeze(html.unescape(re.sub(r"<[^>]*>", "", article)))
        assert r.n_chars == len(r.text)


def test_missing_values_and_empty_table(spark):
    pages = spark.createDataFrame([(1, None, None, 5), (1, "u", "<p>a</p>", 5), (None, "u", "", 5)],
                                  "page_id long, url string, html string, text long")
    assert learn_costs(pages) == {}
    assert sorted((r.page_id or 0, r.text) for r in extract(pages, {}).collect()) == [(0, ""), (1, ""), (1, "a")]
    assert extract(pages.limit(0), {}).collect() == []
