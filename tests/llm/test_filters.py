"""Held-out accuracy of the two classifiers on made-up texts, odd rows, and page extraction."""

import random

import pytest

from rookery.llm import quality, toxicity
from rookery.llm.extraction import extract, main_text


@pytest.fixture(scope="module")
def corpus(spark, make_docs):
    # Made-up texts: poor ones shout, toxic ones hold an invented insult under several endings.
    pick = random.Random(1)
    words = ["".join(pick.choice("abdeimnorst") for _ in range(pick.randrange(2, 8))) for _ in range(300)]
    texts, labels = {}, []
    for i in range(1200):
        text = [pick.choice(words) for _ in range(pick.randrange(5, 80))]
        good, toxic = pick.random() < 0.8, pick.random() < 0.2
        if toxic:
            text.insert(pick.randrange(len(text)), "grumph" + pick.choice(["", "er", "ing", "s"]))
        texts[i] = " ".join(text) if good else " ".join(text).upper().replace(" ", "!! ")
        labels.append((i, int(good), int(toxic)))
    labels += [(5000, None, None), (5000, 1, 0), (None, 1, 1)]
    texts |= {2000: None, 2001: "", 2002: "word " * 30000}
    return make_docs(texts), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), labels[:1200]


def test_quality_held_out(corpus):
    docs, labels, truth = corpus
    scores = {r.id: r.score for r in quality.score(docs.select("doc_id", "text"), quality.fit_quality(docs, labels)).collect()}
    assert len(scores) == 1203 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(good) for i, good, _ in truth) > 0.98 * len(truth)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and 900 < kept.count() < 1100


def test_toxicity_held_out(corpus):
    docs, labels, truth = corpus
    rows = {r.id: r for r in toxicity.score(docs.select("doc_id", "text"), toxicity.fit_severity(docs, labels)).collect()}
    assert sum(rows[i].toxic == bool(bad) for i, _, bad in truth) > 0.98 * len(truth)
    assert not rows[2000].toxic and not rows[2001].toxic and all(0 <= r.severity <= 3 for r in rows.values())


def test_filters_without_labels(corpus):
    docs, labels, _ = corpus
    assert toxicity.keep_clean(docs, labels.limit(0)).count() == docs.count()
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar">
      <header><h1>Site</h1></header><nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies.</div>
      <div id="wrap"><div class="post"><h1>Fish &amp; chips</h1><p>A long   paragraph<br>about food, with&nbsp;many words in it.
      <p>Short.</div><div class="links"><a href=a>One</a> <a href=b>Two</a></div>
      <section id="comments"><p>I like this article, and write more than it does itself, on and on.</p></section></div>
      <aside>More</aside><form><label>Search</label></form><footer>End</footer></body></html>"""
    want = "Fish & chips\n\nA long paragraph about food, with many words in it.\n\nShort."
    assert main_text(page) == want
    assert main_text("<article><h1>A</h1><p>b<div class=ad>buy</div></article>") == "A\n\nb"
    df = spark.createDataFrame([(1, None), (2, ""), (3, page), (3, page), (4, "<" * 50), (5, "plain")], "page_id int, html string")
    assert [r.text for r in extract(df).orderBy("id").collect()][:4] == ["", "", want, want]


def test_short_sections_of_an_article_stay():
    long, short = "A long paragraph of the article. " * 12, "A short paragraph of the same article."
    for inner in ("section", "div"):
        part = lambda text, n: f"<{inner}>" + f"<p>{text}</p>" * n + f"</{inner}>"
        page = f"<body><div><a href=a>One</a> <a href=b>Two</a></div><div>{part(long, 5)}{part(short, 8)}</div></body>"
        assert main_text(page) == "\n\n".join([long.strip()] * 5 + [short] * 8)
        page = f"<body><div>{f'<p>{long}</p>' * 5}{part(short, 3)}</div></body>"
        assert main_text(page) == "\n\n".join([long.strip()] * 5 + [short] * 3)
    assert main_text(f"<main><article><p>{long}</article><article><p>{short}</article></main>") == f"{long.strip()}\n\n{short}"


def test_furniture_ends_where_html_ends_it():
    assert main_text('<article><p class="notice">Text<p>Article<p>More</article>') == "Article\n\nMore"
    assert main_text("<article><ul><li class=ad>Buy<ul><li>now</ul><li>One</ul><p>Two</article>") == "One\n\nTwo"
    assert main_text("<article><ul><li>One<li class=ad>Buy</ul><p>Two</article>") == "One\n\nTwo"
    assert main_text("<article><dl><dt class=ad>Buy<dd>One</dl><table><tr><td class=ad>Buy<td>Two<tr class=ad><td>x<tr><td>Three</table></article>") == "One\n\nTwo\n\nThree"
    page = '<div class="cookie-notice">We use cookies.</div><div class="content has-sidebar"><p>The article has more text.</p><div class="sidebar">More</div></div>'
    assert main_text(page) == "The article has more text."
