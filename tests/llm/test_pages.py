"""Main text of web pages: reading markup, and accuracy on layouts that training didn't see. All pages are made up."""

import random

import numpy as np
import pytest

from imprint.llm import page_text


def lines(page):
    return [b.text for b in page_text.blocks(page)]


def test_blocks_of_broken_markup():
    assert lines("<p>a <b>b</b>c<br>d<p>&lt;e&gt; &amp;amp;&nbsp; f</i></div><li>g<li>h") == ["a bc d", "<e> &amp; f", "g", "h"]
    assert lines("x<script>if (a<b) '</p>'</script>y<!-- <p>no</p> -->z<style>p{}</style >") == ["xyz"]
    assert lines("""<a title="a>b" href='c>d'>one</a> 1 < 2 <p class=x>two<script>never closed <p>three""") == ["one 1 < 2", "two"]
    assert lines("") == lines("<div><p></p> \n </div>") == lines("<!-- never closed <p>x") == []
    assert lines("<div>" * 20_000 + "deep" + "</div>" * 20_000 + "<p>after") == ["deep", "after"]


def sentence(rng):
    return " ".join("".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(3, 25))).capitalize() + "."


def training_pages(n):
    rng = random.Random(1)
    return [f"<html><body><nav><a href=/>{sentence(rng)[:9]}</a></nav><article><h1>{sentence(rng)}</h1>" + "".join(f"<p>{sentence(rng)}</p>" for _ in range(rng.randint(1, 12)))
            + f"</article><footer>{sentence(rng)}</footer>" for _ in range(n)]


@pytest.fixture(scope="module")
def weights(spark):
    return page_text.train(spark.createDataFrame([(p,) for p in training_pages(150)], "html string"))


LAYOUTS = (
    '<div class="menu"><ul><li><a>{0}</a><li><a>{1}</a></ul></div><div id="content"><h2>*</h2><p>*<p>*<div class="advert">{2}</div><p>*</div><div class="footer">{3}</div>',
    '<header>{0}</header><main><h1>*</h1><p>*</p><p>*</p></main><aside><h3>{1}</h3><p>{2}</p></aside><section class="comments"><div class="comment"><p>{3}</p></div></section>',
    '<div class="cookie-notice">{0}</div><article><h1>*</h1><p>*</p><ul><li>*</li></ul><p>*</p></article><form><label>{1}</label><button>{2}</button></form><footer>{3}</footer>',
)


def test_unseen_layouts(weights):
    rng, right, blocks = random.Random(7), 0, 0
    for i in range(90):
        page = LAYOUTS[i % 3].format(*(f"#{sentence(rng)}" for _ in range(4)))
        while "*" in page:
            page = page.replace("*", sentence(rng), 1)
        found = list(page_text.blocks(page))
        right += sum((s >= 0.5) != b.text.startswith("#") for b, s in zip(found, page_text.scores(weights, [found]), strict=True))
        blocks += len(found)
    assert right / blocks > 0.95


def test_every_row_gets_its_text(spark, weights):
    pages = [training_pages(1)[0], None, "", "<nav>only a menu</nav>", "<article>" + "<p>A long page has many lines.</p>" * 20_000 + "</article>"]
    rows = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages + pages[:1])], "page_id long, html string, text string")
    got = page_text.main_text(rows, weights)
    assert got.columns == ["page_id", "html", "text", "n_chars"]
    found = {r.page_id: r for r in got.collect()}
    assert len(found) == 6 and all(r.n_chars == len(r.text) for r in found.values())
    assert found[1].text == found[2].text == found[3].text == "" and found[0].text == found[5].text != ""
    assert found[4].text.count("\n") > 19_900
    assert page_text.main_text(rows.limit(0), page_text.train(rows.limit(0))).collect() == []


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(1)
    size = 2 * page_text.WIDTH + page_text.STATISTICS
    units = page_text.HIDDEN_UNITS
    x, real = rng.normal(size=(5, 3, size)), np.arange(5)[:, None, None] < np.array([5, 3, 1])[:, None]
    for side in "><":
        w = {"in" + side: rng.normal(size=(size, 4 * units)) * 0.2, "own" + side: rng.normal(size=(units, 4 * units)) * 0.2, "bias" + side: rng.normal(size=4 * units)}
        pull = rng.normal(size=(5, 3, units)) * real
        loss = lambda: float((page_text.read(w, side, x, real)[0] * pull).sum())
        slopes = {k: np.zeros_like(v) for k, v in w.items()}
        d_x = page_text.unread(w, slopes, side, x, real, page_text.read(w, side, x, real)[1], pull)
        for values, slope in [*((w[k], slopes[k]) for k in w), (x, d_x)]:
            at = tuple(int(rng.integers(0, n)) for n in values.shape)
            if values is x:
                at = (1, 0, 4)
            values[at] += 1e-4
            up = loss()
            values[at] -= 2e-4
            down = loss()
            values[at] += 1e-4
            assert slope[at] == pytest.approx((up - down) / 2e-4, rel=1e-2, abs=1e-4)
