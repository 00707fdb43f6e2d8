"""Main text of pages that also hold adverts, comments and odd markup; all pages are made up."""
import random

import pytest

from rulegrove.llm import pages

WORDS = "river stone window garden silver morning letter market bridge winter orange candle".split()
PAGE = ("<html><body><nav><a href='/'>Home</a></nav><div class='{}'>Buy</div><article><h1>{}</h1><p>{}</p>{}<p>{}</p>{}"
        "</article><footer>Imprint</footer></body></html>")
INSIDE = ["<div class='ad'>{}</div>", "<aside class='advert'><p>{}</p></aside>", "<form action='/s'><p>{}</p></form>",
          "<section class='comments'><h2>Comments</h2><p>{}</p></section>",
          "<div id='comments'><article><p>{}</p></article></div>"]


def prose(rng):
    return " ".join(rng.choices(WORDS, k=rng.randint(8, 40))) + "."


@pytest.fixture(scope="module")
def labeller(spark):
    rng = random.Random(1)
    rows = [(i, PAGE.format(rng.choice(["ad", "banner"]), prose(rng), prose(rng), "", prose(rng), "")) for i in range(200)]
    return pages.fit_block_labeller(spark.createDataFrame(rows, "page_id long, html string"))


def test_adverts_and_comments_inside_an_article_are_left_out(spark, labeller):
    rng, rows, expected = random.Random(2), [], {}
    for i, region in enumerate(INSIDE * 8):
        title, first, second, foreign = (prose(rng) for _ in range(4))
        inside = region.format(foreign)
        rows.append((i, PAGE.format("ad", title, first, inside * (i % 2), second, inside * (1 - i % 2))))
        expected[i] = "\n\n".join([title, first, second])
    found = pages.extract(spark.createDataFrame(rows, "page_id long, html string"), labeller).collect()
    assert {r.page_id: r.text for r in found} == expected


@pytest.mark.parametrize("markup, texts", [
    ("<svg width='3'/><p>kept</p>", ["kept"]),
    ("<svg><text>drawn</text></svg><p>kept</p>", ["kept"]),
    ("<select-menu>one</select-menu><p>kept</p>", ["one", "kept"]),
    ("<select><option>one</select><p>kept</p>", ["kept"]),
    ("<p class=\"x>kept</p>", ["kept"]),
    ("<p title='a > b'>1 < 2</p><p>kept<a href=\"", ["1 < 2", "kept"]),
])
def test_odd_markup_never_swallows_text(markup, texts):
    assert [text for _, text in pages.page_blocks(markup)] == texts


def test_odd_rows(spark, labeller):
    rows = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "", "b"), (3, "<article><p>x y</p></article>", "c")],
                                 "page_id long, html string, text string")
    found = pages.extract(rows, labeller, keep=("html", "text"))
    assert found.columns == ["page_id", "html", "text"]
    assert sorted((r.page_id, r.text) for r in found.collect()) == [(1, ""), (2, ""), (2, ""), (3, "x y")]
    assert pages.extract(rows.limit(0), labeller).count() == 0
    assert pages.fit_block_labeller(rows.limit(0)) is None
