"""Main text of pages: what belongs to the article, and how sites are learned."""

import pytest

from noonguard.llm.main_text import extract_main_text
from noonguard.llm.page_streams import parse_page
from noonguard.llm.wrappers import expression, merge

ARTICLE = "<h1>Title &amp;  more</h1><p>One <b>bold</b>\n line<br>on<p>Two&nbsp;<i>x</i>y<ul><li>a<li>b</ul>"
TEXT = "Title & more\n\nOne bold line on\n\nTwo xy\n\na\n\nb"
PAGES = {
    "article": (f"<html><head><title>t</title><style>p{{}}</style></head><body><header><p>Site</p></header><nav><a>x</a>"
                f"</nav><div class='ad'>Buy</div><article>{ARTICLE}<section class='comments'><p>First!</p></section>"
                "<form><p>Mail</p></form></article><aside>More</aside><footer>c</footer><script>var a='</p>'</script>", TEXT),
    "attributes": ("<main><p title='a > b' data-x=\"<p>\">kept</p><!-- <p>no</p> --></main>", "kept"),
    "plain": ("just text &lt;p&gt;", "just text <p>"),
    "null": (None, ""),
    "empty": ("", ""),
    "sidebar wrap": ("<div class='content-sidebar-wrap'><article class='post category-social'><p>a</article></div>", "a"),
    "widget": ("<div class='widget'><article class='social'><p>a<div class='comments'>b</div></article></div>"
               "<div class='comments'><article>c</article></div>", "a"),
    "unclosed": ("<article><p>a <b c <p>d</p><script>x", "a <b c\n\nd"),
    "long": ("<article>" + "<p>word word</p>" * 20_000 + "</article>", "\n\n".join(["word word"] * 20_000)),
}


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'x' AS text", "1 AS site")
    return sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect())


def test_pages(spark):
    rows = [(i, f"http://{name}.example/1", html) for i, (name, (html, _)) in enumerate(PAGES.items())]
    expected = [(i, text, len(text)) for i, (_, text) in enumerate(PAGES.values())]
    assert texts(spark, [*rows, rows[0]]) == sorted([*expected, expected[0]])


def test_frame_of_a_site_without_articles(spark):
    page = "<div><h3>Our shop is open</h3></div>{extra}<div><p>story {n}</p><p>end {n}</p></div>".format
    rows = [(n, "https://shop.example/a", page(n=n, extra="<h2>rare</h2>" if n == 2 else "")) for n in range(6)]
    copies = [(n, None, "<div><p>same</p></div>") for n in (10, 11, 12)]
    found = {page_id: text for page_id, text, _ in texts(spark, rows + copies)}
    assert found[1] == "story 1\n\nend 1"
    assert found[2] == "rare\n\nstory 2\n\nend 2"
    assert found[10] == "same"


def test_a_body_outside_of_article_elements(spark):
    page = ("<div><h3>Our shop is open</h3></div><div><p>story {n}</p></div>"
            "<article class='card'><p>teaser {n}</p></article>").format
    found = texts(spark, [(n, "https://news.example/a", page(n=n)) for n in range(6)])
    assert [text for _, text, _ in found] == [f"story {n}\n\nteaser {n}" for n in range(6)]


def test_headings_that_all_articles_of_a_site_share(spark):
    page = ("<div><p>Cook with us</p></div><article><h2>Ingredients</h2><p>flour {n}</p><h2>Method</h2><p>bake {n}</p></article>"
            "<div><p>See you soon</p></div>").format
    found = texts(spark, [(n, "https://food.example/a", page(n=n)) for n in range(6)])
    assert [text for _, text, _ in found] == [f"Ingredients\n\nflour {n}\n\nMethod\n\nbake {n}" for n in range(6)]


def test_no_pages(spark):
    assert texts(spark, []) == []


@pytest.mark.parametrize("first, second, wrapper", [
    ("<div>a</div><p>x<p>y", "<p>z", "<page ( <div # >div )? <p # >p >page"),
    ("<p>x", "<p>x<h2>t</h2>", "<page <p # >p ( <h2 # >h2 )? >page"),
])
def test_wrappers(first, second, wrapper):
    a, b = ([(token, False) for token in parse_page(html).stream] for html in (first, second))
    assert expression(merge(a, b)) == wrapper
