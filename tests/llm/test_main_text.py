"""Main text of made-up web pages in several layouts."""

import pytest

from caudal.llm import main_text
from caudal.llm.main_text import extract

PROSE = "Some sentences that make up a paragraph of the article, long enough to count as prose."


def article(n):
    return "".join(f"<p>{i} {PROSE}</p>" for i in range(n))


def blocks(n):
    return [f"{i} {PROSE}" for i in range(n)]


@pytest.mark.parametrize("source, wanted", [
    (None, []),
    ("", []),
    ("plain &lt;text&gt; a < b &amp; c", ["plain <text> a < b & c"]),
    ("<p>one<p>two<br>three<div>fo<b>ur</b></div>five", ["one", "two three", "four", "five"]),
    ("<article><h1>T</h1><p><b>open <i>tags<p> more \n\t text&nbsp; here</article><p>after", ["T", "open tags", "more text here"]),
    ("<article><p>a<script>x='</p><p>no'</script>b<!-- <p>no --> c<style>p{}</style></p></article>", ["ab c"]),
    ("<article>" + article(2) + "<ul><li>x<li>y<ul><li>z</ul></ul><table><tr><td>1<td>2<tr><td>3</table>", [*blocks(2), "x", "y", "z", "1 2", "3"]),
    ("<body><article><p>cut off &am", ["cut off &am"]),
    ("<article><p>text</p><p class='x'\">quote</p><a href=\"unclosed>link</a><p>end", ["text", "quote", "link", "end"]),
])
def test_blocks(source, wanted):
    assert extract(source)[0] == "\n\n".join(wanted)


def test_furniture_is_left_out():
    page = f"""<html><body class="no-sidebar"><header><h1>Site</h1><p>{PROSE * 9}</p></header>
    <div id="cookie-notice"><p>{PROSE * 9}</p></div><nav>Menu</nav>
    <div class="page"><main><article class="post-123 has-comments"><header><h1>Title</h1></header>{article(2)}
    <div class="ad-slot">Buy</div><form><p>Your address</p><input name=q><button>Send</button></form>{article(1)}
    <footer>Tags</footer><section id="comments"><article class="comment"><p>{PROSE * 20}</p></article></section></article></main>
    <aside>{PROSE * 9}</aside><div class="widget sidebar-left">{PROSE * 9}</div></div><footer>End</footer></body></html>"""
    text, path = extract(page)
    assert text == "\n\n".join(["Title", *blocks(2), *blocks(1)])
    assert path == "html>body>div.page>main>article.has-comments.post-N"


def test_pages_without_an_article_element():
    page = f"<html><body><form id=aspnet><div class=top>Hello</div><div class=col-8><h2>T</h2>{article(4)}</div><div class=col-4>Other things</div></form>"
    assert extract(page) == ("\n\n".join(["T", *blocks(4)]), "html>body>form>div.col-8")
    titled = f"<body><div class=a><h1>Title</h1><div class=b>{article(4)}</div></div><div class=c>x</div>"
    assert extract(titled) == ("\n\n".join(["Title", *blocks(4)]), "body>div.a")


def test_long_and_deeply_nested_pages():
    deep = "<div><b>" * 30_000 + "x" + "</i></div>" * 30_000
    assert extract(deep)[0] == "x"
    assert extract("<a href='" * 30_000)[0] == ""
    assert extract("<p " * 50_000 + "<!--" * 50_000)[0] == ""
    long = "word " * 400_000
    assert extract(f"<article><p>{long}</p>")[0] == long.strip()


@pytest.mark.parametrize("limit", [64 << 20, 0])
def test_hosts_agree_on_a_path(spark, monkeypatch, limit):
    """A page whose article is shorter than an unmarked list of teasers is read like the rest
    of its host; also when the hosts' paths are joined instead of broadcast."""
    monkeypatch.setattr(main_text.broadcast_if_small, "__defaults__", (limit,))
    page = lambda n, m: f"<html><body><div class=story>{article(n)}</div><div class=more>{article(m)}</div></body></html>"
    rows = [(i, f"https://news.example.com/{i}", page(9, 1), "mine") for i in range(12)]
    rows += [(20, "https://News.example.com:80/20", page(1, 9), "mine"), (21, "http://other.example.com/", page(1, 9), "mine")]
    rows += [(22, None, page(9, 1), None), (23, "https://news.example.com/23", None, None), (24, "https://news.example.com/24", "<p>alone", None)]
    df = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, TEXT string").repartition(4)
    got = [(r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(df).collect()]
    wanted = [(i, n) for i, n in [*[(i, 9) for i in range(12)], (0, 9), (20, 1), (21, 9), (22, 9), (23, 0)]]
    assert sorted(got) == sorted([*[(i, t := "\n\n".join(blocks(n)), len(t)) for i, n in wanted], (24, "alone", 5)])


def test_no_pages(spark):
    df = main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string"))
    assert df.columns == ["page_id", "url", "text", "n_chars", "text_path"] and df.count() == 0
