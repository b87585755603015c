import pytest

from usagelens.llm import html_extract
from usagelens.llm.html_extract import Page, main_text

# made-up pages
MENU = "<nav><ul><li><a href='/a'>Home page with a long name</a></li></ul></nav><div class='top cookie-notice'>We use cookies</div>"
TAIL = "<div id=comments><p>Great post! " + "I agree. " * 50 + "</p></div><footer>&copy; someone</footer></body></html>"


def page(n, body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<div class='post post-{n}'>{body}</div><script>var t='</p>'</script>{TAIL}"


def test_page_text():
    body = "<h1>A &amp; B</h1><p>One <b>tw</b>o<br>three &lt;b&gt;\n\n four<p>five <!-- no --><form><p>your mail</p></form><aside>see also</aside><ul><li>six<li>seven</ul>"
    assert Page(page(1, body)).text(None) == "A & B One two three <b> four five six seven"
    assert Page("").text(None) == "" and Page("<nav>x</nav>").text(None) == "" and Page("plain  text").text(None) == "plain text"


def test_wrappers_named_after_a_part_of_the_page_stay():
    article = "<article><p>" + "The story. " * 20 + "</p></article>"
    story = ("The story. " * 20).strip()
    side = "<div class=sidebar><p>Other things</p></div><div id=comments><article class=comment><p>" + "I agree. " * 90 + "</p></article></div>"
    for attributes in ("class='site has-sidebar'", "id=page-with-header", "style='overflow:hidden'", "aria-hidden=false", "class='site has-comments'", "data-id='menu'"):
        for body in (article, article.replace("article", "div"), f"<main>{article}</main>", f"<div class='with-nav'>{article}</div>"):
            assert Page(f"<body><div {attributes}>{body}{side}</div></body>").text(None) == story, (attributes, body)
    for attributes in ("hidden", "aria-hidden=true", "class=sidebar", "class='related posts'"):
        assert Page(f"<body>{article}<div {attributes}><article><p>Another story</p></article></div></body>").text(None) == story


def test_very_deep_pages():
    source = "<div class=a1>" * 100_000 + "The text" + "</section>" * 100_000 + "</div>" * 100_000 + "<p>end"
    page = Page(source)
    path = page.path(page.best()[0])
    assert path == "/div.a" * 100_000 and page.text(path) == page.text("/div.b") == "The text"


@pytest.mark.parametrize("large_hosts", [1 << 16, 1])
def test_host_layout_decides(spark, monkeypatch, large_hosts):
    monkeypatch.setattr(html_extract, "LARGE_HOSTS", large_hosts)
    long = "word " * 80
    rows = [(i, f"https://Site.example:80/{i}", page(i, f"<p>{long}{i}</p>")) for i in range(12)]
    # the short article is found although another box holds more text
    rows.append((50, "https://site.example/50", page(50, "<p>short</p>").replace("<footer>", f"<div class=extra><p>{long}</p></div><footer>")))
    rows += [(60, None, page(60, "<p>no host</p>").replace(" I agree.", "")), (61, "https://site.example/x", None), (62, "https://other.example/", ""), (None, "https://site.example/y", page(1, "<p>twice</p>")), (0, *rows[0][1:])]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS path", "2 AS host", "3 AS text").repartition(4)
    got = main_text(df).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert all(text[i] == f"{long}{i}" for i in range(12))
    assert text[50] == "short" and text[60] == "no host" and text[61] == text[62] == "" and text[None] == "twice"
    assert main_text(df.limit(0)).collect() == []
