"""Page texts on small pages made up for these tests."""

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.page_text import PageReader, extract_text
from cohortlens.llm.queries import page_texts

from .tables import prose

PAGES = "page_id long, url string, html string"


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("no markup at all", "no markup at all"),
        ("<article><h1>A  title</h1><p>One<b>two</b>\n three<br>four</article>", "A title Onetwo three four"),
        ("<p>a</p><p>b<p>c<ul><li>d<li>e</ul>", "a b c d e"),
        ("<article>x &amp; y &lt; z &copy &#228; 1 < 2 &am</article>", "x & y < z © ä 1 < 2 &am"),
        ("<nav>menu</nav><header>top</header><main>text<aside>side</aside></main><footer>end</footer>", "text"),
        ("<article><header><h1>Title</h1></header>text<form>name <input></form></article>", "Title text"),
        ("<article>text<div class='comments'><article>a reader</article></div></article>", "text"),
        ("<div class='comment-list'><article>a reader</article></div><div>text</div>", "text"),
        ("<div class='page with-sidebar'>text<div id=sidebar>side</div></div>", "text"),
        ("<script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>hidden</p> -->text", "text"),
        ("<div title='a > b'>text</div><art", "text"),
        ("<article>one</article><p>between</p><article>two</article>", "one two"),
        ("<p>never closed <b>bold <i>text", "never closed bold text"),
    ],
)
def test_one_page(page, text):
    assert PageReader(page).text == text


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_subtrees_on_many_pages_of_a_host_go(spark, scratch, broadcast_limit):
    """Neither template part is marked as such, and no page marks its article."""
    rows, expected = [], {}
    for i in range(60):
        host = "one.example" if i % 3 else "two.example"
        own = f"text {i} " + prose(i, 20).replace("\n", " ")
        top = f"<div><a href=/>Home</a> <span>of {host}</span></div>"
        rows.append((i, f"https://{host}/{i}", f"<body>{top}<div><p>{own}</p></div><div>All rights</div></body>"))
        expected[i] = " ".join(own.split())
    # a part of another host's template is text elsewhere, and copies of a page count once
    rows.append((60, "https://three.example/", "<body><div>All rights</div></body>"))
    rows += [(61 + i, "https://four.example/", "<body><p>copied</p></body>") for i in range(30)]
    expected |= {60: "All rights"} | {61 + i: "copied" for i in range(30)}
    pages = spark.createDataFrame(rows, PAGES).repartition(5)
    found = extract_text(pages, f"{scratch}/templates", broadcast_limit=broadcast_limit).collect()
    assert {row["page_id"]: row["text"] for row in found} == expected


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_odd_rows_each_have_a_text(spark, scratch, broadcast_limit):
    rows = [(1, None, None), (1, None, None), (None, "x", "<p>a"), (None, "http://h/", "<p>a"), (2, "//h", ""), (3, "http://h", "<p>" * 20000 + "z")]
    pages = spark.createDataFrame(rows, PAGES).withColumns({c: F.lit("own") for c in ("host", "own", "id", "key", "text")})
    found = extract_text(pages, f"{scratch}/templates", min_pages=1, broadcast_limit=broadcast_limit).collect()
    assert len(found) == len(rows)
    assert all(row["text"] is not None for row in found)
    assert extract_text(pages.limit(0), f"{scratch}/none", broadcast_limit=broadcast_limit).collect() == []


def test_an_article_on_many_pages_stays(spark, scratch):
    page = "<nav>menu</nav><article><p>shared</p><p>own {}</p></article>"
    rows = [(i, "http://h/", page.format(i)) for i in range(50)]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{scratch}/pages.parquet")
    found = page_texts(spark, scratch).collect()
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in found} == {i: (f"shared own {i}", len(f"shared own {i}")) for i in range(50)}
