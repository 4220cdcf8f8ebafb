import time

from pyspark.sql import functions as F

from seqstats.llm import main_text
from seqstats.sources.paths import scratch_root


def texts(spark, rows):
    found = main_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string"))
    return {r.page_id: r.text for r in found.collect()}


def test_odd_markup():
    def text(html):
        return main_text.page_text(html)[0]

    assert text("") == ""
    assert text("just &lt;text&gt; &amp; more &copy") == "just <text> & more ©"
    assert text("<p>a<p>b  <b>c</b>d\n e<br>f</p>g") == "a b cd e f g"
    assert text('<script>var t="</p>";</script><style>p{}</style><p>x<!-- no --></p>') == "x"
    assert text("<ul><li>one<li>two</ul><table><tr><td>3<td>4<tr><td>5</table>") == "one two 3 4 5"
    assert text("<header>site</header><article><header><h1>T</h1></header><p>body</p><footer>f</footer></article>tail") == "T body"
    assert text('<div class="side-bar sidebar">s</div><div id="comments">c</div><main>m</main>') == "m"
    assert text("<div></span></div></p><p>ok") == "ok"
    assert text("<p>cut &am") == "cut &am"
    assert text("<div>" * 5000 + "deep") == "deep"
    assert text("<article><div class='ad'>x</div></article><p>plain</p>") == "plain"


def test_names_drop_no_article_text():
    def text(html):
        return main_text.page_text(html)[0]

    assert text('<article><h2 id="search-methods">Search methods</h2><h2 id="search">Search</h2><p>a</p></article>') == "Search methods Search a"
    assert text('<article><section id="related-work"><h2>Related work</h2><p>b</p></section></article>') == "Related work b"
    assert text('<article class="post category-social"><p>c</p></article>') == text('<article class="social"><p>c</p></article>') == "c"
    assert text('<div class="content-sidebar-wrap"><main><p>d</p></main><div class="sidebar"><h3>Links</h3></div></div>') == "d"
    assert text('<div class="sidebar"><div><article><p>e</p></article></div></div>') == "e"
    assert text('<aside><article>x</article></aside><div class="social"><article>f</article></div>') == "f"
    comments = '<div id="comments" class="comments-area"><article class="comment"><p>First!</p></article></div>'
    assert text(f"<main><article><p>g</p></article>{comments}</main>") == "g"
    assert text('<p>h</p><div class="Site_Footer">x</div><div class="share-buttons"><h3>Share</h3></div>') == "h"


def test_keeps_the_story_wherever_it_lies():
    def text(html):
        return main_text.page_text(html)[0]

    story = "<div><p>" + "A long story is told here. " * 9 + "</p></div>"
    told = ("A long story is told here. " * 9).strip()
    remark = '<article class="comment"><p>First! And what a long remark this is.</p></article>'
    assert text(f"<body>{story}{remark}{remark}</body>") == told
    assert text(f'<body>{story}<section id="comments"><article><p>Nice.</p></article></section></body>') == told
    assert text(f"<body>{story}<article><h3>Read on</h3></article></body>") == f"{told} Read on"
    assert text(f'<body><form id="page"><nav>menu</nav>{story}<button>Go</button></form></body>') == told
    assert text(f'<body><form id="page"><p>About us</p><main>{story}</main></form></body>') == told
    assert text(f"<body>{story}<form><p>Your name</p><input></form></body>") == told
    assert text(f"<article>{story}<form><p>Your name</p><input></form></article>") == told


def test_deep_pages_take_linear_time():
    started = time.process_time()
    assert main_text.page_text("<p>a<table><tr><td>" + "<div>" * 100_000 + "deep" + "</span>" * 100_000)[0] == "a deep"
    assert time.process_time() - started < 10


def test_removes_templates_of_a_host(spark):
    # Made-up pages: the host's slogan and box are marked by nothing but their repetition.
    rows = []
    for i in range(12):
        body = f"<p>Story {i} tells of {i * i} things.</p><p>Free to share.</p><div><p>Box of the day</p></div>"
        rows.append((i, f"https://a.example/{i}", f"<body><div><span>Our slogan</span></div><article>{body}</article></body>", "x"))
        rows.append((100 + i, f"https://b.example/{i}", f"<body><div><span>Our slogan</span></div><p>Tale {i}</p></body>", "x"))
    rows += [(200 + i, f"https://copies.example/{i}", "<body><div><p>The same story everywhere</p></div></body>", None) for i in range(30)]
    rows += [(300, None, None, None), (301, "no address", "", None), (302, "https://a.example/x", None, None)]
    got = texts(spark, rows)
    assert [got[i] for i in range(12)] == [f"Story {i} tells of {i * i} things. Free to share." for i in range(12)]
    assert [got[100 + i] for i in range(12)] == [f"Tale {i}" for i in range(12)]
    assert {got[200 + i] for i in range(30)} == {"The same story everywhere"}
    assert got[300] == got[301] == got[302] == ""
    assert texts(spark, []) == {}


def test_finds_boxes_that_start_with_empty_blocks():
    box = "<div>" + "<p></p>" * 60 + "<p>Follow us</p></div>"
    first, second = (main_text.page_text(f"<article><p>{t}</p>{box}</article>")[1] for t in "ab")
    assert len(first & second) == 1
    assert main_text.page_text(f"<article><p>c</p>{box}</article>", frozenset(first))[0] == "c"
    assert main_text.page_text("<div><p> </p></div>")[1] == set()


def test_keeps_lists_that_many_articles_share(spark):
    # Made-up recipes of a large site: 110 of 600 need the same two things.
    needs = "<ul><li>salt</li><li>water</li></ul>"
    pages = [(i, f"https://recipes.example/{i}", f"<article><p>Recipe {i}</p>{needs if i < 110 else ''}</article>", None) for i in range(600)]
    assert texts(spark, pages) == {i: f"Recipe {i} salt water" if i < 110 else f"Recipe {i}" for i in range(600)}


def test_removes_boxes_of_a_part_of_a_large_host(spark):
    # Made-up pages: 110 of 600 carry a box, and as many a sentence that is their text.
    def page(i):
        box, end = ("<div><p>News of the section</p></div>", "<p>Stir well.</p>") if i < 110 else ("", "")
        return f"<body>{box}<p>Tale {i}</p>{end}</body>"

    got = texts(spark, [(i, f"https://large.example/{i}", page(i), None) for i in range(600)])
    assert got == {i: f"Tale {i} Stir well." if i < 110 else f"Tale {i}" for i in range(600)}


def test_templates_are_found_in_one_pass(spark):
    scratch_root(spark)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(html):
        read.add(1)
        return html

    pages = spark.range(8).select(F.lit("a.example").alias("host"), F.concat(F.lit("<div>Top</div><p>Story "), "id", F.lit("</p>")).alias("html"))
    found = main_text.site_templates(pages.select("host", counted("html").alias("html"))).collect()
    assert len(found) == 1 and len(found[0].templates) == 1 and read.value == 8
