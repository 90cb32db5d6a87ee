"""Main text of small sites whose right text is known. All pages are made up for the test."""

from quarry.llm.page_text import Page, page_texts


def _site(k):
    """A page without an article element: a repeated note, and text of its own."""
    return (f"<html><head><title>t{k}</title></head><body><div class='box'>We bake   bread daily</div>"
            f"<div id='x'><h1>Story {k}</h1><p>It is &lt;{k}&gt;&nbsp;days\n old<br>now<p>End {k * k}</div></body></html>")


def test_style_tree_removes_what_repeats(spark):
    rows = [(k, f"http://a.example/{k}", _site(k), "x") for k in range(20)]
    rows += [(100, None, None, None), (101, "", "", ""), (102, "http://b.example", _site(5), ""), (103, "no url", "<p>plain", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in page_texts(df).collect()}
    assert len(got) == len(rows)
    for k in range(20):
        assert got[k]["text"] == f"Story {k}\nIt is <{k}> days old now\nEnd {k * k}"
        assert got[k]["n_chars"] == len(got[k]["text"]) and got[k]["url"] == rows[k][1]
    assert got[100]["text"] == got[101]["text"] == "" and got[103]["text"] == "plain"
    assert got[102]["text"].startswith("We bake bread daily\nStory 5")  # one page tells nothing about its site


def test_article_without_declared_parts():
    html = """<body class="with-sidebar"><header>Site</header><nav><ul><li><a>m</a></ul></nav><div class="ad">buy</div>
      <main><article><header><h1>Head</h1></header><p>One <b>two</b>, three<p>Four<script>var a="</p>";</script>
      <ul><li>a<li>b</ul><form>f</form><section class="comments"><p>me too</section></article></main>
      <aside>s</aside><footer>&copy;</footer></body>"""
    assert Page(html).main_text() == "Head\nOne two, three\nFour\na\nb"


def test_hints_around_the_text_do_not_count():
    body = "<h1>Head</h1><p>A long enough story of the day"
    want = "Head\nA long enough story of the day"
    assert Page(f"<body><form id='f'><div class='menu'>m</div>{body}</form></body>").main_text() == want
    assert Page(f"<div class='page has-sidebar'>{body}<div class='sidebar'>s</div></div>").main_text() == want
    widgets = "".join(f"<div class='elementor-widget elementor-widget-{k}'>{t}</div>" for k, t in
                      (("heading", "<h1>Head</h1>"), ("text", "<p>One story"), ("text", "<p>goes on"), ("nav-menu", "m")))
    assert Page(f"<article>{widgets}</article>").main_text() == "Head\nOne story\ngoes on"
    assert Page("<article><header class='entry-header'><h1>Head</h1></header><p>Story</article>").main_text() == "Head\nStory"


def test_articles_of_others():
    others = "<section class='comments'><article>me too</article></section><aside><article>teaser</article></aside>"
    assert Page(f"<article><p>A story of the day</article>{others}").main_text() == "A story of the day"
    assert Page(f"<main><article><p>A story of the day{others}</article></main>").main_text() == "A story of the day"
    assert Page(f"<div><p>A story of the day</div>{others}").main_text() == "A story of the day"


def test_headline_below_wrappers():
    html = "<article><div><div><div><div><div><header><h1>Head</h1></header></div></div></div></div></div><p>Story</article>"
    assert Page(html).main_text() == "Head\nStory"


def test_varying_text_in_a_form_stays_and_its_furniture_goes(spark):
    rows = [(k, f"http://a.example/{k}", f"<form><div class='box'>{'We bake bread daily ' * 9}</div><p>Story {k} of {k * k}</form>") for k in range(20)]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {k: f"Story {k} of {k * k}" for k in range(20)}


def test_copies_of_a_page_keep_their_text(spark):
    html = "<body><nav>n</nav><article><p>same text</article></body>"
    df = spark.createDataFrame([(k, "http://a.example/", html) for k in range(30)], "page_id long, url string, html string")
    assert {r["text"] for r in page_texts(df).collect()} == {"same text"}


def test_deep_and_empty(spark):
    assert Page("<div>" * 50_000 + "deep").main_text() == "deep"
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
