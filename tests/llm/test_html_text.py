"""Main texts of pages made up for the tests."""

from encore.llm.html_text import extract_text, main_texts

LONG = " ".join(["some words of a paragraph that says something"] * 5)
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Home</a> Site name</header><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav>
<div class="cookie-notice">We use cookies, and here is a long notice about them. {LONG}</div><!-- <p>no</p> -->
<article><h1>Head &amp; line</h1><p>First&nbsp;<b>bo</b>ld\n\n text &lt;b&gt;<br>on <a href="z" title="a > b">a link</a> here.<p>Short.</p>
<div class='ad'>Buy {LONG}</div><p>{LONG}</article><section id="comments"><p>Great post! {LONG}</p></section>
<form><p>{LONG}</p></form><footer>&copy; All {LONG}</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_texts([PAGE]) == [f"Head & line First bold text <b> on a link here. Short. {LONG}"]


def test_page_without_telling_elements():
    links = "".join(f"<div><a href='{i}'>Link {i}</a></div>" for i in range(6))
    page = f"<body>{links}<div>A headline</div><div>{LONG}</div><div>{LONG}</div>{links}<div>Imprint</div>"
    assert main_texts([page]) == [f"A headline {LONG} {LONG}"]


def test_article_in_wrappers_named_like_something_beside_it():
    article, comments = f"<h1>A headline</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p>", f"<section id='comments'><article><p>Great {LONG}</p></article></section>"
    around = f"<div class='sidebar'><p>Widget {LONG}</p></div>"
    for wrapped in (
        f"<form id='page'><div>{article}</div>{around}</form>",
        f"<form id='page'><article>{article}</article>{comments}</form>",
        f"<div class='has-sidebar'><div>{article}</div>{around}</div>",
        f"<div class='content-sidebar-wrap'><main>{article}</main>{around}</div>{comments * 9}",
        f"<article class='post category-social'>{article}</article>{comments}",
    ):
        assert main_texts([f"<body><div>My site</div>{wrapped}<div>Copyright of somebody</div></body>"]) == [f"A headline {LONG} Short. {LONG}"]


def test_text_after_tags_that_hold_none():
    for tag in ("<svg class='a > b' />", "<math/>", "<svg-icon name='x'></svg-icon>", "<video-player>", "<a name='s1'/>", "<a id=s2 data-href='x'>"):
        assert main_texts([f"<article><p>{LONG}</p>{tag}<p>{LONG}</p><p>{LONG}</p></article>"]) == [f"{LONG} {LONG} {LONG}"], tag
    assert main_texts([f"<article><p>{LONG}</p><svg width='1'><path d='M0'/><text>no</text></svg><p>{LONG}</p></article>"]) == [f"{LONG} {LONG}"]


def test_linked_text_within_an_article():
    menu = "<ul>" + "".join(f"<li><a href='{i}'>Topic {i}</a>" for i in range(6)) + "</ul>"
    linked = f"<h2><a href='a'>A linked headline</a></h2><p>{LONG}</p><p><a href='b'>{LONG}</a></p><p>{LONG}</p>"
    text = f"A linked headline {LONG} {LONG} {LONG}"
    sources = "<ul><li><a href='c'>First source</a><li><a href='d'>Second source</a><li><a href='e'>Third</a></ul>"
    assert main_texts([f"<body>{menu}<article>{linked}{sources}</article>{menu}</body>"]) == [f"{text} First source Second source Third"]
    for wrapper in ("main", "div class='blogPost'"):
        assert main_texts([f"<body><{wrapper}><div>{linked}</div>{menu}</{wrapper.split()[0]}></body>"]) == [text], wrapper


def test_names_written_together():
    for name in ("adBanner", "AdBanner", "topADS", "sideBar navBar", "SIDEBAR", "google_ad"):
        assert main_texts([f"<article><p>{LONG}</p><div class='{name}'>Buy {LONG}</div><p>{LONG}</p></article>"]) == [f"{LONG} {LONG}"], name
    assert main_texts([f"<article><p>{LONG}</p><div class='readable loadMore'>{LONG}</div></article>"]) == [f"{LONG} {LONG}"]


def test_many_stray_end_tags():
    page = "<article>" + "<div>" * 20_000 + "</section>" * 20_000 + LONG
    assert main_texts([page]) == [LONG]


def test_odd_pages(spark):
    odd = [None, "", "<", "<p", "<p>unclosed " + LONG, "</div></p>" + LONG, "<article>a < b &am &#x41; &bogus;</article>", "<a href='" + "x" * 50_000, "<article>" + "<p>x" * 20_000]
    rows = extract_text(spark.createDataFrame([(i, h) for i, h in enumerate(odd)], "page_id int, html string").selectExpr("*", "1 as TEXT")).orderBy("page_id").collect()
    assert [r.text for r in rows[:7]] == ["", "", "", "", "unclosed " + LONG, LONG, "a < b &am A &bogus;"]
    assert rows[8].text == " ".join("x" * 20_000) and all(r.n_chars == len(r.text) for r in rows)
