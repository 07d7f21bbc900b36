"""Main-text extraction; all pages here are made up for the test."""

from carbonlens.llm.html_text import extract_main_text, main_text

LONG = "A long sentence that clearly belongs to the text of the page, as its length shows. " * 2


def test_article_without_what_surrounds_it():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>
    <header>Site</header><!-- <p>no</p> --><div class="ad">Buy</div><article><header><h1>Title &amp; more</h1></header>
    <p><b>One<br>two&nbsp;three<p>Fo<i>ur</i></p><form>Mail?</form><ul><li>a<li>b</ul><div class="comments"><p>First!</p></div>
    </article><aside>Side</aside><footer>&copy; x"""
    assert main_text(page) == "Title & more\nOne two three\nFour\na\nb"


def test_surge_and_dive_without_an_article():
    page = f"""<div><a href=a>Home</a></div><div><a href=b>News</a></div><div>Menu</div><div></div>
    <h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p><div><a href=c>x y z</a></div><div><a>1</a></div><div><a>2</a></div>
    <div><a>3</a></div><div>All rights reserved</div>"""
    assert main_text(page).split("\n") == ["Title", LONG.strip(), "Short.", LONG.strip()]


def test_body_beside_article_teasers():
    page = f"""<div><h1>Title</h1><p>{LONG}</p></div><article><h2><a href=a>Other story</a></h2><p>Teaser</p></article>
    <div><p>Short.</p><p>{LONG}</p></div>"""
    assert main_text(page).split("\n") == ["Title", LONG.strip(), "Short.", LONG.strip()]


def test_links_inside_an_article():
    links = "".join(f"<li><a href={i}>Source number {i}</a>" for i in range(5))
    page = f"""<article><h1><a href=x>Title</a></h1><p>{LONG}</p><p>Short.</p><ul>{links}</ul><p>The end</p>
    <ul class="related"><li><a href=y>Another story</a></ul></article>"""
    assert main_text(page).split("\n") == ["Title", LONG.strip(), "Short.", *[f"Source number {i}" for i in range(5)], "The end"]


def test_short_lines_around_a_text():
    page = f"""<div>Log in</div><h1>Title</h1><h2>Subtitle</h2><p>{LONG}</p><h2>Part</h2><p>{LONG}</p><p>So it ended.</p>
    <div>\u00a9 2020 The makers of this page.</div><div>All rights reserved</div>"""
    assert main_text(page).split("\n") == ["Title", "Subtitle", LONG.strip(), "Part", LONG.strip(), "So it ended."]


def test_odd_pages(spark):
    pages = [(1, None, "x"), (2, "", "x"), (3, "plain text < 3", "x"), (4, "<p>" * 20_000 + "deep", "x"),
             (5, "<script>never closed <p>a", "x"), (6, "<p>" + "word " * 200_000, "x"), (6, "<p>a", "x")]
    out = extract_main_text(spark.createDataFrame(pages, "page_id long, html string, text string")).collect()
    assert [r["text"][:20].strip() for r in out] == [
        "", "", "plain text < 3", "deep", "", "word word word word", "a"]
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
