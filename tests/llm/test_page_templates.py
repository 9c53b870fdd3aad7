from kinora.llm.page_templates import extracted, main_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
<div id="cookie-notice"><p>We use cookies</p></div><article><h1>A &amp; B</h1><p><b>First   <i>bo</i>ld<br>line.<br>
<p class=lead>Second &eacute;&#33; &lt;b&gt;</p><aside>Aside</aside><form><p>Mail</p></form><ul><li>one<li>two</ul>
<p title="a > b">Th<span class=ad>no</span>ird</p><div class="share-buttons">Share</div><section class='comments'><p>Nice!</p></section>
<span class="advert">Ad</span></article><footer>&copy; site</footer></body></html>"""


def test_only_the_article_stays():
    assert main_text(PAGE) == "A & B\nFirst bold line.\nSecond é! <b>\none\ntwo\nThird"


def test_broken_and_bare_pages():
    assert main_text("") == "" and main_text("plain  text") == "plain text"
    assert main_text("<article><p>cut of</p><p>f &am") == "cut of\nf &am"
    assert main_text("<article><p>cut</p><p") == "cut"
    assert main_text("<div><p>a</p>b<div class='sidebar'>c</div></div>d<script>x") == "a\nb\nd"


def test_names_around_an_article_do_not_hide_it():
    for name in ("content has-sidebar", "page-with-ads", "comments-open", "sidebar"):
        for tag in ("div", "span", "app-page"):
            for article in ("article", "main"):
                html = f"<{tag} class='{name}'>a<{article}><p>Text<p class=ad>no</{article}>b</{tag}>"
                assert main_text(html) == "Text", html
    others = "<div id=comments><article>Nice!</article></div><div class=related-posts><article>More</article></div>"
    assert main_text(f"<div class=has-sidebar><article><p>Text</p>{others}</article>{others}</div>{others}") == "Text"
    assert main_text("<p>Text</p><aside><article>Aside</article></aside><div hidden><main>no</main></div>") == "Text"


LONG = "A paragraph that says more than a notice would " * 4


def page(i, tag, notice="Follow us on the wire"):
    return f"<{tag}><h1>Title {i}</h1><p>{notice}</p><p>Text {i}</p><p>Text of the house</p><p>{LONG}</p></{tag}>"


def test_template_texts_go_and_articles_and_copies_stay(spark):
    rows = [(i, f"http://HOST.a/{i}", page(i, "div", "Follow us on the wire" if i != 5 else "Other"), 1) for i in range(30)]
    rows += [(100 + i, f"http://copies.a/{i}", page(0, "div"), 1) for i in range(15)]
    rows += [(200 + i, f"http://few.a/{i}", page(i, "div"), 1) for i in range(3)]
    rows += [(300, None, None, 1), (301, "http://few.a/", "", 1), (301, "http://few.a/", "", 1)]
    rows += [(400 + i, f"http://articles.a/{i}", page(i, "article"), 1) for i in range(30)]
    rows += [(500 + i, f"http://article-copies.a/{i}", page(0, "article"), 1) for i in range(15)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int").repartition(4)
    found = {r["page_id"]: (r["url"], r["text"], r["n_chars"]) for r in extracted(pages).collect()}
    for page_id, url, html, _ in rows:
        text = main_text(html or "")
        if page_id < 30:
            text = "\n".join(t for t in text.split("\n") if t not in ("Text of the house",))
        assert found[page_id] == (url, text, len(text)), page_id
    assert extracted(pages).count() == len(rows) and extracted(pages.limit(0)).count() == 0
