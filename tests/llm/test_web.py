"""Address rules and aliases, and article text, on pages made up for these tests."""

from __future__ import annotations

from shoplens.llm import html_text, url_filter

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
         ("block", "com", "/de/")]


def test_verdicts_follow_rules_then_aliases(spark):
    canonical = '<link href="%s" rel=canonical>'
    pages = [
        (1, "http://a.Example.ORG/es/x?q#f", None, "example.org/es/", "block"),
        (2, "http://example.org/en/12", "", "example.org/en/1", "block"),
        (3, "https://b.org/", "", "org/", "allow"),
        (4, "https://notorg/", "", None, "allow"),
        (5, "x.com/de/", "", None, "allow"),
        (6, None, None, None, "allow"),
        (7, "http://s.com/de/1", "", "com/de/", "block"),
        (8, "http://mirror.net/1", canonical % "http://s.com/de/1", None, "block"),
        (9, "http://www.mirror.net/1/?utm_source=x#top", "", None, "block"),
        (10, "http://both.net/1", canonical % "http://s.com/de/1x" + '<meta http-equiv="refresh" content="0; url=http://s.com/fr/1x">', None, "allow"),
        (11, "http://h.com?x/fr/", "", None, "allow"),
        (11, "http://h.com?x/fr/", "", None, "allow"),
        (12, "http://s.com/de/1://y", "", "com/de/", "block"),
    ]
    frame = spark.createDataFrame([(i, url, html, "clash", "clash") for i, url, html, _, _ in pages],
                                  "page_id long, url string, html string, host string, rule string")
    result = url_filter.judge(frame, url_filter.rule_table(spark, RULES))
    found = sorted((r.page_id, r.rule or "", r.verdict) for r in result.collect())
    assert found == sorted((i, rule or "", verdict) for i, _, _, rule, verdict in pages)
    parts = {r.page_id: (r.host, r.path) for r in result.collect()}
    assert parts[1] == ("a.example.org", "/es/x") and parts[5] == parts[6] == ("", "") and parts[11] == ("h.com", "")
    assert url_filter.judge(frame.limit(0), url_filter.rule_table(spark, RULES)).count() == 0
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav>
<div class="cookie-notice"><div>We use cookies on this site and would like you to accept each of them now.</div></div>
<div class="layout"><article class="post"><header><h1>A  title &amp; more</h1></header><p>First <b>bold</b> part<br>goes on
over lines.<p>Short.<script>x()</script><div class=ad>Buy this now, it is the very best thing that you could buy.</div>
<p>Last part with enough text to count as content &lt;here&gt;.</p>
<section id="comments"><p>A reader comment that is long enough to look like a part of the article itself.</p></section></article>
<aside>Other stories that you may like, with many words in them.</aside></div>
<form><label>Mail</label><button>Send</button></form><footer>&copy; Someone, with a rather long line of legal text in it.</footer></body></html>"""


def test_article_text_without_the_page_around_it():
    assert html_text.main_text(PAGE) == ("A title & more\nFirst bold part goes on over lines.\nShort.\n"
                                         "Last part with enough text to count as content <here>.")


LONG = "<p>" + "Enough words to count as the text of an article. " * 8 + "</p>"


def test_title_and_short_sections_stay():
    text = LONG[3:-5]
    assert html_text.main_text(f'<body><nav>Home</nav><article><h1>Title</h1><div class="entry">{LONG}{LONG}</div></article></body>') == f"Title\n{text}\n{text}"
    assert html_text.main_text(f"<body><nav>Home</nav><main><section>{LONG}{LONG}</section><section><p>The end.</p></section></main></body>") == f"{text}\n{text}\nThe end."
    page = f'<body><div class="menu">Home</div><div><h1>Title</h1><div>{LONG}{LONG}</div><div>The end.</div></div><footer>Legal</footer></body>'
    assert html_text.main_text(page) == f"Title\n{text}\n{text}\nThe end."


def test_marks_of_the_layout_do_not_hide_the_article():
    text = LONG[3:-5]
    for start, end in (('<div class="layout no-sidebar">', "</div>"), ('<div class="content has-sidebar">', "</div>"), ("<form>", "</form>"),
                       ('<div class="post comments-open">', "</div>"), ('<div class="widget">', "</div>")):
        for inner in (LONG, f"<article>{LONG}</article>"):
            page = f'<body>{start}{inner}<div class="site-footer">Legal</div><form>Mail</form>{end}</body>'
            assert html_text.main_text(page) == text, page
    comments = f'<div id="comments"><article class="comment">{LONG[:150]}</article><article class="comment">{LONG[:150]}</article></div>'
    assert html_text.main_text(f"<body><article>{LONG}</article>{comments}</body>") == text
    assert html_text.main_text(f'<body><article>{LONG}<section id="comments">{LONG * 9}</section></article></body>') == text
    assert html_text.main_text(f'<body><div class="ad">{LONG}</div><article><p>Short.</p></article></body>') == "Short."


def test_odd_pages(spark):
    long = "<p>" + "word " * 50_000 + "</p>"
    pages = [None, "", "plain text", "<p>one<p>two", "<div><p>x</div></div></p>y", long, "<nav>only</nav>", "<p>a<!-- c -->b</p>"]
    frame = spark.createDataFrame([(i, h, "clash", "clash") for i, h in enumerate(pages)], "page_id long, html string, text string, n_chars string")
    rows = sorted(html_text.extract(frame).collect())
    assert [r.text for r in rows] == ["", "", "plain text", "one\ntwo", "x\ny", ("word " * 50_000).strip(), "", "ab"]
    assert [r.n_chars for r in rows] == [len(r.text) for r in rows]
    assert html_text.extract(frame.limit(0)).count() == 0


def test_links_in_comments_and_relative_links(spark):
    canonical, rules = '<link rel="canonical" href="%s">', url_filter.rule_table(spark, RULES)
    pages = [("http://a.net/1", "<!-- " + canonical % "http://s.com/de/1" + " -->", "allow"), ("http://b.net/1", "<!-- " + canonical % "http://s.com/de/1", "allow"),
             ("http://c.net/1", "<!-- x -->" + canonical % "//s.com/de/1", "block"), ("http://s.com/x/y?q", canonical % "/de/1", "block"),
             ("http://s.com/de2/z", canonical % "../de/2", "block"), ("http://s.com", canonical % "de/3", "block"), ("http://s.com/k/", canonical % "./de/4", "allow"),
             ("http://s.com/p", canonical % "#/de/1", "allow"), ("http://s.com/q", canonical % "mailto:a@s.com/de/", "allow"), ("http://s.com/r", canonical % "?/de/1", "allow")]
    frame = spark.createDataFrame([p[:2] for p in pages], "url string, html string")
    assert {r.url: r.verdict for r in url_filter.judge(frame, rules).collect()} == {url: verdict for url, _, verdict in pages}


def test_names_with_more_parts_are_marks_too():
    text = LONG[3:-5]
    for name in ("ad-slot", "adsbygoogle", "post-comments", "user-comment", "reader-comments", "newsletter-signup", "cookie-consent"):
        page = f'<body><article>{LONG}<div class="{name}"><p>{"Something else that is rather long. " * 4}</p></div>{LONG}</article></body>'
        assert html_text.main_text(page) == f"{text}\n{text}", name
    assert html_text.main_text(f"<!doctype html><title>Not shown</title><p>{text}</p>") == text
