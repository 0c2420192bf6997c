"""Article text of made-up web pages."""

from pricelens.llm.main_text import extract_main_text, main_text

PAGE = """<!doctype html><html><head><title>Site</title><style>p {color: red}</style></head><body>
<header><a href=/>Home</a></header><nav><ul><li>One<li>Two</ul></nav>
<div class="cookie-notice">We use cookies on this page, and this text is long enough to look like a paragraph of its own.</div>
<article><h1>Tea &amp; cake</h1><p>The first   paragraph has <b>bold</b> words, &eacute;clairs and a
line break, and goes on for a while so that it looks like text.</p><script>var x = "<p>no</p>";</script><p>Short.</p>
<form><input name=q><button>Send</button></form></article>
<section id="comments"><p>A reader says that this was a great article and thanks its author at length.</p></section>
<aside>Related pages</aside><footer>Imprint</footer></body></html>"""
TEXT = "Tea & cake\nThe first paragraph has bold words, éclairs and a line break, and goes on for a while so that it looks like text.\nShort."


def test_article_without_furniture():
    assert main_text(PAGE) == TEXT


def test_plain_containers_are_judged_by_their_text():
    assert main_text(PAGE.replace("<article>", "<div class=story>").replace("</article>", "</div>")) == TEXT


def test_teaser_cards_marked_up_as_articles():
    body = [f"Paragraph {i} of the story tells at some length what happened on that day, who was there and what they said about it." for i in range(8)]
    cards = "".join(f"<article><a href=/{i}><img src=x><h3>Card {i}</h3></a><p><a href=/{i}><i>More</i></a></p></article>" for i in range(6))
    page = f"<body><div class=story>{''.join(f'<p>{p}</p>' for p in body)}</div><div>{cards}</div></body>"
    assert main_text(page) == "\n".join(body)


def test_one_huge_paragraph_does_not_hide_the_others():
    body = ["word " * 4000 + "end", *[f"Paragraph {i} tells at some length what happened on that day." for i in range(600)]]
    assert main_text(f"<article>{''.join(f'<p>{p}</p>' for p in body)}</article>") == "\n".join(body)


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep text" + "</div>" * 3000
    pages = [(1, None, None), (2, "u", ""), (3, "u", "<nav>menu</nav>"), (4, None, "just text"), (5, "u", "<p>never closed &amp"), (5, "u", "<p>never closed &amp"), (None, "u", deep), (7, "u", "<p>" + "long " * 300_000)]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")).collect()}
    assert {i: got[i].text for i in (1, 2, 3, 4, 5, None)} == {1: "", 2: "", 3: "", 4: "just text", 5: "never closed &", None: "deep text"}
    assert got[7].n_chars == len(got[7].text) == 5 * 300_000 - 1


def test_malformed_declarations_are_passed_over():
    body = "A long enough sentence of the article, in one paragraph. " * 3
    for odd in ("<![foo bar]>", "<![ ]>", "<![%x;[", "<!>", "<!x y>", "<![if IE]>", "<![CDATA[x]]>", "<![foo"):
        assert body.strip() in main_text(f"<html><body><article><p>{body}</p>{odd}</article></body></html>")
