"""Main text of made-up pages."""

from matchlake.llm.main_text import extract_main_text, main_text

PROSE = "It was the best of times and it was the worst of times, for all of the people in the town."


def test_parts_around_the_article_go():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><!-- <p>{PROSE}</p> -->
    <div class="cookie-notice">{PROSE}</div><article><h1>Title</h1><p><b>One &amp; two<br>{PROSE}
    <p>Short.</p><form><input>Name</form><ul><li><a href=x>{PROSE}</a></li></ul><p>H<sub>2</sub>O&nbsp;&lt;b&gt;</p>
    <section id="comments"><p>{PROSE}</p></section><p>End</article><aside>{PROSE}</aside><footer>&copy; {PROSE}</footer>"""
    assert main_text(page) == f"Title One & two {PROSE} Short. H2O <b> End"


def test_pages_without_an_article_element():
    page = f"<div id=menu>{PROSE}</div><div><h2>Head</h2><p>{PROSE}</p><p>Next</p></div><div class=footer>Imprint</div>"
    assert main_text(page) == f"Head {PROSE} Next"
    assert main_text(f"<div><a href=1>One</a> <a href=2>Two</a></div><p>{PROSE}") == PROSE


def test_articles_beside_the_main_text():
    text = f"<div class=entry-content><h2>Head</h2><p>{PROSE}</p><p>{PROSE}</p><p>End</p></div>"
    kept = f"Head {PROSE} {PROSE} End"
    assert main_text(f'{text}<article class="comment-body"><p>{PROSE}</p><p>Me too</p></article>') == kept
    assert main_text(f"{text}<aside><article>{PROSE}</article></aside>") == kept
    teasers = "<article><a href=1>One more story</a></article>" * 3
    assert main_text(text + teasers) == kept
    assert main_text(f"<article><h2>Head</h2><p>{PROSE}</p></article>{teasers}<article>Next</article>") == f"Head {PROSE}"
    assert kept in main_text(f"{text}<article><p>{PROSE}</p></article>")


def test_wrappers_named_after_what_they_hold():
    side = f"<div class=sidebar><p>{PROSE}</p></div>"
    notice = f"<div class=gdpr>{PROSE}</div>"
    text = f"<p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p>"
    kept = " ".join([PROSE] * 3)
    for name in ("content-sidebar-wrap", "site has-sidebar"):
        for tag in ("article", "main", "div"):
            page = f"<div class='{name}'><{tag}>{text}</{tag}>{side}<div id=comments><p>{PROSE}</p></div></div>"
            assert main_text(page) == kept
            assert kept in main_text(notice + page)
    assert main_text(f"<main class=has-sidebar>{text}{side}</main>") == kept
    assert main_text(f"<div class=comments-open><h1>Title</h1>{text}{side}</div>") == f"Title {kept}"
    assert main_text(f"<article><p>Short.</p></article>{side}") == "Short."
    assert main_text(f"<div class=cookie-notice><p>{PROSE}</p></div>") == ""
    assert main_text(f"<div><p>{PROSE}</p></div><div id=comments>{text}</div>") == PROSE


def test_paragraphs_and_items_end_where_the_next_starts():
    assert main_text(f"<article><p class=notice>{PROSE} Ad<p>{PROSE}<p>End</article>") == f"{PROSE} End"
    assert main_text(f"<article><ul><li class=promo>Ad<ul><li>Ad</ul>Ad<li>{PROSE}</ul></article>") == PROSE
    assert main_text(f"<div><p class=notice>Ad<div>{PROSE}</div></div>") == PROSE


def test_languages_without_known_stop_words():
    notice = f"<div><p>{PROSE}</p></div>"
    for text in ("Это было лучшее из всех времён, это было худшее из всех времён, и весь город знал об этом." * 3,
                 "これは最良の時代であり、最悪の時代でもあった。" * 20,
                 "Era il migliore dei tempi, era il peggiore dei tempi, e tutti nella città lo sapevano bene." * 4):
        body = f"<h1>!</h1><p>{text}</p><p>{text}</p><p>Fin</p>"
        kept = f"! {text} {text} Fin"
        assert main_text(f"<ul><li><a href=/>{text}</a></ul><div>{body}</div><div class=footer>{text}</div>") == kept
        assert main_text(f"<article>{body}</article>") == kept
        assert kept in main_text(f"<div>{body}</div>{notice}")


def test_sections_named_like_parts_of_a_layout():
    for name in ("overflow-hidden", "social-science", "search-for-life", "related", "menu-of-the-day"):
        page = f"<article><h1>A</h1><p>{PROSE}</p><section class={name}><h2>B</h2><p>{PROSE}</p></section></article>"
        assert main_text(page) == f"A {PROSE} B {PROSE}"
    for name in ("comments", "ad", "cookie-notice", "hidden", "share comments", "visually-hidden"):
        page = f"<article><p>{PROSE}</p><section class='{name}'><h2>B</h2><p>{PROSE}</p></section></article>"
        assert main_text(page) == PROSE
    assert main_text(f"<article><p>{PROSE}</p><div class=social>Share this</div></article>") == PROSE


def test_cut_and_odd_pages():
    assert main_text(f"<article><p>{PROSE}</p><p>And then &am") == f"{PROSE} And then &am"
    assert main_text(f"<article><p>{PROSE}</p><p cla") == PROSE
    assert main_text("<article>tiny</article>") == "tiny"
    assert main_text(f"<article>{PROSE}<script>x") == PROSE
    assert [main_text(x) for x in ("", None, "<p>", "<", "< >", "<nav>x</nav>")][:3] == ["", "", ""]
    assert len(main_text("<article>" + f"<p>{PROSE}</p>" * 3000)) == 3000 * (len(PROSE) + 1) - 1


def test_every_page_has_a_row(spark):
    rows = [(1, "u", f"<article><p>{PROSE}", "x"), (1, "u", None, "x"), (None, None, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, "u", PROSE), (1, "u", ""), (None, None, "")]
    assert extract_main_text(pages.limit(0)).collect() == []
