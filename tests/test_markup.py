"""HTML scanning: stack rules, nesting, entities and link markers.

All pages below are made up for the tests.
"""

from folio.functions.markup import scan_fragments, scan_links


def test_fragments_nested_and_first_container_only():
    html = ('<div><span>a <span>b</span></span><span>c &amp; d</span></div>'
            '<div><span>e</span></div>')
    assert scan_fragments(html) == ["a b", "b", "c & d"]


def test_fragments_unclosed_void_and_stray_tags():
    html = "<body></p><div>x<span>un<b>closed <br> y</span></i> tail <span/></div>"
    assert scan_fragments(html) == ["unclosed  y", ""]


def test_fragments_container_without_close_runs_to_end():
    assert scan_fragments("<div><span>a</span><p><span>b") == ["a", "b"]


def test_fragments_page_without_container():
    assert scan_fragments("<p><span>a</span></p>") == []
    assert scan_fragments(None) == []
    assert scan_fragments("") == []


def test_fragments_other_selectors():
    html = "<nav><a href='x'>one</a><a>two &quot;q&quot;</a></nav><article><h1>T</h1></article>"
    assert scan_fragments(html, "nav", "a") == ["one", 'two "q"']
    assert scan_fragments(html, "article", "h1") == ["T"]


def test_links_marker_is_case_sensitive_and_needs_href():
    html = '<a href="x">read online</a><a href="y">Online</a><a>online</a>'
    assert scan_links(html, "online") == ["x"]


def test_links_match_attributes_keep_repeats_and_decode():
    html = ('<ul><li><a href="books/a-online.html">read</a></li>'
            '<li><a href="books/a-online.html">again</a></li>'
            '<li><a href="q?a=1&amp;b=2" title="online">t</a></li></ul>')
    assert scan_links(html, "online") == ["books/a-online.html", "books/a-online.html", "q?a=1&b=2"]


def test_links_unclosed_anchor_ends_where_parent_closes():
    html = '<li><a href="one">first</li><li><a href="two">online</a></li>'
    assert scan_links(html, "online") == ["two"]
    assert scan_links(html, "") == ["one", "two"]


def test_nested_spans_with_equal_text_close_the_right_one():
    assert scan_fragments("<div><span><span></span>x</span></div>") == ["x", ""]
    assert scan_fragments("<div><span><span>b</span> y</span></div>") == ["b y", "b"]
    assert scan_fragments("<div><span><span>b</span></span><span>c</span></div>") == ["b", "b", "c"]


def test_random_markup_never_raises():
    import random
    pieces = ["<div>", "</div>", "<span>", "</span>", "<span/>", "<br>", "<b>", "</b>", "x", "&amp;", "&",
              "<!-- c -->", "<script>x</span></script>", '<span title="a>b">', "</ span>", "<>", "</>"]
    rnd = random.Random(5)
    for _ in range(3000):
        html = "".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 20)))
        scan_fragments(html)
        scan_links(html.replace("span", "a"), "x")
