"""Tests for HTML parsing and URL resolution, using synthetic and often deliberately malformed markup."""

import random
import time

import pytest

from jobloom.operators.markup import HtmlDocument, resolve_url


@pytest.mark.parametrize(
    ("html", "selector", "texts"),
    [
        ("<ul><li>a<LI>b<ul><li>c</ul>d<li><p>e</ul>f", "li", ["a", "b c d", "c", "e"]),
        ("<li><div>a<li>b", "li", ["a", "b"]),
        ("<p>a<p>b<div>c</div>d</p>", "p", ["a", "b", ""]),
        ("<dl><dt>a<dd>b<dt>c</dl>", "dt", ["a", "c"]),
        ("<h2>a<h3>b</h2>c", "h3", ["b"]),
        ("<a>a<a>b", "a", ["a", "b"]),
        ("<table><TR><TD><p>a<TD>b<TR><TD>c</table>d", "tr", ["a b", "c"]),
        (
            "<table><td>a<td><table><tr><td>b</table>c<td>d",
            "td",
            ["a", "b c", "b", "d"],
        ),
        ("<table><td>a", "tbody", ["a"]),
        ("<div><tr><td>a</td></tr></div>", "td", []),
        ("<table><tr><th>a<td>b<td>c<td>d</table>", "td:first-child", []),
        ("<table><tr><th>a<td>b<td>c<td>d</table>", "td:nth-child(3)", ["c"]),
        ("<table><tr><th>a<td>b<td>c<td>d</table>", "td:last-child", ["d"]),
        (
            "<p>a<script>x('</p><p>')</script><style>p{}</style><!-- <p> -->b",
            "p",
            ["a b"],
        ),
        (
            "<p>caf&eacute;&nbsp;&lt;b&gt; 1 <2<br>x<img>y<em>z</em>",
            "p",
            ["café <b> 1 <2 x y z"],
        ),
        ("<p>a</span>b", "p", ["ab"]),
        ("<div/>a", "div", ["a"]),
        (
            "<i class='ad x'>a</i><b class=advert>b</b><b CLASS='ad' class=no>c</b>",
            ".ad",
            ["a", "c"],
        ),
        (
            "<i class='ad x'>a</i><b class=advert>b</b><b class>c</b>",
            "[class*='ad']",
            ["a", "b"],
        ),
        ("<i class='ad'>a</i><b class='ad'>b</b><b class='AD'>c</b>", "b.ad", ["b"]),
        ("<div>" * 3000 + "<b>deep", "b", ["deep"]),
        ("<li>cut off <a href='/jo", "li", ["cut off"]),
        ("<li>a<![junk[ x ]]>b<?php y ?>c", "li", ["a b c"]),
        (
            "<div class=c><svg><title/><path/></svg>Cook</div><div class=c>Driver</div>",
            ".c",
            ["Cook", "Driver"],
        ),
        ("<a href=/job/1><h3>Cook</a></h3> Acme <span>Kampot</span>", "a", ["Cook"]),
        ("<li><a><h3>Cook</a> wanted</h3> Acme<li>b", "li", ["Cook wanted Acme", "b"]),
        ("<textarea class=t>a <b> c</textarea>d", ".t", ["a <b> c"]),
        ("<iframe><p>a</p></iframe><template><p>b</p></template><p>c", "p", ["c"]),
        ("<table><tr><input><td>a<td>b</table>", "td:first-child", ["a"]),
    ],
)
def test_parsing_matches_browser_behavior(html, selector, texts):
    document = HtmlDocument(html)
    assert [document.text(element) for element in document.select(selector)] == texts


def test_attribute_decoding_preserves_query_strings():
    document = HtmlDocument(
        """<a title='x>y' HREF = "?a=1&region=2&amp;b=&#233;">z</a><a href=/job/>"""
    )
    assert [link.attributes["href"] for link in document.select("a")] == [
        "?a=1&region=2&b=é",
        "/job/",
    ]


def test_parser_does_not_raise_on_fuzzed_input():
    rng = random.Random(8)
    fragments = [
        "<",
        "</",
        ">",
        "<!",
        "--",
        "[",
        "=",
        '"',
        " ",
        "&#",
        "9" * 5000,
        *"p li td tr table a script br".split(),
    ]
    for _ in range(3000):
        document = HtmlDocument("".join(rng.choices(fragments, k=30)))
        assert all(
            isinstance(document.text(element), str)
            for element in document.select("td:last-child")
        )


def test_scoped_search_only_matches_descendants():
    document = HtmlDocument("<div>a<div>b</div></div><div>c</div>")
    outer, inner, last = document.select("div")
    assert [document.first("div", element) for element in (outer, inner, last)] == [
        inner,
        None,
        None,
    ]


def test_deep_nesting_takes_linear_time():
    start_time = time.process_time()
    document = HtmlDocument("<span class=c><a href=x>y</a></i></p>" * 40_000)
    cards = document.select(".c")
    assert all(
        document.text(card, 1) == "y" and document.first("a[href]", card)
        for card in cards
    )
    assert len(cards) == 40_000
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("selector", ["", "div p", "div > p", "#id", "td:not(.x)"])
def test_unsupported_selectors_are_rejected(selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        HtmlDocument("").select(selector)


def test_resolve_url_matches_rfc_3986_examples():
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g;x?y#s": "http://a/b/c/g;x?y#s",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "/../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g/../h": "http://a/b/c/h",
        "g?y/../x": "http://a/b/c/g?y/../x",
    }
    assert {href: resolve_url("http://a/b/c/d;p?q", href) for href in cases} == cases


def test_resolve_url_does_not_reencode_or_reject_malformed_urls():
    assert (
        resolve_url("https://a.example", "job/é 1%20?#")
        == "https://a.example/job/é 1%20?#"
    )
    assert resolve_url("https://a.example", "//[broken/x") == "https://[broken/x"
