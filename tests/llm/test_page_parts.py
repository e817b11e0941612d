"""Articles keep all of their parts, and broken pages are read in linear time."""

import time

import pytest
from chunkrank.llm.page_text import is_marked, main_text

LONG = "Some words of a long paragraph that belongs to the article. " * 3
TEXT = LONG.strip()


@pytest.mark.parametrize("outer", ["article", "main", "div class='content'", "div class='sidebar'"])
@pytest.mark.parametrize(("part", "lines"), [
    ("<ul><li>Height: 3 m<li>Age: 7</ul>", ["Height: 3 m", "Age: 7"]),
    ("<dl><dt>Height<dd>3 m<dt>Age<dd>7</dl>", ["Height", "3 m", "Age", "7"]),
    ("<table><tr><th>Year<th>Sum<tr><td>1999<td>5</table>", ["Year", "Sum", "1999", "5"]),
    ("<div><p>Yes.</p><p>No.</p></div>", ["Yes.", "No."]),
    ("<ol><li>Smith, A. <a href='/x'>On things</a></ol>", ["Smith, A. On things"]),
    ("<div class='share-price'>It is 3.</div>", ["It is 3."]),
    ("<section id='related-work'><h2>Others</h2></section>", ["Others"]),
    ("<p>one <img src=x> two<script>x</script> <svg><g><text>z</text></g></svg> three</p>", ["one two three"]),
])
def test_weak_parts_stay_in_the_article(outer, part, lines):
    page = f"<nav><a>Home</a></nav><{outer}><p>{LONG}</p>{part}<p>{LONG}</p>{part}</{outer.split()[0]}><footer>{LONG}</footer>"
    assert main_text(page) == "\n".join([TEXT, *lines, TEXT, *lines])


@pytest.mark.parametrize("part", ["<p class='ad'>Buy this now", "<div class='cookie-notice'><p>We use cookies</div>", "<form><label>Name</label></form>",
                                  f"<div id='comments'><article><p>{LONG}</article></div>", "<span class='share'>Tell others</span>"])
def test_what_is_no_text_goes_and_what_follows_stays(part):
    assert main_text(f"<article><p>{LONG}</p>{part}<p>{LONG}<p>End.</article>") == f"{TEXT}\n{TEXT}\nEnd."


def test_names_are_marks_only_with_words_of_layout():
    assert all(map(is_marked, ["ad", "ad-300x250", "post site-header nav", "related_posts", "comment-12"]))
    assert not any(map(is_marked, ["", "header", "share-price", "related-work", "search-algorithms", "has-sidebar", "shadow"]))


@pytest.mark.parametrize("broken", ["<p>x</div>", "<div><p>x", "<li><b>x", "<span class=ad><div>a</div>"])
def test_broken_pages_of_a_megabyte_take_seconds(broken):
    start = time.monotonic()
    main_text(broken * (1_000_000 // len(broken)))
    assert time.monotonic() - start < 30
