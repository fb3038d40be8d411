"""Main text of nested page layouts; all pages are made up for these tests."""

from __future__ import annotations

import pytest

from fleetspark.llm import articles

LONG = "A long paragraph, with commas, that says much, and goes on, and on, until it is long enough to win. " * 3


@pytest.mark.parametrize("page, lines", [
    ("<article><h1>Title</h1><div class=content><p>{0}<p>{0}</div></article>", ["Title", LONG, LONG]),
    ("<main><h1>Title</h1><section><h2>One</h2><p>{0}<p>{0}</section><section><h2>Two</h2><pre>x = 1</pre><p>Short.</section>"
     "</main>", ["Title", "One", LONG, LONG, "Two", "x = 1", "Short."]),
    ("<section><h2>One</h2><p>{0}<p>{0}</section><section><h2>Two</h2><p>Short.</section>",
     ["One", LONG, LONG, "Two", "Short."]),
    ("<div id=page><h1>Title</h1><div><p>{0}<p>{0}<p>{0}</div><h2>Next</h2><p>Short.</p><ul><li><a href=x>Link</a></ul><div><p>{0}</div></div>",
     ["Title", LONG, LONG, LONG, "Next", "Short.", LONG]),
])
def test_headings_and_short_blocks_stay(page, lines):
    furniture = "<nav><a href=x>Home</a></nav>{}<footer>Imprint</footer>"
    assert articles.main_text(furniture.format(page.format(LONG))).split("\n") == [t.strip() for t in lines]
