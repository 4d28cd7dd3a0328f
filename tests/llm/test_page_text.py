"""Main text of pages with and without elements that mark it.  All pages are made up and none is in the training table."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from shelfcast.llm import html_text

LONG = "The ferry leaves the old harbour at nine and reaches the island two hours later, if wind and tide allow it."
MORE = "Most visitors walk up to the lighthouse first, since the path is shaded in the morning and the view is clear until noon."
LAST = "Those who miss the last boat can sleep in the pilots' house, which keeps four plain rooms and a stove for them."
MENU = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in ("Home", "Travel", "Food", "Contact"))
ARTICLE = f"<article><h1>The island</h1><p>{LONG}</p><p>Yes.</p></article>"
IN_ARTICLE = ["The island", LONG, "Yes."]

PAGES = {
    "a form around the whole page": (f"<form id='aspnetForm'><ul>{MENU}</ul>{ARTICLE}</form>", IN_ARTICLE),
    "a form around a page without an article": (f"<form><div><h2>Boats</h2><p>{LONG}</p><p>{MORE}</p></div></form>", ["Boats", LONG, MORE]),
    "names that deny side matter": (f"<div class='layout no-sidebar'><div class='page has-header'>{ARTICLE}</div></div>", IN_ARTICLE),
    "a layout named after the sidebar": (f"<div class='content-sidebar-wrap'><main><p>{LONG}</p></main><div class='sidebar'>{MORE}</div></div>", [LONG]),
    "sections about shares and social matters": (
        f"<article><div class='social-history'><p>{LONG}</p></div><div class='share-prices'><p>{MORE}</p></div><div class='share-buttons'>Send</div></article>",
        [LONG, MORE],
    ),
    "comments that are articles": (f"{ARTICLE}<ol class='comment-list'><li><article class='comment-body'><p>{MORE}</p></article></ol>", IN_ARTICLE),
    "an article's own header": (f"<article><div class='entry-header'><h1>The island</h1></div><p>{LONG}</p></article>", ["The island", LONG]),
    "text beside an article": (f"<div>{MORE}</div>{ARTICLE}<div>{LAST}</div>", IN_ARTICLE),
    "a menu and one paragraph": (f"<ul>{MENU}</ul><p>{LONG} {MORE}</p>", [f"{LONG} {MORE}"]),
    "a last paragraph": (f"<ul>{MENU}</ul><h1>The island</h1><p>{LONG}</p><p>{MORE}</p><p>{LAST}</p>", ["The island", LONG, MORE, LAST]),
    "a table for layout": (
        f"<table><tr><td>{MENU.replace('li>', 'p>')}</td><td><b>The island</b><p>{LONG}</p><p>See <a href='/x'>the timetable</a> before you set out, as it changes with "
        f"the season and on feast days.</p></td></tr></table><p>Copyright by the harbour office</p>",
        ["The island", LONG, "See the timetable before you set out, as it changes with the season and on feast days."],
    ),
    "a long list of links": (
        f"<p>{LONG}</p><p>" + " ".join(f"<a href='/{i}'>Another story about boats {i}</a>" for i in range(8)) + f"</p><p>{MORE}</p>", [LONG, MORE],
    ),
    "only links": (f"<ul>{MENU}</ul>", []),
    "a search form": (f"<form><label>Search all the pages</label><input></form><p>{LONG}</p>", [LONG]),
}


@pytest.mark.parametrize("page, wanted", PAGES.values(), ids=PAGES)
def test_main_text(page, wanted):
    assert html_text.main_text(f"<html><body>{page}</body></html>", html_text.trained_tree()).split("\n") == (wanted or [""])


def test_marks_decide_where_a_page_has_them():
    tree = html_text.trained_tree()
    words, density = (1, 3, 8, 12, 20, 35, 70, 400), (0.0, 0.2, 0.5, 1.0)
    for around in itertools.product(words, density, (0, *words), (0.0, 1.0), (0, *words), (0.0, 1.0)):
        judged = {marks: html_text.classify(tree, np.array([*around, *marks])) for marks in ((0, 1), (1, 1), (1, 0), (1, -1), (0, -1))}
        assert judged == {(0, 1): 1, (1, 1): 0, (1, 0): 0, (1, -1): 0, (0, -1): 0}, around


def test_densities_and_word_counts_decide_elsewhere():
    tree = html_text.trained_tree()
    judge = lambda *row: html_text.classify(tree, np.array([*row, 0, 0]))
    for words in (18, 30, 80, 500):
        assert judge(words, 0.0, 5, 1.0, 5, 1.0) and judge(words, 0.1, 0, 0.0, 0, 0.0) and not judge(words, 0.9, 60, 0.0, 60, 0.0)
