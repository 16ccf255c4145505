"""Main text and revisits on untidy input. All pages and captures are made up for the tests."""

import datetime as dt
import time

import pytest

from finstat.llm.html_text import extract_text, main_text
from finstat.llm.revisits import resolve_revisits

LONG = "This paragraph tells at some length what the article is about, and then it goes on for a while."
COMMENTS = "<section class='comments'>" + f"<article><p>{LONG.replace('This', 'A comment')}</p></article>" * 30 + "</section>"
NOTICE = f"<div id=cookie-notice><p>{LONG.replace('This', 'Our cookie')}</p>" + "<p>We value what you like and much more.</p>" * 20 + "</div>"


@pytest.mark.parametrize("page, text", [
    (f"<html><head><meta charset=utf-8><title>T</title><body><p>{LONG}</p>", LONG),
    (f"<head><title>T</title><p>{LONG}</p>", LONG),
    (f"<article><p>{LONG}</p></article>{COMMENTS}", LONG),
    (f"<div><p>{LONG}</p></div>{COMMENTS}{NOTICE}", LONG),
    ("<nav><a href=/>Home</a></nav><p>Closed today.</p><footer>Contact</footer>", "Closed today."),
    (f"<div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><p>It ends.</p><p>Bye.</p></div><div><a href=x>Next</a></div>",
     f"Title\n{LONG}\n{LONG}\nIt ends.\nBye."),
    (f"<form id=aspnet><div><p>{LONG}</p><p>{LONG}</p></div></form>", f"{LONG}\n{LONG}"),
    (f"<div class=sidebar><main><p>{LONG}</p></main></div>", LONG),
    (f"<p>{LONG} <a ", LONG),
    (None, ""), ("", ""), ("<head>", ""), ("<nav>Menu</nav>", ""),
])
def test_articles_stay_whole_and_alone(page, text):
    assert main_text(page) == text


def test_text_column_is_replaced(spark):
    pages = spark.createDataFrame([(1, "<p>New.", "old")], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_text(pages).collect()] == [(1, "<p>New.", "New.")]
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<a ", "<p><b><a href=x>y", "<tr><td>x", "<form><nav>x"])
def test_text_takes_time_in_proportion_to_the_page(piece):
    def seconds(count):
        start = time.process_time()
        main_text(piece * count)
        return time.process_time() - start
    seconds(100)
    assert seconds(12_000) < 10 * max(seconds(3_000), 0.02)


def plain_revisits(rows):
    """For each revisit the latest earlier response of its url, by time and then id."""
    found = []
    for record, url, at, kind, tag in rows:
        if kind != "revisit":
            continue
        place = (at, record is not None, record or 0)
        earlier = [(t, r is not None, r or 0, e) for r, u, t, k, e in rows
                   if k == "response" and u == url and u and t and at and (t, r is not None, r or 0) < place]
        last = max(earlier, default=None)
        outcome = ("missing" if last is None else "unverified" if tag is None or last[3] is None
                   else "resolved" if tag == last[3] else "changed")
        found.append((record, (last[2] or None) if last else None, outcome))
    return sorted(found, key=repr)


def test_every_revisit_gives_one_row(spark):
    """Repeated rows, rows without an id, and several captures at the same time."""
    start = dt.datetime(2013, 5, 1)
    rows = []
    for i in range(1, 160):
        url = [f"http://a.test/{i % 5}", "http://a.test/hot", None][0 if i % 3 else 1 if i % 17 else 2]
        at = start + dt.timedelta(minutes=37 * (i * 7 % 100)) if i % 31 else None
        rows.append((i, url, at, "revisit" if i % 4 else "response", [None, '"x"', '"y"'][i % 8 % 3]))
    rows += rows[10:30] * 2
    rows += [(None, "http://a.test/0", start + dt.timedelta(days=9), "revisit", '"x"')] * 2
    captures = spark.createDataFrame(
        [(r, u, t, k, {} if e is None else {"ETag": e}, "x") for r, u, t, k, e in rows],
        "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, outcome string")
    found = resolve_revisits(captures).select("record_id", "response_id", "outcome").collect()
    assert sorted((tuple(r) for r in found), key=repr) == plain_revisits(rows)
    assert resolve_revisits(captures.limit(0)).count() == 0
