"""Failed fetches and the page reader's work on broken pages. All pages are made up."""

import time

import pytest
from finstat.operators.pages import read_page
from helpers import pages

STATEMENT = "<table class=ipos><tr><td>Sales<td>$1</table>"
CSV = "﻿Date,Open,High,Low,Close,Volume\r\n"


@pytest.mark.parametrize("piece", ["<p><a href=x>y", "<a ", "<tr><td>x", "<table class=ipos>", "<div id=secperf><a>"])
def test_reading_takes_time_in_proportion_to_the_page(piece):
    def seconds(count):
        start = time.process_time()
        read_page(piece * count)
        return time.process_time() - start
    seconds(100)
    assert seconds(16_000) < 10 * max(seconds(4_000), 0.02)


def test_tag_cut_off_by_the_end_is_dropped():
    assert read_page("<title>A - B</title><a href=x>text</a> 1 < 2 <a href=y")["anchors"][0]["text"] == "text"
    assert len(read_page("<a href=x>text</a><a href=y")["anchors"]) == 1
