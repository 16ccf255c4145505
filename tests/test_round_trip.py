"""Render then extract gives the original values back, for statement pages, sector
pages and price files. The rendered pages and symbols are made up for the test, in
the untidy forms pages take: unclosed cells, line breaks inside labels, no-break
spaces, padding and entities."""

import datetime as dt
import html
import random

from hypothesis import Phase, given, settings, strategies as st

from finstat.operators import extract as ex
from finstat.operators import prices as pr
from finstat.sources import read_price_csv
from finstat.vocabulary import MONEY_LABELS
from tests.helpers import pages

LABEL_WORDS = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz&<>'.,-/ ", min_size=1, max_size=12)
CELL = st.one_of(st.integers(-10**7, 10**7).map(lambda n: f"${n:,}" if n >= 0 else f"(${-n:,})"),
                 st.sampled_from(["1st", "2nd", "3rd", "4th", "6/30/2013", "12/31/2012", "n/a", "A & B"]))


def clean_label(label: str) -> str:
    return label.strip().replace(".", "")


def render_statement(rows: dict, caption: str, rng: random.Random) -> tuple[str, list]:
    """The page, and the (label, cells) rows a reader should see on it."""
    seen = []
    out = [f"<html><head><title>T</title></head><body><table><tr><td class=\"bubblemiddle\">Quarterly "
           f"<b>Statement</b> ({caption})</td></tr></table>", '<table class="ipos" width="100%">']
    for label, cells in rows.items():
        text = html.escape(label)
        shown = label
        if " " in label.strip() and rng.random() < 0.3:
            head, tail = label.strip().split(" ", 1)
            text = f"{html.escape(head)}<br>{html.escape(tail)}"
            shown = head
        seen.append((shown, [tail.strip()] + cells if shown != label and tail.strip() else cells))
        parts = [f"<tr><td>{' ' * rng.randint(0, 2)}{text}\n</td><td>&nbsp;</td>"]
        for cell in cells:
            close = "</td>" if rng.random() < 0.7 else ""
            parts.append(f"<td align=\"right\">{html.escape(cell)}{close}")
        parts.append("</tr>" if rng.random() < 0.8 else "")
        out.append("".join(parts))
    out.append("</table></body></html>")
    return "\n".join(out), seen


@settings(max_examples=6, deadline=None, phases=[Phase.generate])
@given(st.lists(st.dictionaries(st.one_of(st.sampled_from(MONEY_LABELS), LABEL_WORDS),
                                st.lists(CELL, min_size=1, max_size=5), min_size=1, max_size=8),
                min_size=1, max_size=12),
       st.integers(0, 10**6))
def test_statement_pages_round_trip(spark, documents, seed):
    rng = random.Random(seed)
    rows, expected = [], {}
    for seq, doc in enumerate(documents):
        doc = {k: v for k, v in doc.items() if clean_label(k)}
        caption = rng.choice(["values in 000's", "values in 's", "values in 000000's"])
        body, seen = render_statement(doc, caption, rng)
        rows.append({"seq": seq, "kind": "statement", "stock_symbol": "NASDAQ:T", "duration": 1 + seq % 2,
                     "doc_type": 1, "body": body})
        want = {}
        for label, cells in seen:
            rendered = [c for c in cells if c.strip()]
            key = clean_label(label)
            if rendered and key:
                want.pop(key, None)
                want[key] = rendered
        if want:
            expected[seq] = ({"values in 000's": 1000.0, "values in 's": 1.0, "values in 000000's": 1e6}[caption], want)
    got = {r.seq: (r.mult, r.data) for r in ex.extract_raw_statements(pages(spark, rows)).collect()}
    assert set(got) == set(expected)
    for seq, (mult, want) in expected.items():
        assert got[seq][0] == mult
        data = got[seq][1]
        assert data == want


@settings(max_examples=4, deadline=None, phases=[Phase.generate])
@given(st.lists(st.tuples(st.from_regex(r"(NASDAQ|NYSE):[A-Z]{1,5}", fullmatch=True),
                          st.text(alphabet="ABCdef &<>'.", min_size=1, max_size=15).filter(lambda s: s.strip())),
                min_size=1, max_size=10))
def test_sector_pages_round_trip(spark, companies):
    cells = "".join(f'<tr><td align="right"><a href="/q?q={s.replace(":", "%3A")}">{html.escape(n)}</a>'
                    f'<td><a href="/q?q=X:IGNORED">x</a></tr>' for s, n in companies)
    body = (f"<title>Some - Name - Site</title><div class=\"sfe-section\"><a href=\"/s?catid=us-SEC%3A12\">c</a></div>"
            f"<table id=\"main\">{cells}</table>")
    df = pages(spark, [{"seq": 1, "kind": "sector", "url": "https://h.test/s?catid=us-SEC%3A1", "body": body}])
    got = [(r.pos, r.stock_symbol, r.name, r.sector_catid) for r in ex.extract_companies(df).orderBy("pos").collect()]
    assert got == [(i, s, n.strip(), "SEC:1") for i, (s, n) in enumerate(companies)]
    assert [tuple(r) for r in ex.extract_child_sectors(df).collect()] == [("SEC:1", "SEC:12")]
    assert [tuple(r) for r in ex.extract_sector_names(df).collect()] == [("SEC:1", "Some - Name")]


@settings(max_examples=4, deadline=None, phases=[Phase.generate])
@given(st.lists(st.tuples(st.dates(dt.date(1970, 1, 1), dt.date(2069, 12, 31)),
                          st.integers(0, 10**6), st.integers(0, 10**9)), min_size=1, max_size=30, unique_by=lambda t: t[0]),
       st.sampled_from(["\n", "\r\n"]))
def test_price_files_round_trip(spark, days, newline):
    lines = ["Date,Open,High,Low,Close,Volume"]
    for day, cents, volume in days:
        price = f"{cents / 100:.2f}"
        lines.append(f"{day.day}-{day.strftime('%b')}-{day.strftime('%y')},{price},{price},{price},{price},{volume}")
    body = "\ufeff" + newline.join(lines) + newline
    df = pages(spark, [{"seq": 7, "kind": "prices", "stock_symbol": "NYSE:P", "body": body}])
    good, bad = pr.clean_prices(read_price_csv(df))
    assert bad.count() == 0
    got = sorted((r.date, round(r.close * 100), r.volume) for r in good.collect())
    assert got == sorted((d, c, v) for d, c, v in days)
