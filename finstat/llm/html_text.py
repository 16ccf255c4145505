"""Main text of web pages by the distribution of text over lines.

A page becomes lines, one per block element. Text in elements beside the article (menus, forms,
adverts, comments) weighs nothing and ends a run of text. An element of that look is not beside the
article if it encloses it: if it has the page's only marked article, or if it is a form or widget
around most of the text. Comments and notices never do, however long they are.
Sliding windows over the lines sum up text lengths without links; text surges where a
window's sum rises above one threshold and dives where it falls below a lower one, and all
lines between are kept, short ones too. A line that the page itself marks as part of an article, and
that is not mostly links, weighs somewhat more. Lines next to kept ones in the same element belong
to them, so short opening and closing lines stay. Where no text surges, the marked lines are kept, or
else all that are neither links nor beside the article.

Defined results: NULL and empty pages, and pages without such text, give an empty text; very
long pages are read whole; repeated rows give the same text each. An input column named as the
result is replaced.
"""

from __future__ import annotations

from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finstat.llm.common import read_table
from finstat.operators.pages import without_unfinished_tag

WINDOW = 3
SURGE = 80
DIVE = 30
# A marked line alone keeps text from diving.
MARKED = DIVE
# Text in a marked article counts so many times when regions of a page are compared.
MARKED_SHARE = 4

# Elements without text of their own page, that are never part of an article's text.
UNREAD = {"script", "style", "noscript", "template", "svg", "math", "head", "title", "iframe", "object", "canvas",
          "audio", "video"}
# Elements beside an article. All but forms hold it only where it is marked.
BESIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
# Inline elements: they do not start a new line.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words in class, id and role values of elements beside an article.
BESIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header menu modal nav navbar navigation newsletter notice pagination popup promo related respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo".split())
# Those of them that tell what an element is for, not where it stands: it never encloses an article.
PURPOSE_WORDS = BESIDE_WORDS - set("breadcrumb breadcrumbs complementary contentinfo footer header menu nav navbar "
                                   "navigation pagination sidebar toolbar widget".split())
# Elements that may stand in a page's head; any other one ends it.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noscript", "script", "style", "template", "title"}
# Blocks of text, whose neighbours in the same element belong together.
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "ul", "ol", "li", "dl", "dt", "dd", "figure",
               "figcaption", "hr", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"}
# Words that leave the meaning of such a name as it is; "has-sidebar" or "no-comments" tell of something else.
NEUTRAL_WORDS = set(
    "area article articles bar blog body bottom box button buttons block container content desktop entries entry fixed "
    "form global group icons inner item items label layer leaderboard left link links list main mobile outer page panel "
    "post posts primary recent right secondary section site slot sticky text thread title top unit user wrap "
    "wrapper".split())
# Start tags that end an open element whose end tag was left out: the kinds of element that they end, and the kinds
# around them beyond which they end nothing.
ENDS = {"li": (("li",), ("ul", "ol", "menu")), "option": (("option",), ("select",)),
        **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
        **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))), "tr": (("tr", "caption"), ("table",)),
        **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "tr", "caption"), ("table",)))}
# Start tags that end an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dd", "div", "dl", "dt",
                  "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
                  "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "table", "ul"}


def names_beside(names: str) -> bool:
    """Whether one of the names, taken whole, is that of an element beside an article."""
    for name in names.lower().split():
        words = name.replace("_", "-").split("-")
        if not BESIDE_WORDS.isdisjoint(words) and all(
                w in BESIDE_WORDS or w in NEUTRAL_WORDS or w.isdigit() or not w for w in words):
            return True
    return False


class PageLines(HTMLParser):
    """Lines of a page: text, its length without links, the region it lies in, whether in a
    marked article, and the element that holds its block. Region 0 is the page; each element that looks like one beside the article is
    a region of its own, until ``beside`` compares what they hold."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool, int]] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.open: list[tuple[str, int]] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks = [-1]
        self.holders, self.holders_seen = [0], 0
        self.unread = self.region = self.article = self.links = 0
        # Of each region: the one around it, the marked articles around it, whether it can enclose the article, the
        # weight of its text outside marked articles of its own, and the text it holds by that weight.
        self.around, self.articles, self.encloses, self.plain, self.held = [0], [0], [True], [1], [0]

    def end_line(self):
        text = " ".join("".join(self.pieces).split())
        if text:
            length, region = len(text) - self.linked, self.region
            self.held[region] += length * (MARKED_SHARE if self.article > self.articles[region] else self.plain[region])
            self.lines.append((text, max(length, 1), region, self.article > 0, self.holders[-1]))
        self.pieces, self.linked = [], 0

    def beside(self) -> list[bool]:
        """For each region, whether it lies beside the article: all do except the one of those that
        can enclose it that holds most text, and those around it."""
        beside = [True] * len(self.held)
        held = [text * encloses for text, encloses in zip(self.held, self.encloses)]
        region = held.index(max(held))
        while region:
            beside[region] = False
            region = self.around[region]
        beside[0] = False
        return beside

    def _count(self, tag: str, by: int):
        self.unread += by * (tag in UNREAD)
        self.article += by * (tag in ("article", "main"))
        self.links += by * (tag == "a")

    def _last(self, tags) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def _close(self, depth: int):
        """End all elements from ``depth`` on."""
        if any(region for _, region in self.open[depth:]):
            self.end_line()
        while len(self.open) > depth:
            tag, region = self.open.pop()
            if not tag:
                continue
            if region:
                self.region = self.around[region]
            self.places[tag].pop()
            if tag not in INLINE:
                self.blocks.pop()
                if tag not in TEXT_BLOCKS:
                    self.holders.pop()
            self._count(tag, -1)

    def _close_omitted(self, kinds, around):
        fence = self._last(around)
        depth = min((i for kind in kinds for i in self.places[kind][-1:] if i > fence), default=None)
        if depth is not None:
            self._close(depth)

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "wbr"):
            self.pieces.append(" " if tag == "br" else "")
            return
        if self.places["head"] and tag not in IN_HEAD:
            self._close(self.places["head"][-1])
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        in_article_head = tag == "header" and self.article > 0
        beside = (tag in BESIDE and not in_article_head) or bool(
            names and tag not in ("html", "body", "article", "main") and names_beside(names))
        if tag not in INLINE or beside:
            self.end_line()
        if tag in ENDS_PARAGRAPH:
            self._close_omitted(("p",), ("table", "button"))
        if tag in ENDS:
            self._close_omitted(*ENDS[tag])
        if tag in VOID:
            return
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
            if tag not in TEXT_BLOCKS:
                self.holders_seen += 1
                self.holders.append(self.holders_seen)
        if beside:
            words = BESIDE_WORDS.intersection(names.lower().replace("_", " ").replace("-", " ").split())
            self.encloses.append(self.encloses[self.region] and PURPOSE_WORDS.isdisjoint(words))
            self.around.append(self.region)
            self.articles.append(self.article)
            self.plain.append(int(tag == "form" or (tag not in BESIDE and words == {"widget"})))
            self.held.append(0)
            self.region = len(self.held) - 1
        self.open.append((tag, self.region if beside else 0))
        self._count(tag, 1)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        if not self.places[tag]:
            return
        depth = self.places[tag][-1]
        if tag not in INLINE or self.blocks[-1] < depth or self.open[depth][1]:
            self._close(depth)
            return
        # An inline element that ends inside a later block leaves the block open.
        self._count(tag, -1)
        self.places[tag].pop()
        self.open[depth] = ("", 0)

    def parse_marked_section(self, i, report=1):
        """``<![`` starts a comment that ends at the next ``>``, whatever follows."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        if not self.unread:
            self.pieces.append(data)
            self.linked += len(data) * (self.links > 0)


def page_lines(page: str | None) -> list[tuple[str, int, bool, bool, int]]:
    """Lines of a page: text, its length without links, whether it lies beside the article,
    whether in a marked one, and the element that holds its block."""
    reader = PageLines()
    reader.feed(without_unfinished_tag(page or ""))
    reader.close()
    reader.end_line()
    beside = reader.beside()
    return [(text, length, beside[region], article, holder) for text, length, region, article, holder in reader.lines]


def kept_lines(weights: list[int]) -> list[bool]:
    """Lines between each surge and the next dive. A weight of 0 is a line beside the article,
    where a window ends."""
    ahead = [0] * len(weights)
    for i, weight in enumerate(weights):
        for j in range(i, min(i + WINDOW, len(weights))):
            if not weights[j]:
                break
            ahead[i] += weights[j]
    kept, inside = [], False
    for i, weight in enumerate(weights):
        if not weight:
            inside = False
        elif inside:
            behind = weights[i - 1] + weight
            inside = ahead[i] >= DIVE or behind >= SURGE
        else:
            inside = ahead[i] >= SURGE and weight * WINDOW >= DIVE
        kept.append(inside)
    return kept


def main_text(page: str | None) -> str:
    """The article's blocks, one per line."""
    lines = page_lines(page)
    free = [not beside and 2 * length > len(text) for text, length, beside, _, _ in lines]
    kept = kept_lines([0 if beside else length + MARKED * (article and is_free)
                       for (_, length, beside, article, _), is_free in zip(lines, free)])
    if not any(kept):
        kept = [article and not beside for _, _, beside, article, _ in lines]
    if not any(kept):
        kept = free
    for order in (range(1, len(lines)), range(len(lines) - 2, -1, -1)):
        for i in order:
            before = i - order.step
            kept[i] = kept[i] or (free[i] and kept[before] and lines[before][4] == lines[i][4])
    return "\n".join(line[0] for line, keep in zip(lines, kept) if keep)


def extract_text(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``column``."""

    @F.pandas_udf("string")
    def article(values: pd.Series) -> pd.Series:
        return values.map(main_text, na_action=None)

    return pages.withColumn(column, article(html))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
