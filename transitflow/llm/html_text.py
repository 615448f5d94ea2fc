"""Main text of web pages by the distribution of text over lines.

The markup becomes lines, one for each block of text, with blank lines where a
container ends. Text lengths, links aside, are summed over sliding windows of
lines. Where the sums leave zero and surge, the main text begins; where they
dive back, it ends. Elements that say what they are (menus, footers, adverts,
comments, ...) are left out. An article counts as one run of lines, and is
favoured over text beside it unless that is far longer.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from transitflow.llm.tables import read_table
from transitflow.shipping import by_value

WINDOW = 3
# Letters in a window at which text surges; less on pages that have less.
SURGE = 150

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q ruby rb rp rt s samp small span strike strong sub sup time tt u var".split())
LEFT_OUT = set("head script style noscript template iframe object svg canvas audio video nav header footer aside form fieldset button select textarea datalist menu dialog".split())
# Words of class, id and role names that mark text which is not the page's own.
LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer gdpr header menu modal nav navbar navigation newsletter notice popup promo promotion related search share sharing sidebar social "
    "sponsor sponsored subscribe subscription toolbar widget".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Where a comment ends, looked for from its start on.
COMMENT_END = re.compile(r"(?<=<!--)-?>|--!?>")
# The heading that an element opens with, and how far to look for its end.
OPENING, OPENING_CHARS = re.compile(r"\s*<(h[1-6])\b[^>]*>(.*?)</\1", re.I | re.S), 500
# A start tag in the left column ends an open element in the right one.
ENDS = {**dict.fromkeys("address article blockquote div dl fieldset figure h1 h2 h3 h4 h5 h6 hr main ol p pre section table ul footer header nav aside form".split(), {"p"}),
        "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
        "option": {"option"}, "body": {"head"}}
SCOPES = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body"}


class PageLines(HTMLParser):
    """Collects a page's lines as (text, letters outside links, whether in an article)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool]] = []
        self.line: list[str] = []
        self.free = 0
        # Open elements: name, left out, in an article, in a link. What holds for one holds for those inside.
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
        self.count: Counter = Counter()

    def parse_comment(self, i, report=True):
        # The whole page is there, so a comment that doesn't end reaches to its end.
        end = COMMENT_END.search(self.rawdata, i)
        return end.end() if end else len(self.rawdata)

    def parse_html_declaration(self, i):
        """Skips a document type, and whatever else opens with ``<!``: in HTML, a comment up to the next ``>``."""
        if self.rawdata.startswith("<!--", i):
            return self.parse_comment(i)
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def parse_starttag(self, i):
        self.place = i
        return super().parse_starttag(i)

    def marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether the element's names say that it is not the page's own text.

        Names of articles and headings tell their subject, and so does an id made
        from the heading that the element opens with, unless all its words are listed.
        """
        if tag in HEADINGS or tag in ("html", "body", "main", "article"):
            return False
        words = {name: re.findall("[a-z]+", (value or "").lower()) for name, value in attrs if name in ("class", "id", "role")}
        if LEFT_OUT_NAMES & set(words.get("id", ())) and not set(words["id"]) <= LEFT_OUT_NAMES:
            after = self.place + len(self.get_starttag_text())
            heading = OPENING.match(self.rawdata[after : after + OPENING_CHARS])
            if heading and re.findall("[a-z]+", re.sub("<[^>]*>", "", heading[2]).lower()) == words["id"]:
                del words["id"]
        names = {word for value in words.values() for word in value}
        return bool(names & LEFT_OUT_NAMES) and not names & {"has", "with", "no"}

    def end_line(self, gap: bool = False):
        _, _, article, _ = self.open[-1]
        if text := " ".join("".join(self.line).split()):
            self.lines.append((text, self.free, article))
        self.line, self.free = [], 0
        if gap and not article:
            self.lines += [("", 0, False)] * WINDOW

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "br":
                self.line.append(" ")
            elif tag == "hr":
                self.end_line()
            return
        if tag not in INLINE:
            self.end_line(gap=tag in SCOPES)
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in ENDS.get(tag, ()):
                    self.leave(i)
                    break
                if self.open[i][0] in SCOPES:
                    break
        _, out, article, link = self.open[-1]
        out = out or tag in LEFT_OUT or self.marked(tag, attrs) or any(name == "hidden" for name, _ in attrs)
        self.open.append((tag, out, article or (tag in ("article", "main") and not out), link or tag == "a"))
        self.count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash at the end of a start tag means nothing in HTML

    def handle_endtag(self, tag):
        if tag == "p" and not self.count["p"]:
            self.end_line()
        if not self.count[tag]:
            return
        at = next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag)
        if tag in INLINE:
            if all(name in INLINE for name, *_ in self.open[at:]):
                self.leave(at, at + 1)
            return
        self.end_line()
        self.leave(at)
        self.end_line(gap=tag in SCOPES)

    def leave(self, start: int, end: int | None = None):
        self.count.subtract(name for name, *_ in self.open[start:end])
        del self.open[start:end]

    def handle_data(self, data):
        _, out, _, link = self.open[-1]
        if not out:
            self.line.append(data)
            self.free += 0 if link else len(data.strip())


def main_lines(lines: list[tuple[str, int, bool]]) -> list[str]:
    """The lines from the first surge of text to the last dive.

    Articles stay whole, and text beside them needs half their letters to count,
    unless a run beside them has over twice their letters: then all runs are equal.
    """
    runs: list[tuple[int, int, int, int, bool]] = []  # first line, last line + 1, largest window sum, letters, whether in an article
    start = None
    for i in range(len(lines) + 1):
        if i == len(lines) or not any(text for text, _, _ in lines[max(0, i - WINDOW + 1) : i + 1]):
            if start is not None:
                sizes = [free for _, free, _ in lines[start:i]]
                runs.append((start, i, max(sum(sizes[k : k + WINDOW]) for k in range(len(sizes))), sum(sizes), lines[start][2]))
            start = None
        elif start is None and lines[i][0]:
            start = i
    surge = min(SURGE, max((run[2] for run in runs), default=0) / 2)
    held = sum(letters for *_, letters, article in runs if article)
    favoured = any(run[4] for run in runs) and 2 * held >= max((letters for *_, letters, article in runs if not article), default=0)
    main = [run for run in runs if (favoured and run[4]) or (run[2] >= surge and not (favoured and 2 * run[3] < held))]
    if not main:
        return []
    # Short runs between the main ones belong to the text, but not where articles say what does.
    kept = main if favoured else [(main[0][0], main[-1][1])]
    return [text for first, last, *_ in kept for text in without_lulls(lines[first:last])]


def without_lulls(lines: list[tuple[str, int, bool]]) -> list[str]:
    """The lines of a run but for those where its text dives for a whole window and more: lists of links, such as menus."""
    out: list[str] = []
    lull: list[str] = []
    for text, free, _ in [*lines, ("", 1, False)]:
        if text and not free:
            lull.append(text)
        elif free:
            out += lull * (len(lull) < WINDOW)
            out += [text] * bool(text)
            lull = []
    return out


def main_text(html: str) -> str:
    """The main text of one page; empty if it has none."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    return " ".join(main_lines(page.lines))


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html.as_py() or "") for html in pages], pa.string())


def extract_text(html: Column | str) -> Column:
    """The main text of an HTML column: blocks in page order, joined by a space; empty for NULL, empty or text-free pages."""
    return _main_texts(html)


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", extract_text("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


by_value(__name__)
