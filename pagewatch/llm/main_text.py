"""Extract the main text of web pages as a maximum-scoring token run.

A page is read as a run of tokens. Words score positive and tags negative; the
contiguous run with the highest sum is the content region, found in one linear
scan. Tag weights come from labelled pages, those whose markup names its
article: a tag costs the more, the more often it stands outside the article,
hidden elements included, so that the links and list items of labelled menus
teach what a menu without a telling name looks like. Where a page names its
article, words outside it score negative too, unless they are most of the page.
Words inside elements that never belong to the text (menus, headers, footers,
sidebars, notices, adverts, forms, comments, scripts; known by fixed lists of
element and class names) count as markup: they score negative, and they are left
out where they lie within the region.

Defined results: a null or empty page, or one without words, gives an empty
text; an empty table gives an empty result; repeated rows give equal texts; without labelled pages every tag has the
same small weight; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import accumulate
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.llm.text import small_batches

# Elements whose content is never text of the page, and whose content is not markup.
HIDDEN = {"head", "nav", "footer", "aside", "form", "template", "noscript", "svg", "select", "button", "iframe",
          "dialog", "menu", "object"}
RAW = ("script", "style", "textarea", "title")
# Words in a class, id or role that mark an element as no part of the text.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
         "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar",
         "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sidebar", "social",
         "sponsor", "sponsored", "subscribe", "toolbar", "widget", "complementary", "contentinfo", "search"}
COMMENTS = {"comment", "comments", "disqus", "replies"}
# Words that may stand beside a mark and change nothing about it.
PLACES = {"area", "bar", "block", "bottom", "box", "container", "left", "links", "list", "page", "right", "section", "site",
          "slot", "top", "unit", "wrapper"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li",
          "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE = {"article", "main"}

# A tag without its end bracket ends at the next tag, so every piece of a page is read once.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(RAW)})\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?>(?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*))(?:>|(?=<)|\Z)"
    r"|<[!?/][^<>]*>"
    r"|([^<]+|<)", re.S | re.I)
_MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")


def _marks(attributes: str) -> set[str]:
    """The marks that the names of an element consist of: `cookie-notice` and
    `site-footer` do, `social-science` and `header-image` do not."""
    found = set()
    for m in _MARKED.findall(attributes):
        for name in "".join(m).lower().split():
            parts = set(re.findall("[a-z]+", name))
            if parts <= MARKS | PLACES:
                found |= parts & MARKS
    return found


Token = tuple[str, str, bool, bool]


def tokens(html: str) -> list[Token]:
    """The page as (tag, text, hidden, in_article): either a tag's name (`/p`
    for an end tag) or a piece of text is set. An element that only its class, id or
    role would hide stays if it holds most of the words that are left, and the article
    where the page names one; reader comments never do."""
    found: list[tuple[str, str, bool]] = []
    stack: list[tuple[str, int, str]] = []  # open elements: name, first token, what hides them
    spans: list[tuple[int, int, str]] = []
    open_names: Counter = Counter()
    inside = 0

    def close() -> str:
        nonlocal inside
        name, start, why = stack.pop()
        open_names[name] -= 1
        inside -= name in ARTICLE
        if why:
            spans.append((start, len(found), why))
        return name

    for m in _TOKEN.finditer(html):
        closing, name, attributes, text = m[2], m[3], m[4], m[5]
        if text is not None:
            found.append(("", text, inside > 0))
        elif name:
            name = name.lower()
            if closing:
                found.append((f"/{name}", "", inside > 0))
                while open_names[name] and close() != name:
                    pass
                continue
            why = "name" if name in HIDDEN or (name == "header" and not inside) else ""
            if not why and attributes and name not in ("html", "body") and name not in ARTICLE:
                marks = _marks(attributes)
                why = "comments" if marks & COMMENTS else "mark" if marks else ""
            if name not in VOID and not attributes.endswith("/"):
                # A block ends an open paragraph, which often lacks its end tag.
                if name in BLOCKS and stack and stack[-1][0] == "p":
                    close()
                stack.append((name, len(found), why))
                open_names[name] += 1
                inside += name in ARTICLE
            found.append((name, "", inside > 0))
    while stack:
        close()

    def hidden_by(chosen: list[tuple[int, int, str]]) -> list[bool]:
        change = [0] * (len(found) + 1)
        for start, end, _ in chosen:
            change[start] += 1
            change[end] -= 1
        return [n > 0 for n in accumulate(change[:len(found)])]

    surely = [s for s in spans if s[2] != "mark"]
    shown = [0, *accumulate(0 if h else len(t.split()) for (_, t, _), h in zip(found, hidden_by(surely)))]
    named = [0, *accumulate(tag in ARTICLE for tag, _, _ in found)]
    holds_page = lambda start, end: 2 * (shown[end] - shown[start]) > shown[-1] and (
        named[end] > named[start] or not named[-1])
    marked = [s for s in spans if s[2] == "mark" and not holds_page(*s[:2])]
    return [(tag, text, h, i) for (tag, text, i), h in zip(found, hidden_by(surely + marked))]


def count_tags(html: str) -> tuple[Counter, Counter] | None:
    """How often each tag stands inside and outside the article of a labelled
    page; None if the page does not name its article. Hidden elements count
    outside the article, where they are the menus and footers to learn from, but
    not within it."""
    inside, outside, labelled = Counter(), Counter(), False
    for tag, _, hidden, in_article in tokens(html):
        if tag:
            labelled |= tag in ARTICLE
            if not in_article:
                outside[tag] += 1
            elif not hidden:
                inside[tag] += 1
    return (inside, outside) if labelled else None


def weigh(inside: dict[str, int], outside: dict[str, int], least: float = 0.01) -> dict[str, float]:
    """Each tag's weight: minus the logarithm of its share of the tags outside
    the articles over its share inside. `least` is added to both shares, so that
    weights do not grow with the number of pages."""
    n_in, n_out = max(1, sum(inside.values())), max(1, sum(outside.values()))
    return {t: -max(0.01, log((outside.get(t, 0) / n_out + least) / (inside.get(t, 0) / n_in + least)))
            for t in inside.keys() | outside.keys()}


def tag_weights(pages: DataFrame, sample: int = 2000) -> dict[str, float]:
    """Learn each tag's weight from about `sample` labelled pages: those with the
    lowest hashes. Only hashes are sorted; the pages are read where they lie."""
    small_batches(pages.sparkSession)
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")) \
        .select("html", F.xxhash64("page_id", "html").alias("order"))
    highest = labelled.select("order").distinct().orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    rows = labelled.where(F.col("order") <= F.lit(highest)).select("html")

    def run(batches):
        inside, outside = Counter(), Counter()
        for b in batches:
            for html in b.column("html").to_pylist():
                if counted := count_tags(html):
                    inside += counted[0]
                    outside += counted[1]
        names = sorted(inside | outside)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()),
                                          pa.array([outside[n] for n in names], pa.int64())], ["tag", "i", "o"])

    counts = rows.mapInArrow(run, "tag string, i long, o long").groupBy("tag") \
        .agg(F.sum("i").alias("i"), F.sum("o").alias("o")).orderBy(F.desc(F.col("i") + F.col("o"))).limit(1000)
    found = counts.collect()
    return weigh({r["tag"]: r["i"] for r in found}, {r["tag"]: r["o"] for r in found})


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum; (0, 0) if no
    score is positive."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, s in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += s
        if total > best:
            best, region = total, (start, i + 1)
    return region


def _score(token: Token, words: int, weights: dict[str, float], unknown: float, outside: float) -> float:
    """Within a named article markup costs next to nothing, so that an advert or
    a list in its middle does not cut it; `outside` is what a word beyond it scores."""
    tag, _, hidden, in_article = token
    if in_article and (tag or hidden):
        return -1e-6
    if hidden:
        return -0.1
    return weights.get(tag, unknown) if tag else words if in_article else outside * words


def extract(html: str | None, weights: dict[str, float], unknown: float = -0.05) -> str:
    """The main text: blocks in page order, joined by empty lines."""
    page = tokens(html or "")
    words = [len(t.split()) for _, t, _, _ in page]
    shown = sum(n for n, (_, _, hidden, _) in zip(words, page) if not hidden)
    named = sum(n for n, (_, _, hidden, in_article) in zip(words, page) if in_article and not hidden)
    outside = -0.1 if 2 * named >= shown and named else 1.0
    start, end = best_run([_score(token, n, weights, unknown, outside) for token, n in zip(page, words)])
    blocks, block = [], []
    for tag, text, hidden, _ in page[start:end]:
        if tag:
            if tag.lstrip("/") in BLOCKS:
                blocks.append(block)
                block = []
            elif tag == "br":
                block.append(" ")
        elif not hidden:
            block.append(text)
    joined = (_SPACE.sub(" ", unescape("".join(b))).strip() for b in [*blocks, block])
    return "\n\n".join(b for b in joined if b)


def main_texts(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """page_id, url, `text` and `n_chars` of every page."""
    small_batches(pages.sparkSession)
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))

    def run(batches):
        for b in batches:
            texts = pa.array([extract(h.as_py(), weights) for h in b.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("url"), texts], ["page_id", "url", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string") \
        .withColumn("n_chars", F.length("text").cast("long"))
