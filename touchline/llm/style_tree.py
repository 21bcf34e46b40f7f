"""Main text of web pages, with the help of a style tree for each site.

Pages are cut into blocks of text, and the blocks of one page element form a branch.  Some
branches say what they are: menus, footers, adverts, forms.  A name or a form can also go
around a whole page, so such a branch stays where the rest of the page has less text.
Others show it only across a site.  For that, the pages of a host are merged into one tree of branches, and each branch
gets an importance from two entropies: how much its layout varies from page to page, and
how much its contents do.  A branch that looks and reads the same everywhere is part of the
site's frame and is removed from every page.  In the branches that stay, each block is
judged by how many pages repeat it at the same place, so that a notice beside the
paragraphs of an article goes alone.

Pages that carry the same article count as one page, or else copies would look like a
frame.  Counts are aggregated per block content before they meet, so a host with a third of
all pages is no burden.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import slices

LEAST_PAGES = 4
LEAST_IMPORTANCE = 0.2
DECAY = 0.9
SITE_SHARES = 64

UNSEEN = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "audio", "video"}
IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
FRAME = {"nav", "footer", "aside", "menu", "button", "select", "textarea", "dialog"}
FRAME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
FRAME_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "share", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "widget",
}
READERS_NAMES = {"comment", "comments", "disqus"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that a new block of the listed kind ends when their own end tag is missing.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"},
}


class PageBlocks(HTMLParser):
    """Collects (branch, tag, in_article, doubts, chars, text) of every visible block that is not surely frame.

    ``doubts`` are the elements around the block that may be frame, by number, and ``chars``
    is the length of its text outside links.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, bool, tuple[int, ...], int, str]] = []
        # tag, path, left out, in an article, doubts
        self.open: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
        self.parts: list[str] = []
        self.in_link = False
        self.linked = 0
        self.doubtful = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        tag, path, left_out, in_article, doubts = self.open[-1]
        if text and not left_out:
            chars = max(0, len(text) - self.linked)
            self.blocks.append((path.rpartition("/")[0], tag, in_article, doubts, chars, text))
        self.in_link, self.linked = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.handle_endtag("head")
        if tag in INLINE:
            if tag in ("br", "img", "wbr"):
                self.parts.append(" " if tag == "br" else "")
                return
            if not _frame_names(attrs):
                self.in_link = self.in_link or tag == "a"
                return
        self.end_block()
        if tag in VOID:
            return
        if self.open[-1][0] == "p" or self.open[-1][0] in ENDED_BY and tag in ENDED_BY[self.open[-1][0]]:
            self.open.pop()
        _, path, left_out, in_article, doubts = self.open[-1]
        label = tag
        if attrs:
            given, frame_names = dict(attrs), _frame_names(attrs)
            label = ".".join([tag, *sorted(_names(attrs))])
            content = tag in ("article", "main", "body", "html")
            left_out = (
                left_out or given.get("role") in FRAME_ROLES or "hidden" in given
                or bool(frame_names & READERS_NAMES) and not (content and "comment" not in frame_names)
            )
            named = not content and bool(frame_names - {"header"} if in_article else frame_names)
        else:
            given, named = {}, False
        left_out = left_out or tag in UNSEEN or tag in FRAME or tag == "header" and not in_article
        if named or tag == "form" or given.get("role") == "form":
            self.doubtful += 1
            doubts = (*doubts, self.doubtful)
        self.open.append((tag, f"{path}/{label}", left_out, in_article or tag in ("article", "main"), doubts))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if any(tag == entry[0] for entry in self.open[1:]):
            self.end_block()
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self.handle_endtag("head")
        self.parts.append(data)
        if self.in_link:
            self.linked += len(data)


def _words(name: str) -> list[str]:
    return re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())


def _names(attrs: list[tuple[str, str | None]]) -> set[str]:
    """Lower-case words of an element's classes and id, numbers left out."""
    return set(_words(" ".join(value or "" for name, value in attrs if name in ("class", "id"))))


def _frame_names(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words of those classes and ids that consist of frame names only: not of ``has-sidebar``."""
    given = [_words(one) for name, value in attrs if name in ("class", "id") for one in (value or "").split()]
    return {word for words in given if FRAME_NAMES.issuperset(words) for word in words}


def page_blocks(html: str) -> list[tuple[str, str, str]]:
    """(branch, tag, text) of a page's blocks.

    An element that may be frame stays if it has more text than all that surely stays, as a
    wrapper of the whole page has.  An advert beside a short article has no article in it.
    """
    parser = PageBlocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    held: dict[int, int] = {}
    with_article: set[int] = set()
    for _, _, in_article, doubts, chars, _ in parser.blocks:
        for one in doubts:
            held[one] = held.get(one, 0) + chars
        if in_article:
            with_article.update(doubts)
    stays: set[int] = set()
    for one in sorted(held, key=lambda one: (-held[one], one)):
        sure = [(in_article, chars) for _, _, in_article, doubts, chars, _ in parser.blocks if stays.issuperset(doubts)]
        if held[one] <= sum(chars for _, chars in sure):
            break
        if one in with_article or not any(in_article for in_article, _ in sure):
            stays.add(one)
    return [(branch, tag, text) for branch, tag, _, doubts, _, text in parser.blocks if stays.issuperset(doubts)]


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _block_hash(branch: str, tag: str, text: str) -> int:
    return _hash(f"{branch}/{tag} {text}")


def _node_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in slices(batches, "html"):
        out = []
        for host, html in zip(rows.column("host").to_pylist(), rows.column("html").to_pylist()):
            blocks = page_blocks(html)
            if not blocks:
                continue
            core = _hash(max((text for _, _, text in blocks), key=len))
            layouts: dict[str, list[str]] = {}
            for branch, tag, _ in blocks:
                layouts.setdefault(branch, []).append(tag)
            for branch, tag, text in blocks:
                out.append((host, branch, _hash(" ".join(layouts[branch])), _block_hash(branch, tag, text), len(text), core))
        yield pa.RecordBatch.from_pylist([dict(zip(_NODES.names, row)) for row in out], schema=_NODES)


_NODES = pa.schema([
    ("host", pa.string()), ("branch", pa.string()), ("layout", pa.int64()), ("content", pa.int64()),
    ("chars", pa.int64()), ("core", pa.int64()),
])


def branch_importance(nodes: DataFrame) -> DataFrame:
    """``host``, ``branch``, ``pages``, ``importance`` (0 to 1) and ``repeated``.

    A content found on n of m pages has entropy log n / log m; a branch's contents count by
    their length.  The layouts' entropy is log-m of their distribution.  The more layouts a
    branch has, the more they count.  ``repeated`` lists the contents whose own importance, one
    less their entropy, is below ``LEAST_IMPORTANCE``.
    """
    pages = F.log("pages")
    contents = nodes.groupBy("host", "branch", "content").agg(
        F.countDistinct("core").alias("n"), F.max("chars").alias("chars")
    )
    layouts = nodes.select("host", "branch", "layout", "core").distinct().groupBy("host", "branch", "layout").count()
    layouts = layouts.groupBy("host", "branch").agg(
        F.sum("count").alias("pages"),
        F.count(F.lit(1)).alias("n_layouts"),
        F.sum(F.col("count") * F.log("count")).alias("spread"),
    )
    # Sums need no page count yet, so the contents of a large site are added up where they are.
    weight = F.col("chars") * F.col("n")
    sums = contents.groupBy("host", "branch").agg(
        F.sum(weight).alias("weight"), F.sum(weight * F.log("n")).alias("entropy"),
        F.collect_list(F.when(F.col("n") >= LEAST_PAGES, F.struct("content", "n"))).alias("often"),
    )
    scored = layouts.where(F.col("pages") >= LEAST_PAGES).join(sums, ["host", "branch"]).withColumn(
        "content", 1 - F.col("entropy") / F.col("weight") / pages
    )
    layout = (pages - F.col("spread") / F.col("pages")) / pages
    share = F.pow(F.lit(DECAY), F.col("n_layouts"))
    repeated = F.filter("often", lambda one: 1 - F.log(one["n"]) / pages < LEAST_IMPORTANCE)["content"]
    importance = (1 - share) * layout + share * F.col("content")
    return scored.select("host", "branch", "pages", importance.alias("importance"), repeated.alias("repeated"))


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in slices(batches, "html"):
        texts = []
        columns = (rows.column(c).to_pylist() for c in ("html", "frame", "repeated"))
        for html, frame, repeated in zip(*columns):
            left_out, notices = set(frame or ()), set(repeated or ())
            texts.append("\n".join(
                text for branch, tag, text in page_blocks(html)
                if branch not in left_out and not (notices and _block_hash(branch, tag, text) in notices)
            ))
        yield pa.RecordBatch.from_arrays(
            [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; blocks are joined by line feeds.

    Null pages give an empty text.  Pages whose address has no host form one site.  Repeated
    rows come back repeated.  Malformed markup is read as far as it goes, nothing is cut off.
    """
    host = F.coalesce(F.try_parse_url(F.col("url"), F.lit("HOST")), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html")
    )
    nodes = rows.select("host", "html").mapInArrow(
        _node_batches, "host string, branch string, layout long, content long, chars long, core long"
    )
    is_frame = F.col("importance") < LEAST_IMPORTANCE
    frames = (
        branch_importance(nodes).where(is_frame | (F.size("repeated") > 0))
        .groupBy("host").agg(
            F.collect_list(F.when(is_frame, F.col("branch"))).alias("frame"),
            F.flatten(F.collect_list(F.when(~is_frame, F.col("repeated")))).alias("repeated"),
        )
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SITE_SHARES - 1))))
    )
    # The pages of a site are dealt into shares, so that a large one is not a single task's work.
    rows = rows.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), F.lit(SITE_SHARES)).cast("int"))
    return rows.join(frames, ["host", "share"], "left").select("page_id", "url", "html", "frame", "repeated").mapInArrow(
        _text_batches, "page_id long, url string, text string"
    )
