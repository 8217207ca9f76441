"""Main text of web pages by paths that a host's pages agree on.

Pages of one host share a template.  Each page looks for the container that
holds all its text, apart from links and from text that most pages of the host
repeat; the pages of a host vote for the generalised tag-and-class path of that
container; then every page is read again at the path that won.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.common import BROADCAST_ROWS, saved, small_side
from tarn.session import read_table

# Quotes open a value only after "="; what is open at the end of the page ends there, so no part is read twice.
TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.DOTALL
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements whose content is text for the browser, not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end a block of text where they start and where they end.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Blocks that can hold an article; only these are scored.
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
#: Elements that are never part of an article.
SIDE = {"aside", "button", "dialog", "footer", "head", "header", "menu", "nav", "select", "svg"} | RAW
#: Whole names in class, id or role, without a number at their end, that mark an element as something beside the article.
SIDE_NAMES = {
    "ad", "ad-banner", "ad-container", "ad-slot", "ad-wrapper", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb",
    "breadcrumbs", "consent", "cookie", "cookie-banner", "cookie-consent", "cookie-notice", "cookies", "footer", "header", "main-menu",
    "main-nav", "main-navigation", "menu", "nav", "nav-links", "nav-menu", "navbar", "navigation", "newsletter", "newsletter-signup",
    "notice", "notices", "popup", "post-navigation", "promo", "recommended", "related", "related-articles", "related-posts", "share",
    "share-buttons", "sharing", "sidebar", "site-footer", "site-header", "site-navigation", "social", "social-links", "social-share",
    "sponsor", "sponsored", "subscribe", "widget", "widget-area",
}
#: Names of readers' comments, which can be longer than the article and consist of article elements themselves.
COMMENT_NAMES = {"comment", "comment-list", "comment-respond", "comments", "comments-area", "disqus", "replies"}
#: Elements that are never beside the article because of their names.
PAGE_PARTS = {"html", "body", "article", "main"}
#: Blocks that end an open block of the same kind, whose end tag may be left out.
CLOSED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}
HOST = r"://([^/?#]*)"
#: Text repeats on a host if more than half of its different pages hold it, and at least so many.
MIN_REPEATS = 3
#: Containers nested deeper than this count as part of the last one.
MAX_DEPTH = 60
#: Links and other elements inside a block that an end tag looks back over.
LOOK_BACK = 20


def names_of(attributes: str) -> list[str]:
    """Names in the class, id and role attributes in lower case."""
    return " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split() if attributes else []


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Text blocks of a page: the paths of the containers around it, outermost first, its text and its characters in links.

    A path names the containers from the outermost to this one, each as its
    tag and the letters of its class.  Text beside the article is left out.
    Whether a block with a side name, or a form, is beside the article shows
    only at the end of the page, as it may be a wrapper around the article.
    """
    found: list[tuple[tuple[str, ...], str, int]] = []
    open_tags: list[tuple[str, bool, tuple[str, ...], int, int]] = []  # tag, beside the article, paths, doubtful block, article
    count: Counter[str] = Counter()  # open elements by tag
    around: list[int] = []  # the innermost doubtful block around each text block, or -1
    within: list[int] = []  # the article of each text block, or -1
    articles: list[int] = []  # the innermost doubtful block around each article, or -1
    parents: list[int] = []  # the doubtful block around each doubtful block, or -1
    wrappers: set[int] = set()
    has_main = False
    parts: list[str] = []
    linked = 0
    at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            paths, mark, article = open_tags[-1][2:] if open_tags else ((), -1, -1)
            found.append((paths, text, linked))
            around.append(mark)
            within.append(article)
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        if any(tag in BLOCKS for tag, *_ in open_tags[depth:]):
            flush()
        count.subtract(tag for tag, *_ in open_tags[depth:])
        del open_tags[depth:]

    def innermost(tag: str) -> int | None:
        """The place of the open element that an end tag closes; one inside a block doesn't reach beyond the block."""
        if not count[tag]:
            return None
        far = tag in BLOCKS or tag in SIDE
        for i in range(len(open_tags) - 1, -1 if far else max(len(open_tags) - LOOK_BACK, 0) - 1, -1):
            if open_tags[i][0] == tag:
                return i
            if not far and open_tags[i][0] in BLOCKS:
                return None
        return None

    def wrap(mark: int) -> None:
        while mark >= 0 and mark not in wrappers:
            wrappers.add(mark)
            mark = parents[mark]

    while at < len(page):
        token = TOKEN.search(page, at)
        piece = page[at : token.start() if token else len(page)]
        if piece and not (open_tags and open_tags[-1][1]):
            parts.append(piece)
            if any(tag == "a" for tag, *_ in open_tags[-4:]):
                linked += len(piece)
        if not token:
            break
        at = token.end()
        ending, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if ending:
            depth = innermost(tag)
            if depth is not None:
                close(depth)
            continue
        if tag in VOID:
            if tag in BLOCKS:
                flush()
            elif tag in ("br", "wbr", "img"):
                parts.append(" " if tag != "wbr" else "")
            continue
        if tag in BLOCKS:
            flush()
            while open_tags and tag in CLOSED_BY.get(open_tags[-1][0], ()):
                close(len(open_tags) - 1)
        elif tag == "a" and (depth := innermost("a")) is not None:
            close(depth)  # links don't nest
        beside, paths, mark, article = open_tags[-1][1:] if open_tags else (False, (), -1, -1)
        names = names_of(attributes)
        whole = {name.rstrip("-_0123456789") for name in names} if tag not in PAGE_PARTS else set()
        named = tag == "form" or not SIDE_NAMES.isdisjoint(whole)
        beside = beside or tag in SIDE or not COMMENT_NAMES.isdisjoint(whole) or (named and tag not in BLOCKS)
        if not beside and tag not in BLOCKS and tag != "a":
            continue  # bold text and the like
        if named and not beside:
            parents.append(mark)
            mark = len(parents) - 1
        if tag == "main" and not beside:
            has_main = True
            wrap(mark)
        if tag == "article" and not beside and article < 0:
            article = len(articles)
            articles.append(mark)
        if tag in CONTAINERS and len(paths) < MAX_DEPTH:
            step = ".".join([tag, *re.findall("[a-z]+", " ".join(names))])
            paths = (*paths, f"{paths[-1]}>{step}" if paths else step)
        if tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        open_tags.append((tag, beside, paths, mark, article))
        count[tag] += 1
    flush()
    if not parents:
        return found
    sizes = [len(text) - min(linked, len(text)) for _, text, linked in found]
    if articles:
        lengths = [0] * len(articles)
        for article, size in zip(within, sizes):
            if article >= 0:
                lengths[article] += size
        wrap(articles[lengths.index(max(lengths))])
    elif not has_main:
        held, total = [0] * len(parents), sum(sizes)
        for mark, size in zip(around, sizes):
            if mark >= 0:
                held[mark] += size
        for mark in range(len(parents) - 1, -1, -1):  # inner blocks come later
            if 2 * held[mark] > total:
                wrap(mark)
            if parents[mark] >= 0:
                held[parents[mark]] += held[mark]
    kept = []  # whether a doubtful block and all around it are wrappers of the article
    for mark, parent in enumerate(parents):
        kept.append(mark in wrappers and (parent < 0 or kept[parent]))
    return [block for block, mark in zip(found, around) if mark < 0 or kept[mark]]


def outline(found: list[tuple[tuple[str, ...], str, int]]) -> list[tuple[str, int, int]]:
    """For each text block that is not mostly links: its innermost path, a hash of its text and its characters outside links."""
    return [
        (paths[-1] if paths else "", xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) >> 1, len(text) - linked)
        for paths, text, linked in found
        if len(text) > 2 * linked
    ]


def best_path(lines: list[tuple[str, int, int]], repeated: Collection[int] = ()) -> tuple[str | None, int]:
    """The innermost container that holds all lines of an outline but repeated ones, and the characters of its lines.

    Repeated lines count as well if the container would hold less than half of
    the text without them, as on pages that are near copies of each other.
    """
    total = sum(size for *_, size in lines)
    for chosen in ([line for line in lines if line[1] not in repeated], lines):
        steps = [path.split(">") for path in {path for path, *_ in chosen}]
        shared = []
        for level in zip(*steps):
            if len(set(level)) > 1:
                break
            shared.append(level[0])
        best = ">".join(shared)
        held = sum(size for path, _, size in lines if f"{path}>".startswith(f"{best}>"))
        if best and 2 * held >= total:
            return best, held
    return None, total


def text_at(page: str | None, path: str | None, repeated: Collection[int] = ()) -> str:
    """The text of a page at ``path``; blocks are joined by line breaks.

    If the page has text of its own around that path, the container that
    holds this as well takes its place; so does the page's own best container
    if it has no such path.
    """
    found = blocks(page or "")
    own, _ = best_path(outline(found), repeated)
    if own is None or path is None or path.startswith(f"{own}>") or not any(path in paths for paths, *_ in found):
        path = own
    return "\n".join([text for paths, text, _ in found if path is None or path in paths])


def page_outline(page: str | Column) -> Column:
    """The :func:`outline` of a page column."""
    kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64()), ("size", pa.int64())]))

    @F.arrow_udf("array<struct<path: string, text: long, size: long>>")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([[dict(zip(("path", "text", "size"), x)) for x in outline(blocks(p.as_py() or ""))] for p in pages], kind)

    return read(page)


def page_votes(lines: str | Column, repeated: str | Column) -> Column:
    """A struct ``(path, score)`` with the best container for a column of outlines and one of repeated hashes."""

    @F.arrow_udf("struct<path: string, score: long>")
    def vote(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outlines, hashes in batches:
            pairs = zip(outlines.to_pylist(), hashes.to_pylist())
            rows = [best_path([(x["path"], x["text"], x["size"]) for x in o], set(h or ())) for o, h in pairs]
            columns = [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())]
            yield pa.StructArray.from_arrays(columns, ["path", "score"])

    return vote(lines, repeated)


def page_text(page: str | Column, path: str | Column, repeated: str | Column) -> Column:
    """The main text of a page column at a path column, with a column of hashes of the texts that repeat on the host."""

    @F.arrow_udf("string")
    def read(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known: dict[tuple[int, ...], frozenset[int]] = {}
        for pages, paths, hashes in batches:
            texts = []
            for page, path, own in zip(pages, paths, hashes.to_pylist()):
                key = tuple(own or ())
                if key not in known:
                    known = {key: frozenset(key)}
                texts.append(text_at(page.as_py(), path.as_py(), known[key]))
            yield pa.array(texts, pa.string())

    return read(page, path, repeated)


def host_paths(pages: DataFrame) -> DataFrame:
    """For rows ``(host, html)``, each host's winning path and the hashes of its repeated texts, as ``(host, path, repeated)``.

    Each page has one vote; of paths with equally many votes the one with more
    text wins, then the first by name.
    """
    outlines = saved(pages.select("host", F.xxhash64("html").alias("page"), page_outline("html").alias("lines")), "page_outlines")
    sizes = outlines.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    sizes = small_side(saved(sizes.where(F.col("pages") >= MIN_REPEATS), "host_pages"))
    texts = outlines.select("host", "page", F.explode("lines.text").alias("text")).distinct().groupBy("host", "text").agg(F.count("*").alias("n"))
    repeated = texts.where(F.col("n") >= MIN_REPEATS).join(sizes, "host").where("2 * n > pages")
    repeated = saved(repeated.groupBy("host").agg(F.sort_array(F.collect_list("text")).alias("repeated")), "host_repeats")
    votes = outlines.join(small_lists(repeated, "repeated"), "host", "left").select("host", page_votes("lines", "repeated").alias("vote"))
    counts = votes.where("vote.path is not null").groupBy("host", "vote.path").agg(F.count("*").alias("votes"), F.sum("vote.score").alias("score"))
    winner = F.min_by("path", F.struct(-F.col("votes"), -F.col("score"), "path")).alias("path")
    return counts.groupBy("host").agg(winner).join(repeated, "host", "full")


def small_lists(df: DataFrame, column: str) -> DataFrame:
    """Mark a saved table with a list column for broadcast if its rows and list items are few, else leave it as it is."""
    items = df.agg(F.coalesce(F.sum(F.coalesce(F.size(column), F.lit(0)) + 1), F.lit(0))).first()[0]
    return F.broadcast(df) if items <= BROADCAST_ROWS else df


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points.

    Null and empty pages have an empty text.  Pages without a host share the
    vote of host "".  The time for a page grows with its length, also if its
    tags are never closed.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    pages = pages.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", HOST, 1)), F.lit("")))
    winners = small_lists(saved(host_paths(pages), "host_paths"), "repeated")
    texts = pages.join(winners, "host", "left").select("page_id", "url", page_text("html", "path", "repeated").alias("text"), "path")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")
