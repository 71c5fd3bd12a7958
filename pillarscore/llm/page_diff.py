"""Main text of web pages, found by comparing neighbouring pages of a site.

Pages of one host that follow each other by URL path mostly share a template.
Each page's lines outside its declared article are aligned with those of the
nearest different pages before and after it, by longest common subsequence.
Lines shared with all of these are template text and go. Markup decides where
a comparison cannot: a declared article stays even if another page copies it,
and parts marked as menus, forms, adverts or comments go even if their text is
new on every page.
"""

from __future__ import annotations

import html
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarscore.llm.numbering import numbered
from pillarscore.session import sized_broadcast, staged

# A tag ends at the first ">" outside quotes. A quote counts only if a value could
# end where it closes, so one that is never closed hides no text. Nothing is read
# twice: possessive repeats keep the time in proportion to the page.
_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^'\">]++|\"[^\"]*+\"(?=[\s/>])|'[^']*+'(?=[\s/>])|['\"])*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that do not end the line that they stand in.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements and names (in class, id or role) of parts around the article.
ASIDE = set("nav aside footer form head button dialog menu iframe object".split())
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer cookie cookies consent notice popup modal overlay newsletter subscribe "
    "signup share sharing social related recommended comment comments disqus complementary contentinfo search".split()
)
COMMENT_NAMES = {"comment", "comments", "disqus"}
# What such names say about the form of a part, not about what is in it.
FORM_NAMES = set("area bar block box button buttons container form inner item items links list section slot thread unit widget wrapper".split())

OPEN, ARTICLE, AROUND = 0, 1, 2


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main"):
        return False
    names = {w for m in _NAMES.finditer(attributes) for v in m.groups() if v for w in v.lower().split()}
    parts = [re.split("[-_]+", n) for n in names if not n.startswith(("has-", "with-", "no-"))]
    wanted = COMMENT_NAMES if tag == "article" else ASIDE_NAMES
    if in_article:
        # There a name must say nothing else: "share-bar" goes, "share-price" stays.
        return any(wanted & set(p) and set(p) <= ASIDE_NAMES | FORM_NAMES for p in parts)
    return any(wanted & set(p) for p in parts)


def page_lines(page: str | None) -> list[tuple[int, str]]:
    """The text lines of a page with where they stand, in page order.

    ``ARTICLE`` marks lines in an article or main element, ``AROUND`` those in
    menus, forms and the like, ``OPEN`` all others.
    """
    page, at, lines, words = page or "", 0, [], []
    articles, aside, depth = 0, "", 0

    def kind() -> int:
        return AROUND if aside else ARTICLE if articles else OPEN

    def end_line() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            lines.append((kind(), text))
        words.clear()

    for piece in _PIECE.finditer(page):
        words.append(page[at : piece.start()])
        at = piece.end()
        tag = (piece[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE or (tag not in VOID and not aside and not piece[2] and _is_aside(tag, piece[4], articles > 0)):
            end_line()
        if tag in VOID:
            continue
        if aside:
            if tag == aside:
                depth += -1 if piece[2] else 1
                if not depth:
                    end_line()
                    aside = ""
        elif piece[2]:
            articles = max(0, articles - (tag in ("article", "main")))
        elif _is_aside(tag, piece[4], articles > 0):
            aside, depth = tag, 1
        elif tag in ("article", "main"):
            articles += 1
    words.append(page[at:])
    end_line()
    return lines


def common_lines(a: list[int], b: list[int]) -> set[int]:
    """Places in ``a`` that belong to a longest common subsequence with ``b``."""
    places: dict[int, list[int]] = {}
    for j, x in enumerate(b):
        places.setdefault(x, []).append(j)
    ends: list[int] = []  # smallest end in b of a common subsequence by length
    links: list[tuple] = []
    for i, x in enumerate(a):
        for j in reversed(places.get(x, ())):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    out, link = set(), links[-1] if links else None
    while link:
        out.add(link[0])
        link = link[1]
    return out


def _outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each page stands, and its lines outside the article as hashes."""
    for batch in batches:
        out = []
        for url, page in zip(batch["url"], batch["html"]):
            host, _, path = re.sub(r"^\w+://", "", url or "").partition("/")
            lines = [zlib.crc32(t.encode("utf-8", "replace")) for k, t in page_lines(page) if k != ARTICLE]
            out.append((host.lower(), re.split(r"[?#]", path)[0], np.array(lines, np.int64).tolist()))
        frame = pd.DataFrame(out, columns=["host", "path", "lines"], index=batch.index)
        yield pd.concat([batch[["page"]], frame], axis=1)


def template_lines(pages: DataFrame) -> DataFrame:
    """Per page (a hash ``page``) with template text: which lines are shared.

    Pages of one host whose lines are all equal count as one, so copies are
    compared with the nearest page that differs.
    """
    outline = pages.select("page", "url", "html").mapInPandas(
        _outline, "page long, host string, path string, lines array<long>"
    )
    outline = outline.withColumn("version", F.xxhash64("host", "lines")).transform(staged, "page-lines")
    versions = outline.where(F.size("lines") > 0).groupBy("host", "version")
    versions = versions.agg(F.min("path").alias("path"), F.min("lines").alias("lines"))
    placed = numbered(versions, ["host", "path", "version"], "place")
    near = placed.select("host", (F.col("place") + 1).alias("place"), F.col("lines").alias("before"))
    after = placed.select("host", (F.col("place") - 1).alias("place"), F.col("lines").alias("after"))
    both = placed.join(near, ["host", "place"], "left").join(after, ["host", "place"], "left")

    @F.pandas_udf("array<int>")
    def shared(lines: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        out = []
        for own, *others in zip(lines, before, after):
            found = [common_lines(list(own), list(o)) for o in others if o is not None]
            out.append(sorted(set.intersection(*found)) if found else [])
        return pd.Series(out)

    found = both.select("version", shared("lines", "before", "after").alias("template")).where(F.size("template") > 0)
    return outline.join(found, "version").select("page", "template").distinct()


def main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: page_id, url, ``text`` and ``n_chars``.

    ``text`` joins the remaining lines by one space, with character references
    decoded and white space in a line made one space. It is empty for null or
    empty pages and for pages that are template text only. Repeated rows each
    get their result; a host with a single page keeps all its open lines.
    """
    pages = pages.select("page_id", "url", "html", F.xxhash64("url", "html").alias("page"))
    marked = pages.join(sized_broadcast(template_lines(pages).transform(staged, "template")), "page", "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page, template in zip(batch["html"], batch["template"]):
                template = set() if template is None else set(template)
                kept, outside = [], 0
                for kind, text in page_lines(page):
                    if kind == ARTICLE or (kind == OPEN and outside not in template):
                        kept.append(text)
                    outside += kind != ARTICLE
                texts.append(" ".join(kept))
            out = batch[["page_id", "url"]].assign(text=texts)
            yield out.assign(page_id=out["page_id"].astype("Int64"), n_chars=[len(t) for t in texts])

    return marked.mapInPandas(run, "page_id long, url string, text string, n_chars long")
