"""Main text of web pages, found by consensus among a host's pages.

Pages of one host share a layout. Each page scores its containers; their generalised paths
(tags with classes, numbers left out) collect votes per host in Spark, each with the
outermost container around it that holds more of the article, such as headline and lead;
then every page is read again at its host's winning path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.url_filter import url_host

#: As in browsers, only a quote right after an equals sign opens a value that may hold ">".
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>|<[!?/][^>]*>", re.S
)
ATTRIBUTE = re.compile(r"([\w:-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")

CONTAINERS = frozenset(
    "html body main article section div center ul ol dl table blockquote figure details fieldset".split()
)
#: Elements whose content is never text of the article.
LEFT_OUT = frozenset(
    "head script style noscript template svg math iframe object canvas audio video select button textarea "
    "nav header footer aside form dialog menu".split()
)
RAW = frozenset("script style textarea title noscript iframe template".split())
BLOCKS = CONTAINERS | LEFT_OUT | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre hr address summary".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Words in classes, ids and roles that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar comment comments "
    "disqus reply replies notice notices alert cookie cookies consent newsletter subscribe signup popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs header footer masthead share sharing social related recommended "
    "pagination pager toolbar search complementary contentinfo".split()
)
#: Words that join those above in a class name, as in "share-buttons" or "site-header".
BESIDES = frozenset(
    "box bar wrap wrapper container widget list section area block inner outer buttons links link form site top bottom "
    "left right primary secondary social content post article page text".split()
)
#: What readers add can be longer than the article.
READERS = frozenset("comment comments disqus reply replies".split())


def main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``pages`` without ``html``, with ``text`` and ``n_chars``, one row per row.

    Blocks are joined by one line feed, white space within a block is one space, and character
    references are decoded. Menus, headers, footers, sidebars, notices, adverts, forms, comments
    and scripts are left out. A page without its host's winning container gives its own best one.
    A null or empty page has an empty text; pages without a URL vote as one host.
    """
    keyed = pages.withColumn("host", url_host(F.col("url")))
    votes = keyed.select("host", "html").mapInPandas(_voter, "host string, path string, outer string, score double")
    winners = (
        votes.groupBy("host", "path", "outer")
        .agg(F.sum("score").alias("score"))
        .groupBy("host", "path")
        .agg(F.sum("score").alias("total"), F.max_by("outer", F.struct("score", "outer")).alias("outer"))
        .groupBy("host")
        .agg(F.max_by("outer", F.struct("total", "path")).alias("winner"))
    )
    columns = [c for c in pages.columns if c not in ("html", "text", "n_chars", "host", "winner")]
    schema = pages.select(*columns).schema.add("text", "string").add("n_chars", "long")
    return keyed.join(winners, "host", "left").select(*columns, "html", "winner").mapInPandas(_reader, schema)


class Page:
    """Text blocks of a page, each with the containers around it."""

    def __init__(self, html: str | None):
        self.blocks: list[tuple[str, tuple[int, ...], int]] = []
        self.paths: list[str] = []
        self.tags: list[str] = []
        self.parents: list[int | None] = []
        self.titles: set[int] = set()  # numbers of the blocks that are first-level headings
        html = html or ""
        left_out = self._read(html, frozenset())
        if left_out > sum(len(t) - linked for t, _, linked in self.blocks) and (wrappers := _wrappers(html)):
            for found in (self.blocks, self.paths, self.tags, self.parents, self.titles):
                found.clear()
            self._read(html, wrappers)

    def _read(self, html: str, wrappers: frozenset[int]) -> int:
        """Collects the blocks, and returns how many characters were left out. Elements that
        start at one of ``wrappers`` are read whatever their names say."""
        open_: list[tuple[str, int]] = []  # tags and numbers of the containers around
        skipped: list[str] = []  # open elements from the first that is left out
        parts: list[str] = []
        linked, in_link, at, left_out = 0, False, 0, 0

        def end_block() -> None:
            nonlocal linked
            if parts:
                text = " ".join(unescape("".join(parts)).split())
                if text:
                    self.blocks.append((text, tuple(n for _, n in open_), min(linked, len(text))))
                parts.clear()
            linked = 0

        while tag := TAG.search(html, at):
            if tag.start() > at and not skipped:
                parts.append(html[at : tag.start()])
                linked += (tag.start() - at) * in_link
            elif skipped:
                left_out += tag.start() - at
            at = tag.end()
            if not tag[2]:
                continue
            name, closes = tag[2].lower(), bool(tag[1])
            if closes:
                if skipped:
                    if name in skipped:
                        del skipped[len(skipped) - 1 - skipped[::-1].index(name) :]
                        continue
                    if name not in [t for t, _ in open_]:
                        continue
                    skipped.clear()  # the element around ends, and so does what it left open
                if name in BLOCKS:
                    before = len(self.blocks)
                    end_block()
                    if name == "h1" and len(self.blocks) > before:
                        self.titles.add(before)
                    if name in [t for t, _ in open_]:
                        while open_.pop()[0] != name:
                            pass
                elif name == "a":
                    in_link = False
                elif name == "br":
                    parts.append(" ")
                continue
            if name in RAW:
                end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            if skipped:
                # A paragraph or list item left open ends where the next one begins.
                if len(skipped) == 1 and skipped[0] in ("p", "li") and name in BLOCKS:
                    skipped.clear()
                else:
                    if name not in VOID and not tag[3].endswith("/"):
                        skipped.append(name)
                    continue
            if name in BLOCKS:
                end_block()
            given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(tag[3])} if "=" in tag[3] else {}
            if tag.start() not in wrappers and _left_out(name, given):
                skipped.append(name)
            elif name in CONTAINERS or name == "form":
                classes = ".".join(sorted(re.sub(r"\d+", "", given.get("class", "")).split()))
                above = self.paths[open_[-1][1]] + ">" if open_ else ""
                self.parents.append(open_[-1][1] if open_ else None)
                self.tags.append(name)
                open_.append((name, len(self.paths)))
                self.paths.append(above + name + ("." + classes if classes else ""))
            elif name == "a":
                in_link = True
            elif name == "br":
                parts.append(" ")
        if not skipped:
            parts.append(html[at:])
        end_block()
        return left_out

    def scores(self) -> dict[str, tuple[float, str]]:
        """For each path the most characters outside links that a container has, in full for a
        block's own container and by half for the next, and the path of the article around it."""
        found: dict[int, float] = {}
        for text, around, linked in self.blocks:
            for share, n in zip((1.0, 0.5), around[::-1]):
                found[n] = found.get(n, 0.0) + share * (len(text) - linked)
        best: dict[str, int] = {}
        for n, score in found.items():
            if self.paths[n] not in best or score > found[best[self.paths[n]]]:
                best[self.paths[n]] = n
        outer = self._outermost(best.values())
        return {path: (found[n], self.paths[outer[n]]) for path, n in best.items()}

    def _outermost(self, containers: Iterable[int]) -> dict[int, int]:
        """For each container the outermost one around it whose further text belongs to the same
        article: mostly outside links, and within an article or main element, beside a section,
        or under the headline that the container lacks."""
        size, linked, titled = [0] * len(self.paths), [0] * len(self.paths), [False] * len(self.paths)
        for i, (text, around, in_links) in enumerate(self.blocks):
            for n in around:
                size[n] += len(text)
                linked[n] += in_links
                titled[n] |= i in self.titles
        outer = {}
        for n in containers:
            outer[n] = below = n
            while (above := self.parents[below]) is not None:
                belongs = self.tags[above] in ("article", "main") or self.tags[below] == "section" or titled[above] > titled[n]
                if belongs and 2 * (linked[above] - linked[n]) <= size[above] - size[n]:
                    outer[n] = above
                below = above
        return outer

    def text(self, path: str | None) -> str:
        """The blocks within ``path``; where the page lacks it, within its best container."""
        if path not in self.paths:
            scores = self.scores()
            path = scores[max(scores, key=lambda p: (scores[p][0], p))][1] if scores else None
        inside = {n for n, p in enumerate(self.paths) if p == path}
        return "\n".join(t for t, around, _ in self.blocks if path is None or inside.intersection(around))


def _left_out(name: str, given: dict[str, str]) -> bool:
    return name not in VOID and name not in ("html", "body") and (name in LEFT_OUT or _surrounds(given))


def _marks(given: dict[str, str]) -> list[set[str]]:
    """The words of each class, id and role."""
    names = " ".join(given.get(k, "") for k in ("class", "id", "role")).split()
    return [set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", n).lower())) for n in names]


def _surrounds(given: dict[str, str]) -> bool:
    """Whether a whole name says so: "cookie-notice" does, "has-sidebar" and "comments-open" don't."""
    if not given:
        return False
    return any(m & SURROUNDINGS and m <= SURROUNDINGS | BESIDES for m in _marks(given)) or bool(
        re.search(r"display\s*:\s*none", given.get("style", ""))
    )


def _wrappers(html: str) -> frozenset[int]:
    """Where containers and forms start that would be left out, but hold most of the page's text
    outside links, so that they are no surroundings."""
    open_: list[tuple[str, int | None, int]] = []  # tag, start if it would be left out, text before
    held: list[tuple[int, int]] = []
    total, in_link, at = 0, False, 0

    def close(count: int) -> None:
        for _, start, before in open_[count:]:
            if start is not None:
                held.append((total - before, start))
        del open_[count:]

    while tag := TAG.search(html, at):
        total += 0 if in_link else len(html[at : tag.start()].strip())
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "a":
            in_link = not tag[1]
        elif name in CONTAINERS or name == "form":
            if not tag[1]:
                given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(tag[3])}
                marked = _left_out(name, given) and not any(m & READERS for m in _marks(given))
                open_.append((name, tag.start() if marked else None, total))
            elif name in (names := [o[0] for o in open_]):
                close(len(names) - 1 - names[::-1].index(name))
    total += len(html[at:].strip())
    close(0)
    return frozenset(start for size, start in held if 2 * size > total)


def _voter(batches: Iterator) -> Iterator:
    import pandas as pd

    for batch in batches:
        votes: dict[tuple[str, str, str], float] = {}
        for host, html in zip(batch["host"], batch["html"]):
            scores = Page(html).scores()
            total = sum(score for score, _ in scores.values()) or 1.0  # long pages have no more say than short ones
            for path, (score, outer) in scores.items():
                votes[host, path, outer] = votes.get((host, path, outer), 0.0) + score / total
        yield pd.DataFrame([(*k, v) for k, v in votes.items()], columns=["host", "path", "outer", "score"])


def _reader(batches: Iterator) -> Iterator:
    for batch in batches:
        batch["text"] = [Page(h).text(w) for h, w in zip(batch.pop("html"), batch.pop("winner"))]
        batch["n_chars"] = batch["text"].str.len().astype("int64")
        yield batch
