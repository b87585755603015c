"""Main text of web pages, using the layout that the pages of a host agree on.

1. Every page's containers (``article``, ``div`` and the like) are scored by the text in them,
   less what is link text; text further down counts less, so the container closest around
   the article wins.
2. The page votes for the path of its best container.  Paths are generalised: each step is a
   tag with its classes, and numbers in them are left out.  Spark counts the votes of each host.
3. The text is taken from the containers on the host's winning path.  A page without that path,
   or without a host, uses its own best container.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out by
tag, role, class and id wherever they stand.  A wrapper may be named after such a part ("has-sidebar");
it stays if the page's text is in it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.words import slices
from usagelens.session import checkpoint_root

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe|object|canvas|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?/][^>]*>"
    r"|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

CONTAINERS = frozenset("html body main article section div aside header footer nav form ul ol dl table td th head menu dialog fieldset blockquote details figure center".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that never hold the article, and words in a class, id or role that say the same.
LEFT_OUT = frozenset("head header footer nav aside form menu dialog fieldset".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer form header login menu modal nav navbar navigation newsletter notice notices outbrain pagination popup promo promoted promotion "
    "recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split()
)
#: Reader comments may be longer than the article.
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
#: A wrapper holds so many times the text that would otherwise be left of the page.
WRAPPER = 10
DEEPER = 0.8
#: A host with more than this part of all pages is joined without a shuffle; there can be no more such hosts.
LARGE_HOSTS = 1 << 16


class Page:
    """A page as containers (parent, number of the path, left out) and the text pieces in them."""

    def __init__(self, source: str) -> None:
        self.parents, self.paths, self.out = [-1], [0], [False]
        #: Number of the path that a step leads to from another path, so that memory does not grow with depth.
        self.steps: dict[tuple[int, str], int] = {}
        self.tags = [""]
        #: Containers left out by name, and whether they are named after comments.
        self.named: dict[int, bool] = {}
        #: ``(container, in a link, text)``; a text of one space ends a block.
        self.pieces: list[tuple[int, bool, str]] = []
        open_, n_open, link = [("", 0)], Counter(), False
        for m in _TOKEN.finditer(source):
            _, closing, tag, attributes, text = m.groups()
            if text is not None:
                self.pieces.append((open_[-1][1], link, text))
                continue
            if tag is None:
                continue
            tag = tag.lower()
            if tag in INLINE:
                if tag == "a":
                    link = not closing
                continue
            self.pieces.append((open_[-1][1], False, " "))
            if tag not in CONTAINERS:
                continue
            link = False
            if closing:
                ended = not n_open[tag]
                while not ended:
                    last, _ = open_.pop()
                    n_open[last] -= 1
                    ended = last == tag
            elif not attributes.endswith("/"):
                open_.append((tag, self._add(open_[-1][1], tag, attributes)))
                n_open[tag] += 1
        self._leave_out()

    def _add(self, parent: int, tag: str, attributes: str) -> int:
        names, out, found = [], tag in LEFT_OUT, set()
        if attributes:
            for key, *values in _ATTRIBUTE.findall(attributes):
                value, key = "".join(values), key.lower()
                if tag not in ("html", "body", "main", "article"):
                    out = out or key == "hidden" or key == "aria-hidden" and value.lower() == "true"
                if key in ("class", "id", "role"):
                    found.update(x.lower() for x in _NAME.findall(value))
                if key == "class":
                    names = sorted({re.sub(r"[\d/]+", "", x) for x in value.split()})
        self.parents.append(parent)
        self.paths.append(self.steps.setdefault((self.paths[parent], ".".join([tag, *names])), len(self.steps) + 1))
        self.out.append(out or self.out[parent])
        self.tags.append(tag)
        if tag not in ("html", "body", "main", "article") and not LEFT_OUT_NAMES.isdisjoint(found):
            self.named[len(self.out) - 1] = not COMMENT_NAMES.isdisjoint(found)
        return len(self.parents) - 1

    def _leave_out(self) -> None:
        """Leave out the containers named after menus and the like, unless the page's text is in them."""
        if not self.named:
            return
        n = len(self.parents)
        # text in a container: all of it, and without the named containers inside
        whole, free, article, main = [0] * n, [0] * n, [0] * n, [tag == "main" for tag in self.tags]
        for where, link, text in self.pieces:
            if not link and not self.out[where]:
                whole[where] += len(text.strip())
        free[:] = whole
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            if self.tags[i] == "article":
                article[i] = whole[i]
            if not self.named.get(i):  # comments are no part of the page's text
                whole[up] += whole[i]
                article[up] = max(article[up], article[i])
            if i not in self.named:
                free[up] += free[i]
            main[up] = main[up] or main[i] and not self.out[i]
        kept = free[0]
        for i in range(1, n):
            self.out[i] = self.out[i] or self.out[self.parents[i]]
            if i in self.named and not self.out[i]:
                comments = self.named[i]
                if main[i] or whole[i] and (not kept if comments else article[i] > kept or whole[i] > WRAPPER * kept):
                    kept += free[i]
                else:
                    self.out[i] = True

    def best(self) -> tuple[int, float]:
        """The container that scores highest, the outermost on ties, and its score."""
        score = [0.0] * len(self.parents)
        for where, link, text in self.pieces:
            if text != " " and not self.out[where]:
                score[where] += -len(text) if link else len(text)
        for i in range(len(score) - 1, 0, -1):
            score[self.parents[i]] += DEEPER * max(score[i], 0)
        top = max(range(len(score)), key=lambda i: (score[i], -i))
        return top, score[top]

    def path(self, container: int) -> str:
        """The steps to a container, each after a slash."""
        before = {path: (parent, step) for (parent, step), path in self.steps.items()}
        at, steps = self.paths[container], [""]
        while at:
            at, step = before[at]
            steps.append(step)
        return "/".join([*steps[:1], *reversed(steps[1:])])

    def text(self, path: str | None) -> str:
        """The text in the containers on ``path``, or in the page's best one."""
        wanted = None if path is None else 0
        for step in (path or "").split("/")[1:]:
            wanted = self.steps.get((wanted, step))
        inside = [p == wanted for p in self.paths]
        if not any(inside):
            inside[self.best()[0]] = True
        for i in range(1, len(inside)):
            inside[i] = inside[i] or inside[self.parents[i]]
        kept = "".join(text if inside[where] and not self.out[where] else " " if text == " " else "" for where, _, text in self.pieces)
        return " ".join(html.unescape(kept).split())


def host(url: Column | str) -> Column:
    """The host of a URL in lower case; null if it has none."""
    url = F.col(url) if isinstance(url, str) else url
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host``, ``path`` and ``n``: the container path that most pages of each host vote for, and the host's votes.

    Ties go to the path with more text, then to the first by name.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            votes = []
            for source in batch.column("html"):
                page = Page(source.as_py() or "")
                top, score = page.best()
                votes.append((page.path(top), score) if score > 0 else (None, 0.0))
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([v[0] for v in votes], pa.string()), pa.array([v[1] for v in votes])], ["host", "path", "score"])

    known = pages.select(host(url_col).alias("host"), F.col(html_col).alias("html")).where("host IS NOT NULL")
    votes = known.mapInArrow(vote, "host string, path string, score double").where("path IS NOT NULL")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("n"), F.round(F.sum("score")).alias("score"))
    return counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("n"), -F.col("score"), "path")).alias("path"), F.sum("n").alias("n"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: the id, the URL, ``text`` and ``n_chars``.

    One row for each input row.  White space within the text is single spaces.  A null or
    empty page, and one with nothing but menus and the like, gives an empty text.
    """
    wanted = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host(url_col).alias("host"))
    checkpoint_root(pages.sparkSession)
    paths = host_paths(pages, url_col, html_col).checkpoint()
    votes = paths.agg(F.sum("n")).first()[0] or 0
    large = paths.where(F.col("n") * LARGE_HOSTS > votes).select("host", "path", F.lit(True).alias("known"))
    wanted = wanted.join(F.broadcast(large), "host", "left")
    known = F.col("host").isNull() | F.col("known").isNotNull()
    others = wanted.where(~known).drop("path").join(paths, "host", "left")
    joined = wanted.where(known).select("id", "url", "html", "path").union(others.select("id", "url", "html", "path"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [Page(source or "").text(path) for source, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(extract, f"id {kind}, url string, text string, n_chars long").withColumnsRenamed({"id": id_col, "url": url_col})
