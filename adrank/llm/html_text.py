"""Extract the main text of web pages by the layout that the pages of a host share.

Each page's containers are scored by the prose in them.  Their generalised
paths (tags and classes without digits) collect these scores as votes per host, and the text is
then taken from the path with the most votes, so one odd page cannot mislead the extraction.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from adrank.llm.common import broadcast_if_small, materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<svg\b(?:[^>]*/>|.*?(?:</svg\s*>|\Z))"
    r"|<[!?][^>]*(?:>|\Z)"
    # A quote opens a value only after "="; elsewhere, as in <a href=/it's>, it is a plain character.
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)(?:>|\Z)", re.I | re.S)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var".split())
#: Blocks of text; what holds them is the container that collects their votes.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption".split())
#: Opening one of these closes an open one of the same group, as in HTML's own rules.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Parts of a page that never belong to its main text.
ASIDE_TAGS = set("head nav footer aside form button select iframe menu dialog".split())
#: Names of parts beside the main text: classes and ids that are, begin or end with one of these words.
ASIDE_NAMES = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|breadcrumbs?|contentinfo|cookies?|consent|footer|masthead|"
    r"menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|widget)(?:$|[_-])|^(?:(?:site|page|main|top)[_-])?header$", re.I)
COMMENT_NAMES = re.compile(r"(?:^|[_-])(?:comments?|disqus|repl(?:y|ies))(?:$|[_-])", re.I)
#: Names that say how a page is laid out, what a text is about or what may be done with it.
LAYOUT_NAMES = re.compile(r"^(?:no|has|with|without|is|type|format|status|category|cat|tag|topic|layout|template)[_-]|"
                          r"[_-](?:open|opened|closed|enabled|disabled|allowed|on|off)$", re.I)
HEADINGS = {"h1", "h2", "h3"}
SPACE = re.compile(r"\s+")


class Element:
    """An open element: its container, and whether its text can be main text.

    An article is one container with all that is in it; an article within it is a reader's comment.
    ``named`` is the innermost part around it that its name puts beside the main text.
    """

    __slots__ = ("tag", "container", "aside", "named", "link", "article", "paragraph")


class Page:
    """The containers and text blocks of a page.

    Containers are numbered from 0, the page itself, after their parents; equal paths share a number.  A block
    is (container, text, characters in links, heading or not).
    """

    def __init__(self, page: str):
        self.parents, self.labels, self.known = [-1], [""], {}
        self.named: list[tuple[int, bool]] = []  # part around it, and whether it holds readers' comments
        self.articles: set[int] = set()  # innermost named parts around articles, -1 for none
        self.blocks: list[tuple[int, str, int, bool]] = []
        found = list(self._read(page))
        hidden = self._hidden(found)
        self.blocks = [block[:4] for block in found if block[4] < 0 or not hidden[block[4]]] or [b[:4] for b in found]

    def _open(self, tag: str, attributes: str, parent: Element | None, depth: int) -> Element:
        names = " ".join(a or b or c for a, b, c in _CLASS.findall(attributes)).split() if "=" in attributes else []
        element, inside = Element(), parent is not None and parent.article
        element.tag, element.article = tag, inside or tag == "article"
        element.container = parent.container if parent else 0
        if not (inside or tag in INLINE or tag in TEXT_BLOCKS or (tag == "section" and not names)):
            general = ".".join(sorted({re.sub(r"[\d/]+", "", name) for name in names} - {""}))
            element.container = self._number(element.container, f"{tag}{'.' * bool(general)}{general}")
        element.aside = (parent is not None and parent.aside) or tag in ASIDE_TAGS or (
            tag == ("article" if inside else "header"))
        element.named = parent.named if parent else -1
        if tag not in ("html", "body", "article", "main") and not element.aside:
            names = [name for name in names if not LAYOUT_NAMES.search(name)]
            comments = any(map(COMMENT_NAMES.search, names))
            if comments or any(map(ASIDE_NAMES.search, names)):
                self.named.append((element.named, comments))
                element.named = len(self.named) - 1
        if tag in ("article", "main") and not element.aside:
            self.articles.add(element.named)
        element.link = tag == "a" or (parent is not None and parent.link)
        element.paragraph = depth if tag == "p" else parent.paragraph if parent else None
        return element

    def _number(self, parent: int, label: str) -> int:
        number = self.known.setdefault((parent, label), len(self.parents))
        if number == len(self.parents):
            self.parents.append(parent)
            self.labels.append(label)
        return number

    def _read(self, page: str) -> Iterator[tuple[int, str, int, bool, int]]:
        """The text blocks outside of asides, each with the named part that it lies in."""
        stack: list[Element] = []
        opened: Counter[str] = Counter()
        parts, linked, at = [], 0, 0

        def cut(size: int) -> None:
            opened.subtract(element.tag for element in stack[size:])
            del stack[size:]

        def close() -> Iterator[tuple[int, str, int, bool, int]]:
            nonlocal parts, linked
            text = SPACE.sub(" ", "".join(parts)).strip() if parts else ""
            if text:
                last = stack[-1] if stack else None
                yield (last.container, text, linked, any(opened[h] > 0 for h in HEADINGS), last.named) if last else (
                    0, text, linked, False, -1)
            parts, linked = [], 0

        def add(raw: str) -> None:
            nonlocal linked
            if raw and not (stack and stack[-1].aside):
                text = html.unescape(raw)
                parts.append(text)
                if stack and stack[-1].link:
                    linked += len(text)

        for token in _TOKEN.finditer(page):
            add(page[at:token.start()])
            at = token.end()
            tag = (token[3] or "").lower()
            if not tag:
                continue
            if tag == "br":
                parts.append(" ")
            elif tag in VOID:
                continue
            elif token[2]:
                if opened[tag] > 0:
                    size = next(k for k in reversed(range(len(stack))) if stack[k].tag == tag)
                    if any(e.tag not in INLINE for e in stack[size:]):
                        yield from close()
                    cut(size)
            else:
                if tag not in INLINE:
                    yield from close()
                    if tag == "body":  # ends a head left open
                        cut(int(bool(stack) and stack[0].tag == "html"))
                    # A new block ends an open paragraph, with what was left open in it.
                    if stack and stack[-1].paragraph is not None:
                        cut(stack[-1].paragraph)
                    if stack and stack[-1].tag in CLOSES.get(tag, ()):
                        cut(len(stack) - 1)
                stack.append(self._open(tag, token[4], stack[-1] if stack else None, len(stack)))
                opened[tag] += 1
        add(page[at:])
        yield from close()

    def _hidden(self, found: list[tuple]) -> list[bool]:
        """Which named parts are beside the main text: not those around an article.

        On a page without articles, a part with most of the prose is not either.  Readers may
        write more than the author, so their comments are hidden in any case.
        """
        prose, around = [0] * len(self.named), [k in self.articles for k in range(len(self.named))]
        for _, text, linked, _, named in found:
            if named >= 0:
                prose[named] += len(text) - linked
        for k in reversed(range(len(prose))):
            outer, comments = self.named[k]
            if outer >= 0:
                prose[outer] += prose[k]
                around[outer] |= around[k] and not comments
        total = sum(len(text) - linked for _, text, linked, _, _ in found)
        hidden = []
        for k, (outer, comments) in enumerate(self.named):
            main = around[k] if self.articles else 2 * prose[k] > total
            hidden.append(comments or not main or (outer >= 0 and hidden[outer]))
        return hidden

    def _sums(self, own: list[float], share: float) -> list[float]:
        """Pass ``share`` of each container's value on to its parent, from the innermost outwards."""
        for k in range(len(own) - 1, 0, -1):
            own[self.parents[k]] += own[k] * share
        return own

    def scores(self) -> list[float]:
        """How much prose each container holds: its own blocks count fully, deeper ones half a level."""
        own = [0.0] * len(self.parents)
        for container, text, linked, _ in self.blocks:
            own[container] += (len(text) - 2 * linked) * min(1.0, len(text) / 40)
        return self._sums(own, 0.5)

    def path(self, container: int) -> str:
        labels = []
        while container > 0:
            labels.append(self.labels[container])
            container = self.parents[container]
        return "/".join(reversed(labels))

    def find(self, path: str) -> int | None:
        """The container with this path, if the page has it."""
        container = 0
        for label in path.split("/") if path else []:
            container = self.known.get((container, label))
            if container is None:
                return None
        return container

    def widen(self, container: int) -> int:
        """The container around the whole text, where headings or a lead stand outside of its main part.

        The parent is taken while no heading has been found, if what it adds is shorter and mostly not links.
        """
        size = len(self.parents)
        text, links, headings = [0.0] * size, [0.0] * size, [0.0] * size
        for k, words, linked, heading in self.blocks:
            text[k] += len(words)
            links[k] += linked
            headings[k] += heading
        for values in (text, links, headings):
            self._sums(values, 1)
        while not headings[container] and self.labels[self.parents[container]].partition(".")[0] not in ("", "html", "body"):
            parent = self.parents[container]
            more, linked = text[parent] - text[container], links[parent] - links[container]
            if more > text[container] or 2 * linked > more:
                break
            container = parent
        return container

    def text(self, container: int) -> str:
        """The blocks in a container, joined by line breaks."""
        inside = [False] * len(self.parents)
        for k in range(container, len(inside)):
            inside[k] = k == container or (k > 0 and inside[self.parents[k]])
        return "\n".join(text for k, text, _, _ in self.blocks if inside[k])


def votes(page: Page) -> dict[str, float]:
    """Each container's share of the page's prose, by path; those with under a hundredth of the best's are left out."""
    scores = page.scores()
    least = max(scores) / 100
    found = {page.path(k): value for k, value in enumerate(scores) if value > 0 and value >= least}
    total = sum(found.values())
    return {path: value / total for path, value in found.items()}


def main_text(page: Page, paths: list[str]) -> str:
    """The text in the first of ``paths`` where the page has any, or else in its own best container."""
    scores = page.scores()
    known = [k for path in paths if (k := page.find(path)) is not None]
    for container in [*known, scores.index(max(scores))]:
        if text := page.text(page.widen(container)):
            return text
    return ""


def extract_text(pages: DataFrame, candidates: int = 3) -> DataFrame:
    """The main text of every page: page_id, url and text.

    Texts come from the host's best path, or its next ones (up to
    ``candidates``) where a page lacks that, or else from the page's own best container.  A
    page without an url belongs to one nameless host; null and empty pages, and those without
    prose, have an empty text.  Repeated rows stay; other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, str], float] = {}
            for name, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                for path, value in votes(Page(page.as_py())).items():
                    sums[name, path] = sums.get((name, path), 0.0) + value
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in sums], pa.string()), pa.array([k[1] for k in sums], pa.string()),
                 pa.array(list(sums.values()), pa.float64())], ["host", "path", "votes"])

    best = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    winners = materialize(
        pages.select("host", "html").mapInArrow(vote, "host string, path string, votes double")
        .groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= candidates)
        .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "path"))).path.alias("paths")), "paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(Page(page.as_py()), paths or [])
                     for paths, page in zip(batch.column("paths").to_pylist(), batch.column("html"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])
    return pages.join(broadcast_if_small(winners), "host", "left").select(
        "page_id", "url", "paths", "html").mapInArrow(extract, schema)
