"""The main text of web pages, found by scoring the page's tree.

Every block of text passes points for its length and commas to the elements around it, fewer
where much of the text is links. The element with the most points holds the article, together
with those of its siblings that score well or read like text too, and short ones before them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<close>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'<])*+)>", re.S)
# For a tag whose end seems to lie within quotes that never close.
_PLAIN_TAG = re.compile(r"<(?P<close>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<attributes>[^>]*)>")
_HINTS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Their content is no markup and ends at their own closing tag.
_RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
           "tt", "u", "var",
           "math", "menclose", "mfrac", "mi", "mn", "mo", "mover", "mpadded", "mroot", "mrow", "ms", "mspace", "msqrt",
           "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}
_NO_TEXT = {"annotation", "annotation-xml", "button", "select", "noscript", "template", "svg", "object", "audio", "video",
            "canvas", "head"}
_OUTSIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "fieldset"}
_ARTICLE = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in class, id or role that mark what stands beside an article.
_BESIDE = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "aside", "banner", "breadcrumb", "breadcrumbs",
           "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
           "gdpr", "login", "masthead", "menu", "menubar", "modal", "nav", "navbar", "navigation", "newsletter",
           "notice", "pager", "pagination", "popup", "promo", "promoted", "promotion", "recommended", "related",
           "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
           "subscribe", "toolbar", "widget"}
# Of these, what can be longer than the article it belongs to.
_COMMENTS = {"comment", "comments", "disqus", "replies", "respond"}
_ADVERTS = {"ad", "ads", "advert", "advertisement", "adverts", "promo", "promoted", "promotion", "sponsor", "sponsored"}
# Words that only tell what kind of box an element is. Within an article, a name counts if it has no other
# words than these and those above: "share-buttons", but not "share-of-market".
_BOXES = {"area", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "card", "container", "content",
          "form", "group", "header", "heading", "icons", "inline", "inner", "item", "items", "label", "left", "link",
          "links", "list", "module", "outer", "panel", "post", "posts", "right", "row", "section", "site", "slot",
          "text", "title", "top", "unit", "wrap", "wrapper", "zone"}
# A class that begins so tells what the element holds or lacks, not what it is.
_HOLDS = {"has", "no", "with", "without"}
_SENTENCE = 25  # characters; less is no text of its own
# Beside the best element, these are judged by their own text.
_PROSE = {"p", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "section"}
_PARAGRAPH = 80  # characters of a text that needs no full stop
_MOST_LINKED = 0.25
_CLOSES_PARAGRAPH = {"dd", "dt", "li", "p"}
_ALIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
_LISTS = {"ul", "ol", "dl", "table"}


# What an element is by its name and attributes.
_SHOWN, _BESIDE_ARTICLE, _APART, _NEVER = range(4)


def _listed(name: str, attributes: str, in_article: bool) -> set[str]:
    """The words of ``_BESIDE`` that name an element."""
    found = set()
    for kind, *values in _HINTS.findall(attributes):
        for value in "".join(values).split():
            parts = [x.lower() for x in _NAME_PARTS.findall(value)]
            if not parts or parts[0] in _HOLDS:
                continue
            # Page builders call every part of an article their widget.
            words = {x for i, x in enumerate(parts) if x in _BESIDE and (x != "widget" or i == 0)}
            if in_article:
                if not set(parts) <= _BESIDE | _BOXES:
                    continue
                if name == "section" and kind == "id":  # made from its title, as a target for links
                    words &= _COMMENTS | _ADVERTS
            found |= words
    return found


def _kind(name: str, attributes: str, in_article: bool, at_top: bool) -> int:
    """Whether an element looks like part of the article.

    ``_BESIDE_ARTICLE`` and ``_APART`` are guesses that the sizes of the page's parts can overrule;
    ``_APART`` is for hidden parts and reader comments, which may well be longer than the article.
    """
    if name in _RAW or name in _NO_TEXT:
        return _NEVER
    if name in _OUTSIDE or (name == "header" and not in_article):
        return _APART if name == "dialog" else _BESIDE_ARTICLE
    if name in _ARTICLE and not in_article or name in ("html", "body") or not attributes:
        return _SHOWN
    if _HIDDEN.search(attributes):
        return _APART
    words = _listed(name, attributes, in_article)
    if name in _HEADINGS or name == "p" and not at_top:  # they share the fate of what holds them, but for adverts
        words = words & _ADVERTS if name == "p" and _listed(name, attributes, True) else set()
    return _APART if words & _COMMENTS else _BESIDE_ARTICLE if words else _SHOWN


class _Page:
    """The page's elements, numbered in page order, and its blocks of text.

    Text in elements that look like no part of the article is only measured, unless they are ``spared``.
    """

    def __init__(self, source: str, spared: frozenset[int] = frozenset()):
        self.names, self.parents, self.kinds = ["page"], [-1], [_SHOWN]
        self.sizes = [0]  # characters directly in each element, without links
        self._spared = spared
        self.blocks: list[tuple[int, str, float]] = []  # element, text, share of it in links
        self._open, self._beside, self._article, self._links = [0], [_SHOWN], [False], 0
        self._count: Counter[str] = Counter()  # open elements by name
        self._text: list[str] = []
        self._linked = 0
        at = start = 0
        tag, last = _TAG, source.rfind(">")
        while (start := source.find("<", start)) >= 0:
            if source.startswith(("<!", "<?"), start):
                found = _TAG.match(source, start)
            else:
                found = tag.match(source, start) if start < last else None
            if not found:
                if start < last and tag is _TAG and _PLAIN_TAG.match(source, start):
                    tag = _PLAIN_TAG  # from here on, so that the rest is not read again for every tag
                else:
                    start += 1
                continue
            self._add(source[at:start])
            at = found.end()
            if name := (found["name"] or "").lower():
                if found["close"]:
                    self._end(name)
                else:
                    self._start(name, found["attributes"])
                    if name in _RAW:
                        end = re.compile(f"</{name}", re.I).search(source, at)
                        at = end.start() if end else len(source)
            start = at
        self._add(source[at:])
        self._flush()

    def _add(self, text: str) -> None:
        if not text or self._beside[-1] == _NEVER:
            return
        if not self._links:
            self.sizes[self._open[-1]] += len(text.strip())
        if self._beside[-1] == _SHOWN:
            self._text.append(text)
            if self._links:
                self._linked += len(text)

    def _flush(self) -> None:
        if self._text:
            whole = "".join(self._text)
            text = " ".join(html.unescape(whole).split())
            if text:
                self.blocks.append((self._open[-1], text, min(1.0, self._linked / len(whole))))
            self._text, self._linked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name == "br" or name in _VOID:
            if name == "hr":
                self._flush()
            elif name == "br":
                self._add(" ")
            return
        if not self._within_line(name):
            self._flush()
            self._close_implied(name)
        number = len(self.names)
        in_article = self._article[-1]
        kind = _SHOWN if number in self._spared else _kind(
            name, attributes, in_article, self.names[self._open[-1]] in ("page", "html", "body"))
        self.names.append(name)
        self.parents.append(self._open[-1])
        self.kinds.append(kind)
        self.sizes.append(0)
        self._open.append(number)
        self._beside.append(max(self._beside[-1], kind))
        self._article.append(in_article or name in _ARTICLE)
        self._links += name == "a"
        self._count[name] += 1

    def _within_line(self, name: str) -> bool:
        """Whether an element leaves the text around it in one block."""
        return name in _INLINE or name in _NO_TEXT or name in _RAW or self._beside[-1] == _NEVER

    def _close_implied(self, name: str) -> None:
        """A new block ends an open paragraph, and a list item or cell the one before it."""
        alike = _ALIKE.get(name, set())
        if not any(self._count[x] for x in ("p", *alike)):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            open_name = self.names[self._open[depth]]
            if open_name == "p" or open_name in alike:
                self._pop(depth)
            elif open_name not in _INLINE:
                if not alike or open_name in _LISTS or open_name not in _CLOSES_PARAGRAPH:
                    break

    def _end(self, name: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1) if self._count[name] else ():
            open_name = self.names[self._open[depth]]
            if open_name == name:
                if not self._within_line(name):
                    self._flush()
                self._pop(depth)
                return
            if name in _INLINE and open_name not in _INLINE:
                return
        if name == "p":
            self._flush()

    def _pop(self, depth: int) -> None:
        closed = Counter(self.names[x] for x in self._open[depth:])
        self._links -= closed["a"]
        self._count -= closed
        del self._open[depth:], self._beside[depth:], self._article[depth:]


def _misjudged(page: _Page) -> frozenset[int]:
    """Elements that look like no part of the article but hold it, or most of the text."""
    names, parents, kinds = page.names, page.parents, page.kinds
    if not any(kind in (_BESIDE_ARTICLE, _APART) for kind in kinds):
        return frozenset()
    sizes, around, scope = page.sizes[:], kinds[:], [0] * len(names)
    marks = [int(kind != _SHOWN) for kind in kinds]
    for x in range(1, len(names)):
        parent = parents[x]
        around[x] = max(around[x], around[parent])
        marks[x] += marks[parent]
        scope[x] = parent if names[parent] in _ARTICLE else scope[parent]
    free = sum(size for size, kind in zip(sizes, around, strict=True) if kind == _SHOWN)
    for x in range(len(names) - 1, 0, -1):
        sizes[parents[x]] += sizes[x]

    holders, article = set(), False
    for tag in _ARTICLE:
        # Teasers and comments can be articles too: they lie deeper in such elements, or are short beside the free text.
        found = max((x for x in range(len(names)) if names[x] == tag and sizes[x]),
                    key=lambda x: (sizes[x] / 4 ** min(marks[x], 9), -x), default=0)
        if found and (around[found] == _SHOWN or sizes[found] * (1 if around[found] == _APART else 4) > free):
            article = True
            while found > 0:
                holders.add(found)
                found = parents[found]

    def is_spared(x: int) -> bool:
        if x in holders:
            return True
        if article and not scope[x] or 2 * sizes[x] <= sizes[scope[x]]:
            return False
        return kinds[x] == _BESIDE_ARTICLE or free < _SENTENCE

    return frozenset(x for x, kind in enumerate(kinds) if kind in (_BESIDE_ARTICLE, _APART) and is_spared(x))


def _article(page: _Page) -> list[str]:
    """The blocks that are the article."""
    names, parents = page.names, page.parents
    points = [0.0] * len(names)
    for element, text, linked in page.blocks:
        while names[element] in _INLINE or names[element] in _CLOSES_PARAGRAPH or names[element] in _HEADINGS:
            element = parents[element]
        own = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked)
        for share in (1, 2, 3, 6):
            if element < 0:
                break
            points[element] += own / share
            element = parents[element]
    best = max(range(len(names)), key=lambda x: (points[x], -x))
    above = best
    while above > 0 and names[above] not in _ARTICLE:
        above = parents[above]
    if above > 0 or best == 0:
        return [text for (_, text, _), part in zip(page.blocks, _parts(page, parents[above]), strict=True) if part == above]

    blocks = [0] * len(names)
    for element, _, _ in page.blocks:
        blocks[element] += 1
    for x in range(len(names) - 1, 0, -1):
        blocks[parents[x]] += blocks[x]
    enough = 0.2 * points[best]
    while parents[best] > 0 and blocks[parents[best]] == blocks[best]:  # a mere wrapper has the siblings
        best = parents[best]

    siblings: dict[int, list[tuple[str, float]]] = {}
    for i, ((element, text, linked), part) in enumerate(zip(page.blocks, _parts(page, parents[best]), strict=True)):
        if part >= 0:
            siblings.setdefault(part, []).append((text, linked))
        elif element == parents[best]:  # text between the siblings
            siblings[-1 - i] = [(text, linked)]
    kept, waiting = [], []
    for part, found in siblings.items():
        size = sum(len(text) for text, _ in found)
        linked = sum(len(text) * share for text, share in found) / size
        reads_well = (part < 0 or names[part] in _PROSE) and (
            size >= _PARAGRAPH and linked < _MOST_LINKED or not linked and found[-1][0].endswith((".", "!", "?", "…", "。")))
        if part == best or part >= 0 and points[part] >= enough > 0 or reads_well:
            kept += [*waiting, *(text for text, _ in found)]
            waiting = []
        elif linked < _MOST_LINKED:  # a title or short section, kept if more of the article follows
            waiting += [text for text, _ in found]
    return kept


def _parts(page: _Page, parent: int) -> list[int]:
    """For each block, the child of ``parent`` that holds it, or -1."""
    part = [-1] * len(page.names)
    for x, above in enumerate(page.parents):
        part[x] = x if above == parent else part[above] if above >= 0 else -1
    return [part[element] for element, _, _ in page.blocks]


def main_text(source: str | None) -> str:
    """The article of one page: its blocks in page order, one a line; empty if there is none.

    White space within a block becomes one space, and character references are decoded. Menus,
    page headers and footers, sidebars, notices, adverts, forms, scripts and reader comments are
    left out, but never an element that holds the article, whatever its name. Broken markup is read
    as far as it goes.
    """
    page = _Page(source or "")
    if spared := _misjudged(page):
        page = _Page(source or "", spared)
    return "\n".join(_article(page)) if page.blocks else ""


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        text = [main_text(x) for x in batch["html"]]
        yield batch[["page_id", "url"]].assign(text=text, n_chars=[len(x) for x in text])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every page.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. A page whose html is null,
    empty or holds no text gets an empty text. Rows are independent, so repeated rows repeat.
    """
    kinds = {x: pages.schema[x].dataType.simpleString() for x in ("page_id", "url")}
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        _extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
