"""A web page as a tree of blocks: parsing, and marginal labels by message passing.

Elements that break the flow of text are nodes, and so is every stretch of text between two such breaks. Inline
markup only passes its text on.
"""

from __future__ import annotations

import re
from bisect import bisect
from functools import lru_cache
from html import unescape
from math import exp

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
#: Without an end tag or content of their own; most only stand for white space here.
_EMPTY = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
#: Their content is letters, not markup, and is never shown as text.
_RAW = {name: re.compile(rf"</{name}(?![a-z])", re.I) for name in ("script", "style", "title", "textarea", "iframe", "noframes")}
#: These hold markup whose text is never shown as text.
_HIDDEN = frozenset("button canvas noscript object option select svg template".split())
#: An element whose end tag may be missing, and the starts that end it, up to the nearest element that holds it.
_ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: A comment, a tag (slash, name, attributes) or a declaration. A quoted value may hold ">", unless its quote is never closed.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-z][^\s/>]*)(?:((?:[^>"']++|"[^"]*"|'[^']*')*+)>|([^>]*)>)|[!?/][^>]*>)""", re.I | re.S
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
TEXT = "#text"
_SENTENCE_END = (".", "!", "?", "…", '."', ".”", "。")


@lru_cache(65536)
def _name_parts(named: str) -> tuple[str, ...]:
    """The words that class names and ids are made of, in lower case: "siteMenu-2" gives "site" and "menu"."""
    return tuple(sorted({"." + part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", named[:400])}))


@lru_cache(65536)
def _around(name: str, marks: tuple[str, ...]) -> tuple[str, ...]:
    return tuple("in " + part for part in (name, *marks))


class PageTree:
    """The nodes of one page in page order, each with its parent, features and, in a labelled page, its label.

    A label is given by ``data-main``: "1" for the main text and "0" for anything else; what is inside has the same
    label until another is given.
    """

    def __init__(self, html: str):
        self.parents, self.names, self.marks, self.labels, self.texts = [-1], ["#page"], [()], [0], [""]
        self.lengths, self.linked, self.controls = [0], [0], [0]
        self._open, self._pieces, self._in_link, self._link_letters, self._hidden = [0], [], False, 0, []
        at = 0
        while found := _MARKUP.search(html, at):
            if found.start() > at:
                self._read(html[at : found.start()])
            at = found.end()
            slash, name, attributes, loose = found.groups()
            if not name:
                continue
            name = name.lower()
            if slash:
                self._end(name)
            else:
                self._start(name, attributes or loose or "")
                if name in _RAW and (end := _RAW[name].search(html, at)):
                    at = end.start()
        self._read(html[at:])
        self._end_text()

    def _add(self, name: str, marks: tuple[str, ...], label: int | None, text: str = "", linked: int = 0) -> None:
        parent = self._open[-1]
        self.parents.append(parent)
        self.names.append(name)
        self.marks.append(marks)
        self.labels.append(self.labels[parent] if label is None else label)
        self.texts.append(text)
        self.lengths.append(len(text))
        self.linked.append(linked)
        self.controls.append(0)

    def _read(self, text: str) -> None:
        if text and not self._hidden:
            text = unescape(text) if "&" in text else text
            self._pieces.append(text)
            if self._in_link:
                self._link_letters += len(text)

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(TEXT, (), None, text, min(self._link_letters, len(text)))
            self._pieces, self._link_letters = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _HIDDEN:
            self.controls[self._open[-1]] += tag in ("button", "select")
            self._hidden.append(tag)
        if self._hidden:
            return
        if tag in _INLINE:
            self._in_link |= tag == "a"
        elif tag in _EMPTY or tag in _RAW:
            self._pieces.append(" ")
            self.controls[self._open[-1]] += tag in ("input", "textarea")
            if tag == "hr":
                self._end_text()
        else:
            self._end_text()
            self._end_earlier(tag)
            label, marks = None, ()
            if attributes:
                named = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)}
                marks = _name_parts(" ".join(named[key] for key in ("class", "id", "role", "itemprop") if key in named))
                label = int(named["data-main"] == "1") if "data-main" in named else None
            self._add(tag, marks, label)
            self._open.append(len(self.names) - 1)

    def _end_earlier(self, tag: str) -> None:
        """A new block ends an open paragraph, and a list item or table row the one before."""
        if self.names[self._open[-1]] == "p":
            self._open.pop()
        if tag not in _ENDED_BY:
            return
        ended, holders = _ENDED_BY[tag]
        for at in range(len(self._open) - 1, 0, -1):
            name = self.names[self._open[at]]
            if name in ended:
                del self._open[at:]
            if name in ended or name in holders:
                break

    def _end(self, tag: str) -> None:
        if self._hidden:
            if tag in self._hidden:
                del self._hidden[self._hidden.index(tag) :]
        elif tag in _INLINE:
            self._in_link &= tag != "a"
        elif tag not in _EMPTY and tag not in _RAW:
            for at in range(len(self._open) - 1, 0, -1):
                if self.names[self._open[at]] == tag:
                    self._end_text()
                    self._in_link = False
                    del self._open[at:]
                    break

    def features(self) -> list[tuple[str, ...]]:
        """What tells main text from the rest, per node: its names, and how much of the page's text and links it holds."""
        lengths, linked, controls = list(self.lengths), list(self.linked), list(self.controls)
        for node in range(len(lengths) - 1, 0, -1):
            parent = self.parents[node]
            lengths[parent] += lengths[node]
            linked[parent] += linked[node]
            controls[parent] += controls[node]
        total = max(lengths[0], 1)
        found = [("#page",)]
        for node in range(1, len(lengths)):
            links = _LINKS[bisect((0.01, 0.3, 0.7), linked[node] / max(lengths[node], 1))]
            if self.names[node] == TEXT:
                text = self.texts[node]
                end = "ends a sentence" if text.endswith(_SENTENCE_END) else "ends freely"
                sign = ("copyright",) if text.startswith(("©", "Copyright", "(c)")) else ()
                alone = ("all text of the page",) if lengths[node] > 0.95 * total else ()
                found.append((_TEXT_SIZES[bisect((25, 80, 250), lengths[node])], "text " + links, end, *sign, *alone))
            else:
                share = _SHARES[bisect((0.001, 0.1, 0.4, 0.8), lengths[node] / total)]
                form = ("has fields",) if controls[node] else ()
                parent = self.parents[node]
                around = _around(self.names[parent], self.marks[parent])
                found.append((self.names[node], share, links, *form, *self.marks[node], *around))
        return found


_LINKS = ("no links", "some links", "many links", "links only")
_TEXT_SIZES = ("few letters", "a line", "a paragraph", "a long paragraph")
_SHARES = ("empty", "little of the page", "part of the page", "most of the page", "nearly all of the page")


#: Ratios of two chances stay between this and its inverse, however many children a node has.
_MOST = 1e30


def marginals(parents: list[int], evidence: list[float], enter: float, leave: float) -> tuple[list[float], float, float]:
    """Chance of each node to be main text, and the expected numbers of nodes that enter and leave it.

    ``evidence`` is each node's log potential of being main text against not; ``enter`` is that of an edge from other to
    main text, ``leave`` of the reverse; edges between equal labels have 0. Parents come before their children, and
    the first node is the page, which is not main text. Sums of products go up the tree once and down once.
    """
    count = len(parents)
    entry, exit_ = exp(enter), exp(leave)
    up = [exp(max(-60.0, min(60.0, value))) for value in evidence]  # main text : other, for the node and all below it
    message = [1.0] * count
    for node in range(count - 1, 0, -1):
        ratio = up[node]
        message[node] = change = (exit_ + ratio) / (1.0 + entry * ratio)
        parent = parents[node]
        up[parent] = min(_MOST, max(1 / _MOST, up[parent] * change))
    chance, belief = [0.0] * count, up[:]
    belief[0] = 1 / _MOST
    entered = left = 0.0
    for node in range(1, count):
        ratio = up[node]
        above = belief[parents[node]] / message[node]
        main, other = ratio * (entry + above), 1.0 + above * exit_
        belief[node] = min(_MOST, main / other)
        chance[node] = main / (main + other)
        entered += ratio * entry / (main + other)
        left += above * exit_ / (main + other)
    return chance, entered, left
