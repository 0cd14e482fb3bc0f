"""A small, forgiving HTML reader: element nodes with features, and text blocks."""

from __future__ import annotations

import html
import re

import numpy as np

_MARKUP = re.compile(r"<(?:!--|/?[a-zA-Z]|[!?/])")
_NAME = re.compile(r"[^\s/>]*")
#: What lies between attributes, and an attribute's name with the equals sign after it.
_BETWEEN = re.compile(r"[\s/]*")
_ATTRIBUTE = re.compile(r"[^\s/>][^\s/>=]*(?:\s*+=\s*+)?")
_BARE = re.compile(r"[^\s>]*")
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_SPACE = re.compile(r"\s+")
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not shown as text.
HIDDEN = set("script style noscript template title textarea svg select".split())
_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.I | re.A) for name in HIDDEN}
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that a new one of the same kind ends.
SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

TAGS = ("p", "div", "li", "ul", "a", "button", "h1", "h2", "table", "blockquote", "section", "nav", "header", "footer", "aside", "article", "main", "form")
#: Word stems of class, id and role that tell what an element is for.
STEMS = (
    "nav", "menu", "foot", "head", "side", "ad", "banner", "promo", "sponsor", "cookie", "notice", "consent", "comment",
    "repl", "share", "social", "relat", "recommend", "subscri", "newsletter", "login", "search", "bread", "pag", "copyright",
    "content", "article", "post", "entry", "main", "body", "story", "text",
)
#: Features that hold for all that lies in an element.
_FIRST, _LAST = TAGS.index("nav"), len(TAGS) + len(STEMS)
FEATURES = len(TAGS) + len(STEMS) + 9


def _tags(source: str):
    """Begin, end, slash, name and attributes of every tag; comments and declarations have no name.

    The tag of a hidden element ends after the element's content.

    Reads forward only.  A quote opens a value only after an equals sign and if
    it is closed further on.  A tag that never ends is not a tag.
    """
    last = {quote: source.rfind(quote) for quote in "\"'"}
    last_end = source.rfind(">")
    at = 0
    while found := _MARKUP.search(source, at):
        begin, at = found.span()
        if found[0] == "<!--":
            end = source.find("-->", begin + 2)
            at = end + 3 if end >= 0 else len(source)
            yield begin, at, "", "", ""
            continue
        if begin > last_end:
            return
        if not found[0][-1].isalpha():
            at = source.find(">", at) + 1
            yield begin, at, "", "", ""
            continue
        name = _NAME.match(source, at - 1)
        at = name.end()
        while (at := _BETWEEN.match(source, at).end()) < len(source) and source[at] != ">":
            attribute = _ATTRIBUTE.match(source, at)
            at = attribute.end()
            if "=" in attribute[0][1:]:
                quote = source[at : at + 1]
                closed = quote in last and quote and at < last[quote]
                at = source.find(quote, at + 1) + 1 if closed else _BARE.match(source, at).end()
        if at >= len(source):  # quotes hide the end of the tag: from here on they mean nothing
            last = dict.fromkeys(last, -1)
            at = source.find(">", name.end())
        kind, attributes, at = name[0].lower(), source[name.end() : at], at + 1
        if kind in HIDDEN and found[0][1] != "/":  # its content is no markup
            closing = _END[kind].search(source, at)
            at = closing.start() if closing else len(source)
        yield begin, at, found[0][1] == "/", kind, attributes


class Page:
    """Nodes in page order (parents first), and text pieces with their node."""

    def __init__(self, source: str):
        self.tag, self.attrs, self.parent = ["#root"], [""], [-1]
        self.pieces: list[tuple[int, int, str]] = []  # node, block, text
        block, stack, at = 0, [0], 0
        outer = [0]  # for each open element the place of the nearest one that is no inline element
        open_: dict[str, int] = {}

        def close(depth: int) -> None:
            for node in stack[depth:]:
                open_[self.tag[node]] -= 1
            del stack[depth:], outer[depth:]

        for begin, end, slash, name, attributes in _tags(source):
            if begin > at:
                self.pieces.append((stack[-1], block, source[at:begin]))
            at = end
            if not name:
                continue
            if name not in INLINE:
                block += 1
            if slash:
                if open_.get(name):
                    depth = len(stack) - 1
                    while self.tag[stack[depth]] != name:
                        depth -= 1
                    close(depth)
                continue
            if name not in INLINE:  # may end an open paragraph or item, with the inline elements left open in it
                depth = outer[-1]
                if self.tag[stack[depth]] == "p" or self.tag[stack[depth]] in SIBLING.get(name, ()):
                    close(depth)
            self.tag.append(name)
            self.attrs.append(attributes)
            self.parent.append(stack[-1])
            if name == "br":
                self.pieces.append((stack[-1], block, " "))
            if name not in VOID:
                outer.append(outer[-1] if name in INLINE else len(stack))
                stack.append(len(self.tag) - 1)
                open_[name] = open_.get(name, 0) + 1
        if at < len(source):
            self.pieces.append((stack[-1], block, source[at:]))

    def features(self) -> np.ndarray:
        """One row per node: tag, attribute words, and size, links, depth and siblings of the subtree."""
        n = len(self.tag)
        own, link, nodes, paragraphs = np.zeros(n), np.zeros(n), np.ones(n), np.zeros(n)
        for node, _, text in self.pieces:
            own[node] += len(text.strip())
        depth, kinds, order = np.zeros(n), {}, np.zeros(n)
        x = np.zeros((n, FEATURES))
        for i in range(n):
            tag, up = self.tag[i], self.parent[i]
            if i:
                depth[i] = depth[up] + 1
                order[i] = kinds.setdefault((up, tag), 0)
                kinds[up, tag] += 1
            if tag in TAGS:
                x[i, TAGS.index(tag)] = 1
            if "=" in self.attrs[i]:
                for found in _NAMED.finditer(self.attrs[i]):
                    for word in re.split(r"[^a-z]+", (found[1] or found[2] or found[3] or "").lower()):
                        for k, stem in enumerate(STEMS):
                            if word.startswith(stem) and (stem != "ad" or word in ("ad", "ads", "advert", "adverts", "advertisement")):
                                x[i, len(TAGS) + k] = 1
        # what an element lies in tells as much as what it is
        for i in range(1, n):
            if self.parent[i] > 1:
                x[i, _FIRST:_LAST] += x[self.parent[i], _FIRST:_LAST]
        np.minimum(x, 1, out=x)
        whole = own.copy()
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            if self.tag[i] == "a":
                link[i] = whole[i]
            if self.tag[i] == "p":
                paragraphs[i] += 1
            whole[up] += whole[i]
            link[up] += link[i]
            nodes[up] += nodes[i]
            paragraphs[up] += paragraphs[i]
        parent = np.maximum(self.parent, 0)
        same = np.array([kinds.get((self.parent[i], self.tag[i]), 1) for i in range(n)])
        x[:, -9:] = np.column_stack([
            np.log1p(whole), link / np.maximum(whole, 1), whole / nodes, depth, same, order,
            whole / np.maximum(whole[parent], 1), np.log1p(paragraphs), whole / max(whole[0], 1),
        ])
        return x

    def text(self, kept: np.ndarray) -> str:
        """Text of the kept nodes: white space evened out within blocks, one line per block."""
        blocks: dict[int, list[str]] = {}
        for node, block, text in self.pieces:
            if kept[node]:
                blocks.setdefault(block, []).append(text)
        lines = (_SPACE.sub(" ", html.unescape("".join(parts))).strip() for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def decode(parent: list[int], chance: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which nothing below a dropped node is kept."""
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    keep, drop = np.log(chance), np.log(1 - chance)
    best = keep.copy()
    for i in range(len(parent) - 1, 0, -1):
        best[parent[i]] += max(best[i], drop[i])
        drop[parent[i]] += drop[i]
    kept = np.zeros(len(parent), bool)
    kept[0] = True
    for i in range(1, len(parent)):
        kept[i] = kept[parent[i]] and best[i] > drop[i]
    return kept
