"""Pages as trees: tolerant parsing, text of blocks, and alignment by simple tree matching."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from math import isqrt

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre "
                   "section summary table tbody td tfoot th thead tr ul".split())
UNSEEN = frozenset("head script style noscript template svg annotation annotation-xml iframe object canvas audio video "
                   "textarea select option button title".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th dd dt".split())
#: Elements that a new one closes, and those that stop the search for one to close.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
KEEPS_OPEN = frozenset("ul ol dl table div section article main body td th blockquote".split())
#: Elements and names that mark what surrounds an article.
SURROUNDING = frozenset("nav footer aside form menu dialog".split())
SURROUNDING_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice alert newsletter subscribe "
    "subscription signup login share sharing social related recommended comment comments commentlist disqus reply "
    "replies popup modal overlay widget pagination pager toolbar search complementary contentinfo".split())
#: Words that only say what kind of part a name is for: "related-posts" is a list of links, "related-work" is prose.
PART_NAMES = frozenset(
    "area articles bar block body bottom box btn button buttons center col column container content count feed form "
    "global group header heading icons inline inner item items js left link links list main media message mobile "
    "module outer page panel policy post posts primary right row secondary section site slot stories sub text thread "
    "title top unit wrap wrapper".split())
#: Names by which an article is a comment or an advert, and by which it only leads to another one.
NO_ARTICLE_NAMES = frozenset("comment comments reply replies ad advert advertisement sponsored".split())
TEASER_NAMES = frozenset("teaser card preview related recommended promo".split())

_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
_DIGITS = re.compile(r"\d+")


@lru_cache(1 << 14)
def _named(names: str, marks: frozenset[str]) -> bool:
    """Whether one of ``names`` has a word of ``marks`` and says nothing else but the kind of part."""
    words = (set(_NAME.findall(name)) for name in names.split())
    return any(own & marks and own <= marks | PART_NAMES for own in words)


@dataclass(slots=True)
class Node:
    tag: str
    names: str = ""
    hidden: bool = False
    inside_article: bool = False
    nested: bool = False
    children: list[Node | str] = field(default_factory=list)

    @property
    def key(self) -> str:
        return f"{self.tag} {self.names}"

    @property
    def teaser(self) -> bool:
        return self.names != "" and _named(self.names, TEASER_NAMES)

    @property
    def surrounds(self) -> bool:
        """Whether this is a menu, header, footer, advert, form or the like, by its tag or names."""
        if self.hidden or self.tag in UNSEEN or self.tag in SURROUNDING:
            return True
        if self.tag == "article":
            return self.names != "" and (_named(self.names, NO_ARTICLE_NAMES) or self.nested and self.teaser)
        return (self.tag == "header" and not self.inside_article
                or self.names != "" and self.tag not in ("html", "body", "main")
                and _named(self.names, SURROUNDING_NAMES))


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Node("")]
        # Where each tag is open, so that an end tag is matched without a search.
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def _close(self, tags: set[str], stops: frozenset[str]) -> None:
        def last(of: Iterable[str]) -> int:
            return max((self.places[tag][-1] for tag in of if self.places[tag]), default=0)

        if (place := last(tags)) > last(stops):
            for node in self.open[place:]:
                self.places[node.tag].pop()
            del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES:
            self._close(CLOSES[tag], KEEPS_OPEN - CLOSES[tag])
        if tag in BLOCKS:
            self._close({"p"}, KEEPS_OPEN)
        parent = self.open[-1]
        node = Node(tag, inside_article=parent.inside_article or tag in ("article", "main"),
                    nested=tag == "article" and bool(self.places[tag]))
        if attrs:
            values = dict(attrs)
            node.names = " ".join(values[a] or "" for a in ("class", "id", "role") if a in values).lower()
            node.hidden = "hidden" in values
        parent.children.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parse(html: str) -> Node:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


def blocks(nodes: list[Node]) -> list[str]:
    """Texts of the blocks below ``nodes``, white space made single, without what surrounds the article."""
    found: list[str] = []
    words: list[str] = []

    def end_block() -> None:
        if text := _SPACE.sub(" ", "".join(words)).strip():
            found.append(text)
        words.clear()

    # A stack instead of recursion: broken pages can nest without bound.
    todo: list[Node | str | None] = list(reversed(nodes))
    while todo:
        node = todo.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            words.append(node)
        elif node.tag == "br":
            words.append(" ")
        elif not node.surrounds:
            if node.tag in BLOCKS:
                end_block()
                todo.append(None)
            todo.extend(reversed(node.children))
    end_block()
    return found


def _separate(node: Node) -> bool:
    """Whether ``node`` is a part of its own beside neighbours of its kind, unlike paragraphs in a row."""
    return node.tag in BLOCKS - TEXT_TAGS or holds_blocks(node)


def holds_blocks(node: Node) -> bool:
    return any(isinstance(c, Node) and c.tag in BLOCKS for c in node.children)


Slot = list[Node]


def slots(node: Node) -> list[Slot]:
    """Child elements that can be seen, neighbouring paragraphs and the like taken together."""
    out: list[Slot] = []
    for child in node.children:
        if isinstance(child, Node) and not child.surrounds:
            if out and out[-1][0].key == child.key and not _separate(child) and not _separate(out[-1][-1]):
                out[-1].append(child)
            else:
                out.append([child])
    return out


def _hashed(*parts: bytes) -> bytes:
    return blake2b(b"\0".join(parts), digest_size=8).digest()


def _digests(page: Node) -> tuple[dict[int, bytes], set[int]]:
    """Digest of the text below each element by its id (empty without text), and
    the elements that hold paragraphs or headings of an article."""
    order, todo = [], [page]
    while todo:
        node = todo.pop()
        order.append(node)
        todo += [c for c in node.children if isinstance(c, Node) and not c.surrounds]
    digests: dict[int, bytes] = {}
    prose: set[int] = set()
    for node in reversed(order):  # children come before their parents
        parts = []
        for child in node.children:
            if isinstance(child, str):
                part = " ".join(child.split()).encode("utf-8", "replace")
            else:
                part = digests.get(id(child), b"")
                if id(child) in prose:
                    prose.add(id(node))
            if part:
                parts.append(part)
        digests[id(node)] = _hashed(*parts) if parts else b""
        if parts and node.inside_article and node.tag in TEXT_TAGS | {"article", "main"}:
            prose.add(id(node))
    return digests, prose


def _number(digest: bytes) -> int:
    return int.from_bytes(digest, "big", signed=True)


@lru_cache(1 << 14)
def _key_number(key: str) -> int:
    # Without numbers, which often count pages.
    return _number(_hashed(_DIGITS.sub("", key).encode("utf-8", "replace")))


@dataclass(slots=True)
class Part:
    """A slot with text as alignment sees it: tag and names, digest of the text, and the parts inside."""

    key: int
    text: int
    slot: Slot = field(default_factory=list)
    fixed: bool = True
    parts: list[Part] = field(default_factory=list)
    shape: int = 0
    size: int = 1


def _measured(parts: list[Part]) -> list[Part]:
    for part in reversed(parts):  # parts come after those that hold them
        part.shape = hash((part.key, *(p.shape for p in part.parts)))
        part.size = 1 + sum(p.size for p in part.parts)
    return parts


def outline(page: Node) -> list[Part]:
    """All parts of a page, the page itself first, each after the one that holds it.

    What holds paragraphs or headings of an article is not ``fixed``: it can't be
    template. Elements without blocks inside are not taken apart.
    """
    digests, prose = _digests(page)
    parts = [Part(0, _number(digests[id(page)]), [page], False)]
    for part in parts:
        if len(part.slot) == 1 and (part is parts[0] or holds_blocks(part.slot[0])):
            for slot in slots(part.slot[0]):
                if texts := [d for node in slot if (d := digests[id(node)])]:
                    # The names of html and body tell pages apart, not places.
                    key = slot[0].tag if slot[0].tag in ("html", "body") else slot[0].key
                    part.parts.append(Part(_key_number(key), _number(_hashed(*texts)), slot,
                                           prose.isdisjoint(map(id, slot))))
            parts += part.parts
    return _measured(parts)


def pack(parts: list[Part]) -> bytes:
    """An outline without its nodes, for ``unpack``."""
    return np.array([(p.key, p.text, len(p.parts)) for p in parts], "<i8").tobytes()


@lru_cache(256)
def unpack(packed: bytes) -> list[Part]:
    rows = np.frombuffer(packed, "<i8").reshape(-1, 3).tolist()
    parts = [Part(key, text) for key, text, _ in rows]
    start = 1
    for part, (_, _, n) in zip(parts, rows):
        part.parts = parts[start:start + n]
        start += n
    return _measured(parts)


#: Pairs of parts that one alignment holds at once; larger ones reach the same result with less memory.
HELD = 1 << 15

Pair = tuple[Part, Part]


def _equal_ends(a: list[Part], b: list[Part]) -> tuple[int, int]:
    """How many parts at the start and at the end are the same in both."""
    def count(pairs: Iterable[Pair]) -> int:
        n = 0
        for x, y in pairs:
            if x.text != y.text or x.shape != y.shape:
                break
            n += 1
        return n

    first = count(zip(a, b))
    return first, count(zip(reversed(a[first:]), reversed(b[first:])))


def _heaviest(n: int, m: int, weights: dict[tuple[int, int], int]) -> tuple[int, list[tuple[int, int]]]:
    """The heaviest choice of pairs out of n and m children that keeps the order of both."""
    best = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n):
        for j in range(m):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weights.get((i, j), 0))
    chosen, i, j = [], n, m
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            chosen.append((i, j))
    return best[n][m], chosen


def _below(root: Part) -> list[Part]:
    parts = [root]
    for part in parts:
        parts += part.parts
    return parts


class _WideAlignment:
    """``align`` for large trees: pairs are weighed row by row and never listed.

    Parts that can't weigh differently against the other tree, as they differ in
    texts that it lacks only, are weighed once. Rows of parts of one shape are compared as arrays.
    """

    def __init__(self, page: Part, pattern: Part) -> None:
        self.roots = page, pattern
        self.like: dict[int, Part] = {}
        self.height: dict[int, int] = {}
        self.texts: dict[int, np.ndarray] = {}
        self.weights: dict[tuple[int, int], int] = {}
        trees = _below(page), _below(pattern)
        shared = {p.text for p in trees[0]} & {p.text for p in trees[1]}
        for tree in trees:
            kinds: dict[tuple, Part] = {}
            for part in reversed(tree):  # children come before their parents
                inner = [self.like[id(p)] for p in part.parts]
                kind = part.key, part.text if part.text in shared else None, *map(id, inner)
                self.like[id(part)] = kinds.setdefault(kind, part)
                self.height[id(part)] = 1 + max((self.height[id(p)] for p in inner), default=0)

    def _texts(self, part: Part) -> np.ndarray:
        if id(part) not in self.texts:
            self.texts[id(part)] = np.array([p.text for p in _below(part)], "i8")
        return self.texts[id(part)]

    def _weight(self, a: Part, b: Part) -> int:
        if a.shape == b.shape:
            return a.size + int((self._texts(self.like[id(a)]) == self._texts(self.like[id(b)])).sum())
        if not (a.parts and b.parts):
            return 1 + (a.text == b.text)
        return self.weights[id(self.like[id(a)]), id(self.like[id(b)])]

    def _split(self, a: Part, b: Part) -> tuple[list[Pair], list[Part], list[Part]]:
        """Children paired for certain, and those of both to choose from."""
        x, y = a.parts, b.parts
        if a.shape == b.shape:
            return list(zip(x, y)), [], []
        first, last = _equal_ends(x, y)
        return ([*zip(x[:first], y[:first]), *zip(x[len(x) - last:], y[len(y) - last:])],
                x[first:len(x) - last], y[first:len(y) - last])

    def _rows(self, y: list[Part]) -> Callable[[Part], np.ndarray]:
        """A function that weighs a part against each of ``y``."""
        keys, texts = (np.array([getattr(q, name) for q in y], "i8") for name in ("key", "text"))
        one_key = (keys == keys[0]).all()
        shapes: defaultdict[int, list[int]] = defaultdict(list)
        for j, q in enumerate(y):
            if q.parts:
                shapes[q.shape].append(j)
        inner = {shape: np.array([self._texts(self.like[id(y[j])]) for j in places])
                 for shape, places in shapes.items()} if len(y) > 1 else {}

        def row(p: Part) -> np.ndarray:
            found = (texts == p.text).astype("i4")
            found += 1
            if not one_key or keys[0] != p.key:
                found[keys != p.key] = 0
            if p.parts:
                for shape, places in shapes.items():
                    if shape == p.shape and inner:
                        found[places] = p.size + (inner[shape] == self._texts(self.like[id(p)])).sum(1)
                    elif y[places[0]].key == p.key:
                        found[places] = [self._weight(p, y[j]) for j in places]
            return found
        return row

    @staticmethod
    def _next(best: np.ndarray, row: np.ndarray) -> np.ndarray:
        row += best[:-1]
        np.maximum(row, best[1:], out=row)
        following = np.zeros_like(best)
        np.maximum.accumulate(row, out=following[1:])
        return following

    def _chosen(self, x: list[Part], y: list[Part]) -> list[Pair]:
        """The pairs that ``_heaviest`` would choose, from few stored rows."""
        row, step = self._rows(y), isqrt(len(x)) + 1
        best, stored = np.zeros(len(y) + 1, "i4"), []
        for i, p in enumerate(x):
            if i % step == 0:
                stored.append(best)
            best = self._next(best, row(p))
        chosen, j = [], len(y)
        for start in reversed(range(0, len(x), step)):
            block = [stored.pop()]
            for p in x[start:start + step]:
                block.append(self._next(block[-1], row(p)))
            i = len(block) - 1
            while i and j:
                if block[i][j] == block[i - 1][j]:
                    i -= 1
                elif block[i][j] == block[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    chosen.append((x[start + i], y[j]))
        return chosen

    def _weigh(self) -> None:
        """Weights of all pairs of unlike shape that can meet below the roots, smaller parts first."""
        todo = [tuple(self.like[id(root)] for root in self.roots)]
        seen = {tuple(map(id, todo[0]))}
        for a, b in todo:
            _, x, y = self._split(a, b)
            kinds = [{id(k): k for p in side if p.parts and (k := self.like[id(p)])}.values() for side in (x, y)]
            for p in kinds[0]:
                for q in kinds[1]:
                    if p.key == q.key and p.shape != q.shape and (id(p), id(q)) not in seen:
                        seen.add((id(p), id(q)))
                        todo.append((p, q))
        for a, b in sorted(todo[1:], key=lambda pair: self.height[id(pair[0])]):
            certain, x, y = self._split(a, b)
            weight = 1 + (a.text == b.text) + sum(self._weight(p, q) for p, q in certain)
            if x and y:
                row, best = self._rows(y), np.zeros(len(y) + 1, "i4")
                for p in x:
                    best = self._next(best, row(p))
                weight += int(best[-1])
            self.weights[id(a), id(b)] = weight

    def result(self) -> tuple[int, list[Pair]]:
        self._weigh()
        found = [self.roots]
        for a, b in found:
            certain, x, y = self._split(a, b)
            found += certain
            if x and y:
                found += self._chosen(x, y)
        return sum(1 + (a.text == b.text) for a, b in found), found


def align(page: Part, pattern: Part) -> tuple[int, list[Pair]]:
    """Simple tree matching: the weight of the best alignment from the root down, and its pairs.

    Paired parts have the same key and paired parents, and keep their order. A
    pair weighs 1, and 1 more if the texts are equal, so that constant parts
    find each other beside optional ones. Trees of one shape are paired part by part.
    """
    pairs = [(page, pattern)]
    # For each pair: children paired for certain, and places of those to choose from.
    sure: list[list[int]] = []
    open_: list[tuple[int, int, dict[tuple[int, int], int]]] = []
    held = 0
    for a, b in pairs:  # grows; a loop, as broken pages nest without bound
        x, y = a.parts, b.parts
        certain: list[Pair] = []
        grid: dict[tuple[int, int], int] = {}
        if a.shape == b.shape:
            certain = list(zip(x, y))
            x = y = []
        elif x and y:
            first, last = _equal_ends(x, y)
            certain = [*zip(x[:first], y[:first]), *zip(x[len(x) - last:], y[len(y) - last:])]
            x, y = x[first:len(x) - last], y[first:len(y) - last]
            held += len(x) * len(y)
            if held > HELD:
                return _WideAlignment(page, pattern).result()
        sure.append(list(range(len(pairs), len(pairs) + len(certain))))
        pairs += certain
        for i, p in enumerate(x):
            for j, q in enumerate(y):
                if p.key == q.key:
                    grid[i, j] = len(pairs)
                    pairs.append((p, q))
        open_.append((len(x), len(y), grid))
    weights = [0] * len(pairs)
    for k in range(len(pairs) - 1, -1, -1):
        n, m, grid = open_[k]
        weights[k] = 1 + (pairs[k][0].text == pairs[k][1].text) + sum(weights[c] for c in sure[k])
        if grid:
            weight, chosen = _heaviest(n, m, {place: weights[c] for place, c in grid.items()})
            weights[k] += weight
            sure[k] += [grid[place] for place in chosen]
    found = [0]
    for k in found:
        found += sure[k]
    return weights[0], [pairs[k] for k in found]


def matched(page: list[Part], patterns: list[bytes]) -> list[tuple[Part, int]]:
    """Parts of a page with their place in the pattern that it resembles most, the first of equals."""
    best, resemblance, places = [], -1.0, {}
    for k, packed in enumerate(patterns):
        pattern = unpack(packed)
        weight, pairs = align(page[0], pattern[0])
        if (own := weight / (page[0].size + pattern[0].size)) > resemblance:
            best, resemblance = pairs, own
            places = {id(part): i * len(patterns) + k for i, part in enumerate(pattern)}
    return [(part, places[id(other)]) for part, other in best]


def template_mark(place: int, text: int) -> int:
    """Digest of a text at a place of a pattern."""
    return _number(_hashed(b"%d" % place, b"%d" % text))
