"""Text blocks of web pages, and composed pages whose blocks are labelled.

A block is the text between two block-level tags. Its path names the elements
around it: their tags and the words of their class, id and role.
"""

from __future__ import annotations

import random
import re
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that begin a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol option p pre search section select summary table tbody "
    "td textarea tfoot th thead tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text a reader never sees.
UNREAD = frozenset("canvas head iframe noscript object script style svg template title".split())
#: Elements that end where the next of their kind begins, and the elements that such an end can't cross.
_ENDED_BY_NEXT = {
    "li": ("li", {"ul", "ol", "menu"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}), "tr": ("tr", {"table"}), "td": ("td th", {"tr", "table"}),
    "th": ("td th", {"tr", "table"}), "option": ("option", {"select"}), "body": ("head", {"html"})}


class Block(NamedTuple):
    """A block's path (distinct names, outermost first, then its own tag), text, and how much of it is linked."""

    path: str
    text: str
    linked: float


class _Open(NamedTuple):
    tag: str
    path: str
    unread: bool


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Open("", "", False)]
        self._links, self._parts, self._linked = 0, [], 0

    def end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            around = next(e for e in reversed(self._open) if not e.tag or e.tag in BLOCKS)
            self.blocks.append(Block(f"{around.path} in:{around.tag}", text, min(self._linked / len(text), 1.0)))
        self._parts, self._linked = [], 0

    def _end(self, tags: str, limits: set[str] | frozenset[str]) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag in tags.split():
                del self._open[i:]
                return
            if self._open[i].tag in limits:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._links += 1
        if tag in BLOCKS:
            self.end_block()
            self._end("p", BLOCKS - {"p"})
            if tag in _ENDED_BY_NEXT:
                self._end(*_ENDED_BY_NEXT[tag])
        if tag in VOID:
            self._parts.append(" " if tag == "br" else "")
            return
        outer = self._open[-1]
        names = [tag] if tag in BLOCKS else []
        for name, value in attrs:
            if name in ("class", "id", "role") and value and tag in BLOCKS:
                names += re.findall("[a-z]+", value.lower())
        known = set(outer.path.split()) if names else ()
        new = [n for n in dict.fromkeys(names) if n not in known]
        self._open.append(_Open(tag, " ".join([outer.path, *new]) if new else outer.path, outer.unread or tag in UNREAD))

    def handle_endtag(self, tag):
        if tag == "a":
            self._links = max(self._links - 1, 0)
        if tag in BLOCKS:
            self.end_block()
        self._end(tag, frozenset())

    def handle_data(self, data):
        if not self._open[-1].unread:
            self._parts.append(data)
            self._linked += len(data) if self._links else 0


def read_blocks(html: str) -> list[Block]:
    """Non-empty blocks in page order, with character references decoded and white space as single spaces."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


#: How pages name their parts: element or class names, tags of the blocks inside, words often found there, share of linked text.
BESIDE = {
    "menu": ("nav menu navbar navigation breadcrumb breadcrumbs topnav submenu toc", "li a div", "home about contact menu products news", 1.0),
    "header": ("header masthead banner top branding topbar siteheader", "p div h1 h2 a li", "welcome search login sign subscribe", 0.4),
    "footer": ("footer bottom copyright legal colophon siteinfo credits", "p div li", "© copyright rights reserved privacy terms imprint", 0.3),
    "sidebar": ("aside sidebar widget related recommended popular trending rail secondary complementary", "li p h3 div", "related popular recent posts tags archive", 0.7),
    "notice": ("cookie cookies notice consent gdpr alert banner popup modal overlay message dialog", "p div button", "cookies accept consent agree settings notice javascript", 0.1),
    "advert": ("ad ads advert advertisement sponsored promo promotion adsense sponsor banner", "div p a", "advertisement sponsored buy offer sale", 0.3),
    "form": ("form newsletter subscribe search signup login fieldset contact", "label button option p legend", "email name password submit send subscribe search", 0.0),
    "comments": ("comments comment replies reply respond discussion disqus commentlist", "p div li h3", "says reply comment comments wrote report", 0.1),
    "sharing": ("share social sharing buttons follow toolbar meta tools", "li a div", "share facebook tweet email print follow", 0.9),
}
ARTICLE = ("article main content post entry story body text articlebody maincontent blog", "p p p p p p h1 h2 h3 li blockquote td pre dd figcaption div")
#: Elements that hold blocks of a kind, in an article.
_HOLDERS = {"li": ["ul", "ol"], "td": ["table", "table tbody tr"], "dd": ["dl"], "figcaption": ["figure"]}
_FRAMES = "div page wrapper container site layout row col inner wrap section outer".split()


@cache
def _fillers() -> list[str]:
    """Made-up words that say nothing about the part they stand in."""
    draw, syllables = random.Random(0), [a + b for a in "bcdfghklmnprstvwz" for b in "aeiouäé"]
    return ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(50_000)]


def composed_page(draw: random.Random) -> tuple[list[Block], list[bool]]:
    """A made-up page's blocks, and which of them belong to its article.

    Parts come in random number and with random names, some of them inside the
    article. Some parts outside it have no telling name, so that only their
    surroundings and texts tell what they are.
    """
    blocks, labels = [], []
    frame = ["html", "body", *draw.sample(_FRAMES, draw.choice([0, 0, 1, 2]))]

    def words(n: int, typical: list[str], share: float) -> str:
        made = draw.choices(_fillers(), k=n)
        if share:
            made = [draw.choice(typical) if draw.random() < share else word for word in made]
        if draw.random() < 0.05:  # few words, over and over
            made = draw.choices(made[:draw.randint(1, 5)], k=n * draw.randint(1, 10))
        return " ".join(made) + draw.choice([".", ".", "", "?"])

    def add(path: list[str], tag: str, text: str, linked: float, label: bool) -> None:
        blocks.append(Block(" ".join(dict.fromkeys([*path, tag])) + f" in:{tag}", text, linked))
        labels.append(label)

    def beside(kind: str, around: list[str]) -> None:
        names, tags, typical, linked = BESIDE[kind]
        own = draw.sample(names.split(), draw.choice([1, 1, 1, 2])) if around is not frame or draw.random() < 0.95 else []
        path, tag = [*around, *draw.sample(["div", "ul", "section"], draw.choice([0, 1])), *own], draw.choice(tags.split())
        if draw.random() < 0.25:  # text that stands in the part itself
            tag = own[0] if own and own[0] in BLOCKS else "div"
        share = draw.choice([0, 0, 0.2, 0.6]) if own else 0.6
        for _ in range(draw.choice([1, 1, 2, 4, 7])):
            long = draw.random() < (0.5 if kind in ("comments", "notice", "advert", "footer") else 0.1)
            add(path, tag, words(draw.randint(8, 60) if long else draw.randint(1, 8), typical.split(), share),
                float(draw.random() < linked), False)

    for kind in draw.sample(["menu", "header", "notice", "advert", "sharing", "form", "sidebar"], draw.randint(0, 4)):
        beside(kind, frame)
    names, tags = ARTICLE
    own = draw.sample(names.split(), draw.choice([1, 1, 2])) if draw.random() < 0.95 else []
    article = [*frame, *own]
    if draw.random() < 0.8:
        add([*article, *draw.choice([[], [], ["header"]])] if own else article, "h1", words(draw.randint(1, 14), [], 0), 0.0, True)
    for _ in range(draw.choice([1, 3, 6, 12, 20])):
        if draw.random() < 0.06:
            beside(draw.choice(["advert", "sharing", "sidebar", "form", "notice"]), article)
        tag, text = draw.choice(tags.split()), words(draw.choice([1, 1, 3, 12, 30, 80, 150]), [], 0)
        path = [*article, *draw.choice(_HOLDERS.get(tag, [""])).split()]
        for _ in range(draw.randint(5, 60) if draw.random() < 0.05 else 1):  # some lines come many times
            add(path, tag, text, float(draw.random() < 0.03), True)
    if draw.random() < 0.3:
        beside(draw.choice(["comments", "footer", "sharing"]), article)
    for kind in draw.sample(["comments", "footer", "sidebar", "advert", "form", "menu"], draw.randint(0, 4)):
        beside(kind, frame)
    return blocks, labels
