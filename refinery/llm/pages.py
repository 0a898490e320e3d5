"""Main text of web pages by a tree-structured graphical model.

The block elements of a page form a tree. Every node belongs to the page's frame,
its content or its surroundings; its own look (tag, names, length, links) speaks
for one of them, and a potential between parent and child makes neighbours agree. Sum-product messages, first
from the leaves up and then from the root down, give each node's probability of
being content. The text of the likely nodes is the main text.

The potentials are counted on labelled pages: a page with one ``article`` or
``main`` element labels itself. Names that usually mark content or its
surroundings speak for themselves, so that pages of other makes work too. A name
of surroundings makes it likely that they begin at its element, but what lies
inside can outweigh it: an article's wrapper may be named after a sidebar.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.columns import named, with_results

MARKUP = re.compile(r"""<!--.*?(-->|\Z)|<(/?)([a-zA-Z][^\s/>"']*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*+>""", re.S)
UNFINISHED = re.compile(r"<[a-zA-Z/!?][^>]*\Z")
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style title template noscript textarea select svg iframe".split())
#: An opening tag ends an open element of these tags, up to the nearest of the tags after the bar.
ENDS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
ENDS = {tag: tuple(map(set, map(str.split, both))) for tag, both in ENDS.items()}
PARAGRAPH = ({"p"}, set("td th table button".split()))

#: A name that only says what lies inside or beside an element or what it is about, such as has-sidebar, category-cookies
#: or comment-on-policy, and the name of an article's own header.
BESIDE = re.compile(r"(?<![\w-])(?:(?:has|no|with|without|category|cat|tag|topic)[-_][\w-]+|[a-z]+[-_](?:about|of|on)[-_][\w-]+"
                    r"|(?:article|entry|post|story)[-_]?header(?![\w-]))", re.I)
WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

AROUND = set("""
    ad ads advert advertisement advertisements advertising adverts aside banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer form gdpr header
    login masthead menu menus modal nav navbar navigation newsletter notice notices pagination popup promo promotion
    recommended related replies reply respond responses search share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar topbar trending widget""".split())
CONTENT = set("article body content entry main post story text".split())
#: Elements of running text, and names that mark surroundings but on such an element only say what the text is about.
PROSE = set("blockquote dd dt figcaption figure h1 h2 h3 h4 h5 h6 li p pre".split())
SUBJECTS = set("comment consent cookie cookies dialog discussion form header login menu notice notices popup promotion replies "
               "reply respond responses search share sharing social toolbar trending widget".split())
#: Names of surroundings that also stand on elements around a whole page, and words that say so of other names.
WRAPS, WRAPPER = {"form"}, set("container layout outer page wrap wrapper".split())
#: An element that holds one of these is no part of the surroundings for being a wrapper.
PARTS = set("aside banner footer header masthead nav navbar sidebar".split())
ARTICLES = {"article", "main"}
REMARKS = set("comment comments replies reply".split())
#: Log-odds that a name gives to content, and the most that each look learned from labelled pages gives.
NAMED, LEARNED = 5.0, 1.0
FRAME, MAIN, AROUND_IT = range(3)
#: How far an element speaks for surroundings that begin at it.
UNMARKED, HINTED, MARKED = range(3)
#: Log potentials: surroundings that begin at an element without or with a hint, a marked element that doesn't begin
#: them, an element inside them that isn't part of them, and the part of a content name that counts only where content
#: begins in the frame.
BEGIN, PASSED_OVER, LEFT, BEGIN_CONTENT = (-6.0, -2.3), -6.0, -6.0, 2.8
#: The most that content is taken to lie below other elements, and the range of how much of it lies below content.
BELOW_OTHER, BELOW_CONTENT = 0.03, (0.8, 0.9)


@dataclass
class Node:
    parent: int
    tag: str
    names: set[str] = field(default_factory=set)
    mark: int = UNMARKED
    text: int = 0
    linked: int = 0

    def looks(self) -> Iterator[str]:
        """What speaks for or against content; names of marked elements speak by the mark."""
        if self.mark != MARKED:
            yield "tag " + self.tag
            for name in self.names:
                yield "name " + name
        if self.text:
            yield f"length {min(8, self.text.bit_length())}"
            yield f"links {4 * self.linked // self.text}"


def mark_of(tag: str, names: set[str]) -> int:
    """How far tag and names say that surroundings begin at an element."""
    found = (names | {tag}) & AROUND
    if tag in PROSE:
        found -= SUBJECTS
    if tag == "body" or not found:
        return UNMARKED
    whole = tag in ARTICLES and found.isdisjoint(REMARKS)
    return HINTED if whole or found <= WRAPS or not names.isdisjoint(WRAPPER) else MARKED


def read_page(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements in page order, parents first, and the text blocks with their elements."""
    nodes, blocks = [Node(0, "page")], []
    open_: list[tuple[str, int]] = [("page", 0)]
    depths: defaultdict[str, list[int]] = defaultdict(list)  # where each tag stands in open_
    words: list[str] = []
    hinted: list[tuple[int, int]] = []
    links = at = 0

    def add(text: str) -> None:
        if text:
            words.append(text)
            size = len(text) - text.count(" ")
            node = nodes[open_[-1][1]]
            node.text += size
            node.linked += size if links else 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            blocks.append((open_[-1][1], text))

    def close(tags: set[str], within: set[str]) -> None:
        depth = max((depths[t][-1] for t in tags if depths[t]), default=0)
        if depth and all(not depths[t] or depths[t][-1] < depth for t in within):
            end_block()
            while len(open_) > depth:
                depths[open_.pop()[0]].pop()

    last = page.rfind(">") + 1  # no markup ends behind it, so none is looked for there
    while found := MARKUP.search(page, at, last):
        add(page[at:found.start()])
        comment_end, slash, tag, rest = found.groups()
        at = len(page) if comment_end == "" else found.end()
        tag = (tag or "").lower()
        if not tag:
            continue
        if tag in UNSEEN:
            if not slash and not rest.endswith("/"):
                end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
                at = end.start() if end else len(page)
        elif tag in INLINE or tag in EMPTY:
            links = max(0, links + (-1 if slash else 1)) if tag == "a" else links
            if tag in ("br", "wbr", "img"):
                words.append(" " if tag == "br" else "")
            elif tag == "hr":
                end_block()
        elif slash:
            close({tag}, set())
        else:
            end_block()
            close(*ENDS.get(tag, PARAGRAPH))
            above = open_[-1][1]
            names = {w.lower() for m in NAMES.findall(rest) for w in WORD.findall(BESIDE.sub("", "".join(m)))}
            mark = mark_of(tag, names)
            if tag in PARTS or not names.isdisjoint(PARTS) and mark == MARKED:
                for depth, node in hinted:
                    if depth < len(open_) and open_[depth][1] == node:
                        nodes[node].mark = UNMARKED
                hinted.clear()
            nodes.append(Node(above, tag, names, mark))
            if mark == HINTED:
                hinted.append((len(open_), len(nodes) - 1))
            depths[tag].append(len(open_))
            open_.append((tag, len(nodes) - 1))
            links = 0
    add(UNFINISHED.sub("", page[at:]))
    end_block()
    mark_forms(nodes)
    return nodes, blocks


def mark_forms(nodes: list[Node]) -> None:
    """Tell forms to fill in from those around a whole page.

    A form to fill in lies inside an article, or holds no article and less than half of the page's text.
    """
    size, holds = [n.text for n in nodes], [n.tag in ARTICLES for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        size[nodes[i].parent] += size[i]
        holds[nodes[i].parent] |= holds[i]
    inside = [False] * len(nodes)
    for i, node in enumerate(nodes):
        inside[i] = inside[node.parent] or node.tag in ARTICLES
        if node.tag == "form" and (inside[i] or not holds[i] and 2 * size[i] < size[0]):
            node.mark = MARKED


def own_labels(nodes: list[Node]) -> list[bool] | None:
    """Which nodes are content, by the only ``article`` or ``main`` element; None without one."""
    if sum(n.tag in ARTICLES for n in nodes) != 1:
        return None
    labels: list[bool] = []
    for node in nodes:
        inside = bool(labels) and labels[node.parent] and node.mark != MARKED
        labels.append(inside or node.tag in ARTICLES)
    return labels


def in_surroundings(nodes: list[Node]) -> list[bool]:
    """Which nodes are marked or lie inside a marked one, up to an ``article`` or ``main`` element."""
    found: list[bool] = []
    for node in nodes:
        inside = bool(found) and found[node.parent] and node.tag not in ("article", "main")
        found.append(inside or node.mark == MARKED)
    return found


@dataclass(frozen=True)
class PageModel:
    """Likelihood ratios of looks, and how often a child is content below each kind of parent."""

    looks: dict[str, float]
    follows: tuple[float, float]

    def own(self, node: Node) -> tuple[tuple[float, float, float], tuple[int, bool]]:
        """How well a node's look fits the frame, the content and the surroundings, and its key in ``between``."""
        looks = [self.looks.get(x, 0.0) for x in node.looks()]
        named = NAMED in looks
        odds = max(-30.0, min(30.0, sum(looks) - named * BEGIN_CONTENT))
        # Text of surroundings can look like content, so only what begins at an element tells these two apart.
        return (1.0, math.exp(odds), math.exp(max(0.0, odds))), (node.mark, named)

    def between(self) -> dict[tuple[int, bool], list[tuple[float, float, float]]]:
        """By a child's mark and whether it is named as content: for each kind of parent, potentials of the child's kinds."""
        under, over = self.follows
        left = math.exp(LEFT)
        tables = {}
        for mark in (UNMARKED, HINTED, MARKED):
            begin, stay = (1.0, math.exp(PASSED_OVER)) if mark == MARKED else (math.exp(BEGIN[mark]), 1.0)
            for named in (False, True):
                tables[mark, named] = [(stay * (1 - under), stay * under * math.exp(named * BEGIN_CONTENT), begin),
                                       (stay * (1 - over), stay * over, begin), (left * (1 - under), left * under, over)]
        return tables

    def content(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being content, by sum-product over the tree."""
        between, own, tables = self.between(), [[1.0, 0.0, 0.0]], [[]]  # the page as a whole is frame
        for node in nodes[1:]:
            fits, key = self.own(node)
            own.append([*fits])
            tables.append(between[key])
        up = [(1.0, 1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            x, y, z = own[i]
            a, b, c = (p * x + q * y + r * z for p, q, r in tables[i])
            up[i] = a, b, c
            above = own[nodes[i].parent]
            x, y, z = above[0] * a, above[1] * b, above[2] * c
            whole = x + y + z
            above[:] = x / whole, y / whole, z / whole
        found = [(1.0, 0.0, 0.0)]
        for i in range(1, len(nodes)):
            x, y, z = (f / u for f, u in zip(found[nodes[i].parent], up[i]))
            a, b, c = tables[i]
            x, y, z = (own[i][k] * (x * a[k] + y * b[k] + z * c[k]) for k in (FRAME, MAIN, AROUND_IT))
            whole = x + y + z
            found.append((x / whole, y / whole, z / whole))
        return [f[MAIN] for f in found]

    def main_text(self, page: str) -> str:
        nodes, blocks = read_page(page)
        likely = self.content(nodes)
        return "\n\n".join(text for node, text in blocks if likely[node] >= 0.5)


def train_page_model(pages: DataFrame, page: str = "html", most_pages: int = 2000) -> PageModel:
    """Count the potentials on about ``most_pages`` pages, chosen by a hash of the page."""
    share = min(1.0, most_pages / max(1, pages.count()))
    chosen = pages.where(F.pmod(F.xxhash64(named(page)), F.lit(1 << 20)) < int(share * (1 << 20)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                nodes, _ = read_page(text or "")
                labels = own_labels(nodes)
                around = in_surroundings(nodes)
                for i, node in enumerate(nodes if labels else []):
                    total.update((x, labels[i]) for x in node.looks()
                                 if not around[i] or x.startswith(("length", "links")))
                    total["all", labels[i]] += 1
                    if i:
                        total[f"under {labels[node.parent]}", labels[i]] += 1
        yield pa.RecordBatch.from_pydict({
            "look": pa.array([k for k, _ in total], pa.string()), "content": pa.array([c for _, c in total], pa.bool_()),
            "n": pa.array(total.values(), pa.int64())})

    rows = (chosen.select(named(page)).mapInArrow(counted, "look string, content boolean, n bigint")
            .groupBy("look", "content").agg(F.sum("n").alias("n")).collect())
    n = Counter({(r.look, r.content): r.n for r in rows})
    every = [n["all", c] + 1 for c in (False, True)]
    looks = {}
    for look in {look for look, _ in n if not look.startswith(("under", "all"))}:
        ratio = math.log((n[look, True] + 1) / every[1]) - math.log((n[look, False] + 1) / every[0])
        looks[look] = max(-LEARNED, min(LEARNED, ratio))
    looks |= dict.fromkeys(("tag article", "tag main", *("name " + name for name in CONTENT)), NAMED)
    follows = [(n[f"under {above}", True] + 1) / (n[f"under {above}", True] + n[f"under {above}", False] + 2)
               for above in (False, True)]
    low, high = BELOW_CONTENT
    return PageModel(looks, (min(BELOW_OTHER, follows[0]), max(low, min(high, follows[1]))))


def extract_text(df: DataFrame, model: PageModel, page: str = "html", result: str = "text") -> DataFrame:
    """Add the main text of each page: its blocks in page order, with an empty line between them.

    White space inside a block becomes one space. Null and empty pages give an empty text. Very long pages are
    read whole, in time in proportion to their length.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shared.value.main_text(p or "") for p in batch.to_pylist()], pa.string())

    return with_results(df, F.struct(extracted(named(page)).alias(result)), [result])
