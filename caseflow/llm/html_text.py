"""Main text of web pages by a probabilistic model of the page's tree.

Every block element is content or not.  A node speaks for itself by its tag,
its names and the look of its text, and its parent speaks for it too: the
state of a child depends on that of its parent.  Messages passed up and down the tree
(sum-product) turn both into the probability that a node is content given the
whole page.  The potentials are counted from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from html import unescape
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from caseflow.llm.tokens import slices

#: Elements whose content is never shown, or read up to their own closing tag; without one, to the end of the page.
RAW = frozenset("script style title textarea noscript iframe template xmp noframes".split())
#: Elements passed over with their content if they are closed; otherwise the page goes on after the opening tag.
SKIPPED = frozenset("svg object select annotation annotation-xml".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr br img
    math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace
    msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics
    circle defs ellipse g line path polygon polyline rect stop use""".split())
#: An opening tag closes these open elements, as browsers do.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head"}}
#: Elements that closing by CLOSES doesn't reach beyond.
BARRIERS = frozenset("table ul ol dl div section article aside nav main body html".split())
#: Words in an element's tag, class, id or role, by what they tell.
NAMES = {"side": """aside ad ads advert advertisement banner breadcrumb breadcrumbs byline comment comments consent cookie cookies
                 disqus footer form gdpr header login masthead menu meta modal nav navbar navigation newsletter notice
                 pager pagination popup promo promoted recommended related replies reply search share sharing sidebar
                 signup site skip social sponsor sponsored subscribe tags toolbar widget complementary contentinfo alert""".split(),
         "text": "article content entry main post prose story text".split()}
_KIND = {w: kind for kind in ("text", "side") for w in NAMES[kind]}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)[^>]*>""", re.S)
_NAME = re.compile(r"""\b(class|id|role|data-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class Node:
    """A block element with the text blocks directly inside it."""

    __slots__ = ("tag", "parent", "names", "within", "chars", "linked", "stops", "label")

    def __init__(self, tag: str, parent: Node | None, attributes: str = ""):
        self.tag, self.parent = tag, parent
        found = {k.lower(): v.strip("\"'") for k, v in _NAME.findall(attributes)} if "=" in attributes else {}
        words = [tag, *re.split(r"[^a-z]+", " ".join(v for k, v in found.items() if k != "data-label").lower())]
        kinds = {_KIND[w] for w in words if w in _KIND}
        self.names = "side" if "side" in kinds else "text" if kinds else "none"
        #: The same of the nearest element around it that tells anything.
        self.within = "none" if not parent else parent.names if parent.names != "none" else parent.within
        self.label = {"main": 1, "other": 0}.get(found.get("data-label"), parent.label if parent else 0)
        self.chars = self.linked = self.stops = 0

    def features(self) -> tuple[tuple[str, str], ...]:
        """What the node shows by itself."""
        size = "none" if not self.chars else "short" if self.chars < 40 else "line" if self.chars < 120 else "long"
        links = "none" if not self.chars else "most" if 2 * self.linked > self.chars else "few"
        return (("tag", self.tag), ("names", self.names), ("within", self.within), ("size", size), ("links", links),
                ("stops", "some" if self.stops else "none"))


def _ends(html: str, tag: str) -> dict[int, int]:
    """Where each closed element ``tag`` ends, by where it starts."""
    opened, ends = [], {}
    for found in _TOKEN.finditer(html):
        if (found[2] or "").lower() != tag:
            continue
        if not found[1]:
            if not found[3].endswith("/"):
                opened.append(found.start())
        elif opened:
            ends[opened.pop()] = found.end()
    return ends


def parse(html: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """(nodes, parents first; text blocks in page order with their nodes) of a page.

    Character references are decoded and white space in a block is one space.
    """
    root = Node("#page", None)
    nodes, blocks, text = [root], [], []
    here, links, at = root, 0, 0
    ends_of: dict[str, dict[int, int]] = {}

    def close_block() -> None:
        words = " ".join("".join(text).split())
        text.clear()
        if words and here.tag != "option":
            blocks.append((here, words))
            here.chars += len(words)
            here.stops += words.count(". ") + words.count(", ") + words.endswith((".", "!", "?"))

    while at < len(html):
        found = _TOKEN.search(html, at)
        piece = unescape(html[at:found.start() if found else len(html)])
        text.append(piece)
        if links:
            here.linked += len(piece.strip())
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in SKIPPED:
            if not closing:
                if tag not in ends_of:
                    ends_of[tag] = _ends(html, tag)
                at = ends_of[tag].get(found.start(), at)
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            if tag in ("br", "mtd"):
                text.append(" ")
            continue
        close_block()
        links = 0
        if closing:
            up = here
            while up is not root and up.tag != tag:
                up = up.parent
            here = up.parent if up is not root else here
        elif tag not in VOID:
            ends = CLOSES.get(tag, {"p"})
            up = here
            while up is not root and up.tag not in BARRIERS:
                if up.tag in ends:
                    here = up.parent
                up = up.parent
            if tag == "body" and here.tag == "head":
                here = here.parent
            here = Node(tag, here, attributes)
            nodes.append(here)
    close_block()
    return nodes, blocks


class PageModel:
    """Potentials of nodes and of parent-child pairs, and the marginals they give."""

    def __init__(self, pages: Sequence[str]):
        """Count the potentials from pages whose elements carry ``data-label`` ("main" or
        "other"), which holds for everything inside until another one."""
        seen: dict = {}
        kinds: dict[str, set] = {}
        pairs = [[1.0, 1.0], [1.0, 1.0]]
        total = [1.0, 1.0]
        for page in pages:
            for node in parse(page)[0]:
                total[node.label] += 1
                if node.parent:
                    pairs[node.parent.label][node.label] += 1
                for name, value in node.features():
                    kinds.setdefault(name, set()).add(value)
                    seen.setdefault((name, value), [0, 0])[node.label] += 1
        self.shows = {f: tuple(math.log((n + 0.3) / (total[s] + 0.3 * (len(kinds[f[0]]) + 1))) for s, n in enumerate(counts))
                      for f, counts in seen.items()}
        self.child = [[n / sum(row) for n in row] for row in pairs]

    def marginals(self, nodes: list[Node]) -> dict[Node, float]:
        """Probability of each node to be content, given the whole page."""
        up: dict[Node, list[float]] = {}
        own: dict[Node, list[float]] = {}
        for node in nodes:
            score = [0.0, 0.0]
            for feature in node.features():
                for s, v in enumerate(self.shows.get(feature, (0.0, 0.0))):
                    score[s] += v
            top = max(score)
            own[node] = [math.exp(score[0] - top), math.exp(score[1] - top)]
        for node in reversed(nodes):  # children before parents
            belief = own[node]
            message = [self.child[s][0] * belief[0] + self.child[s][1] * belief[1] for s in (0, 1)]
            scale = sum(message)
            up[node] = [m / scale for m in message]
            if node.parent:
                above = own[node.parent]
                above[0] *= up[node][0]
                above[1] *= up[node][1]
                scale = above[0] + above[1]
                above[0] /= scale
                above[1] /= scale
        out = {}
        for node in nodes:
            belief = own[node]
            if node.parent:  # what the rest of the page says: the parent's belief without this branch
                parent = out[node.parent]
                rest = [(1 - parent) / max(up[node][0], 1e-300), parent / max(up[node][1], 1e-300)]
                belief = [belief[s] * (rest[0] * self.child[0][s] + rest[1] * self.child[1][s]) for s in (0, 1)]
            else:
                belief = [belief[0], belief[1] * 1e-3]  # a page as a whole is not an article
            out[node] = belief[1] / (belief[0] + belief[1])
        return out

    def main_text(self, html: str | None) -> str:
        """The page's content blocks, one to a line."""
        nodes, blocks = parse(html or "")
        content = self.marginals(nodes)
        return "\n".join(text for node, text in blocks if content[node] >= 0.5)


def labelled_pages() -> list[str]:
    """The labelled pages that come with the library."""
    folder = files("caseflow.llm") / "labelled_pages"
    return [p.read_text("utf-8") for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".html")]


def extract_text(pages: DataFrame, model: PageModel, html: str = "html") -> DataFrame:
    """``pages`` with their main text in column ``text`` in place of ``html``.

    A null or empty page, and one without content, has an empty text.  All other
    columns and repeated rows pass through.
    """
    kept = [c for c in pages.columns if c != html]
    if "text" in kept:
        raise ValueError("rename the column text first")
    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField("text", T.StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, html)):
            found = pa.array([model.main_text(h) for h in batch.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], names=schema.names)

    return pages.mapInArrow(read, schema)
