"""Main text of web pages, by a tree-structured model of content and surroundings.

Every block element and every run of text is a node that is either main content or not. A node's
name, class and text speak for one or the other, and a child tends to be what its parent is. Sum-
product messages pass from the leaves to the root and back, which gives each node's exact
probability given the whole page. The parent-child potentials are counted on labelled pages; what
features say starts from counts, too, and then follows the gradient of the marks' probability.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.common import sliced
from civicflow.llm.labelled_pages import PAGES
from civicflow.session import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: elements whose content is not text of the page
HIDDEN = frozenset("script style title noscript template textarea select svg iframe object".split())
#: those of them whose content has no tags: only their own end tag ends them
RAW = frozenset("script style title noscript textarea iframe".split())
SCRIPT_MARK = re.compile(r"<!--(?!-?>)|-->|<(/?)script(?=[\s/>])", re.IGNORECASE)
BLOCKS = frozenset("""address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: a start tag ends open elements of these kinds that stand between it and its container
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
SMOOTHING = 0.3
EPOCHS, RATE, DECAY = 300, 0.05, 0.03


@dataclass
class Node:
    parent: int
    features: tuple[str, ...]
    label: bool | None = None
    parts: list[str] = field(default_factory=list)
    text: str = ""
    linked: int = 0


@lru_cache(maxsize=20_000)
def element_features(name: str, attributes: str) -> tuple[tuple[str, ...], str]:
    """What an element's tag says, and its training mark."""
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(
        values.get(a, "") for a in ("class", "id", "role"))).lower())
    return (f"<{name}>", *sorted({w.removesuffix("s") for w in words})), values.get("data-main", "")


def raw_end(page: str, name: str, at: int) -> int:
    """Where the page goes on after an element of RAW whose content starts at ``at``.

    As in browsers, a script inside a comment of a script has an end tag of its own."""
    end, comment, inner = None, False, False
    if name != "script":
        end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(page, at)
    else:
        for mark in SCRIPT_MARK.finditer(page, at):
            if mark[1] is None:
                comment, inner = mark[0] != "-->", inner and mark[0] != "-->"
            elif mark[1] and not inner:
                end = mark
                break
            else:
                inner = comment and not mark[1]
    return page.find(">", end.end()) + 1 or len(page) if end else len(page)


def page_nodes(page: str) -> list[Node]:
    """Block elements and runs of text in page order, each after its parent. Tags that are not closed
    or not opened are mended as browsers do; a page cut short just ends."""
    nodes, stack = [Node(-1, ("<root>",), False)], [("", 0)]
    at, link, run, hidden = 0, 0, None, ""

    def add_text(piece: str) -> None:
        nonlocal run
        if piece and (run or not piece.isspace()):
            if run is None:
                run = Node(stack[-1][1], (), nodes[stack[-1][1]].label)
                nodes.append(run)
            run.parts.append(piece)
            run.linked += len(piece) if link else 0

    while tag := TOKEN.search(page, at):
        if not hidden:
            add_text(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in RAW and hidden != "svg" and not tag[1] and not tag[3].endswith("/"):
            at = raw_end(page, name, at)
        elif hidden or not name:
            hidden = "" if tag[1] and name == hidden else hidden
        elif name in HIDDEN:
            hidden = "" if tag[1] or tag[3].endswith("/") else name
        elif name not in BLOCKS:
            link = max(0, link + (-1 if tag[1] else 1)) if name == "a" else link
            if name == "br":
                add_text(" ")
        else:
            run, link = None, 0
            if tag[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                del stack[depth or len(stack):]
                continue
            while stack[-1][0] in ENDS.get(name, {"p"}):
                stack.pop()
            features, mark = element_features(name, tag[3])
            nodes.append(Node(stack[-1][1], features, {"yes": True, "no": False}.get(mark, nodes[stack[-1][1]].label)))
            if name != "hr":
                stack.append((name, len(nodes) - 1))
    if not hidden:
        add_text(page[at:])
    for node in nodes:
        if node.parts:
            node.text = " ".join(html.unescape("".join(node.parts)).split())
            size = len(node.text)
            node.features = ("text:" + ("word" if size < 25 else "line" if size < 120 else "long"),
                             "linked" if 2 * node.linked > sum(map(len, node.parts)) else "plain")
    return nodes


@dataclass
class Model:
    """``says[f]``: log odds for main content that feature f gives; ``passes[p][c]``: chance that a
    child is c if its parent is p."""

    says: dict[str, float]
    passes: list[list[float]]

    def chances(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being main content, given the whole page."""
        own = []
        for node in nodes:
            odds = math.exp(max(-20.0, min(20.0, sum(self.says.get(f, 0.0) for f in node.features))))
            own.append((1 / (1 + odds), odds / (1 + odds)))
        (aa, ab), (ba, bb) = self.passes
        up, sent = [list(o) for o in own], [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # children stand after their parents
            no, yes = up[i]
            message = (aa * no + ab * yes, ba * no + bb * yes)
            total = message[0] + message[1]
            sent[i] = (message[0] / total, message[1] / total)
            parent = up[nodes[i].parent]
            no, yes = parent[0] * sent[i][0], parent[1] * sent[i][1]
            parent[0], parent[1] = no / (no + yes), yes / (no + yes)
        belief = [tuple(up[0])] * len(nodes)
        for i in range(1, len(nodes)):
            no, yes = (b / s for b, s in zip(belief[nodes[i].parent], sent[i]))
            no, yes = (no * aa + yes * ba) * up[i][0], (no * ab + yes * bb) * up[i][1]
            belief[i] = (no / (no + yes), yes / (no + yes))
        return [yes for _, yes in belief]


def train(pages: list[str] = PAGES) -> Model:
    """Fits the potentials to pages with marked content."""
    seen, moves = (Counter(), Counter()), Counter()
    for page in pages:
        nodes = page_nodes(page)
        for node in nodes[1:]:
            seen[bool(node.label)].update(node.features)
            moves[bool(nodes[node.parent].label), bool(node.label)] += 1
    nodes = [sum(n for (_, label), n in moves.items() if label == kind) + 2 * SMOOTHING for kind in (False, True)]
    says = {f: math.log((seen[1][f] + SMOOTHING) / nodes[1]) - math.log((seen[0][f] + SMOOTHING) / nodes[0])
            for f in {*seen[0], *seen[1]}}
    passes = [[(moves[bool(p), bool(c)] + SMOOTHING) / sum(moves[bool(p), x] + SMOOTHING for x in (False, True))
               for c in (0, 1)] for p in (0, 1)]
    model, marked = Model(says, passes), [page_nodes(page) for page in pages]
    for _ in range(EPOCHS):
        for nodes in marked:
            for node, chance in list(zip(nodes, model.chances(nodes)))[1:]:
                for f in node.features:
                    says[f] += RATE * (bool(node.label) - chance - DECAY * says[f])
    return model


def main_text(page: str, model: Model) -> str:
    nodes = page_nodes(page)
    return "\n\n".join(n.text for n, chance in zip(nodes, model.chances(nodes)) if n.text and chance > 0.5)


def _texts(model: Model):
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = [main_text(page or "", model) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])
    return texts


def page_texts(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html).

    Blocks are parted by an empty line, white space within a block is one space, and character
    references are decoded. A null or empty page, or one without main content, has an empty text."""
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        _texts(model or train()), "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages``."""
    return page_texts(read_table(spark, folder, "pages"))
