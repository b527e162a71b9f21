"""The main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. A small classifier gives each block a cost for
either label; neighbouring blocks, and blocks of one container, pay for differing
labels. The cheapest labelling is a minimum cut of that graph.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|select|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+>?|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VALUES = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""")
HIDDEN = re.compile(r"(?<![^\s=/])hidden(?![^\s=/>])", re.I)
#: Elements that stay open until they are closed and can hold blocks.
CONTAINERS = set("html body div article main section nav header footer aside form ul ol dl table tr menu dialog figure fieldset details blockquote".split())
#: Elements that begin a new block without holding others here.
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th caption pre hr figcaption address legend option summary".split())
BOILERPLATE_TAGS = set("nav footer aside form menu dialog button fieldset".split())
BOILERPLATE_NAMES = set(
    "nav navigation navbar menu breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice notices alert banner "
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion share sharing social "
    "comment comments reply replies disqus respond discussion newsletter subscribe signup related recommended recommendations "
    "popup modal overlay widget login search pagination pager copyright toolbar complementary contentinfo skip".split())
CONTENT_NAMES = set("article content post entry story main body text".split())

#: Log-odds for content. Marked containers outweigh all that neighbours can add.
BIAS, IN_ARTICLE, IN_CONTENT_NAME, IN_BOILERPLATE, IN_PAGE_HEADER = -0.5, 6.0, 2.0, -14.0, -8.0
PARAGRAPH, LIST_ITEM, PER_WORD, LONGEST, LINKED = 1.0, 0.5, 0.05, 2.0, -3.0
ADJACENT, SAME_CONTAINER = 0.6, 0.8


@dataclass
class Block:
    text: str
    score: float
    container: int


@lru_cache(maxsize=4096)
def _named(rest: str) -> frozenset[str]:
    """Lower-case words of an element's class, id and role."""
    return frozenset(w.lower() for m in NAMES.findall(rest) for w in WORDS.findall(" ".join(m)))


@lru_cache(maxsize=4096)
def _hidden(rest: str) -> bool:
    """Whether an element has the attribute ``hidden``, whatever its other attributes say."""
    return "hidden" in rest.lower() and HIDDEN.search(VALUES.sub("=", rest)) is not None


def _container_score(tag: str, rest: str, in_article: bool, named: bool = True) -> float:
    """What a container adds to its blocks; the whole page's and the main element's names say nothing."""
    names = _named(rest) if named and tag not in ("html", "body", "main") else frozenset()
    if tag in BOILERPLATE_TAGS or names & BOILERPLATE_NAMES or _hidden(rest):
        return IN_BOILERPLATE
    if tag == "header" or "header" in names:
        return 0.0 if in_article else IN_PAGE_HEADER
    if tag in ("article", "main"):
        return IN_ARTICLE
    return IN_CONTENT_NAME if names & CONTENT_NAMES else 0.0


def _clear_wrappers(blocks: list[Block], containers: list[tuple[int, str, float]]) -> None:
    """Give back what names cost the containers around main elements and the first article.

    Such names describe the page's layout. Articles that are named as boilerplate
    themselves (comments, teasers) do not count, nor do later ones: those may be either.
    """
    if not any(cost for _, _, cost in containers):
        return
    inner = [i for i, (_, tag, _) in enumerate(containers) if tag == "main"]
    inner += [i for i, (_, tag, cost) in enumerate(containers) if tag == "article" and not cost][:1]
    wrappers = set()
    for i in inner:
        while i := containers[i][0]:
            wrappers.add(i)
    for block in blocks:
        i = block.container
        while i:
            if i in wrappers:
                block.score += containers[i][2]
            i = containers[i][0]


def page_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, each with its log-odds for being content."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, float, bool]] = [("", 0, BIAS, False)]
    # Each container's parent, tag and what its names cost.
    containers: list[tuple[int, str, float]] = [(0, "", 0.0)]
    parts: list[str] = []
    leaf, opened, in_link, linked, place = "", 0, False, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            score = stack[-1][2] + min(LONGEST, PER_WORD * (text.count(" ") + 1)) + LINKED * min(1.0, linked / len(text))
            score += LIST_ITEM if leaf == "li" else PARAGRAPH if leaf else 0.0
            blocks.append(Block(text, score, stack[-1][1]))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * in_link

    for tag in TAG.finditer(page):
        if tag.start() > place:
            add(page[place: tag.start()])
        place = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            parts.append("\n")
        elif name == "a":
            in_link = not tag["end"]
        elif name in CONTAINERS or name == "button":
            close_block()
            leaf = ""
            if not tag["end"]:
                opened += 1
                _, parent, score, in_article = stack[-1]
                own = _container_score(name, tag["rest"], in_article)
                containers.append((parent, name, max(0.0, _container_score(name, tag["rest"], in_article, False) - own) if own < 0 else 0.0))
                stack.append((name, opened, score + own, in_article or name in ("article", "main")))
            elif any(s[0] == name for s in stack):
                while stack.pop()[0] != name:
                    pass
        elif name in BLOCKS:
            close_block()
            leaf = "" if tag["end"] else name
            if not tag["end"] and _named(tag["rest"]) & BOILERPLATE_NAMES:
                parts.append("")
                leaf = "li"
    if place < len(page):
        add(page[place:])
    close_block()
    _clear_wrappers(blocks, containers)
    return blocks


def minimum_cut(scores: Sequence[float], edges: Sequence[tuple[int, int, float]]) -> list[bool]:
    """The labelling that costs least: True where a node joins the positive side.

    A positive score is lost by the label False, a negative one by True, and an edge's
    weight if its ends differ. Nodes whose score outweighs all their edges are decided
    first, which changes no optimum; augmenting paths settle the rest.
    """
    score = list(scores)
    near: list[dict[int, float]] = [{} for _ in score]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    label: list[bool | None] = [None] * len(score)
    waiting = deque(range(len(score)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(score[i]) > sum(near[i].values()) or not near[i] and label[i] is None:
            label[i] = score[i] > 0
            for j, weight in near[i].items():
                score[j] += weight if label[i] else -weight
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    open_nodes = [i for i, known in enumerate(label) if known is None]
    if open_nodes:
        source, sink = len(score), len(score) + 1
        left = {i: dict(near[i]) for i in open_nodes} | {source: {}, sink: {}}
        for i in open_nodes:
            left[source][i], left[i][source] = max(score[i], 0.0), 0.0
            left[i][sink], left[sink][i] = max(-score[i], 0.0), 0.0
        while True:
            came = {source: source}
            queue = deque([source])
            while queue and sink not in came:
                i = queue.popleft()
                for j, room in left[i].items():
                    if room > 1e-9 and j not in came:
                        came[j] = i
                        queue.append(j)
            if sink not in came:
                break
            path, j = [], sink
            while j != source:
                path.append((came[j], j))
                j = came[j]
            flow = min(left[a][b] for a, b in path)
            for a, b in path:
                left[a][b] -= flow
                left[b][a] += flow
        for i in open_nodes:
            label[i] = i in came
    return [bool(x) for x in label]


def main_text(page: str) -> str:
    """The content blocks of a page, one per line."""
    blocks = page_blocks(page)
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if block.container in last:
            edges.append((last[block.container], i, SAME_CONTAINER))
        last[block.container] = i
    keep = minimum_cut([b.score for b in blocks], edges)
    return "\n".join(b.text for b, kept in zip(blocks, keep) if kept)


def extract_main_text(page: Column) -> Column:
    """The main text of an HTML column, in Arrow batches; null and text-free pages give ''."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract(F.coalesce(page, F.lit("")))
