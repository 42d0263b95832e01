"""Main text of web pages, using what pages of one host have in common.

Pages of a host come from a few templates.  Those with the same layout are aligned, as trees, with one of them by
simple tree matching: text that most of them hold in the same place belongs to the template and is taken out;
places where they differ are slots for content.  Slots also hold menus, adverts, forms or comments that change
from page to page; markup tells those apart.

Pages of a host are compared in groups of up to ``GROUP``, so a host of any size is spread over many tasks.  A
layout needs three pages that are no copies of each other; otherwise only markup decides.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Set
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import run_folder

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)>|<[!?/][^>]*>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(?<![\w=-])(hidden)\b|aria-hidden\s*=\s*["']?(true)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text, and those that don't outside the article.
ASIDE = frozenset("nav footer aside button dialog menu input".split())
OUTSIDE = frozenset(["header"])
#: Words that mark an element as no part of the article if they are or end its class, id or role.
MARKS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "footer login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar".split())
#: Names that do so only as a whole: page builders put every piece of text in a something-widget.
WHOLE_MARKS = frozenset(["widget", "hidden"])
#: Words that mark the article itself, wherever they stand in a name.
MAIN = frozenset(["main", "article"])
#: Words that mark readers' comments if a name begins or ends with one, unless it only tells whether there may be any.
COMMENTS = frozenset(["comment", "comments", "disqus"])
COMMENT_STATE = frozenset(["open", "closed", "enabled", "disabled"])
#: Stands for an element that its own attributes hide; no class has this name.
HIDDEN = "[hidden]"
DEEPEST = 150
GROUP = 64
#: Elements whose end tag may be left out: those that the next one ends, and how far out these are looked for.
CELLS = frozenset(["td", "th"])
ENDED = {"li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
         "td": CELLS, "th": CELLS, "tr": frozenset(["tr"])}


class Node:
    """An element with its children, or a piece of text (tag ``#``)."""

    __slots__ = ("tag", "marks", "kids", "text", "place")

    def __init__(self, tag: str, marks: frozenset = frozenset(), text: str = "", place: int = -1):
        self.tag, self.marks, self.text, self.place = tag, marks, text, place
        self.kids: list[Node] = []


def _marks(attributes: str) -> frozenset:
    if "=" not in attributes and "hidden" not in attributes.lower():
        return frozenset()
    words: set[str] = set()
    for name, a, b, c, hidden, aria in ATTRIBUTE.findall(attributes):
        value = a or b or c
        if hidden or aria or name.lower() == "style" and re.search(r"display\s*:\s*none", value, re.I):
            words.add(HIDDEN)
        elif name.lower() != "style":
            # Names such as has-sidebar tell what else the page holds, not what the element is.
            for part in value.split():
                if not re.match(r"(has|no|with|without)[-_]", part, re.I):
                    own = [word.lower() for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", part)]
                    words.update(own[-1:] if len(own) == 1 else [word for word in own[-1:] if word not in WHOLE_MARKS])
                    words.update(MAIN.intersection(own))
                    if own and own[0] in COMMENTS and own[-1] not in COMMENT_STATE:
                        words.add(own[0])
    return frozenset(words)


def parse(page: str) -> Node:
    """The page's tree.  Unclosed elements end where their parents do or, as for p, li or td, where the next one starts.

    Texts are numbered by where they begin.  What lies deeper than ``DEEPEST`` becomes children of the element at that depth.
    """
    root = Node("html")
    stack, at = [root], 0
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        opened.subtract(node.tag for node in stack[depth:])
        del stack[depth:]

    for token in TOKEN.finditer(page):
        if token.start() > at:
            stack[min(len(stack), DEEPEST) - 1].kids.append(Node("#", text=html.unescape(page[at:token.start()]), place=at))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if stack[depth].tag in ("article", "main") and tag in INLINE:
                    break
            continue
        if tag not in INLINE and tag not in VOID and opened["p"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p":
                    close(depth)
                    break
                if stack[depth].tag not in INLINE:
                    break
        ended = ENDED.get(tag, ())
        if any(opened[name] for name in ended):
            for depth in range(len(stack) - 1, 0, -1):
                outer = stack[depth].tag
                if outer in ended:
                    close(depth)
                    break
                if outer == "table" or outer == "tr" and tag in CELLS or tag not in CELLS and tag != "tr" and outer not in INLINE and outer not in ("div", "p"):
                    break
        node = Node(tag, _marks(token[4]))
        stack[min(len(stack), DEEPEST) - 1].kids.append(node)
        if tag not in VOID and not token[4].endswith("/"):
            stack.append(node)
            opened[tag] += 1
    if at < len(page):
        stack[min(len(stack), DEEPEST) - 1].kids.append(Node("#", text=html.unescape(page[at:]), place=at))
    return root


class _Outline:
    """The part of a page that holds texts which another page has too, with a hash of each element's content."""

    __slots__ = ("tag", "key", "kids", "places")

    def __init__(self, node: Node, wanted: set[int]):
        self.tag, self.kids, self.places = node.tag, [], []
        if node.tag == "#":
            self.key = hash(" ".join(node.text.split()))
            self.places = [node.place] if self.key in wanted else []
        else:
            self.kids = [kid for kid in (_Outline(kid, wanted) for kid in node.kids) if kid.places]
            self.places = [place for kid in self.kids for place in kid.places]
            self.key = hash((node.tag, *(kid.key for kid in self.kids)))


def _texts(node: Node, inside: bool = False) -> Iterator[tuple[int, int, int, bool]]:
    """(place, hash, length, inside the article) of each text."""
    inside = inside or node.tag in ("article", "main")
    if node.tag == "#" and (words := node.text.split()):
        text = " ".join(words)
        yield node.place, hash(text), len(text), inside
    for kid in node.kids:
        yield from _texts(kid, inside)


def _aligned(a: _Outline, b: _Outline) -> list[tuple[int, int]]:
    if a.tag != b.tag:
        return []
    return list(zip(a.places, b.places)) if a.key == b.key else _aligned_lists(a.kids, b.kids)


def _aligned_lists(a: list[_Outline], b: list[_Outline]) -> list[tuple[int, int]]:
    """Align children in order.  Equal ones at both ends and equal ones that are unique go first; the gaps between are tried in full."""
    pairs: list[tuple[int, int]] = []
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start].key == b[start].key:
        pairs += zip(a[start].places, b[start].places)
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end].key == b[-1 - end].key:
        end += 1
        pairs += zip(a[-end].places, b[-end].places)
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if not a or not b:
        return pairs
    times_a, times_b = Counter(kid.key for kid in a), Counter(kid.key for kid in b)
    where = {kid.key: j for j, kid in enumerate(b)}
    unique = [(i, where[kid.key]) for i, kid in enumerate(a) if times_a[kid.key] == 1 == times_b[kid.key]]
    if unique:
        # The longest rising sequence of places keeps the order on both sides.
        last, chain, ends = [], [-1] * len(unique), []
        for at, (_, j) in enumerate(unique):
            k = bisect_left(ends, j)
            ends[k:k + 1], last[k:k + 1] = [j], [at]
            chain[at] = last[k - 1] if k else -1
        anchors, at = [(len(a), len(b))], last[-1]
        while at >= 0:
            anchors.append(unique[at])
            at = chain[at]
        i = j = 0
        for next_i, next_j in reversed(anchors):
            pairs += _aligned_lists(a[i:next_i], b[j:next_j])
            if next_i < len(a):
                pairs += zip(a[next_i].places, b[next_j].places)
            i, j = next_i + 1, next_j + 1
        return pairs
    above: list[list] = [[]] * (len(b) + 1)
    for x in a:
        row: list[list] = [[]]
        for j, y in enumerate(b):
            best = max(above[j + 1], row[j], key=len)
            if len(above[j]) + min(len(x.places), len(y.places)) > len(best) and len(found := above[j] + _aligned(x, y)) > len(best):
                best = found
            row.append(best)
        above = row
    return pairs + above[-1]


def match(a: Node, b: Node) -> list[tuple[int, int]]:
    """Places of equal texts in an alignment of two trees that keeps order and depth.

    Elements without a text that the other page has can't add to it and are left out from the start.
    """
    shared = {key for _, key, _, _ in _texts(a)} & {key for _, key, _, _ in _texts(b)}
    return _aligned(_Outline(a, shared), _Outline(b, shared))


def _layout(root: Node) -> tuple:
    """Tags of the page's elements and of their children; several alike in a row count as one."""
    def tags(node: Node) -> list[str]:
        return [tag for tag, _ in groupby(kid.tag for kid in node.kids if kid.tag != "#")]

    outline = ((kid.tag, *tags(kid)) for kid in root.kids if kid.tag not in ("#", "head", "meta", "link", "p"))
    return tuple(kind for kind, _ in groupby(outline))


def template_places(pages: list[Node]) -> list[set[int]]:
    """For each page of one host, the places of its texts that belong to a template."""
    found: list[set[int]] = [set() for _ in pages]
    layouts: dict[tuple, list[int]] = {}
    for i, page in enumerate(pages):
        layouts.setdefault(_layout(page), []).append(i)
    groups = sorted(layouts.values(), key=len)
    # Layouts too rare to learn from are compared with the commonest one.
    rare = [i for group in groups[:-1] if len(group) < 3 for i in group]
    for group in [*(group for group in groups[:-1] if len(group) > 2), groups[-1] + rare]:
        first = pages[group[0]]
        texts = {place: (length, inside) for place, _, length, inside in _texts(first)}
        every = sum(length for length, _ in texts.values())
        written = sum(length for length, inside in texts.values() if inside)
        pairs = {i: match(first, pages[i]) for i in group[1:]}
        counts: Counter[int] = Counter()
        others = 0
        for same in pairs.values():
            # A page that repeats most of the first one, or half of its article, is a copy and says nothing about the template.
            if 10 * sum(texts[x][0] for x, _ in same) <= 9 * every and 2 * sum(texts[x][0] for x, _ in same if texts[x][1]) <= written:
                others += 1
                counts.update(x for x, _ in same)
        constant = {x for x, n in counts.items() if n >= 2 and 2 * n >= others}
        found[group[0]] = constant
        for i, same in pairs.items():
            found[i] = {y for x, y in same if x in constant}
    return found


def main_text(page: str | Node, template: Set[int] = frozenset()) -> str:
    """The article's text without that at the places of the template.

    Each block's white space is made single spaces, and blocks are joined by a space.
    """
    root = page if isinstance(page, Node) else parse(page)

    def written(node: Node, inside: bool) -> int:
        """Length of the text in paragraphs, or of all text if ``inside`` is true."""
        inside = inside or node.tag == "p"
        return len(node.text.strip()) * inside + sum(written(kid, inside) for kid in node.kids)

    # A page without paragraphs is weighed by all its text.
    plain = not written(root, False)
    everything = written(root, plain)

    def left_out(node: Node, marks: frozenset = MARKS | WHOLE_MARKS) -> bool:
        """Whether an element is no part of the article; a name alone never takes the page's main text away."""
        if node.tag in ASIDE or HIDDEN in node.marks or node.marks & COMMENTS:
            return True
        vague = node.tag == "form" or bool(node.marks & marks) and node.tag not in ("article", "main")
        return vague and 2 * written(node, plain) <= everything and not (node.tag == "form" and holds_article(node))

    def holds_article(node: Node) -> bool:
        return any(kid.tag in ("article", "main") or holds_article(kid) for kid in node.kids)

    def articles(node: Node) -> list[Node]:
        if left_out(node):
            return []
        if node.tag in ("article", "main") or node.marks & MAIN and node.tag in ("div", "section"):
            return [node]
        return [found for kid in node.kids for found in articles(kid)]

    blocks: list[list[Node]] = [[]]

    def walk(node: Node, inside: bool) -> None:
        if node.tag == "#":
            blocks[-1].append(node)
            return
        if left_out(node) or not inside and (node.tag in OUTSIDE or left_out(node, OUTSIDE)):
            return
        if node.tag not in INLINE:
            blocks.append([])
        for kid in node.kids:
            walk(kid, inside)
        if node.tag not in INLINE:
            blocks.append([])

    found = articles(root)
    for region in found or [root]:
        for kid in region.kids:
            walk(kid, bool(found))
        blocks.append([])
    # A block goes if all of its text is the template's; fixed words around a varying one stay.
    kept = [block for block in blocks if any(node.text.strip() and node.place not in template for node in block)]
    return " ".join(" ".join("".join(node.text for node in block).split()) for block in kept)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) for each page; the text is empty where a page is null, empty or has no main text.

    Pages without a host in their address are taken as one host's.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "html")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    sources = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    # A stored table of the hosts that need several groups: Spark knows its size when it plans the join.
    large = sources.groupBy("host").count().where(F.col("count") > GROUP)
    large.select("host", F.ceil(F.col("count") / GROUP).alias("groups")).write.parquet(folder)
    part = F.coalesce(F.pmod(F.xxhash64("id"), F.col("groups")), F.lit(0))
    grouped = sources.join(spark.read.parquet(folder), "host", "left").select("host", part.alias("part"), "id", "url", "html")

    def texts(group: pa.Table) -> pa.Table:
        found = [parse(page or "") for page in group["html"].to_pylist()]
        places = template_places(found)
        return pa.table({"id": group["id"], "url": group["url"], "text": pa.array(map(main_text, found, places), pa.string())})

    kind = pages.schema[id_col].dataType.simpleString()
    return grouped.groupBy("host", "part").applyInArrow(texts, f"id {kind}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
