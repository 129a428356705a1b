"""Main text of web pages by minimum cut.

A page becomes a row of text blocks. What a classifier thinks of each block
is its capacity to the source (article) or the sink (everything else). Blocks
that follow each other, and blocks of the same parent, are tied by edges that
are stronger the nearer they lie in the document tree. The minimum cut keeps
the blocks on the article's side.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements without readable text, declarations, and tags whose quoted attributes may hold ">".
# A tag that the page never closes runs to its end, as in a browser.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|template|noscript|svg|iframe|object|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)/?>"
    r"|</?[a-zA-Z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLE = frozenset(["article", "main"])
# Never the article, and elements that some pages wrap around it.
_ASIDE = frozenset("nav footer aside menu dialog".split())
_MAY_WRAP = frozenset(["form", "fieldset"])
# Words in class, id and role that name what is never the article.
_ASIDE_NAME = re.compile(
    r"(?<![a-z])(?:ads?|nav|menu|foot|masthead)(?![a-z])"
    r"|advert|sponsor|promo|cookie|consent|gdpr|notice|comment(?!ar|at)|disqus|repl(?:y|ies)(?![a-z])|navbar|navigation|footer|newsletter|subscri|breadcrumb|pagination|byline|complementary|contentinfo"
)
# Names that pages also give to what holds the article.
_MAY_WRAP_NAME = re.compile(r"(?<![a-z])(?:widget|popup|modal|header)(?![a-z])|banner|sidebar|side-bar")
# Words that an article's own parts may carry: they count as a whole name or before the word for a page element.
_WHOLE_NAME = re.compile(
    r"(?:(?:post|entry|article|page|site)[-_]+)?(?:tags?|share|sharing|social|related|recommended|login|search|meta|toc|legal|alert)"
    r"(?:[-_]+(?:area|bar|block|box|buttons?|container|form|icons?|items|links?|list|posts?|section|stories|wrapper))?"
)
# The header of the article itself, which holds its headline.
_OWN_HEADER = re.compile(r"(?:article|entry|post|story)[-_]+header")
# Names such as has-sidebar or comments-closed say what stands beside or is missing, not what the element is.
_STATE_NAME = re.compile(r"(?:^|[-_])(?:has|have|no|not|non|with|without|hide|show|is|enable|disable)[-_]|[-_](?:enabled|disabled|open|closed|on|off)$")
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none")

#: What counts for a block (positive) or against it.
WEIGHTS = {"start": -0.5, "per_80_chars": 1.0, "most_length": 3.0, "sentence": 1.0, "heading": 1.0, "article": 2.5, "links": -4.0, "aside": -12.0}
#: Stands for an element that can't be the article's wrapper among those that are set aside.
NEVER = 0
#: Within this many elements that are set aside, a further one can't be the article's wrapper.
MOST_WRAPPERS = 8
#: Kept blocks with less than this in their favour are no article.
LEAST_ARTICLE = 3.0
#: Ties to the next block and to the next one of the same parent.
NEXT, SIBLING = 0.6, 0.8


def _set_aside(name: str, attributes: str, article: bool) -> tuple[bool, bool]:
    """Whether an element is never the article, and whether it is set aside unless it turns out to wrap the article."""
    never, may_wrap = name in _ASIDE, name in _MAY_WRAP or (name == "header" and not article)
    if attributes:
        found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
        never |= "hidden" in found or found.get("aria-hidden", "").strip() == "true" or bool(_NOT_SHOWN.search(found.get("style", "")))
        for n in " ".join(found.get(a, "") for a in ("class", "id", "role")).split():
            if _STATE_NAME.search(n):
                continue
            n = _OWN_HEADER.sub("", n)
            never |= bool(_ASIDE_NAME.search(n))
            wrap = _MAY_WRAP_NAME.search(n)
            may_wrap |= bool(wrap and not (article and wrap[0] == "header") or _WHOLE_NAME.fullmatch(n))
    return never, may_wrap


def page_blocks(html: str) -> list[tuple[str, float, int, int, tuple[int, ...]]]:
    """(text, what speaks for it, parent, depth, elements around it that are set aside) for every text block in page order."""
    blocks: list[tuple[str, float, int, int, tuple[int, ...]]] = []
    # Open elements: name, whether inside an article, elements set aside from it, number.
    stack: list[tuple[str, bool, tuple[int, ...], int]] = [("", False, (), 0)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    number = linked = 0
    in_link = False

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            name, article, aside, _ = stack[-1]
            w = WEIGHTS
            value = w["start"] + min(len(text) / 80 * w["per_80_chars"], w["most_length"])
            value += w["sentence"] * (text[-1] in ".!?…。！？\"”»") + w["heading"] * (name in _HEADINGS)
            value += w["article"] * article + w["links"] * min(linked / len(text), 1)
            parent = stack[-2] if len(stack) > 1 else stack[-1]
            blocks.append((text, value, parent[3], len(stack), aside))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if in_link:
                linked += len(text)

    at = 0
    for m in _MARKUP.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        name = m[3]
        if not name:
            continue
        name = name.lower()
        if name == "a":
            in_link = not m[2]
        elif name == "br":
            add(" ")
        elif name in _BLOCKS:
            flush()
            in_link = False
            if m[2]:
                while opened[name]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
            elif name != "hr":
                if stack[-1][0] == "p" or stack[-1][0] == name and name in ("li", "tr", "td", "th", "dt", "dd"):
                    opened[stack.pop()[0]] -= 1
                _, article, aside, _ = stack[-1]
                number += 1
                # The page itself is not aside; where it starts hidden, a script shows it.
                if name not in ("html", "body") and NEVER not in aside:
                    never, may_wrap = _set_aside(name, m[4] or "", article)
                    if never or may_wrap:
                        aside = (*aside, NEVER if never or len(aside) == MOST_WRAPPERS else number)
                opened[name] += 1
                stack.append((name, article or name in _ARTICLE, aside, number))
    add(html[at:])
    flush()
    return blocks


def minimum_cut(values: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Label nodes to minimise the values that go unheeded plus the ties that are cut.

    A node whose value outweighs all its ties takes the value's side in every
    minimum cut; its ties then become part of its neighbours' values. What is
    left is solved by augmenting paths.
    """
    near: list[dict[int, float]] = [{} for _ in values]
    for (a, b), w in ties.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + w
    value, label = list(values), [None] * len(values)
    queue = deque(range(len(values)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(value[i]) >= sum(near[i].values()):
            label[i] = value[i] > 0
            for j, w in near[i].items():
                value[j] += w if label[i] else -w
                del near[j][i]
                queue.append(j)
            near[i] = {}
    rest = [i for i in range(len(values)) if label[i] is None]
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in rest}
    room[source] = {i: value[i] for i in rest if value[i] > 0}
    room[sink] = {}
    for i in rest:
        room[i][sink] = max(-value[i], 0.0)
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, r in room[i].items():
                if r > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            break
        path, i = [], sink
        while i != source:
            path.append((came[i], i))
            i = came[i]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] = room[b].get(a, 0.0) + flow
    for i in rest:
        label[i] = i in came
    return label


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by blank lines.

    Elements that are set aside count against their blocks. Where that leaves
    no article, the one with the most in its favour is taken for the page's
    wrapper, if this outweighs the cost of setting it aside. Comments, footers,
    notices, menus, adverts and hidden elements never are, however short the
    article; a page that has nothing else has an empty text.
    """
    blocks = page_blocks(html or "")
    ties: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, (_, _, parent, depth, _) in enumerate(blocks):
        if i:
            ties[i - 1, i] = NEXT / (1 + abs(depth - blocks[i - 1][3])) * (1.0 if parent == blocks[i - 1][2] else 0.5)
        if parent in last:
            ties[last[parent], i] = ties.get((last[parent], i), 0.0) + SIBLING
        last[parent] = i
    wrappers: set[int] = set()
    while True:
        aside = [next((e for e in b[4] if e not in wrappers), None) for b in blocks]
        keep = minimum_cut([b[1] + WEIGHTS["aside"] * (e is not None) for b, e in zip(blocks, aside)], ties)
        if sum(b[1] for b, k in zip(blocks, keep) if k) >= LEAST_ARTICLE:
            break
        favour: dict[int, float] = {}
        for b, e in zip(blocks, aside):
            if e is not None and NEVER not in b[4]:
                favour[e] = favour.get(e, 0.0) + max(b[1], 0.0)
        best = max(favour, key=favour.__getitem__, default=None)
        if best is None or favour[best] <= -WEIGHTS["aside"]:
            break
        wrappers.add(best)
    return "\n\n".join(b[0] for b, k in zip(blocks, keep) if k)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h.as_py()) for h in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Character references are decoded and white space within a block is one
    space. A null or empty page has an empty text; broken markup is read as
    far as it goes. Repeated rows stay. A page is read whole in one task, in time
    that grows with its length.
    """
    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return pages.select(*columns).mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
