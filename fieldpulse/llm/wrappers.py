"""Main text of web pages, by wrappers inferred for each site.

The pages of a site share a template. A page is read as a tree of block elements; repeated
neighbours, alone or as groups, fold into one element that repeats. Two trees are aligned
element by element: what only one of them has becomes optional, and text that differs becomes
a slot. Merged over all pages of a host this gives a regular expression without unions: the
site's wrapper. Its slots show which part of the template holds the articles: an article or
main element, or else the lowest element with all slots outside menus, sidebars and such.

Wrappers are merged in the tasks that read the pages, then by host and part, then by host, so a
host with a third of all pages is a few small rows by the time it meets in one task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.common import written
from fieldpulse.session import ensure_on_executors

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""",
    re.S,
)
_MARKS = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SKIPPED = frozenset("script style noscript template svg iframe object textarea select title audio video canvas annotation annotation-xml".split())
# A slash ends a tag only where it isn't part of an unquoted address.
_CLOSED = re.compile(r"""(?:^|[\s"'])/\Z""")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meta link nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr html head base "
    "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable "
    "mtd mtext mtr munder munderover semantics".split()
)
# Elements that texts are written with. A wrapper doesn't tell them apart, or each article would add to it.
_TEXTUAL = frozenset("address blockquote figure h1 h2 h3 h4 h5 h6 hgroup ol p pre ul".split())
_VOID = frozenset("br hr input area col embed param source track".split())
# Elements nested deeper than this still part blocks of text but are no part of the tree.
_DEEPEST = 120
# Elements that end at the next one of their group.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_ASIDE_TAGS = frozenset("nav footer aside form button dialog menu fieldset".split())
_MAIN_TAGS = frozenset("article main".split())
_HOLDERS = frozenset("body center div section td".split())
# Words in classes, ids and roles that mark what is not the article, and those that mark the article.
_ASIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "footer header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted "
    "promotion recommended related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_COMMENTS = frozenset("comment comments commentlist disqus replies reply respond".split())
_MAIN = frozenset("article content entry main post story".split())
# Words that go with those in names such as share-buttons or related-posts.
_PARTS = frozenset(
    "area bar block body box button buttons container form group inner item items link links list outer panel posts region section text "
    "thread top bottom left right wrap wrapper".split()
)
# Marks that tell what an element has or allows (has-sidebar, comments-open), not what it is.
_STATE = re.compile(r"(?:has|with|without|no)(?:[-_]|(?=[A-Z])).*|.*[-_](?:open|opened|closed|enabled|disabled)")
# Tags and words that stay beside the article however much text they hold: long menus and discussions are common.
_FIRM_TAGS = _ASIDE_TAGS - {"form", "fieldset"}
_ROLES = _ASIDE | _COMMENTS | _MAIN
_FIRM = _COMMENTS | frozenset("breadcrumb breadcrumbs footer menu nav navbar navigation pager pagination related".split())


def _describe(name: str, rest: str, above: list[dict]) -> tuple[str, bool, bool, bool]:
    """Label of an element, whether its marks say that it is beside the article, and firmly so, and whether they name the article.

    Headings and sections have ids made of their titles, so an id says nothing within an article
    or on a text's own elements. Within what is marked as the article, a name counts only if all
    its words tell what an element is: related-posts, but not related-work.
    """
    found: set[str] = set()
    firm = name in _FIRM_TAGS
    marks = list(_MARKS.finditer(rest)) if "=" in rest else ()
    named = bool(marks) and any(n["label"].split(".")[0] in _MAIN_TAGS for n in above)
    within = named or (bool(marks) and any(n["main"] for n in above))
    for mark in marks:
        if mark[1].lower() == "id" and (named or name in _TEXTUAL):
            continue
        for value in (mark[2] or mark[3] or mark[4] or "").split():
            own = {w.lower() for w in _WORDS.findall(value)}
            if within and not own <= _ROLES | _PARTS:
                continue
            found |= own & _ROLES
            firm = firm or (not _FIRM.isdisjoint(own) and not _STATE.fullmatch(value))
    main = name in _MAIN_TAGS or bool(found & _MAIN)
    aside = name != "body" and (name in _ASIDE_TAGS or bool(found & _COMMENTS) or (not main and bool(found & _ASIDE)))
    return ".".join(["text" if name in _TEXTUAL else name, *sorted(found)]), aside, aside and firm, main


def _lift_marks(root: dict, firm: set[int]) -> None:
    """Take back marks of elements that hold the article itself, such as a page-wide form or a layout with a sidebar.

    An element is not beside the article if it is or holds the page's only article or main
    element, or if it holds most of the text. Of the marks in ``firm`` (ids of elements),
    only a main element takes one back.
    """
    held: dict[int, int] = {}
    holds: dict[int, str] = {}

    def weigh(node: dict) -> None:
        chars, name = node["chars"], node["label"].split(".")[0]
        inner = {name} if name in _MAIN_TAGS else set()
        for part in node["parts"]:
            weigh(part)
            if id(part) not in firm or holds[id(part)] == "main":
                chars += held[id(part)]
                inner.add(holds[id(part)])
        held[id(node)] = chars
        holds[id(node)] = ("main" if "main" in inner else "article" if "article" in inner else "") if chars else ""

    weigh(root)
    while True:
        rest, outside, marked = 0, False, []
        nodes = [(root, False)]
        while nodes:
            node, within = nodes.pop()
            if node["aside"]:
                marked.append(node)
                continue
            within = within or node["label"].split(".")[0] in _MAIN_TAGS
            rest += node["chars"]
            outside = outside or (within and node["chars"] > 0)
            nodes += [(part, within) for part in node["parts"]]
        lifted = [
            n
            for n in marked
            if (holds[id(n)] and not outside and (id(n) not in firm or holds[id(n)] == "main"))
            or (id(n) not in firm and held[id(n)] > 2 * rest)
        ]
        if not lifted:
            return
        max(lifted, key=lambda n: (holds[id(n)] == "main", held[id(n)]))["aside"] = False


def parse(html: str) -> tuple[dict, list[tuple[tuple[str, ...], bool, str]]]:
    """The page's tree, and its blocks of text: path of labels, whether beside the article, text.

    Character references are decoded, white space within a block becomes one space.
    """
    root = {"label": "", "parts": [], "chars": 0, "text": None, "aside": False, "main": False}
    stack, names, found, pieces, deeper = [root], [""], [], [], 0
    firm: set[int] = set()

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            node = stack[-1]
            node["chars"] += len(text)
            node["text"] = text if node["text"] is None else ""
            found.append((stack[1:], text))

    at = 0
    while tag := _TAG.search(html, at):
        if tag.start() > at:
            pieces.append(unescape(html[at : tag.start()]))
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name or (name in _INLINE and name != "body"):
            continue
        if name in _SKIPPED:
            if not tag["end"] and not _CLOSED.search(tag["rest"] or ""):
                close = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = close.end() if close else len(html)
            continue
        end_block()
        if name in _VOID:
            continue
        if tag["end"]:
            if deeper:
                deeper -= 1
            elif name in names:
                while names.pop() != name:
                    stack.pop()
                stack.pop()
            continue
        if names[-1] == "p":
            names.pop()
            stack.pop()
        while names[-1] in _CLOSES.get(name, ()):
            names.pop()
            stack.pop()
        if len(stack) > _DEEPEST:
            deeper += 1
            continue
        label, aside, firmly, main = _describe(name, tag["rest"] or "", stack)
        if name == "header" and not any(n["main"] for n in stack):
            aside = firmly = True
        node = {"label": label, "parts": [], "chars": 0, "text": None, "aside": aside, "main": main}
        if firmly:
            firm.add(id(node))
        stack[-1]["parts"].append(node)
        stack.append(node)
        names.append(name)
    pieces.append(unescape(html[at:]))
    end_block()
    _lift_marks(root, firm)
    return root, [(tuple(n["label"] for n in path), any(n["aside"] for n in path), text) for path, text in found]


def merge(a: dict, b: dict) -> dict:
    """One element that matches both: parts that only one has are optional, differing text is a slot (None to '')."""
    left, right = [p["label"] for p in a["parts"]], [p["label"] for p in b["parts"]]
    parts = []
    if left == right:
        parts = [merge(x, y) for x, y in zip(a["parts"], b["parts"])]
    else:
        for kind, i, j, k, m in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
            if kind == "equal":
                parts += [merge(x, y) for x, y in zip(a["parts"][i:j], b["parts"][k:m])]
            else:
                parts += [p | {"optional": True} for p in (*a["parts"][i:j], *b["parts"][k:m])]
    return a | {
        "parts": fold(parts),
        "chars": a["chars"] + b["chars"],
        "pages": a.get("pages", 1) + b.get("pages", 1),
        "text": a["text"] if a["text"] == b["text"] else "",
        "aside": a["aside"] and b["aside"],
        "optional": a.get("optional", False) or b.get("optional", False),
        "repeated": a.get("repeated", False) or b.get("repeated", False),
    }


def fold(parts: list[dict], longest: int = 4) -> list[dict]:
    """Neighbouring groups of up to ``longest`` elements with equal labels become one group that repeats."""
    for size in range(1, longest + 1):
        out: list[dict] = []
        i = 0
        while i < len(parts):
            group = parts[i : i + size]
            if len(group) == size and len(out) >= size and [p["label"] for p in out[-size:]] == [p["label"] for p in group]:
                out[-size:] = [merge(x, y) | {"repeated": True} for x, y in zip(out[-size:], group)]
                i += size
            else:
                out.append(parts[i])
                i += 1
        parts = out
    return parts


def _folded(node: dict) -> dict:
    # Text itself isn't needed beyond whether it differs, so only its hash is kept.
    text = node["text"] and format(crc32(node["text"].encode("utf-8", "surrogatepass")), "x")
    return node | {"parts": fold([_folded(p) for p in node["parts"]]), "text": text}


def article_path(wrapper: dict) -> list[str]:
    """Path of labels to the element that holds the site's articles; [] is the whole page."""
    named: list[tuple[int, int, list[str]]] = []
    held: dict[int, int] = {}
    single = wrapper.get("pages", 1) == 1

    def visit(node: dict, path: list[str]) -> int:
        """Characters of text in and below the node, outside what is beside the article."""
        if node["aside"]:
            return 0
        # Text that every page repeats is part of the template, not of an article.
        chars = _own(node)
        for part in node["parts"]:
            held[id(part)] = visit(part, [*path, part["label"]])
            chars += held[id(part)]
        if node["main"] and chars:
            named.append((2 if node["label"].split(".")[0] in _MAIN_TAGS else 1, chars, path))
        return chars

    def _own(node: dict) -> int:
        return node["chars"] if single or node["text"] == "" or not node.get("pages", 1) > 1 else 0

    visit(wrapper, [])
    if named:
        return max(named, key=lambda f: f[:2])[2]
    # No element is named as the article: the lowest one that leaves no text out.
    node, path = wrapper, []
    while not _own(node):
        below = [p for p in node["parts"] if held[id(p)]]
        # A lone paragraph or heading is a part of the article; what holds it is the article.
        if len(below) != 1 or not (below[0]["parts"] or below[0]["label"].split(".")[0] in _HOLDERS):
            break
        node = below[0]
        path.append(node["label"])
    return path


def _within(path: tuple[str, ...], main: list[str]) -> bool:
    """Whether ``main`` leads to or above the path; elements may repeat, and other ones may lie between."""
    steps = iter(path)
    return all(label in steps for label in main)


def main_text(html: str, main: list[str] | None) -> str:
    """The article's blocks in page order, joined by spaces.

    ``main`` is the path that the site's wrapper gives. A page without that element, or
    without text in it, is its own wrapper.
    """
    root, blocks = parse(html)
    text = [t for path, aside, t in blocks if not aside and main is not None and _within(path, main)]
    if not text:
        own = article_path(_folded(root))
        text = [t for path, aside, t in blocks if not aside and _within(path, own)]
    return " ".join(text)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) with the wrapper as JSON, from all ``pages`` (host, html)."""
    ensure_on_executors(pages.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        held: dict[str, dict] = {}

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"host": list(held), "part": part % 64, "wrapper": [json.dumps(w) for w in held.values()]})

        for pdf in batches:
            for host, html in zip(pdf["host"], pdf["html"]):
                tree = _folded(parse(html)[0])
                held[host] = merge(held[host], tree) if host in held else tree
            if len(held) > 10_000:  # bounded memory: the rest of these hosts' pages follow in later rows
                yield rows()
                held.clear()
        if held:
            yield rows()

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        trees = [json.loads(w) for w in sorted(pdf["wrapper"])]
        while len(trees) > 1:
            trees = [merge(*trees[i : i + 2]) if i + 1 < len(trees) else trees[i] for i in range(0, len(trees), 2)]
        return pd.DataFrame({"host": [pdf["host"].iloc[0]], "part": [pdf["part"].iloc[0]], "wrapper": [json.dumps(trees[0])]})

    schema = "host string, part int, wrapper string"
    found = pages.select("host", "html").mapInPandas(read, schema)
    by_part = found.groupBy("host", "part").applyInPandas(combine, schema)
    return by_part.groupBy("host").applyInPandas(combine, schema).select("host", "wrapper")


def extract(pages: DataFrame) -> DataFrame:
    """All rows and columns of ``pages`` (url, html) with ``main_text``; empty where there is none.

    Pages of one host share a wrapper; a null url is a host of its own, a null html an empty page.
    """
    hosted = pages.withColumns(
        {
            "_host": F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)),
            "_html": F.coalesce("html", F.lit("")),
        }
    )

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"host": pdf["host"], "_main": [json.dumps(article_path(json.loads(w))) for w in pdf["wrapper"]]})

    wrappers = infer_wrappers(hosted.select(F.col("_host").alias("host"), F.col("_html").alias("html")))
    # Written, so that the join knows the table's size and needs no shuffle of pages while it is small.
    chosen = written(wrappers.mapInPandas(choose, "host string, _main string"), "wrappers")

    def apply(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, main in batches:
            yield pd.Series([main_text(h, json.loads(m) if m else None) for h, m in zip(html, main)], dtype=object)

    joined = hosted.join(chosen.withColumnRenamed("host", "_site"), F.col("_host") == F.col("_site"), "left")
    return joined.withColumn("main_text", F.pandas_udf(apply, "string")("_html", "_main")).select(*pages.columns, "main_text")
