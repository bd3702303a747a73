"""Main text of web pages by wrapper induction.

A page is read as a tree of its block elements, in which runs of alike siblings
are one slot.  The trees of a host's pages are aligned with that of one of its
pages by simple tree matching.  A slot whose text most pages share with pages
of other content belongs to the host's template, together with these shared
texts; a page of another text there keeps it.  Elements that never hold the
article, such as menus, forms and comments, are left out wherever they stand,
unless the article itself lies in them.
"""

from __future__ import annotations

import html
import re
import sys
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridspread.llm.frames import derive, free_name, settled, settled_small
from gridspread.llm.urls import split_url

#: Inside a tag, quoted values may hold any character.
_INSIDE = r"""(?:[^<>"']++|"[^"]*"|'[^']*')*+"""
#: Comments, elements whose content is no text, declarations, and tags.  An element closed in its own tag has no content.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|iframe)(?=[\s/]){_INSIDE}(?<=/)>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select|button)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)({_INSIDE}|[^<>]*)>", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
BLOCKS = frozenset(
    "html body main article section div header footer nav aside form fieldset figure figcaption blockquote pre "
    "address ul ol li dl dt dd table thead tbody tfoot tr td th caption h1 h2 h3 h4 h5 h6 p hr details summary".split())
#: Elements that end an open paragraph are all blocks; these end their own kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}}
SIDE_TAGS = frozenset("nav footer aside form fieldset header".split())
#: Words of class, id and role that mark what isn't the article.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer discussion footer header login menu nav navbar navigation newsletter notice notices popup promo "
    "related replies respond search share sharing sidebar social sponsored subscribe widget".split())
#: Elements that are never left out for their names.
HOLDERS = frozenset("html body main article".split())
#: Elements that show where the article is.
SIGNS = frozenset("main article h1".split())
SPACE = re.compile(r"\s+")
#: Least pages of a host, and share of them, that make a slot part of the template.
MIN_PAGES = 4
TEMPLATE_SHARE = 0.5
#: Share of a host's pages that have each text of a template slot; copies of an article have less.
TEXT_SHARE = 0.3


@dataclass
class Node:
    tag: str
    key: str
    side: bool = False
    children: list[Node] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)


def parse(page: str | None) -> Node:
    """The tree of block elements; unclosed elements end where they must."""
    root = Node("", "")
    stack, held, order, at, hidden = [root], [], 0, 0, False
    page = page or ""

    def flush():
        nonlocal order
        if held:
            text = SPACE.sub(" ", html.unescape("".join(held))).strip()
            held.clear()
            if text:
                stack[-1].texts.append((order, text))
                order += 1

    for m in MARKUP.finditer(page):
        if m.start() > at:
            held.append(page[at: m.start()])
        at = m.end()
        tag = m[3] and m[3].lower()
        if tag == "br":
            held.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if m[2]:
            if any(n.tag == tag for n in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        while stack[-1].tag == "p":
            stack.pop()
        while stack[-1].tag in SIBLINGS.get(tag, ()):
            stack.pop()
        names = [v.strip("\"'").lower() for v in ATTRIBUTE.findall(m[4])] if m[4] else []
        side = tag in SIDE_TAGS and not (tag == "header" and any(n.tag == "article" for n in stack))
        side = side or tag not in HOLDERS and any(w in SIDE_NAMES for v in names for w in re.split(r"[^a-z]+", v))
        hidden = hidden or tag in SIGNS and any(n.side for n in stack)
        node = Node(tag, ".".join([tag, *names]), side)
        stack[-1].children.append(node)
        if tag != "hr":
            stack.append(node)
    held.append(page[at:])
    flush()
    if hidden:
        _open_holders(root)
    return root


def _open_holders(root: Node) -> None:
    """Unmarks side elements that hold the article: one of ``SIGNS`` and more
    text than all of the page outside side elements."""
    size = lambda node: sum(len(text) for _, text in node.texts)
    outside, stack = 0, [root]
    while stack:
        node = stack.pop()
        if not node.side:
            outside += size(node)
            stack += node.children
    nodes = [root]
    for node in nodes:
        nodes += node.children
    seen: dict[int, tuple[int, bool]] = {}
    for node in reversed(nodes):  # children first
        inner = [seen[id(c)] for c in node.children if not c.side]
        length = size(node) + sum(n for n, _ in inner)
        sign = node.tag in SIGNS or any(s for _, s in inner)
        seen[id(node)] = length, sign
        if node.side and sign and length > outside:
            node.side = False


def slots(root: Node) -> dict[str, list[tuple[int, str]]]:
    """Texts by the path of their slot; alike siblings share one."""
    found: dict[str, list[tuple[int, str]]] = {}

    stack = [(root, "")]
    while stack:
        node, path = stack.pop()
        if node.texts:
            found.setdefault(path, []).extend(node.texts)
        stack += [(c, f"{path}/{c.key}") for c in node.children]
    return found


def _tree(paths: list[str]) -> dict:
    tree: dict = {}
    for path in paths:
        at = tree
        for key in path.split("/")[1:]:
            at = at.setdefault(key, {})
    return tree


def match_trees(a: dict, b: dict, above_a: str = "", above_b: str = "") -> tuple[int, dict[str, str]]:
    """Simple tree matching: the most nodes of two ordered trees that can be
    paired with equal tags in equal order, and the pairs by path."""
    left, right = list(a.items()), list(b.items())
    best = [[(0, ())] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, (ka, ca) in enumerate(left, 1):
        for j, (kb, cb) in enumerate(right, 1):
            choice = max(best[i - 1][j], best[i][j - 1], key=lambda x: x[0])
            if ka.partition(".")[0] == kb.partition(".")[0]:
                pa, pb = f"{above_a}/{ka}", f"{above_b}/{kb}"
                size, pairs = match_trees(ca, cb, pa, pb)
                # equal names decide between siblings of one tag
                size += 1 + best[i - 1][j - 1][0] + (ka == kb)
                if size > choice[0]:
                    choice = (size, (best[i - 1][j - 1][1], pairs, (pa, pb)))
            best[i][j] = choice
    size, chain = best[-1][-1]
    pairs = {}
    while chain:
        chain, inner, (pa, pb) = chain
        pairs |= inner
        pairs[pa] = pb
    return size, pairs


def align(paths: list[str], model: list[str]) -> dict[str, str]:
    """The slot of the model page for each path; unmatched ones keep their own."""
    if paths == model:
        return {}
    # the matching goes as deep as the pages are nested
    depth = max(path.count("/") for path in [*paths, *model])
    sys.setrecursionlimit(max(sys.getrecursionlimit(), depth + 1000))
    return match_trees(_tree(paths), _tree(model))[1]


def _digest(texts: list[tuple[int, str]]) -> int:
    return xxh3_64_intdigest("\n".join(t for _, t in texts)) >> 1


def shared_slots(found: dict[str, list[tuple[int, str]]], template: dict[str, set[int]], names: dict[str, str]) -> set[str]:
    """The template's slots in which a page has nothing but shared text."""
    shared, own = set(), set()
    for path, texts in found.items():
        slot = names.get(path, path)
        if slot in template:
            (shared if _digest(texts) in template[slot] else own).add(slot)
    return shared - own


def article(root: Node, template: set[str], names: dict[str, str]) -> str:
    """The content blocks in page order, one to a line."""
    main, rest, stack = [], [], [(root, "", False)]
    while stack:
        node, path, inside = stack.pop()
        if node.side:
            continue
        inside = inside or node.tag in ("article", "main")
        if names.get(path, path) not in template:
            (main if inside else rest).extend(node.texts)
        stack += [(c, f"{path}/{c.key}", inside) for c in node.children]
    return "\n".join(text for _, text in sorted(main or rest))


def main_texts(df: DataFrame, page: str = "html", url: str = "url", name: str = "main_text",
               keep: list[str] | None = None) -> DataFrame:
    """Adds ``name``, the main text of every page, to the columns ``keep``.

    Blocks of text are joined by line breaks; null and empty pages have an
    empty text.  Pages without a host form a host of their own, and repeated
    pages count once when templates are found.
    """
    keep = df.columns if keep is None else keep

    def prepare():
        def outline(urls, pages):
            out = []
            for u, p in zip(urls, pages):
                found = slots(parse(p))
                paths = sorted(found)
                digests = [_digest(found[s]) for s in paths]
                out.append((split_url(u)[0], paths, digests, xxh3_64_intdigest(repr(digests)) >> 1))
            return out
        return outline

    outlines = settled(derive(df, [url, page], "o", "host string, paths array<string>, digests array<bigint>, whole bigint",
                              prepare, []).select("o.*").dropDuplicates(["host", "whole"]))
    models = settled_small(outlines.groupBy("host").agg(F.min_by("paths", "whole").alias("model"), F.count("*").alias("pages"))
                           .where(F.col("pages") >= MIN_PAGES))

    def prepare_slots():
        def aligned(paths, model, digests):
            out = []
            for p, m, d in zip(paths, model, digests):
                names = align(p, m)
                out.append(([(names.get(s, s), x) for s, x in zip(p, d)],))
            return out
        return aligned

    placed = derive(outlines.join(models, "host"), ["paths", "model", "digests"], "s",
                    "slots array<struct<slot: string, text: bigint>>", prepare_slots, ["host", "pages"])
    texts = placed.select("host", "pages", F.explode("s.slots").alias("s")).groupBy("host", "pages", "s.slot", "s.text").agg(
        F.count("*").alias("n"))
    shared = texts.where((F.col("n") > 2) & (F.col("n") >= TEXT_SHARE * F.col("pages"))).groupBy("host", "pages", "slot").agg(
        F.sum("n").alias("n"), F.collect_list("text").alias("texts"))
    template = shared.where(F.col("n") > TEMPLATE_SHARE * F.greatest("pages", F.lit(2 * MIN_PAGES))).groupBy("host").agg(
        F.collect_list(F.struct("slot", "texts")).alias("template"))
    wrappers = settled_small(models.join(template, "host").select(F.struct("host", "model", "template").alias("_w")))
    wrapper = free_name(df, "_w")
    wrappers = wrappers.withColumnRenamed("_w", wrapper)

    host_name = free_name(df, "_host")
    hosts = derive(df, [url], host_name, "host string", lambda: lambda urls: [(split_url(u)[0],) for u in urls],
                   list(dict.fromkeys([*keep, page])))
    joined = hosts.join(wrappers, F.col(f"{host_name}.host") == F.col(f"{wrapper}.host"), "left")

    def prepare_text():
        def extract(pages, wrappers_):
            out = []
            for p, w in zip(pages, wrappers_):
                root, names, template = parse(p), {}, set()
                if w:
                    found = slots(root)
                    names = align(sorted(found), w["model"])
                    template = shared_slots(found, {t["slot"]: set(t["texts"]) for t in w["template"]}, names)
                out.append((article(root, template, names),))
            return out
        return extract

    out = derive(joined, [page, wrapper], free_name(df, "_text"), "text string", prepare_text, keep)
    return out.select(*[F.col(f"`{c}`") for c in keep], F.col(f"{out.columns[-1]}.text").alias(name))
