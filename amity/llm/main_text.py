"""The main text of web pages, found with a wrapper inferred for each host.

Pages of one host share a template.  A page becomes a stream of text blocks,
each known by its open elements; blocks that repeat, singly or in groups,
fold into one repeated group.  Two streams are aligned: equal groups merge,
and groups that only one of them has become optional.  A text that differs
between the pages becomes a slot, one that stays the same belongs to the
template.  Folding in all pages of a host gives its wrapper, a union-free
expression over blocks.  A host may mix layouts: its pages with text in an
``article`` element, in a ``main`` element and in neither have a wrapper each.
Tasks infer wrappers of their own pages, and those
are aligned with each other in the same way, so all pages count and no host
is gathered in one place.

The main text is what fills the slots of the article: of the ``article`` or
``main`` element if the page has one with text, else of all groups that are
not mostly links.  Template texts never count, but for headings of such an
element, and unless they are most of it: then they come from copies of one page.  Elements that hold menus, headers,
footers, sidebars, notices, adverts, forms, comments or code never count.

Character references are decoded; white space within a block becomes one space
and blocks are joined by one space.  A missing or empty page has an empty text.
A page whose URL has no host shares the wrapper of all such pages.  Very long pages
are read whole, and repeated rows get equal texts.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.url_filter import host_of
from amity.sinks.tables import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[/!?a-zA-Z](?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+>|<[/!?a-zA-Z][^>]*+>", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
_ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\s(?:hidden(?=[\s>/=])|aria-hidden\s*=\s*[\"']?true)|display\s*:\s*none", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")
_HEADING = re.compile(r"(?:^|/)h[1-6](?:/|$)")

# Elements that do not interrupt a line of text.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
              "source span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a sibling of the same kind closes.
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_BESIDE = set("nav footer aside form button dialog menu head".split())
# Elements that a name alone never takes away: the page, its article and the lines of its text.
_OF_TEXT = set("html body main article h1 h2 h3 h4 h5 h6 p".split())
# What a class, an id or a role calls parts that are not the article.
_BESIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus footer gdpr login menu modal nav navbar navigation newsletter notice "
    "notices overlay pager pagination popup promo related replies reply search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe toolbar widget".split())

# Words after such a name that say where or what kind of box it is.
_BOX_WORDS = set("area bar block body bottom box col column container content group holder inner item items left link links list main outer "
                 "panel right row section slot top unit wrap wrapper".split())
# Words before it that only tell of such a part elsewhere.
_TOLD_WORDS = set("has hide is no not show with without".split())


def _beside_name(name: str) -> bool:
    """Whether one class, id or role names a part beside the article: ``cookie-notice`` or ``navLeft``, not ``no-sidebar``."""
    words = [w.lower() for w in _WORD.findall(name)]
    while len(words) > 1 and words[-1] in _BOX_WORDS:
        words.pop()
    return bool(words) and words[-1] in _BESIDE_NAMES and words[0] not in _TOLD_WORDS


def blocks(page: str) -> list[tuple[str, str, int]]:
    """``(open elements, text, characters in links)`` of each text block of a page, in order."""
    found: list[tuple[str, str, int]] = []
    open_: list[tuple[str, str]] = []
    parts: list[str] = []
    links, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(("/".join(name for _, name in open_), text, links))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        parts.append(text)
        links += len(text) if in_link else 0

    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = _TAG.match(token[0])
        if not tag or token[1]:
            continue
        closing, name = tag[1], tag[2].lower()
        if name == "a":
            in_link = not closing
        if name == "br":
            parts.append(" ")
        if name in _INLINE or name in _EMPTY:
            if name == "hr":
                end_block()
            if name not in _INLINE or not (_ROLE.search(token[0]) or any(t == name for t, _ in open_)):
                continue
        if closing:
            if any(t == name for t, _ in open_):
                if name not in _INLINE:
                    end_block()
                elif "!" in next(n for t, n in reversed(open_) if t == name):
                    end_block()
                while open_.pop()[0] != name:
                    pass
            continue
        names = {w for m in _ROLE.finditer(token[0]) for w in (m[1] or m[2] or m[3] or "").split()}
        beside = name in _BESIDE or (name not in _OF_TEXT and any(map(_beside_name, names))) or _HIDDEN.search(token[0])
        if name in _INLINE and not beside:
            open_.append((name, ""))
            continue
        end_block()
        if name in _CLOSED_BY_NEXT and open_ and open_[-1][0] == name:
            open_.pop()
        header = (name == "header" or "header" in names) and not any(t in ("article", "main") for t, _ in open_)
        main = "main" if name != "article" and "main" in names else name
        open_.append((name, ("!" if beside or header else "") + main))
    add(page[at:])
    end_block()
    return [(re.sub("/+", "/", path).strip("/"), text, n) for path, text, n in found]


def layout_of(found: list[tuple[str, str, int]]) -> str:
    """The element that holds a page's article, or an empty string."""
    paths = [f"/{name}/" for name, _, _ in found if "!" not in name]
    return next((element for element in ("article", "main") if any(f"/{element}/" in path for path in paths)), "")


class Wrapper:
    """Groups of blocks in page order: ``[names, pages, optional, repeated, text or None, characters, link characters]``."""

    def __init__(self, groups: list[list], pages: int = 1):
        self.groups, self.pages = groups, pages

    @classmethod
    def of_page(cls, found: list[tuple[str, str, int]]) -> Wrapper:
        """Fold a page's blocks: a run that repeats one to four names becomes one group."""
        groups, at = [], 0
        names = [name for name, _, _ in found]
        while at < len(found):
            width, end = 1, at + 1
            for period in range(1, 5):
                stop = at + period
                while names[stop:stop + period] == names[at:at + period] and stop + period <= len(names):
                    stop += period
                if stop > at + period:
                    width, end = period, stop
                    break
            part = found[at:end]
            repeated = end - at > width
            groups.append(["|".join(names[at:at + width]), 1, False, repeated, None if repeated else part[0][1],
                           sum(len(t) for _, t, _ in part), sum(n for _, _, n in part)])
            at = end
        return cls(groups)

    def names(self) -> tuple[str, ...]:
        return tuple(g[0] for g in self.groups)

    def aligned(self, other: Wrapper) -> Wrapper:
        """The wrapper of both: what only one has is optional, differing texts are a slot."""
        mine, theirs = self.names(), other.names()
        steps = ([("equal", 0, len(mine), 0, len(theirs))] if mine == theirs else
                 SequenceMatcher(None, mine, theirs, autojunk=False).get_opcodes())
        groups = []
        for kind, a, b, c, d in steps:
            if kind == "equal":
                groups += [[x[0], x[1] + y[1], x[2] or y[2], x[3] or y[3], x[4] if x[4] == y[4] else None, x[5] + y[5], x[6] + y[6]]
                           for x, y in zip(self.groups[a:b], other.groups[c:d])]
            else:
                groups += [[*g[:2], True, *g[3:]] for g in self.groups[a:b] + other.groups[c:d]]
        return Wrapper(self.folded(groups), self.pages + other.pages)

    @staticmethod
    def folded(groups: list[list]) -> list[list]:
        """Each stretch of optional groups with every name once, as a repeated group.

        A text found on three pages or more stays a group of its own.
        """
        found, near = [], {}
        for group in groups:
            if not group[2]:
                near = {}
            elif group[4] is None or group[1] < 3:
                if group[0] in near:
                    known = near[group[0]]
                    known[1:] = [known[1] + group[1], True, True, None, known[5] + group[5], known[6] + group[6]]
                    continue
                near[group[0]] = group
            found.append(group)
        return found

    def template(self, element: str) -> tuple[set[str], set[str]]:
        """The template's own texts and the names of link lists, inside ``element`` if there is one."""
        groups = [g for g in self.groups if "!" not in g[0] and (not element or element in re.split("[/|]", g[0]))]
        fixed = {g[4] for g in groups if g[4] and g[1] >= 3 and g[1] > self.pages // 2}
        # Pages that are all alike tell nothing about the template.
        fixed = fixed if any(g[4] is None for g in groups) else set()
        lists = {n for g in groups if g[6] > 0.6 * g[5] for n in g[0].split("|")}
        return fixed, lists - {n for g in groups if g[6] <= 0.6 * g[5] for n in g[0].split("|")}


def main_text(found: list[tuple[str, str, int]], element: str, fixed: set[str], lists: set[str]) -> str:
    """The text of a page's blocks that belong to the article."""
    found = [(name, text) for name, text, _ in found if "!" not in name]
    if not element:
        return " ".join(text for name, text in found if text not in fixed and name not in lists)
    inside = [text for name, text in found if element in name.split("/")]
    own = [text for name, text in found if element in name.split("/") and (text not in fixed or _HEADING.search(name))]
    return " ".join(own if 2 * sum(map(len, own)) > sum(map(len, inside)) else inside)


_WRAPPERS = "host string, layout string, part int, pages long, groups string"


def _merged(wrappers: Iterator[Wrapper]) -> Wrapper:
    whole = next(wrappers)
    for wrapper in wrappers:
        whole = whole.aligned(wrapper)
    return whole


def host_wrappers(pages: DataFrame, parts: int = 64) -> DataFrame:
    """``(host, wrappers)``: the wrapper of each layout, for every host of ``pages`` (``host``, ``html``)."""
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], Wrapper] = {}
        seen: set[tuple[str, int]] = set()
        part = 0
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # Copies of a page would pass its article off as template text.
                if (host, hash(page)) in seen:
                    continue
                seen.add((host, hash(page)))
                texts = blocks(page or "")
                key, own = (host, layout_of(texts)), Wrapper.of_page(texts)
                found[key] = found[key].aligned(own) if key in found else own
                part = (part * 31 + len(page or "")) % parts
        yield pa.RecordBatch.from_arrays(
            [pa.array([h for h, _ in found], pa.string()), pa.array([k for _, k in found], pa.string()), pa.array([part] * len(found), pa.int32()),
             pa.array([w.pages for w in found.values()], pa.int64()),
             pa.array([json.dumps(w.groups) for w in found.values()], pa.string())], names=["host", "layout", "part", "pages", "groups"])

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pages", "descending"), ("groups", "ascending")])
        whole = _merged(Wrapper(json.loads(g), n) for g, n in zip(table["groups"].to_pylist(), table["pages"].to_pylist()))
        return pa.table({"host": table["host"][:1], "layout": table["layout"][:1], "part": pa.array([0], pa.int32()),
                         "pages": pa.array([whole.pages], pa.int64()), "groups": [json.dumps(whole.groups)]})

    own = pages.select("host", "html").mapInArrow(infer, _WRAPPERS)
    merged = own.groupBy("host", "layout", "part").applyInArrow(merge, _WRAPPERS).groupBy("host", "layout").applyInArrow(merge, _WRAPPERS)
    return merged.groupBy("host").agg(F.collect_list(F.struct("layout", "pages", "groups")).alias("wrappers"))


def extracted(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    pages = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    wrappers = materialize(host_wrappers(pages))
    few = wrappers.count() <= 20_000

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[str, tuple[set[str], set[str]]]] = {}
        for batch in batches:
            texts = []
            for at, (host, page) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                if host not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[host] = {w["layout"]: Wrapper(json.loads(w["groups"]), w["pages"]).template(w["layout"])
                                   for w in batch.column(4)[at].as_py()}
                found = blocks(page or "")
                layout = layout_of(found)
                texts.append(main_text(found, layout, *known[host][layout]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    joined = pages.join(F.broadcast(wrappers) if few else wrappers, "host")
    return joined.select("page_id", "url", "host", "html", "wrappers").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
