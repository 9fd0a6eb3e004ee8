"""The main text of web pages, less what the pages of a host have in common.

All pages of a host are compared place by place, a place being the path of open
blocks with their classes.  A text that most pages with such a place share there is
the host's own; all others fill slots.  Of the slots, those in articles are read, or
on pages without an article those that do not stand in menus, notices and the like.

For a few pages at hand, ``wrapper`` shows the same as a regular expression without
alternatives over their tokens: tags and texts in sequence, groups that may be
missing and groups that repeat.  Runs of equal groups fold into one that repeats,
the next page is aligned with what there is so far, and whatever stands on one side
only becomes optional.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tapline.llm.common import saved, small_batches

SEVERAL = 3  # different pages that have to share a text before it can be their host's own
LONGEST_GROUP = 12  # tokens of a group that repeats
DEEPEST = 256  # open blocks; those inside count as part of the last

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^<>]*+(?<=/)>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]{0,2000}+>|<(/?)([a-zA-Z][^\s/><]*+)((?:[^>\"']++|\"[^\"]*\"|'[^']*'){0,200}+)>|([^<]+|<)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Tags inside a line of text, which do not part it.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
NESTING = frozenset("ul ol dl table".split())
ALONE = frozenset("li dt dd tr td th option".split())  # closed by the next of its kind
MAIN = frozenset(("article", "main", "role:main", "articlebody", "post-content", "entry-content", "article-body"))
ASIDE_TAGS = frozenset("nav footer aside form button dialog menu".split())
# Words in the class, id or role of what stands around an article, and others that may stand beside them there.
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent "
                        "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo "
                        "related share sharing sidebar social sponsor sponsored subscribe".split())
BESIDE_WORDS = frozenset("area articles bar block body bottom box buttons container content form group header icons inline inner left "
                         "links list main more notice overlay page panel post posts primary right secondary section signup site slot "
                         "sticky stories thread top unit widget wrap wrapper".split())


class Node(NamedTuple):
    """Of a wrapper: a tag, a text (``text`` is None where it differs between pages) or a group."""

    kind: str  # "tag", "text", "?" or "+"
    label: str  # the tag; for a text the place it stands in
    text: str | None = None
    group: tuple[Node, ...] = ()

    def shape(self):
        return self.kind, self.label, tuple(n.shape() for n in self.group)


def pieces(html: str) -> Iterator[tuple[str, str, str]]:
    """``(place, tag, text)`` in page order: the path of open blocks, then a block's tag or a text.

    A block's label is its name and the words of its class, id and role.  Tags
    inside a line count only if they have such words.
    """
    path: list[tuple[str, str]] = []
    place = ""
    for token in TOKEN.finditer(html):
        _, closing, name, rest, text = token.groups()
        if text is not None:
            yield place, "", text
            continue
        if name is None:
            continue
        name = name.lower()
        words = " ".join(m.strip("\"'").lower() for m in NAMES.findall(rest)) if rest else ""
        opened = next((k for k in range(len(path) - 1, -1, -1) if path[k][0] == name), None)
        if closing and opened is None:
            continue
        if closing:
            del path[opened : opened + 1 if name in INLINE else None]
        elif name not in VOID and len(path) < DEEPEST:
            if name not in INLINE:  # a new block ends an open paragraph
                block = next((k for k in range(len(path) - 1, -1, -1) if path[k][0] not in INLINE), None)
                if block is not None and path[block][0] == "p":
                    del path[block:]
                    opened = opened if opened is not None and opened < block else None
            if name in ALONE and opened is not None and not any(tag in NESTING for tag, _ in path[opened:]):
                del path[opened:]
            label = "" if name in INLINE and not words else name
            path.append((name, f"{label}.{'.'.join(words.split())}" if words else label))
        place = ">".join(label for _, label in path if label)
        if name not in INLINE:
            yield place, ("/" if closing else "") + name, ""


def is_main(label: str) -> bool:
    """The block with this label is an article, or holds one and nothing else."""
    tag, *words = label.split(".")
    return tag in MAIN or "role:main" in words or not MAIN.isdisjoint(words)


def is_aside(label: str) -> bool:
    """The block with this label stands around articles: by its tag, or by a name such as ``sidebar`` or ``post-comments``.

    A name that says more, such as ``has-sidebar`` or ``related-work``, does not count.
    """
    tag, *words = label.split(".")
    names = ({p for p in re.split(r"[-_:]+", w) if len(p) > 1 and not p.isdigit()} for w in words)
    return tag in ASIDE_TAGS or any(not n.isdisjoint(ASIDE_WORDS) and n <= ASIDE_WORDS | BESIDE_WORDS for n in names)


@lru_cache(100_000)
def region(place: str, holder: str = "") -> int:
    """1 in an article, -1 in what stands around one, else 0.

    Blocks on the path ``holder`` hold the page's article and are not judged, nor is the whole page.
    """
    found, held = 0, holder.split(">")
    for k, label in enumerate(place.split(">")):
        held = held if k < len(held) and held[k] == label else held[:k]
        tag, *words = label.split(".")
        if k >= len(held) and tag not in ("html", "body"):
            if is_aside(label) or (not found and (tag == "header" or "header" in {p for w in words for p in re.split(r"[-_:]", w)})):
                return -1
        found = found or int(is_main(label))
    return found


@lru_cache(100_000)
def up_to(place: str, form: bool) -> str:
    """The path to the first article, or form, that ``place`` is in; empty if there is none."""
    labels = place.split(">")
    at = next((k for k, label in enumerate(labels, 1) if (label.split(".")[0] == "form" if form else is_main(label))), 0)
    return ">".join(labels[:at])


def holder(found: list[tuple[str, str]]) -> str:
    """The path of a page's article: of several, the one with the most text that does not stand aside.

    Without an article it is that of a form with most of the page's text.
    """
    for form in False, True:
        sizes: dict[str, int] = {}
        for place, text in found:
            path = up_to(place, form)
            sizes[path] = sizes.get(path, 0) + len(text)
        other = sizes.pop("", 0)
        best = max(sizes, key=lambda p: (region(p) > 0, sizes[p]), default="")
        if best and (not form or sizes[best] > other):
            return best
    return ""


def folded(nodes: list[Node]) -> list[Node]:
    """``nodes`` with each run of equal groups as one group that repeats."""
    shapes, out, at = [n.shape() for n in nodes], [], 0
    while at < len(nodes):
        for size in range(1, LONGEST_GROUP + 1):
            end = at + size
            while shapes[at : at + size] == shapes[end : end + size] and end + size <= len(nodes):
                end += size
            if end > at + size:
                group = tuple(nodes[at : at + size])
                for k in range(at + size, end, size):
                    group = tuple(both(a, b) for a, b in zip(group, nodes[k : k + size]))
                out.append(group[0] if size == 1 and group[0].kind == "+" else Node("+", "", None, group))
                at = end
                break
        else:
            out.append(nodes[at])
            at += 1
    return out


def both(a: Node, b: Node) -> Node:
    """What two nodes of the same shape have in common."""
    return a._replace(text=a.text if a.text == b.text else None, group=tuple(both(x, y) for x, y in zip(a.group, b.group)))


def bare(node: Node):
    """A node's shape, whether it repeats or may be missing or not."""
    return tuple(map(bare, node.group)) if node.kind in "?+" and len(node.group) > 1 else (
        bare(node.group[0]) if node.kind in "?+" else node.shape())


def aligned(wrapper: list[Node], page: list[Node]) -> list[Node]:
    """The wrapper that also covers ``page``: what only one side has becomes optional."""
    out: list[Node] = []
    for kind, a, b, c, d in SequenceMatcher(None, [bare(n) for n in wrapper], [bare(n) for n in page], False).get_opcodes():
        if kind == "equal":
            for x, y in zip(wrapper[a:b], page[c:d]):
                outer = x if x.kind == "+" or y.kind not in "?+" else y
                same = x.shape() == y.shape()
                out.append(both(x, y) if same else slots(outer))
        else:
            for part in wrapper[a:b], page[c:d]:
                if part:
                    out.append(part[0] if len(part) == 1 and part[0].kind == "?" else Node("?", "", None, tuple(part)))
    return folded(out)


def slots(node: Node) -> Node:
    return node._replace(text=None, group=tuple(map(slots, node.group)))


def wrapper(pages: list[str]) -> list[Node]:
    """The wrapper of a host's ``pages``."""
    found: list[Node] | None = None
    for html in pages:
        nodes = []
        for place, tag, text in pieces(html):
            if tag:
                nodes.append(Node("tag", tag))
            elif text.strip():
                nodes.append(Node("text", place, " ".join(text.split())))
        nodes = folded(nodes)
        found = nodes if found is None else aligned(found, nodes)
    return found or []


def expression(nodes: tuple[Node, ...] | list[Node]) -> str:
    """A wrapper as a readable regular expression; ``#`` is a slot."""
    return " ".join(f"<{n.label}>" if n.kind == "tag" else (n.text or "#") if n.kind == "text"
                    else f"({expression(n.group)}){n.kind}" for n in nodes)


class Places(NamedTuple):
    """Where a host's texts stand: in articles, or anywhere that its wrapper covers."""

    article: frozenset[str] = frozenset()
    covered: frozenset[str] = frozenset()


def places(nodes: list[Node]) -> Places:
    """The places of a wrapper's texts, and those among them that hold articles.

    These are inside an article element if the host has one; otherwise they are the
    slots that are not around it, as texts that all pages share are the host's own.
    """
    slot: dict[str, bool] = {}
    todo = list(nodes)
    while todo:
        node = todo.pop()
        todo.extend(node.group)
        if node.kind == "text":
            slot[node.label] = slot.get(node.label, False) or node.text is None
    inside = [p for p in slot if region(p) > 0]
    return Places(frozenset(inside or [p for p in slot if slot[p] and region(p) == 0]), frozenset(slot))


def key(*parts: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def texts(html: str) -> Iterator[tuple[str, str]]:
    """``(place, text)`` in page order; a text ends at the next block, where an empty one stands for the break."""
    for (place, tag), run in groupby(pieces(html), lambda piece: (piece[0], bool(piece[1]))):
        yield place, "" if tag else "".join(text for _, _, text in run)


def read_places(found: list[tuple[str, str]]) -> set[str]:
    """The places of a page's main text: those in articles, or without any those that do not stand aside."""
    path = holder(found)
    regions = {place: region(place, path) for place, text in found if text}
    inside = int(1 in regions.values())
    return {place for place in regions if regions[place] >= inside}


def main_text(html: str, known: Places = Places(), own: frozenset[int] = frozenset()) -> str:
    """The text at the article places of a page.

    ``known`` has such places of a wrapper; others are judged by what is around them.
    ``own`` has the keys of the host's own texts, which are left out.
    """
    found = list(texts(html))
    inside = read_places(found)
    out = [text or " " for place, text in found
           if not text or ((place in known.article or (place not in known.covered and place in inside))
                           and not (own and key(place, " ".join(text.split())) in own))]
    return " ".join(unescape("".join(out)).split())


def host(url):
    """A page's host in lower case, NULL if the address has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def own_texts(pages: DataFrame) -> DataFrame:
    """``(host, own)``: the keys of the texts that most pages of a host have at the same place.

    ``pages`` has ``host`` and ``html``; all of them count, in full.  Pages with the same
    main text count once, so that copies do not make their text the host's own.  As
    more than half of the pages with a place share such a text, a host has no more
    than about two pages' worth of them.
    """
    kinds = pa.string(), pa.int64(), pa.int64(), pa.int64()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, html in zip(*(c.to_pylist() for c in batch.columns)):
                found = [(place, " ".join(text.split())) for place, text in texts(html or "") if text.strip()]
                inside = read_places(found)
                read = [(place, text) for place, text in found if place in inside]
                page = key(*(text for _, text in read))
                # A place's own key, as a text, counts the pages that have the place.
                rows += [(name, page, key(place), key(*spot)) for place, spot in {(p, s) for p, t in read for s in ((p,), (p, t))}]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, kinds)], ["host", "page", "place", "text"])

    met = pages.where("host is not null").select("host", "html").mapInArrow(keys, "host string, page long, place long, text long")
    shared = saved(met.groupBy("host", "place", "text").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= SEVERAL), "shared-texts")
    whole = shared.where("text = place").select("host", "place", F.col("n").alias("pages"))
    own = shared.where("text != place").join(whole, ["host", "place"]).where("2 * n > pages")
    return saved(own.groupBy("host").agg(F.sort_array(F.collect_list("text")).alias("own")), "own-texts")


def extracted(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: its id and address under their own names, and ``text``.

    Character references are decoded, white space becomes single spaces, and blocks
    follow each other in page order.  A NULL or empty page has an empty text.  Pages
    without a host are judged by their own elements alone.  Rows that repeat an id
    are extracted one by one.
    """
    small_batches(pages)
    rows = pages.select(F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url"),
                        F.col(f"`{html_col}`").alias("html")).withColumn("host", host(F.col("url")))

    @F.arrow_udf(StringType())
    def extract(html: pa.Array, own: pa.Array) -> pa.Array:
        return pa.array([main_text(h or "", own=frozenset(o.as_py() or ())) for h, o in zip(html.to_pylist(), own)], pa.string())

    known = rows.join(own_texts(rows), "host", "left")
    return known.select(F.col("page_id").alias(id_col), F.col("url").alias(url_col), extract("html", "own").alias("text"))
