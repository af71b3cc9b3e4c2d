"""Main text of web pages by wrappers: what the pages of one host have in common, learned by alignment.

A page is read as a tree of its block elements. Trees of the same host are aligned one after another:
elements with equal labels match, an element that one side lacks becomes optional, neighbours with
equal labels become one repeated element, and texts become slots. The result is a regular expression
without unions, the host's wrapper. Each slot knows how much text it held over all pages and how much of
that was in links, from which the wrapper's elements are marked as content or not. A page is then
aligned with its wrapper, and the text under content elements is its main text.

Wrappers are merged inside each task first, then in groups, so a host with any number of pages never
meets in one task.

Results for unusual rows: a NULL or empty page has an empty text; pages without a host in their address
form one host; repeated rows are read one by one; broken markup is read as far as it goes. Only the
address and the markup are read, whatever other columns there are.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsentry.llm.words import bound_arrow_batches
from cartsentry.session import cut_lineage

_TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*)|<(?P<raw>script|style|noscript|template|textarea|svg|title)\b(?:.*?</(?P=raw)\s*>|.*)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<more>(?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>|(?P<text>[^<]+|<)""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track".split())
#: Elements that end where the next of their kind, or a new block in a paragraph, begins.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
              "th": {"td", "th", "tr"}, "option": {"option"}}
_MAIN = frozenset(("article", "main"))
_ASIDE = frozenset("nav aside footer form button select menu dialog iframe head".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements banner banners breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion "
    "related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that a class name of an aside can have besides those: ``related-posts``, but not ``has-sidebar``.
_PLAIN_NAMES = frozenset("area block box item items links list posts section site".split())
_GROUPS = 64


class Element:
    """A block element, of a page or of a wrapper.

    ``chars`` and ``linked`` count the text directly inside it and the part of that in links.
    """

    __slots__ = ("label", "tag", "parts", "chars", "linked", "optional", "repeated", "content")

    def __init__(self, label: str, chars: int = 0, linked: int = 0, optional: bool = False, repeated: bool = False):
        self.label, self.chars, self.linked = label, chars, linked
        self.tag = label.split(" ", 1)[0]
        self.optional, self.repeated = optional, repeated
        self.parts: list[Element] = []
        self.content = False

    def dump(self) -> str:
        """The tree as JSON: one flat list in page order, as pages can nest deeper than JSON readers go."""
        return json.dumps([[e.label, e.chars, e.linked, int(e.optional), int(e.repeated), len(e.parts)] for e in self.walk()],
                          separators=(",", ":"))

    @classmethod
    def load(cls, data: str) -> Element:
        top = cls("")
        open_elements = [(top, 1)]
        for label, chars, linked, optional, repeated, n_parts in json.loads(data):
            parent, missing = open_elements.pop()
            if missing > 1:
                open_elements.append((parent, missing - 1))
            made = cls(label, chars, linked, bool(optional), bool(repeated))
            parent.parts.append(made)
            if n_parts:
                open_elements.append((made, n_parts))
        return top.parts[0]

    def walk(self) -> Iterator[Element]:
        """This element and all below it, in page order."""
        ahead = [self]
        while ahead:
            element = ahead.pop()
            yield element
            ahead.extend(reversed(element.parts))


def _label(tag: str, more: str) -> str:
    """The tag with its classes, id and role; numbers in them differ by page and are left out."""
    names = {"-".join(re.findall(r"[a-z]+", name)) for m in _NAMES.finditer(more) for name in (m[1] or m[2] or m[3] or "").lower().split()}
    return " ".join([tag, *sorted(names - {""})])


def read_page(page: str | None) -> tuple[Element, list[tuple[Element, str]]]:
    """The page's tree and its blocks of text in page order, each with the element it is in."""
    root = Element("page")
    stack, blocks, run, links = [root], [], [], 0
    still_open: Counter[str] = Counter()

    def close_block() -> None:
        if not run:
            return
        text = "".join(run)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            blocks.append((stack[-1], text))
            stack[-1].chars += len(text)
        run.clear()

    for token in _TOKEN.finditer(page or ""):
        if token["text"]:
            run.append(token["text"])
            if links:
                stack[-1].linked += len(token["text"].strip())
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if token["end"] else 1
            continue
        close_block()
        if tag in _VOID:
            continue
        if token["end"]:
            while still_open[tag]:
                closed = stack.pop().tag
                still_open[closed] -= 1
                if closed == tag:
                    break
            continue
        if stack[-1].tag == "p" or tag in _CLOSED_BY.get(stack[-1].tag, ()):
            still_open[stack.pop().tag] -= 1
        element = Element(_label(tag, token["more"]) if token["more"] else tag)
        stack[-1].parts.append(element)
        stack.append(element)
        still_open[tag] += 1
    close_block()
    return root, blocks


#: Pairs of elements, the second of which is still to be merged into the first. They are worked off in
#: order, so that an element is complete down to its parts' labels before it is merged into another.
Merges = deque[tuple[Element, Element]]


def _settle(merges: Merges) -> None:
    while merges:
        into, other = merges.popleft()
        into.chars += other.chars
        into.linked += other.linked
        into.optional |= other.optional
        into.repeated |= other.repeated
        into.parts = align(into.parts, other.parts, merges)


def _absorb(into: Element, other: Element) -> None:
    _settle(deque([(into, other)]))


def _fold(parts: Iterable[Element], merges: Merges) -> list[Element]:
    """Neighbours with equal labels as one repeated element."""
    out: list[Element] = []
    for part in parts:
        if out and out[-1].label == part.label:
            merges.append((out[-1], part))
            out[-1].repeated = True
        else:
            out.append(part)
    return out


def align(ours: list[Element], theirs: list[Element], merges: Merges) -> list[Element]:
    """One sequence that covers both; what only one side has becomes optional."""
    ours, theirs, out, i = _fold(ours, merges), _fold(theirs, merges), [], 0
    for part in theirs:
        match = next((k for k in range(i, len(ours)) if ours[k].label == part.label), None)
        if match is None:
            earlier = next((e for e in out if e.label == part.label), None)
            if earlier is None:
                part.optional = True
                out.append(part)
            else:  # it comes back after something else: the element repeats
                merges.append((earlier, part))
                earlier.repeated = True
            continue
        for skipped in ours[i:match]:
            skipped.optional = True
            out.append(skipped)
        merges.append((ours[match], part))
        out.append(ours[match])
        i = match + 1
    for skipped in ours[i:]:
        skipped.optional = True
        out.append(skipped)
    return out


def _names_aside(name: str) -> bool:
    words = set(name.split("-"))
    return not _ASIDE_NAMES.isdisjoint(words) and words <= _ASIDE_NAMES | _PLAIN_NAMES


def _aside(element: Element, inside_main: bool, holds_main: bool, chars: int, linked: int, most: bool) -> bool:
    """Whether an element is no content. Names don't tell that of a whole page or of what has an article in it.

    ``chars`` and ``linked`` count all text in the element; ``most`` says that it holds most text of the page.
    """
    tag, *names = element.label.split(" ")
    if tag == "form" and (holds_main or most):  # some sites wrap the whole page in one
        return False
    if tag in _ASIDE or (tag == "header" and not inside_main):
        return True
    if tag not in ("html", "body") and any(map(_names_aside, names)) and not holds_main:
        return True
    return not inside_main and tag in ("ul", "ol", "div", "table", "section") and 0 < chars < 2 * linked


def mark_content(wrapper: Element) -> None:
    """Marks the elements of a wrapper whose text is content."""
    totals: dict[int, tuple[bool, int, int]] = {}
    for element in reversed(list(wrapper.walk())):
        below = [totals[id(p)] for p in element.parts]
        totals[id(element)] = (element.tag in _MAIN or any(m for m, _, _ in below),
                               element.chars + sum(c for _, c, _ in below), element.linked + sum(n for _, _, n in below))
    _, all_chars, all_linked = totals[id(wrapper)]
    ahead = [(wrapper, False)]
    while ahead:
        element, inside_main = ahead.pop()
        inside_main |= element.tag in _MAIN
        element.content = True
        for part in element.parts:
            holds_main, chars, linked = totals[id(part)]
            if not _aside(part, inside_main, holds_main, chars, linked, 2 * (chars - linked) > all_chars - all_linked):
                ahead.append((part, inside_main))


def match_parts(element: Element, model: Element) -> Iterator[tuple[Element, Element]]:
    """Each part of a page's element with the part of the wrapper that it was merged into.

    Parts follow the wrapper's order, as when it was learned: equal labels in different places differ.
    """
    at, last = 0, None
    for part in element.parts:
        if last is None or not (last.repeated and last.label == part.label):
            found = next((k for k in range(at, len(model.parts)) if model.parts[k].label == part.label), None)
            if found is None:  # it came back after something else
                last = next((m for m in model.parts if m.label == part.label), None)
            else:
                at, last = found + 1, model.parts[found]
        if last is not None:
            yield part, last


def page_text(page: str | None, wrapper: Element) -> str:
    """The text of the page under elements that its wrapper marks as content; in articles only, if it has any."""
    root, blocks = read_page(page)
    kept, main = set(), set()
    ahead = [(root, wrapper, False)]
    while ahead:
        element, model, inside = ahead.pop()
        inside |= element.tag in _MAIN
        kept.add(id(element))
        if inside:
            main.add(id(element))
        ahead.extend((part, of, inside) for part, of in match_parts(element, model) if of.content)
    return " ".join(text for element, text in blocks if id(element) in (main or kept))


def _merge(wrappers: Iterable[str]) -> str:
    merged = None
    for data in wrappers:
        tree = Element.load(data)
        if merged is None:
            merged = tree
        else:
            _absorb(merged, tree)
    return merged.dump()


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host over all pages of a task."""
    found: dict[str, Element] = {}
    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            root, _ = read_page(page.as_py())
            merges: Merges = deque()
            root.parts = _fold(root.parts, merges)
            _settle(merges)
            if host in found:
                _absorb(found[host], root)
            else:
                found[host] = root
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.string()), pa.array([w.dump() for w in found.values()], pa.string())],
        names=["host", "wrapper"])


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: (host, wrapper as JSON), from rows of (host, html)."""
    merge = F.pandas_udf(lambda column: column.map(_merge), "string")
    parts = pages.select("host", "html").mapInArrow(_learn, "host string, wrapper string")
    groups = parts.withColumn("group", F.pmod(F.xxhash64("wrapper"), F.lit(_GROUPS))).groupBy("host", "group")
    some = groups.agg(F.sort_array(F.collect_list("wrapper")).alias("all")).select("host", merge("all").alias("wrapper"))
    return some.groupBy("host").agg(F.sort_array(F.collect_list("wrapper")).alias("all")).select(
        "host", merge("all").alias("wrapper"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    loaded: dict[str, Element] = {}
    for batch in batches:
        texts = []
        for page, data in zip(batch.column(1), batch.column(2).to_pylist()):
            if data not in loaded:
                if len(loaded) > 1000:
                    loaded.clear()
                loaded[data] = Element.load(data)
                mark_content(loaded[data])
            texts.append(page_text(page.as_py(), loaded[data]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: the id, the address and ``text``."""
    bound_arrow_batches(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z]*:?//([^/?#]*)", 1))
    rows = pages.select(F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias("row"),
                        F.col(html_col).alias("html"), host.alias("host"))
    joined = rows.join(cut_lineage(learn_wrappers(rows)), "host").select("row", "html", "wrapper")
    kind = rows.schema["row"].dataType.simpleString()
    texts = joined.mapInArrow(_extract, f"row {kind}, text string")
    return texts.select(F.col("row.id").alias(id_col), F.col("row.url").alias(url_col), "text")


def extraction_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
