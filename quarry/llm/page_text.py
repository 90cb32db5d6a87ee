"""Main text of web pages, with the help of a style tree per site.

All pages of a host are merged into one tree: elements with the same labels from
the root down are one node. A node whose children and words hardly differ from page
to page (by entropy) is the site's furniture, and its branch is removed from every
page. Menus, asides and the like are branches without importance from the start. A
form, header or class word is only a hint that a branch is: it does not count where
it stands around most of the page's varying text. An article or main element is
declared content, and then only what lies in it counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

# Elements that never hold main text, and words that hint so in a class, id or role.
APART = frozenset("head title style script noscript template iframe object svg nav aside button select textarea dialog footer".split())
DECLARED = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    contentinfo footer header menu modal nav navbar navigation newsletter notice popup promo promotion related respond search share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Hints that hold even for most of the text, as long as some is left elsewhere; articles in there are not the page's own.
OTHERS = frozenset("comment comments related respond".split())
# Share of the varying text that a hint may stand around, and the same for ``OTHERS``.
MOST, ALL = 0.5, 0.95
# A header of one of these belongs to the text.
TITLED = frozenset("article entry post story".split())
CONTENT = frozenset(["article", "main"])
# Elements that start and end a block of text; others are part of the line.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end by themselves where one of the others starts.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}


class Page(HTMLParser):
    """A page as lists of nodes (parent, label, path, whether apart, hints) and texts in page order."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.labels, self.paths = [-1], ["#"], [0]
        self.tags, self.apart, self.inside = ["#"], [False], [False]
        # Per node the class names (or element) that hint, each with its words that do.
        self.hints: dict[int, dict[str, frozenset[str]]] = {}
        self.texts: list[tuple[int, str | None]] = []
        self.open = [0]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            self.texts.append((self.open[-1], None if tag in BLOCKS else " "))
            return
        for at in range(len(self.open) - 1, max(0, len(self.open) - 6), -1):
            inner = self.tags[self.open[at]]
            if tag in CLOSED_BY.get(inner, ()):
                del self.open[at:]
                break
            if inner in BLOCKS:
                break
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        label = f"{tag}.{marks}" if marks else tag
        parent = self.open[-1]
        node = len(self.parents)
        self.parents.append(parent)
        self.tags.append(tag)
        self.labels.append(label)
        self.paths.append(xxhash.xxh64_intdigest(f"{self.paths[parent]}>{label}") >> 1)
        self.apart.append(tag in APART)
        self.inside.append(self.inside[parent] or tag in CONTENT)
        hints = {}
        if tag == "form" or tag == "header" and not self.inside[parent]:
            hints[f"<{tag}>"] = frozenset([tag])
        for name in marks.split():
            words = frozenset(re.split(r"[^a-z0-9]+", name))
            found = words & DECLARED
            if "header" in found and (self.inside[parent] or words & TITLED):
                found -= {"header"}
            if tag in CONTENT:  # an article within another may be a comment on it
                found = found & OTHERS if tag == "article" and self.within(parent, "article") else frozenset()
            if found and tag not in ("body", "html"):
                hints[name] = found
        if hints:
            self.hints[node] = hints
        self.open.append(node)
        if tag in BLOCKS:
            self.texts.append((node, None))

    def within(self, node: int, tag: str) -> bool:
        """Whether the node or one around it is such an element."""
        while node > 0 and self.tags[node] != tag:
            node = self.parents[node]
        return node > 0

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[at]] == tag:
                del self.open[at:]
                break
        if tag in BLOCKS:
            self.texts.append((self.open[-1], None))

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))

    def hinted(self, noise: frozenset[int] | set[int] = frozenset()) -> dict[int, frozenset[str]]:
        """Nodes whose hints hold, with the words: a name around most of the varying text says nothing."""
        if not self.hints:
            return {}
        names: list[frozenset[str]] = [frozenset()]
        out = [False]
        for node in range(1, len(self.parents)):
            up = self.parents[node]
            names.append(names[up] | self.hints[node].keys() if node in self.hints else names[up])
            out.append(out[up] or self.apart[node] or self.paths[node] in noise)
        total, around = 0, dict.fromkeys((name for hints in self.hints.values() for name in hints), 0)
        for node, text in self.texts:
            if text and not out[node]:
                size = len(text.strip())
                total += size
                for name in names[node]:
                    around[name] += size
        held = {}
        for node, hints in self.hints.items():
            void = [words for name, words in hints.items() if around[name] > total * (MOST if OTHERS.isdisjoint(words) else ALL)]
            if words := frozenset().union(*hints.values()).difference(*void):
                held[node] = words
        return held

    def removed(self, noise: frozenset[int] | set[int] = frozenset(), hints: bool = True) -> list[bool]:
        """Which nodes go: apart, hinted (with ``hints``) or unimportant branches, unless they hold the declared content."""
        hinted = self.hinted(noise)
        count = len(self.parents)
        others = [False] * count
        for node in range(1, count):
            others[node] = others[self.parents[node]] or self.apart[node] or not OTHERS.isdisjoint(hinted.get(node, ()))
        content = [tag in CONTENT and not other for tag, other in zip(self.tags, others)]
        holds = [False] * count
        for node in range(count - 1, 0, -1):
            if content[node] or holds[node]:
                holds[self.parents[node]] = True
        gone = [False] * count
        inside = [False] * count
        for node in range(1, count):
            parent = self.parents[node]
            inside[node] = inside[parent] or content[node]
            gone[node] = gone[parent] or not content[node] and not holds[node] and (
                self.apart[node] or hints and node in hinted or self.paths[node] in noise)
        if any(i and not g for i, g in zip(inside, gone)):
            gone = [g or not i for i, g in zip(inside, gone)]
        return gone

    def main_text(self, noise: frozenset[int] | set[int] = frozenset()) -> str:
        """The text of what stays: one line per block, white space as single blanks."""
        gone = self.removed(noise)
        blocks, line = [], []
        for node, text in [*self.texts, (0, None)]:
            if text is None:
                if line and (words := "".join(line).split()):
                    blocks.append(" ".join(words))
                line = []
            elif not gone[node]:
                line.append(text)
        return "\n".join(blocks)

    def nodes(self) -> dict[int, tuple[int, int]]:
        """Per path that is not apart: hashes of its children's labels and of its words.

        Hinted branches have nodes too, but do not count for those around them.
        """
        gone = self.removed(hints=False)
        looks: dict[int, list[str]] = {}
        words: dict[int, list[str]] = {}
        for node in range(1, len(self.parents)):
            if not gone[node]:
                looks.setdefault(self.paths[node], [])
                around = looks.setdefault(self.paths[self.parents[node]], [])
                if node not in self.hints:
                    around.append(self.labels[node])
        for node, text in self.texts:
            if text and not gone[node]:
                words.setdefault(self.paths[node], []).append(text)
        # A node's words are its own and those of all nodes below it.
        below = {p: xxhash.xxh64_intdigest("".join(words.get(p, ())).strip()) for p in looks}
        seen = set()
        for node in range(len(self.parents) - 1, 0, -1):
            path, up = self.paths[node], self.paths[self.parents[node]]
            if not gone[node] and path not in seen and up in below:
                seen.add(path)
                if node in self.hints:
                    continue
                below[up] = xxhash.xxh64_intdigest(f"{below[up]} {below[path]}")
        return {p: (xxhash.xxh64_intdigest(" ".join(looks[p])) >> 1, below[p] >> 1) for p in looks if p}


def unimportant_paths(pages: DataFrame, threshold: float, least: int) -> DataFrame:
    """Per host the paths of its style tree whose importance is below ``threshold``.

    ``pages`` has host and html. A path's importance is the mean of two entropies
    over the pages that have it, of how it looks and of what it says, each 1 when
    all pages differ. Exact copies of a page count once, and a path on fewer than
    ``least`` pages stays.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for host, html in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    page = xxhash.xxh64_intdigest(html) >> 1
                    rows += [(host, path, page, *both) for path, both in Page(html).nodes().items()]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                                 ["host", "path", "page", "looks", "says"])

    nodes = pages.select("host", "html").mapInArrow(merge, "host string, path bigint, page bigint, looks bigint, says bigint").distinct()
    sides = nodes.select("host", "path", F.posexplode(F.array("looks", "says")).alias("side", "value"))
    counts = sides.groupBy("host", "path", "side", "value").count()
    n, log_n = F.sum("count"), F.log(F.sum("count").cast("double"))
    sums = counts.groupBy("host", "path", "side").agg(
        n.alias("n"), (1 - F.sum(F.col("count") * F.log(F.col("count").cast("double"))) / n / log_n).alias("entropy"))
    return (sums.where(F.col("n") >= least).groupBy("host", "path").agg(F.avg("entropy").alias("importance"))
                .where(F.col("importance") < threshold).select("host", "path"))


def page_texts(pages: DataFrame, threshold: float = 0.2, least: int = 8, page_id: str = "page_id", url: str = "url",
               html: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, text, n_chars.

    Blocks are lines, in page order; white space inside one is a single blank.
    A null or empty page has an empty text; pages without a host in their url form
    one site. Other columns are ignored; repeated rows come out as often as they went in.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"), host.alias("host"))
    noise = stored(unimportant_paths(rows, threshold, least).groupBy("host").agg(F.collect_set("path").alias("noise")), "noise")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [Page(h.as_py()).main_text(set(n.as_py() or ())) for h, n in zip(part.column(2), part.column(3))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["id", "url", "text", "n_chars"])

    kind = pages.schema[page_id].dataType.simpleString()
    return (rows.join(noise, "host", "left").select("id", "url", "html", "noise")
                .mapInArrow(extract, f"id {kind}, url string, text string, n_chars bigint")
                .withColumnsRenamed({"id": page_id, "url": url}))
