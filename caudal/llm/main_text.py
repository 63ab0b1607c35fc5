"""Main text of web pages, from the places where a host's pages usually keep it.

Each page is read into text blocks that hang on a tree of generalised paths: tags with their
classes, long numbers left out, so that the pages of a template share them. Menus, adverts,
forms and other furniture are left out on the way. The container that holds most of a page's
prose is that page's vote. Votes are counted by host and path, and each page's text is then
taken from the paths that its host's pages agree on.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.frames import broadcast_if_small, col, scan_rows, without

VOTE_SHARE = 0.1
ARTICLE_SHARE = 0.25
DESCENT_SHARE = 0.7
ROOT = 0

# Elements without content, and elements whose content isn't markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
# Elements that start a line of their own.
BLOCKS = frozenset(
    "html body main article section div center header footer nav aside p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "blockquote pre figure figcaption address form fieldset table caption thead tbody tfoot tr hr details summary dialog".split()
)
CONTAINERS = frozenset("html body main article section div center table tbody tr td form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = frozenset(("td", "th"))
SCOPES = frozenset(("table", "caption", "td", "th"))
# Start tags that end an open element of the same group; a list or table between them keeps it open.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
NESTING = frozenset(("ul", "ol", "dl", "table"))
# Furniture of a page, by element and by the words of its class, id or role.
FURNITURE = frozenset("nav aside footer script style noscript template svg math select button textarea dialog iframe noembed noframes object title".split())
NAMES = frozenset(
    "nav navigation navbar menu breadcrumb breadcrumbs masthead footer sidebar aside complementary contentinfo "
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo banner cookie cookies "
    "consent gdpr notice notices alert alertdialog popup modal newsletter subscribe search comment comments "
    "disqus respond share sharing social".split()
)
QUALIFIERS = frozenset("no has with without is not wrap wrapper layout open closed enabled disabled".split())
PAGE_HEADERS = frozenset(("header", "site header", "page header", "main header", "global header", "top header"))

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S,
)
_NAMED = re.compile(r"""(?:^|[\s"'/])(class|id|role|itemprop)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_RAW_END = {tag: re.compile(rf"</{tag}\b", re.I) for tag in RAW}
_LONG_NUMBER = re.compile(r"\d{3,}")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_furniture(tag: str, names: str, in_article: bool) -> bool:
    if tag in FURNITURE:
        return True
    if tag in ("html", "body", "main"):
        return False
    if tag == "header":
        return not in_article
    for name in names.split():
        words = [w.lower() for w in _NAME_WORDS.findall(name)]
        if words and QUALIFIERS.isdisjoint(words) and (words[0] in NAMES or words[-1] in NAMES):
            return True
        if not in_article and " ".join(words) in PAGE_HEADERS:
            return True
    return False


class Page:
    """Text blocks of one page. ``steps[p]`` is the last step of path ``p`` and ``parents[p]``
    the path above it, which has a smaller number; block ``i`` is ``blocks[i]``: its path, its
    text and how many of its characters are links."""

    def __init__(self, source: str):
        self.steps, self.parents, self.blocks = [""], [ROOT], []
        self.articles: set[int] = set()
        self.titled: set[int] = set()
        self._paths: dict[tuple[int, str], int] = {}
        self._forms: dict[int, list[int]] = defaultdict(list)
        self._read(source)
        self._drop_forms()

    def _path(self, above: int, step: str) -> int:
        path = self._paths.setdefault((above, step), len(self.steps))
        if path == len(self.steps):
            self.steps.append(step)
            self.parents.append(above)
        return path

    def _read(self, source: str) -> None:
        # Open elements: tag, path, whether furniture, inside an article, the enclosing form.
        stack = [("", ROOT, False, False, 0)]
        places: dict[str, list[int]] = defaultdict(list)
        marks: dict[str, list[int]] = {"block": [0], "scope": [0], "nest": [0]}
        pieces, linked, forms, at = [], 0, 0, 0

        def flush() -> None:
            nonlocal pieces, linked
            text = " ".join("".join(pieces).split())
            if text:
                _, path, _, _, form = stack[marks["block"][-1]]
                if form:
                    self._forms[form].append(len(self.blocks))
                self.blocks.append((path, text, min(linked, len(text))))
            pieces, linked = [], 0

        def close(to: int) -> None:
            """End the open elements from place ``to`` on."""
            if marks["block"][-1] >= to:
                flush()
            while len(stack) > to:
                places[stack.pop()[0]].pop()
            for open_at in marks.values():
                while open_at[-1] >= to:
                    open_at.pop()

        def last(*tags: str) -> int:
            return max(places[t][-1] if places[t] else 0 for t in tags)

        while at < len(source):
            found = _MARKUP.search(source, at)
            text = source[at: found.start() if found else len(source)]
            if text and not stack[-1][2]:
                text = html.unescape(text) if "&" in text else text
                pieces.append(text)
                linked += len(text) if places["a"] else 0
            if not found:
                break
            at = found.end()
            if not found["tag"]:
                continue
            tag = found["tag"].lower()
            if found["end"]:
                place = last(tag)
                limit = marks["scope"][-1] if tag in BLOCKS else marks["block"][-1]
                if place and (place >= limit or tag in SCOPES or tag in ("tr", "tbody", "thead", "tfoot")):
                    close(place)
                continue
            if tag in BLOCKS and last("p") > marks["scope"][-1]:
                close(last("p"))
            if tag in SIBLINGS and (place := last(*SIBLINGS[tag])) > marks["nest"][-1]:
                close(place)
            if tag in BLOCKS:
                flush()
            elif tag in VOID or tag in CELLS:
                pieces.append(" ")
            if tag in VOID:
                continue
            if tag in RAW:
                end = _RAW_END[tag].search(source, at)
                at = end.start() if end else len(source)
            _, path, furniture, in_article, form = stack[-1]
            if not furniture:
                named = defaultdict(str, {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMED.finditer(found["rest"])}) if "=" in found["rest"] else defaultdict(str)
                furniture = _is_furniture(tag, f"{named['class']} {named['id']} {named['role']}", in_article)
                if tag in BLOCKS or tag in CELLS:
                    classes = {_LONG_NUMBER.sub("N", c) for c in named["class"].split() if tag not in ("html", "body")}
                    path = self._path(path, ".".join([tag, *sorted(classes)]))
                if not furniture:
                    if tag == "article" or named["itemprop"] == "articleBody":
                        self.articles.add(path)
                        in_article = True
                    if tag == "h1":
                        self.titled.add(path)
                    if tag == "form" and not form:
                        form = forms = forms + 1
            place = len(stack)
            stack.append((tag, path, furniture, in_article, form))
            places[tag].append(place)
            for mark, tags in (("block", BLOCKS), ("scope", SCOPES), ("nest", NESTING)):
                if tag in tags:
                    marks[mark].append(place)
        flush()

    def _drop_forms(self) -> None:
        """Leave out what stands in forms, unless a form wraps most of the page."""
        total = sum(len(text) for _, text, _ in self.blocks)
        dropped = set()
        for inside in self._forms.values():
            if 2 * sum(len(self.blocks[i][1]) for i in inside) <= total:
                dropped.update(inside)
        self.blocks = [b for i, b in enumerate(self.blocks) if i not in dropped]

    def prose(self) -> list[int]:
        """Characters outside links below each path."""
        chars = [0] * len(self.steps)
        for path, text, linked in self.blocks:
            chars[path] += len(text) - linked
        for path in range(len(chars) - 1, 0, -1):
            chars[self.parents[path]] += chars[path]
        return chars

    def container(self) -> int:
        """Path of the container that holds the page's main text: the element marked as article
        with the most prose, or else the innermost container that keeps the page's title and
        most of the prose of each container around it."""
        prose = self.prose()
        best = max(self.articles, key=lambda p: (prose[p], -p), default=ROOT)
        if best and prose[best] >= ARTICLE_SHARE * prose[ROOT]:
            return best
        inner, titled = defaultdict(list), set()
        for path in range(1, len(self.steps)):
            inner[self.parents[path]].append(path)
        for path in self.titled:
            while path and path not in titled:
                titled.add(path)
                path = self.parents[path]
        at = ROOT
        while True:
            within = [p for p in inner[at] if self.steps[p].partition(".")[0] in CONTAINERS]
            best = max(within, key=lambda p: (prose[p], -p), default=ROOT)
            keeps_title = best in titled or titled.isdisjoint(inner[at])
            if not best or not keeps_title or prose[best] < DESCENT_SHARE * max(1, prose[at]):
                return at
            at = best

    def name(self, path: int) -> str:
        steps = []
        while path:
            steps.append(self.steps[path])
            path = self.parents[path]
        return ">".join(reversed(steps))

    def find(self, name: str) -> int:
        """The path with this name, or 0 if the page has none."""
        path = ROOT
        for step in name.split(">"):
            path = self._paths.get((path, step), ROOT)
            if not path:
                break
        return path

    def text(self, container: int) -> str:
        """The blocks below ``container`` in page order, an empty line between them."""
        inside = [False] * len(self.steps)
        for path in range(len(inside)):
            inside[path] = path == container or (path > 0 and inside[self.parents[path]])
        return "\n\n".join(text for path, text, _ in self.blocks if inside[path])


def extract(source: str | None, agreed: list[tuple[int, str]] | None = None) -> tuple[str, str]:
    """Main text of a page and the name of the path it stands on. ``agreed`` lists paths with
    their votes: the one with most votes times prose on this page is used, and the page's own
    container if the page has no prose on any of them."""
    page = Page(source or "")
    prose = page.prose()
    found = [(votes * prose[path], path) for votes, name in agreed or () if (path := page.find(name))]
    weight, path = max(found, default=(0, ROOT))
    path = path if weight else page.container()
    return page.text(path), page.name(path)


def host_paths(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """``host`` and ``agreed``, the paths that at least a tenth of the host's voting pages
    chose as the place of their main text, each with its votes. Pages without a host or
    without prose don't vote."""
    def vote(part: pa.RecordBatch) -> list[pa.Array]:
        read = (Page(x or "") for x in part.column(source).to_pylist())
        return [pa.array([p.name(p.container()) or None for p in read], pa.string())]

    hosted = pages.select(page_host(url).alias("host"), col(source)).where("host != ''")
    votes = scan_rows(hosted, source, "path string", vote).where("path IS NOT NULL")
    votes = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    voters = votes.groupBy("host").agg(F.sum("votes").alias("voters"))
    return votes.join(voters, "host").where(F.col("votes") >= VOTE_SHARE * F.col("voters")).groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False).alias("agreed")
    )


def page_host(url: str) -> F.Column:
    """Host of an absolute or protocol-relative address, in lower case; else an empty string."""
    return F.coalesce(F.lower(F.regexp_extract(col(url), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """``pages`` without the markup, with ``text`` (the article of each page), ``n_chars`` and
    ``text_path`` (where it stood).

    Blocks such as paragraphs and headings are joined by an empty line; white space inside a
    block becomes one space. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and reader comments are left out. NULL and empty pages give an empty text, pages
    without a host are read by their own structure, and repeated rows each give a row. Columns
    of ``pages`` with the names of the added ones are replaced. The pages are read twice; the
    paths of each host are broadcast while they are small and joined by host otherwise.
    """
    added = "text string, n_chars long, text_path string"
    agreed = broadcast_if_small(host_paths(pages, url, source).withColumnRenamed("host", "_host").withColumnRenamed("agreed", "_agreed"))
    kept = without(pages, ["text", "n_chars", "text_path"])
    placed = kept.withColumn("_at", page_host(url)).join(agreed, F.col("_at") == F.col("_host"), "left").drop("_at", "_host")

    def read(part: pa.RecordBatch) -> list[pa.Array]:
        paths = [[(v["votes"], v["path"]) for v in a or ()] for a in part.column("_agreed").to_pylist()]
        found = [extract(x, a) for x, a in zip(part.column(source).to_pylist(), paths)]
        texts = [text for text, _ in found]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64()), pa.array([path for _, path in found], pa.string())]

    return scan_rows(placed, source, added, read).drop("_agreed", source)
