"""Main text of web pages, by wrappers induced from pages of the same host.

For each host a few pages are aligned node by node with simple tree matching (Yang,
1991), to find the element that holds most of the varying text.  Blocks that stand with
the same text at the same place on most pages of the host, counted over all of them, are
the site's template, if the place holds little else.  The wrapper then cuts the text out of every page of the host.
Inside the article only whole elements of such blocks go: a heading that all recipes share stands among text that varies.
Menus, adverts, comments and the like, which vary as well, are told by what their
elements say of themselves, unless they hold the article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recspark.llm.tables import shared_if_small
from recspark.session import ensure_checkpoint_dir

#: Pages of a host that its wrapper is induced from, and children of a node that are aligned.
SAMPLE_PAGES, ALIGNED_CHILDREN = 12, 80
#: A position is template if its text is the same on this many pages with different articles.
TEMPLATE_PAGES = 4
#: Share of a host's different pages that hold a block of its template.
TEMPLATE_SHARE = 0.5
#: Share of such blocks among all at a place that makes it one of the template, and not of the article.
TEMPLATE_PLACE = 0.8
#: Share of the varying text that an element needs to be taken as the one that holds it.
MAIN_SHARE = 0.6

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold text of the article.
SILENT = set("script style noscript template head title nav aside footer form button select option input textarea "
             "iframe object svg canvas dialog menu".split())
#: Words of an element's class or id that mark it as something beside the article.
BESIDE = set("ad ads advert adverts advertisement advertising banner sponsor sponsored promo menu nav navbar navigation "
             "breadcrumb breadcrumbs sidebar footer cookie cookies consent notice notices popup modal overlay share sharing social "
             "comment comments disqus replies related recommended newsletter subscribe signup login search pagination pager "
             "masthead skip widget widgets".split())
#: Those that never mark an element with the article in it.
REPLIES = {"comment", "comments", "disqus", "replies"}
#: Elements whose id is a link target made from their text, and whose class says nothing inside an article.
TEXTUAL = {"h1", "h2", "h3", "h4", "h5", "h6", "p"}
BESIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
#: Elements that begin a block of text of their own.
BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main nav ol p pre section summary table tbody td tfoot th thead "
             "tr ul".split())
#: Elements that may hold a whole article.
HOLDERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td"}
#: What a start tag ends, if it is still open, and where the search for it stops.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
WHITE = re.compile(r"\s+")


def signed_hash(text: str) -> int:
    """Signed 64-bit hash."""
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


class Node:
    __slots__ = ("tag", "sign", "beside", "doubtful", "size", "parts", "parent", "place", "within")

    def __init__(self, tag: str, attributes: dict, parent: Node | None):
        self.tag, self.parent, self.parts, self.size = tag, parent, [], 0
        self.sign = f"{tag}.{'.'.join(sorted(set((attributes.get('class') or '').split())))}"
        # Hash of the signs of all blocks from the top down to this node.
        above = parent.place if parent else 0
        self.place = signed_hash(f"{above}/{self.sign}") if tag in BLOCKS else above
        self.within = parent is not None and (parent.within or parent.tag in ("article", "main"))
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
        if tag in TEXTUAL:
            names = "" if self.within else (attributes.get("class") or "").lower()
        words = BESIDE.intersection(re.split(r"[^a-z]+", names)) if tag not in ("html", "body", "article", "main") else set()
        surely = (tag in SILENT and tag != "form" or (attributes.get("role") or "").lower() in BESIDE_ROLES or "hidden" in attributes
                  or tag == "header" and not self.within or not REPLIES.isdisjoint(words))
        self.beside = surely or tag == "form" or bool(words)
        # Only a form or a name speaks against it, so it may still hold the article.
        self.doubtful = self.beside and not surely


class Tree(HTMLParser):
    """Builds a light tree and mends missing end tags the way browsers do for common cases."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("", {}, None)
        self.nodes, self.open = [self.root], Counter()
        self.feed(html)
        self.close()
        if any(node.doubtful for node in self.nodes):
            self.keep_article()

    def keep_article(self) -> None:
        """Clear elements of doubt that hold the article, or most of its text."""
        for node in reversed(self.nodes[1:]):
            if node.doubtful or not node.beside:
                node.parent.size += node.size
        # What lies above a node is known before the node, as parents come first.
        surely, beside, found = {}, {}, []
        for node in self.nodes:
            above = id(node.parent)
            surely[id(node)] = node.beside and not node.doubtful or surely.get(above, False)
            beside[id(node)] = node.beside or beside.get(above, False)
            if node.tag in ("article", "main") and node.size and not surely[id(node)]:
                found.append((not beside[id(node)], node.size, node))
        top = max(found, key=lambda x: x[:2])[2] if found else self.root
        node = top
        while node:
            node.beside = node.beside and not node.doubtful
            node = node.parent
        below = {id(top)}
        for node in self.nodes:
            if node is top or id(node.parent) in below:
                below.add(id(node))
                if node.doubtful and 2 * node.size > top.size:
                    node.beside = False

    def end(self, tags: set[str], stops: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``stops`` lies between."""
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.parent and node.tag not in stops:
            if node.tag in tags:
                while self.at is not node.parent:
                    self.open[self.at.tag] -= 1
                    self.at = self.at.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end({"p"}, {"td", "th", "table", "button", "object"})
        if tag in ENDS:
            self.end(*ENDS[tag])
        if tag == "body":
            self.end({"head"}, set())
        node = Node(tag, dict(attrs), self.at)
        self.at.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.end({tag}, set() if tag in ("html", "body") else {"table"} - {tag})

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)
        self.at.size += len(data.strip())

    def unknown_decl(self, data: str) -> None:
        """Marked sections are markup, not text."""


def blocks_of(top: Node) -> list[tuple[Node, str]]:
    """Element and text of each block below ``top``, in page order, without what lies beside the article."""
    out, held, where = [], [], top
    todo = [(top, None)]

    def flush() -> None:
        text = WHITE.sub(" ", "".join(held)).strip()
        if text:
            out.append((where, text))
        held.clear()

    while todo:
        part, outer = todo.pop()
        if isinstance(part, str):
            held.append(part)
        elif outer:
            flush()
            where = outer
        elif part.tag in ("br", "hr") or not part.beside:
            if part.tag in ("br", "img"):
                held.append(" ")
            if part.tag in BLOCKS:
                flush()
                todo.append((part, where))
                where = part
            todo += [(x, None) for x in reversed(part.parts)]
    flush()
    return out


def align(one: Node, other: Node, depth: int = 40) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most pairs of like nodes, in order, under like parents."""
    if one.sign != other.sign or depth == 0:
        return 0, []
    a, b = ([x for x in n.parts if isinstance(x, Node)][:ALIGNED_CHILDREN] for n in (one, other))
    best = [[(0, None)] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            size, pairs = align(x, y, depth - 1)
            best[i][j] = max((best[i - 1][j][0], None), (best[i][j - 1][0], None), (best[i - 1][j - 1][0] + size, pairs if size else None),
                             key=lambda c: (c[0], c[1] is not None))
    found, i, j = [(one, other)], len(a), len(b)
    while i and j:
        if best[i][j][1] is not None:
            found += best[i][j][1]
            i, j = i - 1, j - 1
        elif best[i][j][0] == best[i - 1][j][0]:
            i -= 1
        else:
            j -= 1
    return best[-1][-1][0] + 1, found


def own_text(node: Node) -> str:
    return WHITE.sub(" ", " ".join(x for x in node.parts if isinstance(x, str))).strip()


def induce(pages: list[str]) -> int | None:
    """The place of the element that holds the varying text.

    Pages with the same longest block count once, as copies of an article say nothing
    about the template.  It is None if fewer than two pages are left.
    """
    different = {}
    for html in pages:
        tree = Tree(html)
        blocks = blocks_of(tree.root)
        different.setdefault(max((t for _, t in blocks), key=len, default=""), (len(blocks), tree))
    trees = [tree for _, tree in sorted(different.values(), key=lambda x: -x[0])]
    if len(trees) < 2:
        return None
    texts = defaultdict(list)
    for other in trees[1:]:
        for x, y in align(trees[0].root, other.root)[1]:
            if own_text(x) or own_text(y):
                texts[id(x)].append((x.place, own_text(x), own_text(y)))
    same, varies = set(), set()
    for aligned in texts.values():
        place = aligned[0][0]
        if len(aligned) + 1 >= TEMPLATE_PAGES and all(a == b for _, a, b in aligned):
            same.add(place)
        else:
            varies.add(place)
    template = same - varies

    # Walk down from the top while one element, found once on a page, holds most of the varying text.
    weight, often, below = Counter(), Counter(), defaultdict(set)
    for page in trees:
        held, seen = Counter(), Counter()
        for node, text in blocks_of(page.root):
            if node.place not in template:
                held[id(node)] += len(text)
        for node in reversed(page.nodes[1:]):
            held[id(node.parent)] += held[id(node)]
            if node.tag in BLOCKS:
                weight[node.place] += held[id(node)]
                below[node.parent.place].add(node.place)
            if node.tag in HOLDERS:
                seen[node.place] += 1
        weight[0] += held[id(page.root)]
        for place, n in seen.items():
            often[place] = max(often[place], n)
    main = 0
    while True:
        inner = [p for p in below[main] if often[p] == 1 and weight[p] >= MAIN_SHARE * max(weight[main], 1)]
        if not inner:
            return main or None
        main = max(inner, key=lambda p: (weight[p], p))


def mark_of(place: int, text: str) -> int:
    """Hash of a block's place and text."""
    return signed_hash(f"{place}\n{text}")


def extract(html: str | None, main: str | None = None, template: list[int] | None = None) -> str:
    """The article of a page: its blocks joined by line feeds, white space in a block made one space.

    ``main`` is the place of the element that holds the article.  Blocks whose marks are in ``template``
    are left out, but for those in an element of the article that holds other text too.
    """
    if not html:
        return ""
    root = Tree(html).root
    articles, todo, found, wanted = [], [root], None, int(main) if main else None
    while todo:
        node = todo.pop()
        if found is None and node.tag in HOLDERS and node.place == wanted:
            found = node
        if node.tag in ("article", "main") and not node.beside:
            articles.append(node)
        todo += [x for x in reversed(node.parts) if isinstance(x, Node) and not x.beside]
    top = found or (max(articles, key=lambda n: sum(len(t) for _, t in blocks_of(n))) if articles else root)
    blocks = blocks_of(top)
    known = set(template if template is not None else ())
    if known:
        repeated = [mark_of(node.place, text) in known for node, text in blocks]
        varied = {id(top)} if top.tag not in ("", "html", "body") else set()
        for (node, _), again in zip(blocks, repeated):
            while varied and not again and id(node) not in varied:
                varied.add(id(node))
                node = node.parent
        blocks = [(node, text) for (node, text), again in zip(blocks, repeated)
                  if not again or id(node) in varied or id(node.parent) in varied]
    return "\n".join(text for _, text in blocks)


def _block_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for host, page, html in zip(batch["host"], batch["page"], batch["html"]):
            blocks = blocks_of(Tree(html).root)
            article = signed_hash(max((text for _, text in blocks), key=len, default=""))
            out += [(host, page, article, place, mark_of(place, text)) for place, text in {(node.place, text) for node, text in blocks}]
        yield pd.DataFrame(out, columns=["host", "page", "article", "place", "mark"])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per ``host`` of ``pages`` (``page_id, host, html``): ``of, main, template``.

    Pages with the same longest block are copies and count once.  ``template`` has the marks of blocks that
    most of a host's pages hold where little else stands; ``main`` is induced from at most SAMPLE_PAGES pages, chosen by a hash.
    """
    rows = pages.where("host is not null and html is not null").select("host", "html", F.xxhash64("page_id", "html").alias("page"))
    marks = rows.mapInPandas(_block_marks, "host string, page long, article long, place long, mark long").checkpoint()
    articles = marks.groupBy("host", "article").agg(F.min("page").alias("page"))
    order = Window.partitionBy("host").orderBy("page")
    chosen = articles.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_PAGES).select("host", "page", "n")
    # Only the chosen pages travel: their keys go to the pages, not all pages to the keys.
    sample = rows.join(shared_if_small(chosen.checkpoint()), ["host", "page"]).dropDuplicates(["host", "page"])

    def wrapper(group: pd.DataFrame) -> pd.DataFrame:
        main = induce(group.sort_values("n")["html"].tolist())
        return pd.DataFrame({"of": [group["host"].iloc[0]], "main": [None if main is None else str(main)]})

    mains = sample.select("host", "html", "n").groupBy("host").applyInPandas(wrapper, "of string, main string")
    sizes = articles.groupBy("host").agg(F.count("*").alias("pages"))
    held = (marks.select("host", "place", "mark", "article").distinct().groupBy("host", "place", "mark").agg(F.count("*").alias("held"))
            .join(sizes, "host").withColumn("same", (F.col("held") >= TEMPLATE_PAGES) & (F.col("held") > TEMPLATE_SHARE * F.col("pages"))).checkpoint())
    places = (held.groupBy("host", "place").agg((F.sum(F.col("held") * F.col("same").cast("int")) / F.sum("held")).alias("share"))
              .where(F.col("share") >= TEMPLATE_PLACE))
    template = held.where("same").join(places, ["host", "place"]).groupBy(F.col("host").alias("of")).agg(F.collect_list("mark").alias("template"))
    return mains.join(template, "of", "left")


def main_texts(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` to ``page_id, url`` of every row of ``pages`` (``page_id, url, html``).

    A null or empty page gives an empty text.  Pages with a null or odd ``url``, and those of hosts with
    too few different pages, are read without a wrapper.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", F.when(host != "", host).alias("host"), F.col("html").cast("string").alias("html"))
    wrappers = host_wrappers(rows).checkpoint()

    @F.pandas_udf("string")
    def text_of(html: pd.Series, main: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([extract(*x) for x in zip(html, main, template)], dtype=object)

    return (rows.join(shared_if_small(wrappers, F.coalesce(F.size("template"), F.lit(0)) + 1), F.col("host") == F.col("of"), "left")
            .select("page_id", "url", text_of("html", "main", "template").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(spark.read.parquet(f"{base}/pages.parquet"))
