"""The main text of web pages, found by scoring the page's tree."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.session import ship_package

#: Comments, declarations, elements whose content isn't markup, and the start of tags.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(?:svg|math)(?=[\s/>])[^<>]*/>
    |<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|math|object|canvas)(?=[\s/>])[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)""", re.X | re.S | re.I)
ANGLE, ANGLE_OR_QUOTE = re.compile("[<>]"), re.compile("[<>\"']")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements that an opening tag ends if they are still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements and words in class, id or role that never hold main text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "header"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
               "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "overlay",
               "pagination", "popup", "promo", "promotion", "related", "replies", "reply", "share", "sharing", "sidebar", "signup", "social", "sponsor",
               "sponsored", "subscribe", "toolbar", "widget"}
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply"}
MAIN_NAMES = {"article", "body", "content", "entry", "main", "post", "story", "text"}
#: Headings within a text.
HEADINGS = {"h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = {"p", "pre", "blockquote", "li", "dd", "dt", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption", "caption", "summary"}


def _markup(page: str) -> Iterator[tuple[re.Match, str, int]]:
    """Each piece of markup, a tag's attributes and where the piece ends. What never ends as a tag is text."""
    at, more_quotes = 0, {"'": True, '"': True}

    def tag_end(start: int) -> int:
        now = start
        while stop := ANGLE_OR_QUOTE.search(page, now):
            if stop[0] == ">":
                return stop.start()
            closing = page.find(stop[0], stop.end()) if stop[0] != "<" and more_quotes[stop[0]] else -1
            if closing < 0:
                if stop[0] != "<":  # none follows further on either, so this isn't looked for again
                    more_quotes[stop[0]] = False
                break
            now = closing + 1
        stop = ANGLE.search(page, start)
        return stop.start() if stop and stop[0] == ">" else -1

    while found := MARKUP.search(page, at):
        at = found.end()
        if not found["tag"]:
            yield found, "", at
        elif (end := tag_end(at)) >= 0:
            yield found, page[at:end], end + 1
            at = end + 1


def _left_out(tag: list[str], up: list[int], barred: list[str], blocks: list[tuple[int, int, str, int]]) -> list[bool]:
    """Which elements are left out: those barred by tag or name, with all they hold.

    A name such as has-sidebar also stands on wrappers of the whole page. So an element barred by
    name comes back, without what is barred within it, if it holds more text than all that is left
    in; a quarter of that is enough if it holds an article, main or h1 element and none is left in.
    Comments are often longer than what they are about: they need ten times the text, and no
    article or main element left in.
    """
    # The nearest element barred by name that each lies in or is, 0 for none; -1 for those barred by tag and all in them.
    owner, inner = [0] * len(tag), defaultdict(list)
    for node in range(1, len(tag)):
        above = owner[up[node]]
        owner[node] = -1 if above < 0 or barred[node] == "tag" else node if barred[node] else above
        if owner[node] == node:
            inner[above].append(node)
    # By owner: characters, article and main elements, and h1 elements; then the same with all that lies deeper.
    own = defaultdict(lambda: [0, 0, 0])
    for node, name in enumerate(tag):
        if name in {"article", "main", "h1"}:
            own[owner[node]][1 + (name == "h1")] += 1
    for _, node, text, _ in blocks:
        own[owner[node]][0] += len(text)
    whole = {node: list(own[node]) for nodes in inner.values() for node in nodes}
    for node in sorted(whole, reverse=True):
        if above := owner[up[node]]:
            whole[above] = [a + b for a, b in zip(whole[above], whole[node])]

    back, (free, articles, titles) = {0}, own[0]
    waiting = [(-whole[x][0], x) for x in inner[0]]
    heapify(waiting)
    while waiting:
        _, node = heappop(waiting)
        size, *landmarks = whole[node]
        if barred[node] == "comments":
            returns = size > 10 * free and not articles
        else:
            returns = size > free or 4 * size > free and any(landmarks) and not articles + titles
        if returns:
            back.add(node)
            free, articles, titles = free + own[node][0], articles + own[node][1], titles + own[node][2]
            for x in inner[node]:
                heappush(waiting, (-whole[x][0], x))
    return [x not in back for x in owner]


def main_text(page: str) -> str:
    """The main text's blocks in page order, two line breaks between them.

    Each paragraph gives points for its length and commas to the elements around it, the nearest
    one most. An element's points are discounted by its share of linked text. The element with the
    most is kept, or the whole article or main element around it, and of its siblings those with a
    fifth of that, long paragraphs and headings.
    Menus, page headers and footers, sidebars, notices, adverts, forms and comments are left out,
    and within the text lists that are mostly links, unless they stand under a heading.
    """
    # Of each element: its tag, parent, what bars it from the text, points.
    tag, up, barred, points = ["#page"], [0], [""], [0.0]
    blocks, now, now_linked, links, at, here = [], [], 0, 0, 0, 0

    def say(text: str) -> None:
        nonlocal now_linked
        if text:
            now.append(text)
            now_linked += len(text) if links else 0

    def close_block() -> None:
        nonlocal now, now_linked
        if now:
            text = " ".join(unescape("".join(now)).split())
            if text:
                block = here
                while tag[block] in INLINE:
                    block = up[block]
                blocks.append((block, here, text, min(now_linked, len(text))))
        now, now_linked = [], 0

    def leave(node: int) -> None:
        """Ends elements up to and including this one."""
        nonlocal here, links
        while True:
            ended, here = here, up[here]
            links -= tag[ended] == "a"
            if ended == node:
                return

    def innermost(names: set[str], stop: set[str]) -> int:
        node = here
        while node and tag[node] not in names:
            if tag[node] in stop:
                return 0
            node = up[node]
        return node

    for found, attributes, end in _markup(page):
        say(page[at:found.start()])
        at = end
        name = (found["tag"] or "").lower()
        if not name:
            continue
        if name in VOID:
            if name == "hr":
                close_block()
            say(" ")
        elif found["end"]:
            if name not in INLINE:
                close_block()
            if node := innermost({name}, set() if name not in INLINE else PARAGRAPHS | {"div"}):
                leave(node)
        else:
            if name not in INLINE:
                close_block()
                for ends, stop in ((ENDS.get(name), {"ul", "ol", "dl", "table"}), ({"p"}, {"table", "li", "div", "article", "section", "td"})):
                    if ends and (node := innermost(ends, stop)):
                        leave(node)
            words = {w.lower() for m in NAMES.finditer(attributes) for w in WORDS.findall(m[1] or m[2] or m[3] or "")} if attributes else set()
            aside = name in ASIDE and not (name == "header" and innermost({"article", "main"}, set()))
            named = words & ASIDE_NAMES if name not in {"body", "html", "article", "main"} else None
            tag.append(name)
            up.append(here)
            barred.append("tag" if aside else "comments" if named and named & COMMENT_NAMES else "name" if named else "")
            points.append(25.0 if name in {"article", "main"} else 5.0 if words & MAIN_NAMES and name not in INLINE else 0.0)
            here = len(tag) - 1
            links += name == "a"
    say(page[at:])
    close_block()
    out = _left_out(tag, up, barred, blocks)
    blocks = [x for x in blocks if not out[x[1]]]
    if not blocks:
        return ""

    earned, size, linked = [0.0] * len(tag), [0] * len(tag), [0] * len(tag)
    for block, _, text, in_links in blocks:
        size[block] += len(text)
        linked[block] += in_links
        worth, node = 1 + text.count(",") + min(len(text) / 100, 3), up[block] if tag[block] in PARAGRAPHS else block
        for share in (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12):
            earned[node] += worth * share
            if not node:
                break
            node = up[node]
    for node in range(len(tag) - 1, 0, -1):
        size[up[node]] += size[node]
        linked[up[node]] += linked[node]
    dense = [b / a if a else 0.0 for a, b in zip(size, linked)]
    score = [(e + p) * (1 - d) if e else 0.0 for e, p, d in zip(earned, points, dense)]
    best = max(range(len(tag)), key=lambda i: (score[i], -i))
    enough, around, node = score[best] / 5, {}, best
    while node:  # the outermost of each kind
        around[tag[node]] = node
        node = up[node]
    best = around.get("article", around.get("main", best))

    headed, heading = set(), 0  # elements right under a heading, and sections that hold both
    for block, *_ in blocks:
        if heading:
            node, path = block, {block}
            while node and up[node] != up[heading]:
                node = up[node]
                path.add(node)
            if node:
                headed |= path | {up[heading]} if tag[up[heading]] == "section" else path
        heading = block if tag[block] in HEADINGS else 0
    kept = [False] * len(tag)
    for node in range(len(tag)):
        if node == best or kept[up[node]] and node:
            kept[node] = not (tag[node] in {"ul", "ol", "div", "section", "table"} and dense[node] > 0.5 and node != best and node not in headed)
        elif node and up[node] == up[best] and best and not out[node]:
            kept[node] = (score[node] >= enough or tag[node] in {"h1", "h2"} or tag[node] == "p" and size[node] >= 80 and dense[node] < 0.25)
    return "\n\n".join(text for block, _, text, _ in blocks if kept[block])


def extracted(pages: DataFrame, key: str = "page_id", html: str = "html", also: tuple[str, ...] = ()) -> DataFrame:
    """Each row's key, the columns named in `also`, and text, the main text of its whole page.

    Null and empty pages, and those without text outside of markup, give the empty text. Pages
    may be cut off or have unclosed tags. Repeated rows each have a row; other columns don't matter.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.coalesce(F.col(html).cast("string"), F.lit("")).alias("text"), key, *also)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = pa.array([main_text(x.as_py()) for x in part.column(0)], pa.string())
                yield pa.RecordBatch.from_arrays([texts, *part.columns[1:]], part.schema.names)

    return rows.mapInArrow(run, rows.schema).select(key, *also, "text")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(spark.read.parquet(f"{sf_dir}/pages.parquet"), also=("url",)).withColumn("n_chars", F.char_length("text").cast("long"))
