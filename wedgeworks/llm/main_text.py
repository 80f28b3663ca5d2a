"""Main text of web pages: markup where it speaks, a suffix array of the host's other text where not.

Text in ``article`` and ``main`` elements is kept whole, and elements that markup names as menus,
footers, adverts and the like are dropped. Whatever else a page shows may be either. Those blocks are
reduced to one row per host and distinct text, with the least and greatest page that shows it. A suffix
array over all of a host's texts brings equal beginnings together: words in a run of eight or more that
stands on different pages are boilerplate and go, unique runs stay. Very large hosts are cut by the
first eight words of each suffix, so equal beginnings still meet in one task.

The html itself is never shuffled; only undecided text is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgeworks.llm.text_arrays import mix, pieces, range_hashes, words_of
from wedgeworks.llm.url_reputation import url_host
from wedgeworks.operators.skew import split_skewed_join

#: Words of a run that counts as repeated, a power of two.
RUN_WORDS = 8
_WORD_WEIGHTS = mix(np.arange(1, RUN_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
#: Words of one host that a task sorts at once.
PART_WORDS = 2_000_000

ARTICLE, PLAIN, DROPPED = 2, 1, 0
#: While a page is read: in a form that may turn out to enclose the page or an article's text, and in readers' comments.
_FORM, _COMMENTS, _ARTICLE_FORM = -1, -2, -3
#: Elements whose content is no markup, or nothing that is shown.
_RAW = frozenset("script style template noscript svg iframe object textarea title".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_DROPPED_TAGS = frozenset("head nav footer aside button select menu dialog".split())
_DROPPED_NAMES = frozenset("ad ads ad-container ad-slot advert advertisement banner breadcrumb breadcrumbs cookie cookies cookie-banner "
                           "cookie-consent cookie-notice footer header main-menu main-nav menu nav nav-menu navbar navigation newsletter "
                           "notice page-footer page-header popup promo related related-articles related-posts share share-buttons "
                           "side-bar sidebar site-footer site-header site-nav social social-share sponsor sponsored subscribe".split())
_COMMENT_NAMES = frozenset("comment comments comment-list comments-area comments-section disqus disqus_thread".split())
#: Parts of a page: a form around one of them encloses the page.
_PAGE_PARTS = frozenset("article footer h1 header main nav".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
_TAG_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_TAG_SIGN = re.compile(r"[>\"']")
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW}


def _tag_end(html: str, at: int) -> int:
    """Place after the ``>`` that ends the tag whose name ends at ``at``; a quoted ``>`` does not, if the quote ends."""
    while sign := _TAG_SIGN.search(html, at):
        if sign[0] == ">":
            return sign.end()
        closing = html.find(sign[0], sign.end())
        if closing < 0:
            closing = html.find(">", sign.end())
            return closing + 1 or len(html)
        at = closing + 1
    return len(html)


def _tags(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """The text before each tag, whether the tag closes, its name and its attributes; at last the remaining text.

    Comments and the content of elements in ``_RAW`` are passed over. No character is read over and over.
    """
    text, at = 0, html.find("<")
    while at >= 0:
        name = _TAG_NAME.match(html, at)
        if name:
            end = _tag_end(html, name.end())
            tag, closes = name[1].lower(), html[at + 1] == "/"
            attributes = html[name.end():end - 1]
            yield html[text:at], closes, tag, attributes
            if tag in _RAW and not closes and not (tag == "svg" and attributes.endswith("/")):
                closing = _RAW_END[tag].search(html, end)
                end = _tag_end(html, closing.end()) if closing else len(html)
            text = end
        elif html.startswith(("<!", "<?", "</"), at):
            comment = html.startswith("<!--", at)
            end = html.find("-->" if comment else ">", at + 2)
            end = len(html) if end < 0 else end + (3 if comment else 1)
            yield html[text:at], False, "", ""
            text = end
        else:
            end = at + 1
        at = html.find("<", end)
    yield html[text:], False, "", ""


def page_blocks(html: str) -> list[tuple[str, int]]:
    """Blocks of text in page order, each with its zone: in an article, dropped by markup, or plain."""
    blocks: list[tuple[str, int]] = []
    open_: list[tuple[str, int]] = []
    n_open: Counter[str] = Counter()
    zone, text = PLAIN, []
    around_page = False

    def close() -> None:
        found = " ".join(unescape("".join(text)).split())
        if found:
            blocks.append((found, zone))
        text.clear()

    for before, closes, tag, attributes in _tags(html):
        text.append(before)
        if not tag or tag in _RAW:
            continue
        if tag == "br":
            text.append(" ")
            continue
        inline = tag in _INLINE or "-" in tag
        if not inline:
            close()
        if closes:
            while n_open[tag]:
                last, outer = open_.pop()
                n_open[last] -= 1
                if outer != zone:
                    close()
                zone = outer
                if last == tag:
                    break
            continue
        if tag in _VOID or attributes.endswith("/"):
            continue
        if tag in _CLOSED_BY_NEXT and open_ and open_[-1][0] == tag:
            zone = open_.pop()[1]
            n_open[tag] -= 1
        inner = zone
        if zone == _FORM and tag in _PAGE_PARTS:
            around_page = True
        if zone != _COMMENTS:
            names = {x for m in _NAMES.finditer(attributes) for x in (m[1] or m[2] or m[3] or "").lower().split()} if attributes else set()
            if tag in ("article", "main"):
                inner = ARTICLE
            elif names & _COMMENT_NAMES and tag not in ("html", "body"):
                inner = _COMMENTS
            elif zone == DROPPED:
                pass
            elif tag in _DROPPED_TAGS or tag == "header" and zone != ARTICLE or names & _DROPPED_NAMES and tag not in ("html", "body"):
                inner = DROPPED
            elif tag == "form":
                inner = _ARTICLE_FORM if zone in (ARTICLE, _ARTICLE_FORM) else _FORM
        if inline:
            if inner == zone:
                continue
            close()
        open_.append((tag, zone))
        n_open[tag] += 1
        zone = inner
    close()
    # A form that holds all there is to read is no form to leave out.
    zones = {zone for _, zone in blocks}
    final = {_COMMENTS: DROPPED, _ARTICLE_FORM: DROPPED if ARTICLE in zones else ARTICLE,
             _FORM: PLAIN if around_page or not zones & {ARTICLE, PLAIN, _ARTICLE_FORM} else DROPPED}
    return [(found, final.get(zone, zone)) for found, zone in blocks]


def plain_texts(blocks: list[tuple[str, int]]) -> list[str]:
    """The undecided text of a page in units: each long block, and neighbouring short ones, such as a menu's, together."""
    units: list[str] = []
    short = False
    for text, zone in blocks:
        if zone != PLAIN:
            short = False
            continue
        brief = text.count(" ") < RUN_WORDS - 1
        if brief and short:
            units[-1] += " " + text
        else:
            units.append(text)
        short = brief
    return units


# ---- suffix array ------------------------------------------------------------------

def _word_hashes(text: str) -> np.ndarray:
    piece = next(pieces(pa.array([text])))
    words = words_of(piece)
    return range_hashes(piece.data, words.start, words.end)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal the suffixes of rows (host, unit, text, least, greatest, n_parts) by their first words.

    Suffixes that follow each other in a text and go to the same part travel as one stretch of words.
    """
    for batch in batches:
        rows = []
        for host, unit, text, least, greatest, n_parts in zip(*(c.to_pylist() for c in batch.columns)):
            words = _word_hashes(text)
            n = len(words) - RUN_WORDS + 1
            if n < 1:
                continue
            begin = sum(weight * words[k:n + k] for k, weight in enumerate(_WORD_WEIGHTS))
            part = (mix(begin) % np.uint64(n_parts)).astype(np.int64)
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            for a, b in zip(first.tolist(), [*first[1:].tolist(), n]):
                rows.append((host, int(part[a]), unit, a, words[a:b + RUN_WORDS - 1].view(np.int64), least, greatest))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["host", "part", "unit", "at", "words", "least", "greatest"])


def suffix_order(words: np.ndarray, depth: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of ``words`` down to ``depth`` words, and the rank of each suffix; equal beginnings share a rank.

    Sorting by one word gives the order by two, that the order by four, and so on.
    """
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    known = 1
    while known < depth:
        ahead = np.append(rank[known:], np.full(min(known, len(rank)), -1))
        rank = np.unique(rank * (len(rank) + 1) + ahead + 1, return_inverse=True)[1].astype(np.int64)
        known *= 2
    return np.argsort(rank, kind="stable"), rank


def _repeated(stretches: pa.Table) -> pa.Table:
    """Where runs begin that stand on different pages: rows (unit, begins) from one part of a host."""
    columns = {name: stretches.column(name) for name in stretches.schema.names}
    size = np.array([len(x) for x in columns["words"]])
    words = columns["words"].combine_chunks().flatten().to_numpy()
    stretch = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(words)) - np.repeat(np.cumsum(size) - size, size)
    order, rank = suffix_order(words)
    order = order[(place < size[stretch] - RUN_WORDS + 1)[order]]  # others would run on into the next stretch
    first = np.flatnonzero(np.append(True, np.diff(rank[order]) != 0))
    least = np.minimum.reduceat(columns["least"].to_numpy()[stretch[order]], first)
    greatest = np.maximum.reduceat(columns["greatest"].to_numpy()[stretch[order]], first)
    found = np.sort(order[np.repeat(least < greatest, np.diff(np.append(first, len(order))))])
    begins = columns["at"].to_numpy()[stretch[found]] + place[found]
    units, start = np.unique(stretch[found], return_index=True)
    lists = pa.ListArray.from_arrays(np.append(start, len(found)).astype(np.int32), pa.array(begins, pa.int64()))
    return pa.table({"unit": columns["unit"].take(pa.array(units)), "begins": lists})


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Per unit of ``texts`` (host, unit, text, page) the words at which a run begins that other pages of the host show too."""
    distinct = texts.groupBy("host", "unit").agg(F.min("text").alias("text"), F.min("page").alias("least"), F.max("page").alias("greatest"))
    sizes = distinct.groupBy("host").agg(F.ceil(F.sum(F.length("text")) / (6 * PART_WORDS)).cast("int").alias("n_parts"))
    return (distinct.join(sizes, "host").select("host", "unit", "text", "least", "greatest", "n_parts")
            .mapInArrow(_stretches, "host bigint, part bigint, unit bigint, at bigint, words array<bigint>, least bigint, greatest bigint")
            .groupBy("host", "part").applyInArrow(_repeated, "unit bigint, begins array<bigint>")
            .groupBy("unit").agg(F.flatten(F.collect_list("begins")).alias("begins")))


# ---- pages -------------------------------------------------------------------------

def _without(blocks: list[tuple[str, int]], begins: list[list[int]]) -> list[str]:
    """Texts of the kept blocks, less what repeated runs cover; ``begins`` has a list for each undecided unit."""
    texts = plain_texts(blocks)
    gone = []
    for text, places in zip(texts, begins):
        steps = np.zeros(text.count(" ") + 2, np.int64)
        np.add.at(steps, np.array(places, np.int64), 1)
        np.add.at(steps, np.array(places, np.int64) + RUN_WORDS, -1)
        gone.append(np.cumsum(steps[:-1]) > 0)
    covered = np.concatenate(gone) if gone else np.zeros(0, bool)
    if covered.all() and ARTICLE not in {zone for _, zone in blocks}:
        covered[:] = False  # a copy of other pages, not their boilerplate
    kept, at = [], 0
    for text, zone in blocks:
        if zone == PLAIN:
            n = text.count(" ") + 1
            here, at = covered[at:at + n], at + n
            if here.any():
                text = " ".join(word for word, drop in zip(text.split(" "), here) if not drop)
        if text and zone != DROPPED:
            kept.append(text)
    return kept


def _unit_keys(host: int, texts: list[str]) -> list[int]:
    """A 64-bit key for each text of a host."""
    found = []
    for piece in pieces(pa.array(texts, pa.string())):
        hashes = range_hashes(piece.data, piece.offsets[:-1], piece.offsets[1:])
        found += mix(hashes + np.array([host]).view(np.uint64)).view(np.int64).tolist()
    return found


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as rows (page_id, url, text, n_chars).

    A page that would lose all its text to repetition is a copy of others and keeps it. Null html counts
    as empty and gives an empty text. Rows equal in page_id and url are one page. An
    empty table gives an empty result; other columns don't matter.
    """

    def undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, host, html in zip(*batch.columns[:3]):
                texts = plain_texts(page_blocks(html.as_py() or ""))
                rows += [(host.as_py(), key, text, page.as_py()) for key, text in zip(_unit_keys(host.as_py(), texts), texts)]
            if rows:
                types = (pa.int64(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["host", "unit", "text", "page"])

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pages that markup alone settles."""
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*batch.columns[2:]):
                blocks = page_blocks(html.as_py() or "")
                if all(zone != PLAIN for _, zone in blocks):
                    rows.append((page_id.as_py(), url.as_py(), "\n\n".join(text for text, zone in blocks if zone == ARTICLE)))
            if rows:
                yield result(rows)

    def open_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The others, with the texts that may be kept and their zones."""
        for batch in batches:
            rows = []
            for page, host, page_id, url, html in zip(*(batch.column(i) for i in (0, 1, 3, 4, 2))):
                blocks = [(text, zone) for text, zone in page_blocks(html.as_py() or "")]
                if any(zone == PLAIN for _, zone in blocks):
                    blocks = [(text if zone != DROPPED else "", zone) for text, zone in blocks]
                    rows.append((page.as_py(), host.as_py(), page_id.as_py(), url.as_py(), *map(list, zip(*blocks))))
            if rows:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["page", "host", "page_id", "url", "texts", "zones"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page_id, url, texts, zones, found in zip(*batch.columns):
                blocks = list(zip(texts.as_py(), zones.as_py()))
                begins = {x["unit"]: x["begins"] for x in found.as_py() or []}
                keys = _unit_keys(host.as_py(), plain_texts(blocks))
                rows.append((page_id.as_py(), url.as_py(), "\n\n".join(_without(blocks, [begins.get(k, []) for k in keys]))))
            yield result(rows)

    def result(rows: list[tuple]) -> pa.RecordBatch:
        page_id, url, text = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(page_id, pa.int64()), pa.array(url, pa.string()), pa.array(text, pa.string()),
                                           pa.array(map(len, text), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    schema = "page_id bigint, url string, text string, n_chars bigint"
    keyed = pages.select(F.xxhash64("page_id", "url").alias("page"), F.xxhash64(url_host(F.col("url"))).alias("host"), "html", "page_id", "url")
    texts = keyed.select("page", "host", "html").mapInArrow(undecided, "host bigint, unit bigint, text string, page bigint").checkpoint()
    runs = repeated_runs(texts).withColumnRenamed("unit", "found_unit").checkpoint()
    # One notice may stand on most pages of the whole table.
    shown = split_skewed_join(texts.select("page", "unit").distinct(), runs, "unit", "found_unit")
    found = shown.groupBy("page").agg(F.collect_list(F.struct("unit", "begins")).alias("found"))
    left = (keyed.mapInArrow(open_pages, "page bigint, host bigint, page_id bigint, url string, texts array<string>, zones array<int>")
            .join(found, "page", "left").select("host", "page_id", "url", "texts", "zones", "found").mapInArrow(settle, schema))
    whole = keyed.select("page", "host", "page_id", "url", "html").mapInArrow(decided, schema)
    return whole.unionByName(left)
