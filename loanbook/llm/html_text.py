"""Extract the main text of web pages.

What a page marks up as something else (menus, headers, footers, sidebars,
notices, adverts, forms, scripts, comments) goes first.  The text left over
still holds unmarked boilerplate.  It is found as the long token strings that
distinct pages of a host share: the suffixes of all pages of a host, cut to a
fixed number of tokens, are brought together by their beginning, as neighbours
in a suffix array would be; tokens covered by a suffix seen on different pages
are removed, and the unique runs stay.  Versions of one article share long
strings too.  So a string only counts as boilerplate if pages that share it
differ in most of their other blocks.

If a page marks its article, the main text is in there, and what it shares with
some other pages is mostly quoted.  There only whole blocks go, and only if
their strings are on nearly all pages of the host, as a site's notices are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.storage import stored
from loanbook.llm.words import slices

SHARED_TOKENS = 8  # a token string this long on several pages is boilerplate; so is a shorter whole block
# In marked articles, boilerplate is on this share of the host's pages, and on this many.
SITE_SHARE, SITE_PAGES = 0.9, 10

# HTML elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements within a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that end where the next of their kind begins.
OPTIONAL_END = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
NOT_TEXT = {"head", "title", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "nav", "menu", "footer", "aside",
            "form", "button", "select", "textarea", "dialog"}
NOT_TEXT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "alert", "menu"}
# Whole names made of these words only: "cookie-notice", but not "no-sidebar" or "comments-open".
NOT_TEXT_NAMES = re.compile(
    r"(?:^|\s)(?:(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|menu|nav|navbar|navigation|"
    r"breadcrumbs?|sidebar|footer|comments?|disqus|respond|share|sharing|social|related|newsletter|subscribe|login|signup|search)(?:[_-]+(?=[^\s_-])|(?=\s|$)))+(?=\s|$)", re.I)

DOUBTFUL, CLEAR = 1, 2  # articles


class _Page(HTMLParser):
    """Blocks of a page that may be main text, each with whether it is part of an article.

    An element's name may hide it wrongly.  An article that is or lies in such
    an element is a DOUBTFUL one: it may be a comment, or the page's only article.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, bool, bool, int]] = []  # tag, and from here on: hidden, hidden by a name, in an article
        self.feed(html)
        self.close()
        self.end_block()

    @property
    def state(self) -> tuple[bool, bool, int]:
        return self.open[-1][1:] if self.open else (False, False, 0)

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((text, self.state[2]))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
        else:
            self.end_block()
        if tag in VOID:
            return
        if tag in OPTIONAL_END:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break
                if self.open[i][0] not in INLINE | OPTIONAL_END:
                    break
        hidden, named, article = self.state
        own = {k: v or "" for k, v in attrs}
        named = named or tag not in ("html", "body") and bool(NOT_TEXT_NAMES.search(f"{own.get('class', '')} {own.get('id', '')}"))
        if not hidden and (tag in ("article", "main") or own.get("role") in ("article", "main")):
            article, named = DOUBTFUL if named else article or CLEAR, False
        hidden = (hidden or tag in NOT_TEXT or tag == "header" and not article or own.get("role", "").lower() in NOT_TEXT_ROLES
                  or "hidden" in own)
        self.open.append((tag, hidden, named, article))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not (self.state[0] or self.state[1]):
            self.text.append(data)


def blocks(html: str | None) -> tuple[list[str], bool]:
    """The blocks of text in page order, and whether they are a marked article."""
    found = _Page(html or "").blocks
    best = max((article for _, article in found), default=0)
    return [text for text, article in found if article == best], best > 0


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", shared_tokens: int = SHARED_TOKENS) -> DataFrame:
    """``key``, ``url`` and ``text``: the main text, its blocks joined by line breaks.

    A null or empty page has an empty text.  Pages without a host are compared
    with each other, marked articles with marked articles.  Copies of a page do not count as different pages, and
    versions of an article keep what they share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            parsed = [blocks(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array([b for b, _ in parsed], pa.list_(pa.string())),
                                              pa.array([m for _, m in parsed], pa.bool_())], names=["id", "url", "blocks", "marked"])

    own = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    kind = dict(own.dtypes)["id"]
    parsed = stored(own.mapInArrow(run, f"id {kind}, url string, blocks array<string>, marked boolean"), "page-blocks")
    parsed = parsed.withColumns({"page": F.xxhash64("blocks"), "host": F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))})
    text = F.array_join("blocks", "\n")
    unmarked = parsed.where(~F.col("marked") & (F.size("blocks") > 0))
    articles = parsed.where("marked")
    starts = stored(_site_starts(articles, shared_tokens), "site-starts")
    if not starts.isEmpty():
        site = _site_blocks(articles, starts, shared_tokens).withColumn("marked", F.lit(True))
        parsed = parsed.join(site, ["host", "page", "marked"], "left")
        text = F.array_join(F.filter("blocks", lambda _, i: ~F.coalesce(F.array_contains("site", i), F.lit(False))), "\n")
    if unmarked.isEmpty():
        return parsed.select(F.col("id").alias(key), F.col("url").alias(url), text.alias("text"))
    unique = _unique_runs(unmarked.select("host", "page", "blocks").dropDuplicates(["host", "page"]), shared_tokens)
    return (parsed.join(unique, ["host", "page"], "left")
            .select(F.col("id").alias(key), F.col("url").alias(url), F.when(F.col("marked"), text).otherwise(F.coalesce("unique", F.lit(""))).alias("text")))


def _site_starts(articles: DataFrame, shared_tokens: int) -> DataFrame:
    """``host``, ``start`` and ``enough``: first strings of blocks that may be on nearly all pages of the host, and how many pages that takes.

    A block can only be boilerplate as a whole if its first string is.  Copies of
    a page count here, so this finds too many strings rather than too few.
    """
    enough = F.greatest(F.lit(SITE_PAGES), F.ceil(SITE_SHARE * F.count_distinct("page")))
    hosts = articles.groupBy("host").agg(enough.alias("enough"))
    starts = articles.select("host", F.explode(F.array_distinct(F.transform("blocks", lambda line: _start(line, shared_tokens)))).alias("start"))
    return starts.where("start is not null").groupBy("host", "start").count().where(F.col("count") >= SITE_PAGES).join(hosts, "host").where("count >= enough").drop("count")


def _start(line: Column, shared_tokens: int) -> Column:
    """The first tokens of a line, null if it has fewer."""
    start = F.substring_index(line, " ", shared_tokens)
    return F.when(start != F.substring_index(line, " ", shared_tokens - 1), start)


def _site_blocks(articles: DataFrame, starts: DataFrame, shared_tokens: int) -> DataFrame:
    """``host``, ``page`` and ``site``: numbers of the blocks that consist of strings on nearly all pages of the host."""
    pages = articles.select("host", "page", "blocks").dropDuplicates(["host", "page"])
    lines = _lines(pages).withColumn("start", _start(F.col("line"), shared_tokens)).join(starts, ["host", "start"]).drop("start")
    suffixes = stored(_suffixes(lines.drop("enough"), shared_tokens), "site-suffixes")
    shared = _boilerplate(pages.join(suffixes.select("host", "page").distinct(), ["host", "page"], "left_semi"), suffixes.where(_long_enough(shared_tokens)))
    enough = starts.select("host", "enough").distinct()
    repeated = shared.join(enough, "host").where("pages >= enough").select("host", "suffix")
    blocks = ["host", "page", "block"]
    gone = suffixes.select(blocks).distinct().join(_uncovered(suffixes, repeated, shared_tokens), blocks, "left_anti")
    return gone.groupBy("host", "page").agg(F.collect_list("block").alias("site"))


def _lines(pages: DataFrame) -> DataFrame:
    words = F.size(F.split(F.array_join("blocks", " "), " ")).alias("words")
    return pages.select("host", "page", words, F.posexplode("blocks").alias("block", "line"))


def _suffixes(lines: DataFrame, shared_tokens: int) -> DataFrame:
    """Every token of the lines with the string that begins there."""
    return lines.withColumn("tokens", F.split("line", " ")).select("host", "page", "words", "block", "tokens", F.posexplode("tokens").alias("at", "token")).select(
        "host", "page", "words", "block", "at", "token", F.slice("tokens", F.col("at") + 1, F.lit(shared_tokens)).alias("suffix"))


def _long_enough(shared_tokens: int) -> Column:
    return (F.size("suffix") == shared_tokens) | (F.col("at") == 0)


def _uncovered(suffixes: DataFrame, repeated: DataFrame, shared_tokens: int) -> DataFrame:
    """The rows of ``suffixes`` whose token is in none of the ``repeated`` strings."""
    upto = Window.partitionBy("host", "page", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.when(F.col("repeated") & _long_enough(shared_tokens), F.col("at") + F.size("suffix"))
    return (suffixes.join(repeated.withColumn("repeated", F.lit(True)), ["host", "suffix"], "left").withColumn("covered", F.max(end).over(upto))
            .where(F.col("covered").isNull() | (F.col("covered") <= F.col("at"))))


def _unique_runs(pages: DataFrame, shared_tokens: int) -> DataFrame:
    """``host``, ``page`` and ``unique``: the text without token strings that different pages of the host have too."""
    suffixes = stored(_suffixes(_lines(pages), shared_tokens), "suffixes")
    repeated = stored(_boilerplate(pages, suffixes.where(_long_enough(shared_tokens))).select("host", "suffix"), "boilerplate")
    left = _uncovered(suffixes, repeated, shared_tokens)
    words = F.transform(F.array_sort(F.collect_list(F.struct("at", "token"))), lambda x: x["token"])
    runs = left.groupBy("host", "page", "block").agg(F.array_join(words, " ").alias("line"))
    text = F.transform(F.array_sort(F.collect_list(F.struct("block", "line"))), lambda x: x["line"])
    return runs.groupBy("host", "page").agg(F.array_join(text, "\n").alias("unique"))


def _boilerplate(pages: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``host`` and ``suffix`` of the strings shared by pages that differ in most of their other blocks, and the number of these ``pages``.

    Each page is compared with the longest one that has the string, not with all
    of them, by the pairs of neighbouring words outside the string's block.  They
    differ if less than half of these pairs, of the page that has fewer, are on
    both.  A page without other blocks differs from none.
    """
    shared = (suffixes.groupBy("host", "suffix").agg(F.max(F.struct("words", "page"))["page"].alias("longest"), (F.min("page") < F.max("page")).alias("several"))
              .where("several").drop("several"))
    places = stored(suffixes.join(shared, ["host", "suffix"]).where("page != longest").select("host", "suffix", "page", "longest", "block"), "shared")

    def word_pairs(line: Column) -> Column:
        words = F.split(line, " ")
        return F.array_distinct(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)))

    pairs = stored(pages.select("host", "page", F.transform("blocks", word_pairs).alias("pairs")), "word-pairs")
    longest = (pairs.withColumnRenamed("page", "longest").join(places.select("host", "longest").distinct(), ["host", "longest"], "left_semi")
               .select("host", "longest", F.array_distinct(F.flatten("pairs")).alias("known")))
    # The longest page may be very long: it is searched once for each page, not for each block.
    both = F.array_intersect("known", F.array_distinct(F.flatten("pairs")))
    count = lambda both: F.transform("pairs", lambda p: F.struct(F.size(p).alias("all"), F.size(F.array_intersect(p, both)).alias("same")))
    sizes = F.transform(F.array(both), count)[0]
    total = lambda field: F.aggregate("sizes", F.lit(0), lambda s, x: s + x[field])
    others = (places.select("host", "page", "longest").distinct().join(pairs, ["host", "page"]).join(longest, ["host", "longest"])
              .select("host", "page", "longest", F.size("known").alias("of_longest"), sizes.alias("sizes")).withColumns({"all": total("all"), "same": total("same")})
              .select("host", "page", "longest", "of_longest", "all", "same", F.posexplode("sizes").alias("block", "own"))
              .where(2 * (F.col("same") - F.col("own.same")) < F.least(F.col("all") - F.col("own.all"), F.col("of_longest") - F.col("own.same"))))
    return places.join(others, ["host", "page", "longest", "block"], "left_semi").groupBy("host", "suffix").agg((F.count_distinct("page") + 1).alias("pages"))
