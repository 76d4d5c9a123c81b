"""The main text of web pages: site templates go first, then what a page itself marks as beside the article.

1. Every page's element subtrees are hashed by their tags and texts.
2. Spark counts, for each host, beside how many different articles a subtree
   occurs.  What recurs beside many of them is the site's template.
3. Each page is read again without its host's templates, without menus, forms and
   the like, and outside the article if it has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import urls
from tarmac.llm.page_tree import TEXT_BLOCKS, Page, read
from tarmac.operators.core import broadcast_if_small
from tarmac.session import materialize

#: A template occurs beside at least this many of its host's articles, and beside one in so many.
LEAST_ARTICLES, ONE_IN = 3, 20


def _may_be_template(page: Page, k: int) -> bool:
    """Paragraphs and other single texts aren't: articles quote and repeat them.  Nor is what holds the article."""
    e = page.elements[k]
    return e.has_text and not e.holds_main and e.tag not in TEXT_BLOCKS and e.tag not in ("", "html", "head", "body", "article")


def article(page: Page, templates: frozenset[int] = frozenset()) -> list[str]:
    """The article's blocks in page order; those of the whole page, less what lies beside them, if nothing marks an article."""
    beside, in_article, in_main = [], [], []
    for k, e in enumerate(page.elements):
        above = e.parent if k else None
        outer = above is not None and in_article[above]
        gone = e.aside or (e.tag == "header" and not outer and not e.holds_main) or (e.digest in templates and _may_be_template(page, k))
        beside.append(gone or (above is not None and beside[above]))
        in_article.append(outer or e.tag == "article")
        in_main.append((above is not None and in_main[above]) or e.tag == "main")
    left = [(text, k) for text, k in page.blocks if not beside[k]]
    for inside in (in_article, in_main):
        if found := [text for text, k in left if inside[k]]:
            return found
    return [text for text, _ in left]


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page its host, a hash of its longest block, and those of its subtrees; 0 stands for the page itself."""
    for batch in batches:
        articles, found = [], []
        for html in batch["html"]:
            page = read(html.as_py() or "")
            articles.append(xxhash.xxh3_64_intdigest(max(article(page), key=len, default="").encode("utf-8", "replace")) - (1 << 63))
            found.append(list({0} | {e.digest for k, e in enumerate(page.elements) if _may_be_template(page, k)}))
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(articles, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["host", "article", "subtrees"])


def site_templates(pages: DataFrame) -> DataFrame:
    """``host, templates`` for ``pages`` (``host, html``): the hashes of each host's recurring subtrees.

    Articles are told apart by their longest block, so copies of one count once, whatever
    stands around them, and don't make a template of it.  As a template lies beside one
    article in ``ONE_IN``, their number on a host has a bound, however large the host is.
    """
    rows = pages.select("host", "html").mapInArrow(_subtrees, "host string, article long, subtrees array<long>")
    seen = rows.select("host", "article", F.explode("subtrees").alias("subtree")).distinct().groupBy("host", "subtree").agg(F.count("article").alias("articles"))
    seen = materialize(seen.where(F.col("articles") >= LEAST_ARTICLES), "site_subtrees")
    whole = seen.where("subtree = 0").select("host", F.col("articles").alias("whole"))
    many = seen.where("subtree <> 0").join(whole, "host").where(F.col("articles") * ONE_IN >= F.col("whole"))
    return materialize(many.groupBy("host").agg(F.sort_array(F.collect_list("subtree")).alias("templates")), "site_templates")


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, templates in zip(batch["html"], batch["templates"]):
            texts.append("\n\n".join(article(read(html.as_py() or ""), frozenset(templates.as_py() or ()))))
        columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    Blocks such as paragraphs, headings and list items are joined by an empty line;
    character references are decoded and white space in a block becomes one space.
    Null and empty pages have an empty text.  Pages without a host share one.  Repeated
    rows each get their text; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    rows = rows.withColumn("host", urls.host("url"))
    templates = broadcast_if_small(site_templates(rows))
    rows = rows.join(templates, "host", "left").select("page_id", "url", "html", "templates")
    return rows.mapInArrow(_extracted, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of the ``pages`` table."""
    return main_texts(spark.read.parquet(f"{tables}/pages.parquet"))
