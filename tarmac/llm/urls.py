"""URL verdicts: host and path rules first, then a logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import fresh_checkpoint, materialize

NGRAM, FEATURES = 3, 1 << 12
#: The labelled table has at most this many URLs.
TRAIN_ROWS = 5_000


class Rule(NamedTuple):
    """Fits the host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: str) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, A-Z as a-z; else empty."""
    found = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _ruled(rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as ``rule, verdict``, or null."""
    found = []
    for r in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        found.append(F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _grams(urls: DataFrame) -> DataFrame:
    """``grams``: the n-grams of host and path between marks, so that even an empty URL has one."""
    whole = F.concat(F.lit("^^"), "host", "path", F.lit("$"))
    return urls.withColumn("grams", F.transform(F.sequence(F.lit(1), F.length(whole) - (NGRAM - 1)), lambda i: F.substring(whole, i, F.lit(NGRAM))))


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit on ``host, path, blocked`` (0 or 1); None where the table lacks one of the two labels."""
    if labelled.select("blocked").distinct().count() < 2:
        return None
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(labelCol="blocked", maxIter=30, regParam=0.01).fit(hashed.transform(_grams(labelled)))
    # A fitted model holds the session, which can't be sent to tasks once a query has observed metrics; a stored one doesn't.
    folder = fresh_checkpoint(labelled.sparkSession, "url_model")
    PipelineModel([hashed, model]).write().save(folder)
    return PipelineModel.load(folder)


def labelled_by_rules(urls: DataFrame, rules: Sequence[Rule] = RULES, rows: int = TRAIN_ROWS) -> DataFrame:
    """A small labelled table: distinct URLs that a rule decides, at most ``rows``, picked by hash."""
    found = urls.select(_ruled(rules).verdict.alias("verdict"), "host", "path").where("verdict is not null").distinct()
    chosen = found.orderBy(F.xxhash64("host", "path"), "host", "path").limit(rows)
    return materialize(chosen.select("host", "path", (F.col("verdict") == "block").cast("double").alias("blocked")), "labelled_urls")


def verdicts(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row of ``pages``: ``page_id, host, path, rule, verdict``.

    A rule's verdict counts; other URLs get the model's, learned from URLs that
    the rules decide.  Where those don't include both verdicts, other URLs are
    allowed.  A null URL, or one without ``://``, has an empty host and path.
    Repeated rows each get a verdict; other columns are ignored.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), host(url_col).alias("host"), path(url_col).alias("path"))
    model = train(labelled_by_rules(urls, rules))
    judged = model.transform(_grams(urls)) if model else urls.withColumn("prediction", F.lit(0.0))
    guessed = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    judged = judged.withColumn("ruled", _ruled(rules))
    return judged.select("page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", guessed).alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the URLs of the ``pages`` table."""
    return verdicts(spark.read.parquet(f"{tables}/pages.parquet"))
