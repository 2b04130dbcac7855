"""URL verdicts: explicit host and path rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path.  It is trained from a small table of URLs that people have reviewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import put_columns, read_table

GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 16

# (host suffix, path prefix, verdict)
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without `://`."""
    text = F.coalesce(url, F.lit(""))
    rest = F.regexp_extract(text, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else NULL.

    A rule fits its host and all subdomains where the path starts with the rule's
    path.  Longer means more characters of host and path together.
    """
    longest_first = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))

    def fits(rule_host: str, rule_path: str) -> Column:
        return (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith(rule_path))

    return F.coalesce(*[
        F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in longest_first],
        F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by where they come from.

    Digits are folded into one sign, since page numbers say nothing about a page.
    """
    def grams(text: Column, mark: str) -> Column:
        padded = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$"))
        each = [F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(padded) - (n - 1), F.lit(1))),
            lambda i, n=n: F.concat(F.lit(mark), F.substring(padded, i, F.lit(n))))
            for n in GRAM_LENGTHS]
        return F.concat(*each)

    return F.concat(grams(host, "h"), grams(path, "p"))


def _features(df: DataFrame, url: str) -> DataFrame:
    host, path = url_parts(F.col(url))
    grams = put_columns(df, {"__grams": url_grams(host, path)})
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="__grams",
                     outputCol="__features").transform(grams)


def train_url_classifier(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on a small table of (url, blocked 0/1); rows with a NULL label are ignored."""
    rows = _features(labelled.where("blocked IS NOT NULL"), "url")
    return LogisticRegression(featuresCol="__features", labelCol="blocked", regParam=0.01,
                              probabilityCol="__probability", rawPredictionCol="__raw",
                              predictionCol="__prediction").fit(rows)


def judge_urls(df: DataFrame, model: LogisticRegressionModel,
               rules: list[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """`df` with host, path, rule, verdict and block_score (the model's probability).

    The longest fitting rule decides; without one the model does, at 0.5.  A NULL or
    unparsable URL has an empty host and path and is blocked or allowed by the model
    alone.  Every row stays, repeated ones too.  Input columns named like a result
    are replaced.
    """
    host, path = url_parts(F.col(url))
    scored = model.transform(_features(df, url))
    rule = matching_rule(host, path, rules)
    blocked = vector_to_array("__probability")[1]
    return put_columns(scored, {
        "host": host, "path": path, "rule": rule["rule"],
        "verdict": F.coalesce(rule["verdict"],
                              F.when(blocked >= 0.5, "block").otherwise("allow")),
        "block_score": blocked,
    }).drop("__grams", "__features", "__raw", "__probability", "__prediction")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every crawled page.

    The classifier learns from the reviewed addresses in `labelled_urls`.
    """
    reviewed = read_table(spark, folder, "labelled_urls")
    model = train_url_classifier(reviewed.select("url", F.col("unwanted").cast("double").alias("blocked")))
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, model, RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")
