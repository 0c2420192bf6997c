"""Verdicts on web addresses: stated rules first, else boosted trees on lexical features.

The trees see an address's lengths, depth, digit ratio, entropy, parameter
and separator counts, and how its host's suffixes fared in the labelled
addresses. All features are column expressions and the trees are Spark ML's,
so scoring needs no Python code on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: (verdict, host, path)
Rule = tuple[str, str, str]
#: Labelled addresses that the trees are fitted on, chosen by hash.
SAMPLE_ROWS = 20_000
FEATURES = ["url_length", "host_length", "path_length", "depth", "labels", "digits", "entropy", "parameters", "hyphens", "suffix_bad", "suffix_seen"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (urls.withColumn("host", F.translate(host, _UPPER, _LOWER))
            .withColumn("path", F.regexp_extract(F.expr("substring(url, instr(url, '://') + 3 + length(host))"), r"^[^?#]*", 0))
            .withColumn("path", F.when(F.instr("url", "://") > 0, F.col("path")).otherwise("")))


def matching_rule(rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, as text, and its verdict; null where none fits.

    A rule fits its host and all subdomains when the path starts with its own.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for ruling, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        name, verdict = F.when(fits, F.lit(host + path)).otherwise(name), F.when(fits, F.lit(ruling)).otherwise(verdict)
    return name, verdict


def _suffix() -> Column:
    return F.substring_index("host", ".", -2)


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Lexical features of with_parts' columns; ``suffixes`` has suffix, suffix_bad and suffix_seen."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    share = "(length(host) - length(replace(host, c, ''))) / length(host)"
    entropy = F.expr(f"aggregate(array_distinct(filter(split(host, ''), c -> c <> '')), 0D, (total, c) -> total - {share} * log2({share}))")
    return (urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": F.size(F.split("path", "/")), "labels": F.size(F.split("host", r"\.")),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)), "entropy": entropy,
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "[&;]"))),
        "hyphens": F.length("host") - F.length(F.regexp_replace("host", "-", "")), "suffix": _suffix()})
        .join(F.broadcast(suffixes), "suffix", "left").fillna({"suffix_bad": 0.5, "suffix_seen": 0.0}))


class UrlClassifier:
    """Boosted trees fitted on ``labelled`` (url, bad 0 or 1).

    At most ``sample_rows`` of the rows are used. Where they are all of one
    class, or none, every address gets that class's verdict, or allow.
    """

    def __init__(self, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, trees: int = 10, depth: int = 4):
        sample = stored(with_parts(labelled.where("bad in (0, 1)").select("url", F.col("bad").cast("double").alias("bad"))
                                   .orderBy(F.xxhash64("url"), "url").limit(sample_rows)), "labelled-urls")
        self.classes = {row.bad for row in sample.select("bad").distinct().collect()}
        # No more suffixes than sampled rows; two of each class are added to every count.
        self.suffixes = stored(sample.groupBy(_suffix().alias("suffix")).agg(
            ((F.sum("bad") + 2) / (F.count("*") + 4)).alias("suffix_bad"), F.log1p(F.count("*")).alias("suffix_seen")), "suffixes")
        self.vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        if len(self.classes) == 2:
            rows = self.vector.transform(with_features(sample, self.suffixes)).select("features", "bad").coalesce(4)
            self.trees = GBTClassifier(labelCol="bad", maxIter=trees, maxDepth=depth, seed=1).fit(rows)

    def with_bad(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path and others) with ``bad``, the probability that the address is bad."""
        if len(self.classes) < 2:
            return urls.withColumn("bad", F.lit(float(self.classes == {1.0})))
        scored = self.trees.transform(self.vector.transform(with_features(urls, self.suffixes)))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("bad"))


def judge_urls(pages: DataFrame, rules: list[Rule], classifier: UrlClassifier) -> DataFrame:
    """page_id, host, path, rule, verdict and bad for every row of ``pages`` (page_id, url).

    The verdict, allow or block, is that of the longest fitting rule, else
    the classifier's. Repeated rows stay.
    """
    rule, ruling = matching_rule(rules)
    judged = classifier.with_bad(with_parts(pages.select("page_id", "url")))
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(ruling, F.when(F.col("bad") >= 0.5, "block").otherwise("allow")).alias("verdict"), "bad")


def labels_from_terms(urls: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """Labelled addresses for a first model: bad when the host holds one of the terms as a word.

    The terms themselves are no feature, so the trees learn the form of such
    addresses and not the list.
    """
    pattern = r"(^|[.\-])(" + "|".join(terms) + r")([.\-]|$)"
    return with_parts(urls.where("url is not null").select("url")).select("url", F.col("host").rlike(pattern).cast("int").alias("bad"))
