"""Decides which web pages to take by their address alone, in built-in functions only.

Rules come first: a rule names a host with all its subdomains and a path's beginning.  The addresses that rules
decide teach two character models, one of accepted and one of rejected addresses.  The models predict a character
from the two before it and fall back smoothly to one or none where they have seen little.  An address that no rule
fits is judged by the difference of its two log-likelihoods per character, against a limit calibrated on the
decided addresses.

Characters fall into 32 classes, so a model is a table of 32 * 32 * 32 numbers, whatever the input's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
"""Verdict, host and beginning of the path."""

CLASSES = ascii_lowercase + "0/.-"
"""Classes 1 to 30; all digits count as 0.  Class 0 is any other character, class 31 an end of the address."""
EDGE = 31

PRIOR = 2.0
"""Weight of the shorter context's prediction, in characters seen."""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and for an address without ://."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, of equally long ones the first listed; null if none does."""
    fitting = F.lit(None)
    for verdict, name, start in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):  # the longest ends up outermost
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        fitting = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def trigrams(address: Column) -> Column:
    """Numbers, 0 to 32767, of all runs of three character classes, ends included."""
    plain = F.translate(F.translate(address, ascii_uppercase, ascii_lowercase), "123456789", "0" * 9)
    inner = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(F.lit(CLASSES), c))
    padded = F.concat(F.array(F.lit(EDGE), F.lit(EDGE)), inner, F.array(F.lit(EDGE)))
    runs = lambda p: F.transform(F.sequence(F.lit(0), F.size(p) - 3), lambda i: F.get(p, i) * 1024 + F.get(p, i + 1) * 32 + F.get(p, i + 2))
    return F.get(F.transform(F.array(padded), runs), 0)  # the outer transform only gives `padded` a name


@dataclass(frozen=True)
class UrlModel:
    """Log-likelihood ratio of each trigram, joined by commas, and the mean ratio from which addresses are accepted."""

    ratios: str
    limit: float

    def score(self, address: Column) -> Column:
        """Mean log-likelihood ratio per character: the higher, the more like accepted addresses."""
        ratios = F.split(F.lit(self.ratios), ",").cast("array<double>")
        return F.aggregate(trigrams(address), F.lit(0.0), lambda total, g: total + F.get(ratios, g)) / (F.length(address) + 1)


def trigram_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio) for all 32768 trigrams, from the counts (gram, accepted, rejected) of those seen."""
    every = counts.sparkSession.range(32**3).withColumnRenamed("id", "gram").join(counts, "gram", "left").fillna(0)
    last, middle = F.col("gram") % 32, F.floor(F.col("gram") / 32) % 32
    first_two, last_two = F.floor(F.col("gram") / 32), F.col("gram") % 1024

    def likelihood(n: str) -> Column:
        seen = lambda *context: F.sum(n).over(Window.partitionBy(*context))
        none = (seen(last) + 1) / (seen(F.lit(0)) + 32)
        one = (seen(last_two) + PRIOR * none) / (seen(middle) + PRIOR)
        return (F.col(n) + PRIOR * one) / (seen(first_two) + PRIOR)

    return every.select("gram", F.log(likelihood("accepted") / likelihood("rejected")).alias("ratio"))


def fit_url_model(decided: DataFrame) -> UrlModel:
    """Learn from addresses (address, accepted).

    The limit lies between the mean scores of both kinds, nearer to the one that scatters less.  It is 0 if a
    kind is missing.
    """
    grams = decided.select(F.explode(trigrams(F.col("address")).cast("array<long>")).alias("gram"), F.col("accepted").cast("int").alias("yes"))
    counts = grams.groupBy("gram").agg(F.sum("yes").alias("accepted"), F.sum(1 - F.col("yes")).alias("rejected"))
    table = trigram_ratios(counts).agg(F.sort_array(F.collect_list(F.struct("gram", "ratio"))).alias("t"))
    model = UrlModel(table.select(F.array_join(F.transform("t.ratio", lambda r: F.format_string("%.5f", r)), ",")).first()[0], 0.0)
    score = model.score(F.col("address"))
    kinds = {r.accepted: r for r in decided.groupBy("accepted").agg(F.avg(score).alias("mean"), F.stddev_pop(score).alias("spread")).collect()}
    if not {True, False} <= kinds.keys():
        return model
    yes, no = kinds[True], kinds[False]
    spread = yes.spread + no.spread
    share = no.spread / spread if spread else 0.5
    return UrlModel(model.ratios, no.mean + share * (yes.mean - no.mean))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for each row of pages (page_id, url).

    An address without host and path is judged by the models like any other.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("fitting", rule_for(F.col("host"), F.col("path"), rules))
    address = F.concat("host", "path")
    decided = parts.filter("fitting IS NOT NULL").select(address.alias("address"), (F.col("fitting.verdict") == "allow").alias("accepted"))
    model = fit_url_model(decided)
    judged = parts.withColumn("score", model.score(address))
    by_model = F.when(F.col("score") >= model.limit, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "fitting.rule", F.coalesce("fitting.verdict", by_model).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the address of every page."""
    return filter_urls(read_table(spark, tables, "pages").select("page_id", "url"))
