"""Which pages to keep, judged by their addresses alone.

Stated policies name hosts and paths to allow or block. They settle only the
addresses they fit, and those serve as labels for the rest: FP-growth finds
combinations of address tokens that go with one verdict, such as ``path:casino``
with ``block``. Combinations with enough support and confidence become rules.
A rule is filed under its rarest token, so an address meets only the rules
filed under its own tokens.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

VERDICT = "verdict:"
RULE = "tokens array<string>, verdict string, confidence double, support double"


class Policy(NamedTuple):
    """A verdict on a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


POLICIES = [
    Policy("allow", "org", "/"),
    Policy("block", "example.org", "/es/"),
    Policy("block", "example.org", "/en/1"),
    Policy("allow", "com", "/fr/"),
    Policy("block", "com", "/de/"),
]


def _after_scheme(url: Column) -> Column:
    return F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3)).otherwise("")


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), letters, letters.lower())


def path_of(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def policy_for(host: Column, path: Column, policies: list[Policy]) -> Column:
    """(rule, verdict) of the longest policy that fits, or null; of equally long ones that with the longer host."""
    found = F.lit(None)
    for policy in sorted(policies, key=lambda p: (len(p.name), len(p.host))):
        fits = ((host == policy.host) | host.endswith("." + policy.host)) & path.startswith(policy.path)
        found = F.when(fits, F.struct(F.lit(policy.name).alias("rule"), F.lit(policy.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def address_tokens(url: Column) -> Column:
    """The distinct host labels, path segments and query names of an address, each with its kind.

    Numbers hardly repeat, so their first digit stands for them: ``path:2..`` for ``/2024``.
    """
    def tagged(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))

    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    segments = F.transform(F.split(path_of(url), "/"), lambda x: F.regexp_replace(x, r"^([0-9])[0-9]*(\.\w+)?$", "$1.."))
    return F.array_distinct(F.concat(tagged("host:", F.split(host_of(url), r"\.")),
                                     tagged("path:", segments), tagged("query:", names)))


def _fitting(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Every rule whose tokens ``baskets(key, tokens)`` all have: (key, rule).

    ``rules(filed, rule)`` is the inverted index; each rule is filed under one token.
    """
    return (baskets.select("key", "tokens", F.explode("tokens").alias("filed")).join(rules, "filed")
            .where(F.size(F.array_except("rule.tokens", "tokens")) == 0).select("key", "rule"))


def _rank(rule: Column) -> Column:
    """Surer rules come first, then those with more support, fewer tokens, and by name."""
    return F.struct(-rule["confidence"], -rule["support"], F.size(rule["tokens"]), rule["tokens"], rule["verdict"])


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8) -> DataFrame:
    """Rules (filed, rule) learnt from ``labelled(tokens, verdict)``.

    ``rule`` holds the tokens, the verdict, its confidence and its support: the
    share of labelled addresses that have all tokens and that verdict. Rules
    below either limit go, and so does a rule that can never decide because a
    part of its tokens makes a rule that comes first. Few labels give few or no
    rules. At most 1 / min_support tokens per token of an address are frequent,
    which bounds the tree whatever the number of addresses.
    """
    spark = labelled.sparkSession
    baskets = stored(labelled.select(F.concat(F.col("tokens"), F.array(
        F.concat(F.lit(VERDICT), F.col("verdict")))).alias("items")), "labelled-addresses")
    if baskets.isEmpty():
        return spark.createDataFrame([], f"filed string, rule struct<{RULE}>")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = stored(model.associationRules.where(F.col("consequent")[0].startswith(VERDICT)).select(
        F.struct(F.array_sort("antecedent").alias("tokens"),
                 F.substr(F.col("consequent")[0], F.lit(len(VERDICT) + 1)).alias("verdict"),
                 "confidence", "support").alias("rule")), "address-rules")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    filed = stored(rules.select("rule", F.explode("rule.tokens").alias("token")).join(single, "token")
                   .groupBy("rule").agg(F.min(F.struct("freq", "token"))["token"].alias("filed"))
                   .select("filed", "rule"), "filed-rules")
    first = (_fitting(filed.select(F.col("rule").alias("key"), "rule.tokens"), filed)
             .groupBy("key").agg(F.min_by("rule", _rank(F.col("rule"))).alias("first")))
    return stored(filed.join(first.where("key = first").select(F.col("key").alias("rule")), "rule", "left_semi")
                  .select("filed", "rule"), "kept-rules")


def judge(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """The first rule that fits each of ``baskets(key, tokens)``: (key, rule). Others have no row."""
    return _fitting(baskets, rules).groupBy("key").agg(F.min_by("rule", _rank(F.col("rule"))).alias("rule"))


def filter_pages(pages: DataFrame, policies: list[Policy], min_support: float = 0.002,
                 min_confidence: float = 0.8) -> DataFrame:
    """(page_id, host, path, rule, verdict, tokens, confidence) for every row of ``pages(page_id, url)``.

    ``rule`` names the stated policy that decided. Where none fits it is null,
    and the learnt rule's tokens and confidence say why. Without a learnt rule
    the commoner verdict among the labelled addresses holds, ``allow`` if both are
    as common. A null address has no host, path or tokens and is judged that
    way too. Every row is judged by itself, repeated ids included.
    """
    seen = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    known = stored(seen.select("url").distinct().select(
        "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        address_tokens(F.col("url")).alias("tokens"))
        .withColumn("policy", policy_for(F.col("host"), F.col("path"), policies)), "addresses")
    labelled = known.where("policy is not null").select("tokens", "policy.verdict")
    rules = mine_rules(labelled, min_support, min_confidence)
    learnt = judge(known.where("policy is null").select(F.col("url").alias("key"), "tokens"), rules)
    mostly_blocked = labelled.agg(F.count_if(F.col("verdict") == "block") * 2 > F.count("*")).first()[0]
    verdicts = stored(known.join(learnt.withColumnRenamed("key", "url"), "url", "left").select(
        "url", "host", "path", "policy.rule",
        F.coalesce("policy.verdict", "rule.verdict", F.lit("block" if mostly_blocked else "allow")).alias("verdict"),
        "rule.tokens", "rule.confidence"), "address-verdicts")
    return seen.join(verdicts, "url").select("page_id", "host", "path", "rule", "verdict", "tokens", "confidence")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every page."""
    return filter_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), POLICIES)
