"""URL filtering by given rules and by association rules mined from the URLs that these decide."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.session import cut_lineage

#: verdict, host, start of the path
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's; else null."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in rules]
    return F.array_max(F.array_compact(F.array(*fits)))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of host and path, in order; numbers tell nothing and are left out."""
    parts = lambda text, mark, kind: F.transform(
        F.filter(F.split(text, mark), lambda x: (x != "") & ~x.rlike("^[0-9]+$")), lambda x: F.concat(F.lit(kind), x))
    return F.array_sort(F.array_distinct(F.concat(parts(host, r"\.", "host "), parts(path, r"[/._-]", "path "))))


def joint_tokens(labelled: DataFrame, support: float) -> DataFrame:
    """``tokens, items`` for each distinct ``tokens``: its frequent tokens, those that always occur together as one item.

    A path that many URLs share would otherwise make every subset of its tokens a
    combination of its own.  Tokens below ``support`` cannot be in a frequent
    combination.  The others are at most a URL's mean number of tokens divided by
    ``support``, so their table is broadcast.  An item is its tokens joined by ``/``, which
    no token holds.
    """
    sets = cut_lineage(labelled.groupBy("tokens").agg(F.count("*").alias("n")), "token-sets")
    least = support * (sets.agg(F.sum("n")).first()[0] or 0)
    tokens = (sets.select("n", F.xxhash64("tokens").alias("mark"), F.explode("tokens").alias("token"))
              .groupBy("token").agg(F.sum("n").alias("urls"), F.count("*").alias("sets"), F.bit_xor("mark").alias("mark")).where(F.col("urls") >= least))
    joint = (tokens.groupBy("urls", "sets", "mark").agg(F.sort_array(F.collect_set("token")).alias("tokens"))
             .select(F.explode("tokens").alias("token"), F.array_join("tokens", "/").alias("item")))
    return (sets.select("tokens", F.explode("tokens").alias("token")).join(F.broadcast(joint), "token")
            .groupBy("tokens").agg(F.collect_set("item").alias("items")))


def mine_rules(labelled: DataFrame, support: float = 0.005, confidence: float = 0.8) -> DataFrame:
    """``rule_id, items, verdict, confidence, support`` from ``tokens, verdict``, by FP-growth.

    Combinations of URL tokens that occur in a share ``support`` of the labelled
    URLs and go with one verdict in a share ``confidence`` of their cases.  An item is
    a token, or several joined by ``/`` of which any one stands for all (see :func:`joint_tokens`).
    """
    items = cut_lineage(joint_tokens(labelled, support), "items")
    basket = (labelled.join(items, "tokens", "left")
              .select(F.array_append(F.coalesce("items", F.array().cast("array<string>")), F.concat(F.lit("verdict "), "verdict")).alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(basket)
    return (model.associationRules.where("consequent[0] like 'verdict %'")
            .select(F.xxhash64(F.array_sort("antecedent"), "consequent").alias("rule_id"), F.col("antecedent").alias("items"),
                    F.expr("substring(consequent[0], 9)").alias("verdict"), "confidence", "support"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: tuple[tuple[str, str, str], ...] = RULES, support: float = 0.005, confidence: float = 0.8,
               default: str = "allow") -> DataFrame:
    """``id, host, path, rule, verdict, confidence`` for every page.

    The longest given rule decides.  The URLs it decides are the labels from
    which :func:`mine_rules` learns which token combinations are blocked or
    allowed elsewhere; the most confident mined rule decides the rest (ties: the
    better supported, then the more specific), and ``default`` what none fits.

    URLs are matched by an inverted index from a token to the mined rules that
    hold it: a rule fits when as many of its tokens are found as it has.  That
    is done once for each distinct set of tokens, so a host with a third of all
    pages is one entry.  Null URLs and URLs without ``://`` have an empty host
    and path.  Repeated rows give a row each; other columns are ignored.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    urls = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
            .withColumn("given", longest_rule(F.col("host"), F.col("path"), rules))
            .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    urls = cut_lineage(urls, "urls")
    mined = cut_lineage(mine_rules(urls.where("given is not null").select("tokens", "given.verdict"), support, confidence), "url-rules")
    index = (mined.select(F.explode("items").alias("of_rule"), "rule_id", F.size("items").alias("n"), "verdict", "confidence", "support")
             .withColumn("item", F.explode(F.split("of_rule", "/"))))
    sets = urls.where("given is null").select("tokens").distinct()
    best = (sets.select("tokens", F.explode("tokens").alias("item")).join(index, "item")
            .groupBy("tokens", "rule_id").agg(F.size(F.collect_set("of_rule")).alias("found"), *[F.first(c).alias(c) for c in ("n", "verdict", "confidence", "support")])
            .where("found = n").groupBy("tokens").agg(F.max(F.struct("confidence", "support", "n", "verdict")).alias("best")))
    best = cut_lineage(best, "best-rules")  # its real size decides whether it is broadcast or a common set of tokens is split
    return (urls.join(best, "tokens", "left")
            .select("id", "host", "path", F.col("given.rule").alias("rule"),
                    F.coalesce("given.verdict", "best.verdict", F.lit(default)).alias("verdict"),
                    F.when(F.col("given").isNull(), F.col("best.confidence")).alias("confidence")))
