"""Page filtering by URL: fixed host and path rules, and rules mined from labelled URLs.

A URL is cut into tokens (host labels, the words inside them, path folders). Tokens that stand
almost only in blocked URLs become rules, and so do combinations of the others, which
FP-growth finds in the blocked URLs; those with a rarer token are grown token by token in joins. Each rule is indexed under its rarest token, so a URL
meets only rules that share that token with it. Distinct token sets are judged once and
joined back, so a host that holds a third of all pages is no burden.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollpulse.llm.common import freeze, let, lower_ascii

BLOCK, ALLOW = "block", "allow"

#: Host and path prefix, and the verdict for what lies under them.
SITE_RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))

#: Host words that mark a page as spam, also for training on pages of ruled sites.
SPAM_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")

#: Blocked pages that a mined rule must rest on, however large the table is.
MIN_PAGES = 10
MIN_CONFIDENCE = 0.8

#: Tokens in a mined combination, and tokens that FP-growth combines, as it lists them on the driver. Joins combine the rarer ones.
MAX_TOKENS, MAX_COMBINED = 3, 20_000


def url_parts(url: Column) -> Column:
    """Struct of ``host`` (A to Z lower-cased) and ``path``; both empty without a ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    return let(rest, lambda r: F.struct(
        lower_ascii(F.regexp_extract(r, r"^[^/?#]*", 0)).alias("host"),
        F.regexp_extract(r, r"^[^/?#]*([^?#]*)", 1).alias("path")))


def site_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = SITE_RULES) -> Column:
    """The longest rule that covers the host (or a parent domain of it) and starts the path, else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):  # a longer rule overrides
        site, slash, folder = rule.partition("/")
        covers = ((host == site) | F.endswith(host, F.lit("." + site))) & F.startswith(path, F.lit(slash + folder))
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Sorted distinct tokens: ``d:`` host labels, ``w:`` words of hyphenated labels, ``p:`` folders.
    Page names and numbers are left out, as they say nothing about other pages."""
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    words = F.flatten(F.transform(F.filter(labels, lambda x: F.contains(x, F.lit("-"))), lambda x: F.split(x, "-")))
    folders = F.filter(F.split(path, "/"), lambda x: x.rlike(r"^[A-Za-z][A-Za-z_-]*$"))
    tagged = F.concat(F.transform(labels, lambda x: F.concat(F.lit("d:"), x)), F.transform(words, lambda x: F.concat(F.lit("w:"), x)),
                      F.transform(folders, lambda x: F.concat(F.lit("p:"), x)))
    return F.array_sort(F.array_distinct(tagged))


def _baskets(tokens: Column) -> Column:
    """``tokens`` in arrays of at most ``3 * MAX_TOKENS``, so that any ``MAX_TOKENS`` of them meet in one.

    The combinations of a basket double with every token, those of a long path's baskets do not.
    """
    def some(first: Column, last: Column, body: Callable[[Column], Column]) -> Column:
        return F.flatten(F.transform(F.sequence(first, last), body))

    count = F.ceil(F.size(tokens) / MAX_TOKENS).cast("int")
    trio = [F.lit(0), count - 3]
    whole = some(*trio, lambda i: some(i + 1, count - 2, lambda j: F.transform(F.sequence(j + 1, count - 1), lambda k: F.concat(
        *[F.slice(tokens, part * MAX_TOKENS + 1, MAX_TOKENS) for part in (i, j, k)]))))
    return F.when(F.size(tokens) <= 3 * MAX_TOKENS, F.array(tokens)).otherwise(whole)


def _with_rare_tokens(held: DataFrame, min_pages: int) -> DataFrame:
    """The ``items`` of all combinations that hold a ``rare`` token and that ``min_pages`` blocked pages share.

    ``held`` has the ``shared`` tokens of each set, rare ones last. A combination starts from its last token and grows by
    tokens that stand before it, as long as it is frequent.
    """
    grown = (held.select("blocked", "shared", F.posexplode("shared").alias("at", "last")).where("last.rare")
             .select("blocked", F.array("last.token").alias("items"), F.slice("shared.token", 1, F.col("at")).alias("before")))
    found = held.select(F.col("shared.token").alias("items")).limit(0)
    for _ in range(MAX_TOKENS - 1):
        grown = (grown.select("blocked", "items", "before", F.posexplode("before").alias("at", "token"))
                 .select("blocked", F.concat("items", F.array("token")).alias("items"), F.slice("before", 1, F.col("at")).alias("before")))
        frequent = grown.groupBy("items").agg(F.sum("blocked").alias("pages")).where(F.col("pages") >= min_pages).select("items")
        found, grown = found.unionByName(frequent), grown.join(frequent, "items", "left_semi")
    return found


def _recount(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """``candidates`` (``items`` and one ``token`` of them) with the pages that hold all items, and the blocked ones."""
    return (sets.withColumn("token", F.explode("tokens")).join(candidates, "token")
            .where(F.size(F.array_except("items", "tokens")) == 0)
            .groupBy("items", "token").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")))


def mine_rules(labelled: DataFrame, *, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE,
               max_combined: int = MAX_COMBINED) -> DataFrame:
    """Blocking rules from rows of ``tokens`` and ``verdict``: their ``items``, the rarest ``token`` of these,
    ``confidence`` and ``support``, the number of blocked pages.

    A token is a rule if at least ``min_pages`` blocked pages hold it and no more than ``1 - min_confidence`` of all pages
    with it are allowed. Of the other tokens, up to ``MAX_TOKENS`` that blocked pages share are combined: by FP-growth
    among the ``max_combined`` most frequent ones, by joins where a rarer one takes part. Combinations are held to the same bounds, and go if a part of them does as well.
    Without labelled rows there are no rules.
    """
    sets = freeze(labelled.groupBy("tokens").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("verdict") == BLOCK).alias("blocked")), "token-sets")
    tokens = freeze(sets.select(F.explode("tokens").alias("token"), "n", "blocked").groupBy("token")
                    .agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).where(F.col("blocked") >= min_pages), "tokens")
    sure = (F.col("blocked") >= min_confidence * F.col("n")) & (F.col("blocked") >= min_pages)
    rule = [F.col("items"), F.col("token"), (F.col("blocked") / F.col("n")).alias("confidence"), F.col("blocked").alias("support")]

    unsure = tokens.where(~sure).select("token", "blocked", F.col("n").alias("times"))
    common = F.broadcast(unsure.orderBy(F.desc("blocked"), "token").limit(max_combined).select("token", "times", F.lit(False).alias("rare")))
    rare = unsure.join(common, "token", "left_anti").select("token", "times", F.lit(True).alias("rare"))
    each = sets.where("blocked > 0").withColumn("set", F.monotonically_increasing_id()).select("set", "blocked", F.explode("tokens").alias("token"))
    each = freeze(each, "tokens-of-sets")
    held = freeze(each.join(common, "token").unionByName(each.join(common, "token", "left_anti").join(rare, "token"))
                  .groupBy("set").agg(F.first("blocked").alias("blocked"), F.array_sort(F.collect_list(F.struct(
                      "rare", (-F.col("times")).alias("order"), "token"))).alias("shared")).where(F.size("shared") > 1), "shared-tokens")
    shared = held.select("blocked", F.array_sort(F.filter("shared", lambda t: ~t["rare"])["token"]).alias("shared")).where(F.size("shared") > 1)
    # A combination's pages are counted afterwards, so as many copies as make it frequent are enough.
    baskets = freeze(shared.select(F.explode(_baskets(F.col("shared"))).alias("items"), "blocked")
                     .select("items", F.explode(F.sequence(F.lit(1).cast("long"), F.least("blocked", F.lit(min_pages))))).select("items"), "baskets")
    least = (min_pages - 0.5) / max(baskets.count(), 1)  # half a row less, as the share is rounded up to whole rows
    model = FPGrowth(itemsCol="items", minSupport=min(least, 1.0)).fit(baskets)
    combined = (model.freqItemsets.where(F.size("items").between(2, MAX_TOKENS)).select("items").unionByName(_with_rare_tokens(held, min_pages))
                .select(F.array_sort("items").alias("items")).withColumn("token", F.explode("items")).join(unsure, "token")
                .groupBy("items").agg(F.min(F.struct("times", "token"))["token"].alias("token")))
    longer = freeze(_recount(combined, sets).where(sure).select(*rule), "combinations")
    parts = longer.select(F.col("items").alias("part"), F.col("confidence").alias("as_good"), F.explode("items").alias("shares"))
    beaten = (longer.withColumn("shares", F.explode("items")).join(parts, "shares")
              .where((F.size("part") < F.size("items")) & (F.col("as_good") >= F.col("confidence")) & (F.size(F.array_except("part", "items")) == 0))
              .select("items").distinct())
    return tokens.where(sure).withColumn("items", F.array("token")).select(*rule).unionByName(longer.join(beaten, "items", "left_anti"))


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens`` and the ``confidence`` of the surest rule for each of the distinct ``token_sets`` that one covers."""
    return (token_sets.select("tokens", F.explode("tokens").alias("token")).join(rules, "token")
            .where(F.size(F.array_except("items", "tokens")) == 0)
            .groupBy("tokens").agg(F.max("confidence").alias("confidence")))


def filter_urls(pages: DataFrame, *, site_rules: Sequence[tuple[str, str]] = SITE_RULES, id_col: str = "page_id",
                url_col: str = "url", min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and ``confidence``.

    A site rule decides where one fits, and a known spam word in the host blocks elsewhere (both with
    confidence 1). All other pages go by rules mined from the corpus, in which pages under a blocking site rule or with a known spam word in their host
    are labelled ``block`` and the rest ``allow``. A page that no rule reaches is allowed with
    confidence 0; so is one with a null url or without ``://``.
    Repeated rows and repeated or null ids are judged one by one; an empty table gives no rows.
    """
    parts = pages.select(F.col(id_col), url_parts(F.col(url_col)).alias("u")).select(id_col, "u.host", "u.path")
    blocked = [rule for rule, verdict in site_rules if verdict == BLOCK]
    judged = (parts.withColumn("rule", site_rule(F.col("host"), F.col("path"), site_rules))
              .withColumn("ruled", F.when(F.col("rule").isNotNull(), F.when(F.col("rule").isin(blocked), BLOCK).otherwise(ALLOW)))
              .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    spam = F.arrays_overlap("tokens", F.array(*[F.lit(f"{kind}:{w}") for w in SPAM_HOST_WORDS for kind in "dw"]))
    labelled = judged.select("tokens", F.when(spam, BLOCK).otherwise(F.coalesce("ruled", F.lit(ALLOW))).alias("verdict"))
    rules = mine_rules(labelled, min_pages=min_pages, min_confidence=min_confidence)
    open_sets = judged.where(F.col("rule").isNull() & ~spam).select("tokens").distinct()
    mined = match_rules(open_sets, rules).withColumn("mined", F.lit(BLOCK))
    return (judged.join(mined, "tokens", "left")
            .select(id_col, "host", "path", "rule", F.coalesce("ruled", F.when(spam, BLOCK), "mined", F.lit(ALLOW)).alias("verdict"),
                    F.when(F.col("rule").isNotNull() | spam, 1.0).otherwise(F.coalesce("confidence", F.lit(0.0))).alias("confidence")))
