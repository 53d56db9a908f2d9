"""Classifies URLs with a curated rule list, falling back to association rules mined from labelled URLs.

Both rule sets are lookup tables matched by joins: the join key is the host for a listed rule and the
rarest token for a mined rule. A rule table is broadcast only if its measured size is small; otherwise
frequent hosts and tokens are salted to distribute their URLs across tasks.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.errors import SettingsError
from gapcast.functions.columns import ColumnOrName
from gapcast.llm.scratch import Scratch
from gapcast.llm.spread import left_join_columns, join_salted, join_lookup
from gapcast.sources.tables import literal_table

LISTED_RULE_SCHEMA = "host string, path string, verdict string"
MINED_RULE_SCHEMA = (
    "token string, tokens array<string>, confidence double, support double"
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_UNWANTED = "unwanted"


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule must reach ``min_confidence`` and match at least ``min_urls`` unwanted URLs, which must
    make up at least ``min_support`` of all labelled URLs.
    """

    min_support: float = 0.0005
    min_confidence: float = 0.8
    min_urls: int = 5

    def __post_init__(self) -> None:
        if not (
            0 < self.min_support <= 1
            and 0 < self.min_confidence <= 1
            and self.min_urls >= 1
        ):
            raise SettingsError(
                "Support and confidence must be above 0 and at most 1, and min_urls at least 1"
            )


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if no ``://``."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: ColumnOrName) -> Column:
    """Extract the distinct alphanumeric tokens, lowercased and prefixed with ``host:``, ``path:`` or ``query:``."""

    def extract_tokens(prefix: str, group_index: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))

    return F.array_distinct(
        F.concat(
            extract_tokens("host:", 1),
            extract_tokens("path:", 2),
            extract_tokens("query:", 3),
        )
    )


def _extract_url_part(url: ColumnOrName, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)


def mine_block_rules(
    labelled_df: DataFrame,
    settings: MiningSettings = MiningSettings(),
    *,
    url_col: str = "url",
    label_col: str = "unwanted",
) -> DataFrame:
    """Mine the minimal token sets that predict an unwanted URL, using FP-growth over all labelled URLs.

    Returns ``tokens``, the rarest of them as ``token``, ``confidence`` and ``support``. URLs are deduplicated,
    and a URL is unwanted if a strict majority of its labels say so. Rows with a null URL or label are ignored,
    and too few labelled URLs give an empty result.
    """
    spark = labelled_df.sparkSession
    votes = (
        labelled_df.select(url_col, F.col(label_col).cast("int"))
        .toDF("url", "vote")
        .dropna()
    )
    with Scratch(spark, "url-rules") as scratch:
        urls = scratch.store(
            votes.groupBy("url").agg((F.avg("vote") > 0.5).alias("is_unwanted"))
        )
        if (url_count := urls.count()) < settings.min_urls:
            return literal_table(spark, [], MINED_RULE_SCHEMA)
        min_count = max(settings.min_urls - 0.5, settings.min_support * url_count)
        tokens_df = urls.select(
            "url", "is_unwanted", F.explode(url_tokens("url")).alias("token")
        )
        items = scratch.store(_frequent_items(tokens_df, min_count))

        baskets = join_salted(tokens_df, items, "token", "urls", "url").groupBy(
            "url", "is_unwanted"
        )
        basket = F.array_compact(
            F.array_append(
                F.collect_list("item"), F.when(F.col("is_unwanted"), _UNWANTED)
            )
        )
        fp_growth = FPGrowth(
            minSupport=min_count / url_count, minConfidence=settings.min_confidence
        )
        model = fp_growth.fit(
            scratch.store(baskets.agg(basket.alias("items")).select("items"))
        )
        rules = model.associationRules.where(
            F.col("consequent")[0] == _UNWANTED
        ).selectExpr(
            "split(array_min(antecedent), ' ')[1] AS token",
            "sort_array(flatten(transform(antecedent, item -> split(substring(item, 21), ' ')))) AS tokens",
            "confidence",
            "support",
        )
        rules = scratch.store(rules)
        supersets = _match_mined_rules(rules.selectExpr("tokens AS held"), rules).where(
            "size(held) > size(tokens)"
        )
        return scratch.keep(
            scratch.store(
                rules.join(
                    supersets.selectExpr("held AS tokens"), "tokens", "left_anti"
                )
            )
        )


def _frequent_items(tokens_df: DataFrame, min_count: float) -> DataFrame:
    """Merge frequent tokens that always co-occur into one item; otherwise n of them would yield 2**n itemsets.

    An item is its URL count, zero-padded to 19 digits, followed by its tokens, so the rarest item sorts first.
    """
    token_stats = tokens_df.groupBy("token").agg(
        F.count("*").alias("urls"), F.bit_xor(F.xxhash64("url")).alias("company")
    )
    token_groups = token_stats.where(F.col("urls") >= min_count).groupBy(
        "urls", "company"
    )
    item = F.concat_ws(
        " ",
        F.lpad(F.col("urls").cast("string"), 19, "0"),
        F.sort_array(F.collect_list("token")),
    )
    return token_groups.agg(F.min("token").alias("token"), item.alias("item")).drop(
        "company"
    )


def _match_mined_rules(df: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's ``held`` array."""
    candidates = join_lookup(
        df.withColumn("token", F.explode("held")), mined_rules, "token", "held"
    )
    return candidates.where(
        F.forall("tokens", lambda token: F.array_contains("held", token))
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the listed ``rule``, the tokens of the ``mined_rule`` and the ``verdict`` to every row.

    A listed rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest match wins; ties go to the longer host, then to ``block``. If none matches, a URL
    is blocked if it contains all tokens of a mined rule, and the highest-confidence rule is reported.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows are preserved,
    existing columns with the output names are replaced, and empty input gives an empty result.
    """
    urls = pages.select(F.col(url_col).alias("key")).dropna().distinct()
    mined_matches = _match_mined_rules(
        urls.withColumn("held", url_tokens("key")), mined_rules
    )
    candidates = _match_listed_rules(urls, listed_rules).unionByName(
        mined_matches.select("key", F.struct("confidence", "tokens").alias("mined")),
        allowMissingColumns=True,
    )
    best_matches = candidates.groupBy("key").agg(
        F.max("listed").alias("listed"), F.max("mined").alias("mined")
    )
    verdict = F.coalesce("listed.verdict", F.lit("block")).alias("verdict")
    verdicts_df = best_matches.select(
        "key", "listed.rule", F.col("mined.tokens").alias("mined_rule"), verdict
    )
    classified_df = left_join_columns(pages, pages[url_col], verdicts_df).withColumn(
        "verdict", F.coalesce("verdict", F.lit("allow"))
    )
    return classified_df.withColumns(
        {"host": url_host(url_col), "path": url_path(url_col)}
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    rules = listed_rules.select(
        "host", F.coalesce("path", F.lit("")).alias("path"), "verdict"
    ).dropna()
    max_depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    suffixes = F.array(
        *(
            F.substring_index("full_host", ".", -depth)
            for depth in range(1, max_depth + 1)
        )
    )
    parsed_df = urls.select(
        "key", url_host("key").alias("full_host"), url_path("key").alias("full_path")
    )
    host_matches = join_lookup(
        parsed_df.withColumn("host", F.explode(F.array_distinct(suffixes))),
        rules,
        "host",
        "key",
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), F.length("host"), "verdict", rule.alias("rule")
    )
    return host_matches.where(F.startswith("full_path", "path")).select(
        "key", precedence.alias("listed")
    )
