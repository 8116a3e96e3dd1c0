"""URL filtering with allow/block rules, falling back to gradient-boosted trees on lexical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from careledger.checkpoints import materialize, materialize_with_counts
from careledger.llm import urls
from careledger.llm.columns import null_to_empty
from careledger.operators.skew import salted_join

MAX_EXAMPLES = 100_000
TREES = 12
TREE_DEPTH = 4
THRESHOLD = 0.5

# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
PRIOR_WEIGHT = 20

# Training URLs use out-of-fold suffix statistics to avoid target leakage on rare suffixes.
FOLDS = 5

# Host name keywords that indicate gambling, drug, adult and advertising sites.
UNWANTED_HOST_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("pills", "steroids", "viagra"),
    *("escort", "porn", "xxx"),
    *("ads", "adserver", "popunder"),
)

_SUFFIX_COLUMNS = ("host_suffix", "file_suffix")


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Generate weak labels for an unreviewed crawl: `blocked` is true if any token in the `url` host is a keyword."""
    host_words = split(urls.extract_host("url"), "[^a-z]+")
    return pages.select(
        "url", arrays_overlap(host_words, lit(list(keywords))).alias("blocked")
    )


@dataclass(frozen=True)
class UrlClassifier:
    """A GBT model and its suffix statistics. If `trees` is None, every URL is scored as `blocked_share`."""

    trees: GBTClassificationModel | None
    suffix_statistics: DataFrame
    blocked_share: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        trees: int = TREES,
        seed: int = 0,
    ) -> Self:
        """Train on the `url` and `blocked` columns, after dropping nulls and duplicates.

        Suffix statistics use all rows. The GBT model uses at most `max_examples` rows, sampled by URL hash,
        and is only trained if both classes are present. A classifier fitted on empty input blocks nothing.
        """
        deduplicated, counts = materialize_with_counts(
            labelled.select("url", "blocked").dropna().distinct(),
            urls="true",
            blocked="blocked",
        )
        block_rate = counts["blocked"] / max(counts["urls"], 1)
        statistics = materialize(
            _compute_suffix_statistics(
                _parse_urls(deduplicated), block_rate, counts["urls"]
            )
        )
        if block_rate in (0, 1):
            return cls(None, statistics, block_rate)
        sample = deduplicated.orderBy(
            xxhash64(lit(seed), "url"), "url", "blocked"
        ).limit(max_examples)
        examples = _with_features(
            _parse_urls(sample), statistics, block_rate, left_out=_assign_fold()
        )
        # Sort the bounded sample in a single partition so that training is reproducible on any cluster.
        ordered = examples.repartition(1).sortWithinPartitions("url", "row.blocked")
        training = materialize(
            ordered.selectExpr("features", "CAST(row.blocked AS double) AS label")
        ).coalesce(1)
        estimator = GBTClassifier(
            maxIter=trees, maxDepth=TREE_DEPTH, stepSize=0.3, seed=seed
        )
        return cls(estimator.fit(training), statistics, block_rate)

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[urls.Rule] = (),
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Classify each `url`, adding or overwriting `host`, `path`, `rule`, `verdict` and `block_score`.

        The longest matching rule sets the verdict, 'allow' or 'block'. If no rule matches, `rule` is null and
        scores of at least `threshold` are blocked. Null URLs are treated as '', and duplicates get the same result.
        """
        df = _parse_urls(pages.drop("host", "path", "rule", "verdict", "block_score"))
        score = lit(self.blocked_share)
        if self.trees:
            df = self.trees.transform(
                _with_features(df, self.suffix_statistics, self.blocked_share)
            )
            score = vector_to_array(col("probability"))[1]
        df = df.withColumns(
            {
                "rule": urls.match_longest_rule(col("host"), col("path"), rules),
                "block_score": score,
            }
        )
        model_verdict = when(col("block_score") >= threshold, "block").otherwise(
            "allow"
        )
        verdict = coalesce("rule.verdict", model_verdict).alias("verdict")
        return df.select(
            "row.*",
            "host",
            "path",
            col("rule.name").alias("rule"),
            verdict,
            "block_score",
        )


def _parse_urls(pages: DataFrame) -> DataFrame:
    parsed = pages.select(
        struct("*").alias("row"),
        null_to_empty("url").alias("url"),
        urls.extract_host("url").alias("host"),
        urls.extract_path("url").alias("path"),
    )
    return parsed.withColumns(urls.extract_suffixes(col("host"), col("path")))


def _assign_fold() -> Column:
    return pmod(F.hash("url"), lit(FOLDS))


def _compute_suffix_statistics(
    parsed: DataFrame, block_rate: float, url_count: int
) -> DataFrame:
    """Compute the relative frequency and smoothed block rate per `kind` and `suffix`.

    Element n of `statistics` excludes the URLs in fold n. The last element covers all folds.
    """

    def out_of_fold_statistics(fold: int) -> Column:
        out_of_fold = col("fold") != fold
        count = count_if(out_of_fold)
        blocked = count_if(out_of_fold & col("blocked"))
        total = url_count * (1 - 1 / FOLDS) if fold < FOLDS else url_count
        return array(
            count / max(total, 1),
            (blocked + PRIOR_WEIGHT * block_rate) / (count + PRIOR_WEIGHT),
        )

    labels = parsed.select(
        "row.blocked", _assign_fold().alias("fold"), *_SUFFIX_COLUMNS
    )
    by_suffix = labels.unpivot(
        ["blocked", "fold"], _SUFFIX_COLUMNS, "kind", "suffix"
    ).groupBy("kind", "suffix")
    return by_suffix.agg(
        array(*map(out_of_fold_statistics, range(FOLDS + 1))).alias("statistics")
    )


def _with_features(
    parsed: DataFrame,
    statistics: DataFrame,
    block_rate: float,
    left_out: Column | int = FOLDS,
) -> DataFrame:
    df = parsed
    for kind in _SUFFIX_COLUMNS:
        lookup = statistics.filter(col("kind") == kind).selectExpr(
            f"suffix AS {kind}", f"statistics AS of_{kind}"
        )
        df = salted_join(df, lookup, kind, "left", key_rows=parsed)
    lexical = array(
        *urls.extract_lexical_features(col("url"), col("host"), col("path")).values()
    )
    encodings = [
        coalesce(get(f"of_{kind}", left_out), lit([0.0, block_rate]))
        for kind in _SUFFIX_COLUMNS
    ]
    return df.withColumn("features", array_to_vector(concat(lexical, *encodings)))
