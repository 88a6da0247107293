"""Host-level quality filtering using only built-in Spark expressions.

A host with mostly low-quality pages is dropped entirely, including pages that pass every rule. Failure rates are noisy
for small hosts, so each rate is shrunk towards the mean across hosts using a beta prior fitted to the corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
)

from marketloom.llm.corpus import WORD, let, split_words
from marketloom.operators.joins import lookup_join
from marketloom.sources.scratch import materialize

_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
# Lower and upper bounds on the prior's weight in documents, regardless of the variance between hosts.
_PRIOR_DOCUMENTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Rule thresholds. Failing either of the first two drops a document; any of the first four penalizes its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def apply_host_rules(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``host``, the ``text_measures`` metrics and the columns below.

    ``base_failed``: too short or too repetitive.
    ``rule_failed``: ``base_failed``, or too many symbols or duplicate lines.
    ``host_failure_rate``: posterior mean of the host's ``rule_failed`` rate.
    ``host_blocked``: that rate is strictly above the threshold.
    ``kept``: neither ``base_failed`` nor ``host_blocked``.

    Null text is treated as empty. Rows with a null host have no rate, don't affect the prior and are never blocked.
    Rows with null or duplicate ids are counted normally. The texts are read once and never shuffled.
    """
    host = col(host) if isinstance(host, str) else host
    metrics_df = docs.select(
        "doc_id", host.alias("host"), text_measures(col("text")).alias("measures")
    )
    metrics_df = materialize(metrics_df, "text_measures").select(
        "doc_id", "host", "measures.*"
    )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_many_symbols = (
        100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words
    )
    too_many_duplicates = 100 * col(
        "n_dup_lines"
    ) > rules.max_duplicate_line_percent * col("n_lines")
    flagged_df = metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "rule_failed": base_failed | too_many_symbols | too_many_duplicates,
        }
    )
    blocked = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    return lookup_join(
        flagged_df, smoothed_failure_rates(flagged_df), "host", salt_by="doc_id"
    ).select(
        *flagged_df.columns,
        "host_failure_rate",
        blocked.alias("host_blocked"),
        (~base_failed & ~blocked).alias("kept")
    )


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase hostname without a leading ``www.`` or ``m.``, or null if it has no host."""
    return regexp_replace(
        lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.(?=.*\.)", ""
    )


def text_measures(text: Column) -> Column:
    """Return a struct of quality metrics over the full text. All counts are 0 for null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (non-blank lines that repeat an earlier one) and ``n_repeat_words`` (words in repeated trigrams).
    """
    text = coalesce(text, lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting by 64-bit hash makes duplicates adjacent, so the cost is O(n log n)."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(get(words, start + offset) for offset in range(_REPEAT_WINDOW))
        )
        return struct(ngram_hash.alias("phrase"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["phrase"].isin(
                get(ngrams, index - 1)["phrase"], get(ngrams, index + 1)["phrase"]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        positions = transform(
            starts,
            lambda start: array(*(start + offset for offset in range(_REPEAT_WINDOW))),
        )
        return size(array_distinct(flatten(positions)))

    ngrams = transform(sequence(lit(0), size(words) - _REPEAT_WINDOW), hash_ngram)
    return when(
        size(words) > _REPEAT_WINDOW, let(sort_array(ngrams), count_covered_words)
    ).otherwise(0)


def smoothed_failure_rates(flagged_df: DataFrame) -> DataFrame:
    """Compute the smoothed ``host_failure_rate`` of each non-null ``host`` from the ``rule_failed`` flags."""
    aggregations = [
        count("*").alias("documents"),
        count_if("rule_failed").alias("failures"),
    ]
    hosts_df = materialize(
        flagged_df.filter(col("host").isNotNull()).groupBy("host").agg(*aggregations),
        "hosts",
    )
    prior_mean, prior_weight = _fit_beta_prior(hosts_df)
    posterior_mean = (col("failures") + prior_mean * prior_weight) / (
        col("documents") + prior_weight
    )
    return hosts_df.select("host", posterior_mean.alias("host_failure_rate"))


def _fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and weight (in documents) by the method of moments, weighting hosts equally.

    Observed rates reflect both between-host variance and sampling noise. Only the former weakens the prior.
    """
    rate = col("failures") / col("documents")
    mean, variance, sampling_noise = hosts_df.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    min_weight, max_weight = _PRIOR_DOCUMENTS
    if not variance or sampling_noise == 1:
        return mean or 0.0, max_weight
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, (
        max_weight
        if correlation <= 0
        else min(max(1 / correlation - 1, min_weight), max_weight)
    )
