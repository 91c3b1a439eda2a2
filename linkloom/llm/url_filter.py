"""Rule-based URL filtering, with a naive Bayes fallback over the words in each host and path.

Hosts and paths often lack word separators, so they are first segmented into their most likely words. The lexicon
and classifier weights stay distributed and are applied with joins, so neither has to fit on one machine.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    exists,
    explode,
    explode_outer,
    flatten,
    length,
    lit,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
)

from linkloom.llm.rows import (
    content_hash,
    prefix_input_columns,
    text_or_empty,
    restore_input_columns,
)
from linkloom.operators.joins import skew_join
from linkloom.storage.scratch import materialize

# Keywords for site categories that corpora usually exclude: adult, gambling, drug sales, advertising, fraud.
BLOCK_TERMS = (
    "adult",
    "escort",
    "porn",
    "xxx",
    "bets",
    "betting",
    "casino",
    "gambling",
    "poker",
    "pills",
    "viagra",
    "ads",
    "adserver",
    "spam",
    "malware",
    "phishing",
    "warez",
)

# Hostname labels are limited to 63 characters. Longer letter runs are segmented in chunks of that length.
_LETTER_RUN = r"\p{L}{1,63}"
# Log probabilities are stored as fixed-point integers at this scale, so that sums do not depend on row order.
_LOG_PROB_SCALE = 1_000_000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches ``host`` and its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    lexicon: DataFrame,
    examples: DataFrame | None = None,
    block_terms: Sequence[str] = BLOCK_TERMS,
    smoothing: float = 0.1,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``words`` and ``block_log_odds`` to rows with a ``url``.

    ``lexicon`` is the output of ``word_counts``. The longest matching rule applies, with ties going to the first.
    If no rule matches, the URL is blocked when its log odds are positive. The classifier is trained on ``examples``,
    which has ``url`` and ``blocked`` columns. Without examples it is trained on the distinct input URLs, weakly
    labelled as blocked if a word in the host is one of ``block_terms`` or a rule blocks them.

    A URL that is null or has no ``://`` gets an empty host and path. A URL without letters has no words and null
    log odds, and is allowed unless a rule matches. The log odds are also null if the examples lack either class.
    """
    parsed = prefix_input_columns(pages, **split_url(text_or_empty("url"))).withColumn(
        "key", content_hash(col("host"), col("path"))
    )
    distinct_urls = materialize(parsed.select("key", "host", "path").distinct())
    url_parts = distinct_urls.select("host", "path")
    if examples is not None:
        examples = examples.filter(col("blocked").isNotNull()).withColumns(
            split_url(text_or_empty("url"))
        )
        url_parts = url_parts.union(examples.select("host", "path"))
    term_counts = pages.sparkSession.range(1).select(
        explode(lit(list(block_terms)).cast("array<string>")), lit(1)
    )
    runs = url_parts.select(explode(_url_letter_runs()).alias("run")).distinct()
    segments = materialize(
        segment_words(runs, lexicon.select("word", "count").union(term_counts))
    )

    if examples is None:
        examples = _assign_weak_labels(distinct_urls, rules, segments, block_terms)
    run_weights, prior = _fit_naive_bayes(examples, segments, smoothing)
    weighted_runs = skew_join(
        distinct_urls.select(
            "key", posexplode(_url_letter_runs()).alias("place", "run")
        ),
        run_weights,
        "run",
    )
    scores = weighted_runs.groupBy("key").agg(
        flatten(array_sort(collect_list(struct("place", "words")))["words"]).alias(
            "words"
        ),
        (F.sum("weight") / _LOG_PROB_SCALE + lit(prior).cast("double")).alias(
            "block_log_odds"
        ),
    )

    scored = skew_join(parsed, scores, "key", "left").withColumn(
        "fit", _match_rule(rules)
    )
    predicted_verdict = when(col("block_log_odds") > 0, "block").otherwise("allow")
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("fit.rule"),
        "verdict": coalesce("fit.verdict", predicted_verdict),
        "words": coalesce("words", array()),
        "block_log_odds": col("block_log_odds"),
    }
    return restore_input_columns(scored, output_columns)


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` without query or fragment."""
    pattern = "://([^/?#]*)([^?#]*)"
    host = translate(regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase)
    return {"host": host, "path": regexp_extract(url, pattern, 2)}


def word_counts(df: DataFrame, text: Column) -> DataFrame:
    """Return ``(word, count)`` over all lowercased texts, for use as the unigram model in ``segment_words``."""
    words = df.select(explode_outer(_extract_letter_runs(text)).alias("word"))
    return words.filter(col("word").isNotNull()).groupBy("word").count()


def strip_html_tags(html: Column) -> Column:
    return regexp_replace(html, "<[^<>]*+>", " ")


def segment_words(runs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct letter ``run`` into its most likely words with Viterbi, returning ``(run, words)``.

    An out-of-vocabulary word gets a count of 1, divided by 10 for each letter. Ties go to the word sequence that
    sorts first alphabetically.
    """
    lexicon = materialize(
        lexicon.filter(col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    log_total = log(lexicon.agg(F.sum("count")).first()[0] or 2)
    run_length = length("run")
    starts = runs.select(
        "run", explode(sequence(lit(0), run_length - 1)).alias("start")
    )
    spans = starts.withColumn("end", explode(sequence(col("start") + 1, run_length)))
    substrings = spans.select(
        "run", _run_substring(col("start"), col("end")).alias("word")
    )
    entry = when(col("count").isNotNull(), struct("word", "count"))
    known_counts = map_from_entries(collect_set(entry)).alias("known")
    lattices = (
        skew_join(substrings, lexicon, "word", "left").groupBy("run").agg(known_counts)
    )

    def make_path(cost: Column, words: Column) -> Column:
        return struct(
            cost.cast("long").alias("cost"), words.cast("array<string>").alias("words")
        )

    def append_best_path(paths: Column, end: Column) -> Column:
        def extend_path(start: Column) -> Column:
            word = _run_substring(start, end)
            log_count = coalesce(
                F.log(try_element_at("known", word)), (start - end) * log(10)
            )
            cost = F.round((log_total - log_count) * _LOG_PROB_SCALE)
            return make_path(
                paths[start]["cost"] + cost, array_append(paths[start]["words"], word)
            )

        return array_append(
            paths, array_min(transform(sequence(lit(0), end - 1), extend_path))
        )

    best_paths = aggregate(
        sequence(lit(1), run_length),
        array(make_path(lit(0), array())),
        append_best_path,
    )
    return lattices.select("run", element_at(best_paths, -1)["words"].alias("words"))


def _run_substring(start: Column, end: Column) -> Column:
    return substring("run", start + 1, end - start)


def _extract_letter_runs(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_LETTER_RUN), 0)


def _url_letter_runs() -> Column:
    return _extract_letter_runs(concat_ws("/", "host", "path"))


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    matches = (
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _assign_weak_labels(
    urls: DataFrame,
    rules: Sequence[UrlRule],
    segments: DataFrame,
    block_terms: Sequence[str],
) -> DataFrame:
    flagged_runs = segments.filter(
        exists("words", lambda word: word.isin(*block_terms))
    ).select("run")
    host_runs = urls.select(
        "key", explode(_extract_letter_runs(col("host"))).alias("run")
    )
    flagged_urls = (
        skew_join(host_runs, flagged_runs, "run")
        .select("key", lit(True).alias("named"))
        .distinct()
    )
    is_blocked = coalesce("named", _match_rule(rules)["verdict"] == "block", lit(False))
    return materialize(
        urls.join(flagged_urls, "key", "left").select(
            "host", "path", is_blocked.alias("blocked")
        )
    )


def _fit_naive_bayes(
    examples: DataFrame, segments: DataFrame, smoothing: float
) -> tuple[DataFrame, float | None]:
    """Return ``(run, words, weight)`` with each run's log-likelihood ratio, and the prior log odds of blocking.

    The model is multinomial with additive ``smoothing``. Words absent from the examples have zero weight.
    """
    class_counts = count_if("blocked").alias("in_blocked"), count_if(
        ~col("blocked")
    ).alias("in_allowed")
    run_counts = (
        examples.select("blocked", explode(_url_letter_runs()).alias("run"))
        .groupBy("run")
        .agg(*class_counts)
    )
    occurrences = run_counts.join(segments, "run").withColumn("word", explode("words"))
    class_sums = F.sum("in_blocked").alias("in_blocked"), F.sum("in_allowed").alias(
        "in_allowed"
    )
    counts = materialize(occurrences.groupBy("word").agg(*class_sums))
    word_totals = counts.agg(*class_sums, count("*").alias("words")).first()
    url_counts = examples.agg(*class_counts).first()

    def log_likelihood(count_col: str) -> Column:
        return F.log(
            try_divide(
                col(count_col) + smoothing,
                lit((word_totals[count_col] or 0) + smoothing * word_totals.words),
            )
        )

    log_ratio = log_likelihood("in_blocked") - log_likelihood("in_allowed")
    weights = counts.select(
        "word", F.round(log_ratio * _LOG_PROB_SCALE).cast("long").alias("weight")
    )
    weighted_words = skew_join(
        segments.withColumn("word", explode("words")), weights, "word", "left"
    )
    run_weights = weighted_words.groupBy("run", "words").agg(
        coalesce(F.sum("weight"), lit(0)).alias("weight")
    )
    return run_weights, (
        log(url_counts.in_blocked / url_counts.in_allowed) if all(url_counts) else None
    )
