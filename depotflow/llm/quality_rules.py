"""Reject documents by their own text and by how often their host's documents fail.

A document fails on its own if it has too few words or mostly repeats itself.
Every rule is also counted per host. A small host's failure rate says little, so
rates are shrunk towards the average host with a beta prior fitted to all hosts;
a host whose shrunk rate is extreme for any rule takes all its documents along.

Everything runs as column expressions: one pass over the texts, an aggregate per
host, and a join of one row per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.columns import BLANKS, let, stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3
#: A host is rejected if this share of its documents fails one rule, after shrinking.
MAX_HOST_RATE = 0.9


def words_of(text: Column) -> Column:
    """The text's words, split at ASCII white space; no words for a blank text."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once.

    Windows are compared by hash; sorting the hashes with their positions puts
    equal windows side by side, so the cost stays n log n for very long texts.
    """
    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.coalesce(
            F.least(F.get(starts, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def twins(windows: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(windows, i)["hash"] == x["hash"], F.lit(False))
        found = F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return let(F.sort_array(F.transform(found, lambda x: x["at"])), covered)

    def search(words: Column, hashes: Column) -> Column:
        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")
                      ).otherwise(let(F.sort_array(windows), twins))

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(
            *[F.get(words, i + k) for k in range(WINDOW)]))

    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(
        let(words, lambda w: let(hashed(w), lambda h: search(w, h))))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measures(text: Column) -> Column:
    """A struct of what the rules look at; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    without = lambda chars: F.translate(text, chars, "")
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(without(BLANKS)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without("#*$%&|<>"))).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words")))


def rules() -> dict[str, Column]:
    """Rule name to failure, over the columns of :func:`measures`."""
    words = F.col("n_words")
    return {
        "too_short": words < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words,
        "symbols": F.col("n_symbols") > words,
        "word_length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 30 * words),
        "same_lines": 2 * F.col("n_dup_lines") > words,
    }


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, shrunk failure rate per rule, and ``host_kept``.

    The prior's mean and strength come from the mean and variance of the rates
    of all hosts (method of moments). Expects ``host`` and one boolean column per
    rule. Rows without a host are left out.
    """
    names = list(rules())
    hosts = (judged.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count(F.lit(1)).alias("n_documents"),
                  *[F.sum(F.col(r).cast("long")).alias(r) for r in names]))
    rate = lambda r: F.col(r) / F.col("n_documents")
    prior = hosts.agg(*[F.avg(rate(r)).alias(f"{r}_mean") for r in names],
                      *[F.var_pop(rate(r)).alias(f"{r}_var") for r in names]).first()

    def shrunk(r: str) -> Column:
        mean, var = prior[f"{r}_mean"] or 0.0, prior[f"{r}_var"] or 0.0
        # as many imagined documents as make the hosts' spread likely; one at least
        strength = min(max(mean * (1 - mean) / var - 1, 1.0), 1e6) if var > 0 else 1e6
        return (F.col(r) + mean * strength) / (F.col("n_documents") + strength)

    rates = hosts.select("host", "n_documents", *[shrunk(r).alias(f"{r}_rate") for r in names])
    worst = F.greatest(*[F.col(f"{r}_rate") for r in names])
    return rates.withColumn("host_kept", worst <= max_rate)


def judge_documents(docs: DataFrame, carry: list[str] | None = None, text: str = "text",
                    host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Judge every document.

    Returns ``document`` (a struct of the ``carry`` columns, by default all), the
    measures, ``base_failed``, ``host_rate_max`` and ``kept``. Input columns stay
    inside the struct, so their names cannot clash. A null or blank text has no
    words and fails. A document without a host is judged by its own text alone.
    Repeated rows are judged one by one and get equal verdicts.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in (carry or docs.columns)])
    found = docs.select(carried.alias("document"), F.col(host).cast("string").alias("host"),
                        measures(F.col(text)).alias("m")).select("document", "host", "m.*")
    judged = stage(found.select("*", *[c.alias(r) for r, c in rules().items()]), "judged")
    hosts = host_verdicts(judged, max_host_rate)
    failed = F.col("too_short") | F.col("repetitive")
    return (judged.withColumn("base_failed", failed)
            .join(hosts.select("host", "host_kept"), "host", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True)))
            .drop("host_kept", *rules()))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they came."""
    return judge_documents(docs).where("kept").select("document.*")
