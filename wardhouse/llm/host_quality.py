"""Quality rules on documents, and a verdict on each host from how its documents fail them.

A host's failure rate is shrunk towards what is usual among hosts: a beta
prior is fitted to the rates of all hosts, so a host with three documents
isn't condemned for two bad ones, while one with thousands speaks for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.tables import staged

#: ASCII white space, which separates words.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Percent of a text's words that may lie in repeated 3-word windows.
MAX_REPEATED = 50
#: Symbols per 100 words, and percent of lines that repeat an earlier one.
MAX_SYMBOLS = 10
MAX_DUP_LINES = 30
#: A host whose shrunk failure rate is above this loses all its documents.
HOST_LIMIT = 0.6
#: Places in which the documents of one host are judged.
SPREAD = 256

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def _windows(words: Column) -> Column:
    """Hash and place of every 3-word window, ordered by hash, so that equal ones are neighbours."""
    zipped = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"), F.slice(words, 3, F.size(words)).alias("c"))
    windows = F.transform(zipped, lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("h"), i.alias("i")))
    return F.sort_array(F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0))))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur more than once: the places of those, widened to the words they cover."""
    after = F.slice(windows, 2, F.size(windows))
    pairs = F.filter(F.arrays_zip(windows.alias("x"), after.alias("y")), lambda p: p["x"]["h"] == p["y"]["h"])
    starts = F.flatten(F.transform(pairs, lambda p: F.array(p["x"]["i"], p["y"]["i"])))
    covered = F.flatten(F.transform(F.array_distinct(starts), lambda i: F.array(i, i + 1, i + 2)))
    return F.size(F.array_distinct(covered))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of MEASURES, all long.  A null text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: _without(x, SPACES) > 0)
    return (
        docs.withColumns({"_words": words, "_lines": lines})
        .withColumn("_windows", _windows(F.col("_words")))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": _without(body, SPACES).cast("long"),
            "n_symbols": (F.length(body) - _without(body, SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("_windows")).cast("long"),
            "_n_lines": F.size("_lines"),
        })
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
        .withColumn("rule_failed", F.col("base_failed")
                    | (100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))
                    | (100 * F.col("n_dup_lines") > MAX_DUP_LINES * F.col("_n_lines")))
        .drop("_words", "_lines", "_windows", "_n_lines")
    )


def host_rates(measured_docs: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    The prior has the mean of all documents and, by the method of moments, the
    spread of the hosts' rates beyond what chance gives hosts of their size.
    Hosts that differ no more than by chance all get the common rate.
    """
    hosts = measured_docs.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.col("rule_failed").cast("long")).alias("failures"))
    mean = F.col("all_failures") / F.col("all_docs")
    noise = mean * (1 - mean)
    moments = (
        hosts.agg(F.sum("failures").alias("all_failures"), F.sum("docs").alias("all_docs"), F.count(F.lit(1)).alias("hosts"),
                  F.sum(F.col("docs") * F.pow(F.col("failures") / F.col("docs"), 2)).alias("squares"),
                  F.sum(F.pow(F.col("docs").cast("double"), 2)).alias("docs_squared"))
        # The documents-weighted variance between hosts, less the binomial part (hosts - 1) * noise.
        .withColumn("between", F.try_divide(
            F.col("squares") - F.col("all_docs") * mean * mean - (F.col("hosts") - 1) * noise,
            F.col("all_docs") - F.col("docs_squared") / F.col("all_docs")))
        .select(mean.alias("mean"), F.when(F.col("between") > 0, F.greatest(noise / F.col("between") - 1, F.lit(0.0))).otherwise(F.lit(1e12)).alias("strength"))
    )
    return hosts.join(F.broadcast(moments)).withColumn(
        "failure_rate", (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("docs") + F.col("strength"))
    ).drop("mean", "strength")


def judged(docs: DataFrame, host: str = "source", text: str = "text", host_limit: float = HOST_LIMIT) -> DataFrame:
    """The rows of ``docs`` with MEASURES, ``base_failed``, ``rule_failed`` and ``kept``.

    A document is kept unless it fails the base rules itself or its host's
    shrunk failure rate is above ``host_limit``.  Documents without a host
    (null) form one host.  Repeated rows are judged alike, each on its own.
    """
    ready = staged(measured(docs, text), "quality-measures")
    # A host may hold a large share of all documents, so its verdict meets them in SPREAD places.
    refused = host_rates(ready, host).where(F.col("failure_rate") > host_limit).select(
        F.col("host").alias("_host"), F.lit(True).alias("_refused"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_place"))
    dealt = ready.withColumn("_dealt", F.pmod(F.xxhash64(text), F.lit(SPREAD)).cast("int"))
    return (
        dealt.join(refused, dealt[host].eqNullSafe(refused["_host"]) & (dealt["_dealt"] == refused["_place"]), "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("_refused").isNull())
        .drop("_host", "_refused", "_place", "_dealt")
    )
