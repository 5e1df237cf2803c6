"""Quality rules for documents, and verdicts on the hosts they come from.

Each text is measured once. Basic rules reject a document by itself. Wider rules are too weak for
that, but their failures say something about a host: each host's failure rate is shrunk towards that of all
hosts by a beta prior that is fitted to them, so a host with few documents isn't judged by chance.
Documents of a condemned host must pass the wider rules as well; its clean documents stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import numpy as np

from vitalis.llm.storage import stored
from vitalis.llm.text import gram_hashes, map_rows, word_hashes, words_of
from vitalis.operators.lookup import bounded_broadcast

_BLANKS = " \t\n\r\x0b\x0c"
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in b"#*$%&|<>")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in repeated three-word windows
MAX_HOST_RATE = 0.3


def measure_text(text: str | None) -> tuple[int, ...]:
    """MEASURES of one text: words, code points in words, markup symbols, lines equal to an earlier one, words in repeated windows."""
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    grams = gram_hashes(word_hashes(words), 3)
    _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    if len(times) < len(grams):
        again = np.flatnonzero(times[which] > 1)
        for k in range(3):
            covered[again + k] = True
    return (
        len(words), len(text) - sum(map(text.count, _BLANKS)), len(text.encode("utf-8", "replace").translate(None, _NOT_SYMBOLS)),
        len(lines) - len(set(lines)), int(covered.sum()),
    )


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add MEASURES of the text to the columns `keep` (all by default). A null text counts as empty."""
    kept = [c for c in (keep or docs.columns) if c not in MEASURES]
    types = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in kept] + [f"{m} long" for m in MEASURES])

    def run(cols: dict[str, list]) -> dict:
        made = [measure_text(t) for t in cols["__text"]]
        return {c: cols[c] for c in kept} | {m: [x[i] for x in made] for i, m in enumerate(MEASURES)}

    return map_rows(docs.select(*kept, F.col(text).alias("__text")), run, schema)


def fails_basic() -> Column:
    """Too short, or mostly repeated."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def fails_wider() -> Column:
    """Unusual word lengths, much markup, or repeated lines."""
    words = F.greatest("n_words", F.lit(1))
    return (
        ~(F.col("word_chars") / words).between(2.5, 12) | (F.col("n_symbols") > 0.1 * words) | (F.col("n_dup_lines") > 5)
    )


def host_verdicts(measured: DataFrame, host: str, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, failures of any rule, shrunk failure `rate`, and `condemned`.

    The prior is a beta distribution with the mean of the hosts' rates, each host counting once. Its variance comes from the
    hosts with several documents, as one document says nothing about how much hosts differ. If the rates vary no more
    than chance allows, or there is one such host only, all get the overall rate.
    """
    failed = (fails_basic() | fails_wider()).cast("long")
    hosts = stored(measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n_docs"), F.sum(failed).alias("n_failed")), "hosts")
    rate = F.col("n_failed") / F.col("n_docs")
    several = F.when(F.col("n_docs") > 1, rate)
    all_hosts = hosts.agg(
        F.avg(rate).alias("mean"), F.avg(several).alias("centre"), F.var_samp(several).alias("var"),
        F.avg(F.when(F.col("n_docs") > 1, 1 / F.col("n_docs"))).alias("inverse"),
    ).first()
    mean, centre, var, inverse = (all_hosts[k] or 0.0 for k in ("mean", "centre", "var", "inverse"))
    # a host's rate varies by own (1 - 1 / n) + centre (1 - centre) / n, where own is the variance of the prior
    own = max((var - centre * (1 - centre) * inverse) / (1 - inverse), 1e-6)
    strength = max(centre * (1 - centre) / own - 1, 1.0)
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("rate", shrunk).withColumn("condemned", F.col("rate") > max_rate)


def judge(measured: DataFrame, host: str = "source") -> DataFrame:
    """Add `base_failed` and `kept` to measured documents. A null host is a host of its own; an empty table stays empty."""
    hosts = host_verdicts(measured, host).select(F.col("host").alias("__host"), F.col("condemned").alias("__condemned"))
    joined = measured.join(bounded_broadcast(hosts), F.col(host).eqNullSafe(F.col("__host")))
    return joined.withColumns(
        {"base_failed": fails_basic(), "kept": ~fails_basic() & ~(F.col("__condemned") & fails_wider())}
    ).drop("__host", "__condemned")
