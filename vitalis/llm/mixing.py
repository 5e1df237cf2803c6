"""Mixing sources to target weights by Sainte-Laguë apportionment, with Spark's own functions only.

Every source gets a target number of words. The mix is dealt in blocks of equal size: seats of a
parliament whose parties are the sources, and then, within each source, its shards. Shards lay their documents
in a seeded order and give the blocks at the front of it, once more from the start if more than
the whole shard is wanted. At most one document of a shard is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalis.llm.storage import stored
from vitalis.llm.text import WORD
from vitalis.operators.lookup import bounded_broadcast

BLOCK_WORDS = 16
SHARD_WORDS = 2_000_000  # words that one shard of a source should hold
MAX_REPEATS = 2


def count_words(text: str | Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, cap: float = MAX_REPEATS) -> DataFrame:
    """Target words of each source: (source, source_size, target).

    Sources in code-point order, null last, take `weights` in turn and share `total` times all words. No target exceeds
    `cap` times its source; what is over is shared again by weight. Sources that reach their cap are those with the least
    size for their weight, so one sort by that ratio finds the final share of all others.
    """
    sized = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # a row per source
    sized = sized.withColumn("w", F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int")))
    sized = sized.withColumn("most", cap * F.col("source_size")).withColumn("ratio", F.col("most") / F.col("w"))
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    left = F.lit(total) * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    share = left / (F.sum("w").over(every) - F.coalesce(F.sum("w").over(before), F.lit(0.0)))
    # the first source whose cap is above its share ends the capped ones; later rows, which take it as capped, come out lower
    shared = sized.withColumn("share", share).withColumn("share", F.max(F.when(F.col("share") <= F.col("ratio"), F.col("share"))).over(every))
    target = F.least("most", F.coalesce(F.col("share") * F.col("w"), F.col("most"))).cast("double")
    return shared.select("source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, votes: str, seats: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Give the `seats` of each group `by` to its parties by the highest quotients votes / 1, 3, 5, ...: adds `won`.

    Most seats are certain from the parties' shares. Only those near the border are ranked, a few per party, so
    the work doesn't grow with the number of seats. Ties go by the parties' own columns.
    """
    group = Window.partitionBy(*(by or (F.lit(1),)))
    p = parties.withColumns({"__all": F.sum(votes).over(group), "__n": F.count("*").over(group)})
    p = p.withColumn("__exact", F.when(F.col("__all") > 0, F.col(seats) * F.col(votes) / F.nullif("__all", F.lit(0))).otherwise(0.0))
    # the divisor at the border is off from votes per seat by at most half a seat per party
    slack = F.ceil(F.col("__n") * F.col("__exact") / (2 * F.greatest(F.col(seats), F.lit(1)))) + 1
    p = p.withColumn("__sure", F.greatest(F.floor("__exact") - slack, F.lit(0)).cast("long"))
    open_seats = F.when(F.col("__exact") > 0, F.floor("__exact") + slack + 1 - F.col("__sure")).otherwise(0).cast("long")
    p = p.withColumn("__left", F.col(seats) - F.sum("__sure").over(group))
    # seat 0 stands for the party itself and ranks before all open seats
    p = p.withColumn("__k", F.explode(F.sequence(F.lit(0).cast("long"), open_seats)))
    quotient = F.when(F.col("__k") > 0, F.col(votes) / (2 * (F.col("__sure") + F.col("__k")) - 1))
    place = F.row_number().over(group.orderBy(quotient.desc_nulls_first(), *parties.columns)) - F.col("__n")
    p = p.withColumn("__won", ((F.col("__k") > 0) & (place <= F.col("__left"))).cast("long"))
    return p.groupBy(*parties.columns, "__sure").agg(F.sum("__won").alias("won")).select(
        *parties.columns, (F.col("__sure") + F.col("won")).alias("won")
    )


def mix_sources(docs: DataFrame, order: tuple[str, ...] = ("doc_id",), seed: int = 0, weights: tuple[float, ...] = (3, 1, 2),
                total: float = 1.5, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Add `source_size`, `target` (of the row's source) and `taken`, the words that the mix takes from the row.

    `docs` has `source` (null is a source of its own), `size` in words, and the columns `order`, which
    with `seed` fix the order of documents and so make reruns agree. `taken` is at most twice `size`;
    a row that is taken 1.4 times gives all its words once and its first 40% again. Rows without words
    give none. Columns named like the new ones are replaced. The table is read several times, so pass one that is cheap to read.
    """
    docs = docs.drop("source_size", "target", "taken")
    targets = source_targets(docs, weights, total)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(1))) / block_words).cast("long")
    quotas = apportion(targets.withColumn("blocks", blocks), "target", "blocks").withColumnRenamed("won", "__quota").drop("blocks")
    quotas = bounded_broadcast(stored(quotas, "quotas").withColumnRenamed("source", "__source"))
    place = F.xxhash64(F.lit(seed), *order)
    dealt = docs.withColumn("__place", place).join(quotas, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    count = F.ceil(F.col("source_size") / shard_words)
    dealt = dealt.withColumn("__shard", F.pmod(F.xxhash64("__place"), F.greatest(count, F.lit(1))))
    shards = dealt.groupBy("source", "__shard", "__quota").agg(F.sum("size").alias("__size"))
    shards = apportion(shards, "__size", "__quota", ("source",)).select(
        F.col("source").alias("__s"), F.col("__shard").alias("__h"), "__size",
        F.least(F.col("won") * block_words, MAX_REPEATS * F.col("__size")).alias("__wanted"),
    )
    dealt = dealt.join(bounded_broadcast(stored(shards, "shards")), F.col("source").eqNullSafe(F.col("__s")) & (F.col("__shard") == F.col("__h")))
    before = Window.partitionBy("source", "__shard").orderBy("__place", *order, "size").rowsBetween(Window.unboundedPreceding, -1)
    full, all_words = F.col("__wanted"), F.greatest("__size", F.lit(1))
    part = F.least(F.greatest(full % all_words - F.coalesce(F.sum("size").over(before), F.lit(0)), F.lit(0)), F.col("size"))
    taken = F.floor(full / all_words) * F.col("size") + part
    return dealt.withColumn("taken", taken.cast("long")).select(*docs.columns, "source_size", "target", "taken")


def take_words(mixed: DataFrame, text: str = "text") -> DataFrame:
    """Carry out a mix: each row as often as it is taken in full, and once more with its first words for the rest. Drops no column."""
    rest = F.col("taken") % F.greatest("size", F.lit(1))
    words = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    first = F.array_join(F.slice(words, F.lit(1), rest.cast("int")), "")
    copies = F.array_repeat(F.col(text), F.floor(F.col("taken") / F.greatest("size", F.lit(1))).cast("int"))
    return mixed.withColumn(text, F.explode(F.when(rest > 0, F.concat(copies, F.array(first))).otherwise(copies)))
