"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.llm.storage import stored



def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each node that has an edge, with the smallest node it can reach: (node, root).

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours. The number of passes grows with
    the logarithm of the graph, not with its longest path. Minima are combined before the
    shuffle, and each pass is written to the shared checkpoint folder. Loops and repeated
    edges are allowed; edges with a null end are left out.
    """
    links = stored(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "links",
    )
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        links = (
            both.join(least, "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        )
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = stored(
            links.join(least, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .distinct(),
            "links",
        )
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(links: DataFrame) -> tuple:
    """Number of links and a checksum of them, which stay equal once nothing changes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
