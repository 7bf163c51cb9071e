"""Connected components of a graph that lies in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistream.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach, as (node, root).

    ``links`` has two columns of longs; order, repeats and loops don't matter.
    Nodes alternately hand their larger and their smaller neighbours on to the
    smallest one (Kiveris et al., 2014) until every component is a star.  Each
    round is a few joins and aggregates over links, stored when done, and the
    number of rounds grows with the logarithm of a component's size.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    links, before = stored(links, "components"), None
    while True:
        both = links.union(links.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("low").alias("root"))
        large = stored(large.where("node != root").distinct(), "components")
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("low").alias("root"))
        links = stored(small.distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("node", "root"), 30)), F.count_distinct("node")).first()
        if state == before and state[0] == state[2]:
            return links
        before = state
