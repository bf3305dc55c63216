"""Connected components of a graph of any size and shape, by iterative contraction.

In each iteration every node merges into the lowest-ranked of itself and its neighbours, and the edges are
rewritten between the merged nodes. Ranks are hashes, so even a long chain shrinks by a constant factor
per iteration (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Two
consecutive iterations use the same ranks, which is enough to collapse a star graph of any size.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.operators.grouping import fits_broadcast, skew_aware_join
from isoclime.sources.folders import new_work_folder
from isoclime.sources.tables import save_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to another node in the two-column `input_edges`.

    Each component's id is one of its nodes, chosen deterministically. Edges are undirected.
    Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    folder = new_work_folder(input_edges.sparkSession, "components")
    table_ids = count()

    def save_intermediate(df: DataFrame) -> DataFrame:
        # A checkpoint would inherit the size estimate of its joins, whose digit count triples every iteration.
        return save_table(df, (folder / str(next(table_ids))).path)

    mappings = []
    edges = save_intermediate(_distinct_edges(input_edges.toDF("a", "b")))
    while not edges.isEmpty():
        mapping = save_intermediate(
            _find_min_rank_neighbours(edges, seed=len(mappings) // 2)
        )
        can_broadcast = fits_broadcast(mapping)
        for endpoint in ("a", "b"):
            edges = skew_aware_join(
                edges, mapping.toDF(endpoint, "merged"), [endpoint], small=can_broadcast
            )
            edges = edges.drop(endpoint).withColumnRenamed("merged", endpoint)
        edges = save_intermediate(_distinct_edges(edges))
        mappings.append(mapping)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = skew_aware_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = save_intermediate(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_rank_node = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_rank_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", rank("offer")).alias("component")
    )
