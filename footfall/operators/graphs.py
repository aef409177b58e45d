"""Iterative graph algorithms on an edge table with `source` and `target` columns.

Each iteration is materialized to shared storage and deleted once the next is written. This
truncates lineage, limits the cost of a lost executor to one iteration, and lets Spark choose join
strategies from actual sizes. The edges of high-degree nodes are distributed across tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import HotKeys, salted_join
from footfall.storage.workspace import IntermediateTables

# The shortest-path search compacts its tables of visited nodes once this many have accumulated.
_MAX_PARTITIONS = 8


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each `node` with its `weight_in` and PageRank `score`.

    Edges must be distinct and have a positive `weight`. Dangling nodes (those with no outgoing
    edges) distribute their score evenly across all nodes.
    """
    weights = [F.sum(name).alias(name) for name in ("weight_out", "weight_in")]
    is_dangling = F.col("weight_out") == 0
    dangling_mass_expr = F.sum(F.when(is_dangling, F.col("score")).otherwise(0.0))
    with IntermediateTables() as tables:
        edges = tables.store(edges, "edges")
        endpoints = edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, weight_out, weight_in)"
        )
        counts = F.array(F.count("*"), F.count_if(is_dangling))
        nodes = endpoints.groupBy("node").agg(*weights)
        nodes, (n_nodes, n_dangling) = tables.store_and_measure(nodes, "nodes", counts)
        if not n_nodes:
            return tables.keep(nodes).select(
                "node", "weight_in", F.lit(0.0).alias("score")
            )

        scores, dangling_mass = (
            nodes.withColumn("score", F.lit(1 / n_nodes)),
            n_dangling / n_nodes,
        )
        zero_contributions = nodes.withColumn("received", F.lit(0.0))
        with HotKeys.of(edges, ["source"]).joining(edges) as join_edges:
            for _ in range(iterations):
                sources = scores.selectExpr(
                    "node AS source", "try_divide(score, weight_out) part"
                )
                contributions = join_edges(sources, "inner").selectExpr(
                    "target AS node", "weight * part AS received"
                )
                base_score = (1 - damping + damping * dangling_mass) / n_nodes
                updated = (
                    zero_contributions.unionByName(
                        contributions, allowMissingColumns=True
                    )
                    .groupBy("node")
                    .agg(
                        *weights,
                        (F.sum("received") * damping + base_score).alias("score"),
                    )
                )
                scores, dangling_mass = tables.advance(
                    updated, "scores", dangling_mass_expr
                )
        tables.keep(scores if iterations else nodes)
        return scores.drop("weight_out")


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every `node` reachable from `start_nodes`, with its `depth` in edges.

    `via` is the node's smallest predecessor in the previous level. Runs a breadth-first search
    until the frontier is empty.
    """
    null_node = F.lit(None).cast(edges.schema["source"].dataType)
    frontier = start_nodes.select(
        "node", null_node.alias("via"), F.lit(0).alias("depth")
    ).distinct()
    with IntermediateTables() as tables:
        edges = tables.store(edges.select("source", "target"), "edges")
        frontier, frontier_size = tables.store_and_measure(
            frontier, "level", F.count("*")
        )
        visited, depth = [frontier], 0
        with HotKeys.of(edges, ["source"]).joining(edges) as join_edges:
            while frontier_size:
                depth += 1
                if len(previous := visited[:-1]) >= _MAX_PARTITIONS:
                    compacted = reduce(DataFrame.unionByName, previous).hint(
                        "rebalance"
                    )
                    visited = [tables.store(compacted, "reached"), frontier]
                    tables.release(*previous)
                new_nodes = (
                    join_edges(frontier.selectExpr("node AS source"), "semi")
                    .groupBy(F.col("target").alias("node"))
                    .agg(F.min("source").alias("via"), F.lit(depth).alias("depth"))
                    .join(reduce(DataFrame.unionByName, visited), "node", "anti")
                )
                frontier, frontier_size = tables.store_and_measure(
                    new_nodes, "level", F.count("*")
                )
                visited.append(frontier)
        return reduce(DataFrame.unionByName, map(tables.keep, visited))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Add each edge's terminal node (`end`) and the `hops` to it. Both are null for cyclic chains.

    Each source must have exactly one edge. Pointer jumping resolves a chain of n edges in log n
    iterations. If an iteration resolves no new chains, the remaining ones all lead into cycles.
    """
    chains = edges.selectExpr(
        "source", "target", "target AS end", "1L AS hops", "false AS ended"
    )
    unresolved_count_expr = F.count_if(~F.col("ended"))
    with IntermediateTables() as tables:
        chains, n_unresolved = tables.advance(chains, "walks", unresolved_count_expr)
        prev_unresolved = None
        while n_unresolved and n_unresolved != prev_unresolved:
            prev_unresolved = n_unresolved
            successors = chains.selectExpr(
                "source AS end", "end AS further", "hops AS more", "ended AS done"
            )
            extended = salted_join(chains, successors, ["end"], "left").selectExpr(
                "source",
                "target",
                "coalesce(further, end) AS end",
                "hops + coalesce(more, 0) AS hops",
                "coalesce(done, true) AS ended",
            )
            chains, n_unresolved = tables.advance(
                extended, "walks", unresolved_count_expr
            )
        return tables.keep(chains).selectExpr(
            "source",
            "target",
            "if(ended, end, NULL) AS end",
            "if(ended, hops, NULL) AS hops",
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that is connected to another with the smallest node in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count, and the number of
    iterations grows with the logarithm of a component's size, not with its diameter.
    """
    links = edges.filter("source <> target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    with IntermediateTables() as tables:
        links, _ = tables.advance(links.distinct(), "links")
        while True:
            parents, n_unconverged = tables.advance(
                _find_parents(links), "parents", F.count_if("unsettled")
            )
            if not n_unconverged:
                return tables.keep(parents).selectExpr("node", "parent AS component")
            large_star = salted_join(
                links, parents.selectExpr("node AS low", "parent"), ["low"]
            )
            large_star, _ = tables.advance(
                large_star.selectExpr("high", "parent low").distinct(), "links"
            )
            links, _ = tables.advance(_small_star(large_star), "links")


def _find_parents(links: DataFrame) -> DataFrame:
    """Find the minimum of each node and its neighbours, and flag nodes not yet part of a star."""
    endpoints = links.selectExpr("stack(2, high, low, low, low) AS (node, parent)")
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("parent"),
        F.expr("count(*) > 1 AND min(parent) < node").alias("unsettled"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = salted_join(links, min_neighbours, ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
