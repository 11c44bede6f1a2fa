"""Iterative graph algorithms on an edge DataFrame with non-null `src` and `dst`.

Each iteration is materialized to shared storage. All joins use the skew-aware `lookup`, so the
edges of a high-degree vertex are spread across many tasks.
"""

from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wiretally.operators.combining import union_all
from wiretally.operators.lookup import SkewAwareJoiner, lookup
from wiretally.workspace import (
    MaterializedData,
    release_scratch_tables,
    create_scratch_table,
    materialize_with_stats,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `vertex` with its `component` (minimum vertex id) and the component's `size`.

    Edges are contracted until none remain. The graph shrinks by a constant factor in each
    phase, so even a long chain needs only O(log n) phases.
    """
    mappings: list[MaterializedData] = []
    remaining = materialize_with_stats(_to_undirected(edges), as_table=True)
    for phase in count():
        mappings.append(
            materialize_with_stats(_merge_neighbours(remaining.rows, phase))
        )
        contracted = remaining.rows
        for endpoint in ("src", "dst"):
            joiner = SkewAwareJoiner(
                contracted.withColumnRenamed(endpoint, "vertex"), ["vertex"]
            )
            contracted = (
                joiner.lookup(mappings[-1])
                .drop("vertex")
                .withColumnRenamed("group", endpoint)
            )
        cross_edges = contracted.filter(col("src") != col("dst"))
        previous = remaining
        remaining = materialize_with_stats(_to_undirected(cross_edges), as_table=True)
        release_scratch_tables(previous.rows)
        if remaining.count == 0:
            break

    membership = mappings.pop()
    for mapping in reversed(mappings):
        mapping_joiner = SkewAwareJoiner(
            mapping.rows.toDF("member", "vertex"), ["vertex"]
        )
        final_group = coalesce("group", "vertex")
        membership = materialize_with_stats(
            mapping_joiner.lookup(membership, "left")
            .select("member", final_group)
            .toDF("vertex", "group")
        )
    components = membership.rows.groupBy("group").agg(
        F.min("vertex").alias("component"), F.count("*").alias("size")
    )
    return lookup(membership.rows, components, ["group"]).drop("group")


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `vertex` with its PageRank `score` and in-degree (`in_links`).

    Edges are deduplicated and self-loops ignored. Dangling vertices distribute their score across
    all vertices. Each score is a common base plus the damped inflow, so only vertices with both
    incoming and outgoing links need to be iterated. A client-server network has few of these.
    """
    links = create_scratch_table(edges.select("src", "dst").distinct())
    is_link = col("src") != col("dst")
    vertices = materialize_with_stats(
        links.select(is_link.alias("is_link"), posexplode(array("src", "dst")))
        .groupBy(col("col").alias("vertex"))
        .agg(
            count_if(col("is_link") & (col("pos") == 0)).alias("out_links"),
            count_if(col("is_link") & (col("pos") == 1)).alias("in_links"),
        ),
        senders=count_if(col("out_links") > 0),
    )
    weights = create_scratch_table(_link_weights(links.filter(is_link), vertices))
    interior_joiner = SkewAwareJoiner(
        create_scratch_table(_inner_weights(weights, vertices)), ["vertex"]
    )

    num_vertices = max(vertices.count, 1)
    base_score = 1 / num_vertices
    empty_df = weights.select("vertex", col("weight").alias("inflow")).limit(0)
    inflows = MaterializedData(empty_df, count=0, size=0, totals={"inflow": 0.0})
    for iterations_left in reversed(range(iterations)):
        joiner = (
            interior_joiner if iterations_left else SkewAwareJoiner(weights, ["vertex"])
        )
        score = base_score + damping * zeroifnull("inflow")
        total_outflow = (
            base_score * vertices.totals["senders"] + damping * inflows.totals["inflow"]
        )
        inflows = materialize_with_stats(
            joiner.lookup(inflows, "left")
            .groupBy(col("dst").alias("vertex"))
            .agg(F.sum(col("weight") * score).alias("inflow")),
            inflow=zeroifnull(F.sum("inflow")),
        )
        base_score = (1 - damping * total_outflow) / num_vertices
    return (
        SkewAwareJoiner(vertices.rows, ["vertex"])
        .lookup(inflows, "left")
        .select(
            "vertex",
            (base_score + damping * zeroifnull("inflow")).alias("score"),
            "in_links",
        )
    )


def earliest_arrivals(edges: DataFrame, origin: str) -> DataFrame:
    """Compute earliest arrival times from `origin` along paths with non-decreasing `time`.

    Returns each reachable `vertex` except the origin, with its earliest time `reached_at`. Each
    iteration expands and materializes only the vertices whose arrival time improved.

    Each iteration also doubles the length of one shortcut per vertex (pointer jumping back along
    earliest incoming edges). Shortcuts are real paths, so they do not change the result, but a
    chain of such edges takes only O(log n) iterations. Edges that can no longer improve an
    arrival time are pruned at iterations 1, 4, 16...
    """
    paths = edges.filter((col("dst") != col("src")) & (col("dst") != origin)).select(
        "src", "dst", col("time").alias("departs"), col("time").alias("arrives")
    )
    origin_edges = paths.filter(col("src") == origin)
    frontier = materialize_with_stats(
        origin_edges.groupBy("dst").agg(F.min("arrives").alias("reached_at"))
    )
    arrivals = [frontier.rows]
    shortcuts = None
    pruned = paths
    next_prune_step = 1
    reached_at = col("reached_at")
    earliest = F.min("reached_at").alias("reached_at")
    for step in count(1):
        if not frontier.count:
            break
        if step == next_prune_step:
            best_arrivals = materialize_with_stats(
                union_all(arrivals).groupBy("dst").agg(earliest)
            )
            can_improve = reached_at.isNull() | (col("arrives") < reached_at)
            candidates = (
                SkewAwareJoiner(paths, ["dst"])
                .lookup(best_arrivals, "left")
                .filter(can_improve)
            )
            previous = pruned
            pruned = create_scratch_table(candidates.drop("reached_at"))
            release_scratch_tables(previous)
            paths = pruned
            arrivals = [best_arrivals.rows]
            next_prune_step = 4 * step
        if shortcuts is None:
            shortcuts = materialize_with_stats(_earliest_incoming(paths))
            max_path_length = shortcuts.count
        if shortcuts.count and 2**step <= max_path_length:
            shortcuts = materialize_with_stats(_double_shortcuts(shortcuts))
            paths = paths.unionByName(shortcuts.rows)

        sources = replace(frontier, rows=frontier.rows.withColumnRenamed("dst", "src"))
        hops = (
            SkewAwareJoiner(paths, ["src"])
            .lookup(sources)
            .filter(col("departs") >= reached_at)
        )
        frontier = materialize_with_stats(
            union_all([hops.select("dst", "arrives"), *arrivals])
            .groupBy("dst")
            .agg(F.min("arrives").alias("arrives"), earliest)
            .filter(~least("arrives", reached_at).eqNullSafe(reached_at))
            .select("dst", col("arrives").alias("reached_at"))
        )
        arrivals.append(frontier.rows)
    return union_all(arrivals).groupBy(col("dst").alias("vertex")).agg(earliest)


def _earliest_incoming(paths: DataFrame) -> DataFrame:
    earliest_edge = F.min(struct("arrives", "departs", "src")).alias("first")
    return paths.groupBy("dst").agg(earliest_edge).select("dst", "first.*")


def _double_shortcuts(shortcuts: MaterializedData) -> DataFrame:
    """Prepend to each shortcut the one ending at its source, if that arrives by departure time."""
    predecessors = shortcuts.rows.select("dst", "arrives", "src", "departs")
    predecessors = replace(
        shortcuts, rows=predecessors.toDF("src", "ready_at", "start", "starts_at")
    )
    return (
        SkewAwareJoiner(shortcuts.rows, ["src"])
        .lookup(predecessors)
        .filter((col("ready_at") <= col("departs")) & (col("start") != col("dst")))
        .select(
            col("start").alias("src"),
            "dst",
            col("starts_at").alias("departs"),
            "arrives",
        )
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = (least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
    return edges.select(*endpoints).distinct()


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `vertex` to a `group` whose representative is at most two hops away.

    Each vertex selects its first neighbour in a random order as its parent. The representative is
    the earlier of its parent and grandparent, which merges a hub with all its leaves in one phase.
    """

    def random_rank(vertex_col: str) -> Column:
        return xxhash64(vertex_col, lit(seed))

    both_directions = array(
        struct(col("src").alias("vertex"), col("dst").alias("pick")),
        struct(col("dst").alias("vertex"), col("src").alias("pick")),
    )
    parents = materialize_with_stats(
        edges.select(inline(both_directions))
        .groupBy("vertex")
        .agg(min_by("pick", random_rank("pick")).alias("pick"))
    )
    grandparents = MaterializedData(
        parents.rows.toDF("pick", "next_pick"), parents.count, parents.size
    )
    group = when(random_rank("pick") < random_rank("next_pick"), col("pick")).otherwise(
        col("next_pick")
    )
    return (
        SkewAwareJoiner(parents.rows, ["pick"])
        .lookup(grandparents)
        .select("vertex", group.alias("group"))
    )


def _link_weights(links: DataFrame, vertices: MaterializedData) -> DataFrame:
    """Return the transition `weight` from each `vertex` to each `dst`.

    Vertices without incoming links all have the base score, and are merged into one null vertex.
    """
    return (
        SkewAwareJoiner(links.withColumnRenamed("src", "vertex"), ["vertex"])
        .lookup(vertices)
        .groupBy(when(col("in_links") > 0, col("vertex")).alias("vertex"), "dst")
        .agg(F.sum(1 / col("out_links")).alias("weight"))
    )


def _inner_weights(weights: DataFrame, vertices: MaterializedData) -> DataFrame:
    """Keep only the transition weights whose destination has outgoing links."""
    return (
        SkewAwareJoiner(weights.toDF("src", "vertex", "weight"), ["vertex"])
        .lookup(vertices)
        .filter(col("out_links") > 0)
        .select("src", "vertex", "weight")
        .toDF(*weights.columns)
    )
