"""Trust and distrust scores propagated over the host link graph.

Trust is personalised PageRank from trusted hosts: good sites mostly link to good ones (Gyöngyi et al., "Combating web
spam with TrustRank", 2004). Distrust is the same random walk from blocked hosts over reversed edges: sites that link to
spam are mostly spam (Krishnan and Raj, "Web spam detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from itertools import count, islice

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlens.distributed.frames import union_all
from ledgerlens.distributed.joins import lookup_join
from ledgerlens.sources.scratch import Snapshot, create_snapshot

# Maps each random walk to its seed flag column and the degree column for its direction.
_WALKS = {
    "trust": ("trusted_seed", "links_out"),
    "distrust": ("blocked_seed", "links_in"),
}
_STATIC_COLUMNS = ("trusted_seed", "blocked_seed", "links_out", "links_in")


def rate_hosts(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_steps: int | None = None,
    min_distrust: float = 0.1,
    distrust_ratio: float = 2.0,
) -> DataFrame:
    """Return ``trust``, ``distrust`` and a ``blocked`` flag for each ``host`` in the edges (``source``, ``target``)
    and seeds (``host``, ``trusted``).

    Each score is scaled to a mean of 1, or is 0 for all hosts if it has no seeds. Seed hosts keep their given label.
    Any other host is blocked if its distrust is at least ``min_distrust`` and more than ``distrust_ratio`` times its
    trust. Iteration stops when each walk's L1 change is less than ``tolerance`` times its total mass, or after
    ``max_steps`` if given.

    Edges are deduplicated. Self-loops, and edges and seeds containing nulls, are ignored. A host seeded as both
    trusted and blocked is blocked.
    """
    if max_steps is None and not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "the walks settle only if the damping is below 1 and the tolerance is positive"
        )
    links = create_snapshot(
        edges.select("source", "target").filter("source != target").distinct()
    )
    adjacency = links.rows.selectExpr(
        "stack(2, source, target, true, target, source, false) AS (host, next, forward)"
    )
    degrees = adjacency.selectExpr(
        "host", "int(forward) AS links_out", "int(NOT forward) AS links_in"
    )
    hosts = (
        union_all([degrees, seeds.select("host", "trusted").dropna()])
        .groupBy("host")
        .agg(
            F.expr("bool_and(trusted) <=> true AS trusted_seed"),
            F.expr("bool_and(trusted) <=> false AS blocked_seed"),
            F.expr("nvl(sum(links_out), 0) AS links_out"),
            F.expr("nvl(sum(links_in), 0) AS links_in"),
        )
    )
    # Each seed starts with a mass of 1, and every iteration conserves the total.
    initial = {walk: F.col(seed).cast("double") for walk, (seed, _) in _WALKS.items()}
    scores, metrics = _snapshot_with_metrics(
        hosts.withColumns(initial | {f"{walk}_before": F.lit(0.0) for walk in _WALKS})
    )
    mass = {walk: max(metrics[f"{walk}_moved"], 1) for walk in _WALKS}
    for _ in islice(count(), max_steps if links.count else 0):
        if all(metrics[f"{walk}_moved"] < tolerance * mass[walk] for walk in _WALKS):
            break
        restart = {
            walk: 1 - damping + damping * metrics[f"{walk}_stuck"] / mass[walk]
            for walk in _WALKS
        }
        previous, (scores, metrics) = scores, _snapshot_with_metrics(
            _propagate_scores(adjacency, scores, damping, restart)
        )
        previous.discard()

    scaled = scores.rows.withColumns(
        {walk: F.round(F.col(walk) * (scores.count / mass[walk]), 9) for walk in _WALKS}
    )
    is_suspect = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > distrust_ratio * F.col("trust")
    )
    return scaled.select(
        "host",
        *_WALKS,
        (F.col("blocked_seed") | is_suspect & ~F.col("trusted_seed")).alias("blocked"),
    )


def _propagate_scores(
    adjacency: DataFrame, scores: Snapshot, damping: float, restart: dict[str, float]
) -> DataFrame:
    """Run one PageRank iteration for both walks.

    To limit skew, a hub's incoming contributions are summed before the shuffle, and its outgoing edges are salted.
    """
    contributions = lookup_join(adjacency, scores, ["host"]).selectExpr(
        "next AS host",
        "if(forward, trust / links_out, 0) AS trust",
        "if(forward, 0, distrust / links_in) AS distrust",
    )
    previous = scores.rows.withColumnsRenamed(
        {walk: f"{walk}_before" for walk in _WALKS}
    )
    passthrough_columns = [
        F.max(name).alias(name) for name in previous.columns if name != "host"
    ]
    updated_scores = [
        (
            F.expr(f"nvl(sum({walk}), 0)") * damping
            + F.max(seed).cast("double") * restart[walk]
        ).alias(walk)
        for walk, (seed, _) in _WALKS.items()
    ]
    return (
        union_all([contributions, previous])
        .groupBy("host")
        .agg(*passthrough_columns, *updated_scores)
    )


def _snapshot_with_metrics(scores: DataFrame) -> tuple[Snapshot, dict[str, float]]:
    """Snapshot the scores, and collect each walk's L1 change and dangling-node mass."""
    observation = Observation()
    observed = scores.observe(
        observation,
        *(
            F.expr(f"nvl(sum(abs({walk} - {walk}_before)), 0) AS {walk}_moved")
            for walk in _WALKS
        ),
        *(
            F.expr(f"nvl(sum(if({degree} = 0, {walk}, 0)), 0) AS {walk}_stuck")
            for walk, (_, degree) in _WALKS.items()
        ),
    )
    return (
        create_snapshot(observed.select("host", *_STATIC_COLUMNS, *_WALKS)),
        observation.get,
    )
