"""Hard negatives: for an anchor and each of its positives, the most similar rows of other labels within a range of scores.

Anchors are clustered by direction. For each cluster the candidates are sorted once, by an upper bound of their inner product
with any member: the angle to the cluster's centre, less the cluster's radius. Every member walks this shared list and stops as soon
as the bound proves that no later candidate can change its result, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.llm.graph import keep, whole_buckets
from orrery.session import map_batches

SHARD_ROWS, BLOCK_ANCHORS = 32768, 4096  # candidates and anchors that one group holds, about
CLUSTER = 32  # anchors in a cluster, on average
STEP = 1024  # candidates that a member scores between two looks at the bound
NONE = np.iinfo(np.int64).min


def anchor_clusters(x: np.ndarray, rounds: int = 3) -> np.ndarray:
    """A cluster number for each row of ``x``, by direction."""
    unit = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    centres = unit[::CLUSTER]
    for _ in range(rounds):
        cluster = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cluster, unit)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return (unit @ centres.T).argmax(axis=1)


def shared_list(members: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The candidates in the order of their upper bounds, and these bounds: times a member's length, no inner product is higher."""
    lengths, own = (np.linalg.norm(x, axis=1) for x in (candidates, members))
    centre = (members / np.maximum(own, 1e-9)[:, None]).sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-9)
    angle, from_centre = (np.arccos(np.clip(x @ centre / np.maximum(n, 1e-9), -1, 1)) for x, n in ((candidates, lengths), (members, own)))
    bound = lengths * (np.cos(np.maximum(angle - from_centre.max(), 0)) + 1e-6)  # the margin covers rounding
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def walk(members: np.ndarray, order: np.ndarray, bound: np.ndarray, candidates: np.ndarray, allowed: Callable, low: np.ndarray, high: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each member within each of its ranges of scores (``low`` to ``high``, one column for each).

    Candidates are in the order of their ids, which decides ties. ``allowed(members, candidates)`` tells which may meet. Returns
    scores and candidate numbers (-1 for none), both members x ranges x ``k``, best first, and how many candidates each member scored.
    """
    bits = len(candidates).bit_length()
    if max((x * x).sum(axis=1).max(initial=0) for x in (members, candidates)) >= 2.0 ** (62 - bits):
        raise ValueError("scaled vectors are too long for exact scores")
    best = np.full((*low.shape, k), NONE)  # a score and, below it, the candidate's place from the end
    lengths, seen, active = np.linalg.norm(members, axis=1), np.zeros(len(members), np.int64), np.arange(len(members))
    for start in range(0, len(order), STEP):
        some = np.sort(order[start:start + STEP])
        scores = (members[active] @ candidates[some].T).astype(np.int64)
        keys = np.where(allowed(active, some), (scores << bits) + (len(candidates) - some), NONE)
        for r in range(low.shape[1]):
            within = (scores >= low[active, r, None]) & (scores <= high[active, r, None])
            both = np.concatenate([best[active, r], np.where(within, keys, NONE)], axis=1)
            best[active, r] = np.partition(both, -k, axis=1)[:, -k:]
        seen[active] += len(some)
        if start + STEP < len(order):
            rest = lengths[active, None] * bound[start + STEP]
            settled = (rest < best[active].min(axis=2) >> bits) | (rest < low[active]) | (low[active] > high[active])
            active = active[~settled.all(axis=1)]
        if not len(active):
            break
    best = -np.sort(-(best + 1), axis=2) - 1  # shifted by one, as the least number has no opposite
    return best >> bits, np.where(best == NONE, -1, len(candidates) - (best & (1 << bits) - 1)), seen


def _search(k: int, positives: bool, limits: tuple[int, int]) -> Callable:
    """Each anchor's best candidates in its group: of its own label if ``positives``, else of others and within the limits of each positive."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            bucket = table["bucket"].to_numpy()
            for start, end in _runs(bucket):
                group = table.slice(start, end - start).combine_chunks()
                x = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(group), -1).astype(np.float64)
                label, ids = np.unique(np.array(group["label"].to_pylist()), return_inverse=True)[1], group["id"].to_numpy()
                is_anchor = group["anchor"].to_numpy(zero_copy_only=False)
                anchors, others = np.flatnonzero(is_anchor), np.flatnonzero(~is_anchor)
                if not len(anchors) or not len(others):
                    continue
                scores = group["positive_scores"].take(pa.array(anchors)).to_pylist()
                width = 1 if positives else max(map(len, scores))
                low, high = np.full((len(anchors), width), NONE if positives else 1), np.full((len(anchors), width), -NONE - 1 if positives else 0)
                for i, of_anchor in enumerate([] if positives else scores):
                    low[i, :len(of_anchor)] = [-(-limits[0] * s // 100) for s in of_anchor]
                    high[i, :len(of_anchor)] = [limits[1] * s // 100 for s in of_anchor]
                cluster = anchor_clusters(x[anchors])
                for one in np.unique(cluster):
                    of_cluster = np.flatnonzero(cluster == one)
                    order, bound = shared_list(x[anchors[of_cluster]], x[others])
                    for at in range(0, len(of_cluster), 128):
                        some = of_cluster[at:at + 128]
                        rows = anchors[some]

                        def allowed(i, j, rows=rows):
                            same = label[rows[i], None] == label[others[j]]
                            return same & (ids[rows[i], None] != ids[others[j]]) if positives else ~same

                        found, place, _ = walk(x[rows], order, bound, x[others], allowed, low[some], high[some], k)
                        i, r, rank = np.nonzero(place >= 0)
                        yield pa.RecordBatch.from_arrays([pa.array(ids[rows[i]]), pa.array(r.astype(np.int32)), pa.array(ids[others[place[i, r, rank]]]),
                                                          pa.array(found[i, r, rank])], ["id", "slot", "other", "score"])

    return search


def _runs(bucket: np.ndarray) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    return zip(starts.tolist(), [*starts[1:].tolist(), len(bucket)])


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, limits: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Positives of each anchor, and for each of them the best rows of other labels that score within ``limits`` (percent of its score).

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells the anchors among them. Components are scaled and
    rounded down to whole numbers; a score is the inner product with the anchor. Higher scores come first, ties go to the smaller
    ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if their id, label or vector is null, or if the vector is empty or holds a null, NaN or infinity. Of rows that
    share an id only the first by label and vector does. Vectors of different dimensions never meet. Every anchor meets every row:
    both are dealt out in blocks of bounded size, so that no task holds all of either.
    """
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("long"))
    rows = keep(vectors.where(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
                .select("vec_id", F.col("label").cast("string").alias("label"), scaled.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
                .groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    total, of_anchors = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    shards, blocks = (-(-n // size) or 1 for n, size in ((total, SHARD_ROWS), (of_anchors, BLOCK_ANCHORS)))

    def best(anchors: DataFrame, k: int, own_label: bool) -> DataFrame:
        """The best ``k`` rows for each anchor and slot: ``id``, ``slot``, ``rank``, ``other``, ``score``."""
        shard, block = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in (shards, blocks))
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        met = (rows.select("id", "label", "vector", F.lit(False).alias("anchor"), F.array().cast("array<long>").alias("positive_scores"), shard.alias("shard"), every(blocks).alias("block"))
               .unionByName(anchors.select("id", "label", "vector", F.lit(True).alias("anchor"), "positive_scores", block.alias("block"), every(shards).alias("shard"))))
        groups = met.select("id", "label", "vector", "anchor", "positive_scores", F.xxhash64(F.size("vector"), "shard", "block").alias("bucket"))
        found = map_batches(groups.repartition("bucket").sortWithinPartitions("bucket", "id"), _search(k, own_label, limits), "id long, slot int, other long, score long")
        order = Window.partitionBy("id", "slot").orderBy(F.desc("score"), "other")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = rows.where("anchor")
    nearest = best(anchors.withColumn("positive_scores", F.array().cast("array<long>")), positives, own_label=True)
    chosen = keep(nearest.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "other", "score"))).alias("positive")))
    scored = anchors.join(chosen.select("id", F.col("positive.score").alias("positive_scores")), "id")
    found = best(scored, negatives, own_label=False).join(chosen, "id").withColumn("positive", F.get("positive", F.col("slot")))
    return found.select(F.col("id").alias("anchor_id"), F.col("positive.other").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
                        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
