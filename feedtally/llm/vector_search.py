"""Approximate nearest neighbours by largest inner product, with an adaptive scan of dimensions.

Vectors are dealt into lists by their nearest centroid, and neighbouring lists into shards of bounded
size.  All vectors are turned by one random rotation and stored in blocks of columns.  A query scans its
nearest lists block by block.  After a random rotation, the part of a distance that the first ``d`` of
``D`` dimensions hold follows a Beta law, so a partial distance is a test of the hypothesis that the
candidate is near enough: candidates that fail are given up before their other dimensions are read.

How many lists a query scans is measured, not guessed: the exact neighbours of a sample of vectors show
how many lists hold the share of neighbours that is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.scratch import saved

LIST_ROWS = 200
MOST_LISTS = 4096
SAMPLE_PER_LIST = 32
SAMPLE_BYTES = 32 << 20
TRIAL_QUERIES = 128
SHARD_BYTES = 8 << 20
QUERY_ROWS = 8192
COLUMNS = 16
#: The chance that the test gives up a candidate that is near enough, per block of columns.
MISS = 1e-3
PAIRS = 1 << 21


def pieces(rows: int, cells: int) -> list[slice]:
    """Cut ``rows`` rows of ``cells`` values each into runs of at most ``PAIRS`` values."""
    step = max(1, PAIRS // max(cells, 1))
    return [slice(at, at + step) for at in range(0, rows, step)]


class Model(NamedTuple):
    """What places vectors and queries: centroids, a rotation and the number of lists to scan."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int

    def nearest_list(self, vectors: np.ndarray) -> np.ndarray:
        half = 0.5 * (self.centroids**2).sum(axis=1)
        found = [(vectors[cut] @ self.centroids.T - half).argmax(axis=1) for cut in pieces(len(vectors), len(half))]
        return np.concatenate([np.zeros(0, np.int64), *found])

    def lists_by_promise(self, queries: np.ndarray) -> np.ndarray:
        """All lists for each query, the largest inner product with the centroid first."""
        return np.argsort(-(queries @ self.centroids.T), axis=1, kind="stable")


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, every component finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix of doubles."""
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def cluster(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centroids of a sample by k-means, started from its first rows."""
    centroids = sample[:lists].copy()
    for _ in range(rounds):
        at = Model(centroids, centroids, 0).nearest_list(sample)
        order = np.argsort(at, kind="stable")
        filled, starts = np.unique(at[order], return_index=True)
        centroids[filled] = np.add.reduceat(sample[order], starts) / np.diff(starts, append=len(at))[:, None]
    return centroids


def neighbourhoods(centroids: np.ndarray, rows: np.ndarray, most: int) -> list[np.ndarray]:
    """Lists in groups of up to ``most`` rows, or of one larger list, halved along the longest direction."""
    groups, open_groups = [], [np.arange(len(centroids))]
    while open_groups:
        group = open_groups.pop()
        if len(group) == 1 or rows[group].sum() <= most:
            groups.append(group)
            continue
        spread = centroids[group] - centroids[group].mean(axis=0)
        order = group[np.argsort(spread @ np.linalg.svd(spread, full_matrices=False)[2][0], kind="stable")]
        half = int(np.clip(np.searchsorted(np.cumsum(rows[order]), rows[order].sum() / 2), 1, len(order) - 1))
        open_groups += [order[:half], order[half:]]
    return groups


def limits(width: int) -> list[float]:
    """For each block of columns, the share of a squared distance that its dimensions exceed with chance ``MISS``."""
    share, out = np.linspace(0, 1, 20_001)[1:-1], []
    for d in range(COLUMNS, width, COLUMNS):
        density = (d / 2 - 1) * np.log(share) + ((width - d) / 2 - 1) * np.log1p(-share)
        chance = np.cumsum(np.exp(density - density.max()))
        out.append(float(share[np.searchsorted(chance, (1 - MISS) * chance[-1])]))
    return [*out, 1.0]


class Best:
    """The ``k`` best candidates of every query so far."""

    def __init__(self, queries: int, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor.copy()
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = np.append(self.query, query), np.append(self.id, ids), np.append(self.score, score)
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.id, self.score = (x[rank < self.k] for x in (query, ids, score))
        full = rank == self.k - 1
        self.floor[query[full]] = np.maximum(self.floor[query[full]], score[full])


def scan(best: Best, queries: np.ndarray, own: np.ndarray, chosen: np.ndarray, rotation: np.ndarray, ids: np.ndarray, vectors: np.ndarray, turned: np.ndarray) -> None:
    """Offer one list's candidates to the queries numbered ``chosen``, one block of columns after another."""
    share, sizes = limits(vectors.shape[1]), (vectors**2).sum(axis=1)
    for cut in pieces(len(chosen), len(ids)):
        part = chosen[cut]
        target = queries[part] @ rotation
        total = np.add.outer((queries[part] ** 2).sum(axis=1), sizes)
        slack = 1e-9 * total
        # Only candidates within this squared distance have an inner product as large as the floor.
        reach = total - 2 * best.floor[part][:, None] + slack
        alive, seen = own[part][:, None] != ids[None, :], np.zeros_like(reach)
        for n, at in enumerate(range(0, len(turned), COLUMNS)):
            live = np.flatnonzero(alive.any(axis=0))
            columns, block = target[:, at : at + COLUMNS], turned[at : at + COLUMNS, live]
            seen[:, live] += np.add.outer((columns**2).sum(axis=1), (block**2).sum(axis=0)) - 2 * columns @ block
            alive[:, live] &= seen[:, live] <= share[n] * reach[:, live]
        product = np.where(alive, (total - seen) / 2, -np.inf)
        if len(ids) > best.k:
            alive &= product >= np.partition(product, -best.k, axis=1)[:, -best.k, None] - slack
        at, candidate = np.nonzero(alive)
        for cut in pieces(len(at), vectors.shape[1]):
            exact = (queries[part[at[cut]]] * vectors[candidate[cut]]).sum(axis=1)
            best.add(part[at[cut]], ids[candidate[cut]], exact)


class Index(NamedTuple):
    """Vectors in lists and shards, and the model that finds the lists of a query."""

    model: Model
    vectors: DataFrame
    shards: DataFrame
    #: Each list's first shard, and over how many shards it is spread.
    first: np.ndarray
    spread: np.ndarray


def _trial(vectors: DataFrame, model: Model, ids: np.ndarray, trial: np.ndarray, k: int, recall: float) -> int:
    """How many lists hold ``recall`` of the exact neighbours of the trial vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, places = Best(len(trial), k, np.full(len(trial), -np.inf)), np.argsort(model.lists_by_promise(trial), axis=1)
        for batch in batches:
            # The place of a candidate's list in the query's order is kept instead of its id.
            rows, found = matrix(batch.column("vector")), batch.column("vec_id").to_numpy()
            place = places[:, batch.column("list").to_numpy()]
            for cut in pieces(len(rows), len(trial)):
                product = np.where(ids[:, None] == found[None, cut], -np.inf, trial @ rows[cut].T)
                top = np.argsort(-product, axis=1)[:, :k]
                query = np.repeat(np.arange(len(trial)), top.shape[1])
                best.add(query, place[:, cut][query, top.ravel()], product[query, top.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(best.query), pa.array(best.id), pa.array(best.score)], ["query", "place", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "place"))
    found = vectors.mapInArrow(run, "query long, place long, score double").where("score > double('-inf')")
    places = np.sort([r["place"] for r in found.withColumn("rank", rank).where(F.col("rank") <= k).select("place").collect()])
    return int(places[int(np.ceil(recall * len(places))) - 1]) + 1 if len(places) else 1


def build_index(vectors: DataFrame, k: int = 20, recall: float = 0.95) -> Index | None:
    """Index all usable rows of ``vectors`` (``vec_id``, ``embedding``); None if there are none.

    Centroids are fitted on a sample of ``SAMPLE_PER_LIST`` rows a list, of at most ``SAMPLE_BYTES``, and
    the number of lists to scan on ``TRIAL_QUERIES`` further rows.
    """
    clean = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    common = clean.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return None
    width, rows = common
    clean = clean.where(F.size("vector") == width)
    lists = int(np.clip(rows // LIST_ROWS, 1, MOST_LISTS))
    share = min(1.0, (lists * SAMPLE_PER_LIST + TRIAL_QUERIES) / rows, SAMPLE_BYTES / (8 * width * rows)) if rows > LIST_ROWS else 1.0
    drawn = clean.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < int(share * (1 << 40))).toArrow().combine_chunks()
    order = np.random.default_rng(0).permutation(np.argsort(drawn.column("vec_id").to_numpy(), kind="stable"))
    sample, ids = matrix(drawn.column("vector").combine_chunks())[order], drawn.column("vec_id").to_numpy()[order]
    rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((width, width)))[0]
    # Centroids lean towards the rows that they are fitted on, so the trial rows are others.
    fitted = sample[TRIAL_QUERIES:] if lists > 1 else sample
    model = Model(cluster(fitted, min(lists, len(fitted))), rotation, 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("list", pa.array(model.nearest_list(matrix(batch.column("vector")))))

    placed = saved(clean.mapInArrow(place, "vec_id long, vector array<double>, list long"))
    model = model._replace(probes=_trial(placed, model, ids[:TRIAL_QUERIES], sample[:TRIAL_QUERIES], k, recall))

    counts, most = np.zeros(len(model.centroids), np.int64), max(1, SHARD_BYTES // (8 * width))
    for at, n in placed.groupBy("list").count().collect():
        counts[at] = n
    first, spread, shards = np.zeros_like(counts), np.ones_like(counts), 0
    for group in neighbourhoods(model.centroids, counts, most):
        first[group], spread[group] = shards, max(1, -(-counts[group].sum() // most))
        shards += int(spread[group[0]])
    where = clean.sparkSession.createDataFrame(list(zip(range(len(first)), first.tolist(), spread.tolist())), "list long, first long, spread long")

    def pack(table: pa.Table) -> pa.Table:
        at, rows, ids = table.column("list").to_numpy(), matrix(table.column("vector").combine_chunks()), table.column("vec_id").to_numpy()
        out = []
        for number in np.unique(at):
            own = at == number
            turned = np.ascontiguousarray((rows[own] @ rotation).T)
            out.append((table.column("shard")[0].as_py(), int(number), ids[own].tobytes(), rows[own].tobytes(), turned.tobytes()))
        return pa.table([pa.array(x) for x in zip(*out)], ["shard", "list", "ids", "vectors", "turned"])

    shard = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("spread"))
    dealt = placed.join(F.broadcast(where), "list").select("vec_id", "vector", "list", shard.alias("shard"))
    packed = dealt.groupBy("shard").applyInArrow(pack, "shard long, list long, ids binary, vectors binary, turned binary")
    return Index(model, placed.drop("list"), saved(packed), first, spread)


def _visits(index: Index, queries: DataFrame, home: bool) -> DataFrame:
    """One row per query and shard to scan, with the lists to scan there: the most promising shard, or the others."""
    model, first, spread = index.model, index.first, index.spread

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cut in pieces(batch.num_rows, len(first)):
                part = batch.slice(cut.start, cut.stop - cut.start)
                lists = model.lists_by_promise(matrix(part.column("vector")))[:, : model.probes]
                query, at = np.repeat(np.arange(len(lists)), lists.shape[1]), lists.ravel()
                copies = spread[at]
                slab = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                query, at = np.repeat(query, copies), np.repeat(at, copies)
                shard = first[at] + slab
                keep = (shard == first[lists[:, 0]][query]) == home
                query, at, shard = query[keep], at[keep], shard[keep]
                order = np.lexsort((at, shard, query))
                query, at, shard = query[order], at[order], shard[order]
                new = np.flatnonzero(np.diff(query, prepend=-1) | np.diff(shard, prepend=-1))
                chosen = part.take(pa.array(query[new]))
                scanned = pa.ListArray.from_arrays(pa.array(np.append(new, len(at)), pa.int32()), pa.array(at))
                yield chosen.append_column("shard", pa.array(shard[new])).append_column("lists", scanned)

    return queries.mapInArrow(run, "query_id long, vector array<double>, floor double, shard long, lists array<long>")


def _scanned(index: Index, visits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each visit that reach the query's floor."""
    rotation = index.model.rotation

    def run(shard: pa.Table, visit: pa.Table) -> pa.Table:
        queries, own = matrix(visit.column("vector").combine_chunks()), visit.column("query_id").to_numpy()
        best = Best(len(own), k, visit.column("floor").to_numpy())
        wanted = visit.column("lists").combine_chunks()
        visitor, lists = np.repeat(np.arange(len(own)), np.diff(wanted.offsets.to_numpy())), wanted.flatten().to_numpy()
        for row in shard.to_pylist() if len(own) else ():
            chosen = visitor[lists == row["list"]]
            ids = np.frombuffer(row["ids"], np.int64)
            vectors, turned = (np.frombuffer(row[x]) for x in ("vectors", "turned"))
            scan(best, queries, own, chosen, rotation, ids, vectors.reshape(len(ids), -1), turned.reshape(-1, len(ids)))
        return pa.table([pa.array(own[best.query]), pa.array(best.id), pa.array(best.score)], ["query_id", "vec_id", "score"])

    blocks = visits.groupBy("shard").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks"))
    shards = index.shards.join(blocks, "shard").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    visits = visits.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")))
    return (
        shards.drop("blocks").groupBy("shard", "block")
        .cogroup(visits.drop("blocks").groupBy("shard", "block"))
        .applyInArrow(run, "query_id long, vec_id long, score double")
    )


def nearest(vectors: DataFrame, queries: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``queries`` is true of.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on ``vec_id``.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, equal scores by ``vec_id``.  ``recall`` is
    the share of true neighbours to find.  A query's own id is no neighbour of it.  Vectors that are
    null, all zero, of another length than most, or that hold null or non-finite components take no
    part.  Of query rows with one id the smallest vector is searched; repeated candidates count singly.
    """
    index = build_index(vectors, k, recall)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked = index.vectors.where(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    asked = saved(asked)
    near = saved(_scanned(index, _visits(index, asked.withColumn("floor", F.lit(float("-inf"))), home=True), k))
    floors = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    rest = asked.join(floors, "query_id", "left").select("query_id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    found = near.unionAll(_scanned(index, _visits(index, rest, home=False), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
