"""Approximate nearest neighbours by cosine, with one robust-pruned graph per shard.

Vectors are dealt to shards of bounded size. A shard adds its vectors to a directed graph: a
greedy search for each new vector proposes neighbours, and relaxed pruning keeps a proposal only
if no closer kept neighbour is much nearer to it, so that edges lead in different directions.
Queries then walk every shard's graph with a beam of their closest vectors so far, and the best
results of all shards are merged by exact cosines in double precision.

Graphs are built once and stored. Queries are searched in blocks of bounded size: each task has one
block, reads graph after graph and keeps only the best results of each query.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.columns import read
from fareflow.llm.components import stored

SHARD_VECTORS = 4096
DEGREE = 32
BEAM = 64
RELAXATION = 1.2
BATCH = 256
# Numbers in the vectors of one block of queries.
BLOCK_VALUES = 1 << 22


class PrunedGraph:
    """Directed graph over the rows of a matrix of unit vectors; -1 pads the neighbour lists."""

    def __init__(self, vectors, edges=None):
        """A new graph, or with ``edges`` one that was built before over the same vectors."""
        import numpy as np
        self.vectors = vectors
        self.entry = int(np.argmax(vectors @ vectors.mean(axis=0))) if len(vectors) else -1
        if edges is not None:
            self.edges = edges
            return
        self.edges = np.full((len(vectors), DEGREE), -1, np.int32)
        order = np.random.default_rng(7).permutation(len(vectors))
        order = np.r_[self.entry, order[order != self.entry]].astype(np.int32)
        first = order[:BATCH]
        self.edges[first] = self._prune(first, np.tile(first, (len(first), 1)))
        for at in range(BATCH, len(order), BATCH):
            new = order[at:at + BATCH]
            self.edges[new] = self._prune(new, self.search(vectors[new])[0])
            self._link_back(new)

    def _prune(self, points, proposed):
        """Diverse neighbours of each point among the proposed rows (-1 pads)."""
        import numpy as np
        vectors = self.vectors[proposed]
        near = np.einsum("bd,bcd->bc", self.vectors[points], vectors)
        near[(proposed < 0) | (proposed == points[:, None])] = -np.inf
        kept = np.full((len(points), DEGREE), -1, np.int32)
        rows = np.arange(len(points))
        for slot in range(DEGREE):
            best = near.argmax(axis=1)
            alive = near[rows, best] > -np.inf
            if not alive.any():
                break
            kept[alive, slot] = proposed[rows, best][alive]
            to_best = np.einsum("bd,bcd->bc", vectors[rows, best], vectors)
            # Squared distances of unit vectors are 2 - 2 cos.
            near[RELAXATION ** 2 * (1 - to_best) <= 1 - near] = -np.inf
            near[rows, best] = -np.inf
        return kept

    def _link_back(self, new):
        """Edges from the neighbours of new points back to them, pruned where a list is full."""
        import numpy as np
        source = np.repeat(new, DEGREE)
        target = self.edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        points, first, counts = np.unique(target, return_index=True, return_counts=True)
        by_size = np.argsort(counts, kind="stable")
        for at in range(0, len(points), BATCH):
            part = by_size[at:at + BATCH]
            width = counts[part].max()
            place = first[part][:, None] + np.arange(width)
            added = np.where(np.arange(width) < counts[part][:, None],
                             source[np.minimum(place, len(source) - 1)], -1)
            proposed = np.hstack([self.edges[points[part]], added])
            full = (proposed >= 0).sum(axis=1) > DEGREE
            packed = np.take_along_axis(proposed, np.argsort(proposed < 0, axis=1, kind="stable"),
                                        axis=1)[:, :DEGREE]
            self.edges[points[part]] = packed
            if full.any():
                self.edges[points[part][full]] = self._prune(points[part][full], proposed[full])

    def search(self, queries, beam: int = BEAM):
        """Rows and cosines of the closest vectors found for each query, closest first."""
        import numpy as np
        count = len(queries)
        rows = np.arange(count)
        found = np.full((count, beam), -1, np.int32)
        near = np.full((count, beam), -np.inf, np.float32)
        done = np.ones((count, beam), bool)
        seen = np.zeros((count, len(self.vectors) + 1), bool)  # the last column takes the pads
        seen[:, [self.entry, -1]] = True
        found[:, 0], near[:, 0], done[:, 0] = self.entry, queries @ self.vectors[self.entry], False
        while True:
            next_up = np.where(done, -np.inf, near).argmax(axis=1)
            active = ~done[rows, next_up]
            if not active.any():
                return found, near
            at = rows[active]
            done[at, next_up[active]] = True
            proposed = self.edges[found[at, next_up[active]]]
            fresh = ~seen[at[:, None], proposed]
            seen[at[:, None], proposed] = True
            cosines = np.einsum("bd,bcd->bc", queries[at], self.vectors[proposed])
            cosines[~fresh] = -np.inf
            all_near = np.hstack([near[at], cosines])
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            near[at] = np.take_along_axis(all_near, order, axis=1)
            found[at] = np.take_along_axis(np.hstack([found[at], proposed]), order, axis=1)
            done[at] = np.take_along_axis(np.hstack([done[at], ~fresh]), order, axis=1)


def _units(vectors):
    """Lengths of the rows of a matrix, and the rows divided by them."""
    import numpy as np
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    return lengths, (vectors / lengths[:, None]).astype(np.float32)


def _matrix(column, rows: int):
    """Numbers of an Arrow array of lists as a matrix of so many rows."""
    import numpy as np
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _build_shard(shard):
    """One row with all vectors of a shard, their ids and edges."""
    import pyarrow as pa
    shard = shard.combine_chunks()
    vectors = shard["embedding"].combine_chunks()
    graph = PrunedGraph(_units(_matrix(vectors, len(vectors)))[1])
    return pa.table({
        "length": shard["length"].slice(0, 1),
        "embeddings": pa.array([vectors.flatten()], pa.list_(vectors.type.value_type)),
        "edges": pa.array([graph.edges.ravel()], pa.list_(pa.int32())),
        "ids": pa.array([shard["ids"].to_pylist()], pa.list_(pa.list_(pa.int64())))})


def _search(block, neighbours: int):
    """Function from stored graphs to the best results of each query of a block (an Arrow table)
    over all graphs of a task."""
    import pyarrow.compute as pc
    by_length = {n: block.filter(pc.equal(block["length"], n)).combine_chunks()
                 for n in pc.unique(block["length"]).to_pylist()}

    def run(batches):
        from collections import defaultdict

        import pyarrow as pa
        best = defaultdict(list)
        for batch in batches:
            for row, length in enumerate(batch.column("length").to_pylist()):
                if length not in by_length:
                    continue
                ids = batch.column("ids")[row].as_py()
                vectors = _matrix(batch.column("embeddings").slice(row, 1), len(ids))
                lengths, units = _units(vectors)
                edges = batch.column("edges").slice(row, 1).flatten().to_numpy()
                graph = PrunedGraph(units, edges.reshape(-1, DEGREE))
                queries = by_length[length]
                for at in range(0, queries.num_rows, 1024):
                    part = queries.slice(at, 1024)
                    wanted = _matrix(part["embedding"].combine_chunks(), part.num_rows)
                    sizes, directions = _units(wanted)
                    found, _ = graph.search(directions)
                    for query, vector, size, rows in zip(part["query_id"].to_pylist(), wanted, sizes,
                                                         found):
                        rows = rows[rows >= 0]
                        scores = (vectors[rows] * vector).sum(axis=1) / (lengths[rows] * size)
                        near = [(-score, i) for r, score in zip(rows.tolist(), scores.tolist())
                                for i in ids[r] if i != query]
                        best[query] = sorted(best[query] + near)[:neighbours]
        out = [(query, i, -score) for query, results in best.items() for score, i in results]
        for at in range(0, len(out), 50_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out[at:at + 50_000]),
                                                (pa.int64(), pa.int64(), pa.float64()))],
                names=["query_id", "vec_id", "score"])
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """One vector per id (the smallest, if rows repeat an id), without null, zero or non-finite
    ones and without rows that have no id."""
    return (vectors.where("""vec_id is not null and embedding is not null
                and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))
                and exists(embedding, x -> x != 0)""")
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors found for each query.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. A query never finds
    its own id. Ranks start at 1 and equal scores go to the smaller id. Vectors that are null,
    zero or not finite take no part on either side, nor do vectors of another length. Of equal
    vectors only as many ids as could be returned stay in the index.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (usable(vectors).withColumn("copy", F.row_number().over(copies))
                .where(F.col("copy") <= neighbours + 1)
                .groupBy("embedding").agg(F.collect_list("vec_id").alias("ids")))
    size = F.size("embedding").alias("length")
    shards = -(-vectors.count() // SHARD_VECTORS) or 1
    dealt = distinct.select(size, F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard"),
                            "embedding", "ids")
    kind = vectors.schema["embedding"].dataType.simpleString()
    graphs = stored(dealt.groupBy("length", "shard").applyInArrow(
        _build_shard, f"length int, embeddings {kind}, edges array<int>, ids array<array<long>>"),
        "neighbour-graphs")
    asked = usable(queries).select(size, F.col("vec_id").alias("query_id"), "embedding")
    blocks = -(-(asked.agg(F.sum("length")).first()[0] or 0) // BLOCK_VALUES) or 1
    asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
                   .sort("block"), "neighbour-queries")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    results = []
    for block in range(blocks):
        search = _search(asked.where(F.col("block") == block).drop("block").toArrow(), neighbours)
        found = graphs.mapInArrow(search, "query_id long, vec_id long, score double")
        results.append(stored(
            found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"), "neighbours"))
    return reduce(DataFrame.unionByName, results)


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all others."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
