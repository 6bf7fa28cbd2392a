"""Near copies among embeddings: all pairs above a cosine, by cover trees.

A cover tree groups vectors in nested levels whose radii halve.  Two nodes are
compared by the distance of their centers: if it exceeds their covering radii
plus the threshold distance, no pair below them is close, and if it falls below
the threshold even with the radii added, all pairs are.  Only the rest descends.

Spark deals the work.  The top level is a cover of a sample; each vector joins
its nearest center, and large cells are split into blocks of bounded size.  The
task of a block plants its own tree once.  Then two blocks meet in a task unless
the radii of their cells rule it out.  A task hands on link counts and a
spanning forest of its links, never the pairs.

Where vectors lie at random in many dimensions, radii rule little out and each
vector is a node of its own; the comparison of centers, a matrix product, then
covers all pairs of vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import stored
from lakestrata.llm.near_copies import roots_of
from lakestrata.operators.graph import component_labels

SAMPLE = 4_096  # vectors that the top level is chosen from
BLOCK_ROWS = 16_384
TOP_RADIUS = 0.5  # of the trees in blocks
SMALLEST_RADIUS = 0.03
LEAF = 16  # a node of at most so many vectors has no finer nodes
AT_ONCE = 1 << 22  # pairs in memory
SLACK = 1e-6  # distances are computed a little wrong
ROUGH = 1e-4  # and cosines in single precision more so


def numbers_of(column: pa.Array) -> np.ndarray:
    """All numbers of a column of vectors, one vector after the other; null becomes NaN."""
    return column.flatten().to_numpy(zero_copy_only=False)


def unit_rows(numbers: np.ndarray, size: int) -> np.ndarray:
    """Vectors of ``size`` numbers as rows of length 1, in double precision."""
    flat = numbers.astype(np.float64).reshape(-1, size)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt(np.einsum("ij,ij->i", flat, flat))[:, None]


def usable(column: pa.Array) -> np.ndarray:
    """Which vectors hold numbers only, and one that is not zero."""
    sizes = np.asarray(column.value_lengths().fill_null(0))
    found = np.zeros(len(column), bool)
    filled = np.flatnonzero(sizes)
    if len(filled):
        flat = numbers_of(column).astype(np.float64)
        starts = (np.cumsum(sizes) - sizes)[filled]
        largest = np.maximum.reduceat(np.abs(flat), starts)  # NaN if there is one
        found[filled] = np.isfinite(largest) & (largest > 0)
    return found


def distances(cosines: np.ndarray) -> np.ndarray:
    """Straight-line distances of unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def cosine_within(distance: np.ndarray) -> np.ndarray:
    """The least cosine of unit vectors at most ``distance`` apart."""
    return 1 - np.minimum(distance, 2) ** 2 / 2


def farthest_first(vectors: np.ndarray, n: int) -> np.ndarray:
    """``n`` centers, each the vector farthest from those before: nested covers of shrinking radius."""
    nearest, centers = np.full(len(vectors), -2.0), [0]
    while len(centers) < min(n, len(vectors)):
        np.maximum(nearest, vectors @ vectors[centers[-1]], out=nearest)
        centers.append(int(nearest.argmin()))
    return vectors[centers]


def cover(vectors: np.ndarray, radius: float) -> np.ndarray:
    """For each vector (single precision) the position of a center within ``radius``, itself if it is one."""
    least = cosine_within(radius)
    centers = np.empty(len(vectors), np.int64)
    known, n = np.empty_like(vectors), 0
    owner = np.arange(len(vectors))
    for start in range(0, len(vectors), 512):
        part = vectors[start : start + 512]
        open_ = np.ones(len(part), bool)
        if n:
            near = part @ known[:n].T
            open_ = near.max(axis=1) < least
            owner[start + np.flatnonzero(~open_)] = centers[near[~open_].argmax(axis=1)]
        left = np.flatnonzero(open_)
        near = np.triu(part[left] @ part[left].T >= least, 1)
        free = np.ones(len(left), bool)
        for i in np.flatnonzero(near.any(axis=1)).tolist():
            if free[i]:
                taken = near[i] & free
                owner[start + left[taken]] = start + left[i]
                free[taken] = False
        new = start + left[free]
        known[n : n + len(new)] = vectors[new]
        centers[n : n + len(new)] = new
        n += len(new)
    return owner


class Tree:
    """A cover tree over the rows of ``vectors``, in an order that keeps the vectors of a node together.

    Of each node: position of its center, covering radius, its first vector and
    the one after its last, and the same for its finer nodes (none in a leaf).
    The first ``tops`` nodes are the coarsest.
    """

    FIELDS = ("center", "first", "last", "finer_first", "finer_last")

    def __init__(self, vectors: np.ndarray, numbers: np.ndarray, radius: np.ndarray):
        self.vectors, self.radius = vectors, radius
        self.center, self.first, self.last, self.finer_first, self.finer_last = numbers
        self.size = self.last - self.first

    @classmethod
    def plant(cls, vectors: np.ndarray) -> tuple[Tree, np.ndarray]:
        """The tree of unit vectors, and the order that it puts them in."""
        single = vectors.astype(np.float32)
        order, nodes, radii = np.arange(len(vectors)), [], []

        def divide(first: int, last: int, radius: float) -> bool:
            members = order[first:last]
            owner = members[cover(single[members], radius)]
            found = np.unique(owner)
            if first + 1 < last and nodes and 4 * len(found) > last - first:
                return False  # finer nodes would hardly be fewer than the vectors
            if nodes and len(found) == 1:
                return radius > SMALLEST_RADIUS and divide(first, last, radius / 2)
            sort = np.lexsort((members != owner, owner))
            members, owner = members[sort], owner[sort]
            order[first:last] = members
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            ends = np.append(starts[1:], len(owner))
            far = distances(np.einsum("ij,ij->i", vectors[members], vectors[owner]))
            far[starts] = 0
            for start, end, reach in zip(starts.tolist(), ends.tolist(), np.maximum.reduceat(far, starts).tolist()):
                nodes.append([first + start, first + start, first + end, 0, 0])
                radii.append((reach + SLACK if end - start > 1 else 0.0, radius))
            return True

        divide(0, len(vectors), TOP_RADIUS)
        tops, at = len(nodes), 0
        while at < len(nodes):
            _, first, last, _, _ = nodes[at]
            before, radius = len(nodes), radii[at][1] / 2
            if last - first > LEAF and radius > SMALLEST_RADIUS and divide(first, last, radius):
                nodes[at][3:] = before, len(nodes)
                # Members were put in a new order: the one now at the center's place is the center.
                center = order[nodes[at][0]]
                radii[at] = (cls._reach(vectors, order[first:last], center), radii[at][1])
            at += 1
        tree = cls(vectors[order], np.array(nodes, np.int64).T, np.array([reach for reach, _ in radii]))
        tree.tops = tops
        return tree, order

    @staticmethod
    def _reach(vectors: np.ndarray, members: np.ndarray, center: int) -> float:
        return float(distances(vectors[members] @ vectors[center]).max()) + SLACK


class Links:
    """Links found between the vectors of two trees: how many each has, and edges that connect them."""

    def __init__(self, left: int, right: int, same: bool):
        self.n, self.offset, self.same = left if same else left + right, 0 if same else left, same
        self.change = np.zeros(self.n + 1, np.int64)
        self.joined = np.zeros(self.n + 1, np.int64)
        self.edges: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def edge(self, left: np.ndarray, right: np.ndarray) -> None:
        """Connect vectors of the left tree with those of the right."""
        self.edges.append((left, right))
        self.waiting += len(left)
        if self.waiting > AT_ONCE:
            self.roots()

    def whole(self, a: Tree, p: np.ndarray, b: Tree, q: np.ndarray) -> None:
        """All vectors of the nodes ``p`` link with all of ``q``."""
        sides = [(a, p, 0, b.size[q])] + ([] if self.same else [(b, q, self.offset, a.size[p])])
        for tree, nodes, offset, more in sides:
            np.add.at(self.change, offset + tree.first[nodes], more)
            np.add.at(self.change, offset + tree.last[nodes], -more)
        for tree, nodes, offset in ((a, p, 0), (b, q, self.offset)):
            np.add.at(self.joined, offset + tree.first[nodes] + 1, 1)
            np.add.at(self.joined, offset + tree.last[nodes], -1)
        self.edge(a.first[p], self.offset + b.first[q])

    def pairs(self, left: np.ndarray, right: np.ndarray) -> None:
        """Single pairs of vectors."""
        for places in (left,) if self.same else (left, self.offset + right):
            counts = np.bincount(places, minlength=self.n)
            self.change += np.diff(counts, prepend=0, append=0)
        self.edge(left, self.offset + right)

    def block(self, left: int, right: int, close: np.ndarray) -> None:
        """A matrix of links between consecutive vectors from ``left`` and from ``right`` on."""
        for place, counts in ((left, close.sum(axis=1)),) + (() if self.same else ((self.offset + right, close.sum(axis=0)),)):
            self.change[place : place + len(counts) + 1] += np.diff(counts, prepend=0, append=0)
        rows, columns = close.any(axis=1), np.ones(close.shape[1], bool)
        while rows.any():  # a tree of links from each row not reached yet
            root = int(rows.argmax())
            new = np.array([root])
            rows[root] = False
            while len(new):
                reached = np.flatnonzero(close[new].any(axis=0) & columns)
                columns[reached] = False
                self.edge(np.full(len(reached), left + root), self.offset + right + reached)
                new = np.flatnonzero(close[:, reached].any(axis=1) & rows)
                rows[new] = False
                self.edge(np.full(len(new), left + root), left + new)

    def roots(self) -> np.ndarray:
        """The smallest position that each vector's links reach."""
        self.edges.append((np.zeros(0, np.int64),) * 2)
        left, right = map(np.concatenate, zip(*self.edges))
        found = roots_of(self.n, left, right)
        moved = np.flatnonzero(found != np.arange(self.n))
        self.edges, self.waiting = [(moved, found[moved])], 0
        return found

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of links and root of each vector."""
        joined = np.flatnonzero(np.cumsum(self.joined)[:-1])
        self.edges.append((joined, joined - 1))
        counts = np.cumsum(self.change)[:-1]
        return counts - self.same, self.roots()  # a vector met itself


def spread(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers from each first on, as many as its size, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - ends + sizes, sizes)


def products(a_first: np.ndarray, a_size: np.ndarray, b_first: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of each range of the left with its range of the right."""
    left = spread(a_first, a_size)
    each = np.repeat(b_size, a_size)
    return np.repeat(left, each), spread(np.repeat(b_first, a_size), each)


def traverse(a: Tree, b: Tree, cosine: float, links: Links) -> None:
    """Find all pairs of vectors of two trees with at least this cosine."""
    reach = math.sqrt(2 - 2 * cosine)
    for p, q in top_pairs(a, b, reach):
        for at in range(0, len(p), AT_ONCE // 64):
            descend(a, b, p[at : at + AT_ONCE // 64], q[at : at + AT_ONCE // 64], cosine, reach, links)


def top_pairs(a: Tree, b: Tree, reach: float):
    """Pairs of coarsest nodes that may hold a close pair, by one matrix product for many nodes."""
    left, right = (tree.vectors[tree.center[: tree.tops]].astype(np.float32) for tree in (a, b))
    for wide in (False, True):  # nodes of one vector, then the others
        own = np.flatnonzero((b.radius[: b.tops] > 0) == wide)
        if not len(own):
            continue
        centers = right[own].T
        least = cosine_within(reach + a.radius[: a.tops] + b.radius[own].max()).astype(np.float32) - np.float32(ROUGH)
        step = max(1, AT_ONCE // len(own))
        for start in range(0, a.tops, step):
            near = left[start : start + step] @ centers >= least[start : start + step, None]
            p, q = np.divmod(np.flatnonzero(near), len(own))
            yield start + p, own[q]


def descend(a: Tree, b: Tree, p: np.ndarray, q: np.ndarray, cosine: float, reach: float, links: Links) -> None:
    """Decide pairs of nodes by their radii, and go on to finer nodes or to vectors where these leave it open."""
    waiting = [(p, q)]
    while waiting:
        p, q = waiting.pop()
        exact = np.einsum("ij,ij->i", a.vectors[a.center[p]], b.vectors[b.center[q]])
        both = a.radius[p] + b.radius[q]
        single = both == 0
        hit = single & (exact >= cosine)
        links.pairs(a.first[p[hit]], b.first[q[hit]])
        apart = distances(exact)
        whole = ~single & (apart + both < reach - SLACK)
        links.whole(a, p[whole], b, q[whole])
        open_ = ~single & ~whole & (apart - both <= reach + SLACK)
        p, q = p[open_], q[open_]
        work = a.size[p] * b.size[q]
        small = work <= 4_096
        for chosen in np.array_split(np.flatnonzero(small), 1 + int(work[small].sum()) * 64 // AT_ONCE):
            left, right = products(a.first[p[chosen]], a.size[p[chosen]], b.first[q[chosen]], b.size[q[chosen]])
            close = np.einsum("ij,ij->i", a.vectors[left], b.vectors[right]) >= cosine
            links.pairs(left[close], right[close])
        for i, j in zip(p[~small].tolist(), q[~small].tolist()):
            finer = [(tree.finer_first[k], tree.finer_last[k]) if tree.finer_last[k] else (k, k + 1) for tree, k in ((a, i), (b, j))]
            n_finer = math.prod(int(last - first) for first, last in finer)
            if n_finer > 1 and 16 * n_finer <= a.size[i] * b.size[j]:
                left, right = (np.arange(first, last) for first, last in finer)
                for some in np.array_split(left, 1 + n_finer * 64 // AT_ONCE):
                    waiting.append((np.repeat(some, len(right)), np.tile(right, len(some))))
            else:
                others = b.vectors[b.first[j] : b.last[j]]
                step = max(1, AT_ONCE // len(others))
                for start in range(int(a.first[i]), int(a.last[i]), step):
                    rows = a.vectors[start : min(start + step, int(a.last[i]))]
                    links.block(start, int(b.first[j]), rows @ others.T >= cosine)


def _assigned(rows: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add each vector's cell and its distance from the center.

    Vectors of other lengths than the centers have a cell for each length,
    below 0; vectors that link with nothing have none.
    """
    size, names = centers.shape[1], [*rows.columns, "cell", "far"]

    def nearest(batches):
        for batch in batches:
            column = batch.column("vector")
            fit = usable(column)
            sizes = np.asarray(column.value_lengths().fill_null(0))
            cells, far = np.where(fit, -sizes, 0).astype(np.int64), np.full(len(fit), 2.0)
            own = np.flatnonzero(fit & (sizes == size))
            if len(own):
                near = unit_rows(numbers_of(column.take(pa.array(own))), size) @ centers.T
                cells[own] = near.argmax(axis=1) + 1
                far[own] = distances(near.max(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, mask=~fit), pa.array(far)], names)

    schema = rows.select("*", F.lit(None).cast("long").alias("cell"), F.lit(None).cast("double").alias("far")).schema
    return rows.mapInArrow(nearest, schema)


def _top_level(rows: DataFrame, n: int) -> np.ndarray:
    """``n`` centers from a sample of the vectors, all of the length that most of the sample has."""
    fit = rows.where("size(vector) > 0").orderBy(F.xxhash64("vector")).select("vector").limit(SAMPLE).toArrow()
    column = fit.column("vector").combine_chunks() if fit.num_rows else pa.array([], pa.list_(pa.float64()))
    column = column.filter(pa.array(usable(column)))
    if not len(column):
        return np.ones((1, 1))
    sizes = np.asarray(column.value_lengths())
    size = int(np.bincount(sizes).argmax())
    return farthest_first(unit_rows(numbers_of(column.filter(pa.array(sizes == size))), size), n)


def _meetings(cells: list, centers: np.ndarray, reach: float, block_rows: int) -> tuple[dict[int, tuple[int, int]], pa.Table]:
    """Each cell's first block and number of blocks, and for each block those that it must meet."""
    blocks, owner = {}, []
    for cell, n, _ in cells:
        parts = -(-n // block_rows)
        blocks[cell] = len(owner), parts
        owner += [len(blocks) - 1] * parts
    names = np.array([cell for cell, _, _ in cells], np.int64)
    radius = np.array([far for _, _, far in cells])
    own = np.maximum(names, 1) - 1
    apart = distances(centers[own] @ centers[own].T)
    meet = (apart <= radius[:, None] + radius[None, :] + reach + SLACK) & (names > 0)[:, None] & (names > 0)[None, :]
    np.fill_diagonal(meet, True)
    owner = np.array(owner, np.int64)
    partners = [np.flatnonzero(meet[cell][owner]).astype(np.int32) for cell in owner]
    return blocks, pa.table({"block": pa.array(np.arange(len(owner), dtype=np.int32)), "partners": pa.array(partners, pa.list_(pa.int32()))})


def vector_links(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Id, ``n_links`` and ``component_id`` of every row.

    ``n_links`` counts the other rows whose vector has at least this cosine
    with the row's own, ``component_id`` is the smallest id that links reach,
    the own one included.  Vectors link only with others of the same length;
    those that are null, empty or zero, or hold null or a number that is not
    finite, with nothing.  Rows that repeat an id count as rows of their own.
    Rows without an id are linked, but name a component only if it has no other
    rows (its id is then null).
    """
    spark = vectors.sparkSession
    kind = "double" if vectors.schema[vector_col].dataType.simpleString() == "array<double>" else "float"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(f"array<{kind}>").alias("vector"))
    centers = _top_level(rows, -(-rows.count() // block_rows))
    # Row numbers are stored, so that they stay the same in all later steps.
    rows = stored(_assigned(rows.withColumn("row", F.monotonically_increasing_id()), centers), "vectors")
    fit = rows.where("cell IS NOT NULL")
    cells = fit.groupBy("cell").agg(F.count("*"), F.max("far")).collect()  # a row a center
    if not cells:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    blocks, partners = _meetings(cells, centers, math.sqrt(2 - 2 * cosine), block_rows)
    firsts = F.create_map(*[F.lit(x) for cell, (first, _) in blocks.items() for x in (cell, first)])
    parts = F.create_map(*[F.lit(x) for cell, (_, n) in blocks.items() for x in (cell, n)])
    block = (firsts[F.col("cell")] + F.pmod(F.xxhash64("row"), parts[F.col("cell")])).cast("int")

    single_or_double = np.float64 if kind == "double" else np.float32

    def planted(table: pa.Table) -> pa.Table:
        column = table.column("vector").combine_chunks()
        size, numbers = len(column[0]), numbers_of(column)
        tree, order = Tree.plant(unit_rows(numbers, size))
        return pa.table(
            {
                "block": table.column("block").slice(0, 1),
                "tops": pa.array([tree.tops], pa.int32()),
                "rows": [table.column("row").to_numpy()[order].tobytes()],
                "vectors": [numbers.reshape(-1, size)[order].tobytes()],
                "numbers": [np.array([getattr(tree, name) for name in Tree.FIELDS]).tobytes()],
                "radius": [tree.radius.tobytes()],
            }
        )

    schema = "block int, tops int, rows binary, vectors binary, numbers binary, radius binary"
    trees = stored(fit.select(block.alias("block"), "row", "vector").groupBy("block").applyInArrow(planted, schema), "trees")

    def met(table: pa.Table) -> pa.Table:
        found = []
        for tree in table.sort_by("block").to_pylist():
            numbers, given = np.frombuffer(tree["rows"], np.int64), np.frombuffer(tree["vectors"], single_or_double)
            grown = Tree(
                unit_rows(given, len(given) // len(numbers)),
                np.frombuffer(tree["numbers"], np.int64).reshape(len(Tree.FIELDS), -1),
                np.frombuffer(tree["radius"]),
            )
            grown.tops = tree["tops"]
            found.append((numbers, grown))
        (left, a), (right, b) = found[0], found[-1]
        same = len(found) == 1
        links = Links(len(left), len(right), same)
        traverse(a, b, cosine, links)
        counts, roots = links.result()
        numbers = left if same else np.concatenate((left, right))
        linked = np.flatnonzero(counts)
        return pa.table({"row": numbers[linked], "n": counts[linked], "root": numbers[roots[linked]]})

    dealt = trees.join(F.broadcast(spark.createDataFrame(partners)), "block").withColumn("partner", F.explode("partners"))
    pair = [F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")]
    met_pairs = dealt.select(*pair, *trees.columns).groupBy("low", "high").applyInArrow(met, "row long, n long, root long")
    found = stored(met_pairs, "links")

    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    labels = component_labels(found.select(F.col("row").alias("u"), F.col("root").alias("v"))).withColumnRenamed("node", "row")
    members = rows.select("row", "id").join(counts, "row", "left").join(labels, "row", "left")
    members = stored(members.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component")), "members")
    linked = members.where("n_links > 0")
    # Dealt out anew, so that a very large component can be split over tasks.
    least = linked.groupBy("component").agg(F.min("id").alias("least")).repartition(F.rand(7))
    named = linked.join(least, "component").select("id", "n_links", F.col("least").alias("component_id"))
    alone = members.where("n_links = 0").select("id", "n_links", F.col("id").alias("component_id"))
    return named.unionByName(alone).withColumnRenamed("id", id_col)


def drop_near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """The rows with the smallest id of each group of linked vectors, with all columns of ``vectors``.

    Rows without an id are kept.
    """
    groups = vector_links(vectors, id_col, vector_col, cosine)
    others = groups.where(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias("_other_id")).distinct()
    return vectors.join(others, vectors[id_col] == others["_other_id"], "left_anti")
