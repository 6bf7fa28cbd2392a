"""Follow page cursor chains of search runs by list ranking.

A run is all pages landed for one (search_term, extract_date).  Its chain
starts at the first page (null ``page_token``) of the latest fetch and
moves to the page whose ``page_token`` equals the current page's
``meta.next_token``.  Walking a chain page by page would take as many
joins as the longest chain, and grouping a run into one task would put a
whole hot run on one executor.

Instead the pages are sorted by run and fetch time over many tasks.  Each task
strings its pages into segments, which is nearly the order they were fetched
in, so there are few.  Only the segments are then ranked across tasks by
pointer doubling, and the pages take their place from their segment.  Pages
move twice, however long the chains are; the rounds handle segments alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.session import checkpoint

RUN = ["search_term", "extract_date"]


def _version():
    """What tells the rows of one page apart, the deciding field first."""
    return F.struct(
        "fetched_at",
        F.col("meta.next_token").alias("next_token"),
        F.col("meta.result_count").alias("result_count"),
        F.col("meta").isNotNull().alias("has_meta"),
    )


def chain_nodes(pages: DataFrame) -> DataFrame:
    """One node per (run, page_token), the start page per run, with cursor attributes.

    Exact copies of a page count once.  Among first pages (null token) the
    one with the greatest ``fetched_at`` starts the chain; when several
    distinct rows share a token, the latest fetched one is used.  Columns:
    run keys, ``tok``, ``fetched_at``, ``next_token``, ``result_count`` and
    ``has_meta``.  The posts of the pages are not read.
    """
    rows = pages.select(*RUN, F.col("page_token").alias("tok"), _version().alias("v"))
    return rows.groupBy(*RUN, "tok").agg(F.max("v").alias("v")).select(*RUN, "tok", "v.*")


def posts_on_pages(pages: DataFrame, chain: DataFrame, field: str = "id") -> DataFrame:
    """One field of the posts on the pages of a replayed chain: run keys, ``page_no`` and the field.

    Rows of ``pages`` that differ only in their posts count as one page, and
    the greatest list of values stands for it.
    """
    rows = pages.select(*RUN, "page_token", _version().alias("v"), F.col(f"data.{field}").alias("ids"))
    taken = chain.select(*RUN, "page_token", "page_no", F.struct("fetched_at", "next_token", "result_count", "has_meta").alias("v"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in [*RUN, "page_token", "v"]]
    met = rows.alias("r").join(taken.alias("t"), same).groupBy(*[f"t.{c}" for c in RUN], "t.page_no").agg(F.max("r.ids").alias("ids"))
    return met.select(*RUN, "page_no", F.explode("ids").alias(field))


def string_together(tokens: list, following: list) -> tuple[list[int], list[int]]:
    """Number of the segment of each page, and its place in it from 0.

    ``following`` holds the token of each page's next page.  A segment begins
    at a page that no other leads to; what then remains are circles.
    """
    at = {token: i for i, token in enumerate(tokens)}
    after = [None if token is None else at.get(token) for token in following]
    led_to = set(after)
    segment, place = [-1] * len(tokens), [0] * len(tokens)
    n = 0
    for first in [i for i in range(len(tokens)) if i not in led_to] + list(range(len(tokens))):
        i, steps = first, 0
        while i is not None and segment[i] < 0:
            segment[i], place[i] = n, steps
            i, steps = after[i], steps + 1
        n += steps > 0
    return segment, place


def _with_segments(nodes: DataFrame) -> DataFrame:
    """Add ``segment`` (unique within the frame) and ``place`` to each page."""
    order = [*RUN, "fetched_at", "tok"]
    names = [*nodes.columns, "segment", "place"]
    run_of = lambda row: (row["search_term"], row["extract_date"])

    def strung(batches) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        held: list[dict] = []

        def finished(rows: list[dict]) -> pa.RecordBatch:
            nonlocal first
            segments, places = string_together([row["tok"] for row in rows], [row["next_token"] for row in rows])
            for row, segment, place in zip(rows, segments, places):
                row |= {"segment": first + segment, "place": place}
            first += max(segments) + 1
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            schema = pa.schema([*batch.schema, ("segment", pa.int64()), ("place", pa.int64())])
            for run, rows in groupby(batch.to_pylist(), run_of):
                if held and run_of(held[0]) != run:
                    yield finished(held)
                    held = []
                held += rows
        if held:
            yield finished(held)

    dealt = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    wanted = nodes.select("*", F.lit(0).cast("long").alias("segment"), F.lit(0).cast("long").alias("place"))
    return checkpoint(dealt.mapInArrow(strung, wanted.schema).select(*names))


def replay_chain(spark: SparkSession, pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Pages reached along each run's cursor chain, with 1-based ``page_no``.

    Stops at a missing meta or cursor, a cursor that matches no page, a page
    already taken (a cycle), or after ``max_pages`` pages.  Returns the node
    columns of :func:`chain_nodes` plus ``page_no`` and ``is_last``.
    """
    nodes = _with_segments(chain_nodes(pages))
    # Where each segment leads: the segment and place of the page after its last one.
    ends = nodes.groupBy(*RUN, "segment").agg(F.count("*").alias("size"), F.max_by("next_token", "place").alias("tok"))
    targets = nodes.where("tok IS NOT NULL").select(*RUN, "tok", F.col("segment").alias("to"), F.col("place").alias("entry"))
    # ``ahead`` is how many pages further the first page of the next segment would lie.
    exits = ends.join(targets, [*RUN, "tok"]).select("segment", "to", "entry", (F.col("size") - F.col("entry")).alias("ahead"))
    jumps = [checkpoint(exits)]
    most = nodes.select(*RUN, "segment").distinct().groupBy(*RUN).count().agg(F.max("count")).first()[0] or 0
    # A chain enters each segment once, and perhaps one a second time, before it repeats a page.
    steps = most + 1 if max_pages is None else min(most + 1, max_pages)
    while 2 ** len(jumps) < steps and not jumps[-1].isEmpty():
        a, b = jumps[-1].alias("a"), jumps[-1].alias("b")
        doubled = a.join(b, F.col("a.to") == F.col("b.segment"))
        jumps.append(checkpoint(doubled.select("a.segment", "b.to", "b.entry", (F.col("a.ahead") + F.col("b.ahead")).alias("ahead"))))

    # Entered segments with the position that their first page would have.
    entered = nodes.where("tok IS NULL").select("segment", F.col("place").alias("entry"), F.lit(1).cast("long").alias("pos"))
    for jump in jumps:
        further = entered.alias("e").join(jump.alias("j"), "segment", "left")
        here = F.struct("segment", F.col("e.entry").alias("entry"), "pos")
        next_ = F.struct(F.col("to").alias("segment"), F.col("j.entry").alias("entry"), (F.col("pos") + F.col("ahead")).alias("pos"))
        both = F.filter(F.array(here, F.when(F.col("to").isNotNull(), next_)), lambda x: x.isNotNull())
        entered = further.select(F.inline(both))

    # Dealt out anew, so that the pages of a long segment can be split over tasks.
    reached = nodes.join(entered.repartition(F.rand(7)), "segment").where("place >= entry")
    reached = reached.withColumn("pos", F.col("pos") + F.col("place"))
    if max_pages is not None:
        reached = reached.where(F.col("pos") <= max_pages)
    # Computed once here; the steps below read it three times.
    reached = checkpoint(reached.select(*RUN, "tok", "pos", "next_token", "has_meta", "result_count", "fetched_at"))

    # A page reached twice means a cycle: keep positions before the first repeat.
    kept = reached.join(_first_repeat(reached), RUN, "left").where("cut IS NULL OR pos < cut")
    last = kept.groupBy(*RUN).agg(F.max("pos").alias("last_pos"))
    return kept.join(last, RUN).select(
        *RUN,
        F.col("tok").alias("page_token"),
        F.col("pos").cast("int").alias("page_no"),
        "next_token",
        "has_meta",
        "result_count",
        "fetched_at",
        (F.col("pos") == F.col("last_pos")).alias("is_last"),
    )


def _first_repeat(reached: DataFrame) -> DataFrame:
    """Per run, the smallest position at which an already taken page recurs."""
    firsts = reached.groupBy(*RUN, "tok").agg(F.min("pos").alias("first_pos"))
    # Only the start page has a null token and nothing points back to it,
    # so a plain equi-join on the token is enough.
    again = reached.join(firsts, RUN + ["tok"]).where(F.col("pos") > F.col("first_pos"))
    return again.groupBy(*RUN).agg(F.min("pos").alias("cut"))
