"""Recover pages from old-layout landed objects.

An old-layout object body holds a run's pages as JSON objects written back
to back, usually with no separator, sometimes ending in a cut-off
fragment.  Splitting on ``}{`` is wrong (it occurs inside texts), so a
small helper walks each body page by page with the JSON decoder and finds
where every complete object starts and stops; Spark then parses each object
with ``from_json`` against the declared page schema, decoding escapes in
the JVM.  Bodies are independent, so the work is parallel across objects.
A Python worker holds the bytes of one Arrow batch, one decoded page and a
few megabytes of results, however large the table or a body is.
"""

from __future__ import annotations

import json
import re
from codecs import utf_8_decode
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.schemas import COUNTERS, PAGE_BODY

FIRST_LOOK = 16 << 10
RESULT_BYTES = 4 << 20
_CONTENT = re.compile(rb"[^ \t\n\r]")


def page_spans(body: bytes | memoryview) -> tuple[list[tuple[int, int]], bool]:
    """Start and stop of the complete JSON objects in a UTF-8 body, and whether a fragment follows.

    Objects may be separated by white space.  Anything that does not decode
    as a complete JSON object ends the walk and marks the body truncated.
    """
    decoder = json.JSONDecoder()
    spans: list[tuple[int, int]] = []
    at, look = 0, FIRST_LOOK
    while found := _CONTENT.search(body, at):
        at = found.start()
        whole = at + look >= len(body)
        text, _ = utf_8_decode(body[at : at + look], "strict", whole)
        try:
            value, length = decoder.raw_decode(text)
        except json.JSONDecodeError:
            if whole:
                return spans, True
            look *= 2  # the page may go on behind what was decoded
            continue
        if not isinstance(value, dict):
            return spans, True
        stop = at + len(text[:length].encode())
        spans.append((at, stop))
        at, look = stop, max(FIRST_LOOK, 2 * (stop - at))
    return spans, False


def split_concatenated(body: str | None) -> tuple[list[str], bool]:
    """Texts of the complete JSON objects in a body, and whether a fragment follows."""
    content = (body or "").encode()
    spans, truncated = page_spans(content)
    return [content[start:stop].decode() for start, stop in spans], truncated


def _bodies(batch: pa.RecordBatch) -> Iterator[memoryview]:
    """The bytes of each body of a batch, not copied; null as empty."""
    for body in batch.column("body").cast(pa.binary()):
        yield memoryview(body.as_buffer() or b"")


def recovered_pages(objects: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per complete page object: object key, ``keep``, 1-based index, parsed page."""
    kept = objects.select("object_key", *keep)

    def split(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names[:-1]
            others = batch.select(names)
            rows, numbers, cut, pages, held = [], [], [], [], 0

            def found() -> pa.RecordBatch:
                columns = [pa.array(numbers, pa.int32()), pa.array(cut, pa.bool_()), pa.array(pages, pa.binary()).cast(pa.string())]
                return pa.RecordBatch.from_arrays([*others.take(pa.array(rows, pa.int64())).columns, *columns], [*names, "page_index", "truncated", "raw"])

            for row, body in enumerate(_bodies(batch)):
                spans, truncated = page_spans(body)
                for number, (start, stop) in enumerate(spans, 1):
                    rows.append(row)
                    numbers.append(number)
                    cut.append(truncated)
                    pages.append(bytes(body[start:stop]))
                    held += stop - start
                    if held > RESULT_BYTES:
                        yield found()
                        rows, numbers, cut, pages, held = [], [], [], [], 0
            if rows:
                yield found()

    schema = kept.select("*", F.lit(0).alias("page_index"), F.lit(False).alias("truncated"), F.lit("").alias("raw")).schema
    pages = objects.select("object_key", *keep, "body").mapInArrow(split, schema)
    return pages.select("object_key", *keep, "page_index", F.from_json("raw", PAGE_BODY).alias("page"), "truncated")


def cut_off_objects(objects: DataFrame) -> DataFrame:
    """Keys of the objects that end in a cut-off page."""

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pa.array([page_spans(body)[1] for body in _bodies(batch)], pa.bool_())
            yield batch.select(["object_key"]).filter(ends)

    return objects.select("object_key", "body").mapInArrow(cut, objects.select("object_key").schema)


def recovered_posts(objects: DataFrame) -> DataFrame:
    """One row per post element of every complete page object, flattened."""
    pages = recovered_pages(objects)
    p = F.col("p")
    return pages.select("object_key", "page_index", "truncated", F.explode("page.data").alias("p")).select(
        "object_key",
        "page_index",
        p["id"].alias("id"),
        p["author_id"].alias("author_id"),
        p["conversation_id"].alias("conversation_id"),
        p["created_at"].alias("created_at"),
        p["text"].alias("text"),
        *[p["public_metrics"][c].alias(c) for c in COUNTERS],
        "truncated",
    )


def page_tokens(objects: DataFrame) -> DataFrame:
    """Paging cursor and result count of every complete page object."""
    return recovered_pages(objects).select(
        "object_key",
        "page_index",
        F.col("page.meta").isNotNull().alias("has_meta"),
        F.col("page.meta.result_count").alias("result_count"),
        F.col("page.meta.next_token").alias("next_token"),
    )


def landed_rows(objects: DataFrame) -> DataFrame:
    """Recovered pages as landed page rows, with a ``truncated`` flag and the ``object_key``.

    The search term is the folder above ``extract_date=`` in the key, a page's
    token is the cursor of the page before it, and the fetch time is when the
    object was stored.
    """
    pages = recovered_pages(objects, ["extract_date", "last_modified"])
    in_order = Window.partitionBy("object_key").orderBy("page_index")
    return pages.select(
        "extract_date",
        F.regexp_extract("object_key", "([^/]+)/extract_date=", 1).alias("search_term"),
        F.lag("page.meta.next_token").over(in_order).alias("page_token"),
        F.col("last_modified").alias("fetched_at"),
        "page.data",
        "page.includes",
        "page.meta",
        "object_key",
        "truncated",
    )


JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def field_types(value, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and JSON type of every field below a decoded value, those inside arrays included."""
    if isinstance(value, dict):
        for name, inner in value.items():
            below = f"{path}.{name}" if path else name
            yield below, JSON_TYPES[type(inner)]
            yield from field_types(inner, below)
    elif isinstance(value, list):
        for inner in value:
            yield from field_types(inner, f"{path}[]")


def provider_fields(objects: DataFrame) -> DataFrame:
    """Every field that occurs in the complete pages, per landing date and JSON type as sent.

    ``n_values`` counts the values, ``n_pages`` the pages with at least one.
    No list of expected fields applies.  An absent field is not a null.
    """

    def listed(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, pages = Counter(), Counter()
            for date, body in zip(batch.column("extract_date").to_pylist(), _bodies(batch)):
                for start, stop in page_spans(body)[0]:
                    found = Counter((date, *field) for field in field_types(json.loads(bytes(body[start:stop]))))
                    values += found
                    pages.update(found.keys())
            dates, paths, types = zip(*values) if values else ((), (), ())
            columns = [pa.array(dates, pa.date32()), pa.array(paths, pa.string()), pa.array(types, pa.string())]
            columns += [pa.array([counts[key] for key in values], pa.int64()) for counts in (values, pages)]
            yield pa.RecordBatch.from_arrays(columns, ["extract_date", "path", "json_type", "n_values", "n_pages"])

    schema = "extract_date date, path string, json_type string, n_values long, n_pages long"
    found = objects.select("extract_date", "body").mapInArrow(listed, schema)
    totals = [F.sum(name).alias(name) for name in ("n_values", "n_pages")]
    return found.groupBy("extract_date", "path", "json_type").agg(*totals)
