"""Table management through the session catalog, each report a function of (spark, tables_dir).

Layer tables live in the ``bronze``, ``silver`` and ``gold`` schemas of the
current catalog, or as path tables.  Reports that need layer tables set
them up, run their command, and then drop whatever they created in the
same run, so the session catalog is left as it was found.  Command
results (``SHOW``, ``DESCRIBE``) are computed when the command runs, so
they stay valid after the clean-up.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakestrata import sinks
from lakestrata.plans import feed_reports
from lakestrata.plans import posts as pipeline
from lakestrata.schemas import LANDED_PAGE, SILVER_POSTS
from lakestrata.session import checkpoint, read_table, scratch_path, table_path

# Comments stored on the three layer schemas.
LAYER_COMMENTS = {
    "bronze": "raw landed data",
    "silver": "flattened tables",
    "gold": "aggregates",
}

SILVER_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SILVER_POSTS.fields)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _existing_schemas(spark: SparkSession) -> set[str]:
    return {row[0].lower() for row in spark.sql("SHOW SCHEMAS").collect()}


def create_layer_schemas(
    spark: SparkSession, comments: dict[str, str] = LAYER_COMMENTS, location: str | None = None
) -> list[str]:
    """Create the layer schemas that are absent, with their comments.

    Each new schema gets its own folder below ``location`` (by default a new
    folder below the work root), so its managed tables never land in a
    folder left over from an earlier session.  Returns the schemas this call
    created; existing ones are left unchanged, so a second run changes
    nothing.
    """
    before = _existing_schemas(spark)
    created = []
    for name, comment in comments.items():
        if name.lower() in before:
            continue
        root = location or scratch_path(spark, "schemas")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote(name)} COMMENT '{_sql_text(comment)}' "
            f"LOCATION '{_sql_text(root.rstrip('/') + '/' + name + '.db')}'"
        )
        created.append(name)
    return created


def drop_schemas(spark: SparkSession, names, cascade: bool = False) -> None:
    """Drop schemas; a non-empty schema needs ``cascade``, which drops its tables."""
    for name in names:
        spark.sql(f"DROP SCHEMA IF EXISTS {_quote(name)}{' CASCADE' if cascade else ''}")


def schema_comment(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE SCHEMA EXTENDED {_quote(name)}").collect()
    for row in rows:
        if row[0].strip().lower() == "comment":
            return row[1]
    return None


@contextlib.contextmanager
def layer_catalog(spark: SparkSession):
    """Layer schemas for the duration of a block; those created here are dropped after."""
    created = create_layer_schemas(spark)
    try:
        yield created
    finally:
        drop_schemas(spark, created, cascade=True)


def _silver_posts_frame(spark: SparkSession, tables_dir: str, process_date: str = feed_reports.RUN_DATE):
    posts, _ = pipeline.silver_tables(feed_reports.feed_pages(spark, tables_dir), process_date)
    return posts


def _stored_silver(spark: SparkSession, tables_dir: str, process_date: str = feed_reports.RUN_DATE) -> str:
    """Silver posts stored as Parquet at a new location; returns the location."""
    location = scratch_path(spark, "silver-posts")
    sinks.overwrite(_silver_posts_frame(spark, tables_dir, process_date), location, "parquet")
    return location


def declare_feed_pages(spark: SparkSession, tables_dir: str) -> None:
    """Declare ``bronze.feed_pages`` over the stored pages, without copying them."""
    location = _sql_text(table_path(tables_dir, "feed_pages"))
    spark.sql(f"CREATE TABLE `bronze`.`feed_pages` USING parquet LOCATION '{location}'")


# -- listing ------------------------------------------------------------------


def show_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogs registered in the session, with the pages saved as ``bronze.feed_pages``."""
    with layer_catalog(spark) as created:
        if "bronze" in created:
            declare_feed_pages(spark, tables_dir)
        listing = spark.createDataFrame(spark.sql("SHOW CATALOGS").collect(), "catalog string")
    return listing


def show_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schemas of the current catalog, with the layer schemas present."""
    with layer_catalog(spark) as created:
        if "bronze" in created:
            declare_feed_pages(spark, tables_dir)
        listing = spark.createDataFrame(spark.sql("SHOW SCHEMAS").collect(), "namespace string")
    return listing


def show_tables(spark: SparkSession, tables_dir: str, schema: str = "silver") -> DataFrame:
    """Tables of a layer schema (built by the silver job) plus temporary views."""
    with layer_catalog(spark) as created:
        if schema in created:
            pages = feed_reports.feed_pages(spark, tables_dir)
            posts, users = pipeline.silver_tables(pages, feed_reports.RUN_DATE)
            posts.write.saveAsTable(f"{schema}.posts")
            users.write.saveAsTable(f"{schema}.users")
        had_preview = spark.catalog.tableExists("preview")
        if not had_preview:
            spark.range(1).createOrReplaceTempView("preview")
        try:
            rows = spark.sql(f"SHOW TABLES IN {_quote(schema)}").collect()
        finally:
            if not had_preview:
                spark.catalog.dropTempView("preview")
    return spark.createDataFrame(
        [tuple(r) for r in rows], "namespace string, tableName string, isTemporary boolean"
    )


def inspect_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per field path of the landed pages' schema, containers included."""
    schema = read_table(spark, tables_dir, "feed_pages").schema
    rows = list(_field_paths(schema, "", 0))
    return spark.createDataFrame(rows, "path string, data_type string, depth int, nullable boolean")


def _field_paths(struct: StructType, prefix: str, depth: int):
    for field in struct.fields:
        path = f"{prefix}{field.name}"
        yield path, field.dataType.simpleString(), depth, field.nullable
        yield from _nested_paths(field.dataType, path, depth)


def _nested_paths(dtype, path: str, depth: int):
    if isinstance(dtype, StructType):
        yield from _field_paths(dtype, f"{path}.", depth + 1)
    elif isinstance(dtype, ArrayType):
        inner = dtype.elementType
        if isinstance(inner, StructType):
            yield from _field_paths(inner, f"{path}[].", depth + 1)
        elif isinstance(inner, ArrayType):
            yield from _nested_paths(inner, f"{path}[]", depth)


def landed_json_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths of landed JSON pages as inferred, next to the declared schema.

    Pages are landed as JSON lines under ``extract_date`` and read back with
    schema inference (one extra pass, as a first read of unknown provider
    data would do).  One row per path found in either schema: the inferred
    and declared type strings (null where absent) and whether they agree.
    JSON inference leaves times as text, so ``fetched_at`` shows up as a
    string; new provider fields show up with no declared type.
    """
    bronze = scratch_path(spark, "bronze-infer")
    pipeline.land_pages(feed_reports.feed_pages(spark, tables_dir), bronze)
    inferred = {p: t for p, t, _, _ in _field_paths(spark.read.json(bronze).schema, "", 0)}
    declared = {p: t for p, t, _, _ in _field_paths(LANDED_PAGE, "", 0)}
    rows = [
        (path, inferred.get(path), declared.get(path), inferred.get(path) == declared.get(path))
        for path in sorted(set(inferred) | set(declared))
    ]
    return spark.createDataFrame(
        rows, "path string, inferred_type string, declared_type string, matches boolean"
    )


def layer_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the layer schemas with comments and report them; drop them again, pages included.

    With the landed pages declared in ``bronze``, a plain drop of that schema
    fails; the final drop asks for its tables to go too.
    """
    with layer_catalog(spark) as created:
        rows = [(name, schema_comment(spark, name)) for name in LAYER_COMMENTS]
        if "bronze" in created:
            declare_feed_pages(spark, tables_dir)
            try:
                drop_schemas(spark, ["bronze"])
            except AnalysisException as error:
                if "SCHEMA_NOT_EMPTY" not in str(error):
                    raise
            else:
                raise RuntimeError("a schema that holds tables was dropped without cascade")
    return spark.createDataFrame(rows, "namespace string, comment string")


def set_schema_comment(spark: SparkSession, name: str, comment: str) -> None:
    """Change the comment of an existing schema; fails for one that does not exist."""
    spark.sql(f"COMMENT ON SCHEMA {_quote(name)} IS '{_sql_text(comment)}'")


def change_schema_comment(
    spark: SparkSession, tables_dir: str, schema: str = "bronze", comment: str = "the feed's \"raw\" pages, città \\ day"
) -> DataFrame:
    """Change a layer schema's comment; report both comments and the rows its page table still has.

    A schema or page table that existed before is left as it was found.
    """
    with layer_catalog(spark) as created:
        declared = not spark.catalog.tableExists("bronze.feed_pages")
        if declared:
            declare_feed_pages(spark, tables_dir)
        old = schema_comment(spark, schema)
        try:
            set_schema_comment(spark, schema, comment)
            row = (schema.lower(), old, schema_comment(spark, schema), spark.table("bronze.feed_pages").count())
        finally:
            if schema not in created and schema.lower() in _existing_schemas(spark):
                set_schema_comment(spark, schema, old or "")
            if declared and "bronze" not in created:
                spark.sql("DROP TABLE `bronze`.`feed_pages`")
    return spark.createDataFrame([row], "namespace string, old_comment string, new_comment string, n_rows bigint")


STEWARD = "the feed's \"raw\" team, città \\ day"


def set_schema_properties(spark: SparkSession, name: str, properties: dict[str, str]) -> None:
    """Set some properties of an existing schema; its others, its comment and its tables stay."""
    pairs = ", ".join(f"'{_sql_text(key)}' = '{_sql_text(value)}'" for key, value in properties.items())
    spark.sql(f"ALTER SCHEMA {_quote(name)} SET DBPROPERTIES ({pairs})")


def schema_properties_of(spark: SparkSession, name: str) -> dict[str, str]:
    """All properties of a schema, as the catalog holds them.

    ``DESCRIBE SCHEMA`` joins them into one text that can't be taken apart again.
    """
    catalog = spark._jsparkSession.sessionState().catalogManager().currentCatalog()
    names = spark.sparkContext._gateway.new_array(spark._jvm.java.lang.String, 1)
    names[0] = name
    return dict(catalog.loadNamespaceMetadata(names))


def load_pages(spark: SparkSession, pages: DataFrame, table: str) -> None:
    """Append landed pages to a table and record on its schema which dates it holds."""
    pages.write.mode("append").saveAsTable(table)
    first, last, n = spark.table(table).agg(F.min("extract_date"), F.max("extract_date"), F.count("*")).first()
    dates = {"first_date": first, "last_date": last} if first else {}
    set_schema_properties(spark, table.split(".")[0], {**{key: str(day) for key, day in dates.items()}, "n_pages": str(n)})


def schema_properties(spark: SparkSession, tables_dir: str, split_date: str = "2024-03-01") -> DataFrame:
    """Who looks after each layer and which dates its pages cover, kept up to date over two loads.

    Needs a session without layer schemas of its own, since it would change their properties.
    """
    if existing := _existing_schemas(spark) & set(LAYER_COMMENTS):
        raise ValueError(f"schemas {sorted(existing)} exist already")
    pages = feed_reports.feed_pages(spark, tables_dir)
    early = F.col("extract_date") < F.lit(split_date).cast("date")
    with layer_catalog(spark) as created:
        for name in created:
            set_schema_properties(spark, name, {"steward": STEWARD})
        for load in (pages.where(early), pages.where(~early)):
            load_pages(spark, load, "bronze.feed_pages")
        named = ("steward", "first_date", "last_date", "n_pages")
        rows = [(name, key, value) for name in created for key, value in schema_properties_of(spark, name).items() if key in named]
    return spark.createDataFrame(rows, "namespace string, property string, value string")


# -- external tables -----------------------------------------------------------


def declare_external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet", ddl: str = SILVER_DDL):
    """Declare a typed table over existing files; files are neither copied nor moved."""
    spark.sql(f"CREATE TABLE {_quote(name)} ({ddl}) USING {fmt} LOCATION '{_sql_text(location)}'")


def _sql_text(value: str) -> str:
    """A Python string as the body of a single-quoted SQL literal."""
    out = value.replace("\\", "\\\\").replace("'", "\\'")
    return "".join(c if c >= " " else f"\\u{ord(c):04x}" for c in out)


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def create_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare an external Parquet table over stored silver posts and select it."""
    name = _unique_name("silver_posts_external")
    declare_external_table(spark, name, _stored_silver(spark, tables_dir))
    return spark.table(name)


def describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and storage details of the external silver post table."""
    name = _unique_name("silver_posts_external")
    declare_external_table(spark, name, _stored_silver(spark, tables_dir))
    try:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    return spark.createDataFrame([tuple(r) for r in rows], "col_name string, data_type string, comment string")


def drop_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop an external table twice: the name goes, the files stay, the second drop fails."""
    location = _stored_silver(spark, tables_dir)
    name = _unique_name("silver_posts_external")
    declare_external_table(spark, name, location)
    spark.sql(f"DROP TABLE {_quote(name)}")
    still_listed = spark.catalog.tableExists(name)
    files_rows = spark.read.parquet(location).count()
    try:
        spark.sql(f"DROP TABLE {_quote(name)}")
        second_failed = False
    except Exception as exc:  # the expected table-not-found error
        second_failed = "TABLE_OR_VIEW_NOT_FOUND" in str(exc) or "not found" in str(exc).lower()
    return spark.createDataFrame(
        [(still_listed, files_rows, second_failed)],
        "still_listed boolean, files_rows bigint, second_drop_failed boolean",
    )


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int = 64) -> None:
    """Save a managed table sorted into buckets of one column.

    Tables with the same number of buckets join on their bucket columns
    without moving a row, however often they are joined.
    """
    # One task a bucket, so that each bucket is one sorted file.
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(table)


def thread_starts(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """Every post with the author and likes of the post that started its thread, if that was captured.

    Posts are stored twice, in buckets of their id and of their thread.
    """
    fields = ["author_id", "conversation_id"]
    latest = feed_reports.latest_fields(spark, tables_dir, *fields).select("id", *fields, "like_count")
    starts, members = _unique_name("posts_by_id"), _unique_name("posts_by_thread")
    try:
        save_bucketed(latest.select("id", "author_id", "like_count"), starts, "id", buckets)
        save_bucketed(latest.select("id", "author_id", "conversation_id"), members, "conversation_id", buckets)
        return checkpoint(join_thread_starts(spark.table(members), spark.table(starts)))
    finally:
        for name in (starts, members):
            spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def join_thread_starts(members: DataFrame, starts: DataFrame) -> DataFrame:
    """Posts joined by their ``conversation_id`` with the post of that id."""
    first = starts.select(F.col("id").alias("conversation_id"), F.col("author_id").alias("started_by"), F.col("like_count").alias("start_likes"))
    return members.join(first, "conversation_id").select("id", "conversation_id", "author_id", "started_by", "start_likes")


def insert_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a small typed external table, append literal rows and instrument rows by position."""
    name = _unique_name("labels")
    location = scratch_path(spark, "labels")
    declare_external_table(spark, name, location, "parquet", "id INT, `desc` STRING")
    spark.sql(f"INSERT INTO {_quote(name)} VALUES (1, 'a'), (2, 'b'), (3, 'c'), (4, 'd'), (5, 'e')")
    read_table(spark, tables_dir, "instruments").select("lot_size", "symbol").write.insertInto(name)
    return spark.table(name)


EXTERNAL_FORMATS = ["csv", "json", "parquet", "orc", "text"]


def compare_copies(written: DataFrame, copies: dict[str, DataFrame]) -> dict[str, tuple[int, bool]]:
    """The number of rows of each copy, and whether it holds every written row equally often and no other.

    All copies are counted together, so the written rows are made and moved
    once and not once a copy.
    """
    sides = written.withColumn("_side", F.lit("written"))
    for name, copy in copies.items():
        sides = sides.unionByName(copy.withColumn("_side", F.lit(name)))
    count = {side: F.count_if(F.col("_side") == side).alias(f"_{side}") for side in ("written", *copies)}
    counts = sides.groupBy(*written.columns).agg(*count.values())
    rows_read = {name: F.coalesce(F.sum(f"_{name}"), F.lit(0)) for name in copies}
    matches = {name: F.coalesce(F.every(F.col(f"_{name}") == F.col("_written")), F.lit(True)) for name in copies}
    found = counts.agg(*[F.struct(rows_read[name], matches[name]).alias(name) for name in copies]).first()
    return {name: tuple(found[name]) for name in copies}


def external_table_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver posts in each format, declare an external table over each, compare.

    Text holds one post id per line.  CSV is written without trimming and
    read with multi-line quoting and an explicit null marker, so texts with
    newlines, quotes, commas, edge white space and empty strings survive.
    """
    posts = _silver_posts_frame(spark, tables_dir)
    lines = posts.select(F.col("id").alias("value"))
    root = scratch_path(spark, "formats")
    names = {fmt: _unique_name(f"posts_{fmt}") for fmt in EXTERNAL_FORMATS}
    try:
        for fmt, name in names.items():
            location = f"{root}/{fmt}"
            ddl, props = SILVER_DDL, ""
            if fmt == "text":
                lines.write.text(location)
                ddl = "value STRING"
            elif fmt == "csv":
                posts.write.options(header="false", **sinks.CSV_WRITE_OPTIONS).csv(location)
                opts = ", ".join(f"{k} '{_sql_text(v)}'" for k, v in sinks.CSV_READ_OPTIONS.items())
                props = f" OPTIONS ({opts})"
            else:
                posts.write.format(fmt).save(location)
            spark.sql(f"CREATE TABLE {_quote(name)} ({ddl}) USING {fmt}{props} LOCATION '{location}'")
        whole = {fmt: spark.table(name) for fmt, name in names.items() if fmt != "text"}
        found = compare_copies(posts, whole) | compare_copies(lines, {"text": spark.table(names["text"])})
    finally:
        for name in names.values():
            spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    results = [(fmt, *found[fmt]) for fmt in EXTERNAL_FORMATS]
    return spark.createDataFrame(results, "format string, rows_read bigint, matches boolean")


def convert_format(spark: SparkSession, tables_dir: str, target_format: str = "orc", target: str | None = None):
    """Copy stored silver posts to a new location in another format and read it back.

    The copy refuses to overwrite: a second run against the same target
    fails and leaves it unchanged.
    """
    source = _stored_silver(spark, tables_dir)
    target = target or scratch_path(spark, f"posts-{target_format}")
    sinks.copy_refusing_existing(spark.read.parquet(source), target, target_format)
    return spark.read.format(target_format).load(target)


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append two runs' silver posts to a new catalog table, matching columns by name.

    The first append creates the table (at a new location below the work
    root); the second, with its columns in reverse order, lands each value
    in the column of the same name.
    """
    name = _unique_name("silver_posts_appended")
    location = scratch_path(spark, "appended")
    first = _silver_posts_frame(spark, tables_dir, "2024-04-01")
    second = _silver_posts_frame(spark, tables_dir, "2024-04-02")
    second = second.select(*reversed(second.columns))
    first.write.mode("append").option("path", location).saveAsTable(name)
    second.write.mode("append").option("path", location).saveAsTable(name)
    return spark.table(name)


def scan_one_partition(spark: SparkSession, tables_dir: str, date: str = "2024-04-02") -> DataFrame:
    """Read one run date's partition of a silver table partitioned by ``process_date``.

    The date predicate prunes the scan to that partition's files.
    """
    root = scratch_path(spark, "silver-by-date")
    for run in ("2024-04-01", "2024-04-02"):
        sinks.replace_partitions(
            _silver_posts_frame(spark, tables_dir, run), root, ["process_date"], one_file_per_partition=False
        )
    return (
        spark.read.schema(SILVER_POSTS)
        .parquet(root)
        .where(F.col("process_date") == F.lit(date).cast("date"))
    )


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` daily engagement rows by creation date, null date first."""
    gold = feed_reports.daily_engagement(spark, tables_dir)
    return gold.orderBy(F.col("created_date").asc_nulls_first()).limit(n)
