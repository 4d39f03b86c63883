"""Hourly traffic counts: reshape wide rows, key segments, load facts, summarize.

A counts row holds a segment's natural key, a ``MM/dd/yyyy`` date and one text cell per
hourly slot.  Slot columns are recognized by name (see :mod:`citylens.functions.slots`),
so files with any number of slots load the same way.  Reshaping is a JVM-side
``inline`` of one struct per slot; the slot's timestamp is derived from the column name
when the plan is built, never per row in Python.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.slots import (
    cell_double,
    cell_long,
    parse_count_date,
    slot_columns,
    slot_end,
    slot_name,
)
from citylens.functions.streets import street_key
from citylens.functions.text import strip_outer
from citylens.operators.keys import assign_dense_ids, upsert_keys
from citylens.operators.relational import distinct_rows
from citylens.sources.schemas import COUNT_ID_COLUMNS, hourly_slot_names
from citylens.sources.sinks import SnapshotStore, write_parquet
from citylens.sources.tables import files_key, read_table, read_wide_csv, table_path
from citylens.workspace import job_folder, join_path, new_run_folder

SEGMENT_KEY = ["segment_id", "road", "fromroad", "toroad", "direction"]
NAME_COLUMNS = ["road", "fromroad", "toroad"]
#: Count rows that a task takes at a time where repeated rows are dropped.
ROWS_PER_TASK = 100_000


def counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counts_wide")


def typed_segment_key(df: DataFrame) -> list[Column]:
    """The segment natural key: station number as integer, names exactly as given."""
    return [F.col("segment_id").try_cast("int").alias("segment_id"), "road", "fromroad", "toroad", "direction"]


def unpivot_slots(wide: DataFrame, keep: list, slots: list[str] | None = None) -> DataFrame:
    """One row per input row and slot: ``keep`` columns, slot name, end hour, end time, raw cell.

    Per-row work (the ``keep`` expressions and parsing the date) is done once per wide
    row, below the ``inline`` that fans each row out into its slots.  Repeated input rows
    give repeated output rows.
    """
    slots = slots or slot_columns(wide.columns)
    prepared = wide.select(*keep, parse_count_date(F.col("date")).alias("_day"), *[F.col(s) for s in slots])
    names = prepared.columns[: len(keep)]
    day = F.col("_day")
    cells = F.array(
        *[
            F.struct(
                F.lit(s).alias("slot"),
                F.lit(slot_end(s)[0]).alias("end_hour"),
                F.make_timestamp_ntz(
                    F.year(day), F.month(day), F.dayofmonth(day), F.lit(slot_end(s)[0]), F.lit(slot_end(s)[1]), F.lit(0)
                ).alias("datetime"),
                F.col(s).alias("cell"),
            )
            for s in slots
        ]
    )
    return prepared.select(*names, F.inline(cells))


def whole_numbers(wide: DataFrame, keep: list, slots: list[str] | None = None) -> DataFrame:
    """``id``, ``keep`` and the cells as whole numbers ``v``, in the order of the slots; a repeated id counts once.

    A larger table gives more tasks, not larger ones, so the memory of a task stays the same.
    """
    numbers = F.array(*[cell_long(F.col(s)) for s in slots or slot_columns(wide.columns)])
    tasks = max(wide.sparkSession.sparkContext.defaultParallelism, -(-wide.count() // ROWS_PER_TASK))
    return wide.select("id", *keep, numbers.alias("v")).repartition(tasks, "id").dropDuplicates(["id"])


def slots_ending_at(at: datetime, slots: list[str]) -> list[str]:
    """Slots whose end time of day equals that of ``at``."""
    return [s for s in slots if slot_end(s) == (at.hour, at.minute)]


def cells_at(wide: DataFrame, at: datetime, keep: list[str]) -> DataFrame:
    """The unpivoted rows whose slot timestamp equals ``at``, reading only those slots.

    Equivalent to unpivoting every slot and filtering on the timestamp, but the scan
    reads the one or two slot columns that can match instead of all of them.
    """
    wanted = slots_ending_at(at, slot_columns(wide.columns))
    if not wanted:
        return unpivot_slots(wide.limit(0), keep, slot_columns(wide.columns)[:1])
    # The day as text, so that the Parquet reader can skip other days.
    on_day = F.col("date") == at.strftime("%m/%d/%Y")
    # A zone-free literal: a Python datetime would be read in the process's time zone.
    at_ntz = F.to_timestamp_ntz(F.lit(at.strftime("%Y-%m-%d %H:%M:%S")))
    return unpivot_slots(wide.where(on_day), keep, wanted).where(F.col("datetime") == at_ntz)


def volume_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wide row as 24 long rows with the slot's end timestamp and whole-number count."""
    wide = counts_wide(spark, data_dir)
    long = unpivot_slots(wide, ["id", *SEGMENT_KEY])
    return long.select("id", *SEGMENT_KEY, "slot", "datetime", cell_long(F.col("cell")).alias("count"))


# ---------------------------------------------------------------- segments and load


def segment_keys(wide: DataFrame) -> DataFrame:
    return wide.select(*typed_segment_key(wide)).distinct()


def build_segments(wide: DataFrame) -> DataFrame:
    """One segment per distinct natural key, ``segment_key`` 1..N in key order."""
    return assign_dense_ids(segment_keys(wide), SEGMENT_KEY, id_col="segment_key").select("segment_key", *SEGMENT_KEY)


def volume_facts(wide: DataFrame, segments: DataFrame) -> DataFrame:
    """(segment_key, datetime, volume) for every input row and slot.

    Rows find their segment before they fan out into slots, with a null-safe join, so a station number that is not an
    integer still lands on its (null-numbered) segment.
    """
    rows = wide.select(*typed_segment_key(wide), "date", *slot_columns(wide.columns))
    seg = segments.select("segment_key", *[F.col(c).alias(f"_seg_{c}") for c in SEGMENT_KEY])
    keyed = rows.join(seg, [rows[c].eqNullSafe(seg[f"_seg_{c}"]) for c in SEGMENT_KEY])
    long = unpivot_slots(keyed, ["segment_key"], slot_columns(wide.columns))
    return long.select("segment_key", "datetime", cell_double(F.col("cell")).alias("volume"))


def load_problems(wide: DataFrame) -> DataFrame:
    """Rows and cells that fail validation: bad date, bad station number, non-numeric cell."""
    rows = wide.select(
        "id",
        F.lit(None).cast("string").alias("slot"),
        F.filter(
            F.array(
                F.when(parse_count_date(F.col("date")).isNull(), F.lit("bad_date")),
                F.when(F.col("segment_id").try_cast("int").isNull(), F.lit("bad_segment_id")),
            ),
            lambda r: r.isNotNull(),
        ).alias("reasons"),
    ).where(F.size("reasons") > 0)
    cells = (
        unpivot_slots(wide, ["id"])
        .where(F.col("cell").isNotNull() & cell_double(F.col("cell")).isNull())
        .select("id", "slot", F.array(F.lit("bad_cell")).alias("reasons"))
    )
    return rows.unionByName(cells)


def load_counts(spark: SparkSession, wide: DataFrame, store_root: str, load_key: str) -> SnapshotStore:
    """Load one counts input into the segment dimension and the volume fact, all or nothing.

    Segments are found or created against the current dimension (existing ids stay);
    facts are appended.  Everything is staged in new folders and published by one
    commit record, which also remembers ``load_key``: loading the same input again is a
    no-op, and a load that stopped before its commit left nothing readers can see.
    """
    store = SnapshotStore(spark, store_root)
    if store.has_load(load_key):
        return store
    if store.has_table("segments"):
        segments = upsert_keys(store.read("segments"), segment_keys(wide), SEGMENT_KEY, "segment_key")
    else:
        segments = build_segments(wide)
    version = store.new_version()
    seg_path = store.stage(version, "segments", segments)
    facts = volume_facts(wide, spark.read.parquet(seg_path)).withColumn("day", F.to_date("datetime"))
    store.stage_append(version, "volume", facts.hint("rebalance", "day"), partition_by=["day"])
    store.stage_append(version, "load_problems", load_problems(wide))
    store.commit(version, snapshots={"segments": seg_path}, appends=["volume", "load_problems"], load_key=load_key)
    return store


LOADED_SCHEMA = (
    "segment_key long, segment_id int, road string, fromroad string, toroad string, direction string, "
    "datetime timestamp_ntz, volume double"
)


def loaded_volume(store: SnapshotStore) -> DataFrame:
    """The volume fact with each segment's natural key; no rows if nothing was loaded yet."""
    if not store.has_table("volume"):
        return store.spark.createDataFrame([], LOADED_SCHEMA)
    vol = store.read("volume").select("segment_key", "datetime", "volume")
    return vol.join(store.read("segments"), "segment_key").select(
        "segment_key", *SEGMENT_KEY, "datetime", "volume"
    )


def loaded_counts(spark: SparkSession, data_dir: str) -> SnapshotStore:
    """The store that holds the counts of ``data_dir`` as segments and volume, loaded if they aren't yet.

    It lies in a folder tied to the input files, so changed input is loaded anew.
    """
    key = files_key(spark, table_path(data_dir, "counts_wide"))
    return load_counts(spark, counts_wide(spark, data_dir), join_path(job_folder(spark, "traffic_load"), key), load_key=key)


def traffic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the counts into segments and volume, unless that was done; returns the loaded facts with their keys."""
    return loaded_volume(loaded_counts(spark, data_dir))


def load_counts_csv(spark: SparkSession, folder: str, store_root: str) -> DataFrame:
    """Load headed comma-separated count files into the store at ``store_root``; returns its facts.

    A file has the seven identity columns, then a column per slot, such as ``11:00-12:00 PM``.
    """
    wide = read_wide_csv(spark, folder, COUNT_ID_COLUMNS)
    wide = wide.withColumnsRenamed({c: slot_name(c) for c in wide.columns})
    return loaded_volume(load_counts(spark, wide, store_root, load_key=files_key(spark, folder)))


def segments_upsert(spark: SparkSession, data_dir: str, before: str = "03/15/2026") -> DataFrame:
    """Find or create segment ids for all rows against the dimension of earlier rows.

    The existing dimension is built from rows dated before ``before`` (ids 1..N in key
    order); new keys get N+1.. in key order.  The merged dimension is written and
    returned with ``is_new``.
    """
    wide = counts_wide(spark, data_dir)
    cutoff = datetime.strptime(before, "%m/%d/%Y").date()
    existing = build_segments(wide.where(parse_count_date(F.col("date")) < F.lit(cutoff)))
    merged = upsert_keys(existing, segment_keys(wide), SEGMENT_KEY, "segment_key", flag_col="is_new")
    path = write_parquet(merged, join_path(new_run_folder(spark, "segments_upsert"), "segments"))
    return spark.read.parquet(path).select("segment_key", *SEGMENT_KEY, "is_new")


# ---------------------------------------------------------------- summaries


def segment_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per segment and date, a repeated source row (same id) counted once.

    Each row's cells are summed inside the row first (no reshaping), so the shuffle
    that drops repeated ids carries the key, date and two numbers instead of every
    cell; rows are then summed per segment and date with a map-side partial step.
    """
    wide = counts_wide(spark, data_dir)
    slots = slot_columns(wide.columns)
    values = F.array(*[cell_long(F.col(s)) for s in slots])
    per_row = wide.select(
        "id",
        *typed_segment_key(wide),
        parse_count_date(F.col("date")).alias("date"),
        F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + F.coalesce(v, F.lit(0))).alias("_sum"),
        F.size(F.filter(values, lambda v: v.isNotNull())).alias("_n"),
    ).dropDuplicates(["id"])
    return per_row.groupBy(*SEGMENT_KEY, "date").agg(
        F.sum("_sum").cast("long").alias("volume"), F.sum("_n").cast("long").alias("slots")
    )


def complete_record(wide: DataFrame) -> Column:
    """True for rows without a null in any column whose slot cells are all whole numbers."""
    complete = F.lit(True)
    for c in wide.columns:
        complete = complete & F.col(c).isNotNull()
    for s in slot_columns(wide.columns):
        complete = complete & cell_long(F.col(s)).isNotNull()
    return complete


def edge_congestion(spark: SparkSession, data_dir: str, slot: str = "_9_00_10_00pm") -> DataFrame:
    """Vehicles in one slot per road stretch over all dates and directions.

    Exact repeated rows count once; rows with any null column or any cell that is not a
    whole number are dropped.  Names are grouped after trimming outer white space.
    """
    wide = counts_wide(spark, data_dir)
    names = [strip_outer(F.col(c)).alias(c) for c in NAME_COLUMNS]
    once = distinct_rows(wide.where(complete_record(wide)), [*names, cell_long(F.col(slot)).alias("vehicles")])
    return once.groupBy(*NAME_COLUMNS).agg(F.sum("vehicles").cast("long").alias("volume"))


def street_names(wide: DataFrame) -> DataFrame:
    """Distinct raw street names over road, from-street and to-street."""
    names = F.array(*[F.col(c) for c in NAME_COLUMNS])
    return wide.select(F.explode(names).alias("raw_name")).distinct()


def street_names_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw street name with its canonical street key."""
    return street_names(counts_wide(spark, data_dir)).select("raw_name", street_key(F.col("raw_name")).alias("street_key"))


def road_volume_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of hourly counts per road street key.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a busy road
    is summarized on the map side like any other; ``accuracy`` bounds the rank error by
    ``n / accuracy``.
    """
    wide = counts_wide(spark, data_dir)
    long = unpivot_slots(wide, [street_key(F.col("road")).alias("street_key")])
    values = long.select("street_key", cell_double(F.col("cell")).alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return values.groupBy("street_key").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "street_key", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def segment_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and peak vehicles per segment and hour of day over all counted dates.

    A repeated source row (same id) counts once; null or non-numeric cells are skipped.
    ``hour`` is the slot's end hour (0 for the slot ending at midnight), as in the
    volume fact.  A segment's hours are summed side by side in one row, which fans out
    into hours at the end.
    """
    wide = counts_wide(spark, data_dir)

    def summary(i: int, slot: str) -> Column:
        v = F.get("v", F.lit(i))
        return F.struct(
            F.lit(slot_end(slot)[0]).alias("hour"),
            F.count(v).alias("days"),
            F.avg(v).alias("mean_volume"),
            F.max(v).alias("peak_volume"),
        )

    hours = F.array(*[summary(i, slot) for i, slot in enumerate(slot_columns(wide.columns))]).alias("hours")
    profiles = whole_numbers(wide, typed_segment_key(wide)).groupBy(*SEGMENT_KEY).agg(hours)
    return profiles.select(*SEGMENT_KEY, F.inline("hours")).where("days > 0")


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _slot_end_values() -> str:
    rows = []
    for s in hourly_slot_names():
        h, m = slot_end(s)
        rows.append(f"('{s}', {h}, {m})")
    return "(VALUES " + ", ".join(rows) + ") AS se(slot, h, m)"


_SLOT_LIST = ", ".join(hourly_slot_names())

LONG_COUNTS_SQL = f"""
SELECT u.id, u.segment_id, u.road, u.fromroad, u.toroad, u.direction, u.slot,
       CAST(try_strptime(u.date, '%m/%d/%Y') AS DATE) + make_time(se.h, se.m, 0) AS datetime,
       u.cell
FROM (UNPIVOT (SELECT * FROM counts_wide) ON {_SLOT_LIST} INTO NAME slot VALUE cell) u
JOIN {_slot_end_values()} ON se.slot = u.slot
"""

# UNPIVOT drops NULL cells, so they are added back from the wide rows.
LONG_COUNTS_WITH_NULLS_SQL = f"""
SELECT c.id, c.segment_id, c.road, c.fromroad, c.toroad, c.direction, se.slot,
       CAST(try_strptime(c.date, '%m/%d/%Y') AS DATE) + make_time(se.h, se.m, 0) AS datetime,
       CASE se.slot {" ".join(f"WHEN '{s}' THEN c.{s}" for s in hourly_slot_names())} END AS cell
FROM counts_wide c CROSS JOIN {_slot_end_values()}
"""

VOLUME_UNPIVOT_SQL = f"""
SELECT id, segment_id, road, fromroad, toroad, direction, slot, datetime, TRY_CAST(cell AS BIGINT) AS count
FROM ({LONG_COUNTS_WITH_NULLS_SQL})
"""

TRAFFIC_LOAD_SQL = f"""
SELECT TRY_CAST(segment_id AS INTEGER) AS segment_id, road, fromroad, toroad, direction, datetime,
       TRY_CAST(cell AS DOUBLE) AS volume
FROM ({LONG_COUNTS_WITH_NULLS_SQL})
"""

SEGMENT_DAILY_VOLUME_SQL = f"""
WITH one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM counts_wide) WHERE rn = 1),
long AS (
  SELECT TRY_CAST(c.segment_id AS INTEGER) AS segment_id, c.road, c.fromroad, c.toroad, c.direction,
         CAST(try_strptime(c.date, '%m/%d/%Y') AS DATE) AS date,
         TRY_CAST(CASE se.slot {" ".join(f"WHEN '{s}' THEN c.{s}" for s in hourly_slot_names())} END AS BIGINT) AS v
  FROM one c CROSS JOIN {_slot_end_values()})
SELECT segment_id, road, fromroad, toroad, direction, date, CAST(coalesce(sum(v), 0) AS BIGINT) AS volume,
       count(v) AS slots
FROM long GROUP BY ALL
"""

def complete_record_sql() -> str:
    known = [f"{c} IS NOT NULL" for c in COUNT_ID_COLUMNS]
    return " AND ".join([*known, *[f"TRY_CAST({s} AS BIGINT) IS NOT NULL" for s in hourly_slot_names()]])


EDGE_CONGESTION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM counts_wide),
ok AS (SELECT * FROM d WHERE {complete_record_sql()})
SELECT regexp_replace(road, '^\\s+|\\s+$', '', 'g') AS road,
       regexp_replace(fromroad, '^\\s+|\\s+$', '', 'g') AS fromroad,
       regexp_replace(toroad, '^\\s+|\\s+$', '', 'g') AS toroad,
       CAST(sum(CAST(_9_00_10_00pm AS BIGINT)) AS BIGINT) AS volume
FROM ok GROUP BY 1, 2, 3
"""

STREET_KEY_SQL_EXPR = """
regexp_replace(
  replace(replace(replace(replace(replace(replace(replace(replace(
    upper(regexp_replace(raw_name, '^\\s+|\\s+$', '', 'g')),
    'STREET', 'ST'), 'AVENUE', 'AVE'), 'WEST', 'W'), 'EAST', 'E'), 'SOUTH', 'S'), 'NORTH', 'N'),
    'PARKWAY', 'PKWY'), 'PLACE', 'PL'),
  '([0-9])(RD)?(ND)?(ST)?(TH)?', '\\1', 'g')
"""

STREET_NAMES_NORMALIZE_SQL = f"""
SELECT raw_name, {STREET_KEY_SQL_EXPR} AS street_key FROM (
  SELECT road AS raw_name FROM counts_wide UNION SELECT fromroad FROM counts_wide UNION SELECT toroad FROM counts_wide)
"""

SEGMENT_HOUR_PROFILE_SQL = f"""
WITH one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM counts_wide) WHERE rn = 1),
long AS (
  SELECT TRY_CAST(c.segment_id AS INTEGER) AS segment_id, c.road, c.fromroad, c.toroad, c.direction, se.h AS hour,
         TRY_CAST(CASE se.slot {" ".join(f"WHEN '{s}' THEN c.{s}" for s in hourly_slot_names())} END AS BIGINT) AS v
  FROM one c CROSS JOIN {_slot_end_values()})
SELECT segment_id, road, fromroad, toroad, direction, hour, count(*) AS days, avg(v) AS mean_volume,
       max(v) AS peak_volume
FROM long WHERE v IS NOT NULL GROUP BY ALL
"""

_SEGMENT_ORDER = "segment_id NULLS LAST, road, fromroad, toroad, direction"

SEGMENTS_UPSERT_SQL = f"""
WITH k AS (SELECT DISTINCT TRY_CAST(segment_id AS INTEGER) AS segment_id, road, fromroad, toroad, direction
           FROM counts_wide),
old AS (SELECT DISTINCT TRY_CAST(segment_id AS INTEGER) AS segment_id, road, fromroad, toroad, direction
        FROM counts_wide WHERE try_strptime(date, '%m/%d/%Y') < TIMESTAMP '2026-03-15 00:00:00'),
fresh AS (SELECT * FROM k EXCEPT SELECT * FROM old)
SELECT CAST(row_number() OVER (ORDER BY {_SEGMENT_ORDER}) AS BIGINT) AS segment_key,
       segment_id, road, fromroad, toroad, direction, false AS is_new
FROM old
UNION ALL
SELECT CAST((SELECT count(*) FROM old) + row_number() OVER (ORDER BY {_SEGMENT_ORDER}) AS BIGINT),
       segment_id, road, fromroad, toroad, direction, true
FROM fresh
"""
