"""Streaming jobs: stopping and restarting at any point gives the same rows."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from capcast.streaming.hourly_usage import collect_on_time, hourly_totals
from capcast.streaming.landing_ingest import incremental_landing_ingest, ingest_landed_files, landed_rows
from capcast.streaming.landing_folder import file_report, ingest_landing_folder, landed_file_stream
from capcast.streaming.meter_dedup import dedup_readings, meter_stream_dedup
from capcast.streaming.common import committed, table_stream
from tests.conftest import data_root


def _split_table(src: str, dst: str, parts: int) -> list[str]:
    """Copy a table into `parts` files (in table order) so they can arrive one by one."""
    table = pq.read_table(src)
    n = table.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df, cols):
    clean = lambda v: None if isinstance(v, float) and v != v else v
    return sorted((tuple(clean(v) for v in r) for r in df.select(*cols).collect()), key=str)


def test_landing_ingest_restarts_without_loss_or_repeat(spark, scratch_dir):
    folder = os.path.join(data_root(), "odd")
    staged = os.path.join(scratch_dir, "all")
    os.makedirs(staged)
    parts = _split_table(os.path.join(folder, "landed_files.parquet"), staged, 3)
    source = os.path.join(scratch_dir, "landed_files.parquet")
    os.makedirs(source)
    out = os.path.join(scratch_dir, "out")
    schema = spark.read.parquet(parts[0]).schema
    for p in parts:
        os.link(p, os.path.join(source, os.path.basename(p)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        ingest_landed_files(spark, stream, f"{out}/bronze", f"{out}/quarantine", f"{out}/checkpoint")
    # a rerun with nothing new adds nothing
    stream = spark.readStream.schema(schema).parquet(source)
    ingest_landed_files(spark, stream, f"{out}/bronze", f"{out}/quarantine", f"{out}/checkpoint")
    cols = ["path", "line_no", "file_id", "landed_at", "region", "service", "cluster_id", "date",
            "demand_actual", "usage_units", "storage_tb"]
    incremental = _rows(landed_rows(spark, f"{out}/bronze"), cols)
    one_shot = _rows(incremental_landing_ingest(spark, folder), cols)
    assert incremental == one_shot
    assert len({(r[0], r[1]) for r in incremental}) == len(incremental)


def test_meter_dedup_restarts_without_loss_or_repeat(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    source = os.path.join(scratch_dir, "meter_readings")
    os.makedirs(source)
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    parts = _split_table(os.path.join(folder, "meter_readings.parquet"), staged, 4)
    schema = spark.read.parquet(parts[0]).schema
    out = os.path.join(scratch_dir, "out")
    for p in parts:
        os.link(p, os.path.join(source, os.path.basename(p)))
        dedup_readings(spark, spark.readStream.schema(schema).parquet(source), f"{out}/bronze", f"{out}/ck")
    got = spark.read.parquet(f"{out}/bronze")
    keys = got.groupBy("reading_id", "ingested_at").count()
    assert keys.where("count > 1").count() == 0
    raw = spark.read.parquet(os.path.join(folder, "meter_readings.parquet"))
    assert got.count() == raw.select("reading_id", "ingested_at").distinct().count()
    cols = ["reading_id", "ingested_at", "quantity"]
    assert _rows(got, cols) == _rows(meter_stream_dedup(spark, folder), cols)


def test_late_tolerant_totals_restart(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    source = os.path.join(scratch_dir, "meter_readings")
    os.makedirs(source)
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    parts = _split_table(os.path.join(folder, "meter_readings.parquet"), staged, 3)
    schema = spark.read.parquet(parts[0]).schema
    out = os.path.join(scratch_dir, "out")
    for p in parts:
        os.link(p, os.path.join(source, os.path.basename(p)))
        collect_on_time(spark, spark.readStream.schema(schema).parquet(source), out, f"{out}/ck")
    staged_totals = spark.read.parquet(f"{out}/totals")
    readings = spark.read.parquet(os.path.join(folder, "meter_readings.parquet"))
    one_batch = os.path.join(scratch_dir, "one")
    collect_on_time(spark, table_stream(spark, folder, "meter_readings"), one_batch, f"{one_batch}/ck")
    cols = ["window_start", "region", "service", "unit", "total_quantity", "readings"]
    a = _rows(staged_totals.withColumn("total_quantity", F.round("total_quantity", 6)), cols)
    b = _rows(hourly_totals(committed(spark, f"{one_batch}/on_time"))
              .withColumn("total_quantity", F.round("total_quantity", 6)), cols)
    c = _rows(spark.read.parquet(f"{one_batch}/totals").withColumn("total_quantity", F.round("total_quantity", 6)),
              cols)
    assert b == c
    assert a == b
    # wide columns such as tags would only be sorted, shuffled and stored for nothing
    assert set(committed(spark, f"{one_batch}/on_time").columns) == {
        "batch", "reading_id", "ingested_at", "window_day", "window_start", "region", "service", "unit", "quantity"}
    late = committed(spark, f"{out}/late")
    assert late.agg(F.sum("late_rows")).first()[0] == readings.where(
        F.unix_seconds("ingested_at") > F.floor(F.unix_seconds("reading_start") / 3600) * 3600 + 49 * 3600).count()



def test_landing_ingest_reports_earliest_delivery_in_any_order(spark, scratch_dir):
    folder = os.path.join(data_root(), "odd")
    table = pq.read_table(os.path.join(folder, "landed_files.parquet"))
    # newest deliveries first: copies of a path arrive before the original
    order = sorted(range(table.num_rows), key=lambda i: table.column("landed_at")[i].as_py(), reverse=True)
    reversed_table = table.take(order)
    source = os.path.join(scratch_dir, "landed")
    os.makedirs(source)
    out = os.path.join(scratch_dir, "out")
    schema = spark.read.parquet(os.path.join(folder, "landed_files.parquet")).schema
    step = (reversed_table.num_rows + 2) // 3
    for i in range(3):
        pq.write_table(reversed_table.slice(i * step, step), os.path.join(source, f"part-{i}.parquet"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        ingest_landed_files(spark, stream, f"{out}/bronze", f"{out}/quarantine", f"{out}/checkpoint")
    cols = ["path", "line_no", "file_id", "landed_at", "region", "service", "cluster_id", "date",
            "demand_actual", "usage_units", "storage_tb"]
    assert _rows(landed_rows(spark, f"{out}/bronze"), cols) == _rows(incremental_landing_ingest(spark, folder), cols)


def test_stream_that_starts_with_late_rows_only(spark, scratch_dir):
    from capcast.streaming import hourly_usage
    source = os.path.join(data_root(), "sf0.001", "meter_readings.parquet")
    late = spark.read.parquet(source).limit(20).selectExpr("* except (ingested_at)", "reading_start + interval 9 days as ingested_at")
    late.select(*spark.read.parquet(source).columns).write.parquet(os.path.join(scratch_dir, "meter_readings.parquet"))
    assert hourly_usage.late_tolerant_hourly_usage(spark, scratch_dir).count() == 0
    assert hourly_usage.late_rows_dropped(spark, scratch_dir).selectExpr("sum(late_rows)").first()[0] == 20


def test_number_of_files_follows_data_size(spark, scratch_dir):
    from capcast.streaming.common import write_batch

    def files(name, rows):
        write_batch(rows, os.path.join(scratch_dir, name), 0, ("month",))
        return len(glob.glob(os.path.join(scratch_dir, name, "batch=0", "month=*", "*.parquet")))

    assert files("small", spark.range(5000).selectExpr("id", "id % 30 as month")) == 30
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    assert files("large", spark.range(0, 300_000, 1, 8).selectExpr("uuid() as id", "1 as month")) > 4
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)


def test_no_readings_at_all(spark, scratch_dir):
    spark.read.parquet(os.path.join(data_root(), "sf0.001", "meter_readings.parquet")).limit(0).write.parquet(
        os.path.join(scratch_dir, "meter_readings.parquet"))
    assert meter_stream_dedup(spark, scratch_dir).count() == 0


def test_limit_of_lateness_is_exact(spark, scratch_dir):
    from capcast.streaming import hourly_usage
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "meter_readings.parquet"))
    late = source.limit(1).drop("ingested_at").crossJoin(spark.range(2)).selectExpr(
        "* except (id, reading_id)", "id as reading_id", "date_trunc('hour', reading_start) + interval 49 hours + make_interval(0,0,0,0,0,0,id * 0.4) as ingested_at")
    late.select(*source.columns).write.parquet(os.path.join(scratch_dir, "meter_readings.parquet"))
    assert [r.readings for r in hourly_usage.late_tolerant_hourly_usage(spark, scratch_dir).collect()] == [1]


def test_file_of_bad_lines_is_set_aside_once(spark, scratch_dir):
    schema = spark.read.parquet(os.path.join(data_root(), "sf0.001", "landed_files.parquet")).schema
    source, out = os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "out")
    for delivery in (1, 2):
        row = {"file_id": delivery, "feed": "demand", "path": "landing/demand/a", "size_bytes": 9, "content": "Region,Service\nonly one",
               "landed_at": dt.datetime(2024, 1, delivery)}
        spark.createDataFrame([tuple(row[f.name] for f in schema)], schema).write.mode("append").parquet(source)
        ingest_landed_files(spark, spark.readStream.schema(schema).parquet(source), f"{out}/bronze", f"{out}/bad", f"{out}/checkpoint")
    assert spark.read.parquet(f"{out}/bad").count() == 1


def test_landing_folder_reads_each_file_once(spark, scratch_dir):
    """The files are made up for this test."""
    folder, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "tables")

    def deliver(path, text):
        os.makedirs(os.path.dirname(os.path.join(folder, path)), exist_ok=True)
        with open(os.path.join(folder, path), "w", newline="") as out:
            out.write(text)

    def run():
        ingest_landing_folder(landed_file_stream(spark, folder, 1), root)
        return {r.path: (r.feed, r.loaded_rows, r.rejected_rows) for r in file_report(spark, root).collect()}

    header = "Region,Service,Cluster ID,Date,Demand Actual,Usage Units,Storage TB"
    deliver("demand/2024/a b+c", f"\ufeff{header}\r\n\"North, East\",Compute,7,2024-01-01,1.5,,2\r\nx,y,7,2024-13-01,1,1,1\r\n\r\n")
    deliver("external/b.csv", "Month,GDP Growth\n2024-02,1.5\n")
    deliver("misc/readme.txt", "not a table")
    first = {"landing/demand/2024/a b+c": ("demand", 1, 1), "landing/external/b.csv": ("external", 1, 0)}
    assert run() == first
    deliver("demand/2024/later", header)
    assert run() == run() == first | {"landing/demand/2024/later": ("demand", 0, 0)}
    row = spark.read.parquet(f"{root}/bronze/demand").collect()
    assert [(r.path, r.line_no, r.region, r.cluster_id, r.date, r.demand_actual, r.usage_units) for r in row] == [
        ("landing/demand/2024/a b+c", 2, "North, East", 7, dt.date(2024, 1, 1), 1.5, None)]
    assert [(r.line_no, r.reason, r.line) for r in spark.read.parquet(f"{root}/quarantine").collect()] == [(3, "bad_date", "x,y,7,2024-13-01,1,1,1")]
    assert spark.read.parquet(f"{root}/bronze/external").first().month == dt.date(2024, 2, 1)
