"""Streaming and incremental jobs: stop, add more files, restart; the result equals the batch job."""

import pytest
from pyspark.sql import functions as F

from compare import compare
from frames import sale_lines
from yardlens.operators import baskets, sales, stays
from yardlens.sources.schemas import SALE_LINES, VEHICLES
from yardlens.sources.tables import read_parts, read_sale_lines, read_vehicles
from yardlens.streaming import jobs, merge
from yardlens.streaming.sources import read_stream

CHUNKS = 4


def stage_chunks(df, key, folder, chunks=CHUNKS):
    """Write ``df`` as ``chunks`` files in key order (arrival order), one folder per chunk."""
    cuts = df.agg(F.percentile_approx(key, [i / chunks for i in range(1, chunks)], 10000)).first()[0]
    bounds = [None] + list(cuts) + [None]
    paths = []
    for i in range(chunks):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col(key) > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col(key) <= bounds[i + 1])
        path = f"{folder}/chunk{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def lines_with_late_copy(spark, data_dir):
    """All receipt lines plus a copy of an early line placed at the very end of the arrivals."""
    lines = read_sale_lines(spark, data_dir)
    first_key = lines.agg(F.min("PosSaleDtlRno")).first()[0]
    last_key = lines.agg(F.max("PosSaleDtlRno")).first()[0]
    copy = lines.where(F.col("PosSaleDtlRno") == first_key).limit(1)
    # The copy keeps every column; only its place in arrival order is late.
    tagged = lines.withColumn("arrival", F.col("PosSaleDtlRno")).unionByName(copy.withColumn("arrival", F.lit(last_key + 1)))
    return tagged


def assert_same(got, expected):
    problems = compare([tuple(r) for r in got.collect()], got.columns, expected.columns, [tuple(r) for r in expected.collect()])
    assert not problems, problems


def run_in_two_sessions(spark, tmp_path, start, chunks):
    """Stream the first half of the chunks, stop, then restart from the checkpoint with all chunks."""
    source = tmp_path / "source"
    for i, path in enumerate(chunks):
        if i == len(chunks) // 2:
            start(str(source))
        link = source / f"chunk{i}"
        link.parent.mkdir(exist_ok=True)
        for f in __import__("pathlib").Path(path).glob("*.parquet"):
            (link).mkdir(exist_ok=True)
            (link / f.name).write_bytes(f.read_bytes())
    start(str(source))


@pytest.fixture()
def staged_lines(spark, sf_small, tmp_path):
    tagged = lines_with_late_copy(spark, sf_small)
    chunks = stage_chunks(tagged, "arrival", str(tmp_path / "staged"))
    return chunks


def stream_of(spark, folder, schema):
    return read_stream(spark, f"{folder}/*", schema, max_files=1)


def line_stream(spark, folder):
    return stream_of(spark, folder, SALE_LINES)


def test_daily_sales_stream_survives_a_restart(spark, sf_small, tmp_path, staged_lines):
    parts = read_parts(spark, sf_small)
    out, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    run_in_two_sessions(spark, tmp_path, lambda src: jobs.daily_sales_stream(spark, line_stream(spark, src), parts, out, ckpt), staged_lines)
    expected = sales.daily_sales(read_sale_lines(spark, sf_small), parts).select("Date", "TotalPartsSold", "TotalPrice")
    assert_same(jobs.read_daily_sales(spark, out), expected)


def test_basket_counts_stream_completes_receipts_split_across_batches(spark, sf_small, tmp_path, staged_lines):
    parts = read_parts(spark, sf_small)
    out, ckpt = str(tmp_path / "baskets"), str(tmp_path / "ckpt")
    run_in_two_sessions(spark, tmp_path, lambda src: jobs.basket_counts_stream(spark, line_stream(spark, src), parts, out, ckpt), staged_lines)
    expected = baskets.basket_counts(baskets.basket_lines(read_sale_lines(spark, sf_small), parts))
    assert_same(jobs.read_basket_counts(spark, out), expected)


def test_pos_lines_stream_writes_each_line_once(spark, sf_small, tmp_path, staged_lines):
    parts = read_parts(spark, sf_small)
    out, ckpt = str(tmp_path / "lines"), str(tmp_path / "ckpt")
    run_in_two_sessions(spark, tmp_path, lambda src: jobs.pos_lines_stream(spark, line_stream(spark, src), parts, out, ckpt), staged_lines)
    expected = sales.pos_lines(read_sale_lines(spark, sf_small), parts)
    got = spark.read.parquet(out)
    assert got.count() == got.select("LineItemID").distinct().count()
    assert_same(got, expected)


def test_an_uncommitted_attempt_is_not_read(spark, tmp_path):
    log = str(tmp_path / "log")
    batch = spark.createDataFrame([("HOOD", 3), ("SEAT", 1)], "PartName string, PartCount int")
    # What a crash leaves behind: part of the batch, without a commit record.
    batch.limit(1).write.parquet(f"{log}/rows/batch_id=0/attempt=a0")
    jobs.append_batch(batch, 0, log)
    assert sorted(tuple(r) for r in jobs.latest_rows(jobs.committed_log(spark, log), ["PartName"]).collect()) == [("HOOD", 3), ("SEAT", 1)]


def test_vehicle_stays_stream_refills_from_the_final_mean(spark, sf_small, tmp_path):
    vehicles = read_vehicles(spark, sf_small)
    chunks = stage_chunks(vehicles, "VehicleRno", str(tmp_path / "staged"))
    out, ckpt = str(tmp_path / "stays"), str(tmp_path / "ckpt")
    run_in_two_sessions(
        spark, tmp_path, lambda src: jobs.vehicle_records_stream(spark, stream_of(spark, src, VEHICLES), out, ckpt), chunks
    )
    assert_same(jobs.read_vehicle_stays(spark, out), stays.vehicle_stays(vehicles))


def test_merge_over_key_ranges_equals_the_batch_table(spark, sf_small, tmp_path):
    lines = read_sale_lines(spark, sf_small)
    parts = read_parts(spark, sf_small)
    store = str(tmp_path / "store")
    cuts = lines.agg(F.percentile_approx("PosSaleDtlRno", [0.3, 0.6], 1000)).first()[0]
    for cut in list(cuts) + [None]:
        arrived = lines if cut is None else lines.where(F.col("PosSaleDtlRno") <= int(cut))
        merge.merge_daily_sales(spark, arrived, parts, store)
    version = merge.merge_daily_sales(spark, lines, parts, store)
    assert version == 3
    expected = sales.daily_sales(lines, parts).select("Date", "TotalPartsSold", "TotalPrice")
    assert_same(merge.read_daily_sales_store(spark, store), expected)


def test_an_interrupted_merge_run_changes_nothing(spark, sf_small, tmp_path, monkeypatch):
    lines = read_sale_lines(spark, sf_small)
    parts = read_parts(spark, sf_small)
    store = str(tmp_path / "store")
    first = lines.where(F.col("PosSaleDtlRno") <= lines.agg(F.percentile_approx("PosSaleDtlRno", 0.5)).first()[0])
    merge.merge_daily_sales(spark, first, parts, store)
    before = sorted(tuple(r) for r in merge.read_daily_sales_store(spark, store).collect())

    # Fail the run between writing its data and writing its commit record.
    real = spark.createDataFrame

    def failing(data, schema=None, *args, **kwargs):
        if schema is merge.COMMIT:
            raise RuntimeError("interrupted")
        return real(data, schema, *args, **kwargs)

    monkeypatch.setattr(spark, "createDataFrame", failing)
    with pytest.raises(RuntimeError):
        merge.merge_daily_sales(spark, lines, parts, store)
    monkeypatch.undo()
    assert sorted(tuple(r) for r in merge.read_daily_sales_store(spark, store).collect()) == before
    assert merge.last_commit(spark, store)["version"] == 1

    merge.merge_daily_sales(spark, lines, parts, store)
    expected = sales.daily_sales(lines, parts).select("Date", "TotalPartsSold", "TotalPrice")
    assert_same(merge.read_daily_sales_store(spark, store), expected)


def test_a_merge_recomputes_touched_days_with_the_present_catalogue(spark, tmp_path):
    store = str(tmp_path / "store")
    # (line, receipt, part, seq, quantity, unit price, time); part 2 joins the catalogue late.
    rows = [(1, 1, 1, 1, 1, "5", "2024-01-02 10:00:00"), (2, 1, 2, 2, 1, "7", "2024-01-02 10:00:00"), (3, 2, 2, 1, 1, "9", "2024-01-03 10:00:00")]
    late = (4, 3, 1, 1, 1, "5", "2024-01-02 18:00:00")
    old, new = (read_catalogue(spark, keys) for keys in ([1], [1, 2]))
    merge.merge_daily_sales(spark, sale_lines(spark, rows), old, store)
    merge.merge_daily_sales(spark, sale_lines(spark, [*rows, late]), new, store)
    got = {str(r["Date"]): (r["TotalPartsSold"], int(r["TotalPrice"])) for r in merge.read_daily_sales_store(spark, store).collect()}
    assert got == {"2024-01-02": (3, 17)}


def read_catalogue(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "PartRno int")
