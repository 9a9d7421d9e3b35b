"""Sources, column helpers, document queries, table edits and UDF forms."""

import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from millrace.functions import columns as C
from millrace.operators import documents, relational as rel, tables, udfs
from millrace.sources import files, messages
from millrace.streaming import jobs


def test_csv_quotes_escapes_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/a.csv", "w") as fh:
        fh.write('id,addr\n1,"12 Main St\nFlat 2"\n2,"say ""hi"", ok"\n')
    df = files.read_quoted_csv(spark, f"{folder}/a.csv", "id int, addr string")
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, "12 Main St\nFlat 2"), (2, 'say "hi", ok')]


def test_delimited_collections_with_regex_separator(spark):
    folder = tempfile.mkdtemp(prefix="coll-")
    with open(f"{folder}/a.txt", "w") as fh:
        fh.write("1,ann,sql|spark,city:x|zip:9\n")
    df = files.read_delimited_collections(
        spark, folder, [("id", "int"), ("name", "string"), ("skills", "array"), ("details", "map")])
    row = df.first()
    assert row.id == 1 and row.skills == ["sql", "spark"] and row.details == {"city": "x", "zip": "9"}


def test_format_conversion_and_partition_overwrite(spark):
    folder = tempfile.mkdtemp(prefix="fmt-")
    df = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1)), (2, "b", dt.date(2024, 1, 2))],
                               "id int, s string, d date")
    back = files.convert_format(df, f"{folder}/orc", "orc")
    assert sorted(back.collect()) == sorted(df.collect())
    files.write_partitioned(df, f"{folder}/t", ["d"])
    files.overwrite_partitions(spark.createDataFrame([(3, "c", dt.date(2024, 1, 2))], df.schema), f"{folder}/t", ["d"])
    got = sorted((r.id, r.d) for r in spark.read.parquet(f"{folder}/t").collect())
    assert got == [(1, dt.date(2024, 1, 1)), (3, dt.date(2024, 1, 2))]


def test_manifest_roundtrip_and_load_by_name(spark):
    folder = tempfile.mkdtemp(prefix="manifest-")
    df = spark.createDataFrame([(i, f"n{i}") for i in range(20)], "id int, name string").repartition(3)
    manifest, back = files.manifest_roundtrip(df, folder)
    assert manifest.count() >= 1 and sorted(back.collect()) == sorted(df.collect())
    aligned = files.load_by_name(spark.createDataFrame([(1, "x")], "ID int, NAME string"),
                                 spark.createDataFrame([], "id bigint, name string, extra int").schema)
    assert tuple(aligned.first()) == (1, "x", None)


def test_incremental_extract_excludes_the_mark(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 2),)], "ts timestamp")
    newer, mark = files.incremental_extract(df, "ts", "2024-01-01 00:00:00")
    assert newer.count() == 1
    assert spark.range(1).select(mark).first()[0] == dt.datetime(2024, 1, 2)
    none, same = files.incremental_extract(df, "ts", "2024-02-01 00:00:00")
    assert none.count() == 0 and spark.range(1).select(same).first()[0] == dt.datetime(2024, 2, 1)


def test_ingest_new_files_loads_each_file_once(spark):
    folder = tempfile.mkdtemp(prefix="arrive-")
    os.makedirs(f"{folder}/in")
    schema = spark.createDataFrame([], "id int, v string").schema
    spark.createDataFrame([(1, "a")], schema).write.json(f"{folder}/in/f1")
    first = messages.ingest_new_files(spark, f"{folder}/in/*", "json", schema, f"{folder}/out", f"{folder}/chk")
    assert first.count() == 1
    spark.createDataFrame([(2, "b")], schema).write.json(f"{folder}/in/f2")
    second = messages.ingest_new_files(spark, f"{folder}/in/*", "json", schema, f"{folder}/out", f"{folder}/chk")
    assert sorted(r.id for r in second.collect()) == [1, 2]


def test_to_messages_and_registry_frame(spark):
    df = spark.createDataFrame([("t1", 3, None)], "id string, v int, note string")
    msg = messages.to_messages(df, ["id", "v"]).first()
    assert msg.key == "t1|3" and msg.value == '{"id":"t1","v":3}'
    framed = spark.createDataFrame([(bytearray(b"\x00\x00\x00\x01\x07abc"),)], "value binary")
    row = framed.select(messages.registry_schema_id("value").alias("sid"),
                        messages.registry_body("value").alias("body")).first()
    assert row.sid == 263 and bytes(row.body) == b"abc"


def test_column_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 5, 6), [1, 2], {"k": "v"}, None, "x")],
                               "ts timestamp, arr array<int>, m map<string,string>, n int, s string")
    row = df.select(*C.date_parts("ts"), C.element("arr", 5).alias("e"), C.lookup("m", "z").alias("l"),
                    C.safe_divide(F.lit(1), F.lit(0)).alias("q"), C.hours_after("ts", 2).alias("h")).first()
    assert (row.year, row.month, row.day, row.hour, row.weekday) == (2024, 3, 4, 5, "Monday")
    assert (row.e, row.l, row.q, row.h) == (None, None, None, dt.datetime(2024, 3, 4, 7, 6))
    filled = C.cast_and_fill(df.select("n", "s"), casts={"s": "int"}, defaults={"n": 0})
    assert tuple(filled.first()) == (0, None)


def test_flatten_nested_drops_empty_arrays(spark):
    df = spark.createDataFrame([(1, [([("a",), ("b",)],), ([],)]), (2, [])],
                               "id int, items array<struct<tags: array<struct<t: string>>>>")
    out = C.flatten_nested(df, ["items", "items.tags"], keep=["id"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "b")]


def test_document_filters_and_grouping(spark):
    df = spark.createDataFrame([("a", ("x", 5)), ("b", ("y", 15)), ("c", ("x", None))],
                               "id string, info struct<kind: string, n: int>")
    spec = {"$or": [{"info.kind": "y"}, {"info.n": {"$lt": 10}}]}
    assert sorted(r.id for r in documents.find_documents(df, spec).collect()) == ["a", "b"]
    grouped = documents.group_documents(df, {"kind": "info.kind"}, {"avg_n": ("avg", "info.n")})
    assert dict((r.kind, r.avg_n) for r in grouped.collect()) == {"x": 5.0, "y": 15.0}


def test_route_events(spark):
    df = spark.createDataFrame([('{"src": "shop.eu", "amt": 20, "who": {"id": 1}}',),
                                ('{"src": "shop.us", "amt": 50, "who": {"id": 2}}',),
                                ('{"src": "shop.eu", "amt": 5, "who": {"id": 3}}',)], "body string")
    out = documents.route_events(df, "body", "src string, amt int, who struct<id: int>",
                                 prefix={"src": "shop.eu"}, numeric={"amt": {"$gt": 10}},
                                 template={"customer": "who.id", "amount": "amt"})
    assert [tuple(r) for r in out.collect()] == [(1, 20)]


def test_table_edits(spark):
    t = spark.createDataFrame([(1, "a", 10.0), (2, None, 20.0)], "id int, name string, salary double")
    added = tables.insert_rows(t, spark.createDataFrame([(3,)], "id int"), defaults={"salary": 1.0})
    assert sorted(tuple(r) for r in added.collect())[-1] == (3, None, 1.0)
    upd = tables.update_where(t, F.col("name") == "a", {"salary": 11.0})
    assert sorted(r.salary for r in upd.collect()) == [11.0, 20.0]
    assert tables.delete_where(t, F.col("name") == "a").count() == 1
    assert tables.delete_where(t).count() == 0
    ev = tables.evolve_schema(t, add={"dept": "string"}, widen={"id": "bigint"}, drop=["salary"],
                              rename={"name": "full_name"})
    assert ev.columns == ["id", "full_name", "dept"] and dict(ev.dtypes)["id"] == "bigint"


def test_udf_forms(spark):
    udfs.sql_function(spark, "revenue_tier", [("amount", "DOUBLE")], "STRING",
                      "CASE WHEN amount > 100 THEN 'high' WHEN amount > 50 THEN 'mid' ELSE 'low' END")
    assert spark.sql("SELECT revenue_tier(75.0)").first()[0] == "mid"
    double = udfs.scalar_udf(lambda s: s * 2, "long")
    assert spark.range(3).select(double("id")).collect()[2][0] == 4
    out = udfs.map_records(spark.range(5), lambda r: {"id": r["id"] * 10} if r["id"] % 2 else None, "id long")
    assert sorted(r.id for r in out.collect()) == [10, 30]


def test_broadcast_join_checks_size(spark):
    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.createDataFrame([(i, str(i)) for i in range(5)], "k long, name string")

    def plan() -> str:
        joined = rel.broadcast_join(big, small, "k")
        assert joined.count() == 500
        return joined._jdf.queryExecution().sparkPlan().toString()

    assert "BroadcastHashJoin" in plan()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        assert "SortMergeJoin" in plan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_series_top_distinct_and_parents(spark):
    assert [r.n for r in rel.generate_series(spark, 1, 5).collect()] == [1, 2, 3, 4, 5]
    df = spark.createDataFrame([(5.0,), (5.0,), (4.0,), (None,)], "v double")
    assert [r.v for r in rel.top_k_distinct(df, "v", 2).collect()] == [5.0, 4.0]
    emp = spark.createDataFrame([(1, None), (2, 1), (3, 1), (4, 2)], "id int, manager int")
    assert sorted(r.id for r in rel.distinct_parents(emp, "id", "manager").collect()) == [1, 2]


def test_stream_dedupe_keeps_one_per_key(spark):
    folder = tempfile.mkdtemp(prefix="dedupe-")
    df = pd.DataFrame({"k": ["a", "a", "b"], "ts": pd.to_datetime(["2024-01-01", "2024-01-01", "2024-01-02"])})
    spark.createDataFrame(df).write.parquet(f"{folder}/in")
    stream = spark.readStream.schema("k string, ts timestamp").parquet(f"{folder}/in")
    jobs.run_to_sink(jobs.stream_dedupe(stream, ["k"], "ts"), f"{folder}/out", f"{folder}/chk")
    assert sorted(r.k for r in spark.read.parquet(f"{folder}/out").collect()) == ["a", "b"]


def test_json_readers_and_exports(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    with open(f"{folder}/lines.json", "w") as fh:
        fh.write('{"id": 1, "c": {"city": "x"}, "tags": ["a"]}\n{"id": 2, "c": null, "tags": []}\nnot json\n')
    schema = "id int, c struct<city: string>, tags array<string>"
    assert files.read_json_lines(spark, f"{folder}/lines.json", schema, drop_malformed=True).count() == 2
    with open(f"{folder}/doc.json", "w") as fh:
        fh.write('[\n {"id": 1,\n  "tags": ["a", "b"]},\n {"id": 2, "tags": []}\n]\n')
    assert files.read_json_document(spark, f"{folder}/doc.json", "id int, tags array<string>").count() == 2
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 12, 0, 0, 5)), (2, None)], "id int, ts timestamp")
    files.export_json(df, f"{folder}/out_json")
    text = "".join(open(os.path.join(f"{folder}/out_json", n)).read()
                   for n in os.listdir(f"{folder}/out_json") if n.endswith(".json"))
    assert "2024-01-01T12:00:00.000005Z" in text
    files.export_csv(df, f"{folder}/out_csv", single_file=True, quote_all=True)
    parts = [n for n in os.listdir(f"{folder}/out_csv") if n.endswith(".csv")]
    assert len(parts) == 1


def test_catalog_tables_and_views(spark):
    folder = tempfile.mkdtemp(prefix="catalog-")
    df = spark.createDataFrame([(1, "a")], "id int, s string")
    saved = tables.save_table(df, "saved_rows_t1", mode="overwrite", path=f"{folder}/saved")
    assert saved.count() == 1
    ext = tables.external_table(spark, "external_rows_t1", f"{folder}/saved", schema_ddl="id int, s string")
    assert ext.count() == 1
    view = tables.define_view(spark, "rows_view_t1", "SELECT id * 2 AS twice FROM external_rows_t1")
    assert view.first().twice == 2


def test_read_messages_from_a_file_stream(spark):
    folder = tempfile.mkdtemp(prefix="msgs-")
    spark.createDataFrame([("k1", '{"a": 1}'), ("k2", "{bad")], "key string, value string").write.parquet(f"{folder}/in")
    stream = messages.read_messages(spark, "parquet", {"path": f"{folder}/in"}, "a int",
                                    source_schema="key string, value string")
    assert stream.isStreaming
    jobs.run_to_sink(stream, f"{folder}/out", f"{folder}/chk")
    got = sorted((r.key, r.a, r._ok) for r in spark.read.parquet(f"{folder}/out").collect())
    assert got == [("k1", 1, True), ("k2", None, False)]


def test_frames_by_value_and_excluding_current(spark):
    from millrace.operators import windows
    df = spark.createDataFrame([("s", 100, 1), ("s", 150, 2), ("s", 400, 4)], "g string, amt int, v int")
    got = {r.amt: r.t for r in windows.value_range_sum(df, ["g"], "amt", "v", 100, 200, "t").collect()}
    assert got == {100: 3, 150: 3, 400: 4}
    ex = {r.amt: r.e for r in windows.total_excluding_current(df, ["g"], "v", "e").collect()}
    assert ex == {100: 6, 150: 5, 400: 3}
