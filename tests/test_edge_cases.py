"""Hand-written inputs for the subtle rules of each operator.  All rows here
are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berth import layout
from berth.operators import cleaning, explore, metrics, registry, splits
from berth.sources import delivered_csv, tables


def test_csv_quoted_field_with_commas_and_doubled_quotes(spark):
    lines = spark.createDataFrame(
        [("f.csv", 1, "a,b,c"), ("f.csv", 2, '1,"Roe, A ""B, C"" D",5')], "file_name string, line_no long, line string")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.LongType())])
    rows = delivered_csv.parse_lines(lines, schema, key="a").collect()
    assert [(r.a, r.b, r.c, r.good) for r in rows] == [(1, 'Roe, A "B, C" D', 5, True)]


def test_csv_line_rules(spark):
    long_name = "X" * 20000
    header = ",".join(layout.PASSENGER_COLUMNS)
    lines = [
        (1, "\ufeff" + header),
        (2, f'1,0,3,"{long_name}, Mr. Y",male,22.0,1,0,T1,7.25,,S\r'),
        (3, ""),
        (4, "\r"),
        (5, "2,1,third,Name,female,30.0,0,0,T2,NaN,C1,C"),
        (6, "3,1,1,Name,female,unknown,0,0,T3,10.0,,S"),
        (7, "4,1,1,Name,female"),
        (8, "5,1,1,Name,female,1.0,0,0,T5,1.0,,S,extra"),
        (9, ",1,1,Name,female,1.0,0,0,T6,1.0,,S"),
        (10, '6,0,2,"Quote ""Q""",male,NaN,0,0,T7,NaN,,'),
    ]
    df = spark.createDataFrame([("f.csv", n, s) for n, s in lines], "file_name string, line_no long, line string")
    parsed = {r.line_no: r for r in delivered_csv.parse_lines(df).collect()}
    assert set(parsed) == {2, 5, 6, 7, 8, 9, 10}
    assert parsed[2].good and parsed[2].Name == f"{long_name}, Mr. Y" and parsed[2].Embarked == "S"
    assert not parsed[5].good and not parsed[6].good and not parsed[7].good and not parsed[8].good
    assert not parsed[9].good
    assert parsed[10].good and parsed[10].Name == 'Quote "Q"' and parsed[10].Embarked is None
    audit = delivered_csv.file_audit(df).first()
    assert (audit.n_lines, audit.n_good, audit.n_bad, audit.n_blank, audit.delivered) == (10, 2, 5, 2, 1)
    assert audit.has_bom and audit.crlf


def test_csv_scan_reads_written_file(spark, tmp_path):
    header = ",".join(layout.PASSENGER_COLUMNS)
    lines = [(1, header), (2, '7,1,2,"Doe, J",female,NaN,0,0,T,oops,,Q'), (3, "8,0,3,Short,male")]
    df = spark.createDataFrame([("g.csv", n, s) for n, s in lines] * 2, "file_name string, line_no long, line string")
    path = delivered_csv.write_delivered_file(df, "g.csv", str(tmp_path / "g"), lines_per_part=1)
    rows = delivered_csv.csv_scan(spark, path, header=False).orderBy("PassengerId").collect()
    assert len(rows) == 2
    assert rows[0].Name == "Doe, J" and rows[0].Fare is None and rows[0].Embarked == "Q"
    assert rows[1].Sex == "male" and rows[1].Age is None


def test_drop_columns_ignores_case_and_unknown_names(spark):
    df = spark.createDataFrame([(1, "a")], "PassengerId long, Name string")
    assert cleaning.drop_columns(df, "PASSENGERID", "nope").columns == ["Name"]
    assert cleaning.rename_columns(df, {"Missing": "X", "Name": "N"}).columns == ["PassengerId", "N"]


def test_drop_missing_keeps_empty_strings(spark):
    df = spark.createDataFrame([(1.0, "b"), (float("nan"), "a"), (None, "c"), (2.0, ""), (4.0, "c")],
                               "x double, c string")
    assert sorted(r.x for r in cleaning.drop_missing(df).collect()) == [1.0, 2.0, 4.0]


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "PassengerId")
    one = {r.PassengerId: r.part for r in splits.keyed_split(df.coalesce(1), "PassengerId").collect()}
    four = {r.PassengerId: r.part for r in splits.keyed_split(df.repartition(4), "PassengerId").collect()}
    assert one == four
    assert set(one.values()) == {"train", "test"}


def test_describe_string_column(spark):
    df = spark.createDataFrame([("10",), ("A/5",), ("30",)], "t string")
    row = explore.describe_columns(df).first()
    assert (row["count"], row["mean"], row["min"], row["max"]) == (3, 20.0, "10", "A/5")


def test_dictionary_order_and_unseen_values(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("",), ("c",), ("",)], "c string")
    d = cleaning.category_dictionary(df, ["c"]).orderBy("index").collect()
    assert [r.value for r in d] == ["", "c", "a", "b"]
    model = cleaning.fit_indexers(df, ["c"])
    assert list(model.labelsArray[0]) == ["", "c", "a", "b"]
    unseen = spark.createDataFrame([("q",), ("a",)], "c string")
    out = {r.c: (r.c_index, r.status) for r in cleaning.index_categories(model, unseen, "status").collect()}
    assert out == {"q": (None, "unseen"), "a": (2.0, "ok")}
    with pytest.raises(Exception):
        cleaning.index_categories(model, unseen).collect()


def test_baseline_tie_predicts_smallest_label(spark):
    train = spark.createDataFrame([(0,), (1,)], "Survived int")
    assert metrics.majority_label(train, "Survived") == 0.0
    assert metrics.majority_label(train.where("false"), "Survived") == 0.0


def test_drop_tables_twice_is_harmless(spark, tmp_path):
    tables.create_database(spark, "edge_drop_db", str(tmp_path / "db"))
    tables.table_write(spark.range(3), "t1", "edge_drop_db")
    assert tables.drop_tables(spark, "edge_drop_db", ["t1", "t2"]) == ["t1"]
    assert tables.drop_tables(spark, "edge_drop_db", ["t1", "t2"]) == []
    assert not spark.catalog.databaseExists("edge_drop_db")


def _events(spark, rows):
    return spark.createDataFrame(rows, "seq long, name string, action string, version int, stage string, source string")


def test_registry_latest_production_and_deletion(spark):
    rows = [(1, "m", "register", None, None, "r1"), (2, "m", "register", None, None, "r2"),
            (3, "m", "transition", 2, "Production", None), (4, "m", "transition", 1, "production", None)]
    life = registry.lifecycle(registry.annotate(_events(spark, rows)))
    assert registry.latest_in_stage(life, "m") == (2, "r2")
    rows += [(5, "m", "delete_version", 2, None, None), (6, "m", "transition", 2, "Production", None)]
    life = registry.lifecycle(registry.annotate(_events(spark, rows)))
    assert registry.latest_in_stage(life, "m") == (1, "r1")
    rows += [(7, "m", "delete_model", None, None, None), (8, "m", "register", None, None, "r3")]
    life = registry.lifecycle(registry.annotate(_events(spark, rows)))
    live = {(r.version, r.stage) for r in registry.live_versions(life).collect()}
    assert live == {(3, "None")}
    with pytest.raises(LookupError):
        registry.latest_in_stage(life, "m")


def test_ordered_counts_sort_nulls_first(spark):
    df = spark.createDataFrame([(3, 0), (None, 1), (1, 1), (3, 0), (1, 0)], "Pclass int, Survived int")
    rows = explore.ordered_counts(df, ["Pclass", "Survived"], ["Pclass"]).collect()
    assert [r.Pclass for r in rows] == [None, 1, 1, 3]
    assert sum(r.n for r in rows) == 5


def test_split_without_key_is_disjoint_and_exhaustive(spark):
    df = spark.range(0, 1000)
    train, test = splits.train_test_split(df, (0.8, 0.2), seed=10)
    a, b = {r.id for r in train.collect()}, {r.id for r in test.collect()}
    assert not a & b and len(a | b) == 1000
    keyed_train, keyed_test = splits.train_test_split(df.withColumnRenamed("id", "PassengerId"), key="PassengerId")
    assert keyed_train.count() + keyed_test.count() == 1000


def test_upsert_twice_changes_nothing(spark, tmp_path):
    from berth.plans import ingest
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in layout.PASSENGER_SCHEMA.fields)
    stored = spark.createDataFrame([(1, 0, 3, "A", "male", 20.0, 0, 0, "T1", 7.0, None, "S")] * 2
                                   + [(2, 1, 1, "B", "female", 30.0, 1, 0, "T2", 70.0, "C1", "C")], schema)
    updates = spark.createDataFrame(
        [("f1.csv", 5, 1, 1, 3, "A", "male", 21.0, 0, 0, "T1", 7.0, None, "S"),
         ("f2.csv", 2, 1, 0, 3, "A2", "male", 22.0, 0, 0, "T1", 7.0, None, "S"),
         ("f1.csv", 9, 3, 1, 2, "C", " female", None, 0, 0, "T3", 9.0, None, "Q")],
        "file_name string, line_no long, " + schema)
    tables.create_database(spark, "edge_upsert_db", str(tmp_path / "db"))
    tables.table_write(stored, "raw", "edge_upsert_db")
    once = sorted(ingest.upsert_into(spark, "edge_upsert_db", "raw", updates).collect())
    twice = sorted(ingest.upsert_into(spark, "edge_upsert_db", "raw", updates).collect())
    assert once == twice
    assert [(r.PassengerId, r.Name) for r in once] == [(1, "A2"), (2, "B"), (3, "C")]


def test_command_line_finds_jobs():
    from berth.__main__ import find_job
    from berth.plans import evaluation
    from berth.streaming import jobs
    assert find_job("test_accuracy") is evaluation.test_accuracy
    assert find_job("dedupe_feed_stream") is jobs.dedupe_feed_stream
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_replace_table_swaps_rows(spark, tmp_path):
    tables.create_database(spark, "edge_replace_db", str(tmp_path / "db"))
    tables.table_write(spark.range(3), "t", "edge_replace_db")
    current = tables.table_scan(spark, "t", "edge_replace_db")
    tables.replace_table(spark, current.where("id > 0"), "t", "edge_replace_db")
    assert sorted(r.id for r in tables.table_scan(spark, "t", "edge_replace_db").collect()) == [1, 2]
