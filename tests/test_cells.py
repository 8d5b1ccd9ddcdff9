"""Label-store reads and writes on small hand-built cells."""

from pyspark.sql import functions as F

from sieve.operators import cells as C

SCHEMA = "row_key string, family string, qualifier string, version bigint, value string, write_seq bigint"


def _cells(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _maps(df):
    return {(r.row_key, r.version): dict(r.row_data) for r in df.collect()}


def test_stored_cells_resolve_rewrites_nulls_and_empty_family(spark):
    cells = _cells(spark, [
        ("r", "", "q", 1, "old", 1), ("r", "default", "q", 1, "new", 2),
        ("r", "default", "q", 1, "new", 2), ("r", "default", "q", 2, None, 3),
    ])
    got = C.stored_cells(cells).collect()
    assert [(r.family, r.version, r.value) for r in got] == [("default", 1, "new")]
    assert [tuple(r) for r in C.scan_cells(cells).collect()] == [("r", "default", "q", 1, "new")]


def test_multi_get_rows_never_share_data(spark):
    cells = _cells(spark, [("r1", "default", "a", 5, "x", 1), ("r2", "default", "b", 5, "y", 2)])
    keys = spark.createDataFrame([("r1",), ("r2",), ("r2",), ("absent",)], "phone_id string")
    assert _maps(C.multi_get(cells, keys)) == {("r1", 5): {"a": "x"}, ("r2", 5): {"b": "y"}}


def test_entities_greatest_family_wins_and_no_carry_forward(spark):
    cells = _cells(spark, [("r", "default", "q", 1, "d", 1), ("r", "stats", "q", 1, "s", 2),
                           ("r", "default", "p", 2, "v2", 3)])
    assert _maps(C.entities(cells)) == {("r", 1): {"q": "s"}, ("r", 2): {"p": "v2"}}


def test_entities_to_cells_skips_empty_null_maps_and_values(spark):
    ents = spark.createDataFrame(
        [("r", 1, {}), ("r", 1, None), ("r", 2, {"a": None, "b": "x"}), ("r", 2, {"b": "y"})],
        "row_key string, version bigint, entity map<string,string>")
    got = [tuple(r) for r in C.entities_to_cells(ents).collect()]
    assert got == [("r", "default", "b", 2, "y")]


def test_delete_version_only_in_default_family(spark):
    rows = [("r", fam, "q", v, f"{fam}{v}", v) for fam in ("default", "stats") for v in (1, 2, 3)]
    cells = _cells(spark, rows)
    req = spark.createDataFrame([("r", 2)], "row_key string, version bigint")
    left = {(r.family, r.version) for r in C.delete_version(cells, req).collect()}
    assert left == {("default", 1), ("default", 3), ("stats", 1), ("stats", 2), ("stats", 3)}


def test_rewrite_family_copies_every_qualifier(spark):
    cells = _cells(spark, [("r", "stats", q, 1, q, 1) for q in ("a", "b", "c")])
    got = C.rewrite_family(cells, "stats", "archive", 9).collect()
    assert sorted((r.family, r.qualifier, r.version) for r in got) == [
        ("archive", "a", 9), ("archive", "b", 9), ("archive", "c", 9)]


def test_row_range_is_byte_order(spark):
    cells = _cells(spark, [(k, "default", "q", 1, "v", 1) for k in ("10", "9", "B", "a")])
    got = sorted(r.row_key for r in C.scan_row_range(cells, "9", "a").collect())
    assert got == ["9", "B"]


def test_page_by_key_cursor(spark):
    cells = _cells(spark, [(k, "default", "q", v, "x", v) for k in ("k1", "k2", "k3") for v in (1, 2)])
    page = C.page_by_key(cells, "", 2).collect()
    assert len(page) == 4 and {r.next_start_row for r in page} == {"k3"}
    last = C.page_by_key(cells, "k3", 2).collect()
    assert len(last) == 2 and {r.next_start_row for r in last} == {None}


def test_retain_versions_caps_each_cell(spark):
    cells = _cells(spark, [("r", "default", "q", v, str(v), v) for v in range(10)])
    kept = C.retain_versions(C.stored_cells(cells), 3).collect()
    assert sorted(r.version for r in kept) == [7, 8, 9]


def test_sets_to_cells_sorted_distinct_and_empty(spark):
    t = spark.createDataFrame([("p1", ["b", "a", "b", None]), ("p2", []), ("p3", None)],
                              "phone_id string, labels array<string>")
    got = {r.row_key: r.value for r in C.sets_to_cells(t, "phone_id", "labels", "default", "labels", 1).collect()}
    assert got == {"p1": "a,b", "p2": ""}


def test_table_to_cells_round_trips_through_entities(spark):
    t = spark.createDataFrame([("p1", "vip", None, 5, 1000)], "phone_id string, tag string, city string, score int, v bigint")
    cells = C.table_to_cells(t, "phone_id", ["tag", "city", "score"], F.col("v"))
    ents = C.entities(cells.withColumn("write_seq", F.lit(1)))
    assert _maps(ents) == {("p1", 1000): {"tag": "vip", "score": "5"}}


def test_latest_column_without_family_gives_every_column(spark):
    cells = _cells(spark, [("p1", "default", "a", 1, "x", 1), ("p1", "stats", "b", 2, "y", 2),
                           ("p1", "stats", "b", 3, "z", 3), ("p2", "default", "a", 1, "w", 4)])
    keys = spark.createDataFrame([("p1",)], "phone_id string")
    got = sorted(tuple(r) for r in C.get_latest_column(cells, keys, None, None).collect())
    assert got == [("p1", "default", "a", 1, "x"), ("p1", "stats", "b", 3, "z")]


def test_null_value_replacement(spark):
    ents = spark.createDataFrame([("r", 1, {"a": None})], "row_key string, version bigint, entity map<string,string>")
    got = [tuple(r) for r in C.entities_to_cells(ents, null_value="").collect()]
    assert got == [("r", "default", "a", 1, "")]


def test_pairs_default_version_is_write_time(spark):
    import time
    pairs = spark.createDataFrame([("k", "v")], "k string, v string")
    before = int(time.time() * 1000)
    got = C.pairs_to_cells(pairs, "k", "v", "default", "q").collect()[0]
    assert got.version >= before - 1000


def test_page_by_key_with_many_cells_per_key(spark):
    rows = [(k, "default", f"q{q}", v, "x", v) for k in ("k1", "k2", "k3", "k4")
            for q in range(3) for v in range(4)]
    cells = _cells(spark, rows)
    page = C.page_by_key(cells, "k1", 2).collect()
    assert {r.row_key for r in page} == {"k1", "k2"}
    assert len(page) == 8 and {r.next_start_row for r in page} == {"k3"}
    page = C.page_by_key(cells, "", 3).collect()
    assert {(r.row_key, r.next_start_row) for r in page} == {("k1", "k4"), ("k2", "k4"), ("k3", "k4")}
