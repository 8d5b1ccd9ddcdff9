"""The search index against searches of the store itself."""

from sieve.operators import cells as C
from sieve.operators.search_index import SearchIndex

CELLS = "row_key string, family string, qualifier string, version long, value string, write_seq long"


def test_searches_follow_changes(spark, tmp_path):
    rows = [("p1", "", "city", 1, "Rome", 1), ("p1", "default", "city", 1, "Oslo", 2), ("p1", "default", "city", 2, "Rome", 3),
            ("p2", "stats", "city", 1, "Rome", 4), ("p2", "default", "tag", 1, "", 5), ("p3", "archive", "city", 1, "Rome", 6),
            ("p4", "default", "city", 1, None, 7)]
    stored = spark.createDataFrame(rows, CELLS)
    index = SearchIndex(spark, str(tmp_path))
    index.build(stored)

    def found(value, attribute="city"):
        return sorted(map(tuple, index.find(attribute, value).collect()))

    assert found("Rome") == [("p1", 2), ("p2", 1), ("p3", 1)]
    assert (found("Oslo"), found("rome"), found("", "tag")) == ([("p1", 1)], [], [("p2", 1)])

    waves = [[("p1", 2, {"city": "Oslo"}), ("p2", 1, {"city": "Oslo"}), ("p3", 1, {"city": "Bern"}), ("p5", 1, None)],
             [("p1", 2, {"city": "Rome", "tag": None}), ("p1", 1, {"city": "Bern"}), ("p1", 1, {"city": "Aix"})]]
    for wave in waves:
        index.add_entities(spark.createDataFrame(wave, "row_key string, version long, entity map<string,string>"))
    expected = {"Rome": [("p1", 2), ("p2", 1)], "Oslo": [], "Bern": [("p1", 1), ("p3", 1)], "Aix": []}
    entries = sorted(map(tuple, index.entries().collect()))
    for _ in range(2):
        assert {value: found(value) for value in expected} == expected
        assert sorted(map(tuple, index.entries().collect())) == entries
        index.compact()


def test_search_reads_one_bucket(spark, tmp_path):
    rows = [(f"p{i}", "default", "city", 1, f"Town {i % 50}", i) for i in range(500)]
    cells = spark.createDataFrame(rows, CELLS)
    index = SearchIndex(spark, str(tmp_path))
    index.build(cells)
    hits = index.find("city", "Town 7")
    assert hits.count() == C.search_entities(cells, {"city": "Town 7"}).count() == 10
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
