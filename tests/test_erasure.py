"""Erasing phones from all tables at once."""

from sieve.plans.erasure import PhoneTables
from sieve.session import scratch_path


def test_a_failed_run_changes_nothing_and_can_be_repeated(spark):
    # Made-up phones and messages.
    first = {
        "phone_profiles": spark.createDataFrame([("1", "student"), ("2", None)], "phone_id string, tag string"),
        "sms_lines": spark.createDataFrame([("1\t5\tapp\t9\thi",), ("1,5,app",), ("1",), ("11\t5",), ("2\t1",), ("2\t1",)], "line string"),
        "label_cells": spark.createDataFrame([("1", "x"), ("3", "y")], "row_key string, value string"),
        "label_entities": spark.createDataFrame([("2",)], "row_key string"),
    }
    store = PhoneTables(spark, scratch_path(spark, "erasure"), first)
    # What a run leaves that stopped after its second table.
    for name in ("phone_profiles", "sms_lines"):
        first[name].limit(0).write.parquet(f"{store.root}/version=1/{name}")
    assert store.tables()["sms_lines"].count() == 6
    phones = spark.createDataFrame([("1",), ("1",), ("8",)], "phone_id string")
    assert sorted(map(tuple, store.erase(phones).collect())) == [
        ("1", "label_cells", 1), ("1", "phone_profiles", 1), ("1", "sms_lines", 3)]
    assert sorted(r.line for r in store.tables()["sms_lines"].collect()) == ["11\t5", "2\t1", "2\t1"]
    assert {n: t.count() for n, t in store.tables().items()} == {
        "phone_profiles": 1, "sms_lines": 3, "label_cells": 1, "label_entities": 1}
    assert store.erase(phones).count() == 0
