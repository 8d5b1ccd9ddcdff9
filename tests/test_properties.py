"""Properties: random inputs against the brute force, round trips, paging,
and independence from the number of partitions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sieve.operators import cells as C
from sieve.operators import dedup as D
from sieve.sources.tables import read_table
from test_dedup import T0, brute_force, _classify

# Made-up message lines for the test: a few keys, some malformed.
LINES = ["1\t100\ta\t9\tm1", "1\t100\tb\t9\tm1", "2\t200\ta\t9\tm2", "3\t300\ta\t9\t", "", " \t \ta\t \t "]
FILES = ["a.txt", "b.txt", "a.1.txt"]
DAYS = [0, 1, 30, 59, 60, 61, 90, 119, 120, 121, 125, 181, 182, 250]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(FILES), st.sampled_from(LINES), st.sampled_from(DAYS),
                          st.integers(0, 1)), min_size=1, max_size=25),
       st.booleans())
def test_random_deliveries_match_brute_force(spark, rows, with_ledger):
    data = [(f, l, T0 + dt.timedelta(days=d, seconds=s)) for f, l, d, s in rows]
    ledger = ()
    if with_ledger:
        from test_dedup import _key
        ledger = ((_key(LINES[0]), "OLD", T0 - dt.timedelta(days=20)),)
    assert _classify(spark, data, ledger) == brute_force(data, ledger)


def test_entities_round_trip(spark, data_root):
    ents = read_table(spark, f"{data_root}/odd", "label_entities")
    cells = C.entities_to_cells(ents).withColumn("write_seq", F.lit(1))
    back = {(r.row_key, r.version): dict(r.row_data) for r in C.entities(cells).collect()}
    expected = {}
    for r in ents.collect():
        for k, v in (r.entity or {}).items():
            if v is not None:
                slot = expected.setdefault((r.row_key, r.version), {})
                slot[k] = max(slot.get(k, v), v)
    assert back == expected


def test_pages_add_up_to_the_full_scan(spark, data_root):
    cells = read_table(spark, f"{data_root}/odd", "label_cells")
    full = {(r.row_key, r.version) for r in C.entities(cells).collect()}
    seen, start, pages = set(), "", 0
    while start is not None:
        page = C.page_by_key(cells, start, 150).collect()
        seen |= {(r.row_key, r.version) for r in page}
        nxt = {r.next_start_row for r in page}
        assert len(nxt) <= 1
        start = nxt.pop() if nxt else None
        pages += 1
    assert seen == full and pages > 1


def test_partitioning_never_changes_results(spark, sf001):
    lines = read_table(spark, sf001, "sms_lines")
    ledger = read_table(spark, sf001, "seen_ledger")
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(D.classify_lines(lines.repartition(int(parts)), ledger))
        results[-1] = results[-1].groupBy("status", "winner_file_no").count().collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(results[0]) == sorted(results[1])


CELL_WRITES = st.lists(st.tuples(
    st.sampled_from(["r1", "r2", "R3"]), st.sampled_from(["", "default", "stats"]),
    st.sampled_from(["a", "b"]), st.integers(1, 4),
    st.one_of(st.none(), st.sampled_from(["x", "y", "", "Z"])), st.integers(1, 6)),
    min_size=1, max_size=30)


def _model(writes):
    """Stored view, newest cells and entity maps of a write log, in Python."""
    stored = {}
    for rk, fam, q, v, val, seq in writes:
        if val is None:
            continue
        key = (rk, fam or "default", q, v)
        stored[key] = max(stored.get(key, (seq, val)), (seq, val))
    stored = {k: val for k, (seq, val) in stored.items()}
    newest = {}
    for (rk, fam, q, v), val in stored.items():
        if (rk, fam, q) not in newest or newest[(rk, fam, q)][0] < v:
            newest[(rk, fam, q)] = (v, val)
    ents = {}
    for (rk, fam, q, v), val in sorted(stored.items()):
        ents.setdefault((rk, v), {})[q] = val      # families in ascending order: the greatest wins
    return stored, newest, ents


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(CELL_WRITES)
def test_cell_reads_match_model(spark, writes):
    cells = spark.createDataFrame(writes, "row_key string, family string, qualifier string, "
                                          "version bigint, value string, write_seq bigint")
    stored, newest, ents = _model(writes)
    assert {(r[0], r[1], r[2], r[3]): r[4] for r in C.stored_cells(cells).collect()} == stored
    assert {(r[0], r[1], r[2]): (r[3], r[4]) for r in C.newest_cells(cells).collect()} == newest
    assert {(r.row_key, r.version): dict(r.row_data) for r in C.entities(cells).collect()} == ents
