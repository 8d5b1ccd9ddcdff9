"""Functions called once per file."""

from sieve.operators import per_file as P

# Made-up lines for the test.
ROWS = [("a.txt", "2"), ("b.txt", ""), ("a.txt", "1"), ("c d.txt", "é\t"), ("a.txt", "2"), (None, "lost")]


def _lines(spark):
    return spark.createDataFrame(ROWS, "file_name string, line string").repartition(3)


def test_first_line_of_each_file(spark):
    got = P.transform_by_file(_lines(spark), lambda name, lines: [(next(lines), name)], "first string, name string")
    assert sorted(map(tuple, got.collect())) == [("", "b.txt"), ("1", "a.txt"), ("é\t", "c d.txt")]


def test_any_number_of_rows_per_file(spark):
    def repeated(name, lines):
        return ((line, n) for line in lines if line for n in range(12_000))

    got = P.transform_by_file(_lines(spark), repeated, "line string, n int")
    assert got.count() == 4 * 12_000
    assert got.select("line").distinct().count() == 3


def test_one_call_for_a_file_of_many_batches(spark):
    lines = spark.range(50_000).selectExpr("'big' AS file_name", "CAST(id % 7 AS string) AS line")

    def in_order(name, lines):
        seen = list(lines)
        yield name, len(seen), seen == sorted(seen)

    assert [tuple(r) for r in P.transform_by_file(lines, in_order, "name string, n int, ok boolean").collect()] == [
        ("big", 50_000, True)]


def test_no_files(spark):
    assert P.file_digests(_lines(spark).where("false")).collect() == []
