"""The five stages on a small made-up table of documents."""

import random

import corpus_pipeline as P
from sieve.sources.tables import table_path


def made_up_documents():
    """Ordinary texts, junk that the labels mark, copies and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(3000)]
    rows = []
    for i in range(400):
        text = " ".join(rng.choices(words, k=rng.randint(60, 120)))
        if i % 4 == 0:
            text = " ".join(rng.choices(["$$$", "click!!", "WIN|WIN", "&&&", "f#r#e#e"], k=80))
        rows.append((i, text, "en" if i % 3 else "de", "hot" if i % 5 else None))
    copied = rows[1]
    rows += [(500 + k, copied[1], *copied[2:]) for k in range(20)]
    rows += [(600, None, "en", "hot"), (601, "", None, None), (602, "two words", "en", "hot"), (None, rows[2][1], "en", "hot")]
    return [(*row, f"topic {row[0]}", -1.0, "mine") for row in rows]


def test_stages_on_odd_rows_and_clashing_columns(spark, tmp_path):
    rows = made_up_documents()
    schema = "doc_id long, text string, lang string, source string, topic string, score double, kept string"
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)], "doc_id long, quality int")
    labels.write.parquet(table_path(str(tmp_path), "labels"))
    stages = dict(P.STAGES)
    last = stages.pop("bpe encoding")
    given, before = {row[4]: row for row in rows}, docs
    counts = []
    for name, stage in stages.items():
        after = P.materialize(stage(spark, before, str(tmp_path)), "stage")
        found = [tuple(r) for r in after.collect()]
        assert after.columns == docs.columns, name
        assert all(row == given[row[4]] for row in found), name  # no column was overwritten
        assert stage(spark, before.limit(0), str(tmp_path)).count() == 0, name
        counts.append(len(found))
        before = after
        if name == "quality classifier":
            ordinary = [r for r in found if r[0] is not None and r[0] < 400]
            assert len(ordinary) == 300 and all(r[0] % 4 for r in ordinary)
        if name == "quality rules":
            assert not {r[0] for r in found} & {600, 601, 602}
        if name == "simhash near-duplicates":
            assert len([r for r in found if r[1] == given["topic 1"][1]]) == 1
    assert counts == sorted(counts, reverse=True) and counts[-1] > 100
    coded = last(spark, before, str(tmp_path)).collect()
    assert {r.doc_id: r.decoded_text for r in coded} == {r.doc_id: r.text for r in before.collect()}
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in coded)
