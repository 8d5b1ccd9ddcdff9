"""Personal data by format against plain patterns, and by context.

All addresses, numbers and accounts here are made up for the test.
"""

import random
import re

from sieve.llm import jobs
from sieve.llm import private_data as P

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly_found(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in twice) % 10 == 0
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), rank, m.end()))
    return sorted(found)


def test_known_formats_match_plain_patterns():
    rng = random.Random(4)
    pieces = ["a@b.co", "x_y%z@", "@", ".", "..", "1.2.3.4", "255.0.0.256", "007.1.1.1", "4111111111111111",
              "4111 1111-1111 1111", "+1 (555) 010-0199", "+", "+4", " ", "-", "é", "12", "٣", "\n", "0" * 13, "@c-d.e"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        assert P.known_formats(text) == plainly_found(text), text


def test_long_texts_without_matches_take_no_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "@" * 300_000, "a@" * 100_000, "+1 " * 100_000):
        P.mentions(text)


def test_contexts_find_other_formats(spark):
    lines = [f"please call me at +1 (555) 010-{i:04} today" for i in range(1000, 1040)]
    # Unseen formats: a local number in a known context, then known itself in a new one.
    lines += [f"please call me at 555-{i:04} now" for i in range(2000, 2003)]
    lines += ["lost: 555-2001", "built in 2001-2002 by 555 people", "the part 990-1234 fits", None, "", "x" * 200_000]
    rows = [(i, t) for i, t in enumerate(lines)] + [(40, lines[40]), (None, lines[41])]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' as kind", "1 as spans")
    got = P.find_private_data(df).collect()
    assert len(got) == len(rows)
    spans = {r.doc_id: [(s.kind, lines[r.doc_id][s.start:s.end]) for s in r.spans] for r in got if r.doc_id is not None}
    assert spans[0] == [("phone", "+1 (555) 010-1000")]
    assert [spans[i] for i in (40, 41, 42, 43)] == [[("phone", t)] for t in ("555-2000", "555-2001", "555-2002", "555-2001")]
    assert all(spans[i] == [] for i in range(44, len(lines)))
    assert all(r.known == [] for r in got if r.doc_id is None or r.doc_id >= 40)
    assert P.find_private_data(df.limit(0)).count() == 0


def test_report_counts_and_lists(spark, tmp_path):
    rows = [(1, "a@b.co or +1 (555) 010-0199, 4111 1111 1111 1111"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = jobs.find_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (1, 0, 1, 1)
    assert first.spans == "email:0:6,phone:10:27,card:29:48"
    assert (second.n_email, second.spans) == (0, "")
