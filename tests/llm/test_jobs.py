"""The corpus jobs over a data folder: held-out rows, thresholds and digests."""

import hashlib
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from sieve.llm import jobs
from sieve.sources.tables import read_table


# The smaller table holds too few toxic texts to learn from (37).
@pytest.mark.parametrize(("folder", "job", "label", "folds", "fold", "threshold"), [
    ("sf0.01", jobs.classify_quality, "quality", 3, 1, 0.5), ("sf0.1", jobs.score_toxicity, "toxic", 4, 2, 0.3)])
def test_classifiers_on_held_out_rows(spark, data_root, folder, job, label, folds, fold, threshold):
    data = f"{data_root}/{folder}"
    rows = job(spark, data).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in read_table(spark, data, "documents").collect())
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % folds == fold) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= threshold) for r in rows)
    labels = {r.doc_id: r[label] for r in read_table(spark, data, "labels").collect()}
    judged = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(judged) > 30 and sum(p == wanted for p, wanted in judged) >= 0.9 * len(judged)
    marked = [p for p, wanted in judged if wanted]
    assert sum(marked) >= 0.8 * len(marked)


def test_digests_of_encoded_texts(spark, sf001):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    found = {r.doc_id: r for r in jobs.encode_and_decode(spark, sf001).collect()}
    for doc in read_table(spark, sf001, "documents").collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert found.pop(doc.doc_id)[1:4] == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert not found
