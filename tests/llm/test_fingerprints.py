"""Fingerprints against the same tree in plain Python."""

import hashlib

from pyspark.sql import functions as F

from mercato.llm.merkle import SECTION, SHOWN, fingerprint, likeness
from tests.llm.corpus import documents, odd_rows, prose


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_roots_hash_the_sections(spark):
    texts = [*(r[1] for r in odd_rows()), "\n", "\n\n", "\n" * 20, "a\n", "\n".join(prose(i, 9) for i in range(40))]
    rows = [(i, t, None, None, 0, 0, None, None, None) for i, t in enumerate(texts)]
    roots = {}
    for r in documents(spark, rows).select("text", fingerprint(F.col("text")).alias("mark")).collect():
        lines = (r.text or "").split("\n")
        sections = [sha("\n".join(lines[i : i + SECTION])) for i in range(0, len(lines), SECTION)]
        root, shown, pieces = r.mark.split(";")
        assert root == sha(" ".join(sections)) and shown.split(" ") == [s[:SHOWN] for s in sections]
        assert pieces.count("/") == len(lines) - 1
        assert roots.setdefault(root, r.text or "") == (r.text or "")


def test_fingerprints_of_no_documents(spark):
    marks = documents(spark, []).select(likeness(fingerprint(F.col("text")), fingerprint(F.col("copies"))))
    assert marks.collect() == []
