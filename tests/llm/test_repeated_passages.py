"""Removal of repeated passages against a plain scan. Texts are made up here."""

from __future__ import annotations

import hashlib
import random

from tidepool.llm.repeated_passages import document_repeats


def plain_repeats(docs, window=20):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = [w for w in (text or "").encode().split()]
        gone = set()
        for at in range(len(words) - window + 1):
            part = tuple(words[at: at + window])
            if part in seen:
                gone |= set(range(at, at + window))
            seen.add(part)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_repeats(spark, tmp_path):
    rng = random.Random(4)
    word = lambda n: " ".join(f"w{rng.randrange(300)}" for _ in range(n))
    passage, exact = word(60), word(20)
    texts = ["", None, word(19), exact, f"{word(5)}\n{exact} {word(5)}", "same " * 100, "same " * 19, passage,
             f"{word(30)} {passage} {word(9)} {passage}", passage[:150], "É é " + passage, word(3000)]
    texts += [texts[-1]] * 3 + [f"{exact} {word(4)}" for _ in range(30)]
    docs = [(7 * i, t) for i, t in enumerate(texts)]
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, places string") \
        .write.parquet(f"{tmp_path}/a/documents.parquet")
    assert {r.doc_id: tuple(r)[1:] for r in document_repeats(spark, f"{tmp_path}/a").collect()} == plain_repeats(docs)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_repeats(spark, f"{tmp_path}/none").count() == 0
