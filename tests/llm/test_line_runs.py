"""Line counts that go on from one batch of documents to the next, against plain counting; all lines are made up."""

from __future__ import annotations

import random
from collections import Counter

from tallyframe.llm import line_dedup


def test_later_documents_continue_saved_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_dedup, "FANOUT", 2)
    rng = random.Random(4)
    texts = ["\n".join(f"line {int(rng.paretovariate(0.6))}" for _ in range(8)) for _ in range(60)]
    runs = line_dedup.LineRuns(spark, min_docs=5, folder=str(tmp_path / "runs"))
    seen = Counter()
    for no in range(4):
        part = list(enumerate(texts))[15 * no : 15 * no + 15]
        seen.update(line for _, text in part for line in set(text.split("\n")))
        docs = spark.createDataFrame(part, "doc_id long, text string")
        kept = line_dedup.drop_common_lines(docs, batches=2, runs=runs)
        wanted = {i: "\n".join(line for line in text.split("\n") if seen[line] < 5) for i, text in part}
        assert {row.doc_id: row.kept_text for row in kept.collect()} == wanted
        runs.save(str(tmp_path / f"state{no}"))
        runs = line_dedup.LineRuns.opened(spark, str(tmp_path / f"state{no}"))
    assert max(map(len, runs.levels + runs.settled)) < 2 and len(runs.settled) > 2
