"""The corpus pipeline on a small stored corpus."""

from __future__ import annotations

import corpus_pipeline
from shoplytics.sources.tables import read_table


def test_every_stage_works_on_what_the_one_before_kept(spark, sf0001):
    docs = first = read_table(spark, sf0001, "documents")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "test-stage")
        assert docs.columns == first.columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert all(later <= earlier for earlier, later in zip(kept, kept[1:])) and kept[-1]
    assert len(kept[2]) < len(kept[0]) < first.count()
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.columns == [*first.columns, "token_ids"]
    assert {r.doc_id for r in tokens.select("doc_id").collect()} == kept[-1]
    assert tokens.where("size(token_ids) = 0 and trim(text) <> ''").count() == 0
