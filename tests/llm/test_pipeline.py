"""The corpus pipeline from raw tables to token files."""

from __future__ import annotations

import corpus_pipeline
from demandcast.llm.corpus import read_corpus


def test_stages_follow_each_other(spark, sf0001):
    docs = read_corpus(spark, sf0001)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count(), name


def test_run_ends_with_places_in_token_files(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).orderBy("start").collect()
    assert rows[0].start == 0 and all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
