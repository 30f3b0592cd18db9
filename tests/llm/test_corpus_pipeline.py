"""The stages one after the other on odd rows and on generated tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.storage import stored
from tessera.sources.tables import read_table


def test_stages_keep_columns_and_clean_documents(spark, odd_docs, sf_small):
    docs = odd_docs.withColumn("lang_pred", F.lit("x"))  # some columns are named like results
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        result = stored(stage(spark, docs, sf_small), name)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
            assert result.where("score != 'x' or lang_pred != 'x' or spans != 'x' or ids != 'x'").count() == 0
        docs = result
        sizes.append(docs.count())
    assert sizes == [8, 7, 7, 7, 7]
    for _, stage in corpus_pipeline.STAGES:
        empty = odd_docs.limit(0)
        assert stage(spark, empty, sf_small).count() == 0


def test_pipeline_drops_only_what_a_stage_rejects(spark, sf_small):
    kept = corpus_pipeline.run(spark, sf_small)
    before = read_table(spark, sf_small, "documents").count()
    assert 0.6 * before < kept.count() <= before and kept.where("n_tokens = 0").count() == 0
