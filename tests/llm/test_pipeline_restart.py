"""Test resuming the pipeline from its completed stages."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, raise_error, when

import corpus_pipeline
from tests.llm.corpora import to_multiset, make_documents


class FakeStages:
    """Fake pipeline stages that append their name to the text column or fail at write time."""

    def __init__(self):
        self.calls, self.failing = [], None

    def named(self, name):
        def stage(spark, docs, data_dir):
            self.calls.append(name)
            should_fail = lit(name == self.failing) & (col("doc_id") == 1)
            text = when(should_fail, raise_error("outage")).otherwise(
                concat("text", lit(name))
            )
            return docs.withColumn("text", text)

        return name, stage


@pytest.fixture
def stages(monkeypatch):
    stages = FakeStages()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stages.named(name) for name in "abc"]
    )
    return stages


def test_restart_reruns_only_the_failed_stage(spark, tmp_path, stages):
    make_documents(spark, ["x", "y", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = [str(tmp_path), f"{tmp_path}/result", "--work", f"{tmp_path}/work"]
    stages.failing = "b"
    with pytest.raises(PySparkException, match="outage"):
        corpus_pipeline.main(argv, spark)
    stages.failing = None
    corpus_pipeline.main(argv, spark)
    assert stages.calls == ["a", "b", "b", "c"]
    result_df = spark.read.parquet(f"{tmp_path}/result").select("doc_id", "text")
    assert to_multiset(result_df) == to_multiset([(0, "xabc"), (1, "yabc"), (2, None)])


@pytest.mark.parametrize("texts", [[], ["x"]])
def test_stage_outputs_are_not_reused_when_input_changes(
    spark, tmp_path, stages, texts
):
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    paths = str(tmp_path), f"{tmp_path}/work"
    for _ in range(2):
        assert corpus_pipeline.run_resumable(spark, *paths).count() == len(texts)
    assert stages.calls == ["a", "b", "c"]
    make_documents(spark, ["new"]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run_resumable(spark, *paths)
