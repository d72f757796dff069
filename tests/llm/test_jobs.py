"""Tests for the corpus jobs' query plans and CLI."""

import re

import pytest

from bitacora import cli
from bitacora.llm import batches, fingerprints, jobs
from tests.llm.samples import documents, stored_rows
from tests.support.plans import physical_plan, written_plans

JOBS = cli.collect_jobs(jobs)
TABLES = {
    "doc_id": "documents",
    "vec_id": "embeddings",
    "page_id": "pages",
    "conv_id": "conversations",
}
JOBS_WITHOUT_PYTHON_UDFS = ["repeated_lines", "license_report", "source_mix"]
JOBS_WITHOUT_TEXT_BATCHES = [
    *JOBS_WITHOUT_PYTHON_UDFS,
    "embedding_duplicates",
    "embedding_clusters",
    "repaired_conversations",
]
SHUFFLE_FREE_JOBS = [
    "document_fingerprints",
    "license_report",
    "language_report",
    "token_ids",
    "embedding_clusters",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_has_expected_row_count_and_physical_plan(spark, small_dir, name):
    spark.conf.unset(batches.BATCH_BYTES_SETTING)
    with written_plans() as captured_plans:
        result_df = JOBS[name](spark, small_dir)
    assert (spark.conf.get(batches.BATCH_BYTES_SETTING, None) is None) == (
        name in JOBS_WITHOUT_TEXT_BATCHES
    )
    plan_text = "\n".join([*captured_plans, physical_plan(result_df)])
    key_column = result_df.columns[0]
    per_key_df = (
        result_df.select(key_column).distinct()
        if key_column == "conv_id"
        else result_df
    )
    assert per_key_df.count() == len(
        {row[key_column] for row in stored_rows(small_dir, TABLES[key_column])}
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_text)
    assert bool(re.search("EvalPython|InArrow|InPandas", plan_text)) == (
        name not in JOBS_WITHOUT_PYTHON_UDFS
    )
    if name == "language_report":
        [training_plan], plan_text = captured_plans, physical_plan(result_df)
        assert re.findall(
            r"Exchange\nInput \[3]: \[(lang)#\d+, (feature)#", training_plan
        ) == [("lang", "feature")]
    assert ("Exchange" in plan_text) == (name not in SHUFFLE_FREE_JOBS)


def test_operator_leaves_config_unset_and_job_preserves_override(spark, small_dir):
    spark.conf.set(batches.BATCH_BYTES_SETTING, "1m")
    jobs.document_fingerprints(spark, small_dir)
    value_after_job = spark.conf.get(batches.BATCH_BYTES_SETTING)
    spark.conf.unset(batches.BATCH_BYTES_SETTING)
    fingerprints.with_fingerprints(documents(spark, [(1, "a text")]))
    assert (value_after_job, spark.conf.get(batches.BATCH_BYTES_SETTING, None)) == (
        "1m",
        None,
    )


def test_cli_saves_nested_result_as_parquet(spark, small_dir, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)
    cli.main(
        ["document_fingerprints", small_dir, "--save", str(out_dir / "prints.parquet")],
        JOBS,
    )
    assert {len(row["fingerprint"]) for row in stored_rows(out_dir, "prints")} == {16}
