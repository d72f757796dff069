"""Integration tests for the corpus pipeline, checking that each stage consumes the previous stage's output."""

from collections import Counter

import corpus_pipeline
from bitacora.llm import jobs
from bitacora.storage import materialize
from tests.llm import samples
from tests.llm.samples import documents, prose
from tests.support.frames import assert_rows, row_multiset, records


def table(spark, rows):
    return documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    passage = prose("passage", 60)
    long_line = prose("long", 3000)
    ending = prose("ending", 30)
    clean_texts = {n: prose(n, 40) for n in range(10, 70)} | {
        1: f"{passage}\nfirst",
        3: long_line,
    }
    dirty_texts = {
        2: f"{passage}\n{ending}",
        4: f"{long_line} extra",
        5: None,
        6: "12 34",
        None: clean_texts[10],
    }
    rows = [
        (n, text, "aa", [None, "a", "b"][(n or 0) % 3])
        for n, text in (clean_texts | dirty_texts).items()
    ]
    docs = samples.with_clashing_columns(table(spark, [*rows, rows[0]]))
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs)
    identified_df, line_deduped_df, doc_deduped_df, mixed_df, encoded_df = stage_outputs

    assert all(df.columns == columns for df in stage_outputs[:-1])
    assert row_multiset(identified_df, "doc_id") == Counter(
        (n,) for n in [*clean_texts, 10, 2, 4, None]
    )
    assert_rows(
        line_deduped_df.filter("doc_id = 2").select("text", "n_chars"),
        [(ending, len(ending))],
    )
    assert_rows(
        doc_deduped_df.select("doc_id", "text"), (clean_texts | {2: ending}).items()
    )
    assert (
        set(row_multiset(mixed_df)) <= set(row_multiset(doc_deduped_df))
        and max(row_multiset(mixed_df).values()) == 2
    )
    assert row_multiset(
        encoded_df.select("doc_id", jobs.load_piece_codec(spark).decode("token_ids"))
    ) == row_multiset(mixed_df, "doc_id", "text")
    samples.assert_extra_columns_preserved(records(encoded_df)[0])


def test_sample_corpus_token_ids_round_trip(spark, small_dir, out_dir):
    actual = records(corpus_pipeline.run(spark, small_dir, out_dir))
    assert {path.stem for path in out_dir.iterdir()} == dict(
        corpus_pipeline.STAGES
    ).keys()
    assert all(row["round_trip"] and row["parity"] for row in actual)
    assert (
        len({row["doc_id"] for row in actual}) > len(samples.stored_rows(small_dir)) / 2
    )


def test_empty_corpus_returns_no_rows(spark, data_dir):
    table(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    assert_rows(corpus_pipeline.run(spark, data_dir), [])


def test_preserves_long_text_and_drops_documents_emptied_by_dedup(spark, data_dir):
    long_text = "\n".join(prose(line, 300) for line in range(500))
    passage = prose("passage", 60)
    rows = [(1, long_text, "aa", "a"), *((n, passage, "aa", "a") for n in range(2, 9))]
    table(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, data_dir, simhash_parts=2)
    decoded_df = encoded_df.select(
        "doc_id", jobs.load_piece_codec(spark).decode("token_ids")
    )
    assert set(row_multiset(decoded_df)) == {(1, long_text), (2, passage)}


def test_mixed_text_is_dropped_unless_foreign_spans_are_removed(spark, data_dir):
    primary_text = prose("own", 60)
    foreign_text = prose("foreign", 50, "абвгдежзик")
    rows = [
        (1, primary_text, "aa", "a"),
        (2, foreign_text, "bb", "a"),
        (3, f"{foreign_text} {primary_text}", None, "a"),
        (4, None, None, "a"),
    ]
    docs = table(spark, rows)
    assert_rows(
        corpus_pipeline.identify_languages(spark, docs, data_dir).select("doc_id"),
        [(1,), (2,)],
    )
    cleaned_df = corpus_pipeline.identify_languages(
        spark, docs, data_dir, cut_foreign=True
    )
    assert_rows(
        cleaned_df,
        [(*row, len(row[1])) for row in [*rows[:2], (3, primary_text, "aa", "a")]],
    )
