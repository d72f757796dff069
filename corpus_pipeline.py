"""Turn raw documents into the token ids of a training mix in five stages, materializing each before the next.

Every stage takes ``(spark, docs, sf_dir)`` and accepts an empty table. All but the last preserve their input columns,
including extra ones. Every stage processes each text in full, regardless of length, so a single text must fit in
a task's memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from bitacora.llm import jobs, languages, line_dedup, mixing, pieces, simhash
from bitacora.llm.batches import use_small_batches
from bitacora.llm.frames import WORD_PATTERN
from bitacora.sources.folders import read_table, table_path
from bitacora.storage import scratch_folder, scratch_scope


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def identify_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, cut_foreign: bool = False
) -> DataFrame:
    """Learn language profiles from labelled documents, set ``lang``, and drop documents with no detected language.

    Drops null texts, texts without letters, texts in no learned language (unless no document is labelled), and
    texts that are over a third in other languages. With ``cut_foreign``, mixed-language texts have their foreign
    spans removed instead, and ``n_chars`` is recomputed.
    """
    use_small_batches(spark)
    profiles = languages.learn_language_profiles(docs)
    if cut_foreign:
        docs = _recompute_char_counts(languages.remove_foreign_spans(docs, profiles))
    return languages.filter_by_language_score(docs, profiles)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of three lines or fifty words, keeping the first occurrence, and recompute ``n_chars``.

    No rows are dropped. A full duplicate is left empty for later stages to drop, and a null text has null ``n_chars``.
    """
    return _recompute_char_counts(line_dedup.drop_repeated_runs(docs))


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, parts: int | None = None
) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance of at most four), keeping the lowest id in each group.

    Duplicate rows also form a group, as do all null and empty texts. ``parts`` does not affect the result.
    """
    use_small_batches(spark)
    return simhash.drop_near_duplicates(
        docs, shingle_words=4, max_distance=4, parts=parts
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights.

    Null is treated as its own source. Texts without words contribute nothing to their source, so they are dropped.
    """
    mix_df = mixing.mix_sources(
        docs,
        mixing.round_robin_weights(jobs.SOURCE_WEIGHTS),
        jobs.MIX_SHARE,
        jobs.MAX_REPEATS,
    )
    return mix_df.filter(col("text").rlike(WORD_PATTERN))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they round-trip. Null and empty texts have no ids."""
    use_small_batches(spark)
    return pieces.with_pieces(docs, jobs.load_piece_codec(spark)).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    simhash_parts: int | None = None,
    cut_foreign: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as Parquet, and return the final output.

    With ``out_dir``, each stage is written there as ``<name>.parquet``, which must not already exist. Otherwise outputs
    go to the shared scratch directory for the lifetime of the application. Scratch tables are deleted after each stage.
    For billions of documents, set ``simhash_parts`` to 2. ``cut_foreign`` keeps the main language of mixed texts.
    """
    docs = read_table(spark, sf_dir, "documents")
    stages_dir = out_dir or scratch_folder(spark)
    stage_options = {
        "language_id": {"cut_foreign": cut_foreign},
        "simhash_dedup": {"parts": simhash_parts},
    }
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir, **stage_options.get(name, {})).write.parquet(
                table_path(stages_dir, name)
            )
        docs = read_table(spark, stages_dir, name)
    return docs
