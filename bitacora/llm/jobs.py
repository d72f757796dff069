"""Jobs that run each corpus operator on a full table with production settings.

Each job takes a SparkSession and a directory containing ``documents.parquet`` (``doc_id``, ``text``, ``lang``,
``source``), ``embeddings.parquet`` (``vec_id``, ``embedding``), ``labels.parquet`` (``doc_id``, ``quality``),
``pages.parquet`` (``page_id``, ``url``, ``html``) or ``conversations.parquet`` (``conv_id``, ``turn``, ``role``,
``text``).
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    size,
    sort_array,
    xxhash64,
)

from bitacora.functions.base import nested_literal
from bitacora.llm import (
    clustering,
    conversations,
    importance,
    languages,
    licenses,
    line_dedup,
    main_text,
    mixing,
    pieces,
    range_join,
    scoring,
    simhash,
)
from bitacora.llm.batches import use_small_batches
from bitacora.llm.fingerprints import to_hex, with_fingerprints
from bitacora.sources.folders import read_table
from bitacora.storage import materialize

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
PIECE_MODEL = "piece_bpe_32k.model"
# Phrases whose counts and positions are also listed separately in the licence report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def load_piece_codec(
    spark: SparkSession, model_file: str | None = None
) -> pieces.PieceCodec:
    """Load the SentencePiece codec for ``model_file``, defaulting to the production model in ``TOKENIZER_DIR``."""
    return pieces.PieceCodec(
        spark, model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the document to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the packed MinHash fingerprint of each document."""
    use_small_batches(spark)
    return with_fingerprints(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is kept as the group's representative."""
    return range_join.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine
    )


def repeated_lines(
    spark: SparkSession, data_dir: str, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Deduplicate runs of at least ``min_lines`` lines or ``min_words`` words, keeping the first occurrence.

    Returns each document along with its removed lines. Set ``min_lines`` to 1 to also remove single-line boilerplate.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = line_dedup.with_removed_lines(
        docs, line_dedup.RunThreshold(min_lines, min_words)
    )
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("long"))


def simhash_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 4,
    max_distance: int = 4,
    parts: int | None = None,
) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its connected component of near-duplicates.

    For billions of documents set ``parts`` to 2, which shuffles more and compares far fewer pairs for the same result.
    """
    use_small_batches(spark)
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance, parts
    )
    return groups.withColumn("fingerprint", to_hex(array("fingerprint")))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and top score, with the count and positions of ``BASE_PHRASES`` matches."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["phrase"].isin(*BASE_PHRASES)
    )
    return licenses.with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def quality_selection(
    spark: SparkSession,
    data_dir: str,
    share: float | None = None,
    max_examples: int = 200_000,
) -> DataFrame:
    """Return each document's importance weight and whether it is sampled, targeting positively labelled documents.

    ``share`` is the fraction of documents to keep. It defaults to the positive label rate, or 1 if there are no labels.
    The target model is fit on at most ``max_examples`` positives, sampled by hash, so their ids can be broadcast.
    """
    use_small_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_positive = col("quality") == 1
    positive_ids = (
        labels.filter(is_positive)
        .select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    log_ratios = importance.learn_log_ratios(
        docs.join(broadcast(positive_ids), "doc_id", "left_semi"), docs
    )
    if share is None:
        share = labels.agg(coalesce(avg(is_positive.cast("int")), lit(1.0))).first()[0]
    return importance.resample(docs, log_ratios, round(share * docs.count()))


def source_mix(
    spark: SparkSession,
    data_dir: str,
    share: float = MIX_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    keyed_docs = materialize(
        mixing.with_sampling_keys(docs).select("doc_id", "source", "size", "lot")
    )
    plan = mixing.plan_mixes(
        keyed_docs, mixing.round_robin_weights(SOURCE_WEIGHTS), [share], max_repeats
    )
    return mixing.with_copies(keyed_docs, plan, share).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and span count. One third of the documents is held out of training."""
    use_small_batches(spark)
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    predictions = languages.with_languages(
        docs, languages.learn_language_profiles(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        size("spans").cast("long").alias("n_spans"),
    )


def token_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token ids, and whether they round-trip to its text and match SentencePiece's output."""
    use_small_batches(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.with_pieces(docs, load_piece_codec(spark, model_file)).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under the language models, holding one seventh of them out of training."""
    use_small_batches(spark)
    return scoring.score_texts(
        read_table(spark, data_dir, "documents"), training=~_in_fold(2, 7)
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: int = 2,
) -> DataFrame:
    """Return each valid embedding's cluster, squared distance and centroid digest, with cluster and total inertia."""
    points = clustering.quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), dimensions, scale
    )
    result = clustering.cluster_points(points, clusters, rounds, seed)
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids
    ]
    digest = get(nested_literal(digests), "cluster").alias("centroid_sha256")
    assignments = result.with_inertia()
    return assignments.select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        digest,
        "compared",
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant alternate."""
    repaired_chunks = conversations.repair_conversations(
        read_table(spark, data_dir, "conversations")
    )
    return conversations.explode_repaired_turns(repaired_chunks)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its character count."""
    use_small_batches(spark)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "path",
        "by_consensus",
    )
