"""Score texts with a context-tree language model and a word unigram baseline."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, when

from bitacora.llm.batches import TokenizedTexts
from bitacora.llm.context_trees import MAX_DEPTH, learn_code_lengths
from bitacora.llm.token_sums import (
    MAX_COMMON_TOKENS,
    Tokenization,
    TokenValues,
    count_tokens,
    sum_token_values,
)


def _tokenize_with_eos(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty end-of-sequence (EOS) token."""
    words = TokenizedTexts(texts)
    num_words = words.bounds[-1]
    token_indices = np.insert(np.arange(num_words), words.bounds[1:], num_words)
    tokens = pa.concat_arrays([words.to_arrow(), pa.array([b""])]).take(token_indices)
    return tokens, words.bounds + np.arange(len(words.bounds))


def fit_unigram_model(docs: DataFrame, training: Column) -> TokenValues:
    """Estimate the log10 probability of each word in ``docs``, using add-one smoothing with an unseen-word class."""
    tokenization = Tokenization(_tokenize_with_eos, "binary")
    counts = count_tokens(docs, tokenization, training)
    total_tokens, vocab_size = counts.agg(
        F.sum("count"), count_if(col("count") > 0)
    ).first()
    log_prob = log10((col("count") + 1) / ((total_tokens or 0) + vocab_size + 1))
    return TokenValues(tokenization, counts.withColumn("value", log_prob))


def score_texts(
    docs: DataFrame,
    training: Column,
    depth: int = MAX_DEPTH,
    common_tokens: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Train on rows where ``training`` is true, then score every row's full text, with ASCII letters lowercased.

    Each output row contains ``doc_id``, ``held_out`` (true for non-training rows) and:

    - ``score``, the context tree's log10 probability of the text's ``n_bytes`` bytes plus EOS, and
      ``bits_per_byte``, the corresponding code length averaged over the bytes and EOS;
    - ``base_score``, the unigram model's log10 probability of the text's ``n_tokens`` tokens (words plus EOS), of
      which ``n_known`` occur among the ``train_tokens`` tokens in the training set.

    The models are frozen during scoring, so held-out texts do not affect each other's scores. To score one corpus
    against another, pass their union. Null text is treated as empty, so only EOS is scored. Rows where ``training`` is
    null are held out. Duplicate rows are each counted and get identical scores; ids may be null or duplicated. With no
    training rows, each byte costs eight bits. Other columns are ignored, and empty input returns an empty DataFrame.
    ``common_tokens`` limits the broadcast size and does not affect the result.
    """
    tree = learn_code_lengths(docs, training, depth)
    unigrams = fit_unigram_model(docs, training)
    held_out = when(training, False).otherwise(True).alias("held_out")
    return sum_token_values(
        docs, ["doc_id", held_out], common_tokens, tree=tree, unigrams=unigrams
    ).select(
        "doc_id",
        "held_out",
        col("unigrams.tokens").alias("n_tokens"),
        col("unigrams.known").alias("n_known"),
        lit(unigrams.table.agg(F.sum("count")).first()[0] or 0)
        .cast("long")
        .alias("train_tokens"),
        col("unigrams.total").alias("base_score"),
        (col("tree.total") * -math.log10(2)).alias("score"),
        (col("tree.tokens") - 1).alias("n_bytes"),
        (col("tree.total") / col("tree.tokens")).alias("bits_per_byte"),
    )
