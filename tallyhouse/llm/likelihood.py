"""Score documents by their marginal likelihood under a unigram subword language model.

A text is modelled as a sequence of ASCII-lowercased, space-prefixed words followed by an end-of-sequence (EOS)
token. Pieces are drawn independently from an existing vocabulary, so a text's probability is the sum over all its
segmentations. Pieces never span words, so that sum factorizes into one forward pass (see `lattice`) per word.

The vocabulary is fixed. Its scores weight the segmentations, and can be adapted to the training
documents by running expectation-maximization (EM) over their word counts.

The forward pass runs once per distinct word in the corpus. Scores for a bounded number of frequent words
are broadcast, which removes the hot keys from the join used for the remaining words.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import counts_to_offsets, split_words
from tallyhouse.llm.frames import stored_job, sanitize_text
from tallyhouse.llm.lattice import (
    PieceTrie,
    expected_piece_counts,
    read_vocabulary,
    word_log_probabilities,
)
from tallyhouse.llm.pieces import read_model
from tallyhouse.session import materialize

# Additive smoothing constant for the word-level baseline.
SMOOTHING = 0.1
# Total pseudo-count, in training pieces, given to the vocabulary's original scores during adaptation.
PRIOR_PIECES = 1000.0
MAX_BROADCAST_WORD_LENGTH = 32
SCORE_COLUMNS = ("base_score", "score", "vocabulary_score")
SUM_COLUMNS = ("n_known", *SCORE_COLUMNS)


@stored_job
def score_likelihood(
    docs_df: DataFrame,
    held_out: Column,
    model_path: str | None = None,
    passes: int = 2,
    max_broadcast_words: int = 1 << 18,
) -> DataFrame:
    """Score every `text`, training on the rows where `held_out` is false.

    Returns one row per input row with `doc_id`, `held_out`, `n_tokens` (words plus EOS), `n_known` (tokens seen
    in training), `train_tokens`, `base_score` (baseline log10 probability under smoothed word counts),
    `score` (log10 marginal probability after `passes` EM iterations) and `vocabulary_score` (the same under the
    vocabulary's original scores, independent of the corpus).

    An empty text contains only EOS. A null `held_out` is treated as true. Duplicate rows are counted and
    scored separately, and `doc_id` is only passed through. `max_broadcast_words` limits the broadcast size
    and does not affect results.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        "doc_id",
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    word_counts = texts_df.mapInArrow(
        _count_words, "word string, seen long, trained long"
    ).groupBy("word")
    word_counts = materialize(
        word_counts.agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
    )
    train_words_df = word_counts.filter("trained > 0")
    eos_count = texts_df.filter(~F.col("held_out")).count()
    num_distinct, num_train_words = train_words_df.agg(
        F.count("*"), F.coalesce(F.sum("trained"), F.lit(0))
    ).first()
    divisor = (
        num_train_words + eos_count + SMOOTHING * (num_distinct + bool(eos_count) + 1)
    )

    pieces, log_prior = read_vocabulary(read_model(model_path))
    trie = PieceTrie(pieces)
    adapt_model = partial(
        _adapt_piece_model, train_words_df, eos_count, trie, log_prior
    )
    models = {"score": adapt_model(passes), "vocabulary_score": adapt_model(0)}
    score_batches = partial(_score_words, trie=trie, models=models, divisor=divisor)
    sums_ddl = ", ".join(f"{name} double" for name in SUM_COLUMNS)
    word_scores_df = materialize(
        word_counts.mapInArrow(score_batches, f"word string, seen long, {sums_ddl}")
    )
    frequent = word_scores_df.filter(
        F.octet_length("word") <= MAX_BROADCAST_WORD_LENGTH
    )
    frequent = spark.sparkContext.broadcast(
        _select_frequent_words(frequent, max_broadcast_words).drop("seen").toArrow()
    )

    schema = f"{texts_df.drop('text').schema.toDDL()}, n_tokens long, {sums_ddl}, rare array<string>"
    partial_sums_df = texts_df.mapInArrow(
        partial(_sum_frequent_words, frequent=frequent), schema
    )
    partial_sums_df = materialize(
        partial_sums_df.withColumn("row", F.monotonically_increasing_id())
    )
    frequent.destroy()
    rare_df = partial_sums_df.select("row", F.explode("rare").alias("word")).join(
        word_scores_df, "word"
    )
    rare_df = materialize(
        rare_df.groupBy("row").agg(
            *(F.sum(name).alias(f"rare_{name}") for name in SUM_COLUMNS)
        )
    )

    eos_values = {
        "n_known": int(eos_count > 0),
        "base_score": math.log10((eos_count + SMOOTHING) / divisor),
    }
    eos_values |= {
        name: float(scores[-1] / math.log(10)) for name, scores in models.items()
    }
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) + eos_values[name]
        for name in SUM_COLUMNS
    }
    return partial_sums_df.join(rare_df, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        totals["n_known"].cast("long").alias("n_known"),
        F.lit(num_train_words + eos_count).cast("long").alias("train_tokens"),
        *(totals[name].alias(name) for name in SCORE_COLUMNS),
    )


def _select_frequent_words(words_df: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` of the most frequent words, keeping only whole power-of-two buckets of `seen`."""
    magnitude = F.floor(F.log2("seen")).alias("magnitude")
    cutoff, remaining = -1, limit
    for bucket, count in sorted(
        words_df.groupBy(magnitude).count().collect(), reverse=True
    ):
        remaining -= count
        if remaining < 0:
            cutoff = bucket
            break
    return words_df.filter(magnitude > cutoff)


def _adapt_piece_model(
    train_words_df: DataFrame,
    eos_count: int,
    trie: PieceTrie,
    log_prior: np.ndarray,
    passes: int,
) -> np.ndarray:
    """Run `passes` EM iterations and return the natural log probability of each piece, with EOS last."""
    prior_counts = np.append(PRIOR_PIECES * np.exp(log_prior), 1.0)
    scores = np.log(prior_counts / prior_counts.sum())
    for _ in range(passes):
        expected_counts = train_words_df.mapInArrow(
            partial(_count_pieces, trie=trie, scores=scores[:-1]),
            "piece long, uses double",
        )
        expected_counts = (
            expected_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        counts = prior_counts.copy()
        counts[expected_counts["piece"].to_numpy()] += expected_counts[
            "uses"
        ].to_numpy()
        counts[-1] += eos_count
        scores = np.log(counts / counts.sum())
    return scores


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, doc_idx = split_words(batch["text"])
        words = words.dictionary_encode()
        word_ids = words.indices.to_numpy()
        num_distinct = len(words.dictionary)
        train_ids = word_ids[~batch["held_out"].to_numpy(zero_copy_only=False)[doc_idx]]
        counts = {
            "seen": np.bincount(word_ids, minlength=num_distinct),
            "trained": np.bincount(train_ids, minlength=num_distinct),
        }
        yield pa.record_batch({"word": words.dictionary} | counts)


def _count_pieces(
    batches: Iterable[pa.RecordBatch], trie: PieceTrie, scores: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(scores))
    for batch in batches:
        counts += expected_piece_counts(
            batch["word"], batch["trained"].to_numpy(), trie, scores
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
    )


def _score_words(
    batches: Iterable[pa.RecordBatch],
    trie: PieceTrie,
    models: dict[str, np.ndarray],
    divisor: float,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        train_counts = batch["trained"].to_numpy()
        columns = {
            "n_known": (train_counts > 0).astype(float),
            "base_score": np.log10((train_counts + SMOOTHING) / divisor),
        }
        for name, scores in models.items():
            columns[name] = word_log_probabilities(
                batch["word"], trie, scores[:-1]
            ) / math.log(10)
        yield pa.record_batch({"word": batch["word"], "seen": batch["seen"]} | columns)


def _sum_frequent_words(
    batches: Iterable[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace each text with partial sums over its broadcast words and a list of its remaining words."""
    lookup_table = frequent.value.combine_chunks()
    for batch in batches:
        words, doc_idx = split_words(batch["text"])
        lookup_idx = pc.index_in(words, lookup_table["word"]).fill_null(-1).to_numpy()
        is_rare, num_rows = lookup_idx < 0, batch.num_rows
        columns = {"doc_id": batch["doc_id"], "held_out": batch["held_out"]}
        columns["n_tokens"] = np.bincount(doc_idx, minlength=num_rows) + 1
        for name in SUM_COLUMNS:
            columns[name] = np.bincount(
                doc_idx,
                np.append(lookup_table[name].to_numpy(), 0.0)[lookup_idx],
                num_rows,
            ).astype(float)
        offsets = counts_to_offsets(np.bincount(doc_idx[is_rare], minlength=num_rows))
        columns["rare"] = pa.ListArray.from_arrays(offsets, words.filter(is_rare))
        yield pa.record_batch(columns)
