"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and `sf_dir` is the data
directory with the labelled documents used to train the classifiers. All but the last preserve the columns of `docs`.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.frames import passing_steps
from tallyhouse.llm.mixing import sample_mixture
from tallyhouse.llm.pieces import encode_texts
from tallyhouse.llm.repeats import remove_duplicate_substrings
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents scored as toxic. All other rows, including empty and duplicate ones, are unchanged."""
    scored_df = score_toxicity(
        docs.select(F.struct("*").alias("row"), "text"),
        queries.train_toxicity_model(spark, sf_dir),
    )
    return scored_df.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each SimHash cluster. Null and empty texts share one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a duplicate substring, and drop documents left with only whitespace.

    Documents with no duplicate substrings are unchanged, even if their text is null or empty.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select(F.struct("*").alias("row"), "doc_id", "text"),
        queries.MIN_DUPLICATE_BYTES,
    )
    is_unchanged = F.size("spans") == 0
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.filter(is_unchanged | F.col("kept_text").rlike(r"\S"))
    return filtered_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each row zero or more times to match the target token shares by language and source.

    If the fit does not converge to the targets, sample at the fitted rates and warn with the totals reached.
    """
    mixture = queries.fit_training_mixture(docs, sf_dir)
    if not mixture.converged:
        warnings.warn(
            f"The mixture misses its targets: {mixture.shortfall()}",
            RuntimeWarning,
            stacklevel=2,
        )
    return sample_mixture(docs, mixture)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token `ids`, the token count and a flag for a lossless round trip.

    A null or empty text encodes to just the BOS and EOS ids.
    """
    encoded_df = encode_texts(docs, outputs=("ids", "decoded"))
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "lossless": is_lossless}
    ).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to Parquet, read by the next stage and deleted once that stage finishes, so
    at most two stage outputs are on disk at a time. `documents` is never modified.
    """
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    if not num_stages:
        return queries.read_corpus_table(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    with passing_steps(spark) as checkpoint:
        return checkpoint(
            stage(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir)
        )
