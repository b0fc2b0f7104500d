"""Predefined jobs that run each operator, with its production settings, on the tables in a data directory.

The tables are `documents`, `labels`, `pages`, `embeddings` and `conversations`, each stored as `<name>.parquet`.
Jobs that produce full texts or token lists report their sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import chat, mixing, neighbours
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.likelihood import score_likelihood
from tallyhouse.llm.pieces import encode_texts
from tallyhouse.llm.repeats import remove_duplicate_substrings
from tallyhouse.llm.semantic import embedding_groups
from tallyhouse.llm.simhash import simhash_groups
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyhouse.session import configure, materialize

MIN_DUPLICATE_BYTES = 200
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
TOXICITY_THRESHOLD = 0.5
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
MIN_COSINE_SIMILARITY = 0.95
NEIGHBOURS, QUERY_EVERY = 20, 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return a deterministic predicate that selects one of `num_folds` document folds as the holdout set."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


def duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes; report per-document counts and a digest of the remainder."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), MIN_DUPLICATE_BYTES
    )
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a subword model adapted to 90% of the documents."""
    return score_likelihood(
        read_corpus_table(spark, data_dir, "documents"), held_out(10)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def fit_training_mixture(
    docs: DataFrame, data_dir: str, max_examples: int = 100_000
) -> mixing.Mixture:
    """Fit sampling rates that match `LANGUAGE_WEIGHTS` and downweight large sources, preserving the token count.

    The language classifier is trained on at most `max_examples` documents in `data_dir` labelled as high quality.
    Their ids are sampled by hash and broadcast to avoid shuffling text. The rates are fitted on all of `docs`.
    """
    spark = docs.sparkSession
    high_quality_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    sampled_ids = F.broadcast(
        high_quality_ids.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    labelled = read_corpus_table(spark, data_dir, "documents").join(
        sampled_ids, "doc_id", "left_semi"
    )
    classifier = mixing.fit_domain_classifier(
        labelled.select("text", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS
    )
    return mixing.fit_mixture(
        docs, classifier, LANGUAGE_WEIGHTS, mixing.tempered_source_weights(docs)
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and number of copies in the training mixture."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixture = fit_training_mixture(docs, data_dir)
    languages = F.lit(list(mixture.classifier.domains)).cast("array<string>")
    posteriors = F.arrays_zip(
        languages.alias("domain"), F.col("posteriors").alias("posterior")
    ).alias("posteriors")
    rates = mixing.with_sampling_rates(docs, mixture).select(
        "doc_id", "source", "n_tokens", posteriors, "rate", "copies"
    )
    return rates.withColumn("targets_met", F.lit(mixture.converged))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, holding out 20%."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out(5))
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", predicted)


def tokenizer_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_corpus_table(spark, data_dir, "documents"),
        outputs=("packed_ids", "decoded"),
    )
    return encoded.select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def semantic_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and select one representative per group."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE_SIMILARITY
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th embedding and report the index's measured recall."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, NEIGHBOURS)
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0).select(
        F.col("vec_id").alias("query_id"), "embedding"
    )
    return neighbours.search(index, queries, NEIGHBOURS).withColumn(
        "measured_recall", F.lit(index.recall)
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, reporting sizes and digests of the turns and the text used for the loss."""
    formatted = F.col("formatted")
    parsed = chat.format_reply_trees(chat.build_reply_chains(turns)).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_loss_text(formatted, F.col("loss_mask")).alias("loss"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    digests = parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    with chat.reuse_conversation_partitioning(turns.sparkSession):
        return materialize(digests)
