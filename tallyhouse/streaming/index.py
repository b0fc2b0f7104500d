"""Streaming jobs that apply document edits to the vector index and retrieve citations for questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.models.embedding import EmbeddingModel
from tallyhouse.operators.search import HITS_PER_QUESTION, citations
from tallyhouse.plans.index import apply_edits
from tallyhouse.schemas import EMBEDDING_SIZE
from tallyhouse.streaming.batches import append_once, for_each_batch, read_appended

ANSWERS_SCHEMA = "question_id bigint, status string, chunk_ids array<string>, sources array<string>, best_score double"


def maintain_index(
    edits_df: DataFrame,
    place: str,
    checkpoint: str,
    model: EmbeddingModel | None = None,
) -> DataStreamWriter:
    """Apply each batch of edits to the stored index, which tracks the edit in effect for each document."""
    return for_each_batch(
        edits_df, checkpoint, lambda batch_df, _: apply_edits(batch_df, place, model)
    )


def serve_questions(
    questions: DataFrame,
    index: DataFrame,
    answers: str,
    checkpoint: str,
    k: int = HITS_PER_QUESTION,
    size: int = EMBEDDING_SIZE,
) -> DataStreamWriter:
    """Retrieve the chunks and sources to cite for each incoming question vector and append them to `answers`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(citations(batch_df, index, k, size), answers, batch_id)

    return for_each_batch(questions, checkpoint, process_batch)


def read_answers(spark: SparkSession, answers: str) -> DataFrame:
    """Read the answers table, with one row per processed question."""
    return read_appended(spark, answers, ANSWERS_SCHEMA)
