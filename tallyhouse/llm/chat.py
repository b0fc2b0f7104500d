"""Build chat transcripts for fine-tuning from reply trees, using only DataFrame functions.

Each message references its parent. Pointer jumping, implemented as self-joins, computes every message's depth and
path score. Each conversation's leaves are ranked by that score, the same jump tables expand the selected paths into
their messages, and each path is formatted as one transcript. A tree of depth d takes 2 log2(d) joins, none of
which shuffles text or collects a message's replies.

The chat template wraps each turn in its role's delimiters. A delimiter inside the text is escaped by inserting a
backslash after its first character, in addition to any backslashes already there, so escaping is reversible.
"""

import re
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import changed_setting, stored_job, sanitize_text
from tallyhouse.session import materialize

TRAINED_ROLE = "assistant"
# Opening and closing turn delimiters per role. Any other role's name is written between two opening delimiters.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("<s>", "</s>"),
}
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

_ALL_DELIMITERS = [
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    *CUSTOM_ROLE_DELIMITERS,
]
_DELIMITER_START_PATTERN = "|".join(
    rf"{re.escape(delimiter[0])}(?=\\*{re.escape(delimiter[1:])})"
    for delimiter in _ALL_DELIMITERS
)
_OPENING_PATTERN = "|".join(
    re.escape(opening) for opening, _ in ROLE_DELIMITERS.values()
)
_CLOSING_PATTERN = "|".join(
    re.escape(delimiters[-1])
    for delimiters in (*ROLE_DELIMITERS.values(), CUSTOM_ROLE_DELIMITERS)
)
_TURN_PATTERN = rf"(?s)(?:({_OPENING_PATTERN})|{re.escape(CUSTOM_ROLE_DELIMITERS[0])}(.*?){re.escape(CUSTOM_ROLE_DELIMITERS[1])})(.*?)(?:{_CLOSING_PATTERN})"
MESSAGE_KEY = ["conv_id", "message_id"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"({_DELIMITER_START_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_DELIMITER_START_PATTERN})\\", "$1")


def build_reply_chains(turns_df: DataFrame) -> DataFrame:
    """Convert (`conv_id`, `turn`, `role`, `text`) rows into messages whose parent is the previous message.

    No rows are dropped. Ties on `turn` are broken by role and text, and null turns sort last.
    """
    sanitized_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    )
    message_cols = {
        "message_id": row_number,
        "parent_id": F.nullif(row_number - 1, F.lit(0)),
        "score": F.lit(0.0),
    }
    return sanitized_df.withColumns(message_cols).drop("turn")


def reuse_conversation_partitioning(
    spark: SparkSession,
) -> AbstractContextManager[None]:
    """Run `format_reply_trees` on `build_reply_chains` output in this context to shuffle text once, not three times.

    Chains are already partitioned by conversation, and this setting lets joins reuse that partitioning. Trees are
    not, and remain partitioned by message.
    """
    return changed_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def format_reply_trees(messages_df: DataFrame, max_branches: int = 1) -> DataFrame:
    """Format the top `max_branches` root-to-leaf paths of each conversation as transcripts.

    `messages_df` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Returns `conv_id`, `branch`
    (1 for the highest mean score; ties go to the longer path, then the smaller leaf id), `leaf_id`, `score`,
    `formatted` and `loss_mask`, the half-open UTF-8 byte ranges of the assistant's text.

    Null roles and texts are treated as empty, and null or NaN scores as 0. A message with a null or missing parent
    is a root. Messages with a null conversation or message id, or with a cycle in their ancestry, are excluded. Rows
    with the same id are deduplicated by taking the minimum parent, the minimum score and the minimum (role, text).
    """
    valid_df = messages_df.filter(
        F.col("conv_id").isNotNull() & F.col("message_id").isNotNull()
    )
    content = F.struct(
        sanitize_text("role").alias("role"), sanitize_text().alias("text")
    )
    contents_df = valid_df.groupBy(MESSAGE_KEY).agg(F.min(content).alias("said"))
    turns_df = chosen_paths(valid_df, max_branches).join(contents_df, MESSAGE_KEY)

    role = F.col("said.role")
    opening = F.concat(
        F.lit(CUSTOM_ROLE_DELIMITERS[0]), escape(role), F.lit(CUSTOM_ROLE_DELIMITERS[1])
    )
    closing = F.lit(CUSTOM_ROLE_DELIMITERS[2])
    for role_name, delimiters in ROLE_DELIMITERS.items():
        opening = F.when(role == role_name, delimiters[0]).otherwise(opening)
        closing = F.when(role == role_name, delimiters[1]).otherwise(closing)
    turns_df = turns_df.withColumns(
        {"opening": opening, "body": escape(F.col("said.text")), "closing": closing}
    )
    turns_df = turns_df.withColumn("piece", F.concat("opening", "body", "closing"))

    path_cols = ["conv_id", "branch", "leaf_id", "score"]
    cumulative_window = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.sum(F.octet_length("piece")).over(
        cumulative_window
    ) - F.octet_length("closing")
    span = F.struct(
        (end_offset - F.octet_length("body")).alias("start"), end_offset.alias("stop")
    )
    turns_df = turns_df.withColumn("span", F.when(role == TRAINED_ROLE, span))
    transcript = F.array_join(
        F.sort_array(F.collect_list(F.struct("depth", "piece")))["piece"], ""
    )
    loss_mask = F.sort_array(F.collect_list("span"))
    return turns_df.groupBy(path_cols).agg(
        transcript.alias("formatted"), loss_mask.alias("loss_mask")
    )


@stored_job
def chosen_paths(messages_df: DataFrame, max_branches: int) -> DataFrame:
    """Return one row per message on each selected path, with `branch`, `leaf_id`, `score`, `message_id` and `depth`."""
    score = F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    edges_df = messages_df.groupBy(MESSAGE_KEY).agg(
        F.min("parent_id").alias("above"), F.min(score).alias("total")
    )
    edges_df = materialize(edges_df.withColumn("depth", F.lit(1)))
    resolved_df, jump_tables = _resolve_ancestors(edges_df)

    parents_df = edges_df.select(
        "conv_id", F.col("above").alias("message_id")
    ).distinct()
    leaves_df = resolved_df.join(parents_df, MESSAGE_KEY, "left_anti").withColumn(
        "score", F.col("total") / F.col("depth")
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("depth"), "message_id"
    )
    top_leaves_df = leaves_df.withColumn(
        "branch", F.row_number().over(rank_window)
    ).filter(F.col("branch") <= max_branches)
    paths_df = top_leaves_df.select(
        "conv_id",
        "branch",
        F.col("message_id").alias("leaf_id"),
        "score",
        "message_id",
        "depth",
    )
    # Apply the longest jumps first to keep intermediate row counts low.
    for level, jump_df in reversed(list(enumerate(jump_tables))):
        current = F.struct("message_id", "depth")
        ancestor = F.struct(
            F.col("above").alias("message_id"),
            (F.col("depth") - 2**level).alias("depth"),
        )
        paths_df = paths_df.join(
            jump_df.select(*MESSAGE_KEY, "above"), MESSAGE_KEY, "left"
        )
        paths_df = paths_df.select(
            "conv_id",
            "branch",
            "leaf_id",
            "score",
            F.inline(F.array(current, ancestor)),
        ).filter("depth > 0")
    return paths_df


def _resolve_ancestors(edges_df: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each rooted message's `depth` and `total` score, and jump tables of ancestors 1, 2, 4... levels up."""
    resolved_df = edges_df.filter("above IS NULL")
    jump_tables = []
    current_df = edges_df
    pending_count = None
    while True:
        pending_df = current_df.filter("above IS NOT NULL")
        # Each iteration resolves some messages while any can still reach a root. The rest lead into cycles.
        previous_count = pending_count
        pending_count = pending_df.count()
        if pending_count in (0, previous_count):
            return resolved_df, jump_tables
        jump_tables.append(pending_df)
        ancestor = F.struct("above", "total", "depth").alias("upper")
        ancestors_df = resolved_df.union(pending_df).select(
            "conv_id", F.col("message_id").alias("above"), ancestor
        )
        cumulative_cols = [
            (F.col(name) + F.coalesce(f"upper.{name}", F.lit(0))).alias(name)
            for name in ("total", "depth")
        ]
        current_df = pending_df.join(ancestors_df, ["conv_id", "above"], "left")
        current_df = materialize(
            current_df.select(*MESSAGE_KEY, "upper.above", *cumulative_cols)
        )
        resolved_df = resolved_df.union(current_df.filter("above IS NULL"))


def parse_turns(transcript: Column) -> Column:
    """Parse a formatted transcript back into its original (`role`, `text`) turns."""
    role_by_delimiter = F.create_map(
        *(
            F.lit(value)
            for role, delimiters in ROLE_DELIMITERS.items()
            for value in (delimiters[0], role)
        )
    )
    capture_groups = [
        F.regexp_extract_all(transcript, F.lit(_TURN_PATTERN), idx).alias(f"group{idx}")
        for idx in (1, 2, 3)
    ]

    def parse_turn(match: Column) -> Column:
        role = F.coalesce(
            F.try_element_at(role_by_delimiter, match["group1"]),
            unescape(match["group2"]),
        )
        return F.struct(role.alias("role"), unescape(match["group3"]).alias("text"))

    return F.transform(F.arrays_zip(*capture_groups), parse_turn)


def extract_loss_text(transcript: Column, loss_mask: Column) -> Column:
    """Extract the spans covered by a loss mask, unescape them and concatenate them without a separator."""

    def extract_spans(transcript_bytes: Column) -> Column:
        parts = F.transform(
            loss_mask,
            lambda span: transcript_bytes.substr(
                span["start"] + 1, span["stop"] - span["start"]
            ),
        )
        return F.array_join(
            F.transform(parts, lambda part: unescape(part.cast("string"))), ""
        )

    # Bind the transcript to a lambda variable so it is cast to binary once rather than once per span.
    return F.transform(F.array(transcript.cast("binary")), extract_spans)[0]
