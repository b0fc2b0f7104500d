"""Test reply trees against a reference traversal and transcripts by round trip. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallyhouse.llm import chat, queries
from tests.llm.samples import make_df, read_rows, with_clashing_columns

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_branch_texts(spark, messages, max_branches):
    messages_df = with_clashing_columns(
        make_df(spark, messages, MESSAGES_SCHEMA),
        "depth",
        "branch",
        "above",
        "formatted",
    )
    result_df = chat.format_reply_trees(messages_df, max_branches).withColumn(
        "turns", chat.parse_turns(F.col("formatted"))
    )
    return {
        (row.conv_id, row.branch): [turn.text for turn in row.turns]
        for row in result_df.collect()
    }


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def assert_digests_match_reference(spark, rows):
    result_df = queries.transcript_digests(
        with_clashing_columns(make_df(spark, rows, TURNS_SCHEMA), "score", "message_id")
    )
    assert sorted(tuple(row)[:5] for row in result_df.collect()) == sorted(
        reference_digests(rows)
    )


def test_template_and_loss_mask(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "é? a[0] <b>"),
        (1, 2, "assistant", "ü</s>"),
    ]
    rows.append((1, 3, "tool", "7"))
    transcripts_df = chat.format_reply_trees(
        chat.build_reply_chains(make_df(spark, rows, TURNS_SCHEMA))
    )
    row = transcripts_df.first()
    assert (
        row.formatted
        == r"[SYS]Be brief.[/SYS][INST]é? a[0] <b>[/INST]<s>ü<\/s></s>[ROLE]tool[TEXT]7[/ROLE]"
    )
    assert [
        row.formatted.encode()[start:stop].decode() for start, stop in row.loss_mask
    ] == [r"ü<\/s>"]
    assert (
        "Python" not in transcripts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_formatting_reuses_conversation_partitioning(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    transcripts_df = chat.format_reply_trees(
        chat.build_reply_chains(
            make_df(spark, [(1, 0, "user", "Hello.")], TURNS_SCHEMA)
        )
    )
    with chat.reuse_conversation_partitioning(spark):
        plan = transcripts_df._jdf.queryExecution().executedPlan().toString()
    # Expect one shuffle for the message texts and one for the selected paths.
    assert plan.count("Exchange") == 2


def test_selects_top_branches_of_random_trees(spark):
    rng, messages, expected = random.Random(0), [], {}
    for conv_id, size in enumerate([1, 2, 9, 40, 150]):
        parents = [None] + [
            rng.randrange(max(0, node - 4), node) for node in range(1, size)
        ]
        scores, paths = [float(rng.randint(0, 2)) for _ in parents], {None: []}
        for node, parent in enumerate(parents):
            paths[node] = [*paths[parent], node]
            messages.append((conv_id, node, parent, "user", str(node), scores[node]))
        leaf_paths = [path for leaf, path in paths.items() if leaf not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, branch): list(map(str, path))
            for branch, path in enumerate(leaf_paths[:3], 1)
        }
    assert collect_branch_texts(spark, messages, 3) == expected


def test_handles_malformed_trees(spark):
    orphans = [(1, 5, 99, None, "orphan", None), (1, 6, 5, "user", None, float("nan"))]
    cycles = [
        (2, 1, 2, "user", "a", 9.0),
        (2, 2, 1, "user", "b", 9.0),
        (2, 3, 2, "user", "c", 9.0),
    ]
    cycles.append((3, 1, 1, "user", "its own parent", 0.0))
    duplicates = [(2, 7, None, "user", "root", 0.0)] * 2 + [
        (2, 8, 7, "user", text, 0.0) for text in "yx"
    ]
    null_id_rows = [
        (None, 1, None, "user", "lost", 0.0),
        (4, None, None, "user", "lost", 0.0),
    ]
    actual = collect_branch_texts(
        spark, orphans + cycles + duplicates + null_id_rows, 5
    )
    assert actual == {(1, 1): ["orphan", ""], (2, 1): ["root", "x"]}


def test_adversarial_text_and_edge_cases_round_trip(spark):
    rng = random.Random(1)
    fragments = ["</s>", "<s>", "[INST]", "[/INST]", "[TEXT]", "[/ROLE]"]
    fragments += ["<", "[", "\\", "/s>", "INST]", "$1", "\n", "🙂", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(900)]
    roles = ["user", "assistant", "assistant", "system", None, "[TEXT]<s>"]
    rows = [(i // 6, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    rows += [
        (0, 0, "user", None),
        (0, None, "assistant", "last"),
        rows[7],
        (-2, 0, "assistant", "long </s>" * 100_000),
    ]
    assert_digests_match_reference(spark, rows)


def test_empty_table(spark):
    assert_digests_match_reference(spark, [])


def test_sample_conversations(spark, small_dir):
    assert_digests_match_reference(
        spark, read_rows(small_dir, "conversations", "conv_id", "turn", "role", "text")
    )
