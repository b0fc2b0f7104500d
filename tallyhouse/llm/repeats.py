"""Exact substring deduplication across a corpus, using a sharded suffix array.

A *window* is the first `length` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash of its n-grams,
so identical windows have the same anchor and the suffix array can be sharded by anchor. Adjacent windows usually
share an anchor and are shuffled as one *segment*, which keeps the shuffle size close to the input size.

1. Count anchors without shuffling any text. A window whose anchor occurs once is alone in its shard and unique.
2. Extract the remaining segments and deduplicate them before the shuffle.
3. Sort each shard with `suffix_sort`; a window that differs from both neighbours is unique. Oversized shards
   are first split using longer anchors, up to the hash of the full window if necessary.
4. Treat all other windows as duplicates. Only unique windows are emitted, and each belongs to one document, so
   no step has to collect all occurrences of a frequent substring.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    PrefixHashes,
    to_byte_buffer,
    assign_group_ids,
    repeat_indices,
    concat_ranges,
    rebatch_by_group,
)
from tallyhouse.llm.frames import (
    TEXT_KEY,
    stored_job,
    text_key_columns,
    temp_column_name,
    with_arrow_columns,
)
from tallyhouse.llm.suffix_sort import build_suffix_array
from tallyhouse.session import materialize

HASH_BATCH_SIZE = 1 << 15
SEGMENT_SORT_BATCH_SIZE = 2048
# A run of windows is packed into one long: the start offset in the high 32 bits, the window count in the low 32.
RUN_SHIFT = 32
SHARD_KEY = ["gram", "anchor"]
RUNS_DDL = "id long, text_hash long, run long"
SEGMENTS_DDL = (
    "id long, text_hash long, anchor long, start long, copies long, bytes binary"
)
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, shard_size: int = 256
) -> DataFrame:
    """Remove from `text` every substring of `length` bytes that occurs more than once in the corpus.

    Adds `spans` (maximal half-open byte ranges removed), `kept` (the remaining bytes) and `kept_text` (those
    bytes decoded, dropping characters split by a span boundary). Matches never cross document boundaries, but
    may overlap within a document. All occurrences are removed. Null, empty and shorter texts have nothing
    removed. Duplicate rows count as separate occurrences, and the integer `doc_id` may be null or non-unique.
    `shard_size` limits how many segments a task must sort together; it does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    temp_col = temp_column_name()
    unique_runs = _find_unique_runs(docs, length, shard_size).select(
        F.struct("*").alias(temp_col)
    )
    joined = docs.join(
        unique_runs,
        [
            key == unique_runs[temp_col][field]
            for key, field in zip(text_key_columns(), TEXT_KEY)
        ],
        "left",
    )
    schema = "spans array<struct<start long, stop long>>, kept binary, kept_text string"
    deduped = with_arrow_columns(
        joined,
        partial(_remove_duplicate_spans, length=length),
        schema,
        _text_bytes(),
        F.col(temp_col)["runs"],
    )
    return deduped.drop(temp_col)


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


@stored_job
def _find_unique_runs(docs: DataFrame, length: int, shard_size: int) -> DataFrame:
    """Return each text's `runs` of windows that occur only once in the corpus, omitting texts with none."""
    gram_sizes = sorted(
        {max(1, length // 4), length - length // 5, length - length // 25, length}
    )
    key_aggs = [F.first(name).alias(name) for name in TEXT_KEY]
    texts = docs.select(*text_key_columns(), _text_bytes().alias("bytes"))
    anchors = texts.mapInArrow(
        partial(_list_anchors, length=length, gram=gram_sizes[0]),
        f"{RUNS_DDL}, anchor long, seen long",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("seen").alias("seen"), *key_aggs, F.first("run").alias("run")
    )
    singleton_runs = materialize(_group_runs_by_text(anchor_counts.filter("seen = 1")))

    shards = []
    pending = texts.join(singleton_runs, TEXT_KEY, "left").withColumns(
        {"start": F.lit(0), "copies": F.lit(1)}
    )
    for gram in gram_sizes:
        segments = pending.mapInArrow(
            partial(_extract_segments, length=length, gram=gram), SEGMENTS_DDL
        )
        dedup_aggs = [
            F.sum("copies").alias("copies"),
            *key_aggs,
            F.first("start").alias("start"),
        ]
        segments = materialize(segments.groupBy("anchor", "bytes").agg(*dedup_aggs))
        should_split = (F.col("count") > shard_size) & F.lit(gram < length)
        skewed_anchors = materialize(
            segments.groupBy("anchor").count().filter(should_split).select("anchor")
        )
        shards.append(
            segments.join(skewed_anchors, "anchor", "left_anti").withColumn(
                "gram", F.lit(gram)
            )
        )
        if not skewed_anchors.count():
            break
        pending = segments.join(skewed_anchors, "anchor", "left_semi").withColumn(
            "runs", F.array().cast("array<long>")
        )

    partitioned = (
        reduce(DataFrame.union, shards)
        .repartition(*SHARD_KEY)
        .sortWithinPartitions(*SHARD_KEY)
    )
    unique_runs = singleton_runs.union(
        _group_runs_by_text(
            partitioned.mapInArrow(partial(_sort_shards, length=length), RUNS_DDL)
        )
    )
    return unique_runs.groupBy(*TEXT_KEY).agg(
        F.flatten(F.collect_list("runs")).alias("runs")
    )


def _group_runs_by_text(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*TEXT_KEY).agg(F.collect_list("run").alias("runs"))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, offset, window count and anchor of each run of windows sharing an anchor.

    A fifth array flags runs in which the anchor repeats, a necessary condition for duplicate windows within a run.
    """
    width = length - gram + 1
    boundaries, anchors, prev_anchor = (
        [np.empty(0, np.int64)],
        [np.empty(0, np.int64)],
        None,
    )
    starts_with_anchor = np.zeros(len(data), bool)
    for start in range(0, len(data) - length + 1, HASH_BATCH_SIZE):
        hashes = (
            PrefixHashes(data[start : start + HASH_BATCH_SIZE + length - 1])
            .grams(gram)
            .view(np.int64)
        )
        min_hashes = _sliding_min(hashes, width)
        starts_with_anchor[start : start + len(min_hashes)] = (
            hashes[: len(min_hashes)] == min_hashes
        )
        change_idx = np.flatnonzero(
            np.concatenate(
                [[min_hashes[0] != prev_anchor], min_hashes[1:] != min_hashes[:-1]]
            )
        )
        boundaries.append(start + change_idx)
        anchors.append(min_hashes[change_idx])
        prev_anchor = min_hashes[-1]
    boundaries, anchors = np.concatenate([*boundaries, [len(data)]]), np.concatenate(
        anchors
    )

    eligible_idx = np.flatnonzero(np.diff(offsets) >= length)
    first, last = (
        np.searchsorted(boundaries, pos, "right") - 1
        for pos in (offsets[eligible_idx], offsets[eligible_idx + 1] - length)
    )
    text_idx = np.repeat(eligible_idx, last - first + 1)
    run_idx = concat_ranges(first, last - first + 1)
    start = np.maximum(boundaries[run_idx], offsets[text_idx])
    count = (
        np.minimum(boundaries[run_idx + 1], offsets[text_idx + 1] - length + 1) - start
    )

    # Periodic text keeps the same anchor throughout, so split long runs into chunks of at most `width` windows.
    num_chunks = -(-count // width)
    parent_idx = repeat_indices(num_chunks)
    chunk_offset = concat_ranges(0, num_chunks) * width
    text_idx = text_idx[parent_idx]
    start = start[parent_idx] + chunk_offset
    count = np.minimum(count[parent_idx] - chunk_offset, width)
    # If a window starts with its anchor and the next window has the same anchor, that anchor occurs at least twice.
    anchors_before_first, anchors_before_last = np.searchsorted(
        np.flatnonzero(starts_with_anchor), [start, start + count - 1]
    )
    return (
        text_idx,
        start - offsets[text_idx],
        count,
        anchors[run_idx[parent_idx]],
        anchors_before_last > anchors_before_first,
    )


def _take_key_columns(
    batch: pa.RecordBatch, indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(indices) for name in TEXT_KEY}


def _list_anchors(
    batches: Iterable[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_idx, offset, count, anchor, anchor_repeats = _find_segments(
            *to_byte_buffer(batch["bytes"]), length, gram
        )
        columns = {
            "run": offset << RUN_SHIFT | count,
            "anchor": anchor,
            "seen": 1 + anchor_repeats,
        }
        yield pa.record_batch(_take_key_columns(batch, text_idx) | columns)


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split each row's `bytes` into segments, skipping the `runs` already known to be unique."""
    for batch in batches:
        data, offsets = to_byte_buffer(batch["bytes"])
        text_idx, offset, count, anchor, _ = _find_segments(data, offsets, length, gram)
        runs = batch["runs"]
        unique_starts = offsets[runs.value_parent_indices().to_numpy()] + (
            runs.flatten().to_numpy() >> RUN_SHIFT
        )
        is_candidate = ~np.isin(offsets[text_idx] + offset, unique_starts)
        text_idx, offset, count, content = (
            text_idx[is_candidate],
            offset[is_candidate],
            count[is_candidate],
            data.tobytes(),
        )
        byte_ranges = zip(
            (offsets[text_idx] + offset).tolist(), (count + length - 1).tolist()
        )
        columns = {
            "anchor": anchor[is_candidate],
            "start": batch["start"].to_numpy()[text_idx] + offset,
            "copies": batch["copies"].take(text_idx).cast(pa.int64()),
            "bytes": pa.array(
                [content[start : start + size] for start, size in byte_ranges],
                pa.binary(),
            ),
        }
        yield pa.record_batch(_take_key_columns(batch, text_idx) | columns)


def _sort_shards(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_group(batches, SHARD_KEY, SEGMENT_SORT_BATCH_SIZE):
        for gram in block["gram"].unique().to_pylist():
            yield _find_unique_runs_in_block(
                block.filter(block["gram"].to_numpy() == gram), length, gram
            )


def _find_unique_runs_in_block(
    block: pa.RecordBatch, length: int, gram: int
) -> pa.RecordBatch:
    """Build a suffix array over a block of complete shards and return its runs of unique windows."""
    data, offsets = to_byte_buffer(block["bytes"])
    window_counts = np.diff(offsets) - length + 1
    suffixes = concat_ranges(offsets[:-1], window_counts)
    segment_idx = repeat_indices(window_counts)

    # Identical windows have their anchor at the same offset, which gives a cheap key to bucket by before sorting.
    hashes = PrefixHashes(data).grams(gram).view(np.int64)
    anchor_positions = np.flatnonzero(
        hashes == np.repeat(block["anchor"].to_numpy(), np.diff(offsets))[: len(hashes)]
    )
    anchor_offset = (
        anchor_positions[np.searchsorted(anchor_positions, suffixes)] - suffixes
    )
    bucket_ids = (
        assign_group_ids(block, ["anchor"])[segment_idx] * length + anchor_offset
    )
    bucket_sizes = np.bincount(bucket_ids)
    suffix_array, lcp = build_suffix_array(
        data, suffixes[np.argsort(bucket_ids)], bucket_sizes[bucket_sizes > 0], length
    )

    is_unique = np.zeros(len(data), bool)
    is_unique[suffixes] = block["copies"].to_numpy()[segment_idx] == 1
    duplicate_idx = np.flatnonzero(lcp == length)
    is_unique[suffix_array[duplicate_idx]] = is_unique[
        suffix_array[duplicate_idx - 1]
    ] = False
    suffixes, segment_idx = (
        suffixes[is_unique[suffixes]],
        segment_idx[is_unique[suffixes]],
    )
    run_starts = np.flatnonzero(
        (np.diff(suffixes, prepend=-1) != 1) | (np.diff(segment_idx, prepend=-1) != 0)
    )
    rows = segment_idx[run_starts]
    offset = block["start"].to_numpy()[rows] + suffixes[run_starts] - offsets[rows]
    runs = offset << RUN_SHIFT | np.diff(run_starts, append=len(suffixes))
    return pa.record_batch(_take_key_columns(block, rows) | {"run": runs})


def _find_duplicate_spans(
    size: int, unique_runs: list[int], length: int
) -> list[tuple[int, int]]:
    """Return the merged byte ranges covered by the windows outside `unique_runs`."""
    spans, prev_end = [], 0
    for run in [*sorted(unique_runs), max(0, size - length + 1) << RUN_SHIFT]:
        run_start, count = divmod(run, 1 << RUN_SHIFT)
        if run_start > prev_end:
            span_start = (
                spans.pop()[0] if spans and spans[-1][1] >= prev_end else prev_end
            )
            spans.append((span_start, run_start + length - 1))
        prev_end = run_start + count
    return spans


def _remove_duplicate_spans(
    batches: Iterable[tuple[pa.Array, pa.Array]], length: int
) -> Iterator[pa.Array]:
    for texts, unique_runs in batches:
        removed_spans, kept_bytes, kept_texts = [], [], []
        for text, runs in zip(
            texts.to_pylist(), unique_runs.to_numpy(zero_copy_only=False)
        ):
            spans = _find_duplicate_spans(
                len(text), [] if runs is None else runs.tolist(), length
            )
            boundaries = [0, *(pos for span in spans for pos in span), len(text)]
            parts = [
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            ]
            removed_spans.append(spans)
            kept_bytes.append(b"".join(parts))
            kept_texts.append("".join(part.decode(errors="ignore") for part in parts))
        columns = [
            pa.array(removed_spans, SPANS_TYPE),
            pa.array(kept_bytes, pa.binary()),
            pa.array(kept_texts, pa.string()),
        ]
        yield pa.StructArray.from_arrays(columns, ["spans", "kept", "kept_text"])
