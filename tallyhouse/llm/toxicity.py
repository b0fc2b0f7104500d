"""Toxicity scoring with a bidirectional gated recurrent network over character and word inputs.

Each word is represented by its word embedding concatenated with the sum of its subword embeddings (prefixes and
character 4-grams), so unseen forms of a known stem are recognized. The full text is split into overlapping
windows, and its score is the maximum window score.

Labels are document-level, so training alternates between selecting each document's highest-scoring window and
fitting the network to those windows. The vocabulary is limited to the most frequent and most discriminative
features, since rare features would only cause overfitting.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    PrefixHashes,
    from_byte_buffer,
    to_byte_buffer,
    counts_to_offsets,
    repeat_indices,
    concat_ranges,
    slice_by_weight,
    split_words,
)
from tallyhouse.llm.frames import (
    limit_arrow_batch_size,
    sanitize_text,
    with_arrow_columns,
)
from tallyhouse.llm.recurrent import (
    Adam,
    Weights,
    compute_gradients,
    logits,
    init_weights,
    sigmoid,
)
from tallyhouse.session import materialize, short_lived_steps

WINDOW, STRIDE = 32, 24
WORD, CHARACTERS = 0, 1
GRAM, LONGEST_STEM = 4, 16
EMBEDDING, HIDDEN = 8, 12
COMMON_FEATURES, TELLING_FEATURES = 256, 8192
# Minimum log-likelihood ratio for a feature to count as discriminative.
MIN_EVIDENCE = 8.0
# Multiple forms of a stem in one text add evidence, but the count is capped so that no single text dominates.
FORMS_PER_TEXT = 3
STEPS_PER_PASS = 80
WINDOWS_PER_STEP = 128
LEARNING_RATE = 0.02
WINDOWS_AT_ONCE = 512
HASHED_AT_ONCE = 1 << 17
SCORED_AT_ONCE = 1 << 21
# Maps ASCII bytes other than letters and digits to a space.
SEPARATOR_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each token's index into them, and the token count of each text."""
    token_chunks = []
    counts = np.zeros(len(texts), np.int64)
    for chunk in slice_by_weight(pc.binary_length(texts).to_numpy(), SCORED_AT_ONCE):
        data, offsets = to_byte_buffer(pc.utf8_lower(texts[chunk]))
        words, text_idx = split_words(from_byte_buffer(SEPARATOR_TABLE[data], offsets))
        token_chunks.append(words)
        counts[chunk] = np.bincount(text_idx, minlength=len(offsets) - 1)
    words = pa.concat_arrays(token_chunks).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), counts


def _hash_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and 64-bit hash code of every feature. A code's lowest bit is `WORD` or `CHARACTERS`."""
    data, offsets = to_byte_buffer(words)
    word_ids = repeat_indices(np.diff(offsets))
    stop = np.arange(1, len(data) + 1)
    prefix_len = stop - offsets[word_ids]
    stem_mask = (prefix_len >= GRAM) & (prefix_len <= LONGEST_STEM)
    gram_mask = prefix_len >= GRAM
    hashes = PrefixHashes(data)
    codes = [
        hashes.between(offsets[:-1], offsets[1:]) << 2 | WORD,
        hashes.between(offsets[word_ids[stem_mask]], stop[stem_mask]) << 2 | CHARACTERS,
        hashes.between(stop[gram_mask] - GRAM, stop[gram_mask]) << 2 | 2 | CHARACTERS,
    ]
    return np.concatenate(
        [np.arange(len(words)), word_ids[stem_mask], word_ids[gram_mask]]
    ), np.concatenate(codes).view(np.int64)


def _lookup_features(words: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Return the word id and vocabulary index of each in-vocabulary feature, processing words in batches."""
    matches = [np.empty((2, 0), np.int64)]
    for chunk in slice_by_weight(pc.binary_length(words).to_numpy(), HASHED_AT_ONCE):
        word_ids, codes = _hash_features(words[chunk])
        vocab_idx = (
            pc.index_in(codes, pa.array(vocabulary, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        matches.append(
            np.stack(
                [chunk.start + word_ids[vocab_idx >= 0], vocab_idx[vocab_idx >= 0]]
            )
        )
    return np.hstack(matches)


class _TokenWindows:
    """A batch of texts split into overlapping windows of word ids, with each word's in-vocabulary features."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        words, tokens, lengths = _tokenize(texts)
        word_ids, vocab_idx = _lookup_features(words, vocabulary)
        self.padding = len(words)
        self.features = vocab_idx[np.argsort(word_ids, kind="stable")]
        self.kinds = vocabulary & 1
        self.feature_offsets = counts_to_offsets(
            np.bincount(word_ids, minlength=self.padding + 1)
        )
        self.tokens = np.append(tokens, np.int32(self.padding))
        bounds = counts_to_offsets(lengths)
        self.counts = 1 + np.maximum(0, -(-(np.diff(bounds) - WINDOW) // STRIDE))
        self.text, self.firsts = (
            repeat_indices(self.counts),
            counts_to_offsets(self.counts)[:-1],
        )
        self.starts, self.stops = (
            bounds[self.text] + concat_ranges(0, self.counts) * STRIDE,
            bounds[self.text + 1],
        )

    def words(self, window_idx: np.ndarray | slice) -> np.ndarray:
        """Return padded word ids, indexed by (time step, window)."""
        positions = self.starts[window_idx] + np.arange(WINDOW)[:, None]
        return self.tokens[np.where(positions < self.stops[window_idx], positions, -1)]

    def batches(self) -> Iterator[np.ndarray]:
        """Iterate over the word ids of all windows in batches."""
        return (
            self.words(slice(start, start + WINDOWS_AT_ONCE))
            for start in range(0, len(self.text), WINDOWS_AT_ONCE)
        )

    def slots(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the in-vocabulary features of `word_ids` and the slot each feature is summed into.

        Each word's input vector has two slots: one for the word embedding and one for the subword embeddings.
        """
        counts = self.feature_offsets[word_ids + 1] - self.feature_offsets[word_ids]
        features = self.features[concat_ranges(self.feature_offsets[word_ids], counts)]
        return features, 2 * repeat_indices(counts) + self.kinds[features]

    def vectors(self, word_ids: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        features, slots = self.slots(word_ids)
        return _sum_rows(embeddings, features, slots, 2 * len(word_ids)).reshape(
            len(word_ids), -1
        )

    def logits(self, weights: Weights) -> np.ndarray:
        vectors = self.vectors(np.arange(self.padding + 1), weights["embeddings"])
        batch_logits = [
            logits(weights, vectors.take(word_ids, axis=0).mT, word_ids != self.padding)
            for word_ids in self.batches()
        ]
        return np.concatenate(batch_logits)

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort((-scores, self.text))[self.firsts]


def _sum_rows(
    table: np.ndarray, rows: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(targets, column[rows], size) for column in table.T],
        axis=1,
        dtype=np.float32,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of feature hash codes and the trained network weights, under 1 MB in total."""

    vocabulary: np.ndarray
    weights: Weights

    def scores(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            max_logits = np.zeros(len(texts))
            for chunk in slice_by_weight(
                pc.binary_length(texts).to_numpy(), SCORED_AT_ONCE
            ):
                windows = _TokenWindows(texts[chunk], self.vocabulary)
                max_logits[chunk] = np.maximum.reduceat(
                    windows.logits(self.weights), windows.firsts
                )
            yield pa.StructArray.from_arrays([sigmoid(max_logits)], ["score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the maximum toxicity probability (0 to 1) over the windows of `text`.

    Rows are scored independently, using only their text. A text without words is scored as an empty window.
    """
    return with_arrow_columns(docs, model.scores, "score double", sanitize_text())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4096,
    max_bytes: int = 12 << 20,
    passes: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic` 0 or 1).

    Training uses a hash-based stratified sample of at most `max_rows` labelled ids (half per class) and at most
    `max_bytes` of untruncated text. Null ids and other label values are ignored. Texts are deduplicated and
    treated as toxic if any of their labels is toxic. Without labelled texts, all scores are near 0.
    """
    with short_lived_steps():
        sample = _sample_training_data(
            limit_arrow_batch_size(docs), labels, max_rows, max_bytes, seed
        )
        rows = sample.toArrow().sort_by("draw")
        targets = np.append(rows["toxic"].to_numpy(), 0)
        vocabulary, evidence = _select_features(
            sample, (targets.sum() + 1) / (len(targets) + 2)
        )
    # Append one empty, non-toxic example to calibrate the score of texts without words.
    windows = _TokenWindows(
        pa.concat_arrays([*rows["text"].chunks, pa.array([""], rows["text"].type)]),
        vocabulary,
    )
    return ToxicityModel(
        vocabulary,
        _train(windows, targets, evidence, passes, np.random.default_rng(seed)),
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    labels = labels.select(
        "doc_id", F.col("toxic").try_cast("int").alias("toxic")
    ).dropna()
    negatives, positives = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id", F.lit(seed)))
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    sample = sample.groupBy(sanitize_text().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    sample = materialize(sample.withColumn("draw", F.xxhash64("text", F.lit(seed))))
    selected_hashes, remaining_bytes = [], max_bytes
    for text_hash, size in (
        sample.select("draw", F.octet_length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    ):
        if size <= remaining_bytes:
            selected_hashes.append(text_hash)
            remaining_bytes -= size
    selected = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    return sample.join(F.broadcast(selected), "draw", "left_semi")


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for each feature.

    `texts` is the document frequency, `uses` counts occurrences in each text's distinct words (capped at
    `FORMS_PER_TEXT` per text), and `toxic` counts the uses that come from toxic texts.
    """
    for batch in batches:
        for chunk in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), HASHED_AT_ONCE
        ):
            words, tokens, lengths = _tokenize(batch["text"][chunk])
            text_idx, tokens = np.divmod(
                np.unique(repeat_indices(lengths) << 32 | tokens), 1 << 32
            )
            token_idx, codes = _hash_features(words.take(tokens))
            codes, feature_idx = np.unique(codes, return_inverse=True)
            pairs, pair_counts = np.unique_counts(
                text_idx[token_idx] << 32 | feature_idx
            )
            text_idx, feature_idx = np.divmod(pairs, 1 << 32)
            capped_counts = np.minimum(pair_counts, FORMS_PER_TEXT)
            count_weights = {
                "texts": None,
                "uses": capped_counts,
                "toxic": capped_counts * batch["toxic"][chunk].to_numpy()[text_idx],
            }
            totals = {
                name: np.bincount(feature_idx, weights).astype(np.int64)
                for name, weights in count_weights.items()
            }
            yield pa.record_batch({"code": codes} | totals)


def _select_features(
    sample: DataFrame, toxic_prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary's hash codes and a score from 0 to 1 for how strongly each indicates toxicity."""
    counts = sample.mapInArrow(
        _count_features, "code long, texts long, uses long, toxic long"
    )
    counts = counts.groupBy("code").agg(
        *(F.sum(name).alias(name) for name in ("texts", "uses", "toxic"))
    )
    total_count = F.col("uses")
    toxic_count = F.col("toxic")
    terms = [(toxic_count, toxic_prior), (total_count - toxic_count, 1 - toxic_prior)]
    llr = sum(
        F.coalesce(
            observed * F.log(observed / (total_count * float(prior))), F.lit(0.0)
        )
        for observed, prior in terms
    )
    lift = (toxic_count / (total_count + 1) - float(toxic_prior)) / float(
        1 - toxic_prior
    )
    evidence = F.when((llr >= MIN_EVIDENCE) & (lift > 0), lift**4).otherwise(0.0)
    counts = materialize(
        counts.filter("texts > 1").withColumns({"ratio": llr, "evidence": evidence})
    )
    frequent = counts.orderBy(F.desc("texts"), "code").limit(COMMON_FEATURES)
    discriminative = (
        counts.filter("evidence > 0")
        .orderBy(F.desc("ratio"), "code")
        .limit(TELLING_FEATURES)
    )
    selected = frequent.union(discriminative).select("code", "evidence").toArrow()
    codes, first_idx = np.unique(selected["code"].to_numpy(), return_index=True)
    return codes, selected["evidence"].to_numpy()[first_idx]


def _train(
    windows: _TokenWindows,
    labels: np.ndarray,
    evidence: np.ndarray,
    passes: int,
    rng: np.random.Generator,
) -> Weights:
    weights = init_weights(2 * EMBEDDING, HIDDEN, rng)
    weights["embeddings"] = rng.normal(0, 0.01, (len(evidence), EMBEDDING)).astype(
        np.float32
    )
    weights["embeddings"][:, 0] += evidence
    optimizer = Adam(weights, decay=0.1, floor=1e-3)
    num_steps = passes * STEPS_PER_PASS
    word_scores = windows.vectors(
        np.arange(windows.padding + 1), evidence[:, None]
    ).sum(axis=1)
    top_windows = windows.worst(
        np.concatenate(
            [word_scores[word_ids].sum(axis=0) for word_ids in windows.batches()]
        )
    )
    for step in range(num_steps):
        if step and step % STEPS_PER_PASS == 0:
            top_windows = windows.worst(windows.logits(weights))
        text_idx = rng.integers(len(labels), size=WINDOWS_PER_STEP)
        # Every window of a non-toxic text is a valid negative example, so any can replace the highest-scoring one.
        use_random_window = (labels[text_idx] == 0) & (rng.random(len(text_idx)) < 0.3)
        window_idx = np.where(
            use_random_window,
            windows.firsts[text_idx] + rng.integers(windows.counts[text_idx]),
            top_windows[text_idx],
        )
        optimizer.step(
            _compute_batch_gradients(windows, window_idx, labels[text_idx], weights),
            LEARNING_RATE * (1 - step / num_steps),
        )
    return weights


def _compute_batch_gradients(
    windows: _TokenWindows, window_idx: np.ndarray, labels: np.ndarray, weights: Weights
) -> Weights:
    word_ids = windows.words(window_idx)
    inputs = (
        windows.vectors(word_ids.ravel(), weights["embeddings"])
        .reshape(*word_ids.shape, -1)
        .mT
    )
    weight_grads, input_grads = compute_gradients(
        weights, inputs, word_ids != windows.padding, labels
    )
    features, slots = windows.slots(word_ids.ravel())
    slot_grads = input_grads.mT.reshape(-1, EMBEDDING)
    return weight_grads | {
        "embeddings": _sum_rows(slot_grads, slots, features, len(weights["embeddings"]))
    }
