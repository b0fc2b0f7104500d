"""Resample a corpus to target mixture weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the domains. Its
source is a second, hard assignment. If document i has n_i tokens, memberships m_i and sampling rate r_i,
the expected token totals are the sum of r_i n_i m_i. The rates r are fitted to the target totals by
non-negative least squares, using accelerated projected gradient descent.

Each step is one pass over a narrow table. Per-source state stays in a DataFrame with one row per source, so the
number of sources is unbounded and only a few values per domain are collected. The step history determines
each document's rate, so tasks replay it instead of rewriting a table of rates between passes.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    as_list_array,
    as_matrix,
    to_byte_buffer,
    softmax,
    split_words,
)
from tallyhouse.llm.frames import (
    passing_steps,
    sum_batch_arrays,
    temp_column_name,
    sanitize_text,
    with_arrow_columns,
)
from tallyhouse.session import materialize

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
RIDGE_PENALTY = 1e-3


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the byte trigram at each position (`BUCKETS` if incomplete) and the text offsets."""
    data, offsets = to_byte_buffer(texts)
    buckets = np.full(len(data) + 1, BUCKETS, np.uint16)
    data_u32 = data.astype(np.uint32)
    trigrams = data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    buckets[: len(trigrams)] = trigrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS
    buckets[np.maximum(offsets - 1, -1)] = buckets[np.maximum(offsets - 2, -1)] = (
        BUCKETS
    )
    return buckets, offsets


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed byte trigrams, with uniform priors."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return posteriors, dividing log-likelihoods by sqrt(length + 1) as overlapping trigrams are correlated."""
        if not self.domains:
            return np.zeros((len(texts), 0))
        buckets, offsets = _trigram_buckets(texts)
        lengths = np.diff(offsets)[:, None]
        scores = [
            np.add.reduceat(row.take(buckets), offsets[:-1], dtype=float)
            for row in self.log_likelihoods
        ]
        return softmax(
            np.where(lengths > 0, np.stack(scores, axis=1), 0) / np.sqrt(lengths + 1)
        )


def fit_domain_classifier(
    labelled_df: DataFrame, domains: Iterable[str]
) -> DomainClassifier:
    """Fit a classifier for `domains` on all of `labelled_df` (`text`, `domain`). Domains with no text are dropped."""
    domains = list(domains)

    def count_trigrams(batch: pa.RecordBatch) -> np.ndarray:
        buckets, offsets = _trigram_buckets(batch["text"])
        domain_idx = np.repeat(
            pc.index_in(batch["domain"], pa.array(domains)).to_numpy(), np.diff(offsets)
        )
        return np.bincount(
            domain_idx * (BUCKETS + 1) + buckets[:-1],
            minlength=len(domains) * (BUCKETS + 1),
        )

    train_df = labelled_df.select(
        sanitize_text().alias("text"), F.col("domain").cast("string")
    )
    counts = sum_batch_arrays(
        train_df.filter(F.col("domain").isin(domains)),
        count_trigrams,
        (len(domains), BUCKETS + 1),
    )[:, :-1]
    has_data = counts.any(axis=1)
    log_likelihoods = np.log(
        (counts[has_data] + 1) / (counts[has_data] + 1).sum(axis=1, keepdims=True)
    )
    fitted_domains = tuple(
        domain for domain, present in zip(domains, has_data) if present
    )
    return DomainClassifier(
        fitted_domains, np.pad(log_likelihoods, ((0, 0), (0, 1))).astype(np.float32)
    )


def tempered_source_weights(docs_df: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return each `source` with a `weight` equal to its document count raised to `exponent`.

    Documents without a source are grouped under a single null source.
    """
    counts_df = docs_df.groupBy(F.col("source").cast("string").alias("source")).count()
    return counts_df.select("source", F.pow("count", F.lit(exponent)).alias("weight"))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as the gradient steps that reproduce them.

    `steps` holds each step's momentum and domain direction; `targets` and `expected` are per-domain token totals.
    `sources` has one row per `source` with its `target` and `expected` totals and its `shifts`, one per step.
    The null source covers all unlisted sources, and `other_shifts` holds its shifts. `scale` multiplies all rates.
    `converged` is false if the targets are infeasible or were not met within the step limit.
    """

    classifier: DomainClassifier
    max_rate: float
    first_rate: float = 1.0
    steps: tuple[tuple[float, np.ndarray], ...] = ()
    sources: DataFrame | None = None
    other_shifts: tuple[float, ...] = ()
    scale: float = 1.0
    targets: np.ndarray | None = None
    expected: np.ndarray | None = None
    converged: bool = False

    def shortfall(self) -> str:
        """Return a human-readable comparison of expected and target token totals."""
        totals = zip(self.classifier.domains, self.expected, self.targets)
        messages = [
            f"{domain} gets {expected:.0f} tokens for a target of {target:.0f}"
            for domain, expected, target in totals
        ]
        source_residual = self.sources.agg(
            _sum_or_zero(F.abs(F.col("expected") - F.col("target")))
        ).first()[0]
        return "; ".join(
            [*messages, f"the sources are off by {source_residual:.0f} tokens in all"]
        )

    def for_tasks(self) -> "Mixture":
        """Return a copy without `sources`. DataFrames cannot be serialized, so tasks get shifts through a join."""
        return replace(self, sources=None)

    def rates(self, posteriors: np.ndarray, shifts: pa.Array) -> np.ndarray:
        rates = prev_rates = np.full(
            len(posteriors), min(self.first_rate, self.max_rate), float
        )
        for (momentum, direction), shift in zip(
            self.steps, as_matrix(shifts).T, strict=True
        ):
            unclipped_rates = (
                rates + momentum * (rates - prev_rates) - posteriors @ direction - shift
            )
            rates, prev_rates = np.clip(unclipped_rates, 0, self.max_rate), rates
        return rates * self.scale

    def rate_profiles(
        self, batches: Iterable[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        for posteriors, shifts in batches:
            yield pa.record_batch(
                {"rate": self.rates(as_matrix(posteriors), shifts)}
            ).to_struct_array()

    def describe(
        self, batches: Iterable[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        for texts, shifts in batches:
            posteriors = self.classifier.posteriors(texts)
            columns = {
                "n_tokens": np.bincount(split_words(texts)[1], minlength=len(texts)),
                "posteriors": as_list_array(posteriors),
                "rate": self.rates(posteriors, shifts),
            }
            yield pa.record_batch(columns).to_struct_array()


def _with_mixture_features(docs_df: DataFrame, mixture: Mixture) -> DataFrame:
    source_col = temp_column_name()
    shifts_col = temp_column_name()
    shifts = F.lit(list(mixture.other_shifts)).cast("array<double>")
    if mixture.steps:
        shifts_df = mixture.sources.select("source", "shifts").toDF(
            source_col, shifts_col
        )
        docs_df = docs_df.join(
            shifts_df, F.col("source").cast("string") == F.col(source_col), "left"
        )
        shifts = F.coalesce(shifts_col, shifts)
    schema = "n_tokens long, posteriors array<double>, rate double"
    return with_arrow_columns(
        docs_df, mixture.for_tasks().describe, schema, sanitize_text(), shifts
    ).drop(source_col, shifts_col)


def with_sampling_rates(
    docs_df: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add `n_tokens` (word count), `posteriors` (ordered by `mixture.classifier.domains`), `rate` and `copies`.

    `copies` is the rate stochastically rounded using a hash of id, text and `seed`, so it is stable across reruns
    and duplicate rows. Empty texts have uniform posteriors, and a null source is treated as unlisted.
    """
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2.0**53
    )
    return _with_mixture_features(docs_df, mixture).withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
    )


def sample_mixture(docs_df: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row `copies` times, as computed by `with_sampling_rates`, preserving the input columns."""
    struct_df = docs_df.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    return with_sampling_rates(struct_df, mixture, seed).select(
        F.inline(F.array_repeat("row", F.col("copies")))
    )


def fit_mixture(
    docs_df: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float],
    source_weights: DataFrame | Mapping[str | None, float] | None = None,
    volume: float = 1.0,
    max_rate: float = np.inf,
    tolerance: float = 1e-4,
    max_steps: float = np.inf,
) -> Mixture:
    """Fit rates that resample `docs_df` (`text`, `source`) to `volume` times its tokens, split by the given weights.

    `source_weights` is a DataFrame (`source`, `weight`) or a mapping. The null or None entry covers all unlisted
    sources; without source weights, sources are unconstrained. Domain and source weights are each normalized to
    sum to 1 over the entries that have tokens. Fitting stops once every residual is within `tolerance` times the
    token budget, or the totals stall. Absolute source residuals are summed for this check because, with many
    sources, each one is small relative to the budget. Rates and the number of steps are unbounded by default.

    With infeasible targets, least squares would inflate the corpus. Once a step proves infeasibility, fitting
    continues only while the maximum residual decreases, and the rates are then scaled down to the budget.
    Texts without words have zero weight, and duplicate rows are counted separately.
    """
    if tolerance <= 0 and max_steps == np.inf:
        raise ValueError("A fit without max_steps needs a positive tolerance")
    if not isinstance(source_weights, DataFrame):
        weight_rows = [
            (source, float(weight))
            for source, weight in (source_weights or {None: 1}).items()
        ]
        source_weights = docs_df.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    mixture = Mixture(classifier, max_rate, volume)
    num_domains = len(classifier.domains)
    with passing_steps(docs_df.sparkSession) as materialize_result:
        by_source = source_weights.groupBy(
            F.col("source").cast("string").alias("source")
        )
        source_weights = materialize(
            by_source.agg(F.sum("weight").cast("double").alias("weight"))
        )
        if (
            min([volume, max_rate, *domain_weights.values()]) < 0
            or source_weights.filter("weight < 0").count()
        ):
            raise ValueError("Weights, volume and max_rate must not be negative")
        features_df = _with_mixture_features(docs_df, mixture).select(
            "n_tokens", "posteriors", F.col("source").alias("given")
        )
        features_df = features_df.join(
            source_weights, F.col("given").cast("string") == F.col("source"), "left"
        )
        features_df = materialize(
            features_df.select("n_tokens", "posteriors", "source")
        )
        sources_df, budget, domain_tokens = _init_sources(
            features_df, source_weights, mixture
        )
        weights = np.array(
            [domain_weights.get(domain, 0.0) for domain in classifier.domains]
        ) * (domain_tokens >= 1)
        targets = budget * weights / (weights.sum() or 1)
        # Preconditioning with the inverse Gram matrix makes a step size of 1 stable and near-optimal.
        preconditioner = np.linalg.inv(
            _compute_schur_complement(features_df, sources_df, num_domains)
            + np.diag(RIDGE_PENALTY * domain_tokens + 1e-9)
        )

        state, steps_since_restart, loss, is_infeasible = (
            _measure_convergence(sources_df, num_domains),
            0,
            np.inf,
            False,
        )
        while (
            len(mixture.steps) < max_steps
            and _max_residual(state.expected, targets, state.missed)
            > tolerance * budget
        ):
            residual = state.expected - targets - state.explained
            direction = preconditioner @ residual
            prev_state, prev_loss, loss = state, loss, direction @ residual + state.loss
            steps_since_restart = steps_since_restart + 1 if loss < prev_loss else 1
            momentum = max(0.0, (steps_since_restart - 3) / steps_since_restart)
            mixture = replace(mixture, steps=(*mixture.steps, (momentum, direction)))
            sources_df = materialize(_apply_last_step(features_df, sources_df, mixture))
            state = _measure_convergence(sources_df, num_domains)
            if (
                _max_residual(state.expected, prev_state.expected, state.moved)
                <= tolerance * budget / 10
            ):
                break
            is_infeasible |= (
                state.least - direction @ targets
                > tolerance * budget * np.abs(direction).sum()
            )
            improvement = _max_residual(
                prev_state.expected, targets, prev_state.missed
            ) - _max_residual(state.expected, targets, state.missed)
            if is_infeasible and improvement <= tolerance * budget / 10:
                break
        scale = budget / state.total if is_infeasible and state.total > budget else 1.0
        sources_df = materialize_result(
            sources_df.select(
                "source",
                "target",
                (F.col("expected") * scale).alias("expected"),
                "shifts",
            )
        )
    null_source_rows = sources_df.filter(F.col("source").isNull()).collect()
    return replace(
        mixture,
        sources=sources_df,
        other_shifts=(
            tuple(null_source_rows[0].shifts)
            if null_source_rows
            else (0.0,) * len(mixture.steps)
        ),
        scale=scale,
        targets=targets,
        expected=np.array(state.expected) * scale,
        converged=_max_residual(state.expected, targets, state.missed)
        <= tolerance * budget,
    )


def _init_sources(
    features_df: DataFrame, weights_df: DataFrame, mixture: Mixture
) -> tuple[DataFrame, float, np.ndarray]:
    """Return the initial per-source state, the token budget and the token count per domain.

    `diagonal` and `overlaps` form a source's Gram matrix row: its inner products with itself and with each domain.
    """
    num_domains = len(mixture.classifier.domains)
    initial_rate = float(min(mixture.first_rate, mixture.max_rate))
    tokens = F.col("n_tokens").cast("double")
    totals_df = features_df.groupBy("source").agg(
        F.sum(tokens), _weighted_vector_sum("posteriors", tokens, num_domains)
    )
    weight = F.when(F.col("mass") >= 1, F.coalesce("weight", F.lit(0.0))).otherwise(0.0)
    sources_df = materialize(
        _join_sources(
            totals_df.toDF("source", "mass", "overlaps"), weights_df
        ).withColumn("weight", weight)
    )
    total_tokens, total_weight, domain_tokens = sources_df.agg(
        _sum_or_zero("mass"),
        _sum_or_zero("weight"),
        _weighted_vector_sum("overlaps", F.lit(1), num_domains),
    ).first()
    budget = mixture.first_rate * total_tokens
    columns = {
        "diagonal": F.col("mass") * (1 + RIDGE_PENALTY) + 1e-9,
        "target": F.col("weight") * budget / (total_weight or 1),
        "shifts": F.array().cast("array<double>"),
        "earlier": F.col("mass") * initial_rate,
        "expected": F.col("mass") * initial_rate,
        "by_domain": F.transform("overlaps", lambda overlap: overlap * initial_rate),
        "least": F.lit(0.0),
    }
    return sources_df.withColumns(columns), budget, np.array(domain_tokens)


def _compute_schur_complement(
    features_df: DataFrame, sources_df: DataFrame, size: int
) -> np.ndarray:
    """Return the Schur complement of the source block in the token-weighted Gram matrix of domains and sources.

    Each document has exactly one source, so the source block is diagonal and can be eliminated row by row.
    """

    def compute_weighted_gram(batch: pa.RecordBatch) -> np.ndarray:
        vectors = as_matrix(batch["vector"])
        return vectors.T @ (vectors * batch["weight"].to_numpy()[:, None])

    if not size:
        return np.zeros((0, 0))
    terms_df = features_df.select(
        F.col("n_tokens").cast("double").alias("weight"),
        F.col("posteriors").alias("vector"),
    )
    return sum_batch_arrays(
        terms_df.union(sources_df.select(-1 / F.col("diagonal"), "overlaps")),
        compute_weighted_gram,
        (size, size),
    )


def _apply_last_step(
    features_df: DataFrame, sources_df: DataFrame, mixture: Mixture
) -> DataFrame:
    """Append each source's shift for the latest gradient step and recompute its expected totals."""
    _, direction = mixture.steps[-1]
    shift = (F.col("expected") - F.col("target") - _dot("overlaps", direction)) / F.col(
        "diagonal"
    )
    shifts = F.array_append("shifts", shift).alias("shifts")
    prev_expected = F.col("expected").alias("earlier")
    sources_df = sources_df.select(
        "source", "diagonal", "overlaps", "target", shifts, prev_expected
    )
    rates_df = _join_sources(features_df, sources_df.select("source", "shifts"))
    rates_df = with_arrow_columns(
        rates_df,
        mixture.for_tasks().rate_profiles,
        "rate double",
        F.col("posteriors"),
        F.col("shifts"),
    )
    tokens = F.col("rate") * F.col("n_tokens")
    min_projection = F.min(F.when(F.col("n_tokens") > 0, _dot("posteriors", direction)))
    totals_df = rates_df.groupBy("source").agg(
        F.sum(tokens),
        _weighted_vector_sum("posteriors", tokens, len(direction)),
        min_projection,
    )
    return _join_sources(
        totals_df.toDF("source", "expected", "by_domain", "least"), sources_df
    )


def _measure_convergence(sources_df: DataFrame, size: int) -> Row:
    """Return `expected` domain totals, the domain residuals `explained` by source residuals, and summary metrics.

    `least` is a lower bound on the domain totals along the latest step direction, for rates that meet source targets.
    """
    residual = F.col("expected") - F.col("target")
    return sources_df.agg(
        _weighted_vector_sum("by_domain", F.lit(1), size).alias("expected"),
        _weighted_vector_sum("overlaps", residual / F.col("diagonal"), size).alias(
            "explained"
        ),
        _sum_or_zero(residual * residual / F.col("diagonal")).alias("loss"),
        _sum_or_zero(F.abs(residual)).alias("missed"),
        _sum_or_zero(F.abs(F.col("expected") - F.col("earlier"))).alias("moved"),
        _sum_or_zero(F.col("target") * F.col("least")).alias("least"),
        _sum_or_zero("expected").alias("total"),
    ).first()


def _max_residual(
    totals: list[float],
    reference_totals: list[float] | np.ndarray,
    source_residual: float,
) -> float:
    """Return the maximum absolute difference between two sets of domain totals, or `source_residual` if larger."""
    return float(
        np.abs(np.subtract(totals, reference_totals)).max(initial=source_residual)
    )


def _join_sources(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Left join `sources_df` on `source` using null-safe equality."""
    sources_df = sources_df.withColumnRenamed("source", "name")
    return df.join(sources_df, F.col("source").eqNullSafe(F.col("name")), "left").drop(
        "name"
    )


def _dot(vector_col: str, direction: np.ndarray) -> Column:
    products = F.zip_with(
        vector_col,
        F.lit(direction.tolist()).cast("array<double>"),
        lambda left, right: left * right,
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0.0))


def _weighted_vector_sum(vector_col: str, weight: Column, size: int) -> Column:
    return F.array(
        [_sum_or_zero(F.col(vector_col)[i] * weight) for i in range(size)]
    ).cast("array<double>")
