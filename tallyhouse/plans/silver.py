"""The silver layer: cleaned invoice lines.

It is partitioned by sale month and sorted by time within each file, so scans prune months by partition
and skip days using Parquet statistics. A merge appends one part with only its inserted and updated lines, and
records superseded lines in the `beaten` annex so readers can exclude them. Compaction rewrites all parts as one.
"""

import hashlib
import hmac
import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators import cleaning
from tallyhouse.operators.cleaning import SILVER_KEY, TYPED_KEY
from tallyhouse.operators.sieve import build_bloom_filter, split_by_bloom_filter
from tallyhouse.plans.bronze import add_delivery, read_bronze
from tallyhouse.schemas import RAW_FIELDS, SILVER, SILVER_TABLE
from tallyhouse.session import repartition_by_range, materialize
from tallyhouse.sources.database import Database
from tallyhouse.sources.layers import (
    LINE_COMPRESSION,
    PART,
    Layer,
    replace_layer,
    drop_replaced_rows,
)

MONTH = "sale_month"
DAY = "sale_date"
TIME = "invoice_date"
SUPERSEDED_ANNEX = "beaten"
STORED_SCHEMA = ", ".join(
    [*(f"{f.name} {f.dataType.simpleString()}" for f in SILVER), f"{PART} string"]
)
SALT_CHECK_ITERATIONS = 20_000
LINES_PER_RUN = 100_000
LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id_hash",
    "country",
)
QUARANTINE_SCHEMA = ", ".join(
    [
        "reason string",
        *(f"{name} {SILVER[name].dataType.simpleString()}" for name in LINE_COLUMNS),
        f"original struct<{', '.join(f'{name} string' for name in RAW_FIELDS if name != 'customerid')}>",
    ]
)


class SaltMismatch(ValueError):
    """Silver was pseudonymized with a different salt. Mixing salts would give each account two hashes."""

    def __init__(self, silver: str):
        super().__init__(
            f"The silver layer {silver} was pseudonymized with another salt"
        )


def _make_salt_verifier(salt: str, nonce: str | None = None) -> dict[str, str]:
    """Return a nonce and PBKDF2 digest that can verify a salt without revealing it."""
    nonce = nonce or secrets.token_hex(16)
    digest = hashlib.pbkdf2_hmac(
        "sha256", salt.encode(), nonce.encode(), SALT_CHECK_ITERATIONS
    )
    return {"nonce": nonce, "digest": digest.hex()}


def _open_with_salt(
    spark: SparkSession, silver: str, salt: str, missing_ok: bool = True
) -> Layer:
    layer = Layer.open(spark, silver, missing_ok)
    verifier = layer.facts.get("salt_check")
    if verifier and not hmac.compare_digest(
        verifier["digest"], _make_salt_verifier(salt, verifier["nonce"])["digest"]
    ):
        raise SaltMismatch(silver)
    return layer


def in_months(months: Sequence[str]) -> Column:
    """Build a partition-pruning predicate for `months`, each given as the first day of the month."""
    return F.col(MONTH).isin([F.lit(month).cast("timestamp") for month in months])


def on_days(days: Sequence[date]) -> Column:
    """Build a predicate for lines sold on `days`, using date ranges that can be pushed down to Parquet."""
    ranges = []
    for _, group in groupby(
        enumerate(sorted(days)), lambda item: item[1].toordinal() - item[0]
    ):
        consecutive = [day for _, day in group]
        ranges.append(
            f"({DAY} >= DATE'{consecutive[0]}' AND {DAY} <= DATE'{consecutive[-1]}')"
        )
    return in_months(_months_of(days)) & F.expr(" OR ".join(ranges) or "false")


def _months_of(days: Sequence[date]) -> list[str]:
    return sorted({str(day.replace(day=1)) for day in days})


def _months_from_metadata(
    layer: Layer, parts: Sequence[str], metadata_key: str
) -> list[str]:
    return sorted(
        {
            month
            for part in parts
            for month in layer.facts.get(metadata_key, {}).get(part, [])
        }
    )


def _read_superseded_lines(layer: Layer, parts: Sequence[str]) -> DataFrame:
    return layer.read(
        STORED_SCHEMA,
        [part for part in parts if _months_from_metadata(layer, [part], "beaten")],
        SUPERSEDED_ANNEX,
    )


def _line_hash() -> Column:
    return F.xxhash64(TIME, "invoice_no", "stock_code")


def _read_current_lines(layer: Layer, predicate: Column | str = "true") -> DataFrame:
    """Read non-superseded lines. Only affected months are Bloom-filtered, and only possible matches are joined."""
    lines = layer.read(STORED_SCHEMA).filter(predicate)
    if months := _months_from_metadata(layer, layer.parts, "beaten"):
        superseded = _read_superseded_lines(layer, layer.parts).filter(predicate)
        candidates, unmatched = split_by_bloom_filter(
            lines.filter(in_months(months)),
            _line_hash(),
            build_bloom_filter(superseded, _line_hash()),
        )
        lines = (
            lines.filter(~in_months(months))
            .union(unmatched)
            .union(drop_replaced_rows(candidates, superseded, SILVER_KEY))
        )
    return lines.drop(PART)


def read_silver(
    spark: SparkSession, silver: str, missing_ok: bool = False
) -> DataFrame:
    """Read the current lines from the silver layer."""
    return _read_current_lines(Layer.open(spark, silver, missing_ok))


def changed_months(layer: Layer, parts: Sequence[str]) -> list[str]:
    """Return the months changed by the merges that wrote `parts`."""
    return _months_from_metadata(layer, parts, "changed")


def read_line_deltas(layer: Layer, parts: Sequence[str]) -> DataFrame:
    """Read `parts` as signed deltas to silver's totals: added lines plus retractions of superseded lines.

    `lines` is 1 or -1. All versions of a line have the same quantity, so only the first contributes it.
    """
    is_insert = ~F.col("change").eqNullSafe("updated")
    addition_cols = {
        "lines": F.lit(1),
        "quantity": F.when(is_insert, F.col("quantity")).otherwise(0.0),
    }
    retraction_cols = {
        "lines": F.lit(-1),
        "quantity": F.lit(0.0),
        "revenue": -F.col("revenue"),
    }
    stored = (
        layer.read(f"{STORED_SCHEMA}, change string", parts)
        .withColumns(addition_cols)
        .drop("change")
    )
    return stored.unionByName(
        _read_superseded_lines(layer, parts).withColumns(retraction_cols)
    )


def write_silver(
    sales: DataFrame,
    silver: str,
    salt: str,
    database: Database | None = None,
    in_time_order: bool = False,
) -> DataFrame:
    """Overwrite silver, then its database copy, with lines pseudonymized by `salt`, and return the stored rows.

    Lines that were cleaned `in_time_order` are written without another shuffle.
    """
    return _overwrite_silver(
        Layer.open(sales.sparkSession, silver),
        sales,
        _make_salt_verifier(salt),
        database,
        in_time_order,
    )


def _write_lines(
    layer: Layer, lines: DataFrame, part: str, in_time_order: bool
) -> DataFrame:
    return layer.write(
        lines,
        part,
        MONTH,
        sort_by=TIME,
        rebalance=not in_time_order,
        compression=LINE_COMPRESSION,
    )


def _overwrite_silver(
    layer: Layer,
    sales: DataFrame,
    salt_verifier: dict,
    database: Database | None = None,
    in_time_order: bool = False,
) -> DataFrame:
    part = layer.new_part()
    stored = _write_lines(layer, sales, part, in_time_order)
    layer.publish([part], salt_check=salt_verifier)
    if database:
        database.replace_table(stored, SILVER_TABLE)
    return stored


def compact_silver(spark: SparkSession, silver: str) -> int:
    """Compact silver into one part, removing the small files and superseded lines left by merges."""
    layer = Layer.open(spark, silver, missing_ok=False)
    return _overwrite_silver(
        layer, _read_current_lines(layer), layer.facts["salt_check"]
    ).count()


def transform_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    salt: str,
    database: Database | None = None,
) -> int:
    """Clean the stored bronze layer into silver, and return the number of rows written."""
    sales = cleaning.clean_lines(
        read_bronze(spark, bronze), salt, trimmed=True, in_time_order=True
    )
    return write_silver(sales, silver, salt, database, in_time_order=True).count()


def rotate_salt(
    spark: SparkSession,
    bronze: str,
    silver: str,
    old_salt: str,
    new_salt: str,
    database: Database | None = None,
) -> int:
    """Rehash silver's customer IDs with `new_salt`, leaving other columns unchanged, and return the row count.

    The old-to-new hash mapping comes from bronze. If an account is missing, the job fails and silver is unchanged.
    """
    layer = _open_with_salt(spark, silver, old_salt, missing_ok=False)
    accounts = (
        cleaning.parse_lines(read_bronze(spark, bronze), trimmed=True)
        .select("customer_id")
        .dropna()
        .distinct()
    )
    old_hash, new_hash = (cleaning.pseudonym(salt) for salt in (old_salt, new_salt))
    hash_mapping = materialize(
        accounts.select(old_hash.alias("customer_id_hash"), new_hash.alias("renewed"))
    )
    rotated_hash = F.coalesce(
        "renewed",
        F.raise_error(F.lit("Silver holds an account that bronze does not know")),
    )
    lines = (
        _read_current_lines(layer)
        .join(hash_mapping, "customer_id_hash", "left")
        .withColumn("customer_id_hash", rotated_hash)
    )
    return _overwrite_silver(
        layer, lines.select(*SILVER.names), _make_salt_verifier(new_salt), database
    ).count()


def clean_with_quarantine(
    raw: DataFrame, silver: str, quarantine: str, salt: str
) -> tuple[int, int]:
    """Route each raw line to silver or quarantine, and return both row counts.

    A quarantined line has its first rejection `reason`, its typed values and, under `original`, the raw text of all
    fields except the customer ID. Deduplication reuses the shuffle that orders lines by time. If one sale is
    heavily duplicated, lines are first deduplicated in chunks to spread the skewed key across tasks.
    """
    original = F.struct(*[name for name in RAW_FIELDS if name != "customerid"])
    reason = F.coalesce(
        *[
            F.when(is_violated, rule)
            for rule, is_violated in cleaning.broken_rules().items()
        ]
    )
    typed = cleaning.parse_lines(raw.withColumn("original", original)).withColumn(
        "reason", reason
    )

    def pseudonymize_and_select(lines: DataFrame) -> DataFrame:
        return cleaning.pseudonymize(lines, salt).select(
            "reason", *LINE_COLUMNS, "original", "line"
        )

    rejected = pseudonymize_and_select(
        typed.filter(F.isnotnull("reason")).withColumn("line", F.lit(None))
    )
    valid = typed.filter(F.isnull("reason")).withColumn(
        "line", F.monotonically_increasing_id()
    )
    sample = cleaning.valid_lines(cleaning.parse_lines(cleaning.flood_sample(raw)))
    if cleaning.is_flooded(sample, TYPED_KEY):
        chunked = valid.withColumn("run", F.floor(F.col("line") / LINES_PER_RUN))
        chunk_flagged = materialize(
            pseudonymize_and_select(_mark_duplicates(chunked, [*TYPED_KEY, "run"]))
        )
        rejected = rejected.union(chunk_flagged.filter(F.isnotnull("reason")))
        flagged = materialize(
            _mark_duplicates(chunk_flagged.filter(F.isnull("reason")), SILVER_KEY)
        )
    else:
        flagged = materialize(
            pseudonymize_and_select(_mark_duplicates(valid, TYPED_KEY))
        )
    rejected = rejected.union(flagged.filter(F.isnotnull("reason")))
    accepted = write_silver(
        cleaning.as_silver(flagged.filter(F.isnull("reason"))),
        silver,
        salt,
        in_time_order=True,
    )
    return accepted.count(), replace_layer(rejected.drop("line"), quarantine).count()


def _mark_duplicates(lines: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Order valid lines by time and set `reason` to 'duplicate' on all but the top-ranked line per key."""
    # Range partitioning on a floating-point column would make Spark shuffle again for the window.
    partitioned = repartition_by_range(
        lines, *[name for name in key_cols if name != "quantity"]
    )
    row_num = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(cleaning.precedence(), "line")
    )
    return partitioned.withColumn("reason", F.when(row_num > 1, "duplicate"))


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the lines rejected by `clean_with_quarantine`."""
    return Layer.open(spark, quarantine, missing_ok=False).read(QUARANTINE_SCHEMA)


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge. `changes` holds the `delivered` lines that were 'inserted' or 'updated'."""

    delivered: DataFrame
    delivered_days: list[date]
    changes: DataFrame
    changed_months: list[str]

    @property
    def delivered_months(self) -> list[str]:
        return _months_of(self.delivered_days)

    def label(self, sales: DataFrame) -> DataFrame:
        """Add a `change` column to silver lines, set to 'unchanged' for lines this merge did not modify."""
        on_delivered_days = on_days(self.delivered_days)
        labelled = sales.filter(on_delivered_days).join(
            self.changes.select(*SILVER_KEY, "change"), list(SILVER_KEY), "left"
        )
        labelled = labelled.unionByName(
            sales.filter(~on_delivered_days), allowMissingColumns=True
        )
        return labelled.select(
            *sales.columns, F.coalesce("change", F.lit("unchanged")).alias("change")
        )


def _invoice_hash() -> Column:
    """Hash the invoice time and number, shared by all versions of a line. Collisions only cost extra comparisons."""
    return F.xxhash64(TIME, "invoice_no")


def merge_lines(
    sales: DataFrame, silver: str, salt: str, in_time_order: bool = False
) -> MergeResult:
    """Upsert cleaned lines into silver, keeping the highest-precedence version regardless of arrival order.

    Only the incoming dates are scanned, and only invoices on both sides are compared line by line. Only changes
    are written, atomically; lines cleaned `in_time_order` are not rebalanced on write. The merge is idempotent:
    repeating it writes nothing. Raises `SaltMismatch` if `salt` differs from silver's salt.
    """
    layer = _open_with_salt(sales.sparkSession, silver, salt)
    incoming = materialize(sales)
    days = incoming.agg(F.collect_set(DAY)).first()[0]
    stored = layer.read(STORED_SCHEMA).filter(on_days(days))
    incoming_hashes, stored_hashes = (
        df.select(_invoice_hash().alias("mark")).distinct() for df in (incoming, stored)
    )
    shared_invoice_filter = materialize(
        build_bloom_filter(incoming_hashes.join(stored_hashes, "mark"), F.col("mark"))
    )
    incoming_candidates, unmatched = split_by_bloom_filter(
        incoming, _invoice_hash(), shared_invoice_filter
    )
    stored_candidates, _ = split_by_bloom_filter(
        _read_current_lines(layer, on_days(days)),
        _line_hash(),
        build_bloom_filter(incoming_candidates, _line_hash()),
    )
    existing = stored_candidates.select(
        *SILVER_KEY,
        cleaning.precedence().alias("to_beat"),
        F.struct(*SILVER.names).alias("held"),
    )
    change_type = F.when(F.isnull("held"), "inserted").when(
        cleaning.precedence() < F.col("to_beat"), "updated"
    )
    joined = incoming_candidates.join(existing, list(SILVER_KEY), "left")
    upserts = joined.select(*SILVER.names, change_type.alias("change"), "held").filter(
        F.isnotnull("change")
    )
    unmatched = unmatched.select(*SILVER.names, F.lit("inserted").alias("change"))
    changes = materialize(upserts.hint("rebalance", MONTH)).unionByName(
        unmatched, allowMissingColumns=True
    )
    affected_months, superseded_months = map(
        _months_of,
        changes.agg(F.collect_set(DAY), F.collect_set(f"held.{DAY}")).first(),
    )
    if affected_months:
        part = layer.new_part()
        _write_lines(layer, changes.drop("held"), part, in_time_order)
        if superseded_months:
            layer.write(
                changes.filter(F.isnotnull("held")).select("held.*").hint("rebalance"),
                part,
                annex=SUPERSEDED_ANNEX,
            )
        layer.add(
            part,
            changed={**layer.facts.get("changed", {}), part: affected_months},
            beaten={**layer.facts.get("beaten", {}), part: superseded_months},
            salt_check=layer.facts.get("salt_check") or _make_salt_verifier(salt),
        )
    return MergeResult(incoming, days, changes.drop("held"), affected_months)


def merge_delivery(raw: DataFrame, silver: str, salt: str) -> MergeResult:
    """Clean a delivery of raw lines and merge it into silver without reloading the history."""
    return merge_lines(
        cleaning.clean_lines(raw, salt, in_time_order=True),
        silver,
        salt,
        in_time_order=True,
    )


def load_delivery(
    raw: DataFrame,
    delivered_on: date,
    source_file: str,
    bronze: str,
    silver: str,
    salt: str,
) -> MergeResult:
    """Append a daily delivery to bronze, unless already ingested, then merge it from bronze into silver.

    The salt is validated against silver's before anything is written.
    """
    _open_with_salt(raw.sparkSession, silver, salt)
    stored = add_delivery(raw, bronze, delivered_on, source_file)
    sales = cleaning.clean_lines(stored, salt, trimmed=True, in_time_order=True)
    return merge_lines(sales, silver, salt, in_time_order=True)


def sync_lines_to_database(merge: MergeResult, silver: str, database: Database) -> None:
    """Sync rows for the delivered timestamps, with a full refresh if the table is missing or row counts differ."""
    sales = read_silver(merge.delivered.sparkSession, silver, missing_ok=True)
    affected_lines = sales.filter(on_days(merge.delivered_days)).join(
        merge.delivered, "invoice_date", "left_semi"
    )
    if database.has_table(sales.sparkSession, SILVER_TABLE):
        database.replace_rows(
            materialize(affected_lines.select(*SILVER.names)),
            SILVER_TABLE,
            "invoice_date",
        )
        if database.count_rows(sales.sparkSession, SILVER_TABLE) == sales.count():
            return
    database.replace_table(sales, SILVER_TABLE)
