"""Data quality reports on source extracts and the impact of cleaning them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.money import (
    line_amount,
    money_difference,
    money_sum,
    to_pence,
    percent_change,
)
from tallyhouse.functions.months import month_label, truncate_to_month
from tallyhouse.functions.parsing import finite_number
from tallyhouse.operators.cleaning import (
    CANCELLATION_PREFIX,
    FIELD_READERS,
    REQUIRED,
    TYPED_KEY,
    any_of,
    broken_rules,
    pseudonymize,
    valid_lines,
)


def _summary_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Aggregate `df` in a single pass, returning one row per struct in `agg_structs`."""
    return df.agg(F.array(*agg_structs).alias("rows")).select(F.inline("rows"))


def _key_if_valid(is_valid: Column) -> list[Column]:
    """Return the key columns, set to null for invalid rows, so valid and invalid rows can be grouped in one pass."""
    return [F.when(is_valid, F.col(name)).alias(name) for name in TYPED_KEY]


def raw_profile(typed: DataFrame) -> DataFrame:
    """Profile the typed lines before cleaning in one row: row count, date range, distinct counts and source revenue."""
    uncancelled_invoice_no = F.when(
        ~F.col("invoice_no").startswith(CANCELLATION_PREFIX), F.col("invoice_no")
    )
    return typed.agg(
        F.count("*").alias("lines"),
        F.to_date(F.min("invoice_date")).alias("first_date"),
        F.to_date(F.max("invoice_date")).alias("last_date"),
        F.count_distinct(uncancelled_invoice_no).alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("stock_code").alias("products"),
        F.count_distinct("country").alias("countries"),
        F.sum("revenue_source").alias("gross_revenue"),
    )


def null_profile(raw: DataFrame) -> DataFrame:
    """Count the missing, blank (spaces only) and unparseable values in each raw column."""

    def profile_column(name: str) -> Column:
        column = F.col(name)
        parse = FIELD_READERS[name][1]
        missing_count = F.count_if(column.isNull() | (column == ""))
        return F.struct(
            F.lit(name).alias("column_name"),
            missing_count.alias("null_lines"),
            F.count_if((column != "") & (F.trim(column) == "")).alias("blank_lines"),
            F.count_if((F.trim(column) != "") & parse(column).isNull()).alias(
                "unreadable_lines"
            ),
            F.try_divide(missing_count, F.count("*")).alias("null_share"),
        )

    return _summary_rows(raw, map(profile_column, FIELD_READERS))


def rule_violations(typed: DataFrame) -> DataFrame:
    """Count the violations of each rule independently, plus the duplicates among valid lines."""
    rule_bits = {rule: 1 << index for index, rule in enumerate(broken_rules())}
    bitmask = sum(
        F.when(is_violated, rule_bits[rule]).otherwise(0)
        for rule, is_violated in broken_rules().items()
    )
    is_valid = F.col("faults") == 0
    line_count = F.col("count")
    groups = (
        typed.withColumn("faults", bitmask)
        .groupBy(*_key_if_valid(is_valid), "faults")
        .count()
    )
    violation_counts = {
        rule: F.when(F.col("faults").bitwiseAND(bit) > 0, line_count)
        for rule, bit in rule_bits.items()
    }
    violation_counts["duplicate"] = F.when(is_valid, line_count - 1)

    def summarize_rule(rule: str) -> Column:
        total = F.zeroifnull(F.sum(violation_counts[rule]))
        share = F.try_divide(total, F.sum(line_count))
        return F.struct(
            F.lit(rule).alias("rule"), total.alias("lines"), share.alias("share")
        )

    return _summary_rows(groups, map(summarize_rule, violation_counts))


def delivery_quality(typed: DataFrame, alert_threshold: float = 0.2) -> DataFrame:
    """Count rule violations per `export_date` and set `alert` when the rejection rate exceeds `alert_threshold`.

    Supports both batch and streaming DataFrames.
    """
    rules = broken_rules()
    violations = {
        "cancelled": rules["cancellation"],
        "incomplete": any_of(rules[f"missing_{name}"] for name in REQUIRED),
        "bad_amount": rules["bad_quantity"] | rules["negative_price"],
        "test_country": rules["test_country"],
        "rejected": any_of(rules.values()),
    }
    counts = typed.groupBy("export_date").agg(
        F.count("*").alias("lines"),
        *[F.count_if(condition).alias(name) for name, condition in violations.items()],
    )
    return counts.withColumn(
        "alert", F.col("rejected") / F.col("lines") > alert_threshold
    )


def cleaning_impact(raw: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare line count and revenue before cleaning (as reported by the source) and after (recomputed)."""

    def compute_totals(df: DataFrame, revenue: Column, output_col: str) -> DataFrame:
        metrics = {
            "lines": F.count("*").cast("double"),
            "revenue": F.coalesce(revenue, F.lit(0.0)),
        }
        return _summary_rows(
            df,
            [
                F.struct(F.lit(name).alias("metric"), value.alias(output_col))
                for name, value in metrics.items()
            ],
        )

    before = compute_totals(
        raw, F.sum(finite_number(F.col("revenue"))), "before_cleaning"
    )
    after = compute_totals(sales, money_sum("revenue"), "after_cleaning")
    change = percent_change(F.col("before_cleaning"), F.col("after_cleaning"))
    return before.join(after, "metric").withColumn("change_pct", change)


def source_revenue_mismatch(typed: DataFrame) -> DataFrame:
    """Report, per month, how often and by how much source line totals differ from quantity times unit price."""
    recomputed = line_amount(F.col("quantity"), F.col("unit_price"))
    differences = typed.dropna(
        subset=["quantity", "unit_price", "invoice_date"]
    ).select(
        truncate_to_month("invoice_date").alias("sale_month"),
        money_difference(F.round("revenue_source", 2), recomputed).alias("gap"),
    )
    return differences.groupBy("sale_month").agg(
        F.count("*").alias("lines"),
        F.count_if(F.isnull("gap")).alias("missing_lines"),
        F.count_if(F.col("gap") != 0).alias("mismatched_lines"),
        F.coalesce(money_sum("gap"), F.lit(0.0)).alias("net_difference"),
    )


def duplicate_conflicts(typed: DataFrame, salt: str) -> DataFrame:
    """Find sales whose duplicates differ in price or country, where it matters which row deduplication keeps."""
    per_country = (
        valid_lines(typed)
        .groupBy(*TYPED_KEY, "country")
        .agg(
            F.count("*").alias("copies"),
            F.min("unit_price").alias("low"),
            F.max("unit_price").alias("high"),
        )
    )
    quantity = F.col("quantity")
    min_price = F.col("lowest_price")
    max_price = F.col("highest_price")
    conflicts = (
        per_country.groupBy(*TYPED_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.min("low").alias("lowest_price"),
            F.max("high").alias("highest_price"),
            F.count("*").alias("countries"),
        )
        .filter((min_price < max_price) | (F.col("countries") > 1))
    )
    revenue_spread = money_difference(
        line_amount(quantity, max_price), line_amount(quantity, min_price)
    )
    return pseudonymize(conflicts, salt).select(
        "customer_id_hash",
        "invoice_no",
        "stock_code",
        "invoice_date",
        "quantity",
        "copies",
        "lowest_price",
        "highest_price",
        "countries",
        revenue_spread.alias("revenue_at_stake"),
    )


def invoice_number_reuse(sales: DataFrame) -> DataFrame:
    """Find invoice numbers reused across dates, customers or countries, which distort invoice counts."""
    invoice_usage = sales.groupBy(
        "invoice_no", "sale_date", "customer_id_hash", "country"
    ).agg(F.count("*").alias("lines"), money_sum("revenue").alias("revenue"))
    invoice_stats = invoice_usage.groupBy("invoice_no").agg(
        F.count_distinct("sale_date").alias("days"),
        F.count_distinct("customer_id_hash").alias("customers"),
        F.count_distinct("country").alias("countries"),
        F.sum("lines").alias("lines"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        money_sum("revenue").alias("revenue"),
    )
    return invoice_stats.filter(F.greatest("days", "customers", "countries") > 1)


def fingerprint_history(typed: DataFrame) -> DataFrame:
    """Return the warehouse row count and revenue as of each `export_date`, and whether they changed.

    Accumulates deltas instead of re-cleaning the history for each date: a sale adds one row when it
    first appears, and adds the extra revenue when its price exceeds that of all earlier duplicates.
    """
    sale_versions = (
        typed.withColumn("valid", ~any_of(broken_rules().values()))
        .groupBy(*_key_if_valid(F.col("valid")), "export_date")
        .agg(F.max("unit_price").alias("unit_price"))
        .withColumn(
            "offered", to_pence(line_amount(F.col("quantity"), F.col("unit_price")))
        )
    )
    preceding_window = (
        Window.partitionBy(*TYPED_KEY)
        .orderBy("export_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_deltas = (
        sale_versions.withColumn("held", F.max("offered").over(preceding_window))
        .groupBy("export_date")
        .agg(
            F.count_if(F.isnotnull("offered") & F.isnull("held")).alias("lines"),
            F.sum(
                F.greatest(F.col("offered") - F.zeroifnull("held"), F.lit(0.0))
            ).alias("pence"),
        )
    )
    running_window = Window.orderBy("export_date")
    return daily_deltas.select(
        "export_date",
        F.sum("lines").over(running_window).alias("row_count"),
        (F.sum("pence").over(running_window) / 100).alias("total_revenue"),
        (
            (F.row_number().over(running_window) == 1)
            | (F.col("lines") > 0)
            | (F.col("pence") > 0)
        ).alias("changed"),
    )


def delivery_lag(typed: DataFrame) -> DataFrame:
    """Count sales by the lag in days from invoice date to first export, with the cumulative share delivered.

    This shows how long to wait for late-arriving data before a day's figures are nearly complete.
    """
    first_deliveries = (
        valid_lines(typed)
        .groupBy(*TYPED_KEY)
        .agg(F.min("export_date").alias("delivered"))
    )
    lags = first_deliveries.groupBy(
        F.datediff("delivered", "invoice_date").alias("lag_days")
    ).agg(F.count("*").alias("lines"))
    running_window = Window.orderBy("lag_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lags.withColumn(
        "delivered_share",
        F.sum("lines").over(running_window) / F.sum("lines").over(full_window),
    )


def describe_table(df: DataFrame, schema: StructType) -> DataFrame:
    """Build a data dictionary with each column's type, comment and statistics from the current data."""

    def describe_column(field: StructField) -> Column:
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.metadata["comment"]).alias("meaning"),
            F.count(field.name).alias("filled"),
            F.count_if(F.isnull(field.name)).alias("missing"),
            F.min(field.name).cast("string").alias("least"),
            F.max(field.name).cast("string").alias("greatest"),
        )

    return _summary_rows(df, map(describe_column, schema))


def reconcile_revenue(
    sales: DataFrame, total: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Reconcile published revenue against the cleaned sales lines, overall (period 'all') and per month."""
    silver_revenue = (
        sales.groupBy("sale_month")
        .agg(money_sum("revenue").alias("silver"))
        .select(
            F.explode(F.array(month_label("sale_month"), F.lit("all"))).alias("period"),
            "silver",
        )
    )
    gold_revenue = total.select(
        F.lit("all").alias("period"), F.col("total_revenue").alias("gold")
    ).unionByName(
        monthly.select(
            month_label("sale_month").alias("period"), F.col("revenue").alias("gold")
        )
    )
    layer_totals = [
        F.coalesce(money_sum(layer), F.lit(0.0)).alias(f"{layer}_revenue")
        for layer in ("silver", "gold")
    ]
    periods = (
        silver_revenue.unionByName(gold_revenue, allowMissingColumns=True)
        .groupBy("period")
        .agg(*layer_totals)
    )
    difference = money_difference("gold_revenue", "silver_revenue")
    return periods.withColumns({"difference": difference, "ok": difference == 0})
