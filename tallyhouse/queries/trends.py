"""Revenue trend queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import cleaning, regimes, trends
from tallyhouse.queries.kpis import MONTHLY_PRODUCT_REVENUE_SQL
from tallyhouse.queries.lines import (
    SAMPLE_SALT,
    WITH_SALES,
    clean_sales,
    mean_money_sql,
    raw_lines,
)

TARGET_MARKET = "Australia"

MONTHLY_LEADERS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY sale_month ORDER BY revenue DESC, stock_code) AS rank
FROM ({MONTHLY_PRODUCT_REVENUE_SQL}) QUALIFY rank <= 3"""


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for the latest month and each of the six preceding months."""
    recent_df = cleaning.recent_raw_lines(raw_lines(spark, data_dir), months=6)
    return trends.monthly_top_products(
        cleaning.clean_lines(recent_df, SAMPLE_SALT)
    ).orderBy(F.desc("sale_month"), "rank")


TOP_PRODUCTS_PER_MONTH_SQL = f"""
SELECT * FROM ({MONTHLY_LEADERS_SQL}) QUALIFY sale_month + INTERVAL 6 MONTH >= max(sale_month) OVER ()"""


def leader_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long products stay in the monthly top three by revenue."""
    return trends.leader_rotation(clean_sales(spark, data_dir))


LEADER_ROTATION_SQL = f"""
WITH RECURSIVE leaders AS ({MONTHLY_LEADERS_SQL}), streaks AS (
    SELECT stock_code, sale_month, 1 AS length FROM leaders
    UNION ALL
    SELECT l.stock_code, l.sale_month, s.length + 1
    FROM streaks s JOIN leaders l
      ON l.stock_code = s.stock_code AND l.sale_month = s.sale_month + INTERVAL 1 MONTH
)
SELECT stock_code, count(*) AS months_leading, count(*) FILTER (rank = 1) AS months_first,
       (SELECT max(length) FROM streaks s WHERE s.stock_code = leaders.stock_code) AS longest_streak,
       min(sale_month) AS first_month, max(sale_month) AS last_month
FROM leaders GROUP BY stock_code"""


def rolling_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target market's monthly revenue and its rolling average over the last three months with sales."""
    return trends.rolling_country_revenue(clean_sales(spark, data_dir), TARGET_MARKET)


ROLLING_COUNTRY_REVENUE_SQL = f"""{WITH_SALES}
SELECT sale_month, sum(amount)::DOUBLE AS monthly_revenue,
       {mean_money_sql("sum(sum(amount)) OVER recent", "count(*) OVER recent")} AS rolling_3m_avg_revenue
FROM sales WHERE country = '{TARGET_MARKET}' GROUP BY sale_month
WINDOW recent AS (ORDER BY sale_month ROWS 2 PRECEDING)"""


def rolling_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's zero-filled monthly revenue and its three-month rolling average."""
    return trends.rolling_product_revenue(clean_sales(spark, data_dir))


# Adds the `series` CTE: zero-filled monthly revenue per product, from its first sale to the dataset's last month.
WITH_PRODUCT_SERIES = f"""{WITH_SALES}, calendar AS (
    SELECT stock_code,
           unnest(generate_series(min(sale_month), (SELECT max(sale_month) FROM sales), INTERVAL 1 MONTH))
               AS sale_month
    FROM sales GROUP BY stock_code
), series AS (
    SELECT stock_code, sale_month, coalesce(sum(amount), 0) AS amount
    FROM calendar LEFT JOIN sales USING (stock_code, sale_month) GROUP BY stock_code, sale_month
)"""

ROLLING_PRODUCT_REVENUE_SQL = f"""{WITH_PRODUCT_SERIES}
SELECT stock_code, sale_month, amount::DOUBLE AS monthly_revenue,
       {mean_money_sql("sum(amount) OVER recent", "count(*) OVER recent")} AS rolling_3m_avg_revenue
FROM series WINDOW recent AS (PARTITION BY stock_code ORDER BY sale_month ROWS 2 PRECEDING)"""


def revenue_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each product's monthly revenue and forecast one month ahead."""
    return trends.revenue_trend_fit(clean_sales(spark, data_dir))


REVENUE_TREND_FIT_SQL = f"""{WITH_PRODUCT_SERIES}, points AS (
    SELECT stock_code, amount::DOUBLE AS y,
           row_number() OVER (PARTITION BY stock_code ORDER BY sale_month) - 1 AS x
    FROM series WHERE last_day(sale_month) <= (SELECT max(sale_date) FROM sales)
)
SELECT stock_code, count(*) AS months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared,
       intercept + slope * months AS next_month_revenue
FROM points GROUP BY stock_code HAVING count(*) >= 3"""


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue month over month, flagging changes by a factor of five or more."""
    return trends.month_over_month(clean_sales(spark, data_dir))


MONTH_OVER_MONTH_SQL = f"""{WITH_SALES}, paired AS (
    SELECT sale_month, sum(amount) AS now, lag(sale_month) OVER (ORDER BY sale_month) AS previous_month,
           lag(sum(amount)) OVER (ORDER BY sale_month) AS earlier
    FROM sales GROUP BY sale_month
)
SELECT sale_month, now::DOUBLE AS revenue, previous_month, earlier::DOUBLE AS previous_revenue,
       now::DOUBLE / nullif(earlier, 0)::DOUBLE AS ratio,
       coalesce(earlier > 0 AND (now >= 5 * earlier OR 5 * now <= earlier), false) AS step_change
FROM paired"""


def partial_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, flagging the last month if it is incomplete."""
    return trends.partial_last_month(clean_sales(spark, data_dir))


PARTIAL_LAST_MONTH_SQL = f"""{WITH_SALES}, months AS (
    SELECT sale_month, sum(amount)::DOUBLE AS revenue, max(sale_date) AS last_sale_date,
           last_day(sale_month) > max(max(sale_date)) OVER () AS is_partial
    FROM sales GROUP BY sale_month
)
SELECT *, if(is_partial, last_day(sale_month) - last_sale_date, 0) AS days_missing FROM months"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's monthly revenue with the same date range in the prior year."""
    return trends.year_over_year(clean_sales(spark, data_dir))


YEAR_OVER_YEAR_SQL = f"""{WITH_SALES}, months AS (
    SELECT country, sale_month, sum(amount)::DOUBLE AS revenue, max(max(sale_date)) OVER () AS final_day
    FROM sales GROUP BY country, sale_month
)
SELECT m.country, m.sale_month, m.revenue, sum(s.amount)::DOUBLE AS prior_revenue,
       100 * (m.revenue - prior_revenue) / nullif(prior_revenue, 0) AS growth_pct
FROM months m LEFT JOIN sales s
  ON s.country = m.country AND s.sale_month = m.sale_month - INTERVAL 1 YEAR
 AND day(s.sale_date) <= if(m.final_day < last_day(m.sale_month), day(m.final_day), 31)
GROUP BY m.country, m.sale_month, m.revenue"""


def revenue_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each market's monthly revenue series into regimes."""
    return regimes.revenue_regimes(clean_sales(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each market's monthly revenue change to new, returning, lost, growing and shrinking accounts."""
    return trends.revenue_bridge(clean_sales(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""{WITH_SALES}, active AS (
    SELECT country, customer_id_hash AS account, sale_month, sum(amount) AS amount,
           min(sale_month) OVER (PARTITION BY country, customer_id_hash) AS since
    FROM sales GROUP BY country, customer_id_hash, sale_month
), moves AS (
    SELECT country, account, sale_month, coalesce(later.amount, 0) AS after, coalesce(earlier.amount, 0) AS before,
           after - before AS difference,
           CASE WHEN later.amount IS NULL THEN 'lost' WHEN later.since = sale_month THEN 'new'
                WHEN earlier.amount IS NULL THEN 'returning' WHEN difference > 0 THEN 'growing'
                ELSE 'shrinking' END AS cause
    FROM active later
    FULL JOIN (SELECT * REPLACE (sale_month + INTERVAL 1 MONTH AS sale_month) FROM active) earlier
        USING (country, account, sale_month)
)
SELECT country, sale_month, sum(after)::DOUBLE AS revenue, sum(before)::DOUBLE AS previous_revenue,
       {", ".join(f"sum(if(cause = '{cause}', difference, 0))::DOUBLE AS from_{cause}" for cause in trends.BRIDGE_COMPONENTS)},
       first(account ORDER BY abs(difference) DESC, account) AS top_account,
       first(difference ORDER BY abs(difference) DESC, account)::DOUBLE AS top_difference
FROM moves
WHERE sale_month > (SELECT min(sale_month) FROM sales) AND sale_month <= (SELECT max(sale_month) FROM sales)
GROUP BY country, sale_month"""


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change into price, volume and assortment effects."""
    return trends.price_volume_bridge(clean_sales(spark, data_dir))


PRICE_VOLUME_BRIDGE_SQL = f"""{WITH_SALES}, sold AS (
    SELECT stock_code, sale_month, (sum(amount) * 100)::DOUBLE AS pence, sum(quantity) AS units FROM sales GROUP BY ALL
), compared AS (
    SELECT sale_month, later.pence AS after, earlier.pence AS before,
           round((later.units - earlier.units) * earlier.pence / earlier.units) AS volume
    FROM sold later
    FULL JOIN (SELECT * REPLACE (sale_month + INTERVAL 1 MONTH AS sale_month) FROM sold) earlier
        USING (stock_code, sale_month)
)
SELECT sale_month, coalesce(sum(after), 0) / 100 AS revenue, coalesce(sum(before), 0) / 100 AS previous_revenue,
       coalesce(sum(after - before - volume), 0) / 100 AS from_price, coalesce(sum(volume), 0) / 100 AS from_volume,
       sum(if(before IS NULL, after, 0)) / 100 AS from_added_products,
       sum(if(after IS NULL, -before, 0)) / 100 AS from_dropped_products
FROM compared
WHERE sale_month > (SELECT min(sale_month) FROM sales) AND sale_month <= (SELECT max(sale_month) FROM sales)
GROUP BY sale_month"""
