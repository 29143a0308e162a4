"""Analytical reports over the published star.

Reports per customer or product aggregate before they join: fact rows are
reduced per key with map-side partial aggregation first, and only the per-key
results meet the dimensions. Reports by an attribute, such as a category or a
country, take fact rows that already carry it (``Star.sales_with``). Global
positions (ranks, running shares) use the bucketed numbering of
``strata.operators.keys`` rather than an unpartitioned window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import as_of_date
from strata.operators.keys import DEFAULT_ROWS_PER_BUCKET, number_rows, rows_per_range
from strata.operators.parts import in_parts
from strata.plans.gold import with_star
from strata.plans.silver import SILVER_SALES_SQL
from strata.session import checkpoint_dir

MONEY = "decimal(28,4)"
RUNNING_MONEY = "decimal(38,4)"


def materialised(df: DataFrame) -> DataFrame:
    """Write a derived table once to the shared checkpoint folder, so later
    passes read it instead of recomputing the fact behind it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _revenue() -> Column:
    return F.sum("sales_amount").cast(MONEY).alias("revenue")


def _orders() -> Column:
    return F.count_distinct("order_number").cast("bigint").alias("orders")


def _lines() -> Column:
    return F.count(F.lit(1)).cast("bigint").alias("lines")


def _quantity() -> Column:
    return F.sum("quantity").cast("bigint").alias("quantity")


def month_of(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def line_count(fact: DataFrame, lines: int | None) -> int:
    """``lines`` if the caller knows about how many rows the fact has, else their number."""
    return fact.count() if lines is None else lines


def group_totals(fact: DataFrame, groups: dict[str, Column], lines: int | None = None) -> DataFrame:
    """Lines, orders, customers, units and revenue of a few large groups.

    Orders are reduced first: one row per group, order and customer, the first of each
    order marked. So no task holds more orders or customers as the fact grows.
    """
    n, names = line_count(fact, lines), list(groups)
    rows = fact.select(*[c.alias(name) for name, c in groups.items()], "order_number", "customer_key", "quantity", "sales_amount")
    sums = [F.sum(c).alias(c) for c in ("quantity", "sales_amount")]
    per_order = in_parts(rows, n, *names, "order_number").groupBy(*names, "order_number", "customer_key").agg(_lines(), *sums)
    first = F.row_number().over(Window.partitionBy(*names, "order_number").orderBy("customer_key")) == 1
    marked = per_order.withColumn("orders", (first & F.col("order_number").isNotNull()).cast("bigint"))
    sums += [F.sum(c).alias(c) for c in ("lines", "orders")]
    return marked.groupBy(*names, "customer_key").agg(*sums).groupBy(*names).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.count("customer_key").cast("bigint").alias("customers"),
        _quantity(),
        _revenue(),
    )


def sales_by_month(fact: DataFrame, lines: int | None = None) -> DataFrame:
    """Lines, orders, customers, units and revenue per order month (dated rows)."""
    return group_totals(fact.filter(F.col("order_date").isNotNull()), {"order_month": month_of("order_date")}, lines)


def sales_by_category(fact: DataFrame) -> DataFrame:
    """Revenue and units per (category, subcategory), with revenue share."""
    grouped = fact.groupBy("category", "subcategory").agg(_lines(), _orders(), _quantity(), _revenue())
    # One row per category group: the lookup bounds the number of groups.
    total = F.sum("revenue").over(Window.partitionBy())
    return grouped.withColumn("revenue_share", _ratio(F.col("revenue"), total))


def sales_by_country(fact: DataFrame, lines: int | None = None) -> DataFrame:
    """Revenue, customers, orders and average order value per country."""
    return (
        group_totals(fact, {"country": F.col("country")}, lines)
        .select("country", "customers", "orders", "revenue")
        .withColumn("avg_order_value", _ratio(F.col("revenue"), F.col("orders")))
    )


def sales_by_customer_profile(fact: DataFrame, lines: int | None = None) -> DataFrame:
    """Revenue and customers per (gender, marital status)."""
    totals = group_totals(fact, {c: F.col(c) for c in ("gender", "marital_status")}, lines)
    return totals.select("gender", "marital_status", "customers", "orders", "revenue")


def by_customer_order(fact: DataFrame, lines: int | None = None) -> DataFrame:
    """Fact rows of known customers dealt out by customer and order, for totals per customer.

    A customer with very many orders is spread over the tasks.
    """
    return in_parts(fact.filter(F.col("customer_key").isNotNull()), line_count(fact, lines), "customer_key", "order_number")


def customer_totals(fact: DataFrame, lines: int | None = None) -> DataFrame:
    """Per non-NULL customer_key: orders, lines, units, revenue, first and last
    order date. Partial aggregation keeps a hot customer cheap."""
    return (
        by_customer_order(fact, lines)
        .groupBy("customer_key")
        .agg(
            _orders(),
            _lines(),
            _quantity(),
            _revenue(),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def customer_lifetime_value(fact: DataFrame, dim_customers: DataFrame, lines: int | None = None) -> DataFrame:
    totals = customer_totals(fact, lines)
    ids = dim_customers.select(F.col("customer_key").alias("_ck"), "customer_id")
    return totals.join(ids, totals["customer_key"] == ids["_ck"], "left").select(
        "customer_key",
        "customer_id",
        "orders",
        "lines",
        "quantity",
        "revenue",
        "first_order_date",
        "last_order_date",
        _ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
    )


def top_customers(fact: DataFrame, dim_customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest revenue (NULL last, then key)."""
    revenue = (
        fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(_revenue())
    )
    top = revenue.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_key").asc()).limit(n)
    # ``top`` holds at most n rows: a bounded broadcast and a bounded window.
    names = dim_customers.select(
        F.col("customer_key").alias("_ck"), "customer_number", "first_name", "last_name", "country"
    )
    ranked = names.join(F.broadcast(top), F.col("customer_key") == F.col("_ck"))
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_key").asc()))
    return ranked.select(
        rank.cast("int").alias("rank"),
        "customer_key",
        "customer_number",
        "first_name",
        "last_name",
        "country",
        "revenue",
    )


def product_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per non-NULL product_key."""
    return fact.filter(F.col("product_key").isNotNull()).groupBy("product_key").agg(_revenue())


def top_products_per_category(fact: DataFrame, dim_products: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products by revenue within each category.

    ``row_number() <= k`` lets Spark keep at most k rows per category in each
    task before the shuffle.
    """
    revenue = product_revenue(fact)
    attrs = dim_products.select(F.col("product_key").alias("_pk"), "category", "product_number", "product_name")
    joined = revenue.join(attrs, revenue["product_key"] == attrs["_pk"], "inner")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_key").asc())
    return (
        joined.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("category", "rank", "product_key", "product_number", "product_name", "revenue")
    )


def order_totals(fact: DataFrame, lines: int | None = None) -> DataFrame:
    """Per order number: lines, distinct products, units, revenue, earliest
    order date and smallest customer key.
    """
    return (
        in_parts(fact.filter(F.col("order_number").isNotNull()), line_count(fact, lines), "order_number")
        .groupBy("order_number")
        .agg(
            _lines(),
            F.count_distinct("product_key").cast("bigint").alias("products"),
            _quantity(),
            _revenue(),
            F.min("order_date").alias("order_date"),
            F.min("customer_key").alias("customer_key"),
        )
    )


def shipping_lead_times(fact: DataFrame) -> DataFrame:
    """Per order year: ship-day statistics and early and overdue shipments."""
    days = F.datediff(F.col("ship_date"), F.col("order_date"))
    return (
        fact.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(
            _lines(),
            F.avg(days).cast("double").alias("avg_ship_days"),
            F.max(days).cast("int").alias("max_ship_days"),
            F.count_if(F.col("ship_date") < F.col("order_date")).cast("bigint").alias("early_ship_lines"),
            F.count_if(F.col("due_date").isNotNull() & (F.col("due_date") < F.col("ship_date")))
            .cast("bigint")
            .alias("late_lines"),
        )
    )


# Age bands: (label, lowest age in the band); the last band is open-ended.
AGE_BANDS = [("under 25", 0), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55-64", 55), ("65+", 65)]
UNKNOWN_BAND = "unknown"


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of``; a birthday on ``as_of`` counts."""
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth))
    )
    return F.year(as_of) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    out = F.when(age.isNull(), F.lit(UNKNOWN_BAND))
    for label, low in reversed(AGE_BANDS):
        out = out.when(age >= low, F.lit(label))
    return out.otherwise(F.lit(AGE_BANDS[0][0]))


def customer_age_bands(fact: DataFrame, as_of: dt.date | str | None = None, lines: int | None = None) -> DataFrame:
    """Revenue and customers per age band at ``as_of`` (default: run date)."""
    age = completed_years(F.col("birthdate"), as_of_date(as_of))
    return group_totals(fact, {"age_band": age_band(age)}, lines).select("age_band", "customers", "orders", "revenue")


def rfm_scores(
    fact: DataFrame,
    as_of: dt.date | str | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    lines: int | None = None,
) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1..5 by
    position i among n customers: 1 + floor(5(i-1)/n)."""
    base = (
        by_customer_order(fact.filter(F.col("order_date").isNotNull()), lines)
        .groupBy("customer_key")
        .agg(
            F.datediff(as_of_date(as_of), F.max("order_date")).cast("int").alias("recency_days"),
            F.count_distinct("order_number").cast("bigint").alias("frequency"),
            F.coalesce(F.sum("sales_amount"), F.lit(0)).cast(MONEY).alias("monetary"),
        )
    )

    # One row per customer, written once: the count and the three rankings
    # read it instead of re-aggregating the fact.
    base = materialised(base)
    # n is a single scalar, so it travels as a literal.
    n = base.count()

    def position(df: DataFrame, order: list[str], name: str) -> DataFrame:
        return number_rows(df, order, name, rows_per_bucket=rows_per_bucket, n=n)

    with_neg = base.withColumn("_neg_recency", -F.col("recency_days"))
    ranked = position(with_neg, ["_neg_recency", "customer_key"], "_r")
    ranked = position(ranked, ["frequency", "customer_key"], "_f")
    ranked = position(ranked, ["monetary", "customer_key"], "_m")

    def score(pos: str) -> Column:
        return (F.lit(1) + F.call_function("div", F.lit(5) * (F.col(pos) - 1), F.lit(max(n, 1)))).cast("int")

    return ranked.select(
        "customer_key",
        "recency_days",
        "frequency",
        "monetary",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    )


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Calendar months from one month start to another."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort active in each later month.

    Activity is reduced to distinct (customer, month) pairs first, so a hot
    customer contributes at most one row per month to the later shuffles.
    """
    activity = (
        fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_key", month_of("order_date").alias("month"))
        .distinct()
    )
    cohort = activity.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    per_cell = cohort.groupBy("cohort_month", months_between_starts(F.col("month"), F.col("cohort_month")).alias(
        "months_since"
    )).agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"))
    # Every member is active in its own cohort month, so month 0 is the size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return per_cell.select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        "active_customers",
        size.cast("bigint").alias("cohort_size"),
        _ratio(F.col("active_customers"), size).alias("retention"),
    )


def category_growth_by_year(fact: DataFrame) -> DataFrame:
    """Yearly revenue per category with the previous year's and the growth."""
    yearly = (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy("category", F.year("order_date").alias("order_year"))
        .agg(_revenue())
    )
    w = Window.partitionBy("category").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("revenue").over(w))
    return yearly.withColumn("prev_revenue", prev.cast(MONEY)).select(
        "category",
        F.col("order_year").cast("int").alias("order_year"),
        "revenue",
        "prev_revenue",
        _ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("growth"),
    )


def running_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue with year-to-date and all-time running totals.

    The windows run over one row per month, a bounded input.
    """
    monthly = (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(month_of("order_date").alias("order_month"))
        .agg(_revenue())
    )
    zero_if_null = F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY))
    upto = Window.unboundedPreceding, Window.currentRow
    ytd = Window.partitionBy(F.year("order_month")).orderBy("order_month").rowsBetween(*upto)
    cumulative = Window.orderBy("order_month").rowsBetween(*upto)
    return monthly.select(
        "order_month",
        "revenue",
        F.sum(zero_if_null).over(ytd).cast(RUNNING_MONEY).alias("ytd_revenue"),
        F.sum(zero_if_null).over(cumulative).cast(RUNNING_MONEY).alias("cumulative_revenue"),
    )


def order_backlog(sales: DataFrame, lines_per_part: int = 250_000) -> DataFrame:
    """Per day: Silver sales lines ordered but not yet shipped, their orders, quantity and value, and overdue lines.

    A line is open from its order date until the day before its ship date. Instead of
    a row per line and day, each line adds to the day it opens and takes from the day
    it ships; running sums over the days, of which there are few, give the rest. Lines
    of one order that are open together count as one stretch.
    """
    ordered, shipped, due = (F.col(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    open_lines = sales.where(ordered < shipped)
    order = Window.partitionBy("sls_ord_num").orderBy("sls_order_dt", "sls_ship_dt")
    until = F.max("sls_ship_dt").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # So many parts that none sorts more than a bounded number of lines, however well they compress.
    parts = rows_per_range(sales.count(), lines_per_part)
    dates = open_lines.select("sls_ord_num", "sls_order_dt", "sls_ship_dt").repartition(parts, "sls_ord_num")
    stretches = (
        dates.withColumn("_first", F.when(ordered <= until, 0).otherwise(1))
        .withColumn("_stretch", F.sum("_first").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("sls_ord_num", "_stretch")
        .agg(F.min("sls_order_dt").alias("start"), F.max("sls_ship_dt").alias("stop"))
    )
    measures = {
        "open_lines": F.lit(1), "open_orders": F.lit(0), "quantity": F.coalesce("sls_quantity", F.lit(0)),
        "quantities": F.col("sls_quantity").isNotNull().cast("int"), "value": F.coalesce("sls_sales", F.lit(0)),
        "values": F.col("sls_sales").isNotNull().cast("int"), "overdue_lines": F.lit(0),
    }
    late = F.greatest(ordered, F.date_add(due, 1))

    def changes(rows: DataFrame, start: Column, stop: Column, given: dict[str, Column]) -> DataFrame:
        """What a row adds on its first day and takes on the day after its last."""
        given = {name: given.get(name, F.lit(0)).cast(RUNNING_MONEY) for name in measures}
        ends = [F.struct(day.alias("day"), *[(sign * m).alias(n) for n, m in given.items()]) for day, sign in ((start, 1), (stop, -1))]
        return rows.select(F.inline(F.array(*ends)))

    both = (
        changes(open_lines, ordered, shipped, measures)
        .unionByName(changes(stretches, F.col("start"), F.col("stop"), {"open_orders": F.lit(1)}))
        .unionByName(changes(open_lines.where(due.isNotNull() & (late < shipped)), late, shipped, {"overdue_lines": F.lit(1)}))
    )
    per_day = both.groupBy("day").agg(*[F.sum(name).alias(name) for name in measures])
    # One row per calendar day at most.
    days = Window.partitionBy(F.lit(0)).orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select("day", F.lead("day").over(days).alias("next"), *[F.sum(name).over(so_far).alias(name) for name in measures])
    return running.where("open_lines > 0").select(
        F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"),
        F.col("open_lines").cast("long").alias("open_lines"),
        F.col("open_orders").cast("long").alias("open_orders"),
        F.when(F.col("quantities") > 0, F.col("quantity")).cast("long").alias("open_quantity"),
        F.when(F.col("values") > 0, F.col("value")).cast("decimal(28,4)").alias("open_value"),
        F.col("overdue_lines").cast("long").alias("overdue_lines"),
    )


def fact_sales_as_of(sales: DataFrame, products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales lines matched to the product version valid on their order date.

    An equi-join on the short product key with the validity range as a join
    condition (a range join); lines without a valid version keep NULLs.
    """
    p = products.select(
        F.col("prd_key").alias("_pk"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_cost").alias("unit_cost"),
        F.col("prd_start_dt").alias("_start"),
        F.col("prd_end_dt").alias("_end"),
    )
    order_date = F.col("sls_order_dt")
    cond = (
        (F.col("sls_prd_key") == F.col("_pk"))
        & (F.col("_start") <= order_date)
        & (F.col("_end").isNull() | (F.col("_end") >= order_date))
    )
    matched = sales.join(p, cond, "left")
    c = dim_customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    with_customer = matched.join(c, F.col("sls_cust_id") == F.col("_cid"), "left")
    margin = F.col("sls_sales") - F.col("unit_cost") * F.col("sls_quantity")
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        "product_id",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "unit_cost",
        margin.cast(RUNNING_MONEY).alias("margin"),
    )


def category_margin(fact: DataFrame) -> DataFrame:
    """Revenue, cost of goods and gross margin per category (current costs)."""
    cogs_line = F.when(F.col("cost").isNotNull() & F.col("quantity").isNotNull(), F.col("cost") * F.col("quantity"))
    grouped = fact.groupBy("category").agg(
        _revenue(), F.coalesce(F.sum(cogs_line), F.lit(0)).cast(RUNNING_MONEY).alias("cost_of_goods")
    )
    margin = (F.col("revenue") - F.col("cost_of_goods")).cast(RUNNING_MONEY)
    return grouped.select(
        "category",
        "revenue",
        "cost_of_goods",
        margin.alias("margin"),
        _ratio(margin, F.col("revenue")).alias("margin_pct"),
    )


def product_abc_classes(
    fact: DataFrame, dim_products: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Pareto classes of sold products by cumulative revenue share:
    A while the share before the product is under 80%, B under 95%, else C."""
    revenue = materialised(product_revenue(fact).filter(F.col("revenue") > 0).withColumn("_neg", -F.col("revenue")))
    # The total and the count are scalars, so they travel as literals.
    summary = revenue.agg(F.sum("revenue"), F.count(F.lit(1))).first()
    total = summary[0]
    ranked = number_rows(
        revenue,
        ["_neg", "product_key"],
        "revenue_rank",
        rows_per_bucket=rows_per_bucket,
        running_sum="revenue",
        running_name="_cum",
        n=summary[1],
        materialize=False,
    )
    total_col = F.lit(total).cast(RUNNING_MONEY) if total is not None else F.lit(None).cast(RUNNING_MONEY)
    names = dim_products.select(F.col("product_key").alias("_pk"), "product_number")
    prior = _ratio(F.col("_cum") - F.col("revenue"), total_col)
    out = ranked.join(names, ranked["product_key"] == names["_pk"], "left")
    return out.select(
        "product_key",
        "product_number",
        "revenue",
        "revenue_rank",
        _ratio(F.col("_cum"), total_col).alias("cumulative_share"),
        F.when(prior < 0.80, "A").when(prior < 0.95, "B").otherwise("C").alias("abc_class"),
    )


def customers_without_sales(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Dimension rows whose key no fact row refers to."""
    # Distinct keys first: partial aggregation shrinks the fact to one row
    # per customer before the shuffle.
    used = fact.select(F.col("customer_key").alias("_ck")).filter(F.col("_ck").isNotNull()).distinct()
    return dim_customers.join(used, dim_customers["customer_key"] == used["_ck"], "left_anti").select(
        "customer_key", "customer_id", "customer_number", "create_date", "country"
    )


# Reference SQL (DuckDB) over the raw feeds, with the reporting date pinned
# to 2025-01-01 and the default parameters.
_AS_OF_SQL = "DATE '2025-01-01'"
_RATIO_SQL = "CASE WHEN ({d}) <> 0 THEN ({n})::DOUBLE / ({d})::DOUBLE END"

SALES_BY_MONTH_SQL = with_star(
    "SELECT date_trunc('month', order_date)::DATE AS order_month, count(*)::BIGINT AS lines,"
    " count(DISTINCT order_number)::BIGINT AS orders, count(DISTINCT customer_key)::BIGINT AS customers,"
    " sum(quantity)::BIGINT AS quantity, sum(sales_amount)::DECIMAL(28,4) AS revenue"
    " FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1"
)

SALES_BY_CATEGORY_SQL = with_star(
    "SELECT *, " + _RATIO_SQL.format(n="revenue", d="sum(revenue) OVER ()") + " AS revenue_share FROM ("
    " SELECT p.category, p.subcategory, count(*)::BIGINT AS lines,"
    " count(DISTINCT f.order_number)::BIGINT AS orders, sum(f.quantity)::BIGINT AS quantity,"
    " sum(f.sales_amount)::DECIMAL(28,4) AS revenue"
    " FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2)"
)

SALES_BY_COUNTRY_SQL = with_star(
    "SELECT *, " + _RATIO_SQL.format(n="revenue", d="orders") + " AS avg_order_value FROM ("
    " SELECT c.country, count(DISTINCT f.customer_key)::BIGINT AS customers,"
    " count(DISTINCT f.order_number)::BIGINT AS orders, sum(f.sales_amount)::DECIMAL(28,4) AS revenue"
    " FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1)"
)

SALES_BY_CUSTOMER_PROFILE_SQL = with_star(
    "SELECT c.gender, c.marital_status, count(DISTINCT f.customer_key)::BIGINT AS customers,"
    " count(DISTINCT f.order_number)::BIGINT AS orders, sum(f.sales_amount)::DECIMAL(28,4) AS revenue"
    " FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2"
)

_CUSTOMER_TOTALS_SQL = (
    "SELECT customer_key, count(DISTINCT order_number)::BIGINT AS orders, count(*)::BIGINT AS lines,"
    " sum(quantity)::BIGINT AS quantity, sum(sales_amount)::DECIMAL(28,4) AS revenue,"
    " min(order_date) AS first_order_date, max(order_date) AS last_order_date"
    " FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key"
)

CUSTOMER_LIFETIME_VALUE_SQL = with_star(
    "SELECT t.customer_key, d.customer_id, t.orders, t.lines, t.quantity, t.revenue, t.first_order_date,"
    " t.last_order_date, " + _RATIO_SQL.format(n="t.revenue", d="t.orders") + " AS avg_order_value"
    f" FROM ({_CUSTOMER_TOTALS_SQL}) t LEFT JOIN dim_customers d ON t.customer_key = d.customer_key"
)

TOP_CUSTOMERS_SQL = with_star(
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY t.revenue DESC NULLS LAST, t.customer_key)::INT AS rank,"
    " t.customer_key, d.customer_number, d.first_name, d.last_name, d.country, t.revenue"
    f" FROM ({_CUSTOMER_TOTALS_SQL}) t LEFT JOIN dim_customers d ON t.customer_key = d.customer_key)"
    " WHERE rank <= 10"
)

_PRODUCT_REVENUE_SQL = (
    "SELECT product_key, sum(sales_amount)::DECIMAL(28,4) AS revenue FROM fact_sales"
    " WHERE product_key IS NOT NULL GROUP BY product_key"
)

TOP_PRODUCTS_PER_CATEGORY_SQL = with_star(
    "SELECT category, rank, product_key, product_number, product_name, revenue FROM ("
    " SELECT p.category, row_number() OVER (PARTITION BY p.category"
    " ORDER BY r.revenue DESC NULLS LAST, r.product_key)::INT AS rank,"
    " r.product_key, p.product_number, p.product_name, r.revenue"
    f" FROM ({_PRODUCT_REVENUE_SQL}) r JOIN dim_products p ON r.product_key = p.product_key) WHERE rank <= 3"
)

ORDER_TOTALS_SQL = with_star(
    "SELECT order_number, count(*)::BIGINT AS lines, count(DISTINCT product_key)::BIGINT AS products,"
    " sum(quantity)::BIGINT AS quantity, sum(sales_amount)::DECIMAL(28,4) AS revenue,"
    " min(order_date) AS order_date, min(customer_key) AS customer_key"
    " FROM fact_sales WHERE order_number IS NOT NULL GROUP BY order_number"
)

SHIPPING_LEAD_TIMES_SQL = with_star(
    "SELECT year(order_date)::INT AS order_year, count(*)::BIGINT AS lines,"
    " avg(ship_date - order_date)::DOUBLE AS avg_ship_days, max(ship_date - order_date)::INT AS max_ship_days,"
    " count(*) FILTER (WHERE ship_date < order_date)::BIGINT AS early_ship_lines,"
    " count(*) FILTER (WHERE due_date IS NOT NULL AND due_date < ship_date)::BIGINT AS late_lines"
    " FROM fact_sales WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY 1"
)

_AGE_SQL = (
    f"year({_AS_OF_SQL}) - year(c.birthdate) - CASE WHEN month({_AS_OF_SQL}) < month(c.birthdate)"
    f" OR (month({_AS_OF_SQL}) = month(c.birthdate) AND day({_AS_OF_SQL}) < day(c.birthdate)) THEN 1 ELSE 0 END"
)

CUSTOMER_AGE_BANDS_SQL = with_star(
    "SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 65 THEN '65+' WHEN age >= 55 THEN '55-64'"
    " WHEN age >= 45 THEN '45-54' WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34'"
    " ELSE 'under 25' END AS age_band, count(DISTINCT customer_key)::BIGINT AS customers,"
    " count(DISTINCT order_number)::BIGINT AS orders, sum(sales_amount)::DECIMAL(28,4) AS revenue"
    f" FROM (SELECT f.*, {_AGE_SQL} AS age FROM fact_sales f"
    " LEFT JOIN dim_customers c ON f.customer_key = c.customer_key) GROUP BY 1"
)

RFM_SCORES_SQL = with_star(
    "SELECT customer_key, recency_days, frequency, monetary,"
    " (1 + (5 * (row_number() OVER (ORDER BY recency_days DESC, customer_key) - 1)) // count(*) OVER ())::INT"
    " AS r_score,"
    " (1 + (5 * (row_number() OVER (ORDER BY frequency, customer_key) - 1)) // count(*) OVER ())::INT AS f_score,"
    " (1 + (5 * (row_number() OVER (ORDER BY monetary, customer_key) - 1)) // count(*) OVER ())::INT AS m_score"
    f" FROM (SELECT customer_key, ({_AS_OF_SQL} - max(order_date))::INT AS recency_days,"
    " count(DISTINCT order_number)::BIGINT AS frequency,"
    " coalesce(sum(sales_amount), 0)::DECIMAL(28,4) AS monetary FROM fact_sales"
    " WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key)"
)

COHORT_RETENTION_SQL = with_star(
    "WITH act AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS m FROM fact_sales"
    " WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),"
    " coh AS (SELECT customer_key, min(m) AS cohort_month FROM act GROUP BY customer_key),"
    " cells AS (SELECT c.cohort_month, ((year(a.m) - year(c.cohort_month)) * 12"
    " + month(a.m) - month(c.cohort_month))::INT AS months_since,"
    " count(DISTINCT a.customer_key)::BIGINT AS active_customers"
    " FROM act a JOIN coh c ON a.customer_key = c.customer_key GROUP BY 1, 2),"
    " sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM coh GROUP BY 1)"
    " SELECT cells.cohort_month, months_since, active_customers, cohort_size,"
    " active_customers::DOUBLE / cohort_size AS retention FROM cells JOIN sizes USING (cohort_month)"
)

CATEGORY_GROWTH_BY_YEAR_SQL = with_star(
    "WITH y AS (SELECT p.category, year(f.order_date)::INT AS order_year,"
    " sum(f.sales_amount)::DECIMAL(28,4) AS revenue FROM fact_sales f"
    " LEFT JOIN dim_products p ON f.product_key = p.product_key WHERE f.order_date IS NOT NULL GROUP BY 1, 2)"
    " SELECT y.category, y.order_year, y.revenue, prev.revenue AS prev_revenue,"
    " " + _RATIO_SQL.format(n="y.revenue - prev.revenue", d="prev.revenue") + " AS growth"
    " FROM y LEFT JOIN y prev ON prev.category IS NOT DISTINCT FROM y.category"
    " AND prev.order_year = y.order_year - 1"
)

RUNNING_MONTHLY_REVENUE_SQL = with_star(
    "SELECT order_month, revenue,"
    " sum(coalesce(revenue, 0)) OVER (PARTITION BY year(order_month) ORDER BY order_month"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,4) AS ytd_revenue,"
    " sum(coalesce(revenue, 0)) OVER (ORDER BY order_month"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,4) AS cumulative_revenue"
    " FROM (SELECT date_trunc('month', order_date)::DATE AS order_month,"
    " sum(sales_amount)::DECIMAL(28,4) AS revenue FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)"
)

FACT_SALES_AS_OF_SQL = with_star(
    "SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, p.prd_id AS product_id,"
    " c.customer_key, s.sls_order_dt AS order_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,"
    " s.sls_price AS price, p.prd_cost AS unit_cost,"
    " (s.sls_sales - p.prd_cost * s.sls_quantity)::DECIMAL(38,4) AS margin"
    " FROM silver_sales s LEFT JOIN silver_products p ON p.prd_key = s.sls_prd_key"
    " AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)"
    " LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id"
)

CATEGORY_MARGIN_SQL = with_star(
    "SELECT category, revenue, cost_of_goods, (revenue - cost_of_goods)::DECIMAL(38,4) AS margin,"
    " " + _RATIO_SQL.format(n="revenue - cost_of_goods", d="revenue") + " AS margin_pct FROM ("
    " SELECT p.category, sum(f.sales_amount)::DECIMAL(28,4) AS revenue,"
    " coalesce(sum(p.cost * f.quantity), 0)::DECIMAL(38,4) AS cost_of_goods"
    " FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1)"
)

PRODUCT_ABC_CLASSES_SQL = with_star(
    "SELECT r.product_key, d.product_number, r.revenue, r.revenue_rank,"
    " r.cum::DOUBLE / r.total::DOUBLE AS cumulative_share,"
    " CASE WHEN (r.cum - r.revenue)::DOUBLE / r.total::DOUBLE < 0.80 THEN 'A'"
    " WHEN (r.cum - r.revenue)::DOUBLE / r.total::DOUBLE < 0.95 THEN 'B' ELSE 'C' END AS abc_class"
    " FROM (SELECT product_key, revenue,"
    " row_number() OVER (ORDER BY revenue DESC, product_key)::BIGINT AS revenue_rank,"
    " sum(revenue) OVER (ORDER BY revenue DESC, product_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    " AS cum, sum(revenue) OVER () AS total"
    f" FROM ({_PRODUCT_REVENUE_SQL}) WHERE revenue > 0) r"
    " LEFT JOIN dim_products d ON r.product_key = d.product_key"
)

CUSTOMERS_WITHOUT_SALES_SQL = with_star(
    "SELECT customer_key, customer_id, customer_number, create_date, country FROM dim_customers d"
    " WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_key = d.customer_key)"
)


ORDER_BACKLOG_SQL = f"""
WITH silver_sales AS ({SILVER_SALES_SQL})
SELECT day::DATE AS day, count(*) AS open_lines, count(DISTINCT sls_ord_num) AS open_orders,
       sum(sls_quantity)::BIGINT AS open_quantity, sum(sls_sales)::DECIMAL(28,4) AS open_value,
       count(*) FILTER (WHERE sls_due_dt < day) AS overdue_lines
FROM (
  SELECT *, unnest(generate_series(sls_order_dt::TIMESTAMP, sls_ship_dt::TIMESTAMP - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day
  FROM silver_sales WHERE sls_order_dt < sls_ship_dt
) GROUP BY day
"""
