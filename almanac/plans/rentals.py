"""Rental store analyses: rentals, payments, customers, staff, stock, films and cast.

Fact tables arrive as versions: ``rental`` holds several versions of a rental and ``payment``
repeated deliveries. Every analysis here works on current-state views (one row per rental_id
or payment_id, see ``RentalStore``); the dimension tables are used as given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.expressions import (
    epoch_micros,
    full_name,
    half_up_ratio,
    month_index,
    month_label,
    safe_ratio,
    shift_months,
    whole_months,
    year_month,
)
from almanac.operators.intervals import band_join, band_totals
from almanac.operators.ranking import global_rank, rank_large_groups, rank_within, top_n_per_group
from almanac.operators.scalars import attach
from almanac.sources.tables import current_payments, current_rentals, read_table

MONEY = "decimal(38,2)"
DAY_SECONDS = 86_400


@dataclass
class RentalStore:
    """The rental store's tables; ``rentals`` and ``payments`` are current-state views."""

    rentals: DataFrame
    payments: DataFrame
    renter: DataFrame
    staff: DataFrame
    inventory: DataFrame
    film: DataFrame
    film_category: DataFrame
    category: DataFrame
    actor: DataFrame
    film_actor: DataFrame
    raw_rental: DataFrame
    raw_payment: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str) -> "RentalStore":
        """Read the raw tables of a folder and derive the current-state views."""
        return cls.from_raw(
            read_table(spark, base_dir, "rental"), read_table(spark, base_dir, "payment"), spark, base_dir
        )

    @classmethod
    def from_raw(cls, rental: DataFrame, payment: DataFrame, spark: SparkSession, base_dir: str) -> "RentalStore":
        def t(name: str) -> DataFrame:
            return read_table(spark, base_dir, name)

        return cls(
            rentals=current_rentals(rental),
            payments=current_payments(payment),
            renter=t("renter"),
            staff=t("staff"),
            inventory=t("inventory"),
            film=t("film"),
            film_category=t("film_category"),
            category=t("category"),
            actor=t("actor"),
            film_actor=t("film_actor"),
            raw_rental=rental,
            raw_payment=payment,
        )


def _cents(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (col * 100).cast("decimal(38,0)")


def _film_of_rental(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals with the film of their copy; rentals of unknown copies drop."""
    return rentals.join(inventory.select("inventory_id", "film_id"), "inventory_id")


def _latest_payment(payments: DataFrame) -> DataFrame:
    """One row: T, the latest payment_date."""
    return payments.agg(F.max("payment_date").alias("_t"))


def monthly_customer_rank(rentals: DataFrame, renter: DataFrame) -> DataFrame:
    """Rentals per month and customer full name, ranked in the month, with the month's total.

    Customers are grouped by full name, so namesakes merge.
    """
    month = year_month("rental_date").alias("year_month_rental")
    per = rentals.groupBy(month, "customer_id").agg(F.count(F.lit(1)).alias("_rentals"))
    names = renter.select("customer_id", full_name("first_name", "last_name").alias("customer_name"))
    per = per.join(names, "customer_id").groupBy("year_month_rental", "customer_name")
    per = per.agg(F.sum("_rentals").alias("total_rentals"))
    per = rank_large_groups(per, ["year_month_rental"], "total_rentals", "rank_customers", total="total_rentals_in_month")
    return per.orderBy(F.col("year_month_rental").desc(), "rank_customers", F.col("customer_name").asc_nulls_first())


def category_revenue(
    rentals: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Rentals and list-price revenue (rate × rentals) per category name, ranked by revenue.

    Rentals are counted per film before any dimension is joined, so the joins see one row
    per film rather than one per rental.
    """
    per_film = _film_of_rental(rentals, inventory).groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    cats = film_category.select("film_id", "category_id").join(
        category.select("category_id", F.col("name").alias("category_name")), "category_id"
    )
    rows = per_film.join(film.select("film_id", "rental_rate"), "film_id").join(cats, "film_id")
    per_cat = rows.groupBy("category_name").agg(
        F.sum("n").cast("long").alias("total_rentals_category"),
        F.sum(F.col("rental_rate") * F.col("n")).cast(MONEY).alias("total_revenue"),
    )
    per_cat = per_cat.withColumn(
        "average_revenue_per_rental", safe_ratio("total_revenue", "total_rentals_category")
    )
    # one row per category name: a catalogue-sized table, ranked in one window
    rank = F.rank().over(Window.orderBy(F.col("total_revenue").desc())).cast("long")
    return per_cat.withColumn("rank_by_revenue", rank)


def staff_performance(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Monthly payments and revenue per employee, change since the previous active month,
    rank in the month and running total."""
    dated = payments.where(F.col("payment_date").isNotNull())
    rows = dated.join(staff.select("staff_id", "first_name", "last_name"), "staff_id")
    per = rows.groupBy("staff_id", year_month("payment_date").alias("year_month_payment")).agg(
        F.first(full_name("first_name", "last_name")).alias("staff_name"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").cast(MONEY).alias("total_revenue"),
    )
    by_staff = Window.partitionBy("staff_id").orderBy("year_month_payment")
    per = per.withColumn("previous_month_revenue", F.lag("total_revenue").over(by_staff))
    change = half_up_ratio(
        (_cents("total_revenue") - _cents("previous_month_revenue")) * 100, _cents("previous_month_revenue"), 2
    )
    per = per.withColumn("revenue_change_pct", change)
    per = rank_within(per, ["year_month_payment"], [F.col("total_revenue").desc()], "rank_in_month")
    running = F.sum("total_revenue").over(by_staff.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per = per.withColumn("cumulative_revenue", running.cast(MONEY))
    return per.select(
        "year_month_payment",
        "staff_name",
        "total_transactions",
        "total_revenue",
        "previous_month_revenue",
        "revenue_change_pct",
        "rank_in_month",
        "cumulative_revenue",
    ).orderBy(F.col("year_month_payment").desc(), "rank_in_month", "staff_name")


def _customer_activity(rentals: DataFrame) -> DataFrame:
    return rentals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("r"),
        F.min("rental_date").alias("first_rental_date"),
        F.max("rental_date").alias("last_rental_date"),
    )


def customer_loyalty(
    rentals: DataFrame, renter: DataFrame, vip: int = 40, regular: int = 20, limit: int = 10_000
) -> DataFrame:
    """Per customer: rentals, activity span, monthly rate, a rental-weighted rank and a tier.

    rank_by_rentals = 1 + the summed rentals of all customers with strictly more rentals.
    """
    act = _customer_activity(rentals).join(
        renter.select("customer_id", full_name("first_name", "last_name").alias("customer_name")), "customer_id"
    )
    act = act.withColumnRenamed("r", "total_rentals")
    months = whole_months("first_rental_date", "last_rental_date") + 1
    act = act.withColumn("avg_rentals_per_month", F.col("total_rentals").cast("double") / months.cast("double"))
    act = global_rank(act, "total_rentals", "rank_by_rentals", method="weighted", weight="total_rentals")
    tier = (
        F.when(F.col("total_rentals") > vip, "VIP")
        .when(F.col("total_rentals") >= regular, "Régulier")
        .otherwise("Occasionnel")
    )
    out = act.select(
        "customer_name",
        F.col("total_rentals").cast("long"),
        "first_rental_date",
        "last_rental_date",
        "avg_rentals_per_month",
        "rank_by_rentals",
        tier.alias("loyalty_category"),
    ).distinct()
    return out.orderBy(
        "rank_by_rentals", F.col("customer_name").asc_nulls_first(), "first_rental_date", "last_rental_date"
    ).limit(limit)


def customer_value(
    rentals: DataFrame,
    payments: DataFrame,
    renter: DataFrame,
    months: int = 3,
    premium: int = 4000,
    regular: int = 3000,
) -> DataFrame:
    """Per customer: totals as a rentals × payments cross product inflates them, recent and
    prior quarters, a dense rank by inflated payments, a tier and quarter-on-quarter growth.

    The inflated figures follow in closed form from per-customer aggregates of each table
    (R rentals; P payments summing to A), so no row pairs are ever formed.
    """
    t = _latest_payment(payments)
    pays = attach(payments, t)
    recent_from = shift_months(F.col("_t"), -months)
    prior_from = shift_months(F.col("_t"), -2 * months)
    pd = F.col("payment_date")
    per_pay = pays.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("p"),
        F.sum("amount").alias("a"),
        F.coalesce(F.sum(F.when(pd >= recent_from, F.col("amount"))), F.lit(0)).alias("recent"),
        F.coalesce(F.sum(F.when((pd >= prior_from) & (pd < recent_from), F.col("amount"))), F.lit(0)).alias("prior"),
    )
    act = _customer_activity(rentals)
    names = renter.select("customer_id", full_name("first_name", "last_name").alias("customer_name"))
    rows = act.join(per_pay, "customer_id").join(names, "customer_id")
    r = F.col("r")
    span = (whole_months("first_rental_date", "last_rental_date") + 1).cast("double")
    rows = rows.select(
        "customer_name",
        (r * F.col("p")).cast("long").alias("total_rentals"),
        (F.col("a") * r).cast(MONEY).alias("total_payments"),
        (F.col("a").cast("double") / F.col("p").cast("double")).alias("avg_payment_per_rental"),
        "first_rental_date",
        "last_rental_date",
        ((r * F.col("p")).cast("double") / span).alias("avg_rentals_per_month"),
        (F.col("recent") * r).cast(MONEY).alias("last_3_months_payments"),
        (F.col("prior") * r).cast(MONEY).alias("last_last_3_months_payments"),
        F.when(
            F.col("prior") != 0,
            (F.col("recent") - F.col("prior")).cast("double") / F.col("prior").cast("double") * 100.0,
        ).alias("payment_growth_pct"),
    )
    rows = global_rank(rows, "total_payments", "rank_by_payments", method="dense")
    tier = (
        F.when(F.col("total_payments") > premium, "Premium")
        .when(F.col("total_payments") > regular, "Régulier")
        .otherwise("Occasionnel")
    )
    return rows.select(
        "customer_name",
        "total_rentals",
        "total_payments",
        "avg_payment_per_rental",
        "first_rental_date",
        "last_rental_date",
        "avg_rentals_per_month",
        "last_3_months_payments",
        "last_last_3_months_payments",
        "rank_by_payments",
        tier.alias("customer_category"),
        "payment_growth_pct",
    ).orderBy(F.col("last_3_months_payments").desc(), "rank_by_payments", F.col("customer_name").asc_nulls_first())


def payment_recency(payments: DataFrame, cap: int = 6) -> DataFrame:
    """Payments per age bucket: min(cap, whole months before the latest payment) + 1."""
    pays = attach(payments, _latest_payment(payments))
    age = whole_months("payment_date", "_t")
    bucket = F.when(F.col("payment_date").isNotNull(), F.least(F.lit(cap).cast("long"), age) + 1)
    return pays.groupBy(bucket.alias("periods")).agg(F.count(F.lit(1)).alias("payment_count")).select(
        "payment_count", F.col("periods").cast("long")
    )


def rental_payment_matches(rentals: DataFrame, payments: DataFrame, within_seconds: int = DAY_SECONDS) -> DataFrame:
    """Every rental and payment of the same customer with the payment in [rental, rental + band]."""
    left = rentals.select("rental_id", "customer_id", "rental_date", "inventory_id")
    right = payments.select("payment_id", "customer_id", "payment_date", "amount")
    pairs = band_join(left, right, "customer_id", "rental_date", "payment_date", within_seconds)
    return pairs


def film_profitability(
    rentals: DataFrame,
    payments: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    actor: DataFrame,
    film_actor: DataFrame,
    within_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Per film: rental-payment pairs within the band, their revenue against replacement cost
    (counted once per pair), the most prolific cast member and a dense revenue rank."""
    per_copy = band_totals(
        rentals, payments, "customer_id", "rental_date", "payment_date", "inventory_id", "amount", within_seconds
    )
    per_film = _film_of_rental(per_copy, inventory).groupBy("film_id").agg(
        F.sum("matches").alias("total_rentals"), F.sum("total").cast(MONEY).alias("total_revenue")
    )
    films = per_film.join(film.select("film_id", F.col("title").alias("film_title"), "replacement_cost"), "film_id")
    films = films.withColumn(
        "total_replacement_cost", (F.col("replacement_cost") * F.col("total_rentals")).cast(MONEY)
    ).withColumn("profitability_ratio", safe_ratio(F.col("total_revenue") * 100, "total_replacement_cost"))
    films = films.join(top_cast_member(film_actor, actor), "film_id", "left")
    films = global_rank(films, "total_revenue", "film_rank", method="dense")
    return films.select(
        "film_title",
        "total_rentals",
        "total_revenue",
        "total_replacement_cost",
        "profitability_ratio",
        "top_actor_name",
        "film_rank",
    )


def top_cast_member(film_actor: DataFrame, actor: DataFrame) -> DataFrame:
    """film_id, top_actor_name: the cast member with the most films overall, lowest id on ties."""
    fa = film_actor.select("actor_id", "film_id").distinct()
    credits = fa.groupBy("actor_id").agg(F.count(F.lit(1)).alias("films"))
    ranked = fa.join(credits, "actor_id").groupBy("film_id").agg(
        F.max(F.struct(F.col("films"), (-F.col("actor_id")).alias("neg_id"))).alias("_best")
    )
    best = ranked.select("film_id", (-F.col("_best.neg_id")).alias("actor_id"))
    return best.join(
        actor.select("actor_id", full_name("first_name", "last_name").alias("top_actor_name")), "actor_id", "left"
    ).select("film_id", "top_actor_name")


def customer_rank_page(rentals: DataFrame, offset: int = 100, size: int = 50) -> DataFrame:
    """Positions offset+1 to offset+size of customers ordered by rentals desc, id asc.

    Spark keeps only the best offset+size rows per partition before merging, so the page
    costs one pass and a tiny merge however many customers there are.
    """
    per = rentals.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_rentals"))
    order = [F.col("total_rentals").desc(), F.col("customer_id").asc()]
    page = per.orderBy(*order).offset(offset).limit(size)
    # the page holds at most `size` rows: numbering them needs no partitioning
    pos = F.lit(offset) + F.row_number().over(Window.orderBy(*order))
    return page.select(pos.cast("long").alias("position"), "customer_id", "total_rentals")


def unpaid(rentals: DataFrame, raw_payment: DataFrame) -> DataFrame:
    """Rentals whose rental_id no payment row names."""
    paid = raw_payment.where(F.col("rental_id").isNotNull()).select("rental_id")
    return rentals.join(paid, "rental_id", "left_anti").select("rental_id", "customer_id", "rental_date", "return_date")


def store_monthly_revenue(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Monthly payments and revenue per store, with change since the store's previous month."""
    dated = payments.where(F.col("payment_date").isNotNull())
    rows = dated.join(staff.select("staff_id", "store_id"), "staff_id")
    per = rows.groupBy("store_id", year_month("payment_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("revenue")
    )
    w = Window.partitionBy("store_id").orderBy("year_month")
    per = per.withColumn("previous_revenue", F.lag("revenue").over(w))
    change = F.when(
        F.col("previous_revenue") != 0,
        (F.col("revenue") - F.col("previous_revenue")).cast("double") / F.col("previous_revenue").cast("double") * 100.0,
    )
    return per.withColumn("change_pct", change)


def refund_rates(payments: DataFrame, refund: DataFrame, staff: DataFrame) -> DataFrame:
    """Per store and month of payment: the share of payments refunded and the money paid back.

    A refund counts in the month of the payment it names, whenever it was made.
    """
    once = refund.groupBy("refund_id").agg(F.first(F.struct("payment_id", "amount")).alias("_r"))
    back = once.groupBy(F.col("_r.payment_id").alias("payment_id")).agg(F.sum("_r.amount").alias("_back"))
    dated = payments.where(F.col("payment_date").isNotNull()).join(back, "payment_id", "left")
    per = dated.groupBy("staff_id", year_month("payment_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("_payments"), F.sum("amount").alias("_revenue"),
        F.count("_back").alias("_refunded"), F.sum("_back").alias("_paid_back"),
    )
    per = per.join(staff.select("staff_id", "store_id"), "staff_id").groupBy("store_id", "year_month").agg(
        F.sum("_payments").alias("payments"), F.sum("_revenue").cast(MONEY).alias("revenue"),
        F.sum("_refunded").alias("refunded_payments"),
        F.coalesce(F.sum("_paid_back"), F.lit(0)).cast(MONEY).alias("refunded"),
    )
    return per.withColumn("refund_rate_pct", safe_ratio("refunded_payments", "payments") * 100)


def revenue_by_tenure(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Average revenue per customer by months since the first rental.

    A month of tenure averages over the customers whose tenure reaches it by the latest payment's
    month, whether they paid then or not.
    """
    dated = payments.where(F.col("payment_date").isNotNull())
    start = rentals.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
    start = start.agg(month_index(F.min("rental_date")).alias("_start"))
    last = dated.agg(month_index(F.max("payment_date")).alias("_last"))
    cohorts = attach(start.groupBy("_start").agg(F.count(F.lit(1)).alias("_n")), last).where("_start <= _last")
    months = F.explode(F.sequence(F.lit(0), F.col("_last") - F.col("_start"))).alias("months_since_first")
    reached = cohorts.select("_n", months).groupBy("months_since_first").agg(F.sum("_n").alias("customers"))
    paid = dated.groupBy("customer_id", month_index("payment_date").alias("_month")).agg(F.sum("amount").alias("_paid"))
    tenure = (F.col("_month") - F.col("_start")).alias("months_since_first")
    revenue = paid.join(start, "customer_id").groupBy(tenure).agg(F.sum("_paid").alias("_revenue"))
    return reached.join(revenue, "months_since_first", "left").select(
        "months_since_first", "customers",
        F.coalesce("_revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        safe_ratio(F.coalesce("_revenue", F.lit(0)), "customers").alias("revenue_per_customer"),
    )


def next_film(rentals: DataFrame, inventory: DataFrame, k: int = 5) -> DataFrame:
    """For each film, the ``k`` films that its customers most often rent next.

    Rentals follow each other within a day first. Then the last of each day is linked to the first of
    the customer's next active day, so a customer with very many rentals is spread over days.
    """
    rows = _film_of_rental(rentals, inventory).withColumn("_day", F.to_date("rental_date"))
    order = ["rental_date", "rental_id"]
    following = F.lead("film_id").over(Window.partitionBy("customer_id", "_day").orderBy(*order))
    within = rows.select("film_id", following.alias("next_film_id"))
    place = F.struct(*order)
    days = rows.groupBy("customer_id", "_day").agg(
        F.min_by("film_id", place).alias("_first"), F.max_by("film_id", place).alias("film_id")
    )
    later = F.lead("_first").over(Window.partitionBy("customer_id").orderBy("_day"))
    steps = within.unionByName(days.select("film_id", later.alias("next_film_id")))
    times = steps.where("film_id != next_film_id").groupBy("film_id", "next_film_id").agg(F.count(F.lit(1)).alias("times"))
    top = top_n_per_group(times, ["film_id"], [F.col("times").desc(), F.col("next_film_id").asc()], k)
    return top.select("film_id", F.col("position").cast("int"), "next_film_id", "times")


def film_monthly_top(rentals: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rented films of each month (rentals desc, film_id asc)."""
    per = (
        _film_of_rental(rentals, inventory)
        .groupBy(year_month("rental_date").alias("year_month"), "film_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    top = top_n_per_group(per, ["year_month"], [F.col("rentals").desc(), F.col("film_id").asc()], k)
    return top.join(film.select("film_id", "title"), "film_id", "left").select(
        "year_month", F.col("position").cast("int"), "film_id", "title", "rentals"
    )


def overdue_by_film(rentals: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per film: returned rentals and those kept longer than the film's rental duration."""
    returned = rentals.where(
        F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
    )
    rows = _film_of_rental(returned, inventory).join(film.select("film_id", "rental_duration"), "film_id")
    due = F.col("rental_date") + F.make_dt_interval(F.col("rental_duration"))
    per = rows.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("returned"), F.count_if(F.col("return_date") > due).alias("overdue")
    )
    return per.withColumn("overdue_pct", F.col("overdue").cast("double") * 100.0 / F.col("returned"))


def late_fees(rentals: DataFrame, inventory: DataFrame, film: DataFrame, fee_per_day: float = 1.0) -> DataFrame:
    """Per customer and month of return: late returns, days late and the fees they owe.

    Days on loan count calendar dates from rental to return. A rental is late when that
    exceeds the film's rental duration, and every day beyond the duration costs
    ``fee_per_day``. Rentals not yet returned owe nothing yet. Columns: customer_id,
    year_month (of the return), late_returns, late_days, fees.
    """
    returned = rentals.where(F.col("return_date").isNotNull())
    rows = _film_of_rental(returned, inventory).join(film.select("film_id", "rental_duration"), "film_id")
    over = F.datediff(F.to_date("return_date"), F.to_date("rental_date")) - F.col("rental_duration")
    late = rows.select("customer_id", year_month("return_date").alias("year_month"), over.alias("late")).where(
        F.col("late") > 0
    )
    per = late.groupBy("customer_id", "year_month").agg(
        F.count(F.lit(1)).alias("late_returns"), F.sum("late").cast("long").alias("late_days")
    )
    fee = F.lit(fee_per_day).cast("decimal(10,2)")
    return per.withColumn("fees", (F.col("late_days") * fee).cast(MONEY))


def customer_balance(
    rentals: DataFrame, payments: DataFrame, inventory: DataFrame, film: DataFrame, fee_per_day: float = 1.0
) -> DataFrame:
    """Per customer: what their rentals cost, the late fees they owe and what they have paid.

    Every rental of a known copy costs its film's rental rate. Late fees follow ``late_fees``:
    calendar days beyond the rental duration at ``fee_per_day``, nothing for rentals still
    open. ``paid`` sums all of the customer's payments, including adjustments that name no
    rental, and ``balance`` is paid minus both fees (negative: the customer owes). Rentals of
    unknown copies count as rentals but cost nothing. Each customer with a rental or a payment
    appears once; rows without a customer are left out. Both sides are reduced to one row per
    customer before they meet, so a customer holding a third of all rentals is combined
    map-side. Columns: customer_id, rentals, last_rental_date, rental_fees, late_fees, paid,
    balance.
    """
    films = film.select("film_id", "rental_duration", "rental_rate")
    rows = (
        rentals.where(F.col("customer_id").isNotNull())
        .join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
        .join(films, "film_id", "left")
    )
    over = F.datediff(F.to_date("return_date"), F.to_date("rental_date")) - F.col("rental_duration")
    late_days = F.when(F.col("return_date").isNotNull() & (over > 0), over).otherwise(0)
    owed = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.max("rental_date").alias("last_rental_date"),
        F.sum("rental_rate").alias("_rates"),
        F.sum(late_days).cast("long").alias("_late_days"),
    )
    paid = (
        payments.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("_paid"))
    )
    both = owed.join(paid, "customer_id", "full")
    fee = F.lit(fee_per_day).cast("decimal(10,2)")
    rental_fees = F.coalesce(F.col("_rates"), F.lit(0)).cast(MONEY)
    late = (F.coalesce(F.col("_late_days"), F.lit(0)) * fee).cast(MONEY)
    paid_sum = F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY)
    return both.select(
        "customer_id",
        F.coalesce(F.col("rentals"), F.lit(0)).cast("long").alias("rentals"),
        "last_rental_date",
        rental_fees.alias("rental_fees"),
        late.alias("late_fees"),
        paid_sum.alias("paid"),
        (paid_sum - rental_fees - late).cast(MONEY).alias("balance"),
    )


def film_rating_mix(rentals: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Monthly rentals and list-price revenue (rate × rentals) per film rating, with shares.

    Rentals are counted per film and month before the film table is joined, so the join sees
    one row per film and month. The share is the rating's percentage of the month's rentals;
    the month total is a window over at most one row per rating. Columns: year_month, rating,
    rentals, revenue, share_pct.
    """
    per_film = (
        _film_of_rental(rentals, inventory)
        .groupBy(year_month("rental_date").alias("year_month"), "film_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = per_film.join(film.select("film_id", "rating", "rental_rate"), "film_id")
    per = rows.groupBy("year_month", "rating").agg(
        F.sum("n").cast("long").alias("rentals"),
        F.sum(F.col("rental_rate") * F.col("n")).cast(MONEY).alias("revenue"),
    )
    month_total = F.sum("rentals").over(Window.partitionBy("year_month"))
    return per.withColumn("share_pct", F.col("rentals") * 100.0 / month_total)


def store_film_availability(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Copies of each film on loan, held and available per store, on every day with a rental or return.

    A rental of a copy counts as on loan from the end of its rental day until its return day,
    as in ``on_loan_daily``. Each rental adds +1 on its rental day and −1 on its return day,
    and the deltas are summed per (store, film, day). A running sum over each (store, film)'s
    change days then gives the copies on loan at the end of each such day; the count holds
    until the next row. Only days with a rental or a return are emitted, so the output grows
    with the number of rentals, not with stores × films × calendar days. Columns: store_id, film_id, day,
    on_loan, copies, available.
    """
    copies = inventory.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copies"))
    start = F.to_date("rental_date")
    end = F.greatest(F.to_date("return_date"), start)
    located = rentals.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
    deltas = located.select(
        "store_id",
        "film_id",
        F.explode(
            F.array(
                F.struct(start.alias("day"), F.lit(1).alias("d")),
                F.struct(F.when(F.col("return_date").isNotNull(), end).alias("day"), F.lit(-1).alias("d")),
            )
        ).alias("e"),
    ).select("store_id", "film_id", "e.day", "e.d").where(F.col("day").isNotNull())
    per_day = deltas.groupBy("store_id", "film_id", "day").agg(F.sum("d").alias("d"))
    running = F.sum("d").over(
        Window.partitionBy("store_id", "film_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    )
    out = per_day.withColumn("on_loan", running.cast("long")).join(copies, ["store_id", "film_id"])
    return out.select(
        "store_id", "film_id", "day", "on_loan", "copies", (F.col("copies") - F.col("on_loan")).alias("available")
    )


def cohort_retention(rentals: DataFrame) -> DataFrame:
    """Share of each first-rental-month cohort that rents again in each later month."""
    active = rentals.select("customer_id", month_index("rental_date").alias("m")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("m").alias("c"))
    sizes = cohorts.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    rows = active.join(cohorts, "customer_id").groupBy("c", (F.col("m") - F.col("c")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    out = rows.join(sizes, "c")
    return out.select(
        month_label("c").alias("cohort"),
        F.col("months_since").cast("int"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers").cast("double") * 100.0 / F.col("cohort_size")).alias("retention_pct"),
    )


def actor_revenue(
    rentals: DataFrame, payments: DataFrame, inventory: DataFrame, film_actor: DataFrame, actor: DataFrame
) -> DataFrame:
    """Per actor: films and rentals with linked payments, their revenue and a dense rank.

    Payments are summed per film before the cast is joined, so a film with a large cast
    multiplies one row per film, not one per payment.
    """
    linked = payments.where(F.col("rental_id").isNotNull()).join(
        rentals.select("rental_id", "inventory_id"), "rental_id"
    )
    per_film = (
        linked.join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.count_distinct("rental_id").alias("rentals"), F.sum("amount").alias("revenue"))
    )
    cast = film_actor.select("actor_id", "film_id").distinct()
    per_actor = per_film.join(cast, "film_id").groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("rentals").cast("long").alias("rentals"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    named = per_actor.join(
        actor.select("actor_id", full_name("first_name", "last_name").alias("actor_name")), "actor_id"
    )
    named = global_rank(named, "revenue", "revenue_rank", method="dense")
    return named.select("actor_id", "actor_name", "films", "rentals", "revenue", "revenue_rank")


def category_monthly_share(
    rentals: DataFrame, inventory: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Monthly rentals per category name and each category's share of the month."""
    per_film = (
        _film_of_rental(rentals, inventory)
        .groupBy(year_month("rental_date").alias("year_month"), "film_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = (
        film_category.select("film_id", "category_id")
        .join(category.select("category_id", F.col("name").alias("category_name")), "category_id")
        .select("film_id", "category_name")
        .distinct()
    )
    per = per_film.join(names, "film_id").groupBy("year_month", "category_name").agg(
        F.sum("n").cast("long").alias("rentals")
    )
    month_total = F.sum("rentals").over(Window.partitionBy("year_month"))
    return per.withColumn("share_pct", F.col("rentals").cast("double") * 100.0 / month_total)


def on_loan_daily(rentals: DataFrame) -> DataFrame:
    """Rentals out on loan at the end of every day from the first to the last rental day.

    Each rental contributes +1 on its rental day and -1 on the day it ends (never before its
    rental day); a running sum over the days (one row per calendar day) gives the count.
    """
    start = F.to_date("rental_date")
    end = F.greatest(F.to_date("return_date"), start)
    deltas = rentals.select(
        F.explode(
            F.array(
                F.struct(start.alias("day"), F.lit(1).alias("d")),
                F.struct(F.when(F.col("return_date").isNotNull(), end).alias("day"), F.lit(-1).alias("d")),
            )
        ).alias("e")
    ).select("e.day", "e.d").where(F.col("day").isNotNull())
    per_day = deltas.groupBy("day").agg(F.sum("d").alias("d"))
    span = rentals.agg(F.min(start).alias("lo"), F.max(start).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # one row per calendar day: the running sum is over a calendar, not over the data
    running = F.sum(F.coalesce(F.col("d"), F.lit(0))).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.join(per_day, "day", "left").select("day", running.cast("long").alias("on_loan"))


def customer_monthly_change(rentals: DataFrame) -> DataFrame:
    """Each customer's rentals per month against the immediately preceding calendar month."""
    per = rentals.groupBy("customer_id", month_index("rental_date").alias("m")).agg(
        F.count(F.lit(1)).alias("rentals")
    )
    w = Window.partitionBy("customer_id").orderBy("m")
    prev = F.when(F.lag("m").over(w) == F.col("m") - 1, F.lag("rentals").over(w)).otherwise(0)
    per = per.withColumn("prev_rentals", prev.cast("long"))
    return per.select(
        "customer_id",
        month_label("m").alias("year_month"),
        "rentals",
        "prev_rentals",
        (F.col("rentals") - F.col("prev_rentals")).alias("change"),
    )


def inventory_utilization(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per copy: rentals, days out on loan and the share of the observed period on loan."""
    valid = F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))
    out_days = (epoch_micros("return_date") - epoch_micros("rental_date")).cast("double") / 86_400e6
    per = rentals.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum(F.when(valid, out_days)).alias("days_out")
    )
    span = rentals.agg(
        ((F.max(epoch_micros("rental_date")) - F.min(epoch_micros("rental_date"))).cast("double") / 86_400e6).alias(
            "_s"
        )
    )
    rows = attach(inventory.select("inventory_id", "film_id", "store_id").join(per, "inventory_id", "left"), span)
    days = F.coalesce(F.col("days_out"), F.lit(0.0))
    return rows.select(
        "inventory_id",
        "film_id",
        "store_id",
        F.coalesce(F.col("rentals"), F.lit(0)).cast("long").alias("rentals"),
        days.alias("days_out"),
        F.when(F.col("_s") != 0, days / F.col("_s") * 100.0).alias("utilization_pct"),
    )


def repeat_film_customers(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per film: distinct customers and how many rented it at least twice."""
    per = _film_of_rental(rentals, inventory).groupBy("film_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    out = per.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") >= 2).alias("repeat_customers")
    )
    return out.withColumn("repeat_share", F.col("repeat_customers").cast("double") / F.col("customers"))


def monthly_customers_approx(raw_rental: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct renting customers per month (HyperLogLog++, relative error ``rsd``).

    Versions and repeats of a rental share its month and customer, so the raw table is used.
    """
    return raw_rental.groupBy(year_month("rental_date").alias("year_month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def films_heavy_hitters(rentals: DataFrame, inventory: DataFrame, share: float = 0.001) -> DataFrame:
    """Films holding at least ``share`` of all rentals, with their rental counts.

    Counting per film is one partially aggregated shuffle whose size is the number of films,
    so the counts are exact and the threshold holds without error.
    """
    films = _film_of_rental(rentals, inventory)
    per = films.groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals"))
    total = rentals.agg(F.count(F.lit(1)).alias("_n"))
    return attach(per, total).where(F.col("rentals") >= F.lit(share) * F.col("_n")).select("film_id", "rentals")


def payment_amount_quantiles(
    payments: DataFrame, probabilities=(0.05, 0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of payment amounts (rank error at most 1/accuracy of the rows)."""
    probs = [float(p) for p in probabilities]
    q = payments.agg(F.percentile_approx("amount", probs, accuracy).alias("vals"))
    return q.select(F.posexplode("vals").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("decimal(10,2)").alias("value"),
    )


def store_weekday_hours(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals per store of the copy, weekday (1 is Monday) and hour of the day as stored.

    Rentals are counted per copy and hour before stores are joined, so a busy store is no hot key.
    """
    weekday = (F.weekday("rental_date") + 1).cast("int").alias("weekday")
    per_copy = rentals.groupBy("inventory_id", weekday, F.hour("rental_date").alias("hour")).agg(F.count("*").alias("n"))
    stores = per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id")
    return stores.groupBy("store_id", "weekday", "hour").agg(F.sum("n").alias("rentals"))


def idle_copies(rentals: DataFrame, inventory: DataFrame, days: int = 90) -> DataFrame:
    """Copies without a rental in the `days` before the latest rental of any copy.

    Copies never rented are included; `not_returned` marks those with a rental still open.
    """
    per_copy = rentals.groupBy("inventory_id").agg(
        F.max("rental_date").alias("last_rental_date"), F.max(F.col("return_date").isNull()).alias("not_returned")
    )
    since = rentals.agg((F.max("rental_date") - F.make_dt_interval(F.lit(days))).alias("since")).scalar()
    copies = inventory.select("inventory_id", "film_id", "store_id").join(per_copy, "inventory_id", "left")
    idle = copies.where(F.col("last_rental_date").isNull() | (F.col("last_rental_date") < since))
    return idle.withColumn("not_returned", F.coalesce("not_returned", F.lit(False)))


def store_weekday_hours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = RentalStore.from_folder(spark, base_dir)
    return store_weekday_hours(store.rentals, store.inventory)


def idle_copies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = RentalStore.from_folder(spark, base_dir)
    return idle_copies(store.rentals, store.inventory)


# ---------------------------------------------------------------- runners on a table folder


def _store(spark: SparkSession, base_dir: str) -> RentalStore:
    return RentalStore.from_folder(spark, base_dir)


def monthly_customer_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return monthly_customer_rank(s.rentals, s.renter)


def category_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return category_revenue(s.rentals, s.inventory, s.film, s.film_category, s.category)


def staff_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return staff_performance(s.payments, s.staff)


def customer_loyalty_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return customer_loyalty(s.rentals, s.renter)


def customer_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return customer_value(s.rentals, s.payments, s.renter)


def payment_recency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_recency(_store(spark, base_dir).payments)


def film_profitability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return film_profitability(s.rentals, s.payments, s.inventory, s.film, s.actor, s.film_actor)


def rental_payment_matches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return rental_payment_matches(s.rentals, s.payments).select(
        "rental_id", "payment_id", "customer_id", "rental_date", "payment_date", "amount"
    )


def customer_rank_page_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_rank_page(_store(spark, base_dir).rentals)


def unpaid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return unpaid(s.rentals, s.raw_payment)


def store_monthly_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return store_monthly_revenue(s.payments, s.staff)


def film_monthly_top_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return film_monthly_top(s.rentals, s.inventory, s.film)


def overdue_by_film_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return overdue_by_film(s.rentals, s.inventory, s.film)


def cohort_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_retention(_store(spark, base_dir).rentals)


def actor_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return actor_revenue(s.rentals, s.payments, s.inventory, s.film_actor, s.actor)


def category_monthly_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return category_monthly_share(s.rentals, s.inventory, s.film_category, s.category)


def on_loan_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return on_loan_daily(_store(spark, base_dir).rentals)


def customer_monthly_change_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_monthly_change(_store(spark, base_dir).rentals)


def inventory_utilization_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return inventory_utilization(s.rentals, s.inventory)


def repeat_film_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return repeat_film_customers(s.rentals, s.inventory)


def monthly_customers_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_customers_approx(_store(spark, base_dir).raw_rental)


def films_heavy_hitters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return films_heavy_hitters(s.rentals, s.inventory)


def payment_amount_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_amount_quantiles(_store(spark, base_dir).payments)


def late_fees_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return late_fees(s.rentals, s.inventory, s.film)


def film_rating_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return film_rating_mix(s.rentals, s.inventory, s.film)


def store_film_availability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return store_film_availability(s.rentals, s.inventory)


def customer_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return customer_balance(s.rentals, s.payments, s.inventory, s.film)


def refund_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return refund_rates(s.payments, read_table(spark, base_dir, "refund"), s.staff)


def revenue_by_tenure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return revenue_by_tenure(s.rentals, s.payments)


def next_film_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _store(spark, base_dir)
    return next_film(s.rentals, s.inventory)
