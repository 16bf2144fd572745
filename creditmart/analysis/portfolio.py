"""Loan portfolio reports built from the silver ledger.

Data is aggregated to one row per loan and month before any window function, so duplicates are not
counted and skewed loan or customer keys do not inflate window partitions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    element_at,
    greatest,
    inline,
    lag,
    lit,
    month,
    months_between,
    posexplode,
    sequence,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    year,
    zip_with,
)

from creditmart.features.loans import DEFAULT_DPD, is_delinquent
from creditmart.functions.common import case_when, zero_if_null
from creditmart.operators.columns import name_at
from creditmart.operators.filters import filter_not_null
from creditmart.schemas import LEDGER

# Minimum days past due for each delinquency bucket.
DPD_BUCKETS = {"current": 0, "1-29": 1, "30-59": 30, "60-89": 60, "90+": 90}

# Balances within half a cent of each other are treated as equal.
BALANCE_TOLERANCE = 0.005


def list_months_on_book(loans_df: DataFrame) -> DataFrame:
    """Return the distinct months on book for each snapshot date."""
    return loans_df.select("snapshot_date", "mob").distinct()


def vintage_curves(loans_df: DataFrame, dpd: int = DEFAULT_DPD) -> DataFrame:
    """Compute current and cumulative bad rates by origination month and month on book."""
    loan_window = Window.partitionBy("loan_id")
    loan_months_df = (
        filter_not_null(loans_df, "loan_id")
        .groupBy("loan_id", "mob")
        .agg(
            F.min("loan_start_date").alias("started"),
            F.max(is_delinquent(dpd)).alias("bad"),
        )
        .withColumns(
            {
                "start_month": trunc(F.min("started").over(loan_window), "month"),
                "ever_bad": F.max("bad").over(loan_window.orderBy("mob")),
            }
        )
    )
    counts_df = (
        filter_not_null(loan_months_df, "start_month")
        .groupBy("start_month", "mob")
        .agg(
            F.count("*").alias("loan_count"),
            count_if("bad").alias("bad_loans"),
            count_if("ever_bad").alias("ever_bad_loans"),
        )
    )
    return counts_df.withColumns(
        {
            "bad_rate": col("bad_loans") / col("loan_count"),
            "ever_bad_rate": col("ever_bad_loans") / col("loan_count"),
        }
    )


def roll_rates(loans_df: DataFrame) -> DataFrame:
    """Count loans per date and bucket transition, along with their share of the origin bucket."""
    transitions_df = filter_not_null(_get_bucket_transitions(loans_df), "origin")
    origin_total = F.sum("count").over(Window.partitionBy("snapshot_date", "origin"))
    return (
        transitions_df.groupBy("snapshot_date", "origin", "bucket")
        .count()
        .select(
            "snapshot_date",
            name_at(DPD_BUCKETS, "origin").alias("from_bucket"),
            name_at(DPD_BUCKETS, "bucket").alias("to_bucket"),
            col("count").alias("loan_count"),
            (col("count") / origin_total).alias("roll_rate"),
        )
    )


def project_delinquency(
    loans_df: DataFrame, start_date: date, months: int = 12
) -> DataFrame:
    """Project monthly loan counts per bucket from `start_date` using pooled roll rates.

    Assumes a closed portfolio. Buckets with no observed outgoing transitions are absorbing states.
    """

    def append_next_step(acc: Column, _: Column) -> Column:
        current_counts = element_at(acc, -1)
        next_counts = transform(
            "inflows",
            lambda probs: _array_sum(
                zip_with(current_counts, probs, lambda n, p: n * p)
            ),
        )
        return array_append(acc, next_counts)

    steps = aggregate(array_repeat(lit(0), months), array("opening"), append_next_step)
    return (
        _build_markov_chain(loans_df, start_date)
        .select(posexplode(steps).alias("step_no", "expected_loans"))
        .withColumn("bucket_name", lit(list(DPD_BUCKETS)))
        .select("step_no", inline(arrays_zip("bucket_name", "expected_loans")))
    )


def _build_markov_chain(loans_df: DataFrame, start_date: date) -> DataFrame:
    """Return a single row with the initial state and the transition matrix.

    `opening[b]` is the loan count in bucket b on `start_date`, and `inflows[b][a]` is the
    probability of a transition from bucket a to bucket b.
    """
    transition_counts_df = (
        _get_bucket_transitions(loans_df)
        .groupBy("origin", "bucket")
        .agg(
            F.count("*").alias("moves"),
            count_if(col("snapshot_date") == start_date).alias("open"),
        )
    )

    def initial_count(bucket: Column) -> Column:
        return _array_sum(
            F.filter("tallies", lambda entry: entry.bucket == bucket)["open"]
        )

    def transition_probability(origin: Column, target: Column) -> Column:
        from_origin = F.filter("tallies", lambda entry: entry.origin == origin)
        to_target = F.filter(from_origin, lambda entry: entry.bucket == target)
        observed_rate = try_divide(
            _array_sum(to_target["moves"]), _array_sum(from_origin["moves"])
        )
        return coalesce(observed_rate, (origin == target).cast("double"))

    buckets = sequence(lit(0), lit(len(DPD_BUCKETS) - 1))
    transition_matrix = transform(
        buckets, lambda b: transform(buckets, lambda a: transition_probability(a, b))
    )
    # collect_list is bounded: there is one row per bucket pair, regardless of ledger size.
    return transition_counts_df.agg(collect_list(struct("*")).alias("tallies")).select(
        transform(buckets, initial_count).alias("opening"),
        transition_matrix.alias("inflows"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _get_bucket_transitions(loans_df: DataFrame) -> DataFrame:
    """Return each loan's `bucket` index per date, with the prior month's (if any) as `origin`."""
    max_dpd = zero_if_null(F.max("dpd"))
    cases = [
        (max_dpd >= lower_bound, index)
        for index, lower_bound in enumerate(DPD_BUCKETS.values())
    ]
    states_df = (
        filter_not_null(loans_df, "loan_id")
        .groupBy("loan_id", "snapshot_date")
        .agg(case_when(reversed(cases), 0).alias("bucket"))
    )
    return states_df.withColumn("origin", _lag_one_month("bucket"))


def _lag_one_month(column: str) -> Column:
    """Lag `column` by exactly one month per loan, else null. Assumes one row per loan and date."""
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot_date")
    is_consecutive = add_months(lag("snapshot_date").over(loan_window), 1) == col(
        "snapshot_date"
    )
    return when(is_consecutive, lag(column).over(loan_window))


def find_continuity_issues(loans_df: DataFrame) -> DataFrame:
    """Find loans with missing months, conflicting rows, balance breaks or not exactly one customer.

    A balance break occurs when the balance differs from last month's minus this month's payment.
    """
    ledger_df = filter_not_null(loans_df, "loan_id").select(*LEDGER.names)
    distinct_row_count = F.count("*")
    loan_months_df = (
        ledger_df.distinct()
        .groupBy("loan_id", "snapshot_date")
        .agg(
            (distinct_row_count > 1).alias("conflict"),
            when(distinct_row_count == 1, F.max("balance")).alias("balance"),
            F.max("paid_amt").alias("paid"),
        )
        .withColumn(
            "gap", F.abs(_lag_one_month("balance") - col("paid") - col("balance"))
        )
    )
    expected_months = months_between(F.max("snapshot_date"), F.min("snapshot_date")) + 1
    issue_counts = {
        "missing_months": expected_months - F.count("*"),
        "conflict_dates": count_if("conflict"),
        "balance_breaks": count_if(col("gap") > BALANCE_TOLERANCE),
    }
    issues_df = loan_months_df.groupBy("loan_id").agg(
        *(count.cast("int").alias(name) for name, count in issue_counts.items())
    )
    customer_counts_df = ledger_df.groupBy("loan_id").agg(
        count_distinct("customer_id").cast("int").alias("customer_count")
    )
    return issues_df.join(customer_counts_df, "loan_id").filter(
        (greatest(*issue_counts) > 0) | (col("customer_count") != 1)
    )


def summarize_risk_by_month(extended_loans_df: DataFrame) -> DataFrame:
    """Aggregate customers, balance, arrears and mean health score by date and risk level.

    Each date also gets a subtotal row with risk level 'All'.
    """
    grouping_sets = [["snapshot_date", "risk_level"], ["snapshot_date"]]
    totals_df = extended_loans_df.groupingSets(
        grouping_sets, "snapshot_date", "risk_level"
    ).agg(
        F.count("*").alias("row_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("balance").alias("total_balance"),
        _sum_arrears(),
        avg("loan_health_score").alias("mean_health"),
    )
    return totals_df.fillna("All", "risk_level")


def customer_exposure(
    loans_df: DataFrame, dpd: int = DEFAULT_DPD, months: int = 6
) -> DataFrame:
    """Aggregate loans per customer and date, with the maximum DPD over the last `months` months."""
    per_loan_df = (
        filter_not_null(loans_df, "loan_id", "customer_id")
        .groupBy("customer_id", "snapshot_date", "loan_id")
        .agg(
            F.max("balance").alias("balance"),
            F.max("overdue_amt").alias("overdue_amt"),
            zero_if_null(F.max("dpd")).alias("dpd"),
        )
    )
    totals_df = per_loan_df.groupBy("customer_id", "snapshot_date").agg(
        F.count("*").alias("loan_count"),
        count_if(is_delinquent(dpd)).alias("bad_loans"),
        F.sum("balance").alias("total_balance"),
        _sum_arrears(),
        F.max("dpd").alias("worst_dpd"),
    )
    month_index = year("snapshot_date") * 12 + month("snapshot_date")
    rolling_window = (
        Window.partitionBy("customer_id")
        .orderBy(month_index)
        .rangeBetween(1 - months, 0)
    )
    return totals_df.withColumn(
        f"worst_dpd_{months}m", F.max("worst_dpd").over(rolling_window)
    )


def _sum_arrears() -> Column:
    """Sum overdue amounts, clipping each at zero so that overpayments do not offset arrears."""
    return F.sum(greatest("overdue_amt", lit(0.0))).alias("total_arrears")
