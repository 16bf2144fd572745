"""Delinquency metrics, default labels and repayment features derived from the loan ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    date_sub,
    datediff,
    floor,
    least,
    lit,
    make_date,
    months_between,
    try_divide,
    try_subtract,
    when,
)

from creditmart.functions.common import (
    sum_columns,
    case_when,
    flag,
    safe_divide,
    zero_if_null,
)
from creditmart.operators.cleaning import fill_defaults
from creditmart.operators.filters import filter_mob

# Standard loan default definition: a days past due (DPD) threshold at a month on book (MOB).
DEFAULT_DPD = 30
DEFAULT_MOB = 6

DAYS_PER_INSTALLMENT = 30

# Loan health is the maximum score minus penalties for any arrears, DPD above a threshold and a
# paid-to-due ratio below a threshold. Each risk level is listed with its minimum score.
MAX_HEALTH_SCORE = 10
ARREARS_PENALTY = 3
DPD_PENALTIES = ((30, 4), (15, 2), (0, 1))
UNDERPAYMENT_PENALTIES = ((0.5, 3), (0.8, 1))
RISK_LEVELS = ((8, "Low"), (5, "Medium"))
WORST_RISK_LEVEL = "High"

INT32_MAX = 2**31 - 1

# The Gregorian calendar repeats every 400 years, so day counts can extend back before year 1.
CYCLE_MONTHS, CYCLE_DAYS = 4800, 146_097


def is_delinquent(dpd: int = DEFAULT_DPD) -> Column:
    """Return whether a row is at least `dpd` days past due. A null DPD is not delinquent."""
    return coalesce(col("dpd") >= dpd, lit(False))


def format_label_name(dpd: int, mob: int) -> str:
    """Return the name of a label definition, such as '30dpd_6mob'."""
    return f"{dpd}dpd_{mob}mob"


def add_loan_delinquency(ledger: DataFrame, fill: bool = True) -> DataFrame:
    """Add months on book, missed installments, the first missed date and days past due.

    DPD uses calendar days, so one installment missed in February is only 28 or 29 days late.
    Arrears with no amount due cannot be dated and yield a null `dpd`. With `fill`, numeric nulls
    are filled with 0.

    Installment counts that overflow int32 and dates before year 1 cannot be stored and become null.
    DPD is capped at `INT32_MAX` instead, so that the loan is still labelled as a default.
    """
    missed_count = ceil(try_divide("overdue_amt", "due_amt"))
    if fill:
        ledger = fill_defaults(ledger)
        missed_count = zero_if_null(missed_count)
    months_overdue = col("installments_missed")
    date_in_cycle = add_months(
        "snapshot_date", -(months_overdue % CYCLE_MONTHS).cast("int")
    )
    full_cycles = floor(months_overdue / CYCLE_MONTHS).cast("double")
    total_days = full_cycles * CYCLE_DAYS + datediff("snapshot_date", date_in_cycle)
    days_overdue = col("_days_back")
    is_valid_date = days_overdue <= datediff("snapshot_date", make_date(*[lit(1)] * 3))
    return (
        ledger.withColumns(
            {"mob": col("installment_num"), "installments_missed": missed_count}
        )
        .withColumn(
            "_days_back", when(months_overdue > 0, least(total_days, lit(INT32_MAX)))
        )
        .withColumns(
            {
                "installments_missed": months_overdue.try_cast("int"),
                "first_missed_date": when(
                    is_valid_date, date_sub("snapshot_date", days_overdue.cast("int"))
                ),
                "dpd": _zero_unless_overdue(days_overdue.cast("int")),
            }
        )
        .drop("_days_back")
    )


def add_loan_schedule_age(ledger: DataFrame) -> DataFrame:
    """Add loan age and days past due based on the repayment schedule, not the overdue amount."""
    scheduled_days = DAYS_PER_INSTALLMENT * (col("installment_num").cast("long") - 1)
    days_overdue = datediff("snapshot_date", "loan_start_date") - scheduled_days
    with_age = ledger.withColumn(
        "months_diff", months_between("snapshot_date", "loan_start_date")
    )
    return with_age.withColumns(
        {
            "mob": ceil("months_diff").cast("int"),
            "dpd": _zero_unless_overdue(days_overdue.try_cast("int")),
        }
    )


def _zero_unless_overdue(days: Column) -> Column:
    return when(col("overdue_amt") > 0, days).otherwise(0)


def build_default_labels(
    loans: DataFrame,
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Label each row at month `mob` on book: 1 if it is at least `dpd` days past due, else 0."""
    return filter_mob(loans, mob).select(
        "loan_id",
        "customer_id",
        flag(is_delinquent(dpd)).alias("label"),
        lit(format_label_name(dpd, mob)).alias("label_def"),
        "snapshot_date",
        *keep,
    )


def add_loan_progress(loans: DataFrame) -> DataFrame:
    """Add repayment progress features by installment count and by amount."""
    tenure = col("tenure")
    installment_num = col("installment_num")
    principal = col("loan_amt")
    return loans.withColumns(
        {
            "remaining_installments": try_subtract(tenure, installment_num),
            "monthly_installment": try_divide(principal, tenure),
            "installment_completion_pct": safe_divide(100.0 * installment_num, tenure),
            "payment_completion_pct": safe_divide(
                100.0 * (principal - col("balance")), principal
            ),
        }
    )


def add_loan_payment_discipline(loans: DataFrame) -> DataFrame:
    """Add arrears flags and the paid-to-due ratio, which defaults to 1 when no amount is due."""
    return loans.withColumns(
        {
            "has_missed_payment": flag(col("dpd") > 0),
            "has_overdue_amt": flag(col("overdue_amt") > 0),
            "paid_to_due_ratio": safe_divide(
                col("paid_amt"), col("due_amt"), otherwise=1.0
            ),
        }
    )


def add_loan_burden(loans: DataFrame) -> DataFrame:
    """Add the monthly installment as a percentage of `loan_amt`. Requires `add_loan_progress`."""
    debt_burden_pct = safe_divide(100.0 * col("monthly_installment"), col("loan_amt"))
    return loans.withColumn("debt_burden_pct", debt_burden_pct)


def add_loan_health(loans: DataFrame) -> DataFrame:
    """Add a health score (0-10) and its risk level. Requires `add_loan_payment_discipline`."""
    dpd = col("dpd")
    paid_ratio = col("paid_to_due_ratio")
    score = col("loan_health_score")
    penalties = [
        ARREARS_PENALTY * col("has_overdue_amt"),
        case_when([(dpd > cutoff, points) for cutoff, points in DPD_PENALTIES], 0),
        case_when(
            [
                (paid_ratio < cutoff, points)
                for cutoff, points in UNDERPAYMENT_PENALTIES
            ],
            0,
        ),
    ]
    level = case_when(
        [(score >= cutoff, name) for cutoff, name in RISK_LEVELS], WORST_RISK_LEVEL
    )
    with_score = loans.withColumn(
        "loan_health_score", MAX_HEALTH_SCORE - sum_columns(penalties)
    )
    return with_score.withColumn("risk_level", level)
