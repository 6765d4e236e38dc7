"""Labels and display formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.functions.columns import ColumnOrName, as_column

# Churn threshold: more than this many days without a purchase is high risk.
CHURN_DAYS = 90
HIGH_RISK = "High"
LOW_RISK = "Low"


def is_lapsed(
    recency_days: ColumnOrName = "recency_days", days: int = CHURN_DAYS
) -> Column:
    """Check whether the last purchase was more than ``days`` days ago; false for null recency."""
    return F.coalesce(as_column(recency_days) > days, F.lit(False))


def risk_label(at_risk: Column) -> Column:
    """Return 'High' where the condition is true, otherwise 'Low'."""
    return F.when(at_risk, HIGH_RISK).otherwise(LOW_RISK)


def cluster_label(cluster_no: ColumnOrName = "cluster_no") -> Column:
    """Cast the cluster number to a string, replacing null with 'unassigned'."""
    return F.coalesce(as_column(cluster_no).cast("string"), F.lit("unassigned"))


def normalize_country(country: ColumnOrName = "country") -> Column:
    """Trim and lowercase the country, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(country)), F.lit(""))


def fill_unknown(column: ColumnOrName) -> Column:
    """Replace nulls with 'unknown'."""
    return F.coalesce(column, F.lit("unknown"))


def format_currency(amount: ColumnOrName) -> Column:
    """Format an amount as currency, e.g. $1,234.50."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def round_metric(value: ColumnOrName, scale: int = 2) -> Column:
    """Round a metric for display using half-even rounding."""
    return F.bround(value, scale)
