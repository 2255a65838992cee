"""Linear regression of each stock's returns on its sector index returns."""

from pyspark.sql import DataFrame

from sectorflow.functions.expressions import named_exprs
from sectorflow.operators.groups import GroupLookup


def fit_sector_betas(
    stock_days: DataFrame, index_returns: DataFrame, min_days: int = 20
) -> DataFrame:
    """Fit alpha, beta and R-squared for each stock in a single aggregation.

    Each daily return is joined to the index of the sector that the stock belonged to on that date.
    """
    return (
        GroupLookup(index_returns, ["trade_date", "sector"])
        .join_to(stock_days.filter("change_pct IS NOT NULL"))
        .withColumnsRenamed({"change_pct": "y", "index_return": "x"})
        .groupBy("stock_id")
        .agg(
            *named_exprs(
                observations="count(1)",
                alpha="regr_intercept(y, x)",
                beta="regr_slope(y, x)",
                r_squared="if(min(y) < max(y), try_divide(pow(covar_pop(y, x), 2), var_pop(x) * var_pop(y)), NULL)",
                has_slope="min(x) < max(x)",
            )
        )
        .filter(f"has_slope AND observations >= {min_days}")
        .drop("has_slope")
    )
