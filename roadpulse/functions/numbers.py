"""Null and NaN checks, exact fraction comparisons and p-values."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import isnan, java_method, lit, when

MIN_P_VALUE = 1e-300

# Commons Math ships with Spark, so p-values need no Python on the executors.
_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def is_present(value: Column) -> Column:
    return value.isNotNull() & ~isnan(value)


def meets_min_fraction(count: Column, total: Column, min_fraction: float) -> Column:
    """Check ``count >= total * min_fraction`` in integers to avoid rounding at the threshold."""
    threshold = Fraction(str(min_fraction))
    decimal_type = "decimal(38,0)"
    return (
        count.cast(decimal_type) * threshold.denominator
        >= total.cast(decimal_type) * threshold.numerator
    )


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic."""
    return _tail_probability("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def correlation_p_value(rho: Column, dof: Column) -> Column:
    """Return a correlation's two-sided t-test p-value, using a form that is finite at ``rho = 1``."""
    return _tail_probability(
        "Beta", "regularizedBeta", (1 - rho) * (1 + rho), dof / 2, lit(0.5)
    )


def _tail_probability(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = java_method(
        lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method_name), *double_args
    )
    p_value = result.cast("double")
    all_args_present = is_present(sum(double_args, lit(0.0)))
    return when(
        all_args_present,
        when(p_value < MIN_P_VALUE, 0.0).when(~isnan(p_value), p_value),
    )
