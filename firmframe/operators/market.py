"""Companies as numbers: typed revenue and head count, sectors, totals, leaders and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    left,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    shiftleft,
    struct,
    when,
)

from firmframe.functions.cleaning import (
    padded_activity_code,
    parse_employees,
    parse_revenue,
)
from firmframe.functions.text import is_full_match
from firmframe.operators.companies import get_latest_records
from firmframe.operators.ordered import GroupOrder
from firmframe.operators.sizing import broadcast_if_fits
from firmframe.sources.workspace import materialize

TYPED_COLUMNS = (
    "pib",
    "naziv",
    "grad",
    "kd",
    "sector",
    "revenue",
    "employees",
    "unreadable",
)

# Maps each raw text column to the numeric column parsed from it.
_NUMERIC_COLUMN_NAMES = {"prihod": "revenue", "broj_zaposlenih": "employees"}


def with_numeric_columns(companies: DataFrame) -> DataFrame:
    """Add ``revenue`` and ``employees``, and set ``unreadable`` if a non-null value fails to parse."""
    typed_companies = companies.withColumns(
        {
            "revenue": parse_revenue(companies.prihod),
            "employees": parse_employees(companies.broj_zaposlenih),
        }
    )
    parse_failures = (
        isnotnull(raw) & isnull(parsed) for raw, parsed in _NUMERIC_COLUMN_NAMES.items()
    )
    return typed_companies.withColumn("unreadable", greatest(*parse_failures))


def with_activity_details(companies: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``listed_kd``, ``sector`` and ``title`` from the code list, tolerating a missing leading zero."""
    code_lookup = broadcast_if_fits(
        codes.select(codes.kd.alias("listed_kd"), "sector", "title")
    )
    return companies.join(
        code_lookup, padded_activity_code(companies.kd) == code_lookup.listed_kd, "left"
    )


def build_typed_companies(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each company's latest record with numeric columns and sector, even if values are invalid."""
    latest = get_latest_records(records, "naziv", "grad", "kd", *_NUMERIC_COLUMN_NAMES)
    return with_activity_details(with_numeric_columns(latest), codes).select(
        *TYPED_COLUMNS, *_NUMERIC_COLUMN_NAMES
    )


def get_unparseable_values(typed_companies: DataFrame) -> DataFrame:
    """Return the raw text of every numeric value that failed to parse."""
    unparsed_cols = (
        when(isnull(parsed), col(raw)).alias(raw)
        for raw, parsed in _NUMERIC_COLUMN_NAMES.items()
    )
    return (
        typed_companies.filter("unreadable")
        .select("pib", *unparsed_cols)
        .unpivot("pib", None, "field", "text")
        .dropna()
    )


def check_activity_codes(companies: DataFrame, codes: DataFrame) -> DataFrame:
    """Validate each company's activity code, flagging years and tax ID prefixes mistaken for codes."""
    kd, listed_kd = col("kd"), col("listed_kd")
    verdict = (
        when(kd.isNull(), "missing")
        .when(padded_activity_code(kd) == left("pib", lit(4)), "tax_id_prefix")
        .when(col("as_written"), "listed")
        .when(listed_kd.isNotNull(), "lost_zero")
        .when(is_full_match(kd, "(?:19|20)[0-9]{2}"), "year")
        .otherwise("unknown")
    )
    is_valid = col("verdict").isin("listed", "lost_zero")
    detail_cols = (
        when(is_valid, col(name)).alias(name) for name in ("listed_kd", "title")
    )
    exact_codes = broadcast_if_fits(codes.select("kd", lit(True).alias("as_written")))
    joined = with_activity_details(companies.join(exact_codes, "kd", "left"), codes)
    return joined.withColumn("verdict", verdict).select(
        "pib", "kd", "verdict", *detail_cols
    )


def city_sector_totals(typed_companies: DataFrame) -> DataFrame:
    """Aggregate company counts, revenue and employees by city and sector, by each alone, and overall.

    An unknown city or sector is shown as '', and a rolled-up dimension as '*'.
    """
    base_totals = (
        typed_companies.fillna("", ["grad", "sector"])
        .groupBy("grad", "sector")
        .agg(
            count("*").alias("n_companies"),
            count("revenue").alias("n_with_revenue"),
            F.sum(typed_companies.revenue.cast("decimal(38,2)")).alias("total_revenue"),
            F.sum("employees").alias("total_employees"),
        )
    )
    measures = base_totals.columns[2:]
    level = lit(["city_sector", "city", "sector", "all"])[grouping_id().cast("int")]
    return (
        base_totals.cube("grad", "sector")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
        .fillna("*", ["grad", "sector"])
        .select("level", "grad", "sector", *measures)
    )


def top_companies(typed_companies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` companies by revenue in each city and sector, with their market share."""
    market_cols = ["grad", "sector"]
    with_revenue = typed_companies.filter(typed_companies.revenue > 0).dropna(
        subset=market_cols
    )
    with_revenue = materialize(
        with_revenue.select(*market_cols, "pib", "naziv", "revenue")
    )
    # Spark pushes the row_number limit below the shuffle, so no task receives an entire market.
    rank = row_number().over(
        Window.partitionBy(*market_cols).orderBy(desc("revenue"), "pib")
    )
    top_companies = with_revenue.withColumn("place", rank).filter(col("place") <= top_n)
    totals = with_revenue.groupBy(*market_cols).agg(F.sum("revenue").alias("total"))
    share = col("revenue").cast("double") / col("total").cast("double")
    return top_companies.join(totals, market_cols).select(
        *market_cols, "place", "pib", "naziv", "revenue", share.alias("share")
    )


def compute_median_bounds(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute each group's ``lower`` and ``upper`` median. Unlike ``median``, no task holds a whole group."""
    value_order = GroupOrder(group_col, [value_col])
    counts = value_order.slice(
        df.groupBy(group_col, value_col).agg(count("*").alias("n"))
    )
    midpoints = materialize(df.groupBy(group_col).agg((count("*") / 2).alias("half")))
    # The midpoint falls within one value's cumulative count range, or on the boundary between two.
    return (
        value_order.with_running_totals(counts, up_to=col("n"))
        .join(broadcast_if_fits(midpoints), group_col)
        .filter(col("half").between(col("up_to") - col("n"), col("up_to")))
        .groupBy(group_col)
        .agg(F.min(value_col).alias("lower"), F.max(value_col).alias("upper"))
    )


def revenue_outliers(typed_companies: DataFrame, factor: int = 20) -> DataFrame:
    """Find companies whose revenue per employee is over ``factor`` times above or below the sector median.

    Rates are sorted and compared as exact fractions, so a company exactly at the threshold is not flagged.
    """
    rates = materialize(
        typed_companies.filter(
            typed_companies.sector.isNotNull()
            & (typed_companies.revenue > 0)
            & (typed_companies.employees > 0)
        )
        .select("pib", "sector", "revenue", "employees")
        .withColumn(
            "rate",
            _build_sortable_fraction(
                (typed_companies.revenue * 100).cast("long"), typed_companies.employees
            ),
        )
    )
    median_bounds = materialize(compute_median_bounds(rates, "sector", "rate"))
    rate, lower, upper = map(col, ("rate", "lower", "upper"))
    # Cross-multiply to compare the rate and the median over a common denominator.
    scaled_rate = 2 * rate.cents * lower.heads * upper.heads
    scaled_median = rate.heads * (lower.cents * upper.heads + upper.cents * lower.heads)
    direction = when(scaled_rate > scaled_median * factor, "high").when(
        scaled_rate * factor < scaled_median, "low"
    )
    output_cols = {
        "per_employee": _fraction_to_euros(rate),
        "sector_median": (_fraction_to_euros(lower) + _fraction_to_euros(upper)) / 2,
        "direction": direction,
    }
    classified = rates.join(broadcast_if_fits(median_bounds), "sector").withColumns(
        output_cols
    )
    return classified.select(
        "pib", "sector", "revenue", "employees", *output_cols
    ).dropna(subset="direction")


def _build_sortable_fraction(cents: Column, employees: Column) -> Column:
    """Build a struct that sorts by cents per employee; 62 fractional bits distinguish any two such ratios."""
    digits, remainder = [], cents
    for position in range(3):
        digits.append(
            call_function("div", remainder, employees).alias(f"digits_{position}")
        )
        remainder = shiftleft(remainder % employees, 31)
    return struct(
        *digits, cents.cast("decimal(18,0)").alias("cents"), employees.alias("heads")
    )


def _fraction_to_euros(fraction: Column) -> Column:
    return (fraction.cents / 100).cast("double") / fraction.heads


def compute_revenue_quantiles(
    typed_companies: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Return actual revenues per sector whose rank is within ``1 / accuracy`` of each percentile."""
    revenues = materialize(typed_companies.select("sector", "revenue").dropna())
    revenues = revenues.withColumn("as_double", revenues.revenue.cast("double"))
    quantiles = percentile_approx(
        "as_double", [percentile / 100 for percentile in percentiles], accuracy
    )
    sector_quantiles = revenues.groupBy("sector").agg(
        count("*").alias("n_companies"),
        map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
    )
    exploded = sector_quantiles.select(
        "sector", "n_companies", explode("quantiles").alias("percent", "as_double")
    )
    # The sketch uses doubles, which lose cent precision on very large revenues, so join back to the original.
    return (
        revenues.join(broadcast_if_fits(materialize(exploded)), ["sector", "as_double"])
        .groupBy("sector", "percent", "n_companies")
        .agg(F.min("revenue").alias("revenue"))
    )
