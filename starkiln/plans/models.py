"""Models trained on sales history: customer clustering, repeat purchases and sales forecasting."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    when,
    zeroifnull,
)

from starkiln.functions.dates import calendar_months
from starkiln.functions.money import fill_missing, ratio
from starkiln.operators.clustering import fit_centres, nearest_centre, standardize
from starkiln.operators.ordering import add_ntile
from starkiln.plans.star import Star
from starkiln.schemas import MONEY_TOTAL
from starkiln.session import materialize

# Round weights to this many decimals to mask nondeterminism from gradient summation order.
_WEIGHT_DIGITS = 4


def customer_clusters(customer_report: DataFrame, k: int = 4) -> DataFrame:
    """Cluster customers into ``k`` segments by spending, order count and recency.

    Clusters are numbered by ascending spending. The features are heavy-tailed, so they are
    log-transformed and standardized. K-means is initialized from equal-sized spending buckets,
    and its iterations never increase the within-cluster variance.
    """
    columns = ["customer_key", "months_since_last_order", "total_orders", "total_sales"]
    features = {
        f"_{name}": log1p(greatest(name, lit(0)))
        for name in ("total_sales", "total_orders", "months_since_last_order")
    }
    feature_names = list(features)
    customers = customer_report.where(isnotnull("customer_key")).select(*columns)
    bucketed = add_ntile(
        customers.withColumns(features), ["total_sales", "customer_key"], k, "_start"
    )
    scaled = standardize(bucketed, feature_names)
    centres = fit_centres(scaled, feature_names, col("_start"), k)
    return scaled.select(
        *columns, (nearest_centre(feature_names, centres) + 1).alias("cluster_id")
    )


def repeat_purchase_scores(
    star: Star, cutoff: date, horizon_months: int = 12
) -> DataFrame:
    """Return each customer's purchase probability and outcome for the horizon after ``cutoff``.

    A logistic regression is trained on features as of one horizon before the cutoff, with labels
    from the following horizon, and then applied to features as of the cutoff. Sales on or after
    the cutoff never leak into a score, so ``bought_again`` is a holdout label.
    """
    scoring_cutoff = lit(cutoff)
    training_cutoff = add_months(scoring_cutoff, -horizon_months)
    order_date = col("order_date")
    orders = (
        star.where(order_date < add_months(scoring_cutoff, horizon_months))
        .sales("customer_key")
        .where(isnotnull("customer_key"))
        .groupBy("customer_key", "order_number")
        .agg(
            F.min(order_date).alias("placed"),
            F.max(when(order_date < training_cutoff, order_date)).alias("last_then"),
            F.max(when(order_date < scoring_cutoff, order_date)).alias("last_now"),
            F.max(order_date).alias("last_ever"),
        )
    )
    customers = materialize(
        orders.groupBy("customer_key")
        .agg(
            count_if(isnotnull("order_number") & isnotnull("last_now")).alias(
                "total_orders"
            ),
            F.max("last_now").alias("last_order_date"),
            (F.max("last_ever") >= scoring_cutoff).alias("bought_again"),
            _customer_features_as_of(
                "last_then", training_cutoff, horizon_months
            ).alias("_then"),
            _customer_features_as_of("last_now", scoring_cutoff, horizon_months).alias(
                "_now"
            ),
        )
        .where(isnotnull("last_order_date"))
    )
    training_data = customers.where(isnotnull("_then")).select(
        array_to_vector(col("_then")).alias("features"),
        (col("last_order_date") >= training_cutoff).cast("double").alias("label"),
    )
    score = _fit_probability_model(training_data, col("_now"))
    return customers.withColumn("score", score).drop("_then", "_now")


def _customer_features_as_of(
    last_order_column: str, as_of: Column, recent_months: int
) -> Column:
    """Aggregate a customer's orders before ``as_of`` into features, or null if there are none."""
    is_recent = col(last_order_column) >= add_months(as_of, -recent_months)
    recency_days = datediff(as_of, F.max(last_order_column))
    tenure_days = datediff(as_of, F.min("placed"))
    counts = [recency_days, tenure_days, count(last_order_column), count_if(is_recent)]
    return when(isnotnull(recency_days), array(recency_days / 365, *map(log1p, counts)))


def _fit_probability_model(training_data: DataFrame, features: Column) -> Column:
    """Fit a logistic regression and return its predicted probability for ``features``.

    Falls back to the smoothed base rate if the training data has fewer than two classes.
    """
    total, positives = training_data.agg(count("*"), count_if(col("label") > 0)).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=0.001).fit(training_data)
    logit = lit(round(model.intercept, _WEIGHT_DIGITS))
    for index, weight in enumerate(model.coefficients.toArray().tolist()):
        logit += features[index] * round(weight, _WEIGHT_DIGITS)
    return 1 / (1 + exp(-logit))


def category_sales_forecast(star: Star, as_of: date, years: int = 5) -> DataFrame:
    """Forecast twelve months of sales per category, starting with the month of ``as_of``.

    Fits a linear trend and a seasonal level per calendar month by least squares over the preceding
    ``years``. Months without sales count as 0, which balances the design and gives a closed-form
    solution: each level is its month's mean, and the slope comes from sales weighted by centred
    year.
    """
    if years < 2:
        raise ValueError("a trend needs at least two years")
    start = lit(as_of.replace(day=1))
    order_date = col("order_date")
    history = star.where(
        (order_date >= add_months(start, -12 * years)) & (order_date < start)
    )
    monthly_sales = history.totals(
        "category", "order_month", sales="sales_amount"
    ).withColumn("step", calendar_months(start, "order_month") + 12 * years)
    seasonal_aggs = [expr(f"""struct(
                {month_offset} AS ahead,
                sum(sales) FILTER (WHERE step % 12 = {month_offset}) AS season_sales,
                max(sales) FILTER (WHERE step = {12 * (years - 1) + month_offset}) AS latest
            )""") for month_offset in range(12)]
    fitted = monthly_sales.groupBy("category").agg(
        expr(f"sum(sales * int(2 * (step div 12) - {years - 1})) AS moment"),
        array(*seasonal_aggs).alias("seasons"),
    )
    seasonal_level = ratio(zeroifnull("season_sales"), lit(years))
    slope_per_year = ratio(zeroifnull("moment"), lit(2 * years * (years**2 - 1)))
    return fitted.select("category", "moment", inline("seasons")).select(
        "category",
        add_months(start, "ahead").alias("forecast_month"),
        (seasonal_level + slope_per_year * ((years + 1) / 2)).alias("forecast_sales"),
        fill_missing("latest", kind=MONEY_TOTAL).alias("last_year_sales"),
    )
