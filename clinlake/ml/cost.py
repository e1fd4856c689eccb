"""Predict the cost of a visit from its clinical facts using learned item prices.

A visit's cost is the total billed to the patient that day, so the model is additive per patient-day: each visit,
inpatient night, procedure and vaccination has a base price, and each class or code adds a surcharge. The prices are
the coefficients of a linear regression. Claim amounts are never used as features.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    from_json,
    greatest,
    inline,
    lit,
    percentile_approx,
    sort_array,
    struct,
    to_date,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from clinlake.functions.documents import build_struct
from clinlake.models.declarations import reads
from clinlake.operators.columns import project
from clinlake.operators.joins import lookup_join, union_all
from clinlake.operators.ordered import with_row_number
from clinlake.sources.literals import typed_literal, create_literal_df
from clinlake.sources.scratch import materialize
from clinlake.sources.tables import Table

log = logging.getLogger(__name__)

# Item name for the regression intercept, charged once per patient-day.
DAY_FEE = "day"
# Visits below this cost are treated as unbilled.
MIN_COST = 0.005

_PATIENT_DAY_KEY = ["patient_id", "day"]
_PRICE_SCHEMA = "item string, price double"

# Nights count roughly linearly up to this value and are dampened beyond it, where a mistyped date is more likely.
_LONG_STAY_DAYS = 30


def _with_day(encounters: DataFrame) -> DataFrame:
    return encounters.withColumn("day", to_date("encounter_start_datetime")).dropna(
        subset=_PATIENT_DAY_KEY
    )


def get_billed_visits(fct_encounters: DataFrame, test_from: date) -> DataFrame:
    """Return billed visits with `actual_cost` and `split` (`test` on or after `test_from`, otherwise `train`)."""
    return project(
        _with_day(fct_encounters).filter(col("total_claim_cost") >= MIN_COST),
        encounter_id="encounter_id",
        patient_id="patient_id",
        day="day",
        split=when(col("day") >= test_from, "test").otherwise("train"),
        actual_cost="total_claim_cost",
    )


def count_daily_items(
    fct_encounters: DataFrame, stg_procedures: DataFrame, stg_immunizations: DataFrame
) -> DataFrame:
    """Return the `quantity` of each `item`, such as `visit` or `procedure:<code>`, per patient-day."""

    def build_item(
        item_type: str, code_col: str | None = None, quantity: Column | None = None
    ) -> Column:
        name = (
            lit(item_type)
            if code_col is None
            else concat(lit(f"{item_type}:"), code_col)
        )
        return struct(
            name.alias("item"),
            (lit(1) if quantity is None else quantity).cast("double").alias("quantity"),
        )

    visits = _with_day(fct_encounters)
    days = col("encounter_duration_days")
    nights = when(
        (col("encounter_class") == "inpatient") & (days > 0),
        _LONG_STAY_DAYS * asinh(days / _LONG_STAY_DAYS),
    )
    visit_items = array(
        build_item("visit"),
        build_item("class", "encounter_class"),
        build_item("visit", "code"),
        build_item("night", None, nights),
    )
    item_dfs = [visits.select(*_PATIENT_DAY_KEY, inline(visit_items))]
    for item_type, source_df in (
        ("procedure", stg_procedures),
        ("vaccine", stg_immunizations),
    ):
        encounter_codes = project(source_df, encounter_id="encounter", code="code")
        daily_codes = lookup_join(
            encounter_codes,
            visits.select("encounter_id", *_PATIENT_DAY_KEY),
            "encounter_id",
            "inner",
        )
        item_dfs.append(
            daily_codes.select(
                *_PATIENT_DAY_KEY,
                inline(array(build_item(item_type), build_item(item_type, "code"))),
            )
        )
    return (
        union_all(item_dfs)
        .dropna()
        .groupBy(*_PATIENT_DAY_KEY, "item")
        .agg(F.sum("quantity").alias("quantity"))
    )


def _to_sparse_vector(size: int, entries: Column) -> Column:
    """Convert sorted (`index`, `quantity`) entries to a sparse vector via JSON, as SQL has no vector constructor."""
    vector_struct = build_struct(
        {
            "type": lit(0),
            "size": lit(size),
            "indices": entries["index"],
            "values": entries["quantity"],
        }
    )
    return from_json(
        to_json(build_struct({"vector": vector_struct})),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def fit_prices(visits: DataFrame, items: DataFrame) -> DataFrame:
    """Fit a `price` for each billed `item` and `DAY_FEE`, from `get_billed_visits` and `count_daily_items` rows."""
    spark = visits.sparkSession
    daily_costs = visits.groupBy(*_PATIENT_DAY_KEY).agg(
        F.max("actual_cost").alias("label")
    )
    billed_items = materialize(items.join(daily_costs, _PATIENT_DAY_KEY), "billed")
    numbered_items = with_row_number(
        billed_items.select("item").distinct(), [], ["item"], "number"
    )
    item_index = materialize(
        project(numbered_items, item="item", index=(col("number") - 1).cast("int")),
        "priced-items",
    )
    if not (num_features := item_index.count()):
        return create_literal_df(spark, [], _PRICE_SCHEMA)
    daily_features = (
        lookup_join(billed_items, item_index, "item")
        .groupBy(*_PATIENT_DAY_KEY, "label")
        .agg(
            sort_array(collect_list(struct("index", "quantity"))).alias("basket"),
            F.sum(when(col("item") == "night", col("quantity")).otherwise(0)).alias(
                "nights"
            ),
        )
    )
    # Downweight high-cost days, which have the largest errors, and long stays so they don't dominate the fit.
    geometric_mean = daily_costs.agg(exp(avg(F.log("label")))).first()[0]
    weight = (geometric_mean / (col("label") + geometric_mean)) ** 2 / (
        1 + (col("nights") / _LONG_STAY_DAYS) ** 4
    )
    train_df = project(
        daily_features,
        features=_to_sparse_vector(num_features, col("basket")),
        label="label",
        weight=weight,
    )
    model = LinearRegression(
        regParam=1.0, weightCol="weight", maxIter=500, tol=1e-10
    ).fit(train_df)
    prices = typed_literal(
        model.coefficients.toArray().round(2).tolist(), "array<double>"
    )
    day_fee = create_literal_df(
        spark, [{"item": DAY_FEE, "price": round(model.intercept, 2)}], _PRICE_SCHEMA
    )
    return project(item_index, item="item", price=prices[col("index")]).unionByName(
        day_fee
    )


def predict(visits: DataFrame, items: DataFrame, prices: DataFrame) -> DataFrame:
    """Add a non-null, non-negative `predicted_cost` to rows with `patient_id` and `day`. Unseen items cost 0."""
    daily_totals = (
        lookup_join(items, prices, "item")
        .groupBy(*_PATIENT_DAY_KEY)
        .agg(F.sum(col("quantity") * col("price")).alias("bill"))
    )
    day_fee = (
        prices.filter(col("item") == DAY_FEE)
        .agg(coalesce(F.max("price"), lit(0.0)))
        .scalar()
    )
    predicted_cost = greatest(
        F.round(coalesce("bill", lit(0.0)) + day_fee, 2), lit(0.0)
    )
    return (
        lookup_join(visits, daily_totals, _PATIENT_DAY_KEY)
        .withColumn("predicted_cost", predicted_cost)
        .drop("bill")
    )


@reads(stg_procedures="encounter code", stg_immunizations="encounter code")
def train_and_score(
    fct_encounters: DataFrame,
    stg_procedures: DataFrame,
    stg_immunizations: DataFrame,
    *,
    store: Table,
    test_from: date,
) -> DataFrame:
    """Train on billed visits before `test_from`, save the prices, score both splits, and log the test error."""
    visits = materialize(get_billed_visits(fct_encounters, test_from), "visits")
    items = materialize(
        count_daily_items(fct_encounters, stg_procedures, stg_immunizations), "items"
    )
    train_df = visits.filter(col("split") == "train")
    prices = store.replace(fit_prices(train_df, items))

    predictions = predict(visits, items, prices).select(
        "encounter_id", "split", "actual_cost", "predicted_cost"
    )
    baseline = train_df.agg(percentile_approx("actual_cost", 0.5)).first()[0] or 0.0
    abs_errors = (
        F.abs(col("actual_cost") - prediction)
        for prediction in (col("predicted_cost"), baseline)
    )
    median_errors = (
        predictions.filter(col("split") == "test")
        .agg(*(percentile_approx(error, 0.5) for error in abs_errors))
        .first()
    )
    log.info(
        "median absolute error on test visits: %s, against %s for the baseline",
        *median_errors,
    )
    return predictions


def score(
    fct_encounters: DataFrame,
    stg_procedures: DataFrame,
    stg_immunizations: DataFrame,
    *,
    store: Table,
) -> DataFrame:
    """Use the saved prices to predict the cost of every visit with a patient and start time, billed or not."""
    items = count_daily_items(fct_encounters, stg_procedures, stg_immunizations)
    return predict(_with_day(fct_encounters), items, store.read()).select(
        "encounter_id", "predicted_cost"
    )
