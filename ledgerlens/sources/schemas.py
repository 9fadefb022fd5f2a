"""Declared schemas of the raw input tables.

Reading with a declared schema (instead of trusting whatever a file carries)
pins the column types the reports rely on and makes a drifted export fail
loudly at the scan instead of producing silently different numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, I, L, TS = StringType(), IntegerType(), LongType(), TimestampNTZType()
MONEY = DecimalType(12, 2)

STORE_ORDER_LINES = _schema(
    ("row_id", L), ("order_id", S), ("order_date", S), ("ship_date", S),
    ("ship_mode", S), ("customer_id", S), ("customer_name", S), ("segment", S),
    ("city", S), ("state", S), ("country", S), ("postal_code", S),
    ("market", S), ("region", S), ("product_id", S), ("category", S),
    ("sub_category", S), ("product_name", S), ("sales", MONEY),
    ("quantity", I), ("discount", DecimalType(4, 2)),
    ("profit", DecimalType(14, 4)),
)

SHOP_ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", TS), ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S),
    ("customer_zip_code_prefix", S), ("customer_city", S),
    ("customer_state", S),
)

SHOP_ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
)

SHOP_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", MONEY),
)

# Column names keep the export's spelling ("lenght" is how the export names them).
SHOP_PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S),
    ("product_name_lenght", I), ("product_description_lenght", I),
    ("product_photos_qty", I), ("product_weight_g", I),
    ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
)

STAFF_RECORDS = _schema(
    ("EmployeeNumber", L), ("Age", I), ("Attrition", S), ("BusinessTravel", S),
    ("Department", S), ("DistanceFromHome", I), ("Education", I),
    ("EducationField", S), ("Gender", S), ("JobLevel", I), ("JobRole", S),
    ("JobSatisfaction", I), ("EnvironmentSatisfaction", I),
    ("WorkLifeBalance", I), ("MaritalStatus", S), ("MonthlyIncome", I),
    ("OverTime", S), ("PercentSalaryHike", I), ("PerformanceRating", I),
    ("TotalWorkingYears", I), ("YearsAtCompany", I), ("YearsInCurrentRole", I),
    ("YearsSinceLastPromotion", I),
)

STAFF_EMPLOYMENT = _schema(("EmployeeNumber", L), ("HireDate", DateType()), ("ExitDate", DateType()))

LEAGUE_MATCHES = _schema(
    ("id", L), ("season", I), ("city", S), ("date", S), ("match_type", S),
    ("player_of_match", S), ("venue", S), ("team1", S), ("team2", S),
    ("toss_winner", S), ("toss_decision", S), ("winner", S), ("result", S),
    ("result_margin", S), ("target_runs", I), ("target_overs", DoubleType()),
    ("super_over", S), ("method", S), ("umpire1", S), ("umpire2", S),
)

LEAGUE_DELIVERIES = _schema(
    ("match_id", L), ("inning", I), ("batting_team", S), ("bowling_team", S),
    ("over", I), ("ball", I), ("batter", S), ("bowler", S), ("non_striker", S),
    ("batsman_runs", I), ("extra_runs", I), ("total_runs", I),
    ("extras_type", S), ("is_wicket", I), ("player_dismissed", S),
    ("dismissal_kind", S), ("fielder", S),
)

EVENTS = _schema(("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", DoubleType()), ("props", S))

RAW_TABLES: dict[str, StructType] = {
    "store_order_lines": STORE_ORDER_LINES,
    "shop_orders": SHOP_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_order_items": SHOP_ORDER_ITEMS,
    "shop_payments": SHOP_PAYMENTS,
    "shop_products": SHOP_PRODUCTS,
    "staff_records": STAFF_RECORDS,
    "staff_employment": STAFF_EMPLOYMENT,
    "league_matches": LEAGUE_MATCHES,
    "league_deliveries": LEAGUE_DELIVERIES,
    "events": EVENTS,
}
