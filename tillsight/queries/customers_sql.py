"""The customer queries in DuckDB SQL. Clustering has no SQL version and is tested by brute force."""

from tillsight.queries.rules_sql import (
    capped,
    describe,
    number,
    present,
    parse_strict_timestamp,
)


def _build_purchases_query(table: str) -> str:
    return f"""
    SELECT *, {parse_strict_timestamp("invoice_date", "%Y-%m-%d %H:%M:%S")} AS purchased_at,
        {present("(quantity * unit_price)")} AS total_amount
    FROM {table} WHERE customer_id IS NOT NULL AND total_amount > 0"""


def _build_rfm_query(table: str) -> str:
    return f"""
    SELECT customer_id,
        (epoch_us(max(max(purchased_at)) OVER ()) - epoch_us(max(purchased_at))) // 86400000000 + 1
            AS recency,
        count(purchased_at) AS frequency, sum(total_amount) AS monetary,
        monetary / nullif(frequency, 0) AS average_purchase_value
    FROM ({_build_purchases_query(table)}) GROUP BY customer_id"""


def _z_score(feature: str) -> str:
    centred_expr = f"({feature} - avg({feature}) OVER ())"
    return f"coalesce({centred_expr} / nullif(stddev_pop({feature}) OVER (), 0), 0) AS {feature}_z"


_DISTINCT_LINES = f"(SELECT DISTINCT * REPLACE ({present('unit_price')} AS unit_price) FROM invoice_lines)"

VALID_PURCHASES = f"""
SELECT invoice_no, stock_code, customer_id, purchased_at, total_amount
FROM ({_build_purchases_query("invoice_lines")})
"""

CUSTOMER_RFM = _build_rfm_query("invoice_lines")

CUSTOMER_RFM_UNDATED = f"""
SELECT client_code, 0::BIGINT AS recency, count(*) AS frequency, sum(amount) AS monetary,
    avg(amount) AS average_purchase_value
FROM (SELECT client_code, {number("total_paid")} AS amount FROM till_receipts)
WHERE client_code IS NOT NULL AND amount > 0 GROUP BY client_code
"""

CUSTOMER_TOTALS = f"""
SELECT customer_id, max(purchased_at) AS last_purchase_at, count(purchased_at) AS frequency,
    sum(total_amount) AS monetary, max(batch_no) AS last_batch_no
FROM ({_build_purchases_query("invoice_lines")}) GROUP BY customer_id
"""

CAPPED_RFM = f"""
SELECT customer_id, {capped("recency::DOUBLE")} AS recency,
    {capped("frequency::DOUBLE")} AS frequency, {capped("monetary")} AS monetary
FROM (SELECT * FROM ({_build_rfm_query(_DISTINCT_LINES)}) WHERE frequency > 0)
"""

RFM_SUMMARY = f"""
WITH buyers AS ({CUSTOMER_RFM})
{describe("buyers", ("recency", "frequency", "monetary", "average_purchase_value"), "feature")}
"""

STANDARDIZED_RFM = f"""
SELECT customer_id, {_z_score("recency")}, {_z_score("frequency")}, {_z_score("monetary")}
FROM ({CUSTOMER_RFM}) WHERE frequency > 0
"""

MARKETING_ACTIONS = f"""
SELECT customer_id, recency, frequency, monetary,
    CASE WHEN NOT high_r AND high_f AND high_m THEN 'reward'
        WHEN high_r AND NOT high_f THEN 'win_back'
        WHEN NOT high_m AND high_f THEN 'upsell'
        WHEN NOT high_r AND NOT high_f THEN 'onboard'
        ELSE 'none' END AS action
FROM (
    SELECT *, recency > median(recency) OVER () AS high_r,
        frequency > median(frequency) OVER () AS high_f,
        round(monetary, 2) > median(round(monetary, 2)) OVER () AS high_m
    FROM ({CUSTOMER_RFM}) WHERE frequency > 0)
"""
