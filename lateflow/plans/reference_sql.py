"""Reference SQL for DuckDB, stating independently what each report returns.

Tests run these over the same staged tables (registered as views under their names) and compare
the multisets of rows with the Spark plans. Each constant is named for the report it checks.
Shared pieces are common table expressions composed below.
"""

from __future__ import annotations


def _ratio(p: str, q: str, digits: int) -> str:
    """p / q rounded half away from zero, in exact integer arithmetic (NULL when q is 0)."""
    scale = 10**digits
    hp, hq = f"CAST(({p}) AS HUGEINT)", f"CAST(({q}) AS HUGEINT)"
    return (
        f"(CASE WHEN ({q}) IS NULL OR ({q}) = 0 OR ({p}) IS NULL THEN NULL ELSE "
        f"CAST(sign({hp}) * ((2 * abs({hp}) * {scale} + {hq}) // (2 * {hq})) AS DOUBLE) / {scale}.0 END)"
    )


def _zero(x: str) -> str:
    return f"(CASE WHEN ({x}) IS NULL OR isnan(CAST(({x}) AS DOUBLE)) THEN 0.0 ELSE CAST(({x}) AS DOUBLE) END)"


_CLEAN_ORDERS = """
clean_orders AS (
  SELECT order_id, any_value(customer_id) AS customer_id, any_value(order_date) AS order_date,
         any_value(placed_at) AS placed_at
  FROM (SELECT DISTINCT * FROM stg_orders) GROUP BY order_id HAVING count(*) = 1
)"""

_CURRENT = """
cur AS (
  SELECT order_id, promised_time, actual_time, delivery_status, reasons_if_delayed, distance_km,
         delivery_time_minutes, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, promised_time ORDER BY ingested_at DESC) AS rn
        FROM stg_deliveries)
  WHERE rn = 1
)"""

_FACT = (
    _CLEAN_ORDERS
    + ","
    + _CURRENT
    + """,
fact_us AS (
  SELECT o.order_id, o.customer_id,
         printf('store_%03d', (('0x' || substr(md5(o.order_id), 1, 8))::BIGINT % 50) + 1) AS store_id,
         printf('partner_%03d', (('0x' || substr(md5(o.order_id), 1, 8))::BIGINT % 200) + 1) AS delivery_partner_id,
         o.order_date, d.promised_time, d.actual_time, d.delivery_status, d.reasons_if_delayed,
         d.distance_km, d.delivery_time_minutes,
         (epoch_us(d.actual_time) - epoch_us(d.promised_time)) / 60000000.0::DOUBLE AS delay_minutes,
         CAST(d.actual_time > d.promised_time AS INTEGER) AS is_late,
         epoch_us(d.actual_time) - epoch_us(d.promised_time) AS delay_us
  FROM clean_orders o JOIN cur d ON o.order_id = d.order_id
),
fact AS (SELECT * EXCLUDE (delay_us) FROM fact_us)"""
)

_DAILY = (
    _FACT
    + f""",
daily AS (
  SELECT order_date, count(*)::BIGINT AS deliveries, sum(is_late)::BIGINT AS late_deliveries,
         {_ratio("count(is_late) - sum(is_late)", "count(is_late)", 4)} AS on_time_rate,
         {_ratio("sum(delay_us)", "count(delay_us) * 60000000", 2)} AS avg_delay_minutes
  FROM fact_us GROUP BY order_date
)"""
)

_STORES = (
    _FACT
    + f""",
stores AS (
  SELECT store_id, count(*)::BIGINT AS deliveries,
         {_ratio("sum(is_late)", "count(is_late)", 4)} AS late_rate,
         {_ratio("sum(delay_us)", "count(delay_us) * 60000000", 2)} AS avg_delay_minutes
  FROM fact_us GROUP BY store_id
)"""
)

_KM = "CAST(CAST(CAST(distance_km AS VARCHAR) AS DECIMAL(24, 9)) * 1000000000 AS HUGEINT)"

_PARTNERS = (
    _FACT
    + f""",
partners AS (
  SELECT delivery_partner_id, count(*)::BIGINT AS deliveries,
         {_ratio("sum(is_late)", "count(is_late)", 4)} AS late_rate,
         {_ratio("sum(delay_us)", "count(delay_us) * 60000000", 2)} AS avg_delay_minutes,
         {_ratio(f"sum({_KM})", f"count({_KM}) * 1000000000", 2)} AS avg_distance_km
  FROM fact_us GROUP BY delivery_partner_id
)"""
)

_REASONS = (
    _FACT
    + """,
reasons AS (
  SELECT coalesce(nullif(trim(reasons_if_delayed, ' '), ''), 'Unknown') AS reason, count(*)::BIGINT AS occurrences
  FROM fact WHERE is_late = 1 GROUP BY 1
)"""
)


def _history(key: str, prefix: str) -> str:
    return f"""
{prefix}_day AS (
  SELECT {key}, order_date, count(*)::BIGINT AS n, sum(is_late)::DOUBLE / nullif(count(is_late), 0) AS rate
  FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2
),
{prefix}_hist AS (
  SELECT {key}, order_date,
         lag(n) OVER (PARTITION BY {key} ORDER BY order_date) AS {prefix}_daily_deliveries,
         lag(rate) OVER (PARTITION BY {key} ORDER BY order_date) AS {prefix}_daily_late_rate
  FROM {prefix}_day
)"""


_FEATURES = (
    _FACT
    + ","
    + _history("store_id", "store")
    + ","
    + _history("delivery_partner_id", "partner")
    + """,
basket AS (
  SELECT order_id, sum(quantity)::BIGINT AS total_items, CAST(sum(line_value) AS DOUBLE) AS items_value
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
),
first_delivery AS (
  SELECT * FROM (
    SELECT order_id, order_date, store_id, delivery_partner_id, distance_km, is_late,
           row_number() OVER (PARTITION BY order_id ORDER BY promised_time ASC NULLS LAST) AS rn
    FROM fact) WHERE rn = 1
),
features AS (
  SELECT f.order_id, f.order_date, f.store_id, f.delivery_partner_id, b.total_items, b.items_value,
         f.distance_km, s.store_daily_deliveries, s.store_daily_late_rate,
         p.partner_daily_deliveries, p.partner_daily_late_rate, f.is_late
  FROM first_delivery f
  LEFT JOIN basket b ON b.order_id = f.order_id
  LEFT JOIN store_hist s ON s.store_id = f.store_id AND s.order_date = f.order_date
  LEFT JOIN partner_hist p ON p.delivery_partner_id = f.delivery_partner_id AND p.order_date = f.order_date
)"""
)

_FEATURE_NAMES = (
    "total_items",
    "items_value",
    "distance_km",
    "store_daily_deliveries",
    "store_daily_late_rate",
    "partner_daily_deliveries",
    "partner_daily_late_rate",
)

_PREPARED = (
    _FEATURES
    + f""",
prepared AS (
  SELECT order_id, order_date, store_id, delivery_partner_id,
         [{", ".join(_zero(n) for n in _FEATURE_NAMES)}]::DOUBLE[] AS features,
         CAST(is_late AS INTEGER) AS label
  FROM features
)"""
)

_SCORES = (
    _FEATURES
    + f""",
scores AS (
  SELECT order_id, order_date, store_id, delivery_partner_id,
         1.0::DOUBLE / (1.0::DOUBLE + exp(-(0.8::DOUBLE * {_zero("distance_km")} + 0.02::DOUBLE * {_zero("total_items")} - 5.0::DOUBLE))) AS delay_risk_score
  FROM features
)"""
)

_QUEUE = (
    _SCORES
    + """,
queue AS (
  SELECT f.order_id, f.order_date, f.store_id, f.delivery_partner_id,
         CAST(round(CAST(CAST(s.delay_risk_score AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS risk_score,
         f.distance_km
  FROM fact f JOIN scores s ON s.order_id = f.order_id
),
banded AS (
  SELECT *, CASE WHEN risk_score >= 0.85 THEN 'High' WHEN risk_score >= 0.60 THEN 'Medium' ELSE 'Low' END AS risk_band
  FROM queue
),
filtered AS (SELECT * FROM banded WHERE risk_band IN ('High', 'Medium'))"""
)

# Staging -----------------------------------------------------------------------------------

INGEST_ORDERS = "WITH" + _CLEAN_ORDERS + " SELECT * FROM clean_orders"

INGEST_ORDER_ITEMS = """
SELECT order_id, line_no, any_value(sku_id) AS sku_id, any_value(quantity) AS quantity,
       any_value(unit_price) AS unit_price, any_value(line_value) AS line_value, any_value(added_at) AS added_at
FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id, line_no HAVING count(*) = 1
"""

ORDER_KEY_CHECK = """
SELECT order_id, count(*)::BIGINT AS copies, count(DISTINCT (customer_id, order_date, placed_at))::BIGINT AS variants
FROM stg_orders GROUP BY order_id HAVING count(*) > 1
"""

MERGE_DELIVERY_UPDATES = "WITH" + _CURRENT + " SELECT * FROM cur"

ORPHAN_DELIVERIES = (
    "WITH"
    + _CURRENT
    + """
SELECT order_id, promised_time, ingested_at, delivery_status FROM cur
WHERE order_id NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL)
"""
)

ENTITY_MAP = """
SELECT order_id,
       printf('store_%03d', (('0x' || substr(md5(order_id), 1, 8))::BIGINT % 50) + 1) AS store_key,
       printf('partner_%03d', (('0x' || substr(md5(order_id), 1, 8))::BIGINT % 200) + 1) AS partner_key
FROM (SELECT DISTINCT order_id FROM stg_orders WHERE order_id IS NOT NULL)
"""

# Fact and KPIs ----------------------------------------------------------------------------

DELIVERY_FACT = "WITH" + _FACT + " SELECT * FROM fact"

LATE_DELIVERY_LIST = (
    "WITH"
    + _FACT
    + """
SELECT order_id, order_date, store_id, delivery_partner_id, promised_time, actual_time, delay_minutes,
       coalesce(nullif(trim(reasons_if_delayed, ' '), ''), 'Unknown') AS reason
FROM fact WHERE is_late = 1
"""
)

DAILY_ONTIME = "WITH" + _DAILY + " SELECT * FROM daily"

STORE_SCORECARD = "WITH" + _STORES + " SELECT * FROM stores"

PARTNER_SCORECARD = "WITH" + _PARTNERS + " SELECT * FROM partners"

PARTNER_PEER_COMPARISON = (
    "WITH"
    + _FACT
    + """,
known AS (SELECT * FROM fact WHERE is_late IS NOT NULL AND order_date IS NOT NULL),
shares AS (
  SELECT r.order_id, r.promised_time, r.delivery_partner_id, r.store_id, r.is_late, avg(p.is_late) AS share
  FROM known r JOIN known p ON p.store_id = r.store_id AND p.order_date = r.order_date
    AND p.delivery_partner_id <> r.delivery_partner_id
  GROUP BY ALL
)
SELECT delivery_partner_id, store_id, count(*) AS deliveries, sum(is_late)::BIGINT AS late_deliveries,
       sum(share) AS expected_late_deliveries, sum(is_late) / nullif(sum(share), 0) AS late_ratio
FROM shares GROUP BY 1, 2
"""
)

OPEN_ORDERS_AT_PLACEMENT = (
    "WITH"
    + _FACT
    + """,
placed AS (
  SELECT f.order_id, f.store_id, f.delivery_partner_id, o.placed_at, f.actual_time, f.is_late
  FROM fact f JOIN clean_orders o USING (order_id)
  QUALIFY row_number() OVER (PARTITION BY f.order_id ORDER BY f.promised_time NULLS LAST) = 1
)
SELECT a.order_id, a.store_id, a.delivery_partner_id, a.placed_at, count(b.order_id) AS store_open_orders,
       count(b.order_id) FILTER (b.delivery_partner_id = a.delivery_partner_id) AS partner_open_orders, a.is_late
FROM placed a LEFT JOIN placed b
  ON b.store_id = a.store_id AND b.placed_at < a.placed_at AND b.actual_time > a.placed_at
GROUP BY ALL
"""
)

DELAY_REASONS = "WITH" + _REASONS + " SELECT * FROM reasons"

LATEST_DAY = (
    "WITH"
    + _DAILY
    + """
SELECT order_date, deliveries, late_deliveries FROM daily
WHERE order_date = (SELECT max(order_date) FROM daily)
"""
)

_LAST7 = ", last7 AS (SELECT * FROM daily WHERE order_date IS NOT NULL ORDER BY order_date DESC LIMIT 7)"

TRAILING_KPIS = (
    "WITH"
    + _DAILY
    + _LAST7
    + """
SELECT 1 - sum(coalesce(late_deliveries, 0))::DOUBLE / sum(deliveries) AS on_time_7d,
       avg(avg_delay_minutes) AS avg_delay_7d
FROM last7 HAVING count(*) > 0
"""
)

OPS_HEADLINE = (
    "WITH"
    + _DAILY
    + _LAST7
    + """,
t AS (SELECT 1 - sum(coalesce(late_deliveries, 0))::DOUBLE / sum(deliveries) AS on_time_7d,
             avg(avg_delay_minutes) AS avg_delay_7d FROM last7 HAVING count(*) > 0)
SELECT d.order_date AS latest_date, d.deliveries AS latest_deliveries,
       d.late_deliveries AS latest_late_deliveries, d.on_time_rate AS latest_on_time_rate,
       t.on_time_7d, t.avg_delay_7d
FROM t, (SELECT * FROM last7 ORDER BY order_date DESC LIMIT 1) d
"""
)

ONTIME_TREND = "WITH" + _DAILY + " SELECT order_date, on_time_rate FROM daily ORDER BY order_date NULLS LAST"

WORST_STORES = (
    "WITH"
    + _STORES
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY late_rate DESC NULLS LAST, avg_delay_minutes DESC NULLS LAST, store_id) AS INTEGER) AS rank,
         store_id, deliveries, late_rate, avg_delay_minutes FROM stores)
WHERE rank <= 10
"""
)

WORST_PARTNERS = (
    "WITH"
    + _PARTNERS
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY late_rate DESC NULLS LAST, avg_delay_minutes DESC NULLS LAST, delivery_partner_id) AS INTEGER) AS rank,
         delivery_partner_id, deliveries, late_rate, avg_delay_minutes, avg_distance_km FROM partners)
WHERE rank <= 10
"""
)

TOP_REASONS = (
    "WITH"
    + _REASONS
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, reason) AS INTEGER) AS rank, reason, occurrences FROM reasons)
WHERE rank <= 12
"""
)

# Features -----------------------------------------------------------------------------------

BASKET_FEATURES = (
    """
SELECT order_id, sum(quantity)::BIGINT AS total_items, CAST(sum(line_value) AS DOUBLE) AS items_value
FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
"""
)

STORE_HISTORY = "WITH" + _FACT + "," + _history("store_id", "store") + " SELECT * FROM store_hist"

PARTNER_HISTORY = (
    "WITH" + _FACT + "," + _history("delivery_partner_id", "partner") + " SELECT * FROM partner_hist"
)

DELAY_FEATURES = "WITH" + _FEATURES + " SELECT * FROM features"

PREPARE_FEATURES = "WITH" + _PREPARED + " SELECT * FROM prepared"

# Risk queue -------------------------------------------------------------------------------

RISK_QUEUE = "WITH" + _QUEUE + " SELECT * FROM queue"

RISK_BANDS = "WITH" + _QUEUE + " SELECT * FROM banded"

FILTER_QUEUE = "WITH" + _QUEUE + " SELECT * FROM filtered"

HIGHEST_RISK = (
    "WITH" + _QUEUE + " SELECT * FROM filtered ORDER BY risk_score DESC, order_id, distance_km DESC NULLS LAST LIMIT 200"
)

DRILLDOWN_CANDIDATES = (
    "WITH"
    + _QUEUE
    + """
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, order_id) AS INTEGER) AS rank, order_id
FROM (SELECT order_id, max(risk_score) AS risk_score FROM queue GROUP BY order_id)
ORDER BY risk_score DESC, order_id LIMIT 500
"""
)

RISK_HISTOGRAM = (
    "WITH"
    + _QUEUE
    + """
SELECT CAST(b AS INTEGER) AS bin, b / 30.0::DOUBLE AS lower, (b + 1) / 30.0::DOUBLE AS upper, count(*)::BIGINT AS orders
FROM (SELECT least(29, (CAST(round(risk_score * 10000) AS BIGINT) * 30) // 10000) AS b FROM filtered
      WHERE risk_score IS NOT NULL)
GROUP BY b
"""
)

QUEUE_FACETS = (
    "WITH"
    + _QUEUE
    + """
SELECT * FROM (
  SELECT DISTINCT 'store' AS facet, store_id AS value FROM queue WHERE store_id IS NOT NULL
  UNION
  SELECT DISTINCT 'partner' AS facet, delivery_partner_id AS value FROM queue WHERE delivery_partner_id IS NOT NULL)
ORDER BY facet, value
"""
)

ORDER_DRILLDOWN = (
    "WITH"
    + _SCORES
    + """
SELECT f.order_id, f.order_date, f.store_id, f.delivery_partner_id, f.distance_km, f.delivery_time_minutes,
       f.delay_minutes, f.is_late, s.delay_risk_score
FROM fact f JOIN scores s ON s.order_id = f.order_id
WHERE f.order_id IN (SELECT order_id FROM case_requests)
"""
)

TODAYS_RISK_QUEUE = (
    "WITH"
    + _QUEUE
    + """
SELECT * FROM banded WHERE order_date = (SELECT max(order_date) FROM fact)
ORDER BY risk_score DESC, order_id
"""
)

# Models and explanations --------------------------------------------------------------------

_STANDIN = "1.0::DOUBLE / (1.0::DOUBLE + exp(-(0.8::DOUBLE * features[3] + 0.02::DOUBLE * features[1] - 5.0::DOUBLE)))"

_SPLIT = (
    _PREPARED
    + f""",
lab AS (SELECT *, {_STANDIN} AS score FROM prepared WHERE label IS NOT NULL),
ordered AS (SELECT *, row_number() OVER (ORDER BY order_date ASC NULLS LAST, order_id) AS pos,
                   count(*) OVER () AS n FROM lab),
split AS (SELECT *, CASE WHEN pos <= (n * 4) // 5 THEN 'train' ELSE 'test' END AS split FROM ordered),
test AS (SELECT * FROM split WHERE split = 'test')"""
)

TIME_SPLIT = "WITH" + _SPLIT + " SELECT order_id, split FROM split"

PREDICT_LATE = (
    "WITH"
    + _SPLIT
    + " SELECT order_id, score, CAST(score > 0.5 AS INTEGER) AS prediction, label FROM lab"
)

STANDARDIZE = (
    "WITH"
    + _PREPARED
    + ", lab AS (SELECT * FROM prepared WHERE label IS NOT NULL) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS feature, {i + 1} AS position, avg(features[{i + 1}]) AS mean, "
        f"CASE WHEN stddev_pop(features[{i + 1}]) = 0 THEN 1.0 ELSE stddev_pop(features[{i + 1}]) END AS scale FROM lab"
        for i, name in enumerate(_FEATURE_NAMES)
    )
)

ROC_AUC = (
    "WITH"
    + _SPLIT
    + """,
g AS (SELECT score AS s, count(*) AS n, sum(label) AS late FROM test GROUP BY score),
c AS (SELECT *, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
t AS (SELECT sum(late * (below + (n + 1) / 2.0)) AS r, coalesce(sum(n), 0)::BIGINT AS test_rows,
             coalesce(sum(late), 0)::BIGINT AS late_rows FROM c)
SELECT CASE WHEN late_rows > 0 AND test_rows > late_rows
            THEN (r - late_rows * (late_rows + 1) / 2.0) / (late_rows::DOUBLE * (test_rows - late_rows)) END AS auc,
       test_rows, late_rows FROM t
"""
)

CLASSIFICATION_REPORT = (
    "WITH"
    + _SPLIT
    + """,
k AS (SELECT sum(CASE WHEN label = 1 AND score > 0.5 THEN 1 ELSE 0 END)::DOUBLE AS tp,
             sum(CASE WHEN label = 0 AND score > 0.5 THEN 1 ELSE 0 END)::DOUBLE AS fp,
             sum(CASE WHEN label = 1 AND NOT score > 0.5 THEN 1 ELSE 0 END)::DOUBLE AS fn,
             sum(CASE WHEN label = 0 AND NOT score > 0.5 THEN 1 ELSE 0 END)::DOUBLE AS tn FROM test),
m AS (SELECT *, tp + fp + fn + tn AS n,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
      FROM k),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, (tp + fn)::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n > 0 THEN (p0 * (tn + fp) + p1 * (tp + fn)) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (r0 * (tn + fp) + r1 * (tp + fn)) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n ELSE 0 END, n::BIGINT FROM f
"""
)

# The pinned two-tree ensemble in closed form: per-feature Shapley values of each leaf.
_SHAP = (
    _PREPARED
    + """,
x AS (SELECT order_id, features AS vals, features[1] AS t, features[3] AS d, features[5] AS r FROM prepared),
phi AS (
  SELECT order_id, vals,
         2.0 * (CASE WHEN t > 100 THEN 1.0 ELSE 0.0 END - 0.5) * (0.4 + CASE WHEN d > 2.5 THEN 1.0 ELSE 0.0 END) / 2.0 AS p_t,
         -1.0 * (CASE WHEN d <= 2.5 THEN 1.0 ELSE 0.0 END - 0.6)
           + 2.0 * (CASE WHEN d > 2.5 THEN 1.0 ELSE 0.0 END - 0.4) * (0.5 + CASE WHEN t > 100 THEN 1.0 ELSE 0.0 END) / 2.0 AS p_d,
         -0.25 * (CASE WHEN r <= 0.5 THEN 1.0 ELSE 0.0 END - 0.75)
           + 0.75 * (CASE WHEN r > 0.5 THEN 1.0 ELSE 0.0 END - 0.25) AS p_r
  FROM x
),
shap AS (
  SELECT order_id, vals AS "values",
         [p_t, 0.0, p_d, 0.0, p_r, 0.0, 0.0]::DOUBLE[] AS contributions, -0.2::DOUBLE AS base_value FROM phi
),
expl AS (
  SELECT order_id, i, "values"[i] AS v, contributions[i] AS c FROM shap, range(1, 8) AS g(i)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY abs(c) DESC, i DESC) AS rk FROM expl),
drivers AS (
  SELECT order_id, CAST(rk AS INTEGER) AS rank,
         ['total_items', 'items_value', 'distance_km', 'store_daily_deliveries', 'store_daily_late_rate',
          'partner_daily_deliveries', 'partner_daily_late_rate'][i] AS feature,
         v AS feature_value, c AS shap_value,
         CASE WHEN c > 0 THEN 'increases_risk' ELSE 'decreases_risk' END AS direction
  FROM ranked WHERE rk <= 5
)"""
)

TREE_SHAP = "WITH" + _SHAP + " SELECT * FROM shap"

TOP_DRIVERS = "WITH" + _SHAP + " SELECT * FROM drivers"

GLOBAL_IMPORTANCE = (
    "WITH" + _SHAP + " SELECT feature, avg(abs(shap_value)) AS abs_shap FROM drivers GROUP BY feature ORDER BY abs_shap DESC, feature"
)

GLOBAL_IMPORTANCE_FULL = (
    "WITH" + _SHAP + " SELECT feature, avg(abs(c)) AS abs_shap FROM (SELECT *, "
    "['total_items', 'items_value', 'distance_km', 'store_daily_deliveries', 'store_daily_late_rate', "
    "'partner_daily_deliveries', 'partner_daily_late_rate'][i] AS feature FROM expl) GROUP BY feature ORDER BY abs_shap DESC, feature"
)

ORDER_EXPLANATIONS = (
    "WITH"
    + _SHAP
    + """
SELECT *, abs(shap_value) AS abs_impact FROM drivers
WHERE order_id IN (SELECT order_id FROM case_requests) ORDER BY order_id, rank
"""
)

# Cases -------------------------------------------------------------------------------------

_CASES = (
    _SCORES
    + """,
req AS (
  SELECT request_id, any_value(order_id) AS order_id, any_value(priority) AS priority,
         any_value(assigned_to) AS assigned_to, any_value(notes) AS notes, any_value(ts) AS ts
  FROM (SELECT DISTINCT * FROM case_requests) GROUP BY request_id HAVING count(*) = 1
),
created AS (
  SELECT substr(md5(r.request_id), 1, 8) || '-' || substr(md5(r.request_id), 9, 4) || '-' ||
         substr(md5(r.request_id), 13, 4) || '-' || substr(md5(r.request_id), 17, 4) || '-' ||
         substr(md5(r.request_id), 21, 12) AS case_id,
         r.order_id, s.delay_risk_score AS risk_score_at_creation, coalesce(r.priority, 'High') AS priority,
         'Open' AS status, r.assigned_to, r.notes, r.ts AS created_at, r.ts AS updated_at,
         CAST(NULL AS TIMESTAMP) AS resolved_at
  FROM req r JOIN scores s ON s.order_id = r.order_id
  WHERE coalesce(r.priority, 'High') IN ('High', 'Medium', 'Low')
),
upd AS (
  SELECT case_id, seq, any_value(status) AS status, any_value(ts) AS ts
  FROM (SELECT DISTINCT * FROM case_updates) GROUP BY case_id, seq HAVING count(*) = 1
),
valid AS (
  SELECT * FROM upd WHERE status IN ('Open', 'In Progress', 'Resolved', 'Cancelled')
    AND case_id IN (SELECT case_id FROM created)
),
last_update AS (
  SELECT case_id, status, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY ts DESC, seq DESC) AS rn FROM valid) WHERE rn = 1
),
resolved AS (SELECT case_id, max(ts) AS resolved_at FROM valid WHERE status = 'Resolved' GROUP BY case_id),
current_cases AS (
  SELECT c.case_id, c.order_id, c.risk_score_at_creation, c.priority, coalesce(l.status, c.status) AS status,
         c.assigned_to, c.notes, c.created_at, coalesce(l.ts, c.updated_at) AS updated_at, r.resolved_at
  FROM created c LEFT JOIN last_update l ON l.case_id = c.case_id LEFT JOIN resolved r ON r.case_id = c.case_id
)"""
)

CREATE_CASES = "WITH" + _CASES + " SELECT * FROM created"

UPDATE_CASE_STATUS = "WITH" + _CASES + " SELECT * FROM current_cases"

LIST_CASES = "WITH" + _CASES + " SELECT * FROM current_cases WHERE status = 'Open'"

CASE_SYNC = UPDATE_CASE_STATUS

OPS_REFRESH = DELIVERY_FACT

INCREMENTAL_DAILY_KPIS = DAILY_ONTIME

# Streams: their final state equals the batch result -----------------------------------------

STREAM_DELIVERY_MERGE = MERGE_DELIVERY_UPDATES

STREAM_DAILY_ONTIME = DAILY_ONTIME

STREAM_DELAY_REASONS = DELAY_REASONS

STREAM_CASE_STATUS = UPDATE_CASE_STATUS

STREAM_RISK_ALERTS = (
    "WITH"
    + _QUEUE
    + """
SELECT order_id, any_value(store_id) AS store_id, any_value(delivery_partner_id) AS delivery_partner_id,
       max(risk_score) AS risk_score
FROM banded WHERE risk_band = 'High' GROUP BY order_id
"""
)
