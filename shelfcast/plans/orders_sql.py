"""DuckDB SQL equivalents of the order planning and cost evaluation jobs."""

from shelfcast.plans.common_sql import WITH_PANEL
from shelfcast.plans.stock_sql import STOCK_FIRST_PER_PAIR

_TARGET_TEMPLATE = """
       CASE WHEN {ratio} <= 0.5 THEN demand_p10 + ({ratio} - 0.1) * (demand_p50 - demand_p10) / 0.4
            ELSE demand_p50 + ({ratio} - 0.5) * (demand_p90 - demand_p50) / 0.4 END"""
_ORDER_TEMPLATE = """
       CASE WHEN {target} IS NOT NULL THEN greatest(0, ceil({target} - stock - 1e-9))::BIGINT END"""
_TARGET_DEMAND = _TARGET_TEMPLATE.format(ratio="critical_ratio")
_ORDER_QTY = _ORDER_TEMPLATE.format(target="target_demand")

WITH_PLAN = f"""{WITH_PANEL},
unit_costs AS (
    SELECT *, CASE WHEN unit_margin < 0 THEN 0 ELSE unit_margin END AS underage_cost,
           CASE WHEN holding_cost < 0 THEN 0 ELSE holding_cost END AS overage_cost,
           greatest(coalesce(unit_margin, 0), 0) AS cu,
           greatest(coalesce(holding_cost, 0), 0.01) AS co
    FROM products
),
economics AS (
    SELECT *, least(greatest(cu / (cu + co), 0.01), 0.99) AS wide_level,
           least(greatest(coalesce(underage_cost / nullif(underage_cost + overage_cost, 0), 0.5),
                          0.1), 0.9) AS bounded_level
    FROM unit_costs
),
first_stock AS ({STOCK_FIRST_PER_PAIR}),
ordered AS (
    SELECT *, list_sort([greatest(guess, 0) FOR guess IN [demand_p10, demand_p50, demand_p90]
                         IF guess IS NOT NULL]) AS guesses
    FROM estimates
),
repaired AS (
    SELECT model, week, store_id, product_id,
           guesses[1] AS demand_p10, guesses[2] AS demand_p50, guesses[3] AS demand_p90
    FROM ordered
),
forecasts AS (
    SELECT * FROM repaired
    UNION ALL
    SELECT NULL, DATE '2024-04-01', store_id, product_id, quantile_cont(demand, 0.1),
           quantile_cont(demand, 0.5), quantile_cont(demand, 0.9)
    FROM panel WHERE week >= DATE '2024-02-05' GROUP BY store_id, product_id
),
priced AS (
    SELECT model, week, store_id, product_id, product_name, price, unit_cost, holding_cost,
           unit_margin, demand_p10, demand_p50, demand_p90, coalesce(usable_stock, 0) AS stock,
           underage_cost, overage_cost, coalesce(bounded_level, 0.5) AS critical_ratio
    FROM forecasts LEFT JOIN economics USING (product_id)
    LEFT JOIN first_stock USING (store_id, product_id)
),
targets AS (
    SELECT *, CASE WHEN demand_p90 IS NOT NULL THEN {_TARGET_DEMAND} END AS target_demand
    FROM priced
),
all_orders AS (SELECT *, {_ORDER_QTY} AS order_qty FROM targets),
plan AS (
    SELECT * FROM all_orders WHERE model IS NOT NULL AND week = (SELECT max(week) FROM estimates)
)"""

ORDER_PLAN = f"""{WITH_PLAN}
SELECT * FROM plan
"""

ORDER_PLAN_EXTRAPOLATED = f"""{WITH_PLAN},
lines AS (
    SELECT estimates.*, coalesce(stock, 0) AS stock, coalesce(wide_level, 0.01) AS critical_ratio
    FROM estimates LEFT JOIN economics USING (product_id)
    LEFT JOIN stock_snapshot USING (store_id, product_id)
    WHERE week = (SELECT max(week) FROM estimates)
)
SELECT model, store_id, product_id, stock, critical_ratio, {_TARGET_DEMAND} AS target_demand,
       {_ORDER_QTY} AS order_qty
FROM lines
"""

RECENT_QUANTILE_ORDER_PLAN = f"""{WITH_PLAN}
SELECT week, store_id, product_id, demand_p10, demand_p50, demand_p90, stock, critical_ratio,
       target_demand, order_qty
FROM all_orders WHERE model IS NULL
"""

PRODUCT_ECONOMICS = f"""{WITH_PLAN}
SELECT product_id, unit_margin, margin_pct, underage_cost, overage_cost,
       bounded_level AS critical_ratio, wide_level AS critical_ratio_wide
FROM economics
"""

QUANTILE_CROSSING_REPAIR = f"""{WITH_PLAN}
SELECT * FROM repaired
"""

_COSTS = """
       count(*) AS n, sum(greatest(0, demand - target)) AS units_short,
       sum(greatest(0, target - demand)) AS units_over,
       sum(greatest(0, demand - target) * coalesce(underage_cost, 0)) AS stockout_cost,
       sum(greatest(0, target - demand) * coalesce(overage_cost, 0)) AS overstock_cost,
       stockout_cost + overstock_cost AS total_cost, total_cost / n AS mean_cost"""

POLICY_COST_REPORT = f"""{WITH_PLAN},
judged AS (
    SELECT *, target_demand AS target FROM targets JOIN panel USING (store_id, product_id, week)
    WHERE target_demand IS NOT NULL
)
SELECT model, week, {_COSTS} FROM judged GROUP BY model, week
"""

STOCKING_POLICY_COSTS = f"""{WITH_PLAN},
judged AS (
    SELECT targets.*, demand, coalesce(wide_level, 0.01) AS wide_ratio,
           greatest(0, {_TARGET_TEMPLATE.format(ratio="wide_ratio")}) AS wide_target
    FROM targets JOIN panel USING (store_id, product_id, week)
    LEFT JOIN economics USING (product_id) WHERE target_demand IS NOT NULL
),
policies AS (
    SELECT *, unnest(['bounded', 'wide', 'p10', 'p50', 'p90']) AS policy,
           unnest([target_demand, wide_target, demand_p10, demand_p50, demand_p90]) AS target
    FROM judged
)
SELECT model, policy, {_COSTS} FROM policies GROUP BY model, policy
"""

ORDER_POLICY_COMPARISON = f"""{WITH_PLAN},
both_rules AS (
    SELECT plan.*, coalesce(wide_level, 0.01) AS wide_ratio,
           {_TARGET_TEMPLATE.format(ratio="wide_ratio")} AS wide_target,
           {_ORDER_TEMPLATE.format(target="wide_target")} AS wide_qty
    FROM plan LEFT JOIN economics USING (product_id) WHERE order_qty IS NOT NULL
)
SELECT model, product_id, count(*) AS series, sum(order_qty)::BIGINT AS bounded_units,
       sum(wide_qty)::BIGINT AS wide_units, count(*) FILTER (wide_qty > order_qty) AS series_raised,
       count(*) FILTER (wide_qty < order_qty) AS series_lowered
FROM both_rules GROUP BY ALL
"""

ORDER_TOTALS_BY_CITY_PRODUCT = f"""{WITH_PLAN}
SELECT model, coalesce(city, 'DESCONOCIDO') AS city, product_id, count(*) AS series,
       count(*) FILTER (order_qty > 0) AS ordering_series, sum(order_qty)::BIGINT AS order_units,
       sum(order_qty * unit_cost) AS purchase_cost
FROM plan LEFT JOIN stores USING (store_id) WHERE order_qty IS NOT NULL GROUP BY ALL
"""

ORDER_OUTCOME_REVIEW = f"""{WITH_PLAN},
met AS (
    SELECT *, (SELECT greatest(0, coalesce(sum(units), 0)) FROM sales
               WHERE sales.store_id = plan.store_id AND sales.product_id = plan.product_id
                 AND sale_date BETWEEN plan.week AND plan.week + 6) AS demand
    FROM plan
)
SELECT model, week, store_id, product_id, stock, order_qty, demand,
       if(order_qty IS NULL, NULL, greatest(0, demand - stock - order_qty)) AS units_short,
       if(order_qty IS NULL, NULL, greatest(0, stock + order_qty - demand)) AS units_over,
       units_short * coalesce(underage_cost, 0) AS stockout_cost,
       units_over * coalesce(overage_cost, 0) AS overstock_cost,
       stockout_cost + overstock_cost AS total_cost
FROM met
"""
