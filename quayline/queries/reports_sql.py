"""DuckDB reference queries for the reports, written for clarity rather than performance."""

from quayline.queries.common_sql import FEED_CTE, SHEET_CTE, STORED_CTES

SKU_SHEET_BREAKDOWN = f"""
WITH {SHEET_CTE}
SELECT grouping(product_type, transportation_modes, routes)::INT AS total_level,
       product_type, transportation_modes, routes, count(*) AS row_count,
       sum(number_of_products_sold)::BIGINT AS units_sold, sum(revenue_generated) AS revenue,
       sum(costs) AS transport_cost
FROM (SELECT DISTINCT * FROM sheet)
GROUP BY CUBE (product_type, transportation_modes, routes) HAVING count(*) > 0
"""

DEMAND_WEEKLY_SUMMARY = f"""
WITH {STORED_CTES}
SELECT product_type, date_trunc('week', date)::DATE AS week_start, week(date)::INT AS week,
       count(DISTINCT sku_id) AS sku_count, count(*) AS row_count,
       count(*) FILTER (discount_percent > 0) AS promoted_rows,
       sum(units_sold)::BIGINT AS units_sold,
       sum(units_sold * price * (1 - coalesce(discount_percent, 0) / 100)) AS revenue
FROM demand LEFT JOIN product USING (sku_id) GROUP BY ALL
"""

_FILLED_DAYS_CTE = """
days AS (
    SELECT sku_id, date, demand.date IS NOT NULL AS observed,
           coalesce(units_sold, 0) AS units, price AS stated_price
    FROM (SELECT sku_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
          FROM demand GROUP BY sku_id)
    LEFT JOIN demand USING (sku_id, date))"""

DEMAND_DAILY_SERIES = f"""
WITH {STORED_CTES}, {_FILLED_DAYS_CTE}
SELECT sku_id, date, observed, units AS units_sold,
       last_value(stated_price IGNORE NULLS) OVER by_day AS price,
       avg(units) OVER (by_day ROWS 6 PRECEDING) AS mean_7,
       avg(units) OVER (by_day ROWS 27 PRECEDING) AS mean_28
FROM days WINDOW by_day AS (PARTITION BY sku_id ORDER BY date)
"""

DEMAND_SMOOTHING = f"""
WITH RECURSIVE {STORED_CTES}, {_FILLED_DAYS_CTE},
states AS (
    SELECT sku_id, min(date) AS date, arg_min(units, date)::DOUBLE AS level, 0::DOUBLE AS trend
    FROM days GROUP BY sku_id
    UNION ALL
    SELECT s.sku_id, d.date, 0.2 * units + 0.8 * (level + trend) AS new_level,
           0.05 * (new_level - level) + 0.95 * trend
    FROM states s JOIN days d ON d.sku_id = s.sku_id AND d.date = s.date + 1),
final AS (FROM states QUALIFY date = max(date) OVER (PARTITION BY sku_id))
SELECT sku_id, horizon_days, date + horizon_days AS forecast_date,
       greatest(level + horizon_days * trend, 0) AS forecast_units
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS horizon_days FROM final)
"""

DEMAND_SEASONALITY = """
WITH days AS (
    SELECT *, avg(units_sold) OVER (PARTITION BY sku_id) AS overall
    FROM stored_demand WHERE units_sold IS NOT NULL)
SELECT sku_id, period_kind, period_number, count(*) AS observed_days,
       avg(units_sold) AS mean_units,
       avg(units_sold) / nullif(any_value(overall), 0) AS seasonal_index
FROM (SELECT *, 'weekday' AS period_kind, isodow(date)::INT AS period_number FROM days
      UNION ALL SELECT *, 'month', month(date)::INT FROM days)
GROUP BY ALL
"""

DEMAND_SPIKES = f"""
WITH {STORED_CTES}
SELECT d.sku_id, d.date, d.units_sold, count(b.units_sold) AS baseline_days,
       avg(b.units_sold) AS baseline_mean, d.units_sold / avg(b.units_sold) AS spike_ratio,
       CASE WHEN d.discount_percent > 0 THEN 1 ELSE 0 END AS promotions, d.web_traffic
FROM demand d JOIN demand b ON b.sku_id = d.sku_id AND d.date - b.date BETWEEN 1 AND 28
GROUP BY d.sku_id, d.date, d.units_sold, d.discount_percent, d.web_traffic
HAVING baseline_days >= 7 AND baseline_mean > 0
   AND d.units_sold * baseline_days > 3 * sum(b.units_sold)
"""

PROMOTION_LIFT = f"""
WITH {STORED_CTES}
SELECT sku_id, count(*) FILTER (promoted) AS promoted_days,
       count(*) FILTER (NOT promoted) AS regular_days,
       avg(units_sold) FILTER (promoted) AS promoted_mean,
       avg(units_sold) FILTER (NOT promoted) AS regular_mean,
       avg(discount_percent) FILTER (promoted) AS mean_discount,
       promoted_mean / nullif(regular_mean, 0) AS lift
FROM (SELECT *, coalesce(discount_percent > 0, false) AS promoted FROM demand)
WHERE units_sold IS NOT NULL GROUP BY sku_id
"""

PRICE_ELASTICITY = f"""
WITH {STORED_CTES}
SELECT sku_id, count(*) AS observed_days,
       CASE WHEN stddev_pop(ln(net)) >= 0.01
            THEN covar_pop(ln(net), ln(units_sold)) / var_pop(ln(net)) END AS elasticity,
       exp(avg(ln(net))) AS typical_price, exp(avg(ln(units_sold))) AS typical_units
FROM (SELECT *, price * (1 - coalesce(discount_percent, 0) / 100) AS net FROM demand)
WHERE net > 0 AND units_sold > 0 GROUP BY sku_id HAVING count(*) >= 10
"""

REORDER_ALERTS = """
WITH last_orders AS (
    SELECT sku_id, vendor_id FROM stored_purchase_order
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY po_date DESC, vendor_id) = 1)
SELECT warehouse_id, sku_id, stock_available + in_transit_qty AS stock_position, reorder_point,
       reorder_point - stock_position AS shortfall,
       stock_available < safety_stock AS below_safety_stock, vendor_id, lead_time_days
FROM stored_inventory
LEFT JOIN last_orders USING (sku_id) LEFT JOIN stored_vendor USING (vendor_id)
WHERE stock_position <= reorder_point
"""

SAFETY_STOCK_PLAN = """
WITH sales AS (
    SELECT sku_id, avg(units_sold) AS mean_demand, var_pop(units_sold) AS vd
    FROM stored_demand WHERE units_sold >= 0 GROUP BY sku_id HAVING count(*) >= 2),
leads AS (
    SELECT sku_id, avg(promised_delivery_date - po_date) AS mean_lead_days,
           var_pop(promised_delivery_date - po_date) AS vl
    FROM stored_purchase_order WHERE promised_delivery_date >= po_date GROUP BY sku_id)
SELECT sku_id, mean_demand, mean_lead_days,
       1.645 * sqrt(mean_lead_days * vd + mean_demand * mean_demand * vl) AS planned_safety_stock,
       mean_demand * mean_lead_days + planned_safety_stock AS planned_reorder_point,
       (SELECT coalesce(sum(safety_stock), 0)::BIGINT FROM stored_inventory i
        WHERE i.sku_id = sales.sku_id) AS current_safety_stock
FROM sales JOIN leads USING (sku_id)
"""

STOCK_COVER = f"""
WITH {STORED_CTES},
held AS (
    SELECT sku_id, count(*) AS warehouse_count, sum(on_hand_qty)::BIGINT AS on_hand_qty
    FROM inventory GROUP BY sku_id),
sales AS (
    SELECT sku_id, arg_max(price, date) FILTER (price IS NOT NULL) AS price,
           sum(units_sold) FILTER (date > (SELECT max(date) FROM demand) - 28) AS recent
    FROM demand GROUP BY sku_id)
SELECT sku_id, warehouse_count, on_hand_qty, price, on_hand_qty * price AS stock_value,
       coalesce(recent, 0)::BIGINT AS recent_units,
       CASE WHEN recent > 0 THEN on_hand_qty * 28 / recent END AS days_of_cover
FROM held LEFT JOIN sales USING (sku_id)
"""

STOCKOUT_EPISODES = """
WITH readings AS (
    SELECT warehouse_id, sku_id, date, arg_max(stock_available, row_seq) AS stock
    FROM supply_feed
    WHERE warehouse_id IS NOT NULL AND sku_id IS NOT NULL AND date IS NOT NULL
      AND stock_available >= 0
    GROUP BY ALL),
empty AS (
    SELECT *, (SELECT min(n.date) FROM readings n
               WHERE n.warehouse_id = r.warehouse_id AND n.sku_id = r.sku_id
                 AND n.date > r.date AND n.stock > 0) AS restocked_date
    FROM readings r WHERE stock = 0)
SELECT warehouse_id, sku_id, min(date) AS start_date, max(date) AS last_date,
       count(*) AS readings, restocked_date, restocked_date - min(date) AS days_out
FROM empty GROUP BY warehouse_id, sku_id, restocked_date
"""

STOCKOUT_LOSSES = f"""
WITH {FEED_CTE},
outages AS (
    SELECT warehouse_id, sku_id, count(*) AS episodes,
           sum(coalesce(restocked_date, last_date + 1) - start_date)::BIGINT AS days_out
    FROM ({STOCKOUT_EPISODES}) GROUP BY ALL),
selling_days AS (
    SELECT *, price * (1 - coalesce(discount_percent, 0) / 100) AS net FROM feed
    WHERE date IS NOT NULL AND stock_available > 0 AND units_sold >= 0
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY warehouse_id, sku_id, date))
SELECT warehouse_id, sku_id, episodes, days_out, days_out * avg(units_sold) AS lost_units,
       days_out * avg(units_sold * net) FILTER (net >= 0) AS lost_revenue
FROM outages LEFT JOIN selling_days USING (warehouse_id, sku_id)
GROUP BY warehouse_id, sku_id, episodes, days_out
"""

STOCK_REBALANCING = """
WITH margins AS (
    SELECT *, stock_available + in_transit_qty - reorder_point AS margin FROM stored_inventory),
parties AS (
    SELECT sku_id, warehouse_id, margin < 0 AS takes,
           CASE WHEN takes THEN -margin ELSE least(stock_available, margin - safety_stock) END AS n
    FROM margins),
single_units AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id, takes ORDER BY n DESC, warehouse_id) AS turn
    FROM (SELECT *, unnest(range(n)) FROM parties))
SELECT sku_id, g.warehouse_id AS from_warehouse, t.warehouse_id AS to_warehouse, count(*) AS units
FROM single_units g JOIN single_units t USING (sku_id, turn)
WHERE t.takes AND NOT g.takes GROUP BY ALL
"""

SKU_ABC_XYZ_CLASSES = f"""
WITH {STORED_CTES},
skus AS (
    SELECT sku_id, coalesce(sum(floor(units_sold * net * 100 + 0.5)::BIGINT), 0) AS cents,
           stddev_pop(units_sold) / nullif(avg(units_sold), 0) AS variation
    FROM (SELECT *, price * (1 - coalesce(discount_percent, 0) / 100) AS net FROM demand)
    GROUP BY sku_id)
SELECT sku_id, cents / 100 AS revenue, share_ahead,
       CASE WHEN share_ahead < 0.8 THEN 'A' WHEN share_ahead < 0.95 THEN 'B' ELSE 'C' END
           AS value_class,
       variation,
       CASE WHEN variation < 0.5 THEN 'X' WHEN variation < 1 THEN 'Y' ELSE 'Z' END
           AS variation_class
FROM (SELECT *, (SELECT coalesce(sum(cents), 0) FROM skus better WHERE better.cents > skus.cents)
                    / (SELECT nullif(sum(cents), 0) FROM skus) AS share_ahead
      FROM skus)
"""

STOCK_AT_ORDER_TIME = """
WITH known AS (
    SELECT r.row_seq, f.warehouse_id, f.stock_available, f.reorder_point
    FROM po_register r JOIN supply_feed f ON f.sku_id = r.sku_id AND f.date <= r.po_date
    WHERE f.warehouse_id IS NOT NULL AND f.stock_available >= 0 AND f.reorder_point >= 0
    QUALIFY row_number() OVER (
        PARTITION BY r.row_seq, f.warehouse_id ORDER BY f.date DESC, f.row_seq DESC) = 1)
SELECT row_seq, po_id, sku_id, po_date, count(warehouse_id) AS warehouse_count,
       sum(stock_available)::BIGINT AS stock_available, sum(reorder_point)::BIGINT AS reorder_point
FROM po_register LEFT JOIN known USING (row_seq) GROUP BY ALL
"""

ORDER_QUANTITY_PLAN = f"""
WITH {STORED_CTES},
buying AS (
    SELECT sku_id, avg(po_qty) AS usual_quantity,
           0.25 * sum(manufacturing_costs) / sum(po_qty) AS h,
           avg((SELECT sum(shipping_cost) FROM shipment WHERE order_id = po_id)) AS k
    FROM purchase_order WHERE po_qty > 0 AND manufacturing_costs > 0 GROUP BY sku_id)
SELECT sku_id, yearly_units, usual_quantity, sqrt(2 * yearly_units * k / h) AS economic_quantity,
       h * (usual_quantity - economic_quantity) ^ 2 / (2 * usual_quantity) AS yearly_saving
FROM (SELECT sku_id, 365 * sum(units_sold) / (max(date) - min(date) + 1) AS yearly_units
      FROM demand GROUP BY sku_id)
JOIN buying USING (sku_id) WHERE yearly_units > 0 AND k > 0
"""

ORDER_BULLWHIP = f"""
WITH {STORED_CTES},
movements AS (
    SELECT sku_id, date_trunc('week', date) AS monday, units_sold FROM demand
    UNION ALL BY NAME
    SELECT sku_id, date_trunc('week', po_date) AS monday, po_qty FROM purchase_order),
every_week AS (
    SELECT sku_id, coalesce(sum(units_sold), 0) AS sold, coalesce(sum(po_qty), 0) AS ordered
    FROM (SELECT sku_id, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday
          FROM movements GROUP BY sku_id)
    LEFT JOIN movements USING (sku_id, monday) GROUP BY sku_id, monday)
SELECT sku_id, count(*) AS weeks, var_pop(sold) / nullif(avg(sold) ^ 2, 0) AS sales_variability,
       var_pop(ordered) / nullif(avg(ordered) ^ 2, 0) AS order_variability,
       order_variability / nullif(sales_variability, 0) AS bullwhip_ratio
FROM every_week GROUP BY sku_id
"""

CARRIER_SCORECARD = f"""
WITH {STORED_CTES}
SELECT shipping_carrier, date_trunc('month', event_timestamp)::DATE AS month_start,
       count(*) AS shipments, count(*) FILTER (status = 'cancelled') AS cancelled_shipments,
       count(actual_delivery_date - estimated_delivery_date) FILTER (status = 'delivered')
           AS judged_shipments,
       avg((actual_delivery_date <= estimated_delivery_date)::INT) FILTER (status = 'delivered')
           AS on_time_rate,
       avg(delay_hours) AS mean_delay_hours, sum(shipping_cost) AS total_cost
FROM shipment GROUP BY ALL
"""

_SHIPMENT_ROUTES_CTE = """
trips AS (
    SELECT *, floor(origin_lat)::INT || ',' || floor(origin_lng)::INT AS origin_cell,
           floor(destination_lat)::INT || ',' || floor(destination_lng)::INT AS destination_cell,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(destination_lat - origin_lat) / 2) ^ 2
               + cos(radians(origin_lat)) * cos(radians(destination_lat))
                   * sin(radians(destination_lng - origin_lng) / 2) ^ 2))) AS km
    FROM shipment
    WHERE status != 'cancelled' AND shipping_cost >= 0
      AND abs(origin_lat) <= 90 AND abs(destination_lat) <= 90
      AND abs(origin_lng) <= 180 AND abs(destination_lng) <= 180)"""

LANE_COSTS = f"""
WITH {STORED_CTES}, {_SHIPMENT_ROUTES_CTE}
SELECT origin_cell, destination_cell, shipping_carrier, count(*) AS shipments, avg(km) AS mean_km,
       CASE WHEN sum(km) >= 0.001 THEN sum(shipping_cost) / sum(km) END AS cost_per_km,
       avg(shipping_time_days) AS mean_days
FROM trips GROUP BY ALL
"""

CHEAPEST_ROUTES = f"""
WITH RECURSIVE {STORED_CTES}, {_SHIPMENT_ROUTES_CTE},
lanes AS (
    SELECT origin_cell, destination_cell, avg(shipping_cost) AS direct_cost
    FROM trips WHERE origin_cell != destination_cell GROUP BY ALL),
routes (origin_cell, destination_cell, best_cost) USING KEY (origin_cell, destination_cell) AS (
    FROM lanes
    UNION ALL
    (SELECT r.origin_cell, l.destination_cell, min(r.best_cost + l.direct_cost)
     FROM routes r JOIN lanes l ON l.origin_cell = r.destination_cell
     LEFT JOIN recurring.routes known
         ON known.origin_cell = r.origin_cell AND known.destination_cell = l.destination_cell
     WHERE r.origin_cell != l.destination_cell
       AND coalesce(r.best_cost + l.direct_cost < known.best_cost, true)
     GROUP BY r.origin_cell, l.destination_cell))
FROM routes LEFT JOIN lanes USING (origin_cell, destination_cell)
"""

SHIPMENT_STATUS_DURATIONS = """
WITH reports AS (
    SELECT shipment_id, event_timestamp, shipping_carrier, coalesce(status, 'pending') AS status
    FROM supply_feed WHERE shipment_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id, event_timestamp ORDER BY row_seq) = 1),
moves AS (
    SELECT shipping_carrier, status AS from_status, lead(status) OVER by_time AS to_status,
           (epoch_us(lead(event_timestamp) OVER by_time) - epoch_us(event_timestamp)) / 3.6e9
               AS hours
    FROM reports WINDOW by_time AS (PARTITION BY shipment_id ORDER BY event_timestamp))
SELECT shipping_carrier, from_status, to_status, count(*) AS transitions,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
"""

OVERDUE_ORDERS = f"""
WITH {STORED_CTES}
SELECT po_id, vendor_id, sku_id, po_qty, promised_delivery_date,
       DATE '2020-08-31' - promised_delivery_date AS days_overdue,
       count(*) FILTER (status IN ('pending', 'in_transit', 'delayed')) AS open_shipments,
       max(event_timestamp) AS last_event_date
FROM purchase_order LEFT JOIN shipment ON order_id = po_id
WHERE promised_delivery_date < DATE '2020-08-31'
GROUP BY ALL HAVING count(*) FILTER (status = 'delivered') = 0
"""

_ORDER_OUTCOMES_CTE = """
outcomes AS (
    SELECT *, (SELECT max(actual_delivery_date) FROM shipment
               WHERE order_id = po_id AND status = 'delivered') > promised_delivery_date AS late,
           CASE WHEN inspection_results IN ('pass', 'fail') THEN inspection_results = 'fail' END
               AS failed
    FROM purchase_order)"""

VENDOR_SCORECARD = f"""
WITH {STORED_CTES}, {_ORDER_OUTCOMES_CTE},
cards AS (
    SELECT vendor_id, supplier_name, count(po_date) AS order_count, count(late) AS judged_orders,
           count(*) FILTER (NOT late) / nullif(count(late), 0) AS on_time_rate,
           count(*) FILTER (NOT failed) / nullif(count(failed), 0) AS pass_rate,
           avg(promised_delivery_date - po_date) AS mean_lead_days,
           sum(manufacturing_costs) AS total_cost
    FROM vendor LEFT JOIN outcomes USING (vendor_id) GROUP BY ALL)
SELECT *, CASE WHEN on_time_rate IS NOT NULL
               THEN rank() OVER (ORDER BY on_time_rate DESC NULLS LAST) END AS on_time_rank
FROM cards
"""

VENDOR_RISK_ALERTS = f"""
WITH {STORED_CTES}, {_ORDER_OUTCOMES_CTE}
SELECT vendor_id, date_trunc('month', promised_delivery_date)::DATE AS month_start, alert_kind,
       count(bad) AS assessed_orders, count(*) FILTER (bad) AS bad_orders,
       count(*) FILTER (bad) / count(bad) AS bad_share
FROM (SELECT *, 'late' AS alert_kind, late AS bad FROM outcomes
      UNION ALL SELECT *, 'quality', failed FROM outcomes)
GROUP BY ALL HAVING assessed_orders >= 5 AND 5 * bad_orders >= 2 * assessed_orders
"""

VENDOR_FILL_RATES = f"""
WITH {STORED_CTES}, {_ORDER_OUTCOMES_CTE}
SELECT vendor_id, count(*) AS received_orders,
       sum(least(actual_receipt_qty, po_qty)) / sum(po_qty) AS fill_rate,
       count(*) FILTER (actual_receipt_qty >= po_qty) / count(*) AS in_full_rate,
       count(*) FILTER (actual_receipt_qty >= po_qty AND NOT late) / nullif(count(late), 0)
           AS on_time_in_full_rate
FROM outcomes WHERE po_qty > 0 AND actual_receipt_qty >= 0 GROUP BY vendor_id
"""

VENDOR_COST_BENCHMARK = f"""
WITH {STORED_CTES},
supplies AS (
    SELECT sku_id, vendor_id, count(*) AS order_count, sum(manufacturing_costs) AS cost,
           sum(po_qty) AS quantity
    FROM purchase_order WHERE po_qty > 0 AND manufacturing_costs > 0 GROUP BY ALL)
SELECT s.sku_id, s.vendor_id, s.order_count, s.cost / s.quantity AS unit_cost,
       s.quantity / (s.quantity + coalesce(sum(o.quantity), 0)) AS quantity_share,
       count(o.vendor_id) AS other_vendors, sum(o.cost) / sum(o.quantity) AS others_unit_cost,
       unit_cost / others_unit_cost AS cost_ratio
FROM supplies s LEFT JOIN supplies o ON o.sku_id = s.sku_id AND o.vendor_id != s.vendor_id
GROUP BY s.sku_id, s.vendor_id, s.order_count, s.cost, s.quantity
"""

VENDOR_TERMS_HISTORY = f"""
WITH {FEED_CTE},
daily AS (
    SELECT vendor_id, date, struct_pack(defect_rate, lead_time_days) AS terms FROM feed
    WHERE vendor_id IS NOT NULL AND date IS NOT NULL AND defect_rate BETWEEN 0 AND 1
      AND lead_time_days >= 0
    QUALIFY row_number() OVER (PARTITION BY vendor_id, date ORDER BY row_seq DESC) = 1),
changes AS (
    FROM daily
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY vendor_id ORDER BY date))
SELECT vendor_id, row_number() OVER by_day AS version_number, date AS valid_from,
       lead(date) OVER by_day AS valid_to, terms.defect_rate, terms.lead_time_days
FROM changes WINDOW by_day AS (PARTITION BY vendor_id ORDER BY date)
"""

SUPPLY_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT 'vendor' AS node_kind, vendor_id AS node_id, 'sku' AS next_kind, sku_id AS next_id
    FROM stored_purchase_order
    UNION SELECT 'sku', sku_id, 'vendor', vendor_id FROM stored_purchase_order),
reached AS (
    SELECT DISTINCT node_kind, node_id, node_id AS vendor_id FROM links WHERE node_kind = 'vendor'
    UNION SELECT next_kind, next_id, vendor_id FROM reached JOIN links USING (node_kind, node_id)),
nodes AS (SELECT node_kind, node_id, min(vendor_id) AS cluster_id FROM reached GROUP BY ALL)
SELECT *, count(*) FILTER (node_kind = 'vendor') OVER members AS cluster_vendors,
       count(*) FILTER (node_kind = 'sku') OVER members AS cluster_skus
FROM nodes WINDOW members AS (PARTITION BY cluster_id)
"""

FIFO_COST_OF_SALES = f"""
WITH {STORED_CTES},
lots AS (
    SELECT sku_id, actual_receipt_qty AS size,
           manufacturing_costs + (SELECT coalesce(sum(shipping_cost), 0) FROM shipment
               WHERE order_id = po_id AND shipping_cost > 0 AND status != 'cancelled') AS cost,
           coalesce(sum(size) OVER (PARTITION BY sku_id ORDER BY promised_delivery_date, po_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
    FROM purchase_order WHERE actual_receipt_qty > 0 AND manufacturing_costs >= 0),
sales AS (
    SELECT *, sum(units_sold) OVER (PARTITION BY sku_id ORDER BY date) AS stop
    FROM demand WHERE units_sold > 0),
uses AS (
    SELECT sku_id, date, sum(used) AS costed, sum(used / size * cost) AS spent
    FROM (SELECT *, least(stop, start + size) - greatest(stop - units_sold, start) AS used
          FROM sales JOIN lots USING (sku_id))
    WHERE used > 0 GROUP BY ALL)
SELECT sku_id, date_trunc('month', date)::DATE AS month_start,
       sum(units_sold)::BIGINT AS units_sold,
       sum(units_sold * price * (1 - coalesce(discount_percent, 0) / 100)) AS revenue,
       coalesce(sum(spent), 0) AS cost_of_sales,
       sum(units_sold - coalesce(costed, 0)) AS uncosted_units
FROM sales LEFT JOIN uses USING (sku_id, date) GROUP BY ALL
"""

REPLENISHMENT_PLAN = f"""
WITH RECURSIVE {STORED_CTES},
skus AS (
    SELECT sku_id, sum(greatest(stock_available, 0)) AS opening,
           sum(greatest(safety_stock, 0))::BIGINT AS safety_stock,
           (SELECT coalesce(sum(greatest(units_sold, 0)), 0) / 4 FROM demand d
            WHERE d.sku_id = i.sku_id AND date BETWEEN '2020-08-04' AND '2020-08-31') AS demand_qty,
           (SELECT first(vendor_id ORDER BY po_date DESC, vendor_id) FROM purchase_order o
            WHERE o.sku_id = i.sku_id) AS vendor_id
    FROM stored_inventory i GROUP BY sku_id),
weeks AS (
    SELECT *, (SELECT coalesce(sum(greatest(po_qty, 0)), 0) FROM purchase_order o
               WHERE o.sku_id = w.sku_id AND actual_receipt_qty IS NULL
                 AND promised_delivery_date - week_start BETWEEN 0 AND 6) AS due_qty
    FROM (SELECT *, DATE '2020-09-01' + 7 * unnest(range(12))::INT AS week_start FROM skus) w),
plan(sku_id, week_start, planned_qty, closing_stock) AS (
    SELECT sku_id, DATE '2020-08-25', 0::DOUBLE, opening::DOUBLE FROM skus
    UNION ALL
    SELECT w.sku_id, w.week_start,
           greatest(safety_stock - (closing_stock + due_qty - demand_qty), 0) AS needed,
           closing_stock + due_qty + needed - demand_qty
    FROM plan p JOIN weeks w ON w.sku_id = p.sku_id AND w.week_start = p.week_start + 7)
SELECT sku_id, week_start, safety_stock, demand_qty, due_qty, planned_qty, closing_stock, vendor_id,
       week_start - DATE '2020-08-31' - lead_time_days AS days_to_order
FROM weeks JOIN plan USING (sku_id, week_start) LEFT JOIN stored_vendor USING (vendor_id)
"""

NEAREST_SPARE_STOCK = """
WITH points AS (
    SELECT warehouse_id, radians(lat) AS y, radians(lng) AS x FROM warehouse_sites
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY warehouse_id)
        AND abs(lat) <= 90 AND abs(lng) <= 180),
stocks AS (
    SELECT *, reorder_point - stock_available - in_transit_qty AS shortfall,
           least(stock_available, -shortfall - safety_stock) AS spare
    FROM stored_inventory LEFT JOIN points USING (warehouse_id))
SELECT a.warehouse_id, a.sku_id, a.shortfall,
       2 * 6371 * asin(sqrt(sin((a.y - b.y) / 2) ^ 2
           + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ^ 2)) AS distance_km,
       b.warehouse_id AS from_warehouse, b.spare AS spare_units
FROM stocks a LEFT JOIN stocks b
  ON a.sku_id = b.sku_id AND b.spare >= a.shortfall AND a.x + b.x IS NOT NULL
WHERE a.shortfall > 0
QUALIFY row_number() OVER (
    PARTITION BY a.warehouse_id, a.sku_id ORDER BY distance_km, from_warehouse) = 1
"""
