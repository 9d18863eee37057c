WITH RECURSIVE settled_shares AS (FROM {{seller_shares}}),
refunded AS (
    SELECT id AS order_id, date_trunc('week', arg_min(cancelled_at, notice_id))::DATE AS week_start
    FROM cancellation_notices JOIN shop_orders ON id = lower(order_id)
    WHERE cancelled_at >= created_at
    GROUP BY id
),
moves AS (
    SELECT seller_id, week_start, net AS earned, NULL::HUGEINT AS returned FROM settled_shares
    UNION ALL
    SELECT seller_id, refunded.week_start, NULL, net FROM settled_shares JOIN refunded USING (order_id)
),
weeks AS MATERIALIZED (
    SELECT seller_id, week_start, coalesce(sum(earned), 0) AS earned, count(returned) AS refunded_orders,
           coalesce(sum(returned), 0) AS returned, row_number() OVER (PARTITION BY seller_id ORDER BY week_start) AS n
    FROM moves GROUP BY 1, 2
),
balances AS (
    SELECT *, earned - returned AS balance FROM weeks WHERE n = 1
    UNION ALL
    SELECT weeks.*, weeks.earned - weeks.returned + least(balance, 0)
    FROM balances JOIN weeks ON weeks.seller_id = balances.seller_id AND weeks.n = balances.n + 1
)
SELECT seller_id, week_start, (earned::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS net_amount, refunded_orders,
       (returned::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS refunded_amount,
       (greatest(balance, 0)::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS payout,
       (greatest(-balance, 0)::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS debt
FROM balances
