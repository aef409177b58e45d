WITH requests AS (${archived_requests}), steps AS (
    SELECT visit, "timestamp" AS at_time, if(status BETWEEN 200 AND 399, path, NULL) AS step
    FROM (${requests_in_visits})
), products AS (
    SELECT *, min(at_time) FILTER (starts_with(step, '/products/')) OVER (PARTITION BY visit)
        AS product
    FROM steps
), carts AS (
    SELECT *, min(at_time) FILTER (step = '/cart' AND at_time > product) OVER (PARTITION BY visit)
        AS cart
    FROM products
), visits AS (
    SELECT min(at_time)::DATE AS day, min(product) AS product, min(cart) AS cart,
        min(at_time) FILTER (step = '/checkout' AND at_time > cart) AS checkout
    FROM carts GROUP BY visit
)
SELECT day, count(*) AS visits, count(product) AS product_visits, count(cart) AS cart_visits,
    count(checkout) AS checkout_visits
FROM visits
GROUP BY day
