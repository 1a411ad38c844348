WITH held AS (
    SELECT client_id, as_of_date, ticker, sum(quantity)::BIGINT AS quantity
    FROM (SELECT DISTINCT * FROM stg_holdings)
    WHERE client_id IS NOT NULL AND ticker IS NOT NULL AND quantity IS NOT NULL AND as_of_date IS NOT NULL
    GROUP BY 1, 2, 3
),
steps AS (
    SELECT *, lag(as_of_date) OVER (PARTITION BY client_id ORDER BY as_of_date) AS previous_date
    FROM (SELECT DISTINCT client_id, as_of_date FROM held)
    QUALIFY previous_date IS NOT NULL
),
compared AS (
    SELECT client_id, as_of_date, ticker, previous_date, coalesce(was, 0) AS previous_quantity,
        coalesce(n.quantity, 0) AS quantity
    FROM (SELECT * FROM steps JOIN held USING (client_id, as_of_date)) n
    FULL JOIN (
        SELECT s.*, ticker, quantity AS was
        FROM steps s JOIN held h ON h.client_id = s.client_id AND h.as_of_date = previous_date
    ) USING (client_id, as_of_date, previous_date, ticker)
)
SELECT *, CASE WHEN previous_quantity = 0 THEN 'opened' WHEN quantity = 0 THEN 'closed'
    WHEN quantity > previous_quantity THEN 'increased' ELSE 'reduced' END AS change_kind
FROM compared
WHERE quantity <> previous_quantity
