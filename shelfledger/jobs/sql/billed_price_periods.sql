WITH days AS (
    SELECT item_code, (creation + INTERVAL 330 MINUTE)::DATE AS day, rate
    FROM invoice_lines JOIN invoices ON doc_name = parent
    WHERE item_code IS NOT NULL AND rate IS NOT NULL AND docstatus = 1 AND is_return = 0
    GROUP BY item_code, day, rate
    QUALIFY row_number() OVER (PARTITION BY item_code, day ORDER BY count(*) DESC, rate) = 1
), stretches AS (
    SELECT item_code, min(day) AS first_day, max(day) AS last_day, rate, count(*) AS billing_days
    FROM (SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY day)
                    - row_number() OVER (PARTITION BY item_code, rate ORDER BY day) AS island FROM days)
    GROUP BY item_code, rate, island
)
SELECT *, lag(rate) OVER (PARTITION BY item_code ORDER BY first_day) AS previous_rate FROM stretches
