-- uses: int_transactions_failure
WITH segments AS (
    SELECT
        transaction_date, merchant_country, payment_method_type, card_brand, card_funding, currency,
        failure_code, failure_category, failure_recoverability,
        count(*) AS failed_transaction_count,
        sum(amount)::DECIMAL(28, 2) AS failed_payment_value,
        count(*) FILTER (worth_a_try) AS recoverable_transaction_count,
        sum(if(worth_a_try, amount, 0))::DECIMAL(28, 2) AS recoverable_payment_value
    FROM (
        SELECT *, failure_recoverability IN ('high', 'medium') AS worth_a_try
        FROM int_transactions_failure
    )
    GROUP BY ALL
),
in_cents AS (
    SELECT
        *,
        (100 * recoverable_payment_value)::HUGEINT AS recoverable,
        (100 * failed_payment_value)::HUGEINT AS own
    FROM segments
),
-- Thousandths of a percent, cut toward zero, decide the rounding to hundredths exactly.
in_thousandths AS (
    SELECT
        * EXCLUDE (recoverable, own),
        100000 * recoverable // nullif(own, 0) AS of_own,
        100000 * own // nullif(sum(own) OVER whole_day, 0) AS of_day,
        100000 * sum(own) OVER so_far // nullif(sum(own) OVER whole_day, 0) AS running
    FROM in_cents
    WINDOW
        whole_day AS (PARTITION BY transaction_date),
        so_far AS (
            PARTITION BY transaction_date
            ORDER BY
                own DESC, merchant_country NULLS FIRST, payment_method_type NULLS FIRST,
                card_brand NULLS FIRST, card_funding NULLS FIRST, currency, failure_code NULLS FIRST
        )
)
SELECT
    * EXCLUDE (of_own, of_day, running),
    (of_own + 5 * sign(of_own)) // 10 / 100 AS recoverable_failure_pct,
    (of_day + 5 * sign(of_day)) // 10 / 100 AS failed_value_share_of_day,
    (running + 5 * sign(running)) // 10 / 100 AS cumulative_failed_value_share_of_day
FROM in_thousandths
