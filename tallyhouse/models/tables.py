"""Mart-layer table specs: storage layout and persisted table and column descriptions."""

from tallyhouse.sources.layout import whole_days
from tallyhouse.sources.warehouse import Table

_PAYMENT_COLUMNS = {
    "transaction_id": "The payment attempt.",
    "customer_id": "The paying customer account.",
    "merchant_id": "The merchant being paid.",
    "transaction_date": "UTC day on which the payment was attempted.",
    "metric_date": "UTC day on which the payments were attempted.",
    "currency": "Currency of the payment. Do not add values across currencies.",
    "merchant_country": "The merchant's country at the time of the payment.",
    "payment_method_type": "card, wallet or bank_transfer.",
    "card_brand": "Card network; null for other methods.",
    "card_funding": "debit, credit or prepaid; null for other methods.",
    "failure_code": "Why the payment was declined.",
}

_STATUS_COUNTS = {
    "total_transactions": "All attempts, whatever their status.",
    "successful_transactions": "Attempts that succeeded.",
    "canceled_transactions": "Attempts that were canceled.",
    "requires_action_transactions": "Attempts waiting for the customer to act.",
    "processing_transactions": "Attempts still being processed.",
}

_MERCHANT_COLUMNS = {
    "merchant_id": "The merchant account.",
    "merchant_name_token": "Tokenized name of the merchant.",
    "mcc": "Current merchant category code, with leading zeros.",
    "merchant_category": "Current line of business.",
    "merchant_country": "The merchant's current country.",
    "merchant_tier": "Current commercial tier.",
    "risk_category": "Current risk class.",
    "settlement_currency": "Currency in which the merchant is paid out.",
    "account_status": "Current status of the merchant account.",
    "onboarding_date": "UTC day on which the merchant joined.",
}

CARD_AUTH_RATES = Table(
    "mart_card_auth_rates_daily",
    "Where card authorizations succeed or fail: a row per day, merchant country, brand, currency.",
    day_column="transaction_date",
    layout=whole_days,
    column_descriptions={
        **_PAYMENT_COLUMNS,
        **_STATUS_COUNTS,
        "eligible_transactions": "Card attempts with a status other than processing.",
        "failed_transactions": "Eligible attempts that did not succeed, canceled ones included.",
        "authorization_rate": "Successful over eligible attempts, in percent.",
        "total_payment_volume": "Value of the eligible attempts.",
        "successful_payment_volume": "Value of the successful attempts.",
    },
)

CUSTOMER_HEALTH = Table(
    "mart_customer_payment_health",
    "Which customers keep failing to pay: a row per customer and day with a resolved attempt.",
    day_column="transaction_date",
    sort_by=("customer_id",),
    column_descriptions={
        **_PAYMENT_COLUMNS,
        "failure_count": "Declined attempts on this day.",
        "successful_payment_count": "Successful attempts on this day.",
        "rolling_30d_attempt_count": "Resolved attempts on this day and the 29 before.",
        "rolling_30d_success_count": "Successful attempts on this day and the 29 before.",
        "rolling_30d_failure_count": "Declined attempts on this day and the 29 before.",
        "is_repeat_failure_customer": "At least two declines in those 30 days.",
        "no_recent_success_flag": "Attempts but no success in those 30 days.",
    },
)

FAILURE_OPPORTUNITY = Table(
    "mart_payment_failure_opportunity",
    "Which declines are most worth recovering: a row per day, payment segment and failure code.",
    day_column="transaction_date",
    layout=whole_days,
    column_descriptions={
        **_PAYMENT_COLUMNS,
        "failure_category": "soft_decline or hard_decline; null for an unmapped code.",
        "failure_recoverability": "high, medium or low; null for an unmapped code.",
        "failed_transaction_count": "Declined attempts.",
        "failed_payment_value": "Value of the declined attempts.",
        "recoverable_transaction_count": "Declines of high or medium recoverability.",
        "recoverable_payment_value": "Value of the recoverable declines.",
        "recoverable_failure_pct": "Recoverable over failed value, in percent.",
        "failed_value_share_of_day": "Percent of the day's failed value, currencies unconverted.",
        "cumulative_failed_value_share_of_day": "The same, with all of the day's larger segments.",
    },
)

MERCHANT_HEALTH = Table(
    "mart_merchant_health",
    "Which merchants are healthy or at risk: a row per day, merchant and currency.",
    day_column="metric_date",
    sort_by=("merchant_id", "merchant_tier", "risk_category"),
    column_descriptions={
        **_PAYMENT_COLUMNS,
        **_MERCHANT_COLUMNS,
        **_STATUS_COUNTS,
        "eligible_payment_attempts": "Attempts that succeeded or were declined.",
        "failed_transactions": "Attempts that were declined.",
        "attempted_payment_value": "Value of the eligible attempts.",
        "successful_payment_value": "Value of the successful attempts.",
        "failed_payment_value": "Value of the declined attempts.",
        "refunded_transactions": "Successful payments with a refund of any status or date.",
        "disputed_transactions": "Successful payments with a dispute.",
        "lost_dispute_transactions": "Successful payments with a lost dispute.",
        "merchant_authorization_rate_pct": "Successful over eligible, in percent; null over 0.",
        "merchant_refund_rate_pct": "Refunded over successful, in percent; null over 0.",
        "merchant_dispute_rate_pct": "Disputed over successful, in percent; null over 0.",
        "merchant_lost_dispute_rate_pct": "Lost over successful, in percent; null over 0.",
    },
)

MONETIZATION = Table(
    "mart_payment_monetization_daily",
    "How much the platform processes: a row per day and currency.",
    day_column="metric_date",
    layout=whole_days,
    column_descriptions={
        **_PAYMENT_COLUMNS,
        **_STATUS_COUNTS,
        "requires_payment_method_transactions": "Attempts that were declined.",
        "transaction_success_rate": "Successful over all attempts, as a fraction from 0 to 1.",
        "transaction_volume": "Value of all attempts.",
        "successful_payment_volume": "Value of the successful attempts.",
        "requires_payment_method_volume": "Value of the declined attempts.",
        "requires_action_volume": "Value of the attempts waiting for the customer.",
        "canceled_payment_volume": "Value of the canceled attempts.",
        "processing_payment_volume": "Value of the attempts still being processed.",
        "refund_volume": "Refunds of these payments, of any status and whenever they were made.",
    },
)

DIM_CUSTOMER = Table(
    "dim_customer",
    "The customer dimension: a row per customer account.",
    column_descriptions={
        "customer_id": "The customer account.",
        "customer_unique_id": "The person, who may hold several accounts.",
        "customer_name_token": "Tokenized name of the customer.",
        "home_country": "The customer's country.",
        "preferred_currency": "Currency in which the customer prefers to pay.",
        "customer_segment": "Kind of customer.",
        "customer_value_segment": "Value class of the customer.",
        "risk_level": "Current risk class.",
        "account_status": "Current status of the customer account.",
        "customer_since_date": "UTC day on which the account was opened.",
        "is_active": "The account status is active.",
    },
)

DIM_MERCHANT = Table(
    "dim_merchant",
    "The merchant dimension: a row per merchant account.",
    column_descriptions={
        **_MERCHANT_COLUMNS,
        "processing_fee_pct": "Fee as a fraction of the payment: 0.0215 is 2.15%.",
        "is_active": "The account status is active.",
        "processing_fee_band": "high from 3%, medium from 2%, otherwise low.",
    },
)

DIM_DATE = Table(
    "dim_date",
    "The calendar dimension: a row per date.",
    column_descriptions={
        "calendar_date": "The date.",
        "day_of_week": "1 for Monday to 7 for Sunday.",
        "year": "Calendar year.",
        "week_number": "Week of the year from 0 to 53; weeks start on Sunday.",
        "day": "Day of the month.",
        "quarter_number": "Quarter of the year, as text.",
        "month": "Month from 1 to 12.",
        "month_name": "English name of the month.",
        "day_of_week_name": "English name of the weekday.",
        "is_weekday": "Monday to Friday.",
        "days_in_month": "Length of the month.",
    },
)

FACT_TRANSACTIONS = Table(
    "fact_transactions",
    "The fact table: a row per delivered payment attempt with a status other than processing.",
    day_column="transaction_date",
    column_descriptions={
        **_PAYMENT_COLUMNS,
        "payment_method_id": "The card, wallet or bank account used.",
        "transaction_created_at": "When the payment was attempted.",
        "amount": "Amount in whole units of the currency.",
        "cardholder_present": "The payer was there in person.",
        "authorization_method": "How the payer authorized the payment.",
        "mcc": "Merchant category code at the time of the payment.",
        "issuer_country": "The issuer's country at the time of the payment.",
        "is_cross_border": "The source marked issuer and merchant as being in different countries.",
        "capture_method": "How the funds are captured.",
        "status": "Outcome of the attempt.",
        "risk_score": "The source's risk score from 0 to 1, given before the outcome.",
        "risk_bucket": "low below 0.2, medium below 0.5, high below 0.8, otherwise very_high.",
        "processing_time_ms": "Time to the outcome, in milliseconds.",
        "is_successful": "1 if the attempt succeeded, otherwise 0.",
        "is_failed": "1 if the attempt did not succeed, otherwise 0.",
    },
)

MARTS = (
    CARD_AUTH_RATES,
    CUSTOMER_HEALTH,
    FAILURE_OPPORTUNITY,
    MERCHANT_HEALTH,
    MONETIZATION,
)
MART_LAYER = (*MARTS, FACT_TRANSACTIONS, DIM_CUSTOMER, DIM_MERCHANT, DIM_DATE)
