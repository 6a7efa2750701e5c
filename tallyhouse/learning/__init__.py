"""Models trained on payment history: risk scores, merchant segments, forecasts and retry timing."""
