"""Data quality: declarative checks, cross-table audits, reconciliation and quarantine."""
