"""Small Spark ML models that make advisory predictions on ledger rows before invoicing."""
