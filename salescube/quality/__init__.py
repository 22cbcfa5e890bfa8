"""Data quality: constraint checks, reconciliation and anomaly detection."""
