"""Build the cohorts, users, transactions and labels for model training from the raw tables."""
