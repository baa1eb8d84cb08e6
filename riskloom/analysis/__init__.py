"""Exploratory reports on payment history: data quality, distributions and fraud patterns."""
