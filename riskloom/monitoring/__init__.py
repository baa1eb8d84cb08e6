"""Monitoring for deployed models: accuracy, drift, latency and champion/challenger comparison."""
