"""Fraud signals, features and model training for the payments table."""
