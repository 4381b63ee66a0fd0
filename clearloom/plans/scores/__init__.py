"""Fraud score reports for transactions in the lake."""
