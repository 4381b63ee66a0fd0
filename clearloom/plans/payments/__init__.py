"""Customer payment history and summary reports."""
