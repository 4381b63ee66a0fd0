"""Real-time decisions, alerts, metrics and feeds."""
