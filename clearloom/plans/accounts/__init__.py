"""Account balances and activity."""
