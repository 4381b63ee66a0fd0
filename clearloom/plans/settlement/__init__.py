"""Settlement reconciliation, credit exposure and counterparty payouts."""
