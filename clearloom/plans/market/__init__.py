"""Exchange-rate analytics: prices, volatility and feed health."""
