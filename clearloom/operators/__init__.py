"""Generic DataFrame operators that tolerate key skew."""
