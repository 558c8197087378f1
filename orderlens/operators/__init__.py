"""Domain-independent distributed operators, each designed to handle heavy key skew."""
