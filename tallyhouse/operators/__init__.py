"""Domain-independent DataFrame operators. Each handles data skew, even when one key holds most of the rows."""
