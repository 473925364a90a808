"""Profile source data before modelling it: column types, candidate keys and functional dependencies."""
