"""Revenue, customer and market basket analytics beyond the standard reports."""
