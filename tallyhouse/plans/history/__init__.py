"""Change history of order lines and customers across deliveries."""
