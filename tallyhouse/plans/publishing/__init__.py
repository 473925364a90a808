"""Publishing of layers as SQL tables with stable names, and control totals computed through the catalog."""
