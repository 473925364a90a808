"""The star schema data mart: one sales fact table and five dimensions, rebuilt from the vault, and its reports."""
