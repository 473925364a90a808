"""The Data Vault layer: hubs of business keys with stable surrogate keys, links between hubs, and history satellites."""
