"""Warehouse, Data Vault and star-schema mart jobs for messy sales exports, built on the Spark DataFrame API."""

__version__ = "0.1.0"
