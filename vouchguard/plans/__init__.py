"""Batch jobs. Each ``*_sql`` module defines the expected results of the corresponding jobs in DuckDB SQL."""
