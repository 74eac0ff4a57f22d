"""Batch jobs and reports.

Each package implements its logic as functions that take DataFrames, a lake or a warehouse. Its ``queries`` module runs
them on a directory of Parquet tables, and its ``crosscheck`` module provides equivalent DuckDB SQL for the tests.
"""
