"""Operators Spark has no single built-in for, composed from DataFrame
operations: successive-start gaps without a per-country sort, connected
components, rectangle overlap joins and exact rounding helpers."""
