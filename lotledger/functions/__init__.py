"""Reusable column expressions and order-dependent helpers."""
