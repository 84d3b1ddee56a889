"""Structured Streaming versions of the fraud-alert and credit-limit rules."""
