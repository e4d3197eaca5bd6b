"""Structured Streaming versions of the sales reports and of fraud scoring."""
