"""Mention graph and reply thread operators, implemented as joins and aggregations over edge tables."""
