"""Graph algorithms implemented with joins and aggregations.

Unless documented otherwise, functions operate on distinct non-null vertex ids and the distinct edges between them,
excluding self-loops, and break ties by the smallest id.
"""
