"""Models that predict missing graph data. Features are built with joins and aggregations, and training uses MLlib."""
