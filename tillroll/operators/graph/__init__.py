"""Analytics on the weighted, undirected co-purchase graph.

`edges` is a `SizedTable` of product_a, product_b and weight, with one row per pair. Iterative
algorithms use joins and aggregations, with reliable checkpoints to truncate lineage.
"""
