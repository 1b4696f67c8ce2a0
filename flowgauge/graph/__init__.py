"""Iterative algorithms on the host communication graph.

Each iteration is a join and an aggregation whose result is checkpointed to shared storage, so a
lost executor costs at most one iteration.
"""
