"""Spatial access reports based on county adjacency and road distances."""
