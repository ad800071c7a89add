"""Inputs and outputs: landed snapshots, dimension sources, versioned tables."""
