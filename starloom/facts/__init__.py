"""The order item fact table: building rows, applying corrections, and joining to dimensions."""
