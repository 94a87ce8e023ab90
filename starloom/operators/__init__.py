"""Reusable skew-resistant operators, designed so that no hot key is concentrated in a single task."""
