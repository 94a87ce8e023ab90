"""Starloom builds a star schema from an order system's CDC feeds and maintains its integrity."""
