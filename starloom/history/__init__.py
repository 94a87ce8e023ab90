"""Dimensions: the calendar, and the SCD Type 2 history of customers, products and suppliers."""
