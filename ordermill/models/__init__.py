"""Predictive models for returns, product categories, revenue and customer preferences."""
