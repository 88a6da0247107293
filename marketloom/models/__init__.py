"""Predictive models for late deliveries, delivery times, negative reviews, repeat purchases, demand and recommendations."""
