"""Business reports by subject area, each implemented as a DataFrame transformation.

An ``orders`` argument is the order summary returned by ``Mart.orders`` or ``Warehouse.order_summary``.
Reports return numeric values; ``marketloom.plans.publish`` formats them for display.
"""
