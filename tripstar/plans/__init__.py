"""Stored warehouse and the load plans that change it: batch loads, drains,
restarts, daily lenient batches, month-by-month loads and file reloads."""
