"""Analyses, written as functions that take DataFrames and return a DataFrame.

Parameter names indicate the expected input. ``balls`` is the full delivery table, while
``deliveries`` contains only legal deliveries. ``matches``, ``players``, ``sheets`` (one row per
player per match) and ``teams`` are dimension tables, which may contain duplicate keys.
Delivery rows are not deduplicated unless a function says otherwise.
"""
