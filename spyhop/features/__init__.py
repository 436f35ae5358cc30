"""Interpretable features, generated from linked tables and computed with joins and aggregations.

Implements Deep Feature Synthesis (Kanter and Veeramachaneni, DSAA 2015).
"""
