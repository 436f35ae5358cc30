"""Evaluate prediction quality and the profit from acting on predictions.

Most functions take labelled predictions (*cases*): rows with a ``label`` and a ``score`` or
``prediction``. Grouping columns identify groups, such as models or folds, evaluated in one pass.
"""
