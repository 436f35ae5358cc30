"""Random forests on MLlib: fitting, feature selection, validation and explanation."""
