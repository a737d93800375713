"""Data quality checks for input rows that a panel silently drops, duplicates or misclassifies."""
