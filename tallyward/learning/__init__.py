"""Machine learning models trained on warehouse data to capture patterns that fixed rules cannot express.

Each model is stored as plain tables in the ``ml`` layer and applied using column expressions and joins.
"""
