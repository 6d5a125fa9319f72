"""Storage layer: the data lake, quarantine, warehouse and its relational replicas."""
