"""Jobs that operate on all eight relational tables."""
