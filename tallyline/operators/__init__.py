"""DataFrame transformations.

The top-level modules are table-agnostic and handle skewed keys.
The subpackages apply them to the viewing, shop, flight and log tables.
"""
