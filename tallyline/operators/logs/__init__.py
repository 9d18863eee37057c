"""The shop's access log: parsing, traffic reports and failure windows."""
