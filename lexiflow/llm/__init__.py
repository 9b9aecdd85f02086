"""Operators that prepare training text: de-duplication, filters, search, mixing, packing and archives."""
