"""Lazy DataFrame plans for the retail star schema: sales filters, dimensions and keys."""
