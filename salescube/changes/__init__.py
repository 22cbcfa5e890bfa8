"""Apply the raw change feed incrementally to stored sales and aggregates, avoiding a full reload."""
