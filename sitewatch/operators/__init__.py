"""DataFrame operators: validation, latest versions, matching, views, alerts,
checks, history, non-compliance lifecycle, clients and risk."""
