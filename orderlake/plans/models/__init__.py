"""Models trained on staging data and scored on held-out rows."""
