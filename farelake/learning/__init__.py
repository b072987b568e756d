"""Models trained on clean trips to replace fixed assumptions and detect issues that rules miss."""
