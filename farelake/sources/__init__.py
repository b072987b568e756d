"""Data sources and sinks: landing folders, CSV lines and warehouse tables."""
