"""End-to-end jobs: catalog reports per project or for the whole lake,
restartable weekly runs, incremental refreshes and profile histories."""
