"""End-to-end jobs: the typed Bronze copies, the Gold tables and the daily load."""
