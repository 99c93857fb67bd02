"""The jobs: each takes a session and a folder of tables (or catalog tables) and returns a DataFrame."""
