"""Set tables, label indexes, ranking, join helpers and bounded summaries."""
