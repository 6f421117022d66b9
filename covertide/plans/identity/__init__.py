"""Entity resolution: grouping related companies and linking employee rows for the same person."""
