"""Input sources: stored tables, live line streams, CSV archives and historical logs."""
