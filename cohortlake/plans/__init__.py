"""Job orchestration: the staged lake build and the catalogue of runnable jobs."""
